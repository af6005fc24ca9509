"""Nearest neighbors by query-aware collision counting (Huang et al., "Query-Aware LSH", VLDB 2015)."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, floor, inf, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from callfloor.functions.columns import holds
from callfloor.llm.hashing import seeded_uniform
from callfloor.llm.tasks import prepare_executors
from callfloor.llm.vector_cells import Cells, as_matrix
from callfloor.operators.core.parallelism import repartition_fixed
from callfloor.sources.scratch import stage_table

_TILE_COLUMNS = ["dimensions", "cell", "row_block", "query_block"]
_NEIGHBORS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 24
_ROUNDING_TOLERANCE = 1e-9

Neighbors = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CollisionSettings:
    """Settings for building and searching the LSH index.

    At radius ``r``, a vector collides with the query on a projection if their projected values are within
    ``half_width * r``. ``miss_rate`` is the probability that a vector at distance ``r`` has too few collisions
    to become a candidate; it is lower for closer vectors. Each task processes about ``block_rows`` vectors and
    ``block_queries`` queries. ``max_cells`` caps the number of cells, which also bounds their training sample.
    """

    projections: int = 160
    half_width: float = 1.15
    miss_rate: float = 0.03
    block_rows: int = 8192
    block_queries: int = 4096
    max_cells: int = 1024
    seed: int = 0

    @property
    def min_collisions(self) -> int:
        """The minimum collision count at which a vector's exact distance is computed."""
        collision_prob = 2 * NormalDist().cdf(self.half_width) - 1
        stddev = sqrt(self.projections * collision_prob * (1 - collision_prob))
        return max(
            floor(
                NormalDist(self.projections * collision_prob, stddev).inv_cdf(
                    self.miss_rate
                )
            ),
            1,
        )


def nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: CollisionSettings = CollisionSettings(),
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbors (all, if fewer exist), excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``, the exact Euclidean distance. Ties are broken by ascending id.

    Every vector is indexed in one block of its cell. A query first expands its search radius in a block of its own
    cell until it has ``k`` neighbors, then probes only the cells that could contain a vector within the k-th distance.
    This pruning does not reduce recall, but saves work only if the vectors are clustered.

    Rows are dropped if their id is null, or their vector is null, empty, all zeros or contains a null or
    non-finite value. Duplicate rows count once. Only vectors of the same dimension are compared. If either input is
    empty, the result is empty.
    """
    blocks = VectorBlocks.build(vectors, settings)
    assigned_queries = stage_table(blocks.place(queries))
    neighbors = blocks.search(assigned_queries.withColumn("radius", F.lit(inf)), k)
    if sum(blocks.per_cell) > 1:
        neighbors = stage_table(neighbors)
        radii = (
            _select_top_k(neighbors, k)
            .where(F.col("rank") == k)
            .selectExpr("query_id AS vec_id", "score AS radius")
        )
        bounded_queries = assigned_queries.join(radii, "vec_id", "left").fillna(
            inf, "radius"
        )
        neighbors = neighbors.union(
            blocks.search(blocks.further_visits(bounded_queries), k)
        )
    return _select_top_k(neighbors, k)


@dataclass(frozen=True)
class VectorBlocks:
    """Staged vectors with their ``cell``. Each cell is hash-partitioned into the number of blocks in ``per_cell``."""

    vectors: DataFrame
    cells: Cells
    per_cell: list[int]
    settings: CollisionSettings

    @classmethod
    def build(cls, vectors: DataFrame, settings: CollisionSettings) -> "VectorBlocks":
        """Fit about one cell per ``block_rows`` rows and assign every valid vector to a cell."""
        prepare_executors(vectors.sparkSession)
        num_rows = vectors.count()
        cells = Cells.fit(
            _filter_valid_vectors(vectors),
            num_rows,
            min(ceil(num_rows / settings.block_rows), settings.max_cells),
        )
        assigned = stage_table(
            _filter_valid_vectors(vectors).withColumn("cell", cells.home())
        )
        blocks_per_cell = [
            max(round(size / settings.block_rows), 1)
            for size in _count_rows_per_cell(assigned, cells)
        ]
        return cls(assigned, cells, blocks_per_cell, settings)

    def place(self, queries: DataFrame) -> DataFrame:
        """Assign each valid query the ``cell`` and ``row_block`` it would be indexed in."""
        return (
            _filter_valid_vectors(queries)
            .withColumn("cell", self.cells.home())
            .withColumn("row_block", _assign_block(self.per_cell))
        )

    def further_visits(self, assigned_queries: DataFrame) -> DataFrame:
        """Return one probe per query and block within its ``radius``, excluding the query's own block."""
        routed_queries = stage_table(
            assigned_queries.withColumn("reached", self.cells.reached())
        )
        return (
            routed_queries.withColumnsRenamed(
                {"cell": "home", "row_block": "home_block"}
            )
            .withColumn("cell", F.explode("reached"))
            .withColumn("row_block", _explode_blocks(self.per_cell))
            .where("cell <> home OR row_block <> home_block")
            .select(*assigned_queries.columns)
        )

    def search(self, probes: DataFrame, k: int) -> DataFrame:
        """Return up to ``k`` neighbors within ``radius`` for each probe (a query and block pair)."""
        settings = self.settings

        def search_tile(block: pa.Table, query_rows: pa.Table) -> pa.Table:
            if not (len(block) and len(query_rows)):
                return _NEIGHBORS_SCHEMA.empty_table()
            vectors, queries = (
                as_matrix(table["embedding"].combine_chunks())
                for table in (block, query_rows)
            )
            index = CollisionIndex(block["vec_id"].to_numpy(), vectors, settings)
            query_ids = query_rows["vec_id"].to_numpy()
            ids, distances = zip(
                *index.search(queries, query_ids, query_rows["radius"].to_numpy(), k)
            )
            repeated_query_ids = np.repeat(query_ids, list(map(len, ids)))
            return pa.table(
                [repeated_query_ids, np.concatenate(ids), np.concatenate(distances)],
                _NEIGHBORS_SCHEMA,
            )

        cell_counts = zip(_count_rows_per_cell(probes, self.cells), self.per_cell)
        query_blocks = [
            ceil(num_probes / num_blocks / settings.block_queries)
            for num_probes, num_blocks in cell_counts
        ]
        vector_tiles = self.vectors.withColumns(
            {
                "row_block": _assign_block(self.per_cell),
                "query_block": _explode_blocks(query_blocks),
            }
        )
        query_tiles = probes.withColumn(
            "query_block",
            F.pmod(F.hash("vec_id", "embedding"), _lookup_by_cell(query_blocks)),
        )
        left, right = (
            repartition_fixed(df, *_TILE_COLUMNS).groupBy(*_TILE_COLUMNS)
            for df in (vector_tiles, query_tiles)
        )
        return left.cogroup(right).applyInArrow(
            search_tile, from_arrow_schema(_NEIGHBORS_SCHEMA)
        )


class CollisionIndex:
    """An in-memory LSH index over one block of vectors, sorted along each random projection."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: CollisionSettings
    ) -> None:
        self._ids, self._vectors = ids, vectors
        self._half_width = settings.half_width
        self._min_collisions = settings.min_collisions
        radii, angles = np.split(
            seeded_uniform(settings.seed, 2 * settings.projections, vectors.shape[1]), 2
        )
        self._directions = np.sqrt(-2 * np.log(radii)) * np.cos(2 * np.pi * angles)
        self._sorted = self._directions @ vectors.T
        self._places = np.empty(self._sorted.shape, np.min_scalar_type(len(ids)))
        for projected, ranks in zip(self._sorted, self._places):
            order = projected.argsort()
            projected[:], ranks[order] = projected[order], np.arange(len(ids))
        self.verified = 0

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray, max_radii: np.ndarray, k: int
    ) -> Iterator[Neighbors]:
        """Yield the ids and distances of the neighbors found within each query's maximum radius, nearest first.

        The windows around a query grow with the radius, which replaces rehashing with wider buckets (virtual
        rehashing). The search stops once ``k`` verified vectors are within the radius. A finite maximum is a radius
        the query already reached in another block, so the search starts from it.
        """
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            yield from self._search_together(
                queries[batch], query_ids[batch], max_radii[batch], k
            )

    def _search_together(
        self, queries: np.ndarray, query_ids: np.ndarray, max_radii: np.ndarray, k: int
    ) -> list[Neighbors]:
        centers = self._directions @ queries.T
        radii = np.where(max_radii < inf, max_radii, self._first_radii(centers))
        unverified = self._ids != query_ids[:, None]
        neighbors = [(self._ids[:0], np.empty(0))] * len(queries)
        active = np.ones(len(queries), bool)
        while active.any():
            collision_counts = self._collisions(centers[:, active], radii[active])
            for i, collisions in zip(np.flatnonzero(active), collision_counts):
                is_candidate = (collisions >= self._min_collisions) | (
                    not radii[i] < inf
                )
                candidates = np.flatnonzero(unverified[i] & is_candidate)
                unverified[i, candidates] = False
                _, distances = neighbors[i] = self._verify(
                    candidates, queries[i], neighbors[i], max_radii[i], k
                )
                distance_bound = distances[-1] if len(distances) == k else max_radii[i]
                active[i] = distance_bound > radii[i] and unverified[i].any()
                if active[i]:
                    radii[i] = min(
                        radii[i] * self._growth(collisions, k), distance_bound
                    )
        return neighbors

    def _first_radii(self, centers: np.ndarray) -> np.ndarray:
        """Return initial radii: a fraction of each query's median distance to the quartiles, for scale invariance."""
        quartiles = self._sorted[
            :, [len(self._ids) // 4, 3 * len(self._ids) // 4], None
        ]
        median_distances = np.median(np.abs(quartiles - centers[:, None]), axis=(0, 1))
        radii = np.maximum(
            median_distances / 16, np.abs(centers).max(axis=0) * _ROUNDING_TOLERANCE
        )
        return np.where(radii > np.finfo(float).tiny, radii, inf)

    def _collisions(self, centers: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """For each query and vector, count the projections on which the vector falls in the query's window."""
        half_widths = (
            radii * self._half_width + np.abs(centers).max(axis=0) * _ROUNDING_TOLERANCE
        )
        counts = np.zeros(
            (len(radii), len(self._ids)), np.min_scalar_type(len(centers))
        )
        offsets = np.empty(counts.shape, self._places.dtype)
        in_window = np.empty(counts.shape, bool)
        for projected, ranks, bounds in zip(
            self._sorted,
            self._places,
            np.stack([centers - half_widths, centers + half_widths], 1),
        ):
            start, end = projected.searchsorted(bounds).astype(ranks.dtype)[:, :, None]
            # Ranks are unsigned, so those below the window start wrap around and fail the upper bound check.
            np.less(np.subtract(ranks, start, out=offsets), end - start, out=in_window)
            counts += in_window.view(np.uint8)
        return counts

    def _verify(
        self,
        candidates: np.ndarray,
        query: np.ndarray,
        neighbors: Neighbors,
        max_radius: float,
        k: int,
    ) -> Neighbors:
        """Compute exact distances and merge the candidates within ``max_radius`` into the current top ``k``."""
        self.verified += len(candidates)
        diffs = self._vectors.take(candidates, axis=0)
        diffs -= query
        new_distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
        in_range = new_distances <= max_radius
        ids = np.append(neighbors[0], self._ids[candidates[in_range]])
        distances = np.append(neighbors[1], new_distances[in_range])
        top_k = np.lexsort([ids, distances])[:k]
        return ids[top_k], distances[top_k]

    def _growth(self, collisions: np.ndarray, k: int) -> float:
        """Return the radius multiplier. Collisions grow at most linearly, so it won't overshoot the k-th best vector."""
        rank = max(len(collisions) - k - 1, 0)
        kth_best = np.partition(collisions.astype(np.int32), rank)[rank]
        return min(max(self._min_collisions / max(kth_best, 1), 1.1), 8.0)


def _select_top_k(neighbors: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return neighbors.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda value: holds(F.abs(value) < inf))
    valid_df = df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(embedding, lambda value: value != 0)
    )
    return valid_df.select(
        F.col("vec_id").cast("long"), embedding, F.size(embedding).alias("dimensions")
    ).distinct()


def _count_rows_per_cell(df: DataFrame, cells: Cells) -> list[int]:
    counts = dict(df.groupBy("cell").count().collect())
    return [counts.get(cell, 0) for cell in range(len(cells.centers))]


def _lookup_by_cell(cell_values: list[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, cell_values))})[cell]")


def _assign_block(blocks_per_cell: list[int]) -> Column:
    return F.pmod(
        F.xxhash64("vec_id", "embedding"), _lookup_by_cell(blocks_per_cell)
    ).cast("int")


def _explode_blocks(blocks_per_cell: list[int]) -> Column:
    return F.explode(
        F.when(
            _lookup_by_cell(blocks_per_cell) > 0,
            F.sequence(F.lit(0), _lookup_by_cell(blocks_per_cell) - 1),
        )
    )
