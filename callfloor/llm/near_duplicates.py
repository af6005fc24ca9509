"""Near-duplicate detection using LSH banding of SetSketch registers, a likelihood test and exact Jaccard checks."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from callfloor.errors import InputError
from callfloor.llm.frames import restore_input_columns, filter_by_id, nest_input_columns
from callfloor.llm.set_sketch import SetSketch
from callfloor.llm.tasks import to_binary_rows, map_texts, encode_utf8
from callfloor.llm.words import shingles
from callfloor.operators.core.graphs import connected_components
from callfloor.operators.core.joins import SALTS, join_salted, salted, salt_bitmask
from callfloor.sources.scratch import stage_table

_REQUESTS = pa.schema(
    {
        "tile": pa.int64(),
        "doc_id": pa.int64(),
        "label": pa.int64(),
        "partners": pa.list_(pa.int64()),
    }
)
_LINKS = pa.schema({"node": pa.int64(), "target": pa.int64()})
_PAIRS_AT_ONCE = 8192
_SHINGLES_PER_PLACE = 2048


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for matching documents by the Jaccard similarity of their ``shingle_words``-word shingle sets.

    Pairs match at ``min_percent`` similarity or higher. LSH banding and the likelihood test each have a false
    negative rate of at most ``miss_rate`` at the threshold, and a much lower one above it. Each task compares
    two blocks of about ``block_size`` documents, or fewer if the documents are long.
    """

    min_percent: int = 80
    shingle_words: int = 5
    miss_rate: float = 1e-5
    block_size: int = 512
    sketch: SetSketch = SetSketch()

    def __post_init__(self) -> None:
        if not (
            0 < self.min_percent <= 100
            and self.shingle_words > 0
            and 0 < self.miss_rate < 1 <= self.block_size
        ):
            raise InputError(f"these settings are out of range: {self}")

    @property
    def band_size(self) -> int:
        """Number of registers per LSH band, all of which must match for a pair to become a candidate."""
        return self.sketch.band_size(self.min_percent / 100, self.miss_rate)


def group_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``n_shingles``, ``component_id`` (the component's lowest id), ``kept`` and ``n_rows`` per ``doc_id``.

    Identical shingle sets are merged first. Each remaining document is then compared with its pivot, the most
    representative document it shares a band with, which resolves all near duplicates of a pivot in linear time.
    An exact similarity bound prunes many documents that only share a long passage, also in linear time. Finally,
    documents that share a band but are not yet connected are compared in bounded tiles, so no bucket is capped.

    A text shorter than one shingle counts as a single shingle. Null texts and texts without words have no shingles
    and never match. Long texts are not truncated. Rows with the same id are treated as one document, using the
    largest shingle set; ``n_rows`` counts them. Rows with a null id cannot be referenced and are excluded. Other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), encode_utf8("text").alias("text")
    ).where("doc_id IS NOT NULL")
    sketches = stage_table(_build_sketches(texts, settings))
    texts = _deduplicate_by_id(
        texts, sketches.where("n_rows > 1").select("doc_id"), settings
    )
    exact_edges = stage_table(_link_identical_sets(sketches))
    distinct_sketches = filter_by_id(
        sketches.where("n_shingles > 0"),
        exact_edges.selectExpr("node AS doc_id"),
        "left_anti",
    )
    members = stage_table(_find_candidate_buckets(distinct_sketches, settings))

    def find_candidates(labelled_members: DataFrame) -> DataFrame:
        return _screen(
            _assign_tiles(labelled_members, settings.block_size), sketches, settings
        )

    # Non-pivot documents share a label only to avoid comparing them with each other. Each needs its own edge.
    pivot_edges = _verify(
        find_candidates(_rebucket_by_pivot(members)).withColumn(
            "label", F.col("doc_id")
        ),
        texts,
        settings,
    )
    members_with_pivot = members.join(
        pivot_edges.selectExpr("node AS doc_id", "target"), "doc_id", "left"
    )
    labelled_members = members_with_pivot.select(
        "bucket",
        "band",
        "doc_id",
        "n_shingles",
        F.coalesce("target", "doc_id").alias("label"),
    )
    remaining_edges = _verify(
        find_candidates(_drop_isolated_documents(labelled_members, texts, settings)),
        texts,
        settings,
    )

    components = connected_components(
        exact_edges.unionByName(pivot_edges).unionByName(remaining_edges)
    )
    return sketches.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "component IS NULL AS kept",
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep one row, with all columns, per :func:`group_near_duplicates` cluster. Rows with a null id are retained.

    If a retained id has several rows, the one used for matching is kept, so the matched text is never lost.
    """
    duplicates = stage_table(
        group_near_duplicates(docs, settings).where("NOT kept OR n_rows > 1")
    )
    retained_docs = filter_by_id(
        docs, duplicates.where("NOT kept").select("doc_id"), "left_anti"
    )
    return _deduplicate_by_id(
        retained_docs, duplicates.where("kept").select("doc_id"), settings
    )


def _deduplicate_by_id(
    rows: DataFrame, duplicate_ids: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Keep the row with the largest shingle set per duplicate id. Aggregates map-side first; content breaks ties."""
    if duplicate_ids.isEmpty():
        return rows
    duplicate_rows = nest_input_columns(
        filter_by_id(rows, duplicate_ids, "left_semi"),
        id=F.col("doc_id"),
        summary=_sketch_column(settings),
    )
    largest_row = F.max_by(
        "original", F.struct("summary", F.xxhash64(F.to_json("original")))
    )
    deduplicated_rows = stage_table(
        duplicate_rows.groupBy("id").agg(largest_row.alias("original"))
    )
    return filter_by_id(rows, duplicate_ids, "left_anti").union(
        restore_input_columns(deduplicated_rows)
    )


def _sketch_column(settings: NearDuplicateSettings) -> Column:
    def sketch_batch(batch: Sequence[bytes]) -> pa.Array:
        shingle_sets = shingles(batch, settings.shingle_words).distinct()
        digests = pa.array(
            [_digest(shingle_hashes) for shingle_hashes in shingle_sets.per_text()],
            pa.binary(),
        )
        fields = {
            "n_shingles": shingle_sets.counts,
            "digest": digests,
            "registers": to_binary_rows(settings.sketch.of_sets(shingle_sets)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return map_texts(
        "text", sketch_batch, "n_shingles long, digest binary, registers binary"
    )


def _build_sketches(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    return (
        texts.select("doc_id", _sketch_column(settings).alias("summary"))
        .groupBy("doc_id")
        .agg(F.max("summary").alias("summary"), F.count("*").alias("n_rows"))
        .select("doc_id", "summary.*", "n_rows")
    )


def _digest(shingle_hashes: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingle_hashes)


def _link_identical_sets(sketches: DataFrame) -> DataFrame:
    digests = salted(
        sketches.where("n_shingles > 0").select("doc_id", "digest"), "doc_id"
    )
    canonical_ids = digests.groupBy("digest").agg(
        F.min("doc_id").alias("target"), F.count("*").alias("copies"), salt_bitmask()
    )
    duplicates = join_salted(
        digests, canonical_ids.where("copies > 1"), ["digest"], "inner"
    )
    return duplicates.where("doc_id > target").selectExpr("doc_id AS node", "target")


def _find_candidate_buckets(
    sketches: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return one row per document and band whose LSH bucket contains at least one other document.

    ``rank`` is highest for the most representative document, meaning the one with the most bucket collisions.
    """
    band_size = settings.band_size
    band_starts = range(1, settings.sketch.registers - band_size + 2, band_size)
    buckets = F.array(
        *[
            F.xxhash64(F.lit(start), F.substring("registers", start, band_size))
            for start in band_starts
        ]
    )
    doc_bands = salted(
        sketches.select(
            "doc_id", "n_shingles", F.posexplode(buckets).alias("band", "bucket")
        ),
        "doc_id",
    )
    shared_buckets = (
        doc_bands.groupBy("bucket")
        .agg(F.count("*").alias("size"), salt_bitmask())
        .where("size > 1")
    )
    neighbor_count = F.sum(F.col("size") - 1).over(Window.partitionBy("doc_id"))
    rank = F.struct(neighbor_count.alias("neighbors"), "doc_id", "n_shingles")
    members = join_salted(doc_bands, shared_buckets, ["bucket"], "inner")
    return members.select("bucket", "band", "doc_id", "n_shingles", rank.alias("rank"))


def _rebucket_by_pivot(members: DataFrame) -> DataFrame:
    """Rebucket each document (label 1) with its pivot (label 0), which is its highest-ranked neighbor."""
    members = salted(members, "doc_id")
    bucket_pivots = members.groupBy("bucket").agg(
        F.max("rank").alias("pivot"), salt_bitmask()
    )
    per_document = join_salted(members, bucket_pivots, ["bucket"], "inner").groupBy(
        "doc_id", "n_shingles"
    )
    assignments = stage_table(
        per_document.agg(F.max("pivot").alias("pivot")).where("doc_id <> pivot.doc_id")
    )
    pivots = assignments.selectExpr(
        "pivot.doc_id AS bucket", "pivot.doc_id", "pivot.n_shingles", "0L AS label"
    )
    rebucketed = pivots.distinct().union(
        assignments.selectExpr("pivot.doc_id", "doc_id", "n_shingles", "1L")
    )
    return rebucketed.withColumn("band", F.lit(0))


def _drop_isolated_documents(
    members: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """In buckets with more than ``block_size`` labels, prune documents that cannot match any other member.

    A shingle unique to one document across these buckets cannot be in any intersection. A document is pruned if
    sharing all its other shingles would still miss the threshold, even against the bucket's smallest set.
    """
    members = salted(members, "doc_id")
    label_count = F.count_if(F.col("label") == F.col("doc_id"))
    min_shingles = F.min("n_shingles")
    bucket_stats = members.groupBy("bucket").agg(
        label_count.alias("labels"), min_shingles.alias("smallest"), salt_bitmask()
    )
    oversized_buckets = stage_table(
        bucket_stats.where(F.col("labels") > settings.block_size)
    )
    if oversized_buckets.isEmpty():
        return members

    def hash_shingles(batch: Sequence[bytes]) -> pa.Array:
        shingle_sets = shingles(batch, settings.shingle_words).distinct()
        return pa.ListArray.from_arrays(
            np.append(0, shingle_sets.counts.cumsum()),
            shingle_sets.hashes.view(np.int64),
        )

    members_with_stats = join_salted(members, oversized_buckets, ["bucket"])
    ids_to_check = stage_table(
        members_with_stats.where("smallest IS NOT NULL").select("doc_id").distinct()
    )
    unique_shingle_counts = (
        filter_by_id(texts, ids_to_check, "left_semi")
        .select(
            "doc_id",
            F.explode(map_texts("text", hash_shingles, "array<long>")).alias("shingle"),
        )
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .groupBy("doc_id")
        .agg(F.count_if(F.col("holders") == 1).alias("own"))
    )
    max_intersection = F.col("n_shingles") - F.coalesce("own", F.lit(0))
    min_union = (
        F.col("n_shingles")
        + F.greatest("smallest", max_intersection)
        - max_intersection
    )
    can_match = F.col("smallest").isNull() | (
        100 * max_intersection >= settings.min_percent * min_union
    )
    return stage_table(
        members_with_stats.join(unique_shingle_counts, "doc_id", "left").where(
            can_match
        )
    )


def _assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Assign each bucket's members to tiles so that every pair with different labels is compared in exactly one.

    Buckets larger than one block are split into separate blocks for the ``core`` (the largest label) and the rest.
    A tile is a pair of blocks, at most one of which is a core block. Longer documents use more block capacity.
    """
    members = salted(
        members.select("bucket", "band", "doc_id", "label", "n_shingles"), "doc_id"
    )
    weighted_size = F.sum(1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_PLACE))
    largest_label = F.max(F.struct("places", "label"))
    core_size = F.when(F.col("places") > block_size, F.col("largest.places")).otherwise(
        0
    )
    bucket_layouts = (
        members.groupBy("bucket", "label")
        .agg(weighted_size.alias("places"), salt_bitmask())
        .groupBy("bucket")
        .agg(
            F.sum("places").alias("places"),
            largest_label.alias("largest"),
            F.bit_or(SALTS).alias(SALTS),
        )
        .where("largest.places < places")
        .select(
            "bucket",
            SALTS,
            F.when(core_size > 0, F.col("largest.label")).alias("core"),
            F.ceil(core_size / block_size).alias("core_blocks"),
            F.ceil((F.col("places") - core_size) / block_size).alias("rest_blocks"),
        )
    )

    def hash_to_block(block_count_col: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), block_count_col)

    in_core = F.col("label").eqNullSafe(F.col("core"))
    rest_blocks = F.col("rest_blocks")
    block_id = F.when(in_core, rest_blocks + hash_to_block("core_blocks")).otherwise(
        hash_to_block("rest_blocks")
    )
    num_paired_blocks = rest_blocks + F.when(in_core, 0).otherwise(F.col("core_blocks"))
    tile_id = F.xxhash64(
        "bucket", F.least("block", "meets"), F.greatest("block", "meets")
    )
    return (
        join_salted(members, bucket_layouts, ["bucket"], "inner")
        .withColumns(
            {
                "block": block_id,
                "meets": F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)),
            }
        )
        .select(
            tile_id.alias("tile"),
            F.signum(F.col("block") - F.col("meets")).alias("side"),
            "band",
            "doc_id",
            "label",
        )
    )


def _screen(
    tiles: DataFrame, sketches: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return each tile's documents that need exact verification, with the ``partners`` that pass the sketch filter.

    Each pair is evaluated only in its first matching band.
    """
    band_size = settings.band_size

    def screen_tile(tile: pa.Table) -> pa.Table:
        doc_ids, labels, sizes, sides = (
            tile[name].to_numpy() for name in ("doc_id", "label", "n_shingles", "side")
        )
        registers = np.frombuffer(
            b"".join(tile["registers"].to_pylist()), np.uint8
        ).reshape(len(tile), -1)
        is_candidate = (labels[:, None] > labels) & (sides[:, None] == -sides)
        is_candidate &= 100 * np.minimum.outer(
            sizes, sizes
        ) >= settings.min_percent * np.maximum.outer(sizes, sizes)
        earlier_bands = (
            registers[:, : tile["band"][0].as_py() * band_size]
            .copy()
            .view(f"V{band_size}")
        )
        for band_values in earlier_bands.T:
            if not is_candidate.any():
                break
            codes = np.unique(band_values, return_inverse=True)[1]
            is_candidate &= codes[:, None] != codes
        pairs = np.argwhere(is_candidate)
        for start in range(0, len(pairs), _PAIRS_AT_ONCE):
            left, right = pairs[start : start + _PAIRS_AT_ONCE].T
            comparison = settings.sketch.compare(
                registers[left], registers[right], sizes[left], sizes[right]
            )
            is_candidate[left, right] = comparison.could_reach(
                settings.min_percent / 100, settings.miss_rate
            )
        candidate_rows = np.flatnonzero(
            is_candidate.any(axis=0) | is_candidate.any(axis=1)
        )
        candidate_ids = [doc_ids[is_candidate[row]] for row in candidate_rows]
        return pa.table(
            [
                tile["tile"].to_numpy()[candidate_rows],
                doc_ids[candidate_rows],
                labels[candidate_rows],
                candidate_ids,
            ],
            _REQUESTS,
        )

    tiles_with_sketches = tiles.join(
        sketches.select("doc_id", "n_shingles", "registers"), "doc_id"
    )
    return stage_table(
        tiles_with_sketches.groupBy("tile").applyInArrow(
            screen_tile, from_arrow_schema(_REQUESTS)
        )
    )


def _verify(
    candidates: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return edges for candidate pairs that pass the exact Jaccard check, skipping labels already connected in a tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        doc_ids = tile["doc_id"].to_pylist()
        labels = dict(zip(doc_ids, tile["label"].to_pylist()))
        shingle_sets = dict(
            zip(
                doc_ids,
                shingles(tile["text"].to_pylist(), settings.shingle_words)
                .distinct()
                .per_text(),
            )
        )
        components = {label: {label} for label in labels.values()}
        edges = []
        for doc_id, candidate_ids in sorted(zip(doc_ids, tile["partners"].to_pylist())):
            for candidate_id in sorted(candidate_ids):
                component = components[labels[doc_id]]
                other_component = components[labels[candidate_id]]
                if component is not other_component and _meets_jaccard_threshold(
                    shingle_sets[doc_id],
                    shingle_sets[candidate_id],
                    settings.min_percent,
                ):
                    edges.append({"node": doc_id, "target": candidate_id})
                    smaller, larger = sorted([component, other_component], key=len)
                    larger |= smaller
                    components.update(dict.fromkeys(smaller, larger))
        return pa.Table.from_pylist(edges, _LINKS)

    candidate_texts = filter_by_id(
        texts, candidates.select("doc_id").distinct(), "left_semi"
    )
    tiles = candidate_texts.join(candidates, "doc_id").groupBy("tile")
    return stage_table(tiles.applyInArrow(verify_tile, from_arrow_schema(_LINKS)))


def _meets_jaccard_threshold(
    first: np.ndarray, second: np.ndarray, min_percent: int
) -> bool:
    intersection_size = np.count_nonzero(
        first.take(first.searchsorted(second), mode="clip") == second
    )
    return 100 * intersection_size >= min_percent * (
        len(first) + len(second) - intersection_size
    )
