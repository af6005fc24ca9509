"""Tests comparing collision-counting nearest neighbor search with brute-force search."""

from math import inf, nan

import numpy as np
import pytest

from callfloor.llm.neighbors import (
    CollisionIndex,
    CollisionSettings,
    VectorBlocks,
    nearest_neighbors,
)
from callfloor.llm.queries import embedding_neighbors
from callfloor.llm.vector_cells import Cells
from tests.llm.corpus import with_conflicting_columns
from tests.support import data_dir, make_df, values

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(neighbors_df, vectors, query_ids):
    """Validate ranks and scores, and return recall@10."""
    rows = values(neighbors_df, "query_id", "rank", "vec_id", "score")
    hits = 0
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 11)
    ]
    for i, query_id in enumerate(query_ids):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        *_, ids, scores = zip(*rows[10 * i : 10 * i + 10])
        assert (
            list(scores)
            == sorted(scores)
            == pytest.approx(distances[list(ids)], rel=1e-12)
        )
        hits += len(set(ids) & set(np.argsort(distances)[1:11]))
    return hits / len(rows)


def test_recall_across_vector_and_query_blocks(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 24))
    vectors_df = make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    settings = CollisionSettings(block_rows=1000, block_queries=25)
    neighbors_df = nearest_neighbors(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), 10, settings
    )
    assert compute_recall(neighbors_df, vectors, range(0, 3000, 50)) >= 0.97


@pytest.mark.parametrize("scale", [1e-12, 1.0, 1e12])
def test_index_verifies_few_candidates_at_any_vector_scale(scale):
    rng = np.random.default_rng(2)
    vectors = scale * (
        np.repeat(rng.normal(size=(50, 32)), 80, axis=0)
        + 0.3 * rng.normal(size=(4000, 32))
        + 100
    )
    index = CollisionIndex(np.arange(4000), vectors, CollisionSettings())
    hits = 0
    query_ids = np.arange(0, 4000, 100)
    for query_id, (ids, _) in zip(
        query_ids, index.search(vectors[query_ids], query_ids, np.full(40, inf), 10)
    ):
        true_neighbor_ids = np.argsort(
            np.linalg.norm(vectors - vectors[query_id], axis=1)
        )[1:11]
        hits += len(set(ids) & set(true_neighbor_ids))
    assert hits >= 0.95 * 400 and index.verified < 0.03 * 40 * 4000


def test_queries_probe_few_blocks_for_clustered_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(40, 16)), 100, axis=0) + 0.05 * rng.normal(
        size=(4000, 16)
    )
    vectors_df = make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    settings = CollisionSettings(block_rows=200)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    neighbors_df = nearest_neighbors(vectors_df, queries_df, 10, settings)
    assert compute_recall(neighbors_df, vectors, range(0, 4000, 50)) >= 0.97

    blocks = VectorBlocks.build(vectors_df, settings)
    radii_df = neighbors_df.filter("rank = 10").selectExpr(
        "query_id AS vec_id", "score AS radius"
    )
    probes_df = blocks.further_visits(blocks.place(queries_df).join(radii_df, "vec_id"))
    assert (
        blocks.vectors.count() == 4000
        and sum(blocks.per_cell) >= 15
        and probes_df.count() <= 2 * 80
    )


@pytest.mark.parametrize("radius", [0.0, 0.3, 1.0, inf])
def test_cell_pruning_keeps_all_vectors_within_radius(radius):
    rng = np.random.default_rng(4)
    cells = Cells(rng.normal(size=(30, 3)))
    vectors = rng.normal(size=(2000, 3))
    cell_ids = np.linalg.norm(vectors[:, None] - cells.centers, axis=2).argmin(axis=1)
    for query in vectors[:200]:
        assert set(cell_ids[np.linalg.norm(vectors - query, axis=1) <= radius]) <= set(
            cells.within(query, radius)
        )


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, [(vec_id, [1.0, 2.0]) for vec_id in range(500, 0, -1)]
    )
    neighbors_df = nearest_neighbors(
        vectors_df,
        vectors_df.filter("vec_id = 2"),
        3,
        CollisionSettings(block_rows=100),
    )
    assert values(neighbors_df) == [(2, 1, 1, 0.0), (2, 2, 3, 0.0), (2, 3, 4, 0.0)]


@pytest.mark.parametrize(
    "settings", [CollisionSettings(), CollisionSettings(block_rows=2)]
)
def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, settings
):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [1.0, -inf]]
    valid_vector_rows = [
        (10, [3.0, 0.0]),
        (11, [0.0, 4.0]),
        (11, [0.0, 4.0]),
        (12, [3.0, 1e30]),
        (13, [1.0]),
        (None, [3.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(
            spark, VECTORS_SCHEMA, [*enumerate(invalid_vectors), *valid_vector_rows]
        )
    )
    neighbors_df = nearest_neighbors(
        vectors_df, vectors_df.filter("vec_id NOT IN (11, 12)"), 10, settings
    )
    assert values(neighbors_df) == [(10, 1, 11, 5.0), (10, 2, 12, 1e30)]
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    assert nearest_neighbors(vectors_df, empty_df, 10, settings).isEmpty()
    assert nearest_neighbors(empty_df, vectors_df, 10, settings).isEmpty()


def test_recall_on_sample_embeddings(spark):
    embeddings_df = spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet")
    vectors = np.array(values(embeddings_df, "embedding", order="vec_id"))
    assert (
        compute_recall(
            embedding_neighbors(spark, data_dir("sf0.1")),
            vectors,
            range(0, len(vectors), 100),
        )
        >= 0.95
    )
