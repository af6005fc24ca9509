"""Tests for SetSketch's theoretical properties and for near-duplicate grouping against an all-pairs baseline."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from callfloor.errors import InputError
from callfloor.llm import near_duplicates
from callfloor.llm.hashing import hash_combine
from callfloor.llm.near_duplicates import (
    NearDuplicateSettings,
    _assign_tiles,
    drop_near_duplicates,
    group_near_duplicates,
)
from callfloor.llm.queries import near_duplicate_groups
from callfloor.llm.set_sketch import SetSketch
from callfloor.llm.words import Terms
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents,
    replace_random_words,
    groups_by_brute_force,
    prose,
    shingle_set,
    with_conflicting_columns,
)
from tests.support import data_dir, make_df, disable_broadcast_joins, values

SKETCH = SetSketch()
TRIALS = 200


def build_trial_sketches(start, stop):
    """Build one sketch per trial from trial-specific hashes of the range ``[start, stop)``."""
    elements = hash_combine(
        hash_combine(np.arange(TRIALS), 1)[:, None], np.arange(start, stop)
    )
    return SKETCH.of_sets(Terms(elements.ravel(), np.full(TRIALS, stop - start)))


def assert_matches_brute_force(groups_df, texts, min_percent):
    component_ids = groups_by_brute_force(texts, min_percent)
    expected = [
        (
            doc_id,
            len(shingle_set(texts[doc_id])),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in texts
    ]
    assert values(groups_df, "doc_id", "n_shingles", "component_id", "kept") == expected
    return component_ids


def test_merged_sketches_equal_sketch_of_union():
    assert (
        SKETCH.merge(build_trial_sketches(0, 3), build_trial_sketches(2, 900))
        == build_trial_sketches(0, 900)
    ).all()
    assert (
        SKETCH.merge(build_trial_sketches(0, 0), build_trial_sketches(0, 1))
        == build_trial_sketches(0, 1)
    ).all()


@pytest.mark.parametrize(
    "size, other_size, shared",
    [(100, 100, 0), (3, 3, 2), (400, 150, 120), (925, 925, 850)],
)
def test_joint_estimate_is_unbiased_with_variance_comparable_to_minhash(
    size, other_size, shared
):
    other_sketches = build_trial_sketches(size - shared, size - shared + other_size)
    comparison = SKETCH.compare(
        build_trial_sketches(0, size),
        other_sketches,
        np.full(TRIALS, size),
        np.full(TRIALS, other_size),
    )
    true_jaccard = shared / (size + other_size - shared)
    assert comparison.similarity().mean() == pytest.approx(true_jaccard, abs=0.01)
    assert (
        comparison.similarity().std()
        <= 1.15 * (true_jaccard * (1 - true_jaccard) / SKETCH.registers) ** 0.5 + 0.01
    )
    assert set(comparison.could_reach(0.85, miss_rate=1e-5)) == {true_jaccard >= 0.85}


def test_groups_match_brute_force_across_blocks_chains_and_exact_threshold(spark):
    edit_chain = [prose(1, 200)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    large_cluster = [
        replace_random_words(prose(2, 150), seed, seed % 4) for seed in range(70)
    ]
    words = [f"w{i}" for i in range(24)]
    boundary_texts = [" ".join(words), " ".join(words[:21]), " ".join(words[4:])]
    short_texts = [
        None,
        None,
        "",
        " \t\n",
        "One two",
        "one\n TWO",
        "two one",
        "É",
        "é",
        "a\u00a0b",
        "a b",
    ]
    short_texts += ["x " * 5, "x " * 99]
    long_texts = [
        prose(3, 60_000),
        prose(3, 58_000),
        prose(3, 2000) + " " + prose(4, 58_000),
    ]
    texts = [
        *edit_chain[::-1],
        *large_cluster,
        *boundary_texts,
        *short_texts,
        *long_texts,
    ]

    with disable_broadcast_joins(spark):
        groups_df = group_near_duplicates(
            make_documents(spark, texts),
            NearDuplicateSettings(min_percent=85, block_size=12),
        )
        component_ids = assert_matches_brute_force(
            groups_df, dict(enumerate(texts)), 85
        )
    original_id, at_threshold_id, below_threshold_id = map(texts.index, boundary_texts)
    assert (
        component_ids[original_id]
        == component_ids[at_threshold_id]
        != component_ids[below_threshold_id]
    )
    assert component_ids[len(edit_chain) - 1] == 0


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    texts = [f"{prose(6, 170)} {prose(seed, 24)}" for seed in range(100, 500)]
    texts.append(replace_random_words(texts[7], 1, 2))
    original_screen = near_duplicates._screen
    screened_row_counts = []

    def count_and_screen(tiles_df, *args):
        screened_row_counts.append(tiles_df.count())
        return original_screen(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_screen", count_and_screen)
    settings = NearDuplicateSettings(min_percent=85, block_size=10)
    groups_df = group_near_duplicates(make_documents(spark, texts), settings)
    assert assert_matches_brute_force(groups_df, dict(enumerate(texts)), 85)[400] == 7
    # Tiling the skewed buckets would produce several rows per document and band.
    assert (
        sum(screened_row_counts)
        < len(texts) * (SKETCH.registers // settings.band_size) / 2
    )


def test_comparison_count_is_roughly_linear_for_20000_near_duplicates(
    spark, monkeypatch
):
    base_text = prose(7, 120)
    original_screen = near_duplicates._screen
    pair_counts = []

    def screen_and_count(*args):
        candidates_df = original_screen(*args)
        pair_counts.append(
            candidates_df.selectExpr("coalesce(sum(size(partners)), 0)").first()[0]
        )
        assert sum(pair_counts) < 30_000
        return candidates_df

    monkeypatch.setattr(near_duplicates, "_screen", screen_and_count)
    groups_df = group_near_duplicates(
        make_documents(
            spark, [replace_random_words(base_text, seed, 1) for seed in range(20_000)]
        )
    )
    assert values(groups_df.groupBy("component_id").count()) == [(0, 20_000)]
    assert pair_counts[0] > 19_900


def test_tiles_are_bounded_and_skip_pairs_within_largest_component(spark):
    labels = {doc_id: doc_id if doc_id < 25 else -1 for doc_id in range(1000)}
    schema = "bucket bigint, band int, doc_id bigint, label bigint, n_shingles bigint"
    tiles = {}
    for row in _assign_tiles(
        make_df(spark, schema, [(7, 0, *entry, 10) for entry in labels.items()]), 20
    ).collect():
        tiles.setdefault(row.tile, []).append(row)
    pair_counts = Counter(
        frozenset([left.doc_id, right.doc_id])
        for rows in tiles.values()
        for left, right in combinations(rows, 2)
        if left.side == -right.side and left.label != right.label
    )
    assert pair_counts == Counter(
        frozenset(pair)
        for pair in combinations(labels, 2)
        if labels[pair[0]] != labels[pair[1]]
    )
    assert max(map(len, tiles.values())) <= 60 and sum(
        map(len, tiles.values())
    ) < 4 * len(labels)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(5, 100)
    rows = [
        (3, text),
        (3, text),
        (9, replace_random_words(text, 1, 1)),
        (4, "a"),
        (5, None),
        (None, "a"),
        (7, "b"),
        (7, text),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows).select("text", "doc_id"),
        "kept",
        "n_rows",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, "a"),
        (3, text),
        (4, "a"),
        (5, None),
    ]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_duplicate_id_keeps_matched_text_regardless_of_row_order(spark):
    text = prose(1, 200)
    versions = [
        (1, None, "a"),
        *[(1, prose(seed, 20), "a") for seed in range(2, 300)],
        (1, text, "b"),
        (1, text, "c"),
    ]
    rows = [
        *versions,
        (1, "", "a"),
        (2, replace_random_words(text, 1, 1), "a"),
        (3, text, "a"),
    ]
    forward, backward = (
        values(drop_near_duplicates(make_df(spark, DOCUMENTS_SCHEMA, ordered_rows)))
        for ordered_rows in (rows, rows[::-1])
    )
    assert [row[:2] for row in forward] == [(1, text)]
    assert forward == backward


def test_sample_corpus_groups_match_brute_force(spark):
    texts = dict(
        values(
            spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet"),
            "doc_id",
            "text",
        )
    )
    component_ids = assert_matches_brute_force(
        near_duplicate_groups(spark, data_dir("sf0.001")), texts, 85
    )
    assert len(set(component_ids.values())) < len(texts)


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert group_near_duplicates(make_documents(spark, [])).isEmpty()
    with pytest.raises(InputError):
        NearDuplicateSettings(min_percent=0)
