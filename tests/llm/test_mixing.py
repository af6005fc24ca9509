"""Tests comparing budgets with hand-computed values and document selection with a sequential scan of each leaf."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from callfloor.errors import InputError
from callfloor.llm.mixing import MixtureLevel, allocate_budget, mix_sources, word_count
from callfloor.llm.queries import LANGUAGE_WEIGHTS, mixed_documents
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents,
    physical_plan,
    with_conflicting_columns,
)
from tests.support import data_dir, make_df, values

MIXTURE_LEVELS = [
    MixtureLevel("lang", {"en": 3, "de": 1, "fr": 0}),
    MixtureLevel("source", {"wiki": 2}),
]


@pytest.mark.parametrize(
    "supplies, max_epochs, budgets",
    [
        ((999, 999, 999), 1, (600, 300, 300)),
        ((100, 999, 999), 1, (100, 800, 300)),
        ((100, 200, 999), 1, (100, 200, 900)),
        ((100, 200, 999), 2.5, (250, 500, 450)),
        ((100, 200, 300), 1, (100, 200, 300)),
    ],
    ids=[
        "plenty",
        "a sibling fills in",
        "another branch fills in",
        "epochs",
        "too little",
    ],
)
def test_reallocates_shortfall_to_siblings_before_other_branches(
    spark, supplies, max_epochs, budgets
):
    paths = [["en", "wiki"], ["en", None], ["de", "wiki"]]
    rows = [*zip(paths, supplies), (["fr", "wiki"], 999), (["es", "wiki"], 0)]
    allocation_df = allocate_budget(
        make_df(spark, "path array<string>, supply bigint", rows),
        MIXTURE_LEVELS,
        1200,
        max_epochs,
    )
    assert {tuple(row.path): row.budget for row in allocation_df.collect()} == dict(
        zip(map(tuple, paths), budgets)
    )


@pytest.mark.parametrize("seed", range(3))
def test_budgets_match_token_by_token_allocation(spark, seed):
    rng = random.Random(seed)
    allocated_tokens = Counter()
    paths = [
        (lang, source)
        for lang in ("en", "de", "es")
        for source in ("wiki", "web", "news")
    ]
    supplies = {path: rng.choice([30, 300, 3000]) for path in paths}
    budget = sum(supplies.values()) // 2
    for _ in range(budget):
        node = ()
        for depth, level in enumerate(MIXTURE_LEVELS):
            children = [
                path[: depth + 1]
                for path in paths
                if path[:depth] == node and allocated_tokens[path] < supplies[path]
            ]
            node = min(
                children,
                key=lambda child: (allocated_tokens[child] + 0.5)
                / level.weights.get(child[-1], 1),
            )
            allocated_tokens[node] += 1
    allocation_df = allocate_budget(
        make_df(spark, "path array<string>, supply bigint", supplies.items()),
        MIXTURE_LEVELS,
        budget,
        1,
    )
    expected = {path: allocated_tokens[path] for path in paths}
    assert {
        tuple(row.path): row.budget for row in allocation_df.collect()
    } == pytest.approx(expected, abs=2)


@pytest.mark.usefixtures("either_join")
def test_each_leaf_yields_full_epochs_then_a_prefix_in_seeded_order(spark, monkeypatch):
    monkeypatch.setattr("callfloor.llm.mixing._SLICE_BITS", 3)
    rng = random.Random(3)
    leaves = (
        [("en", "web")] * 600
        + [("en", "wiki")] * 150
        + [("de", "web")] * 20
        + [(None, None)] * 90
    )
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, "", *leaf, rng.choice([0, 5, 20, 200])) for n, leaf in enumerate(leaves)],
    )
    supply_df = docs_df.groupBy(F.array("lang", "source").alias("path")).agg(
        F.sum("n_chars").alias("supply")
    )

    sort_keys = [
        F.xxhash64(F.lit(7), F.lit(epoch).cast("long"), F.xxhash64("doc_id", "text"))
        for epoch in range(4)
    ]
    rows, expected = docs_df.withColumn("places", F.array(*sort_keys)).collect(), []
    for path, supply, budget in allocate_budget(
        supply_df, MIXTURE_LEVELS, 50_000, 3
    ).collect():
        leaf_rows = [row for row in rows if [row.lang, row.source] == path]
        for epoch in range(-(-budget // supply)):
            tokens_read = epoch * supply
            for row in sorted(leaf_rows, key=lambda row: row.places[epoch]):
                expected += [(row.doc_id, epoch)] * (
                    tokens_read + row.n_chars / 2 <= budget
                )
                tokens_read += row.n_chars

    mixed_df = mix_sources(
        docs_df.repartition(5),
        MIXTURE_LEVELS,
        "n_chars",
        budget=50_000,
        max_epochs=3,
        seed=7,
    )
    assert values(mixed_df, "doc_id", "epoch") == sorted(expected)
    assert {epoch for _, epoch in expected} == {0, 1, 2}


def test_mixing_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", "en"),
        (1, "a b", "en"),
        (None, None, "en"),
        (2, "", "en"),
        (3, "x " * 200_000),
        (4, "c", "fr"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows), "epoch")
    mixed_df = mix_sources(
        docs_df, MIXTURE_LEVELS, word_count("text"), budget_share=5, max_epochs=2
    )
    expected_per_epoch = [(None, 0), (1, 2), (1, 2), (2, 0), (3, 200_000)]
    assert values(mixed_df, "epoch", "doc_id", "n_tokens") == [
        (epoch, *row) for epoch in (0, 1) for row in expected_per_epoch
    ]
    assert_conflicting_columns_preserved(mixed_df)
    assert mix_sources(
        make_documents(spark, []), [MixtureLevel("source")], word_count("text")
    ).isEmpty()


def test_rejects_invalid_weights():
    for weight in (-1, float("nan"), float("inf")):
        with pytest.raises(InputError):
            MixtureLevel("lang", {"en": weight})


def test_sample_corpus_mix_matches_language_weights_without_shuffle(spark):
    mixed_df = mixed_documents(spark, data_dir("sf0.01"))
    tokens_by_lang = Counter()
    assert "hashpartitioning" not in physical_plan(mixed_df)
    for lang, n_tokens in values(mixed_df, "lang", "n_tokens"):
        tokens_by_lang[lang] += n_tokens
    assert {
        lang: count / tokens_by_lang.total() for lang, count in tokens_by_lang.items()
    } == pytest.approx(LANGUAGE_WEIGHTS, abs=0.04)
