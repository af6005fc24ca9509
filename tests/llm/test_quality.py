"""Test importance weights, the Gumbel top-k sampling distribution, and selection against held-out labels."""

import re
from collections import Counter
from itertools import pairwise
from math import log
from struct import pack

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from callfloor.llm.quality import (
    ImportanceModel,
    sample_size_by_perplexity,
    resample,
    sample_size_by_fraction,
)
from callfloor.llm.queries import document_quality
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import data_dir, make_df, values


def junk(seed):
    """Generate low-quality text by corrupting synthetic prose."""
    corrupt = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} |",
        lambda word: f"{word} " * 9,
    ][seed % 3]
    return " ".join(map(corrupt, prose(seed, 80).split()))


def test_log_weights_are_sums_of_smoothed_log_frequency_ratios(spark):
    raw_df = make_documents(spark, ["a"] * 30 + ["B"] * 10)
    model = ImportanceModel.fit(raw_df, make_documents(spark, ["a"] * 20), prior=2.0)
    # A one-word text has four features: its word and its word shape, each as a unigram and a truncated bigram.
    expected = [
        ("B", pytest.approx(4 * log(2 / 12), abs=1e-5), 4),
        ("a", pytest.approx(4 * log(42 / 32), abs=1e-5), 4),
    ]
    scores_df = raw_df.select("text", model.weigh("text").alias("score")).select(
        "text", "score.*"
    )
    assert values(scores_df.distinct()) == expected


def reference_ngrams(text):
    words = text.split()
    patterns = [
        re.sub("[A-Z]", "A", re.sub("[a-z]", "a", word[:2] + word[-1]))
        for word in words
    ]
    shapes = [
        (pattern, word == prev_word)
        for pattern, word, prev_word in zip(patterns, words, [None, *words])
    ]
    return [*words, *pairwise(words), *shapes, *pairwise(shapes)]


def test_quality_report_matches_reference_implementation(spark, tmp_path):
    # The vocabulary is small enough to avoid hash bucket collisions between n-grams.
    rng = np.random.default_rng(1)
    vocabulary = ["good", "fine", "BUY!!"]
    texts = [
        " ".join(rng.choice(vocabulary[: 2 + i % 2], 2 + i % 9)) for i in range(300)
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = make_df(
        spark, "doc_id long, quality int", [(i, 1 - i % 2) for i in range(99)]
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    raw_counts, target_counts = (
        Counter(ngram for text in corpus for ngram in reference_ngrams(text))
        for corpus in (texts, texts[:99:2])
    )
    log_ratios = {
        ngram: log(
            (target_counts[ngram] + 10)
            / (raw_counts[ngram] * target_counts.total() / raw_counts.total() + 10)
        )
        for ngram in raw_counts
    }
    log_weights = [sum(map(log_ratios.get, reference_ngrams(text))) for text in texts]
    sampling_keys = []
    for doc_id, (text, log_weight) in enumerate(zip(texts, log_weights)):
        hash_value = 42
        for field_bytes in (pack("<i", 0), pack("<q", doc_id), text.encode()):
            hash_value = xxhash.xxh64_intdigest(field_bytes, hash_value)
        sampling_keys.append(log_weight - log(-log(((hash_value >> 12) + 0.5) / 2**52)))
    sample_size = sum(
        log_weight >= -log(1.1) * len(reference_ngrams(text))
        for text, log_weight in zip(texts, log_weights)
    )

    quality_df = document_quality(spark, str(tmp_path))
    assert 150 < sample_size < 250 and values(
        quality_df, "sampling_key", order="doc_id"
    ) == pytest.approx(sampling_keys, abs=1e-4)
    assert values(quality_df, "kept", order="doc_id") == [
        key >= sorted(sampling_keys)[-sample_size] for key in sampling_keys
    ]


def test_resample_follows_weights_and_selects_top_k_keys(spark):
    model = ImportanceModel(np.full(8, round(log(3) / 2 * 2**20)))
    resampled_df = resample(
        make_documents(spark, ["a", "a b"] * 5000), model, size=400, seed=1
    )
    rows = values(resampled_df, "sampling_key", "selected", "text")
    assert [selected for _, selected, _ in rows] == [False] * 9600 + [True] * 400
    assert sum(text == "a b" for *_, text in rows[-400:]) == pytest.approx(300, abs=30)


def test_keeps_unseen_prose_and_rejects_junk_even_at_end_of_long_text(spark):
    clean_texts = [prose(seed, 5 + seed) for seed in range(300)]
    junk_texts = [
        *map(junk, range(40)),
        " ".join([prose(1, 2000), *map(junk, range(100, 200))]),
    ]
    docs_df = make_documents(spark, clean_texts + junk_texts)
    model = ImportanceModel.fit(docs_df, make_documents(spark, clean_texts[::3]))
    assert values(
        resample(docs_df, model, sample_size_by_perplexity()).filter("selected"),
        "doc_id",
    ) == list(range(300))


def test_clean_corpus_is_fully_retained(spark):
    docs_df = make_documents(spark, [prose(seed, 60) for seed in range(200)])
    model = ImportanceModel.fit(docs_df, docs_df.filter("doc_id < 50"))
    assert (
        resample(docs_df, model, sample_size_by_fraction(0.25))
        .filter("selected")
        .count()
        == 50
    )
    assert (
        resample(docs_df, model, sample_size_by_perplexity())
        .filter("NOT selected")
        .isEmpty()
    )


def test_handles_edge_case_rows_and_empty_tables(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (None, "a"), (None, "a")]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "selected", "ngrams"
    )
    empty_df = make_documents(spark, [])
    empty_target_model = ImportanceModel.fit(docs_df, empty_df)
    resampled_df = resample(docs_df, empty_target_model, size=1)
    expected = [
        (None, 0, True),
        (None, 0, True),
        (1, 0, False),
        (2, 0, False),
        (3, 0, False),
    ]
    assert values(resampled_df, "doc_id", "log_weight", "selected") == expected
    assert_conflicting_columns_preserved(resampled_df)
    assert resample(docs_df, empty_target_model, size=0).filter("selected").isEmpty()
    assert resample(
        empty_df, ImportanceModel.fit(empty_df, empty_df), sample_size_by_perplexity()
    ).isEmpty()


def test_selection_matches_held_out_labels_on_sample_data(spark, tmp_path):
    labels_df = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet")
    labels_df.filter("doc_id % 2 = 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        f"{data_dir('sf0.01')}/documents.parquet"
    )
    held_out_df = document_quality(spark, str(tmp_path)).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    retention_rates = dict(
        values(
            held_out_df.groupBy("quality").agg(
                F.avg(F.col("kept").cast("int")).alias("share")
            )
        )
    )
    assert retention_rates[0] <= 0.05 and retention_rates[1] >= 0.98
