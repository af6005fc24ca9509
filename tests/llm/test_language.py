"""Tests for language identification on held-out text, using synthetic languages of a few syllables each."""

import zlib
from itertools import product

import numpy as np
import pytest

from callfloor.errors import InputError
from callfloor.llm.language import (
    LanguageModel,
    _sample_per_language,
    identify_languages,
)
from callfloor.llm.queries import document_languages
from callfloor.llm.svm import Duels, train_linear_svm
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import data_dir, make_df, values

SYLLABLES = {
    "da": ["sk", "en", "er", "ø", "hv", "af"],
    "nb": ["sk", "en", "er", "ø", "hv", "av"],
    "sv": ["sk", "en", "ar", "ö", "v", "av"],
    "es": ["os", "ra", "ción", "ll", "ue"],
    "pt": ["os", "ra", "ção", "lh", "o"],
    "zz": ["山", "川", "の", "は"],
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, prose(seed, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(25)
    ]
    return LanguageModel.fit(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [*rows, (1, None, "da"), (2, "12 !", "xx"), (3, "abc", None)],
        )
    )


def test_svm_converges_to_analytic_optimum():
    sample_x, sample_y = (
        (np.array([axis]), np.array([1.0], np.float32)) for axis in (0, 1)
    )
    assert train_linear_svm(
        [sample_x], [sample_y], features=2, cost=2.0
    ) == pytest.approx([0.8, -0.8])
    assert Duels.fit({"b": [sample_x], "a": [sample_y]}, 2, 2.0).choose(
        np.ones(2, np.float32)
    ) == ("a", 0.5)


def brute_force_optimal_weights(signed_samples, cost):
    """Find the exact SVM weights by taking the best least-squares fit over all possible support vector sets."""

    def fit(support_mask):
        support_vectors = signed_samples[list(support_mask)]
        return np.linalg.solve(
            np.eye(signed_samples.shape[1])
            + 2 * cost * support_vectors.T @ support_vectors,
            2 * cost * support_vectors.sum(axis=0),
        )

    def objective(weights):
        return (
            weights @ weights / 2
            + cost * np.square(np.maximum(1 - signed_samples @ weights, 0)).sum()
        )

    return min(
        map(fit, product([False, True], repeat=len(signed_samples))), key=objective
    )


@pytest.mark.parametrize("seed", range(5))
def test_one_vs_one_weights_and_votes_match_brute_force(monkeypatch, seed):
    monkeypatch.setattr("callfloor.llm.svm._TOLERANCE", 1e-7)
    monkeypatch.setattr("callfloor.llm.svm._MAX_PASSES", 2000)
    rng = np.random.default_rng(seed)
    points = {label: rng.normal(size=(4, 5)).astype(np.float32) for label in "abc"}
    classifier = Duels.fit(
        {
            label: [(np.arange(5), row) for row in rows]
            for label, rows in points.items()
        },
        5,
        2.0,
    )
    exact_weights = {
        a + b: brute_force_optimal_weights(np.vstack([points[a], -points[b]]), 2.0)
        for a in points
        for b in points
        if a != b
    }
    assert classifier.weights == pytest.approx(
        np.array([exact_weights["ab"], exact_weights["ac"], exact_weights["bc"]]),
        abs=1e-4,
    )
    for point in rng.normal(size=(50, 5)):
        margins = {
            a: np.array([exact_weights[a + b] @ point for b in points if b != a])
            for a in points
        }
        assert classifier.choose(point)[0] == max(
            points, key=lambda label: ((margins[label] > 0).sum(), margins[label].min())
        )


def test_model_has_family_classifier_and_pairwise_svms_per_family(model):
    assert model.families.classes == ["germanic", "romance", "zz"]
    svm_counts = {
        family: len(classifier.weights)
        for family, classifier in model.languages.items()
    }
    assert svm_counts == {"germanic": 3, "romance": 1, "zz": 0}


def test_distinguishes_similar_languages_in_unseen_text(model):
    for lang, syllables in SYLLABLES.items():
        assert {
            model.predict(prose(seed, 25, syllables).upper())[0]
            for seed in range(100, 140)
        } == {lang}


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    mixed_language_text = (
        prose(1, 3000, SYLLABLES["es"]) + " " + prose(2, 60_000, SYLLABLES["sv"])
    )
    texts = [None, "", "12 + 3² ☃ \u0301", mixed_language_text, "山", "山"]
    result_df = identify_languages(
        with_conflicting_columns(make_documents(spark, texts), "lang_pred"), model
    )
    predictions = values(result_df, "lang_pred", "family", "score", order="doc_id")
    assert predictions[:3] == [("und", None, 0.0)] * 3
    assert [prediction[0] for prediction in predictions[3:]] == [
        "sv",
        "zz",
        "zz",
    ] and predictions[4] == predictions[5]
    assert all(0.5 < score <= 1 for *_, score in predictions[3:])
    assert_conflicting_columns_preserved(result_df, "score")
    assert identify_languages(make_documents(spark, []), model).isEmpty()


def test_fit_handles_zero_or_one_language(spark):
    assert LanguageModel.fit(make_documents(spark, [])).predict("abc") == (
        "und",
        None,
        0.0,
    )
    assert LanguageModel.fit(make_documents(spark, ["abc"])).predict("xyz") == (
        "en",
        "germanic",
        1.0,
    )


def test_training_sample_is_bounded_balanced_and_deduplicated(spark):
    rows = (
        [(0, f"text {i}", "en") for i in range(500)]
        + [(0, "copy", "de")] * 500
        + [(0, "rare", "de")]
    )
    assert values(
        _sample_per_language(make_df(spark, DOCUMENTS_SCHEMA, rows), 20)
        .groupBy("lang")
        .count()
    ) == [("de", 2), ("en", 10)]
    with pytest.raises(InputError, match="cannot cover"):
        _sample_per_language(make_df(spark, DOCUMENTS_SCHEMA, rows), 1)


def test_identifies_held_out_documents_despite_wrong_labels(spark, tmp_path):
    docs = values(
        spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet"),
        "doc_id",
        "text",
        "lang",
    )
    held_out = {
        doc_id: lang
        for doc_id, _, lang in docs
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    mislabeled_docs = [
        (doc_id, text, "xx" if doc_id in held_out else lang)
        for doc_id, text, lang in docs
    ]
    make_df(
        spark, DOCUMENTS_SCHEMA, [*mislabeled_docs, *[(None, None, None)] * 2]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    languages_df = document_languages(spark, str(tmp_path))
    assert (
        values(languages_df.filter("doc_id IS NULL"), "held_out", "lang_pred")
        == [(False, "und")] * 2
    )
    predicted = dict(values(languages_df.filter("held_out"), "doc_id", "lang_pred"))
    assert predicted.keys() == held_out.keys()
    assert len(predicted.items() & held_out.items()) >= 0.98 * len(held_out)
