"""Tests for each corpus pipeline stage using injected cases. The low-quality text and password are synthetic."""

import pytest

import corpus_pipeline
from callfloor.sources.scratch import stage_table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, values

LABELS_SCHEMA = "doc_id bigint, quality int"
CLEAN_DOCS = [
    (n, prose(n, 80), "en" if n % 4 else "de", f"src{n % 7}", 0) for n in range(120)
]
INJECTED_DOCS = [
    (
        200,
        " ".join(f"{word.upper()}!!" for word in prose(200, 80).split()),
        "en",
        "src1",
    ),
    (201, None, "en", "src1"),
    (202, "", "en", "src1"),
    (203, CLEAN_DOCS[5][1], "en", "src1"),
    (204, replace_random_words(CLEAN_DOCS[6][1], 1, 1), "en", "src1"),
    (205, f"{prose(205, 80)} password=made-up-77", None, None),
    (206, prose(206, 6000), "en", "src0"),
    (None, prose(207, 80), "en", "src1"),
    CLEAN_DOCS[7],
]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("corpus")
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, 1) for n in range(60)] + [(200, 0), (201, None)]
    )
    labels_df.write.parquet(f"{tables_dir}/labels.parquet")
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, CLEAN_DOCS + INJECTED_DOCS),
        "selected",
        "epoch",
        "length",
    )
    stage_outputs = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stage_outputs[name] = stage_table(
            stage(spark, docs_df, str(tables_dir))
        )
    return stage_outputs


def test_quality_stage_drops_low_quality_and_empty_documents(outputs):
    assert values(outputs["quality"], "doc_id") == [
        None,
        *sorted([*range(120), 7]),
        203,
        204,
        205,
        206,
    ]


def test_deduplication_keeps_one_document_per_group(outputs):
    assert values(outputs["near_duplicates"], "doc_id") == [None, *range(120), 205, 206]


def test_redaction_changes_only_the_secret(outputs):
    before, after = (
        dict(values(outputs[name], "doc_id", "text"))
        for name in ("near_duplicates", "secrets")
    )
    assert after == before | {205: f"{prose(205, 80)} password=[REDACTED]"}
    assert outputs["secrets"].filter("n_chars <> length(text)").isEmpty()


def test_mixing_samples_target_token_share_without_duplicates(outputs):
    before, after = (
        values(outputs[name], "doc_id", "text") for name in ("secrets", "mixing")
    )
    assert len(set(after)) == len(after) and set(after) <= set(before)
    input_tokens, output_tokens = (
        sum(len(text.split()) for _, text in rows) for rows in (before, after)
    )
    assert output_tokens / input_tokens == pytest.approx(
        corpus_pipeline.MIXED_SHARE, abs=0.1
    )


def test_every_mixed_document_is_packed(outputs):
    assert values(outputs["packing"].filter("piece = 0"), "doc_id") == values(
        outputs["mixing"], "doc_id"
    )
    assert (
        outputs["packing"]
        .filter("octet_length(ids) <> 4 * length OR offset + length > 2048")
        .isEmpty()
    )


@pytest.mark.parametrize("name", ["quality", "near_duplicates", "secrets", "mixing"])
def test_stage_preserves_input_columns(outputs, name):
    assert outputs[name].dtypes == outputs["input"].dtypes
    assert_conflicting_columns_preserved(outputs[name])


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, LABELS_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
