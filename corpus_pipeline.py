"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage and the source table directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callfloor.llm.frames import (
    restore_input_columns,
    read_corpus_table,
    nest_input_columns,
)
from callfloor.llm.near_duplicates import drop_near_duplicates
from callfloor.llm.packing import assemble_sequences, pack_pieces
from callfloor.llm.queries import (
    SEQUENCE_TOKENS,
    resample_by_quality,
    mix_by_recipe,
    training_pieces,
)
from callfloor.llm.secret_scan import redact_secrets
from callfloor.session import session_builder
from callfloor.sources.scratch import stage_table

MIXED_SHARE = 0.8


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling towards those labelled as good. Selected rows are unchanged.

    Texts that are null or have no words are dropped. Seeded noise breaks ties between equal weights; only duplicate
    rows still tie, and they are kept or dropped together. If no document is labelled as good, every text is kept.
    """
    scored_docs = resample_by_quality(
        _select_input_columns(docs, "doc_id", "text"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return restore_input_columns(scored_docs.filter("selected"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity of at least 80%), keeping the lowest ID in each cluster.

    Rows with a null ID, null text or no words are never matched and are kept. Duplicate rows are kept once.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder and recompute ``n_chars``.

    All rows are kept, including duplicates, and null text stays null. Tied, adjacent or overlapping spans are merged.
    """
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_recipe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to 80% of the tokens, matching the mixture weights as closely as possible.

    A null language or source forms its own stratum. Documents are sampled in a seeded order, in which only duplicate
    rows tie; they are kept or dropped together.
    """
    return restore_input_columns(
        mix_by_recipe(
            _select_input_columns(docs, "doc_id", "text", "lang", "source"),
            MIXED_SHARE,
            max_epochs=1,
        )
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences, returning each chunk with its sequence ID, offset and token ``ids``.

    All rows are packed, including duplicates. Null text is treated as empty. Equal-length chunks are ordered by hash.
    """
    packed = pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", remove_secrets),
    ("mixing", mix_to_recipe),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, staging each result in the shared checkpoint directory.

    Texts are never truncated. Extra columns, regardless of name, pass unchanged through all stages
    except the last. Empty input produces an empty result.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir))
    return docs


def _select_input_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Expose only the columns an operator reads, so that its output columns cannot overwrite the caller's."""
    return nest_input_columns(docs, **{name: F.col(name) for name in columns})


def main() -> None:
    """Run the pipeline and save one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables",
        required=True,
        help="folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the sequences as Parquet"
    )
    args = parser.parse_args()
    assemble_sequences(
        run(session_builder("corpus-pipeline").getOrCreate(), args.tables)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
