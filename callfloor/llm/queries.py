"""Queries that run each operator with production settings on a full table from a directory of Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callfloor.errors import InputError
from callfloor.functions.columns import first_matching_label, holds
from callfloor.llm.fill_in_middle import FillInMiddle
from callfloor.llm.frames import filter_by_id, read_corpus_table
from callfloor.llm.html_extraction import extract_main_text
from callfloor.llm.language import LanguageModel, identify_languages
from callfloor.llm.mixing import MixtureLevel, mix_sources, word_count
from callfloor.llm.mixture_packing import pack_mixture
from callfloor.llm.near_duplicates import NearDuplicateSettings, group_near_duplicates
from callfloor.llm.neighbors import nearest_neighbors
from callfloor.llm.packing import pack_pieces
from callfloor.llm.prefix_trie import build_prefix_trie
from callfloor.llm.quality import ImportanceModel, sample_size_by_perplexity, resample
from callfloor.llm.sharding import assign_shards, equal_weight_shards
from callfloor.llm.shared_turns import shared_turns
from callfloor.llm.tokenizing import tokenize_and_split

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
MIXTURE_END_ID = 1
TOKENIZER_NAME = "word_bpe_49k.json"
SHARD_COUNT = 256

# The data mixing recipe. Sources not listed under a domain default to general web text.
DOMAIN_SOURCES = {
    "news": ("src1", "src2", "src3", "src4"),
    "books": ("src5", "src6", "src7"),
    "science": ("src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 0.45, "news": 0.2, "books": 0.2, "science": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.17, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02
SOURCE_WEIGHTS = {"src0": 4.0}


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return pack_pieces(
        training_pieces(read_corpus_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (five-word shingle similarity >= 85%) and whether it is kept."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(documents, NearDuplicateSettings(min_percent=85)).drop(
        "n_rows"
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 256 equally weighted shards."""
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"),
        equal_weight_shards(SHARD_COUNT),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split.

    Rows with the same id fall in the same split, and rows with a null id are never held out.
    """
    held_out = holds(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = LanguageModel.fit(documents.filter("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "family"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads and other boilerplate."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix documents by the recipe, with a token budget equal to the corpus size and at most two epochs per source."""
    return mix_by_recipe(
        read_corpus_table(spark, data_dir, "documents"), budget_share=1.0, max_epochs=2
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbors of each embedding whose id is divisible by 100, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbors(embeddings, embeddings.filter("vec_id % 100 = 0"), k=10)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by similarity to those labelled high quality and flag the ones importance resampling selects."""
    scored = resample_by_quality(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    return scored.select(
        "doc_id", "log_weight", "sampling_key", F.col("selected").alias("kept")
    )


def mixture_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position and checksum, with every sequence matching the corpus's source proportions."""
    pieces = mixture_pieces(read_corpus_table(spark, data_dir, "documents")).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle layout, with digests to verify that the transform is reversible."""
    transformation = FillInMiddle()
    return transformation.apply(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        transformation.described("text", "pieces").sha256().alias("output_sha256"),
        transformation.restored("output", "form").sha256().alias("restored_sha256"),
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct conversation prefix with its last turn and the savings from sharing it."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return shared_turns(build_prefix_trie(turns), turns)


def resample_by_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Resample the documents, using those with a ``quality`` label of 1 as the target corpus."""
    target = filter_by_id(
        docs.select("doc_id", "text"),
        labels.filter("quality = 1").select("doc_id"),
        "left_semi",
    )
    return resample(
        docs, ImportanceModel.fit(docs, target), sample_size_by_perplexity()
    )


def mix_by_recipe(docs: DataFrame, budget_share: float, max_epochs: float) -> DataFrame:
    """Mix by domain, then language, then source, counting words as tokens."""
    domain = first_matching_label(
        {
            name: F.col("source").isin(*sources)
            for name, sources in DOMAIN_SOURCES.items()
        },
        "web",
    )
    levels = [
        MixtureLevel(domain, DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source", SOURCE_WEIGHTS),
    ]
    return mix_sources(
        docs,
        levels,
        word_count("text"),
        budget_share=budget_share,
        max_epochs=max_epochs,
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize into pieces with ``ids`` and ``ids_crc32``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    pieces = tokenize_and_split(
        docs,
        _resolve_tokenizer_path(tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def mixture_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return document pieces with their ``ids``, packed so that every sequence matches the source proportions."""
    return pack_mixture(
        docs, _resolve_tokenizer_path(tokenizer_dir), SEQUENCE_TOKENS, MIXTURE_END_ID
    )


def _resolve_tokenizer_path(tokenizer_dir: str | None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}")
    return str(Path(directory, TOKENIZER_NAME))
