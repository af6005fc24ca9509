"""Select documents that resemble a target corpus by importance resampling (Xie et al., NeurIPS 2023)."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfloor.functions.columns import ColumnLike, holds
from callfloor.llm.frames import restore_input_columns, nest_input_columns
from callfloor.llm.hashing import hash_combine
from callfloor.llm.tasks import (
    iter_chunk_slices,
    map_texts,
    prepare_executors,
    encode_utf8,
)
from callfloor.llm.words import Terms, Words, positions_within_runs
from callfloor.operators.core.ordering import add_row_index
from callfloor.sources.scratch import stage_table

# Log ratios are stored as integer multiples of this unit, so a text's sum does not depend on batching.
_LOG_UNIT = 2.0**-20

# Map each byte to its character class for word shapes. Non-ASCII bytes are treated as lowercase letters.
_ALPHANUMERIC_BYTES = (
    string.ascii_uppercase + string.digits + string.ascii_lowercase
).encode() + bytes(range(128, 256))
_BYTE_CLASS = np.array(
    list(
        bytes.maketrans(_ALPHANUMERIC_BYTES, b"A" * 26 + b"0" * 10 + b"a" * (26 + 128))
    )
)


@dataclass(frozen=True)
class ImportanceModel:
    """The log-likelihood ratio of target text to raw text for each bucket of hashed n-grams."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        raw: DataFrame,
        target: DataFrame,
        num_buckets: int = 1 << 16,
        prior: float = 10.0,
    ) -> "ImportanceModel":
        """Fit the model on the n-gram counts of the ``text`` column in both DataFrames.

        The target model is smoothed towards the raw model with ``prior`` pseudocounts per bucket, so rare n-grams
        have little effect. If there is no target text, the two models are equal.
        """
        raw_counts = _count_ngrams(raw, num_buckets)
        target_counts = _count_ngrams(target, num_buckets)
        expected = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
        return cls(
            np.rint(
                np.log((target_counts + prior) / (expected + prior)) / _LOG_UNIT
            ).astype(np.int64)
        )

    def weigh(self, text: ColumnLike) -> Column:
        """Return a struct of the text's ``log_weight`` (target-to-raw log-likelihood ratio) and ``ngrams`` count."""
        return map_texts(text, self._weigh, "log_weight double, ngrams long")

    def _weigh(self, texts: Sequence[bytes]) -> pa.Array:
        features = _extract_ngrams(texts)
        log_units = sum(
            terms.totals(self.log_ratios[_hash_to_buckets(terms, len(self.log_ratios))])
            for terms in features
        )
        ngram_counts = sum(terms.counts for terms in features)
        return pa.StructArray.from_arrays(
            [log_units * _LOG_UNIT, ngram_counts], ["log_weight", "ngrams"]
        )


def sample_size_by_fraction(fraction: float) -> Column:
    """Return a sample size expression: the given fraction of the texts that contain words, rounded up."""
    return F.ceil(F.count("*") * fraction)


def sample_size_by_perplexity(max_perplexity_ratio: float = 1.1) -> Column:
    """Return a sample size expression: the number of texts whose target-to-raw perplexity ratio is within the limit.

    A clean corpus is retained in full. This determines only how many texts are sampled, not which ones.
    """
    return F.count_if(
        F.col("log_weight") >= -log(max_perplexity_ratio) * F.col("ngrams")
    )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    size: int | Column,
    example_ngrams: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Sample ``size`` documents without replacement, in proportion to their importance weights.

    Adds ``log_weight``, ``sampling_key`` (``log_weight`` plus Gumbel noise) and ``selected`` (true for the top
    ``size`` keys). ``size`` is a count, :func:`sample_size_by_fraction` or :func:`sample_size_by_perplexity`. Only the
    keys are sorted; the documents are scored twice to avoid shuffling them.

    Weights are comparable only between examples of equal length, so the log weight of a text longer than
    ``example_ngrams`` is normalized to that length. Otherwise small deviations would add up to a low-quality score.

    A text that is null or has no words gets log weight 0 and a null key, and is never selected. Long texts are not
    truncated. The noise is hashed from ``doc_id`` and ``text``, so null ids need no special handling and duplicate
    rows tie; all rows tied at the cutoff are selected. Input columns that share a name with an output column are
    overwritten. Empty input gives empty output.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    scored = (
        nest_input_columns(
            docs, score=model.weigh("text"), noise=-F.log(-F.log(uniform))
        )
        .select("original", "score.*", "noise")
        .withColumn(
            "log_weight",
            F.col("log_weight")
            / F.greatest(F.col("ngrams") / example_ngrams, F.lit(1)),
        )
        .withColumn("ngrams", F.least("ngrams", F.lit(example_ngrams)))
        .withColumn("sampling_key", F.expr("IF(ngrams > 0, log_weight + noise, NULL)"))
    )
    keys = stage_table(scored.select("sampling_key", "log_weight", "ngrams")).dropna()
    (size,) = keys.agg(F.lit(size)).first()
    ranked = add_row_index(
        keys.select("sampling_key"), [], [F.desc("sampling_key")], "higher"
    )
    cutoff = (
        ranked.filter(F.col("higher") < size)
        .agg(F.coalesce(F.min("sampling_key"), F.lit(inf)))
        .first()[0]
    )
    flagged = scored.withColumn("selected", holds(F.col("sampling_key") >= cutoff))
    return restore_input_columns(flagged, "log_weight", "sampling_key", "selected")


def _count_ngrams(docs: DataFrame, num_buckets: int) -> np.ndarray:
    """Count n-grams per bucket, pre-aggregating so that only one row per bucket and partition is shuffled."""
    prepare_executors(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                for terms in _extract_ngrams(batch["text"][chunk].to_pylist()):
                    np.add.at(counts, _hash_to_buckets(terms, num_buckets), 1)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    partial_counts = docs.select(encode_utf8("text").alias("text")).mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), num_buckets
    )


def _extract_ngrams(texts: Sequence[bytes]) -> list[Terms]:
    """Extract the unigrams and bigrams of words and word shapes.

    A shape encodes the class of a word's first, second and last characters, and whether it repeats the previous
    word. Low-quality text is sparse across word buckets but concentrated in a few shape buckets.
    """
    words = Words(texts)
    unigrams = words.hashed()
    ends = words.starts + words.lengths - 1
    first, second, last = (
        _BYTE_CLASS[words.content[offsets]]
        for offsets in (words.starts, words.starts + 1, ends)
    )
    is_repeat = (unigrams.hashes == np.roll(unigrams.hashes, 1)) & (
        positions_within_runs(words.counts) > 0
    )
    shapes = Terms(
        hash_combine((first << 16) | (second << 8) | last, is_repeat), words.counts
    )
    return [unigrams, unigrams.ngrams(2), shapes, shapes.ngrams(2)]


def _hash_to_buckets(terms: Terms, num_buckets: int) -> np.ndarray:
    return (((terms.hashes >> 32) * np.uint64(num_buckets)) >> 32).view(np.int64)
