"""Profiling of free-text call notes, used to maintain the outcome map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfloor.functions.columns import safe_ratio
from callfloor.functions.text import null_to_empty
from callfloor.operators.core.ordering import rank_descending
from callfloor.sources.scratch import materialize
from callfloor.vocabulary import BLANK_NOTE


def outcome_distribution(coded_calls: DataFrame) -> DataFrame:
    """Return the row count and percentage per level-2 outcome, split by whether the note was mapped."""
    counts = materialize(
        coded_calls.groupBy("outcome_l2", "mapped").agg(F.count("*").alias("call_rows"))
    )
    return counts.withColumn(
        "share_pct",
        safe_ratio("call_rows", counts.agg(F.sum("call_rows")).scalar(), 100),
    )


def note_frequencies(raw_calls: DataFrame) -> DataFrame:
    """Return each distinct raw note with its ``call_rows`` and ``frequency_rank``; ties share a rank."""
    note = F.when(F.col("note") != "", F.col("note")).otherwise(BLANK_NOTE)
    counts = materialize(
        raw_calls.groupBy(note.alias("note")).agg(F.count("*").alias("call_rows"))
    )
    return rank_descending(counts, [], "call_rows", "note", "frequency_rank").select(
        "note", "call_rows", "frequency_rank"
    )


def unmapped_notes(calls: DataFrame) -> DataFrame:
    """Return the normalized ``note`` and the ``status`` of each coded call with no match in the outcome map."""
    return calls.filter("NOT mapped").select(
        F.col("note_key").alias("note"), null_to_empty("status").alias("status")
    )


def frequent_unmapped_notes(
    coded_calls: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return the unmapped (note, status) pairs that make up at least ``min_share`` of all unmapped rows.

    Most unmapped notes occur only once, and grouping by note would shuffle them all. A fixed-size
    frequent-items sketch (Karp, Shenker and Papadimitriou, 2003) finds candidate pairs with no
    false negatives, and only those candidates are counted.
    """
    pairs = materialize(
        unmapped_notes(coded_calls).withColumn("pair", F.xxhash64("note", "status"))
    )
    # There are at most 2 / min_share candidates.
    candidates = pairs.stat.freqItems(["pair"], min_share / 2).select(
        F.explode("pair_freqItems").alias("pair")
    )
    return (
        pairs.join(F.broadcast(candidates), "pair", "left_semi")
        .groupBy("note", "status")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("unmapped_rows", pairs.agg(F.count("*")).scalar())
        .filter(safe_ratio("estimated_rows", "unmapped_rows") >= min_share)
    )
