"""Suggest level-2 codes for notes with no match in the outcome map.

The model is a nearest-neighbor classifier over the mapped notes, after normalizing case, accents
and whitespace. Candidate neighbors are retrieved from an inverted index of character trigrams.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callfloor.functions.text import normalize_spelling
from callfloor.operators.calls.notes import unmapped_notes
from callfloor.operators.core.joins import Lookup
from callfloor.sources.scratch import materialize

MAX_TYPOS = 3

_NOTE_STATUS_KEYS = ["note", "status"]


def _trigrams(text_col: str) -> Column:
    """Return the distinct trigrams, left-padding the text to distinguish those at its start."""
    return F.array_distinct(
        F.regexp_extract_all(F.concat(F.lit("  "), text_col), F.lit("(?s)(?=(...))"), 1)
    )


def _build_trigram_index(labels: DataFrame) -> Lookup:
    """Build an inverted trigram index of the mapped notes. Trigrams that are rare within a status weigh more."""
    postings = labels.withColumn("trigram", F.explode(_trigrams("label")))
    document_frequency = F.count("*").over(Window.partitionBy("status", "trigram"))
    # Integer weights sum to the same value in any order, which keeps results deterministic.
    weighted = postings.withColumn(
        "weight", F.ceil(1000 / F.sqrt(document_frequency))
    ).withColumn(
        "label_weight",
        F.sum("weight").over(Window.partitionBy("status", "label", "outcome_l2")),
    )
    return Lookup.measured(materialize(weighted), ["status", "trigram"])


def suggest_outcome_codes(coded_calls: DataFrame, outcomes: Lookup) -> DataFrame:
    """Return a ``suggested_code`` and a ``confidence`` from 0 to 1 for each unmapped note and status.

    A mapped note is similar if the unmapped one contains most of its trigrams, as when an agent adds
    remarks, or if their edit distance is small. Confidence drops when a second code also matches. A note
    with no match falls back to the most frequent code for its status, with confidence 0.
    """
    fallback_codes = outcomes.rows.groupBy("status").agg(
        F.mode("outcome_l2", deterministic=True).alias("usual_code")
    )
    note_counts = (
        unmapped_notes(coded_calls)
        .filter("note <> ''")
        .groupBy(*_NOTE_STATUS_KEYS)
        .agg(F.count("*").alias("call_rows"))
    )
    pairs = materialize(
        Lookup.measured(fallback_codes, ["status"])
        .attach(note_counts, "note", how="inner")
        .withColumns(
            {
                "folded": normalize_spelling("note"),
                "pair_id": F.sha2(F.to_json(F.struct(*_NOTE_STATUS_KEYS)), 256),
            }
        )
    )
    labels = outcomes.rows.select(
        "status", "outcome_l2", normalize_spelling("note_key").alias("label")
    ).distinct()
    neighbors = (
        _build_trigram_index(labels)
        .attach(
            pairs.select(
                "pair_id", "status", F.explode(_trigrams("folded")).alias("trigram")
            ),
            "pair_id",
            how="inner",
        )
        .groupBy("pair_id", "label", "outcome_l2")
        .agg((F.sum("weight") / F.max("label_weight")).alias("coverage"))
    )

    # Containing a very short mapped note is weak evidence, so discount coverage for short labels.
    containment = F.expr("coverage * length(label) / (length(label) + 1)")
    edit_distance = F.nullif(F.levenshtein("folded", "label", MAX_TYPOS), F.lit(-1))
    edit_similarity = 1 - edit_distance / F.greatest(
        F.length("folded"), F.length("label")
    )
    ranked_codes = (
        neighbors.join(pairs, "pair_id")
        .groupBy("pair_id", "outcome_l2")
        .agg(F.max(F.greatest(containment, edit_similarity)).alias("score"))
        .groupBy("pair_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("score", "outcome_l2")), asc=False
            ).alias("codes")
        )
    )
    return pairs.join(ranked_codes, "pair_id", "left").selectExpr(
        *_NOTE_STATUS_KEYS,
        "call_rows",
        "coalesce(codes[0].outcome_l2, usual_code) AS suggested_code",
        "coalesce(codes[0].score - coalesce(get(codes, 1).score, 0) / 2, 0) AS confidence",
    )
