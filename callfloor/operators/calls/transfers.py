"""Link transfer legs to their parent calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfloor.functions.clock import period_index, seconds_between
from callfloor.functions.columns import first_matching_label
from callfloor.functions.text import is_not_blank, nfc, strip
from callfloor.operators.calls.dedup import deduplicate_calls
from callfloor.operators.core.graphs import follow_pointers
from callfloor.operators.core.joins import Lookup
from callfloor.sources.scratch import materialize
from callfloor.vocabulary import TRANSFER_NOTE

MAX_HANDOVER_S = 7200


def _filter_by_call_ids(raw_calls: DataFrame, call_ids: DataFrame) -> DataFrame:
    """Return the records whose call ID appears in the single-column DataFrame ``call_ids``.

    Transfers are rare, so this semi join filters out most of the log before any grouping by ID.
    """
    id_lookup = Lookup.measured(
        materialize(call_ids.toDF("call_id").distinct()), ["call_id"]
    )
    return id_lookup.attach(raw_calls, "row_id", how="left_semi")


def _first_records(raw_calls: DataFrame, call_ids: DataFrame, column: str) -> DataFrame:
    """Return ``call_id``, ``row_id`` and ``column`` from the first record of each ID in ``call_ids``."""
    first_record = F.min(F.struct("row_id", column)).alias("first")
    return (
        _filter_by_call_ids(raw_calls, call_ids)
        .groupBy("call_id")
        .agg(first_record)
        .select("call_id", "first.*")
    )


def check_transfer_parents(raw_calls: DataFrame) -> DataFrame:
    """Check that each deduplicated leg's parent exists somewhere in the log and has the transfer note."""
    records = raw_calls.fillna("", subset=["call_id"])
    is_leg = is_not_blank("parent_call_id")
    # Deduplicating a leg only requires the records that share its call ID.
    deduped = deduplicate_calls(
        materialize(
            _filter_by_call_ids(records, records.filter(is_leg).select("call_id"))
        )
    )
    legs = materialize(
        deduped.filter(is_leg).select(
            "row_id", strip("parent_call_id").alias("parent_call_id")
        )
    )
    parents = _first_records(records, legs.select("parent_call_id"), "note").select(
        F.col("call_id").alias("parent_call_id"),
        F.col("row_id").alias("parent_row_id"),
        (strip(nfc("note")) == TRANSFER_NOTE).alias("noted"),
    )
    verdict = first_matching_label(
        {"orphan": F.col("parent_row_id").isNull(), "ok": F.col("noted")},
        otherwise="wrong_note",
    )
    return (
        Lookup.measured(materialize(parents), ["parent_call_id"])
        .attach(legs, "row_id")
        .select("row_id", "parent_call_id", "parent_row_id", verdict.alias("verdict"))
    )


def transfer_chains(raw_calls: DataFrame) -> DataFrame:
    """Traverse each leg's transfer chain and classify its ending as ``root``, ``orphan`` or ``cycle``.

    Each call ID resolves to its first record in the whole log. Chains may be of any length.
    """
    is_leg = is_not_blank("parent_call_id")
    leg_ids = raw_calls.filter(is_leg & (F.col("call_id") != "")).select("call_id")
    legs = _first_records(raw_calls, leg_ids, "parent_call_id").filter(is_leg)
    paths = follow_pointers(
        legs.select(
            F.col("call_id").alias("node"), strip("parent_call_id").alias("target")
        )
    )
    roots = (
        _filter_by_call_ids(raw_calls, paths.select("end"))
        .selectExpr("call_id AS end", "true AS is_root")
        .distinct()
    )
    return (
        Lookup.measured(materialize(roots), ["end"])
        .attach(paths, "node")
        .selectExpr(
            "node AS call_id",
            "CASE WHEN is_root THEN 'root' WHEN end IS NULL THEN 'cycle' ELSE 'orphan' END AS ending",
            "IF(is_root, end, NULL) AS root_call_id",
            "IF(is_root, hops, NULL) AS hops",
        )
    )


def call_links(calls: DataFrame) -> DataFrame:
    """Select the columns :func:`transfer_pairs` needs: row ID, site, call ID, start time and trimmed parent ID."""
    parent_id = F.when(F.col("is_transfer_leg"), strip("parent_call_id"))
    valid_calls = calls.filter(
        is_not_blank("call_id") & F.col("started_at").isNotNull()
    )
    return valid_calls.select(
        "row_id", "site_id", "call_id", "started_at", parent_id.alias("parent_call_id")
    )


def transfer_pairs(
    legs: DataFrame, parents: DataFrame, max_handover_s: int = MAX_HANDOVER_S
) -> DataFrame:
    """Join legs to parents that started at most ``max_handover_s`` earlier. Both inputs come from :func:`call_links`.

    The join key includes a time bucket, so a frequently reused ID only matches legs that are close in time.
    """
    join_keys = ["site_id", "parent_call_id", "bucket"]
    bucket = period_index("started_at", max_handover_s)
    bucketed_legs = materialize(
        legs.filter("parent_call_id <> call_id").drop("row_id").distinct()
    ).select(
        "site_id",
        "parent_call_id",
        F.explode(F.array(bucket, bucket - 1)).alias("bucket"),
        F.col("call_id").alias("leg_call_id"),
        F.col("started_at").alias("leg_started_at"),
    )
    bucketed_parents = parents.withColumns(
        {"parent_call_id": F.col("call_id"), "bucket": bucket}
    )
    # Prefilter by hash; the exact join below removes false positives. Salting this step would require grouping
    # all calls by their nearly unique IDs, so leave skewed IDs to adaptive query execution instead.
    id_hash = F.xxhash64("site_id", "parent_call_id").alias("id_hash")
    hash_lookup = Lookup.measured(bucketed_legs.select(id_hash).distinct(), ["id_hash"])
    candidates = hash_lookup.attach(
        bucketed_parents.select(*join_keys, "started_at", id_hash), how="left_semi"
    )
    distinct_candidates = materialize(candidates.drop("id_hash").distinct())
    return (
        Lookup.measured(distinct_candidates, join_keys)
        .attach(bucketed_legs, "leg_call_id", "leg_started_at", how="inner")
        .withColumn("handover_s", seconds_between("started_at", "leg_started_at"))
        .filter(F.col("handover_s").between(0, max_handover_s))
        .select("site_id", "leg_call_id", "parent_call_id", "handover_s")
        .distinct()
    )
