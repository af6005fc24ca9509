"""Call KPIs. ``calls`` holds deduplicated records with the columns added by the cleaning rules.

Every rate is a ratio of sums over its group, never a mean of rates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfloor.functions.columns import first_matching_label, holds, safe_ratio, total
from callfloor.functions.grading import DEFAULT_BANDS, KpiBands
from callfloor.functions.text import null_to_empty
from callfloor.vocabulary import ABANDONED, ANSWERED, CONNECTED, SALE, SALES, SUPPORT


def original_calls(calls: DataFrame) -> DataFrame:
    """Filter out transfer legs, which do not count toward call volume."""
    return calls.filter("NOT is_transfer_leg")


def sales_calls(calls: DataFrame) -> DataFrame:
    """Return the sales project's calls, excluding transfer legs."""
    return original_calls(calls).filter(F.col("project") == SALES)


def support_calls(calls: DataFrame) -> DataFrame:
    """Return the support project's calls, excluding transfer legs."""
    return original_calls(calls).filter(F.col("project") == SUPPORT)


def is_contact() -> Column:
    """Return a predicate for connected outbound calls, excluding transfer legs and zero-talk calls."""
    return F.expr("NOT is_transfer_leg AND NOT zero_talk") & (
        F.col("status") == CONNECTED
    )


def is_sale() -> Column:
    """Return a predicate for calls coded as a sale, excluding transfer legs and zero-talk calls."""
    return F.expr("NOT is_transfer_leg AND NOT zero_talk") & (
        F.col("outcome_l2") == SALE
    )


def call_volume(calls: DataFrame) -> DataFrame:
    """Count original calls per project in total and by day, hour and agent, unpivoted to ``level`` and ``bucket``."""
    buckets = {
        "total": F.lit(""),
        "day": null_to_empty(F.col("call_date").cast("string")),
        "hour": null_to_empty(F.lpad(F.col("call_hour").cast("string"), 2, "0")),
        "agent": F.col("agent_code"),
    }
    return (
        original_calls(calls)
        .select("project", *[bucket.alias(level) for level, bucket in buckets.items()])
        .unpivot("project", list(buckets), "level", "bucket")
        .groupBy("project", "level", "bucket")
        .agg(F.count("*").alias("calls"))
    )


def answer_rate(
    calls: DataFrame, group_cols: Sequence[str], bands: KpiBands = DEFAULT_BANDS
) -> DataFrame:
    """Compute and grade the percentage of original support calls answered, including zero-talk answers."""
    return (
        support_calls(calls)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("offered"),
            F.count_if(F.col("status") == ANSWERED).alias("answered"),
            F.count_if(F.col("status") == ABANDONED).alias("abandoned"),
        )
        .withColumn("answer_pct", safe_ratio("answered", "offered", 100))
        .withColumn("grade", bands.grade("answer_rate", "answer_pct", F.lit(SUPPORT)))
    )


def close_rate(
    calls: DataFrame, group_cols: Sequence[str], bands: KpiBands = DEFAULT_BANDS
) -> DataFrame:
    """Compute and grade the percentage of sales contacts that resulted in a sale."""
    return (
        sales_calls(calls)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_contact()).alias("contacted"),
            F.count_if(is_sale()).alias("successes"),
        )
        .withColumn("close_pct", safe_ratio("successes", "contacted", 100))
        .withColumn("grade", bands.grade("close_rate", "close_pct", F.lit(SALES)))
    )


def average_handle_time(calls: DataFrame, bands: KpiBands = DEFAULT_BANDS) -> DataFrame:
    """Compute and grade average handle time per project and agent. Project totals have an empty ``agent_code``."""
    return (
        calls.groupBy("project", "agent_code")
        .agg(
            F.count_if("aht_eligible").alias("handled"),
            total("handle_s", F.col("aht_eligible")).alias("handle_s"),
        )
        .filter("handled > 0")
        .withColumn("agent_code", F.expr("explode(array(agent_code, ''))"))
        .groupBy("project", "agent_code")
        .agg(F.sum("handled").alias("handled"), F.sum("handle_s").alias("handle_s"))
        .withColumn("aht_s", safe_ratio("handle_s", "handled"))
        .withColumn("grade", bands.grade("average_handle_time", "aht_s"))
    )


def daily_output(calls: DataFrame) -> DataFrame:
    """Aggregate volume, contacts, sales, agents, talk time and handle time per shift date and project."""
    aggregations = {
        "calls": F.expr("count_if(NOT is_transfer_leg)"),
        "transfer_legs": F.count_if("is_transfer_leg"),
        "answered": F.expr(f"count_if(NOT is_transfer_leg AND status = '{ANSWERED}')"),
        "contacted": F.count_if(is_contact()),
        "successes": F.count_if(is_sale()),
        "agents": F.expr("IF(agent_code = '', 0, 1)"),
        "talk_s": total("talk_s", ~F.col("is_stuck_line")),
        "handled": F.count_if("aht_eligible"),
        "handle_s": total("handle_s", F.col("aht_eligible")),
    }
    # Pre-aggregate by agent to count distinct agents without a second pass over the calls.
    return (
        calls.groupBy("shift_date", "project", "agent_code")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .groupBy("shift_date", "project")
        .agg(*[F.sum(name).alias(name) for name in aggregations])
        .filter("shift_date IS NOT NULL")
        .withColumn("aht_s", safe_ratio("handle_s", "handled"))
        .drop("handled", "handle_s")
    )


def reconcile_switchboard(calls: DataFrame, reported_counts: DataFrame) -> DataFrame:
    """Reconcile clean row counts, including transfer legs, with switchboard counts per site, call date and project."""
    join_keys = ["site_id", "call_date", "project"]
    logged_counts = (
        calls.filter("call_date IS NOT NULL")
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("clean_rows"),
            F.count_if("is_transfer_leg").alias("transfer_legs"),
        )
    )
    verdict = first_matching_label(
        {
            "not_reported": F.expr("reported IS NULL"),
            "match": F.expr("difference = 0"),
            "not_logged": F.expr("clean_rows = 0"),
        },
        otherwise="differs",
    )
    return (
        logged_counts.join(
            reported_counts.groupBy(*join_keys).agg(F.max("calls").alias("reported")),
            join_keys,
            "full",
        )
        .fillna(0, subset=["clean_rows", "transfer_legs"])
        .withColumn("difference", F.expr("clean_rows - coalesce(reported, 0)"))
        .withColumn("verdict", verdict)
    )


def calls_outside_period(
    calls: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return calls whose shift date is null or outside the period, with the reason in ``problem``."""
    day = F.col("shift_date")
    problem = first_matching_label(
        {"unreadable": day.isNull(), "before": day < first_day, "after": day > last_day}
    )
    return calls.filter(~holds(day.between(first_day, last_day))).withColumn(
        "problem", problem
    )
