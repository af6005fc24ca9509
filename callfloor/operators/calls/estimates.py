"""Approximate aggregations using mergeable sketches, whose size does not grow with call volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfloor.functions.clock import week_start
from callfloor.functions.text import canonical_code, is_not_blank, null_to_empty

PERCENTILES = (50, 90, 99)


def customer_reach(raw_df: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct ``customers`` per project by file date, by week and in total.

    The log is scanned once to build a theta sketch per project and day; weeks and totals are unions of the daily
    sketches. Each sketch retains the ``2 ** sketch_bits`` lowest hashes, so smaller counts are exact. The
    standard error is 0.8% by default, and neither row order nor duplicates affect the result.
    """
    daily_df = (
        raw_df.filter(is_not_blank("customer_id"))
        .groupBy(null_to_empty("project").alias("project"), "file_date")
        .agg(
            F.count("*").alias("call_rows"),
            F.theta_sketch_agg(canonical_code("customer_id"), sketch_bits).alias(
                "sketch"
            ),
        )
    )
    buckets = {
        "day": F.col("file_date").cast("string"),
        "week": week_start("file_date").cast("string"),
        "total": F.lit(""),
    }
    return (
        daily_df.withColumns(buckets)
        .unpivot(["project", "call_rows", "sketch"], list(buckets), "level", "bucket")
        .groupBy("project", "level", "bucket")
        .agg(
            F.sum("call_rows").alias("call_rows"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", sketch_bits)).alias(
                "customers"
            ),
        )
    )


def duration_percentiles(calls: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the median and tail percentiles of wait, talk and handle time per project and hour of day.

    Each percentile is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    measures = {
        "wait": "wait_s",
        "talk": "IF(aht_eligible, talk_s, NULL)",
        "handle": "IF(aht_eligible, handle_s, NULL)",
    }
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    agg_exprs = [
        F.struct(
            F.count(F.expr(duration_expr)).alias("calls"),
            F.percentile_approx(F.expr(duration_expr), quantiles, accuracy).alias(
                "seconds"
            ),
        ).alias(measure)
        for measure, duration_expr in measures.items()
    ]
    return (
        calls.filter("call_hour IS NOT NULL")
        .groupBy("project", "call_hour")
        .agg(*agg_exprs)
        .unpivot(["project", "call_hour"], list(measures), "measure", "summary")
        .filter("summary.calls > 0")
        .selectExpr(
            "project",
            "call_hour",
            "measure",
            "summary.calls",
            *[
                f"summary.seconds[{index}] AS p{percentile}"
                for index, percentile in enumerate(PERCENTILES)
            ],
        )
    )
