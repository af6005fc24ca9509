"""Forecast support calls per site and hour as site level x weekday factor x hourly profile."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callfloor.functions.clock import dates_between
from callfloor.operators.calls.metrics import support_calls
from callfloor.sources.scratch import materialize

# Prior weight: above this many calls, a site's own hourly profile outweighs the pooled profile.
PROFILE_PRIOR_CALLS = 100


def forecast_support_calls(
    calls: DataFrame, train_start: date, train_end: date, horizon_days: int = 7
) -> DataFrame:
    """Train on ``train_start`` through ``train_end`` and forecast hourly calls for the next ``horizon_days``.

    ``actual`` and the flat hourly ``baseline`` are included for evaluation; calls after the training
    period do not affect the forecast. The input is scanned once and aggregated to hourly counts.
    """
    horizon_bounds = [
        F.lit(train_end + timedelta(days=offset)) for offset in (1, horizon_days)
    ]
    hour_keys = ["site_id", "call_date", "call_hour"]
    hourly_counts = materialize(
        support_calls(calls).groupBy(*hour_keys).agg(F.count("*").alias("actual"))
    )
    training = hourly_counts.filter(F.col("call_date").between(train_start, train_end))
    training_hours = 24 * ((train_end - train_start).days + 1)

    # A day with no calls is treated as a missing file and excluded from the site level.
    daily_counts = training.groupBy("site_id", "call_date").agg(
        F.sum("actual").alias("calls")
    )
    daily_counts = daily_counts.withColumn("weekday", F.weekday("call_date"))
    # Safe to broadcast: these have at most 7 and 24 rows.
    weekday_factors = F.broadcast(_weekday_factors(daily_counts))
    pooled_hour_counts = F.broadcast(
        training.groupBy("call_hour").agg(F.sum("actual").alias("pooled_calls"))
    )

    site_levels = (
        daily_counts.join(weekday_factors, "weekday")
        .groupBy("site_id")
        .agg(
            F.sum("calls").alias("site_calls"),
            (F.sum("calls") / F.sum("factor").cast("double")).alias("level"),
        )
    )
    site_hour_counts = training.groupBy("site_id", "call_hour").agg(
        F.sum("actual").alias("hour_calls")
    )
    pooled_share = F.col("pooled_calls") / training.agg(F.sum("actual")).scalar()
    hourly_profile = (F.col("hour_calls") + PROFILE_PRIOR_CALLS * pooled_share) / (
        F.col("site_calls") + PROFILE_PRIOR_CALLS
    )
    return (
        site_levels.withColumn("call_hour", F.expr("explode(sequence(0, 23))"))
        .join(site_hour_counts, ["site_id", "call_hour"], "left")
        .join(pooled_hour_counts, "call_hour", "left")
        .withColumn("call_date", F.explode(dates_between(*horizon_bounds)))
        .withColumn("weekday", F.weekday("call_date"))
        .join(weekday_factors, "weekday", "left")
        .join(hourly_counts, hour_keys, "left")
        .fillna(0, subset=["hour_calls", "pooled_calls", "factor", "actual"])
        .select(
            *hour_keys,
            "actual",
            (F.col("site_calls") / training_hours).alias("baseline"),
            (F.col("level") * F.col("factor") * hourly_profile).alias("forecast"),
        )
    )


def _weekday_factors(daily_counts: DataFrame) -> DataFrame:
    """Compute each weekday's volume relative to the same sites' daily average. Decimals keep sums deterministic."""
    site_average = (
        F.avg("calls").over(Window.partitionBy("site_id")).cast("decimal(18,4)")
    )
    return (
        daily_counts.withColumn("usual", site_average)
        .groupBy("weekday")
        .agg(
            (F.sum("calls") / F.sum("usual").cast("double"))
            .cast("decimal(12,6)")
            .alias("factor")
        )
    )
