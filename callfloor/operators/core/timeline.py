"""Lag/lead aggregates and as-of joins that avoid putting all of a key's events in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from callfloor.functions.clock import date_of
from callfloor.operators.core.joins import SALTS, join_salted, salted, salt_bitmask
from callfloor.sources.scratch import materialize


def add_lag_lead_aggregates(
    events: DataFrame,
    key_col: str,
    time_col: str,
    max_before: Mapping[str, Column],
    min_after: Mapping[str, Column],
) -> DataFrame:
    """Add maxima over each key's preceding events and minima over its following events.

    This can express ``lag``, ``lead`` and forward fill. For example, the next event's time is
    the minimum time after the current event.

    Requires at most one event per key and second, which bounds each key and day to 86,400 rows.
    Each day is sorted independently, then combined with the other days through a daily aggregate
    with one row per key and day.
    """
    events = events.withColumns({"_day": date_of(time_col), **max_before, **min_after})

    def build_window_aggregates(
        partition_cols: Sequence[str], order_col: str
    ) -> dict[str, Column]:
        preceding = _preceding_rows_window(partition_cols, F.asc(order_col))
        following = _preceding_rows_window(partition_cols, F.desc(order_col))
        return {
            **{name: F.max(name).over(preceding) for name in max_before},
            **{name: F.min(name).over(following) for name in min_after},
        }

    cross_day_aggregates = (
        events.groupBy(key_col, "_day")
        .agg(
            *[F.max(name).alias(name) for name in max_before],
            *[F.min(name).alias(name) for name in min_after],
        )
        .select(
            key_col,
            "_day",
            *[
                value.alias(f"_other_{name}")
                for name, value in build_window_aggregates([key_col], "_day").items()
            ],
        )
    )
    combined = {
        **{name: F.greatest(name, f"_other_{name}") for name in max_before},
        **{name: F.least(name, f"_other_{name}") for name in min_after},
    }
    return (
        events.withColumns(build_window_aggregates([key_col, "_day"], time_col))
        .join(cross_day_aggregates, [key_col, "_day"], "left")
        .withColumns(combined)
        .drop("_day", *[f"_other_{name}" for name in combined])
    )


def _preceding_rows_window(
    partition_cols: Sequence[str], order_by: Column
) -> WindowSpec:
    # Spark evaluates a growing frame in linear time but a shrinking one in quadratic time,
    # so callers reverse the sort order to aggregate over following rows.
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def as_of_join(
    facts: DataFrame,
    events: DataFrame,
    key_col: str,
    time_col: str,
    salt_col: str,
    output_col: str,
) -> DataFrame:
    """Join each fact to its key's latest event at or before the fact's time, as a struct column.

    ``events`` must have at most one row per key and second. Facts are deduplicated by key and time
    for the lookup, so any number of them may share a key and timestamp.
    """
    facts = materialize(salted(facts, salt_col))
    event_struct = F.struct(
        time_col,
        *[column for column in events.columns if column not in (key_col, time_col)],
    )
    lookup_keys = facts.groupBy(key_col, time_col).agg(salt_bitmask())
    timeline = materialize(
        lookup_keys.join(
            events.select(key_col, time_col, event_struct.alias(output_col)),
            [key_col, time_col],
            "full",
        )
    )
    latest_events = (
        add_lag_lead_aggregates(
            timeline,
            key_col,
            time_col,
            max_before={"_earlier": F.col(output_col)},
            min_after={},
        )
        .filter(F.col(SALTS).isNotNull())
        .select(
            key_col,
            time_col,
            SALTS,
            F.coalesce(output_col, "_earlier").alias(output_col),
        )
    )
    return join_salted(facts, latest_events, [key_col, time_col])
