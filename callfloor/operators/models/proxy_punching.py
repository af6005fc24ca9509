"""Detect proxy punching, where one employee clocks in for another.

A proxy punch has two signals: the employee has no phone activity around that time, and a colleague
punched on the same device within seconds. Either alone is common, but repeated matches with the same
colleague are not. Results are for a shift lead to investigate and are not proof.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfloor.functions.clock import DAY_S, epoch_seconds
from callfloor.functions.columns import safe_ratio
from callfloor.functions.text import is_not_blank
from callfloor.operators.core.joins import Lookup
from callfloor.operators.workforce.facts import join_employee_ids
from callfloor.operators.workforce.states import normalize_state_keys
from callfloor.operators.workforce.timesheet import filter_valid_punches
from callfloor.sources.scratch import materialize

_PAIR_KEYS = ["employee_id", "helper_id"]
_DEVICE_PERIOD_KEYS = ["site_id", "device", "period"]


def get_phone_activity(states: DataFrame, agents: Lookup) -> DataFrame:
    """Return the ``employee_id`` and epoch ``second`` of every state change on a linked extension."""
    employee_states = join_employee_ids(normalize_state_keys(states), agents, "row_id")
    return employee_states.select(
        "employee_id", epoch_seconds("changed_at").alias("second")
    )


def detect_proxy_punching(
    punches: DataFrame,
    activity: DataFrame,
    punch_tolerance_s: int = 30,
    activity_tolerance_s: int = 600,
    min_days: int = 3,
    min_share: float = 0.5,
) -> DataFrame:
    """Return one row per employee and ``helper_id`` who co-punch on at least ``min_days`` days.

    A co-punch is two punches on the same site and device within ``punch_tolerance_s``. A punch is backed if its
    employee has ``activity`` within ``activity_tolerance_s``, so staff who do not log in are never backed.
    ``unbacked_days`` counts the ``shared_days`` with a co-punch where only the helper is backed. A pair is
    ``suspected`` if that count reaches both ``min_days`` and ``min_share`` of the shared days, which
    distinguishes proxy punching from commuting together.
    """
    valid_punches = filter_valid_punches(punches).filter(is_not_blank("device"))
    distinct_punches = valid_punches.select(
        "employee_id", "site_id", "device", epoch_seconds("punched_at").alias("second")
    ).distinct()
    activity_candidates = _explode_adjacent_periods(
        distinct_punches, activity_tolerance_s
    ).join(
        _time_bounds_by_period(activity, activity_tolerance_s, "employee_id"),
        ["employee_id", "period"],
        "left",
    )
    labeled_punches = materialize(
        activity_candidates.groupBy(*distinct_punches.columns).agg(
            F.expr(f"count_if({_is_within(activity_tolerance_s)}) > 0 AS backed")
        )
    )
    is_suspected = (F.col("unbacked_days") >= min_days) & (
        safe_ratio("unbacked_days", "shared_days") >= min_share
    )
    return (
        _find_co_punch_days(labeled_punches, punch_tolerance_s)
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.count("*").alias("shared_days"),
            F.count_if("covered").alias("unbacked_days"),
        )
        .filter(F.col("shared_days") >= min_days)
        .withColumn("suspected", is_suspected)
    )


def _find_co_punch_days(punches: DataFrame, tolerance_s: int) -> DataFrame:
    """Return one row per pair and employee punch date, ``covered`` if only the helper was backed in some co-punch.

    To limit join fan-out, each punch is matched only to employees on the same device in three adjacent periods.
    """
    helper_punches = punches.withColumnsRenamed(
        {"employee_id": "helper_id", "backed": "helper_backed"}
    )
    return (
        _explode_adjacent_periods(punches, tolerance_s)
        .join(
            _time_bounds_by_period(
                helper_punches,
                tolerance_s,
                "helper_id",
                "helper_backed",
                "site_id",
                "device",
            ),
            _DEVICE_PERIOD_KEYS,
        )
        .filter(f"helper_id <> employee_id AND {_is_within(tolerance_s)}")
        .groupBy(*_PAIR_KEYS, F.floor(F.col("second") / DAY_S))
        .agg(F.expr("bool_or(helper_backed AND NOT backed) AS covered"))
    )


def _time_bounds_by_period(events: DataFrame, period_s: int, *keys: str) -> DataFrame:
    """Return the ``first`` and ``last`` event second per key and period.

    A timestamp within ``period_s`` of any event in the period is also within ``period_s`` of one of these bounds.
    """
    period = F.floor(F.col("second") / period_s).alias("period")
    return events.groupBy(*keys, period).agg(
        F.min("second").alias("first"), F.max("second").alias("last")
    )


def _explode_adjacent_periods(events: DataFrame, period_s: int) -> DataFrame:
    period = F.floor(F.col("second") / period_s)
    return events.withColumn("period", F.explode(F.sequence(period - 1, period + 1)))


def _is_within(tolerance_s: int) -> str:
    return f"second BETWEEN first - {tolerance_s} AND last + {tolerance_s}"
