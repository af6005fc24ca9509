"""Build time windows for rostered shifts and assign events to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfloor.functions.clock import (
    DAY_S,
    add_seconds,
    date_of,
    dates_between,
    start_of_day,
    parse_time_of_day,
    seconds_between,
)
from callfloor.functions.columns import first_matching_label, holds
from callfloor.settings import DEFAULT_ATTENDANCE, AttendancePolicy
from callfloor.vocabulary import (
    APPROVED,
    DAY_OFF,
    FIRST_HALF_OFF,
    OVERNIGHT,
    PENDING,
    SECOND_HALF_OFF,
)

SHIFT_KEYS = ["employee_id", "shift_date"]


def build_shift_windows(
    roster: DataFrame, shift_catalog: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compute each rostered shift's start, end, break and paid time. Rostered days off and unknown codes are dropped.

    Approved half-day leave shortens the window to the other half and removes the break, but leaves
    paid time unchanged. ``day_leave`` indicates whether full-day leave is approved or pending.
    """
    start_s = parse_time_of_day("start_time")
    end_s = parse_time_of_day("end_time") + F.when(
        F.col("overnight") == OVERNIGHT, DAY_S
    ).otherwise(0)
    break_s = F.col("break_min").cast("bigint") * 60
    shift_patterns = shift_catalog.select(
        "shift_code",
        start_s.alias("start_s"),
        end_s.alias("end_s"),
        break_s.alias("break_s"),
        (end_s - start_s - break_s).alias("paid_s"),
    )
    start_offset_s = F.expr("IF(first_half_off, end_s - paid_s DIV 2, start_s)")
    end_offset_s = F.expr(
        "IF(second_half_off AND NOT first_half_off, start_s + paid_s DIV 2, end_s)"
    )
    is_half_day = holds(F.expr("first_half_off OR second_half_off"))
    day_leave = first_matching_label(
        {"approved": F.col("day_off"), "pending": F.col("day_off_pending")},
        otherwise="none",
    )
    return (
        roster.groupBy(*SHIFT_KEYS)
        .agg(F.max("shift_code").alias("shift_code"))
        .join(_leave_by_day(requests), SHIFT_KEYS, "left")
        .join(shift_patterns, "shift_code")
        .select(
            *SHIFT_KEYS,
            "shift_code",
            add_seconds(start_of_day("shift_date"), start_offset_s).alias(
                "shift_start"
            ),
            add_seconds(start_of_day("shift_date"), end_offset_s).alias("shift_end"),
            F.when(is_half_day, 0).otherwise(F.col("break_s")).alias("break_s"),
            "paid_s",
            is_half_day.alias("half_day"),
            day_leave.alias("day_leave"),
        )
    )


def _leave_by_day(requests: DataFrame) -> DataFrame:
    def has_request(kind: str, approval: str) -> Column:
        return F.expr(f"count_if(kind = '{kind}' AND approval = '{approval}') > 0")

    return requests.groupBy(*SHIFT_KEYS).agg(
        has_request(FIRST_HALF_OFF, APPROVED).alias("first_half_off"),
        has_request(SECOND_HALF_OFF, APPROVED).alias("second_half_off"),
        has_request(DAY_OFF, APPROVED).alias("day_off"),
        has_request(DAY_OFF, PENDING).alias("day_off_pending"),
    )


def attach_to_shifts(
    events: DataFrame,
    windows: DataFrame,
    time_col: str,
    policy: AttendancePolicy = DEFAULT_ATTENDANCE,
) -> DataFrame:
    """Add the ``shift_date`` of the employee's nearest shift window within ``policy.reach_s`` seconds, or null.

    Ties go to the earlier shift. Windows are bucketed by the few calendar days they cover, including
    that tolerance. This turns the interval join into an equi-join on employee and day. Each event
    joins to one small array of candidates, so no aggregation is needed after the join.
    """
    candidate_dates = dates_between(
        add_seconds("shift_start", -policy.reach_s),
        add_seconds("shift_end", policy.reach_s),
    )
    candidates = (
        windows.withColumn("_day", F.explode(candidate_dates))
        .groupBy("employee_id", "_day")
        .agg(
            F.collect_list(F.struct("shift_date", "shift_start", "shift_end")).alias(
                "_candidates"
            )
        )
    )

    def build_distance_key(window: Column) -> Column:
        before_start_s = seconds_between(time_col, window["shift_start"])
        after_end_s = seconds_between(window["shift_end"], time_col)
        return F.struct(
            F.greatest(before_start_s, after_end_s, F.lit(0)).alias("distance"),
            window["shift_date"].alias("day"),
        )

    return (
        events.withColumn("_day", date_of(time_col))
        .join(candidates, ["employee_id", "_day"], "left")
        .withColumn(
            "_nearest", F.array_min(F.transform("_candidates", build_distance_key))
        )
        .withColumn(
            "shift_date",
            F.when(F.col("_nearest.distance") <= policy.reach_s, F.col("_nearest.day")),
        )
        .drop("_day", "_candidates", "_nearest")
    )
