"""Derive entry and exit times per shift from clock punches, which have no in/out indicator."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callfloor.functions.clock import period_index, seconds_between
from callfloor.functions.columns import first_matching_label
from callfloor.functions.text import is_not_blank
from callfloor.operators.workforce.shifts import SHIFT_KEYS, attach_to_shifts
from callfloor.settings import DEFAULT_ATTENDANCE, AttendancePolicy


def filter_valid_punches(punches: DataFrame) -> DataFrame:
    """Keep punches with a non-blank employee ID and a non-null timestamp."""
    return punches.filter(is_not_blank("employee_id") & F.col("punched_at").isNotNull())


def collapse_double_punches(
    punches: DataFrame, policy: AttendancePolicy = DEFAULT_ATTENDANCE
) -> DataFrame:
    """Sessionize each employee's closely spaced punches into groups with ``first_at`` and ``last_at``.

    Punches in the same time bucket of ``policy.double_punch_s`` seconds always share a group, so they
    are pre-aggregated. This limits the per-employee sort to one row per bucket (288 a day by
    default), however many punches a malfunctioning clock sends.
    """
    bucketed_punches = (
        filter_valid_punches(punches)
        .groupBy("employee_id", period_index("punched_at", policy.double_punch_s))
        .agg(
            F.min("punched_at").alias("first_at"),
            F.max("punched_at").alias("last_at"),
            F.count_distinct("punched_at").alias("punches"),
        )
    )
    employee_window = Window.partitionBy("employee_id").orderBy("first_at")
    gap_s = seconds_between(F.lag("last_at").over(employee_window), "first_at")
    return (
        bucketed_punches.withColumn("opens_group", gap_s >= policy.double_punch_s)
        .withColumn("group", F.count_if("opens_group").over(employee_window))
        .groupBy("employee_id", "group")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("punches").alias("punches"),
        )
        .drop("group")
    )


def build_timesheet(
    punch_groups: DataFrame,
    windows: DataFrame,
    policy: AttendancePolicy = DEFAULT_ATTENDANCE,
) -> DataFrame:
    """Add ``entry_at``, ``exit_at``, ``presence_s`` and ``punch_status`` to the shift windows.

    A single punch group is treated as the entry or the exit, depending on which shift boundary is
    closer. The other timestamp and the presence time are then null.
    """
    shift_punches = (
        attach_to_shifts(punch_groups, windows, "first_at", policy)
        .groupBy(*SHIFT_KEYS)
        .agg(
            F.count("*").alias("punch_groups"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )
    is_closer_to_start = F.abs(seconds_between("shift_start", "first_at")) <= F.abs(
        seconds_between("shift_end", "first_at")
    )
    status = first_matching_label(
        {
            "no_punch": F.col("first_at").isNull(),
            "complete": F.col("punch_groups") > 1,
            "no_exit": is_closer_to_start,
        },
        otherwise="no_entry",
    )
    presence_s = F.greatest(
        seconds_between("first_at", "last_at") - F.col("break_s"), F.lit(0)
    )
    return (
        windows.join(shift_punches, SHIFT_KEYS, "left")
        .withColumn("punch_status", status)
        .withColumns(
            {
                "punch_groups": F.expr("coalesce(punch_groups, 0)"),
                "entry_at": F.expr("IF(punch_status <> 'no_entry', first_at, NULL)"),
                "exit_at": F.expr("IF(punch_status <> 'no_exit', last_at, NULL)"),
                "presence_s": F.when(F.col("punch_status") == "complete", presence_s),
            }
        )
        .drop("first_at", "last_at")
    )


def find_unmatched_punches(
    punch_groups: DataFrame,
    windows: DataFrame,
    policy: AttendancePolicy = DEFAULT_ATTENDANCE,
) -> DataFrame:
    """Return punch groups that match none of the employee's shifts and are therefore excluded from the timesheet."""
    return (
        attach_to_shifts(punch_groups, windows, "first_at", policy)
        .filter("shift_date IS NULL")
        .select(*punch_groups.columns)
    )
