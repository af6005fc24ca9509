"""Apply the attendance policy to the timesheet: lateness, missing punches, absence and overtime."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfloor.functions.clock import month_of, seconds_between
from callfloor.functions.columns import first_matching_label, holds, total
from callfloor.functions.grading import DEFAULT_BANDS, KpiBands
from callfloor.operators.workforce.shifts import SHIFT_KEYS
from callfloor.settings import DEFAULT_ATTENDANCE, AttendancePolicy
from callfloor.vocabulary import APPROVED, OVERTIME, PENDING

ABSENCE_GRADES = {"excused": "green", "pending": "yellow", "unexcused": "red"}


def employee_month_keys() -> list[Column]:
    """Return the grouping keys for monthly metrics. A night shift belongs to the month in which it starts."""
    return [F.col("employee_id"), month_of("shift_date").alias("month")]


def with_lateness(
    timesheet: DataFrame, policy: AttendancePolicy = DEFAULT_ATTENDANCE
) -> DataFrame:
    """Add ``late_min`` and ``early_min`` (null if the punch is missing) and the resulting deductions.

    Late arrivals and early departures within the half-workday limit are summed into ``deducted_min``.
    One that exceeds the limit sets ``half_workday`` instead.
    """

    def compute_penalty_minutes(start_col: str, end_col: str) -> Column:
        whole_minutes = F.floor(seconds_between(start_col, end_col) / 60)
        return F.when(whole_minutes < policy.grace_min, 0).otherwise(whole_minutes)

    def compute_deduction(minutes_col: str) -> Column:
        return F.when(
            F.col(minutes_col) <= policy.half_workday_min, F.col(minutes_col)
        ).otherwise(0)

    return timesheet.withColumns(
        {
            "late_min": compute_penalty_minutes("shift_start", "entry_at"),
            "early_min": compute_penalty_minutes("exit_at", "shift_end"),
        }
    ).withColumns(
        {
            "deducted_min": compute_deduction("late_min")
            + compute_deduction("early_min"),
            "half_workday": holds(
                F.greatest("late_min", "early_min") > policy.half_workday_min
            ),
        }
    )


def with_overtime(
    timesheet: DataFrame,
    requests: DataFrame,
    policy: AttendancePolicy = DEFAULT_ATTENDANCE,
) -> DataFrame:
    """Add post-shift overtime minutes, rounded down to whole blocks and split into approved, pending and unregistered."""

    def floor_to_blocks(minutes: Column) -> Column:
        blocks = F.floor(minutes / policy.overtime_block_min).cast("bigint")
        return F.greatest(blocks, F.lit(0)) * policy.overtime_block_min

    def max_requested_minutes(approval: str) -> Column:
        return floor_to_blocks(
            F.max(F.when(F.col("approval") == approval, F.col("req_hours"))) * 60
        )

    limits = (
        requests.filter(F.col("kind") == OVERTIME)
        .groupBy(*SHIFT_KEYS)
        .agg(
            max_requested_minutes(APPROVED).alias("_approved"),
            max_requested_minutes(PENDING).alias("_pending"),
        )
    )
    return (
        timesheet.join(limits, SHIFT_KEYS, "left")
        .withColumn(
            "overtime_min",
            floor_to_blocks(seconds_between("shift_end", "exit_at") / 60),
        )
        .withColumn(
            "approved_min", F.expr("least(overtime_min, coalesce(_approved, 0))")
        )
        .withColumn(
            "pending_min",
            F.expr("least(overtime_min - approved_min, coalesce(_pending, 0))"),
        )
        .withColumn(
            "unregistered_min", F.expr("overtime_min - approved_min - pending_min")
        )
        .drop("_approved", "_pending")
    )


def with_absence(shifts: DataFrame) -> DataFrame:
    """Add the ``absence`` type for shifts with no punch or login, and each shift's length in ``days``."""
    absence = first_matching_label(
        {
            None: F.expr("punch_status <> 'no_punch' OR sessions > 0"),
            "excused": F.col("day_leave") == "approved",
            "pending": F.col("day_leave") == "pending",
        },
        otherwise="unexcused",
    )
    return shifts.withColumns(
        {"absence": absence, "days": F.when(F.col("half_day"), 0.5).otherwise(1.0)}
    )


def grade_overtime(
    timesheet: DataFrame,
    requests: DataFrame,
    policy: AttendancePolicy = DEFAULT_ATTENDANCE,
) -> DataFrame:
    """Return shifts with overtime, graded red if any is unregistered, or else yellow if any is pending."""
    grade = first_matching_label(
        {"red": F.col("unregistered_min") > 0, "yellow": F.col("pending_min") > 0}
    )
    return (
        with_overtime(timesheet, requests, policy)
        .filter("overtime_min > 0")
        .select(
            *SHIFT_KEYS,
            "overtime_min",
            "approved_min",
            "pending_min",
            "unregistered_min",
            grade.alias("grade"),
        )
    )


def grade_absences(shifts: DataFrame) -> DataFrame:
    """Return missed shifts, graded by leave approval status."""
    grade = first_matching_label(
        {color: F.col("absence") == kind for kind, color in ABSENCE_GRADES.items()}
    )
    return (
        with_absence(shifts)
        .filter("absence IS NOT NULL")
        .select(*SHIFT_KEYS, "absence", "days", grade.alias("grade"))
    )


def count_missing_punches(
    timesheet: DataFrame, policy: AttendancePolicy = DEFAULT_ATTENDANCE
) -> DataFrame:
    """Count missing punches per employee and month, with the date on which they exceeded the allowance."""
    # An employee has one shift a day, so the list holds at most 31 dates.
    exceeded_on = F.get(
        F.sort_array(F.collect_list("shift_date")), policy.missing_punch_allowance
    )
    return (
        timesheet.filter("punch_status IN ('no_entry', 'no_exit')")
        .groupBy(*employee_month_keys())
        .agg(
            F.expr("count_if(punch_status = 'no_entry') AS no_entry"),
            F.expr("count_if(punch_status = 'no_exit') AS no_exit"),
            (F.count("*") > policy.missing_punch_allowance).alias("over_allowance"),
            exceeded_on.alias("exceeded_on"),
        )
    )


def count_late_arrivals(
    timesheet: DataFrame,
    policy: AttendancePolicy = DEFAULT_ATTENDANCE,
    bands: KpiBands = DEFAULT_BANDS,
) -> DataFrame:
    """Count and grade late arrivals per employee and month, and flag loss of the attendance bonus."""
    return (
        with_lateness(timesheet, policy)
        .groupBy(*employee_month_keys())
        .agg(
            F.count("entry_at").alias("entries"),
            F.expr("count_if(late_min > 0) AS late_shifts"),
            total("late_min").alias("late_min"),
        )
        .withColumn("grade", bands.grade("late_shifts", "late_shifts"))
        .withColumn("loses_bonus", F.col("late_shifts") > policy.late_allowance)
    )


def assess_shifts(
    shifts: DataFrame,
    requests: DataFrame,
    policy: AttendancePolicy = DEFAULT_ATTENDANCE,
) -> DataFrame:
    """Add lateness, overtime and absence to a timesheet that has a ``sessions`` column."""
    return with_absence(with_overtime(with_lateness(shifts, policy), requests, policy))


def aggregate_monthly_attendance(
    assessed_shifts: DataFrame, policy: AttendancePolicy = DEFAULT_ATTENDANCE
) -> DataFrame:
    """Aggregate the output of :func:`assess_shifts` to one attendance record per employee and month."""
    return (
        assessed_shifts.groupBy(*employee_month_keys())
        .agg(
            F.count("*").alias("shifts"),
            total("presence_s").alias("presence_s"),
            F.expr(
                "count_if(punch_status IN ('no_entry', 'no_exit')) AS missing_punches"
            ),
            F.expr("count_if(late_min > 0) AS late_shifts"),
            total("deducted_min").alias("deducted_min"),
            F.count_if("half_workday").alias("half_workdays"),
            *[
                total("days", F.col("absence") == kind).alias(f"{kind}_days")
                for kind in ABSENCE_GRADES
            ],
            total("approved_min").alias("approved_overtime_min"),
        )
        .withColumn("bonus_eligible", F.col("late_shifts") <= policy.late_allowance)
    )
