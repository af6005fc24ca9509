"""HR reports: shifts, timesheets, lateness, absence, overtime and the monthly close."""

from pyspark.sql import DataFrame, SparkSession

from callfloor.jobs.monthly_close import close_months, read_closed_months
from callfloor.operators.workforce import attendance, checks, payroll, shifts, timesheet
from callfloor.operators.workforce.shifts import SHIFT_KEYS
from callfloor.plans.dataset import Dataset
from callfloor.settings import DEFAULT_PAY, PayRates
from callfloor.sources.reports import csv_writer, new_run_id
from callfloor.sources.scratch import materialize, create_scratch_dir


def shift_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and paid time of each rostered shift, accounting for overnight shifts and leave."""
    data = Dataset(spark, data_dir)
    return shifts.build_shift_windows(
        data["roster"], data["shift_catalog"], data["time_requests"]
    )


def collapse_double_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's clock punches, merging those less than five minutes apart."""
    return Dataset(spark, data_dir).punch_groups


def build_timesheet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the entry, exit and presence time of each shift, and write unmatched punches to CSV."""
    data = Dataset(spark, data_dir)
    output_dir = output or create_scratch_dir(spark, "unattached-punches")
    punch_groups = materialize(data.punch_groups)
    csv_writer(timesheet.find_unmatched_punches(punch_groups, data.windows)).save(
        f"{output_dir}/{new_run_id()}"
    )
    timesheet_df = timesheet.build_timesheet(punch_groups, data.windows)
    return timesheet_df.select(
        *SHIFT_KEYS, "punch_groups", "entry_at", "exit_at", "presence_s", "punch_status"
    )


def unattached_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return punches that match no rostered shift. These often indicate a roster error."""
    data = Dataset(spark, data_dir)
    return timesheet.find_unmatched_punches(data.punch_groups, data.windows)


def missing_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing punches per employee and month, and flag totals over the allowance."""
    return attendance.count_missing_punches(Dataset(spark, data_dir).timesheet)


def late_and_early(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late arrival and early exit minutes for each shift with punches, with the deduction or penalty."""
    punched_shifts = Dataset(spark, data_dir).timesheet.filter("punch_groups > 0")
    return attendance.with_lateness(punched_shifts).select(
        *SHIFT_KEYS, "late_min", "early_min", "deducted_min", "half_workday"
    )


def late_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and grade late arrivals per employee and month, and flag loss of the attendance bonus."""
    return attendance.count_late_arrivals(Dataset(spark, data_dir).timesheet)


def classify_absence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify shifts with no punch or login as excused, pending or unexcused absences."""
    data = Dataset(spark, data_dir)
    return attendance.grade_absences(data.with_sessions(data.timesheet))


def overtime_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overtime per shift, rounded down to whole blocks and split into approved, pending and unregistered."""
    data = Dataset(spark, data_dir)
    return attendance.grade_overtime(data.timesheet, data["time_requests"])


def monthly_attendance_close(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one attendance record per employee and month, partitioned by month, and return all closed months."""
    output_dir = output or create_scratch_dir(spark, "attendance")
    close_months(
        attendance.aggregate_monthly_attendance(
            Dataset(spark, data_dir).assessed_shifts
        ),
        output_dir,
    )
    return read_closed_months(spark, output_dir)


def attendance_pay_adjustments(
    spark: SparkSession, data_dir: str, rates: PayRates = DEFAULT_PAY
) -> DataFrame:
    """Compute each employee's monthly lateness and absence deductions and night, holiday and overtime premiums."""
    data = Dataset(spark, data_dir)
    adjustments = payroll.compute_pay_adjustments(
        data.assessed_shifts, data["pay_rates"], data["public_holidays"], rates
    )
    return adjustments.drop("net_adjustment")


def check_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return punches with a duplicate key, null timestamp, unknown employee or device, or date before the hire date."""
    data = Dataset(spark, data_dir)
    return checks.check_punches(data["clock_punches"], data["staff"])
