"""Monthly payroll deductions and premiums derived from attendance."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfloor.functions.clock import DAY_S, HOUR_S, epoch_seconds
from callfloor.functions.columns import ColumnLike, as_column, total
from callfloor.operators.core.joins import Lookup
from callfloor.operators.workforce.attendance import employee_month_keys
from callfloor.settings import DEFAULT_PAY, PayRates


def compute_pay_for_seconds(seconds: ColumnLike, hourly_rate: Decimal) -> Column:
    """Convert seconds to pay using decimal arithmetic, rounding only the final result to two places."""
    return F.round(
        as_column(seconds).cast("decimal(18,0)") * F.lit(hourly_rate) / HOUR_S, 2
    ).cast("decimal(18,2)")


def with_hourly_pay(shifts: DataFrame, pay_history: DataFrame) -> DataFrame:
    """Add the ``hourly_pay`` effective on the shift date, or null if there is none.

    If an employee has several entries with the same effective date, the last one entered supersedes the others.
    Non-positive pay is treated as null.
    """
    pay_entries = (
        pay_history.filter("valid_from IS NOT NULL")
        .groupBy("employee_id", "valid_from")
        .agg(
            F.max_by(F.expr("IF(hourly_pay > 0, hourly_pay, NULL)"), "row_id").alias(
                "pay"
            )
        )
        .groupBy("employee_id")
        .agg(F.collect_list(F.struct("valid_from", "pay")).alias("entries"))
    )
    effective_pay = F.expr(
        "array_max(filter(entries, entry -> entry.valid_from <= shift_date)).pay"
    )
    return (
        shifts.join(pay_entries, "employee_id", "left")
        .withColumn("hourly_pay", effective_pay)
        .drop("entries")
    )


def compute_pay_adjustments(
    assessed_shifts: DataFrame,
    pay_history: DataFrame,
    holidays: DataFrame,
    rates: PayRates = DEFAULT_PAY,
) -> DataFrame:
    """Compute deductions, premiums and the ``net_adjustment`` per employee and month.

    Deductions cover late and early minutes, half a shift's paid time for a half workday, and the paid time of an
    unexcused absence. Additions are approved overtime and two premiums on worked time, defined as clocked time within
    the shift and its approved overtime. The night premium applies to night hours. The holiday premium applies to all
    worked time minus the break if the shift starts on a holiday. Premiums do not compound.

    Each shift uses the employee's pay rate effective on its date. Shifts without a rate are counted in
    ``unpriced_shifts`` and excluded from the amounts. Amounts are rounded only after summing.
    """
    work_start_s = epoch_seconds(F.greatest("entry_at", "shift_start"))
    paid_until_s = epoch_seconds("shift_end") + F.col("approved_min") * 60
    work_end_s = F.greatest(
        F.when(
            F.col("punch_status") == "complete",
            F.least(epoch_seconds("exit_at"), paid_until_s),
        ),
        work_start_s,
    )
    holiday_s = F.when(
        F.col("holiday"),
        F.greatest(work_end_s - work_start_s - F.col("break_s"), F.lit(0)),
    )
    adjustments = {
        "late_deduction": (
            F.expr("deducted_min * 60 + IF(half_workday, paid_s DIV 2, 0)"),
            1,
        ),
        "absence_deduction": (
            F.expr("IF(absence = 'unexcused', bigint(paid_s * days), 0)"),
            1,
        ),
        "overtime_pay": (F.col("approved_min") * 60, rates.overtime_factor),
        "night_premium": (
            _cumulative_night_seconds(work_end_s, rates)
            - _cumulative_night_seconds(work_start_s, rates),
            rates.night_premium,
        ),
        "holiday_premium": (holiday_s, rates.holiday_premium),
    }

    def sum_pay(seconds: Column, factor: Decimal | int) -> Column:
        pay_seconds = total(seconds * F.col("hourly_pay")).cast("decimal(22,2)")
        return F.round(pay_seconds * F.lit(factor) / HOUR_S, 2).cast("decimal(18,2)")

    holiday_dates = holidays.selectExpr(
        "holiday_date AS shift_date", "true AS holiday"
    ).distinct()
    holiday_lookup = Lookup.measured(holiday_dates, ["shift_date"])
    net_expr = " ".join(
        f"{'-' if name.endswith('_deduction') else '+'} {name}" for name in adjustments
    )
    return (
        holiday_lookup.attach(
            with_hourly_pay(assessed_shifts, pay_history), "employee_id"
        )
        .groupBy(*employee_month_keys())
        .agg(
            F.count_if(F.col("hourly_pay").isNull()).alias("unpriced_shifts"),
            *[
                sum_pay(*adjustment).alias(name)
                for name, adjustment in adjustments.items()
            ],
        )
        .withColumn("net_adjustment", F.expr(net_expr).cast("decimal(18,2)"))
    )


def _cumulative_night_seconds(epoch_s: Column, rates: PayRates) -> Column:
    """Return the cumulative night seconds up to ``epoch_s``.

    Subtracting two results gives the night seconds in an interval of any length.
    """
    since_night_start_s = epoch_s - rates.night_start_hour * HOUR_S
    night_length_s = (rates.night_end_hour - rates.night_start_hour) % 24 * HOUR_S
    return F.floor(since_night_start_s / DAY_S) * night_length_s + F.least(
        F.pmod(since_night_start_s, F.lit(DAY_S)), F.lit(night_length_s)
    )
