"""Workforce KPIs over shift facts.

A group's rate is always a ratio of sums. A shift with an unknown numerator or denominator is
excluded from both sums.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfloor.functions.clock import (
    HOUR_S,
    dates_between,
    start_of_day,
    overlap_seconds,
    seconds_between,
    week_start,
)
from callfloor.functions.columns import safe_ratio, total
from callfloor.functions.grading import DEFAULT_BANDS, KpiBands
from callfloor.operators.core.joins import Lookup
from callfloor.operators.workforce.facts import join_employee_ids
from callfloor.operators.workforce.payroll import compute_pay_for_seconds
from callfloor.operators.workforce.shifts import SHIFT_KEYS
from callfloor.operators.workforce.states import is_pause
from callfloor.settings import DEFAULT_ATTENDANCE, DEFAULT_PAY, AttendancePolicy
from callfloor.vocabulary import LOGIN, PERSONAL_TIME, SALES

# Minimum sales per hour required by the client.
MIN_SALES_PER_HOUR = 0.6


@dataclass(frozen=True)
class Rate:
    """A KPI defined as ``scale * sum(numerator) / sum(denominator)`` over shifts matching the ``counts`` predicate."""

    name: str
    column: str
    numerator: str
    denominator: str
    scale: int
    counts: str

    def aggregate(self) -> Column:
        """Return the rate as an aggregate expression for any grouping of shift facts."""
        numerator, denominator = (
            F.expr(f"sum(IF({self.counts}, {operand}, NULL))")
            for operand in (self.numerator, self.denominator)
        )
        return safe_ratio(numerator, denominator, self.scale)


_HAS_PRESENCE = "presence_s IS NOT NULL"

CALLS_PER_HOUR = Rate(
    "calls_per_hour", "calls_per_hour", "calls", "presence_s", HOUR_S, _HAS_PRESENCE
)
SUCCESSES_PER_HOUR = Rate(
    "successes_per_hour",
    "successes_per_hour",
    "successes",
    "presence_s",
    HOUR_S,
    f"{_HAS_PRESENCE} AND project = '{SALES}'",
)
LOGIN_RATE = Rate(
    "login_rate",
    "login_pct",
    "login_s",
    "presence_s",
    100,
    f"{_HAS_PRESENCE} AND sessions > 0 AND login_s IS NOT NULL",
)
PRODUCTIVE_RATE = Rate(
    "productive_rate",
    "productive_pct",
    "productive_s",
    "presence_s",
    100,
    _HAS_PRESENCE,
)
OCCUPANCY = Rate(
    "occupancy",
    "occupancy_pct",
    "productive_s",
    "ready_s",
    100,
    "sessions > 0 AND ready_s IS NOT NULL",
)
ADHERENCE = Rate(
    "adherence",
    "adherence_pct",
    "logged_in_s - personal_in_shift_s",
    "window_s",
    100,
    "day_leave <> 'approved' AND login_s IS NOT NULL",
)


def compute_rate_by_level(facts: DataFrame, rate: Rate) -> DataFrame:
    """Compute the rate, shift count, and summed numerator and denominator per employee, team and project."""
    sums = [
        F.sum(operand).alias(operand) for operand in (rate.numerator, rate.denominator)
    ]
    return (
        facts.filter(rate.counts)
        .selectExpr(
            "*",
            "stack(3, 'employee', employee_id, 'team', team, 'project', '') AS (level, unit)",
        )
        .groupBy("level", "project", "unit")
        .agg(F.count("*").alias("shifts"), *sums)
        .withColumn(
            rate.column, safe_ratio(rate.numerator, rate.denominator, rate.scale)
        )
    )


def compute_successes_per_hour(
    facts: DataFrame, min_rate: float = MIN_SALES_PER_HOUR
) -> DataFrame:
    """Compute sales per hour of presence at each level, flagging rates under ``min_rate`` as ``below_floor``."""
    return compute_rate_by_level(facts, SUCCESSES_PER_HOUR).withColumn(
        "below_floor", F.col(SUCCESSES_PER_HOUR.column) < min_rate
    )


def compute_shrinkage(facts: DataFrame, bands: KpiBands = DEFAULT_BANDS) -> DataFrame:
    """Compute and grade the percentage of each team's paid time not spent ready, including leave and absence."""
    return (
        facts.filter("ready_s IS NOT NULL")
        .groupBy("project", "team")
        .agg(F.sum("paid_s").alias("paid_s"), F.sum("ready_s").alias("ready_s"))
        .withColumn(
            "shrinkage_pct", safe_ratio(F.expr("paid_s - ready_s"), "paid_s", 100)
        )
        .withColumn("grade", bands.grade("shrinkage", "shrinkage_pct"))
    )


def with_schedule_overlap(
    facts: DataFrame, windows: DataFrame, intervals: DataFrame, agents: Lookup
) -> DataFrame:
    """Add each shift's duration and the logged-in and personal time that overlaps it.

    Shift windows and state intervals are split at midnight and joined on employee and day, so a
    session lasting weeks joins only to shifts on the days it covers.
    """
    is_session = F.col("agent_state") == LOGIN
    spans = intervals.filter(
        F.col("logout_at").isNotNull() & (is_session | is_pause(PERSONAL_TIME))
    ).select(
        "agent_code",
        "started_at",
        F.when(is_session, F.col("logout_at"))
        .otherwise(F.col("ended_at"))
        .alias("ended_at"),
        is_session.alias("is_session"),
    )
    spans = join_employee_ids(spans, agents, "started_at").withColumn(
        "day", F.explode(dates_between("started_at", "ended_at"))
    )
    day_bounds = (start_of_day("day"), start_of_day(F.date_add("day", 1)))
    overlap_s = overlap_seconds(
        ("started_at", "ended_at"), ("shift_start", "shift_end"), day_bounds
    )
    shift_overlaps = (
        windows.withColumn("day", F.explode(dates_between("shift_start", "shift_end")))
        .join(spans, ["employee_id", "day"])
        .groupBy(*SHIFT_KEYS)
        .agg(
            total(overlap_s, F.col("is_session")).alias("logged_in_s"),
            total(overlap_s, ~F.col("is_session")).alias("personal_in_shift_s"),
        )
    )
    return (
        facts.join(shift_overlaps, SHIFT_KEYS, "left")
        .fillna(0, subset=["logged_in_s", "personal_in_shift_s"])
        .withColumn("window_s", seconds_between("shift_start", "shift_end"))
    )


def compute_adherence(facts: DataFrame) -> DataFrame:
    """Compute each employee's in-shift logged-in time, minus personal time, as a percentage of scheduled time."""
    return (
        facts.filter(ADHERENCE.counts)
        .groupBy("employee_id")
        .agg(
            F.count("*").alias("shifts"),
            F.sum("window_s").alias("window_s"),
            F.sum("logged_in_s").alias("logged_in_s"),
            F.sum("personal_in_shift_s").alias("personal_s"),
            ADHERENCE.aggregate().alias(ADHERENCE.column),
        )
    )


def compute_presence_gaps(
    facts: DataFrame, bands: KpiBands = DEFAULT_BANDS
) -> DataFrame:
    """Compute and grade ``gap_s``, presence time minus login time, dropping shifts where either is null."""
    return (
        facts.withColumn("gap_s", F.expr("presence_s - login_s"))
        .filter("gap_s IS NOT NULL")
        .withColumn("grade", bands.grade("presence_gap", "gap_s"))
    )


def compute_wasted_hours(
    facts: DataFrame,
    hourly_cost: Decimal = DEFAULT_PAY.hourly,
    policy: AttendancePolicy = DEFAULT_ATTENDANCE,
    bands: KpiBands = DEFAULT_BANDS,
) -> DataFrame:
    """Sum presence gap time beyond the idle allowance per team and week, and add its cost and grade.

    Each shift's excess is clamped at zero, so one shift cannot offset another.
    """
    wasted_s = F.greatest(F.col("gap_s") - policy.idle_allowance_s, F.lit(0))
    return (
        compute_presence_gaps(facts, bands)
        .groupBy("team", week_start("shift_date").alias("week_start"))
        .agg(F.count("*").alias("shifts"), F.sum(wasted_s).alias("wasted_s"))
        .withColumn("cost", compute_pay_for_seconds("wasted_s", hourly_cost))
        .withColumn("grade", bands.grade("wasted_time", "wasted_s"))
    )
