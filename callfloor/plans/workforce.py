"""Workforce KPIs for employees, teams and projects."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from callfloor.functions.grading import DEFAULT_BANDS, KpiBands
from callfloor.operators.workforce import kpis, scorecard
from callfloor.operators.workforce.shifts import SHIFT_KEYS
from callfloor.plans.dataset import Dataset
from callfloor.settings import DEFAULT_PAY


def shift_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the roster, punches, sessions and cleaned calls into one row per employee and shift."""
    measures = [
        "paid_s",
        "presence_s",
        "sessions",
        "login_s",
        "ready_s",
        "calls",
        "successes",
        "productive_s",
    ]
    return Dataset(spark, data_dir).shift_facts.select(
        *SHIFT_KEYS, "team", "project", *measures
    )


def calls_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calls handled per hour of presence."""
    dataset = Dataset(spark, data_dir)
    return kpis.compute_rate_by_level(
        dataset.with_team(dataset.with_calls(dataset.timesheet)), kpis.CALLS_PER_HOUR
    )


def successes_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales per hour of presence and flag rates below the minimum agreed with the client."""
    dataset = Dataset(spark, data_dir)
    return kpis.compute_successes_per_hour(
        dataset.with_team(dataset.with_calls(dataset.timesheet, sales=True))
    ).drop("shifts")


def login_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of presence time spent logged in."""
    dataset = Dataset(spark, data_dir)
    return kpis.compute_rate_by_level(
        dataset.with_team(dataset.with_sessions(dataset.timesheet)), kpis.LOGIN_RATE
    )


def productive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of presence time spent on talk, hold and after-call work."""
    dataset = Dataset(spark, data_dir)
    return kpis.compute_rate_by_level(
        dataset.with_team(dataset.with_calls(dataset.timesheet)), kpis.PRODUCTIVE_RATE
    ).drop("shifts")


def occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of ready time spent handling calls."""
    dataset = Dataset(spark, data_dir)
    facts_df = dataset.with_team(
        dataset.with_calls(dataset.with_sessions(dataset.windows))
    )
    return kpis.compute_rate_by_level(facts_df, kpis.OCCUPANCY).drop("shifts")


def shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and grade the percentage of each team's paid time in which agents were not ready for calls."""
    dataset = Dataset(spark, data_dir)
    return kpis.compute_shrinkage(
        dataset.with_team(dataset.with_sessions(dataset.windows))
    )


def adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute schedule adherence for each employee."""
    dataset = Dataset(spark, data_dir).sharing_intervals()
    return kpis.compute_adherence(
        dataset.with_schedule_overlap(dataset.with_sessions(dataset.windows))
    )


def presence_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and grade the time per shift that the employee was clocked in but not logged in."""
    dataset = Dataset(spark, data_dir)
    gaps_df = kpis.compute_presence_gaps(dataset.with_sessions(dataset.timesheet))
    return gaps_df.select(*SHIFT_KEYS, "presence_s", "login_s", "gap_s", "grade")


def wasted_hours(
    spark: SparkSession, data_dir: str, hourly_cost: Decimal = DEFAULT_PAY.hourly
) -> DataFrame:
    """Compute each team's weekly paid time spent clocked in but not logged in, with its grade and cost."""
    dataset = Dataset(spark, data_dir)
    return kpis.compute_wasted_hours(
        dataset.with_team(dataset.with_sessions(dataset.timesheet)), hourly_cost
    )


def grade_kpis(
    spark: SparkSession, data_dir: str, bands: KpiBands = DEFAULT_BANDS
) -> DataFrame:
    """Grade each employee's KPIs against the project's thresholds, flagging impossible rates for review."""
    dataset = Dataset(spark, data_dir).sharing_intervals()
    return scorecard.grade_kpis(
        dataset.with_schedule_overlap(dataset.shift_facts), bands
    )


def grade_team_kpis(
    spark: SparkSession, data_dir: str, bands: KpiBands = DEFAULT_BANDS
) -> DataFrame:
    """Grade each team's KPIs as in :func:`grade_kpis`, using team totals rather than individual employee rates."""
    dataset = Dataset(spark, data_dir).sharing_intervals()
    return scorecard.grade_kpis(
        dataset.with_schedule_overlap(dataset.shift_facts), bands, unit="team"
    )


def rank_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employees within each project, leaving those with data quality issues or too few shifts unranked."""
    dataset = Dataset(spark, data_dir)
    return scorecard.rank_agents(
        dataset.shift_facts,
        dataset["agent_crosswalk"],
        dataset["clock_punches"],
        dataset["staff"],
    )
