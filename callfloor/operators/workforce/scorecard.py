"""KPI grades for employees and teams, and employee rankings, always computed within a project."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfloor.functions.clock import date_of
from callfloor.functions.columns import first_matching_label
from callfloor.functions.grading import DEFAULT_BANDS, KpiBands
from callfloor.operators.calls.lookups import normalize_crosswalk
from callfloor.operators.core.ordering import rank_descending
from callfloor.operators.workforce.kpis import (
    ADHERENCE,
    CALLS_PER_HOUR,
    LOGIN_RATE,
    OCCUPANCY,
    PRODUCTIVE_RATE,
    SUCCESSES_PER_HOUR,
    Rate,
)
from callfloor.sources.scratch import materialize
from callfloor.vocabulary import SALES, SUPPORT

MIN_RANKED_SHIFTS = 8

_UTILIZATION_RATES = (LOGIN_RATE, PRODUCTIVE_RATE, OCCUPANCY)


def _aggregate_rates(facts: DataFrame, unit: str, *rates: Rate) -> DataFrame:
    return (
        facts.filter(F.col("project").isin(SALES, SUPPORT))
        .groupBy(unit, "project")
        .agg(
            F.expr("count_if(presence_s > 0) AS shifts"),
            *[rate.aggregate().alias(rate.name) for rate in rates]
        )
    )


def grade_kpis(
    facts: DataFrame, bands: KpiBands = DEFAULT_BANDS, unit: str = "employee_id"
) -> DataFrame:
    """Return one graded row per employee or team and ``metric``, omitting null values.

    All rates are computed in a single aggregation.
    """
    rates = (CALLS_PER_HOUR, SUCCESSES_PER_HOUR, *_UTILIZATION_RATES, ADHERENCE)
    metrics = [rate.name for rate in rates]
    grade = F.coalesce(
        *[
            F.when(F.col("metric") == metric, bands.grade(metric, "kpi_value"))
            for metric in metrics
        ]
    )
    return (
        _aggregate_rates(facts, unit, *rates)
        .unpivot([unit, "project"], metrics, "metric", "kpi_value")
        .filter("kpi_value IS NOT NULL")
        .select(unit, "metric", "project", "kpi_value")
        .withColumns({"grade": grade, "kpi_version": F.lit(bands.version)})
    )


def rank_agents(
    facts: DataFrame,
    crosswalk: DataFrame,
    punches: DataFrame,
    staff: DataFrame,
    min_shifts: int = MIN_RANKED_SHIFTS,
) -> DataFrame:
    """Rank sales staff by sales per hour and support staff by calls per hour.

    Employees with data quality issues or too few shifts get an ``unranked_reason`` instead of a rank.
    """
    unconfirmed_flags = (
        normalize_crosswalk(crosswalk)
        .groupBy("employee_id")
        .agg(F.expr("bool_or(NOT confirmed) AS doubted"))
    )
    first_punches = punches.groupBy("employee_id").agg(
        date_of(F.min("punched_at")).alias("first_punch_date")
    )
    score = F.when(F.col("project") == SALES, F.col(SUCCESSES_PER_HOUR.name)).otherwise(
        F.col(CALLS_PER_HOUR.name)
    )
    unranked_reason = first_matching_label(
        {
            "unconfirmed_match": F.col("doubted"),
            "before_hire": F.expr("first_punch_date < hire_date"),
            "rate_above_100": F.greatest(*[rate.name for rate in _UTILIZATION_RATES])
            > 100,
            "few_shifts": F.col("shifts") < min_shifts,
        }
    )
    employee_scores = (
        _aggregate_rates(
            facts,
            "employee_id",
            CALLS_PER_HOUR,
            SUCCESSES_PER_HOUR,
            *_UTILIZATION_RATES
        )
        .join(unconfirmed_flags, "employee_id", "left")
        .join(first_punches, "employee_id", "left")
        .join(staff.select("employee_id", "hire_date"), "employee_id", "left")
        .select(
            "employee_id",
            "project",
            "shifts",
            score.alias("score"),
            unranked_reason.alias("unranked_reason"),
        )
    )
    ranking_input = materialize(
        employee_scores.withColumn(
            "ranked_score", F.expr("IF(unranked_reason IS NULL, score, NULL)")
        )
    )
    ranked = rank_descending(
        ranking_input, ["project"], "ranked_score", "employee_id", "project_rank"
    )
    return ranked.select(*employee_scores.columns, "project_rank")
