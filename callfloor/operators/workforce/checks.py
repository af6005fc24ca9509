"""Data quality checks for the state log and clock punches. Violations are reported, never repaired."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfloor.functions.clock import date_of
from callfloor.functions.columns import all_matching_labels, any_of, holds
from callfloor.functions.text import is_not_blank
from callfloor.operators.calls.rules import resolve_agents
from callfloor.operators.core.joins import Lookup
from callfloor.operators.workforce.facts import join_employee_ids
from callfloor.operators.workforce.shifts import attach_to_shifts
from callfloor.operators.workforce.states import build_state_intervals
from callfloor.settings import DEFAULT_ATTENDANCE, AttendancePolicy
from callfloor.sources.scratch import materialize
from callfloor.vocabulary import AGENT_STATES, LOGIN, NOT_READY


def check_state_log(
    states: DataFrame,
    agents: Lookup,
    shift_windows: DataFrame,
    policy: AttendancePolicy = DEFAULT_ATTENDANCE,
) -> DataFrame:
    """Return one row per ``row_id`` and ``problem``. Rows with a missing or duplicate key skip the other checks."""
    intervals = materialize(build_state_intervals(states))
    has_key = is_not_blank("agent_code") & F.col("changed_at").isNotNull()
    key_violations = states.join(intervals, "row_id", "left_anti").select(
        "row_id", F.when(has_key, "duplicate_key").otherwise("no_key").alias("problem")
    )
    state = F.col("agent_state")
    checks = {
        "unknown_agent": F.col("unknown_code"),
        "unknown_state": ~holds(state.isin(*AGENT_STATES)),
        "no_reason": (state == NOT_READY) & ~is_not_blank("reason"),
        "out_of_order": F.col("arrived_late"),
        "unclosed_login": (state == LOGIN) & F.col("logout_at").isNull(),
        "outside_session": F.col("login_at").isNull(),
    }
    state_violations = resolve_agents(intervals, agents).select(
        "row_id", F.explode(all_matching_labels(checks)).alias("problem")
    )
    shift_violations = (
        attach_to_shifts(
            join_employee_ids(intervals, agents, "row_id"),
            shift_windows,
            "started_at",
            policy,
        )
        .filter("shift_date IS NULL")
        .selectExpr("row_id", "'outside_shift' AS problem")
    )
    return key_violations.unionByName(state_violations).unionByName(shift_violations)


def check_punches(
    punches: DataFrame, staff: DataFrame, policy: AttendancePolicy = DEFAULT_ATTENDANCE
) -> DataFrame:
    """Return the distinct punches that violate a constraint, with a ``copies`` count and a flag per constraint."""
    key_cols = ["employee_id", "punched_at"]
    distinct_punches = materialize(
        punches.groupBy(*key_cols, "device").agg(F.count("*").alias("copies"))
    )
    duplicate_keys = (
        distinct_punches.groupBy(*key_cols)
        .agg((F.sum("copies") > 1).alias("repeated"))
        .filter("repeated")
    )
    hire_dates = staff.selectExpr("employee_id", "hire_date", "true AS on_staff")
    checks = {
        "duplicate_key": holds(F.col("repeated")),
        "no_time": F.col("punched_at").isNull(),
        "unknown_employee": F.col("on_staff").isNull(),
        "unknown_device": ~holds(F.col("device").isin(*policy.devices)),
        "before_hire": holds(date_of("punched_at") < F.col("hire_date")),
    }
    return (
        Lookup.measured(hire_dates, ["employee_id"])
        .attach(distinct_punches, "punched_at")
        .join(duplicate_keys, key_cols, "left")
        .select(
            *distinct_punches.columns,
            *[condition.alias(name) for name, condition in checks.items()]
        )
        .filter(any_of(map(F.col, checks)))
    )
