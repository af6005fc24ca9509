"""The fact table behind all workforce KPIs, with one record per employee and shift.

Each source is aggregated to that grain before joining, so the joins are one-to-one and
do not fan out. A report adds only the metrics that it needs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfloor.functions.columns import total
from callfloor.operators.calls.metrics import is_sale
from callfloor.operators.core.joins import Lookup
from callfloor.operators.workforce.shifts import SHIFT_KEYS, attach_to_shifts
from callfloor.settings import DEFAULT_ATTENDANCE, AttendancePolicy


def join_employee_ids(df: DataFrame, agents: Lookup, salt_col: str) -> DataFrame:
    """Add ``employee_id`` by extension and drop unmatched rows. Unconfirmed links count as matches."""
    return (
        agents.attach(df, salt_col, how="inner")
        .filter("employee_id <> ''")
        .drop("confirmed")
    )


def with_team(shifts: DataFrame, staff: DataFrame) -> DataFrame:
    """Add the employee's ``team`` and ``project`` from the HR list, or empty strings if unknown."""
    joined = shifts.join(
        staff.select("employee_id", "team", "project"), "employee_id", "left"
    )
    return joined.fillna("", subset=["team", "project"])


def with_sessions(
    shifts: DataFrame,
    shift_windows: DataFrame,
    sessions: DataFrame,
    agents: Lookup,
    policy: AttendancePolicy = DEFAULT_ATTENDANCE,
) -> DataFrame:
    """Add the number of ``sessions``, their ``login_s`` and ``ready_s``, and the first login and last logout.

    Like presence time, logged-in time excludes the meal break. Durations are 0 for a shift with no
    sessions, and null if any session was never closed.
    """

    def null_unless_all_closed(value: Column) -> Column:
        return F.when(F.bool_and("closed"), value)

    duration_exprs = {
        "login_s": "session_s - meal_s",
        "ready_s": "ready_s",
        "personal_s": "personal_s",
    }
    per_shift = (
        attach_to_shifts(
            join_employee_ids(sessions, agents, "login_at"),
            shift_windows,
            "login_at",
            policy,
        )
        .groupBy(*SHIFT_KEYS)
        .agg(
            F.count("*").alias("sessions"),
            *[
                null_unless_all_closed(F.sum(F.expr(expr))).alias(name)
                for name, expr in duration_exprs.items()
            ],
            F.min("login_at").alias("first_login_at"),
            null_unless_all_closed(F.max("logout_at")).alias("last_logout_at"),
        )
    )
    zero_filled_cols = {
        name: F.expr(f"IF(sessions IS NULL, 0, {name})")
        for name in ("sessions", *duration_exprs)
    }
    return shifts.join(per_shift, SHIFT_KEYS, "left").withColumns(zero_filled_cols)


def with_calls(shifts: DataFrame, calls: DataFrame, agents: Lookup) -> DataFrame:
    """Add ``calls`` (excluding transfer legs), ``productive_s`` and, if outcomes are coded, ``successes``.

    Productive time includes transfer legs but excludes stuck lines and unparseable durations.
    """
    aggregates = {
        "calls": F.expr("count_if(NOT is_transfer_leg)"),
        "productive_s": total(
            "handle_s", F.expr("NOT unreadable AND NOT is_stuck_line")
        ),
    }
    if "outcome_l2" in calls.columns:
        aggregates["successes"] = F.count_if(is_sale())
    per_extension = calls.groupBy("agent_code", "shift_date").agg(
        *[value.alias(name) for name, value in aggregates.items()]
    )
    employee_calls = join_employee_ids(per_extension, agents, "shift_date")
    per_shift = employee_calls.groupBy(*SHIFT_KEYS).agg(
        *[F.sum(name).alias(name) for name in aggregates]
    )
    return shifts.join(per_shift, SHIFT_KEYS, "left").fillna(0, subset=list(aggregates))
