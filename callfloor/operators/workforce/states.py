"""Build intervals and login sessions from the agent state log, and join agent states to calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfloor.functions.clock import (
    HALF_HOUR_S,
    add_seconds,
    overlap_seconds,
    period_index,
    period_start,
    seconds_between,
)
from callfloor.functions.columns import total
from callfloor.functions.text import canonical_code, is_not_blank
from callfloor.operators.core.timeline import as_of_join, add_lag_lead_aggregates
from callfloor.sources.scratch import materialize
from callfloor.vocabulary import (
    ABANDONED,
    LOGIN,
    LOGOUT,
    MEAL_BREAK,
    NOT_READY,
    PERSONAL_TIME,
    READY,
)


def is_pause(reason: str) -> Column:
    """Return whether the row's state is NOT_READY with exactly this reason."""
    return (F.col("agent_state") == NOT_READY) & (F.col("reason") == reason)


def normalize_state_keys(states: DataFrame) -> DataFrame:
    """Drop rows with a blank extension or null timestamp, and convert the extension to canonical form."""
    valid_states = states.filter(
        is_not_blank("agent_code") & F.col("changed_at").isNotNull()
    )
    return valid_states.withColumn("agent_code", canonical_code("agent_code"))


def deduplicate_state_events(states: DataFrame) -> DataFrame:
    """Deduplicate events by extension and ``started_at``, keeping the first to arrive."""
    return (
        normalize_state_keys(states)
        .groupBy("agent_code", F.col("changed_at").alias("started_at"))
        .agg(
            F.min(F.struct("row_id", "site_id", "agent_state", "reason")).alias("event")
        )
        .select("agent_code", "started_at", "event.*")
    )


def build_state_intervals(states: DataFrame) -> DataFrame:
    """Convert each event to an interval ending at the agent's next event, and assign it to a session.

    ``login_at`` is the start of the session containing the event, or null outside any session.
    ``logout_at`` is also null if that session is never closed, because another LOGIN comes first or
    the log ends. ``arrived_late`` flags an out-of-order event, delivered after one with a later timestamp.
    """
    event_time = F.col("started_at")
    state = F.col("agent_state")
    login_time = F.when(state == LOGIN, event_time)
    logout_time = F.when(state == LOGOUT, event_time)
    events = add_lag_lead_aggregates(
        materialize(deduplicate_state_events(states)),
        "agent_code",
        "started_at",
        max_before={"_last_login": login_time, "_last_logout": logout_time},
        min_after={
            "ended_at": event_time,
            "_next_login": login_time,
            "_next_logout": logout_time,
            "_next_row_id": F.col("row_id"),
        },
    )
    session_start = F.coalesce(
        login_time, F.expr("IF(_last_logout > _last_login, NULL, _last_login)")
    )
    session_end = F.coalesce(
        logout_time, F.expr("IF(_next_login < _next_logout, NULL, _next_logout)")
    )
    return events.select(
        "agent_code",
        "started_at",
        "site_id",
        "agent_state",
        "reason",
        "ended_at",
        seconds_between("started_at", "ended_at").alias("duration_s"),
        "row_id",
        session_start.alias("login_at"),
        F.when(session_start.isNotNull(), session_end).alias("logout_at"),
        F.expr("coalesce(_next_row_id < row_id, false) AS arrived_late"),
    )


def build_login_sessions(intervals: DataFrame) -> DataFrame:
    """Aggregate intervals into one row per LOGIN. Durations are null for sessions that are not ``closed``."""
    is_closed = F.col("logout_at").isNotNull()

    def sum_duration(condition: Column) -> Column:
        return F.when(is_closed, total("duration_s", condition))

    return (
        intervals.filter("login_at IS NOT NULL")
        .groupBy("agent_code", "login_at", "logout_at")
        .agg(
            is_closed.alias("closed"),
            seconds_between("login_at", "logout_at").alias("session_s"),
            sum_duration(F.col("agent_state") == READY).alias("ready_s"),
            sum_duration(is_pause(MEAL_BREAK)).alias("meal_s"),
            sum_duration(is_pause(PERSONAL_TIME)).alias("personal_s"),
        )
    )


def find_calls_while_not_ready(calls: DataFrame, states: DataFrame) -> DataFrame:
    """Return calls that started while the agent's state was unknown or anything other than READY."""
    handled_calls = calls.filter("started_at IS NOT NULL AND agent_code <> ''").select(
        "row_id", "agent_code", "started_at"
    )
    events = deduplicate_state_events(states).select(
        "agent_code", "started_at", "agent_state", "reason"
    )
    return (
        as_of_join(handled_calls, events, "agent_code", "started_at", "row_id", "state")
        .filter(~F.col("state.agent_state").eqNullSafe(READY))
        .selectExpr(
            *handled_calls.columns,
            "state.agent_state",
            "state.reason",
            "state.started_at AS state_since",
        )
    )


def compare_staffing_to_demand(
    intervals: DataFrame, calls: DataFrame, slot_s: int = HALF_HOUR_S
) -> DataFrame:
    """Compare ready time and ready agents to total and abandoned calls per site and slot, excluding transfer legs."""
    slots = F.sequence(
        period_index("started_at", slot_s),
        period_index(add_seconds("ended_at", -1), slot_s),
    )
    slot_bounds = (
        period_start("slot", slot_s),
        period_start(F.col("slot") + 1, slot_s),
    )
    staffing = (
        intervals.filter(f"agent_state = '{READY}' AND logout_at IS NOT NULL")
        .withColumn("slot", F.explode(slots))
        .groupBy("site_id", "slot")
        .agg(
            F.sum(overlap_seconds(("started_at", "ended_at"), slot_bounds)).alias(
                "ready_s"
            ),
            F.count_distinct("agent_code").alias("ready_agents"),
        )
    )
    demand = (
        calls.filter("NOT is_transfer_leg AND started_at IS NOT NULL")
        .groupBy("site_id", period_index("started_at", slot_s).alias("slot"))
        .agg(
            F.count("*").alias("calls"),
            F.count_if(F.col("status") == ABANDONED).alias("abandoned"),
        )
    )
    measures = ["ready_s", "ready_agents", "calls", "abandoned"]
    return (
        staffing.join(demand, ["site_id", "slot"], "full")
        .fillna(0, subset=measures)
        .select("site_id", period_start("slot", slot_s).alias("slot_start"), *measures)
    )
