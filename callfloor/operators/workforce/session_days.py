"""Build login sessions from one summary per agent and day, so a late event updates only its own day's row.

Each summary lists the sessions that start and end on that day. For sessions that cross midnight, it stores partial
aggregates: the activity before the day's first login or logout, and the session still open at the end of the day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callfloor.functions.clock import date_of, seconds_between
from callfloor.functions.columns import total
from callfloor.operators.workforce.states import normalize_state_keys
from callfloor.vocabulary import LOGIN, LOGOUT, READY

AGENT_DAY_KEYS = ("agent_code", "day")

DAY_SCHEMA = (
    "agent_code string, day date, "
    "sessions array<struct<login_at: timestamp_ntz, logout_at: timestamp_ntz, ready_s: bigint>>, "
    "first_at timestamp_ntz, first_marker struct<changed_at: timestamp_ntz, agent_state: string>, "
    "early_ready_s bigint, open_session struct<login_at: timestamp_ntz, ready_s: bigint>, ready_since timestamp_ntz"
)


def collect_daily_events(states: DataFrame) -> DataFrame:
    """Collect the sorted, distinct ``events`` per agent and day. In a streaming query, this is Spark's keyed state."""
    event = F.struct("changed_at", "row_id", "agent_state")
    by_agent_day = normalize_state_keys(states).groupBy(
        "agent_code", date_of("changed_at").alias("day")
    )
    return by_agent_day.agg(F.sort_array(F.collect_set(event)).alias("events"))


def summarize_days(daily_events: DataFrame) -> DataFrame:
    """Aggregate daily events into :data:`DAY_SCHEMA` rows.

    A *marker* is a login or logout, and each one starts a new segment of events.
    """
    dedup_expr = "filter(events, (event, i) -> NOT event.changed_at <=> get(events, i - 1).changed_at)"
    state = F.col("agent_state")
    agent_day_window = Window.partitionBy(*AGENT_DAY_KEYS).orderBy("changed_at")
    marker = F.when(state.isin(LOGIN, LOGOUT), F.struct("changed_at", "agent_state"))
    window_columns = {
        "begin": F.last(marker, ignorenulls=True).over(agent_day_window),
        "end": F.lead(marker).over(agent_day_window),
        "next_at": F.lead("changed_at").over(agent_day_window),
    }
    segments = (
        daily_events.select(*AGENT_DAY_KEYS, F.inline(F.expr(dedup_expr)))
        .withColumns(window_columns)
        .groupBy(*AGENT_DAY_KEYS, "begin")
        .agg(
            F.min("changed_at").alias("first_at"),
            F.max("end").alias("end"),
            total(seconds_between("changed_at", "next_at"), state == READY).alias(
                "ready_s"
            ),
            F.max(
                F.when(
                    (state == READY) & F.col("next_at").isNull(), F.col("changed_at")
                )
            ).alias("ready_since"),
        )
    )
    is_session = F.col("begin.agent_state") == LOGIN
    login_at = F.col("first_at").alias("login_at")
    closed_session = F.struct(
        login_at, F.col("end.changed_at").alias("logout_at"), "ready_s"
    )
    return segments.groupBy(*AGENT_DAY_KEYS).agg(
        F.collect_list(
            F.when(is_session & (F.col("end.agent_state") == LOGOUT), closed_session)
        ).alias("sessions"),
        F.min("first_at").alias("first_at"),
        F.min("begin").alias("first_marker"),
        total("ready_s", F.col("begin").isNull()).alias("early_ready_s"),
        F.max(
            F.when(is_session & F.col("end").isNull(), F.struct(login_at, "ready_s"))
        ).alias("open_session"),
        F.max("ready_since").alias("ready_since"),
    )


def build_closed_sessions(summaries: DataFrame) -> DataFrame:
    """Return one row per closed session, merging the daily partial aggregates of sessions that cross midnight."""
    agent_window = Window.partitionBy("agent_code").orderBy("day")
    end_of_day_state = F.when(
        F.col("first_marker").isNotNull(), F.struct("open_session")
    )
    previous_state = F.last(end_of_day_state, ignorenulls=True).over(
        agent_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overnight_sessions = (
        summaries.withColumns(
            {
                "carried": previous_state["open_session"],
                "ready_since": F.lag("ready_since").over(agent_window),
            }
        )
        .filter("carried IS NOT NULL")
        .groupBy("agent_code", "carried")
        .agg(
            F.max("first_marker").alias("end"),
            (
                total("early_ready_s")
                + total(seconds_between("ready_since", "first_at"))
            ).alias("later_ready_s"),
        )
        .filter(F.col("end.agent_state") == LOGOUT)
        .selectExpr(
            "agent_code",
            "carried.login_at",
            "end.changed_at",
            "carried.ready_s + later_ready_s",
        )
    )
    session_s = seconds_between("login_at", "logout_at").alias("session_s")
    sessions = summaries.select("agent_code", F.inline("sessions")).union(
        overnight_sessions
    )
    return sessions.select("agent_code", "login_at", "logout_at", session_s, "ready_s")
