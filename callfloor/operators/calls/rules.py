"""Cleaning rules QT-02 to QT-10 and outcome coding.

Every step adds columns and preserves all rows: suspect calls are flagged rather than dropped, and
unparseable values become null rather than being imputed. Flags are never null. :func:`parse_calls`
runs the steps that need no lookup; the others build on its output and can be applied as needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfloor.functions.call_fields import (
    normalize_note,
    parse_number,
    parse_start_time,
    to_whole_seconds,
)
from callfloor.functions.clock import HOUR_S, add_seconds, date_of, second_of_day
from callfloor.functions.columns import first_matching_label, holds
from callfloor.functions.text import canonical_code, is_not_blank, null_to_empty
from callfloor.operators.calls.dedup import TABLE_LINEAGE, Lineage
from callfloor.operators.core.joins import Lookup
from callfloor.settings import DEFAULT_RULES, CleaningRules
from callfloor.sources.tables import CALL_COLUMNS
from callfloor.vocabulary import ABANDONED, OUTBOUND, UNDETERMINED

DURATIONS = ("wait_s", "talk_s", "hold_s", "acw_s")

# A missing agent is expected on an abandoned call ("valid") and needs review otherwise ("flagged").
NO_AGENT_EXPECTED = "HOP_LE"
NO_AGENT_FLAGGED = "GAN_CO"


def parse_calls(
    raw_calls: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse raw strings into typed columns and flags. Null strings become empty strings."""
    calls = raw_calls.fillna("", subset=list(CALL_COLUMNS))
    calls = normalize_agent_codes(flag_transfer_legs(calls))
    return flag_midnight_crossing(parse_durations(normalize_times(calls, rules), rules))


def normalize_times(
    calls: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """QT-02: add ``started_at`` with its date and hour, converting UTC timestamps to local time."""
    utc_offset_s = rules.utc_offset_hours * HOUR_S
    adjustment_s = F.expr(f"IF(contains(started_raw, 'Z'), {utc_offset_s}, 0)")
    return calls.withColumn(
        "started_at", add_seconds(parse_start_time("started_raw"), adjustment_s)
    ).withColumns(
        {
            "call_date": date_of("started_at"),
            "call_hour": F.hour("started_at"),
            "was_utc": F.expr("started_at IS NOT NULL AND contains(started_raw, 'Z')"),
            "date_moved": holds(
                date_of("started_at")
                != date_of(add_seconds("started_at", -adjustment_s))
            ),
        }
    )


def flag_transfer_legs(calls: DataFrame) -> DataFrame:
    """QT-03: flag records with a parent call ID as transfer legs, which do not count toward call volume."""
    return calls.withColumn("is_transfer_leg", is_not_blank("parent_call_id"))


def parse_durations(
    calls: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """QT-04 to QT-06: parse durations, clamp negative values to 0, and flag zero-talk and stuck-line calls.

    Unclamped values are preserved as ``signed_<name>``. ``handle_s`` is the sum of talk, hold and
    after-call work time, and ``aht_eligible`` marks whether it counts toward average handle time.
    """
    signed_cols = [f"signed_{name}" for name in DURATIONS]
    unreadable_sql = " OR ".join(f"{name} IS NULL" for name in signed_cols)
    eligible_sql = f"connected AND NOT ({unreadable_sql}) AND signed_talk_s BETWEEN 1 AND {rules.stuck_line_s}"
    signed_durations = {f"signed_{name}": to_whole_seconds(name) for name in DURATIONS}
    clamped_durations = {
        name: F.expr(f"IF(signed_{name} < 0, 0, signed_{name})") for name in DURATIONS
    }
    flags = {
        "unreadable": F.expr(unreadable_sql),
        "was_negative": F.expr(f"least({', '.join(signed_cols)}, 0) < 0"),
        "zero_talk": F.expr("connected AND signed_talk_s <=> 0"),
        "is_stuck_line": holds(F.col("signed_talk_s") > rules.stuck_line_s),
        "aht_eligible": F.expr(eligible_sql) & is_not_blank("agent_raw"),
    }
    return (
        calls.withColumns({name: parse_number(name) for name in DURATIONS})
        .withColumns(
            {
                **signed_durations,
                "connected": holds(F.col("status").isin(*rules.connected_statuses)),
            }
        )
        .withColumns({**clamped_durations, **flags})
        .withColumn("handle_s", F.expr("talk_s + hold_s + acw_s"))
    )


def flag_midnight_crossing(calls: DataFrame) -> DataFrame:
    """QT-07: flag calls that end on a different date than they started, based on wait, talk and hold time."""
    ended_at = add_seconds(
        "started_at", F.expr("signed_wait_s + signed_talk_s + signed_hold_s")
    )
    return calls.withColumn(
        "crosses_midnight", holds(date_of(ended_at) != F.col("call_date"))
    )


def assign_shift_dates(calls: DataFrame, night_cutoff_s: int) -> DataFrame:
    """QT-07: add ``shift_date``, assigning calls before the night shift's end to the date that shift began."""
    with_shift_date = calls.withColumn(
        "shift_date", date_of(add_seconds("started_at", -night_cutoff_s))
    )
    return with_shift_date.withColumn(
        "early_morning", holds(F.expr("shift_date < call_date"))
    )


def normalize_agent_codes(calls: DataFrame) -> DataFrame:
    """QT-08 and QT-09: normalize agent extensions and classify calls with a missing agent."""
    missing_agent = first_matching_label(
        {
            "": F.col("agent_code") != "",
            NO_AGENT_EXPECTED: F.col("status") == ABANDONED,
        },
        otherwise=NO_AGENT_FLAGGED,
    )
    reformatted = F.expr("coalesce(agent_raw NOT IN ('', agent_code), false)")
    return calls.withColumn("agent_code", canonical_code("agent_raw")).withColumns(
        {"reformatted": reformatted, "missing_agent": missing_agent}
    )


def resolve_agents(
    df: DataFrame, agents: Lookup, salt_by: str = TABLE_LINEAGE.position
) -> DataFrame:
    """QT-08: look up the ``employee_id`` for each row's canonical ``agent_code``; empty if there is no match.

    ``proposed`` marks a mapping that HR has not confirmed, ``no_employee`` an extension with no
    employee, and ``unknown_code`` an extension that is missing from the crosswalk.
    """
    employee_cols = {
        "employee_id": null_to_empty("employee_id"),
        "proposed": F.expr("coalesce(employee_id <> '' AND NOT confirmed, false)"),
        "no_employee": F.expr("agent_code <> '' AND coalesce(employee_id, '') = ''"),
        "unknown_code": F.expr("agent_code <> '' AND confirmed IS NULL"),
    }
    return agents.attach(df, salt_by).withColumns(employee_cols).drop("confirmed")


def flag_out_of_hours(
    calls: DataFrame, calendar: Lookup, lineage: Lineage = TABLE_LINEAGE
) -> DataFrame:
    """QT-10: flag outbound calls outside their project's hours or weekdays.

    A range that ends before it starts, such as ``22:00-06:00`` or ``T7-T2``, wraps around.
    """
    start_s = second_of_day("started_at")
    opens_s = F.col("opens_s")
    closes_s = F.col("closes_s")
    too_early = start_s < opens_s
    too_late = start_s >= closes_s
    is_closed = F.when(opens_s <= closes_s, too_early | too_late).otherwise(
        too_early & too_late
    )
    is_day_off = F.expr(
        "pmod(weekday(call_date) - first_weekday, 7) > pmod(last_weekday - first_weekday, 7)"
    )
    is_restricted = (F.col("direction") == OUTBOUND) & opens_s.isNotNull()
    flags = {
        "known_project": F.col("first_weekday").isNotNull(),
        "wrong_time": holds(is_restricted & is_closed),
        "wrong_weekday": holds(is_restricted & is_day_off),
    }
    return (
        calendar.attach(calls, lineage.position)
        .withColumns(flags)
        .withColumn("out_of_hours", F.expr("wrong_time OR wrong_weekday"))
        .drop("opens_s", "closes_s", "first_weekday", "last_weekday")
    )


def code_outcomes(
    calls: DataFrame,
    outcomes: Lookup,
    rules: CleaningRules = DEFAULT_RULES,
    lineage: Lineage = TABLE_LINEAGE,
) -> DataFrame:
    """Add ``outcome_l1`` by status, ``outcome_l2`` by note and status, and a ``mapped`` flag for lookup matches."""
    status_map = F.create_map(
        *[F.lit(text) for pair in rules.outcome_by_status.items() for text in pair]
    )
    codes = {
        "outcome_l1": null_to_empty(
            F.try_element_at(status_map.cast("map<string, string>"), "status")
        ),
        "outcome_l2": F.coalesce("outcome_l2", F.lit(UNDETERMINED)),
        "mapped": F.col("outcome_l2").isNotNull(),
    }
    return outcomes.attach(
        calls.withColumn("note_key", normalize_note("note")), lineage.position
    ).withColumns(codes)
