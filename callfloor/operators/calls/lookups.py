"""Manually maintained reference tables for call cleaning, normalized and validated before they are joined."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfloor.functions.call_fields import normalize_note
from callfloor.functions.clock import parse_time_of_day
from callfloor.functions.columns import holds
from callfloor.functions.text import canonical_code, null_to_empty, strip
from callfloor.operators.core.joins import Lookup
from callfloor.vocabulary import CONFIRMED, OVERNIGHT

# Opening hours are formatted as "08:00–21:00, T2–T7". Weekday names run from Monday to Sunday.
WEEKDAYS = ("T2", "T3", "T4", "T5", "T6", "T7", "CN")
_TIME_RANGE_PATTERN = r"(?U)([0-9]{1,2}:[0-9]{2})\s*[-–]\s*([0-9]{1,2}:[0-9]{2})"
_WEEKDAY_RANGE_PATTERN = r"(?U)(T[2-7]|CN)\s*[-–]\s*(T[2-7]|CN)"


def normalize_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """Return the canonical ``agent_code``, trimmed ``employee_id`` (empty if missing) and ``confirmed`` flag."""
    return crosswalk.select(
        canonical_code("agent_code").alias("agent_code"),
        strip(null_to_empty("employee_id")).alias("employee_id"),
        holds(strip("match_status") == CONFIRMED).alias("confirmed"),
    )


def agent_lookup(crosswalk: DataFrame) -> Lookup:
    """Build the extension-to-employee lookup. Raises ``InputError`` on duplicate canonical agent codes."""
    lookup = Lookup.unique(
        normalize_crosswalk(crosswalk), ["agent_code"], "the agent crosswalk"
    )
    return replace(lookup, rows=lookup.rows.filter("agent_code <> ''"))


def outcome_lookup(outcome_map: DataFrame) -> Lookup:
    """Build the level-2 outcome lookup, keyed by note and status. Raises ``InputError`` on duplicate keys."""
    entries = outcome_map.select(
        normalize_note("note").alias("note_key"),
        strip(null_to_empty("status")).alias("status"),
        strip(null_to_empty("outcome_l2")).alias("outcome_l2"),
    )
    return Lookup.unique(entries, ["note_key", "status"], "the outcome map")


def operating_calendar(projects: DataFrame) -> DataFrame:
    """Parse each project's opening hours into seconds since midnight and weekday indexes (Monday is 0).

    ``opens_s`` and ``closes_s`` are null for a project that is always open. Without a weekday
    range, every day is a working day.
    """
    open_hours = null_to_empty("open_hours")

    def parse_weekday(group: int, default: int) -> Column:
        position = F.array_position(
            F.lit(list(WEEKDAYS)),
            F.regexp_extract(open_hours, _WEEKDAY_RANGE_PATTERN, group),
        )
        return F.when(position > 0, position - 1).otherwise(default)

    return projects.select(
        "project",
        parse_time_of_day(F.regexp_extract(open_hours, _TIME_RANGE_PATTERN, 1)).alias(
            "opens_s"
        ),
        parse_time_of_day(F.regexp_extract(open_hours, _TIME_RANGE_PATTERN, 2)).alias(
            "closes_s"
        ),
        parse_weekday(1, default=0).alias("first_weekday"),
        parse_weekday(2, default=6).alias("last_weekday"),
    )


def calendar_lookup(projects: DataFrame) -> Lookup:
    """Build the operating calendar lookup, keyed by project. Raises ``InputError`` on duplicate projects."""
    return Lookup.unique(operating_calendar(projects), ["project"], "the project list")


def night_cutoff(shift_catalog: DataFrame) -> int:
    """Return the latest overnight shift's end time in seconds since midnight, or 0 if there is none."""
    overnight_shifts = shift_catalog.filter(F.col("overnight") == OVERNIGHT)
    latest = (
        overnight_shifts.select(parse_time_of_day("end_time").alias("end_s"))
        .orderBy(F.desc("end_s"))
        .first()
    )
    return (latest and latest.end_s) or 0


@dataclass(frozen=True)
class CleaningLookups:
    """Reference data required by the full set of cleaning rules."""

    agents: Lookup
    calendar: Lookup
    outcomes: Lookup
    night_cutoff_s: int

    @classmethod
    def from_tables(
        cls,
        crosswalk: DataFrame,
        projects: DataFrame,
        shift_catalog: DataFrame,
        outcome_map: DataFrame,
    ) -> "CleaningLookups":
        """Build validated, sized lookups from the four reference tables. Raises ``InputError`` on duplicate keys."""
        return cls(
            agent_lookup(crosswalk),
            calendar_lookup(projects),
            outcome_lookup(outcome_map),
            night_cutoff(shift_catalog),
        )
