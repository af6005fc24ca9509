"""Access to the source tables in a directory and the intermediate DataFrames shared across reports."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callfloor.operators.calls.customers import outbound_attempts
from callfloor.operators.calls.dedup import deduplicate_calls, flag_duplicates
from callfloor.operators.calls.lookups import (
    CleaningLookups,
    agent_lookup,
    calendar_lookup,
    night_cutoff,
    outcome_lookup,
)
from callfloor.operators.calls.rules import (
    assign_shift_dates,
    code_outcomes,
    flag_out_of_hours,
    parse_calls,
    resolve_agents,
)
from callfloor.operators.calls.validation import validate_calls
from callfloor.operators.core.joins import Lookup
from callfloor.operators.workforce import facts
from callfloor.operators.workforce.attendance import assess_shifts
from callfloor.operators.workforce.kpis import with_schedule_overlap
from callfloor.operators.workforce.shifts import build_shift_windows
from callfloor.operators.workforce.states import (
    build_login_sessions,
    build_state_intervals,
)
from callfloor.operators.workforce.timesheet import (
    build_timesheet,
    collapse_double_punches,
)
from callfloor.settings import (
    DEFAULT_ATTENDANCE,
    DEFAULT_RULES,
    AttendancePolicy,
    CleaningRules,
)
from callfloor.sources.scratch import materialize
from callfloor.sources.tables import read_table
from callfloor.vocabulary import OUTBOUND


class Dataset:
    """Lazily builds intermediate DataFrames so that each report reads only the tables it needs."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        rules: CleaningRules = DEFAULT_RULES,
        policy: AttendancePolicy = DEFAULT_ATTENDANCE,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.rules = rules
        self.policy = policy

    def __getitem__(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    @cached_property
    def agents(self) -> Lookup:
        """Validated lookup from agent code to employee."""
        return agent_lookup(self["agent_crosswalk"])

    @cached_property
    def calendar(self) -> Lookup:
        """Lookup of operating hours by project."""
        return calendar_lookup(self["projects"])

    @cached_property
    def outcomes(self) -> Lookup:
        """Validated outcome code lookup."""
        return outcome_lookup(self["outcome_map"])

    @cached_property
    def night_cutoff_s(self) -> int:
        """Latest end time of any overnight shift, in seconds since midnight."""
        return night_cutoff(self["shift_catalog"])

    @cached_property
    def lookups(self) -> CleaningLookups:
        """All lookups used by the cleaning rules."""
        return CleaningLookups(
            self.agents, self.calendar, self.outcomes, self.night_cutoff_s
        )

    @cached_property
    def all_calls(self) -> DataFrame:
        """All parsed call records, including duplicates."""
        return parse_calls(self["call_log"], self.rules)

    @cached_property
    def kept_calls(self) -> DataFrame:
        """Deduplicated, parsed call records."""
        return self.kept_calls_with()

    def kept_calls_with(self, **filters: str) -> DataFrame:
        """Return deduplicated, parsed calls whose raw columns equal the given values.

        Filters are applied before parsing to allow predicate pushdown.
        """
        deduplicated_df = deduplicate_calls(self["call_log"])
        for column, value in filters.items():
            deduplicated_df = deduplicated_df.filter(F.col(column) == value)
        return parse_calls(deduplicated_df, self.rules)

    @cached_property
    def marked_calls(self) -> DataFrame:
        """All parsed call records, with duplicates flagged."""
        return parse_calls(flag_duplicates(self["call_log"]), self.rules)

    @cached_property
    def attempts(self) -> DataFrame:
        """Original outbound calls with a valid start timestamp."""
        return outbound_attempts(self.kept_calls_with(direction=OUTBOUND))

    def with_agents_and_hours(self, calls: DataFrame) -> DataFrame:
        """Add the employee and out-of-hours flags to parsed calls."""
        return flag_out_of_hours(resolve_agents(calls, self.agents), self.calendar)

    def with_rule_flags(self, calls: DataFrame) -> DataFrame:
        """Add the flags for all cleaning rules to parsed calls."""
        return self.with_agents_and_hours(self.with_shift_dates(calls))

    def with_failed_checks(self, calls: DataFrame) -> DataFrame:
        """Validate parsed calls against the data dictionary and add the failed checks to each row."""
        return validate_calls(
            self.with_agents_and_hours(self.with_outcomes(calls)), self.rules
        )

    def with_shift_dates(self, calls: DataFrame) -> DataFrame:
        """Add the shift date to parsed calls."""
        return assign_shift_dates(calls, self.night_cutoff_s)

    def with_outcomes(self, calls: DataFrame) -> DataFrame:
        """Add outcome codes to calls."""
        return code_outcomes(calls, self.outcomes, self.rules)

    @cached_property
    def windows(self) -> DataFrame:
        """Scheduled shift windows, materialized because most reports read them several times."""
        return materialize(
            build_shift_windows(
                self["roster"], self["shift_catalog"], self["time_requests"]
            )
        )

    @cached_property
    def punch_groups(self) -> DataFrame:
        """Clock punches with double punches merged."""
        return collapse_double_punches(self["clock_punches"], self.policy)

    @cached_property
    def timesheet(self) -> DataFrame:
        """Scheduled shifts with clock-in, clock-out and presence time."""
        return build_timesheet(self.punch_groups, self.windows, self.policy)

    @cached_property
    def intervals(self) -> DataFrame:
        """Time intervals built from agent state changes."""
        return build_state_intervals(self["agent_states"])

    def sharing_intervals(self) -> "Dataset":
        """Materialize :attr:`intervals` for reports that read it more than once, and return ``self``."""
        self.intervals = materialize(self.intervals)
        return self

    def with_team(self, shifts_df: DataFrame) -> DataFrame:
        """Add the employee's team and project to each shift."""
        return facts.with_team(shifts_df, self["staff"])

    def with_sessions(self, shifts_df: DataFrame) -> DataFrame:
        """Add logged-in and ready time to each shift."""
        return facts.with_sessions(
            shifts_df,
            self.windows,
            build_login_sessions(self.intervals),
            self.agents,
            self.policy,
        )

    def with_calls(self, shifts_df: DataFrame, sales: bool = False) -> DataFrame:
        """Add the call count and productive time to each shift, plus the sales count if ``sales`` is true."""
        calls_df = self.with_shift_dates(self.kept_calls)
        return facts.with_calls(
            shifts_df, self.with_outcomes(calls_df) if sales else calls_df, self.agents
        )

    def with_schedule_overlap(self, shifts_df: DataFrame) -> DataFrame:
        """Add the logged-in and personal time that overlaps each shift window."""
        return with_schedule_overlap(
            shifts_df, self.windows, self.intervals, self.agents
        )

    @cached_property
    def shift_facts(self) -> DataFrame:
        """Timesheet enriched with session, call, sales and team columns."""
        return self.with_team(
            self.with_calls(self.with_sessions(self.timesheet), sales=True)
        )

    @cached_property
    def assessed_shifts(self) -> DataFrame:
        """Timesheet enriched with lateness, overtime and absence columns."""
        return assess_shifts(
            self.with_sessions(self.timesheet), self["time_requests"], self.policy
        )
