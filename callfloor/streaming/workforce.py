"""Streaming jobs over agent states and clock punches: live agent status, sessions and the timesheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callfloor.functions.clock import DAY_S, date_of, seconds_between
from callfloor.operators.core.joins import Lookup
from callfloor.operators.workforce import session_days
from callfloor.operators.workforce.shifts import SHIFT_KEYS
from callfloor.operators.workforce.states import normalize_state_keys
from callfloor.operators.workforce.timesheet import (
    build_timesheet,
    collapse_double_punches,
    filter_valid_punches,
)
from callfloor.settings import DEFAULT_ATTENDANCE, AttendancePolicy
from callfloor.sources.scratch import materialize
from callfloor.streaming.base import StreamingJob, days_around, store_updates
from callfloor.vocabulary import AGENT_STATES, LOGIN


class AgentStatusBoard(StreamingJob):
    """Track each agent's latest state. A late or redelivered event never overwrites a newer one.

    The state is one row per agent, so this is a plain streaming aggregation without an event history table.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self.board = self.table(
            "board",
            "agent_code string, site_id bigint, agent_state string, reason string, "
            "changed_at timestamp_ntz, last_login_at timestamp_ntz",
            ["agent_code"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        sortable_event = F.struct(
            "changed_at",
            F.bitwise_not("row_id").alias("earliest_row"),
            "site_id",
            "agent_state",
            "reason",
        )
        login_at = F.when(F.col("agent_state") == LOGIN, F.col("changed_at"))
        return (
            normalize_state_keys(
                stream.filter(F.col("agent_state").isin(*AGENT_STATES))
            )
            .groupBy("agent_code")
            .agg(
                F.max(sortable_event).alias("newest"),
                F.max(login_at).alias("last_login_at"),
            )
            .select("agent_code", "newest.*", "last_login_at")
        )

    def process(self, batch: DataFrame, version: int) -> None:
        store_updates(self.board, batch, version)

    def read(self) -> DataFrame:
        return self.board.read()


class SessionRecorder(StreamingJob):
    """Record closed login sessions. A late event can change, close or split a previously recorded session.

    Spark's state store holds the events per agent and day, and each micro-batch receives the days that changed.
    One row of sessions is upserted for each of them, so a micro-batch never reads the output of earlier batches.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self.sessions = self.table(
            "sessions", session_days.DAY_SCHEMA, session_days.AGENT_DAY_KEYS
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return session_days.collect_daily_events(stream)

    def process(self, batch: DataFrame, version: int) -> None:
        store_updates(self.sessions, session_days.summarize_days(batch), version)

    def read(self) -> DataFrame:
        return session_days.build_closed_sessions(self.sessions.read())


class LiveTimesheet(StreamingJob):
    """Maintain entry, exit and presence times for each shift with punches, including punches that arrive days late."""

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        shift_windows: DataFrame,
        policy: AttendancePolicy = DEFAULT_ATTENDANCE,
    ) -> None:
        super().__init__(spark, job_dir)
        self.windows, self.policy = shift_windows, policy
        self.ledger = self.table(
            "punches",
            "employee_id string, punched_at timestamp_ntz, day date",
            partition="day",
        )
        self.timesheet = self.table(
            "timesheet",
            "employee_id string, shift_date date, entry_at timestamp_ntz, exit_at timestamp_ntz, "
            "presence_s bigint, punch_status string",
            SHIFT_KEYS,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_punches(stream).select(
            "employee_id", "punched_at", date_of("punched_at").alias("day")
        )

    def process(self, batch: DataFrame, version: int) -> None:
        new_punches = self.ledger.write_once(batch, version)
        # Shifts last under two days. Unless a chain of duplicate punches spans more than a day, new punches
        # only affect shifts within the margin, and recomputing those only needs punches within twice the margin.
        margin_days = 5 + self.policy.reach_s // DAY_S
        scan_days = days_around(new_punches, "employee_id", 2 * margin_days)
        groups = materialize(
            collapse_double_punches(
                self.ledger.matching(scan_days, before=version + 1), self.policy
            )
        )
        shifts = build_timesheet(
            groups, _filter_shifts_by_days(self.windows, scan_days), self.policy
        )
        shifts = _filter_shifts_by_days(
            shifts, days_around(new_punches, "employee_id", margin_days)
        )

        rebuild_ids = (
            groups.filter(seconds_between("first_at", "last_at") > DAY_S)
            .select("employee_id")
            .distinct()
        )
        if not rebuild_ids.isEmpty():
            all_groups = collapse_double_punches(
                self.ledger.matching(rebuild_ids, before=version + 1), self.policy
            )
            rebuilt_shifts = build_timesheet(
                all_groups, self.windows.join(rebuild_ids, "employee_id"), self.policy
            )
            shifts = shifts.join(rebuild_ids, "employee_id", "left_anti").unionByName(
                rebuilt_shifts
            )
        self.timesheet.write_once(shifts, version)

    def read(self) -> DataFrame:
        return self.timesheet.read().filter("punch_status <> 'no_punch'")


def _filter_shifts_by_days(shifts: DataFrame, days: DataFrame) -> DataFrame:
    return Lookup.measured(
        days.withColumnRenamed("day", "shift_date"), SHIFT_KEYS
    ).attach(shifts, *SHIFT_KEYS, how="left_semi")
