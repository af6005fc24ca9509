"""Streaming jobs over call records: queue health, compliance alerts and transfer pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callfloor.functions.clock import (
    DAY_S,
    HALF_HOUR_S,
    date_of,
    period_index,
    period_start,
)
from callfloor.functions.columns import first_matching_label, safe_ratio
from callfloor.functions.grading import DEFAULT_BANDS, KpiBands
from callfloor.operators.calls.dedup import call_key
from callfloor.operators.calls.metrics import original_calls
from callfloor.operators.calls.rules import flag_out_of_hours, parse_calls
from callfloor.operators.calls.transfers import (
    MAX_HANDOVER_S,
    call_links,
    transfer_pairs,
)
from callfloor.operators.core.joins import Lookup
from callfloor.settings import DEFAULT_RULES, CleaningRules
from callfloor.sources.bucketed import BucketedTable
from callfloor.sources.scratch import materialize
from callfloor.streaming.base import StreamingJob, days_around, store_updates
from callfloor.vocabulary import ABANDONED, ANSWERED, SUPPORT


class QueueMonitor(StreamingJob):
    """Count support calls per site and half hour, setting ``alert`` while the answer rate is in the red band.

    Redelivered calls are deduplicated. Spark's state store tracks which metrics each call has contributed to,
    so a micro-batch never reads the output of earlier batches.
    """

    SLOT = ("site_id", "slot_start")
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        rules: CleaningRules = DEFAULT_RULES,
        bands: KpiBands = DEFAULT_BANDS,
    ) -> None:
        super().__init__(spark, job_dir)
        self.rules, self.bands = rules, bands
        counts_ddl = "offered bigint, answered bigint, abandoned bigint"
        self.slots = self.table(
            "slots",
            f"site_id bigint, slot_start timestamp_ntz, {counts_ddl}, alert boolean",
            self.SLOT,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        calls = original_calls(
            parse_calls(stream.filter(F.col("project") == SUPPORT), self.rules)
        )
        slot_start = period_start(period_index("started_at", HALF_HOUR_S), HALF_HOUR_S)
        outcome = first_matching_label(
            {
                "answered": F.col("status") == ANSWERED,
                "abandoned": F.col("status") == ABANDONED,
            }
        )
        metrics = F.when(outcome.isNull(), F.array(F.lit("offered"))).otherwise(
            F.array(F.lit("offered"), outcome)
        )
        counts = [
            F.count_if(F.col("counts_as") == name).alias(name)
            for name in ("offered", "answered", "abandoned")
        ]
        grade = self.bands.grade(
            "answer_rate", safe_ratio("answered", "offered", 100), F.lit(SUPPORT)
        )
        return (
            calls.filter("started_at IS NOT NULL")
            .select(
                "site_id",
                slot_start.alias("slot_start"),
                call_key(),
                F.explode(metrics).alias("counts_as"),
            )
            .dropDuplicates()
            .groupBy(*self.SLOT)
            .agg(*counts)
            .withColumn("alert", grade.eqNullSafe("red"))
        )

    def process(self, batch: DataFrame, version: int) -> None:
        store_updates(self.slots, batch, version)

    def read(self) -> DataFrame:
        return self.slots.read()


class ComplianceAlerts(StreamingJob):
    """Emit one alert per agent, project and day with outbound calls outside the project's operating hours.

    A redelivered call is counted once, but each of its start times contributes to ``first_at`` and ``last_at``.
    """

    ALERT = ("agent_code", "project", "call_date")
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        calendar: Lookup,
        rules: CleaningRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, job_dir)
        self.calendar, self.rules = calendar, rules
        keys_ddl = "agent_code string, project string, call_date date"
        self.alerts = self.table(
            "alerts",
            f"{keys_ddl}, calls bigint, first_at timestamp_ntz, last_at timestamp_ntz",
            self.ALERT,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        violations = flag_out_of_hours(
            parse_calls(stream, self.rules), self.calendar
        ).filter("out_of_hours")
        stacked_key_and_time = F.expr(
            "stack(2, call_key, NULL, NULL, started_at) AS (call_key, started_at)"
        )
        return (
            violations.select(*self.ALERT, call_key(), "started_at")
            .select(*self.ALERT, stacked_key_and_time)
            .dropDuplicates()
            .groupBy(*self.ALERT)
            .agg(
                F.count("call_key").alias("calls"),
                F.min("started_at").alias("first_at"),
                F.max("started_at").alias("last_at"),
            )
        )

    def process(self, batch: DataFrame, version: int) -> None:
        store_updates(self.alerts, batch, version)

    def read(self) -> DataFrame:
        return self.alerts.read()


class TransferPairs(StreamingJob):
    """Join transfer legs to their parent calls, regardless of arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        rules: CleaningRules = DEFAULT_RULES,
        max_handover_s: int = MAX_HANDOVER_S,
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, job_dir)
        self.rules = rules
        self.max_handover_s = max_handover_s
        self.ledger = self.table(
            "calls",
            "row_id bigint, site_id bigint, call_id string, started_at timestamp_ntz, parent_call_id string, day date",
            partition="day",
        )
        schema = "site_id bigint, leg_call_id string, parent_call_id string, handover_s bigint"
        self.pairs = BucketedTable(
            spark,
            f"{job_dir}/pairs",
            schema,
            ["site_id", "leg_call_id", "handover_s"],
            buckets,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return call_links(parse_calls(stream, self.rules)).withColumn(
            "day", date_of("started_at")
        )

    def process(self, batch: DataFrame, version: int) -> None:
        new_calls = self.ledger.write_once(batch, version)
        pairs = transfer_pairs(new_calls, new_calls, self.max_handover_s)
        if version:
            history = self.ledger.matching(
                days_around(new_calls, "site_id", self.max_handover_s // DAY_S + 1),
                version,
            )
            for legs, parents in ((new_calls, history), (history, new_calls)):
                pairs = pairs.unionByName(
                    transfer_pairs(legs, parents, self.max_handover_s)
                )
        # Exclude pairs that are already stored, so that replaying a batch is idempotent.
        pairs = materialize(pairs)
        latest_version = self.pairs.latest()
        self.pairs.append(
            pairs.subtract(self.pairs.matching(pairs, latest_version)), latest_version
        )

    def read(self) -> DataFrame:
        return self.pairs.read()
