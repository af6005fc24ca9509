"""Call log cleaning reports: per-rule results and audits across all rules."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callfloor.jobs.clean_store import CleanStore
from callfloor.jobs.rule_versions import propose_version
from callfloor.operators.calls import audit
from callfloor.operators.calls.cleaning import clean_calls
from callfloor.operators.calls.dedup import TABLE_LINEAGE, rejected_records
from callfloor.operators.calls.lookups import calendar_lookup
from callfloor.operators.calls.rules import (
    DURATIONS,
    flag_out_of_hours,
    normalize_agent_codes,
    resolve_agents,
)
from callfloor.operators.calls.tags import collect_rule_tags, review_lists
from callfloor.operators.calls.validation import list_violations
from callfloor.operators.calls.versions import RuleVersion
from callfloor.plans.dataset import Dataset
from callfloor.settings import CleaningRules
from callfloor.sources.call_files import batch_of_day
from callfloor.sources.scratch import materialize, create_scratch_dir
from callfloor.vocabulary import OUTBOUND

# Stuck lines, unconfirmed, unlisted and missing agents, and calls outside operating hours.
REVIEW_TAGS = ("QT-06", "QT-08:NOI_DE_XUAT", "QT-08:NGOAI_DS", "QT-09:GAN_CO", "QT-10")

PROPOSED_RULES = CleaningRules(version="v2", stuck_line_s=1800)
PROPOSED_HOURS = {"TS-BH": "08:30-21:30, T2-T7"}
PROPOSAL_REASON = (
    "Lines count as stuck after half an hour, and sales hours move half an hour later."
)


def clean_call_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the call log table, returning deduplicated records with typed columns and rule tags."""
    data = Dataset(spark, data_dir)
    return clean_calls(data["call_log"], data.lookups)


def reject_duplicate_calls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return records that duplicate an earlier call ID in the same file, and write them in full for auditing."""
    raw_calls = Dataset(spark, data_dir)["call_log"]
    rejects = materialize(
        rejected_records(raw_calls).withColumnRenamed("kept_position", "kept_row_id")
    )
    store = CleanStore(
        spark, output or create_scratch_dir(spark, "rejects"), extra_columns=["row_id"]
    )
    batches = raw_calls.select(*TABLE_LINEAGE.file).distinct().select(batch_of_day())
    store.write_rejects(rejects.select("*", batch_of_day()), batches)
    return rejects.select(
        "row_id",
        "site_id",
        "file_date",
        "call_id",
        "record_no",
        "kept_row_id",
        "differs",
    )


def normalize_call_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's local start time and shift date, flagging UTC timestamps and calls that cross midnight."""
    data = Dataset(spark, data_dir)
    time_cols = ["started_at", "call_date", "call_hour", "shift_date"]
    flag_cols = ["was_utc", "date_moved", "early_morning", "crosses_midnight"]
    return data.with_shift_dates(data.all_calls).select(
        "row_id", *time_cols, *flag_cols
    )


def parse_call_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's four parsed durations and the flags that determine handle time eligibility."""
    flag_cols = [
        "unreadable",
        "was_negative",
        "zero_talk",
        "is_stuck_line",
        "aht_eligible",
    ]
    return Dataset(spark, data_dir).all_calls.select("row_id", *DURATIONS, *flag_cols)


def resolve_call_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each record's canonical extension and employee, flagging unconfirmed, unlisted and missing agents."""
    data = Dataset(spark, data_dir)
    flag_cols = [
        "reformatted",
        "proposed",
        "no_employee",
        "unknown_code",
        "missing_agent",
    ]
    resolved = resolve_agents(normalize_agent_codes(data["call_log"]), data.agents)
    return resolved.select("row_id", "agent_code", "employee_id", *flag_cols)


def code_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's level-1 and level-2 outcome codes from its status and agent note."""
    data = Dataset(spark, data_dir)
    return data.with_outcomes(data["call_log"]).select(
        "row_id", "outcome_l1", "outcome_l2", "mapped"
    )


def out_of_hours_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outbound calls made outside their project's operating hours or days."""
    data = Dataset(spark, data_dir)
    flagged = flag_out_of_hours(
        data.kept_calls_with(direction=OUTBOUND), data.calendar
    ).filter("out_of_hours")
    return flagged.select(
        "row_id", "project", "agent_code", "started_at", "wrong_time", "wrong_weekday"
    )


def validate_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate deduplicated calls against the data dictionary, returning one row per call and failed check."""
    data = Dataset(spark, data_dir)
    return list_violations(data.with_failed_checks(data.kept_calls), "row_id")


def tagged_call_lists(
    spark: SparkSession, data_dir: str, tags: Sequence[str] = REVIEW_TAGS
) -> DataFrame:
    """List clean calls that need review by rule tag, with each agent's team."""
    data = Dataset(spark, data_dir)
    if set(tags) <= set(REVIEW_TAGS):
        tagged = collect_rule_tags(
            data.with_agents_and_hours(data.kept_calls), REVIEW_TAGS
        )
    else:
        tagged = clean_calls(data["call_log"], data.lookups)
    review_calls = review_lists(tagged, data["staff"], tags)
    return review_calls.select(
        "tag", "row_id", "call_id", "started_at", "agent_code", "employee_id", "team"
    )


def cleaning_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw, rejected and clean row counts per file and overall to verify that no rows were lost."""
    data = Dataset(spark, data_dir)
    raw_counts = (
        data["call_log"]
        .groupBy(*TABLE_LINEAGE.file)
        .agg(F.count("*").alias("raw_rows"))
    )
    totals = audit.control_totals(
        raw_counts, data.with_failed_checks(data.marked_calls)
    )
    return audit.with_grand_total(totals.select("*", batch_of_day()))


def rule_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows affected by each of the ten cleaning rules per file."""
    data = Dataset(spark, data_dir)
    impact = audit.rule_impact(data.with_rule_flags(data.marked_calls))
    return impact.withColumn("rule_version", F.lit(data.rules.version))


def rule_detail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each rule's affected rows per file by project, direction, column, kind or agent."""
    data = Dataset(spark, data_dir)
    return audit.rule_details(data.with_rule_flags(data.marked_calls))


def violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed checks per file with counts and sample call IDs, to inform the next rule version."""
    data = Dataset(spark, data_dir)
    return audit.summarize_violations(data.with_failed_checks(data.marked_calls))


def compare_rule_versions(
    spark: SparkSession,
    data_dir: str,
    rules: CleaningRules = PROPOSED_RULES,
    open_hours: Mapping[str, str] = PROPOSED_HOURS,
    reason: str = PROPOSAL_REASON,
    output: str | None = None,
) -> DataFrame:
    """Report how proposed settings and operating hours would change handle time and the calls each rule matches."""
    data = Dataset(spark, data_dir)
    hours_overrides = [
        F.when(F.col("project") == project, hours)
        for project, hours in open_hours.items()
    ]
    calendar = calendar_lookup(
        data["projects"].withColumn(
            "open_hours", F.coalesce(*hours_overrides, "open_hours")
        )
    )
    old = RuleVersion(data.lookups, data.rules)
    new = RuleVersion(replace(data.lookups, calendar=calendar), rules)
    return propose_version(
        data["call_log"],
        old,
        new,
        reason,
        output or create_scratch_dir(spark, "versions"),
    )
