"""Streaming jobs over the source tables. Each run processes any new files and returns the cumulative result.

Rerunning a job with the same ``output`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from callfloor.plans.dataset import Dataset
from callfloor.sources.scratch import create_scratch_dir
from callfloor.sources.tables import stream_table
from callfloor.streaming.base import StreamingJob
from callfloor.streaming.calls import ComplianceAlerts, QueueMonitor, TransferPairs
from callfloor.streaming.workforce import AgentStatusBoard, LiveTimesheet


def _run_streaming_job(job: StreamingJob, data_dir: str, table: str) -> DataFrame:
    job.catch_up(stream_table(job.spark, data_dir, table))
    return job.read()


def stream_queue_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return support queue metrics per site and 30-minute window, flagging answer rates below the alert threshold."""
    return _run_streaming_job(
        QueueMonitor(spark, output or create_scratch_dir(spark, "queue")),
        data_dir,
        "call_log",
    )


def stream_compliance_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one alert per agent, project and day for outbound calls made outside operating hours."""
    job = ComplianceAlerts(
        spark,
        output or create_scratch_dir(spark, "alerts"),
        Dataset(spark, data_dir).calendar,
    )
    return _run_streaming_job(job, data_dir, "call_log")


def stream_transfer_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join transfer legs to their parent calls and compute the time between their start timestamps."""
    return _run_streaming_job(
        TransferPairs(spark, output or create_scratch_dir(spark, "transfers")),
        data_dir,
        "call_log",
    )


def stream_agent_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each agent's current state and last login time for the live status board."""
    return _run_streaming_job(
        AgentStatusBoard(spark, output or create_scratch_dir(spark, "board")),
        data_dir,
        "agent_states",
    )


def stream_timesheet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the timesheet for shifts with at least one clock punch so far."""
    job = LiveTimesheet(
        spark,
        output or create_scratch_dir(spark, "timesheet"),
        Dataset(spark, data_dir).windows,
    )
    return _run_streaming_job(job, data_dir, "clock_punches")
