"""Store monthly attendance records for HR."""

from pyspark.sql import DataFrame, SparkSession

from callfloor.sources.partitioned import in_ranges, read_partitions, replace_partitions
from callfloor.sources.scratch import materialize

SCHEMA = (
    "employee_id string, month string, shifts bigint, presence_s bigint, missing_punches bigint, late_shifts bigint, "
    "deducted_min bigint, half_workdays bigint, excused_days double, pending_days double, unexcused_days double, "
    "approved_overtime_min bigint, bonus_eligible boolean"
)


def close_months(records: DataFrame, path: str) -> None:
    """Write monthly attendance records. Rerunning a month overwrites only that month's partition."""
    replace_partitions(
        in_ranges(materialize(records), "month", ["employee_id"]),
        path,
        "month",
        "parquet",
    )


def read_closed_months(spark: SparkSession, path: str) -> DataFrame:
    """Read the attendance records for all closed months."""
    return read_partitions(spark, path, SCHEMA, "parquet", "employee_id")
