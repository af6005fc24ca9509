"""Source table schemas and readers."""

from pyspark.sql import DataFrame, SparkSession

from callfloor.sources.filesystem import escape_glob

# Call-log columns, in the order the switchboard exports them.
CALL_COLUMNS = (
    "call_id",
    "started_raw",
    "direction",
    "agent_raw",
    "queue",
    "project",
    "customer_id",
    "wait_s",
    "talk_s",
    "hold_s",
    "acw_s",
    "status",
    "note",
    "parent_call_id",
)

SCHEMAS = {
    "call_log": "row_id bigint, site_id bigint, file_date date, "
    + ", ".join(f"{c} string" for c in CALL_COLUMNS),
    "agent_states": (
        "row_id bigint, site_id bigint, agent_code string, changed_at timestamp_ntz, agent_state string, reason string"
    ),
    "clock_punches": "employee_id string, punched_at timestamp_ntz, device string",
    "roster": "employee_id string, shift_date date, shift_code string",
    "time_requests": (
        "employee_id string, shift_date date, kind string, req_hours decimal(4,1), approval string, remark string"
    ),
    "switchboard_totals": "site_id bigint, call_date date, project string, calls bigint",
    "staff": (
        "employee_id string, full_name string, agent_code string, site_id bigint, team string, project string, "
        "hire_date date, contract string, phone string, email string, birth_date string, address string, "
        "citizen_no string, backup_contact string, remark string"
    ),
    "agent_crosswalk": "agent_code string, employee_id string, match_status string, remark string",
    "projects": "project string, project_name string, kind string, open_hours string, client string, goal string",
    "shift_catalog": (
        "shift_code string, start_time string, end_time string, break_min int, overnight string, description string"
    ),
    "outcome_map": "note string, status string, outcome_l2 string",
    "site_punches": "row_id bigint, site_id bigint, employee_id string, punched_at timestamp_ntz, device string",
    "pay_rates": "row_id bigint, employee_id string, valid_from date, hourly_pay decimal(12,2)",
    "public_holidays": "holiday_date date, holiday_name string",
    "text_lines": "row_id bigint, file_name string, line_text string",
    "documents": "doc_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{escape_glob(data_dir)}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a stream that picks up new Parquet files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source accepts a single file only if its path is a glob pattern.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .selectExpr(f"CAST(NULL AS STRUCT<{schema}>) AS row")
        .select("row.*")
        .limit(0)
    )
