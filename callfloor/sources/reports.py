"""Write human-readable reports as spreadsheet-friendly CSV, in a new directory for each run."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

# Spark's defaults would trim values, escape quotes with a backslash and write empty strings as "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def new_run_id() -> str:
    """Generate a chronologically sortable ID for a run's directories and log entries."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer with a header row, booleans as 0 and 1, and timestamps as ``yyyy-MM-dd HH:mm:ss``."""
    casts = {
        field.name: F.col(field.name).cast(
            "int" if isinstance(field.dataType, BooleanType) else "string"
        )
        for field in df.schema
        if not isinstance(field.dataType, StringType)
    }
    return df.withColumns(casts).write.format("csv").options(**_CSV_OPTIONS)
