"""Helpers for building small test inputs and comparing results with reference SQL queries."""

import csv
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from datetime import date, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callfloor.operators.core.joins import BROADCAST_SETTING
from callfloor.sources.tables import CALL_COLUMNS, SCHEMAS

# A synthetic outbound call on a Tuesday morning that passes every validation rule.
DEFAULT_CALL = {
    "started_raw": "2025-03-18 10:00:00",
    "direction": "OUT",
    "agent_raw": "EXT1",
    "queue": "OB-BAOHIEM",
    "project": "TS-BH",
    "customer_id": "KH20001",
    "wait_s": "8",
    "talk_s": "90",
    "hold_s": "0",
    "acw_s": "30",
    "status": "CONNECTED",
    "note": "chê phí cao",
    "parent_call_id": "",
}
INBOUND_CALL = {
    "direction": "IN",
    "queue": "IB-CSKH",
    "project": "CS-VT",
    "status": "ANSWERED",
    "note": "xong",
}

LOOKUP_ROWS = {
    "agent_crosswalk": [
        ("EXT1", "NV1", "Khớp"),
        (" ext 2", " NV2 ", "Khớp\u00a0"),
        ("EXT3", "NV3", "Đề xuất"),
        ("EXT4", " ", None),
        ("EXT5", "NV1", "Khớp"),
    ],
    "projects": [
        {"project": "TS-BH", "open_hours": "08:00–21:00, T2–T7"},
        {"project": "CS-VT", "open_hours": "24/7"},
        {"project": "KS-HL", "open_hours": "9:00 - 16:30"},
    ],
    "shift_catalog": [
        ("DAY", "08:00", "17:00", 60, "Không"),
        ("NIGHT", "22:00", "06:00", 30, "Có"),
        ("LATE", "17:30", "02:00", 30, "Có"),
    ],
    "outcome_map": [
        ("chê phí cao", "CONNECTED", "Không tham gia"),
        ("đã ký hồ sơ ", "CONNECTED", "Thành công"),
        ("gọi lại sau", " CONNECTED", "Đặt lịch gọi"),
        ("xóa số", "CONNECTED", "Chặn liên hệ"),
        ("rồi", "CONNECTED", "Chưa xác định"),
        ("số lỗi", "CONNECTED", "Không đúng chủ số"),
        ("số lỗi", "FAILED", "Số không dùng được"),
        ("(trống)", "NO_ANSWER", "Không ai nhấc"),
        ("(trống)", "ABANDONED", "Rời hàng chờ"),
        ("xong", "ANSWERED", "Đã xử lý"),
    ],
}


def data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def at(day_and_time: str) -> datetime:
    """Parse a string such as ``18 07:55`` or ``18 07:55:30`` as a timestamp in March 2025."""
    return datetime.fromisoformat(f"2025-03-{day_and_time}")


def day(day_of_month: int) -> date:
    """Return the given date in March 2025."""
    return date(2025, 3, day_of_month)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any] | Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame with a DDL schema or a named source table's schema. Omitted values are null."""
    struct_type = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_tables(
    spark: SparkSession, output_dir: Path, tables: Mapping[str, Iterable[Any]]
) -> str:
    """Write each source table's rows to Parquet and return the output directory path."""
    for name, rows in tables.items():
        pq.write_table(
            make_df(spark, name, rows).toArrow(), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_call_records(overrides: Iterable[Mapping[str, Any]]) -> list[dict[str, Any]]:
    """Build one record per override of ``DEFAULT_CALL``, defaulting to one source file and a 1-based ``row_id``."""
    return [
        {
            "row_id": row_id,
            "site_id": 1,
            "file_date": day(18),
            "call_id": f"CG{row_id:06d}",
            **DEFAULT_CALL,
            **override,
        }
        for row_id, override in enumerate(overrides, start=1)
    ]


def call_log(spark: SparkSession, *overrides: Mapping[str, Any]) -> DataFrame:
    """Build a call log DataFrame from :func:`make_call_records`."""
    return make_df(spark, "call_log", make_call_records(overrides))


def write_csv(
    path: Path,
    records: Iterable[Mapping[str, Any]],
    columns: Sequence[str] = CALL_COLUMNS,
    encoding: str = "utf-8",
    **dialect: Any,
) -> None:
    """Write a CSV file with a header row using the standard library writer."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding=encoding, newline="") as file:
        writer = csv.DictWriter(
            file, columns, extrasaction="ignore", **{"lineterminator": "\n", **dialect}
        )
        writer.writeheader()
        writer.writerows(records)


def values(
    df: DataFrame, *columns: str, order: str | Sequence[str] | None = None
) -> list[Any]:
    """Collect the columns as sorted tuples, or as scalars for a single column."""
    columns = columns or tuple(df.columns)
    sort_keys = [order] if isinstance(order, str) else list(order or columns)
    rows = df.orderBy(*sort_keys).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def read_anonymized_parts(output_dir: Path, output_name: str) -> list[str]:
    """Read the part files of an anonymized copy in filename order."""
    part_files = sorted(
        Path(
            output_dir, "copies", "output_name=" + output_name.replace("%", "%25")
        ).glob("part-*")
    )
    return [path.read_bytes().decode() for path in part_files]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def disable_broadcast_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily disable broadcast joins to exercise the join strategies used on large data."""
    threshold_keys = [
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    ]
    return session_settings(
        spark, dict.fromkeys([BROADCAST_SETTING, *threshold_keys], -1)
    )


def count_spark_jobs(spark: SparkSession, action: Callable[[], Any]) -> int:
    """Run an action and return the number of Spark jobs it triggers."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - jobs_before


def run_reports(
    spark: SparkSession,
    reports: Mapping[str, Callable[[SparkSession, str], DataFrame]],
    input_dir: str,
) -> dict[str, Future[pa.Table]]:
    """Run reports to completion concurrently, since a single report on small tables leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda fn: fn(spark, input_dir).toArrow(), report)
            for name, report in reports.items()
        }


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table in the directory."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(input_dir, f"{table}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def assert_same_rows(
    actual: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the schema and rows, including duplicates, match a SQL query. Round doubles to 9 decimal places."""
    connection.register("actual", actual)
    connection.execute(f"CREATE OR REPLACE TEMP TABLE expected AS {sql}")
    actual_schema, expected_schema = (
        [column[:2] for column in connection.sql(f"DESCRIBE {table}").fetchall()]
        for table in ("actual", "expected")
    )
    assert actual_schema == expected_schema
    columns = ", ".join(
        f'round("{name}", 9)' if dtype == "DOUBLE" else f'"{name}"'
        for name, dtype in expected_schema
    )
    unexpected, missing = (
        connection.sql(
            f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right} ORDER BY ALL LIMIT 3"
        ).fetchall()
        for left, right in (("actual", "expected"), ("expected", "actual"))
    )
    assert (
        not unexpected and not missing
    ), f"unexpected rows {unexpected}; missing rows {missing}"
