"""Read CSV exports as typed source tables."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callfloor.operators.core.ordering import add_prefix_sum
from callfloor.sources.call_files import batch_of_file, day_of_batch
from callfloor.sources.csv_files import CsvFiles
from callfloor.sources.headers import EXPORT_HEADERS
from callfloor.sources.tables import SCHEMAS

# Descriptive columns that no job reads, so exports may omit them.
_OPTIONAL_COLUMNS = {
    "remark",
    "description",
    "project_name",
    "client",
    "goal",
    "contract",
}


def read_csv_table(
    spark: SparkSession, patterns: Sequence[str], table: str, site_id: int = 1
) -> DataFrame:
    """Read exports with Vietnamese or English headers and apply a source table's schema.

    Lineage columns are populated if the schema has them: ``row_id`` numbers the records by file name and position,
    ``file_date`` comes from the file name, and ``site_id`` from a column, the file name or the argument, in that order.
    Values that cannot be cast become null. Raises ``InputError`` if a file is corrupt or unusable.
    """
    return apply_table_schema(CsvFiles.read(spark, patterns), table, site_id)


def apply_table_schema(
    scan: CsvFiles, table: str, site_id: int, last_row_id: int = 0, *file_cols: str
) -> DataFrame:
    """Like :func:`read_csv_table` for scanned files, continuing from ``last_row_id`` and retaining ``file_cols``."""
    headers = EXPORT_HEADERS[table]
    schema = StructType.fromDDL(SCHEMAS[table])
    required_cols = [
        column for column in headers.values() if column not in _OPTIONAL_COLUMNS
    ]
    scan = scan.with_headers_renamed(headers).requiring(required_cols).all_usable()

    files_df = scan.files.withColumn("earlier_records", F.lit(0))
    if "row_id" in schema.names:
        files_df = add_prefix_sum(
            scan.files, [], ["file_name", "file_id"], "records", "earlier_records"
        )
    records_df = replace(scan, files=files_df).select(
        schema.names, batch_of_file(), "earlier_records", *file_cols
    )
    file_name_fields = day_of_batch()
    lineage = {
        "row_id": F.expr("earlier_records + record_no - 1") + last_row_id,
        "site_id": F.coalesce(
            F.col("site_id").try_cast("bigint"),
            file_name_fields["site_id"],
            F.lit(site_id),
        ),
        "file_date": file_name_fields["file_date"],
    }
    casts = [
        lineage.get(field.name, F.col(field.name))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in schema
    ]
    return records_df.select(*casts, *file_cols)
