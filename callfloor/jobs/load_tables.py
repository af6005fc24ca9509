"""Incrementally load CSV exports into a source table."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callfloor.sources.csv_files import CsvFiles
from callfloor.sources.csv_tables import apply_table_schema
from callfloor.sources.filesystem import escape_glob, glob_exists
from callfloor.sources.scratch import materialize
from callfloor.sources.tables import empty_table

_LINEAGE_SCHEMA = "source_file string, row_id bigint"


def load_exports(
    spark: SparkSession,
    patterns: Sequence[str],
    table: str,
    data_dir: str,
    site_id: int = 1,
) -> DataFrame:
    """Append files that have not been loaded yet, and return each ``file_name`` with an ``added`` flag.

    Loads are idempotent: each row records its ``source_file``, which identifies the file by site and name.
    ``row_id`` continues from the highest existing value.
    """
    path = f"{data_dir}/{table}.parquet"
    lineage = empty_table(spark, _LINEAGE_SCHEMA)
    if glob_exists(spark, escape_glob(path)):
        lineage = spark.read.schema(_LINEAGE_SCHEMA).parquet(escape_glob(path))
    loaded_files = materialize(
        lineage.groupBy("source_file").agg(
            F.coalesce(F.max("row_id"), F.lit(0)).alias("last_row_id")
        )
    )

    csv_files = CsvFiles.read(spark, patterns)
    input_files = csv_files.files.withColumn(
        "source_file", F.concat(F.lit(f"{site_id}/"), "file_name")
    )
    files = materialize(
        input_files.join(loaded_files, "source_file", "left").withColumn(
            "added", F.col("last_row_id").isNull()
        )
    )
    if not files.filter("added").isEmpty():
        last_row_id = loaded_files.agg(F.max("last_row_id")).first()[0] or 0
        new_files = replace(csv_files, files=files.filter("added"))
        apply_table_schema(
            new_files, table, site_id, last_row_id, "source_file"
        ).write.mode("append").parquet(path)
    return files.select("file_name", "added")
