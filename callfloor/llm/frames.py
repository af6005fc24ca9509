"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callfloor.operators.core.joins import Lookup
from callfloor.sources.filesystem import escape_glob


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` with all its columns."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/{table_name}.parquet")


def nest_input_columns(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in an ``original`` struct to avoid name collisions with the added working columns."""
    return rows.select(
        F.struct("*").alias("original"),
        *[value.alias(name) for name, value in working_columns.items()],
    )


def restore_input_columns(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Undo :func:`nest_input_columns` and append ``result_columns``, which replace input columns of the same name."""
    input_columns = [
        name
        for name in rows.schema["original"].dataType.names
        if name.lower() not in result_columns
    ]
    return rows.select(
        *[F.col("original")[name].alias(name) for name in input_columns],
        *result_columns,
    )


def filter_by_id(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join with a single-column id table, broadcasting it if small enough to avoid shuffling ``rows``."""
    fits_broadcast = Lookup.measured(ids, ids.columns).fits_broadcast
    return rows.join(F.broadcast(ids) if fits_broadcast else ids, ids.columns, how).to(
        rows.schema
    )
