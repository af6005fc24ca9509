"""Repartitioning helpers for workloads much larger than their input, which Spark uses to size tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfloor.functions.columns import ColumnLike

GROUPED_ROWS_PER_TASK = 500_000


def repartition_fixed(df: DataFrame, *columns: ColumnLike) -> DataFrame:
    """Repartition to ``spark.sql.shuffle.partitions``. An explicit count prevents AQE from coalescing partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism. Inputs that already have more partitions are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() <= cores else df


def count_row_occurrences(df: DataFrame, max_rows: int) -> DataFrame:
    """Return each distinct row with its ``count``, for up to ``max_rows`` narrow, mostly unique rows.

    Map-side aggregation would hold a whole input split in memory. Rows are instead counted per split in
    tasks of bounded size and then summed, which also avoids skew from very frequent rows.
    """
    num_partitions = max(
        max_rows // GROUPED_ROWS_PER_TASK + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    split_keys = [*df.columns, "_split"]
    partial_counts = (
        df.withColumn("_split", F.spark_partition_id())
        .repartition(num_partitions, *split_keys)
        .groupBy(*split_keys)
        .count()
    )
    return (
        partial_counts.repartition(num_partitions, *df.columns)
        .groupBy(*df.columns)
        .agg(F.sum("count").alias("count"))
    )
