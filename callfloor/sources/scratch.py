"""Store intermediate results in the cluster's shared checkpoint directory, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from callfloor.errors import InputError
from callfloor.sources.filesystem import TemporaryFolder, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``. Only local sessions fall back to a temporary directory if none is set."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise InputError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = TemporaryFolder(
            spark, f"file:{tempfile.gettempdir()}", "callfloor"
        ).path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch directory that is deleted on application exit."""
    return TemporaryFolder(spark, get_checkpoint_dir(spark), prefix).path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and truncate its lineage, so it can be reused without recomputation."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_table(rows: DataFrame) -> DataFrame:
    """Write the rows to a Parquet staging table and read them back.

    This costs more than a checkpoint but helps with large, wide DataFrames (checkpoints have no compression or
    column pruning) and with iterative state. A checkpoint inherits its plan's size estimate, which iterative
    joins square on every iteration, whereas a staged table resets the estimate to its actual size.
    """
    return _round_trip_parquet(rows, create_scratch_dir(rows.sparkSession, "staged"))


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`stage_table`, but delete the table on exit so that long-running streams do not accumulate tables."""
    with TemporaryFolder(
        rows.sparkSession, get_checkpoint_dir(rows.sparkSession), "staged"
    ) as staging_dir:
        yield _round_trip_parquet(rows, staging_dir)


def _round_trip_parquet(rows: DataFrame, staging_dir: str) -> DataFrame:
    path = f"{staging_dir}/rows"
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
