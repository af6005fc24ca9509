"""Append-only, versioned Parquet tables that persist state between runs.

Each version is written to a new directory and is committed once Spark writes its ``_SUCCESS`` marker. An
interrupted run therefore leaves the table unchanged, and existing files are never modified.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callfloor.errors import ConcurrentWriteError
from callfloor.operators.core.joins import Lookup
from callfloor.session import default_settings
from callfloor.sources.filesystem import escape_glob, find_next_file_number, glob
from callfloor.sources.scratch import materialize
from callfloor.sources.tables import empty_table

VERSIONS_PER_COMPACTION = 8

# Each write task sorts its output, and narrow rows take about ten times their shuffle size in memory.
_SMALL_PARTITION_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as consecutively numbered versions. With ``keys``, writes have upsert semantics.

    Every 8 versions are compacted into one directory, as are every 64, and so on. Read and write amplification
    therefore grow logarithmically with the number of versions.
    ``partition`` names a non-null date or numeric column that :meth:`matching` uses for partition pruning.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    partition: str | None = None

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.has_version(0) or self.has_version(1)

    def next_version(self) -> int:
        """Return the version number for the next write, starting at 1."""
        return find_next_file_number(self.has_version)

    def has_version(self, version: int) -> bool:
        """Return whether the given version has been committed."""
        return bool(self._folders(version))

    def write(self, df: DataFrame, version: int) -> None:
        """Write the DataFrame as a new version, then run compaction if it is due."""
        version_dir = self._write(
            df.select(*self._columns, F.lit(version).alias("_version")),
            version,
            version,
        )
        if not self._folders(version)[version].endswith(version_dir):
            raise ConcurrentWriteError(
                f"version {version} of {self.path} was written by another run"
            )
        compaction_span = 1
        while (version + 1) % (compaction_span * VERSIONS_PER_COMPACTION) == 0:
            compaction_span *= VERSIONS_PER_COMPACTION
        if compaction_span > 1:
            self._merge(version + 1 - compaction_span, version)

    def write_once(self, df: DataFrame, version: int) -> DataFrame:
        """Write the version idempotently, so that micro-batch replays are safe, and return its stored rows."""
        if not self.has_version(version):
            self.write(df, version)
        return self._read([self._folders(version)[version]]).drop("_version")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding version ``before``."""
        paths = self._covering(
            0, (self.next_version() if before is None else before) - 1
        )
        return self._newest(self._read(paths), len(paths)).drop("_version")

    def matching(self, lookup_df: DataFrame, before: int) -> DataFrame:
        """Semi-join the snapshot preceding version ``before`` with ``lookup_df`` on all lookup columns.

        If those include the partition column, only the matching partitions are read.
        """
        paths = self._covering(0, before - 1)
        partitions = None
        if not paths:
            return empty_table(self.spark, self.schema)
        lookup_df = materialize(lookup_df.distinct())
        if self.partition in lookup_df.columns:
            partitions = {
                value
                for (value,) in lookup_df.select(self._partition_name)
                .distinct()
                .collect()
            }
        df = self._read(paths, partitions)
        matched_df = Lookup.measured(lookup_df, lookup_df.columns).attach(
            df, *self.keys or df.columns, how="left_semi"
        )
        return self._newest(matched_df, len(paths)).select(*self._columns)

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def _partition_name(self) -> Column:
        return F.col(self.partition).cast("string").alias("part")

    def _newest(self, df: DataFrame, num_dirs: int) -> DataFrame:
        if not self.keys or num_dirs < 2:
            return df
        # Keys are unique within each directory.
        latest_first = Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        return (
            df.withColumn("_age", F.row_number().over(latest_first))
            .filter("_age = 1")
            .drop("_age")
        )

    def _read(self, paths: list[str], partitions: set[str] | None = None) -> DataFrame:
        if partitions is not None:
            partition_dirs = (
                entry.path
                for path in paths
                for entry in glob(self.spark, f"{escape_glob(path)}/part=*")
            )
            paths = [
                path for path in partition_dirs if path.rpartition("=")[2] in partitions
            ]
        schema = f"{self.schema}, _version int"
        if not paths:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*map(escape_glob, paths))
        )

    def _merge(self, start_version: int, end_version: int) -> None:
        paths = self._covering(start_version, end_version)
        self._write(
            self._newest(self._read(paths), len(paths)), start_version, end_version
        )

    def _write(self, df: DataFrame, start_version: int, end_version: int) -> str:
        subdir = f"{end_version:010d}/from-{start_version:010d}-{uuid.uuid4().hex}"
        writer = df.write
        if self.partition:
            writer = (
                df.select("*", self._partition_name)
                .hint("rebalance", "part")
                .write.partitionBy("part")
            )
        with default_settings(
            df.sparkSession, _SMALL_PARTITION_SETTINGS if self.partition else {}
        ):
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(f"{self.path}/{subdir}")
        return subdir

    def _covering(self, start_version: int, end_version: int) -> list[str]:
        """Return the fewest directories that cover an inclusive version range."""
        paths = []
        while end_version >= start_version and (
            paths_by_start := self._folders(end_version)
        ):
            start = min(start for start in paths_by_start if start >= start_version)
            paths.append(paths_by_start[start])
            end_version = start - 1
        return paths

    def _folders(self, end_version: int) -> dict[int, str]:
        """Return committed directories ending at ``end_version``, keyed by start version. The earliest commit wins."""
        success_markers = glob(
            self.spark, f"{escape_glob(self.path)}/{end_version:010d}/from-*/_SUCCESS"
        )
        paths_by_start: dict[int, str] = {}
        for marker in sorted(
            success_markers, key=lambda marker: (marker.modified_ms, marker.path)
        ):
            version_dir = marker.path.removesuffix("/_SUCCESS")
            paths_by_start.setdefault(int(version_dir.split("-")[-2]), version_dir)
        return paths_by_start
