"""Incrementally merge daily files into one table for the whole period, deduplicated by call ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callfloor.operators.calls.dedup import call_key, content_fingerprint
from callfloor.operators.core.joins import Lookup, split_by_bloom_filter
from callfloor.session import balanced_scan_settings
from callfloor.sources.bucketed import BucketedTable, Load
from callfloor.sources.scratch import materialize
from callfloor.sources.tables import CALL_COLUMNS, SCHEMAS

_FILE_KEY_COLUMNS = ["site_id", "file_date"]

# ``entry`` is the primary key. It identifies a call, a record without an ID, or a loaded-file marker.
# Storing the markers in the same table lets a load commit its data and markers atomically.
_SCHEMA = f"entry string, {SCHEMAS['call_log']}, deliveries bigint, files bigint, conflicting boolean"
_FILE_ENTRY_EXPR = "concat('file:', file_date, '_', site_id)"


class PeriodTable:
    """Calls deduplicated by ID, keeping the record from the earliest file and breaking ties by lowest ``row_id``.

    Loads are order-independent, and files that are already loaded are skipped. ``buckets`` sets the bucket
    count of a new table; see :class:`BucketedTable`.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self._table = BucketedTable(
            spark,
            path,
            _SCHEMA,
            ["entry"],
            buckets,
            replaces=True,
            sort_by=["file_date"],
        )

    def read(self) -> DataFrame:
        """Return the deduplicated records with ``deliveries`` and ``files`` counts for each call ID.

        ``conflicting`` is true if the duplicates differed in content.
        """
        return self._table.read().filter("NOT startswith(entry, 'file:')").drop("entry")

    def load(self, raw_calls: DataFrame) -> None:
        """Upsert complete files of raw calls, writing only the IDs they contain.

        Small loads use Bloom filters to skip row groups with no matching IDs, and large loads use a bucketed
        join on the keys. Full rows are then read only for existing IDs, pruned by file date.
        """
        with balanced_scan_settings(raw_calls.sparkSession):
            self._load(raw_calls, self._table.latest())

    def _load(self, raw_calls: DataFrame, last_load: Load) -> None:
        files = materialize(
            raw_calls.groupBy(*_FILE_KEY_COLUMNS)
            .count()
            .withColumn("entry", F.expr(_FILE_ENTRY_EXPR))
        )
        loaded_files = self._table.matching(files, last_load).select("entry")
        new_files = materialize(files.join(loaded_files, "entry", "left_anti"))
        (row_count,) = new_files.agg(F.sum(F.col("count") + 1)).first()
        if not row_count:
            return
        incoming = (
            Lookup.measured(new_files.select(*_FILE_KEY_COLUMNS), _FILE_KEY_COLUMNS)
            .attach(raw_calls, "row_id", how="left_semi")
            .withColumn("entry", call_key())
            .selectExpr("*", "1L AS deliveries", "1L AS files", "false AS conflicting")
        )
        duplicate_keys = self._table.repeats(incoming, row_count, last_load)
        existing_keys = duplicate_keys.filter("stored")
        (file_dates,) = existing_keys.agg(F.collect_set("file_date")).first()
        existing = materialize(
            self._table.matching_hashes(
                existing_keys, last_load, within=F.col("file_date").isin(file_dates)
            )
        )
        # Most IDs are unique, so those records skip the merge and are written directly to their buckets.
        candidates, unique = split_by_bloom_filter(
            incoming.select("*", self._table.key_hash), duplicate_keys, "key_hash"
        )
        records = unique.drop("key_hash").unionByName(
            _merge(candidates.drop("key_hash"), existing)
        )
        self._table.append(
            records.unionByName(new_files.drop("count"), allowMissingColumns=True),
            last_load,
            size=row_count,
        )


def _merge(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Deduplicate incoming records and merge them with existing rows that have the same IDs.

    Partial aggregation collapses duplicates before the shuffle. Records without duplicates are unchanged.
    """
    return (
        incoming.unionByName(existing)
        .groupBy("entry", *_FILE_KEY_COLUMNS)
        .agg(
            F.min(F.struct("file_date", "row_id", "site_id", *CALL_COLUMNS)).alias(
                "first"
            ),
            F.sum("deliveries").alias("deliveries"),
            F.max("files").alias("files"),
            F.bool_or("conflicting").alias("conflicting"),
            F.min(content_fingerprint()).alias("lowest"),
            F.max(content_fingerprint()).alias("highest"),
        )
        .groupBy("entry")
        .agg(
            F.min("first").alias("first"),
            F.sum("deliveries").alias("deliveries"),
            F.sum("files").alias("files"),
            F.expr(
                "bool_or(conflicting) OR min(lowest) <> max(highest) AS conflicting"
            ),
        )
        .select("entry", "first.*", "deliveries", "files", "conflicting")
    )
