"""Rule QT-01: deduplicate records by call ID within each file, keeping the first occurrence."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callfloor.operators.core.joins import (
    SALTS,
    Lookup,
    join_salted,
    salted,
    salt_bitmask,
)
from callfloor.operators.core.ordering import add_position_in_group
from callfloor.sources.scratch import materialize
from callfloor.sources.tables import CALL_COLUMNS

FIRST_RECORD_NO = 2


@dataclass(frozen=True)
class Lineage:
    """The columns that identify a record's source file and its position in that file.

    ``has_statistics`` indicates whether Spark can estimate the input size, as it can for a table.
    ``small_files`` indicates that every file is known to be small enough for a single task.
    """

    file: Sequence[str]
    position: str
    has_statistics: bool = True
    small_files: bool = False


TABLE_LINEAGE = Lineage(("site_id", "file_date"), "row_id")
FILE_LINEAGE = Lineage(("batch",), "record_no", has_statistics=False)


def content_fingerprint() -> Column:
    """Return a 64-bit hash of a record's content, treating nulls as empty strings."""
    return F.expr(
        "xxhash64({})".format(
            ", ".join(f"coalesce({column}, '')" for column in CALL_COLUMNS)
        )
    )


def call_key() -> Column:
    """Return the key that identifies a call in a table: its call ID, falling back to its source file and position."""
    fallback_key = "concat_ws(':', 'record', site_id, file_date, row_id)"
    return F.expr(
        f"IF(call_id <> '', concat('call:', call_id), {fallback_key}) AS call_key"
    )


def flag_duplicates(raw_df: DataFrame, lineage: Lineage = TABLE_LINEAGE) -> DataFrame:
    """Add ``is_repeat`` and, for duplicates, ``kept_position`` and whether their content ``differs``.

    Call IDs must match exactly, and records without an ID are never flagged as duplicates.
    """
    with_first_df = (
        _find_first_by_sort(raw_df, lineage)
        if lineage.small_files
        else _find_first_by_join(raw_df, lineage)
    )
    is_duplicate = F.expr(f"coalesce({lineage.position} > kept_position, false)")
    differs = is_duplicate & (content_fingerprint() != F.col("_kept_content"))
    return with_first_df.withColumns(
        {"is_repeat": is_duplicate, "differs": differs}
    ).drop("_copies", "_kept_content")


def _find_first_by_sort(raw_df: DataFrame, lineage: Lineage) -> DataFrame:
    """Find the first record per call ID with one scan and one shuffle, regardless of how many IDs are duplicated."""
    # Lead with the file hash: comparing the first sort key is cheap, but file names share a common prefix.
    call_window = Window.partitionBy("_file_hash", *lineage.file, "call_id").orderBy(
        lineage.position
    )
    call_window = call_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_duplicates = (F.col("call_id") != "") & (F.count("*").over(call_window) > 1)
    first_record_cols = {
        "kept_position": F.when(
            has_duplicates, F.first(lineage.position).over(call_window)
        ),
        "_kept_content": F.first(content_fingerprint()).over(call_window),
    }
    partitioned_df = raw_df.repartition(*lineage.file).withColumn(
        "_file_hash", F.xxhash64(*lineage.file)
    )
    return partitioned_df.withColumns(first_record_cols).drop("_file_hash")


def _find_first_by_join(raw_df: DataFrame, lineage: Lineage) -> DataFrame:
    """Find the first record per call ID in files of any size.

    The aggregation keeps only duplicated IDs, so the side that is joined back is a small fraction of
    the log. Salting spreads heavily duplicated calls across tasks instead of sorting them in a single task.
    """
    # Comparing the first sort key is cheap, so put the most selective column first.
    join_keys = ["call_id", *lineage.file]
    salted_df = salted(raw_df, lineage.position)
    duplicate_ids_df = (
        salted_df.filter("call_id <> ''")
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("_copies"),
            F.min(lineage.position).alias("kept_position"),
            F.min_by(content_fingerprint(), lineage.position).alias("_kept_content"),
            salt_bitmask(),
        )
        .filter("_copies > 1")
    )
    if not lineage.has_statistics:
        # Without statistics, Spark would shuffle all records before discovering that few IDs are duplicated.
        duplicate_ids_df = materialize(duplicate_ids_df)
        lookup = Lookup.measured(duplicate_ids_df.drop(SALTS), join_keys)
        if lookup.fits_broadcast:
            return lookup.attach(raw_df)
    return join_salted(salted_df, duplicate_ids_df, join_keys)


def deduplicate_calls(raw_df: DataFrame, lineage: Lineage = TABLE_LINEAGE) -> DataFrame:
    """Remove duplicate records, preserving the input schema."""
    return (
        flag_duplicates(raw_df, lineage).filter("NOT is_repeat").select(*raw_df.columns)
    )


def rejected_records(raw_df: DataFrame, lineage: Lineage = TABLE_LINEAGE) -> DataFrame:
    """Return the duplicates with all their columns plus ``record_no``, counting the file header as record 1."""
    duplicates_df = materialize(
        flag_duplicates(raw_df, lineage).filter("is_repeat").drop("is_repeat")
    )
    indexed_df = add_position_in_group(
        duplicates_df, raw_df, lineage.file, lineage.position, "_earlier"
    )
    return indexed_df.withColumn("record_no", F.col("_earlier") + FIRST_RECORD_NO).drop(
        "_earlier"
    )
