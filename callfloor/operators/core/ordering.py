"""Running totals, row indexes and ranks over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callfloor.functions.columns import ColumnLike
from callfloor.operators.core.joins import Lookup, join_salted, salted, salt_bitmask
from callfloor.sources.scratch import materialize

_GROUP_RANGE_COLUMNS = ["_group", "_range"]


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Range-partition and sort the rows. Partition boundaries are sampled, so the result is checkpointed."""
    helper_cols = {
        "_group": F.struct(F.lit(0), *group_cols),
        "_range": F.spark_partition_id(),
        "_index": F.monotonically_increasing_id(),
    }
    return materialize(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(helper_cols)
    )


def add_row_index(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnLike],
    output_col: str,
) -> DataFrame:
    """Add a zero-based row number within each group using a single shuffle.

    ``order_by`` must be unique within a group. Each partition counts its own rows, so only one count
    per partition and group is combined in a single task.
    """
    partitioned = _range_partition(df, group_cols, order_by)
    offsets = (
        partitioned.groupBy(*_GROUP_RANGE_COLUMNS)
        .agg(F.count("*").alias("_rows"), F.min("_index").alias("_first"))
        .select(
            *_GROUP_RANGE_COLUMNS,
            (
                _exclusive_prefix_sum("_rows", ["_group"], ["_range"]) - F.col("_first")
            ).alias("_offset"),
        )
    )
    with_offsets = Lookup.measured(materialize(offsets), _GROUP_RANGE_COLUMNS).attach(
        partitioned, "_index"
    )
    return with_offsets.withColumn(output_col, F.expr("_index + _offset")).drop(
        *_GROUP_RANGE_COLUMNS, "_index", "_offset"
    )


def add_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnLike],
    weight: ColumnLike,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``weight`` within each group, excluding the current row.

    ``order_by`` must be unique within a group; if ``group_cols`` is empty, all rows form one group. Each
    partition is summed independently, so only one subtotal per partition is combined in a single task.
    """
    partitioned = _range_partition(df, group_cols, order_by).drop("_index")
    offsets = (
        partitioned.groupBy(*_GROUP_RANGE_COLUMNS)
        .agg(F.sum(weight).alias("_subtotal"))
        .select(
            *_GROUP_RANGE_COLUMNS,
            _exclusive_prefix_sum("_subtotal", ["_group"], ["_range"]).alias("_offset"),
        )
    )
    return (
        partitioned.withColumn(
            output_col, _exclusive_prefix_sum(weight, _GROUP_RANGE_COLUMNS, order_by)
        )
        .join(offsets, _GROUP_RANGE_COLUMNS)
        .withColumn(output_col, F.col(output_col) + F.col("_offset"))
        .drop(*_GROUP_RANGE_COLUMNS, "_offset")
    )


def _exclusive_prefix_sum(
    weight: ColumnLike, group_cols: Sequence[str], order_by: Sequence[ColumnLike]
) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(weight).over(window), F.lit(0))


def add_position_in_group(
    subset: DataFrame,
    df: DataFrame,
    group_cols: Sequence[str],
    seq_col: str,
    output_col: str,
) -> DataFrame:
    """For each row of ``subset``, add the number of ``df`` rows in the same group with a lower ``seq_col``.

    ``seq_col`` must hold integers that are unique within a group. Each block of 64 consecutive values is
    packed into a bitmap before the shuffle, so numbering a few rows does not sort the whole table.
    """
    word_index = F.expr(f"shiftright(CAST({seq_col} AS BIGINT), 6)")
    bit_sql = f"shiftleft(1L, CAST({seq_col} & 63 AS INT))"
    bitmaps = df.groupBy(*group_cols, word_index.alias("_word")).agg(
        F.expr(f"bit_or({bit_sql}) AS _bits")
    )
    prefix_counts = add_prefix_sum(
        bitmaps, group_cols, ["_word"], F.bit_count("_bits"), output_col
    )
    lower_bits_sql = f"_bits & ~shiftleft(-1L, CAST({seq_col} & 63 AS INT))"
    return (
        subset.withColumn("_word", word_index)
        .join(prefix_counts, [*group_cols, "_word"])
        .withColumn(output_col, F.expr(f"{output_col} + bit_count({lower_bits_sql})"))
        .drop("_word", "_bits")
    )


def rank_descending(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    salt_by: str,
    output_col: str,
) -> DataFrame:
    """Add each row's rank within its group by descending score, like SQL ``RANK``. Null scores get a null rank.

    Only the distinct scores are sorted. The input is scanned twice.
    """
    df = salted(df, salt_by)
    scores = (
        df.filter(F.col(score_col).isNotNull())
        .groupBy(*group_cols, score_col)
        .agg(F.count("*").alias("_ties"), salt_bitmask())
    )
    ranks = add_prefix_sum(
        scores, group_cols, [F.desc(score_col)], "_ties", output_col
    ).withColumn(output_col, F.col(output_col) + 1)
    return join_salted(df, ranks.drop("_ties"), [*group_cols, score_col])
