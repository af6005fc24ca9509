"""Balanced sharding with a consistent hashing lookup table (Eisenbud et al., "Maglev", NSDI 2016)."""

import hashlib
import heapq
from collections.abc import Iterator, Mapping
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callfloor.errors import InputError
from callfloor.functions.columns import ColumnLike
from callfloor.llm.frames import restore_input_columns, nest_input_columns

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 2_000_003


def equal_weight_shards(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards - 1``."""
    return dict.fromkeys(range(num_shards), 1.0)


def fill_slots(
    shard_weights: Mapping[int, float], num_slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Return the shard for each slot. Shards claim their next preferred free slot in weighted round-robin order.

    Slot counts of equally weighted shards differ by at most one. A shard's preference order depends only
    on its ID, so adding or removing a shard reassigns little more than that shard's share of the slots.
    """
    if not 2 <= num_slots <= MAX_SLOTS or any(
        num_slots % divisor == 0 for divisor in range(2, isqrt(num_slots) + 1)
    ):
        raise InputError(
            f"the number of slots must be a prime up to {MAX_SLOTS}, not {num_slots}"
        )
    if not 0 < len(shard_weights) <= num_slots or not all(
        weight > 0 for weight in shard_weights.values()
    ):
        raise InputError(
            f"there must be 1 to {num_slots} shards, each with a positive weight"
        )
    preferences = {
        shard: _slot_permutation(shard, num_slots) for shard in shard_weights
    }
    turn_heap = sorted(
        (1 / weight, shard, 1) for shard, weight in shard_weights.items()
    )
    shard_by_slot: dict[int, int] = {}
    while len(shard_by_slot) < num_slots:
        _, shard, turn = turn_heap[0]
        shard_by_slot[
            next(slot for slot in preferences[shard] if slot not in shard_by_slot)
        ] = shard
        heapq.heapreplace(
            turn_heap, ((turn + 1) / shard_weights[shard], shard, turn + 1)
        )
    return [shard_by_slot[slot] for slot in range(num_slots)]


def _slot_permutation(shard: int, num_slots: int) -> Iterator[int]:
    """Iterate over slots in the shard's preference order. Any stride visits them all because ``num_slots`` is prime."""
    digest = int.from_bytes(hashlib.sha256(str(shard).encode()).digest())
    offset = digest % num_slots
    stride = digest // num_slots % (num_slots - 1) + 1
    return ((offset + rank * stride) % num_slots for rank in range(num_slots))


def build_lookup_table(
    spark: SparkSession,
    shard_weights: Mapping[int, float],
    num_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Return :func:`fill_slots` as a ``slot``, ``shard`` DataFrame with ``num_slots`` rows, regardless of data size."""
    shard_ids = F.split(
        F.lit(",".join(map(str, fill_slots(shard_weights, num_slots)))), ","
    )
    lookup_df = spark.range(1, numPartitions=1).select(
        F.posexplode(shard_ids).alias("slot", "shard")
    )
    return lookup_df.withColumn("shard", F.col("shard").cast("int"))


def assign_shards(
    df: DataFrame,
    shard_weights: Mapping[int, float],
    key: ColumnLike = "doc_id",
    num_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` by hashing the key and broadcast joining the lookup table, avoiding a shuffle.

    Only the key affects the assignment, so texts may be null, empty or of any length. Rows with equal keys
    share a shard, as do all rows with a null key. Duplicate rows are preserved. Existing ``slot`` and
    ``shard`` columns are replaced. Empty input produces an empty result.
    """
    slotted_df = nest_input_columns(
        df, slot=F.pmod(F.xxhash64(key), F.lit(num_slots)).cast("int")
    )
    lookup_df = F.broadcast(
        build_lookup_table(df.sparkSession, shard_weights, num_slots)
    )
    return restore_input_columns(slotted_df.join(lookup_df, "slot"), "slot", "shard")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new path. Large shards are split across multiple tasks."""
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
