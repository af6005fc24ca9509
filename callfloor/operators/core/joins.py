"""Many-to-one joins that stay parallel under key skew.

Fact rows get a *salt* and are joined on key and salt, which spreads a hot key over many tasks.
The other side is replicated only for the salts that occur for each key, so rare keys add no
overhead. Because both sides are freshly shuffled on key and salt, adaptive query execution can
still split a partition further or broadcast a side that turns out to be small.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType

from callfloor.errors import InputError
from callfloor.functions.columns import ColumnLike, holds, total
from callfloor.sources.scratch import materialize

BROADCAST_SETTING = "spark.callfloor.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

SALT = "_salt"
SALTS = "_salts"
_SALT_COUNT = 64
_HOT_SHARE = 0.002
_FIELD_BYTES = 16
_SHORT_LIST_ROWS = 5000
_FILTER_ROW_BYTES = 64


def salted(facts: DataFrame, *salt_by: ColumnLike) -> DataFrame:
    """Add a salt hashed from columns that vary within a key. The salt is deterministic across task retries."""
    return facts.withColumn(SALT, F.pmod(F.hash(*salt_by), F.lit(_SALT_COUNT)))


def salt_bitmask() -> Column:
    """Return an aggregate expression that encodes the salts present in a group as a bitmask."""
    return F.expr(f"bit_or(shiftleft(1L, {SALT})) AS {SALTS}")


def join_salted(
    facts: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join salted facts to their per-key aggregates, which must include :func:`salt_bitmask`."""
    replicated = per_key.withColumn(
        SALT, F.expr(f"explode(sequence(0, {_SALT_COUNT - 1}))")
    )
    per_salt = replicated.filter(f"getbit({SALTS}, {SALT}) = 1")
    return facts.join(per_salt, [*keys, SALT], how).drop(SALT, SALTS)


@dataclass(frozen=True)
class Lookup:
    """A lookup table that uses a broadcast join if its estimated size is small, and a salted join otherwise.

    Finding each key's salts takes a second pass over the facts. In a manually maintained reference table
    (``is_list``), every key matches many facts and would have all salts, so that pass detects hot keys
    instead and only those are salted.
    """

    rows: DataFrame
    keys: Sequence[str]
    fits_broadcast: bool
    is_list: bool = False

    @classmethod
    def measured(cls, rows: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Build a lookup and estimate its size. This runs a Spark job, so materialize expensive inputs first."""
        size_bytes = rows.agg(total(_estimate_row_bytes(rows))).first()[0]
        return cls(rows, keys, size_bytes <= _get_broadcast_threshold(rows))

    @classmethod
    def unique(cls, rows: DataFrame, keys: Sequence[str], name: str) -> "Lookup":
        """Build a reference table lookup. Raises ``InputError`` on duplicate keys, which would fan out the join."""
        entries = rows.select(
            F.to_json(F.struct(*keys)).alias("key"),
            _estimate_row_bytes(rows).alias("size"),
        )
        # Fast path for the common case: validate a small table with no duplicates without a shuffle.
        head = entries.take(_SHORT_LIST_ROWS + 1)
        if len(dict(head)) == len(head) <= _SHORT_LIST_ROWS:
            return cls(
                rows,
                keys,
                sum(size for _, size in head) <= _get_broadcast_threshold(rows),
                is_list=True,
            )
        per_key = entries.groupBy("key").agg(
            F.count("*").alias("copies"), F.sum("size").alias("size")
        )
        duplicate_key = F.expr("IF(copies > 1, key, NULL)")
        size, num_duplicates, example = per_key.agg(
            total("size"), F.count(duplicate_key), F.min(duplicate_key)
        ).first()
        if num_duplicates:
            raise InputError(
                f"{name} has {num_duplicates} repeated key(s), such as {example}"
            )
        return cls(rows, keys, size <= _get_broadcast_threshold(rows), is_list=True)

    def attach(
        self, facts: DataFrame, *salt_by: ColumnLike, how: str = "left"
    ) -> DataFrame:
        """Join the facts to the lookup. If keys may be skewed, pass columns that vary within a key as ``salt_by``."""
        if self.fits_broadcast:
            return facts.join(F.broadcast(self.rows), list(self.keys), how)
        # A streaming DataFrame cannot be scanned a second time to find its salts.
        if not salt_by or facts.isStreaming:
            return facts.join(self.rows, list(self.keys), how)
        # Temporarily rename any salt columns added by the caller so that this join preserves them.
        renames = {name: f"_outer{name}" for name in (SALT, SALTS)}
        facts = salted(facts.withColumnsRenamed(renames), *salt_by)
        if self.is_list:
            is_hot = _is_hot_key(facts, self.keys)
            facts = facts.withColumn(SALT, F.when(is_hot, F.col(SALT)).otherwise(0))
            # The merge hint stops Spark from broadcasting the table based on its small compressed file size.
            per_key = self.rows.withColumn(
                SALTS, F.when(is_hot, F.expr("~0L")).otherwise(1)
            ).hint("merge")
        else:
            per_key = (
                facts.groupBy(*self.keys)
                .agg(salt_bitmask())
                .join(self.rows, list(self.keys))
            )
        return join_salted(facts, per_key, self.keys, how).withColumnsRenamed(
            {new: old for old, new in renames.items()}
        )


def split_by_bloom_filter(
    facts: DataFrame, build_df: DataFrame, hash_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split facts into possible matches and definite non-matches against ``build_df`` on the 64-bit ``hash_col``.

    The facts are not shuffled. The Bloom filter is stored as one row per word and is always small enough
    to broadcast; adding more hashes only raises the false positive rate.
    """
    num_words = 2 ** (
        max(_get_broadcast_threshold(build_df) // _FILTER_ROW_BYTES, 1).bit_length() - 1
    )
    word_index = F.col(hash_col).bitwiseAND(num_words - 1).alias("_word")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
    bloom_filter = materialize(
        build_df.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    )
    probed = facts.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = holds(F.col("_bits").bitwiseAND(mask) == mask)
    return probed.filter(might_match).drop("_word", "_bits"), probed.filter(
        ~might_match
    ).drop("_word", "_bits")


def _is_hot_key(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching all keys with at least ``_HOT_SHARE`` of the facts, with bounded false positives."""
    key_hash = F.xxhash64(*keys)
    (frequent_hashes,) = (
        facts.select(key_hash.alias("key")).freqItems(["key"], _HOT_SHARE).first()
    )
    return F.array_contains(
        F.from_json(F.lit(str(frequent_hashes)), "array<bigint>"), key_hash
    )


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's in-memory size as a fixed overhead per field plus its variable-length content."""
    size_exprs = [f"{_FIELD_BYTES * (len(rows.columns) + 1)}L"]
    for field in rows.schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"coalesce(octet_length(to_json(`{field.name}`)), 0)")
    return F.expr(" + ".join(size_exprs))
