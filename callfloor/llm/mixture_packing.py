"""Pack documents into training sequences that each match the target source proportions.

Each source is a token queue. Deficit round-robin merges the queues into one stream, which is split into
sequences. Texts are shuffled once and tokenized once. Token ids are never shuffled: each task needs only
its starting token offset in each queue to compute the positions of its documents.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callfloor.errors import InputError
from callfloor.llm.round_robin import RoundRobinScheduler, TokenRuns
from callfloor.llm.tasks import prepare_executors, encode_utf8
from callfloor.llm.tokenizing import Vocabulary
from callfloor.llm.words import positions_within_runs
from callfloor.operators.core.joins import Lookup
from callfloor.sources.scratch import materialize, stage_table
from callfloor.sources.tables import empty_table

_QUEUED_SCHEMA = "doc_id long, source string, queue int, part int, ahead long, doc_tokens long, ids binary"
_PIECES_SCHEMA = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class Mixture:
    """Target source proportions for each sequence.

    Attributes:
        weights: Relative weights by source. Unlisted and null sources share one queue with ``other_weight``.
            If omitted, queues are weighted by token count so that none is exhausted early.
        max_queues: Number of top sources by document count that get a dedicated queue when weights are omitted.
        packet_tokens: Scheduling granularity in tokens. Larger packets mean fewer splits but coarser proportions.
        seed: Seed for the document order within each queue.
    """

    weights: Mapping[str, float] | None = None
    other_weight: float = 1.0
    max_queues: int = 128
    packet_tokens: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [*(self.weights or {}).values(), self.other_weight]
        if (
            not all(0 < weight < inf for weight in weights)
            or self.max_queues < 0
            or self.packet_tokens < 1
        ):
            raise InputError(f"weights and the packet size must be positive: {self}")


def pack_mixture(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    end_id: int,
    mixture: Mixture = Mixture(),
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack into ``max_tokens`` sequences interleaved by ``source``.

    Returns one row per document piece: ``doc_id``, ``source``, ``doc_tokens``, ``start`` (token offset in the
    document), ``length``, zero-based ``sequence_id``, ``offset`` in the sequence, and ``ids`` as little-endian uint32.
    No padding is needed: tokens after the last full sequence are split into power-of-two lengths. When a source
    is exhausted, its share is redistributed to the others, so no tokens are dropped or duplicated.

    Null or empty texts produce only ``end_id``, and long texts are not truncated. Null sources use the shared
    queue. All rows are packed, including duplicates and rows with a null id. Queues are ordered by a hash of
    id, source and text, so only identical rows tie and the result is independent of partitioning. Other columns
    are ignored. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    prepare_executors(spark)
    vocabulary = Vocabulary.read(tokenizer_file, end_id)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        encode_utf8("text").alias("text"),
    )
    sources = sorted(mixture.weights or _largest_sources(texts, mixture.max_queues))
    tokenized_docs = stage_table(
        _tokenize_documents(_sort_into_queues(texts, sources, mixture.seed), vocabulary)
    )

    partition_offset = F.sum("tokens").over(
        Window.partitionBy("queue").orderBy("part")
    ) - F.col("tokens")
    partition_stats = tokenized_docs.groupBy("queue", "part").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    partition_stats = materialize(
        partition_stats.withColumn("earlier", partition_offset)
    )
    tokens_by_queue = dict(partition_stats.groupBy("queue").sum("tokens").collect())
    if not tokens_by_queue:
        return empty_table(spark, _PIECES_SCHEMA)
    queue_totals = [tokens_by_queue.get(queue, 0) for queue in range(len(sources) + 1)]
    weights = (
        [mixture.other_weight, *map(mixture.weights.get, sources)]
        if mixture.weights
        else queue_totals
    )
    scheduler = RoundRobinScheduler(
        queue_totals, weights, max_tokens, mixture.packet_tokens
    )

    docs_with_offsets = Lookup.measured(
        partition_stats.drop("tokens"), ["queue", "part"]
    ).attach(tokenized_docs, "ahead", how="inner")
    positioned_docs = docs_with_offsets.selectExpr(
        "doc_id", "source", "doc_tokens", "queue", "earlier + ahead AS position", "ids"
    )
    return _split_into_pieces(
        positioned_docs, scheduler, sum(queue_totals), max_tokens, vocabulary.id_type
    )


def _largest_sources(texts: DataFrame, limit: int) -> list[str]:
    source_counts = texts.filter("source IS NOT NULL").groupBy("source").count()
    return [
        row.source
        for row in source_counts.orderBy(F.desc("count"), "source").take(limit)
    ]


def _sort_into_queues(texts: DataFrame, sources: Sequence[str], seed: int) -> DataFrame:
    """Assign texts to queues and sort them by seeded hash into balanced partitions. Queue 0 is the shared queue.

    The input partition id is only a tiebreaker, which lets heavily duplicated rows span several partitions.
    """
    sort_keys = {
        "draw": F.xxhash64(F.lit(seed), "doc_id", "source", "text"),
        "origin": F.spark_partition_id(),
    }
    queue = F.coalesce(
        F.array_position(F.lit(list(sources)).cast("array<string>"), F.col("source")),
        F.lit(0),
    )
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_docs = (
        texts.withColumns(sort_keys)
        .repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions("draw")
    )
    return sorted_docs.select(
        "doc_id",
        "source",
        queue.cast("int").alias("queue"),
        F.spark_partition_id(),
        "text",
    )


def _tokenize_documents(sorted_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document and record its token offset (``ahead``) within its queue and partition."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokens_by_queue: dict[int, int] = {}
        for batch in batches:
            token_ids, lengths = vocabulary.encode(batch["text"])
            offsets = []
            for queue, length in zip(batch["queue"].to_pylist(), lengths.tolist()):
                offsets.append(tokens_by_queue.get(queue, 0))
                tokens_by_queue[queue] = offsets[-1] + length
            yield _to_record_batch(
                [
                    *batch.columns[:-1],
                    offsets,
                    lengths,
                    _to_binary_array(token_ids, lengths),
                ],
                _QUEUED_SCHEMA,
            )

    return sorted_docs.mapInArrow(tokenize_partition, _QUEUED_SCHEMA)


def _split_into_pieces(
    positioned_docs: DataFrame,
    scheduler: RoundRobinScheduler,
    total_tokens: int,
    max_tokens: int,
    id_type: np.dtype,
) -> DataFrame:
    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queues, positions, doc_sizes = (
                batch[name].to_numpy() for name in ("queue", "position", "doc_tokens")
            )
            doc_indexes, lengths, *sequence_cols = _split_at_sequence_boundaries(
                scheduler.runs(queues, positions, doc_sizes), total_tokens, max_tokens
            )
            starts = (
                lengths.cumsum()
                - lengths
                - (doc_sizes.cumsum() - doc_sizes)[doc_indexes]
            )
            token_ids = np.frombuffer(
                b"".join(batch["ids"].to_pylist()), id_type
            ).astype("<u4")
            doc_metadata = batch.select(["doc_id", "source", "doc_tokens"]).take(
                doc_indexes
            )
            yield _to_record_batch(
                [
                    *doc_metadata.columns,
                    starts,
                    lengths,
                    *sequence_cols,
                    _to_binary_array(token_ids, lengths),
                ],
                _PIECES_SCHEMA,
            )

    return positioned_docs.mapInArrow(split_documents, _PIECES_SCHEMA)


def _split_at_sequence_boundaries(
    runs: TokenRuns, total_tokens: int, max_tokens: int
) -> tuple[np.ndarray, ...]:
    """Split token runs at sequence boundaries. Returns each piece's document index, length, sequence id and offset."""
    num_full_sequences, remainder = divmod(total_tokens, max_tokens)
    tail_lengths = [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]
    tail_boundaries = total_tokens - remainder + np.cumsum([0, *tail_lengths])

    def get_sequence_id(position: np.ndarray) -> np.ndarray:
        return position // max_tokens + np.searchsorted(
            tail_boundaries[1:], position, "right"
        )

    def get_sequence_start(sequence_id: np.ndarray) -> np.ndarray:
        return np.where(
            sequence_id < num_full_sequences,
            sequence_id * max_tokens,
            tail_boundaries.take(sequence_id - num_full_sequences, mode="clip"),
        )

    run_ends = runs.place + runs.length
    first_sequence_id = get_sequence_id(runs.place)
    piece_counts = get_sequence_id(run_ends - 1) - first_sequence_id + 1
    run_index = np.repeat(np.arange(len(piece_counts)), piece_counts)
    sequence_id = first_sequence_id[run_index] + positions_within_runs(piece_counts)
    start = np.maximum(runs.place[run_index], get_sequence_start(sequence_id))
    end = np.minimum(run_ends[run_index], get_sequence_start(sequence_id + 1))
    return (
        runs.document[run_index],
        end - start,
        sequence_id,
        start - get_sequence_start(sequence_id),
    )


def _to_binary_array(token_ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Wrap consecutive slices of token ids in a zero-copy Arrow binary array."""
    offsets = (np.append(0, lengths.cumsum()) * token_ids.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)],
    )


def _to_record_batch(columns: list, schema: str) -> pa.RecordBatch:
    return pa.record_batch(columns, [field.split()[0] for field in schema.split(", ")])
