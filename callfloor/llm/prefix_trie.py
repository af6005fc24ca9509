"""Build a prefix trie of conversation turns and measure the savings from prefix sharing.

A conversation is encoded as a *path*, its concatenated turn digests, so sorted paths traverse the trie depth
first. Sampled *splitters* range-partition the paths into shards. A node that spans two shards is a prefix of the
splitter between them, so the small *splitter trie* contains every node that a single shard cannot finalize.
It is broadcast, shards emit partial aggregates for these *boundary nodes*, and a final aggregation merges them.
"""

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain, groupby, islice
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from callfloor.llm.tasks import prepare_executors, encode_utf8
from callfloor.sources.scratch import stage_table

NODE = ["conv_id", "depth"]
NODE_COLUMNS = [
    *NODE,
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
]

_DIGEST_BYTES = 16
_SAMPLES_PER_SHARD = 16
_MAX_SHARDS = 20_000
# Sampled paths are truncated to fit this total size. A path prefix is as valid a splitter as the full path.
_SAMPLE_BYTES = 64 * 1024 * 1024
_ROWS_PER_BATCH = 10_000

_NUMBERS = dict.fromkeys([*NODE_COLUMNS, "size", "joint", "parent_joint"], pa.int64())
_NODES = pa.schema({**_NUMBERS, "ends": pa.list_(pa.int64())})
_DIGESTS = pa.schema(
    {"conv_id": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct turn prefix, keyed by ``depth`` and the minimum ``conv_id`` sharing it.

    Attributes:
        nodes: One row per node, with ``parent_conv_id`` (null for the root), ``n_convs`` and ``n_children``.
            ``n_leaves`` and ``saved_tokens`` cover the subtree, including the node itself. ``saved_tokens`` is
            the number of UTF-8 text bytes saved by storing each shared turn once.
        endings: The conversations that end at each node, as ascending ``conv_ids`` with one row per node and shard.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-separated ids that end at each node."""
        id_lists = self.endings.selectExpr(
            *NODE, "conv_ids[0] AS first", "concat_ws(',', conv_ids) AS listed"
        )
        sorted_id_lists = id_lists.repartition(*NODE).sortWithinPartitions(
            *NODE, "first"
        )
        digests = sorted_id_lists.mapInArrow(
            _stream_digests, from_arrow_schema(_DIGESTS)
        )
        return self.nodes.join(digests, NODE, "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, shard_size: int = 200_000
) -> PrefixTrie:
    """Build the trie from ``turns``, which has the columns ``conv_id``, ``turn`` (sort key), ``role`` and ``text``.

    ``conversations`` may supply additional ``conv_id`` values; those without turns end at the root. Shards hold up
    to about ``shard_size`` conversations, and duplicate conversations are split across shards like any others. Texts
    are hashed in full rather than shuffled: each conversation is shuffled as one row with 20 bytes per turn.

    A null role or text is treated as empty. A null turn sorts first, and ties are broken by role and text. A
    duplicate row counts as an additional turn. Rows with a null ``conv_id`` are dropped. Other columns
    are ignored. If there are no conversations, the trie has no nodes, not even a root.
    """
    spark = turns.sparkSession
    prepare_executors(spark)
    paths = _build_paths(turns, conversations)
    count = paths.count()
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_shards = min(max(ceil(count / shard_size), num_partitions), _MAX_SHARDS)
    splitter_trie = _SplitterTrie(_sample_splitters(paths, count, num_shards))
    shard_nodes = stage_table(
        _build_shard_nodes(paths, spark.sparkContext.broadcast(splitter_trie))
    )

    sums = [
        F.sum(name).alias(name)
        for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")
    ]
    partials = shard_nodes.where("joint IS NOT NULL").groupBy(
        "joint", "parent_joint", "depth", "size"
    )
    # The splitter trie has at most one node per splitter turn, so it is small enough to collect and broadcast.
    merged = [
        _Node(**row)
        for row in partials.agg(F.min("conv_id").alias("conv_id"), *sums)
        .toArrow()
        .to_pylist()
    ]
    boundary_nodes = spark.createDataFrame(
        pa.Table.from_pylist(
            list(map(vars, _finalize_boundary_nodes(merged))), pa.schema(_NUMBERS)
        )
    )

    def resolve_conv_id(df: DataFrame, join_key: str, id_column: str) -> DataFrame:
        id_lookup = F.broadcast(
            boundary_nodes.selectExpr(f"joint AS {join_key}", "conv_id AS lowest")
        )
        return df.join(id_lookup, join_key, "left").withColumn(
            id_column, F.coalesce("lowest", id_column)
        )

    local_nodes = resolve_conv_id(
        shard_nodes.where("joint IS NULL"), "parent_joint", "parent_conv_id"
    )
    endings = resolve_conv_id(
        shard_nodes.where("size(ends) > 0"), "joint", "conv_id"
    ).selectExpr(*NODE, "ends AS conv_ids")
    return PrefixTrie(
        local_nodes.select(*NODE_COLUMNS).union(boundary_nodes.select(*NODE_COLUMNS)),
        endings,
    )


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return the ``path`` and text ``sizes`` per ``conv_id``. Texts are shuffled only to break ties on ``turn``."""
    conv_id = F.col("conv_id").cast("long")
    content_columns = [encode_utf8(name).alias(name) for name in ("role", "text")]
    digest = F.unhex(F.sha2(F.concat(F.unhex(F.sha2("role", 256)), "text"), 256))
    steps = turns.select(conv_id, "turn", *content_columns).withColumns(
        {
            "digest": F.substring(digest, 1, _DIGEST_BYTES),
            "size": F.octet_length("text"),
        }
    )
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )

    def aggregate_paths(df: DataFrame, *sort_columns: str) -> DataFrame:
        step = F.when(
            F.col("size").isNotNull(), F.struct(*sort_columns, "digest", "size")
        )
        per_conversation = df.groupBy("conv_id").agg(
            F.sort_array(F.collect_list(step)).alias("steps")
        )
        return stage_table(
            per_conversation.selectExpr(
                "conv_id",
                "unhex(array_join(transform(steps, step -> hex(step.digest)), '')) AS path",
                "steps.size AS sizes",
                "size(array_distinct(steps.turn)) < size(steps) AS has_ties",
            )
        )

    paths = aggregate_paths(steps.where("conv_id IS NOT NULL"), "turn")
    tied = paths.where("has_ties")
    if tied.isEmpty():
        return paths
    return paths.where("NOT has_ties").union(
        aggregate_paths(
            steps.join(tied, "conv_id", "left_semi"), "turn", "role", "text"
        )
    )


def _sample_splitters(
    paths: DataFrame, count: int, num_shards: int
) -> list[tuple[bytes, int]]:
    """Return evenly spaced paths from a sorted sample, each with its ``conv_id`` to distinguish duplicates."""
    sample_size = num_shards * _SAMPLES_PER_SHARD
    path_prefix = F.substring(
        "path", 1, _SAMPLE_BYTES // sample_size // _DIGEST_BYTES * _DIGEST_BYTES
    )
    sample = paths.where(
        F.pmod(F.xxhash64("conv_id"), F.lit(max(count, 1))) < sample_size
    ).select(path_prefix, "conv_id")
    return sorted(_rows(sample.toArrow().to_batches()))[
        _SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD
    ]


class _SplitterTrie:
    """The trie of the splitters. Boundary node ids (``joint``) start at 0 for the root, with parents first."""

    def __init__(self, splitters: Sequence[tuple[bytes, int]]) -> None:
        self.splitters = splitters
        self.children: dict[tuple[int | None, bytes], int] = {}
        for path, _ in splitters:
            node_id = 0
            for digest in _split_digests(path):
                node_id = self.children.setdefault(
                    (node_id, digest), len(self.children) + 1
                )


@dataclass
class _Node:
    """A node under construction. Within a shard, a boundary node counts only subtrees outside the splitter trie."""

    conv_id: int
    depth: int
    size: int
    joint: int | None
    parent_joint: int | None
    digest: bytes = b""
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: list[int] = field(default_factory=list)
    waiting: list["_Node"] = field(default_factory=list)

    def finish(self, parent: "_Node | None") -> None:
        """Finalize the totals and roll them up to the parent. All conversations and children must be counted first."""
        self.n_leaves += self.n_children == 0
        self.saved_tokens += (self.n_convs - 1) * self.size
        if parent:
            parent.n_children += 1
            parent.n_leaves += self.n_leaves
            parent.saved_tokens += self.saved_tokens


def _build_shard_nodes(paths: DataFrame, splitter_trie: Broadcast) -> DataFrame:
    def assign_shard(path: pa.Array, conv_id: pa.Array) -> pa.Array:
        keys = zip(path.to_pylist(), conv_id.to_pylist())
        return pa.array(
            [bisect_right(splitter_trie.value.splitters, key) for key in keys],
            pa.int32(),
        )

    def build_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            map(vars, _traverse_paths(_rows(batches), splitter_trie.value)), _NODES
        )

    return (
        paths.withColumn("shard", F.arrow_udf(assign_shard, "int")("path", "conv_id"))
        .repartitionById(len(splitter_trie.value.splitters) + 1, "shard")
        .sortWithinPartitions("path", "conv_id")
        .select("conv_id", "path", "sizes")
        .mapInArrow(build_nodes, from_arrow_schema(_NODES))
    )


def _traverse_paths(
    paths: Iterable[tuple[int, bytes, list[int]]], splitter_trie: _SplitterTrie
) -> Iterator[_Node]:
    """Yield the trie nodes of sorted paths. The stack holds only the nodes on the current path."""
    stack: list[_Node] = []
    for conv_id, path, sizes in paths:
        stack = stack or [_Node(conv_id, depth=0, size=0, joint=0, parent_joint=None)]
        for depth, (digest, size) in enumerate(
            zip(_split_digests(path), sizes), start=1
        ):
            if depth == len(stack) or stack[depth].digest != digest:
                yield from _close_nodes(stack, depth)
                parent_id = stack[-1].joint
                stack.append(
                    _Node(
                        conv_id,
                        depth,
                        size,
                        splitter_trie.children.get((parent_id, digest)),
                        parent_id,
                        digest,
                    )
                )
        stack[-1].n_convs += 1
        stack[-1].ends.append(conv_id)
    yield from _close_nodes(stack, 0)


def _close_nodes(stack: list[_Node], depth: int) -> Iterator[_Node]:
    """Pop nodes at ``depth`` or deeper. A non-boundary node buffers its children until its ``conv_id`` is final."""
    while len(stack) > depth:
        node = stack.pop()
        parent = stack[-1] if stack else None
        while node.waiting:
            node.waiting[-1].parent_conv_id = node.conv_id
            yield node.waiting.pop()
        if parent:
            parent.conv_id, parent.n_convs = (
                min(parent.conv_id, node.conv_id),
                parent.n_convs + node.n_convs,
            )
        if node.joint is None:
            node.finish(parent)
        if parent and parent.joint is None:
            parent.waiting.append(node)
        else:
            yield node


def _finalize_boundary_nodes(merged_nodes: Iterable[_Node]) -> Iterator[_Node]:
    """Finalize the boundary nodes bottom-up from their totals across all shards."""
    nodes_by_id = {node.joint: node for node in merged_nodes}
    for node_id in sorted(nodes_by_id, reverse=True):
        node = nodes_by_id[node_id]
        parent = nodes_by_id.get(node.parent_joint)
        node.finish(parent)
        node.parent_conv_id = parent and parent.conv_id
        yield node


def _stream_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        for (conv_id, depth), node_rows in groupby(_rows(batches), itemgetter(0, 1)):
            digest = hashlib.sha256()
            for index, (*_, ids_csv) in enumerate(node_rows):
                digest.update(f"{',' * bool(index)}{ids_csv}".encode())
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": digest.hexdigest(),
            }

    return _to_record_batches(iter_digests(), _DIGESTS)


def _split_digests(path: bytes) -> list[bytes]:
    return [
        path[start : start + _DIGEST_BYTES]
        for start in range(0, len(path), _DIGEST_BYTES)
    ]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(
        zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
    )


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, schema)
