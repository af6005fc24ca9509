"""Represent texts as piece tables: a column of descriptors, each a byte range in an immutable buffer."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from callfloor.llm.tasks import prepare_executors


@dataclass(frozen=True)
class PieceTable:
    """A piece table for each row's text. Splitting and concatenating change only the descriptors.

    Attributes:
        buffers: Binary columns.
        pieces: An array of descriptors, each with a ``buffer`` index, a 0-based ``start`` and a ``length``.
    """

    buffers: Sequence[Column]
    pieces: Column

    @classmethod
    def whole(cls, buffers: Sequence[Column], buffer_index: int) -> "PieceTable":
        """Create a piece table that spans one entire buffer."""
        return cls(
            buffers,
            F.array(
                _descriptor(
                    F.lit(buffer_index), F.lit(0), F.octet_length(buffers[buffer_index])
                )
            ),
        )

    @classmethod
    def joined(cls, parts: Sequence["PieceTable"]) -> "PieceTable":
        """Concatenate piece tables that share the same buffers."""
        return cls(parts[0].buffers, F.concat(*[part.pieces for part in parts]))

    def cut(self, *offsets: Column) -> list["PieceTable"]:
        """Split the table at ascending byte offsets. A descriptor that spans an offset is split too."""
        return [
            self._between(*bounds)
            for bounds in pairwise([F.lit(0), *offsets, _total_length(self.pieces)])
        ]

    def text(self) -> Column:
        """Materialize the text. This is the only operation that copies it."""

        def append_piece(acc: Column, piece: Column) -> Column:
            return F.concat(
                acc,
                F.substring(
                    F.elt(piece.buffer + 1, *self.buffers),
                    piece.start + 1,
                    piece.length,
                ),
            )

        return F.aggregate(self.pieces, F.lit(b""), append_piece).cast("string")

    def sha256(self) -> Column:
        """Return the text's SHA-256 digest in lowercase hex, computed incrementally from the buffers."""
        prepare_executors(SparkSession.active())
        return F.arrow_udf(_stream_digests, "string")(self.pieces, *self.buffers)

    def _between(self, low: Column, high: Column) -> "PieceTable":
        def clip_piece(piece: Column, index: Column) -> Column:
            offset = _total_length(F.slice(self.pieces, 1, index))
            start, end = (
                F.least(F.greatest(bound - offset, F.lit(0)), piece.length)
                for bound in (low, high)
            )
            return _descriptor(piece.buffer, piece.start + start, end - start)

        return replace(
            self,
            pieces=F.filter(
                F.transform(self.pieces, clip_piece), lambda piece: piece.length > 0
            ),
        )


def _descriptor(buffer_index: Column, start: Column, length: Column) -> Column:
    return F.struct(
        buffer_index.alias("buffer"), start.alias("start"), length.alias("length")
    )


def _total_length(pieces: Column) -> Column:
    return F.aggregate(pieces, F.lit(0), lambda acc, piece: acc + piece.length)


def _stream_digests(tables: pa.Array, *buffers: pa.Array) -> pa.Array:
    digests = []
    for pieces, *row_buffers in zip(tables.to_pylist(), *buffers):
        digest = hashlib.sha256()
        for piece in pieces:
            digest.update(
                row_buffers[piece["buffer"]]
                .as_buffer()
                .slice(piece["start"], piece["length"])
            )
        digests.append(digest.hexdigest())
    return pa.array(digests, pa.string())
