"""Fill-in-the-middle (FIM): move the middle of a text to its end to train infilling (Bavarian et al., 2022).

A document is a piece table over two buffers: its text and the sentinels. The piece descriptors are split into six
segments. Each FIM format is a permutation of those segments, and the inverse permutation restores the text.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate, permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfloor.errors import InputError
from callfloor.functions.columns import (
    ColumnLike,
    any_of,
    as_column,
    first_matching_label,
)
from callfloor.functions.text import null_to_empty
from callfloor.llm.frames import restore_input_columns, nest_input_columns
from callfloor.llm.piece_table import PieceTable
from callfloor.llm.tasks import encode_utf8

# Units between which a text may be split. Each pattern's matches cover any text without gaps.
WORD_PATTERN = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++"
LINE_PATTERN = r"[^\n]*+\n|[^\n]++"
CHARACTER_PATTERN = r"(?s)."

PLAIN = "plain"

# Segments 1, 3 and 5 are the prefix, middle and suffix; 0, 2 and 4 are the sentinels that precede them.
SEGMENT_ORDERS = {"psm": (0, 1, 4, 5, 2, 3), "spm": (4, 5, 0, 1, 2, 3)}

_TEXT, _SENTINELS = range(2)


@dataclass(frozen=True)
class FillInMiddle:
    """Applies FIM to ``percent`` of the documents, of which ``spm_percent`` use suffix-prefix-middle order.

    ``sentinels`` mark the start of the prefix, middle and suffix. Split points fall between matches of ``unit``.
    """

    percent: int = 50
    spm_percent: int = 80
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    unit: str = WORD_PATTERN
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise InputError("percentages must be from 0 to 100")
        has_substring = any(
            left in right for left, right in permutations(self.sentinels, 2)
        )
        pairs = product(self.sentinels, repeat=2)
        if has_substring or any(
            right.startswith(left[i:])
            for left, right in pairs
            for i in range(1, len(left))
        ):
            raise InputError(
                f"sentinels that can overlap could not be found again: {self.sentinels}"
            )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add the FIM format (``form``), ``output`` and descriptors (``pieces``) for each ``text``, without a shuffle.

        Also adds ``n_units``, plus ``prefix_chars`` and ``middle_chars`` (in code points; null for the plain format).
        Split points and format depend only on the seed and ``doc_id``, so duplicate rows get the same output and
        rows with a null id share the same random values. If the two split points are equal, the middle is empty.

        Null text is treated as empty. Texts that are empty or contain a sentinel stay plain. Long texts are not
        truncated. Other columns pass through unless they share a result column's name. Empty input gives empty output.
        """
        content = F.col("content")
        fim_format = F.col("form")
        n_units = F.col("n_units")
        digest = F.sha2(F.concat_ws("", F.lit(f"{self.seed}:"), "doc_id"), 256)
        draws = [
            F.conv(F.substring("digest", 1 + 8 * index, 8), 16, 10).cast("long")
            for index in range(4)
        ]
        split_points = [(draw % (n_units + 1)).cast("int") for draw in draws[:2]]
        prefix_end = F.least(*split_points)
        middle_end = F.greatest(*split_points)
        is_plain = (
            (content == "")
            | any_of(map(content.contains, self.sentinels))
            | (draws[2] % 100 >= self.percent)
        )

        def concat_units(start: Column, end: Column) -> Column:
            return F.when(
                fim_format != PLAIN,
                F.array_join(F.slice("units", start + 1, end - start), ""),
            )

        split_df = (
            nest_input_columns(
                docs, content=null_to_empty(F.col("text").cast("string")), digest=digest
            )
            .withColumn("units", F.regexp_extract_all(content, F.lit(self.unit), 0))
            .withColumn("n_units", F.size("units").cast("long"))
            .withColumn(
                "form",
                first_matching_label(
                    {PLAIN: is_plain, "spm": draws[3] % 100 < self.spm_percent}, "psm"
                ),
            )
            .withColumns(
                {
                    "prefix": concat_units(F.lit(0), prefix_end),
                    "middle": concat_units(prefix_end, middle_end),
                }
            )
            .withColumns(
                {
                    f"{part}_chars": F.length(part).cast("long")
                    for part in ("prefix", "middle")
                }
            )
        )
        prefix_bytes = F.octet_length("prefix")
        middle_bytes = F.octet_length("middle")
        pieces_df = split_df.withColumn(
            "pieces", self._arranged(content, prefix_bytes, prefix_bytes + middle_bytes)
        )
        output_df = pieces_df.withColumn(
            "output", self.described(content, "pieces").text()
        )
        return restore_input_columns(
            output_df,
            "n_units",
            "form",
            "prefix_chars",
            "middle_chars",
            "pieces",
            "output",
        )

    def described(self, text: ColumnLike, pieces: ColumnLike) -> PieceTable:
        """Rebuild the output of :meth:`apply` from the original text and its ``pieces``, so it need not be stored."""
        return PieceTable(self._buffers(text), as_column(pieces))

    def restored(self, output: ColumnLike, fim_format: ColumnLike) -> PieceTable:
        """Reconstruct the original text using only the output and its FIM format."""
        output_table = PieceTable.whole([encode_utf8(output)], 0)
        tables_by_format = {}
        starts = [
            F.octet_length(F.substring_index(output, sentinel, 1))
            for sentinel in self.sentinels
        ]
        offsets = [
            offset
            for start, size in zip(starts, self._sentinel_sizes)
            for offset in (start, start + size)
        ]
        for name, order in SEGMENT_ORDERS.items():
            segments = output_table.cut(*[offsets[i] for i in order[1:]])
            original_segments = [segments[order.index(i)] for i in range(len(order))]
            tables_by_format[name] = PieceTable.joined(original_segments[1::2])
        return PieceTable(
            output_table.buffers,
            _select_pieces_by_format(
                as_column(fim_format), tables_by_format, output_table
            ),
        )

    @property
    def _sentinel_sizes(self) -> list[int]:
        return [len(sentinel.encode()) for sentinel in self.sentinels]

    def _buffers(self, text: ColumnLike) -> list[Column]:
        return [encode_utf8(text), F.lit("".join(self.sentinels).encode())]

    def _arranged(self, text: Column, prefix_end: Column, middle_end: Column) -> Column:
        text_table, sentinel_table = (
            PieceTable.whole(self._buffers(text), buffer)
            for buffer in (_TEXT, _SENTINELS)
        )
        sentinels = sentinel_table.cut(
            *map(F.lit, accumulate(self._sentinel_sizes[:-1]))
        )
        segments = [
            segment
            for pair in zip(sentinels, text_table.cut(prefix_end, middle_end))
            for segment in pair
        ]
        tables_by_format = {
            name: PieceTable.joined([segments[i] for i in order])
            for name, order in SEGMENT_ORDERS.items()
        }
        return _select_pieces_by_format(F.col("form"), tables_by_format, text_table)


def _select_pieces_by_format(
    fim_format: Column, tables: Mapping[str, PieceTable], default: PieceTable
) -> Column:
    return F.coalesce(
        *[F.when(fim_format == name, table.pieces) for name, table in tables.items()],
        default.pieces,
    )
