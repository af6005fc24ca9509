"""Pack document pieces into as few fixed-length training sequences as possible."""

from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfloor.errors import InputError
from callfloor.functions.columns import holds
from callfloor.llm.bin_completion import complete_bins
from callfloor.llm.frames import restore_input_columns, nest_input_columns
from callfloor.llm.tasks import prepare_executors
from callfloor.operators.core.parallelism import repartition_fixed
from callfloor.sources.scratch import stage_table

# Matches the write UUID in a file name, which changes between runs.
_WRITE_ID_PATTERN = "-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int,
    group_size: int = 10_000,
    steps_per_piece: int = 20,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Pieces in a sequence are contiguous from offset 0.

    Pieces are hash-partitioned into groups of about ``group_size``, each a representative sample of the lengths.
    Each group is packed by bin completion, starting from a best-fit solution with a search budget of
    ``steps_per_piece``. All pieces are assigned even if the search stops early. The tasks get lengths, not payloads.

    Duplicate rows are separate pieces and are spread across groups. Pieces of equal length are assigned in hash
    order. Raises ``InputError`` if a ``length`` is null or not between 1 and ``max_tokens``. Other columns pass
    through, including nulls, unless they share a name with an output column. Empty input gives empty output.
    """
    prepare_executors(pieces.sparkSession)
    staged = stage_table(
        nest_input_columns(pieces, length=F.col("length").cast("long"))
    )
    num_pieces, num_invalid = staged.agg(
        F.count("*"), F.count_if(~holds(F.col("length").between(1, max_tokens)))
    ).first()
    if num_invalid:
        raise InputError(
            f"{num_invalid} piece(s) do not have a length from 1 to {max_tokens}"
        )

    def pack_group(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        bins = complete_bins(
            lengths.tolist(), max_tokens, steps_per_piece * len(lengths)
        )
        slots = sorted(
            (size, bin_index, end - size)
            for bin_index, sizes in enumerate(bins)
            for size, end in zip(sizes, accumulate(sizes))
        )
        assigned_slots = np.empty((len(lengths), 3), np.int64)
        assigned_slots[np.lexsort([group["draw"].to_numpy(), lengths])] = slots
        sequence_ids = (group["group"].to_numpy() << 32) + assigned_slots[:, 1]
        return pa.table(
            {
                "row": group["row"],
                "sequence_id": sequence_ids,
                "offset": assigned_slots[:, 2].copy(),
            }
        )

    # The staged file name and row index form a key that distinguishes duplicates and is stable across task retries.
    file_name = F.regexp_replace("_metadata.file_name", _WRITE_ID_PATTERN, "")
    keyed = staged.withColumn(
        "row", F.concat(file_name, F.lit(":"), "_metadata.row_index")
    )
    row_hash = F.xxhash64("row")
    num_groups = max(ceil(num_pieces / group_size), 1)
    bucketed = keyed.select(
        "row",
        "length",
        row_hash.alias("draw"),
        F.pmod(row_hash, F.lit(num_groups)).alias("group"),
    )
    grouped = repartition_fixed(bucketed, "group").groupBy("group")
    assignments = grouped.applyInArrow(
        pack_group, "row string, sequence_id long, offset long"
    )
    return restore_input_columns(
        keyed.join(assignments, "row"), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
