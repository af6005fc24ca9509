"""Utilities for running NumPy code on executors over size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import callfloor
from callfloor.functions.columns import ColumnLike, as_column
from callfloor.sources.filesystem import write_bytes
from callfloor.sources.scratch import create_scratch_dir

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 1024 * 1024
_CHUNK_BYTES = 256 * 1024
_ROW_BYTES = 256
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def prepare_executors(spark: SparkSession) -> None:
    """Distribute the library to executors and, unless already configured, cap the Arrow batch size for long texts."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Make the library importable on executors. Skipped if it was loaded from an archive, which they already have."""
    package_dir = Path(callfloor.__file__).parent
    sc = spark.sparkContext
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    scratch_dir = create_scratch_dir(spark, package_dir.name)
    archive_path = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip"
    write_bytes(spark, archive_path, buffer.getvalue())
    sc.addPyFile(archive_path)
    _contexts_with_library.add(sc)


def encode_utf8(text_col: ColumnLike) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(as_column(text_col).cast("string"), F.lit("")).cast("binary")


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Split a batch into row slices of about ``chunk_bytes`` each. The default keeps the working set in CPU cache."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES)
        // chunk_bytes
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def map_texts(
    text_col: ColumnLike, func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to lists of complete UTF-8 texts, producing one result per text. Nulls are treated as empty."""
    prepare_executors(SparkSession.active())

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk].to_pylist()) for chunk in iter_chunk_slices(texts)]
        )

    return F.arrow_udf(process_batch, return_type)(encode_utf8(text_col))


def to_binary_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix as one binary value."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())
