"""Tokenize documents and split their token IDs into pieces that fit a training sequence."""

import os
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from callfloor.llm.tasks import iter_chunk_slices, prepare_executors, encode_utf8

ID_BYTES = 4

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_CHUNK_BYTES = 5 * 1024 * 1024
_CACHE_BYTES = 30 * 1024 * 1024
_PLAIN_SUFFIXES = (b"", b".", b",")
_STEM_PROBES = (b"a", b"The", b"iPhone", b"NASA", b"etc", string.ascii_letters.encode())
_SPACING_PROBE = b" Two  words,\tit's\n\n12 more\r\n! ?\x0b\x0cthe end "


def tokenize_and_split(
    docs_df: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split the IDs into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    as little-endian unsigned 32-bit integers. A null or empty text produces one piece containing only
    ``end_id``. All rows are processed, including duplicates and rows with a null ID. Other columns are ignored.
    """
    prepare_executors(docs_df.sparkSession)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _get_cached_encoder(definition)
        end_bytes = _serialize_ids([end_id])
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                doc_ids, texts = batch[chunk].columns
                pieces = [
                    (
                        doc_id,
                        piece_index,
                        piece_index * max_tokens,
                        len(piece) // ID_BYTES,
                        piece,
                    )
                    for doc_id, ids in zip(
                        doc_ids.to_pylist(), encoder.encode(texts).to_pylist()
                    )
                    for piece_index, piece in enumerate(
                        _split_bytes(ids + end_bytes, max_tokens * ID_BYTES)
                    )
                ]
                yield pa.record_batch(
                    [list(column) for column in zip(*pieces)], _PIECES_SCHEMA
                )
                pa.default_memory_pool().release_unused()

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), encode_utf8("text").alias("text")
    )
    return texts_df.mapInArrow(tokenize_partition, from_arrow_schema(_PIECES_SCHEMA))


@dataclass(frozen=True)
class Vocabulary:
    """Serializable tokenizer for use on executors. ``id_type`` is the smallest dtype that fits its token IDs."""

    definition: str
    end_id: int
    id_type: np.dtype

    @classmethod
    def read(cls, tokenizer_file: str, end_id: int) -> "Vocabulary":
        """Load a tokenizer file, which only needs to be accessible from the driver."""
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, end_id, np.min_scalar_type(max_id).newbyteorder("<"))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize UTF-8 texts, appending ``end_id`` to each, and return the concatenated IDs and per-text counts."""
        encoder = _get_cached_encoder(self.definition)
        end_bytes = _serialize_ids([self.end_id])
        encoded = [
            ids + end_bytes
            for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
            for ids in encoder.encode(texts[chunk]).to_pylist()
        ]
        pa.default_memory_pool().release_unused()
        lengths = np.array([len(ids) // ID_BYTES for ids in encoded], np.int64)
        return np.frombuffer(b"".join(encoded), "<u4").astype(self.id_type), lengths


def _split_bytes(content: bytes, size: int) -> list[bytes]:
    return [content[start : start + size] for start in range(0, len(content), size)]


class _Encoder:
    """Tokenizer wrapper with two fast paths, each enabled only if it matches the tokenizer's output on probe inputs.

    If the tokenizer discards whitespace, token IDs are cached per word. If it is case-insensitive and splits on
    punctuation, uncached ASCII words go directly to the model, bypassing the expensive normalizer and pre-tokenizer.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._endings = dict(zip(_PLAIN_SUFFIXES, self._tokenize(_PLAIN_SUFFIXES)))
        self._words = self._ids = pa.array([], pa.binary())

        self._by_word = self._tokenize([_SPACING_PROBE]) == [
            b"".join(self._tokenize(_SPACING_PROBE.split()))
        ]
        probe_words = [
            stem + suffix for stem in _STEM_PROBES for suffix in _PLAIN_SUFFIXES
        ]
        self._has_plain_words = self._tokenize(probe_words) == list(
            map(self._tokenize_plain, probe_words)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the serialized token IDs of each UTF-8 text."""
        if not self._by_word:
            return pa.array(self._tokenize(texts.to_pylist()), pa.binary())
        words = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
        num_cached = len(self._words)
        # Dictionary encoding orders values by first occurrence, so cached words keep their indices.
        encoded = pa.concat_arrays(
            [self._words, words.values.view(pa.binary())]
        ).dictionary_encode()
        new_words = encoded.dictionary[num_cached:]
        ids = pa.concat_arrays(
            [
                self._ids,
                *[
                    self._tokenize_words(new_words[chunk])
                    for chunk in iter_chunk_slices(new_words)
                ],
            ]
        )
        # Frequent words tend to be cached early, so evict the newest entries first.
        num_retained = (
            num_cached * 3 // 4
            if encoded.dictionary.nbytes + ids.nbytes > _CACHE_BYTES
            else len(ids)
        )
        self._words, self._ids = encoded.dictionary[:num_retained], ids[:num_retained]
        return pc.binary_join(
            pa.ListArray.from_arrays(
                words.offsets, ids.take(encoded.indices[num_cached:])
            ),
            b"",
        )

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        ids_by_word = {
            word: self._has_plain_words and self._tokenize_plain(word)
            for word in words.to_pylist()
        }
        fallback_words = [word for word, ids in ids_by_word.items() if not ids]
        ids_by_word.update(zip(fallback_words, self._tokenize(fallback_words)))
        return pa.array(ids_by_word.values(), pa.binary())

    def _tokenize_plain(self, word: bytes) -> bytes | None:
        stem = word.rstrip(b".,")
        suffix_ids = self._endings.get(word[len(stem) :])
        if suffix_ids is None or not stem.isalpha():
            return None
        return (
            _serialize_ids(
                [token.id for token in self._model.tokenize(stem.lower().decode())]
            )
            + suffix_ids
        )

    def _tokenize(self, texts: Sequence[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [_serialize_ids(encoding.ids) for encoding in encodings]


def _serialize_ids(ids: Sequence[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> _Encoder:
    """Return one encoder per Python worker, so its word cache is reused across tasks."""
    return _Encoder(definition)
