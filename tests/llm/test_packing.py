"""Tests that bin completion matches exhaustive search and that packing round-trips token IDs exactly."""

import os
import random
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, chain
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from callfloor.errors import InputError
from callfloor.llm.bin_completion import best_fit_decreasing, complete_bins
from callfloor.llm.packing import assemble_sequences, pack_pieces
from callfloor.llm.queries import packed_documents
from callfloor.llm.tokenizing import _Encoder, tokenize_and_split
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import data_dir, make_df, values

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's 12, Sir., OK.. so.",
    "a<|endoftext|> b",
    "x" * 900,
]
EDGE_CASE_TEXTS.append("e\u0301 \u0301x J\u030c İ ΟΔΟΣ 😀\u00a0a\x1cb")


def tokenizer_file(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def plain_tokenizer(path):
    return Tokenizer.from_file(path)


def reference_token_ids(text, path):
    return np.array(
        plain_tokenizer(path).encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@cache
def fewest_bins(sizes, capacity, rooms=()):
    if not sizes:
        return len(rooms)
    next_states = [(*rooms, capacity - sizes[0])]
    next_states += [
        (*rooms[:i], free_space - sizes[0], *rooms[i + 1 :])
        for i, free_space in enumerate(rooms)
        if free_space >= sizes[0]
    ]
    return min(
        fewest_bins(sizes[1:], capacity, tuple(sorted(state))) for state in next_states
    )


def assert_valid_bins(bins, sizes, capacity):
    assert Counter(chain(*bins)) == Counter(sizes)
    assert all(0 < sum(items) <= capacity for items in bins)


def assert_gapless(packed_df, max_tokens):
    sequences = {}
    for sequence_id, offset, length in values(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences.setdefault(sequence_id, []).append((offset, length))
    for spans in sequences.values():
        offsets, lengths = zip(*spans)
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= max_tokens
    return len(sequences)


def test_bin_completion_is_optimal_even_when_best_fit_is_not():
    rng, num_improved = random.Random(1), 0
    for _ in range(400):
        capacity = rng.choice([20, 31, 100])
        min_size, max_size = rng.choice(
            [
                (1, capacity),
                (capacity // 5, capacity // 2),
                (capacity // 6, 2 * capacity // 3),
            ]
        )
        sizes = tuple(
            sorted(
                (rng.randint(min_size, max_size) for _ in range(rng.randint(0, 10))),
                reverse=True,
            )
        )
        bins = complete_bins(sizes, capacity, max_steps=10**6)
        assert_valid_bins(bins, sizes, capacity)
        assert len(bins) == fewest_bins(sizes, capacity)
        num_improved += len(bins) < len(best_fit_decreasing(sizes, capacity))
    assert num_improved >= 5


@pytest.mark.parametrize("max_steps", [0, 7, 300, 20_000])
def test_step_limited_search_packs_every_item(max_steps):
    sizes = random.Random(2).choices(range(200, 900), k=600)
    bins = complete_bins(sizes, 2048, max_steps)
    assert_valid_bins(bins, sizes, 2048)
    assert len(bins) <= len(best_fit_decreasing(sizes, 2048)) - (max_steps == 20_000)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_caching_and_eviction_do_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr("callfloor.llm.tokenizing._CACHE_BYTES", 5000)
    encoder = _Encoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))
    for text in [
        *EDGE_CASE_TEXTS[1:],
        prose(1, 300),
        prose(2, 300),
        *EDGE_CASE_TEXTS[1:],
    ]:
        expected = [reference_token_ids(text, tokenizer_file(name))]
        assert (
            encoder.encode(pa.array([b"skipped", text.encode()])[1:]).to_pylist()
            == expected
        )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        prose(0, 20_000),
        *[prose(seed, seed % 40) for seed in range(200)],
    ]
    pieces_df = tokenize_and_split(
        with_conflicting_columns(make_documents(spark, texts), "length", "ids"),
        tokenizer_file(),
        64,
        end_id=0,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset"), 64, group_size=300
    ).cache()
    assert_gapless(packed_df, 64)
    assert_conflicting_columns_preserved(packed_df)

    sequences = dict(values(assemble_sequences(packed_df), "sequence_id", "ids"))
    restored_ids = [b""] * len(texts)
    columns = ["doc_id", "piece", "start", "length", "sequence_id", "offset"]
    for doc_id, piece, start, length, sequence_id, offset in values(
        packed_df, *columns
    ):
        assert start == 64 * piece == len(restored_ids[doc_id]) // 4
        restored_ids[doc_id] += sequences[sequence_id][
            4 * offset : 4 * (offset + length)
        ]
    assert restored_ids == [
        reference_token_ids(text, tokenizer_file()) + bytes(4) for text in texts
    ]


def test_duplicate_rows_are_all_packed_and_distributed_across_groups(spark):
    pieces_df = tokenize_and_split(
        make_df(spark, DOCUMENTS_SCHEMA, [(None, "a a a")] * 400),
        tokenizer_file(),
        8,
        end_id=0,
    )
    packed_df = pack_pieces(pieces_df, 8, group_size=100).cache()
    assert packed_df.count() == 400 and 200 <= assert_gapless(packed_df, 8) <= 202
    assert packed_df.selectExpr("shiftright(sequence_id, 32)").distinct().count() == 4


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert assemble_sequences(
        pack_pieces(
            tokenize_and_split(make_documents(spark, []), tokenizer_file(), 8, 0), 8
        )
    ).isEmpty()
    with pytest.raises(InputError, match="3 piece"):
        pack_pieces(make_df(spark, "length int", [(8,), (9,), (0,), (None,)]), 8)


def test_sample_corpus_packs_into_near_minimal_sequence_count(spark):
    packed_df = packed_documents(spark, data_dir("sf0.001")).cache()
    expected = []
    for doc_id, text in values(
        spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet"), "doc_id", "text"
    ):
        ids = reference_token_ids(text, tokenizer_file()) + bytes(4)
        expected += [
            (
                doc_id,
                byte_offset // 4,
                zlib.crc32(ids[byte_offset : byte_offset + 8192]),
            )
            for byte_offset in range(0, len(ids), 8192)
        ]
    assert values(packed_df, "doc_id", "start", "ids_crc32") == expected
    assert (
        assert_gapless(packed_df, 2048)
        <= ceil(sum(values(packed_df, "length")) / 2048) + 1
    )
