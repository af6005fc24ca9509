"""Tests comparing mixture-controlled packing with a reference tokenizer and a sequential deficit round-robin."""

import os
from collections import Counter, defaultdict
from math import ceil
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from callfloor.errors import InputError
from callfloor.llm.mixture_packing import Mixture, pack_mixture
from callfloor.llm.queries import TOKENIZER_NAME, mixture_packed_documents
from callfloor.llm.round_robin import CREDITS_PER_TOKEN, RoundRobinScheduler
from tests.llm.corpus import DOCUMENTS_SCHEMA, prose, with_conflicting_columns
from tests.support import data_dir, make_df, session_settings, values

TOKENIZER_FILE = str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME))
TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)


def encode_token_ids(text):
    return np.array(
        [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def reference_queue_schedule(totals, weights, window_tokens, packet_tokens):
    """Simulate deficit round-robin and return the queue index of each token in the output stream."""
    remaining = list(totals)
    deficits = [0] * len(totals)
    stream = []
    while active_queues := [
        queue for queue, n_tokens in enumerate(remaining) if n_tokens
    ]:
        for queue in active_queues:
            share = weights[queue] / sum(
                weights[active_queue] for active_queue in active_queues
            )
            deficits[queue] += ceil(share * window_tokens * CREDITS_PER_TOKEN)
            while (
                remaining[queue]
                and deficits[queue] >= packet_tokens * CREDITS_PER_TOKEN
            ):
                tokens_sent = min(packet_tokens, remaining[queue])
                stream += [queue] * tokens_sent
                remaining[queue] -= tokens_sent
                deficits[queue] -= packet_tokens * CREDITS_PER_TOKEN
    return stream


def get_sequence_token_sources(pieces_df):
    """Return the per-token sources of each sequence, asserting that its pieces are contiguous."""
    sequences = defaultdict(list)
    for sequence_id, offset, length, source in values(
        pieces_df, "sequence_id", "offset", "length", "source"
    ):
        assert offset == len(sequences[sequence_id]) and length > 0
        sequences[sequence_id] += [source] * length
    assert list(sequences) == list(range(len(sequences)))
    return list(sequences.values())


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 4), st.integers(1, 90)), min_size=1, max_size=25),
    st.lists(st.sampled_from([1, 2, 7, 500]), min_size=5, max_size=5),
    st.sampled_from([1, 16, 50]),
    st.sampled_from([1, 4, 64]),
)
def test_document_offsets_match_sequential_round_robin(
    docs, weights, window_tokens, packet_tokens
):
    totals, queue_offsets = [0] * 5, []
    for queue, length in docs:
        queue_offsets.append(totals[queue])
        totals[queue] += length
    queues, lengths = np.array(docs).T
    runs = RoundRobinScheduler(totals, weights, window_tokens, packet_tokens).runs(
        queues, np.array(queue_offsets), lengths
    )
    stream = np.array(
        reference_queue_schedule(totals, weights, window_tokens, packet_tokens)
    )
    expected = [
        (doc_index, stream_offset)
        for doc_index, ((queue, length), queue_offset) in enumerate(
            zip(docs, queue_offsets)
        )
        for stream_offset in np.flatnonzero(stream == queue)[
            queue_offset : queue_offset + length
        ]
    ]
    assert [
        (doc_index, stream_offset + i)
        for doc_index, length, stream_offset in zip(*runs)
        for i in range(length)
    ] == expected


@pytest.mark.usefixtures("either_join")
def test_deficits_carry_across_sequences_and_partitions(spark):
    sources = ["web", "web", "web", "books", "news", "rare", None]
    rows = [
        (doc_id, prose(doc_id, 5 + doc_id % 40), "en", sources[doc_id % 7])
        for doc_id in range(210)
    ]
    mixture = Mixture(
        {"web": 5, "books": 3, "news": 2}, other_weight=1, packet_tokens=4
    )
    results = []
    for num_partitions in (1, 7):
        with session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            docs_df = make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(num_partitions)
            pieces_df = pack_mixture(docs_df, TOKENIZER_FILE, 100, 1, mixture)
            results.append(values(pieces_df))
    assert results[0] == results[1]

    queue_by_source = defaultdict(int, books=1, news=2, web=3)
    totals = [0] * 4
    for _, text, _, source in rows:
        totals[queue_by_source[source]] += len(encode_token_ids(text))
    stream = [
        queue_by_source[source]
        for sequence in get_sequence_token_sources(pieces_df)
        for source in sequence
    ]
    assert stream == reference_queue_schedule(totals, [1, 3, 2, 5], 100, 4)


def test_packs_each_token_once_and_sequences_match_corpus_source_distribution(spark):
    rows = pq.read_table(f"{data_dir('sf0.001')}/documents.parquet").to_pylist()
    ids_by_doc = {row["doc_id"]: encode_token_ids(row["text"]) for row in rows}
    packed_counts = Counter()
    pieces_df = mixture_packed_documents(spark, data_dir("sf0.001"))
    for doc_id, start, length, checksum, doc_tokens in values(
        pieces_df, *pieces_df.columns[:5]
    ):
        assert (start, checksum, doc_tokens) == (
            packed_counts[doc_id],
            crc32(ids_by_doc[doc_id][start:][:length]),
            len(ids_by_doc[doc_id]),
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }

    sequences = get_sequence_token_sources(pieces_df)
    num_full_sequences = packed_counts.total() // 2048
    assert {len(sequence) for sequence in sequences[:num_full_sequences]} == {2048}
    assert all(
        len(sequence).bit_count() == 1 for sequence in sequences[num_full_sequences:]
    )
    corpus_counts = sum(map(Counter, sequences), Counter())
    for counts in map(Counter, sequences[: num_full_sequences - 1]):
        assert all(
            abs(counts[source] - 2048 * corpus_counts[source] / corpus_counts.total())
            < len(corpus_counts)
            for source in corpus_counts
        )


def test_handles_edge_case_rows_and_more_sources_than_queues(spark):
    rows = [
        (1, None, None, None),
        (2, "", "en", "a"),
        (None, "no id", "en", "b"),
        (3, prose(3, 30_000), "en", "c"),
    ]
    rows += [(4, "twice <|endoftext|> 😀", "en", "d")] * 2
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows),
        "queue",
        "part",
        "origin",
        "ids",
        "position",
    )
    pieces_df = pack_mixture(docs_df, TOKENIZER_FILE, 64, 1, Mixture(max_queues=2))
    actual = Counter()
    expected = Counter()
    for doc_id, start, ids in values(pieces_df, "doc_id", "start", "ids"):
        actual.update(
            (doc_id, *token) for token in enumerate(np.frombuffer(ids, "<u4"), start)
        )
    for doc_id, text, *_ in rows:
        expected.update((doc_id, *token) for token in enumerate(encode_token_ids(text)))
    assert (
        actual == expected
        and max(map(len, get_sequence_token_sources(pieces_df))) == 64
    )
    assert (
        pack_mixture(docs_df.limit(0), TOKENIZER_FILE, 64, 1).dtypes == pieces_df.dtypes
    )
    assert pack_mixture(
        make_df(spark, DOCUMENTS_SCHEMA, []), TOKENIZER_FILE, 64, 1
    ).isEmpty()


@pytest.mark.parametrize("weight", [0, -1, float("nan")])
def test_rejects_weights_that_would_starve_a_queue(weight):
    with pytest.raises(InputError):
        Mixture({"web": weight})
