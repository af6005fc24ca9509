"""Compare word and n-gram hashing with a string-based reference implementation."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from callfloor.llm.tasks import iter_chunk_slices
from callfloor.llm.words import shingles
from tests.llm.corpus import shingle_set, split_words

TEXTS = st.lists(
    st.text("aAbÉé😀\0 \t\n\r\x0b\x0c\x1f\u00a0", max_size=40), min_size=1, max_size=6
)


@settings(database=None, deadline=None, derandomize=True)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = [word for text in texts for word in split_words(text)]
    unigrams = shingles([text.encode() for text in texts], 1)
    assert unigrams.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(words))
        == len(set(unigrams.hashes))
        == len(set(zip(words, unigrams.hashes)))
    )


@settings(database=None, deadline=None, derandomize=True)
@given(TEXTS, st.integers(1, 5))
def test_shingle_sets_have_expected_size_and_are_batch_independent(texts, shingle_size):
    batch_hashes = (
        shingles([text.encode() for text in texts], shingle_size).distinct().per_text()
    )
    assert [len(hashes) for hashes in batch_hashes] == [
        len(shingle_set(text, shingle_size)) for text in texts
    ]
    for text, hashes in zip(texts, batch_hashes):
        assert (
            hashes.tolist()
            == shingles([text.encode()], shingle_size).distinct().hashes.tolist()
        )


def test_long_word_hashes_depend_on_every_byte_and_block_order():
    words = [
        b"a" * 8 + b"b" * 8,
        b"b" * 8 + b"a" * 8,
        *[b"x" * offset + b"y" + b"x" * (999 - offset) for offset in range(1000)],
    ]
    assert len(set(shingles(words, 1).hashes)) == len(words)


def test_chunks_cover_every_text_once():
    texts = pa.array([b"", b"x" * 1_000_000, *[b"y" * 1000] * 600, b""])
    chunk_slices = list(iter_chunk_slices(texts))
    assert (
        len(chunk_slices) > 2
        and pa.concat_arrays([texts[chunk] for chunk in chunk_slices]) == texts
    )
