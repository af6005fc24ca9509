"""Compute 64-bit hashes of the words and word n-grams in a batch of texts."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from callfloor.llm.hashing import hash_combine


@dataclass(frozen=True)
class Terms:
    """Concatenated term hashes for a batch of texts, with the term count of each text."""

    hashes: np.ndarray
    counts: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each term belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def per_text(self) -> list[np.ndarray]:
        """Split the hashes into one array per text."""
        return np.split(self.hashes, np.cumsum(self.counts)[:-1])

    def ngrams(self, n: int) -> "Terms":
        """Return the hashed n-grams of each text. A non-empty text with fewer than ``n`` terms produces one n-gram."""
        position = positions_within_runs(self.counts)
        remaining = np.repeat(self.counts, self.counts) - position
        hashes = self.hashes.copy()
        for shift in range(1, n):
            np.copyto(
                hashes[:-shift],
                hash_combine(hashes[:-shift], self.hashes[shift:]),
                where=remaining[:-shift] > shift,
            )
        counts = np.maximum(self.counts - n + 1, self.counts > 0)
        return Terms(hashes[(remaining >= n) | (position == 0)], counts)

    def distinct(self) -> "Terms":
        """Sort and deduplicate the terms within each text."""
        sorted_hashes = np.concatenate([np.sort(hashes) for hashes in self.per_text()])
        text_ids = self.owners
        is_new = np.ones(len(sorted_hashes), bool)
        is_new[1:] = (sorted_hashes[1:] != sorted_hashes[:-1]) | (
            text_ids[1:] != text_ids[:-1]
        )
        return Terms(
            sorted_hashes[is_new],
            np.bincount(text_ids[is_new], minlength=len(self.counts)),
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which holds one integer per term, within each text."""
        prefix_sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
        ends = np.cumsum(self.counts)
        return prefix_sums[ends] - prefix_sums[ends - self.counts]


class Words:
    """The words in a batch of UTF-8 texts, delimited by ASCII whitespace."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.content = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        is_whitespace = (self.content == ord(" ")) | (
            (self.content >= ord("\t")) & (self.content <= ord("\r"))
        )
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        self.counts = np.diff(np.searchsorted(self.starts, text_ends), prepend=0)

    def hashed(self) -> Terms:
        """Hash the full content of each word in 8-byte blocks."""
        uint64_view = np.ndarray(
            len(self.content) - 7, "<u8", self.content, strides=(1,)
        )
        block_counts = (self.lengths + 7) >> 3
        offset = positions_within_runs(block_counts) << 3
        bytes_left = np.repeat(self.lengths, block_counts) - offset
        excess_bits = (np.maximum(8 - bytes_left, 0) << 3).astype(np.uint64)
        block_hashes = hash_combine(
            uint64_view[np.repeat(self.starts, block_counts) + offset] << excess_bits,
            bytes_left,
        )
        return Terms(
            Terms(block_hashes, block_counts).totals(block_hashes), self.counts
        )


def shingles(texts: Sequence[bytes], size: int) -> Terms:
    """Return the hashed ``size``-word shingles of each text, after lowercasing ASCII letters."""
    return Words([text.lower() for text in texts]).hashed().ngrams(size)


def positions_within_runs(run_lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, for consecutive runs of the given lengths."""
    return np.arange(run_lengths.sum()) - np.repeat(
        np.cumsum(run_lengths) - run_lengths, run_lengths
    )
