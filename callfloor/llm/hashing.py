"""Repeatable randomness for NumPy code: a value depends on its key alone, never on the task that draws it."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit keys one to one."""
    mixed = keys ^ (keys >> 30)
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def hash_combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """A hash of two arrays of whole numbers that depends on their order."""
    return mix64(
        first.astype(np.uint64, copy=False)
        + np.atleast_1d(second).astype(np.uint64, copy=False) * _STEP
    )


def hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    """Numbers strictly between 0 and 1. The lowest 24 bits of each hash stay free for another use."""
    return ((hashes >> 24).view(np.int64) + 0.5) * 2.0**-40


def seeded_uniform(seed: int, rows: int, columns: int) -> np.ndarray:
    """A table of uniform numbers that is the same on every machine and in every NumPy version."""
    return hash_to_uniform(
        hash_combine(
            hash_combine(np.arange(rows), seed)[:, None], np.arange(1, columns + 1)
        )
    )
