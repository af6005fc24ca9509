"""SetSketch (Ertl, VLDB 2021): MinHash minima quantized on a logarithmic scale to one byte each."""

from dataclasses import dataclass
from math import log

import numpy as np

from callfloor.llm.hashing import hash_combine, hash_to_uniform
from callfloor.llm.words import Terms

_MAX_REGISTER_VALUE = 255
_BISECTION_STEPS = 12
_EPSILON = 1e-12


@dataclass(frozen=True)
class SetSketch:
    """Sketch whose registers store ``floor(1 - log(x, base))``, where ``x`` is the set's minimum exponential hash.

    The probability that two sketches match in a register is at least their Jaccard similarity. With the default
    ``base`` and ``rate``, one byte covers cardinalities from 1 to about 10**13.
    """

    registers: int = 256
    base: float = 1.15
    rate: float = 20.0

    def of_sets(self, sets: Terms) -> np.ndarray:
        """Compute one row of registers per set. An empty set produces all zeros.

        Each element generates ascending, exponentially spaced values, each of which updates a random register.
        It stops once its values exceed every register minimum, so most elements of a large set need only one draw.
        """
        minima = np.full((len(sets.counts), self.registers), np.inf)
        elements = sets.hashes
        set_ids = sets.owners
        last_values = np.zeros(len(sets.hashes))
        num_drawn = 0
        while len(elements):
            step = num_drawn // 2 + 1
            draws = hash_combine(
                elements, np.arange(num_drawn + 1, num_drawn + step + 1)[:, None]
            )
            values = last_values - np.log(hash_to_uniform(draws)).cumsum(axis=0)
            register_ids = (
                ((draws & 0xFFFFFF) * np.uint64(self.registers)) >> 24
            ).view(np.int64)
            np.minimum.at(
                minima.reshape(-1),
                (set_ids * self.registers + register_ids).ravel(),
                values.ravel(),
            )
            active = values[-1] < minima.max(axis=1)[set_ids]
            elements = elements[active]
            set_ids = set_ids[active]
            last_values = values[-1][active]
            num_drawn = num_drawn + step
        levels = np.floor(
            1 - np.log(minima / (self.rate * self.registers)) / log(self.base)
        )
        return levels.clip(0, _MAX_REGISTER_VALUE).astype(np.uint8)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge sketches pairwise into sketches of the set unions."""
        return np.maximum(left, right)

    def band_size(self, similarity: float, miss_rate: float) -> int:
        """Return the largest LSH band size whose false negative rate at ``similarity`` is at most ``miss_rate``."""
        sizes = range(1, self.registers + 1)
        return max(
            (
                n
                for n in sizes
                if (1 - similarity**n) ** (self.registers // n) <= miss_rate
            ),
            default=1,
        )

    def compare(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> "Evidence":
        """Compute the statistics needed to estimate similarity for pairs of sketches with known set sizes."""
        higher = (left > right).sum(axis=1)
        lower = (left < right).sum(axis=1)
        return Evidence(
            self.base,
            higher,
            lower,
            self.registers - higher - lower,
            left_sizes / (left_sizes + right_sizes),
        )


@dataclass(frozen=True)
class Evidence:
    """Per-pair counts of registers where the left sketch is higher, lower or equal, and its share of total set size."""

    base: float
    higher: np.ndarray
    lower: np.ndarray
    equal: np.ndarray
    share: np.ndarray

    def similarity(self) -> np.ndarray:
        """Return the maximum likelihood estimate of the Jaccard similarity from the three register counts."""
        min_share = np.minimum(self.share, 1 - self.share)
        low = np.zeros(len(min_share))
        high = min_share / (1 - min_share)
        for _ in range(_BISECTION_STEPS):
            mid = (low + high) / 2
            is_increasing = self.log_likelihood(
                mid + (high - low) / 1000
            ) > self.log_likelihood(mid)
            low = np.where(is_increasing, mid, low)
            high = np.where(is_increasing, high, mid)
        return (low + high) / 2

    def could_reach(self, threshold: float, miss_rate: float) -> np.ndarray:
        """Run a likelihood ratio test for similarity >= ``threshold``, with a false negative rate <= ``miss_rate``."""
        estimate = self.similarity()
        log_ratio = self.log_likelihood(estimate) - self.log_likelihood(threshold)
        return (estimate >= threshold) | (log_ratio <= -log(miss_rate))

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of the three register counts, up to an additive constant."""
        p_higher = self._chance_higher(self.share - (1 - self.share) * similarity)
        p_lower = self._chance_higher(1 - self.share - self.share * similarity)
        p_equal = np.maximum(1 - p_higher - p_lower, _EPSILON)
        return (
            self.higher * np.log(p_higher)
            + self.lower * np.log(p_lower)
            + self.equal * np.log(p_equal)
        )

    def _chance_higher(self, exclusive_fraction: np.ndarray) -> np.ndarray:
        """Return the probability that a set has the higher register, given the fraction of the union unique to it."""
        return np.maximum(
            -np.log1p(-exclusive_fraction * (self.base - 1) / self.base)
            / log(self.base),
            _EPSILON,
        )
