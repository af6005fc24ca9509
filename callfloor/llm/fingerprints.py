"""Document fingerprints by consistent weighted sampling (Ioffe, ICDM 2010)."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfloor.functions.columns import ColumnLike, evaluate_once
from callfloor.llm.hashing import hash_combine, seeded_uniform
from callfloor.llm.tasks import map_texts
from callfloor.llm.words import shingles

_SAMPLE_DIGITS = 4
_POOL_BITS = 18
_TERM_BATCH_SIZE = 512


@dataclass(frozen=True)
class WeightedSampler:
    """Computes weighted MinHash signatures of texts, using term frequencies as weights.

    Two signatures match at a sample with probability equal to the generalized Jaccard similarity: the sum
    of per-term minimum weights divided by the sum of per-term maximum weights. A term is a shingle of
    ``term_words`` words, with ASCII letters lowercased.
    """

    samples: int = 128
    term_words: int = 1
    seed: int = 0

    def fingerprint(self, text: ColumnLike) -> Column:
        """Return the signature as four hex digits per sample, or all zeros if the text is null or has no words."""
        return map_texts(text, self._fingerprints, "string")

    def signature(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a 16-bit hash of each sample's selected term and quantized weight. Weights must be positive."""
        steps, log_costs, shifts = _generate_variate_pools(self.seed, self.samples)
        sample_ids = np.arange(self.samples)
        pool_mask = (1 << _POOL_BITS) - 1
        min_scores = np.full(self.samples, np.inf, np.float32)
        hashes = np.zeros(self.samples, np.uint64)
        for start in range(0, len(terms), _TERM_BATCH_SIZE):
            batch = slice(start, start + _TERM_BATCH_SIZE)
            batch_terms = terms[batch]
            log_weights = np.log(weights[batch], dtype=np.float32)
            step = steps[batch_terms & pool_mask]
            shift = shifts[(batch_terms >> _POOL_BITS) & pool_mask]
            level = np.floor(log_weights[:, None] / step + shift)
            scores = log_costs[(batch_terms >> 2 * _POOL_BITS) & pool_mask] - step * (
                level - shift + 1
            )
            min_idx = scores.argmin(axis=0)
            batch_min = scores[min_idx, sample_ids]
            batch_hashes = hash_combine(
                batch_terms[min_idx],
                level[min_idx, sample_ids].astype(np.int64) * self.samples + sample_ids,
            )
            hashes = np.where(batch_min < min_scores, batch_hashes, hashes)
            min_scores = np.minimum(batch_min, min_scores)
        return hashes.astype(">u2")

    def _fingerprints(self, texts: Sequence[bytes]) -> pa.Array:
        term_counts = (
            np.unique(terms, return_counts=True)
            for terms in shingles(texts, self.term_words).per_text()
        )
        return pa.array(
            [
                self.signature(terms, counts).tobytes().hex()
                for terms, counts in term_counts
            ],
            pa.string(),
        )


def fingerprint_documents(
    docs: DataFrame, sampler: WeightedSampler = WeightedSampler()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, without a shuffle.

    Identical texts and duplicate rows get the same fingerprint. Null text is treated as empty, and long texts are
    not truncated. Ties within a sample are broken by the lowest term hash. Other columns pass through, nulls
    included, but an existing ``fingerprint`` column is overwritten. Empty input gives empty output.
    """
    return docs.withColumn("fingerprint", sampler.fingerprint("text"))


def fingerprint_similarity(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the fraction of matching samples in two fingerprints, from 0 to 1, or null if either is null."""
    samples = (
        F.regexp_extract_all(fingerprint, F.lit("." * _SAMPLE_DIGITS), 0)
        for fingerprint in (left, right)
    )
    matches = F.zip_with(*samples, lambda x, y: x == y)
    return evaluate_once(
        matches,
        lambda arr: F.try_divide(
            F.array_size(F.array_remove(arr, False)), F.array_size(arr)
        ),
    )


@lru_cache(maxsize=2)
def _generate_variate_pools(seed: int, samples: int) -> list[np.ndarray]:
    """Precompute pools of Gamma(2, 1) steps, logs of Gamma(2, 1) costs and uniform shifts.

    A term reads its values for all samples from one window in each pool, indexed by separate bits of its
    hash. This replaces five random draws and three logarithms per term and sample with three copies.
    """
    draws = seeded_uniform(seed, 5, (1 << _POOL_BITS) + samples)
    pools = (
        -np.log(draws[0] * draws[1]),
        np.log(-np.log(draws[2] * draws[3])),
        np.minimum(draws[4], 1 - 2.0**-24),
    )
    return [sliding_window_view(pool.astype(np.float32), samples) for pool in pools]
