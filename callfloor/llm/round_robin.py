"""Deficit round-robin over token queues (Shreedhar and Varghese, SIGCOMM 1995), with random access to any round.

In each round, every active queue adds its quantum to its deficit, sends as many whole packets as the deficit allows,
and carries the remainder over. The total a queue has sent is therefore the sum of its quanta, rounded down to
whole packets. This lets a task compute its initial deficits without replaying earlier rounds.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from callfloor.llm.words import positions_within_runs

# Quanta and deficits use fixed-point arithmetic at this scale, so every task computes identical sums.
CREDITS_PER_TOKEN = 1 << 16

_TURN_BATCH_SIZE = 4096


class TokenRuns(NamedTuple):
    """Contiguous token runs in document order, with the document index, length and output offset of each."""

    document: np.ndarray
    length: np.ndarray
    place: np.ndarray


class RoundRobinScheduler:
    """Scheduler that interleaves queues of known lengths into a single stream.

    The quanta in each round sum to ``window`` tokens. An exhausted queue's quantum is redistributed to the others.
    """

    def __init__(
        self,
        totals: Sequence[int],
        weights: Sequence[float],
        window: int,
        packet_size: int,
    ) -> None:
        self._totals = np.array(totals, np.int64)
        self._packet = packet_size
        self._price = packet_size * CREDITS_PER_TOKEN
        required_credit = _ceil_div(self._totals, packet_size) * self._price
        phases = []
        first_round = 0
        credit = np.zeros_like(required_credit)
        while (is_active := credit < required_credit).any():
            active_weights = np.where(is_active, weights, 0.0)
            quanta = np.ceil(
                active_weights / active_weights.sum() * window * CREDITS_PER_TOKEN
            ).astype(np.int64)
            phases.append((first_round, credit, quanta))
            num_rounds = _ceil_div(
                (required_credit - credit)[is_active], quanta[is_active]
            ).min()
            first_round = first_round + num_rounds
            credit = credit + num_rounds * quanta
        self._first_rounds, self._credits, self._quanta = map(np.array, zip(*phases))

    def runs(
        self, queues: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> TokenRuns:
        """Split documents, identified by queue and position within it, into the token runs sent in each turn."""
        doc_indices, rounds = self._turns(queues, positions, lengths)
        batch_results = []
        for offset in range(0, len(rounds), _TURN_BATCH_SIZE):
            docs = doc_indices[offset : offset + _TURN_BATCH_SIZE]
            batch_rounds = rounds[offset : offset + _TURN_BATCH_SIZE]
            sent_before = self._sent(batch_rounds)
            sent_after = self._sent(batch_rounds + 1)
            queue_index = np.arange(len(docs)), queues[docs]
            start = np.maximum(sent_before[queue_index], positions[docs])
            end = np.minimum(sent_after[queue_index], positions[docs] + lengths[docs])
            turn_offset = np.where(
                np.arange(len(self._totals)) < queues[docs, None],
                sent_after,
                sent_before,
            ).sum(axis=1)
            batch_results.append(
                (end - start, turn_offset + start - sent_before[queue_index])
            )
        return TokenRuns(doc_indices, *map(np.concatenate, zip(*batch_results)))

    def _sent(self, rounds: np.ndarray) -> np.ndarray:
        """Return the cumulative token count sent by each queue after the given numbers of rounds."""
        phase = np.searchsorted(self._first_rounds, rounds, "right") - 1
        credit = (
            self._credits[phase]
            + (rounds - self._first_rounds[phase])[:, None] * self._quanta[phase]
        )
        return np.minimum(credit // self._price * self._packet, self._totals)

    def _round_of(
        self, queues: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the round in which each token is sent and its queue's quantum in that round."""
        required_credit = (positions // self._packet + 1) * self._price
        phase = sum(credit[queues] < required_credit for credit in self._credits) - 1
        quantum = self._quanta[phase, queues]
        return (
            self._first_rounds[phase]
            + _ceil_div(required_credit - self._credits[phase, queues], quantum)
            - 1,
            quantum,
        )

    def _turns(
        self, queues: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each document with the rounds that send it, stepping by the minimum turn size to skip idle rounds."""
        step = (
            np.maximum(self._round_of(queues, positions)[1] // self._price, 1)
            * self._packet
        )
        probe_counts = _ceil_div(lengths - 1, step) + 1
        doc_indices = np.repeat(np.arange(len(lengths)), probe_counts)
        offsets = np.minimum(
            positions_within_runs(probe_counts) * step[doc_indices],
            lengths[doc_indices] - 1,
        )
        rounds, _ = self._round_of(
            queues[doc_indices], positions[doc_indices] + offsets
        )
        is_new = (offsets == 0) | (np.diff(rounds, prepend=-1) != 0)
        return doc_indices[is_new], rounds[is_new]


def _ceil_div(dividend: np.ndarray, divisor: np.ndarray | int) -> np.ndarray:
    return -(-dividend // divisor)
