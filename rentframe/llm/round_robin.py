"""Deficit round-robin scheduling over token queues, with random access to any round.

In each round, every queue is credited its quantum (its share of one window) and sends as many whole tokens as its
credit covers. The remainder, or deficit, carries over to the next round. When a queue is exhausted, its share is
redistributed to the others. Credit grows linearly between these events, so a task can compute the deficits from
all earlier windows and partitions without replaying them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from rentframe.llm.words import concat_ranges


class Pieces(NamedTuple):
    """Token spans of documents and their start positions in the packed stream."""

    document: np.ndarray
    start: np.ndarray
    length: np.ndarray
    position: np.ndarray


@dataclass(frozen=True)
class Schedule:
    """Token totals per queue and, for each phase, its first round and each queue's initial credit and quantum."""

    window: int
    totals: np.ndarray
    first_rounds: np.ndarray
    credits: np.ndarray
    quanta: np.ndarray

    @classmethod
    def plan(cls, totals: Sequence[int], weights: Sequence[float], window: int) -> Self:
        """Build a schedule that drains queues of `totals` tokens in proportion to their positive `weights`."""
        totals = np.asarray(totals, np.int64)
        weights = np.asarray(weights, float)
        first_round = 0
        credit = np.zeros(len(totals))
        phases = []
        while (is_active := credit < totals).any():
            quanta = window * weights * is_active / weights[is_active].sum()
            phases.append((first_round, credit, quanta))
            num_rounds = max(
                int(np.ceil(((totals - credit)[is_active] / quanta[is_active]).min())),
                1,
            )
            first_round = first_round + num_rounds
            credit = credit + num_rounds * quanta
        phases.append((first_round, credit, np.zeros(len(totals))))
        return cls(window, totals, *map(np.array, zip(*phases, strict=True)))

    def cut(
        self, queues: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> Pieces:
        """Split documents at round and window boundaries, given their token `offsets` within their queues."""
        first_round = self._round_of(queues, offsets)
        last_round = self._round_of(queues, offsets + lengths - 1)
        doc_index = np.repeat(np.arange(len(queues)), last_round - first_round + 1)
        rounds = concat_ranges(first_round, last_round - first_round + 1)
        queue = queues[doc_index]
        round_start = self._sent(rounds, queue)
        start = np.maximum(round_start, offsets[doc_index])
        length = (
            np.minimum(self._sent(rounds + 1, queue), (offsets + lengths)[doc_index])
            - start
        )
        position = start - round_start
        for other_queue in range(len(self.totals)):
            position += self._sent(rounds + (other_queue < queue), other_queue)
        pieces = Pieces(doc_index, start - offsets[doc_index], length, position)
        return self._within_windows(Pieces(*(values[length > 0] for values in pieces)))

    def _sent(self, rounds: np.ndarray, queue: np.ndarray | int) -> np.ndarray:
        """Return the number of tokens a queue has sent before a round: its cumulative credit minus the deficit."""
        phase = np.searchsorted(self.first_rounds, rounds, side="right") - 1
        credit = (
            self.credits[phase, queue]
            + (rounds - self.first_rounds[phase]) * self.quanta[phase, queue]
        )
        return np.minimum(credit.astype(np.int64), self.totals[queue])

    def _round_of(self, queues: np.ndarray, token_offsets: np.ndarray) -> np.ndarray:
        """Binary search for the round in which each queue sends the token at the given offset."""
        rounds = np.zeros(len(queues), np.int64)
        for bit in reversed(range(int(self.first_rounds[-1]).bit_length())):
            candidates = rounds + (1 << bit)
            rounds = np.where(
                self._sent(candidates, queues) <= token_offsets, candidates, rounds
            )
        return rounds

    def _within_windows(self, pieces: Pieces) -> Pieces:
        first_window = pieces.position // self.window
        num_windows = (
            (pieces.position + pieces.length - 1) // self.window - first_window + 1
        )
        doc_index, start, length, position = (
            np.repeat(values, num_windows) for values in pieces
        )
        window_start = concat_ranges(first_window, num_windows) * self.window
        clipped_start = np.maximum(position, window_start)
        clipped_end = np.minimum(position + length, window_start + self.window)
        return Pieces(
            doc_index,
            start + clipped_start - position,
            clipped_end - clipped_start,
            clipped_start,
        )
