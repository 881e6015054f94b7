"""Maximal scoring segments of a sequence (Ruzzo and Tompa, 1999) and their statistical significance."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import exp, expm1, log, when


def find_maximal_segments(
    sums_before: Sequence[int], sums_after: Sequence[int]
) -> list[tuple[int, int, int]]:
    """Return all maximal scoring segments as ``(first, last, score)`` tuples, in linear time.

    A segment starts and ends with a positive score, so the inputs cover only those: ``sums_before[i]`` and
    ``sums_after[i]`` are the prefix sums of all scores before and after the ``i``-th positive score.
    """
    # Each entry holds a segment's first and last index, and a pointer to the nearest earlier entry
    # with a lower starting prefix sum.
    stack: list[tuple[int, int, int]] = []
    for last, end_sum in enumerate(sums_after):
        first, predecessor = last, len(stack) - 1
        while predecessor >= 0:
            other_first, other_last, next_predecessor = stack[predecessor]
            if sums_before[other_first] < sums_before[first]:
                if sums_after[other_last] >= end_sum:
                    break
                first = other_first
                del stack[predecessor:]
            predecessor = next_predecessor
        stack.append((first, last, predecessor))
    return [
        (first, last, sums_after[last] - sums_before[first]) for first, last, _ in stack
    ]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null distribution of segment scores (Karlin and Altschul, 1990).

    In background text of ``n`` tokens, the expected number of segments scoring at least ``s`` is
    ``K n exp(-decay s)``, so the maximum segment score follows a Gumbel distribution.
    """

    decay: float
    log_k: float

    @classmethod
    def from_tail(
        cls,
        threshold: float,
        n_exceedances: float,
        total_excess: float,
        n_tokens: float,
    ) -> "ExtremeValueLaw":
        """Fit the distribution to the background segments that score above ``threshold``.

        Adds one pseudo-observation with a decay of 1, the value for true log-odds scores, so the fit
        is defined even for a sample with no exceedances.
        """
        decay = (n_exceedances + 1) / (total_excess + 1)
        return cls(
            decay, math.log((n_exceedances + 1) / (n_tokens + 1)) + decay * threshold
        )

    def surprise(self, score: Column, n_tokens: Column) -> Column:
        """Return the negative log p-value of a segment score in background text of ``n_tokens`` tokens."""
        log_expected = self.log_k + log(n_tokens) - self.decay * score
        # In the far tail the p-value equals the expected count, and computing it directly would underflow.
        return when(log_expected < -30, -log_expected).otherwise(
            -log(-expm1(-exp(log_expected)))
        )
