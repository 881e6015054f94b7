"""A shard of an impact-ordered index over integer vectors, with score-at-a-time search.

Each component is quantized to one of a few impact levels. A posting segment lists the vectors with a given
impact in a given dimension, and segments are sorted by descending absolute impact. A search adds them to its
accumulators in that order. A vector's remaining score is bounded by the norm of its residual times the norm
of the query. This bound prunes most vectors from the top k; the remaining candidates are rescored exactly.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

N_IMPACTS = 16
# Number of pruning rounds. Each one processes an equal fraction of the postings.
N_ROUNDS = 6
# Rescoring up to this many candidates is cheaper than running another round.
MAX_RESCORED = 256
_PAIRS_PER_CHUNK = 1 << 15


@dataclass(frozen=True)
class ImpactShard:
    """Vectors sorted by ascending id. Segment ``s`` lists the rows ``members[offsets[s]:offsets[s + 1]]``."""

    ids: np.ndarray
    vectors: np.ndarray
    impacts: np.ndarray
    dimensions: np.ndarray
    offsets: np.ndarray
    members: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "ImpactShard":
        """Build a shard from vectors. Components that quantize to zero get no posting."""
        id_order = np.argsort(ids, kind="stable")
        ids, vectors = ids[id_order], vectors[id_order]
        step = max(
            1, math.ceil(np.abs(vectors.astype(float)).max(initial=0) / N_IMPACTS)
        )
        levels = np.rint(vectors / step).astype(np.int64)
        rows, dimensions = np.nonzero(levels)
        levels = levels[rows, dimensions]
        segment_keys = (
            (N_IMPACTS - np.abs(levels)) * 2 + (levels < 0)
        ) * vectors.shape[1] + dimensions
        order = np.argsort(segment_keys, kind="stable")
        segment_starts = np.flatnonzero(np.diff(segment_keys[order], prepend=-1))
        first_postings = order[segment_starts]
        return cls(
            ids,
            vectors,
            levels[first_postings] * step,
            dimensions[first_postings],
            np.append(segment_starts, len(segment_keys)),
            rows[order],
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "ImpactShard":
        """Deserialize a shard produced by ``to_bytes``."""
        return cls(
            **{
                name: array.astype(np.int64)
                for name, array in np.load(io.BytesIO(data)).items()
            }
        )

    def to_bytes(self) -> bytes:
        """Serialize the shard, downcasting each array to the smallest signed integer type that fits."""

        def downcast(array: np.ndarray) -> np.ndarray:
            return array.astype(
                np.min_scalar_type(min(array.min(initial=-1), ~array.max(initial=0)))
            )

        np.savez(
            buffer := io.BytesIO(),
            **{name: downcast(array) for name, array in vars(self).items()},
        )
        return buffer.getvalue()

    def search(
        self, queries: np.ndarray, exclude_mask: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (query index, id, exact score) arrays containing each query's top ``k`` in this shard.

        ``exclude_mask[row, query]`` marks the rows to exclude from a query's results. Queries must have
        the same dimensionality as the shard.
        """
        query_norms = _norm_upper_bounds(queries)
        # Strict lower bound on every score and every sum of impacts.
        score_floor = (
            -2 * int(_norm_upper_bounds(self.vectors).max()) * int(query_norms.max())
        )
        if 4 * score_floor < np.iinfo(np.int64).min:
            raise OverflowError("these vectors are too long for 64-bit scores")
        score_dtype = np.min_scalar_type(4 * score_floor)
        accumulators = np.where(
            exclude_mask, score_dtype.type(3 * score_floor), score_dtype.type(0)
        )
        residuals = self.vectors.copy()
        active = np.arange(len(queries))

        round_bounds = np.searchsorted(
            self.offsets, np.linspace(0, len(self.members), N_ROUNDS + 1)
        )
        for round_index in range(N_ROUNDS):
            weights = np.ascontiguousarray(queries[active].T, score_dtype)
            for segment in range(
                round_bounds[round_index], round_bounds[round_index + 1]
            ):
                rows = self.members[self.offsets[segment] : self.offsets[segment + 1]]
                impact = int(self.impacts[segment])
                dimension = self.dimensions[segment]
                accumulators[rows] += impact * weights[dimension]
                residuals[rows, dimension] -= impact

            # The minimum exact score of any k rows is a lower bound on the k-th best score.
            n_top = min(k, len(self.ids))
            top_rows = np.argpartition(accumulators, -n_top, axis=0)[-n_top:]
            exact_scores = np.einsum(
                "kqd,qd->kq", self.vectors[top_rows], queries[active]
            )
            thresholds = (
                np.where(exclude_mask[top_rows, active], score_floor, exact_scores)
                .min(axis=0)
                .astype(score_dtype)
            )
            residual_bounds = np.outer(
                _norm_upper_bounds(residuals).astype(score_dtype),
                query_norms[active].astype(score_dtype),
            )
            is_candidate = accumulators + residual_bounds >= thresholds

            is_done = (np.count_nonzero(is_candidate, axis=0) <= MAX_RESCORED) | (
                round_index == N_ROUNDS - 1
            )
            query_indices, rows = np.nonzero(is_candidate[:, is_done].T)
            yield self._best(queries, active[is_done][query_indices], rows, k)
            active = active[~is_done]
            accumulators = np.ascontiguousarray(accumulators[:, ~is_done])
            if not len(active):
                return

    def _best(
        self, queries: np.ndarray, query_indices: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Rescore candidate pairs and return each query's top ``k``. Pairs must be sorted by query and row."""
        scores = np.empty(len(rows), np.int64)
        for start in range(0, len(rows), _PAIRS_PER_CHUNK):
            chunk = slice(start, start + _PAIRS_PER_CHUNK)
            scores[chunk] = np.einsum(
                "pd,pd->p", self.vectors[rows[chunk]], queries[query_indices[chunk]]
            )
        ranks = np.arange(len(rows)) - np.searchsorted(query_indices, query_indices)
        top_indices = np.lexsort((-scores, query_indices))[ranks < k]
        return (
            query_indices[top_indices],
            self.ids[rows[top_indices]],
            scores[top_indices],
        )


def _norm_upper_bounds(vectors: np.ndarray) -> np.ndarray:
    """Return integer-valued upper bounds on the vectors' L2 norms, with a margin for rounding error."""
    return np.floor(np.linalg.norm(vectors, axis=1) * (1 + 1e-9)) + 1
