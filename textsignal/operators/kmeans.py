"""Euclidean k-means over hashed term counts.

``pyspark.ml`` fits small tables and initializes the centres for large ones. Its cached vectors are ten times
the size of the source texts, and it cannot warm-start from given centres. Iterating over a large table,
refreshing a model and reseeding empty clusters therefore use custom passes over compact blocks of all rows.
"""

import math
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from textsignal.defaults import CLUSTER_COUNT, MAX_ITERATIONS, SMALL_HASH_WIDTH, SEED
from textsignal.functions.vectors import CountMatrix, Vectors
from textsignal.operators.execution import (
    repartition_by_row_count,
    map_concurrently,
    persisted,
)
from textsignal.operators.models import VECTORIZERS_BY_TERM_TYPE, ClusterModel
from textsignal.operators.passes import (
    MIN_ROWS_PER_TASK,
    VectorBlocks,
    sum_over_vectors,
    vector_blocks,
)
from textsignal.sources.folders import materialize, scratch_scope

# A fit has converged once no centre moves farther than this.
TOLERANCE = 1e-4
# Larger tables are initialized from a sample of about this many rows.
INIT_SAMPLE_ROWS = 100_000
# The cached trigram counts of this many tweets take about 50 MB.
MAX_ROWS_PER_TASK = 250_000
# Maximum number of past iterations used to extrapolate the next centres.
ANDERSON_HISTORY_SIZE = 6


class Start(NamedTuple):
    """The number of clusters and the random seed for one fit."""

    k: int = CLUSTER_COUNT
    seed: int = SEED


@dataclass(frozen=True, eq=False)
class Clusters:
    """Cluster centres, with the count, vector sum and sum of squared norms of the rows assigned to each."""

    centres: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray
    sq_norms: np.ndarray

    @classmethod
    def from_totals(cls, centres: np.ndarray, totals: np.ndarray) -> "Clusters":
        """Build an instance from the array returned by ``compute_cluster_totals``."""
        return cls(centres, totals[:, 0].astype(np.int64), totals[:, 2:], totals[:, 1])

    @property
    def means(self) -> np.ndarray:
        """Each cluster's mean. An empty cluster keeps its current centre."""
        sizes = self.sizes[:, None]
        return np.where(sizes > 0, self.sums / np.maximum(sizes, 1), self.centres)

    @property
    def shift(self) -> float:
        """The maximum distance between a centre and its cluster's mean."""
        return np.linalg.norm(self.means - self.centres, axis=1).max()

    @property
    def converged(self) -> bool:
        """Whether every centre is within the tolerance of its cluster's mean."""
        return self.shift <= TOLERANCE

    @property
    def costs(self) -> np.ndarray:
        """Each cluster's sum of squared distances to its centre."""
        return self.scatter(self.centres)

    @property
    def total_cost(self) -> float:
        """The sum of the costs, exactly reproducible regardless of cluster order."""
        return math.fsum(self.costs)

    def scatter(self, points: np.ndarray) -> np.ndarray:
        """Return each cluster's sum of squared distances to the corresponding row of ``points``."""
        cross_terms = (points * (self.sizes[:, None] * points - 2 * self.sums)).sum(
            axis=1
        )
        return np.maximum(self.sq_norms + cross_terms, 0.0)


def fit_kmeans(
    texts: DataFrame,
    terms: str,
    configs: Sequence[Start],
    width: int = SMALL_HASH_WIDTH,
    max_iterations: int = MAX_ITERATIONS,
    rows_per_task: int = MIN_ROWS_PER_TASK,
    start_rows: int = INIT_SAMPLE_ROWS,
) -> list[ClusterModel]:
    """Cluster the ``tweets`` column by its ``trigram`` or ``word`` counts, fitting one model per config.

    Each model has ``k`` non-empty clusters, unless there are fewer distinct vectors. Above ``start_rows`` rows,
    the centres are initialized on a random sample of about that size and then refined on all rows.
    Each pass uses at most one task per ``rows_per_task`` rows, and at least one per ``MAX_ROWS_PER_TASK``.
    Initialization depends on the partitioning, even with a fixed seed.
    """
    n_rows = texts.count()
    if n_rows == 0:
        return [ClusterModel(terms, np.zeros((0, width))) for _ in configs]
    vectors = VECTORIZERS_BY_TERM_TYPE[terms](col("tweets"), width)
    if n_rows <= start_rows:
        fitted_centres = _fit_initial_centres(
            texts, vectors, configs, max_iterations, n_rows // rows_per_task + 1
        )
    else:
        n_tasks = math.ceil(start_rows / rows_per_task)
        with scratch_scope(texts.sparkSession):
            sample = _sample_texts(texts.select("tweets"), start_rows / n_rows, n_tasks)
            initial_centres = _fit_initial_centres(
                sample, vectors, configs, max_iterations, n_tasks
            )
        repartitioned = repartition_by_row_count(texts, n_rows, MAX_ROWS_PER_TASK)
        with vector_blocks(
            repartitioned, vectors, rows_per_task=min(rows_per_task, MAX_ROWS_PER_TASK)
        ) as blocks:
            fitted_centres = [
                clusters.centres[clusters.sizes > 0]
                for clusters in run_until_convergence(
                    blocks, initial_centres, max_iterations
                )
            ]
    return [
        add_missing_clusters(texts, ClusterModel(terms, centres), config.k)
        for centres, config in zip(fitted_centres, configs)
    ]


def fit_cluster_model(
    texts: DataFrame, terms: str, start: Start = Start()
) -> ClusterModel:
    """Fit a single model with ``fit_kmeans``."""
    return fit_kmeans(texts, terms, [start])[0]


def run_until_convergence(
    blocks: VectorBlocks, initial_centres: Sequence[np.ndarray], max_iterations: int
) -> list[Clusters]:
    """Run k-means to convergence from each set of initial centres. Active fits share one pass per iteration.

    Plain Lloyd iterations can take dozens of passes to converge, so each iteration tries centres extrapolated
    from recent ones. If that raises the cost or empties a cluster, the fit falls back to its previous means.
    """
    histories = [[clusters] for clusters in gather_clusters(blocks, initial_centres)]
    for _ in range(max_iterations - 1):
        active = [history for history in histories if not history[-1].converged]
        if not active:
            break
        for history, candidate in zip(
            active,
            gather_clusters(
                blocks, [_anderson_extrapolate(history) for history in active]
            ),
        ):
            previous = history[-1]
            if len(history) == 1:
                # Growing steps cannot be extrapolated to a fixed point, so use Lloyd iterations until they shrink.
                history[:] = (
                    [previous, candidate]
                    if candidate.shift < previous.shift
                    else [candidate]
                )
            elif (
                candidate.total_cost < previous.total_cost
                and candidate.sizes[previous.sizes > 0].all()
            ):
                history[:] = [*history, candidate][-ANDERSON_HISTORY_SIZE:]
            else:
                history[:] = [previous]
    return [history[-1] for history in histories]


def warm_start_kmeans(
    texts: DataFrame, model: ClusterModel, max_iterations: int = MAX_ITERATIONS
) -> Clusters:
    """Resume k-means from a model's centres, so that cluster IDs stay stable.

    Returns the last iteration's clusters, whose ``means`` are the new centres.
    """
    with vector_blocks(
        repartition_by_row_count(texts, texts.count(), MAX_ROWS_PER_TASK),
        model.vectors(),
    ) as blocks:
        [clusters] = gather_clusters(blocks, [model.centres])
        for _ in range(max_iterations - 1):
            if clusters.converged:
                break
            [clusters] = gather_clusters(blocks, [clusters.means])
        return clusters


def add_missing_clusters(texts: DataFrame, model: ClusterModel, k: int) -> ClusterModel:
    """Add clusters until there are ``k``, or until every distinct vector has its own.

    Each new cluster is seeded with the row farthest from its centre. This lowers the cost, so the loop terminates.
    """
    while len(model.centres) < k:
        farthest = (
            model.assign(texts.select("tweets"))
            .orderBy(desc("sq_distance"), "tweets")
            .limit(1)
        )
        sq_distance, counts = farthest.select(
            "sq_distance", model.vectors().counts()
        ).first()
        # Distinct count vectors are at least 1 apart, so if two share a centre, one is at least 0.5 from it.
        if sq_distance < 0.2:
            break
        centres = np.vstack(
            [model.centres, np.bincount(counts.bucket_nos, counts.tfs, model.width)]
        )
        clusters = warm_start_kmeans(texts, ClusterModel(model.terms, centres))
        model = ClusterModel(model.terms, clusters.centres[clusters.sizes > 0])
    return model


def compute_cluster_stats(
    texts: DataFrame, models: Sequence[ClusterModel]
) -> list[Clusters]:
    """Compute each model's cluster statistics in one uncached pass. All models must have the same terms and width."""
    return _aggregate_clusters(
        partial(sum_over_vectors, texts, models[0].vectors()),
        [model.centres for model in models],
    )


def compute_cluster_totals(matrix: CountMatrix, *centre_sets: np.ndarray) -> np.ndarray:
    """Return one row per centre of each set: the count, sum of squared norms and vector sum of its assigned rows."""
    offsets = matrix.distance_offsets(np.vstack(centre_sets))
    row_sq_norms = matrix.sq_norms()
    totals = []
    for k, width in (centres.shape for centres in centre_sets):
        assignments = offsets[:k].argmin(axis=0)
        offsets = offsets[k:]
        sizes = np.bincount(assignments, minlength=k)
        sq_norms = np.bincount(assignments, row_sq_norms, k)
        totals.append(
            np.column_stack([sizes, sq_norms, matrix.group_sums(assignments, k, width)])
        )
    return np.vstack(totals)


def gather_clusters(
    blocks: VectorBlocks, centre_sets: Sequence[np.ndarray]
) -> list[Clusters]:
    """Assign every row to its nearest centre in each set and aggregate the cluster statistics, in one pass."""
    return _aggregate_clusters(blocks.sum, centre_sets)


def _aggregate_clusters(
    sum_func: Callable[..., np.ndarray], centre_sets: Sequence[np.ndarray]
) -> list[Clusters]:
    end_offsets = np.cumsum([len(centres) for centres in centre_sets])
    totals = sum_func(
        lambda matrix, _: compute_cluster_totals(matrix, *centre_sets),
        shape=(end_offsets[-1], centre_sets[0].shape[1] + 2),
    )
    return list(
        map(Clusters.from_totals, centre_sets, np.split(totals, end_offsets[:-1]))
    )


def _anderson_extrapolate(history: Sequence[Clusters]) -> np.ndarray:
    """Combine recent iterations' means using the weights that minimize the residual (Anderson acceleration)."""
    means = np.array([clusters.means for clusters in history])
    residuals = (means - [clusters.centres for clusters in history]).reshape(
        len(history), -1
    )
    weights = np.linalg.lstsq(np.diff(residuals, axis=0).T, residuals[-1])[0]
    return means[-1] - np.tensordot(weights, np.diff(means, axis=0), 1)


def _sample_texts(texts: DataFrame, share: float, n_files: int) -> DataFrame:
    """Materialize a random fraction of the texts, with at least one row, in a deterministic order."""
    sample = materialize(
        texts.sample(share, SEED).repartition(n_files).sortWithinPartitions("tweets"),
        "start",
    )
    return (
        materialize(texts.orderBy("tweets").limit(1), "start")
        if sample.isEmpty()
        else sample
    )


def _fit_initial_centres(
    texts: DataFrame,
    vectors: Vectors,
    configs: Sequence[Start],
    max_iterations: int,
    n_tasks: int,
) -> list[np.ndarray]:
    """Fit a small table with ``pyspark.ml`` and return the centres of the non-empty clusters for each config."""
    features = texts.select(vectors.as_ml_vector().alias("features")).coalesce(n_tasks)
    # The estimator caches its input unless that exact DataFrame is already cached. Either way, there is one copy.
    with persisted(features) if len(configs) > 1 else nullcontext():

        def fit_centres(start: Start) -> np.ndarray:
            # The block solver is slower on sparse rows, and fails with fewer than k distinct rows.
            estimator = KMeans(
                k=start.k,
                seed=start.seed,
                maxIter=max_iterations,
                tol=TOLERANCE,
                solver="row",
            )
            ml_model = estimator.fit(features)
            centres_with_sizes = zip(
                ml_model.clusterCenters(), ml_model.summary.clusterSizes
            )
            return np.array([centre for centre, size in centres_with_sizes if size])

        return map_concurrently(texts.sparkSession, fit_centres, configs, n_tasks)
