"""Silhouette scores under squared Euclidean distance, without computing pairwise distances.

A row's mean squared distance to a cluster's rows equals its squared distance to their mean plus their
variance. One pass computes the means and variances, and a second scores every row against them.
"""

import numpy as np
from pyspark.sql import DataFrame

from textsignal.functions.vectors import CountMatrix
from textsignal.operators.execution import create_small_dataframe
from textsignal.operators.kmeans import gather_clusters
from textsignal.operators.models import ClusterModel
from textsignal.operators.passes import vector_blocks

SILHOUETTE_SCHEMA = (
    "cluster_no int, n_rows bigint, silhouette double, overall_silhouette double"
)


def compute_silhouette_scores(texts_df: DataFrame, model: ClusterModel) -> DataFrame:
    """Return the mean silhouette score of each non-empty cluster, along with the overall mean.

    A row scores 0 if it is in a singleton cluster or all other clusters are empty.
    """
    centroids = model.centres
    with vector_blocks(texts_df, model.vectors(), rows_per_task=None) as blocks:
        [cluster_stats] = gather_clusters(blocks, [centroids])
        sizes = cluster_stats.sizes
        means = cluster_stats.means
        variances = np.where(
            sizes > 0, cluster_stats.scatter(means) / np.maximum(sizes, 1), np.inf
        )

        def sum_silhouettes(matrix: CountMatrix, _: None) -> np.ndarray:
            assignments = matrix.distance_offsets(centroids).argmin(axis=0)
            is_assigned = np.arange(len(centroids))[:, None] == assignments
            mean_distances = (
                matrix.distance_offsets(means) + matrix.sq_norms() + variances[:, None]
            )
            intra_dist = np.where(is_assigned, mean_distances, 0).sum(axis=0)
            inter_dist = np.where(is_assigned, np.inf, mean_distances).min(axis=0)
            is_scorable = (sizes[assignments] > 1) & np.isfinite(inter_dist)
            assignments = assignments[is_scorable]
            inter_dist = inter_dist[is_scorable]
            intra_dist = (
                intra_dist[is_scorable] * sizes[assignments] / (sizes[assignments] - 1)
            )
            return np.bincount(
                assignments,
                (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
                len(centroids),
            )

        silhouette_sums = blocks.sized(int(sizes.sum())).sum(
            sum_silhouettes, shape=(len(centroids),)
        )
    rows = [
        (
            cluster_no,
            int(size),
            float(total / size),
            float(silhouette_sums.sum() / sizes.sum()),
        )
        for cluster_no, (size, total) in enumerate(zip(sizes, silhouette_sums))
        if size
    ]
    return create_small_dataframe(texts_df.sparkSession, rows, SILHOUETTE_SCHEMA)
