"""Save and load models as JSON files, and convert them to and from tables.

Model size depends only on the hash width, not on data volume, so a model fits in driver memory.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textsignal.defaults import (
    CLASSES,
    CLUSTER_COUNT,
    SMALL_HASH_WIDTH,
    LARGE_HASH_WIDTH,
)
from textsignal.operators.models import ClusterModel, LinearModel
from textsignal.sources.folders import (
    JsonDocumentLog,
    read_json_document,
    write_json_document,
)
from textsignal.sources.tables import read_table


def save_cluster_model(spark: SparkSession, model: ClusterModel, path: str) -> None:
    """Save the cluster centres, term type and hash width to a new JSON file."""
    document = {
        "terms": model.terms,
        "width": model.width,
        "centres": model.centres.tolist(),
    }
    write_json_document(spark, path, document)


def load_cluster_model(spark: SparkSession, path: str) -> ClusterModel:
    """Load a model written by ``save_cluster_model``."""
    document = _read_model(spark, path, "centres")
    return ClusterModel(
        document["terms"], np.reshape(document["centres"], (-1, document["width"]))
    )


def save_linear_model(spark: SparkSession, model: LinearModel, path: str) -> None:
    """Save the class weights and hash width to a new JSON file."""
    write_json_document(spark, path, _serialize_linear_model(model))


def load_linear_model(spark: SparkSession, path: str) -> LinearModel:
    """Load a model written by ``save_linear_model``."""
    return _deserialize_linear_model(_read_model(spark, path, "weights"))


def publish_linear_model(
    spark: SparkSession, model: LinearModel, model_dir: str
) -> None:
    """Atomically publish a classifier as the latest version. Earlier versions are retained as numbered files."""
    JsonDocumentLog(spark, model_dir).append(_serialize_linear_model(model))


def load_published_linear_model(spark: SparkSession, model_dir: str) -> LinearModel:
    """Load the latest classifier published to ``model_dir``."""
    document = JsonDocumentLog(spark, model_dir).latest()
    if document is None:
        raise ValueError(f"no model has been published to {model_dir}")
    return _deserialize_linear_model(document)


def load_cluster_model_from_table(
    spark: SparkSession, data_dir: str, term_type: str
) -> ClusterModel:
    """Load the ``trigram`` or ``word`` model from the ``cluster_centres`` table."""
    centres_df = read_table(spark, data_dir, "cluster_centres").filter(
        col("model_name") == term_type
    )
    return ClusterModel(
        term_type,
        _collect_dense_matrix(
            centres_df.drop("model_name"), CLUSTER_COUNT, SMALL_HASH_WIDTH
        ),
    )


def load_linear_model_from_table(
    spark: SparkSession, data_dir: str, model_name: str = "label_a"
) -> LinearModel:
    """Load a model from the ``class_weights`` table. Models are named after the corpus label they predict."""
    weights_df = read_table(spark, data_dir, "class_weights").filter(
        col("model_name") == model_name
    )
    return LinearModel(
        _collect_dense_matrix(
            weights_df.drop("model_name"), len(CLASSES), LARGE_HASH_WIDTH
        )
    )


def centres_to_dataframe(
    spark: SparkSession, centres: np.ndarray, cluster_sizes: np.ndarray
) -> DataFrame:
    """Return one row per non-zero centre coordinate, with the cluster size as ``n_rows``."""
    cluster_indices, bucket_indices = np.nonzero(centres)
    columns = {
        "cluster_no": cluster_indices.astype(np.int32),
        "bucket_no": bucket_indices.astype(np.int32),
        "coordinate": centres[cluster_indices, bucket_indices],
        "n_rows": cluster_sizes[cluster_indices].astype(np.int64),
    }
    return spark.createDataFrame(pa.table(columns))


def weights_to_dataframe(
    spark: SparkSession, model: LinearModel, keep_zeros: bool = False
) -> DataFrame:
    """Return a classifier's weights as rows keyed by ``class_no`` and ``bucket_no``."""
    class_indices, bucket_indices = np.nonzero((model.weights != 0) | keep_zeros)
    columns = {
        "class_no": class_indices.astype(np.int32),
        "bucket_no": bucket_indices.astype(np.int32),
        "weight": model.weights[class_indices, bucket_indices],
    }
    return spark.createDataFrame(pa.table(columns))


def _serialize_linear_model(model: LinearModel) -> dict:
    return {"width": model.width, "weights": model.weights.tolist()}


def _deserialize_linear_model(document: dict) -> LinearModel:
    return LinearModel(np.reshape(document["weights"], (-1, document["width"])))


def _read_model(spark: SparkSession, path: str, required_key: str) -> dict:
    document = read_json_document(spark, path)
    if required_key not in document:
        raise ValueError(f"{path} is not a model with {required_key}")
    return document


def _collect_dense_matrix(
    entries_df: DataFrame, n_rows: int, n_buckets: int
) -> np.ndarray:
    """Collect (row, bucket, value) entries into a dense matrix. Raise on out-of-bounds or duplicate indices."""
    arrow_table = entries_df.limit(n_rows * n_buckets + 1).toArrow()
    row_indices, bucket_indices, values = (
        column.to_numpy() for column in arrow_table.columns
    )
    if not (
        (row_indices >= 0)
        & (row_indices < n_rows)
        & (bucket_indices >= 0)
        & (bucket_indices < n_buckets)
    ).all():
        raise ValueError(
            f"the stored model has cells outside {n_rows} rows of {n_buckets} buckets"
        )
    if len(np.unique(row_indices * n_buckets + bucket_indices)) < len(values):
        raise ValueError("the stored model has repeated cells")
    matrix = np.zeros((n_rows, n_buckets))
    matrix[row_indices, bucket_indices] = values
    return matrix
