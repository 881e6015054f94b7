"""Online training of a sentiment classifier from a stream of labelled tweets.

Each micro-batch is fitted with regularization towards the previous weights. The penalty on a hash bucket
is the curvature accumulated over earlier batches, so weights change little for frequent words and freely
for new ones (the online Laplace approximation of Chapelle and Li, "An Empirical Evaluation of Thompson Sampling").
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from textsignal.defaults import CLASSES, LARGE_HASH_WIDTH
from textsignal.functions.vectors import word_vectors
from textsignal.operators.models import LinearModel
from textsignal.operators.passes import vector_blocks
from textsignal.operators.penalised import Objective, softmax_loss
from textsignal.operators.validation import filter_valid_rows
from textsignal.sources.folders import JsonDocumentLog
from textsignal.streaming.runner import start

# Regularization strength for a hash bucket not seen in any batch, relative to the loss of one row.
PRIOR_PRECISION = 1.0
ITERATIONS_PER_BATCH = 3


def start_training(
    corpus_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    label_col: str = "label_a",
) -> StreamingQuery:
    """Start a query that updates a zero-initialized logistic regression model with each corpus micro-batch.

    The model is saved with its batch ID, so replayed micro-batches are skipped.
    """
    model_log = JsonDocumentLog(corpus_df.sparkSession, f"{output_dir}/models")

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        state = _load_state(model_log)
        if batch_id <= state["batch_id"]:
            return
        weights = np.array(state["weights"])
        precision = np.array(state["precision"])
        with vector_blocks(
            batch_df, word_vectors(col("tweets"), LARGE_HASH_WIDTH), label_col
        ) as blocks:
            if blocks.n_rows:
                objective = Objective(
                    blocks, softmax_loss, precision / blocks.n_rows, anchor=weights
                )
                fit_result = objective.minimize(weights, ITERATIONS_PER_BATCH)
                weights, precision = (
                    fit_result.weights,
                    fit_result.curvature * blocks.n_rows,
                )
        model_log.append(
            {
                "batch_id": batch_id,
                "weights": weights.tolist(),
                "precision": precision.tolist(),
            }
        )

    valid_df = filter_valid_rows(corpus_df, [label_col]).select(label_col, "tweets")
    return start(
        valid_df.writeStream.foreachBatch(train_on_batch), output_dir, trigger_interval
    )


def load_latest_classifier(spark: SparkSession, output_dir: str) -> LinearModel:
    """Load the latest model saved by ``start_training``."""
    return LinearModel(
        np.array(_load_state(JsonDocumentLog(spark, f"{output_dir}/models"))["weights"])
    )


def _load_state(model_log: JsonDocumentLog) -> dict:
    return model_log.latest() or {
        "batch_id": -1,
        "weights": np.zeros((len(CLASSES), LARGE_HASH_WIDTH)),
        "precision": np.full(LARGE_HASH_WIDTH, PRIOR_PRECISION),
    }
