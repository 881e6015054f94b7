"""Feature preparation and three-class logistic regression with ``pyspark.ml``."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from textsignal.defaults import CLASSES, MAX_ITERATIONS
from textsignal.functions.vectors import word_vectors
from textsignal.operators.execution import (
    repartition_by_row_count,
    create_small_dataframe,
)
from textsignal.operators.models import LinearModel
from textsignal.sources.folders import materialize, scratch_scope

# Each task returns a full gradient; below this many rows, that overhead outweighs the computation.
MIN_EXAMPLES_PER_TASK = 80_000
# The estimator's cached copy of this many examples takes about 100 MB.
MAX_EXAMPLES_PER_TASK = 500_000

_LOG = logging.getLogger(__name__)


def build_labeled_features(
    rows: DataFrame, width: int, label_col: str = "label"
) -> DataFrame:
    """Convert labelled texts to training examples, with ``label`` as a double and word counts as ``features``.

    Other columns pass through.
    """
    passthrough_cols = [
        column for column in rows.columns if column not in (label_col, "tweets")
    ]
    features = word_vectors(col("tweets"), width).as_ml_vector()
    return rows.select(
        *passthrough_cols,
        col(label_col).cast("double").alias("label"),
        features.alias("features"),
    )


def validate_and_count_examples(examples: DataFrame) -> int:
    """Return the number of training rows or examples, raising ``ValueError`` if any label is not a valid class."""
    n_examples, n_valid = examples.agg(
        count("*"), count_if(col("label").isin(*CLASSES))
    ).first()
    if n_valid < n_examples:
        raise ValueError(
            f"{n_examples - n_valid} training labels are not among {CLASSES}"
        )
    if n_examples == 0:
        _LOG.warning("there are no training examples, so every weight will be zero")
    return n_examples


def max_tasks_per_pass(
    n_examples: int, rows_per_task: int = MIN_EXAMPLES_PER_TASK
) -> int:
    """Return the maximum useful number of tasks for one pass over ``n_examples`` examples."""
    return n_examples // rows_per_task + 1


def fit_logistic(
    rows: DataFrame,
    width: int,
    max_iterations: int = MAX_ITERATIONS,
    rows_per_task: int = MIN_EXAMPLES_PER_TASK,
) -> LinearModel:
    """Fit multinomial logistic regression to ``label`` and ``tweets``, with no intercept or regularization."""
    with scratch_scope(rows.sparkSession):
        examples = materialize(
            build_labeled_features(rows.select("label", "tweets"), width), "examples"
        )
        return fit_logistic_to_examples(examples, width, max_iterations, rows_per_task)


def fit_logistic_to_examples(
    examples: DataFrame,
    width: int,
    max_iterations: int = MAX_ITERATIONS,
    rows_per_task: int = MIN_EXAMPLES_PER_TASK,
) -> LinearModel:
    """Fit the same model as ``fit_logistic`` on materialized examples. The estimator holds the only cached copy."""
    n_examples = validate_and_count_examples(examples)
    n_tasks = max_tasks_per_pass(n_examples, min(rows_per_task, MAX_EXAMPLES_PER_TASK))
    # An all-zero dummy row has the same loss under any weights. It forces the estimator to fit every class
    # even if the last is missing, and to keep constant features that it would otherwise drop.
    dummy_row = create_small_dataframe(
        examples.sparkSession, [(max(CLASSES), " ")], "label int, tweets string"
    )
    train_df = examples.select("label", "features").unionByName(
        build_labeled_features(dummy_row, width)
    )
    repartitioned = repartition_by_row_count(
        train_df, n_examples, MAX_EXAMPLES_PER_TASK
    ).coalesce(n_tasks)
    estimator = LogisticRegression(
        family="multinomial", fitIntercept=False, maxIter=max_iterations
    )
    return LinearModel(estimator.fit(repartitioned).coefficientMatrix.toArray())
