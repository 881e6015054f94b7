"""Fitted models and inference. Inference is a narrow transformation, with no join or shuffle."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    col,
    explode,
    from_json,
    get,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from textsignal.defaults import CLASSES
from textsignal.functions.classes import argmax, top_probability
from textsignal.functions.lambdas import evaluate_once
from textsignal.functions.terms import hash_bucket, value_counts, words
from textsignal.functions.trigrams import trigram_vectors
from textsignal.functions.vectors import Vectors, word_vectors

VECTORIZERS_BY_TERM_TYPE = {"trigram": trigram_vectors, "word": word_vectors}


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """Cluster centroids, one per row, over hashed ``trigram`` or ``word`` counts.

    A trigram model expects cleaned text.
    """

    terms: str
    centres: np.ndarray

    @property
    def width(self) -> int:
        """The number of hash buckets."""
        return self.centres.shape[1]

    def vectors(self, text_col: str = "tweets") -> Vectors:
        """Return count vectors for ``text_col`` using this model's term type and width."""
        return VECTORIZERS_BY_TERM_TYPE[self.terms](col(text_col), self.width)

    def assign(self, df: DataFrame, text_col: str = "tweets") -> DataFrame:
        """Add the nearest ``cluster_no`` (lowest on ties) and the ``sq_distance`` to its centroid."""
        nearest = self.vectors(text_col).nearest(self.centres)
        return df.withColumn("nearest", nearest).select(*df.columns, "nearest.*")

    def label(self, df: DataFrame, text_col: str = "tweets") -> DataFrame:
        """Add the index of the nearest centroid as ``label``."""
        return self.assign(df, text_col).select(
            *df.columns, col("cluster_no").alias("label")
        )


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear classifier over raw hashed word counts, with one row of weights per class and no intercept."""

    weights: np.ndarray

    @property
    def width(self) -> int:
        """The number of hash buckets."""
        return self.weights.shape[1]

    def word_weights(self, word: Column) -> Column:
        """Return the array of a word's per-class weights, or null if they are all zero."""
        # Spark constant-folds the parsed JSON into one literal. An array built from individual literals
        # would be a tree of tens of thousands of expressions.
        weights_json = json.dumps(
            [weights if any(weights) else None for weights in self.weights.T.tolist()]
        )
        return from_json(lit(weights_json), "array<array<double>>")[
            hash_bucket(word, self.width)
        ]

    def scores(self, text_col: str = "tweets") -> Column:
        """Return the array of class scores: each class's weights summed over the text's words."""
        weights_per_word = array_compact(
            transform(words(col(text_col)), self.word_weights)
        )
        return aggregate(
            weights_per_word,
            array_repeat(lit(0.0), len(self.weights)).cast("array<double>"),
            lambda acc, weights: array(
                *(get(acc, i) + get(weights, i) for i in range(len(self.weights)))
            ),
        )

    def predict(self, df: DataFrame, text_col: str = "tweets") -> DataFrame:
        """Add ``scores``, the top-scoring class as ``prediction`` (lowest on ties) and its ``probability``."""
        return _with_prediction(df.withColumn("scores", self.scores(text_col)))

    def explain(self, df: DataFrame, text_col: str = "tweets") -> DataFrame:
        """Add ``prediction``, the second-best class as ``runner_up``, their ``margin`` and per-word contributions.

        ``words`` holds the text's distinct words with a non-zero contribution, ordered from the strongest
        for the prediction to the strongest against it. Their ``contributions`` sum to the margin.
        """

        def get_margin(per_class: Column) -> Column:
            return per_class[col("prediction")] - per_class[col("runner_up")]

        def negated_contribution(word: Column, count: Column) -> Column:
            return struct(
                (-evaluate_once(self.word_weights(word), get_margin) * count).alias(
                    "against"
                ),
                word.alias("word"),
            )

        other_scores = transform(
            "scores", lambda score, class_no: when(class_no != col("prediction"), score)
        )
        entries = evaluate_once(
            value_counts(words(col(text_col))),
            lambda word_counts: zip_with(
                word_counts["items"], word_counts["counts"], negated_contribution
            ),
        )
        ranked = sort_array(F.filter(entries, lambda entry: entry["against"] != 0))
        predictions_df = (
            self.predict(df, text_col)
            .withColumn("runner_up", argmax(other_scores))
            .withColumn("ranked", ranked)
        )
        return predictions_df.select(
            *df.columns,
            "prediction",
            "runner_up",
            get_margin(col("scores")).alias("margin"),
            col("ranked.word").alias("words"),
            transform("ranked", lambda entry: -entry["against"]).alias("contributions"),
        )


def predict_with_models(
    models: Mapping[str, LinearModel], df: DataFrame, text_col: str = "tweets"
) -> DataFrame:
    """Return one row per input row and model, with ``model_name`` and the columns of ``LinearModel.predict``.

    The models must have the same width. Each text is read, tokenised and hashed once for all models.
    """
    stacked_model = LinearModel(np.vstack([model.weights for model in models.values()]))
    score_slices = [
        F.slice("all_scores", 1 + i * len(CLASSES), len(CLASSES))
        for i in range(len(models))
    ]
    scores_by_model = explode(
        map_from_arrays(lit(list(models)), array(*score_slices))
    ).alias("model_name", "scores")
    return _with_prediction(
        df.withColumn("all_scores", stacked_model.scores(text_col)).select(
            *df.columns, scores_by_model
        )
    )


def _with_prediction(scored_df: DataFrame) -> DataFrame:
    scores = col("scores")
    return scored_df.withColumns(
        {"prediction": argmax(scores), "probability": top_probability(scores)}
    )
