"""Jobs that evaluate classifiers on held-out data."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from textsignal.defaults import SMALL_HASH_WIDTH, LARGE_HASH_WIDTH
from textsignal.jobs.clustering import cluster_tweets
from textsignal.jobs.inputs import Source, load_labelled_corpus, load_valid_rows
from textsignal.jobs.intake import read_by_position
from textsignal.jobs.training import FitFunction, train
from textsignal.operators.classifiers import (
    fit_logistic,
    fit_logistic_to_examples,
    build_labeled_features,
    max_tasks_per_pass,
)
from textsignal.operators.execution import map_concurrently, create_small_dataframe
from textsignal.operators.json_records import (
    CORPUS_POSITIONS,
    TEST_CORPUS_POSITIONS,
    FieldPositions,
)
from textsignal.operators.metrics import accuracy_summary, classification_report
from textsignal.operators.models import LinearModel
from textsignal.operators.penalised import fit_regularization_path
from textsignal.operators.splitting import random_split, train_test_split
from textsignal.sources.folders import (
    materialize,
    require_paths_absent,
    new_scratch_path,
    scratch_scope,
    write_table,
)

TUNING_SCHEMA = "width int, penalty double, n_test bigint, n_correct bigint, accuracy double, best boolean"


def evaluate_holdout(
    df: DataFrame, train_fraction: float, width: int, fit: FitFunction = fit_logistic
) -> DataFrame:
    """Split labeled texts, fit on the training set and return the classification report for the test set."""
    train_df, test_df = _train_test_split(
        df, train_fraction, new_scratch_path(df.sparkSession, "split")
    )
    return classification_report(train(train_df, width, fit).predict(test_df))


def evaluate_sentiment(
    spark: SparkSession,
    corpus: Source,
    label_col: str = "label_a",
    rejects_path: str | None = None,
    fit: FitFunction = fit_logistic,
) -> DataFrame:
    """Train a classifier for ``label_col`` on 70% of the corpus and evaluate it on the remaining 30%."""
    return evaluate_holdout(
        load_labelled_corpus(spark, corpus, label_col, rejects_path),
        0.7,
        LARGE_HASH_WIDTH,
        fit,
    )


def pseudo_label_report(
    spark: SparkSession, tweets: Source, rejects_path: str | None = None
) -> DataFrame:
    """Cluster all raw tweets, then train and evaluate a word classifier on the cluster IDs with an 80/20 split.

    The report measures how well word features reproduce the trigram clusters. It does not measure sentiment.
    """
    split_path = new_scratch_path(spark, "split")
    with scratch_scope(spark):
        train_df, test_df = _train_test_split(
            cluster_tweets(spark, tweets, rejects_path), 0.8, split_path
        )
    return classification_report(train(train_df, SMALL_HASH_WIDTH).predict(test_df))


def predict_cross_corpus(
    spark: SparkSession,
    corpus: Source,
    clustered_corpus: Source,
    label_col: str = "label_a",
    rejects_path: str | None = None,
) -> DataFrame:
    """Train on 80% of the corpus and predict every row of a second, cluster-labeled corpus.

    Cluster IDs are used as ground truth without being mapped to classes, so accuracy is arbitrary.
    Use the confusion matrix to see how clusters relate to classes.
    """
    test_df = load_valid_rows(
        spark, clustered_corpus, "clustered_tweets", ["label"], rejects_path
    )
    split_df = train_test_split(
        load_labelled_corpus(spark, corpus, label_col, rejects_path), 0.8
    )
    return train(split_df.filter("side = 'train'"), SMALL_HASH_WIDTH).predict(test_df)


def evaluate_by_position(
    spark: SparkSession,
    corpus_files: str,
    test_files: str,
    quarantine_path: str,
    corpus_positions: FieldPositions = CORPUS_POSITIONS,
    test_positions: FieldPositions = TEST_CORPUS_POSITIONS,
    join_parts: bool = False,
) -> DataFrame:
    """Read two corpora by field position, train one model per label of the first, and evaluate on the second.

    ``label_pos`` identifies each report, and ``n_corpus_lines`` counts the valid training lines. Rejected lines are
    written to ``<quarantine_path>/corpus`` and ``<quarantine_path>/test``. Fails if an input has only rejected lines.
    """
    require_paths_absent(spark, quarantine_path)
    corpus_df = read_by_position(
        spark, corpus_files, corpus_positions, f"{quarantine_path}/corpus", join_parts
    )
    test_df = read_by_position(
        spark, test_files, test_positions, f"{quarantine_path}/test", join_parts
    )
    n_lines = corpus_df.count()

    def predict_label(label_col: str) -> DataFrame:
        predictions_df = predict_cross_corpus(spark, corpus_df, test_df, label_col)
        return predictions_df.withColumn("label_pos", lit(corpus_positions[label_col]))

    label_cols = [name for name in corpus_positions if name != "tweets"]
    predictions_df = reduce(
        DataFrame.unionByName,
        map_concurrently(spark, predict_label, label_cols, max_tasks_per_pass(n_lines)),
    )
    return classification_report(predictions_df, ["label_pos"]).withColumn(
        "n_corpus_lines", lit(n_lines).cast("bigint")
    )


def cross_validate(
    spark: SparkSession,
    corpus: Source,
    label_col: str = "label_a",
    rejects_path: str | None = None,
    n_folds: int = 5,
) -> DataFrame:
    """Run k-fold cross-validation on the corpus and return a classification report per ``fold_no``."""
    fold_nos = range(1, n_folds + 1)
    corpus_df = load_labelled_corpus(spark, corpus, label_col, rejects_path)
    folds_df = materialize(
        random_split(corpus_df, dict.fromkeys(fold_nos, 1), "fold_no"), "folds"
    )
    with scratch_scope(spark):
        features_df = materialize(
            build_labeled_features(folds_df.drop("tweet_id"), LARGE_HASH_WIDTH),
            "examples",
        )

        def fit_excluding_fold(fold_no: int) -> LinearModel:
            return fit_logistic_to_examples(
                features_df.filter(col("fold_no") != fold_no), LARGE_HASH_WIDTH
            )

        models = map_concurrently(
            spark, fit_excluding_fold, fold_nos, max_tasks_per_pass(folds_df.count())
        )
    fold_predictions = [
        model.predict(folds_df.filter(col("fold_no") == fold_no))
        for fold_no, model in zip(fold_nos, models)
    ]
    return classification_report(
        reduce(DataFrame.unionByName, fold_predictions), ["fold_no"]
    )


def tune_width_and_penalty(
    spark: SparkSession,
    corpus: Source,
    label_col: str = "label_a",
    rejects_path: str | None = None,
    widths: Sequence[int] = (SMALL_HASH_WIDTH, LARGE_HASH_WIDTH),
    penalties: Sequence[float] = (0.0, 0.001, 0.01, 0.1),
) -> DataFrame:
    """Grid search over hash width and regularization penalty, using the same 70/30 split for every model.

    ``best`` flags the model with the most correct predictions. Ties go to the smaller width, then the larger penalty.
    """
    train_df, test_df = _train_test_split(
        load_labelled_corpus(spark, corpus, label_col, rejects_path),
        0.7,
        new_scratch_path(spark, "split"),
    )

    def fit_unregularized(width: int) -> dict[float, LinearModel]:
        return {0.0: fit_logistic(train_df, width)} if 0 in penalties else {}

    def fit_regularized(width: int) -> dict[float, LinearModel]:
        return fit_regularization_path(
            train_df, width, [penalty for penalty in penalties if penalty]
        )

    def fit_and_evaluate(trial: tuple[int, Callable]) -> dict[tuple[int, float], Row]:
        width, fit = trial
        predictions_by_penalty = {
            penalty: model.predict(test_df) for penalty, model in fit(width).items()
        }
        return {
            (width, penalty): accuracy_summary(df).first()
            for penalty, df in predictions_by_penalty.items()
        }

    trials = list(product(widths, [fit_unregularized, fit_regularized]))
    results = reduce(
        or_,
        map_concurrently(
            spark, fit_and_evaluate, trials, max_tasks_per_pass(train_df.count())
        ),
    )
    best_params = max(
        results, key=lambda params: (results[params].n_correct, -params[0], params[1])
    )
    rows = [
        (*params, *results[params], params == best_params) for params in sorted(results)
    ]
    return create_small_dataframe(spark, rows, TUNING_SCHEMA)


def _train_test_split(
    df: DataFrame, train_fraction: float, path: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize the split to a new table, and return the training and test sets with ``label`` and ``tweets``."""
    split_df = write_table(
        train_test_split(df, train_fraction).select("side", "label", "tweets"), path
    )
    return split_df.filter("side = 'train'").drop("side"), split_df.filter(
        "side = 'test'"
    ).drop("side")
