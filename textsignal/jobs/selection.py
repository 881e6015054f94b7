"""Model selection jobs: compare label sources, and evaluate a retrained classifier against the stored one."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from textsignal.jobs.inputs import Source, load_labelled_corpus, load_valid_rows
from textsignal.jobs.training import train
from textsignal.operators.classifiers import max_tasks_per_pass
from textsignal.operators.execution import map_concurrently, create_small_dataframe
from textsignal.operators.kmeans import fit_cluster_model
from textsignal.operators.metrics import accuracy_summary, alignment_report
from textsignal.operators.models import LinearModel
from textsignal.operators.penalised import fit_penalised
from textsignal.operators.splitting import train_test_split
from textsignal.sources.folders import materialize, scratch_scope
from textsignal.sources.model_store import (
    publish_linear_model,
    load_published_linear_model,
)

TRAIN_SHARE = 0.7
LABEL_SOURCES = ("label_a", "label_b", "cluster")
COMPARISON_SCHEMA = "source string, n_rows bigint, n_test bigint, agreement double, n_correct bigint, accuracy double"
PROMOTION_SCHEMA = (
    "model_name string, n_rows bigint, n_test bigint, stored_correct bigint, candidate_correct bigint,"
    " promoted boolean, published_correct bigint"
)


def compare_label_sources(
    spark: SparkSession, corpus: Source, rejects: str | None = None
) -> DataFrame:
    """Train on annotator labels, word-list labels and word clusters, and evaluate each on held-out annotations.

    All three use the same training split. Clusters are fitted and mapped to classes on that split only.
    ``agreement`` is the fraction of a source's training labels that match the annotator labels.
    """
    corpus_df = load_valid_rows(
        spark, corpus, "labeled_tweets", ["label_a", "label_b"], rejects
    )
    with scratch_scope(spark):
        split_df = materialize(train_test_split(corpus_df, TRAIN_SHARE), "split")
        train_df = materialize(
            _with_cluster_classes(split_df.filter("side = 'train'")), "training"
        )
        test_df = split_df.filter("side = 'test'").withColumnRenamed("label_a", "label")
        n_rows = split_df.count()

        def evaluate_label_source(label_source: str) -> tuple:
            labelled_df = train_df.withColumn("label", col(label_source))
            agreement = (
                accuracy_summary(labelled_df.withColumnRenamed("label_a", "prediction"))
                .first()
                .accuracy
            )
            n_test, n_correct, accuracy = accuracy_summary(
                train(labelled_df).predict(test_df)
            ).first()
            return label_source, n_rows, n_test, agreement, n_correct, accuracy

        results = map_concurrently(
            spark, evaluate_label_source, LABEL_SOURCES, max_tasks_per_pass(n_rows)
        )
    return create_small_dataframe(spark, results, COMPARISON_SCHEMA)


def retrain_and_promote(
    spark: SparkSession,
    corpus: Source,
    stored_models: Mapping[str, LinearModel],
    model_dir: str,
    rejects: str | None = None,
) -> DataFrame:
    """Fit a penalised candidate for each stored model, and publish the one with higher held-out accuracy.

    ``stored_models`` maps label columns to models. Ties keep the stored model. The selected model becomes
    the current model in ``<model_dir>/<label_col>``; it is then reloaded, and ``published_correct`` counts its
    correct predictions over all rows. An interrupted run leaves previously published models intact and is
    safe to retry.
    """

    def retrain_and_publish(label_col: str) -> tuple:
        corpus_df = load_labelled_corpus(
            spark, corpus, label_col, rejects and f"{rejects}/{label_col}"
        )
        with scratch_scope(spark):
            split_df = materialize(train_test_split(corpus_df, TRAIN_SHARE), "split")
            candidate = train(split_df.filter("side = 'train'"), fit=fit_penalised)
            test_df = split_df.filter("side = 'test'")
            stored_metrics, candidate_metrics = (
                accuracy_summary(model.predict(test_df)).first()
                for model in (stored_models[label_col], candidate)
            )
            promoted = candidate_metrics.n_correct > stored_metrics.n_correct
            publish_linear_model(
                spark,
                candidate if promoted else stored_models[label_col],
                f"{model_dir}/{label_col}",
            )
            published_metrics = accuracy_summary(
                load_published_linear_model(spark, f"{model_dir}/{label_col}").predict(
                    split_df
                )
            ).first()
        return (
            label_col,
            published_metrics.n_test,
            stored_metrics.n_test,
            stored_metrics.n_correct,
            candidate_metrics.n_correct,
            promoted,
            published_metrics.n_correct,
        )

    return create_small_dataframe(
        spark,
        [retrain_and_publish(label_col) for label_col in stored_models],
        PROMOTION_SCHEMA,
    )


def _with_cluster_classes(df: DataFrame) -> DataFrame:
    """Add ``cluster``: each row's word cluster, relabelled to maximize agreement with ``label_a``."""
    clustered_df = materialize(fit_cluster_model(df, "word").assign(df), "clusters")
    matched_rows = (
        alignment_report(clustered_df, "cluster_no", "label_a")
        .filter("matched")
        .collect()
    )
    cluster_to_class = lit([row.label_a for row in sorted(matched_rows)])
    return clustered_df.select(
        *df.columns, cluster_to_class[col("cluster_no")].alias("cluster")
    )
