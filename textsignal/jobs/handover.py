"""Two-stage file-based pipeline: cluster raw tweets, then evaluate a corpus-trained classifier on them."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from textsignal.defaults import MAX_JSON_FILES
from textsignal.jobs.clustering import cluster_label_tweets
from textsignal.jobs.evaluation import predict_cross_corpus
from textsignal.jobs.intake import validate_corpus_files, validate_tweet_files
from textsignal.operators.json_records import (
    select_accepted_records,
    select_quarantined_lines,
)
from textsignal.operators.metrics import classification_report
from textsignal.sources.folders import exists, write_table_once


def run_cross_corpus_pipeline(
    spark: SparkSession,
    tweet_folder: str,
    corpus_folder: str,
    staging_folder: str,
    max_files: int | None = MAX_JSON_FILES,
    join_parts: bool = False,
) -> DataFrame:
    """Write clustered tweets to ``staging_folder``, then evaluate a corpus-trained classifier on them.

    The report includes the number of accepted lines per input. Rejected lines are written to
    ``<staging_folder>/quarantine``. To resume an interrupted run, rerun with the same folders: a completed
    first stage is reused unchanged. See ``add_file_names`` for ``join_parts``.
    """
    clustered_folder = resolve_clustered_folder(spark, staging_folder)
    if not exists(spark, clustered_folder):
        validated_df = validate_tweet_files(spark, tweet_folder, join_parts)
        write_table_once(
            select_quarantined_lines(validated_df),
            f"{staging_folder}/quarantine/tweets",
        )
        cluster_label_tweets(
            spark,
            select_accepted_records(validated_df),
            clustered_folder,
            max_files=max_files,
        )

    validated_df = validate_corpus_files(spark, corpus_folder, join_parts=join_parts)
    write_table_once(
        select_quarantined_lines(validated_df), f"{staging_folder}/quarantine/corpus"
    )
    corpus_df = select_accepted_records(validated_df)
    line_counts = {
        "n_tweet_lines": lit(spark.read.text(clustered_folder).count()).cast("bigint"),
        "n_corpus_lines": lit(corpus_df.count()).cast("bigint"),
    }
    predictions_df = predict_cross_corpus(spark, corpus_df, clustered_folder)
    return classification_report(predictions_df).withColumns(line_counts)


def resolve_clustered_folder(spark: SparkSession, staging_folder: str) -> str:
    """Return the first stage's JSON Lines folder: the completed attempt if any, otherwise the next unused path.

    Incomplete attempts have no ``_SUCCESS`` marker. They are skipped, and never read or deleted.
    """
    attempt_paths = (f"{staging_folder}/clustered-{attempt}" for attempt in count(1))
    return next(
        path
        for path in attempt_paths
        if exists(spark, f"{path}/_SUCCESS") or not exists(spark, path)
    )
