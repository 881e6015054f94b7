"""Test that streaming results match batch results, including after a failure between a write and its checkpoint."""

from collections import Counter
from contextlib import contextmanager
from datetime import date

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import unix_seconds

from tests import brute_force
from tests.sample_tables import TWEET_LINES, at, read_rows, write_rows
from textsignal.operators.execution import persisted, session_setting
from textsignal.operators.models import LinearModel
from textsignal.plans import views
from textsignal.sources.folders import JsonDocumentLog
from textsignal.sources.model_store import load_cluster_model_from_table
from textsignal.sources.tables import SCHEMAS
from textsignal.streaming import centres, labelling, monitoring, training
from textsignal.streaming.runner import read_file_stream


class StreamInputDir:
    """A file stream source directory. Each ``deliver`` call writes one file, which becomes one micro-batch."""

    def __init__(self, spark, tmp_path, table):
        self.path = tmp_path / "inbox"
        self.table = table
        self.folder = str(tmp_path / "stream")
        self.path.mkdir()
        self.stream = read_file_stream(
            spark, str(self.path), SCHEMAS[table], files_per_batch=1
        )

    def deliver(self, rows):
        write_rows(
            self.path / f"{len(list(self.path.iterdir()))}.parquet", self.table, rows
        )


@contextmanager
def stopping_after(owner, name):
    """Patch a write function so that the stream fails right after its first call completes."""
    original_write = getattr(owner, name)

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(owner, name, write_then_fail)
        yield


def test_cleaning_stream_processes_files_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "stream")
    input_dir.mkdir()
    assert labelling.read_cleaned(spark, output_dir).collect() == []
    (input_dir / "b.json").write_text("\n".join(TWEET_LINES))
    with stopping_after(labelling, "write_table_once"):
        labelling.start_cleaning(spark, str(input_dir), output_dir).awaitTermination()
    (input_dir / "a.json").write_text(f"oops\n{TWEET_LINES[0]}")
    labelling.start_cleaning(spark, str(input_dir), output_dir).awaitTermination()

    assert sorted(labelling.read_cleaned(spark, output_dir).collect()) == [
        ("a.json", 2, 1700004000061735104, "USER_MENTION caf"),
        ("b.json", 1, 1700004000061735104, "USER_MENTION caf"),
        ("b.json", 4, None, ""),
        ("b.json", 5, None, ""),
        ("b.json", 6, None, "true"),
    ]
    reason_counts = Counter(
        row.reason for row in spark.read.parquet(f"{output_dir}/quarantine").collect()
    )
    assert reason_counts == {"no_text": 3, "malformed": 7}


def test_part_file_keys_are_independent_of_batch_boundaries(spark, tmp_path):
    (tmp_path / "inbox/day1").mkdir(parents=True)
    for part, stream_names in enumerate([["two"], ["two", "one"]]):
        (tmp_path / f"inbox/day1/part-{part}.json").write_text(TWEET_LINES[0])
        for name in stream_names:
            labelling.start_cleaning(
                spark, str(tmp_path / "inbox"), str(tmp_path / name)
            ).awaitTermination()
    for name in ("one", "two"):
        keys = sorted(
            row[:2]
            for row in labelling.read_cleaned(spark, str(tmp_path / name)).collect()
        )
        assert keys == [("day1/part-0.json", 1), ("day1/part-1.json", 1)]


def test_day_filter_prunes_cached_rows_of_other_days(spark):
    tweets_df = spark.range(60_000).selectExpr(
        "timestamp_seconds(id % 6 * 86400) AS collected_at", "'a' AS tweets"
    )
    with persisted(centres.prepare_daily_tweets(tweets_df, 1)) as cleaned_df:
        cleaned_df.count()
        with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
            day_df = cleaned_df.filter("day = 3")
            assert len(day_df.collect()) == 10_000
        scan = day_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() == 10_000


def test_state_store_uses_requested_partition_count(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path, "scored_tweets")
    source.deliver([(1, 7, 0, 0, at(4))])
    query = monitoring.start_daily_metrics(
        source.stream, source.folder, state_partitions=3
    )
    query.awaitTermination()
    assert query.recentProgress[0].stateOperators[0].numShufflePartitions == 3


def test_stream_labels_match_batch_labels(spark, tmp_path, awkward_tables):
    source = StreamInputDir(spark, tmp_path, "raw_tweets")
    model = load_cluster_model_from_table(spark, awkward_tables, "trigram")
    rows = [tuple(row.values()) for row in read_rows(awkward_tables, "raw_tweets")]
    for batch in (rows[30:], rows[:30]):
        source.deliver(batch)
        labelling.start_cluster_labelling(
            source.stream, model, source.folder
        ).awaitTermination()
    expected_df = views.read_cluster_assignments(spark, awkward_tables).select(
        "tweet_id", "tweets", "cluster_no"
    )
    assert Counter(labelling.read_labelled(spark, source.folder).collect()) == Counter(
        expected_df.collect()
    )


def test_late_tweets_update_hourly_sentiment(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path, "raw_tweets")
    model = LinearModel(np.log(2) * brute_force.vectors([["bad"], [], ["good"]], 100))

    def make_tweet(posted_hour, collected_hour, text):
        return (
            1,
            1,
            "topic",
            None if posted_hour is None else at(posted_hour),
            at(collected_hour),
            text,
        )

    def run_stream():
        monitoring.start_hourly_sentiment(
            source.stream, model, source.folder
        ).awaitTermination()

    source.deliver(
        [
            make_tweet(0.5, 1.5, "Good!"),
            make_tweet(900, 900, "bad"),
            make_tweet(None, 1, "good"),
            make_tweet(0, 0, None),
        ]
    )
    run_stream()
    source.deliver([make_tweet(0.99, 901, "good good good")] * 2)
    with stopping_after(JsonDocumentLog, "append"):
        run_stream()
    source.deliver([make_tweet(1, 902, "good")])
    run_stream()

    hourly_df = monitoring.hourly_sentiment_table(spark, source.folder).read()
    assert sorted(
        hourly_df.withColumn("hour_start", unix_seconds("hour_start")).collect()
    ) == [
        (at(0).timestamp(), 2, 3, 2, pytest.approx(0.7)),
        (at(1).timestamp(), 2, 1, 1, pytest.approx(0.5)),
        (at(900).timestamp(), 0, 1, 0, pytest.approx(0.5)),
    ]


def test_late_audits_update_daily_metrics(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path, "scored_tweets")
    source.deliver(
        [(1, 7, 0, 0, at(23.9)), (2, 7, None, 0, at(24)), (3, 8, 1, 1, at(500))]
    )
    with stopping_after(JsonDocumentLog, "append"):
        monitoring.start_daily_metrics(source.stream, source.folder).awaitTermination()
    source.deliver([(4, 7, 0, 1, at(0)), (5, 7, 1, -1, at(1))])
    query = monitoring.start_daily_metrics(
        source.stream, source.folder, every="100 milliseconds"
    )
    query.processAllAvailable()
    query.stop()

    assert sorted(
        monitoring.daily_metrics_table(spark, source.folder).read().collect()
    ) == [
        (7, date(2024, 3, 4), 2, 1, 0.5, pytest.approx(2 / 3)),
        (7, date(2024, 3, 5), 0, 1, None, None),
        (8, date(2024, 3, 24), 1, 0, 1.0, 1.0),
    ]


def test_daily_centre_updates_are_independent_of_batch_boundaries(
    spark, tmp_path, small_tables
):
    rows = sorted(
        read_rows(small_tables, "raw_tweets"), key=lambda row: row["collected_at"]
    )
    model = load_cluster_model_from_table(spark, small_tables, "trigram")
    expected_centres, expected_sizes = brute_force.fit_daily_centres(
        small_tables, model.centres
    )
    source = StreamInputDir(spark, tmp_path, "raw_tweets")
    assert rows[499]["collected_at"].date() == rows[500]["collected_at"].date()
    for batch in (rows[:500], rows[500:]):
        source.deliver([tuple(row.values()) for row in batch])
        with stopping_after(JsonDocumentLog, "append"):
            centres.start_centre_updates(
                source.stream, model, source.folder
            ).awaitTermination()
        centres.start_centre_updates(
            source.stream, model, source.folder
        ).awaitTermination()

    updated_model, sizes = centres.load_current_centres(spark, source.folder, model)
    np.testing.assert_allclose(updated_model.centres, expected_centres)
    assert sizes.tolist() == expected_sizes

    source.deliver([(1, 1, "topic", None, at(0), "a straggler")])
    centres.start_centre_updates(source.stream, model, source.folder).awaitTermination()
    assert (
        centres.load_current_centres(spark, source.folder, model)[1].sum()
        == sizes.sum() + 1
    )


def test_classifier_trains_on_each_batch_exactly_once(spark, tmp_path, tables):
    source = StreamInputDir(spark, tmp_path, "labeled_tweets")
    rows = [tuple(row.values()) for row in read_rows(tables, "labeled_tweets")]

    def run_training():
        training.start_training(source.stream, source.folder).awaitTermination()
        return training.load_latest_classifier(spark, source.folder).weights

    assert not run_training().any()
    source.deliver(rows[::5])
    with stopping_after(JsonDocumentLog, "append"):
        run_training()
    saved_weights = training.load_latest_classifier(spark, source.folder).weights
    assert saved_weights.any()
    assert (run_training() == saved_weights).all()
    for batch in (
        rows[1::5],
        [(1, None, 0, "unusable")],
        rows[2::5],
        rows[3::5],
        rows[4::5],
    ):
        source.deliver(batch)
    weights = run_training()

    features, labels = brute_force.load_corpus_features(tables, 10_000)
    assert ((features @ weights.T).argmax(axis=1) == labels).mean() >= 0.8
    assert not weights[:, ~features.any(axis=0)].any()
