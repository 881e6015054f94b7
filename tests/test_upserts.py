"""Test upserting batches into the cluster label table."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, timestamp_seconds, when

from tests.comparison import assert_matches_sql
from textsignal.jobs.clustering import cluster_label_table, upsert_cluster_labels
from textsignal.operators.execution import session_setting, create_small_dataframe
from textsignal.operators.models import ClusterModel
from textsignal.plans.clustering_sql import LATEST_CLUSTER_LABELS
from textsignal.sources import keyed_table
from textsignal.sources.folders import (
    JsonDocumentLog,
    read_footer_stats,
    list_visible_names,
)
from textsignal.sources.keyed_table import KeyedTable
from textsignal.sources.model_store import load_cluster_model_from_table
from textsignal.sources.tables import read_table

SCHEMA = "key int, version int"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "a table"), SCHEMA, ["key"], ["version"])


def merge(table, *rows):
    table.merge(table.spark.createDataFrame(list(rows), SCHEMA))


def create_batch_df(spark, *rows):
    batch_df = create_small_dataframe(
        spark, rows, "tweet_id bigint, second int, tweets string"
    )
    return batch_df.withColumn("collected_at", timestamp_seconds("second"))


def make_constant_model(label):
    """Return a model that assigns the given label to every short text."""
    return ClusterModel("trigram", np.outer(np.arange(3) != label, np.ones(2_000)))


def test_upsert_handles_overlapping_repeated_and_out_of_order_batches(
    spark, awkward_tables, tmp_path
):
    tweets_df = read_table(spark, awkward_tables, "raw_tweets")
    model = load_cluster_model_from_table(spark, awkward_tables, "trigram")
    label_table = cluster_label_table(spark, str(tmp_path))
    batch_id = pmod(F.hash("collected_at", "tweets"), lit(3))
    for batch_ids in ([2], [0], [], [1, 2], [0]):
        upsert_cluster_labels(
            label_table, tweets_df.filter(batch_id.isin(batch_ids)), model
        )
    assert_matches_sql(
        label_table.read().drop("raw_text"), LATEST_CLUSTER_LABELS, awkward_tables
    )


def test_upsert_shuffles_ranks_and_cleans_batch_once(spark, tmp_path, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    batch_df = create_batch_df(spark, (1, 1, "a"), (1, 2, "b"), (2, 1, "c"))
    upsert_cluster_labels(
        cluster_label_table(spark, str(tmp_path)), batch_df, make_constant_model(0)
    )
    [plan] = plans
    assert [
        plan.count(node)
        for node in ("Exchange ", "Window [", "lower(", "ArrowEvalPython")
    ] == [1, 1, 1, 1]


def test_upsert_handles_edge_cases_and_preserves_labels_of_unchanged_rows(
    spark, tmp_path
):
    # Synthetic tweets.
    first_batch = [
        (None, 1, "No id"),
        (1, 5, "Kept!"),
        (2, 1, "?!"),
        (3, 1, "Old"),
        (3, 1, "Old"),
        (4, 1, "Stays"),
    ]
    second_batch = [
        (None, 2, "None"),
        (1, 4, "Late"),
        (3, 2, "Tie a"),
        (3, 2, "Tie b"),
        (4, 2, None),
        (5, None, ""),
    ]
    label_table = cluster_label_table(spark, str(tmp_path))
    for label, rows in enumerate([[(6, 1, None)], first_batch, second_batch]):
        upsert_cluster_labels(
            label_table, create_batch_df(spark, *rows), make_constant_model(label)
        )
    stored_rows = (
        label_table.read()
        .select("tweet_id", "tweets", "label")
        .orderBy("tweet_id")
        .collect()
    )
    assert stored_rows == [
        (None, "none", 2),
        (1, "kept", 1),
        (2, "", 1),
        (3, "tie b", 2),
        (4, "stays", 1),
        (5, "", 2),
    ]


@pytest.mark.parametrize("frequent", [-1, None])
def test_skewed_key_is_deduplicated_before_range_repartition(
    spark, table, monkeypatch, frequent
):
    key = when(col("id") % 5 == 0, frequent).otherwise(col("id"))
    updates_df = spark.range(10_000).select(
        key.cast("int").alias("key"), col("id").cast("int").alias("version")
    )
    shuffled_counts = []
    original_repartition = type(updates_df).repartitionByRange

    def counting_repartition(df, *keys):
        shuffled_counts.append(df.count())
        return original_repartition(df, *keys)

    monkeypatch.setattr(type(updates_df), "repartitionByRange", counting_repartition)
    table.merge(updates_df)
    assert shuffled_counts == [8_001]
    assert dict(table.read().collect()) == {i: i for i in range(10_000) if i % 5} | {
        frequent: 9_995
    }


def test_files_without_changed_keys_are_not_rewritten(table):
    assert table.read().collect() == []
    merge(table, (1, 1), (2, 1))
    initial_files = set(table.read().inputFiles())
    merge(table, (3, 2), (4, 1))
    merge(table, (3, 1), (4, 2), (5, 1))
    assert sorted(table.read().collect()) == [(1, 1), (2, 1), (3, 2), (4, 2), (5, 1)]
    assert initial_files < set(table.read().inputFiles())


def test_merge_skips_files_outside_batch_key_range(table, monkeypatch):
    merge(table, (None, 1), (1, 1))
    merge(table, (30, 1), (39, 1))
    out_of_range_files = {path.rpartition("/")[2] for path in table.read().inputFiles()}
    merge(table, (10, 1), (19, 1))
    scanned_files = set()
    original_read = KeyedTable._read_files
    with monkeypatch.context() as patch:
        patch.setattr(
            KeyedTable,
            "_read_files",
            lambda self, files: scanned_files.update(files)
            or original_read(self, files),
        )
        merge(table, (19, 2), (20, 1))
    assert scanned_files and not out_of_range_files & {
        path.rpartition("/")[2] for path in scanned_files
    }
    merge(table, (None, 2))
    assert dict(table.read().collect()) == {
        None: 2,
        1: 1,
        10: 1,
        19: 2,
        20: 1,
        30: 1,
        39: 1,
    }
    assert table.read().count() == 7


def test_merge_does_not_scan_newly_written_files(table, monkeypatch):
    scanned_files = set()
    original_read = KeyedTable._read_files
    monkeypatch.setattr(
        KeyedTable,
        "_read_files",
        lambda self, files: scanned_files.update(files) or original_read(self, files),
    )
    merge(table, (None, 1), (1, 1))
    merge(table, (2, 1), (3, 1))
    assert not scanned_files


def test_merge_computes_row_count_and_key_range_in_one_pass(spark, table):
    def count_jobs(key):
        sc = spark.sparkContext
        job_group = f"{table.path}-{key}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        merge(table, (key, 1))
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    # Only the second batch needs its key range, because the first has no existing files to compare against.
    assert count_jobs(1) == count_jobs(2) > 0


@pytest.mark.parametrize(
    ("keys", "expected"),
    [
        ([5, 2**63 - 1, -(2**63), 5, 0], (5, -(2**63), 2**63 - 1)),
        ([-7, -3, None, None, -5], (5, None, -3)),
        ([None, None, None], (3, None, None)),
        ([], None),
    ],
)
def test_footer_stats_cover_all_row_groups(spark, tmp_path, keys, expected):
    arrow_table = pa.table(
        {
            "version": pa.array([1] * len(keys), pa.int32()),
            "key": pa.array(keys, pa.int64()),
        }
    )
    pq.write_table(arrow_table, tmp_path / "with.parquet", row_group_size=2)
    pq.write_table(arrow_table, tmp_path / "without.parquet", write_statistics=False)
    assert read_footer_stats(spark, str(tmp_path / "with.parquet"), "key") == expected
    assert read_footer_stats(spark, str(tmp_path / "without.parquet"), "key") is None


@pytest.mark.parametrize("statistics", ["true", "false"])
def test_null_keys_duplicate_keys_and_empty_batches_with_and_without_statistics(
    spark, table, statistics
):
    with session_setting(spark, "parquet.column.statistics.enabled", statistics):
        merge(table)
        merge(table, (None, 1), (None, 2))
        merge(table, (None, 3), (-4, 2), (-4, 2), (-4, 1))
        merge(table)
    assert table.read().orderBy("key").collect() == [(None, 3), (-4, 2)]
    assert len(list_visible_names(spark, f"{table.path}/commits")) == 2


def test_batch_with_mismatched_key_type_is_not_committed(spark, table):
    with pytest.raises(Exception, match="PARQUET_COLUMN_DATA_TYPE_MISMATCH"):
        table.merge(spark.createDataFrame([(2**40, 1)], "key bigint, version int"))
    assert table.read().collect() == []


def test_small_files_are_compacted(table, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_SMALL_FILES", 3)
    for key in range(4):
        merge(table, (key, 1))
    assert (len(table.read().inputFiles()), table.read().count()) == (1, 4)


def test_interrupted_merge_leaves_table_unchanged_and_can_be_retried(
    table, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    merge(table, (1, 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(JsonDocumentLog, "append", fail_commit)
        merge(table, (1, 2), (2, 1))
    assert table.read().collect() == [(1, 1)]
    merge(table, (1, 2), (2, 1))
    assert sorted(table.read().collect()) == [(1, 2), (2, 1)]
