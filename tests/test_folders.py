"""Tests for scratch directories, write-once outputs and JSON document logs."""

import tempfile
from types import SimpleNamespace

import pytest

from textsignal.operators.execution import session_setting
from textsignal.sources.folders import (
    JsonDocumentLog,
    materialize,
    new_scratch_path,
    scratch_scope,
    write_table_once,
)


class FakeSparkContext:
    """SparkContext stub that starts with no checkpoint directory."""

    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, path):
        self.folder = path


def make_fake_session(master, conf):
    return SimpleNamespace(sparkContext=FakeSparkContext(master), conf=conf)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert new_scratch_path(cluster_session, "rows").startswith("hdfs:///shared/rows-")
    assert new_scratch_path(cluster_session, "rows") != new_scratch_path(
        cluster_session, "rows"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_non_local_master_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session(master, {}), "rows")


def test_local_mode_falls_back_to_temp_dir_without_setting_checkpoint_dir():
    local_session = make_fake_session("local[2]", {})
    assert new_scratch_path(local_session, "rows").startswith(tempfile.gettempdir())
    assert local_session.sparkContext.getCheckpointDir() is None


def test_scratch_scope_deletes_only_its_own_tables(spark, scratch_purposes):
    existing_df = materialize(spark.range(2), "before")
    with pytest.raises(InterruptedError), scratch_scope(spark):
        materialize(existing_df, "outer")
        with scratch_scope(spark):
            materialize(existing_df, "inner")
        assert scratch_purposes() == ["before", "outer"]
        raise InterruptedError
    assert scratch_purposes() == ["before"]
    assert existing_df.count() == 2


def test_write_table_once_is_atomic_and_never_overwrites(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(Exception, match="made to fail"):
        write_table_once(
            spark.range(9).selectExpr(
                "if(id = 8, raise_error('made to fail'), id) AS id"
            ),
            path,
        )
    write_table_once(spark.range(2), path)
    write_table_once(spark.range(5), path)
    assert spark.read.parquet(path).count() == 2


def test_document_log_reads_concurrent_appends_and_never_overwrites(spark, tmp_path):
    first_log = JsonDocumentLog(spark, str(tmp_path))
    second_log = JsonDocumentLog(spark, str(tmp_path))
    assert first_log.latest() is None
    first_log.append({"no": 1})
    with pytest.raises(FileExistsError):
        second_log.append({"no": 2})
    assert second_log.latest() == {"no": 1}
    second_log.append({"no": 2})
    assert (
        first_log.latest()
        == JsonDocumentLog(spark, str(tmp_path)).latest()
        == {"no": 2}
    )


@pytest.mark.parametrize(
    "key", ["spark.sql.shuffle.partitions", "spark.sql.files.maxRecordsPerFile"]
)
def test_session_setting_restores_original_conf(spark, key):
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), session_setting(spark, key, "3"):
        assert spark.conf.get(key) == "3"
        raise InterruptedError
    assert spark.conf.getAll == original_conf
