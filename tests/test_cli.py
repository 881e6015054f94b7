"""End-to-end CLI tests on a small set of synthetic tweets."""

import json

import pytest

from textsignal.cli import main
from textsignal.jobs.clustering import cluster_label_table
from textsignal.streaming.labelling import read_cleaned, read_labelled

TEXTS = ["bad awful day", "plain old noon", "good lovely night"]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command and returns its stdout. ``@name`` expands to ``tmp_path/name``."""
    timestamps = {
        "created_at": "2024-03-04T10:00:00Z",
        "collected_at": "2024-03-04T10:01:00Z",
    }
    inputs = {
        "tweets": [
            {"id": i, "tweets": text, **timestamps}
            for i, text in enumerate([*TEXTS * 10, None])
        ],
        "corpus": [
            {"label_a": i % 3, "label_b": 2 - i % 3, "tweets": text}
            for i, text in enumerate(TEXTS * 20)
        ],
        "audits": [
            {
                "run_id": 7,
                "label": 1,
                "prediction": 1,
                "scored_at": timestamps["created_at"],
            }
        ],
    }
    for name, records in inputs.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.json").write_text("\n".join(map(json.dumps, records)))

    def run_command(command):
        main([argument.replace("@", f"{tmp_path}/") for argument in command.split()])
        return capsys.readouterr().out

    return run_command


def parse_overall_row(report):
    [line] = [
        line for line in report.splitlines() if "all|" in line and "recall" not in line
    ]
    return [cell.strip() for cell in line.strip("|").split("|")]


def test_cluster_then_evaluate(run, scratch_purposes):
    run("cluster-tweets @tweets @clustered --max-files 0 --rejects @rejects")
    assert parse_overall_row(run("cross-corpus-report @corpus @clustered"))[:5] == [
        "all",
        "30",
        "10",
        "10",
        "10",
    ]
    assert scratch_purposes() == []


def test_sentiment_report(run):
    assert (
        parse_overall_row(
            run("sentiment-report @corpus --label label_b --classifier penalised")
        )[-1]
        == "1.0"
    )


def test_resolves_corpus_fields_by_position(run, tmp_path):
    records = [
        {"first": i % 3, "second": 0, "text": text} for i, text in enumerate(TEXTS * 20)
    ]
    (tmp_path / "unnamed.json").write_text("\n".join(map(json.dumps, records)))
    assert (
        parse_overall_row(run("sentiment-report @unnamed.json --by-position"))[-1]
        == "1.0"
    )
    with pytest.raises(SystemExit, match="no row .* has the fields label_a, tweets"):
        run("sentiment-report @unnamed.json")


def test_stream_trained_model_produces_hourly_counts(run):
    run("stream-training @corpus @training --save @model.json")
    assert (
        run("stream-sentiment @tweets @model.json @hourly").count("|    10|     0|")
        == 3
    )


def test_ingest_train_and_score(run, spark, tmp_path):
    assert "accepted|   60" in run("ingest-corpus @corpus @table @quarantine")
    run("train @table @model.json --format parquet")
    run("score @tweets @model.json @scored")
    scored = spark.read.parquet(str(tmp_path / "scored")).collect()
    assert sorted(row[:2] for row in scored) == [(i, i % 3) for i in range(30)]
    run("explain @tweets @model.json @explained")
    explained = spark.read.parquet(str(tmp_path / "explained")).collect()
    assert all(set(row.words) == set(row.tweets.split()) for row in explained)
    assert "false|" in run("retrain @table @model.json @published --format parquet")


def test_batch_upsert_and_streaming_assign_same_cluster_labels(run, spark, tmp_path):
    run("fit-centres @tweets @centres.json")
    run("upsert-labels @tweets @centres.json @labels")
    run("stream-labels @tweets @centres.json @stream")
    merged_df = (
        cluster_label_table(spark, str(tmp_path / "labels"))
        .read()
        .select("tweet_id", "tweets", "label")
    )
    assert sorted(merged_df.collect()) == sorted(
        read_labelled(spark, str(tmp_path / "stream")).collect()
    )
    assert merged_df.select("label").distinct().count() == 3


def test_export_contains_only_latest_version_of_each_row(run, spark, tmp_path):
    table = cluster_label_table(spark, str(tmp_path / "labels"))
    for version in range(2):
        columns = (
            "id",
            f"timestamp_seconds({version})",
            "'Text'",
            "'text'",
            f"{version}",
        )
        table.merge(spark.range(100).selectExpr(*columns).toDF(*table.read().columns))
    run("export labels @labels @exported")
    exported_df = spark.read.json(str(tmp_path / "exported")).select(
        "tweet_id", "label"
    )
    assert sorted(exported_df.collect()) == [(i, 1) for i in range(100)]
    with pytest.raises(SystemExit, match="holds no rows"):
        run("export metrics @labels @other")


def test_cluster_reports(run, spark, tmp_path):
    assert parse_overall_row(run("pseudo-label-report @tweets"))[-1] == "1.0"
    assert parse_overall_row(run("files-to-cross-report @tweets @corpus @handover"))[
        -2:
    ] == ["30", "60"]
    run("cluster-corpus @corpus @clusters")
    assert (
        spark.read.parquet(str(tmp_path / "clusters"))
        .select("label_a", "cluster_no")
        .distinct()
        .count()
        == 3
    )


def test_batch_and_streaming_ingestion_accept_same_lines(run, spark, tmp_path):
    assert "accepted|   30" in run("ingest-tweets @tweets @table @quarantine")
    run("stream-clean @tweets @stream")
    assert read_cleaned(spark, str(tmp_path / "stream")).count() == 30


def test_streaming_training_data_leaves_centres_unchanged(run, tmp_path):
    run("fit-centres @tweets @before.json")
    run("stream-centres @tweets @before.json @stream --save @after.json")
    before, after = (
        json.loads((tmp_path / name).read_text())["centres"]
        for name in ("before.json", "after.json")
    )
    assert after == [pytest.approx(centre) for centre in before]


def test_prints_daily_metrics(run):
    assert "|7|2024-03-04|1|0|1.0|1.0|" in run(
        "stream-metrics @audits @stream"
    ).replace(" ", "")


def test_user_errors_exit_with_short_message(run):
    run("train @corpus @model.json --classifier penalised")
    for command, message in {
        "train @corpus @model.json": "already exists",
        "score @nowhere @model.json @scored": "Path does not exist",
        "upsert-labels @tweets @model.json @labels": "not a model with centres",
    }.items():
        with pytest.raises(SystemExit, match=message):
            run(command)


def test_named_queries(run, spark, tmp_path, small_tables):
    assert "confusion_matrix: Count each run's predictions" in run("queries")
    assert "kappa" in run(f"query label_agreement {small_tables}")
    run(f"query label_agreement {small_tables} --output @agreement")
    assert spark.read.parquet(str(tmp_path / "agreement")).count() == 4
    with pytest.raises(SystemExit, match="no query"):
        run(f"query nothing {small_tables}")
