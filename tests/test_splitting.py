"""Tests that random splits preserve all rows, are unbiased and do not depend on partitioning or row order."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.brute_force import is_within_sampling_tolerance
from tests.sample_tables import read_rows
from textsignal.operators.splitting import (
    number_duplicates,
    random_split,
    train_test_split,
)
from textsignal.plans import features
from textsignal.sources.tables import read_table


def test_train_test_split_preserves_all_rows(spark, any_tables):
    rows = features.train_test_split(spark, any_tables).collect()
    corpus = read_rows(any_tables, "labeled_tweets")
    assert Counter(row[:4] for row in rows) == Counter(
        tuple(row.values()) for row in corpus
    )
    assert {row.side for row in rows} <= {"train", "test"}
    for subset in (
        rows,
        [row for row in rows if row.label_a == 1],
        sorted(rows, key=lambda row: row.tweet_id)[:500],
    ):
        assert is_within_sampling_tolerance(
            sum(row.side == "train" for row in subset), len(subset), 0.7
        )


def test_split_depends_on_seed_but_not_on_partitioning(spark, awkward_tables):
    corpus_df = read_table(spark, awkward_tables, "labeled_tweets")
    baseline = Counter(train_test_split(corpus_df, 0.7).collect())
    assert (
        Counter(
            train_test_split(
                corpus_df.repartition(5).sortWithinPartitions("tweets"), 0.7
            ).collect()
        )
        == baseline
    )
    assert Counter(train_test_split(corpus_df, 0.7, seed=12).collect()) != baseline


def test_duplicate_rows_are_assigned_to_splits_independently(spark):
    duplicates_df = spark.range(50_000).select(lit("same").alias("tweets"))
    sizes = dict(
        random_split(duplicates_df, {"a": 1, "never": 0, "b": 3}, "part")
        .groupBy("part")
        .count()
        .collect()
    )
    assert sizes["a"] + sizes["b"] == 50_000
    assert is_within_sampling_tolerance(sizes["a"], 50_000, 0.25)


def test_duplicates_are_numbered_across_tasks(spark):
    counts = {"once": 1, "full": 4, "over": 5, None: 12}
    df = spark.createDataFrame(
        [(text,) for text, n in counts.items() for _ in range(n)], "tweets string"
    )
    expected = Counter(
        (text, occurrence)
        for text, n in counts.items()
        for occurrence in range(1, n + 1)
    )
    assert Counter(number_duplicates(df, copies_per_task=4).collect()) == expected


@pytest.mark.parametrize("weights", [{"a": 0, "b": 0}, {"a": 2, "b": -1}])
def test_invalid_weights_are_rejected(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        random_split(spark.range(1), weights, "part")
