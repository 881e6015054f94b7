"""Tests for k-means fitting and cluster metrics against brute-force reference results."""

import json
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml import Estimator

from tests import brute_force
from tests.sample_tables import read_rows, write_tables
from textsignal.functions.vectors import CountMatrix
from textsignal.jobs import clustering as jobs
from textsignal.operators import kmeans, passes
from textsignal.operators.kmeans import (
    Start,
    warm_start_kmeans,
    add_missing_clusters,
    fit_cluster_model,
    fit_kmeans,
    gather_clusters,
    compute_cluster_stats,
)
from textsignal.operators.models import ClusterModel
from textsignal.operators.silhouette import compute_silhouette_scores
from textsignal.plans import cluster_analysis, clustering, views
from textsignal.sources.model_store import (
    load_cluster_model,
    save_cluster_model,
    load_cluster_model_from_table,
)


@pytest.fixture(params=["small_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def create_texts_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "tweets string")


def assert_converged(points, centres, sizes, costs):
    distances = brute_force.sq_distances(points, np.array(centres))
    nearest = distances.argmin(axis=1)
    assert list(sizes) == np.bincount(nearest).tolist()
    assert min(sizes) > 0
    for cluster_id, centre in enumerate(centres):
        assert (
            np.linalg.norm(points[nearest == cluster_id].mean(axis=0) - centre)
            <= kmeans.TOLERANCE
        )
    assert sum(costs) == pytest.approx(distances.min(axis=1).sum())


def assert_assigned_to_nearest_centroid(points, labels):
    labels = np.array(labels)
    means = [points[labels == label].mean(axis=0) for label in range(3)]
    assert set(labels) == {0, 1, 2}
    assert (brute_force.sq_distances(points, means).argmin(axis=1) == labels).all()


def test_cluster_label_tweets(spark, data_dir):
    rows = clustering.cluster_label_tweets(spark, data_dir).collect()
    valid_rows = [
        row for row in read_rows(data_dir, "raw_tweets") if row["tweets"] is not None
    ]
    assert Counter(row[:2] for row in rows) == Counter(
        (row["tweet_id"], brute_force.clean(row["tweets"])) for row in valid_rows
    )
    points = brute_force.vectors(
        [brute_force.trigrams(row.tweets) for row in rows], 2_000
    )
    assert_assigned_to_nearest_centroid(points, [row.label for row in rows])


def test_cluster_job_reads_and_writes_json_lines(spark, tmp_path):
    texts = ["RT @a: Aaaa aaa", "aaa aaaa!", "bbbb bbb", "ccc cccc", "!!!", None]
    lines = [json.dumps({"tweets": text}) for text in texts] + ["not JSON"]
    (tmp_path / "in.json").write_text("\n".join(lines))
    paths = [str(tmp_path / name) for name in ("in.json", "out", "rejects")]

    rows = jobs.cluster_label_tweets(spark, *paths).collect()

    files = sorted((tmp_path / "out").glob("*.json"))
    written = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert len(files) <= 2
    assert Counter(tuple(record.items()) for record in written) == Counter(
        (("tweets", row.tweets), ("label", row.label)) for row in rows
    )
    assert len(rows) == 5
    rejected_df = spark.read.parquet(f"{paths[2]}/raw_tweets").select(
        "reason", "_corrupt_record"
    )
    assert Counter(rejected_df.collect()) == {
        ("null_text", None): 1,
        ("null_text", "not JSON"): 1,
    }

    with pytest.raises(FileExistsError):
        jobs.cluster_label_tweets(
            spark, paths[0], paths[1], str(tmp_path / "more-rejects")
        )
    assert sorted((tmp_path / "out").glob("*.json")) == files
    assert not (tmp_path / "more-rejects").exists()


def test_cluster_corpus_words(spark, data_dir):
    rows = clustering.cluster_corpus_words(spark, data_dir).collect()
    corpus = [
        (row["tweet_id"], row["label_a"], row["tweets"])
        for row in read_rows(data_dir, "labeled_tweets")
    ]
    assert Counter(row[:3] for row in rows) == Counter(
        row for row in corpus if None not in row
    )
    points = brute_force.vectors([brute_force.words(row.tweets) for row in rows], 2_000)
    assert_assigned_to_nearest_centroid(points, [row.cluster_no for row in rows])


def test_fit_trigram_centres(spark, data_dir):
    cluster_ids, sizes, costs, centres = zip(
        *clustering.fit_trigram_centres(spark, data_dir).collect()
    )
    assert cluster_ids == (0, 1, 2)
    assert_converged(brute_force.tweet_vectors(data_dir), centres, sizes, costs)


def test_cluster_count_sweep(spark, data_dir):
    texts = [
        row["tweets"]
        for row in read_rows(data_dir, "labeled_tweets")
        if row["tweets"] is not None
    ]
    points = brute_force.vectors(list(map(brute_force.words, texts)), 2_000)
    rows = clustering.cluster_count_sweep(spark, data_dir).collect()
    for k in range(2, 7):
        _, cluster_ids, sizes, costs, total_costs, centres = zip(
            *(row for row in rows if row.k == k)
        )
        assert cluster_ids == tuple(range(k))
        assert total_costs == pytest.approx([sum(costs)] * k)
        assert_converged(points, centres, sizes, costs)


def test_best_of_restarts(spark, data_dir):
    rows = clustering.cluster_best_of_restarts(spark, data_dir).collect()
    for attempt in range(1, 6):
        _, _, sizes, total_costs, _, centres = zip(
            *(row for row in rows if row.attempt == attempt)
        )
        assert_converged(
            brute_force.tweet_vectors(data_dir), centres, sizes, total_costs[:1]
        )
    min_cost_row = min(rows, key=lambda row: (row.total_cost, row.attempt))
    assert [row.attempt for row in rows if row.best] == [min_cost_row.attempt] * 3


def test_large_table_is_initialized_on_sample_and_fitted_on_all_rows(
    spark, small_tables, monkeypatch
):
    fit_row_counts, original_fit = [], Estimator.fit

    def spy_fit(estimator, df):
        fit_row_counts.append(df.count())
        return original_fit(estimator, df)

    monkeypatch.setattr(Estimator, "fit", spy_fit)
    texts_df = views.read_cleaned_tweets(spark, small_tables)
    models = fit_kmeans(texts_df, "trigram", [Start(3, 1), Start(4, 2)], start_rows=100)
    assert len(fit_row_counts) == 2 and max(fit_row_counts) < 150
    assert [len(model.centres) for model in models] == [3, 4]
    for stats in compute_cluster_stats(texts_df, models):
        assert_converged(
            brute_force.tweet_vectors(small_tables),
            stats.centres,
            stats.sizes,
            stats.costs,
        )


@pytest.mark.parametrize("start_rows", [1, 20])
def test_rare_texts_missing_from_initial_sample_get_own_clusters(spark, start_rows):
    df = create_texts_df(spark, ["a"] * 3_000 + ["b", " "])
    [stats] = compute_cluster_stats(
        df, fit_kmeans(df, "word", [Start()], start_rows=start_rows)
    )
    assert sorted(stats.sizes) == [1, 1, 3_000]


@pytest.mark.parametrize(
    "fit",
    [
        lambda df: compute_cluster_stats(
            df, fit_kmeans(df, "trigram", [Start()], max_iterations=2, start_rows=99)
        ),
        lambda df: warm_start_kmeans(
            df, ClusterModel("trigram", np.eye(3, 2_000)), max_iterations=2
        ),
    ],
    ids=["new fit", "continued fit"],
)
def test_large_partition_is_split_to_limit_rows_per_task(spark, monkeypatch, fit):
    rows_per_task = []
    original_sum = passes.VectorBlocks.sum

    def spy_sum(blocks, *args, **kwargs):
        rows_per_task.append(blocks.n_rows / blocks.blocks.rdd.getNumPartitions())
        return original_sum(blocks, *args, **kwargs)

    monkeypatch.setattr(passes.VectorBlocks, "sum", spy_sum)
    monkeypatch.setattr(kmeans, "MAX_ROWS_PER_TASK", 30_000)
    fit(
        spark.range(90_000, numPartitions=1).selectExpr("concat('text ', id) AS tweets")
    )
    assert rows_per_task and max(rows_per_task) <= 30_000


def test_slowly_moving_centres_converge_in_few_shared_passes():
    # With a single word occurring 1 to 2,000 times, standard Lloyd iterations move the centres by ever smaller steps.
    counts, n_passes = np.arange(1.0, 2_001), 0
    matrix = CountMatrix(np.arange(2_001), np.zeros(2_000, int), counts)

    def fake_sum(summarize, shape):
        nonlocal n_passes
        n_passes += 1
        return summarize(matrix, None)

    blocks, initial_centres = SimpleNamespace(sum=fake_sum), [
        counts[:k, None] for k in (2, 4, 6)
    ]
    results = kmeans.run_until_convergence(blocks, initial_centres, max_iterations=100)
    for stats in results:
        assert_converged(counts[:, None], stats.centres, stats.sizes, stats.costs)

    [baseline] = gather_clusters(blocks, initial_centres[-1:])
    for _ in range(2 * n_passes):
        [baseline] = gather_clusters(blocks, [baseline.means])
    assert not baseline.converged and results[-1].total_cost < baseline.total_cost


@pytest.mark.parametrize("lengths", [[], [0, 0], [0, 3, 0, 40_000, 0, *[70] * 900, 0]])
def test_sparse_dot_product_matches_dense_for_long_and_empty_rows(lengths):
    rng, n_features = np.random.default_rng(0), 30_000
    buckets = rng.integers(0, n_features, sum(lengths))
    vectors = rng.random((3, n_features))
    expected = np.zeros((len(lengths), 3))
    np.add.at(expected, np.repeat(np.arange(len(lengths)), lengths), vectors.T[buckets])
    np.testing.assert_allclose(
        CountMatrix.tally(np.array(lengths, int), buckets, n_features).dot(vectors),
        expected.T,
    )


def test_missing_clusters_are_added_and_converge(spark, small_tables):
    texts_df = views.read_cleaned_tweets(spark, small_tables)
    model = add_missing_clusters(
        texts_df, ClusterModel("trigram", np.zeros((1, 2_000))), k=3
    )
    [stats] = compute_cluster_stats(texts_df, [model])
    assert len(stats.centres) == 3
    assert_converged(
        brute_force.tweet_vectors(small_tables), stats.centres, stats.sizes, stats.costs
    )


@pytest.mark.parametrize(
    ("texts", "sizes"),
    [
        ([], []),
        ([" "] * 4, [4]),
        (["a b", "b a", "c"], [1, 2]),
        (["a"] * 3_000 + ["b", " "], [1, 1, 3_000]),
    ],
)
def test_cluster_count_is_capped_by_distinct_vectors(spark, texts, sizes):
    df = create_texts_df(spark, texts)
    [stats] = compute_cluster_stats(df, [fit_cluster_model(df, "word")])
    assert sorted(stats.sizes) == sizes


@pytest.mark.parametrize("max_iterations", [2, 100])
def test_warm_start_matches_brute_force(spark, data_dir, max_iterations):
    points = brute_force.tweet_vectors(data_dir)
    model = load_cluster_model_from_table(spark, data_dir, "trigram")
    centres = model.centres
    for _ in range(max_iterations):
        nearest = brute_force.sq_distances(points, centres).argmin(axis=1)
        previous = centres
        centres = np.array(
            [
                points[nearest == i].mean(axis=0) if i in nearest else previous[i]
                for i in range(3)
            ]
        )
        if np.linalg.norm(centres - previous, axis=1).max() <= 1e-4:
            break

    clusters = warm_start_kmeans(
        views.read_cleaned_tweets(spark, data_dir), model, max_iterations
    )

    np.testing.assert_allclose(clusters.means, centres)
    assert clusters.sizes.tolist() == np.bincount(nearest, minlength=3).tolist()


def test_fit_is_unaffected_by_cache_eviction(spark, awkward_tables, monkeypatch):
    def unpersist_and_gather(*args):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return gather_clusters(*args)

    texts_df = views.read_cleaned_tweets(spark, awkward_tables)
    model = load_cluster_model_from_table(spark, awkward_tables, "trigram")
    expected = warm_start_kmeans(texts_df, model).means
    monkeypatch.setattr(kmeans, "gather_clusters", unpersist_and_gather)
    assert (warm_start_kmeans(texts_df, model).means == expected).all()


def test_refined_centres_equal_cluster_means(spark, small_tables):
    centres_df = clustering.refine_stored_centres(spark, small_tables)
    centres = brute_force.to_dense_matrix(centres_df, 2_000)
    points = brute_force.tweet_vectors(small_tables)
    sizes = [
        size
        for _, size in sorted(
            centres_df.select("cluster_no", "n_rows").distinct().collect()
        )
    ]
    assert_converged(
        points, centres, sizes, brute_force.sq_distances(points, centres).min(axis=1)
    )


def test_empty_cluster_centres_are_unchanged(spark, tmp_path):
    data_dir = write_tables(tmp_path, cluster_centres=[("trigram", 1, 5, 0.5)])
    assert clustering.refine_stored_centres(spark, data_dir).collect() == [
        (1, 5, 0.5, 0)
    ]


def test_silhouette_matches_pairwise_brute_force(spark, data_dir):
    points = brute_force.tweet_vectors(data_dir)
    labels = brute_force.sq_distances(
        points, load_cluster_model_from_table(spark, data_dir, "trigram").centres
    ).argmin(axis=1)
    sq_norms = np.square(points).sum(axis=1)
    scores = np.zeros(len(points))
    for i, distances in enumerate(sq_norms[:, None] + sq_norms - 2 * points @ points.T):
        same_cluster = labels == labels[i]
        if same_cluster.sum() > 1:
            a = distances[same_cluster].sum() / (same_cluster.sum() - 1)
            b = min(
                distances[labels == other].mean() for other in set(labels) - {labels[i]}
            )
            scores[i] = (b - a) / max(a, b)

    expected = [
        (label, (labels == label).sum(), scores[labels == label].mean(), scores.mean())
        for label in sorted(set(labels))
    ]
    np.testing.assert_allclose(
        cluster_analysis.cluster_silhouette(spark, data_dir).collect(), expected
    )


def test_silhouette_is_zero_for_singletons_and_single_cluster(spark):
    model = ClusterModel("word", brute_force.vectors([["a"], ["b"], ["c"]], 2_000))
    assert compute_silhouette_scores(
        create_texts_df(spark, ["a", "a a"]), model
    ).collect() == [(0, 2, 0.0, 0.0)]
    assert compute_silhouette_scores(
        create_texts_df(spark, ["a", "c", "c", "c"]), model
    ).collect() == [
        (0, 1, 0.0, 0.75),
        (2, 3, 1.0, 0.75),
    ]


def test_silhouette_runs_two_spark_jobs_without_extra_count(spark, tmp_path):
    model = ClusterModel("word", brute_force.vectors([["a"], ["b"]], 2_000))
    texts_df = create_texts_df(spark, ["a", "a a", "b"])
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        compute_silhouette_scores(texts_df, model)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc.statusTracker().getJobIdsForGroup(str(tmp_path))) == 2


def test_silhouette_handles_null_empty_and_duplicate_texts_and_empty_input(spark):
    model = ClusterModel("word", brute_force.vectors([["a"], ["b"]], 2_000))
    # A null text has no tokens and scores 0; an empty string has one empty token and scores 0.5.
    assert compute_silhouette_scores(
        create_texts_df(spark, [None, "", "b", "b"]), model
    ).collect() == [
        (0, 2, 0.25, 0.625),
        (1, 2, 1.0, 0.625),
    ]
    assert compute_silhouette_scores(create_texts_df(spark, []), model).collect() == []


def test_distance_quantiles_are_within_rank_error(spark, data_dir):
    centres = load_cluster_model_from_table(spark, data_dir, "trigram").centres
    distances = brute_force.sq_distances(brute_force.tweet_vectors(data_dir), centres)
    rows = cluster_analysis.approx_distance_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in rows} == {
        (cluster_id, pct)
        for cluster_id in distances.argmin(axis=1)
        for pct in (50, 90, 99)
    }
    for row in rows:
        sorted_distances = np.sort(
            distances.min(axis=1)[distances.argmin(axis=1) == row.cluster_no]
        )
        ranks = np.flatnonzero(sorted_distances == row.sq_distance) + 1
        assert row.n_rows == len(sorted_distances)
        assert (
            np.abs(ranks - row.n_rows * row.pct / 100).min() <= 0.001 * row.n_rows + 1
        )


def test_tree_aggregation_sums_partial_results(spark, monkeypatch):
    monkeypatch.setattr(passes, "FAN_IN", 3)
    df = spark.range(100, numPartitions=20)
    totals = passes.sum_over_batches(
        df,
        lambda batch: np.array([batch.num_rows, batch["id"].to_numpy().sum()]),
        (2,),
        n_partitions=20,
    )
    assert totals.tolist() == [100, 4_950]


def test_cluster_model_save_load_round_trip(spark, tmp_path):
    model = ClusterModel("word", np.random.default_rng(0).random((3, 7)))
    path = str(tmp_path / "model.json")
    save_cluster_model(spark, model, path)
    loaded = load_cluster_model(spark, path)
    assert (loaded.terms, loaded.centres.tolist()) == ("word", model.centres.tolist())
    with pytest.raises(FileExistsError):
        save_cluster_model(spark, model, path)


@pytest.mark.parametrize("cells", [[(3, 0)], [(0, -1)], [(0, 1), (0, 1)]])
def test_invalid_stored_model_is_rejected(spark, tmp_path, cells):
    data_dir = write_tables(
        tmp_path, cluster_centres=[("word", *cell, 1.0) for cell in cells]
    )
    with pytest.raises(ValueError, match="stored model"):
        load_cluster_model_from_table(spark, data_dir, "word")
