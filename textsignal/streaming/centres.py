"""Streaming k-means: update cluster centres daily from a stream of tweets."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from textsignal.functions.cleaning import clean_text
from textsignal.functions.times import utc_date
from textsignal.functions.trigrams import trigram_vectors
from textsignal.operators.execution import persisted
from textsignal.operators.kmeans import Clusters, compute_cluster_totals
from textsignal.operators.models import ClusterModel
from textsignal.operators.passes import sum_over_batches
from textsignal.operators.validation import filter_valid_rows
from textsignal.sources.folders import JsonDocumentLog
from textsignal.streaming.runner import start

_STATE_ARRAY_FIELDS = ("centres", "masses", "day_totals")


@dataclass(frozen=True, eq=False)
class CentreState:
    """Centres and cluster weights (``masses``) at the start of the current day, plus that day's running totals.

    ``day_totals`` accumulates ``compute_cluster_totals`` separately, so the result is independent of
    micro-batch boundaries. ``applied`` is the last (batch ID, day) processed, in days since the Unix epoch.
    """

    centres: np.ndarray
    masses: np.ndarray
    day_totals: np.ndarray
    day: int | None = None
    applied: tuple[int, ...] = ()

    @classmethod
    def initial(cls, model: ClusterModel) -> "CentreState":
        """Create the initial state from a trigram model, giving each centre a weight of one row."""
        if model.terms != "trigram":
            raise ValueError("only a trigram model can follow a stream of raw tweets")
        k = len(model.centres)
        return cls(model.centres, np.ones(k), np.zeros((k, model.width + 2)))

    def closed(self) -> "CentreState":
        """Finalize the day, updating each centre to the weighted mean of its previous value and its new rows."""
        day_clusters = Clusters.from_totals(self.centres, self.day_totals)
        masses = self.masses + day_clusters.sizes
        weighted_means = (
            self.masses[:, None] * self.centres + day_clusters.sums
        ) / masses[:, None]
        centres = np.where(
            day_clusters.sizes[:, None] > 0, weighted_means, self.centres
        )
        return replace(
            self,
            centres=centres,
            masses=masses,
            day_totals=np.zeros_like(self.day_totals),
        )


def start_centre_updates(
    tweets_df: DataFrame,
    model: ClusterModel,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates a model's centres from raw tweets arriving in collection date order.

    Rows are assigned to the nearest centre as of the start of their UTC date, and no decay is applied.
    Late rows count towards the current date. State is saved after each date in a micro-batch, so a
    replayed micro-batch resumes from the first unprocessed date.
    """
    state_log = JsonDocumentLog(tweets_df.sparkSession, f"{output_dir}/states")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state = _load_state(state_log, model)
        n_partitions = max(
            batch_df.rdd.getNumPartitions(),
            batch_df.sparkSession.sparkContext.defaultParallelism,
        )
        with persisted(prepare_daily_tweets(batch_df, n_partitions)) as cleaned_df:
            days = sorted(
                row.day for row in cleaned_df.select("day").distinct().collect()
            )
            for day in days:
                if (batch_id, day) > state.applied:
                    state = _apply_day(
                        state, cleaned_df.filter(col("day") == day), day, n_partitions
                    )
                    state = replace(state, applied=(batch_id, day))
                    _save_state(state_log, state)

    valid_df = filter_valid_rows(tweets_df).select("collected_at", "tweets")
    return start(
        valid_df.writeStream.foreachBatch(process_batch), output_dir, trigger_interval
    )


def prepare_daily_tweets(tweets_df: DataFrame, n_partitions: int) -> DataFrame:
    """Return ``day`` and cleaned ``tweets``, partitioned and sorted for per-day scans of the cached result.

    Each input file covers few dates, so round-robin repartitioning lets every scan use all tasks. Sorting
    each partition by day then lets a scan prune the cached blocks of other days.
    """
    epoch_day = coalesce(unix_date(utc_date("collected_at")), lit(0)).alias("day")
    sorted_df = (
        tweets_df.select(epoch_day, "tweets")
        .repartition(n_partitions)
        .sortWithinPartitions("day")
    )
    return sorted_df.withColumn("tweets", clean_text(col("tweets")))


def load_current_centres(
    spark: SparkSession, output_dir: str, model: ClusterModel
) -> tuple[ClusterModel, np.ndarray]:
    """Return ``model`` with the stream's updates applied, and the number of rows assigned to each centre."""
    state = _load_state(JsonDocumentLog(spark, f"{output_dir}/states"), model).closed()
    return ClusterModel(model.terms, state.centres), state.masses.astype(np.int64) - 1


def _apply_day(
    state: CentreState, day_df: DataFrame, day: int, n_partitions: int
) -> CentreState:
    if state.day is None or day > state.day:
        state = replace(state.closed(), day=day)
    centres = state.centres
    vectorize = trigram_vectors(col("tweets"), width=centres.shape[1]).read
    totals = sum_over_batches(
        day_df,
        lambda batch: compute_cluster_totals(vectorize(batch["tweets"]), centres),
        state.day_totals.shape,
        n_partitions,
    )
    return replace(state, day_totals=state.day_totals + totals)


def _save_state(state_log: JsonDocumentLog, state: CentreState) -> None:
    arrays = {name: getattr(state, name).tolist() for name in _STATE_ARRAY_FIELDS}
    state_log.append({"day": state.day, "applied": state.applied, **arrays})


def _load_state(state_log: JsonDocumentLog, model: ClusterModel) -> CentreState:
    document = state_log.latest()
    if document is None:
        return CentreState.initial(model)
    return CentreState(
        *(np.array(document[name]) for name in _STATE_ARRAY_FIELDS),
        document["day"],
        tuple(document["applied"]),
    )
