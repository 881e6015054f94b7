"""Toxic passage detection by maximal-scoring segment search, with a calibrated score per document.

Each token's score is its log-odds (see ``lexicon``) minus a small drift, so ordinary text trends negative.
A linear scan finds all maximal segments. An extreme-value distribution fitted to clean documents flags
the segments that are unlikely in a clean text of the same length as toxic passages. Their surprise values
are summed, and Platt scaling converts the sum to a probability. Both the distribution and the calibration
are fitted on out-of-fold scores: each document is scanned with a lexicon trained without it.
"""

import functools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    col,
    exp,
    explode,
    lit,
    log1p,
    log2,
    median,
    pmod,
    struct,
    transform,
)

from textsignal.functions.lambdas import evaluate_once
from textsignal.llm.attention import sigmoid
from textsignal.llm.labelled import sample_labelled_documents
from textsignal.llm.lexicon import Lexicon, Tokens, fit_lexicons
from textsignal.llm.minhash import shingle_hashes
from textsignal.llm.segments import ExtremeValueLaw, find_maximal_segments
from textsignal.llm.texts import Texts, as_lists, map_text_batches, lengths_to_offsets
from textsignal.operators.frames import left_join_lookup, materialize_narrow
from textsignal.sources.folders import scratch_scope
from textsignal.sources.tables import spread

MAX_TRAINING_DOCUMENTS = 40_000
N_FOLDS = 5
# Per-token penalty. Two toxic words merge into one passage if they are at most about twenty words apart.
DRIFT = 0.2
# Maximum p-value of a toxic passage: the probability that a clean text has a segment scoring at least as high.
SIGNIFICANCE_THRESHOLD = 0.2

# Scores are summed as integer thousandths, so results do not depend on the other texts in the batch.
_SCORE_SCALE = 1000
_NEAR_DUPLICATE_PROBES = 9
_SEGMENTS_SCHEMA = "struct<n_tokens: bigint, segments: array<struct<start: bigint, end: bigint, score: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the distribution of its segment scores in clean text, and Platt scaling parameters."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a document is toxic, and its toxic ``passages``.

        Each passage has a code point range, a segment score and a surprise value. The score depends only
        on the document's full text. All texts without a passage, including null and empty ones, get the
        same minimum score. No shuffle is needed. Duplicate rows are each scored, empty input returns empty
        output, and existing ``score`` and ``passages`` columns are overwritten.
        """
        passages = _significant_passages(
            _find_segments(col("text"), self.lexicon), self.law
        )
        with_passages = docs.withColumn("passages", passages)
        logit = self.intercept + self.slope * _evidence_score(col("passages"))
        return with_passages.withColumn("score", 1 / (1 + exp(-logit)))

    def keep_clean(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        nested = docs.select("text", struct("*").alias("row"))
        return self.score(nested).filter(col("score") < threshold).select("row.*")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Train on up to ``max_documents`` full documents, joined on ``doc_id`` to ``labels`` of 1 (toxic) or 0.

    Invalid labels are dropped (see ``sample_labelled_documents``). Unless both classes are present, the model
    finds no passages and scores every text at the smoothed label mean, which is 0.5 if there are no labels.
    """
    with scratch_scope(docs.sparkSession):
        sample = spread(
            sample_labelled_documents(docs, labels, label_col, max_documents)
        )
        sample = sample.join(broadcast(_add_folds_and_weights(sample)), "doc_id")
        *out_of_fold_lexicons, lexicon = fit_lexicons(sample, N_FOLDS)

        fold_scans = [
            sample.filter(col("fold") == fold).select(
                "label",
                "weight",
                _find_segments(col("text"), fold_lexicon).alias("scan"),
            )
            for fold, fold_lexicon in enumerate(out_of_fold_lexicons)
        ]
        scanned = materialize_narrow(
            functools.reduce(DataFrame.union, fold_scans), "segments"
        )
        distribution = _fit_score_distribution(scanned.filter("label = 0"))
        evidence = _evidence_score(_significant_passages(col("scan"), distribution))
        calibration_data = scanned.select(evidence, "label", "weight").toArrow()
    return ToxicityModel(
        lexicon,
        distribution,
        *_fit_platt_scaling(
            *(column.to_numpy() for column in calibration_data.columns)
        ),
    )


def _find_segments(text: Column, lexicon: Lexicon) -> Column:
    """Return a struct with the text's token count and all its maximal-scoring segments."""

    def scan_batch(texts: Texts) -> pa.Array:
        tokens = Tokens.of(texts)
        scores = np.rint(
            (lexicon.log_odds(tokens.words) - DRIFT) * _SCORE_SCALE
        ).astype(np.int64)[tokens.which]
        prefix_sums = lengths_to_offsets(scores)
        positive_idx = np.flatnonzero(scores > 0)
        bounds = np.searchsorted(positive_idx, tokens.offsets)
        sums_before = prefix_sums[positive_idx].tolist()
        sums_after = prefix_sums[positive_idx + 1].tolist()
        per_text = [
            find_maximal_segments(sums_before[start:end], sums_after[start:end])
            for start, end in zip(bounds, bounds[1:])
        ]

        n_segments = np.array([len(segments) for segments in per_text])
        first_idx, last_idx, segment_scores = (
            np.array([row for segments in per_text for row in segments], np.int64)
            .reshape(-1, 3)
            .T
        )
        base_idx = np.repeat(bounds[:-1], n_segments)
        columns = [
            tokens.starts[positive_idx[base_idx + first_idx]],
            tokens.ends[positive_idx[base_idx + last_idx]],
            segment_scores / _SCORE_SCALE,
        ]
        segments = as_lists(
            lengths_to_offsets(n_segments),
            pa.StructArray.from_arrays(columns, ["start", "end", "score"]),
        )
        return pa.StructArray.from_arrays(
            [np.diff(tokens.offsets), segments], ["n_tokens", "segments"]
        )

    return map_text_batches(text, scan_batch, _SEGMENTS_SCHEMA)


def _significant_passages(scan: Column, distribution: ExtremeValueLaw) -> Column:
    def filter_segments(scan_result: Column) -> Column:
        segments = scan_result["segments"]
        n_tokens = scan_result["n_tokens"]
        with_surprise = transform(
            segments,
            lambda segment: segment.withField(
                "surprise", distribution.surprise(segment["score"], n_tokens)
            ),
        )
        return F.filter(
            with_surprise,
            lambda segment: segment["surprise"] >= -math.log(SIGNIFICANCE_THRESHOLD),
        )

    return evaluate_once(scan, filter_segments)


def _evidence_score(passages: Column) -> Column:
    return log1p(
        aggregate(passages, lit(0.0), lambda acc, passage: acc + passage["surprise"])
    )


def _add_folds_and_weights(sample: DataFrame) -> DataFrame:
    """Assign each document a ``fold``, and a ``weight`` that makes each near-duplicate group count about once.

    Without the weights, every rare word in a heavily duplicated toxic text would look toxic. Group size is
    estimated as the median document frequency of the text's smallest shingle hashes.
    """
    min_hashes = F.slice(shingle_hashes(col("text")), 1, _NEAR_DUPLICATE_PROBES)
    probes = materialize_narrow(
        sample.select("doc_id", explode(array_distinct(min_hashes)).alias("probe")),
        "probes",
    )
    with_counts = left_join_lookup(
        probes,
        col("probe"),
        materialize_narrow(probes.groupBy("probe").count(), "probe-counts"),
    )
    # Sums of powers of two are exact, so the model does not depend on row order.
    weight = F.pow(lit(2.0), -F.round(log2(median("count"))))
    fold = pmod(F.min("probe"), lit(N_FOLDS))
    return materialize_narrow(
        with_counts.groupBy("doc_id").agg(fold.alias("fold"), weight.alias("weight")),
        "families",
    )


def _fit_score_distribution(clean_scans: DataFrame) -> ExtremeValueLaw:
    """Fit the extreme-value distribution to the clean documents' segment scores at or above the median."""
    scores = clean_scans.select("weight", explode("scan.segments.score").alias("score"))
    threshold = scores.agg(median("score")).first()[0] or 0.0
    tail = scores.filter(col("score") >= threshold)
    n_above, excess = tail.agg(
        F.sum("weight"), F.sum(col("weight") * (col("score") - threshold))
    ).first()
    n_tokens = clean_scans.agg(F.sum(col("weight") * col("scan.n_tokens"))).first()[0]
    return ExtremeValueLaw.from_tail(
        threshold, n_above or 0.0, round(excess or 0.0, 6), n_tokens or 0.0
    )


def _fit_platt_scaling(
    evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept by Newton's method, using Platt's smoothed targets."""
    toxic_weight = weights @ labels
    clean_weight = weights @ (1 - labels)
    targets = np.where(
        labels, (toxic_weight + 1) / (toxic_weight + 2), 1 / (clean_weight + 2)
    )
    features = np.column_stack([evidence, np.ones(len(labels))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(features @ coefficients)
        hessian = features.T @ (features * (weights * probs * (1 - probs))[:, None])
        coefficients -= np.linalg.solve(
            hessian + 1e-6 * np.eye(2), features.T @ (weights * (probs - targets))
        )
    slope, intercept = coefficients.round(6).tolist()
    return slope, intercept
