"""Word log-odds between toxic and clean documents, smoothed with Dirichlet priors.

A stem's toxic rate is shrunk towards the sample's base rate, and a word's towards that of its stem.
This limits the influence of rare words and still recognises unseen forms of a toxic stem.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    log,
    log1p,
    posexplode,
    substring,
    try_divide,
    when,
)

from textsignal.llm.texts import Texts, as_lists, map_text_batches, find_true_runs
from textsignal.operators.frames import materialize_narrow

STEM_LENGTH = 4
# The weight of each prior, as a pseudo-count of documents.
PRIOR_STRENGTH = 4.0
# Minimum log-likelihood ratio for a term to be significant. One in 30,000 terms reaches it by chance.
MIN_EVIDENCE = 8.0
MAX_TERMS = 200_000


@dataclass(frozen=True)
class Tokens:
    """The alphanumeric tokens in a batch of texts."""

    # Lowercased token ``i`` is ``words[which[i]]``, and text ``j`` has tokens ``offsets[j]:offsets[j + 1]``.
    words: pa.Array
    which: np.ndarray
    offsets: np.ndarray
    # Each token's span within its text, in code points.
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Tokens":
        """Tokenize a batch of texts."""
        code_points, byte_offsets = texts.characters()
        bounds = np.searchsorted(byte_offsets, texts.offsets)
        starts, ends = find_true_runs(
            np.strings.isalnum(code_points.view("<U1")), bounds
        )
        unique_tokens, inverse = texts.cut(
            byte_offsets[starts], byte_offsets[ends]
        ).distinct()
        lowercased = pc.utf8_lower(
            unique_tokens.to_arrow().cast(pa.string())
        ).dictionary_encode()
        offsets = np.searchsorted(starts, bounds)
        text_starts = np.repeat(bounds[:-1], np.diff(offsets))
        return cls(
            lowercased.dictionary,
            lowercased.indices.to_numpy()[inverse],
            offsets,
            starts - text_starts,
            ends - text_starts,
        )


@dataclass(frozen=True)
class Lexicon:
    """Lookup tables of ``term`` and ``log_odds`` for the words and stems associated with toxic documents."""

    words: pa.Table
    stems: pa.Table

    def log_odds(self, words: pa.Array) -> np.ndarray:
        """Return each word's log-odds, falling back to its stem's and then to zero."""

        def look_up(terms: pa.Array, table: pa.Table) -> pa.ChunkedArray:
            return table["log_odds"].take(pc.index_in(terms, table["term"]))

        stems = pc.utf8_slice_codeunits(words, 0, STEM_LENGTH)
        return pc.coalesce(
            look_up(words, self.words), look_up(stems, self.stems), 0.0
        ).to_numpy()


def fit_lexicons(
    sample_df: DataFrame, n_folds: int, max_terms: int = MAX_TERMS
) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by one fitted on all folds.

    ``sample_df`` has ``text``, ``label``, ``fold`` and ``weight``; a word is counted once per document.
    Counting is distributed. Significant terms are ranked by evidence, and the word and stem tables are
    each capped at an average of ``max_terms`` per lexicon.
    """
    fold = col("fold")
    word = explode(map_text_batches(col("text"), _distinct_words, "array<string>"))
    occurrences_df = sample_df.select("label", "fold", "weight", word.alias("term"))
    term_counts_df = occurrences_df.groupBy("term", "fold").agg(
        F.sum(col("weight") * col("label")).alias("toxic"),
        F.sum("weight").alias("total"),
    )
    # Element k of each array excludes fold k; the last element includes all folds.
    out_of_fold_sums = [
        array(
            *(
                F.sum(when(fold != held_out_fold, col(name)).otherwise(0.0))
                for held_out_fold in range(n_folds + 1)
            )
        )
        for name in ("toxic", "total")
    ]
    counts = (
        arrays_zip(*out_of_fold_sums)
        .cast("array<struct<toxic: double, total: double>>")
        .alias("counts")
    )
    term_counts_df = materialize_narrow(term_counts_df, "word-counts")
    global_counts = term_counts_df.agg(counts).first().counts
    base_rate = lit(
        [((row.toxic or 0) + 1) / ((row.total or 0) + 2) for row in global_counts]
    )[col("fold")]

    out_of_fold_df = (
        term_counts_df.groupBy("term")
        .agg(counts)
        .select("term", posexplode("counts").alias("fold", "counts"))
    )
    words_df = out_of_fold_df.select(
        "term", substring("term", 1, STEM_LENGTH).alias("stem"), "fold", "counts.*"
    )

    # As in a hierarchical Dirichlet process, repeated occurrences of a word add diminishing weight to its stem.
    damping = try_divide(PRIOR_STRENGTH * log1p(col("total") / PRIOR_STRENGTH), "total")
    stems_df = words_df.groupBy(col("stem").alias("term"), "fold").agg(
        *(
            F.round(F.sum(damping * col(name)), 6).alias(name)
            for name in ("toxic", "total")
        )
    )
    evidence = _log_likelihood_ratio(base_rate)
    stems_df = stems_df.withColumns(
        {"share": _smoothed_toxic_rate(base_rate), "evidence": evidence}
    )
    stems_df = materialize_narrow(
        stems_df.filter(col("evidence") >= MIN_EVIDENCE), "stems"
    )
    priors_df = stems_df.selectExpr(
        "term AS stem", "fold", "share AS stem_share", "evidence AS stem_evidence"
    )
    words_df = words_df.join(priors_df, ["stem", "fold"], "left")
    words_df = words_df.withColumns(
        {
            "share": _smoothed_toxic_rate(coalesce("stem_share", base_rate)),
            "evidence": greatest(evidence, "stem_evidence"),
        }
    )

    def collect_top_terms(terms_df: DataFrame) -> pa.Table:
        log_odds = F.round(_logit(col("share")) - _logit(base_rate), 6).alias(
            "log_odds"
        )
        ranked_df = terms_df.filter(col("evidence") >= MIN_EVIDENCE).orderBy(
            desc("evidence"), "term", "fold"
        )
        return (
            ranked_df.limit(max_terms * (n_folds + 1))
            .select("fold", "term", log_odds)
            .toArrow()
        )

    tables = collect_top_terms(words_df), collect_top_terms(stems_df)
    return [
        Lexicon(*(table.filter(pc.field("fold") == fold_index) for table in tables))
        for fold_index in range(n_folds + 1)
    ]


def _distinct_words(texts: Texts) -> pa.Array:
    tokens = Tokens.of(texts)
    n_words = max(1, len(tokens.words))
    text_word_keys = (
        np.repeat(np.arange(len(texts)), np.diff(tokens.offsets)) * n_words
        + tokens.which
    )
    text_indices, word_indices = np.divmod(
        pc.unique(text_word_keys).to_numpy(), n_words
    )
    return as_lists(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
        tokens.words.take(word_indices),
    )


def _smoothed_toxic_rate(prior: Column) -> Column:
    """Return the posterior mean of the toxic rate among documents containing a term."""
    return (col("toxic") + PRIOR_STRENGTH * prior) / (col("total") + PRIOR_STRENGTH)


def _log_likelihood_ratio(base_rate: Column) -> Column:
    """Return the log-likelihood ratio of a term's toxic rate against ``base_rate``, or zero if it is not higher."""
    toxic, total = col("toxic"), col("total")

    def weighted_log_ratio(observed: Column, expected: Column) -> Column:
        return when(
            observed > 0, observed * log(try_divide(observed, expected))
        ).otherwise(0.0)

    ratio = weighted_log_ratio(toxic, total * base_rate) + weighted_log_ratio(
        total - toxic, total * (1 - base_rate)
    )
    return when(toxic > total * base_rate, ratio).otherwise(0.0)


def _logit(probability: Column) -> Column:
    return log(probability) - log1p(-probability)
