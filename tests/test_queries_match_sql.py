"""Tests that every query expressible in SQL returns the same rows as its DuckDB reference query."""

import pytest

from tests.comparison import assert_matches_sql
from textsignal.plans import (
    cleaning,
    cleaning_sql,
    cluster_analysis,
    cluster_analysis_sql,
    clustering,
    clustering_sql,
    features,
    features_sql,
    intake,
    intake_sql,
    rule_previews,
    rule_previews_sql,
    run_metrics,
    run_metrics_sql,
    scoring,
    scoring_sql,
    sentiment,
    sentiment_sql,
    vocabulary,
    vocabulary_sql,
)

QUERIES_AND_SQL = [
    (intake.infer_json_schema, intake_sql.JSON_FIELDS_BY_FILE),
    (intake.export_labeled_json, intake_sql.LABELLED_TEXTS),
    (intake.rejected_rows, intake_sql.ROW_VALIDATION_ERRORS),
    (intake.daily_intake_counts, intake_sql.DAILY_INTAKE),
    (intake.select_text, intake_sql.TEXTS),
    (intake.select_labeled, intake_sql.FIRST_LABELS_AND_TEXTS),
    (intake.valid_rows, intake_sql.VALID_TWEETS),
    (intake.labeled_output, intake_sql.LABELLED_TEXTS),
    (intake.row_count, intake_sql.VALID_TWEET_COUNT),
    (cleaning.clean_tweets, cleaning_sql.CLEANED_TWEETS),
    (cleaning.normalize_tweet_markup, cleaning_sql.NORMALIZED_MARKUP),
    (cleaning.tag_emoticons, cleaning_sql.TAGGED_EMOTICONS),
    (cleaning.clean_tweets_keep_emoticons, cleaning_sql.CLEANED_WITH_EMOTICONS),
    (cleaning.cleaning_rule_effects, cleaning_sql.RULE_EFFECTS),
    (rule_previews.lowercase, rule_previews_sql.LOWERCASED),
    (rule_previews.mask_mentions, rule_previews_sql.MASKED_MENTIONS),
    (rule_previews.mask_urls, rule_previews_sql.MASKED_LINKS),
    (rule_previews.unwrap_hashtags, rule_previews_sql.UNWRAPPED_HASHTAGS),
    (rule_previews.drop_retweet_marker, rule_previews_sql.WITHOUT_RETWEET_MARKERS),
    (rule_previews.collapse_dots, rule_previews_sql.COLLAPSED_DOTS),
    (rule_previews.normalize_whitespace, rule_previews_sql.NORMALIZED_WHITESPACE),
    (rule_previews.strip_punctuation, rule_previews_sql.WITHOUT_PUNCTUATION),
    (rule_previews.tag_positive_emoticons, rule_previews_sql.POSITIVE_TAGS),
    (rule_previews.tag_negative_emoticons, rule_previews_sql.NEGATIVE_TAGS),
    (rule_previews.filter_tokens, rule_previews_sql.WORD_LIKE_TOKENS),
    (rule_previews.join_tokens, rule_previews_sql.JOINED_TOKENS),
    (rule_previews.char_ngrams, rule_previews_sql.TRIGRAM_LISTS),
    (vocabulary.tokenize_corpus, vocabulary_sql.CORPUS_WORDS),
    (vocabulary.word_counts_by_label, vocabulary_sql.WORD_COUNTS_BY_LABEL),
    (vocabulary.trigram_frequencies, vocabulary_sql.TRIGRAM_FREQUENCIES),
    (vocabulary.hash_collision_profile, vocabulary_sql.HASH_COLLISIONS),
    (vocabulary.cross_corpus_coverage, vocabulary_sql.OUT_OF_VOCABULARY_STATS),
    (vocabulary.approx_frequent_words, vocabulary_sql.FREQUENT_WORDS),
    (features.hashed_word_counts, features_sql.HASHED_WORD_COUNTS),
    (features.hashed_trigram_counts, features_sql.TRIGRAM_VECTORS),
    (features.labeled_feature_table, features_sql.LABELLED_WORD_VECTORS),
    (clustering.assign_nearest_centre, clustering_sql.NEAREST_CENTRES),
    (clustering.upsert_cluster_labels, clustering_sql.LATEST_CLUSTER_LABELS),
    (cluster_analysis.cluster_profile, cluster_analysis_sql.CLUSTER_PROFILES),
    (cluster_analysis.daily_cluster_drift, cluster_analysis_sql.DAILY_DRIFT),
    (cluster_analysis.cluster_top_words, cluster_analysis_sql.OVER_REPRESENTED_WORDS),
    (cluster_analysis.cluster_exemplars, cluster_analysis_sql.EXEMPLARS),
    (cluster_analysis.cluster_label_alignment, cluster_analysis_sql.LABEL_ALIGNMENT),
    (
        cluster_analysis.cluster_label_agreement,
        cluster_analysis_sql.LABEL_AGREEMENT_SCORES,
    ),
    (scoring.predict_corpus_labels, scoring_sql.CORPUS_PREDICTIONS),
    (scoring.score_raw_tweets, scoring_sql.TWEET_PREDICTIONS),
    (scoring.explain_predictions, scoring_sql.EXPLAINED_PREDICTIONS),
    (scoring.stored_model_report, scoring_sql.MODEL_REPORTS),
    (scoring.probability_calibration, scoring_sql.CALIBRATION_BINS),
    (scoring.cross_corpus_alignment, scoring_sql.CLUSTERS_ALIGNED_WITH_CLASSES),
    (scoring.class_top_words, scoring_sql.INFLUENTIAL_WORDS),
    (scoring.roc_auc_by_class, scoring_sql.ROC_AUC_SCORES),
    (run_metrics.confusion_matrix, run_metrics_sql.CONFUSION_COUNTS),
    (run_metrics.classification_report, run_metrics_sql.CLASSIFICATION_REPORTS),
    (run_metrics.label_agreement, run_metrics_sql.LABEL_KAPPAS),
    (run_metrics.paired_run_comparison, run_metrics_sql.PAIRED_OUTCOMES),
    (run_metrics.accuracy_by_topic, run_metrics_sql.ACCURACY_BY_TOPIC),
    (run_metrics.accuracy, run_metrics_sql.ACCURACY),
    (run_metrics.distinct_labels, run_metrics_sql.TRUE_CLASSES),
    (run_metrics.precision_by_label, run_metrics_sql.PRECISION_BY_LABEL),
    (run_metrics.recall_by_label, run_metrics_sql.RECALL_BY_LABEL),
    (run_metrics.fpr_by_label, run_metrics_sql.FPR_BY_LABEL),
    (run_metrics.f1_by_label, run_metrics_sql.F1_BY_LABEL),
    (run_metrics.weighted_precision, run_metrics_sql.WEIGHTED_PRECISION),
    (run_metrics.weighted_recall, run_metrics_sql.WEIGHTED_RECALL),
    (run_metrics.weighted_f1, run_metrics_sql.WEIGHTED_F1),
    (run_metrics.weighted_fpr, run_metrics_sql.WEIGHTED_FPR),
    (sentiment.daily_topic_sentiment, sentiment_sql.DAILY_SENTIMENT_BY_TOPIC),
    (sentiment.hashtag_sentiment, sentiment_sql.SENTIMENT_BY_HASHTAG),
    (sentiment.author_sentiment, sentiment_sql.SENTIMENT_BY_AUTHOR),
    (sentiment.emoticon_class_crosstab, sentiment_sql.EMOTICONS_BY_CLASS),
    (sentiment.cluster_sentiment_mix, sentiment_sql.CLASSES_BY_CLUSTER),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERIES_AND_SQL,
    ids=[query.__name__ for query, _ in QUERIES_AND_SQL],
)
def test_query_matches_sql(spark, any_tables, query, sql):
    assert_matches_sql(query(spark, any_tables), sql, any_tables)
