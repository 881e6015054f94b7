"""Test text cleaning, emoticon tagging, tokenisation and feature hashing. All test texts are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import array, col, explode, lit

from tests import brute_force
from textsignal.functions import cleaning, emoticons, terms, trigrams, vectors

# Fragments that start, end or span matches of the cleaning rules.
TEXT_FRAGMENTS = [
    *"aZ9_.$#@:()'-é İΣ\t\n\x0b\x01 ̇٣",
    "rt",
    "RT",
    "..",
    "www.",
    "http://",
    "https://",
    " ",
]
TEXT_FRAGMENTS += ["\U0001d400", "\U00020000", "\U0001d7ce", "😢"]
tweet_batches = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
    min_size=60,
    max_size=120,
)
batch_settings = settings(
    max_examples=10, deadline=None, derandomize=True, database=None
)


def apply(spark, column_fn, texts):
    df = spark.range(1, numPartitions=1).select(
        explode(lit(texts).cast("array<string>")).alias("text")
    )
    return [
        row[0] for row in df.select(column_fn(col("text")).alias("result")).collect()
    ]


def assert_expected_outputs(spark, column_fn, expected):
    assert dict(zip(expected, apply(spark, column_fn, list(expected)))) == expected


def all_steps(text):
    return cleaning.apply_steps(text, cleaning.CLEANING_STEPS)


@pytest.mark.parametrize("cleaner", [cleaning.clean_text, all_steps])
def test_cleaner_on_known_texts(spark, cleaner):
    expected = {
        "RT @Bob: Loving #Spark... http://t.example/x :)": "USER_MENTION loving spark LINK",
        "mail bob@example.com": "mail bobUSER_MENTION",
        "see https://example.com/@bob now": "see LINK now",
        "awww.so cute": "aLINK cute",
        "don't pay $5 or us$5, 2day!": "dont pay or",
        "Good. v2.0 a_b _x": "good. v2.0 a_b",
        "Café élan": "caf lan",
        "so sad :( xD :D <3": "so sad xd d",
        "art RT #rt start": "art start",
        "rt rt rt go": "go",
        "ért rté": "rt rt",
        "\U0001d400rt \U00020000rt \U0001d7cert rt\U0001d400": "rt rt rt rt",
        "😢rt x": "x",
        "a.rt.b": "a b",
        "well-known,good": "wellknowngood",
        "wait..what": "wait what",
        "\ta\n b ": "a b",
        "123 !!!": "",
        "": "",
        None: None,
    }
    assert_expected_outputs(spark, cleaner, expected)


@batch_settings
@given(texts=tweet_batches)
def test_both_cleaners_match_python_reference(spark, texts):
    results = apply(
        spark, lambda text: array(cleaning.clean_text(text), all_steps(text)), texts
    )
    assert results == [[brute_force.clean(text)] * 2 for text in texts]


def test_cleaner_handles_long_repeated_sequences(spark):
    texts = [
        f"first {fragment * 200_000} last"
        for fragment in (" ", "a", ".", "a.", "\x01", "#", "$ ")
    ]
    expected = [brute_force.clean(text) for text in texts]
    assert apply(spark, cleaning.clean_text, texts) == expected
    assert apply(spark, all_steps, texts) == expected


def test_lowercase_uses_full_unicode_case_mapping(spark):
    assert_expected_outputs(
        spark, cleaning.lowercase, {"İ": "i̇", "ΟΔΟΣ ΣΑ": "οδος σα"}
    )


def test_hashtags(spark):
    expected = {
        "#Fun, #fun #a#b": ["fun", "ab"],
        "#@x #!!": ["USER_MENTION"],
        "http://x.example/#no @a#no": [],
    }
    assert_expected_outputs(spark, cleaning.hashtags, expected)


def test_emoticon_tags(spark):
    expected = {
        "a :) b : ) c :-) d (: e :')": "a EMO_POS b EMO_POS c EMO_POS d EMO_POS e EMO_POS",
        ":D xD X-D xd": "EMO_POS EMO_POS EMO_POS xd",
        "<3": "EMO_POS",
        ":*": "EMO_POS",
        ";-) ;D (;": "EMO_POS EMO_POS EMO_POS",
        "a :-( b ): c :'( d :,(": "a EMO_NEG b EMO_NEG c EMO_NEG d EMO_NEG",
        ":( :(": ":EMO_POS(",
        None: None,
    }
    assert_expected_outputs(spark, emoticons.tag_emoticons, expected)


def test_literal_tags_in_input_are_not_counted(spark):
    def count_positive(text):
        return emoticons.count_added_tags(
            text, emoticons.tag_emoticons(text), emoticons.POSITIVE_TAG
        )

    assert_expected_outputs(
        spark, count_positive, {"EMO_POS": 0, "EMO_:)POS :D EMO_POS": 2, "sad :(": 0}
    )


def test_cleaning_can_keep_emoticons(spark):
    expected = {
        "So GOOD:)see #Fun :-(": "so good EMO_POS see fun EMO_NEG",
        "EMO_POS typed": "emo_pos typed",
        "a\x01b\x02c <3": "abc EMO_POS",
        "http://x.example/axDb @m:)rt": "LINK EMO_POS b USER_MENTION EMO_POS",
        "": "",
    }
    assert_expected_outputs(spark, emoticons.clean_keeping_emoticons, expected)


def test_words_drops_only_trailing_empty_tokens(spark):
    expected = {
        "": [""],
        " ": [],
        " a": ["", "a"],
        "a  b": ["a", "", "b"],
        "a\tb c  ": ["a\tb", "c"],
        None: None,
    }
    assert_expected_outputs(spark, terms.words, expected)


def test_char_ngrams(spark):
    expected = {
        "": [],
        "a": ["a"],
        "ab": ["ab"],
        "ab cd": ["ab ", "b c", " cd"],
        "é😢\nx": ["é😢\n", "😢\nx"],
    }
    assert_expected_outputs(spark, terms.char_ngrams, expected)
    assert_expected_outputs(
        spark, lambda text: terms.char_ngrams(text, 2), {"abc": ["ab", "bc"]}
    )


def test_hash_buckets_of_known_terms(spark):
    expected = {
        "": 3372,
        "a": 3170,
        "ab": 6683,
        "abc": 7556,
        "good": 6168,
        "hello": 5048,
        "café": 1972,
    }
    assert_expected_outputs(
        spark, lambda term: terms.hash_bucket(term, 10_000), expected
    )
    assert {term: brute_force.term_hash(term) % 10_000 for term in expected} == expected


@batch_settings
@given(
    texts=st.lists(st.none() | st.text("ab \x00\x7f", max_size=9), min_size=1),
    width=st.sampled_from([7, 2_000]),
)
def test_arrow_counts_match_builtin_counts(spark, texts, width):
    def builtin_counts(text):
        return array(
            *(
                terms.hashed_counts(tokenise(text), width)
                for tokenise in (terms.char_ngrams, terms.words)
            )
        )

    def arrow_counts(text):
        return array(
            trigrams.trigram_vectors(text, width).counts(),
            vectors.word_vectors(text, width).counts(),
        )

    expected = [
        [None, None] if text is None else counts
        for text, counts in zip(texts, apply(spark, builtin_counts, texts))
    ]
    assert apply(spark, arrow_counts, texts) == expected


def test_trigram_counts_reject_uncleaned_text(spark):
    with pytest.raises(PythonException, match="cleaned text"):
        apply(spark, lambda text: trigrams.trigram_vectors(text, 10).counts(), ["café"])
