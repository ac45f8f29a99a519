"""Tests for Spark text expressions against character-level Python reference implementations."""

import string
import unicodedata
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlake.errors import ConfigurationError
from feedlake.functions import text
from feedlake.rules import STOP_WORDS, TOPIC_KEYWORDS, Rules
from tests.awkward import WORDS
from tests.support import collect_records, table

FRAGMENTS = st.sampled_from([*WORDS, *" " * 20, *"-_.,'²Ⅷ"])
TEXTS = st.lists(st.lists(FRAGMENTS, max_size=60).map("".join), min_size=30)


def apply_to_texts(spark, function, texts, *args):
    texts_df = table(spark, "text string", [(value,) for value in texts])
    result_df = texts_df.select(function(F.col("text"), *args).alias("result"))
    return [row["result"] for row in collect_records(result_df)]


def cleaned(value):
    allowed_chars = string.ascii_lowercase + string.digits + string.whitespace
    return "".join(
        char if char in allowed_chars else " " for char in value.lower()
    ).strip(" ")


def expected_token_counts(value):
    return Counter(
        w for w in cleaned(value).split() if len(w) >= 3 and w not in STOP_WORDS
    )


def ranked(value):
    counts = expected_token_counts(value)
    return sorted(counts, key=lambda word: (-counts[word], word))[:10] or None


def named(value):
    char_groups = groupby(
        value, lambda char: char == "_" or unicodedata.category(char)[0] in "LN"
    )
    words = ["".join(chars) for is_word, chars in char_groups if is_word]
    capitalised = [w for w in words if w.isascii() and w.isalpha() and w[0].isupper()]
    return list(dict.fromkeys(w for w in capitalised if len(w) > 2 or w[1:].isupper()))[
        :10
    ]


def topic_of(value):
    matched_topics = [
        name
        for name, keywords in TOPIC_KEYWORDS.items()
        for w in keywords
        if w in value.lower()
    ]
    return [*matched_topics, "other"][0]


def occurrences(value):
    return [
        {"token": word, "occurrences": n}
        for word, n in sorted(expected_token_counts(value).items())
    ]


@pytest.mark.parametrize(
    "function, expected",
    [
        (text.clean_text, cleaned),
        (text.token_counts, occurrences),
        (text.keywords, ranked),
        (text.entities, named),
        (text.topic, topic_of),
    ],
)
@given(texts=TEXTS)
def test_expression_matches_python_reference(spark, function, expected, texts):
    assert apply_to_texts(spark, function, texts) == list(map(expected, texts))


def test_handles_null_and_empty_text(spark):
    assert apply_to_texts(spark, text.clean_text, [None, "?"]) == [None, ""]
    assert apply_to_texts(spark, text.full_text, [None]) == [""]
    assert apply_to_texts(spark, text.keywords, [None, "", "It is on the"]) == [
        None,
        None,
        None,
    ]
    assert apply_to_texts(spark, text.entities, [None, ""]) == [[], []]
    assert apply_to_texts(spark, text.topic, [None]) == ["other"]


def test_entities_are_whole_words(spark):
    titles = [
        "NASA's Artemis-II: The US and NASA go to Io",
        "Café éESA X_AB JWST2 𝒜Star 🚀SpaceX",
    ]
    entities = apply_to_texts(spark, text.entities, titles)
    assert entities == [["NASA", "Artemis", "II", "The", "US"], ["SpaceX"]]


def test_limits_entities_and_keywords_to_ten_after_deduplication(spark):
    words = [f"Word{letter}" for letter in "lkjihgfedcba"]
    title = " ".join(word for word in words for _ in range(2))
    assert apply_to_texts(spark, text.entities, [title]) == [words[:10]]
    assert apply_to_texts(spark, text.keywords, [title]) == [
        sorted(map(str.lower, words))[:10]
    ]


def test_keyword_extraction_does_not_truncate_long_text(spark):
    long_text = " ".join(f"word{number}" for number in range(200_000)) + " last last"
    assert apply_to_texts(spark, text.keywords, [long_text]) == [ranked(long_text)]


def test_topic_uses_first_rule_with_substring_match(spark):
    titles = [
        "Contract for a Moon rocket",
        "Tripod",
        "A flaw",
        "Lift-off",
        "James  Webb",
    ]
    assert apply_to_texts(spark, text.topic, titles) == [
        "launch",
        "business",
        "policy",
        "other",
        "other",
    ]


def test_custom_rules_override_defaults(spark):
    rules = Rules.from_json(
        '{"topics": {"crewed": ["crew"], "unused": []}, "default_topic": "misc",'
        ' "stop_words": [], "keywords_per_item": 1}'
    )
    assert apply_to_texts(spark, text.topic, ["Crew rocket", "Rocket"], rules) == [
        "crewed",
        "misc",
    ]
    assert apply_to_texts(spark, text.keywords, ["the crew, the rocket"], rules) == [
        ["the"]
    ]


@pytest.mark.parametrize(
    "document",
    [
        "{",
        "[]",
        '{"topcs": {}}',
        '{"topics": {"a": "crew"}}',
        '{"stop_words": ["The"]}',
    ],
)
def test_rejects_invalid_rules(document):
    with pytest.raises(ConfigurationError):
        Rules.from_json(document)
