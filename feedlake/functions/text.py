"""Text cleaning, tokenisation, keyword and entity extraction, and topic classification."""

from collections.abc import Callable
from functools import reduce
from operator import or_
from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.binding import let
from feedlake.rules import DEFAULT_RULES, Rules

# In Java, an enumerated character class is a single table lookup; ranges are several times slower.
_ALPHANUMERIC = ascii_lowercase + digits
_TOKEN = f"[{_ALPHANUMERIC}]{{3,}}"
_NOISE = rf"[^{_ALPHANUMERIC} \t\n\x0B\f\r]"

# Matches a whole word: a capital followed by either two or more letters or one more capital.
# The lookbehind spans two code units because a letter may be a UTF-16 surrogate pair.
_ENTITY = r"[A-Z](?<![\p{L}\p{N}_]{1,2}.)(?:[A-Za-z]{2,}+|[A-Z])(?![\p{L}\p{N}_])"


def clean_text(text: Column) -> Column:
    """Lowercase, replace all but ASCII letters, digits and whitespace with spaces, and trim."""
    return F.trim(F.regexp_replace(F.lower(text), _NOISE, " "))


def full_text(*parts: Column) -> Column:
    """Concatenate text columns with spaces, skipping nulls."""
    return F.trim(F.concat_ws(" ", *parts))


def tokens(text: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Extract lowercase tokens of three or more ASCII letters or digits, excluding stop words."""
    words = F.regexp_extract_all(F.lower(text), F.lit(_TOKEN), 0)
    return F.filter(words, lambda word: ~word.isin(*rules.stop_words))


def token_counts(text: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return one ``(token, occurrences)`` struct per distinct token, sorted by token."""

    def build_token_count(token: Column, occurrences: Column) -> Column:
        return F.struct(token.alias("token"), occurrences.alias("occurrences"))

    return let(
        F.sort_array(tokens(text, rules)), lambda words: _runs(words, build_token_count)
    )


def keywords(text: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the most frequent tokens, breaking ties alphabetically; null if there are no tokens.

    Only the few repeated tokens are counted and ranked. The rest are appended in sorted order.
    """

    def rank_by_frequency(duplicates: Column) -> Column:
        runs = _runs(
            duplicates, lambda token, length: F.struct(-length, token.alias("token"))
        )
        return F.sort_array(runs)["token"]

    def select_top_tokens(words: Column) -> Column:
        duplicates = F.filter(
            words, lambda word, index: word == F.get(words, index - 1)
        )
        ranked = F.array_union(let(duplicates, rank_by_frequency), words)
        return F.when(F.size(words) > 0, F.slice(ranked, 1, rules.keywords_per_item))

    return let(F.sort_array(tokens(text, rules)), select_top_tokens)


def entities(title: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Extract the first distinct capitalised words and acronyms, in order; empty if none match."""
    matches = F.regexp_extract_all(F.coalesce(title, F.lit("")), F.lit(_ENTITY), 0)
    return F.slice(F.array_distinct(matches), 1, rules.entities_per_item)


def topic(title: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the first topic with a keyword substring in the lowercased title, or the default."""
    lower_title = F.lower(title)
    matches = [
        F.when(reduce(or_, map(lower_title.contains, words)), name)
        for name, words in rules.topics.items()
        if words
    ]
    return F.coalesce(*matches, F.lit(rules.default_topic))


def _runs(words: Column, encode_run: Callable[[Column, Column], Column]) -> Column:
    """Run-length encode a sorted array, applying ``encode_run(word, length)`` to each run.

    Counting happens within the row, so it needs no shuffle and is linear in the array length.
    """
    num_words = F.array_size(words)

    def is_boundary(index: Column) -> Column:
        return ~F.get(words, index).eqNullSafe(F.get(words, index - 1))

    def build_runs(boundaries: Column) -> Column:
        starts = F.array_remove(boundaries, num_words)
        return F.transform(
            starts, lambda start, i: encode_run(words[start], boundaries[i + 1] - start)
        )

    return let(F.filter(F.sequence(F.lit(0), num_words), is_boundary), build_runs)
