"""Test license detection against a brute-force phrase search and on reworded notices."""

import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlake.errors import ConfigurationError
from feedlake.llm.license_templates import FAMILY_NAMES, NOTICES, Template
from feedlake.llm.licenses import LicenseIndex, build_license_index, with_licenses
from feedlake.llm.queries import license_scan
from tests.llm.corpus import make_documents, random_text, read_sample_rows
from tests.support import collect_records, get_sample_dir, collect_tuples

PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}
FRAGMENTS = [
    "CC",
    "by",
    "MIT",
    "License",
    "apache",
    "gnu general\npublic",
    *"-_.é1",
    *" " * 4,
]


def reference_search(text: str) -> tuple[int, list[tuple[int, str]]]:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    matches = [
        (pos, label)
        for label, phrase in zip(PHRASES, map(str.split, PHRASES.values()))
        for pos in range(len(words))
        if words[pos : pos + len(phrase)] == phrase
    ]
    return len(words), sorted(matches)


def detect_license_scores(text: str) -> dict[str, float]:
    _, matches = LicenseIndex(NOTICES, defaultdict(lambda: 1.0)).scan(text)
    return {label: score for _, _, label, score in matches}


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), st.randoms())
def test_index_finds_all_license_names_regardless_of_word_weights(text, rng):
    index = LicenseIndex(FAMILY_NAMES, defaultdict(lambda: 0.1 + rng.random()))
    word_count, matches = index.scan(text)
    assert (
        word_count,
        [(pos, label) for pos, _, label, _ in matches],
    ) == reference_search(text)


def test_sample_matches_reference_search(spark):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows()}
    rows = collect_records(license_scan(spark, get_sample_dir("sf0.01")))
    assert len(rows) == len(texts) and any("cc-by-nc" in row["labels"] for row in rows)
    for row in rows:
        word_count, matches = reference_search(texts[row["doc_id"]])
        positions = [pos for pos, _ in matches]
        labels = {label for _, label in matches}
        assert (row["n_words"], row["n_base"]) == (word_count, len(matches))
        assert [row["first_word"], row["last_word"]] == (
            positions[:1] + positions[-1:] or [None, None]
        )
        assert row["base_labels"] == ",".join(sorted(labels))
        assert labels <= set(row["labels"].split(","))
        assert (0 < row["score"] <= 1) == bool(row["labels"])


@pytest.mark.parametrize("notice", NOTICES, ids=lambda notice: notice.label)
def test_detects_notice_in_block_comment_of_long_file(notice):
    comment = re.sub(r"(.{50,}?) ", r"\1\n * ", notice.text.upper())
    assert detect_license_scores(
        f"{random_text(1, 5_000)} /* {comment} */ {random_text(2, 50)}"
    ) == {notice.label: 1.0}


def test_rewording_lowers_score_and_altered_key_phrase_prevents_match():
    text = NOTICES[0].text
    assert (
        0.7
        <= detect_license_scores(text.replace("any person", "each and every party"))[
            "mit"
        ]
        < 1
    )
    assert (
        detect_license_scores(text.replace("without restriction", "with restriction"))
        == {}
    )
    assert (
        detect_license_scores(
            text.replace("without restr", random_text(1, 30) + " without restr")
        )
        == {}
    )


def test_anchor_is_template_word_with_lowest_corpus_frequency(spark):
    templates = [Template("mit", "MIT License")]
    assert list(
        build_license_index(make_documents(spark, ["mit dem"]), templates).by_anchor
    ) == [b"license"]
    assert list(
        build_license_index(make_documents(spark, ["a license"]), templates).by_anchor
    ) == [b"mit"]


def test_rejects_key_phrase_missing_from_template():
    with pytest.raises(ConfigurationError):
        LicenseIndex([Template("x", "some words", ("other",))], defaultdict(float))


def test_edge_case_rows(odd_docs):
    scanned_df = with_licenses(odd_docs, build_license_index(odd_docs))
    word_counts = [0, 0, 0, 0, 1, 2, 4, 40, 40, 40, 40, 40, 60_000]
    assert collect_tuples(scanned_df, "n_words", "licenses", "result") == [
        (n, [], "mine") for n in word_counts
    ]


def test_empty_table(no_docs):
    assert with_licenses(no_docs, build_license_index(no_docs)).isEmpty()
