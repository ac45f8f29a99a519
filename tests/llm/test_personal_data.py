"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest

from feedlake.llm.personal_data import (
    estimate_reliabilities,
    fit_span_model,
    with_personal_data,
)
from feedlake.llm.queries import personal_data_scan
from tests.llm.brute_force import format_spans, sha256
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, read_sample_rows
from tests.support import (
    get_query_plan,
    collect_records,
    get_sample_dir,
    collect_tuples,
)


def extract_digits(value: str) -> list[int]:
    return [int(c) for c in value if c.isdigit()]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


PII_VALIDATORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_search(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_VALIDATORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def untrained(no_docs):
    return fit_span_model(no_docs)


def scan(spark, model, texts: list[str]) -> list[list[dict]]:
    scanned_df = with_personal_data(make_documents(spark, texts), model)
    return [spans for _, spans in collect_tuples(scanned_df, "doc_id", "personal_data")]


def test_sample_scan_matches_reference_without_false_positives(spark):
    expected = []
    for row in read_sample_rows():
        spans = reference_search(row["text"])
        counts = (sum(span[0] == kind for span in spans) for kind in PII_VALIDATORS)
        card_candidates = re.finditer(r"\b[0-9]{16}\b", row["text"])
        card_spans = {
            ("card", *match.span()) for match in card_candidates if is_card(match[0])
        }
        all_spans = sorted(card_spans.union(spans), key=lambda span: span[1])
        expected.append(
            (
                row["doc_id"],
                *counts,
                sha256(format_spans(spans)),
                format_spans(all_spans),
            )
        )
    result_df = personal_data_scan(spark, get_sample_dir("sf0.01"))
    assert not re.search("Python|Arrow|Exchange", get_query_plan(result_df, "simple"))
    assert collect_tuples(result_df) == sorted(expected)


def test_certain_spans_match_reference_on_fuzzed_text(spark, untrained):
    fragments = [
        *"@.+- ()_a😀\n",
        "a@b.c",
        "0",
        "255",
        "256",
        "1.2.",
        "0003.4",
        "4111 1111 ",
        "1111",
    ]
    fragments += ["+1 555 010", "4111111111111111", "9" * 25]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3_000)]
    for text, spans in zip(texts, scan(spark, untrained, texts)):
        certain_spans = [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["certain"]
        ]
        assert certain_spans == reference_search(text)


def test_handles_long_repetitive_text_and_many_spans(spark, untrained):
    texts = [
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "a@b" + ".c" * 100_000,
        "é a@b.c" * 20_000,
    ]
    spans_per_doc = scan(spark, untrained, texts)
    assert [len(spans) for spans in spans_per_doc] == [0, 0, 1, 20_000]
    assert spans_per_doc[3][-1]["end"] == len(texts[3])


def test_votes_distinguish_pii_from_similar_non_pii(spark, untrained):
    cases = {
        "Her SSN is 123-45-6789.": [("ssn", "123-45-6789")],
        "Serial number 123-45-6789": [],
        "Call me on 2025550143": [("phone", "2025550143")],
        "It took 2025550143 steps": [],
        "Phone +1 (202) 555-0143": [("phone", "+1 (202) 555-0143")],
        "Paid by 4111111111111111 12 days ago": [("card", "4111111111111111")],
        "IBAN GB82 WEST 1234 5698 7654 32": [("iban", "GB82 WEST 1234 5698 7654 32")],
        "Code GB83 WEST 1234 5698 7654 32": [],
        "Dr. Jane Testperson, born 1970-01-02": [
            ("name", "Dr. Jane Testperson"),
            ("birthdate", "1970-01-02"),
        ],
        "The James Webb Space Telescope left on 2021-12-25": [],
        "He lives at 12 Example Street": [("address", "12 Example Street")],
        "Write to jo [at] example [dot] org": [("email", "jo [at] example [dot] org")],
    }
    for text, spans in zip(cases, scan(spark, untrained, list(cases))):
        assert [
            (span["kind"], text[span["start"] : span["end"]]) for span in spans
        ] == cases[text]


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.9, 0.8, 0.7, 0.65])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = true_labels * np.where(rng.random((50_000, 5)) < true_reliabilities, 1, -1)
    votes *= rng.integers(2, size=votes.shape)
    estimated = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(true_reliabilities, abs=0.02)


def test_classifier_generalizes_to_spans_without_votes(spark, untrained):
    corpus = [f"Call our hotline {2025550100 + n} today" for n in range(200)]
    texts_without_cue = ["Our hotline 3035550199 today"]
    assert scan(spark, untrained, texts_without_cue) == [[]]
    [[span]] = scan(
        spark, fit_span_model(make_documents(spark, corpus)), texts_without_cue
    )
    assert (span["kind"], span["start"], span["end"], span["certain"]) == (
        "phone",
        12,
        22,
        False,
    )


def test_edge_case_rows(odd_docs):
    rows = collect_records(with_personal_data(odd_docs, fit_span_model(odd_docs)))
    assert [(row["personal_data"], row["slot"]) for row in rows] == [
        ([], "mine")
    ] * len(EDGE_CASE_ROWS)


def test_empty_table(no_docs, untrained):
    assert with_personal_data(no_docs, untrained).isEmpty()
