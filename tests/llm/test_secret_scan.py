"""Tests for secret scanning against a reference regex search. All credentials are fake."""

import base64
import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlake.llm.queries import secret_scan
from feedlake.llm.secret_rules import BASE58, BASE62, GENERIC_RULES, has_bech32_check
from feedlake.llm.secret_scan import SecretScanner, redact_secrets, with_secrets
from tests.llm.brute_force import format_spans, sha256
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, read_sample_rows
from tests.support import get_sample_dir, collect_tuples

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "toKen",
        "AKIA",
        "akia",
        "Q7" * 8,
    ),
    *(
        "=",
        ":",
        " ",
        '"',
        "'",
        "abc",
        "deadbeef",
        "0123456789ab",
        "😀",
        "İ",
        "\n",
        "\0",
    ),
]


def reference_search(text: str) -> list[tuple[str, int, int]]:
    matches = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if m[2][5:]
    ]
    matches += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]{16,}", text)
    ]
    matches += [
        (m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]{24,}", text)
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def encode_base_n(number: int, alphabet: str, width: int) -> str:
    base = len(alphabet)
    return "".join(
        alphabet[number // base**place % base] for place in reversed(range(width))
    )


def make_checksummed_token(prefix: str) -> str:
    payload = "MadeUpForTheTest" + "X" * 14
    return prefix + payload + encode_base_n(zlib.crc32(payload.encode()), BASE62, 6)


def make_wallet_key() -> str:
    payload = bytes.fromhex("0488ade4") + bytes(73) + b"\1"
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(payload + checksum, "big"), BASE58, 111)


@settings(max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_prefilter_has_no_false_negatives(text):
    assert SecretScanner(GENERIC_RULES).spans(text) == reference_search(text)


def test_sample_scan_matches_reference(spark):
    expected = []
    for row in read_sample_rows():
        spans = reference_search(row["text"])
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (row["doc_id"], *counts, sha256(format_spans(spans)), format_spans(spans))
        )
    assert any(row[-1] for row in expected)
    assert collect_tuples(secret_scan(spark, get_sample_dir("sf0.01"))) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("github", make_checksummed_token("ghp_")),
        ("npm", make_checksummed_token("npm_")),
        ("wallet", make_wallet_key()),
    ],
    ids=["github", "npm", "wallet"],
)
def test_single_character_change_fails_checksum(kind, secret):
    assert SecretScanner().spans(f"é {secret}.") == [(kind, 2, 2 + len(secret))]
    assert SecretScanner().spans(f"é {secret[:20]}z{secret[21:]}.") == []


@pytest.mark.parametrize(("text", "valid"), [("A12UEL5L", True), ("A12UEL5M", False)])
def test_bech32_checksum(text, valid):
    assert has_bech32_check(re.match(".*", text)) == valid


@pytest.mark.parametrize(
    ("header", "kinds"), [(b'{"alg":"HS256"}', ["jwt"]), (b'{"al', [])]
)
def test_jwt_detection_requires_valid_header(header, kinds):
    token = base64.urlsafe_b64encode(header).decode().rstrip("=") + ".e30." + "x" * 20
    assert [kind for kind, _, _ in SecretScanner().spans(token)] == kinds


def test_redaction_merges_overlapping_spans(spark):
    texts = [f"é token={'ab' * 20}!", "token=short", "x " * 100_000 + "f" * 100_000]
    assert collect_tuples(
        redact_secrets(make_documents(spark, texts)), "doc_id", "text"
    ) == [
        (0, "é [REDACTED]!"),
        (1, "token=short"),
        (2, "x " * 100_000 + "[REDACTED]"),
    ]


def test_edge_case_rows(odd_docs):
    assert collect_tuples(with_secrets(odd_docs), "secrets") == [([],)] * len(
        EDGE_CASE_ROWS
    )
    assert collect_tuples(redact_secrets(odd_docs), "doc_id", "text") == collect_tuples(
        odd_docs, "doc_id", "text"
    )


def test_empty_table(no_docs):
    assert with_secrets(no_docs).isEmpty()


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\\n", "\n    "])
@pytest.mark.parametrize(
    ("label", "headers"),
    [
        ("PRIVATE KEY", []),
        (
            "RSA PRIVATE KEY",
            ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0011AABB", ""],
        ),
        ("PGP PRIVATE KEY BLOCK", ["Comment: Nobody <nobody@example.org>", ""]),
    ],
)
def test_redacts_private_key_with_headers_and_escaped_newlines(
    label, headers, line_end
):
    # This is a fake key for testing.
    body = ["Tm90QUtleQ" * 6] * 3
    lines = [f"-----BEGIN {label}-----", *headers, *body, f"-----END {label}-----"]
    scanner = SecretScanner()
    assert scanner.redact(f'key: "{line_end.join(lines)}"') == 'key: "[REDACTED]"'
    assert not scanner.spans(
        f"A key starts with {lines[0]}, as you know, and ends in {lines[-1]}"
    )
