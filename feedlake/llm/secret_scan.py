"""Detect and redact credentials in text.

An Aho-Corasick automaton finds the keywords of all rules in a single pass. Each rule's regex is
tried only at those offsets, and a match is reported only if any embedded checksum is valid.
"""

import re
from collections.abc import Iterator, Sequence
from functools import cached_property

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.binding import with_column_no_pushdown
from feedlake.llm.columns import sanitize_text
from feedlake.llm.secret_rules import DEFAULT_RULES, Rule
from feedlake.llm.workers import apply_row_udf

REDACTED = "[REDACTED]"


class SecretScanner:
    """Applies secret detection rules to one text at a time."""

    def __init__(self, rules: Sequence[Rule] = DEFAULT_RULES):
        self.rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._runs = [
            (
                rule_id,
                bytes(chr(byte) in rule.run[0] for byte in range(256)),
                b"\1" * rule.run[1],
            )
            for rule_id, rule in enumerate(rules)
            if rule.run
        ]

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return ``(kind, start, end)`` for each secret, sorted by start and then rule order."""
        secrets = []
        resume_at = [0] * len(self.rules)
        for start, rule_id in sorted(self._hits(text)):
            if start >= resume_at[rule_id] and (
                match := self._patterns[rule_id].match(text, start)
            ):
                resume_at[rule_id] = match.end()
                if self.rules[rule_id].valid(match):
                    secrets.append((self.rules[rule_id].kind, start, match.end()))
        return secrets

    def redact(self, text: str) -> str:
        """Replace each secret with ``REDACTED``, merging overlapping spans."""
        parts, last_end = [], 0
        for _, start, end in self.spans(text):
            if start >= last_end:
                parts += [text[last_end:start], REDACTED]
            last_end = max(last_end, end)
        return "".join(parts) + text[last_end:]

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start offset and rule index of each candidate match.

        The text is encoded as one byte per character to preserve offsets.
        """
        ascii_bytes = text.encode("ascii", "replace")
        if len(self._keywords):
            for end_index, (length, rule_ids) in self._keywords.iter(
                ascii_bytes.lower().decode()
            ):
                yield from ((end_index + 1 - length, rule_id) for rule_id in rule_ids)
        for rule_id, translation_table, min_run in self._runs:
            mask = ascii_bytes.translate(translation_table) + b"\0"
            start = mask.find(min_run)
            while start >= 0:
                yield start, rule_id
                start = mask.find(min_run, mask.index(0, start))

    @cached_property
    def _keywords(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for rule_id, rule in enumerate(self.rules):
            for keyword in map(str.lower, rule.keywords):
                _, rule_ids = automaton.get(keyword, (0, ()))
                automaton.add_word(keyword, (len(keyword), (*rule_ids, rule_id)))
        automaton.make_automaton()
        return automaton


def with_secrets(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text_column: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each detected secret.

    Offsets are zero-based code point positions in the full text, with exclusive ends. Spans of the
    same kind are the leftmost non-overlapping matches. Different kinds may overlap, and ties on
    start are broken by rule order. Null or empty text yields no spans. Rows are scanned
    independently, so no shuffle is needed.
    """
    spans = apply_row_udf(
        SecretScanner(rules).spans,
        "array<struct<kind: string, start: int, end: int>>",
        sanitize_text(text_column),
    )
    return with_column_no_pushdown(docs, "secrets", spans)


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text_column: str = "text"
) -> DataFrame:
    """Replace spans found by ``with_secrets`` with ``REDACTED``, keeping other text and nulls."""
    redacted = apply_row_udf(
        SecretScanner(rules).redact, "string", sanitize_text(text_column)
    )
    return docs.withColumn(
        text_column, F.when(F.col(text_column).isNotNull(), redacted)
    )
