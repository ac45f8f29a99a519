"""Detect licence names and notices using a positional index of their rarest words.

Each template is indexed by the words with the highest inverse document frequency (IDF) in the
corpus, along with their offsets. Its anchor is its rarest required word, and texts without any
anchor are skipped. Each anchor occurrence gives a candidate start position. The other postings are
intersected with the text relative to that position, and the key phrases must match exactly.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.errors import ConfigurationError
from feedlake.llm.columns import sanitize_text, with_struct_fields
from feedlake.llm.license_templates import DEFAULT_TEMPLATES, Template
from feedlake.llm.workers import apply_row_udf

# Score for a name-only match, which may be just a mention. Notices are scored by coverage.
NAME_SCORE = 0.5

_POSTINGS_PER_TEMPLATE = 16
_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def words_of(text: str) -> list[bytes]:
    """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.encode().translate(_WORD_BYTES).split()


class IndexedTemplate:
    """A template with its postings: the offset, word and IDF of each of its rarest words."""

    def __init__(self, number: int, template: Template, idf: Mapping[bytes, float]):
        self.number, self.label = number, template.label
        self.is_name = not template.key_phrases
        words = words_of(template.text)
        # Position tolerance, to allow for words inserted into or omitted from a notice.
        self.slack = 0 if self.is_name else 2 + len(words) // 6
        self.phrases = []
        for phrase in map(words_of, template.key_phrases or [template.text]):
            offset = _find_phrase(words, phrase, 0, len(words))
            if offset is None or not phrase:
                raise ConfigurationError(
                    f"a key phrase of {template.label} is not in its text"
                )
            self.phrases.append((offset, phrase))
        by_rarity = sorted(range(len(words)), key=lambda offset: -idf[words[offset]])
        self.postings = [
            (i, words[i], idf[words[i]]) for i in by_rarity[:_POSTINGS_PER_TEMPLATE]
        ]
        required = {
            offset + i for offset, phrase in self.phrases for i in range(len(phrase))
        }
        self.anchor_offset = next(offset for offset in by_rarity if offset in required)
        self.anchor = words[self.anchor_offset]

    def coverage(self, positions: Mapping[bytes, list[int]], start: int) -> float:
        """Return the IDF-weighted fraction of postings found near their offsets from ``start``."""

        def has_match(offset: int, word: bytes) -> bool:
            hits = positions.get(word, ())
            nearest = bisect_left(hits, start + offset - self.slack)
            return nearest < len(hits) and hits[nearest] <= start + offset + self.slack

        matched_idf = sum(
            idf for offset, word, idf in self.postings if has_match(offset, word)
        )
        return matched_idf / sum(idf for _, _, idf in self.postings)

    def has_key_phrases(self, words: list[bytes], start: int) -> bool:
        """Return whether every key phrase has an exact match near its expected position."""
        expected = ((start + offset, phrase) for offset, phrase in self.phrases)
        return all(
            _find_phrase(words, phrase, pos - self.slack, pos + self.slack) is not None
            for pos, phrase in expected
        )


class LicenseIndex:
    """Templates indexed by anchor word. A notice must reach ``min_coverage`` to match."""

    def __init__(
        self,
        templates: Sequence[Template],
        idf: Mapping[bytes, float],
        min_coverage: float = 0.7,
    ):
        self.min_coverage = min_coverage
        self.by_anchor: dict[bytes, list[IndexedTemplate]] = {}
        for number, template in enumerate(templates):
            indexed = IndexedTemplate(number, template, idf)
            self.by_anchor.setdefault(indexed.anchor, []).append(indexed)

    def scan(self, text: str) -> tuple[int, list[tuple[int, int, str, float]]]:
        """Return the word count and the matches as (start, template number, label, score)."""
        words = words_of(text)
        candidates = [
            t for word in self.by_anchor.keys() & words for t in self.by_anchor[word]
        ]
        if not candidates:
            return len(words), []
        search_words = {word for t in candidates for _, word, _ in t.postings}
        search_words.update(template.anchor for template in candidates)
        positions = defaultdict(list)
        for pos, word in enumerate(words):
            if word in search_words:
                positions[word].append(pos)
        return len(words), sorted(
            m for t in candidates for m in self._matches(t, words, positions)
        )

    def _matches(
        self,
        template: IndexedTemplate,
        words: list[bytes],
        positions: Mapping[bytes, list[int]],
    ) -> Iterator[tuple[int, int, str, float]]:
        next_allowed_pos = 0
        for pos in positions[template.anchor]:
            start = pos - template.anchor_offset
            coverage = (
                template.coverage(positions, start) if pos >= next_allowed_pos else 0
            )
            if coverage >= self.min_coverage and template.has_key_phrases(words, start):
                next_allowed_pos = pos + 2 * template.slack + 1
                score = NAME_SCORE if template.is_name else coverage
                yield max(start, 0), template.number, template.label, score


def build_license_index(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    text_column: str = "text",
) -> LicenseIndex:
    """Build the template index, computing IDF over all rows, including duplicates.

    The driver collects only one count per template word. Empty input gives all words the same IDF.
    """
    vocabulary = frozenset(
        word for template in templates for word in words_of(template.text)
    )
    doc_words = apply_row_udf(
        lambda text: list(vocabulary.intersection(words_of(text))),
        "array<string>",
        sanitize_text(text_column),
    )
    counts = dict(
        docs.select(F.explode(doc_words).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    num_docs = docs.count()
    idf = {
        word: log((num_docs + 1) / (counts.get(word.decode(), 0) + 0.5))
        for word in vocabulary
    }
    return LicenseIndex(templates, idf)


def with_licenses(
    docs: DataFrame, index: LicenseIndex, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all matches in the row's full text.

    Each match has a zero-based ``first_word`` position, a ``template`` index, a ``label`` and a
    ``score`` from 0 to 1. Matches may overlap and are sorted by position, then by template. A null
    or empty text has no words and no matches. Rows are scanned independently, so no shuffle is
    needed.
    """
    match_type = "struct<first_word: long, template: int, label: string, score: double>"
    scanned = apply_row_udf(
        index.scan,
        f"n_words long, licenses array<{match_type}>",
        sanitize_text(text_column),
    )
    return with_struct_fields(docs, scanned)


def _find_phrase(
    words: list[bytes], phrase: list[bytes], min_pos: int, max_pos: int
) -> int | None:
    positions = range(max(min_pos, 0), max_pos + 1)
    return next((i for i in positions if words[i : i + len(phrase)] == phrase), None)
