"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_sample_dir, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "bytes component component_id copies count draw group header high id ids kept key lang_pred"
    " language licenses n_links n_shingles n_words own personal_data plan rate result row score"
    " secrets size slot target term token_ids vector word"
).split()


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghij") -> str:
    """Generate a text of random five-letter words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from the texts, with sequential IDs starting at 0."""
    rows = [
        (i, text, "en", "web", text and len(text) or 0) for i, text in enumerate(texts)
    ]
    return table(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each of ``CONFLICTING_COLUMN_NAMES``, plus one with a dotted name."""
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "a.b"], F.lit("mine"))
    )


def read_sample_rows(
    table_name: str = "documents", scale: str = "sf0.01"
) -> list[dict]:
    """Read a table from the sample dataset as a list of dicts."""
    return pq.read_table(f"{get_sample_dir(scale)}/{table_name}.parquet").to_pylist()


EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (None, random_text(1, 40), "en", "web", 239),
    (1, None, "en", "web", None),
    (2, "", "en", "web", 0),
    (3, " \t\n ", None, None, 4),
    (4, random_text(1, 40), "en", None, 239),
    (5, random_text(2, 40), "en", "web", 239),
    (5, random_text(2, 40), "en", "web", 239),
    (6, random_text(2, 40), None, "books", None),
    (7, "12 345 ...", "en", "books", 10),
    (8, "𝒳 日本語 é\0😀", "ja", "", 9),
    (-(2**62), random_text(3, 60_000), "en", "books", 359_999),
    (2**62, "x" * 100_000, "en", "web", 100_000),
]
