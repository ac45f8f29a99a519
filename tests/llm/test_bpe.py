"""Test byte-pair encoding and decoding against the tokenizers library run on unchunked texts."""

import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlake.llm.bpe import EncodedChunk, Vocabulary, decode_token_ids, with_token_ids
from feedlake.llm.queries import (
    VOCABULARY_FILE,
    load_default_vocabulary,
    token_round_trip,
)
from tests.llm.brute_force import sha256
from tests.llm.corpus import EDGE_CASE_ROWS, random_text, read_sample_rows
from tests.support import (
    get_query_plan,
    collect_records,
    get_sample_dir,
    table,
    collect_tuples,
)

FRAGMENTS = [
    *("a", "ab", "the", "Σ", "İ", "日本", "😀", "1", "!", "'", "'s", "'ll", "ᄀ", "ᅡ"),
    *(" ", "\n", "\t ", " ", "\x1c", "́", "̖", "<|endoftext|>", "<|end", " word"),
    *(".", ",", "É", "ß", "ÿ", "×", " Q", " a"),
]
fragment_runs = st.tuples(
    st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 40, 127, 300])
)
texts = st.lists(fragment_runs, max_size=25).map(
    lambda runs: "".join(text * n for text, n in runs)
)


@pytest.fixture(scope="module", params=[VOCABULARY_FILE, "byte_bpe_50k.json"])
def vocabulary(request):
    return Vocabulary.from_file(Path(os.environ["TOKENIZER_DIR"], request.param))


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


@settings(max_examples=400)
@given(text=texts, split_fractions=st.lists(st.floats(0, 1), min_size=1, max_size=7))
@example(text="a" + "̖" * 2_000 + "́", split_fractions=[0.5])
@example(text="a" * 3_001, split_fractions=[0.25, 0.5, 0.75])
def test_concatenated_chunks_match_full_text_encoding(
    vocabulary, library, text, split_fractions
):
    offsets = [
        0,
        *sorted(int(fraction * len(text)) for fraction in split_fractions),
        len(text),
    ]
    chunks = [
        EncodedChunk(text[a:b], vocabulary.encode(text[a:b]))
        for a, b in pairwise(offsets)
    ]
    expected = library.encode(text, add_special_tokens=False).ids
    batch = pa.array(["sliced off", text, *(chunk.text for chunk in chunks)])[1:]
    assert vocabulary.encode_all(batch).to_pylist() == [
        expected,
        *(c.ids.tolist() for c in chunks),
    ]
    assert vocabulary.concatenate(chunks).ids.tolist() == expected


def test_mid_word_concatenation_reencodes_only_near_the_boundary(
    vocabulary, monkeypatch
):
    halves = [random_text(seed, 2_000).replace(" ", "") for seed in (1, 2)]
    encode, windows = vocabulary.encode, []
    chunks = [EncodedChunk(half, encode(half)) for half in halves]
    monkeypatch.setattr(
        vocabulary, "encode", lambda text: windows.append(text) or encode(text)
    )
    assert (
        vocabulary.concatenate(chunks).ids.tolist() == encode("".join(halves)).tolist()
    )
    assert max(map(len, windows)) <= 512


def test_sample_matches_reference_tokenizer(spark):
    tokenizer = Tokenizer.from_str(load_default_vocabulary().definition)
    expected = []
    for row in read_sample_rows():
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        digests = sha256(" ".join(map(str, ids))), sha256(tokenizer.decode(ids, False))
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_tuples(token_round_trip(spark, get_sample_dir("sf0.01"))) == sorted(
        expected
    )


def test_edge_case_rows_with_small_chunks(odd_docs, vocabulary, library):
    encoded_df = with_token_ids(odd_docs, vocabulary, piece_bytes=200, round_trip=True)
    rows = collect_records(
        encoded_df.withColumn("again", decode_token_ids(vocabulary, F.col("token_ids")))
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert (
            row["token_ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == row["again"] == library.decode(row["token_ids"], False)
        assert row["key"] == row["ids"] == "mine"
        assert library.decoder is None or row["decoded"] == (row["text"] or "")


def test_text_is_encoded_once_when_token_ids_are_reused(spark):
    plan = get_query_plan(token_round_trip(spark, get_sample_dir("sf0.01")), "simple")
    # One call encodes short texts, one encodes chunks of long texts, and one concatenates those.
    assert plan.count("encode_batch(") + plan.count("encode_all(") == 3


def test_decoding_skips_null_and_invalid_token_ids(spark, vocabulary, library):
    df = table(spark, "ids array<int>", [(None,), ([],), ([70, None, -1, 10**6, 71],)])
    decoded_df = df.select(decode_token_ids(vocabulary, F.col("ids")).alias("text"))
    assert collect_tuples(decoded_df) == [("",), ("",), (library.decode([70, 71]),)]


def test_empty_table(no_docs):
    assert with_token_ids(no_docs, load_default_vocabulary()).isEmpty()
