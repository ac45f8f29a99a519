"""Distributed byte-pair encoding and decoding that match the ``tokenizers`` library exactly.

Long texts are recursively split at the midpoint, regardless of token boundaries, and the chunks are
encoded in parallel, then merged pairwise. Splitting can change nearby tokens, so a window around
each chunk boundary is re-encoded. The window doubles in size until its outer tokens exactly match
the existing tokens on both sides.
"""

import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from itertools import count, takewhile
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlake.llm.columns import (
    digest,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from feedlake.llm.merges import MergeTable, is_plain, to_utf8_buffer
from feedlake.llm.workers import apply_batch_udf, apply_sliced_udf
from feedlake.session import get_shuffle_partitions
from feedlake.skew import join_lookup

# Detects tokens that span words: if any do, encoding this text word by word gives different IDs.
_WORD_PROBE = (
    "It's  a Test, ÉTÉ Straße internationalisation. b.c ,\tof the\n\n"
    "  12345 spaces .   (é) é ́ 'll 你好 -- end "
)
_WORD_CACHE_SIZE = 300_000
_MAX_CACHED_WORD_CHARS = 64

_INITIAL_WINDOW_CHARS = 128
# Number of consecutive tokens a window must match on each side of a chunk boundary.
_MIN_MATCHING_TOKENS = 8


class EncodedChunk(NamedTuple):
    """A chunk of text and its token IDs when encoded independently."""

    text: str
    ids: np.ndarray


class Vocabulary:
    """A picklable tokenizer wrapper, sent to executors as its JSON definition.

    Truncation and padding are disabled and no special tokens are added. Special tokens already in
    the text are encoded as special tokens and preserved when decoding.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self._known_words: dict[str, bytes] = {}

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.definition,)

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a ``tokenizer.json``. The file only needs to exist on the submitting machine."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, text: str) -> np.ndarray:
        """Encode a single text as token IDs."""
        return np.frombuffer(self._packed_ids([text])[0], np.int32)

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts as lists of token IDs.

        If tokens cannot span words, each distinct word is encoded once. Plain words are encoded in
        bulk with the merge table; the rest use the library, and those results are cached.
        """
        if self._splits_words:
            return self._encode_by_word(texts.cast(pa.string()))
        return _unpack_token_ids(self._packed_ids(texts.to_pylist()))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token IDs, skipping out-of-vocabulary IDs."""
        flat_ids = ids.flatten().to_numpy()
        if self._tokenizer.decoder or flat_ids.max(initial=0) >= len(self._tokens):
            rows = (row.values.to_numpy().tolist() for row in ids)
            return pa.array(
                [self._tokenizer.decode(row, False) for row in rows], pa.string()
            )
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._tokens.take(flat_ids)), " "
        )

    def concatenate(self, chunks: Sequence[EncodedChunk]) -> EncodedChunk:
        """Merge consecutive chunks pairwise to produce the encoding of the full text."""
        if len(chunks) == 1:
            return chunks[0]
        midpoint = len(chunks) // 2
        left = self.concatenate(chunks[:midpoint])
        right = self.concatenate(chunks[midpoint:])
        window_chars = _INITIAL_WINDOW_CHARS
        while (ids := self._mend(left, right, window_chars)) is None:
            window_chars *= 2
        return EncodedChunk(left.text + right.text, ids)

    def _mend(
        self, left: EncodedChunk, right: EncodedChunk, window_chars: int
    ) -> np.ndarray | None:
        """Merge two chunks' IDs by re-encoding ``window_chars`` on each side of their boundary.

        Return None if the window is too small. The window's edges can also change tokens, so a side
        only matches when the same run of tokens appears in its chunk, in its half of the window
        encoded alone, and in the full window.
        """
        tail = left.text[-window_chars:]
        head = right.text[:window_chars]
        tail_ids = self.encode(tail)
        head_ids = self.encode(head)
        window_ids = self.encode(tail + head)
        prefix_len = _common_prefix_length(tail_ids, window_ids)
        suffix_len = _common_prefix_length(
            head_ids[::-1], window_ids[prefix_len:][::-1]
        )
        stale_left = len(tail_ids) - prefix_len
        stale_right = len(head_ids) - suffix_len
        sides = (
            (
                left,
                tail,
                _common_prefix_length(tail_ids[::-1], left.ids[::-1]) - stale_left,
            ),
            (right, head, _common_prefix_length(head_ids, right.ids) - stale_right),
        )
        for chunk, half_window, num_matching in sides:
            # Unicode normalisation can reorder combining marks across a run of any length.
            has_base_char = not all(map(unicodedata.combining, half_window))
            if len(half_window) < len(chunk.text) and not (
                has_base_char and num_matching >= _MIN_MATCHING_TOKENS
            ):
                return None
        left_ids = left.ids[: len(left.ids) - stale_left]
        boundary_ids = window_ids[prefix_len : len(window_ids) - suffix_len]
        return np.concatenate([left_ids, boundary_ids, right.ids[stale_right:]])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core per task, but the library defaults to a thread for every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token strings indexed by ID, up to the first unassigned ID."""
        tokens = map(self._tokenizer.id_to_token, count())
        return pa.array(
            list(takewhile(lambda token: token is not None, tokens)), pa.string()
        )

    @cached_property
    def _merges(self) -> MergeTable | None:
        model = json.loads(self.definition)["model"]
        normalizer = self._tokenizer.normalizer
        if not MergeTable.suits(model):
            return None
        lower_case = normalizer is not None and normalizer.normalize_str("A") == "a"
        keep_space = len(set(self._packed_ids(["a", " a"]))) == 2
        return MergeTable(model, lower_case, keep_space)

    @cached_property
    def _splits_words(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if (
            pre_tokenizer is None
            or len(pre_tokenizer.pre_tokenize_str("a b. . 1 1")) < 6
        ):
            return False
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = _WORD_PROBE + " ".join(token.content for token in added_tokens)
        return self._encode_by_word(pa.array([probe])).to_pylist() == [
            self.encode(probe).tolist()
        ]

    def _encode_by_word(self, texts: pa.StringArray) -> pa.ListArray:
        words, text_offsets = _split_into_words(texts)
        dict_encoded = pc.dictionary_encode(words)
        plain_mask = is_plain(dict_encoded.dictionary) & (self._merges is not None)
        parts = [
            self._remembered(dict_encoded.dictionary.filter(~plain_mask).to_pylist())
        ]
        if plain_mask.any():
            parts.append(
                self._merges.encode(dict_encoded.dictionary.filter(plain_mask))
            )
        positions = (
            np.where(
                plain_mask,
                len(parts[0]) + np.cumsum(plain_mask),
                np.cumsum(~plain_mask),
            )
            - 1
        )
        ids = pa.concat_arrays(parts).take(positions[dict_encoded.indices.to_numpy()])
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _remembered(self, words: list[str]) -> pa.ListArray:
        cache = self._known_words
        cache_misses = [word for word in words if word not in cache]
        cache.update(zip(cache_misses, self._packed_ids(cache_misses)))
        ids = _unpack_token_ids([cache[word] for word in words])
        for word in cache_misses:
            if len(word) > _MAX_CACHED_WORD_CHARS or len(cache) > _WORD_CACHE_SIZE:
                del cache[word]
        return ids

    def _packed_ids(self, texts: list[str]) -> list[bytes]:
        # The library's Encoding objects are large, so use small batches to limit memory usage.
        batches = (texts[start : start + 256] for start in range(0, len(texts), 256))
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return [
            array("i", encoded.ids).tobytes()
            for batch in batches
            for encoded in encode(batch)
        ]


def with_token_ids(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    piece_bytes: int = 32 * 2**10,
    round_trip: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``token_ids`` for each row's full text. Null or empty text gives an empty array.

    Texts up to ``piece_bytes`` are encoded without a shuffle. Longer texts are deduplicated and
    encoded in chunks of roughly that size. The result does not depend on ``piece_bytes``, and
    duplicate rows are preserved. ``id_column`` is only used to distribute copies of a long text
    across tasks and may contain nulls. With ``round_trip``, a ``decoded`` column is computed from
    the token IDs in the same pass, which avoids a second Python worker per task.
    """

    def apply_encoder(
        encode: Callable[[pa.Array], pa.ListArray], source: Column
    ) -> Column:
        def encode_batch(values: pa.Array) -> pa.StructArray:
            fields = {"token_ids": encode(values)}
            if round_trip:
                fields["decoded"] = vocabulary.decode(fields["token_ids"])
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return_type = "token_ids array<int>" + (
            ", decoded string" if round_trip else ""
        )
        return apply_sliced_udf(encode_batch, return_type, source)

    text = sanitize_text(text_column)
    is_long = (
        F.coalesce(F.octet_length(F.col(text_column).cast("string")), F.lit(0))
        > piece_bytes
    )
    short_df = with_struct_fields(
        docs_df.filter(~is_long), apply_encoder(vocabulary.encode_all, text)
    )

    def merge_chunks(rows: pa.ListArray) -> pa.ListArray:
        chunk_lists = (
            [EncodedChunk(c["text"].as_py(), c["ids"].values.to_numpy()) for c in r]
            for r in rows
        )
        return _unpack_token_ids(
            [vocabulary.concatenate(chunks).ids.tobytes() for chunks in chunk_lists]
        )

    join_key = unique_column_name(docs_df, "key")
    result_column = unique_column_name(docs_df, "ids")
    long_df = docs_df.filter(is_long).withColumn(join_key, digest(text))
    distinct_df = (
        long_df.select(join_key, text).toDF("key", "text").dropDuplicates(["key"])
    )
    chunks_df = _encode_chunks(distinct_df, vocabulary, piece_bytes)
    merged_df = chunks_df.select(
        "key", apply_encoder(merge_chunks, F.col("pieces"))
    ).toDF(join_key, result_column)
    long_df = with_struct_fields(
        join_lookup(long_df, merged_df, [join_key], [id_column], small=False),
        F.col(result_column),
    )
    return short_df.unionByName(long_df.drop(join_key, result_column))


def decode_token_ids(vocabulary: Vocabulary, ids: Column) -> Column:
    """Decode token ID arrays to text, treating null as empty and skipping unknown IDs."""

    def decode_batch(id_lists: pa.ListArray) -> pa.StringArray:
        flat_ids = id_lists.flatten()
        if (
            id_lists.null_count
            or flat_ids.null_count
            or (pc.min(flat_ids).as_py() or 0) < 0
        ):
            rows = [
                [i for i in row or () if i is not None and i >= 0]
                for row in id_lists.to_pylist()
            ]
            id_lists = pa.array(rows, id_lists.type)
        return vocabulary.decode(id_lists)

    return apply_batch_udf(decode_batch, "string", ids)


def _encode_chunks(
    texts_df: DataFrame, vocabulary: Vocabulary, piece_bytes: int
) -> DataFrame:
    """Split texts into chunks, encode them in parallel and collect them in order as ``pieces``."""

    def split_in_half(text: Column) -> Column:
        midpoint = F.shiftright(F.length(text), 1)
        return F.array(F.left(text, midpoint), F.substr(text, midpoint + 1))

    depth = F.ceil(F.log2(F.octet_length("text") / piece_bytes))
    chunks = F.aggregate(
        F.sequence(F.lit(1), depth),
        F.array("text"),
        lambda acc, _: F.flatten(F.transform(acc, split_in_half)),
    )
    ids = apply_sliced_udf(vocabulary.encode_all, "array<int>", F.col("text"))
    encoded_chunk = F.struct("place", "text", ids.alias("ids"))
    return (
        texts_df.select("key", F.posexplode(chunks).alias("place", "text"))
        .repartition(get_shuffle_partitions(texts_df.sparkSession), "key", "place")
        .select("key", encoded_chunk.alias("piece"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    )


def _split_into_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return a flat array of words and trailing punctuation, and each text's offset into it.

    Words include their leading space. A run of whitespace may be a single token, so a space only
    starts a word when it is adjacent to a visible ASCII character.
    """
    data, text_offsets = to_utf8_buffer(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[text_offsets] = True
    is_start[1:-2] |= (data[1:-1] == 0x20) & (
        is_visible[:-2] | is_visible[2:] & ~is_start[2:-1]
    )
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_start[1:-1] |= is_letter[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    word_offsets = np.flatnonzero(is_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, text_offsets)


def _unpack_token_ids(packed: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, packed)], dtype=np.int32) // 4
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), np.int32))


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length
