"""Vectorized byte-level BPE encoding for batches of plain words."""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# A space plus a short run of Latin letters: one pre-token, which normalisation can only lowercase.
_PLAIN_WORD = r"^ [A-Za-zÀ-ÖØ-öø-ÿ]{1,48}$"

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_SYMBOLS = [
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
]


def is_plain(words: pa.StringArray) -> np.ndarray:
    """Return a boolean mask of the words that a ``MergeTable`` can encode."""
    return pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(zero_copy_only=False)


def to_utf8_buffer(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets (each text's start, then the total size)."""
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class MergeTable:
    """Ranked BPE merges from the ``model`` section of a tokenizer definition."""

    def __init__(self, model: Mapping, lowercase: bool, keep_space: bool):
        self.lower_case = lowercase
        self.keep_space = keep_space
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs]
        )
        self._merged = np.array([vocab[left + right] for left, right in pairs])
        self._inner = np.array([vocab[symbol] for symbol in _BYTE_SYMBOLS])
        self._final = np.array([vocab[symbol + suffix] for symbol in _BYTE_SYMBOLS])

    @staticmethod
    def suits(model: Mapping) -> bool:
        """Return whether the model is byte-level BPE whose output depends only on its merges."""
        unsupported_options = ("dropout", "ignore_merges", "continuing_subword_prefix")
        if model.get("type") != "BPE" or any(map(model.get, unsupported_options)):
            return False
        suffixes = ("", model.get("end_of_word_suffix") or "")
        return all(
            char + suffix in model["vocab"]
            for char in _BYTE_SYMBOLS
            for suffix in suffixes
        )

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        """Encode plain words as token ids, applying each word's best-ranked merge per iteration."""
        words = pc.utf8_lower(words) if self.lower_case else words
        data, bounds = to_utf8_buffer(
            words if self.keep_space else pc.ascii_ltrim(words, " ")
        )
        tokens = self._inner[data]
        lengths = np.diff(bounds)
        word_ids = np.arange(len(words))
        tokens[bounds[1:] - 1] = self._final[data[bounds[1:] - 1]]
        no_merge_rank, finished = len(self._merged), []
        while len(word_ids):
            ends = np.cumsum(lengths)
            ranks = self._ranks.get_indexer(tokens << 32 | np.roll(tokens, -1))
            ranks[ranks < 0] = ranks[ends - 1] = no_merge_rank
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), ends - lengths
            )
            can_merge = best_merges >> 32 < no_merge_rank
            active = np.repeat(can_merge, lengths)
            finished.append(
                (word_ids[~can_merge], lengths[~can_merge], tokens[~active])
            )
            positions = best_merges[can_merge] & 0xFFFFFFFF
            tokens[positions] = self._merged[ranks[positions]]
            active[positions + 1] = False
            tokens = tokens[active]
            lengths = lengths[can_merge] - 1
            word_ids = word_ids[can_merge]
        word_ids, lengths, tokens = map(np.concatenate, zip(*finished))
        offsets = np.cumsum(np.append(0, lengths), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, tokens.astype(np.int32)).take(
            np.argsort(word_ids)
        )
