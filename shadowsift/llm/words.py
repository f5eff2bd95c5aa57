"""Vectorised tokenization and 64-bit word hashing for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shadowsift.functions.hashing import mix64
from shadowsift.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    pack_byte_8grams,
    find_flagged_ranges,
    lengths_to_offsets,
    concat_ranges,
)

# LEADING_BYTE_MASKS[n] keeps the first n bytes of a little-endian integer.
LEADING_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)

_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


class Words(NamedTuple):
    """Tokenized texts. Word `i` is `data[starts[i]:ends[i]]`; text `t` spans words `offsets[t]:offsets[t + 1]`."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a zero-padded 64-bit integer."""
        return (
            pack_byte_8grams(self.data)[self.starts]
            & LEADING_BYTE_MASKS[np.minimum(self.ends - self.starts, 8)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.heads()) + lengths.view(np.uint64) * _HASH_STEP
        long_words = np.flatnonzero(lengths > 8)
        n_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_chunks)
        byte_offsets = 8 * concat_ranges(np.ones_like(long_words), n_chunks)
        chunks = pack_byte_8grams(self.data)[self.starts[word_indices] + byte_offsets]
        chunks &= LEADING_BYTE_MASKS[
            np.minimum(lengths[word_indices] - byte_offsets, 8)
        ]
        hashes[long_words] += np.add.reduceat(
            mix64(mix64(chunks) + byte_offsets.view(np.uint64)),
            lengths_to_offsets(n_chunks)[:-1],
        )
        return hashes

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        words_and_gaps = build_binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))


def tokenize_on_whitespace(texts: pa.Array) -> Words:
    """Lowercase A-Z and split the texts on ASCII whitespace."""
    data, offsets = flatten_binary_array(pc.ascii_lower(texts))
    return _find_word_spans(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Lowercase the texts and split them on whitespace and punctuation."""
    data, offsets = flatten_binary_array(pc.utf8_lower(texts))
    word_mask = _IS_WORD_BYTE[data]
    latin1_punctuation = np.flatnonzero(data == 0xC2)  # U+0080 to U+00BF
    three_byte_starts = np.flatnonzero((data | 1) == 0xE3)
    three_byte_punctuation = three_byte_starts[
        data[three_byte_starts + 1] == 0x80
    ]  # U+2000 to U+203F and U+3000 to U+303F
    word_mask[latin1_punctuation[:, None] + np.arange(2)] = False
    word_mask[three_byte_punctuation[:, None] + np.arange(3)] = False
    return _find_word_spans(data, offsets, word_mask)


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every shingle of `size` consecutive words, returning the hashes and per-text offsets.

    A text with fewer than `size` words yields one shingle, and a text with no words yields none.
    """
    n_words = np.diff(offsets)
    starts = offsets[:-1] + (size - 1) * np.arange(len(n_words))
    padded = np.zeros(offsets[-1] + (size - 1) * (len(n_words) + 1), np.uint64)
    padded[concat_ranges(starts, n_words)] = hashes
    combined = np.zeros(len(padded) - size + 1, np.uint64)
    for position in range(size):
        combined *= _HASH_STEP
        combined += padded[position : position + len(combined)]
    counts = np.maximum(n_words - size + 1, n_words > 0)
    return mix64(combined[concat_ranges(starts, counts)]), lengths_to_offsets(counts)


def _find_word_spans(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    starts, ends = find_flagged_ranges(word_mask, offsets)
    return Words(data, offsets[:-1], starts, ends, np.searchsorted(starts, offsets))
