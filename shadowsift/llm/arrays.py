"""Helpers for ragged NumPy arrays, stored as a flat array of values plus row offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row index of each value at `positions` in the flat array."""
    return np.searchsorted(offsets, positions, side="right") - 1


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans. An empty row sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    mask = np.ones(len(values), dtype=bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_flagged_ranges(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values within each row."""
    continues_run = np.zeros(len(mask) + 1, dtype=bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list array. Nulls are treated as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_binary_array`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of `flatten_list_array`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def pack_byte_8grams(data: np.ndarray) -> np.ndarray:
    """Pack the 8-byte window at each position into a little-endian uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class KeyIndex:
    """Static hash index for vectorized lookups in a set of distinct uint64 keys."""

    def __init__(self, keys: np.ndarray) -> None:
        hashes = keys * _HASH_MULTIPLIER
        order = np.argsort(hashes)
        bucket_bits = len(keys).bit_length() + 2
        self._shift = np.uint64(64 - bucket_bits)
        self._keys = np.append(hashes[order], ~np.uint64(0))
        self._places = np.append(order, -1).astype(np.int32)
        self._first = np.searchsorted(
            self._keys, np.arange(1 << bucket_bits, dtype=np.uint64) << self._shift
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each of `keys` in the original key array, or -1 if not found."""
        hashes = keys * _HASH_MULTIPLIER
        slots = self._first[(hashes >> self._shift).view(np.int64)]
        unresolved = np.flatnonzero(self._keys[slots] < hashes)
        while unresolved.size:
            slots[unresolved] += 1
            unresolved = unresolved[self._keys[slots[unresolved]] < hashes[unresolved]]
        return np.where(self._keys[slots] == hashes, self._places[slots], -1)
