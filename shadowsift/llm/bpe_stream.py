"""Streaming BPE encoding, implemented as a transducer with bounded lookahead, and incremental decoding.

Later symbols in a word can change earlier tokens, but only within a distance determined by the merge
list (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder therefore reads each
pre-token through a fixed-size buffer and emits a token once it is outside the lookahead window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shadowsift.llm.arrays import (
    flatten_binary_array,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    flatten_list_array,
)
from shadowsift.llm.batches import Columns, map_chunks
from shadowsift.llm.bpe_vocabulary import (
    TEXT_BYTES_PER_BATCH,
    Vocabulary,
    split_into_pieces,
)
from shadowsift.llm.tables import select_clean_texts
from shadowsift.llm.token_counts import MERGED_SENTINEL, merge_by_rank

_IDS_PER_CHUNK = 1 << 14


def encode_texts(
    docs: DataFrame, tokenizer_file: str, round_trip: bool = False
) -> DataFrame:
    """Return `doc_id` and the token `ids` of each full `text`, using a byte-level BPE file from `tokenizers`.

    With `round_trip`, the same task also decodes the IDs into a `decoded` column. No special tokens are
    added, but any in the text are encoded as special tokens. Null text yields no IDs. Each input row produces
    one output row, including duplicates and rows with a null `doc_id`. Empty input produces empty output.
    """
    vocabulary = Vocabulary(tokenizer_file)
    encoder = StreamingEncoder(vocabulary)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = encoder.encode(batch["text"])
        return (
            [batch["doc_id"], ids, _decode_rows(vocabulary, ids)]
            if round_trip
            else [batch["doc_id"], ids]
        )

    schema = "doc_id long, ids array<int>" + (", decoded string" if round_trip else "")
    return map_chunks(
        select_clean_texts(docs), encode_batch, schema, max_bytes=TEXT_BYTES_PER_BATCH
    )


def decode_ids(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id` and the `text` decoded from each row's `ids`, including special tokens.

    Null and unknown IDs are skipped, a null list is treated as empty, and invalid UTF-8 becomes U+FFFD.
    Each input row produces one output row.
    """
    vocabulary = Vocabulary(tokenizer_file)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode_rows(vocabulary, ids)

    return encoded_df.select("doc_id", decode(F.array_compact("ids")).alias("text"))


def compute_lookahead(merges: np.ndarray) -> int:
    """Return the maximum number of trailing symbols in a prefix whose tokenization can depend on later input.

    Process the merges in rank order, tracking the boundary before which all continuations tokenize identically.
    A merge moves the boundary back only by its left token, and only if its right token can directly follow
    the boundary. `max_shift[token]` is the furthest the boundary can have moved with `token` directly after it.
    """
    token_lengths, max_shift = {}, {}
    for left, right, merged in merges.tolist():
        token_lengths[merged] = token_lengths.get(left, 1) + token_lengths.get(right, 1)
        max_shift[left] = max(
            max_shift.get(left, 0), max_shift.get(right, 0) + token_lengths.get(left, 1)
        )
        max_shift[merged] = max(max_shift.get(merged, 0), max_shift[left])
    return max(max_shift.values(), default=0)


class StreamingEncoder:
    """Vectorized BPE encoder that streams each pre-token through a buffer of at most `capacity` symbols."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self.lookahead = compute_lookahead(vocabulary.merges)
        max_token_length = int(
            np.diff(flatten_binary_array(vocabulary.token_bytes)[1]).max()
        )
        self.capacity = 4 * self.lookahead + max_token_length + 1

    def stable_tokens(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """After each buffer refill, yield the positions and IDs of the tokens that can no longer change."""
        cursors, ends = offsets[:-1], offsets[1:]
        while cursors.size:
            lengths = np.minimum(ends - cursors, self.capacity)
            positions = concat_ranges(cursors, lengths)
            buffer_offsets = lengths_to_offsets(lengths)
            tokens = merge_by_rank(self._vocabulary, symbols[positions], buffer_offsets)
            is_token_start = tokens != MERGED_SENTINEL

            is_safe_boundary = is_token_start & (
                positions <= np.repeat(cursors + lengths - self.lookahead, lengths)
            )
            cursors = np.where(
                cursors + lengths == ends,
                ends,
                np.maximum.reduceat(positions * is_safe_boundary, buffer_offsets[:-1]),
            )
            is_stable = is_token_start & (positions < np.repeat(cursors, lengths))
            yield positions[is_stable], tokens[is_stable]
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token IDs for each text."""
        pieces = split_into_pieces(texts)
        encoded = []
        for symbols, offsets, piece_offsets in self._vocabulary.pre_tokens(
            pieces.distinct
        ):
            tokens = np.full(len(symbols), MERGED_SENTINEL, np.int32)
            for positions, ids in self.stable_tokens(symbols, offsets):
                tokens[positions] = ids
            emitted = tokens != MERGED_SENTINEL
            encoded.append(
                build_list_array(
                    tokens[emitted],
                    lengths_to_offsets(row_sums(emitted, piece_offsets)),
                )
            )
        ids, id_offsets = flatten_list_array(
            pa.concat_arrays(encoded).take(pieces.numbers)
        )
        return build_list_array(ids, id_offsets[pieces.offsets])


class StreamingDecoder:
    """Incremental token decoder. Tracks any incomplete UTF-8 sequence and whether a token has been seen yet."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._token_bytes = vocabulary.token_bytes
        self._to_skip = len(vocabulary.separator)
        self.pending = b""

    def feed(self, ids: np.ndarray) -> str:
        """Decode `ids` and return the complete characters, buffering any incomplete UTF-8 sequence."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._token_bytes))]
        new_bytes = flatten_binary_array(self._token_bytes.take(valid_ids))[0].tobytes()
        if new_bytes:
            new_bytes, self._to_skip = new_bytes[self._to_skip :], 0
        data = self.pending + new_bytes
        n_complete = len(data) - _count_incomplete_utf8_bytes(data)
        self.pending = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Decode the bytes still buffered at end of input, replacing an incomplete sequence with U+FFFD."""
        return self.pending.decode(errors="replace")


def _count_incomplete_utf8_bytes(data: bytes) -> int:
    """Return the number of trailing bytes that form an incomplete UTF-8 sequence."""
    for n_trailing, byte in enumerate(reversed(data[-3:]), start=1):
        if not 0x80 <= byte < 0xC0:
            n_expected = 1 + (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0)
            return n_trailing if n_trailing < n_expected else 0
    return 0


def _decode_rows(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_list_array(id_lists)
    texts = []
    for row in np.split(ids, offsets[1:])[:-1]:
        decoder = StreamingDecoder(vocabulary)
        parts = [
            decoder.feed(row[start : start + _IDS_PER_CHUNK])
            for start in range(0, len(row), _IDS_PER_CHUNK)
        ]
        texts.append("".join(parts) + decoder.finish())
    return pa.array(texts, pa.string())
