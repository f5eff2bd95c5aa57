"""BPE token counting with vectorized, rank-ordered merges.

All pre-tokens in a batch are stored in one ragged array. Each iteration merges the lowest-ranked pair of
every pre-token in a single vectorized step, and removes pre-tokens with no merges left from the working set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shadowsift.llm.arrays import row_sums, is_run_start
from shadowsift.llm.batches import Columns, map_chunks
from shadowsift.llm.bpe_vocabulary import (
    TEXT_BYTES_PER_BATCH,
    Vocabulary,
    split_into_pieces,
)
from shadowsift.llm.tables import select_clean_texts

MERGED_SENTINEL = -1


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each full `text`, using a `tokenizers` byte-level BPE file.

    No special tokens are added, and each one already in the text counts as a single token. Null text is treated
    as empty. Returns one row per input row, including duplicates and null ids. Empty input returns no rows.
    """
    vocabulary = Vocabulary(tokenizer_file)

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        pieces = split_into_pieces(batch["text"])
        piece_token_counts = [
            row_sums(
                merge_by_rank(vocabulary, symbols, offsets) != MERGED_SENTINEL,
                piece_offsets,
            )
            for symbols, offsets, piece_offsets in vocabulary.pre_tokens(
                pieces.distinct
            )
        ]
        n_tokens = row_sums(
            np.concatenate(piece_token_counts)[pieces.numbers], pieces.offsets
        )
        return batch["doc_id"], pc.binary_length(batch["text"]), n_tokens

    return map_chunks(
        select_clean_texts(docs),
        count_batch_tokens,
        "doc_id long, n_bytes long, n_tokens long",
        max_bytes=TEXT_BYTES_PER_BATCH,
    )


def merge_by_rank(
    vocabulary: Vocabulary, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Apply BPE merges to non-empty rows of symbols. Return each token at its start position and `MERGED_SENTINEL` elsewhere."""
    no_merge_rank = len(vocabulary.merges)
    tokens = np.full(len(symbols), MERGED_SENTINEL, np.int32)
    symbols, positions = symbols.copy(), np.arange(len(symbols), dtype=np.int32)
    is_last = np.zeros(len(symbols), dtype=bool)
    is_last[offsets[1:] - 1] = True
    ranks, is_stale = np.full(len(symbols), no_merge_rank, np.int32), ~is_last

    while symbols.size:
        stale_indices = np.flatnonzero(is_stale & ~is_last)
        ranks[stale_indices] = vocabulary.ranks(
            symbols[stale_indices], symbols[stale_indices + 1]
        )
        bounds = np.append(0, np.flatnonzero(is_last) + 1)
        min_ranks = np.repeat(np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds))
        is_active = min_ranks != no_merge_rank
        finished = np.flatnonzero(~is_active)
        tokens[positions[finished]] = symbols[finished]

        pair_starts = _drop_overlapping_pairs(
            np.flatnonzero(is_active & (ranks == min_ranks))
        )
        symbols[pair_starts], is_last[pair_starts] = (
            vocabulary.merges[ranks[pair_starts], 2],
            is_last[pair_starts + 1],
        )
        ranks[pair_starts], is_active[pair_starts + 1] = no_merge_rank, False
        is_stale = np.zeros(len(symbols), dtype=bool)
        is_stale[pair_starts] = is_stale[pair_starts - 1] = True
        remaining = np.flatnonzero(is_active)
        symbols, positions, ranks, is_last, is_stale = (
            array[remaining] for array in (symbols, positions, ranks, is_last, is_stale)
        )
    return tokens


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs at consecutive positions, as in "aaaa", by keeping every other pair from the left."""
    indices = np.arange(len(pair_starts))
    return pair_starts[
        (indices - np.maximum.accumulate(indices * is_run_start(pair_starts - indices)))
        & 1
        == 0
    ]
