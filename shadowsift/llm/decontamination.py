"""Detect test set contamination in training text using rare seeds and Smith-Waterman alignment.

A seed is a short n-gram from a test item that is unlikely to occur by chance. Its rarity is estimated
from the corpus's word frequencies, so a seed still counts as rare when the item is copied many times.
The words around each seed hit are aligned with the item, which tolerates substitutions, insertions and
deletions. Case and punctuation are ignored.

Test items are sent to the executors in blocks sized by byte count, so the corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shadowsift.llm.arrays import (
    KeyIndex,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    find_row_indices,
)
from shadowsift.llm.batches import Batches, Columns, map_partitions, iter_chunks
from shadowsift.llm.tables import store, select_clean_texts
from shadowsift.llm.words import Words, tokenize_alphanumeric, hash_shingles

MATCH, MISMATCH, GAP = 2, -1, -1

_PASSAGE_WORDS, _PASSAGE_STRIDE = 128, 96
_MIN_SEEDS_KEPT = 4
_PRIOR_WORDS = 100_000
_ALIGNMENT_BATCH_SIZE = 512
_MATCHES_SCHEMA = (
    "doc_id long, item_id long, score int, similarity double, start long, end long"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a passage as a copy of a test item.

    An alignment scores +2 per matching word and -1 per mismatch or gap. The required score is
    `min_similarity` times the item's maximum score, clamped between the scores of `necessary_words` and
    `sufficient_words` consecutive matches. Items with fewer than `necessary_words` words are too short
    to establish contamination and are ignored. Seeds are n-grams of `seed_words` words, and
    `max_seed_rate` limits a seed's expected number of chance alignments per corpus word.
    """

    min_similarity: float = 0.5
    sufficient_words: int = 13
    necessary_words: int = 6
    seed_words: int = 3
    max_seed_rate: float = 1e-7

    def required_scores(self, n_words: np.ndarray) -> np.ndarray:
        """Return the minimum alignment score that counts as contamination for items of length `n_words`."""
        return MATCH * (self.min_similarity * n_words).clip(
            self.necessary_words, self.sufficient_words
        )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Find the best alignment of each document (`doc_id`, `text`) with each test item (`item_id`, `text`) it matches.

    Returns `doc_id`, `item_id`, `score`, `similarity` (fraction of the maximum score) and the `start` and
    exclusive `end` of the match in code points. Long items are aligned in overlapping 128-word passages.
    Each block of about `block_bytes` of items requires two scans of the corpus.

    Null and empty texts never match. Duplicate rows count once, and ties resolve to the last alignment.
    Documents with a null id are dropped; items with a null id are reported with a null `item_id`.
    The result is empty if either input is empty.
    """
    texts = select_clean_texts(docs).where("doc_id IS NOT NULL")
    items = (
        items.select(F.col("item_id").cast("long"), "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    n_blocks = max(
        1,
        math.ceil(
            (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes
        ),
    )
    match_dfs = []
    for block in range(n_blocks):
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        ).toArrow()
        passages = _Passages(block_items, rule)
        index = _SeedIndex(
            passages, _estimate_word_frequencies(texts, passages.words), rule
        )
        match_dfs.append(store(map_partitions(texts, index.search, _MATCHES_SCHEMA)))
    best = F.max(F.struct("score", "similarity", "start", "end")).alias("best")
    return (
        reduce(DataFrame.union, match_dfs)
        .groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.*")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows of `docs` that have a non-null id and match none of the `items`, preserving all columns."""
    contaminated_ids = find_contamination(docs, items, rule).select("doc_id")
    return docs.where("doc_id IS NOT NULL").join(
        store(contaminated_ids.distinct()), "doc_id", "left_anti"
    )


def align_smith_waterman(
    patterns: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Align each row of `patterns` with the same row of `windows`, returning the score and window start and end.

    Each DP cell packs `score * scale + start_column`, so a single maximum propagates both values. Gaps
    along the window are computed as a cumulative maximum, so only the pattern needs an explicit loop.
    """
    scale = windows.shape[1] + 1
    initial_cells = np.arange(scale, dtype=np.int32)
    gap_penalties = -GAP * scale * initial_cells
    cells = np.tile(initial_cells, (len(windows), 1))
    best = cells.copy()
    for word in patterns.T:
        diagonal = cells[:, :-1] + np.where(
            windows == word[:, None],
            np.int32(MATCH * scale),
            np.int32(MISMATCH * scale),
        )
        cells = np.maximum(cells + GAP * scale, initial_cells)
        np.maximum(cells[:, 1:], diagonal, out=cells[:, 1:])
        cells = np.maximum.accumulate(cells + gap_penalties, axis=1) - gap_penalties
        np.maximum(best, cells, out=best)
    return *np.divmod(best.max(axis=1), scale), best.argmax(axis=1)


class _Passages:
    """Word hashes for a block of test items, with long items split into overlapping passages."""

    def __init__(self, items: pa.Table, rule: ContaminationRule) -> None:
        words = tokenize_alphanumeric(items["text"].combine_chunks())
        n_words = np.diff(words.offsets)
        max_starts = (n_words - _PASSAGE_WORDS).clip(min=0)
        n_passages = (1 - (-max_starts // _PASSAGE_STRIDE)) * (
            n_words >= max(rule.necessary_words, rule.seed_words)
        )
        item_idx = offsets_to_row_indices(lengths_to_offsets(n_passages))
        starts = np.minimum(
            _PASSAGE_STRIDE * concat_ranges(np.zeros_like(n_passages), n_passages),
            max_starts[item_idx],
        )
        self.item_ids = items["item_id"].combine_chunks().take(item_idx)
        self.lengths = np.minimum(n_words[item_idx], _PASSAGE_WORDS)
        self.offsets = lengths_to_offsets(self.lengths)
        self.words = words.hashes()[
            concat_ranges(words.offsets[item_idx] + starts, self.lengths)
        ]


def _estimate_word_frequencies(texts: DataFrame, word_hashes: np.ndarray) -> np.ndarray:
    """Estimate each word's relative frequency in the corpus, shrinking toward zero when the corpus is small."""
    unique_hashes, inverse = np.unique(word_hashes, return_inverse=True)
    index = KeyIndex(unique_hashes)
    n_slots = len(unique_hashes) + 1

    def count_words(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(n_slots, np.int64)
        for chunk in iter_chunks(batches):
            counts += np.bincount(
                index.find(tokenize_alphanumeric(chunk["text"]).hashes()) + 1,
                minlength=n_slots,
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_partitions(
        texts.select("text"), count_words, "slot int, n long"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(totals["slot"].to_numpy(), totals["n"].to_numpy(), n_slots)
    return counts[inverse + 1] / (counts.sum() + _PRIOR_WORDS)


class _SeedIndex:
    """Inverted index from rare n-grams to their positions in the passages."""

    def __init__(
        self, passages: _Passages, word_frequencies: np.ndarray, rule: ContaminationRule
    ) -> None:
        ngrams, offsets = hash_shingles(
            passages.words, passages.offsets, rule.seed_words
        )
        passage_idx = offsets_to_row_indices(offsets)
        counts = np.diff(offsets)
        positions = concat_ranges(np.zeros_like(counts), counts)
        _, inverse, occurrences = np.unique(
            ngrams, return_inverse=True, return_counts=True
        )
        ngram_starts = passages.offsets[passage_idx] + positions
        rates = occurrences[inverse] * word_frequencies[
            ngram_starts[:, None] + np.arange(rule.seed_words)
        ].prod(axis=1)

        is_seed = rates <= rule.max_seed_rate
        is_seed[np.lexsort([rates, passage_idx])[positions < _MIN_SEEDS_KEPT]] = True
        seed_idx = np.flatnonzero(is_seed)[np.argsort(ngrams[is_seed])]
        unique_seeds, n_postings = np.unique(ngrams[seed_idx], return_counts=True)
        self._index = KeyIndex(unique_seeds)
        self._postings = lengths_to_offsets(n_postings)
        self._passage = passage_idx[seed_idx].astype(np.int32)
        self._place = positions[seed_idx].astype(np.int16)
        self._passages, self._rule = passages, rule

    def search(self, batches: Batches) -> Iterator[Columns]:
        """Yield the document alignments that meet the rule's score threshold."""
        passages = self._passages
        for docs in iter_chunks(batches):
            words = tokenize_alphanumeric(docs["text"])
            hashes = words.hashes()
            candidates = self._candidates(hashes, words.offsets)
            for batch_start in range(0, len(candidates), _ALIGNMENT_BATCH_SIZE):
                length, passage_idx, doc_idx, start, end = candidates[
                    batch_start : batch_start + _ALIGNMENT_BATCH_SIZE
                ].T
                patterns = _pad_sequences(
                    passages.words, passages.offsets[passage_idx], length, 0
                )
                score, match_start, match_end = align_smith_waterman(
                    patterns, _pad_sequences(hashes, start, end - start, 1)
                )
                is_match = score >= self._rule.required_scores(length)
                if is_match.any():
                    spans = _to_code_point_spans(
                        words,
                        doc_idx[is_match],
                        (start + match_start)[is_match],
                        (start + match_end)[is_match],
                    )
                    ids = docs["doc_id"].take(
                        doc_idx[is_match]
                    ), passages.item_ids.take(passage_idx[is_match])
                    yield *ids, score[is_match], (score / (MATCH * length))[
                        is_match
                    ], *spans

    def _candidates(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the word windows to align as rows of (passage length, passage index, document index, start, end).

        Nearby seed hits are deduplicated into one window.
        """
        ngrams, ngram_offsets = hash_shingles(hashes, offsets, self._rule.seed_words)
        key_idx = self._index.find(ngrams)
        hits = np.flatnonzero(key_idx >= 0)
        n_postings = self._postings[key_idx[hits] + 1] - self._postings[key_idx[hits]]
        posting_idx = concat_ranges(self._postings[key_idx[hits]], n_postings)
        hits = np.repeat(hits, n_postings)

        doc_idx = find_row_indices(ngram_offsets, hits)
        passage_idx = self._passage[posting_idx]
        length = self._passages.lengths[passage_idx]
        margin = length // 2 + 4
        expected_start = (
            offsets[doc_idx]
            + (hits - ngram_offsets[doc_idx] - self._place[posting_idx])
            // margin
            * margin
        )
        start = np.maximum(expected_start - margin, offsets[doc_idx])
        end = np.minimum(expected_start + length + 2 * margin, offsets[doc_idx + 1])
        return np.unique(
            np.column_stack([length, passage_idx, doc_idx, start, end]), axis=0
        )


def _pad_sequences(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, pad_value: int
) -> np.ndarray:
    columns = np.arange(lengths.max())
    return np.where(
        columns < lengths[:, None],
        values.take(starts[:, None] + columns, mode="clip"),
        np.uint64(pad_value),
    )


def _to_code_point_spans(
    words: Words, doc_idx: np.ndarray, word_starts: np.ndarray, word_ends: np.ndarray
) -> np.ndarray:
    """Convert half-open word ranges to start and end code point offsets within their documents."""
    positions = np.stack(
        [
            words.text_starts[doc_idx],
            words.starts[word_starts],
            words.ends[word_ends - 1],
        ]
    )
    positions -= np.searchsorted(np.flatnonzero(words.data & 0xC0 == 0x80), positions)
    return positions[1:] - positions[0]
