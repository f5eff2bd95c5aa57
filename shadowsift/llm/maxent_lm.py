"""A hashed maximum-entropy language model with a class-factored softmax.

The design follows Goodman, "Classes for Fast Maximum Entropy Training", 2001, and Mikolov et al.,
"Strategies for Training Large Scale Neural Network Language Models", 2011.

Words map to the 4,096 *leaves* of a class tree, so predicting a token takes three 16-way softmaxes:
class, subclass and leaf. Frequent words get a dedicated leaf. Other words are hashed to shared leaves by
prefix and split the leaf's probability in proportion to their counts. Each softmax starts from a unigram
prior and adds weight rows looked up by hashing the context's n-gram and skip-gram features.

Training runs for one epoch, split into rounds. In each round, every shard takes Adagrad steps from the
same initial weights, and Spark averages the updates. The vocabulary stays in a DataFrame, and only a
subset of bounded size is ever collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shadowsift.functions.hashing import mix64
from shadowsift.llm.array_sums import ARRAY_BLOCKS_SCHEMA, array_to_blocks, sum_blocks
from shadowsift.llm.arrays import (
    KeyIndex,
    build_binary_array,
    flatten_binary_array,
    build_list_array,
    lengths_to_offsets,
    row_sums,
)
from shadowsift.llm.batches import (
    Batches,
    Columns,
    map_partitions,
    map_chunks,
    iter_chunks,
)
from shadowsift.llm.tables import store, select_clean_texts
from shadowsift.llm.words import LEADING_BYTE_MASKS, Words, tokenize_on_whitespace

FAN_OUT, LEVELS = 16, 3
N_LEAVES = FAN_OUT**LEVELS
END_LEAF = 0
SMOOTHING = 0.5

_DEDICATED_LEAVES = N_LEAVES * 3 // 4
_SHARED_LEAF_KEY_BYTES = 3
_MAX_FREQUENT_WORDS = 1 << 20
_MAX_FREQUENT_BYTES = 32
_CONTEXT_LEAVES = 96
_N_TEMPLATES, _HISTORY = 4, 3
_TOKENS_PER_STEP = 2048
_LEARNING_RATE, _ADAGRAD_START = 0.25, 32.0
_BATCH_BYTES = 8 << 20


class Lexicon:
    """Holds frequent-word counts and maps any word to a leaf. Leaf ids follow frequency rank, not tree position."""

    def __init__(self, frequent_words: pa.Table) -> None:
        frequent_words = frequent_words.sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        self.counts = frequent_words["count"].to_numpy()
        self._index = KeyIndex(
            tokenize_on_whitespace(frequent_words["word"].combine_chunks()).hashes()
        )

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's index in `counts` (-1 if absent) and its leaf id."""
        rank = self._index.find(words.hashes())
        shared_leaves = _DEDICATED_LEAVES + mix64(
            words.heads() & LEADING_BYTE_MASKS[_SHARED_LEAF_KEY_BYTES]
        ) % (N_LEAVES - _DEDICATED_LEAVES)
        has_dedicated_leaf = (rank >= 0) & (rank + 1 < _DEDICATED_LEAVES)
        return rank, np.where(
            has_dedicated_leaf, rank + 1, shared_leaves.view(np.int64)
        ).astype(np.uint16)


class MaxEntNetwork:
    """Models the probability of a leaf given the preceding leaves.

    `leaf_positions` holds each leaf's position in the class tree, and `leaf_counts` its smoothed unigram count.
    """

    def __init__(
        self, leaf_positions: np.ndarray, leaf_counts: np.ndarray, hash_bits: int
    ) -> None:
        self.places = leaf_positions
        self.masses = leaf_counts
        self._hash_bits = hash_bits
        self.weights = np.zeros(
            (LEVELS * _N_TEMPLATES << hash_bits, FAN_OUT), np.float32
        )
        self.uses = np.zeros(len(self.weights), np.float32)
        counts_by_position = leaf_counts[np.argsort(leaf_positions)]
        child_counts = [
            counts_by_position.reshape(FAN_OUT**level, FAN_OUT, -1).sum(axis=2)
            for level in range(LEVELS)
        ]
        self._priors = [
            np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
            for counts in child_counts
        ]

    def log10_probabilities(self, leaves: np.ndarray) -> np.ndarray:
        """Return per-token log10 probabilities for concatenated texts, each terminated by `END_LEAF`."""
        log_probs = np.zeros(len(leaves))
        for token_slice, _, probabilities, target_indices in self._softmaxes(
            leaves, self.weights
        ):
            log_probs[token_slice] += np.log10(probabilities.ravel()[target_indices])
        return log_probs

    def local_update(self, leaves: np.ndarray) -> np.ndarray:
        """Train a copy of the weights. Return each row's delta times its update count, followed by that count."""
        weights = self.weights.copy()
        update_counts = self.uses.copy()
        for _, rows, gradients, target_indices in self._softmaxes(leaves, weights):
            gradients.ravel()[target_indices] -= 1
            np.add.at(update_counts, rows.ravel(), np.float32(1))
            step_sizes = (
                -_LEARNING_RATE / np.sqrt(_ADAGRAD_START + update_counts[rows])
            ).astype(np.complex64)
            # Viewing each pair of float32 columns as one complex64 column halves the scatter writes.
            for column, column_gradients in zip(
                weights.view(np.complex64).T, gradients.view(np.complex64).T.copy()
            ):
                np.add.at(column, rows.ravel(), (step_sizes * column_gradients).ravel())
        local_counts = (update_counts - self.uses)[:, None]
        return np.hstack([(weights - self.weights) * local_counts, local_counts])

    def apply(self, summed_updates: np.ndarray, n_shards: int) -> None:
        """Add to each weight row its mean delta across shards, weighted by the per-shard update counts."""
        update_counts = summed_updates[:, -1]
        self.weights += summed_updates[:, :-1] / np.maximum(update_counts, 1)[:, None]
        self.uses += update_counts / n_shards

    def _softmaxes(self, leaves: np.ndarray, weights: np.ndarray) -> Iterator[tuple]:
        """Yield (token slice, weight row indices, probabilities, flat target indices) per mini-batch and level."""
        padded = np.pad(leaves, (_HISTORY, 0), constant_values=END_LEAF)
        table_offsets = (
            np.arange(LEVELS * _N_TEMPLATES).reshape(LEVELS, _N_TEMPLATES, 1)
            << self._hash_bits
        )
        ones = np.ones((FAN_OUT, FAN_OUT), np.float32)
        for start in range(0, len(leaves), _TOKENS_PER_STEP):
            token_slice = slice(start, start + _TOKENS_PER_STEP)
            positions = self.places[padded[start : token_slice.stop + _HISTORY]]
            context_hashes = self._contexts(positions)
            for level in range(LEVELS):
                node, child = np.divmod(
                    positions[_HISTORY:] // FAN_OUT ** (LEVELS - 1 - level), FAN_OUT
                )
                rows = (context_hashes + node) & (
                    (1 << self._hash_bits) - 1
                ) | table_offsets[level]
                logits = weights.take(rows, axis=0).sum(axis=0) + self._priors[
                    level
                ].take(node, axis=0)
                exp_logits = np.exp(logits.clip(-40, 40, out=logits), out=logits)
                yield token_slice, rows, exp_logits / (exp_logits @ ones), np.arange(
                    0, exp_logits.size, FAN_OUT
                ) + child

    def _contexts(self, positions: np.ndarray) -> np.ndarray:
        """Hash the context features: the last word, the last two, the second to last, and the last three classes."""
        end_position = self.places[END_LEAF]
        prev1 = positions[2:-1]
        prev2 = np.where(prev1 == end_position, end_position, positions[1:-2])
        prev3 = np.where(prev2 == end_position, end_position, positions[:-3])
        leaves_per_class = N_LEAVES // FAN_OUT
        class_trigrams = (
            prev1 // leaves_per_class * FAN_OUT + prev2 // leaves_per_class
        ) * FAN_OUT + prev3 // leaves_per_class
        return mix64(
            np.stack([prev1, prev1 * N_LEAVES + prev2, prev2, class_trigrams]).view(
                np.uint64
            )
        ).view(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model. `rare_counts` holds `word` and `count` for training words not in the lexicon."""

    lexicon: Lexicon
    rare_counts: DataFrame
    network: MaxEntNetwork
    n_texts: int
    n_tokens: int
    n_types: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each full `text`, tokenized into ASCII-lowercased words followed by an end token.

        Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` (log10 probability under
        a unigram model with add-0.5 smoothing) and `score` (log10 probability under this model). Both scores
        give unseen words a pseudocount of 0.5. Null text is treated as empty, so only the end token is scored.
        Each input row produces one output row, including duplicates and null ids. Empty input returns no rows.
        """
        schema = "doc_id long, n_tokens long, n_known long, log_counts double, lift double, rare array<string>"
        score_batch = partial(_score_batch, self.lexicon, self.network, self.n_texts)
        scored = map_chunks(select_clean_texts(docs), score_batch, schema)
        scored = store(scored.withColumn("row", F.monotonically_increasing_id()))

        rare_by_row = (
            scored.select("row", F.explode("rare").alias("word"))
            .join(self.rare_counts, "word")
            .groupBy("row")
        )
        log_rare = F.sum(F.log10(1 + F.col("count") / SMOOTHING))
        corrections = rare_by_row.agg(
            F.count("*").alias("n_rare"), log_rare.alias("log_rare")
        )
        log_counts = F.col("log_counts") + F.zeroifnull("log_rare")
        log_total = math.log10(self.n_tokens + SMOOTHING * (self.n_types + 1))
        return scored.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("n_rare")).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("lift")).alias("score"),
        )


def fit_language_model(
    docs: DataFrame,
    hash_bits: int = 13,
    n_rounds: int = 3,
    tokens_per_shard: int = 2_000_000,
) -> LanguageModel:
    """Fit a language model on the `text` column of `docs`. The result is independent of input partitioning.

    Each feature template has 2 ** `hash_bits` weight rows per level of the class tree. Texts are split
    across `n_rounds` rounds, then into shards of about `tokens_per_shard` tokens. Null text is treated as
    empty, duplicate rows are all counted, and empty input yields a model that treats every token as unseen.
    """
    texts = select_clean_texts(docs)
    partial_counts = map_chunks(
        texts.select("text"),
        _count_words,
        "word string, count long",
        max_bytes=_BATCH_BYTES,
    )
    counts = store(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    totals = counts.agg(
        F.sum(F.when(F.col("word") == "", F.col("count"))), F.sum("count"), F.count("*")
    ).first()
    n_texts, n_tokens, n_types = (total or 0 for total in totals)

    word_counts = counts.where("word != ''")
    is_frequent = (F.col("count") >= n_tokens / _MAX_FREQUENT_WORDS) & (
        F.octet_length("word") <= _MAX_FREQUENT_BYTES
    )
    lexicon = Lexicon(word_counts.where(is_frequent).toArrow())

    hashed_texts = texts.select(F.xxhash64("doc_id", "text").alias("draw"), "text")
    encoded = store(
        map_chunks(
            hashed_texts, partial(_encode_leaves, lexicon), "draw long, leaves binary"
        )
    )
    n_shards = max(1, math.ceil(n_tokens / n_rounds / tokens_per_shard))
    network = MaxEntNetwork(
        _build_class_tree(encoded, n_shards),
        _smoothed_leaf_counts(word_counts, lexicon, n_texts),
        hash_bits,
    )
    shards = encoded.withColumn(
        "shard", F.expr(f"int(pmod(draw div {n_rounds}, {n_shards}))")
    )
    for round_index in range(n_rounds):
        round_shards = shards.where(
            F.pmod("draw", F.lit(n_rounds)) == round_index
        ).repartitionById(n_shards, "shard")
        network.apply(_aggregate_updates(round_shards, network, n_shards), n_shards)
    return LanguageModel(
        lexicon, word_counts.where(~is_frequent), network, n_texts, n_tokens, n_types
    )


def _count_words(docs: pa.RecordBatch) -> Columns:
    """Count the words in a batch, representing the end token as the empty string."""
    words, counts = (
        tokenize_on_whitespace(docs["text"]).strings().value_counts().flatten()
    )
    return pa.concat_arrays([words, pa.array([b""])]).view(pa.string()), np.append(
        counts.to_numpy(), docs.num_rows
    )


def _append_end_tokens(
    leaves: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(leaves, offsets[1:], END_LEAF), offsets + np.arange(len(offsets))


def _encode_leaves(lexicon: Lexicon, docs: pa.RecordBatch) -> Columns:
    words = tokenize_on_whitespace(docs["text"])
    leaves, offsets = _append_end_tokens(lexicon.look_up(words)[1], words.offsets)
    return docs["draw"], build_binary_array(
        leaves.view(np.uint8), offsets * leaves.itemsize
    )


def _decode_leaves(encoded: pa.Array) -> np.ndarray:
    return flatten_binary_array(encoded)[0].view(np.uint16)


def _smoothed_leaf_counts(
    word_counts: DataFrame, lexicon: Lexicon, n_texts: int
) -> np.ndarray:
    """Sum the smoothed word counts per leaf. Shared and unused leaves also get one unseen word's pseudocount."""

    def assign_leaves(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield lexicon.look_up(tokenize_on_whitespace(batch["word"]))[1], batch[
                "count"
            ]

    grouped_by_leaf = map_partitions(
        word_counts, assign_leaves, "leaf int, count long"
    ).groupBy("leaf")
    sums = grouped_by_leaf.agg(
        F.sum(F.col("count") + SMOOTHING).alias("mass")
    ).toArrow()
    leaf_counts = np.zeros(N_LEAVES)
    leaf_counts[sums["leaf"].to_numpy()] = sums["mass"].to_numpy()
    leaf_counts[
        (leaf_counts == 0) | (np.arange(N_LEAVES) >= _DEDICATED_LEAVES)
    ] += SMOOTHING
    leaf_counts[END_LEAF] += n_texts
    return leaf_counts


def _build_class_tree(encoded: DataFrame, n_partitions: int) -> np.ndarray:
    """Return each leaf's tree position, clustering leaves that follow the same frequent words into classes."""

    def count_contexts(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros((N_LEAVES, _CONTEXT_LEAVES))
        for chunk in iter_chunks(batches, "leaves"):
            leaves = _decode_leaves(chunk["leaves"]).astype(np.int64)
            flat_indices = leaves * _CONTEXT_LEAVES + np.minimum(
                np.roll(leaves, 1), _CONTEXT_LEAVES - 1
            )
            counts += np.bincount(flat_indices, minlength=counts.size).reshape(
                counts.shape
            )
        if counts.any():
            yield array_to_blocks(counts)

    partial_counts = map_partitions(
        encoded.select("leaves"), count_contexts, ARRAY_BLOCKS_SCHEMA
    )
    counts = sum_blocks(partial_counts, (N_LEAVES, _CONTEXT_LEAVES), n_partitions)
    expected = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / max(counts.sum(), 1)
    residuals = (counts - expected) / (counts + expected + 1)
    groups = np.arange(N_LEAVES)[None]
    while groups.shape[1] > FAN_OUT:
        groups = np.stack(
            [
                group[
                    np.argsort(
                        _project_first_component(residuals[group]), kind="stable"
                    )
                ]
                for group in groups
            ]
        )
        groups = groups.reshape(2 * len(groups), -1)
    return np.argsort(groups.ravel())


def _project_first_component(points: np.ndarray) -> np.ndarray:
    centred = points - points.mean(axis=0)
    principal_axis = np.ones(points.shape[1], points.dtype)
    for _ in range(20):
        principal_axis = centred.T @ (centred @ principal_axis)
        principal_axis /= np.linalg.norm(principal_axis) or 1
    return centred @ principal_axis


def _aggregate_updates(
    shards: DataFrame, network: MaxEntNetwork, n_shards: int
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        update = network.local_update(
            _decode_leaves(shard.sort_by("draw")["leaves"].combine_chunks())
        )
        return pa.table(list(array_to_blocks(update)), names=["block", "cells"])

    updates = shards.groupBy("shard").applyInArrow(train_shard, ARRAY_BLOCKS_SCHEMA)
    return sum_blocks(updates, (len(network.weights), FAN_OUT + 1), n_shards)


def _score_batch(
    lexicon: Lexicon, network: MaxEntNetwork, n_texts: int, docs: pa.RecordBatch
) -> Columns:
    """Score a batch, treating words not in the lexicon as unseen. Also return those words for later correction."""
    words = tokenize_on_whitespace(docs["text"])
    rank, leaves = lexicon.look_up(words)
    leaves, offsets = _append_end_tokens(leaves, words.offsets)
    counts = np.insert(np.append(lexicon.counts, 0)[rank], words.offsets[1:], n_texts)
    token_lifts = network.log10_probabilities(leaves) - np.log10(network.masses)[leaves]
    log_counts, lift = (
        np.add.reduceat(terms, offsets[:-1])
        for terms in (np.log10(counts + SMOOTHING), token_lifts)
    )
    rare_words = (
        words._replace(starts=words.starts[rank < 0], ends=words.ends[rank < 0])
        .strings()
        .view(pa.string())
    )
    rare_word_lists = build_list_array(
        rare_words, lengths_to_offsets(rank < 0)[words.offsets]
    )
    return (
        docs["doc_id"],
        np.diff(offsets),
        row_sums(counts > 0, offsets),
        log_counts,
        lift,
        rare_word_lists,
    )
