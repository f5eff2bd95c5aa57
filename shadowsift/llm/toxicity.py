"""A toxicity classifier with counterfactual logit pairing (Garg et al., AIES 2019).

The model is a sparse logistic regression on word and word-prefix (stem) features. Weights are
non-negative, so padding a toxic text with benign content cannot lower its score. If the labels correlate
an identity term with toxicity, such a model would flag any mention of that group. To mitigate this bias, each
labelled sentence with an identity term is paired with a counterfactual copy, and their logit difference is penalised.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shadowsift.functions.hashing import mix64
from shadowsift.llm.arrays import (
    KeyIndex,
    build_list_array,
    concat_ranges,
    offsets_to_row_indices,
    is_run_start,
    flatten_list_array,
)
from shadowsift.llm.batches import Columns, map_chunks, iter_chunks
from shadowsift.llm.tables import bounded_sample, store, select_clean_texts
from shadowsift.llm.words import (
    LEADING_BYTE_MASKS,
    tokenize_alphanumeric,
    hash_shingles,
)

# Identity terms grouped by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "arab",
        "indian",
        "chinese",
        "mexican",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "deaf", "blind", "elderly", "young"),
)

_STEM_LENGTHS = range(4, 9)
_MAX_OCCURRENCES = 3
_ROW_BITS = np.uint64(20)
_MIN_Z_SCORE, _MIN_ODDS_RATIO = 3.0, 3.0
_L1_PENALTY = 0.1
_STEPS, _STEPS_PER_PRUNING = 300, 50


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. The logit is `bias` plus the `weights` of the first three occurrences of each feature."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self, text: Column) -> Column:
        """Return the probability that the whole text is toxic. Null or empty text is scored from the bias alone."""
        index = KeyIndex(self.features)

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            logits = [np.empty(0)]
            for chunk in iter_chunks([pa.record_batch({"text": texts})]):
                indices, offsets = _lookup_features(index, chunk["text"])
                logits.append(
                    self.bias
                    + np.bincount(
                        offsets_to_row_indices(offsets),
                        self.weights.take(indices),
                        chunk.num_rows,
                    )
                )
            return pa.array(_sigmoid(np.concatenate(logits)))

        return toxicity(F.make_valid_utf8(text))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    pairing_strength: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_rows: int = 50_000,
    max_features: int = 8192,
) -> ToxicityModel:
    """Train a classifier on the documents (`doc_id`, `text`) that have `labels` (`doc_id`, `toxic` 0 or 1).

    Training uses at most `max_rows` documents, sampled by id hash, at most `max_rows` distinct counterfactual
    pairs, and the `max_features` features most associated with toxicity. Most near-duplicates are removed so
    that the words of one heavily duplicated text are not learned as toxic. `pairing_strength` is the weight
    of a pair's squared logit difference relative to the loss of one document.

    Null labels and ids are ignored, and an id with conflicting labels is treated as toxic. If there are no
    labels, every text gets the same low score.
    """
    deduped_labels = (
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    )
    sampled_labels = bounded_sample(
        deduped_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        "doc_id",
        max_rows,
    )
    labelled_df = select_clean_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    minhash_df = map_chunks(
        labelled_df, _with_minhash, "toxic int, sketch long, text string"
    )
    sample_df = store(
        minhash_df.groupBy("toxic", "sketch").agg(F.min("text").alias("text"))
    )

    features = _select_discriminative_features(sample_df, max_features)
    index = KeyIndex(features)
    training_df = map_chunks(
        sample_df, partial(_build_training_rows, index), "toxic int, present array<int>"
    )
    examples = (
        training_df.groupBy("toxic", "present")
        .count()
        .orderBy("toxic", "present")
        .toArrow()
    )
    pairs = (
        _build_counterfactual_pairs(sample_df, index, identity_terms)
        .limit(max_rows)
        .toArrow()
    )
    weights, bias = _minimise_loss(
        examples, pairs, len(features) * _MAX_OCCURRENCES, pairing_strength
    )
    weights = weights.reshape(-1, _MAX_OCCURRENCES)
    return ToxicityModel(
        features[weights.any(axis=1)], weights[weights.any(axis=1)], bias
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for every row, including duplicates and null ids or texts."""
    return docs.select("doc_id", model.probability(F.col("text")).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter `docs` to the rows whose `text` scores below `threshold`."""
    return docs.where(model.probability(F.col("text")) < threshold)


class IdentitySwapper:
    """Replaces each identity term in a sentence with another term from the same category."""

    def __init__(self, identity_terms: Sequence[Sequence[str]]) -> None:
        self._others = {
            term.lower(): [other for other in category if other != term]
            for category in identity_terms
            for term in category
        }
        self.pattern = rf"\b(?:{'|'.join(map(re.escape, self._others)) or '(?!)'})\b"

    def swap(self, sentence: str) -> str:
        """Return a deterministic, lowercased counterfactual of `sentence`."""
        sentence_hash = zlib.crc32(sentence.encode())

        def replace_term(match: re.Match) -> str:
            alternatives = self._others[match[0]] or [match[0]]
            return alternatives[sentence_hash % len(alternatives)]

        return re.sub(self.pattern, replace_term, sentence.lower())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem. The low hash bits are cleared to fit a row index."""
    words = tokenize_alphanumeric(texts)
    word_rows = offsets_to_row_indices(words.offsets)
    prefixes = words.heads()
    lengths = words.ends - words.starts
    rows, hashes = [word_rows], [words.hashes()]
    for stem_length in _STEM_LENGTHS:
        long_enough = np.flatnonzero(lengths >= stem_length)
        rows.append(word_rows[long_enough])
        hashes.append(mix64(prefixes[long_enough] & LEADING_BYTE_MASKS[stem_length]))
    return np.concatenate(rows), np.concatenate(hashes) >> _ROW_BITS << _ROW_BITS


def _lookup_features(index: KeyIndex, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's weight indices, with offsets: one per occurrence, up to `_MAX_OCCURRENCES` per feature."""
    rows, hashes = _extract_features(texts)
    indices = index.find(hashes)
    packed_keys, counts = np.unique(
        rows[indices >= 0] << 32 | indices[indices >= 0] * _MAX_OCCURRENCES,
        return_counts=True,
    )
    rows, indices = np.divmod(
        concat_ranges(packed_keys, np.minimum(counts, _MAX_OCCURRENCES)), 1 << 32
    )
    return indices, np.searchsorted(rows, np.arange(len(texts) + 1))


def _with_minhash(docs: pa.RecordBatch) -> Columns:
    """Add a single MinHash over five-word shingles. Near-duplicates usually share the same value."""
    words = tokenize_alphanumeric(docs["text"])
    hashes, offsets = hash_shingles(words.hashes(), words.offsets, 5)
    minhashes = np.full(docs.num_rows, np.iinfo(np.int64).max)
    np.minimum.at(minhashes, offsets_to_row_indices(offsets), hashes.view(np.int64))
    return docs["toxic"], minhashes, docs["text"]


def _build_training_rows(index: KeyIndex, docs: pa.RecordBatch) -> Columns:
    return docs["toxic"], build_list_array(*_lookup_features(index, docs["text"]))


def _count_document_frequencies(docs: pa.RecordBatch) -> Columns:
    rows, hashes = _extract_features(docs["text"])
    occurrences = np.sort(hashes | rows.view(np.uint64))
    occurrences = occurrences[is_run_start(occurrences)]
    hashes = occurrences >> _ROW_BITS << _ROW_BITS
    starts = np.flatnonzero(is_run_start(hashes))
    toxic = docs["toxic"].to_numpy()[occurrences - hashes]
    return (
        hashes[starts].view(np.int64),
        np.diff(starts, append=len(hashes)),
        np.add.reduceat(toxic, starts),
    )


def _select_discriminative_features(
    sample_df: DataFrame, max_features: int
) -> np.ndarray:
    """Select the top features by z-score whose toxic rate is both well above and significantly above the base rate."""
    n_rows, n_toxic = sample_df.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    base_rate = (n_toxic + 0.5) / (n_rows + 1)
    counts_df = map_chunks(
        sample_df,
        _count_document_frequencies,
        "feature long, n long, toxic long",
        max_bytes=4 << 20,
    )
    z_score = (F.sum("toxic") - base_rate * F.sum("n")) / F.sqrt(
        base_rate * (1 - base_rate) * (F.sum("n") + 1)
    )
    meets_odds_ratio = F.sum("toxic") * (
        1 - base_rate
    ) >= _MIN_ODDS_RATIO * base_rate * (F.sum("n") - F.sum("toxic"))
    significant_df = (
        counts_df.groupBy("feature")
        .agg(F.when(meets_odds_ratio, z_score).alias("z"))
        .where(F.col("z") >= _MIN_Z_SCORE)
    )
    return (
        significant_df.orderBy(F.desc("z"), "feature")
        .limit(max_features)
        .toArrow()["feature"]
        .to_numpy()
        .view(np.uint64)
    )


def _build_counterfactual_pairs(
    sample_df: DataFrame, index: KeyIndex, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the features `lost` and `gained` by swapping a sentence's identity terms, by descending `count`."""
    swapper = IdentitySwapper(identity_terms)

    def featurise_pairs(batch: pa.RecordBatch) -> Columns:
        swapped = pa.array(map(swapper.swap, batch["text"].to_pylist()), pa.string())
        return [
            build_list_array(*_lookup_features(index, texts))
            for texts in (batch["text"], swapped)
        ]

    has_identity_term = F.lower("text").rlike(swapper.pattern)
    sentences_df = sample_df.select(
        F.explode(F.split("text", r"[.!?\n]+")).alias("text")
    ).where(has_identity_term)
    pairs_df = map_chunks(
        sentences_df, featurise_pairs, "before array<int>, after array<int>"
    )
    diff_df = pairs_df.selectExpr(
        "array_except(before, after) AS lost", "array_except(after, before) AS gained"
    )
    return (
        diff_df.groupBy("lost", "gained")
        .count()
        .orderBy(F.desc("count"), "lost", "gained")
    )


class _SparseBinaryMatrix:
    """A sparse binary matrix, built from each row's list of non-zero column indices."""

    def __init__(self, column_indices: pa.ChunkedArray, n_columns: int) -> None:
        self._columns, offsets = flatten_list_array(column_indices.combine_chunks())
        self._rows = offsets_to_row_indices(offsets)
        self._shape = (len(column_indices), n_columns)

    def keep_columns(self, column_mask: np.ndarray) -> None:
        entry_mask = column_mask[self._columns]
        self._rows, self._columns = self._rows[entry_mask], self._columns[entry_mask]

    def row_totals(self, column_weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, column_weights[self._columns], self._shape[0])

    def column_totals(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._columns, row_weights[self._rows], self._shape[1])


def _minimise_loss(
    examples: pa.Table, pairs: pa.Table, n_features: int, pairing_strength: float
) -> tuple[np.ndarray, float]:
    """Minimise log loss plus the pairing and L1 penalties with Rprop, which needs no learning rate."""
    design_matrix = _SparseBinaryMatrix(examples["present"], n_features)
    lost = _SparseBinaryMatrix(pairs["lost"], n_features)
    gained = _SparseBinaryMatrix(pairs["gained"], n_features)
    labels = examples["toxic"].to_numpy()
    example_counts = examples["count"].to_numpy()
    pair_counts = pairs["count"].to_numpy()

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        residuals = example_counts * (
            _sigmoid(bias + design_matrix.row_totals(weights)) - labels
        )
        pair_grads = (
            2
            * pairing_strength
            * pair_counts
            * (gained.row_totals(weights) - lost.row_totals(weights))
        )
        weight_grads = (
            design_matrix.column_totals(residuals)
            + gained.column_totals(pair_grads)
            - lost.column_totals(pair_grads)
        )
        # A pseudo-observation with no features and a label of 0.1 keeps the bias finite for any set of labels.
        return np.append(
            weight_grads + _L1_PENALTY, residuals.sum() + _sigmoid(bias) - 0.1
        )

    parameters = np.zeros(n_features + 1)
    prev_sign = np.zeros(n_features + 1)
    step_sizes = np.full(n_features + 1, 0.1)
    for step in range(1, _STEPS + 1):
        grad_sign = np.sign(compute_gradient(parameters[:-1], parameters[-1]))
        grad_sign[:-1][(parameters[:-1] == 0) & (grad_sign[:-1] > 0)] = 0
        sign_product = grad_sign * prev_sign
        step_sizes = (
            step_sizes
            * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0)
        ).clip(1e-4, 0.5)
        prev_sign = np.where(sign_product < 0, 0, grad_sign)
        parameters -= prev_sign * step_sizes
        parameters[:-1] = parameters[:-1].clip(min=0)
        if step % _STEPS_PER_PRUNING == 0:
            design_matrix.keep_columns(parameters[:-1] > 0)
    return parameters[:-1], float(parameters[-1])
