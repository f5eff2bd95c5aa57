"""Exact substring deduplication using suffix sorting by bucket-pointer refinement.

The sort follows Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction",
2007. A *window* is the first `min_bytes` bytes of a suffix. To distribute the sort, windows are partitioned
by their *anchor* (minimizer), the minimum hash over the window's q-grams. Equal windows have the same
anchor, as do most adjacent windows, so these are shuffled together as one *segment* of text.

1. Filter out segments whose anchor is unique in the corpus. They cannot repeat, so their bytes are not
   sent to the sort. Anchors are batched into arrays, shuffled to shards of bounded size and counted there.
2. Deduplicate the remaining text spans and split them into segments. Anchors that are still skewed are
   split using longer q-grams.
3. Sort the suffixes of distinct segments that share an anchor, and emit the first occurrence of each
   window.
4. Remove the bytes of all other windows from each document.

Hashes are only used for partitioning. Window equality is always checked on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shadowsift.functions.hashing import mix64
from shadowsift.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    pack_byte_8grams,
    find_flagged_ranges,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    find_row_indices,
    is_run_start,
    flatten_list_array,
)
from shadowsift.llm.batches import Columns, map_chunks, map_group_batches, iter_chunks
from shadowsift.llm.tables import store, select_clean_texts

# A run of consecutive windows is packed into one integer: start * _RUN_PACKING_BASE + length.
_RUN_PACKING_BASE = 256
_MAX_RUN_LENGTH = _RUN_PACKING_BASE - 1
_CACHE_CHUNK_BYTES = 1 << 16
_SORT_CHUNK_BYTES = 1 << 18
_GRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHARD_BYTES = 1 << 24
_SHARD_BATCH_BYTES = 1 << 24
# Sentinel (an empty run) that replaces all runs of an anchor already known to repeat.
_REPEATED_RUN = 0
_RUN_BATCH_SCHEMA = "shard long, doc_id array<long>, run array<long>"
_ANCHOR_BATCH_SCHEMA = f"{_RUN_BATCH_SCHEMA}, anchor array<long>"
_SPANS_SCHEMA = "segment binary, doc_id long, start long"
_SEGMENTS_SCHEMA = f"anchor long, uses long, {_SPANS_SCHEMA}"


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 100, max_segments: int = 512
) -> DataFrame:
    """Remove from each `text` all bytes covered by a `min_bytes`-byte substring that also occurs earlier.

    Occurrences are ordered by `doc_id`, then by start offset. Texts are compared as UTF-8 bytes. Substrings
    may overlap but never cross documents, and are always matched against the original input. Returns one row
    per `doc_id` with `n_bytes`, `removed` (maximal byte ranges, as `start` and exclusive `end`) and `kept`
    (the remaining bytes, which may split a multi-byte character). `max_segments` limits skew by capping the
    number of segments a task receives per anchor; it does not affect the result.

    Null text is treated as empty. Rows with the same id are assumed to be duplicates and counted once, rows
    with a null id are dropped, and empty input returns no rows.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    gram, *longer_grams = sorted(
        {max(8, min_bytes // 3), max(8, 4 * min_bytes // 5), min_bytes}
    )
    texts = select_clean_texts(docs).where("doc_id IS NOT NULL")

    n_shards = (
        docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _SHARD_BYTES + 1
    partitions = max(n_shards, docs.sparkSession.sparkContext.defaultParallelism)
    unique_runs = store(_find_unique_runs(texts, min_bytes, gram, n_shards, partitions))

    with_unique_runs = texts.repartition(partitions, "doc_id").join(
        unique_runs.hint("shuffle_hash"), "doc_id", "left"
    )
    shared_spans = _deduplicate_segments(
        map_chunks(
            with_unique_runs,
            partial(_extract_shared_spans, window=min_bytes),
            _SPANS_SCHEMA,
        )
    )
    split_fn = partial(_anchor_segments, window=min_bytes, gram=gram)
    segments = store(map_chunks(shared_spans, split_fn, _SEGMENTS_SCHEMA, "segment"))
    non_skewed_dfs = []
    for longer_gram in longer_grams:
        skewed_anchors = store(
            segments.groupBy("anchor")
            .count()
            .where(F.col("count") > max_segments)
            .select("anchor")
        )
        if skewed_anchors.isEmpty():
            break
        non_skewed_dfs.append(segments.join(skewed_anchors, "anchor", "left_anti"))
        split_fn = partial(_split_segments, window=min_bytes, gram=longer_gram)
        skewed_segments = _deduplicate_segments(
            segments.join(skewed_anchors, "anchor", "left_semi")
        )
        segments = _deduplicate_segments(
            map_chunks(
                skewed_segments,
                split_fn,
                _SEGMENTS_SCHEMA,
                "segment",
                _SORT_CHUNK_BYTES,
            )
        )

    all_segments = reduce(DataFrame.union, non_skewed_dfs, segments)
    find_first_runs = partial(_find_first_occurrences, window=min_bytes)
    first_runs = map_group_batches(
        all_segments, "anchor", find_first_runs, "doc_id long, run long", partitions
    )
    first_runs = store(
        first_runs.groupBy("doc_id").agg(F.collect_list("run").alias("first"))
    )
    annotated_docs = with_unique_runs.join(
        first_runs.hint("shuffle_hash"), "doc_id", "left"
    ).dropDuplicates(["doc_id"])
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_chunks(
        annotated_docs, partial(_strip_repeated_spans, window=min_bytes), schema
    )


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start index of each suffix's bucket in the suffix array sorted by the first `depth` bytes.

    Suffixes are initially bucketed by their leading 8-gram. Each pass sorts the buckets by the pointers at
    a later offset, and the updated pointers become the next pass's sort keys, doubling the sorted depth.
    Singleton buckets are skipped in later passes. Pointers of the last `depth` - 1 suffixes are not meaningful.
    """
    pointers = np.zeros(len(data) + depth, np.int64)
    suffixes = np.arange(len(data))
    keys = pack_byte_8grams(data).byteswap()
    sorted_depth = 8
    while True:
        # After the first pass the keys are nearly sorted, which makes the stable sort faster.
        order = np.argsort(keys, stable=sorted_depth > 8)
        suffixes, is_bucket_start = suffixes[order], is_run_start(keys[order])
        indices, old_pointers = np.arange(len(suffixes)), pointers[suffixes]
        new_start, old_start = (
            np.maximum.accumulate(indices * mask)
            for mask in (is_bucket_start, is_run_start(old_pointers))
        )
        pointers[suffixes] = old_pointers + new_start - old_start
        suffixes = suffixes[~(is_bucket_start & np.roll(is_bucket_start, -1))]
        if sorted_depth == depth or not suffixes.size:
            return pointers[: len(data)]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = pointers[suffixes] * len(data) + pointers[suffixes + offset]
        sorted_depth += offset


class _Runs(NamedTuple):
    """Runs of consecutive windows: row index, start position in the flat byte buffer, length and anchor.

    `uses` is greater than 1 when the anchor recurs within the run, as in periodic text that repeats itself.
    """

    rows: np.ndarray
    places: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    uses: np.ndarray


def _sliding_reduce(
    values: np.ndarray,
    current_width: int,
    width: int,
    combine: Callable[..., np.ndarray],
) -> np.ndarray:
    """Combine sliding-window aggregates over `current_width` positions into aggregates over `width` positions."""
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _compute_window_anchors(
    data: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of the window at each position, and whether the window's last q-gram hashes to it."""
    anchors = np.zeros(len(data), np.uint64)
    anchor_is_last = np.zeros(len(data), dtype=bool)
    for start in range(0, len(data) - window + 1, _CACHE_CHUNK_BYTES):
        hashes = mix64(
            pack_byte_8grams(data[start : start + _CACHE_CHUNK_BYTES + window - 1])[:-7]
        )
        hashes = _sliding_reduce(
            hashes, 8, gram, lambda left, right: (left * _GRAM_HASH_MULTIPLIER) ^ right
        )
        min_hashes = _sliding_reduce(hashes, 1, window - gram + 1, np.minimum)
        anchors[start : start + len(min_hashes)] = min_hashes
        anchor_is_last[start : start + len(min_hashes)] = (
            hashes[window - gram :] == min_hashes
        )
    return anchors.view(np.int64), anchor_is_last


def _count_windows(offsets: np.ndarray, window: int) -> np.ndarray:
    return (np.diff(offsets) - window + 1).clip(min=0)


def _find_runs(data: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> _Runs:
    """Split each row's windows into runs that share an anchor, at most `_MAX_RUN_LENGTH` windows long."""
    anchors, anchor_is_last = _compute_window_anchors(data, window, gram)
    is_boundary = np.append(is_run_start(anchors), True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    rows = find_row_indices(offsets, bounds[:-1])
    lengths = (
        np.minimum(bounds[1:], offsets[rows + 1] - window + 1) - bounds[:-1]
    ).clip(min=0)
    n_splits = -(-lengths // _MAX_RUN_LENGTH)
    run_indices = offsets_to_row_indices(lengths_to_offsets(n_splits))
    split_offsets = _MAX_RUN_LENGTH * concat_ranges(np.zeros_like(n_splits), n_splits)
    positions = bounds[run_indices] + split_offsets
    lengths = np.minimum(lengths[run_indices] - split_offsets, _MAX_RUN_LENGTH)
    lo, hi = np.searchsorted(
        np.flatnonzero(anchor_is_last), [positions + 1, positions + lengths]
    )
    return _Runs(rows[run_indices], positions, lengths, anchors[positions], 1 + hi - lo)


def _extract_segments(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return build_binary_array(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def _ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions covered by any of the ranges."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.subtract.at(deltas, ends, np.int32(1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _packed_runs_to_mask(packed_runs: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the windows covered by each row's packed runs."""
    packed, list_offsets = flatten_list_array(packed_runs)
    rows, (starts, lengths) = offsets_to_row_indices(list_offsets), np.divmod(
        packed, _RUN_PACKING_BASE
    )
    positions = offsets[rows] + starts
    row_ends = offsets[rows + 1]
    return _ranges_to_mask(
        offsets[-1],
        np.minimum(positions, row_ends),
        np.minimum(positions + lengths, row_ends),
    )


def _find_unique_runs(
    texts: DataFrame, window: int, gram: int, n_shards: int, partitions: int
) -> DataFrame:
    """Return a `unique` array per `doc_id` with the packed runs whose anchor occurs only once in the corpus."""

    def filter_unique_runs(shard_batches: pa.Table) -> pa.Table:
        doc_ids, runs, _ = _deduplicate_anchors(*_flatten_shard_batches(shard_batches))
        doc_ids = doc_ids[runs != _REPEATED_RUN]
        runs = runs[runs != _REPEATED_RUN]
        return pa.table(
            _group_by_shard(doc_ids, n_shards, doc_ids, runs),
            ["shard", "doc_id", "run"],
        )

    def group_by_document(shard_batches: pa.Table) -> pa.Table:
        return pa.table(
            _collect_lists_by_key(*_flatten_shard_batches(shard_batches)),
            ["doc_id", "unique"],
        )

    shard_fn = partial(_shard_anchor_runs, window=window, gram=gram, n_shards=n_shards)
    anchors = map_chunks(
        texts, shard_fn, _ANCHOR_BATCH_SCHEMA, max_bytes=_SHARD_BATCH_BYTES
    )
    unique_runs = (
        anchors.repartition(partitions, "shard")
        .groupBy("shard")
        .applyInArrow(filter_unique_runs, _RUN_BATCH_SCHEMA)
    )
    shards = unique_runs.repartition(partitions, "shard").groupBy("shard")
    return shards.applyInArrow(group_by_document, "doc_id long, unique array<long>")


def _collect_lists_by_key(keys: np.ndarray, *columns: np.ndarray) -> Columns:
    """Group by `keys`, returning the distinct keys and one list of values per key for each column."""
    order = np.argsort(keys)
    starts = np.flatnonzero(is_run_start(keys[order]))
    return [
        keys[order[starts]],
        *(
            build_list_array(column[order], np.append(starts, len(keys)))
            for column in columns
        ),
    ]


def _group_by_shard(keys: np.ndarray, n_shards: int, *columns: np.ndarray) -> Columns:
    return _collect_lists_by_key(
        (mix64(keys.view(np.uint64)) % np.uint64(n_shards)).view(np.int64), *columns
    )


def _flatten_shard_batches(shard_batches: pa.Table) -> list[np.ndarray]:
    return [
        flatten_list_array(column.combine_chunks())[0]
        for column in shard_batches.drop_columns("shard").columns
    ]


def _deduplicate_anchors(
    doc_ids: np.ndarray, runs: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return one entry per anchor, with its run set to `_REPEATED_RUN` if the anchor had duplicates."""
    order = np.argsort(anchors)
    is_group_start = is_run_start(anchors[order])
    distinct_indices = order[is_group_start]
    return (
        doc_ids[distinct_indices],
        np.where(
            np.roll(is_group_start, -1)[is_group_start],
            runs[distinct_indices],
            _REPEATED_RUN,
        ),
        anchors[distinct_indices],
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    key_columns = segments.drop("doc_id", "start").columns
    earliest = segments.groupBy(key_columns).agg(
        F.min(F.struct("doc_id", "start")).alias("earliest")
    )
    return store(earliest.select(*key_columns, "earliest.*"))


def _extract_anchor_runs(docs: pa.RecordBatch, window: int, gram: int) -> Columns:
    data, offsets = flatten_binary_array(docs["text"])
    runs = _find_runs(data, offsets, window, gram)
    packed = (runs.places - offsets[runs.rows]) * _RUN_PACKING_BASE + runs.lengths
    return (
        docs["doc_id"].to_numpy()[runs.rows],
        np.where(runs.uses == 1, packed, _REPEATED_RUN),
        runs.anchors,
    )


def _shard_anchor_runs(
    docs: pa.RecordBatch, window: int, gram: int, n_shards: int
) -> Columns:
    chunk_runs = [
        _extract_anchor_runs(chunk, window, gram) for chunk in iter_chunks([docs])
    ]
    doc_ids, runs, anchors = _deduplicate_anchors(
        *map(np.concatenate, zip(*chunk_runs))
    )
    return _group_by_shard(anchors, n_shards, doc_ids, runs, anchors)


def _unlisted_windows_mask(
    docs: pa.RecordBatch, offsets: np.ndarray, window: int, *columns: str
) -> np.ndarray:
    """Return a boolean mask of the windows in `docs` not covered by the packed runs in `columns`."""
    mask = _ranges_to_mask(
        offsets[-1], offsets[:-1], offsets[:-1] + _count_windows(offsets, window)
    )
    for column in columns:
        mask &= ~_packed_runs_to_mask(docs[column], offsets)
    return mask


def _extract_shared_spans(docs: pa.RecordBatch, window: int) -> Columns:
    data, offsets = flatten_binary_array(docs["text"])
    starts, ends = find_flagged_ranges(
        _unlisted_windows_mask(docs, offsets, window, "unique"), offsets
    )
    rows = find_row_indices(offsets, starts)
    return (
        _extract_segments(data, starts, ends - starts + window - 1),
        docs["doc_id"].take(rows),
        starts - offsets[rows],
    )


def _trim_to_first_occurrences(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Trim segments to the runs of windows that are the first occurrence in their bucket."""
    # No window belongs to two segments, so sorting the segments puts all windows in corpus order.
    segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, offsets = flatten_binary_array(segments["segment"])
    positions = concat_ranges(offsets[:-1], _count_windows(offsets, window))
    first_positions = np.full(len(data), len(data))
    np.minimum.at(first_positions, bucket_pointers(data, window)[positions], positions)
    is_first = np.zeros(len(data) + 1, dtype=bool)
    is_first[first_positions] = True

    starts, ends = find_flagged_ranges(is_first[:-1], offsets)
    rows = find_row_indices(offsets, starts)
    return pa.record_batch(
        {
            "segment": _extract_segments(data, starts, ends - starts + window - 1),
            "doc_id": segments["doc_id"].take(rows),
            "start": segments["start"].to_numpy()[rows] + starts - offsets[rows],
        }
    )


def _split_segments(segments: pa.RecordBatch, window: int, gram: int) -> Columns:
    """Deduplicate windows within the batch, then recompute their anchors using longer q-grams."""
    return _anchor_segments(_trim_to_first_occurrences(segments, window), window, gram)


def _anchor_segments(segments: pa.RecordBatch, window: int, gram: int) -> Columns:
    data, offsets = flatten_binary_array(segments["segment"])
    runs = _find_runs(data, offsets, window, gram)
    run_segments = _extract_segments(data, runs.places, runs.lengths + window - 1)
    starts = segments["start"].to_numpy()[runs.rows] + runs.places - offsets[runs.rows]
    return (
        runs.anchors,
        runs.uses,
        run_segments,
        segments["doc_id"].take(runs.rows),
        starts,
    )


def _find_first_occurrences(segments: pa.RecordBatch, window: int) -> Columns:
    """Return the packed runs of first-occurrence windows. Segments whose anchor is unique after deduplication are kept whole."""
    segments = segments.sort_by(
        [(name, "ascending") for name in ("anchor", "doc_id", "start")]
    )
    _, first_indices = np.unique(
        segments["segment"].dictionary_encode().indices.to_numpy(), return_index=True
    )
    segments = segments.take(first_indices)
    is_group_start = is_run_start(segments["anchor"].to_numpy())
    is_singleton = (
        is_group_start
        & np.roll(is_group_start, -1)
        & (segments["uses"].to_numpy() == 1)
    )
    first_segments = segments.filter(is_singleton).select(
        ["segment", "doc_id", "start"]
    )
    if not is_singleton.all():
        first_segments = pa.concat_batches(
            [
                first_segments,
                _trim_to_first_occurrences(segments.filter(~is_singleton), window).cast(
                    first_segments.schema
                ),
            ]
        )
    lengths = _count_windows(flatten_binary_array(first_segments["segment"])[1], window)
    return (
        first_segments["doc_id"],
        first_segments["start"].to_numpy() * _RUN_PACKING_BASE + lengths,
    )


def _strip_repeated_spans(docs: pa.RecordBatch, window: int) -> Columns:
    data, offsets = flatten_binary_array(docs["text"])
    is_repeated = _unlisted_windows_mask(docs, offsets, window, "unique", "first")
    run_starts, run_ends = find_flagged_ranges(is_repeated, offsets)
    is_removed = _ranges_to_mask(len(data), run_starts, run_ends + window - 1)

    starts, ends = find_flagged_ranges(is_removed, offsets)
    span_offsets = np.searchsorted(starts, offsets)
    doc_starts = offsets[find_row_indices(offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    remaining_bytes = build_binary_array(
        data[~is_removed], offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    return (
        docs["doc_id"],
        np.diff(offsets),
        build_list_array(spans, span_offsets),
        remaining_bytes,
    )
