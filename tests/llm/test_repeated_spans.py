import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shadowsift.llm import repeated_spans
from shadowsift.llm.repeated_spans import bucket_pointers, remove_repeated_spans
from tests.llm.brute_force import remove_duplicate_spans
from tests.llm.corpora import make_documents_df, replace_random_words, prose
from tests.support import assert_rows_equal


def make_corpus():
    """Build a corpus of exact and near duplicates, a shared passage, periodic and very long texts, and edge cases."""
    passage = prose(40, "passage")
    texts = [replace_random_words(prose(150, "base"), n % 4, n) for n in range(20)] + [
        prose(50, "copy")
    ] * 40
    texts += [
        f"{prose(n, n)} {passage[n : 90 + 2 * n]} {prose(30, -n)}" for n in range(60)
    ]
    texts += [
        None,
        "",
        "short",
        "a" * 99,
        "a" * 100,
        "a" * 5000,
        "ab" * 700,
        "é" * 51,
        "\x00" * 300,
        "世界" * 40,
    ]
    texts += [prose(40_000, "long") + passage + prose(300, "long")]
    return dict(zip(random.Random(0).sample(range(-50, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("min_bytes", "max_segments"), [(100, 512), (100, 2), (13, 512)]
)
def test_span_removal_matches_brute_force(spark, min_bytes, max_segments):
    texts = make_corpus()
    docs_df = make_documents_df(
        spark, [*texts.items(), *list(texts.items())[:5], (None, "a" * 200)]
    )
    assert_rows_equal(
        remove_repeated_spans(docs_df, min_bytes, max_segments),
        remove_duplicate_spans(texts, min_bytes),
    )


def test_partition_count_scales_with_corpus_size_without_changing_results(
    spark, monkeypatch
):
    monkeypatch.setattr(repeated_spans, "_SHARD_BYTES", 10_000)
    texts = make_corpus()
    result_df = remove_repeated_spans(make_documents_df(spark, texts))
    assert (
        result_df.rdd.getNumPartitions()
        >= sum(len(text or "") for text in texts.values()) // 10_000
    )
    assert_rows_equal(result_df, remove_duplicate_spans(texts, 100))


def test_identical_segments_skip_suffix_sorting(monkeypatch):
    monkeypatch.setattr(
        repeated_spans, "bucket_pointers", lambda *_: pytest.fail("sorted suffixes")
    )
    duplicate_segments = {
        "anchor": [7, 7],
        "uses": [1, 1],
        "segment": [b"abcdefghij"] * 2,
        "doc_id": [5, 2],
        "start": [0, 1],
    }
    doc_ids, runs = repeated_spans._find_first_occurrences(
        pa.record_batch(duplicate_segments), window=8
    )
    assert (doc_ids.to_pylist(), runs.tolist()) == ([2], [256 + 3])


def test_matches_do_not_cross_document_boundaries(spark):
    text = prose(60, "whole").encode().hex()[:150]
    docs_df = make_documents_df(
        spark, {1: text[:75], 2: text[75:], 3: text, 4: text[:99], 5: text[50:]}
    ).coalesce(1)
    assert_rows_equal(
        remove_repeated_spans(docs_df).where("size(removed) > 0"),
        [(5, 100, [(0, 100)], b"")],
    )


@given(
    st.lists(st.sampled_from([b"a", b"ab", b"a" * 9, b"\x00", b"\xff"]), min_size=1),
    st.integers(8, 40),
)
def test_bucket_pointers_order_suffixes_by_prefix(chunks, depth):
    data = b"".join(chunks)
    prefixes = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    pointers = bucket_pointers(np.frombuffer(data, np.uint8), depth)[: len(prefixes)]
    assert np.unique(pointers, return_inverse=True)[1].tolist() == list(
        map(sorted(set(prefixes)).index, prefixes)
    )
