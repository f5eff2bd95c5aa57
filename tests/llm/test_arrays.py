import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from shadowsift.llm.arrays import KeyIndex
from shadowsift.llm.batches import iter_chunks
from shadowsift.llm.words import (
    tokenize_alphanumeric,
    hash_shingles,
    tokenize_on_whitespace,
)
from tests.llm.brute_force import split_words

KEYS = st.one_of(st.integers(0, 20), st.integers(0, 2**64 - 1))
TEXTS = st.lists(
    st.one_of(st.none(), st.text("abA é\t\n\x0b\x1c\x00\xa0", max_size=60)), max_size=8
)


@given(st.lists(KEYS, unique=True), st.lists(KEYS))
def test_key_index_finds_exactly_the_indexed_keys(keys, probe_keys):
    positions = KeyIndex(np.array(keys, np.uint64)).find(
        np.array(keys + probe_keys, np.uint64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]


@given(TEXTS)
def test_whitespace_tokens_respect_text_boundaries_and_hash_by_content(texts):
    words = tokenize_on_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.strings().to_pylist() == expected
    assert np.diff(words.offsets).tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_alphanumeric_tokenizer_ignores_case_and_punctuation():
    words = tokenize_alphanumeric(pa.array(["“Été”—isn't\xa0it_2?", "世界。Да"]))
    assert [word.decode() for word in words.strings().to_pylist()] == [
        "été",
        "isn",
        "t",
        "it",
        "2",
        "世界",
        "да",
    ]


def test_shingle_hashes_are_order_sensitive_and_short_texts_yield_one_shingle():
    words = tokenize_on_whitespace(
        pa.array(["a b c a b c", "", "c b a", "a b", "a", "a b"])
    )
    hashes, offsets = hash_shingles(words.hashes(), words.offsets, 3)
    assert np.diff(offsets).tolist() == [4, 0, 1, 1, 1, 1]
    assert [hashes.tolist().index(value) for value in hashes] == [
        0,
        1,
        2,
        0,
        4,
        5,
        6,
        5,
    ]


def test_chunks_preserve_all_rows_and_exceed_max_bytes_by_at_most_one_row():
    texts = ["x" * 4, None, "x" * 50, "", "x" * 9, "x" * 9, "x"]
    text_chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], max_bytes=10)
    ]
    assert sum(text_chunks, []) == texts
    assert all(
        sum(len(text or "") for text in chunk[:-1]) < 10 for chunk in text_chunks
    )
