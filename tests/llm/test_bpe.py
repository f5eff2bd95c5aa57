import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shadowsift.llm.bpe_stream import (
    StreamingDecoder,
    StreamingEncoder,
    decode_ids,
    encode_texts,
    compute_lookahead,
)
from shadowsift.llm.bpe_vocabulary import Vocabulary, tokenizer_path
from shadowsift.llm.token_counts import count_tokens
from shadowsift.sources.local import create_local_df
from tests.llm.corpora import make_documents_df, prose
from tests.support import assert_rows_equal

FRAGMENTS = [
    *[
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "　",
        "\x1c",
        "\x85",
        "\x00",
        "'s",
        "'LL",
        "it",
        "É",
        "é",
        "́",
    ],
    *["ΟΔΟΣ", "İ", "ß", "世界", "한", "👩‍💻", "12", "½", "!?", "aaaaa"],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]
TEXTS = [None, "", " ", "".join(FRAGMENTS), " ".join(FRAGMENTS)]
TEXTS += [prose(50_000, 0), prose(3000, 1).replace(" ", ""), "a" * 5001]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary(path)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return StreamingEncoder(vocabulary)


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_decoded_text_and_counts_match_reference_tokenizer(spark, path, library):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id")]
    expected = [
        (
            doc_id,
            ids := encode_with_reference(library, text),
            library.decode(ids, False),
        )
        for doc_id, text in rows
    ]
    docs_df = make_documents_df(spark, rows).coalesce(2)
    assert_rows_equal(encode_texts(docs_df, path, round_trip=True), expected)
    expected_counts = [
        (doc_id, len((text or "").encode()), len(encode_with_reference(library, text)))
        for doc_id, text in rows
    ]
    assert_rows_equal(count_tokens(docs_df, path), expected_counts)


def test_decoding_skips_null_and_unknown_ids(spark, path, library):
    encoded_df = create_local_df(
        spark,
        [(1, None), (2, []), (3, [-1, 10**6, None, 600, 700])],
        "doc_id int, ids array<int>",
    )
    assert_rows_equal(
        decode_ids(encoded_df, path),
        [(1, ""), (2, ""), (3, library.decode([600, 700]))],
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.one_of(st.sampled_from(FRAGMENTS), st.text(max_size=5))).map(
            "".join
        ),
        max_size=5,
    )
)
def test_encoding_matches_reference_tokenizer_for_arbitrary_text(
    library, encoder, texts
):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        encode_with_reference(library, text) for text in texts
    ]


def test_long_word_emits_stable_tokens_incrementally(library, vocabulary, encoder):
    word = "".join(
        random.Random(0).choices(
            ["inter", "nation", "al", "a", "aa", "the", "re", "ing", "s"], k=4000
        )
    )
    ((symbols, offsets, _),) = vocabulary.pre_tokens(pa.array([word.encode()]))
    steps = list(encoder.stable_tokens(symbols, offsets))
    assert len(steps) > len(word) / encoder.capacity
    assert np.concatenate([ids for _, ids in steps]).tolist() == encode_with_reference(
        library, word
    )


def test_lookahead_only_follows_merge_chains_of_increasing_rank():
    a, b, c, d, e = range(5)
    right_to_left_merges = np.array([(d, e, 5), (c, d, 6), (b, c, 7), (a, b, 8)])
    assert compute_lookahead(right_to_left_merges) == 4
    assert compute_lookahead(right_to_left_merges[::-1]) == 1


@settings(deadline=None)
@given(st.lists(st.one_of(st.integers(90, 255), st.integers(0, 49_407)), max_size=20))
def test_incremental_decoding_matches_batch_decoding(library, vocabulary, ids):
    decoder = StreamingDecoder(vocabulary)
    text = "".join(decoder.feed(np.array([token_id])) for token_id in ids)
    assert len(decoder.pending) <= 3
    assert text + decoder.finish() == library.decode(ids, skip_special_tokens=False)


def test_rejects_out_of_order_merges(path, tmp_path):
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    spec["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="must come after"):
        Vocabulary(str(tmp_path / "reversed.json"))
