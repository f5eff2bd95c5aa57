"""End-to-end pipeline tests on a corpus with known cases for each stage. The insult and password are synthetic."""

from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from shadowsift.llm.bpe_vocabulary import tokenizer_path
from shadowsift.llm.queries import TOKENIZER
from shadowsift.llm.tables import read_table, store
from tests.llm.corpora import (
    replace_random_words,
    prose,
    add_clashing_columns,
    write_corpus,
)
from tests.support import assert_rows_equal

QUESTION = prose(30, "question")
CLEAN_DOCS = {doc_id: prose(200, doc_id) for doc_id in range(60)} | {
    60: None,
    61: "",
    62: prose(100_000, "long"),
}
TOXIC_DOCS = {doc_id: f"{prose(50, doc_id)} nitwit" for doc_id in range(100, 115)}
DUPLICATE_DOCS = {200: CLEAN_DOCS[0], 201: replace_random_words(CLEAN_DOCS[1], 2, 0)}
CONTAMINATED_DOCS = {300: f"{prose(50, 300)} {replace_random_words(QUESTION, 3, 0)}"}
DOCS_WITH_SECRETS = {400: "log in with password=correct-horse please"}


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    texts = (
        CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | DOCS_WITH_SECRETS
    )
    rows = [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, None, int(doc_id in TOXIC_DOCS))
        for doc_id in [*range(50), *range(100, 112)]
    ]
    edge_case_rows = [rows[5], (None, "no id", "en", "web", None)]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=rows + edge_case_rows,
        labels=labels,
        benchmark=[(1, QUESTION)],
    )

    docs_df = source_df = add_clashing_columns(
        read_table(spark, corpus_dir, "documents")
    )
    for (_, stage), expected_removed_ids in zip(
        STAGES[:-1],
        [TOXIC_DOCS, [*DUPLICATE_DOCS, None], CONTAMINATED_DOCS, []],
        strict=True,
    ):
        input_ids = {row.doc_id for row in docs_df.collect()}
        docs_df = store(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == source_df.dtypes
        assert input_ids - {row.doc_id for row in docs_df.collect()} == set(
            expected_removed_ids
        )

    expected_texts = CLEAN_DOCS | {400: "log in with [REDACTED] please"}
    assert_rows_equal(
        docs_df.where("n_chars <=> length(text)").select("doc_id", "text"),
        expected_texts.items(),
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    expected = [
        (doc_id, token_ids := tokenizer.encode(text or "").ids, len(token_ids))
        for doc_id, text in expected_texts.items()
    ]
    assert_rows_equal(STAGES[-1][1](spark, docs_df, corpus_dir), expected)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result_df = run(spark, write_corpus(spark, tmp_path))
    assert result_df.columns == ["doc_id", "ids", "n_tokens"] and result_df.isEmpty()
