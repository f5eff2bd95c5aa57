"""Validate the built-in queries on the shared corpus against reference SQL, brute force or held-out labels."""

import hashlib
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shadowsift.llm import queries, queries_sql
from shadowsift.llm.bpe_vocabulary import tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import write_corpus
from tests.support import assert_rows_equal, get_test_data_dir


@pytest.fixture(scope="module")
def folder():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"))


def sha256(data):
    return hashlib.sha256(
        data if isinstance(data, bytes) else data.encode()
    ).hexdigest()


def run_sql(sql, folder):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{folder}/{table_name}.parquet'"
            )
        return connection.sql(sql).fetchall()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.embedding_duplicates, queries_sql.EMBEDDING_GROUPS_SQL),
        (queries.document_duplicates, queries_sql.DOCUMENT_GROUPS_SQL),
    ],
    ids=["embeddings", "documents"],
)
def test_duplicates_match_reference_sql(spark, folder, query, sql):
    assert_rows_equal(query(spark, folder), run_sql(sql, folder))


def test_page_texts(spark, folder):
    pages = pq.read_table(f"{folder}/pages.parquet").to_pylist()
    articles = [brute_force.extract_article_text(page["html"]) for page in pages]
    expected = [
        (page["page_id"], page["url"], text, len(text))
        for page, text in zip(pages, articles)
    ]
    assert_rows_equal(queries.page_texts(spark, folder), expected)


def test_token_digests_and_counts(spark, folder, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))
    encoded = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    expected_digests = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encoded.items()
    ]
    assert_rows_equal(queries.token_digests(spark, folder), expected_digests)
    expected_counts = [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 2048)
        for doc_id, ids in encoded.items()
    ]
    assert_rows_equal(queries.token_counts(spark, folder), expected_counts)


def test_toxicity_scores_on_held_out_labels(spark):
    labels_pdf = pq.read_table(
        f"{get_test_data_dir('sf0.1')}/labels.parquet"
    ).to_pandas()
    held_out_pdf = (
        queries.toxicity_scores(spark, get_test_data_dir("sf0.1"))
        .toPandas()
        .merge(labels_pdf)
        .query("held_out")
    )
    assert len(held_out_pdf) == pytest.approx(len(labels_pdf) / 5, rel=0.1)
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.85
    assert held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() < 0.005


def test_repeated_passages(spark, folder, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes),
        )
        for doc_id, n_bytes, spans, remaining_bytes in brute_force.remove_duplicate_spans(
            texts, 100
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, folder), expected)


def test_language_model_scores(spark, folder, texts):
    training_texts = [
        text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 5 != 1
    ]
    scores_pdf = queries.language_model_scores(spark, folder).toPandas()
    unigram_scores = scores_pdf[
        ["doc_id", "n_tokens", "n_known", "base_score"]
    ].itertuples(index=False)
    assert_rows_equal(
        unigram_scores,
        brute_force.compute_unigram_scores(training_texts, texts.items()),
    )
    assert set(scores_pdf.train_tokens) == {
        scores_pdf.n_tokens[~scores_pdf.held_out].sum()
    }
    assert (scores_pdf.score > scores_pdf.base_score)[scores_pdf.held_out].mean() > 0.95


def test_benchmark_leaks_flags_all_verbatim_matches_and_few_other_documents(
    spark, folder, texts
):
    items = [
        " ".join(item.split())
        for item in pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    ]
    verbatim_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(map(" ".join(text.split()).count, items))
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, folder)
        .where("contaminated")
        .collect()
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 0.05 * len(texts)
    )


def test_secret_spans(spark, folder, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in brute_force.scan_generic_secrets(text)
        )
        expected.append(
            (
                doc_id,
                *map(spans.count, ["assign", "access", "hex"]),
                sha256(spans),
                spans,
            )
        )
    assert_rows_equal(queries.secret_spans(spark, folder), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_duplicates,
        queries.page_texts,
        queries.token_digests,
        queries.toxicity_scores,
        queries.repeated_passages,
        queries.language_model_scores,
        queries.benchmark_leaks,
        queries.document_duplicates,
        queries.secret_spans,
        queries.token_counts,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
