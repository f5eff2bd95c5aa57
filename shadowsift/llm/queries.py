"""Predefined reports over a directory of corpus tables. Each report is a function of `(spark, sf_dir)`.

Each report applies one operator to a full table and returns one row per input row. Large outputs are
replaced by their hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shadowsift.llm.bpe_stream import encode_texts
from shadowsift.llm.bpe_vocabulary import tokenizer_path
from shadowsift.llm.decontamination import find_contamination
from shadowsift.llm.grid_join import find_near_duplicate_vectors
from shadowsift.llm.main_text import extract_main_text, fit_block_classifier
from shadowsift.llm.maxent_lm import fit_language_model
from shadowsift.llm.minmax_dedup import MinMaxScheme, find_near_duplicates
from shadowsift.llm.repeated_spans import remove_repeated_spans
from shadowsift.llm.secret_ledger import GENERIC_RULES, SecretLedger
from shadowsift.llm.tables import read_table_repartitioned, read_table
from shadowsift.llm.token_counts import count_tokens
from shadowsift.llm.toxicity import fit_toxicity, score_toxicity

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

_NUM_FOLDS = 5


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster same-label embeddings with cosine similarity >= 0.98 and mark the first of each cluster as kept."""
    return find_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), min_cosine=0.98
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each web page's main text and its length, excluding boilerplate such as menus, ads and comments."""
    classifier = fit_block_classifier(read_table(spark, sf_dir, "pages"))
    extracted_df = extract_main_text(
        read_table_repartitioned(spark, sf_dir, "pages"), classifier
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def token_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    docs = read_table_repartitioned(spark, sf_dir, "documents")
    return encode_texts(
        docs, tokenizer_path(TOKENIZER, tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the labels to measure accuracy."""
    train_labels = read_table(spark, sf_dir, "labels").where(~_in_fold(0))
    model = fit_toxicity(read_table(spark, sf_dir, "documents"), train_labels)
    return score_toxicity(
        read_table_repartitioned(spark, sf_dir, "documents"), model
    ).select(
        "doc_id",
        _in_fold(0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text in spans of 100+ bytes, and hash the remainder."""
    removed_bytes = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_spans(
        read_table_repartitioned(spark, sf_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of the corpus and its unigram baseline."""
    docs = read_table_repartitioned(spark, sf_dir, "documents")
    model = fit_language_model(docs.where(~_in_fold(1)))
    held_out = _in_fold(1).alias("held_out")
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain an exact or fuzzy match of a benchmark item, and locate the best match."""
    matches_df = find_contamination(
        read_table_repartitioned(spark, sf_dir, "documents"),
        read_table(spark, sf_dir, "benchmark"),
    )
    best_match = F.max(
        F.struct("similarity", "score", "item_id", "start", "end")
    ).alias("best")
    doc_matches_df = matches_df.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), best_match
    )
    return (
        read_table(spark, sf_dir, "documents")
        .select("doc_id")
        .join(doc_matches_df, "doc_id", "left")
        .select(
            "doc_id",
            F.col("best").isNotNull().alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            F.zeroifnull("best.similarity").alias("similarity"),
            "best.item_id",
            "best.start",
            "best.end",
        )
    )


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents with word-bigram Jaccard similarity >= 80% and mark the first of each cluster as kept."""
    return find_near_duplicates(
        read_table_repartitioned(spark, sf_dir, "documents"),
        MinMaxScheme(shingle_words=2, min_percent=80),
    )


def secret_spans(
    spark: SparkSession, sf_dir: str, ledger: str | None = None
) -> DataFrame:
    """Return the spans of secrets in each document, plus counts and a hash of the generic rules' findings.

    Reuse the same `ledger` directory to scan incrementally, skipping texts that were already scanned.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings,
                lambda finding: F.concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return (
        SecretLedger(spark, ledger)
        .scan(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
        .select(
            "doc_id",
            *(
                F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
                for kind in generic_kinds
            ),
            F.sha2(format_findings(filter_by_kind(*generic_kinds)), 256).alias(
                "base_sha256"
            ),
            format_findings(F.col("findings")).alias("spans"),
        )
    )


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    counts_df = count_tokens(
        read_table_repartitioned(spark, sf_dir, "documents"),
        tokenizer_path(TOKENIZER, tokenizer_dir),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def _in_fold(fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS).eqNullSafe(fold)
