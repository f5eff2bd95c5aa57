"""Pipeline that converts raw documents into the token IDs of a training corpus.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but
the last preserve the columns of `docs`, including any extra ones. Every stage treats null text as empty
but leaves it null, and returns an empty table for empty input. Rows with a null `doc_id` and repeated
rows are dropped during deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shadowsift.llm.bpe_stream import encode_texts
from shadowsift.llm.bpe_vocabulary import tokenizer_path
from shadowsift.llm.decontamination import drop_contaminated
from shadowsift.llm.minmax_dedup import MinMaxScheme, drop_near_duplicates
from shadowsift.llm.queries import TOKENIZER
from shadowsift.llm.secret_ledger import REDACTED, SecretLedger
from shadowsift.llm.tables import read_table_repartitioned, read_table, store
from shadowsift.llm.toxicity import drop_toxic, fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in `sf_dir`."""
    return drop_toxic(
        docs,
        fit_toxicity(
            read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ID per group."""
    return drop_near_duplicates(docs, MinMaxScheme(shingle_words=5, min_percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item from `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and recompute `n_chars` for texts that contain it. No rows are dropped."""
    n_chars = F.when(F.col("text").contains(REDACTED), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return SecretLedger(spark).redact(docs).withColumn("n_chars", n_chars)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, the token `ids` and `n_tokens` for each document."""
    return encode_texts(docs, tokenizer_path(TOKENIZER)).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = read_table_repartitioned(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
