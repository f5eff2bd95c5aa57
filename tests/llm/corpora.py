"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shadowsift.sources.local import create_local_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Column names the operators use internally, added to test inputs to expose name collisions.
CLASHING_COLUMNS = (
    "anchor blob block bucket component component_id count draw findings ids item_id kept listed node n_tokens place "
    "root row run score start toxic unique weight width word"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za ché ño grü".split()


def prose(n_words: int, seed: object) -> str:
    """Generate a text of random pseudo-words, a few of them frequent and most rare."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: object) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced by new ones."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def add_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def make_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None] | Sequence[tuple]
) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`, plus extra columns that must not affect any operator."""
    rows = list(texts.items()) if isinstance(texts, Mapping) else texts
    return add_clashing_columns(
        create_local_df(spark, rows, "doc_id bigint, text string")
    )


def write_corpus(spark: SparkSession, folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all corpus tables as Parquet. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        create_local_df(spark, tables.get(name, []), schema).coalesce(2).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)
