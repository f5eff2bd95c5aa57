"""Main-text extraction from web pages with a recurrent block classifier.

Following Leonhardt et al., "Boilerplate Removal using a Neural Sequence Labeling Model", 2020, a
bidirectional LSTM processes the tag-path and hashed-word features of a page's blocks in order and
classifies each block in the context of the whole page.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shadowsift.llm.arrays import lengths_to_offsets
from shadowsift.llm.batches import iter_chunks
from shadowsift.llm.bilstm import BiLstm
from shadowsift.llm.html_blocks import (
    FLAG_BITS,
    BOILERPLATE_MASK,
    N_FEATURES,
    Page,
    extract_block_features,
)
from shadowsift.llm.html_layouts import LayoutGenerator
from shadowsift.llm.tables import bounded_sample

_MAX_SAMPLED_BYTES = 256 << 10
_HIDDEN_UNITS = 16


def fit_block_classifier(
    pages: DataFrame,
    max_pages: int = 100,
    n_layouts: int = 1800,
    steps: int = 600,
    seed: int = 0,
) -> BiLstm:
    """Train a block classifier on the `html` column of an unlabelled crawl.

    Samples at most `max_pages` pages of up to 256 KiB by hash and uses their text to generate `n_layouts`
    labelled synthetic pages. Sampled pages whose own markup identifies an article are also used directly
    as training examples. If the crawl is empty, the classifier is trained on synthetic pages only.
    """
    sample_df = bounded_sample(
        pages.select(F.make_valid_utf8("html").alias("html")), "html", max_pages
    )
    html_docs = (
        sample_df.where(F.octet_length("html") <= _MAX_SAMPLED_BYTES)
        .toArrow()["html"]
        .to_pylist()
    )
    sampled_pages = [Page(html_doc) for html_doc in sorted(html_docs)]
    generator = LayoutGenerator(
        [block.text for page in sampled_pages for block in page.blocks], seed
    )
    examples = [generator.labelled_page() for _ in range(n_layouts)]
    examples += [
        (page, labels)
        for page in sampled_pages
        if any(labels := _label_article_blocks(page))
    ]

    rng = np.random.default_rng(seed)
    classifier = BiLstm(N_FEATURES, _HIDDEN_UNITS, rng)
    training_pages, labels = zip(*examples)
    classifier.fit(
        extract_block_features(training_pages),
        _offsets(training_pages),
        np.concatenate(labels),
        steps,
        rng,
    )
    return classifier


def extract_main_text(
    pages: DataFrame, classifier: BiLstm, output_col: str = "text"
) -> DataFrame:
    """Extract the main text of each full `html` page into `output_col`, replacing that column if it exists.

    The result is the blocks that `classifier` labels as main text, joined by newlines in page order.
    Within a block, character references are decoded and each run of whitespace collapses to one space.
    A single `<br>` also becomes a space, while two consecutive ones end the block.

    Null or empty pages, and pages without main text, yield an empty string. Malformed HTML is parsed on a
    best-effort basis. All rows are preserved, including duplicates, and empty input returns no rows.
    """

    @F.arrow_udf("string")
    def main_text_udf(html_docs: pa.Array) -> pa.Array:
        batches = iter_chunks([pa.record_batch({"html": html_docs})], "html")
        texts = [
            text
            for batch in batches
            for text in extract_main_text_batch(batch["html"].to_pylist(), classifier)
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn(output_col, main_text_udf(F.make_valid_utf8("html")))


def extract_main_text_batch(
    html_docs: Sequence[str | None], classifier: BiLstm
) -> list[str]:
    """Return the main text of each page in a small batch."""
    pages = [Page(html_doc) for html_doc in html_docs]
    offsets = _offsets(pages)
    content_masks = np.split(
        classifier.probabilities(extract_block_features(pages), offsets) >= 0.5,
        offsets[1:],
    )
    return [
        "\n".join(block.text for block in compress(page.blocks, mask))
        for page, mask in zip(pages, content_masks)
    ]


def _offsets(pages: Sequence[Page]) -> np.ndarray:
    return lengths_to_offsets([len(page.blocks) for page in pages])


def _label_article_blocks(page: Page) -> list[bool]:
    """Label each block True if it is inside an `article` and outside all boilerplate elements except headers."""
    label_mask = FLAG_BITS["article"] | BOILERPLATE_MASK & ~FLAG_BITS["header"]
    return [
        block.element.path & label_mask == FLAG_BITS["article"] for block in page.blocks
    ]
