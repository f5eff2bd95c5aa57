"""Tests for main text extraction. The synthetic pages are handwritten so their layouts differ from the training pages."""

import numpy as np
import pytest

from shadowsift.llm.bilstm import BiLstm
from shadowsift.llm.html_blocks import Page
from shadowsift.llm.main_text import (
    extract_main_text,
    fit_block_classifier,
    extract_main_text_batch,
)
from shadowsift.sources.local import create_local_df
from tests.llm.corpora import prose, add_clashing_columns
from tests.support import assert_rows_equal

TITLE = prose(6, "title")
SUBTITLE = prose(3, "subtitle")
ITEM = prose(5, "item")
ONE, TWO, THREE = (f"{prose(n_words, n_words)}." for n_words in (60, 45, 30))
COMMENT_TEXT = f"{prose(25, 'remark')}."
LINKS = "".join(f'<li><a href="/{n}">{prose(2, n)}</a></li>' for n in range(5))
LAYOUTS = {
    "semantic tags": (
        f"""<header><h1><a href="/">Site</a></h1><nav><ul>{LINKS}</ul></nav></header><main><article>
        <header><h1>{TITLE}</h1></header><p>{ONE}</p><aside><p>{COMMENT_TEXT}</p></aside><h2>{SUBTITLE}</h2><p>{TWO}</p>
        <ul><li>{ITEM}<li>{ITEM}</ul></article>
        <section id="comments"><article><p>{COMMENT_TEXT}</p></article></section></main>
        <form><label>Mail</label><input></form><footer><p>{COMMENT_TEXT}</p></footer>""",
        [TITLE, ONE, SUBTITLE, TWO, ITEM, ITEM],
    ),
    "class names": (
        f"""<div id="cookieNotice">{COMMENT_TEXT} <button>OK</button></div><div class="page has-sidebar">
        <ul class="top-menu">{LINKS}</ul><div class="post-body"><h1>{TITLE}</h1><p>{ONE}</p>
        <div class="ad-slot">{COMMENT_TEXT}</div><blockquote>{THREE}</blockquote><p style="display: none">{COMMENT_TEXT}</p>
        <p>{TWO}</p></div><div class="sidebar"><p>{COMMENT_TEXT}</p></div></div>
        <div class="comment-list"><div class="content">{ONE}</div><div class="content">{TWO}</div></div>""",
        [TITLE, ONE, THREE, TWO],
    ),
    "no hints": (
        f"""<div class="x1"><ul>{LINKS}</ul></div><div class="x2"><div class="x3"><h1>{TITLE}</h1><div>{ONE}</div>
        <div>{ITEM}</div><div>{TWO}</div><div>{THREE}</div></div>
        <div class="x4"><h3>More</h3><ul>{LINKS}</ul></div></div>
        <div class="x5">© 2020 Example</div>""",
        [TITLE, ONE, ITEM, TWO, THREE],
    ),
    "table": (
        f"""<table><tr><td><a href="/">Home</a> | <a href="/a">About</a><tr><td><ul>{LINKS}</ul>
        <td><h1>{TITLE}</h1><p>{ONE}<p>{TWO}<p>{THREE}<tr><td>All rights reserved</table>""",
        [TITLE, ONE, TWO, THREE],
    ),
    "line breaks": (
        f"""<div id="topnav"><a href="/">Home</a></div><div><h2>{TITLE}</h2>{ONE}<br><br>{TWO}<br><br>{THREE}</div>
        <div id="usercomments"><b>someone</b> {COMMENT_TEXT}</div><div id="pagefooter">{ITEM}</div>""",
        [TITLE, ONE, TWO, THREE],
    ),
    "no article": (f"<nav><ul>{LINKS}</ul></nav><footer>{COMMENT_TEXT}</footer>", []),
}


@pytest.fixture(scope="module")
def labeller(spark):
    training_pages = [(f"<article><p>{prose(80, n)}</p></article>",) for n in range(20)]
    return fit_block_classifier(
        create_local_df(spark, [*training_pages, (None,), ("",)], "html string")
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(labeller, layout):
    markup, expected_blocks = LAYOUTS[layout]
    assert extract_main_text_batch([markup], labeller) == ["\n".join(expected_blocks)]


def test_preserves_rows_for_null_empty_and_very_long_pages(spark, labeller):
    paragraphs = [f"{prose(30, n)}." for n in range(5000)]
    text_by_markup = {
        None: "",
        "": "",
        f"<nav>Home</nav><article><p>{'<p>'.join(paragraphs)}</article>": "\n".join(
            paragraphs
        ),
    }
    rows = [(None, markup, "old") for markup in text_by_markup] * 2
    schema = "page_id bigint, html string, text string"
    expected_df = add_clashing_columns(
        create_local_df(
            spark,
            [(None, markup, text_by_markup[markup]) for _, markup, _ in rows],
            schema,
        )
    )
    assert_rows_equal(
        extract_main_text(
            add_clashing_columns(create_local_df(spark, rows, schema)), labeller
        ),
        expected_df,
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p> a&amp;b &lt;i&gt;\n&#233;&nbsp;<b>c</b>d<br>e <br> <br/>f</p>",
            ["a&b <i> é cd e", "f"],
        ),
        (
            '<title>t</title><script>"</p>"</script><STYLE>p{}</style ><!-- <p>x --><P title="a>b">y',
            ["y"],
        ),
        (
            "<div>a<p><b>b<p>c</b></div>d</span>e<hr>1 < 2",
            ["a", "b", "c", "de", "1 < 2"],
        ),
        ("<p>a<svg/>b<svg><text>c</text></svg><p>d<script>never closed", ["ab", "d"]),
        (
            "<div>" * 50_000 + "deep&#" + "9" * 5000 + "</i>" * 50_000 + "<a " * 50_000,
            ["deep\ufffd"],
        ),
    ],
    ids=["references", "invisible", "unbalanced", "unclosed", "hostile"],
)
def test_parses_html_into_text_blocks(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(3, 2, rng)
    network.parameters = {
        name: rng.normal(size=value.shape) for name, value in network.parameters.items()
    }
    inputs = rng.normal(size=(9, 3))
    offsets = np.array([0, 2, 2, 8, 9])
    labels = rng.integers(2, size=9)

    def compute_loss():
        return -np.log(
            np.abs(1 - labels - network.probabilities(inputs, offsets))
        ).sum()

    for name, gradient in network.gradients(inputs, offsets, labels).items():
        loss_before = compute_loss()
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        network.parameters[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_bilstm_learns_labels_that_depend_on_both_sequence_ends():
    rng = np.random.default_rng(0)
    endpoint_bits = rng.integers(2, size=(200, 2))
    inputs = np.zeros((200, 6, 1), np.float32)
    inputs[:, [0, -1], 0] = 2 * endpoint_bits - 1
    inputs = inputs.reshape(-1, 1)
    offsets = 6 * np.arange(201)
    labels = np.repeat(endpoint_bits.all(axis=1), 6)
    network = BiLstm(1, 8, rng)
    network.fit(inputs, offsets, labels, 300, rng)
    assert ((network.probabilities(inputs, offsets) > 0.5) == labels).all()
