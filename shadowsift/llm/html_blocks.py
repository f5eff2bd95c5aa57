"""Parse HTML into text blocks in document order and extract tag-path and word features for each block."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shadowsift.llm.arrays import offsets_to_row_indices
from shadowsift.llm.words import tokenize_alphanumeric

# HTML tags grouped by their effect on text: non-rendered, inline, or wrapping part of a single passage.
_NON_RENDERED_TAGS = "script style title textarea noscript template iframe svg select object canvas video audio".split()
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_CONTAINER_TAGS = _HEADING_TAGS | frozenset(
    "p ul ol li dl dt dd blockquote pre figure figcaption".split()
)
# Open elements that each start tag implicitly closes. Any non-inline tag also closes an open paragraph.
_TERMS, _CELLS = ("dt", "dd"), ("td", "th")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": (*_CELLS, "tr"),
}

# Keywords in tag names, classes, ids and ARIA roles that indicate an element's role on the page.
ROLE_KEYWORDS = {
    "content": "article main content post entry story prose",
    "header": "header masthead topbar logo brand",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar skip",
    "footer": "footer foot contentinfo colophon copyright legal",
    "sidebar": "aside sidebar side rail widget complementary related recommended popular trending teaser",
    "notice": "dialog notice alert cookie cookies consent gdpr banner modal popup overlay disclaimer paywall",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "form": "form button fieldset search login signup subscribe newsletter",
    "comments": "comment comments commentlist reply replies respond responses discussion feedback",
    "tools": "share sharing social tags byline meta",
}
_FEATURE_TAGS = "article main section div table td th ul ol li dl blockquote pre figure p h1 h2 h3 h4 a".split()
FLAG_BITS = {
    name: 1 << position
    for position, name in enumerate([*ROLE_KEYWORDS, *_FEATURE_TAGS])
}
BOILERPLATE_MASK = sum(FLAG_BITS[role] for role in ROLE_KEYWORDS if role != "content")

_KEYWORD_TO_ROLE_BIT = {
    word: FLAG_BITS[role]
    for role, words in ROLE_KEYWORDS.items()
    for word in words.split()
}
_TAG_TO_BITS = {tag: FLAG_BITS[tag] for tag in _FEATURE_TAGS}
_LANDMARK_TAGS = frozenset(["header", "nav", "footer", "aside"])
_WORD_BUCKETS = 64
_N_NUMERIC_FEATURES = 18
N_FEATURES = 2 * len(FLAG_BITS) + _N_NUMERIC_FEATURES + _WORD_BUCKETS

_MARKUP_RE = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
# Python cannot parse integers with thousands of digits, and such character references are invalid anyway.
_OVERLONG_CHAR_REF_RE = re.compile(r"&#[0-9]{100,};?")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+(?:>|\Z)", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
_ATTRIBUTE_RE = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ROLE_SUBSTRING_RE = re.compile(
    r"^nav|nav$|menu|header|footer|sidebar|cookie|comment|advert|banner|article|content"
)
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """A node in the page's DOM tree.

    Attributes:
        bits, path: Tag and role bitmasks. `bits` covers this element; `path` also includes its ancestors.
        route: Id shared by all elements with the same tag path from the root.
        block: Nearest non-inline element, including this one.
        box: Nearest non-inline element that is not a text container such as a paragraph or list.
        container: Nearest box with more than one text block.
        size, n_blocks: Number of characters and text blocks in this subtree.
        prose: Number of non-link, non-boilerplate characters that have this element as their container.
        in_richest: Whether this element is within the container with the highest `prose` count.
    """

    tag: str
    bits: int
    parent: Element | None = None
    block: Element | None = None
    box: Element | None = None
    container: Element | None = None
    in_link: bool = False
    hidden: bool = False
    path: int = 0
    route: int = 0
    size: int = 0
    n_blocks: int = 0
    prose: int = 0
    holds_headline: bool = False
    in_richest: bool = False


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, with the element that contains its longest fragment."""

    text: str
    element: Element
    link_share: float


class Page:
    """A parsed HTML page. Accepts any string and tolerates malformed markup as a browser would."""

    def __init__(self, markup: str | None) -> None:
        self._root = self._current = Element("", 0)
        self._root.block = self._root.box = self._root.container = self._root
        self._elements = []
        self._open = Counter()
        self._pieces = []
        self._prose_by_route = Counter()
        self.blocks: list[Block] = []
        prev_tag = ""
        for text, is_end_tag, tag, attributes in _tokenize_html(
            _OVERLONG_CHAR_REF_RE.sub("\ufffd", markup or "")
        ):
            if text and not self._current.hidden:
                self._pieces.append((html.unescape(text), self._current))
            if tag == prev_tag == "br" and not text.strip():
                self._end_block()
            elif tag == "br":
                self._pieces.append((" ", self._current))
            elif is_end_tag:
                self._close(tag)
            elif tag:
                self._start(tag, attributes)
            prev_tag = tag
        self._end_block()
        self._measure()

    def vectors(self) -> Iterator[tuple[tuple[int, int], tuple[float, ...]]]:
        """Yield each block's path and block-element bitmasks, along with its numeric text and layout features."""
        total_prose = self._prose_by_route.total() + 1
        role_masks = {
            block.element.path & (BOILERPLATE_MASK | FLAG_BITS["content"])
            for block in self.blocks
        }
        has_content_role = FLAG_BITS["content"] in role_masks
        headline_containers = {
            block.element.container
            for block in self.blocks
            if block.element.block.tag == "h1"
        }
        prev_box = self._root
        for block in self.blocks:
            element = block.element
            box = block.element.box
            container = block.element.container
            yield (element.path, element.block.bits), (
                math.log(min(len(block.text), 1000)) / 3 - 1,
                len(block.text) < 30,
                block.text[-1] in ".!?…。",
                block.link_share,
                self._prose_by_route[element.block.route] / total_prose,
                container.prose / total_prose,
                container.prose / container.size,
                element.in_richest,
                box is container,
                box.holds_headline,
                box.parent in headline_containers,
                container in headline_containers,
                container is prev_box.container,
                box is prev_box,
                box.parent is prev_box.parent,
                box.parent is prev_box or prev_box.parent is box,
                element.path & BOILERPLATE_MASK & ~FLAG_BITS["header"] > 0,
                has_content_role and not element.path & FLAG_BITS["content"],
            )
            prev_box = box

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE_TAGS:
            self._end_block()
            while self._current.block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close(self._current.block.tag)
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        parent = self._current
        bits, hidden = _classify_element(tag, attributes)
        element = Element(
            tag,
            bits,
            parent,
            in_link=parent.in_link or tag == "a",
            hidden=parent.hidden or hidden,
        )
        element.block = parent.block if tag in _INLINE_TAGS else element
        self._elements.append(element)
        self._open[tag] += 1
        self._current = element

    def _close(self, tag: str) -> None:
        target_open_count = self._open[tag] - 1
        while 0 <= target_open_count < self._open[tag]:
            if self._current.block is self._current:
                if tag in _INLINE_TAGS:
                    return
                self._end_block()
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        raw_text = "".join([text for text, _ in fragments])
        if text := " ".join(raw_text.split()):
            link_chars = sum(
                [len(text) for text, element in fragments if element.in_link]
            )
            self.blocks.append(
                Block(
                    text,
                    max(fragments, key=lambda fragment: len(fragment[0].strip()))[1],
                    link_chars / len(raw_text),
                )
            )

    def _measure(self) -> None:
        """Compute subtree sizes, tag paths and prose counts.

        Boilerplate roles are ignored on elements that wrap the whole article, such as one with class "has-sidebar".
        """
        for block in self.blocks:
            block.element.size += len(block.text)
            block.element.n_blocks += 1
        for element in reversed(self._elements):
            element.parent.size += element.size
            element.parent.n_blocks += element.n_blocks
            element.parent.holds_headline |= element.holds_headline or element.tag in (
                "h1",
                "main",
            )
        tag_path_ids = {}
        for element in self._elements:
            if (
                element.holds_headline
                and 2 * element.size > self._root.size
                and element.tag not in _LANDMARK_TAGS
            ):
                element.bits &= ~BOILERPLATE_MASK
            element.path = element.parent.path | element.bits
            element.route = tag_path_ids.setdefault(
                (element.parent.route, element.tag), len(tag_path_ids) + 1
            )
            is_box = (
                element.block is element and element.tag not in _TEXT_CONTAINER_TAGS
            )
            element.box = element if is_box else element.parent.box
            element.container = (
                element if is_box and element.n_blocks > 1 else element.parent.container
            )
        for block in self.blocks:
            if not block.element.path & BOILERPLATE_MASK:
                prose_chars = round(len(block.text) * (1 - block.link_share))
                block.element.container.prose += prose_chars
                self._prose_by_route[block.element.block.route] += prose_chars
        max(
            [self._root, *self._elements], key=lambda element: element.prose
        ).in_richest = True
        for element in self._elements:
            element.in_richest |= element.parent.in_richest


def extract_block_features(pages: Sequence[Page]) -> np.ndarray:
    """Return one row of `N_FEATURES` per block: tag-path flags, numeric features and hashed term frequencies."""
    block_vectors = [vector for page in pages for vector in page.vectors()]
    flags = (
        np.array([masks for masks, _ in block_vectors], np.int64).reshape(-1, 2, 1)
        >> np.arange(len(FLAG_BITS))
        & 1
    )
    numeric_features = np.array(
        [values for _, values in block_vectors], np.float32
    ).reshape(-1, _N_NUMERIC_FEATURES)
    words = tokenize_alphanumeric(
        pa.array([block.text for page in pages for block in page.blocks], pa.string())
    )
    flat_indices = offsets_to_row_indices(words.offsets) * _WORD_BUCKETS + (
        words.hashes() % _WORD_BUCKETS
    ).view(np.int64)
    counts = np.bincount(
        flat_indices, minlength=len(block_vectors) * _WORD_BUCKETS
    ).reshape(-1, _WORD_BUCKETS)
    term_frequencies = counts / (np.diff(words.offsets)[:, None] + 4)
    return np.hstack(
        [flags.reshape(-1, 2 * len(FLAG_BITS)), numeric_features, term_frequencies],
        dtype=np.float32,
    )


def _tokenize_html(markup: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield `(text, is_end_tag, tag, attributes)` for each text fragment and the tag that follows it, if any."""
    pos = 0
    while match := _MARKUP_RE.search(markup, pos):
        text = markup[pos : match.start()]
        pos = match.end()
        closing_slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _END_TAG_PATTERNS:
            if not closing_slash and not attributes.endswith("/"):
                end_match = _END_TAG_PATTERNS[tag].search(markup, pos)
                pos = end_match.end() if end_match else len(markup)
            closing_slash = tag = ""
        yield text, bool(closing_slash), tag, attributes
    yield markup[pos:], False, "", ""


def _classify_element(tag: str, attributes: str) -> tuple[int, bool]:
    """Return an element's tag and role bitmask, and whether a browser would hide it."""
    bits = _TAG_TO_BITS.get(tag, 0) | _KEYWORD_TO_ROLE_BIT.get(tag, 0)
    hidden = False
    for name, value in _ATTRIBUTE_RE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role") and not (
            name == "id" and tag in _HEADING_TAGS
        ):
            for word in _NAME_WORD_RE.findall(value):
                for keyword in (
                    word.lower(),
                    *_ROLE_SUBSTRING_RE.findall(word.lower()),
                ):
                    bits |= _KEYWORD_TO_ROLE_BIT.get(keyword, 0)
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE_RE.search(value)):
            hidden = True
    return bits, hidden
