"""Synthetic training pages for the block classifier, built from crawl text and labelled by construction.

Crawl data is unlabelled. Rendering its text in many layouts (with semantic tags, with descriptive
class names, or with neither) trains the classifier to rely on structure and context.
"""

from __future__ import annotations

import html
import random
from collections.abc import Sequence

from shadowsift.llm.html_blocks import ROLE_KEYWORDS, Page

# Common boilerplate phrases, keyed by role.
_BOILERPLATE_PHRASES = {
    "header": ("Welcome to our site", "News, reviews and more", "Sign in"),
    "menu": ("Home", "About us", "Contact", "News", "Next page", "Skip to content"),
    "footer": (
        "© 2020 All rights reserved.",
        "Privacy policy",
        "Terms of use",
        "Back to top",
    ),
    "sidebar": ("Related articles", "Most read", "You may also like", "Archives"),
    "notice": (
        "We use cookies to improve your experience. By continuing you accept our policy.",
        "Accept all",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now and save 20%!"),
    "form": ("Subscribe to our newsletter", "Your email address", "Search"),
    "comments": ("3 comments", "Leave a reply", "Reply", "Posted 2 days ago"),
    "tools": ("Share this", "Print", "Filed under"),
}
_SEMANTIC_TAGS = {
    "content": "article",
    "header": "header",
    "menu": "nav",
    "footer": "footer",
    "sidebar": "aside",
}
_HEADLINE_TEMPLATES = ["<h1>{}</h1>"] * 6 + ["<h2>{}</h2>", "<div>{}</div>", ""]
_PARAGRAPH_TEMPLATES = (
    ["<p>{}</p>"] * 5
    + ["<div>{}</div>"] * 2
    + ["<p>{}", "<div><p>{}</p></div>", "{}<br><br>"]
)
_LINK_LIST_TEMPLATES = [("<ul>{}</ul>", "<li>{}</li>")] * 2 + [
    ("{}", "<div>{}</div>"),
    ("<p>{}</p>", "{} | "),
    ("{}", "{} "),
]
_FALLBACK_PASSAGE = "This passage stands in for the text of a crawl that has none, so that layouts can still be made."
# Private-use character that marks main-text blocks. It is stripped once the page has been parsed.
_CONTENT_MARKER = "\ue000"


class LayoutGenerator:
    """Generates synthetic pages from the words in `passages`. Output is deterministic for the same arguments."""

    def __init__(self, passages: Sequence[str], seed: int) -> None:
        self._words = html.escape(
            " ".join([*passages, _FALLBACK_PASSAGE]).replace(_CONTENT_MARKER, "")
        ).split()
        self._random = random.Random(seed)
        self._tagged = self._named = 0.0

    def labelled_page(self) -> tuple[Page, list[bool]]:
        """Generate a page and one label per block, True if the block is main text."""
        self._tagged, self._named = self._random.choice(
            [(1, 1), (0.8, 0.7), (1, 0), (0, 1), (0, 0.7), (0, 0), (0, 0)]
        )
        page = Page(self._page())
        labels = [_CONTENT_MARKER in block.text for block in page.blocks]
        for block in page.blocks:
            block.text = block.text.replace(_CONTENT_MARKER, "")
        return page, labels

    def _page(self) -> str:
        top = self._some(notice=0.3, header=0.7, menu=0.85, advert=0.3)
        main_column = (
            self._some(menu=0.15, advert=0.1)
            + self._story()
            + self._some(tools=0.2, sidebar=0.2, comments=0.5)
        )
        if self._chance(0.5):
            main_column = (
                f"<main>{main_column}</main>"
                if self._chance(self._tagged)
                else self._box("content", main_column)
            )
        columns = [
            self._some(sidebar=0.2),
            main_column,
            self._some(sidebar=0.5, advert=0.2, form=0.2),
        ]
        bottom = self._some(form=0.15, menu=0.15, footer=0.9, notice=0.2)
        if self._chance(0.15):
            fallback_cells = [
                self._furniture("menu"),
                self._furniture("sidebar"),
                self._phrase("advert", 60),
            ]
            cells = "<td>".join(
                column or self._random.choice(fallback_cells) for column in columns
            )
            table = f"<table><tr><td>{self._furniture('menu')}<tr><td>{cells}"
            return (
                top
                + table
                + self._random.choice(
                    [f"</table>{bottom}", f"<tr><td>{self._furniture('footer')}"]
                )
            )
        return self._maybe_wrapped(top + self._maybe_wrapped("".join(columns)) + bottom)

    def _story(self) -> str:
        paragraph_template = self._random.choice(_PARAGRAPH_TEMPLATES)
        parts = [
            self._story_part(paragraph_template)
            for _ in range(self._random.choice([0, 1, 2, 3, 4, 6, 8, 12, 20]))
        ]
        parts.insert(
            self._random.randrange(2),
            paragraph_template.format(_CONTENT_MARKER + self._prose()),
        )
        if self._chance(0.2):
            tag = self._random.choice(["section", "div"])
            size = self._random.randint(2, 6)
            parts = [
                f"<{tag}>{''.join(parts[start : start + size])}</{tag}>"
                for start in range(0, len(parts), size)
            ]
        headline = self._random.choice(_HEADLINE_TEMPLATES).format(
            _CONTENT_MARKER + self._text(2, 12)
        )
        if self._chance(0.25 * self._tagged):
            return f"<article><header>{headline}</header>{self._maybe_wrapped(''.join(parts))}</article>"
        if self._chance(0.1):
            return f"<div>{headline}{self._box('content', ''.join(parts))}</div>"
        article = headline + self._maybe_wrapped("".join(parts))
        if self._chance(0.12):
            return article
        return self._box(
            "content", article + self._some(tools=0.15, comments=0.1, footer=0.05)
        )

    def _story_part(self, paragraph_template: str) -> str:
        def render_items(template: str, max_words: int) -> str:
            return "".join(
                template.format(_CONTENT_MARKER + self._text(1, max_words))
                for _ in self._a_few(2, 4)
            )

        match self._random.randrange(24):
            case 0 | 1:
                return "<h{0}>{1}</h{0}>".format(
                    self._random.choice("2234"), _CONTENT_MARKER + self._text(1, 8)
                )
            case 2:
                return "<{0}>{1}</{0}>".format(
                    self._random.choice(["ul", "ol"]), render_items("<li>{}</li>", 15)
                )
            case 3:
                return "<{0}>{1}</{0}>".format(
                    self._random.choice(["blockquote", "pre"]),
                    _CONTENT_MARKER + self._prose(),
                )
            case 4 if self._chance(0.6):
                return f"<table><tr>{render_items('<th>{}</th>', 2)}</tr><tr>{render_items('<td>{}</td>', 6)}</tr></table>"
            case 5 if self._chance(0.5):
                return f"<figure><img><figcaption>{_CONTENT_MARKER}{self._text(3, 15)}</figcaption></figure>"
            case 6 if self._chance(0.3):
                return f"<dl>{render_items('<dd>{}</dd>', 12)}</dl>"
            case 7 | 8 if self._named:
                role = self._random.choice(
                    ["advert", "advert", "sidebar", "form", "tools", "notice"]
                )
                if self._chance(0.3):
                    return f'<p class="{self._class_name(role)}">{self._phrase(role, 40)}</p>'
                return self._box(role, self._furniture(role), named=True)
            case 9 if self._chance(0.5):
                return self._box("sidebar", self._links("sidebar", 8))
            case 10 if self._chance(0.5):
                return self._box("advert", f"<a>{self._phrase('advert', 12)}</a>")
        return paragraph_template.format(_CONTENT_MARKER + self._prose())

    def _some(self, **role_probabilities: float) -> str:
        sampled_roles = [
            role
            for role, probability in role_probabilities.items()
            if self._chance(probability)
        ]
        return "".join(self._box(role, self._furniture(role)) for role in sampled_roles)

    def _furniture(self, role: str) -> str:
        heading = "<{0}>{1}</{0}>".format(
            self._random.choice(["h2", "h3", "h4", "div"]), self._phrase(role, 4)
        )
        heading *= self._chance(0.6)
        snippet = self._random.choice(["<p>{}</p>", "<div>{}</div>", "{}"])
        snippet = snippet.format(self._phrase(role, self._random.choice([15, 30, 80])))
        match role:
            case "menu" | "tools":
                return self._links(role, 2)
            case "header":
                title_template = self._random.choice(
                    ["<h1><a>{}</a></h1>", "<h1>{}</h1>", "<div>{}</div>", "<a>{}</a>"]
                )
                return (
                    title_template.format(self._text(1, 3))
                    + snippet * self._chance(0.4)
                    + self._some(menu=0.4, form=0.2)
                )
            case "footer":
                return self._links(role, 3) * self._chance(0.5) + snippet
            case "sidebar":
                teaser = self._box(
                    "content",
                    f"<h3><a>{self._text(3, 8)}</a></h3><p>{self._text(8, 40)}</p>",
                )
                links = self._links(role, 9)
                return heading + self._random.choice(
                    [links, links, links, teaser, snippet, snippet + links]
                )
            case "form":
                return f"<form>{heading}{snippet}<label>{self._phrase(role, 3)}</label><input><button>OK</button></form>"
            case "comments":
                return heading + self._comments() + self._some(form=0.3)
        return snippet + f" <a>{self._phrase(role, 4)}</a>" * self._chance(0.5)

    def _comments(self) -> str:
        author_template = self._random.choice(
            ["<div><a>{}</a></div>", "<b>{}</b> ", "<h4>{}</h4>", "<p>{}</p>", ""]
        )
        hard_negative_templates = ['<div class="content">{}</div>'] * (self._named == 1)
        body_template = self._random.choice(
            ["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}", *hard_negative_templates]
        )
        tag = self._random.choice(
            ["div", "div", "li"] + ["article"] * bool(self._tagged)
        )
        comments = [
            author_template.format(self._text(1, 4))
            + body_template.format(self._prose())
            for _ in self._a_few(1, 6)
        ]
        return "".join(f"<{tag}>{comment}</{tag}>" for comment in comments)

    def _links(self, role: str, max_words: int) -> str:
        links = [f"<a>{self._phrase(role, max_words)}</a>" for _ in self._a_few(1, 6)]
        list_template, item_template = self._random.choice(_LINK_LIST_TEMPLATES)
        return list_template.format("".join(map(item_template.format, links)))

    def _box(self, role: str, inner_html: str, named: bool = False) -> str:
        tag = (
            _SEMANTIC_TAGS.get(role, self._random.choice(["div", "section"]))
            if self._chance(self._tagged)
            else "div"
        )
        named = named or self._chance(self._named)
        return f'<{tag} class="{self._class_name(role) * named}">{inner_html}</{tag}>'

    def _class_name(self, role: str) -> str:
        return self._random.choice(ROLE_KEYWORDS[role].split())

    def _maybe_wrapped(self, inner_html: str) -> str:
        return f"<div>{inner_html}</div>" if self._chance(0.4) else inner_html

    def _prose(self) -> str:
        text = self._text(
            1, self._random.choice([6, 30, 60, 60, 100, 200])
        ) + "." * self._chance(0.8)
        return (
            f"{self._text(2, 12)} <a>{self._text(1, 4)}</a> {text}"
            if self._chance(0.2)
            else text
        )

    def _phrase(self, role: str, max_words: int) -> str:
        if self._chance(0.3):
            return self._random.choice(_BOILERPLATE_PHRASES[role])
        return self._text(1, max_words) + "." * (max_words > 10 and self._chance(0.7))

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        return " ".join(
            self._words[start : start + self._random.randint(min_words, max_words)]
        )

    def _a_few(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
