"""Generate labelled training pages for the block labeller by placing corpus text in random HTML layouts.

A corpus may have few layouts, or no markup that identifies its articles. Synthetic pages cover the missing cases:
landmark tags, elements with and without semantic class names, and boilerplate before, within and after the article.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from html import escape

from cabstand.llm.html_blocks import (
    ARTICLE,
    CUE_WORDS,
    FRAME,
    FURNITURE,
    MAIN,
    Block,
    extract_leaf_blocks,
)

# Common phrases in notices, adverts, forms and footers.
_BOILERPLATE_PHRASES = (
    "We use cookies to improve your experience.",
    "Accept all",
    "Advertisement",
    "Sponsored",
    "Subscribe to our newsletter",
    "Sign in",
    "Share this",
    "Read more",
    "Related articles",
    "Leave a comment",
    "Reply",
    "© Copyright. All rights reserved.",
    "Privacy policy and terms of use",
)
_NEUTRAL_NAMES = (
    "wrap",
    "container",
    "row",
    "col",
    "box",
    "inner",
    "page",
    "text",
    "body",
)
_MAIN_CONTENT_MARKER = "\ue000"


class PageComposer:
    def __init__(self, texts: Sequence[str], seed: int) -> None:
        self._words = (
            " ".join(texts or _BOILERPLATE_PHRASES)
            .replace(_MAIN_CONTENT_MARKER, "?")
            .split()
        )
        self._random = random.Random(seed)
        self._telling = 1.0

    def compose(self) -> tuple[list[Block], list[bool]]:
        """Generate a page and return its blocks and their labels (True for main content)."""
        self._telling = self._random.choice((1.0, 0.8, 0.5, 0.0, 0.0))
        top = self._some(self._notice, self._header, self._menu, self._advert)
        after_article = self._some(
            self._sidebar, self._comments, self._form, self._advert
        )
        middle = self._maybe(0.3, self._sidebar) + self._article() + after_article
        middle = (
            self._box("main", MAIN, middle)
            if self._chance(0.4)
            else self._wrapped(middle)
        )
        bottom = self._some(self._footer, self._menu, self._notice)
        page = top + middle + bottom
        page = (
            self._box("form", FRAME, page)
            if self._telling == 1 and self._chance(0.2)
            else self._wrapped(page)
        )
        blocks = extract_leaf_blocks(f"<html><body>{page}")
        clean_blocks = [
            block._replace(text=block.text.replace(_MAIN_CONTENT_MARKER, ""))
            for block in blocks
        ]
        return clean_blocks, [_MAIN_CONTENT_MARKER in block.text for block in blocks]

    def _article(self) -> str:
        max_words = self._random.choice((8, 30, 60, 120))
        template = self._random.choice(("<p>{}</p>",) * 4 + ("<div>{}</div>", "{}<br>"))
        paragraph_probability = self._random.choice((1.0, 0.9, 0.6))
        parts = [
            (
                self._paragraph(template, max_words)
                if self._chance(paragraph_probability)
                else self._inset(max_words)
            )
            for _ in range(self._random.choice((1, 2, 3, 5, 8, 12, 20, 45)))
        ]
        for build_boilerplate in (
            self._advert,
            self._advert,
            self._sidebar,
            self._form,
            self._notice,
        ):
            if self._chance(0.25 * self._telling):
                parts.insert(self._random.randint(0, len(parts)), build_boilerplate())
        title = self._maybe(0.5, lambda: f"<h1>{self._main(1, 12)}</h1>")
        suffix = self._maybe(0.2 * self._telling, self._comments) + self._maybe(
            0.2 * self._telling, self._footer
        )
        return self._box(
            "article", ARTICLE, title + self._wrapped("".join(parts)) + suffix
        )

    def _paragraph(self, template: str, max_words: int) -> str:
        link = self._maybe(
            0.2, lambda: f" <a>{self._text(1, 4)}</a> {self._text(1, max_words)}"
        )
        text = self._main(1, max_words) + link
        return template.format(f"<b>{text}</b>" if self._chance(0.1) else text)

    def _inset(self, max_words: int) -> str:
        outer, inner, max_items, max_item_words = self._random.choice(
            (
                ("{}", "<h2>{}</h2>", 1, 8),
                ("{}", "<h3>{}</h3>", 1, 8),
                ("{}", "<pre><code>{}</code></pre>", 1, 30),
                ("<ul>{}</ul>", "<li>{}</li>", 4, 12),
                ("<ol>{}</ol>", "<li>{}</li>", 4, 12),
                ("<table><tr>{}</tr></table>", "<td>{}</td>", 4, 4),
                ("<blockquote>{}</blockquote>", "<p>{}</p>", 2, max_words),
                ("<section>{}</section>", "<p>{}</p>", 3, max_words),
                ("<figure>{}</figure>", "<figcaption>{}</figcaption>", 1, 12),
            )
        )
        return outer.format(
            self._repeat(max_items, lambda: inner.format(self._main(1, max_item_words)))
        )

    def _header(self) -> str:
        site_name = self._random.choice(
            ("<h1>{}</h1>", "<a>{}</a>", "<div>{}</div>")
        ).format(self._text(1, 3))
        return self._box(
            "header",
            FURNITURE,
            site_name + self._maybe(0.4, lambda: self._line(8)) + self._links(2),
        )

    def _menu(self) -> str:
        return self._box("nav", FURNITURE, self._links(2))

    def _sidebar(self) -> str:
        teasers = self._maybe(0.5, lambda: self._repeat(2, lambda: self._line(50)))
        cue = self._random.choice((FURNITURE, FRAME))
        return self._box(
            "aside", cue, f"<h3>{self._label(3)}</h3>{self._links(8)}{teasers}"
        )

    def _advert(self) -> str:
        return self._box("div", FURNITURE, self._line(25))

    def _notice(self) -> str:
        return self._box(
            "div",
            FURNITURE,
            self._line(40) + self._maybe(0.5, lambda: f"<a>{self._label(2)}</a>"),
        )

    def _form(self) -> str:
        return f"<form>{self._line(20)}<label>{self._label(3)}</label><input><button>{self._label(2)}</button></form>"

    def _footer(self) -> str:
        notice = f"© {self._text(1, 20)}" if self._chance(0.5) else self._line(30)
        return self._box(
            "footer", FURNITURE, notice + self._maybe(0.4, lambda: self._links(3))
        )

    def _comments(self) -> str:
        template = self._random.choice(
            (
                "<div><b>{}</b><p>{}</p></div>",
                "<article><a>{}</a><p>{}</p></article>",
                "<li>{} {}</li>",
                "<p>{} {}</p>",
            )
        )
        comments = self._repeat(
            6, lambda: template.format(self._text(1, 2), self._text(3, 70))
        )
        return self._box(
            "section",
            FURNITURE,
            self._maybe(0.7, lambda: "<h3>Comments</h3>") + comments,
        )

    def _links(self, max_words: int) -> str:
        outer, inner = self._random.choice(
            (("<ul>{}</ul>", "<li><a>{}</a></li>"), ("<div>{}</div>", "<a>{}</a> | "))
        )
        return outer.format(
            self._repeat(6, lambda: inner.format(self._text(1, max_words)))
        )

    def _box(self, tag: str, cue: str, content: str) -> str:
        """Wrap content in an element with a semantic tag, a semantic class name, or neither."""
        if not self._chance(self._telling):
            tag = self._random.choice(("div", "div", "div", "td"))
            css_class = ""
        elif tag in CUE_WORDS[cue] and self._chance(0.6):
            css_class = ""
        else:
            tag = self._random.choice(("div", "div", "section"))
            css_class = self._random.choice(sorted(CUE_WORDS[cue]))
        return f'<{tag} class="{css_class}">{content}</{tag}>'

    def _wrapped(self, content: str) -> str:
        return (
            f'<div class="{self._random.choice(_NEUTRAL_NAMES)}">{content}</div>'
            if self._chance(0.3)
            else content
        )

    def _line(self, max_words: int) -> str:
        template = self._random.choice(
            ("<p>{}</p>", "<p>{}</p>", "{} ", "<div>{}</div>")
        )
        return template.format(
            self._maybe(0.3, lambda: self._label(1) + " ") + self._text(2, max_words)
        )

    def _label(self, max_words: int) -> str:
        return (
            self._random.choice(_BOILERPLATE_PHRASES)
            if self._chance(0.6)
            else self._text(1, max_words)
        )

    def _main(self, min_words: int, max_words: int) -> str:
        return _MAIN_CONTENT_MARKER + self._text(min_words, max_words)

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        count = self._random.randint(min_words, max_words)
        words = (
            self._words[(start + offset) % len(self._words)] for offset in range(count)
        )
        return escape(" ".join(words)) + (
            "." if count > 8 and self._chance(0.7) else ""
        )

    def _some(self, *builders: Callable[[], str]) -> str:
        return "".join(
            self._maybe(0.6, builder)
            for builder in self._random.sample(builders, len(builders))
        )

    def _repeat(self, max_count: int, builder: Callable[[], str]) -> str:
        return "".join(builder() for _ in range(self._random.randint(1, max_count)))

    def _maybe(self, probability: float, builder: Callable[[], str]) -> str:
        return builder() if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
