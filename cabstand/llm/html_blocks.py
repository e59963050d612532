"""Parse possibly malformed HTML into leaf blocks of visible text, each linked to its element in the DOM tree."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

ARTICLE = "cue:article"
MAIN = "cue:main"
FURNITURE = "cue:furniture"
FRAME = "cue:frame"

# HTML element categories: void (no content), raw text (content is not markup), hidden and inline.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script style title textarea noscript noframes iframe".split()
_HIDDEN_TAGS = frozenset(
    "template svg select datalist object video audio canvas".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
_NON_BREAKING_TAGS = _INLINE_TAGS | _HIDDEN_TAGS
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tag names and class, id and role keywords that indicate an element's purpose. The first matching cue is used.
CUE_WORDS = {
    FURNITURE: frozenset(
        """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar header masthead
        banner footer foot contentinfo copyright legal aside complementary widget related recommended popular
        trending notice alert cookie cookies consent gdpr popup modal dialog ad ads adv advert adverts advertisement
        advertising adsbygoogle sponsor sponsored promo button login signup subscribe newsletter search share
        sharing social comment comments reply replies respond discussion disqus""".split()
    ),
    # These also appear on full-page wrappers, so a nested article does not inherit this cue.
    FRAME: frozenset("form sidebar side".split()),
    ARTICLE: frozenset("article post entry story".split()),
    MAIN: frozenset("main content".split()),
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as "has-sidebar" or "tag-social" describe a state or a topic, not the element.
_STATE_CLASS = re.compile(r"(?<![A-Za-z])(?:has|with|no|tag|category)[-_]\S*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``cues`` includes inherited cues; ``box`` is the nearest non-inline element, possibly itself."""

    tag: str
    names: tuple[str, ...] = ()
    cues: frozenset[str] = frozenset()
    parent: Element | None = None
    box: Element | None = None
    depth: int = 0
    in_link: bool = False
    hidden: bool = False


class Block(NamedTuple):
    text: str
    link_share: float
    element: Element


def extract_leaf_blocks(html: str) -> list[Block]:
    """Split visible text at block tags and line breaks, decoding HTML entities and collapsing whitespace."""
    stack, blocks, runs = _OpenElements(), [], []
    for text, is_end_tag, tag, attributes in _tokens(html):
        if text and not stack.current.hidden:
            runs.append((unescape(text), stack.current))
        if runs and tag and tag not in _NON_BREAKING_TAGS and not stack.current.hidden:
            blocks += _build_block(runs)
            runs = []
        if is_end_tag:
            stack.close(tag)
        elif (
            tag
            and tag not in _VOID_TAGS
            and not (tag in _HIDDEN_TAGS and attributes.endswith("/"))
        ):
            stack.open(tag, attributes)
    return blocks + _build_block(runs)


class _OpenElements:
    def __init__(self) -> None:
        self.current = Element("")
        self.current.box = self.current
        self._open = Counter()

    def open(self, tag: str, attributes: str) -> None:
        while tag not in _NON_BREAKING_TAGS and self.current.box.tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.close(self.current.box.tag)
        parent = self.current
        names, cues, hidden = _parse_element_attributes(tag, attributes)
        if tag != "main":
            cues |= parent.cues - {FRAME} if ARTICLE in cues else parent.cues
        in_link = parent.in_link or tag == "a"
        self.current = Element(
            tag,
            names,
            cues,
            parent,
            parent.box,
            parent.depth + 1,
            in_link,
            hidden or parent.hidden,
        )
        if tag not in _INLINE_TAGS:
            self.current.box = self.current
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag. An inline end tag never closes a block element."""
        while self._open[tag] and not (
            tag in _INLINE_TAGS and self.current.box is self.current
        ):
            closed_tag, self.current = self.current.tag, self.current.parent
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break


def _tokens(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each text run with the next tag. Comments, declarations and raw text elements have an empty tag name."""
    position = 0
    while match := _MARKUP.search(html, position):
        text = html[position : match.start()]
        position = match.end()
        closing_slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _RAW_TEXT_END_PATTERNS and not closing_slash:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            tag = ""
        yield text, bool(closing_slash), tag, attributes
    yield html[position:], False, "", ""


@lru_cache(maxsize=4096)
def _parse_element_attributes(
    tag: str, attributes: str
) -> tuple[tuple[str, ...], frozenset[str], bool]:
    """Return the words in an element's class, id, role and itemprop, its own cue, and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if tag in ("html", "body"):
        values = {}
    raw_names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    names = tuple(
        word.lower() for word in _NAME_WORD.findall(_STATE_CLASS.sub("", raw_names))
    )
    cues = [
        cue
        for terms in ([tag], names)
        for cue, keywords in CUE_WORDS.items()
        if not keywords.isdisjoint(terms)
    ]
    hidden = (
        tag in _HIDDEN_TAGS
        or "hidden" in values
        or bool(_HIDING_STYLE.search(values.get("style", "")))
    )
    return names, frozenset(cues[:1]), hidden


def _build_block(runs: list[tuple[str, Element]]) -> list[Block]:
    text = " ".join("".join([run for run, _ in runs]).split())
    if not text:
        return []
    link_chars = sum(len(run.strip()) for run, element in runs if element.in_link)
    outermost = min(
        (element for run, element in runs if run.strip()),
        key=lambda element: element.depth,
    )
    return [Block(text, min(link_chars / len(text), 1.0), outermost)]
