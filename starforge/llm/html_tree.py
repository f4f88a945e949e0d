"""Parse HTML into text blocks and a tree of their enclosing elements.

The parser runs in linear time and never fails on malformed input: it tolerates missing or unmatched
end tags and arbitrarily deep nesting.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Tags grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article center div form main section td".split())
GROUPING_TAGS = CONTAINER_TAGS | frozenset("dl ol table ul".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_ITEM_TAGS = frozenset("dd dt li td th tr".split())
_OTHER_BLOCK_TAGS = (
    "address blockquote caption details fieldset figcaption figure hgroup p pre summary"
)
_BLOCK_TAGS = (
    HEADING_TAGS
    | GROUPING_TAGS
    | _BOILERPLATE_TAGS
    | _ITEM_TAGS
    | frozenset(_OTHER_BLOCK_TAGS.split())
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_IGNORED_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)

# Keywords in a class, id or role that identify an element as boilerplate or content.
_BOILERPLATE_NAME = re.compile(
    r"advert|banner|breadcrumb|comment(?!ary)|complementary|consent|contentinfo|cookie|copyright"
    r"|disclaimer|disqus|footer|header|masthead|navbar|navigation|newsletter|pagination|paywall"
    r"|popup|recommend|related|sidebar|signup|sponsor|subscri|toolbar|widget"
    r"|(?<![a-z])(?:ads?(?:box|bygoogle|ense|lot|pace|unit)?|alert(?:dialog)?|aside|dialog|gdpr"
    r"|login|(?:main|sub|top)?(?:menu|nav)(?:bar)?|modal|notices?|pager|promo(?:tion)?s?|rail"
    r"|repl(?:y|ies)|respon(?:d|ses)|search|shar(?:e|ing)|side|social|teasers?|topbar)(?![a-z])"
)
_ARTICLE_NAME = re.compile("article|entry|post|story")
_CONTENT_NAME = re.compile(f"{_ARTICLE_NAME.pattern}|blog|body|content|main|text")
# Classes such as "has-sidebar" describe the page layout or topic, not the element itself.
_DESCRIPTIVE_NAME = re.compile(r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*")

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*+)?(?:>|\Z)|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """A block-level element. ``container`` is the nearest candidate container, possibly itself."""

    tag: str
    parent: Element | None = None
    classes: str = ""
    looks_like_clutter: bool = False
    looks_like_content: bool = False
    is_header: bool = False
    in_article: bool = False

    def __post_init__(self):
        is_container = self.parent is None or self.tag in CONTAINER_TAGS
        self.container = self if is_container else self.parent.container


class Block(NamedTuple):
    """The text between two block boundaries, with its link character count."""

    element: Element
    text: str
    n_linked: int


class _OpenTag(NamedTuple):
    tag: str
    element: Element
    unread: bool
    in_link: bool


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements and visible text blocks, both in document order."""
    parser = _BlockParser()
    for text, tag, attributes in _tokenize_html(html):
        if text:
            parser.add_text(text)
        if attributes is None:
            parser.close(tag)
        else:
            parser.open(tag, attributes)
    parser.end_block()
    return parser.elements, parser.blocks


def iter_enclosing_containers(element: Element | None) -> Iterator[Element]:
    """Yield an element's container and all ancestor containers, innermost first."""
    while element:
        yield element.container
        element = element.container.parent


def subtree_totals(
    elements: list[Element], blocks: list[Block], metric: Callable[[Block], int]
) -> Counter[Element]:
    """Sum ``metric`` over all blocks in each element's subtree."""
    totals: Counter[Element] = Counter()
    for block in blocks:
        totals[block.element] += metric(block)
    for element in reversed(elements[1:]):
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


def _tokenize_html(html: str) -> Iterator[tuple[str, str, str | None]]:
    """Yield (preceding text, tag, attributes) tuples, with None as an end tag's attributes."""
    position = 0
    while markup := _MARKUP.search(html, position):
        tag = (markup["tag"] or "").lower()
        attributes = None if markup["end"] else markup["attributes"]
        text = html[position : markup.start()]
        position = markup.end()
        if (
            tag in _RAW_TEXT_END
            and attributes is not None
            and not attributes.endswith("/")
        ):
            position = _RAW_TEXT_END[tag].search(html, position).end()
            attributes = None
        yield text, tag, attributes
    yield html[position:], "", None


class _BlockParser:
    def __init__(self):
        self.elements = [Element("body")]
        self.blocks: list[Block] = []
        self._stack = [_OpenTag("", self.elements[0], unread=False, in_link=False)]
        self._n_open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._n_linked = 0

    def add_text(self, text: str) -> None:
        if not self._stack[-1].unread:
            text = unescape(_OVERSIZED_CHAR_REF.sub("�", text))
            self._texts.append(text)
            if self._stack[-1].in_link:
                self._n_linked += len(" ".join(text.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(Block(self._stack[-1].element, text, self._n_linked))
        self._texts, self._n_linked = [], 0

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        remaining = self._n_open[tag] - 1
        while self._n_open[tag] > max(remaining, 0):
            if self._stack[-1].tag in _BLOCK_TAGS:
                self.end_block()
            self._n_open[self._stack.pop().tag] -= 1

    def open(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self.end_block()
        self_closing = (
            tag not in _BLOCK_TAGS and tag != "a" and attribute_text.endswith("/")
        )
        if self_closing or tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag == "a":
            self.close("a")
        elif tag in _BLOCK_TAGS:
            self.close("p")
            current_tag = self._stack[-1].element.tag
            if current_tag in HEADING_TAGS or (
                current_tag == tag and tag in _ITEM_TAGS
            ):
                self.close(current_tag)

        attributes = {
            name.lower(): "".join(rest)
            for name, *rest in _ATTRIBUTE.findall(attribute_text)
        }
        name_hints = _extract_name_hints(attributes) if attributes else ""
        parent = self._stack[-1]
        element = parent.element
        skip_text = parent.unread or tag in _IGNORED_TAGS or _is_hidden(attributes)
        if tag in _BLOCK_TAGS:
            element = _build_element(tag, parent.element, attributes, name_hints)
            self.elements.append(element)
        elif _BOILERPLATE_NAME.search(name_hints) and element.tag not in HEADING_TAGS:
            # In syntax-highlighted code, a class such as "comment" marks content, not boilerplate.
            skip_text = skip_text or not (self._n_open["pre"] or self._n_open["code"])
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        self._stack.append(_OpenTag(tag, element, skip_text, in_link))
        self._n_open[tag] += 1


def _build_element(
    tag: str, parent: Element, attributes: dict[str, str], name_hints: str
) -> Element:
    if attributes.get("role") in ("article", "main"):
        tag = attributes["role"]
    has_boilerplate_hint = tag not in HEADING_TAGS and bool(
        _BOILERPLATE_NAME.search(name_hints)
    )
    has_article_hint = tag == "main" or bool(
        _ARTICLE_NAME.search(f"{tag} {name_hints}")
    )
    return Element(
        tag,
        parent,
        classes=attributes.get("class", ""),
        looks_like_clutter=tag in _BOILERPLATE_TAGS or has_boilerplate_hint,
        looks_like_content=bool(_CONTENT_NAME.search(f"{tag} {name_hints}")),
        is_header=tag == "header" or "header" in name_hints,
        in_article=parent.in_article or has_article_hint,
    )


def _extract_name_hints(attributes: dict[str, str]) -> str:
    raw_hints = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    return _DESCRIPTIVE_NAME.sub(
        "", _CAMEL_CASE_BOUNDARY.sub("-", raw_hints).lower()
    ).strip()


def _is_hidden(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return "style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"]))
