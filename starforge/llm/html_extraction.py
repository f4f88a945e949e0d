"""Extract the main article from a web page by scoring its DOM tree.

Each paragraph is scored by length and comma count, and the score propagates to its ancestor
containers. A container's score is discounted by its link density. The top-scoring container is
selected along with any siblings that continue the article. No shuffle is required.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

from starforge.llm.batches import decode_strings, make_text_udf
from starforge.llm.html_clutter import remove_boilerplate
from starforge.llm.html_tree import (
    GROUPING_TAGS,
    HEADING_TAGS,
    Block,
    Element,
    iter_enclosing_containers,
    parse_blocks,
    subtree_totals,
)

# Fraction of a paragraph's score added to each ancestor container, nearest first.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CHARS_PER_POINT, _MAX_LENGTH_POINTS = 100, 3
# Bonus for a container with a content-like name; multiplier for an <article> with the headline.
_CONTENT_BONUS, _HEADLINE_FACTOR = 10, 4
_SIBLING_SHARE, _MIN_SIBLING_POINTS = 0.2, 5
_MAX_LINK_DENSITY = 0.5
_MIN_PARAGRAPH_CHARS = 80
_COMMAS = ",،、，"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article from each page's full ``html``, one block per line.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles, hidden elements and
    user comments are excluded. Character references are decoded, and whitespace within a block is
    collapsed to one space. Null, empty or boilerplate-only pages yield an empty string. Score ties
    go to the first container. Rows are processed independently, so duplicates are preserved.
    Pages may be of any length and depth. Empty input gives empty output. Other columns pass through
    unless an output has the same name.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(map(main_text, decode_strings(htmls)), pa.string())

    return pages.withColumn("text", make_text_udf(extract_batch, pa.string())("html"))


def main_text(html: str) -> str:
    """Extract the article text from a single page."""
    elements, blocks = parse_blocks(html)
    blocks = remove_boilerplate(elements, blocks)
    n_chars = subtree_totals(elements, blocks, lambda block: len(block.text))
    n_linked = subtree_totals(elements, blocks, lambda block: block.n_linked)
    n_headlines = subtree_totals(
        elements, blocks, lambda block: block.element.tag == "h1"
    )
    link_density = {element: n_linked[element] / n for element, n in n_chars.items()}

    scores = _score_containers(blocks, link_density, n_headlines)
    best = max(scores, key=scores.get, default=None)
    if best is None or (
        link_density[best] > _MAX_LINK_DENSITY and not best.looks_like_content
    ):
        return ""

    article = _find_article_root(best, n_headlines)
    selected = _expand_to_siblings(
        article, blocks, scores, n_chars, has_headline=n_headlines[article] > 0
    )
    for element in elements:
        is_link_list = (
            element.tag in GROUPING_TAGS
            and link_density.get(element, 0) > _MAX_LINK_DENSITY
        )
        if element is best or (element.parent in selected and not is_link_list):
            selected.add(element)
    return "\n".join(block.text for block in blocks if block.element in selected)


def _score_containers(
    blocks: list[Block],
    link_density: dict[Element, float],
    n_headlines: Counter[Element],
) -> dict[Element, float]:
    """Score containers by propagating each paragraph's score to its ancestors."""
    scores: Counter[Element] = Counter()
    for block in blocks:
        score = 1 + sum(map(block.text.count, _COMMAS))
        score += min(len(block.text) / _CHARS_PER_POINT, _MAX_LENGTH_POINTS)
        for weight, container in zip(
            _ANCESTOR_WEIGHTS, iter_enclosing_containers(block.element)
        ):
            scores[container] += weight * score

    for container in scores:
        scores[container] += _CONTENT_BONUS * container.looks_like_content
        if container.tag == "article" and n_headlines[container]:
            scores[container] *= _HEADLINE_FACTOR
    return {
        container: score * (1 - link_density[container])
        for container, score in scores.items()
    }


def _find_article_root(best: Element, n_headlines: Counter[Element]) -> Element:
    """Return the nearest ancestor marked as an article, falling back to the best container."""
    ancestors = list(iter_enclosing_containers(best))
    tag_matches = [container for container in ancestors if container.tag == "article"]
    name_matches = [c for c in ancestors if c.looks_like_content and n_headlines[c]]
    return (tag_matches or name_matches or ancestors)[0]


def _expand_to_siblings(
    article: Element,
    blocks: list[Block],
    scores: dict[Element, float],
    n_chars: Counter[Element],
    has_headline: bool,
) -> set[Element]:
    """Return the article plus the sibling containers and standalone paragraphs that continue it."""
    min_score = max(_MIN_SIBLING_POINTS, _SIBLING_SHARE * max(scores.values()))
    has_semantic_tag = article.tag in ("article", "main")
    while article.parent and n_chars[article.parent.container] == n_chars[article]:
        article = article.parent.container
    if article.parent is None:
        return {article}

    selected = {article}
    parent = article.parent.container
    for sibling, score in scores.items():
        if sibling.parent and sibling.parent.container is parent:
            same_markup = (sibling.tag, sibling.classes) == (
                article.tag,
                article.classes,
            )
            if (same_markup and article.classes) or (
                score >= min_score and (same_markup or not has_semantic_tag)
            ):
                selected.add(sibling)
    for element, text, n_linked in blocks:
        if (
            element.container is parent
            and element is not parent
            and n_linked < len(text) / 4
        ):
            is_prose = len(text) >= _MIN_PARAGRAPH_CHARS or element.tag in HEADING_TAGS
            is_content = (
                not has_headline
                if element.tag == "h1"
                else is_prose and not has_semantic_tag
            )
            if is_content:
                selected.add(element)
    return selected
