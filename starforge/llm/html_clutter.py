"""Remove boilerplate from HTML pages using markup and structural heuristics."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import takewhile

from starforge.llm.html_tree import (
    HEADING_TAGS,
    Block,
    Element,
    iter_enclosing_containers,
    subtree_totals,
)

_MIN_ARTICLE_CHARS = 200
_BYLINE = re.compile(r".{0,60}[^.!?]")

# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |readers?'? |user |leser)?"
    r"(?:comments|leave a (?:comment|reply)|kommentare|commentaires|comentarios)"
    r"(?: \(\d+\))?:?",
    re.IGNORECASE,
)


def remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop blocks inside boilerplate, unless it only wraps the article or contains its headline."""
    n_prose = subtree_totals(
        elements, blocks, lambda block: len(block.text) - block.n_linked
    )
    n_headlines = subtree_totals(
        elements, blocks, lambda block: block.element.tag == "h1"
    )
    prose_threshold = max(_MIN_ARTICLE_CHARS, n_prose[elements[0]] / 2)
    comments = _find_unlabeled_comments(elements, blocks, n_headlines)
    main_and_ancestors = set()
    for element in reversed(elements):
        if element.tag == "main" or element in main_and_ancestors:
            main_and_ancestors |= {element, element.parent}

    boilerplate, in_article_header = set(), set()
    for element in elements:
        if element in main_and_ancestors:
            continue
        wraps_article = n_headlines[element] and n_prose[element] > prose_threshold
        if element.parent in boilerplate or element in comments:
            boilerplate.add(element)
        elif element.is_header and element.in_article:
            in_article_header.add(element)
        elif element.looks_like_clutter and not wraps_article:
            boilerplate.add(element)
        elif element.parent in in_article_header:
            in_article_header.add(element)

    def is_content(element: Element) -> bool:
        return (
            element.tag in HEADING_TAGS
            if element in in_article_header
            else element not in boilerplate
        )

    return _drop_comment_sections(
        elements, [block for block in blocks if is_content(block.element)]
    )


def _find_unlabeled_comments(
    elements: list[Element], blocks: list[Block], n_headlines: Counter[Element]
) -> set[Element]:
    """Find siblings with the same tag and classes that each start with a byline.

    Only applies when the page has a headline and the siblings' parent does not contain one.
    """
    first_block: dict[Element, Block] = {}
    for block in blocks:
        unseen = takewhile(
            lambda ancestor: ancestor not in first_block,
            iter_enclosing_containers(block.element),
        )
        first_block |= dict.fromkeys(unseen, block)
    sibling_groups = defaultdict(list)
    for container in first_block:
        if n_headlines[elements[0]] and not n_headlines[container.parent]:
            sibling_groups[container.parent, container.tag, container.classes].append(
                container
            )
    n_blocks = subtree_totals(elements, blocks, lambda _: 1)

    def is_comment(container: Element) -> bool:
        element, text, _ = first_block[container]
        has_byline = element.tag not in HEADING_TAGS and _BYLINE.fullmatch(text)
        return bool(has_byline) and n_blocks[container] > 1 and container.tag != "td"

    threads = [group for group in sibling_groups.values() if len(group) > 1]
    return {
        entry for thread in threads if all(map(is_comment, thread)) for entry in thread
    }


def _drop_comment_sections(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop a heading such as "3 Comments" and everything after it in its container."""
    for index, block in enumerate(blocks):
        if (
            index
            and block.element.tag in HEADING_TAGS
            and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            subtree = {block.element.container}
            for element in elements:
                if element.parent in subtree:
                    subtree.add(element)
            return blocks[:index] + [
                b for b in blocks[index:] if b.element not in subtree
            ]
    return blocks
