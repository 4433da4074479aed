"""Tokenize a web page into a flat sequence of tags and text runs, each labelled with its page zone.

``BODY`` covers the layout container (box) with the most text and any containers with the same structure. ``EDGE``
marks the start and end tags of those containers. ``DOUBTED`` marks text in suspected boilerplate, such as menus,
adverts or comments, and ``APART`` marks everything else outside the body.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

from tickerloom.llm.page_elements import INLINE_TAGS, Element, Page

BODY = "body"
EDGE = "edge"
APART = "apart"
DOUBTED = "doubted"
WORDS, LINK_WORDS = TEXT_KINDS = "#words", "#link words"

# Placeholder tag: all tags in a hidden or suspected boilerplate subtree collapse into one start/end pair.
INSET = "#inset"

# Word count multiplier for a container that includes the page's headline.
_HEADLINE_FACTOR = 3


class Token(NamedTuple):
    """A text run, or a tag such as ``p`` or ``/p``. A tag's text is a space if it separates blocks."""

    name: str
    zone: str
    text: str
    n_words: int
    element: Element


def select_subtrees(page: Page, predicate: Callable[[Element], bool]) -> set[Element]:
    """Return the outermost elements that match ``predicate`` and all their descendants."""
    selected = set()
    for element in page.elements:
        if element.parent in selected or predicate(element):
            selected.add(element)
    return selected


def _find_suspected_boilerplate(
    page: Page, looks_like_boilerplate: Callable[[list[str]], bool]
) -> set[Element]:
    def is_suspected(element: Element) -> bool:
        return (
            element.parent
            and element.n_plain + element.n_linked
            and looks_like_boilerplate(page.features(element))
        )

    def is_content_headline(element: Element) -> bool:
        header = element.parent
        return (
            element.name == "h1"
            and header in suspected
            and header.parent not in suspected
            and _has_text(header.parent)
        )

    suspected = select_subtrees(page, is_suspected)
    return (
        suspected - select_subtrees(page, is_content_headline)
        if suspected
        else suspected
    )


def _has_text(element: Element) -> bool:
    return (
        element.box.name == "article"
        or element.box.own_prose > 0
        and element.box.name not in ("", "html", "body")
    )


def _iter_ancestor_boxes(box: Element) -> Iterator[Element]:
    while box.parent and (box := box.parent.box).name not in ("", "html", "body"):
        yield box


def _find_body_boxes(page: Page, boilerplate: set[Element]) -> set[Element]:
    """Return the box with the most text, expanded to ancestors that continue it, and boxes of the same structure."""
    own_counts, subtree_counts = Counter(), Counter()
    for element, _, n_words in page.events:
        if n_words and not element.in_link and element not in boilerplate:
            own_counts[element.box] += n_words
    for element in reversed(page.elements):
        subtree_counts[element] += own_counts[element]
        subtree_counts[element.parent] += subtree_counts[element]

    best_box = outer_box = max(
        own_counts,
        key=lambda box: own_counts[box] * _HEADLINE_FACTOR**box.has_headline,
        default=page.root,
    )
    is_contiguous = True
    for box in _iter_ancestor_boxes(best_box):
        if outer_box.name == "article":
            break
        if (
            box.name == "article"
            or is_contiguous
            and box.own_prose
            and not outer_box.has_headline
        ):
            outer_box = box
        is_contiguous &= subtree_counts[box] == subtree_counts[outer_box]
    similar_boxes = {
        box
        for box in own_counts
        if box.nesting == best_box.nesting
        and bool(box.own_prose) == bool(best_box.own_prose)
    }
    return similar_boxes | {outer_box}


def tokenize_page(
    page: Page, looks_like_boilerplate: Callable[[list[str]], bool] = lambda _: False
) -> list[Token]:
    """Return a page's tags and visible text in order. ``looks_like_boilerplate`` classifies elements by features."""
    boilerplate = _find_suspected_boilerplate(page, looks_like_boilerplate)
    body = select_subtrees(page, _find_body_boxes(page, boilerplate).__contains__)

    def is_collapsed(element: Element) -> bool:
        return element in boilerplate or not element.is_shown

    tokens, opened = [], set()
    for element, text, n_words in page.events:
        zone = BODY if element in body else APART
        if text:
            kind = LINK_WORDS if element.in_link else WORDS
            tokens.append(
                Token(
                    kind,
                    DOUBTED if element in boilerplate else zone,
                    text,
                    n_words,
                    element,
                )
            )
        elif text is None and not (
            is_collapsed(element) and is_collapsed(element.parent)
        ):
            name = "/" * (element in opened) + (
                INSET if is_collapsed(element) else element.tag
            )
            separator = (
                "" if element.name in INLINE_TAGS or element.name == "script" else " "
            )
            tokens.append(
                Token(
                    name,
                    EDGE if zone == BODY and element.parent not in body else zone,
                    separator,
                    0,
                    element,
                )
            )
            opened.add(element)
    return tokens
