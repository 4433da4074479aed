"""Parse an HTML page into an element tree and extract classification features for each element."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tag groups, in order: inline tags, paragraph-level tags, tags that structure text rather than layout,
# void tags (no end tag), tags implicitly closed by the next tag of the same name, and tags never rendered as text.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_PARAGRAPH_TAGS = frozenset(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split()
)
_PROSE_TAGS = INLINE_TAGS | _PARAGRAPH_TAGS | {"dl", "figure", "ol", "ul"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_AUTO_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
_NON_RENDERED_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title".split()
)

# All other tag names map to a single "unknown" feature.
_KNOWN_TAGS = _PROSE_TAGS.union(
    _VOID_TAGS,
    _NON_RENDERED_TAGS,
    "address article aside body caption center details dialog div fieldset footer form head header hgroup html label "
    "legend main menu nav section summary table tbody td tfoot th thead tr".split(),
)

# Classes such as "has-sidebar" or "tag-social" describe an element's context or topic rather than its role.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*"
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """A node in the HTML element tree, with its word and link counts.

    Elements share a ``nesting`` ID if they have the same path of tags and classes from the root. ``box`` is the
    nearest layout container, and its ``own_prose`` counts the words in the paragraphs that have it as their box.
    The other counts cover the element's entire subtree.
    """

    name: str
    parent: "Element | None"
    attributes: dict[str, str | None]
    nesting: int = 0
    box: "Element | None" = None
    is_shown: bool = True
    in_link: bool = False
    in_paragraph: bool = False
    in_article: bool = False
    has_headline: bool = False
    n_plain: int = 0
    n_linked: int = 0
    n_links: int = 0
    n_prose: int = 0
    own_prose: int = 0

    @property
    def tag(self) -> str:
        return self.name if self.name in _KNOWN_TAGS else "unknown"


class _PageParser(HTMLParser):
    """HTML parser that collects elements and parse events, implicitly closing unclosed elements."""

    def __init__(self):
        super().__init__()
        self._current = Element("", None, {})
        self._current.box = self._current
        self.elements, self.events = [self._current], []
        self._open, self._nestings = Counter(), {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._open["p"] and tag not in INLINE_TAGS and tag != "br":
            self.handle_endtag("p")
        if tag in _AUTO_CLOSED_TAGS and self._current.name == tag:
            self.handle_endtag(tag)
        attributes, parent = dict(attrs), self._current
        nesting_id = self._nestings.setdefault(
            (parent.nesting, tag, attributes.get("class")), len(self._nestings) + 1
        )
        element = Element(tag, parent, attributes, nesting_id)
        is_hidden = (
            tag in _NON_RENDERED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        element.is_shown = parent.is_shown and (
            not is_hidden or tag in ("html", "body", "main")
        )
        element.box = parent.box if tag in _PROSE_TAGS or tag == "section" else element
        element.in_link = parent.in_link or tag == "a"
        element.in_paragraph = (
            tag in _PARAGRAPH_TAGS or parent.in_paragraph and element.box is parent.box
        )
        element.in_article = self._open["article"] > 0
        self.elements.append(element)
        self.events.append((element, None))
        if tag not in _VOID_TAGS:
            self._current = element
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed = None
        while self._open[tag] and (closed is None or closed.name != tag):
            closed, self._current = self._current, self._current.parent
            self._open[closed.name] -= 1
            if closed.name == tag or closed.name not in INLINE_TAGS:
                self.events.append((closed, None))
        if closed is None and tag == "p":
            self.handle_starttag("br", [])

    def handle_data(self, data: str) -> None:
        if self._current.is_shown:
            self.events.append((self._current, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)


class Page:
    """A parsed page with its ``elements`` (``root`` first) and ``events`` as (element, text, word count) tuples.

    An event with no text marks the element's start or end tag. Character references are decoded.
    """

    def __init__(self, html: str):
        parser = _PageParser()
        parser.feed(html)
        # If the page is truncated inside a tag or comment, don't flush the remainder as text.
        if not re.match("<[!/?A-Za-z]", parser.rawdata):
            parser.close()
        self.root = parser.elements[0]
        self.elements = parser.elements
        self.events = [
            (element, text, len((text or "").split()))
            for element, text in parser.events
        ]

        for element, _, n_words in self.events:
            if element.in_link:
                element.n_linked += n_words
            elif n_words:
                element.n_plain += n_words
                element.n_prose += n_words * element.in_paragraph
                element.box.own_prose += n_words * element.in_paragraph
        for element in reversed(self.elements[1:]):
            element.has_headline |= element.name == "h1" and element.is_shown
            element.n_links += element.name == "a"
            parent = element.parent
            parent.has_headline |= element.has_headline
            parent.n_plain += element.n_plain
            parent.n_linked += element.n_linked
            parent.n_links += element.n_links
            parent.n_prose += element.n_prose

    def features(self, element: Element) -> list[str]:
        """Return an element's features: its tag, the words in its class, id and role, and structural flags."""
        attribute_text = " ".join(
            element.attributes.get(key) or "" for key in ("class", "id", "role")
        )
        use_attributes = element.attributes and element.name not in (
            "html",
            "body",
            "main",
        )
        words = (
            _NAME_PART_PATTERN.findall(
                _DESCRIPTIVE_CLASS_PATTERN.sub("", attribute_text)
            )
            if use_attributes
            else ()
        )
        among_paragraphs = element.parent.box.own_prose > element.n_prose * (
            element.box is not element
        )
        has_most_words = 2 * element.n_plain > self.root.n_plain
        flags = {
            "element": True,
            "prose": element.name in _PROSE_TAGS,
            "within a sentence": element.name in INLINE_TAGS
            and element.parent.in_paragraph,
            "beside paragraphs": element.parent.n_prose > element.n_prose
            or among_paragraphs,
            "among paragraphs": among_paragraphs,
            "holds paragraphs": element.name not in _PROSE_TAGS and element.n_prose,
            "holds most words": has_most_words
            and not among_paragraphs
            and not self.root.has_headline,
            "holds most words and the headline": has_most_words
            and element.has_headline,
            "holds nearly all words": 10 * element.n_plain > 9 * self.root.n_plain,
            "mostly links": element.n_linked > element.n_plain,
            "list of links": element.n_linked > element.n_plain and element.n_links > 2,
            "article in an article": element.name == "article" and element.in_article,
        }
        active_flags = [flag for flag, is_set in flags.items() if is_set]
        return [
            f"<{element.tag}>",
            *sorted({f".{word.lower()}" for word in words}),
            *active_flags,
        ]
