"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words get positive scores and tags negative ones, and a single pass finds the contiguous region with the highest sum.
Weights are learned from labelled pages: a word's score is its probability of being content, and a tag's score is
the log of that probability, so tags that are common inside articles carry almost no penalty.

A contiguous region cannot skip an embedded advert, so suspected boilerplate within it is filtered out afterwards.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.llm.boilerplate import BoilerplateModel, fit_boilerplate_model
from tickerloom.llm.page_elements import INLINE_TAGS, Element, Page
from tickerloom.llm.page_tokens import (
    BODY,
    DOUBTED,
    EDGE,
    INSET,
    TEXT_KINDS,
    Token,
    tokenize_page,
    select_subtrees,
)
from tickerloom.llm.texts import (
    sample_by_hash,
    prepare_arrow_input,
    map_texts,
    iter_text_chunks,
)
from tickerloom.session import materialize

MAX_LABELLED_PAGES = 5000

# Prior probability that a token is content, and the pseudo-count that sets the strength of that prior.
_PRIOR_BY_ZONE = {BODY: 0.98, EDGE: 0.8, DOUBTED: 0.001}
_PRIOR_BY_NAME = {
    **dict.fromkeys(
        [*INLINE_TAGS, *"blockquote br h1 h2 h3 h4 h5 h6 p pre".split()], 0.9
    ),
    **dict.fromkeys("a dd dl dt figcaption figure li ol ul".split(), 0.6),
    **dict.fromkeys([INSET, *"tbody td th thead tr".split()], 0.3),
    **dict.fromkeys(TEXT_KINDS, 0.08),
}
_PRIOR_OTHERWISE, _PRIOR_COUNT = 0.05, 10

# Semantic markup that identifies a page's article.
_ARTICLE_TAG_PATTERN = re.compile(r"(</?)(?:article|main)(?=[\s/>])", re.IGNORECASE)
_ARTICLE_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:itemprop=["']?articleBody|role=["']?main)\b["']?""", re.IGNORECASE
)

# Text at least this long may match anywhere in the rest of the label; shorter text must match at the cursor.
_DISTINCTIVE_CHARS = 40

# A training observation: (features, is_content, weight).
Observation = tuple[tuple[str, ...], bool, int]


@dataclass(frozen=True)
class TokenWeights:
    """Token scoring model, with content and total counts keyed by zone and token name.

    ``boilerplate`` flags suspected boilerplate elements, and ``tag_scale`` weights tag scores relative to word scores.
    """

    counts: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)
    boilerplate: BoilerplateModel = field(default_factory=BoilerplateModel)
    tag_scale: float = 2.0

    def score(self, token: Token) -> float:
        n_content, n_total = self.counts.get((token.zone, token.name), (0, 0))
        prior = _PRIOR_BY_ZONE.get(token.zone) or _PRIOR_BY_NAME.get(
            token.name.lstrip("/"), _PRIOR_OTHERWISE
        )
        probability = (n_content + _PRIOR_COUNT * prior) / (n_total + _PRIOR_COUNT)
        if token.name in TEXT_KINDS:
            return probability * token.n_words
        return self.tag_scale * math.log(probability)

    def main_text(self, html: str) -> str:
        tokens = tokenize_page(Page(html), self.boilerplate.doubts)
        return _join_token_text(tokens[find_best_region(map(self.score, tokens))])


def find_best_region(scores: Iterable[float]) -> slice:
    """Return the slice with the highest positive sum (Kadane's algorithm). Ties go to the earliest and shortest."""
    best_region = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_region = slice(start, end)
            best_sum = running_sum
    return best_region


def _join_token_text(tokens: Iterable[Token]) -> str:
    return " ".join(
        "".join(token.text for token in tokens if token.zone != DOUBTED).split()
    )


def _extract_article_text(html: str) -> str:
    """Return the text of the element most clearly marked up as the article, excluding embedded boilerplate."""

    def markup_priority(element: Element) -> int:
        is_article = (
            element.name == "article"
            or element.attributes.get("itemprop") == "articleBody"
        )
        return (
            2
            if is_article
            else int(element.name == "main" or element.attributes.get("role") == "main")
        )

    page = Page(html)
    candidates = [element for element in page.elements if markup_priority(element)]
    article = max(
        candidates,
        key=lambda element: (
            element.has_headline,
            markup_priority(element),
            element.n_plain,
        ),
        default=None,
    )
    subtree = select_subtrees(page, lambda element: element is article)
    return _join_token_text(
        token
        for token in tokenize_page(page, BoilerplateModel().doubts)
        if token.element in subtree
    )


def _strip_article_markup(html: str) -> str:
    return _ARTICLE_ATTRIBUTE_PATTERN.sub("", _ARTICLE_TAG_PATTERN.sub(r"\1div", html))


def _sample_pages(pages: DataFrame, key: str, max_pages: int) -> DataFrame:
    return pages.join(
        broadcast(sample_by_hash(pages.select(key), key, max_pages)), key, "left_semi"
    )


def label_by_markup(pages: DataFrame, max_pages: int = MAX_LABELLED_PAGES) -> DataFrame:
    """Label a sample of ``max_pages`` from their article markup. Pages without such markup get an empty label.

    The markup is then stripped from the ``html`` to prevent label leakage.
    """

    def label_batch(texts: list[bytes]) -> list[tuple]:
        decoded_pages = (html.decode(errors="replace") for html in texts)
        return [
            (_strip_article_markup(html), _extract_article_text(html))
            for html in decoded_pages
        ]

    sample = _sample_pages(pages.select("page_id", "html"), "page_id", max_pages)
    return materialize(
        map_texts(
            sample, lambda: label_batch, "html string, main_text string", [], "html"
        )
    )


def _match_label_pieces(texts: list[str], label: str) -> Iterator[bool]:
    """Yield whether each text matches the next part of the label."""
    cursor = 0
    for text in texts:
        search_end = (
            len(label) if len(text) >= _DISTINCTIVE_CHARS else cursor + len(text)
        )
        match_start = label.find(text, cursor, search_end) if text else -1
        cursor = cursor if match_start < 0 else match_start + len(text)
        yield match_start >= 0


def _align_tokens(tokens: list[Token], main_text: str) -> list[bool]:
    """Return whether each token belongs to the main text, aligning outwards from the longest matching token.

    A tag belongs to the main text if it lies between two matching tokens.
    """
    label = "".join(main_text.split())
    texts = ["".join(token.text.split()) for token in tokens]
    anchor = next(
        (text for text in sorted(texts, key=len, reverse=True) if text in label), ""
    )
    if not anchor:
        return [False] * len(tokens)
    anchor_index = texts.index(anchor)
    offset = label.find(anchor)
    backward_matches = _match_label_pieces(
        [text[::-1] for text in reversed(texts[:anchor_index])], label[:offset][::-1]
    )
    matches = [
        *list(backward_matches)[::-1],
        *_match_label_pieces(texts[anchor_index:], label[offset:]),
    ]
    start = matches.index(True)
    end = len(matches) - matches[::-1].index(True)
    return [
        is_match or not text and start < i < end
        for i, (is_match, text) in enumerate(zip(matches, texts))
    ]


def _iter_element_observations(page: Page, main_text: str) -> Iterator[Observation]:
    """Yield an observation for each element with content, and each outermost element with only non-content words."""
    tokens = tokenize_page(page)
    content_mask = _align_tokens(tokens, main_text)
    content_elements = {
        token.element
        for token, is_content in zip(tokens, content_mask)
        if is_content and token.n_words
    }
    for element in reversed(page.elements):
        if element in content_elements:
            content_elements.add(element.parent)
    for element in page.elements[1:]:
        if element.n_plain + element.n_linked and element.parent in content_elements:
            yield tuple(page.features(element)), element in content_elements, 1


def _iter_token_observations(
    page: Page, main_text: str, boilerplate: BoilerplateModel
) -> Iterator[Observation]:
    """Yield token observations with and without boilerplate flags, so the model also learns unflagged boilerplate."""
    for tokens in (tokenize_page(page, boilerplate.doubts), tokenize_page(page)):
        # Skip body tags before the first word and after the last: they do not show whether text continues across a tag.
        word_indices = [
            i for i, token in enumerate(tokens) if token.zone == BODY and token.n_words
        ] or [0]
        for i, (token, is_content) in enumerate(
            zip(tokens, _align_tokens(tokens, main_text))
        ):
            if (
                token.zone not in (BODY, EDGE)
                or word_indices[0] <= i <= word_indices[-1]
            ):
                yield (token.zone, token.name), is_content, (
                    token.n_words if token.name in TEXT_KINDS else 1
                )


def _count_observations(
    pages: DataFrame, observation_fn: Callable[[Page, str], Iterator[Observation]]
) -> list[tuple]:
    """Return each observed feature set with its content count and total count."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            counts = Counter()
            for main_text, html in zip(*chunk.to_pydict().values()):
                for features, is_content, weight in observation_fn(
                    Page(html.decode(errors="replace")), main_text
                ):
                    counts[features, is_content] += weight
            if counts:
                columns = [*map(list, zip(*counts)), list(counts.values())]
                yield pa.record_batch(columns, names=["features", "content", "n"])

    arrow_input = prepare_arrow_input(pages, ["main_text"], "html")
    partial_counts = arrow_input.mapInArrow(
        count_batches, "features array<string>, content boolean, n bigint"
    )
    totals = aggregate_by(
        partial_counts, ["features"], as_content="sum(if(content, n, 0))", seen="sum(n)"
    )
    return sorted(
        (tuple(features), n_content, n_total)
        for features, n_content, n_total in totals.collect()
    )


def fit_token_weights(
    labelled_pages: DataFrame, max_pages: int = MAX_LABELLED_PAGES
) -> TokenWeights:
    """Fit weights on a sample of ``max_pages`` with ``html`` and ``main_text``, skipping rows that lack either.

    Every tag and class word in the sample gets a weight. With empty input, all weights keep their priors.
    """
    valid_pages = derive_columns(
        labelled_pages.select("html", "main_text").filter(
            "html != '' AND main_text != ''"
        ),
        page="xxhash64(html)",
    )
    pages = materialize(_sample_pages(valid_pages, "page", max_pages))
    boilerplate = fit_boilerplate_model(
        _count_observations(pages, _iter_element_observations)
    )
    token_counts = _count_observations(
        pages,
        lambda page, main_text: _iter_token_observations(page, main_text, boilerplate),
    )
    return TokenWeights(
        {
            features: (n_content, n_total)
            for features, n_content, n_total in token_counts
        },
        boilerplate,
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Extract the main text from each page's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Whitespace is collapsed to single spaces, including between blocks. Null, empty or wordless pages yield empty
    text, malformed markup is parsed on a best-effort basis, and pages of any length are processed in full, in
    linear time. Rows are processed independently, and no other columns are read.
    """

    def extract_batch(texts: list[bytes]) -> list[tuple]:
        main_texts = (
            weights.main_text(html.decode(errors="replace")) for html in texts
        )
        return [(text, len(text)) for text in main_texts]

    return map_texts(
        pages,
        lambda: extract_batch,
        "text string, n_chars bigint",
        ["page_id", "url"],
        "html",
    )
