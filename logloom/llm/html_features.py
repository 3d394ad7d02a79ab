"""Feature extraction for classifying HTML blocks: DOM ancestry, text statistics and position relative to main content."""

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

from logloom.llm.crf import Chain
from logloom.llm.html_blocks import HEADING_TAGS, Block, Element, Page

# Transition types between consecutive blocks: same container (0), same region (1) or different region (2).
NUM_TRANSITION_TYPES = 3

# Keywords commonly found in class, id and role attributes, grouped by hint category.
_HINT_WORDS = {
    "content": "article blog body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip tabs toc toolbar topbar",
    "frame": "banner bottom colophon contentinfo copyright foot footer header legal masthead",
    "side": "aside complementary more popular rail recommended related side sidebar trending widget widgets",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad adbox ads adsbygoogle adsense adslot adunit advert promo sponsor",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment comments discussion feedback replies reply respond responses thread",
    "meta": "author byline meta share sharing social tags",
}
_HINT_BY_WORD = {
    word: hint for hint, words in _HINT_WORDS.items() for word in words.split()
}
_REGION_TAGS = {
    **dict.fromkeys(("article", "main"), "content"),
    **dict.fromkeys(("nav", "menu"), "menu"),
    **dict.fromkeys(("header", "footer"), "frame"),
    **dict.fromkeys(("form", "button", "label", "search"), "form"),
    "aside": "side",
    "dialog": "notice",
}
_CONTAINER_TAGS = frozenset(
    "root body main article section div center td aside nav header footer form".split()
)
_ANCESTOR_TAGS = HEADING_TAGS | {
    *_REGION_TAGS,
    *"p ul ol dl blockquote pre table figure".split(),
}

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Long keywords are distinctive enough to match as substrings of concatenated names.
_LONG_HINT_WORD_PATTERN = re.compile(
    "|".join(word for word in _HINT_BY_WORD if len(word) >= 6)
)
# Names with these prefixes describe an element's topic or state rather than its role.
_DESCRIPTIVE_NAME_PATTERN = re.compile(r"(?<!\S)(?:category|tag|has|no|with|is)[-_]\S+")
_BOILERPLATE_PATTERN = re.compile(
    r"©|rights reserved|cookie|privacy|terms of|subscribe|newsletter|sign (?:up|in)|log in|advertis|sponsored"
    r"|share (?:this|on)|read more|related|comments?\b|reply|\bsays:|\bwrote:|posted (?:by|on|in)"
)


@dataclass(frozen=True)
class _Context:
    """An element's inherited context: the nearest block ``container``, boilerplate ``region`` and ``article``."""

    features: frozenset[str]
    container: Element
    region: Element | None
    article: Element | None
    hint: str


def extract_page_features(page: Page) -> Chain:
    contexts = _build_contexts(page)
    main_container = _find_main_container(page, contexts)
    # For each element, the number of levels from the main container up to their lowest common ancestor.
    distances, ancestor = {}, main_container
    while ancestor:
        distances[ancestor], ancestor = len(distances), ancestor.parent
    for element in page.elements:
        distances.setdefault(element, distances.get(element.parent))

    text_lengths = Counter()
    for block in page.blocks:
        text_lengths[contexts[block.element].container] += _non_link_text_length(block)
    page_text_length = text_lengths.total() + 1

    features = []
    transitions = []
    prev_context = None
    side = "before"
    for block in page.blocks:
        context, distance = contexts[block.element], min(distances[block.element], 3)
        side = "after" if distance == 0 else side
        position = (
            f"{side}{distance}"
            if distance
            else "core" if context.container is main_container else "below_core"
        )
        kind = next(
            (
                tag
                for tag in ("h1", "h2", "h3", "p", "ul", "table")
                if f"in:{tag}" in context.features
            ),
            "other",
        )
        hint = f"hint:{context.hint}/{context.article is not None}"
        layout = [
            hint,
            f"{hint}/{kind}",
            f"place:{position}",
            f"place:{position}/{kind}",
        ]
        article = _article_relation(context.article, contexts[main_container].article)
        ratios = [
            f"{name}_share:{bisect((0.1, 0.3, 0.6, 0.85), length / page_text_length)}/{distance == 0}"
            for name, length in (
                ("own", _non_link_text_length(block)),
                ("container", text_lengths[context.container]),
            )
        ]
        layout += (
            ["marked"]
            if context.region
            else [f"unmarked/{position}", article, f"{article}/{position}", *ratios]
        )
        features.append([*sorted(context.features), *layout, *_text_features(block)])
        same_region = prev_context is not None and prev_context.region is context.region
        transitions.append(
            2
            if not same_region
            else 0 if prev_context.container is context.container else 1
        )
        prev_context = context
    return Chain(features, transitions)


def _article_relation(article: Element | None, main_article: Element | None) -> str:
    if main_article is None:
        return "no_article"
    return f"same_article:{article.tag}" if article is main_article else "other_article"


def _text_features(block: Block) -> list[str]:
    word_count = block.text.count(" ") + 1
    features = [
        f"words:{bisect((2, 4, 8, 16, 32, 64), word_count)}",
        f"links:{bisect((0.01, 0.35, 0.7, 0.99), block.link_share)}",
        f"ends_sentence:{block.text[-1] in '.!?。'}",
    ]
    if word_count < 40 and _BOILERPLATE_PATTERN.search(block.text.lower()):
        features.append("boilerplate_phrase")
    return features


def _non_link_text_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _build_contexts(page: Page) -> dict[Element, _Context]:
    root, *descendants = page.elements
    h1_counts = _subtree_totals(
        page, ((element, 1) for element in descendants if element.tag == "h1")
    )
    block_counts = _subtree_totals(page, ((block.element, 1) for block in page.blocks))
    text_lengths = _subtree_totals(
        page,
        (
            (block.element, _non_link_text_length(block))
            for block in page.blocks
            if block.element.tag != "h1"
        ),
    )

    contexts = {root: _Context(frozenset(), root, None, None, "none")}
    for element in descendants:
        inherited, hints = contexts[element.parent], _extract_hints(element)
        # Some sites wrap the whole page in a form, or name a wrapper after a sidebar it contains.
        may_wrap = (
            element.tag == "form"
            and block_counts[element] > 3
            or element.tag != "header"
            and h1_counts[element]
        )
        if may_wrap and text_lengths[element] > text_lengths[root] / 2:
            hints &= {"content"}
        boilerplate_hints = hints - {"content"}
        is_content = hints == {"content"} and not inherited.region
        element_features = {f"under:{hint}" for hint in hints}
        if element.tag in _ANCESTOR_TAGS and _REGION_TAGS.get(
            element.tag, "content"
        ) in {"content", *hints}:
            element_features.add(f"in:{element.tag}")
        contexts[element] = _Context(
            inherited.features | element_features,
            (
                element
                if element.tag in _CONTAINER_TAGS
                and (hints or block_counts[element] > 1)
                else inherited.container
            ),
            element if boilerplate_hints else inherited.region,
            (
                element
                if is_content and "in:article" not in inherited.features
                else inherited.article
            ),
            (
                min(boilerplate_hints)
                if boilerplate_hints
                else "content" if is_content else inherited.hint
            ),
        )
    return contexts


def _extract_hints(element: Element) -> set[str]:
    hints = {_REGION_TAGS[element.tag]} if element.tag in _REGION_TAGS else set()
    names = " ".join(filter(None, map(element.attributes.get, ("class", "id", "role"))))
    if names and element.tag not in ("html", "body", "main"):
        names = _DESCRIPTIVE_NAME_PATTERN.sub("", names)
        words = [
            *map(str.lower, _NAME_WORD_PATTERN.findall(names)),
            *_LONG_HINT_WORD_PATTERN.findall(names.lower()),
        ]
        hints.update(_HINT_BY_WORD[word] for word in words if word in _HINT_BY_WORD)
    return hints


def _subtree_totals(
    page: Page, values: Iterable[tuple[Element, float]]
) -> Counter[Element]:
    """Sum the values over each element's subtree, including the element itself."""
    totals = Counter()
    for element, value in values:
        totals[element] += value
    for element in reversed(page.elements[1:]):
        totals[element.parent] += totals[element]
    return totals


def _find_main_container(page: Page, contexts: dict[Element, _Context]) -> Element:
    """Return the container with the most non-link text outside boilerplate regions, weighted by content hints."""
    scores = Counter({page.elements[0]: 0})
    for block in page.blocks:
        context = contexts[block.element]
        if context.region is None:
            bonus = (
                200
                if "in:h1" in context.features
                else 20 if "in:p" in context.features else 0
            )
            weight = (
                30 if "in:article" in context.features else 4 if context.article else 1
            )
            scores[context.container] += (_non_link_text_length(block) + bonus) * weight
    return max(scores, key=scores.get)
