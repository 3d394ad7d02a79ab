"""Segment an HTML page into leaf blocks: the runs of text between block-level tags, each with its DOM position."""

from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level, void and non-rendered elements, following the HTML standard.
_BLOCK_LEVEL_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td
    tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_UNRENDERED_TAGS = frozenset(
    """audio canvas datalist iframe noframes noscript object script select style svg template textarea title
    video""".split()
)

# Maps a start tag to the open elements it implicitly closes and the containers that bound the search for them.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _BLOCK_LEVEL_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
}


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    parent: "Element | None" = field(default=None, repr=False)
    depth: int = 0
    is_hidden: bool = False


@dataclass(frozen=True)
class Block:
    """Whitespace-normalised text, its innermost enclosing element, and its link density."""

    text: str
    element: Element
    link_share: float


@dataclass(frozen=True)
class Page:
    """Blocks and elements in document order, so a parent comes before its children."""

    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Parse any text leniently, roughly as a browser would: infer missing end tags and ignore unmatched ones."""
    parser = _BlockParser()
    # Older versions of html.parser fail on unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    return Page(parser.blocks, parser.elements)


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("root")]
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._start_block()

    def handle_starttag(self, tag, attrs):
        attributes = dict(attrs)
        if (
            tag in _BLOCK_LEVEL_TAGS
            and tag != "button"
            and self._open[-1].tag not in _UNRENDERED_TAGS
        ):
            self._close("p")
        if tag in _IMPLIED_END_TAGS:
            self._close_implied(*_IMPLIED_END_TAGS[tag])
        parent = self._open[-1]
        if tag in _BLOCK_LEVEL_TAGS and not parent.is_hidden:
            self._end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            element = Element(
                tag,
                attributes,
                parent,
                len(self._open),
                parent.is_hidden or _is_hidden(tag, attributes),
            )
            self.elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        self._close(tag)
        if tag in _BLOCK_LEVEL_TAGS and not self._open[-1].is_hidden:
            self._end_block()

    def handle_data(self, data):
        element = self._open[-1]
        if element.is_hidden:
            return
        self._pieces.append(data)
        if num_chars := len(data.strip()):
            self._chars += num_chars
            self._link_chars += num_chars if self._open_tags["a"] else 0
            self._least_depth = (
                min(self._least_depth, element.depth) if self._holder else element.depth
            )
            self._holder = self._open[self._least_depth]

    def close(self):
        super().close()
        self._end_block()

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_count, 0):
            self._open_tags[self._open.pop().tag] -= 1
        self._least_depth = min(self._least_depth, self._open[-1].depth)

    def _close_implied(self, tags_to_close: set[str], scope_tags: set[str]) -> None:
        if any(self._open_tags[tag] for tag in tags_to_close):
            nearest_tag = next(
                element.tag
                for element in reversed(self._open)
                if element.tag in tags_to_close or element.tag in scope_tags
            )
            if nearest_tag in tags_to_close:
                self._close(nearest_tag)

    def _start_block(self) -> None:
        self._pieces, self._holder = [], None
        self._chars = self._link_chars = self._least_depth = 0

    def _end_block(self) -> None:
        if self._holder:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(
                Block(text, self._holder, self._link_chars / self._chars)
            )
        self._start_block()


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        tag in _UNRENDERED_TAGS
        or tag not in ("html", "body")
        and ("hidden" in attributes or "display:none" in style)
    )
