"""A lenient DOM tree builder on top of the standard library's HTML parser."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, which delimit blocks of text.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)

# Elements with no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# These collapse into the single root body element, wherever and however often they appear.
_IMPLIED_TAGS = frozenset(["html", "head", "body"])
# Start tag -> (open tags it implicitly closes, container tags that limit the search scope).
_AUTO_CLOSE_RULES = {
    "a": (["a"], ["table"]),
    "li": (["li"], ["ul", "ol", "menu"]),
    "dd": (["dd", "dt"], ["dl"]),
    "dt": (["dd", "dt"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}


class Element:
    """A DOM element with its text and children in document order, plus content scoring fields."""

    def __init__(self, tag: str, attributes: dict, parent: Element | None) -> None:
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.content: list[Element | str] = []
        self.children: list[Element] = []
        self.characters = self.link_characters = self.tags = self.links = 0
        self.paragraphs = 0
        self.holds_title = self.is_doubted = False
        self.weight = self.emphasis = 1.0
        self.density = self.density_sum = 0.0
        self.densest = self

    def subtree(self) -> list[Element]:
        """Return this element and its descendants in breadth-first order."""
        elements = [self]
        for element in elements:
            elements += element.children
        return elements

    def path(self) -> Iterator[Element]:
        """Yield this element and its ancestors, up to the body."""
        element = self
        while element:
            yield element
            element = element.parent

    def empty(self) -> None:
        """Clear the element's content. It stays in the tree and still separates its siblings."""
        self.content, self.children = [], []


def parse_html(html: str) -> Element:
    """Parse HTML into a body element, decoding character references. Accepts any input string."""
    builder = _TreeBuilder()
    builder.feed(html)
    # Unparsed input starting with '<' is a truncated tag or comment, so don't flush it as text.
    if not builder.rawdata.startswith("<"):
        builder.close()
    return builder.body


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.body = Element("body", {}, None)
        self._open = [self.body]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _IMPLIED_TAGS:
            return
        if self._depths["title"]:
            self._end(["title"], [])
        if tag in BLOCK_TAGS and self._depths["p"]:
            self._end(["p"], ["button", "noscript", "object", "template"])
        if tag in _AUTO_CLOSE_RULES:
            self._end(*_AUTO_CLOSE_RULES[tag])
        parent = self._open[-1]
        element = Element(tag, dict(attrs), parent)
        parent.content.append(element)
        parent.children.append(element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self._open[-1].tag == tag and self._depths[tag]:
            self._depths[self._open.pop().tag].pop()
        else:
            self._end(
                HEADING_TAGS if tag in HEADING_TAGS else [tag],
                [] if tag == "table" else ["table"],
            )

    def handle_data(self, data: str) -> None:
        self._open[-1].content.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip '<![...>' as a comment, as browsers do; the base class raises on most of them."""
        return self.parse_bogus_comment(i, report)

    def _end(self, tags: list[str] | frozenset[str], containers: list[str]) -> None:
        """Close the innermost open element in ``tags``, unless a container is open inside it."""
        depth = self._innermost(tags)
        if depth > self._innermost(containers):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def _innermost(self, tags: list[str] | frozenset[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )
