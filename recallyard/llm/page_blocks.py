"""Parse a web page into a flat list of text blocks with shallow text features."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

import numpy as np

# HTML tags grouped by their effect on text extraction.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset("blockquote dd dt figcaption li p pre".split())
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form main nav section".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Tokens in a class, id or role attribute that indicate main content or boilerplate.
_CONTENT_NAMES = frozenset("article articlebody content entry main post story".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright footer header login masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "search share sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Classes with these prefixes describe an element's state or topic, e.g. "has-sidebar".
_QUALIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class ElementContext(NamedTuple):
    """Context that text inherits from its enclosing elements.

    `content` is 1 inside an element with a content-like class, id or role, 2 inside `main` and 3
    inside `article`. `container` is the id of the innermost container element, such as a `div`.
    """

    hidden: bool = False
    link: bool = False
    furniture: bool = False
    content: int = 0
    heading: bool = False
    prose: bool = False
    container: int = 0


@dataclass(frozen=True)
class TextBlock:
    """The text between two block-level tags, with the fraction of its characters inside links."""

    text: str
    words: int
    link_density: float
    setting: ElementContext


def parse_text_blocks(html: str) -> list[TextBlock]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks


def extract_block_features(blocks: list[TextBlock]) -> np.ndarray:
    """Return a row per block: its and its neighbours' word count and link density, then context."""
    text_features = np.array(
        [(0, 0), *((block.words, block.link_density) for block in blocks), (0, 0)]
    )
    tag_features = np.reshape(
        [(block.setting.heading, block.setting.prose) for block in blocks], (-1, 2)
    )
    return np.column_stack(
        [
            text_features[1:-1],
            text_features[:-2],
            text_features[2:],
            tag_features,
            _compute_structure_scores(blocks),
        ]
    )


def _compute_structure_scores(blocks: list[TextBlock]) -> list[float]:
    """Score how strongly the page structure indicates that each block is main content.

    The score is 2 at the page's highest content level, and -1 below it or in boilerplate. On a
    page without content markup it ranges from 0 to 1: the non-link word count of the block's
    container, divided by the maximum across containers.
    """
    candidate_blocks = [block for block in blocks if not block.setting.furniture]
    max_content_level = max(
        (block.setting.content for block in candidate_blocks), default=0
    )
    words_by_container: Counter[int] = Counter()
    for block in candidate_blocks:
        words_by_container[block.setting.container] += block.words * (
            1 - block.link_density
        )
    max_words = max([1, *words_by_container.values()])

    def score_context(context: ElementContext) -> float:
        if context.furniture or context.content < max_content_level:
            return -1
        return (
            2
            if max_content_level
            else words_by_container[context.container] / max_words
        )

    return [score_context(block.setting) for block in blocks]


class _BlockParser(HTMLParser):
    """Tracks a stack of open elements, tolerating unclosed and unmatched tags as browsers do."""

    def __init__(self):
        super().__init__()
        self.blocks: list[TextBlock] = []
        self._open: list[tuple[str, ElementContext]] = [("", ElementContext())]
        self._open_counts: Counter[str] = Counter()
        self._containers = count(1)
        self._parts: list[str] = []
        self._linked = 0
        self._block_setting: ElementContext | None = None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif (
            tag not in _INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and not self._open[-1][1].hidden
        ):
            self._end_block()
            self._close("p")
        if tag in _SIBLING_CLOSED_TAGS and self._open[-1][0] == tag:
            self._close(tag)
        if tag not in _VOID_TAGS:
            context = _derive_child_context(self._open[-1][1], tag, dict(attrs))
            if tag in _CONTAINER_TAGS:
                context = context._replace(container=next(self._containers))
            self._open.append((tag, context))
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if (
            tag not in _INLINE_TAGS
            and tag not in _VOID_TAGS
            and not self._open[-1][1].hidden
        ):
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        context = self._open[-1][1]
        if not context.hidden:
            self._parts.append(data)
            self._linked += sum(map(len, data.split())) if context.link else 0
            if self._block_setting is None and data.strip():
                self._block_setting = context

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...]>` as a comment, as browsers do; the base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _close(self, tag: str) -> None:
        open_count = self._open_counts[tag]
        while open_count and self._open_counts[tag] == open_count:
            self._open_counts[self._open.pop()[0]] -= 1

    def _end_block(self) -> None:
        if self._block_setting is not None:
            words = "".join(self._parts).split()
            text = " ".join(words)
            link_density = self._linked / (len(text) - len(words) + 1)
            self.blocks.append(
                TextBlock(text, len(words), link_density, self._block_setting)
            )
        self._parts, self._linked, self._block_setting = [], 0, None


def _derive_child_context(
    parent: ElementContext, tag: str, attributes: dict[str, str | None]
) -> ElementContext:
    names = (
        set()
        if tag in ("html", "body") or tag in _INLINE_TAGS
        else _extract_name_parts(attributes)
    )
    if parent.content > 1 and (tag == "header" or "header" in names):
        # A header inside an article contains the headline, so it is not site boilerplate.
        tag, names = "div", names - {"header"}
    hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    )
    has_content_name = int(not names.isdisjoint(_CONTENT_NAMES))
    return ElementContext(
        hidden=parent.hidden or tag in _HIDDEN_TAGS or bool(hidden),
        link=parent.link or (tag == "a" and "href" in attributes),
        furniture=tag != "main"
        and (
            parent.furniture
            or tag in _BOILERPLATE_TAGS
            or not names.isdisjoint(_BOILERPLATE_NAMES)
        ),
        content=max(
            parent.content, {"article": 3, "main": 2}.get(tag, has_content_name)
        ),
        heading=parent.heading or tag in _HEADING_TAGS,
        prose=parent.prose or tag in _PROSE_TAGS,
        container=parent.container,
    )


def _extract_name_parts(attributes: dict[str, str | None]) -> set[str]:
    values = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    ).split()
    filtered_names = " ".join(
        value for value in values if not value.startswith(_QUALIFIER_PREFIXES)
    )
    return {part.lower() for part in _NAME_PART_PATTERN.findall(filtered_names)}
