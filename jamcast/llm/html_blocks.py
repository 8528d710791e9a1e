"""Parse a web page into a flat list of text blocks and compute shallow features for each block."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "is_prose",
    "in_furniture",
    "in_marked_content",
    "container_share",
)

# HTML tags grouped by structural role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg".split()
) | frozenset("template textarea title video".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "article body center details div fieldset html main section td".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = frozenset("blockquote p pre".split())
_ITEM_TAGS = frozenset("dd dt li td th tr".split())
_OTHER_BLOCK_TAGS = frozenset(
    "address br caption dl figcaption figure hgroup hr legend ol summary table ul".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS | _HEADING_TAGS | _PROSE_TAGS | _ITEM_TAGS | _OTHER_BLOCK_TAGS
)

# Tokens in class, id and role attributes that identify page sections.
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot
    footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo related replies reply respond search share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_HEADER = frozenset(["header"])
# Names like "has-sidebar" or "tag-social" describe an element's surroundings or topic, not its role.
_MODIFIER_NAME_PATTERN = re.compile(r"\S*\b(?:has|with|without|no|tag|category)[-_]\S+")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ElementContext(NamedTuple):
    """Context that text inherits from its enclosing elements. ``furniture`` holds boilerplate markers."""

    block_tag: str = ""
    container: int = 0
    furniture: frozenset[str] = frozenset()
    in_content: bool = False
    in_link: bool = False
    unseen: bool = False


class Block(NamedTuple):
    """Whitespace-normalized text between two block-level tags."""

    text: str
    words: int
    link_density: float
    place: ElementContext


def extract_text_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order. Unterminated tags and comments are dropped."""
    parser = _BlockParser()
    # Append a newline so the parser treats a trailing character reference as complete.
    parser.feed(html + "\n")
    parser.end_block()
    return parser.blocks


def block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Compute the ``FEATURES`` vector for each block of a single page.

    ``in_marked_content`` is 1 inside an element marked as content, -1 outside it, and 0 if the page
    has no such element. ``container_share`` is the count of non-link, non-boilerplate words in the
    block's container, divided by the highest such count on the page.
    """
    container_word_counts, has_marked_content = Counter(), False
    for block in blocks:
        if not block.place.furniture:
            container_word_counts[block.place.container] += block.words * (
                1 - block.link_density
            )
            has_marked_content |= block.place.in_content
    max_word_count = max(container_word_counts.values(), default=0) or 1
    padded_stats = [
        (0, 0.0),
        *[(block.words, block.link_density) for block in blocks],
        (0, 0.0),
    ]
    return [
        (
            *padded_stats[index + 1],
            *padded_stats[index],
            *padded_stats[index + 2],
            context.block_tag in _HEADING_TAGS,
            context.block_tag in _PROSE_TAGS,
            bool(context.furniture),
            (1 if context.in_content else -1) * has_marked_content,
            container_word_counts[context.container] / max_word_count,
        )
        for index, (_, _, _, context) in enumerate(blocks)
    ]


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._place = ElementContext()
        self._outer: list[tuple[str, ElementContext]] = []
        self._open = Counter()
        self._parts: list[str] = []
        self._linked_words = 0
        self._containers = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            enclosing_tag = self._place.block_tag
            if (
                enclosing_tag == "p"
                and tag != "br"
                or enclosing_tag == tag
                and tag in _ITEM_TAGS
            ):
                self._close(enclosing_tag)
        elif tag == "a":
            self._close("a")
        if tag not in _VOID_TAGS:
            self._outer.append((tag, self._place))
            self._open[tag] += 1
            self._place = self._inside(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._place.unseen:
            self._parts.append(data)
            if self._place.in_link:
                self._linked_words += len(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _inside(self, tag: str, attributes: dict[str, str | None]) -> ElementContext:
        block_tag, container_id, boilerplate_markers, in_content, in_link, is_hidden = (
            self._place
        )
        style = attributes.get("style")
        is_hidden = (
            is_hidden
            or tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or bool(style and _HIDDEN_STYLE_PATTERN.search(style))
        )
        if tag not in _BLOCK_TAGS:
            return ElementContext(
                block_tag,
                container_id,
                boilerplate_markers,
                in_content,
                in_link or "href" in attributes,
                is_hidden,
            )

        if tag in _CONTAINER_TAGS:
            container_id = self._containers = self._containers + 1
        tokens = (
            _attribute_tokens(attributes)
            if attributes and tag not in ("html", "body")
            else frozenset()
        )
        new_markers = tokens & _BOILERPLATE_NAMES | _BOILERPLATE_TAGS & {tag}
        if self._open["article"] or in_content and tokens & _CONTENT_NAMES:
            new_markers -= _HEADER
        # Ancestors of <main> are layout wrappers regardless of their names, as is a <form> around an <article>.
        if tag == "main":
            boilerplate_markers = frozenset()
        elif tag == "article":
            boilerplate_markers -= {"form"}
        is_content = tag in ("main", "article") or bool(
            tokens & _CONTENT_NAMES and tag in _CONTAINER_TAGS
        )
        return ElementContext(
            tag,
            container_id,
            boilerplate_markers | new_markers,
            in_content or is_content,
            in_link,
            is_hidden,
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            if self._outer[-1][0] in _BLOCK_TAGS:
                self.end_block()
            closed_tag, self._place = self._outer.pop()
            self._open[closed_tag] -= 1

    def end_block(self) -> None:
        if self._parts:
            if words := "".join(self._parts).split():
                link_density = min(self._linked_words / len(words), 1.0)
                self.blocks.append(
                    Block(" ".join(words), len(words), link_density, self._place)
                )
            self._parts, self._linked_words = [], 0


def _attribute_tokens(attributes: dict[str, str | None]) -> frozenset[str]:
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    )
    return frozenset(
        map(
            str.lower,
            _NAME_TOKEN_PATTERN.findall(_MODIFIER_NAME_PATTERN.sub("", attribute_text)),
        )
    )
