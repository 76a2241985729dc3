"""Parses web pages into leaf blocks (runs of text between block-level tags) and extracts their features."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tag categories.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q ruby s samp small span strike strong "
    "sub sup time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "button iframe noscript script select style svg template textarea title".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Maps a start tag to the elements it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr"), "body": ("head",)}
# Keywords in class names, ids and roles that commonly indicate boilerplate or main text.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright discussion foot footer gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply respond responses share side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_MAX_ANCESTOR_TAGS = 32


@dataclass(eq=False)
class Element:
    """A block-level element. ``chars`` and ``has_title`` cover its descendants; ``context`` covers its ancestors."""

    tag: str
    parent: "Element | None"
    furniture: bool = False
    content: bool = False
    chars: int = 0
    has_title: bool = False
    context: frozenset[str] = field(default_factory=frozenset)


@dataclass(frozen=True)
class Block:
    text: str
    element: Element
    link_share: float

    @property
    def plain_chars(self) -> int:
        return round(len(self.text) * (1 - self.link_share))

    @property
    def is_sentence(self) -> bool:
        return self.text[-1] in ".!?。"

    @property
    def is_furniture(self) -> bool:
        return "furniture" in self.element.context


class Page(HTMLParser):
    """A page parsed into ``blocks`` in document order, with character references decoded and whitespace collapsed.

    Malformed HTML is tolerated. A single ``<br>`` becomes a space; two in a row end the block.
    """

    def __init__(self, html: str):
        super().__init__()
        self.blocks: list[Block] = []
        self._elements = [Element("", None)]
        self._open = self._elements[:]
        self._open_tags = Counter()
        self._parts, self._linked_chars = [], 0
        self._in_link = False
        self._after_break = False
        self._unread = None
        # Treat marked sections as comments, as browsers do; the parser may otherwise reject them.
        self.feed(html.replace("<![", "<!x["))
        self.close()
        self._end_block()
        self._assign_contexts()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unread:
            return
        if tag in SKIPPED_TAGS:
            self._unread = tag
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag not in INLINE_TAGS and tag not in VOID_TAGS:
            self._end_block()
            while self._open[-1].tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self._close_element()
            self._open_element(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag == self._unread:
            self._unread = None
        elif tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            self._end_block()
            self._unread, self._in_link = None, False
            while self._close_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._parts.append(data)
            self._linked_chars += len(data.strip()) if self._in_link else 0
            self._after_break &= data.isspace()

    def features(self) -> list[list[str]]:
        """Return the names of the active features for each block."""
        h1_indices = (
            i
            for i, block in enumerate(self.blocks)
            if block.element.tag == "h1" and not block.is_furniture
        )
        title_index = max(
            h1_indices, key=lambda i: len(self.blocks[i].text), default=None
        )
        title_subtree = (
            None
            if title_index is None
            else self._inside(self._surroundings(self.blocks[title_index].element))
        )
        content_subtree = self._inside(self._core(title_subtree or set()))
        page_type = (
            "landmarks"
            if any("under:article" in block.element.context for block in self.blocks)
            else "plain"
        )
        first_block_by_parent, block_features = {}, []
        for i, block in enumerate(self.blocks):
            element, text = block.element, block.text
            first_sibling = first_block_by_parent.setdefault(element.parent, block)
            location = f"core:{element in content_subtree}/titled:{title_subtree and element in title_subtree}"
            region = "furniture" if block.is_furniture else location
            base_features = [
                f"tag:{element.tag}",
                f"length:{min(len(text).bit_length(), 9)}",
                f"links:{round(3 * block.link_share)}",
                f"sentence:{block.is_sentence}",
                f"copyright:{'©' in text}",
                f"before_title:{i < (title_index or 0)}",
                f"opener:{first_sibling.element.tag}:{first_sibling.is_sentence}",
                f"{page_type}:{'under:article' in element.context}",
            ]
            block_features.append(
                [
                    region,
                    *sorted(element.context),
                    *base_features,
                    *(f"{region}/{name}" for name in base_features),
                ]
            )
        return block_features

    def _open_element(self, tag: str, attributes: dict[str, str | None]) -> None:
        element = Element(
            tag, self._open[-1], tag in BOILERPLATE_TAGS, tag in ("article", "main")
        )
        if attributes and tag not in ("html", "body", "main"):
            identifiers = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            words = {word.lower() for word in _NAME_PARTS.findall(identifiers)}
            hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
                attributes.get("style") or ""
            )
            element.furniture |= bool(hidden or words & BOILERPLATE_WORDS)
            element.content |= bool(words & CONTENT_WORDS)
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close_element(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(text, self._open[-1], min(1.0, self._linked_chars / len(text)))
            )
        self._parts, self._linked_chars, self._after_break = [], 0, False

    def _assign_contexts(self) -> None:
        for block in self.blocks:
            block.element.chars += block.plain_chars * (block.element.tag != "h1")
        for element in reversed(self._elements[1:]):
            element.parent.chars += element.chars
            element.parent.has_title |= element.has_title or element.tag in (
                "h1",
                "main",
            )
        for element in self._elements[1:]:
            # A wrapper around the title and most of the text is not boilerplate, even with a class like "has-sidebar".
            wraps_page = (
                element.has_title
                and element.tag != "header"
                and 2 * element.chars > self._elements[0].chars
            )
            flags = {
                "furniture": element.furniture and not wraps_page,
                "content": element.content,
            }
            flags[f"under:{element.tag}"] = (
                len(element.parent.context) < _MAX_ANCESTOR_TAGS
            )
            element.context = element.parent.context.union(
                name for name, is_set in flags.items() if is_set
            )
            if (
                element.tag == "h1"
                and element.parent.furniture
                and "content" in element.parent.parent.context
            ):
                element.context = element.parent.parent.context

    def _core(self, title_subtree: set[Element]) -> Element:
        """Return the container with the most non-boilerplate text in its own paragraphs.

        Containers in ``title_subtree`` or marked as content get extra weight.
        """
        scores = Counter({self._elements[0]: 0})
        for block in self.blocks:
            element = block.element
            if element.parent and not block.is_furniture:
                container = (
                    element
                    if element.tag in ("div", "td")
                    and element.parent not in title_subtree
                    else element.parent
                )
                scores[container] += (
                    block.plain_chars
                    * (4 if container in title_subtree else 1)
                    * (3 if container.content else 1)
                )
        return max(scores, key=scores.get)

    def _surroundings(self, title: Element) -> Element:
        """Return the innermost element that contains both the title and other text."""
        while title.parent and not title.chars:
            title = title.parent
        return title

    def _inside(self, root: Element) -> set[Element]:
        subtree = {root}
        for element in self._elements:
            if element.parent in subtree:
                subtree.add(element)
        return subtree
