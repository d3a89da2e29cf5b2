"""Split an HTML page into blocks of visible text, each annotated with hints from its markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "address caption dd dt figcaption hr legend li p pre summary th".split()
)
_GROUP_TAGS = frozenset("blockquote dl figure ol table tbody tfoot thead tr ul".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_SECTION_TAGS = frozenset(
    "article body center details div fieldset main section td".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _GROUP_TAGS | _BOILERPLATE_TAGS | _SECTION_TAGS
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "a": ("a",),
}

# Keywords in a class, id or role that indicate boilerplate or main content.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer gdpr
    header legal login masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup
    promo recommended related replies reply search share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_MAIN_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
_HINT_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_STATE_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

BLOCK_SCHEMA = (
    "text string, link_chars int, heading boolean, furniture boolean, in_main boolean, in_core boolean, "
    "steps int, sibling int"
)


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: _Element | None
    unseen: bool = False
    furniture: bool = False
    main: bool = False
    core: bool = False
    holds_title: bool = False
    chars: int = 0
    last_block: int | None = None


def _create_element(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> _Element:
    element = _Element(
        tag,
        parent,
        parent.unseen or tag in _NON_TEXT_TAGS,
        tag in _BOILERPLATE_TAGS,
        tag in ("article", "main"),
    )
    element.holds_title = tag in ("h1", "main")
    if attributes and tag not in ("html", "body"):
        hint_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        words = {
            word.lower()
            for word in _HINT_WORD_PATTERN.findall(
                _LAYOUT_STATE_PATTERN.sub("", hint_text)
            )
        }
        element.furniture |= not words.isdisjoint(_BOILERPLATE_KEYWORDS)
        element.main |= not words.isdisjoint(_MAIN_CONTENT_KEYWORDS)
        element.unseen |= "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
    return element


@dataclass(slots=True)
class _Block:
    """A text block. ``owner`` is the innermost element enclosing all its text; ``container`` is its layout element."""

    text: str
    link_chars: int
    heading: bool
    steps: int
    owner: _Element
    container: _Element


class _BlockParser(HTMLParser):
    """HTML parser that tracks open elements like a browser, tolerating missing and unmatched end tags."""

    def __init__(self):
        super().__init__()
        self.elements = [_Element("", None)]
        self.blocks: list[_Block] = []
        self._open = self.elements[:]
        self._containers = self.elements[:]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._depth = self._previous_depth = self._shallowest = (
            self._steps
        ) = 0
        self._owner = self._container = self.elements[0]
        self._heading = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self.end_block()
            self._close("p")
        if self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._open[-1].tag)
        if tag not in _VOID_TAGS:
            element = _create_element(tag, dict(attrs), self._open[-1])
            self.elements.append(element)
            self._open.append(element)
            self._containers.append(
                element
                if tag in _SECTION_TAGS or tag in _BOILERPLATE_TAGS
                else self._containers[-1]
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self.end_block()
        self._close(tag)

    def _close(self, tag: str) -> None:
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            self._open_tags[self._open.pop().tag] -= 1
            self._containers.pop()
        self._shallowest = min(self._shallowest, len(self._open) - 1)

    def handle_data(self, data: str) -> None:
        if self._open[-1].unseen or not (self._pieces or data.strip()):
            return
        if not self._pieces:
            self._depth = len(self._open) - 1
            self._steps = self._previous_depth + self._depth - 2 * self._shallowest
            self._heading = any(map(self._open_tags.get, _HEADING_TAGS))
            self._shallowest = self._depth
        self._pieces.append(data)
        if not data.isspace():
            self._depth = self._shallowest
            self._owner, self._container = (
                self._open[self._depth],
                self._containers[self._depth],
            )
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0

    def end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            container = (
                (self._owner.parent or self._owner)
                if self._container is self._owner
                else self._container
            )
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(
                _Block(
                    text, link_chars, self._heading, self._steps, self._owner, container
                )
            )
            self._pieces, self._link_chars, self._previous_depth = [], 0, self._depth


def _propagate_hints(elements: list[_Element], blocks: list[_Block]) -> None:
    """Propagate boilerplate and main-content flags from parents to children.

    An element that contains the title and most of the page's text is not treated as boilerplate.
    """
    for block in blocks:
        block.owner.chars += len(block.text) - block.link_chars
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.holds_title |= element.holds_title
    for element in elements[1:]:
        parent = element.parent
        wraps_page = (
            element.holds_title
            and 2 * element.chars > elements[0].chars
            and element.tag != "header"
        )
        element.furniture = parent.furniture or (element.furniture and not wraps_page)
        element.main = parent.main or (element.main and not element.furniture)
        if (
            element.tag == "h1"
            and parent.main
            and parent.parent.main
            and not parent.parent.furniture
        ):
            element.furniture = False


def _mark_core_content(elements: list[_Element], blocks: list[_Block]) -> None:
    """Mark the highest-scoring container and its descendants as core content.

    The score is the length of the container's non-link text, plus half of that one level down. It is tripled if the
    container includes a title and doubled if it is flagged as main content.
    """
    scores: Counter[_Element] = Counter()
    for block in blocks:
        if not block.owner.furniture:
            scores[block.container] += len(block.text) - block.link_chars
            scores[block.container.parent or block.container] += (
                len(block.text) - block.link_chars
            ) / 2
    if scores:
        max(
            scores,
            key=lambda element: scores[element]
            * (1 + 2 * element.holds_title)
            * (1 + element.main),
        ).core = True
    for element in elements[1:]:
        element.core |= element.parent.core


def page_blocks(html: str) -> list[tuple]:
    """Return the page's text blocks in document order, as rows matching ``BLOCK_SCHEMA``.

    ``furniture`` flags boilerplate, ``steps`` is the DOM tree distance from the previous block, and ``sibling`` is
    the index of the nearest preceding block in the same container.
    """
    parser = _BlockParser()
    # HTMLParser raises on marked sections and overlong numeric character references, both of which browsers tolerate.
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.replace("<![", "<!")))
    parser.close()
    parser.end_block()
    _propagate_hints(parser.elements, parser.blocks)
    _mark_core_content(parser.elements, parser.blocks)
    rows = []
    for index, block in enumerate(parser.blocks):
        hints = block.heading, block.owner.furniture, block.owner.main, block.owner.core
        rows.append(
            (
                block.text,
                block.link_chars,
                *hints,
                block.steps,
                block.container.last_block,
            )
        )
        block.container.last_block = index
    return rows
