"""Parse possibly malformed HTML into visible text blocks and an element tree."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html import unescape

TagPredicate = Callable[[str, dict[str, str]], bool]

# Text above this link density is treated as navigation rather than content.
MAX_LINK_DENSITY = 0.5

# Tag categories, following the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_STRUCTURE_TAGS = HEADING_TAGS | frozenset(
    "section p pre blockquote ul ol li dl dt dd figure figcaption hgroup "
    "table caption thead tbody tfoot tr th td".split()
)
PAGE_TAGS = frozenset(["", "html", "body"])
_BLOCK_TAGS = TEXT_STRUCTURE_TAGS | frozenset(
    "html body div main article header footer nav aside address center form fieldset "
    "legend details summary dialog menu hr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "template svg canvas object audio video select datalist button".split()
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript iframe noembed noframes".split()
}
_CELL_TAGS = ("td", "th")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": (*_CELL_TAGS, "tr"),
    **dict.fromkeys(("p", *HEADING_TAGS), HEADING_TAGS),
}

# Unterminated markup matches to the end of the page, so no text is scanned twice.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning block indices `first` (inclusive) to `stop` (exclusive)."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    first: int
    stop: int = 0

    @property
    def size(self) -> int:
        """The number of blocks inside the element."""
        return self.stop - self.first

    def holds(self, block_index: int) -> bool:
        """Return whether the element contains the block at `block_index`."""
        return self.first <= block_index < self.stop


@dataclass(slots=True)
class Block:
    """A contiguous run of text with its innermost block element and link density.

    `words_before_time` is None unless the text contains a `<time>` element.
    """

    text: str
    element: Element
    link_share: float
    words_before_time: int | None

    @property
    def prose_length(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * max(0.0, 1 - self.link_share)

    @property
    def is_title(self) -> bool:
        """Whether this is an article or section title, as opposed to a link or author name."""
        return (
            self.element.tag in ("h1", "h2", "h3")
            and self.link_share < MAX_LINK_DENSITY
        )


def parse_blocks(
    html: str, skips_inline: TagPredicate
) -> tuple[list[Block], list[Element]]:
    """Return a page's non-empty blocks and its block elements, parents before children.

    An inline element's text is skipped if `skips_inline(tag, attributes)` is true.
    """
    builder = _TreeBuilder(skips_inline)
    for text, tag, attributes in _tokenize(html):
        builder.add_text(text)
        if attributes is not None:
            builder.start(tag, attributes)
        elif tag:
            builder.end(tag)
    builder.close_from(0)
    return builder.blocks, builder.elements


def _tokenize(html: str) -> Iterator[tuple[str, str, str | None]]:
    """Yield (text, next tag or "", raw attributes). Attributes are None except for start tags."""
    pos = 0
    while markup := _MARKUP.search(html, pos):
        tag = (markup["tag"] or "").lower()
        is_start = tag and not markup["slash"]
        text = html[pos : markup.start()]
        pos = markup.end()
        if is_start and tag in _RAW_TEXT_ENDS:
            is_self_closing = markup["attributes"].endswith("/")
            pos = (
                pos
                if is_self_closing
                else _RAW_TEXT_ENDS[tag].search(html, pos).start()
            )
            yield text, "", None
        else:
            yield text, tag, markup["attributes"] if is_start else None
    yield html[pos:], "", None


@dataclass(slots=True)
class _OpenTag:
    """An open tag with its nearest block element (possibly itself) and that element's depth."""

    tag: str
    element: Element
    block_depth: int
    is_link: bool
    is_hidden: bool


class _TreeBuilder:
    """Tracks the stack of open tags and implicitly closes unclosed ones, as browsers do."""

    def __init__(self, skips_inline: TagPredicate):
        self._skips_inline = skips_inline
        self.blocks: list[Block] = []
        self.elements = [Element("", {}, None, 0)]
        self._stack = [_OpenTag("", self.elements[0], 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list, {"": [0]})
        self._pieces: list[str] = []
        self._link_chars = 0
        self._words_before_time: int | None = None

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].is_hidden:
            decoded = (
                unescape(_OVERLONG_CHAR_REFERENCE.sub("&#xFFFD;", text))
                if "&" in text
                else text
            )
            self._pieces.append(decoded)
            if self._stack[-1].is_link:
                self._link_chars += len(" ".join(decoded.split()))

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag == "a":
            self.end("a")
        elif tag == "time" and self._words_before_time is None:
            self._words_before_time = len("".join(self._pieces).split())
        elif tag in _BLOCK_TAGS:
            self._flush()
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while self._stack[-1].element.tag in tags_to_close:
                self.close_from(self._stack[-1].block_depth)
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and raw_attrs.endswith("/")
        ):
            return

        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attrs)
        }
        parent, depth = self._stack[-1], len(self._stack)
        element = parent.element
        block_depth = parent.block_depth
        if tag in _BLOCK_TAGS:
            element = Element(tag, attributes, parent.element, len(self.blocks))
            block_depth = depth
            self.elements.append(element)
        # Links in a code block are cross-references and should not classify it as a menu.
        is_link = parent.is_link or (
            tag == "a" and "href" in attributes and element.tag != "pre"
        )
        is_skipped = tag not in _BLOCK_TAGS and self._skips_inline(tag, attributes)
        is_hidden = parent.is_hidden or is_skipped or _is_hidden(tag, attributes)
        self._stack.append(_OpenTag(tag, element, block_depth, is_link, is_hidden))
        self._depths[tag].append(depth)

    def end(self, tag: str) -> None:
        depths = self._depths.get(tag)
        if not depths:
            self.add_text(" " if tag in _BLOCK_TAGS or tag == "br" else "")
        elif (
            tag in _BLOCK_TAGS
            or tag in _NON_TEXT_TAGS
            or depths[-1] > self._stack[-1].block_depth
        ):
            self.close_from(depths[-1])

    def close_from(self, depth: int) -> None:
        """Close the tag at `depth` and all tags nested inside it."""
        while len(self._stack) > depth:
            open_tag = self._stack[-1]
            if open_tag.block_depth == len(self._stack) - 1:
                self._flush()
                open_tag.element.stop = len(self.blocks)
            self._depths[self._stack.pop().tag].pop()

    def _flush(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[-1].element
            link_density = self._link_chars / len(text)
            self.blocks.append(
                Block(text, element, link_density, self._words_before_time)
            )
        self._pieces, self._link_chars, self._words_before_time = [], 0, None


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    return tag not in ("html", "body") and (
        tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
