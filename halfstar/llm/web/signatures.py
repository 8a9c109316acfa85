"""Heuristics for detecting user comments regardless of an element's class or id."""

import re

from halfstar.llm.web.html_blocks import MAX_LINK_DENSITY, Block, Element

MAX_NAME_WORDS = 4

NON_PARAGRAPH_TAGS = frozenset("li dt dd td th caption figcaption summary pre".split())
_ENTRY_TAGS = frozenset("div article section li".split())

_SENTENCE_ENDS = tuple(".!?:…。！？：")

# Patterns for comment attributions, timestamps and reply links, and for captions in an article.
_ATTRIBUTION_PATTERN = r"\b(wrote|writes|says|replied|commented)\b"
_TIMESTAMP_PATTERN = r"\bago\b|\bat \d+:\d\d( ?[ap]\.?m\b)?"
# Reject matches followed by words other than a date, since those are article sentences.
_SIGNATURE = re.compile(
    rf"(?<![\w-])(?>{_ATTRIBUTION_PATTERN}|{_TIMESTAMP_PATTERN})(?!,? (?!(on|at|by|in) [^a-z])[a-z])"
)
_OPENING_SIGNATURE = re.compile(rf"(\S+ ){{1,3}}{_ATTRIBUTION_PATTERN}:")
_REPLY = re.compile(r"(?i)(^|\W )reply\b|^(\S+ ){0,2}reply$")
_CAPTION = re.compile(
    r"(?i)(note|tip|warning|example|summary|update|figure|table|listing|step|part|chapter)s?\b"
    r"|\d+[.)]?$|\d+[.)] "
)


def has_comment_signature(element: Element, blocks: list[Block]) -> bool:
    """Check for a comment-style attribution or timestamp, or a trailing reply link."""
    if element.tag not in _ENTRY_TAGS or _introduces_quotation(element, blocks):
        return False
    first = blocks[element.first]
    last = blocks[element.stop - 1]
    if element.tag == "div" and _OPENING_SIGNATURE.match(first.text):
        return True
    if element.size < 2:
        return False
    if last.link_share > MAX_LINK_DENSITY and _REPLY.search(last.text):
        return not first.is_title
    return _opens_with_name_and_time(element, blocks) or any(
        is_label(block, block.text.removesuffix(":")) and _SIGNATURE.search(block.text)
        for block in (first, last)
    )


def is_label(block: Block, text: str) -> bool:
    """Return whether the text could be a name: not a sentence, title, caption or list item."""
    return block.element.tag not in NON_PARAGRAPH_TAGS and not _is_article_text(
        block, text
    )


def _is_article_text(block: Block, text: str) -> bool:
    return block.is_title or text.endswith(_SENTENCE_ENDS) or bool(_CAPTION.match(text))


def _introduces_quotation(element: Element, blocks: list[Block]) -> bool:
    if element.size < 2 or not blocks[element.first].text.endswith(":"):
        return False
    second = blocks[element.first + 1].element
    candidates = filter(None, (second, second.parent))
    return any(e.tag == "blockquote" and e.stop == element.stop for e in candidates)


def _opens_with_name_and_time(element: Element, blocks: list[Block]) -> bool:
    """Check for an author name before a `<time>`, which separates comments from timeline items."""
    n_words = 0
    for block in blocks[element.first : min(element.first + 2, element.stop - 1)]:
        if _is_article_text(block, block.text):
            break
        if block.words_before_time is not None:
            return 0 < n_words + block.words_before_time <= MAX_NAME_WORDS
        n_words += block.text.count(" ") + 1
    return False
