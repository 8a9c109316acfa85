"""Detect page boilerplate (non-article content) from HTML tags and attributes.

Tags, ARIA roles and microdata types have fixed semantics, so elements they mark as boilerplate are
excluded. Class names and ids are author-defined, so they only contribute a weight that lowers
content scores.
"""

import re
from collections import Counter

from halfstar.llm.web.html_blocks import (
    HEADING_TAGS,
    PAGE_TAGS,
    TEXT_STRUCTURE_TAGS,
    Block,
    Element,
)

# Score weights for elements that are very likely boilerplate, and for ambiguous ones.
UNLIKELY, DOUBTFUL = 0.02, 0.5

# Tags, ARIA roles, schema.org types, and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("nav aside header footer form dialog menu".split())
BOILERPLATE_ROLES = frozenset(
    """navigation banner contentinfo complementary search form menu alert dialog alertdialog
    comment""".split()
)
BOILERPLATE_ITEM_TYPES = frozenset(
    "SiteNavigationElement WPSideBar WPFooter WPAdBlock Comment UserComments".split()
)
AD_KEYWORDS = frozenset(
    "ad ads adv adbox adsbygoogle adslot advert promo sponsor".split()
)
UNAMBIGUOUS_KEYWORDS = AD_KEYWORDS.union(
    """nav navbar navigation menu breadcrumb crumbs pagination pager toolbar
    masthead topbar copyright sidebar aside teaser trending tags byline
    notice notification cookie consent gdpr popup modal newsletter subscribe signup login
    share sharing comment disqus reply replies respond""".split()
)
# Ambiguous: also used for article sections, table or figure headers and footers, and wrappers.
TOPIC_KEYWORDS = frozenset(
    """related recommended popular legal disclaimer announcement search social side rail
    responses reactions feedback discussion""".split()
)
HEADER_FOOTER_KEYWORDS = frozenset("header banner footer foot".split())
WIDGET_KEYWORDS = frozenset("widget paywall overlay alert".split())
BOILERPLATE_KEYWORDS = (
    UNAMBIGUOUS_KEYWORDS | TOPIC_KEYWORDS | HEADER_FOOTER_KEYWORDS | WIDGET_KEYWORDS
)

# Keywords that indicate the article or its containers.
CONTENT_KEYWORDS = frozenset(
    "article blog body content entry main page post story text".split()
)

_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# These also match inside a longer token, as in `commentlist` or `topnav`.
_BOILERPLATE_STEM = re.compile(
    r"comment(?!ar)|sidebar|footer|cookie|advert|sponsor|breadcrumb|nav$|menu$"
)

# Modifier classes such as `has-sidebar` or `tag-social` describe a property, not an element's role.
_QUALIFIER = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")

# Labels that introduce comment sections and ads, matched against the full text.
_COMMENTS_HEADING = re.compile(
    r"(?i)(\d+ |reader |leave a )?(comments?|replies|reply|kommentare|commentaires|comentarios)"
    r"[\W\d]*|\d+ (comments?|responses?|thoughts?|replies) (on|to) [\"“].*"
)
_AD_LABEL = re.compile(r"(?i)advertisement|sponsored( content| links)?")


def find_non_boilerplate_indices(
    blocks: list[Block], elements: list[Element]
) -> list[int]:
    """Return the indices of the blocks that no tag or role marks as boilerplate.

    Headings inside a header are kept, unless it is the page-level header. The footer of a
    blockquote or figure is also kept, as it cites the source.
    """
    candidates = set(filter(_is_semantic_boilerplate, elements))
    boilerplate = candidates - _find_content_wrappers(candidates, blocks, elements)

    # Per element: whether it is inside an article, a section header, or any other boilerplate.
    states = {None: (False, False, False)}
    for element in elements:
        in_article, in_header, in_boilerplate = states[element.parent]
        if element in boilerplate and not in_boilerplate:
            is_section_level = in_article or element.parent.size < len(blocks)
            in_header = is_section_level and element.tag == "header"
            in_boilerplate = not in_header
        states[element] = (
            in_article or is_semantic_content(element),
            in_header,
            in_boilerplate,
        )

    def should_keep(element: Element) -> bool:
        _, in_header, in_boilerplate = states[element]
        return not in_boilerplate and (not in_header or element.tag in HEADING_TAGS)

    return [index for index, block in enumerate(blocks) if should_keep(block.element)]


def wrap_comment_sections(
    blocks: list[Block], elements: list[Element]
) -> list[Element]:
    """Return the non-empty elements, wrapping comments marked only by a heading in a new section.

    The section extends to the end of its parent. If a heading of the same or a higher level
    follows, the text is treated as article content about comments and is not wrapped.
    """
    elements, top_level, comment_headings = (
        [element for element in elements if element.size],
        {},
        {},
    )
    for element in reversed(elements):
        first_block = blocks[element.first]
        parent = element.parent
        if (level := first_block.element.tag) in HEADING_TAGS and level < top_level.get(
            parent, "h7"
        ):
            if not _COMMENTS_HEADING.fullmatch(first_block.text):
                top_level[parent] = level
            elif (
                element is first_block.element
                and level != "h1"
                and element.first > parent.first
            ):
                comment_headings[parent] = element

    sections, wrapped = {}, []
    for element in elements:
        if comment_headings.get(parent := element.parent) is element:
            sections[parent] = Element(
                "section", {}, parent, element.first, parent.stop
            )
            wrapped.append(sections[parent])
        element.parent = sections.get(parent, parent)
        wrapped.append(element)
    for index, block in enumerate(blocks) if sections else ():
        if block.element in sections and sections[block.element].holds(index):
            block.element = sections[block.element]
    return wrapped


def is_semantic_content(element: Element) -> bool:
    """Return whether the element is marked up as an article or the page's main content."""
    return element.tag == "article" or _is_main(element)


def is_advert(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether a tag's class or id contains an ad keyword."""
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    return not AD_KEYWORDS.isdisjoint(name_words(names))


def find_boilerplate_keywords(element: Element, first_block: Block) -> frozenset[str]:
    """Return the keywords that mark an element as boilerplate, given its first block.

    An id that is just a slug of the element's heading is ignored.
    """
    heading = first_block.text if first_block.element.tag in HEADING_TAGS else ""
    label = element.attributes.get("aria-label", "")
    # An ad caption applies to the ad below it, but not to a longer text that starts with one.
    caption = (
        first_block.text if element.tag in ("div", "p") and element.size <= 2 else ""
    )
    if _AD_LABEL.fullmatch(label or caption):
        return frozenset(["advert"])
    if element.tag in PAGE_TAGS or not (heading or element.attributes):
        return frozenset()
    tokens, id_tokens = (
        name_words(element.attributes.get(name, "")) for name in ("class", "id")
    )
    is_anchor = element.tag in HEADING_TAGS or (
        len(id_tokens) > 1 and id_tokens == name_words(heading)
    )
    is_subsection = element.tag not in HEADING_TAGS and first_block.element.tag != "h1"
    if is_subsection and any(map(_COMMENTS_HEADING.fullmatch, (heading, label))):
        tokens.append("comment")
    return BOILERPLATE_KEYWORDS.intersection(
        tokens if is_anchor else tokens + id_tokens
    )


def compute_keyword_weight(
    element: Element, first_block: Block, keywords: frozenset[str]
) -> float:
    """Return the score weight for an element's text from its `find_boilerplate_keywords` result."""
    if not keywords:
        return 1.0
    is_heading = element.size == 1 and first_block.element.tag in HEADING_TAGS - {"h1"}
    is_text = is_heading or element.tag in TEXT_STRUCTURE_TAGS - {"p", "section"}
    if is_text and keywords.isdisjoint(UNAMBIGUOUS_KEYWORDS):
        return 1.0
    matched_by_id = keywords.isdisjoint(name_words(element.attributes.get("class", "")))
    is_section = element.tag == "section" or (matched_by_id and first_block.is_title)
    weak_keywords = WIDGET_KEYWORDS | TOPIC_KEYWORDS if is_section else WIDGET_KEYWORDS
    return DOUBTFUL if keywords <= weak_keywords else UNLIKELY


def has_content_class(element: Element) -> bool:
    """Return whether any class name has a content keyword and no boilerplate keywords."""
    class_tokens = map(name_words, element.attributes.get("class", "").split())
    return any(
        CONTENT_KEYWORDS.intersection(x) and BOILERPLATE_KEYWORDS.isdisjoint(x)
        for x in class_tokens
    )


def name_words(names: str) -> list[str]:
    """Split class names or an id into lowercase tokens."""
    tokens = (
        map(str.lower, _NAME_TOKEN.findall(_QUALIFIER.sub("", names))) if names else ()
    )
    return [
        stem[0] if (stem := _BOILERPLATE_STEM.search(token)) else token
        for token in tokens
    ]


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _is_semantic_boilerplate(element: Element) -> bool:
    if element.tag == "footer" and element.parent.tag in ("blockquote", "figure"):
        return False
    return element.tag not in PAGE_TAGS and (
        element.tag in BOILERPLATE_TAGS
        or element.attributes.get("role") in BOILERPLATE_ROLES
        or element.attributes.get("itemtype", "").rpartition("/")[2]
        in BOILERPLATE_ITEM_TYPES
        or element.attributes.get("itemprop") == "comment"
    )


def _find_content_wrappers(
    candidates: set[Element], blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Find boilerplate candidates that wrap the content: unclosed tags or a page-wide form.

    A wrapper either contains the main element, or contains most of the page's prose and its
    headline while no article lies outside the boilerplate.
    """
    nearest_candidate, wrappers = {None: None}, set()
    for element in elements:
        nearest_candidate[element] = (
            element if element in candidates else nearest_candidate[element.parent]
        )
    ancestor = nearest_candidate[next(filter(_is_main, elements), None)]
    while ancestor:
        wrappers.add(ancestor)
        ancestor = nearest_candidate[ancestor.parent]

    prose_lengths = Counter()
    for block in blocks:
        prose_lengths[nearest_candidate[block.element]] += block.prose_length * (
            block.element.tag not in HEADING_TAGS
        )
    article_containers = {
        nearest_candidate[e] for e in elements if e.tag in ("h1", "article") and e.size
    }
    if None not in article_containers:
        for element, length in prose_lengths.most_common(1):
            is_page_form = (
                element and element.tag == "form" and 2 * element.size > len(blocks)
            )
            if length > 4 * prose_lengths[None] and (
                element in article_containers or is_page_form
            ):
                wrappers.add(element)
    return wrappers
