"""Assign a page's text nodes to tag paths and classify its elements by structure."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import accumulate, pairwise

from halfstar.llm.web.furniture import (
    UNLIKELY,
    find_boilerplate_keywords,
    is_advert,
    compute_keyword_weight,
    find_non_boilerplate_indices,
    wrap_comment_sections,
)
from halfstar.llm.web.html_blocks import (
    HEADING_TAGS,
    MAX_LINK_DENSITY,
    PAGE_TAGS,
    TEXT_STRUCTURE_TAGS,
    Block,
    Element,
    parse_blocks,
)
from halfstar.llm.web.signatures import (
    NON_PARAGRAPH_TAGS,
    is_label,
    has_comment_signature,
)

LIST_TAGS = frozenset("ul ol dl table".split())

_DIGITS = re.compile(r"\d+")
_SECTION_NAME = re.compile(r"(?i)sect(ion)?\b|chapter|appendix")


@dataclass(eq=False, slots=True)
class Node:
    """A candidate content block, where `number` is its block index in the page.

    `host` is the nearest element that groups it with other blocks or has a boilerplate keyword.
    Plain sections, lists, tables and quotations do not count as hosts.
    """

    number: int
    block: Block
    path: int
    host: Element


class Outline:
    """A page's `nodes` and its non-empty `elements`, ordered parents before children.

    - `containers` are page layout elements, as opposed to elements that structure text.
    - `menus` are containers, lists and elements with boilerplate keywords that are mostly links.
    - `entries` are labelled elements such as comments and teasers. They are `signed` if the label
      is an author attribution or reply link, and `repeated` if a sibling has similar markup.
      Dialogue turns are not entries.
    """

    def __init__(self, html: str):
        self.blocks, elements = parse_blocks(html, skips_inline=is_advert)
        self.elements = wrap_comment_sections(self.blocks, elements)
        self._chars = [0, *accumulate(len(block.text) for block in self.blocks)]
        self._prose = [0, *accumulate(block.prose_length for block in self.blocks)]

        first_blocks = {
            element: self.blocks[element.first] for element in self.elements
        }
        self.words = {
            e: find_boilerplate_keywords(e, block) for e, block in first_blocks.items()
        }
        self.name_weights = {
            e: compute_keyword_weight(e, first_blocks[e], self.words[e])
            for e in first_blocks
        }
        self.signed = {
            element
            for element in self.elements
            if has_comment_signature(element, self.blocks)
        }
        candidates = self._find_containers() | self._page_sections()
        self.containers = (
            candidates
            - self._text_divisions()
            - set(filter(self._frames_listing, candidates))
        )
        self.menus = set(filter(self._is_menu, self.elements))

        labelled = set(filter(self._is_labelled, self.containers))
        self.entries = self.signed | (labelled - self._turns(labelled))
        sibling_counts = Counter(map(_get_sibling_key, self.entries))
        self.repeated = {
            entry
            for entry in self.entries
            if sibling_counts[_get_sibling_key(entry)] > 1
        }
        self.nodes = self._nodes(
            find_non_boilerplate_indices(self.blocks, self.elements)
        )

    def prose(self, element: Element) -> float:
        """Return the number of non-link characters in an element."""
        return self._prose[element.stop] - self._prose[element.first]

    def along_paths(self, factors: Mapping[Element, float]) -> dict[Element, float]:
        """Return the cumulative product of `factors` from the root to each element."""
        products = {None: 1.0}
        for element in self.elements:
            products[element] = products[element.parent] * factors.get(element, 1.0)
        return products

    def within(self, roots: Iterable[Element]) -> set[Element]:
        """Return the given elements and all their descendants."""
        result = set(roots)
        for element in self.elements if result else ():
            if element.parent in result:
                result.add(element)
        return result

    def _find_containers(self) -> set[Element]:
        """Find layout containers, including the cells of layout tables.

        A cell qualifies if its row has a multi-block cell. If the page has a headline, the row
        must also contain that headline or a menu.
        """
        cells = [element for element in self.elements if element.tag == "td"]
        rows = {cell.parent for cell in cells if cell.size > 1}
        menu_rows = {
            cell.parent
            for cell in cells
            if self._is_mostly_links(cell) and cell.size > 1
        }
        headline_index = next(
            (e.first for e in reversed(self.elements) if e.tag == "h1"), None
        )
        if headline_index is not None:
            rows = {
                row for row in rows if row in menu_rows or row.holds(headline_index)
            }
        return {
            element
            for element in self.elements
            if element.tag not in TEXT_STRUCTURE_TAGS
            or (element.tag == "td" and element.parent in rows)
        }

    def _page_sections(self) -> set[Element]:
        """Find sections used for page layout: the one containing the headline and its siblings.

        They count as text structure instead if their parent is an `<article>`, or if any
        non-boilerplate sibling starts with a title or shares the headline section's class.
        """
        h1_ancestors = with_ancestors(e for e in self.elements if e.tag == "h1")
        by_parent = defaultdict(list)
        layout_sections = set()
        for element in self.elements:
            if element.tag == "section" and element.parent.tag != "article":
                by_parent[element.parent].append(element)
        for sections in by_parent.values():
            h1_section = next(filter(h1_ancestors.__contains__, sections), None)
            siblings = (
                e
                for e in sections
                if e is not h1_section and self.name_weights[e] > UNLIKELY
            )
            if h1_section and not any(
                self.blocks[e.first].is_title
                or _get_style_key(e) == _get_style_key(h1_section)
                for e in siblings
            ):
                layout_sections.update(sections)
        return layout_sections

    def _text_divisions(self) -> set[Element]:
        """Find divs that represent chapters or sections, as in generated documentation.

        These are siblings that start with same-level headings, at least one of which has a
        section-like class or id. An h1 may be the site or document title, so it requires two.
        """
        comment_ancestors = with_ancestors(self.signed)
        by_level = defaultdict(list)
        section_divs = set()
        for element in self.elements:
            if element.tag == "div" and (level := self._opening_heading(element)):
                is_boilerplate = (
                    self.name_weights[element] == UNLIKELY
                    or element in comment_ancestors
                )
                if not (is_boilerplate or self._is_mostly_links(element)):
                    by_level[element.parent, level].append(element)
        for (_, level), siblings in by_level.items():
            matches = [
                element
                for element in siblings
                if _SECTION_NAME.search(_get_style_key(element))
            ]
            if level == "h1":
                section_divs.update(matches if len(matches) > 1 else ())
            elif matches:
                section_divs.update(siblings)
        return section_divs

    def _opening_heading(self, element: Element) -> str | None:
        """Return the element's leading heading tag, if any. One block with links may precede it."""
        block = self.blocks[element.first]
        if (
            block.link_share
            and block.element.tag not in HEADING_TAGS
            and element.size > 1
        ):
            block = self.blocks[element.first + 1]
        is_heading = (
            block.element.tag in HEADING_TAGS and block.link_share < MAX_LINK_DENSITY
        )
        return block.element.tag if is_heading else None

    def _frames_listing(self, element: Element) -> bool:
        is_code_block = (
            element.size == 1 and self.blocks[element.first].element.tag == "pre"
        )
        return is_code_block and element.tag == "div"

    def _turns(self, labelled: set[Element]) -> set[Element]:
        """Find dialogue turns: similar siblings labelled with a few alternating, unlinked names."""
        sibling_groups, turns = defaultdict(list), set()
        for element in filter(labelled.__contains__, self.elements):
            sibling_groups[_get_sibling_key(element)].append(element)
        for siblings in sibling_groups.values():
            labels = [self.blocks[element.first] for element in siblings]
            speakers = [label.text for label in labels]
            is_alternating = len(speakers) > 1 and all(
                a != b for a, b in pairwise(speakers)
            )
            if is_alternating and 2 * len(set(speakers)) <= len(speakers) + 1:
                turns.update(
                    () if any(label.link_share for label in labels) else siblings
                )
        return turns

    def _length(self, element: Element) -> int:
        return self._chars[element.stop] - self._chars[element.first]

    def _is_menu(self, element: Element) -> bool:
        is_candidate = (
            element in self.containers
            or element.tag in LIST_TAGS
            or bool(self.words[element])
        )
        return is_candidate and self._is_mostly_links(element)

    def _is_mostly_links(self, element: Element) -> bool:
        return self.prose(element) < (1 - MAX_LINK_DENSITY) * self._length(element)

    def _is_labelled(self, element: Element) -> bool:
        """Check for a short leading label followed by a paragraph with different markup."""
        if element.size < 2 or element.tag in PAGE_TAGS:
            return False
        first, second = self.blocks[element.first : element.first + 2]
        return (
            is_label(first, first.text)
            and (first.element.tag not in HEADING_TAGS or first.link_share > 0)
            and 2 * len(first.text) < self._length(element)
            and second.element.tag not in NON_PARAGRAPH_TAGS
            and _get_sibling_key(first.element) != _get_sibling_key(second.element)
        )

    def _nodes(self, block_indices: list[int]) -> list[Node]:
        path_ids = {}
        paths = {None: 0}
        hosts = {}
        n_page_menus = 0
        for element in self.elements:
            is_container = element in self.containers
            keywords = self.words[element]
            style_key = _get_style_key(element) if is_container else ""
            if is_container and element.tag in ("article", "td"):
                # Each holds a separate text, so give it a unique path even if the markup matches.
                style_key = element.first
            elif is_container and element.parent and element.parent.tag in PAGE_TAGS:
                # Top-level containers without a class or id differ only by the menus between them.
                n_page_menus += element in self.menus
                style_key = style_key or n_page_menus
            path_key = paths[element.parent], element.tag, style_key, keywords
            paths[element] = path_ids.setdefault(path_key, len(path_ids) + 1)
            is_host = (
                keywords
                or element in self.entries
                or (is_container and element.size > 1)
            )
            hosts[element] = (
                element if is_host or not element.parent else hosts[element.parent]
            )
        candidates = ((index, self.blocks[index]) for index in block_indices)
        return [
            Node(i, block, paths[block.element], hosts[block.element])
            for i, block in candidates
        ]


def with_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _get_style_key(element: Element) -> str:
    """Return the first class (or the id) without digits, to distinguish same-tag containers."""
    class_or_id = element.attributes.get("class") or element.attributes.get("id", "")
    return _DIGITS.sub("", "".join(class_or_id.split()[:1]))


def _get_sibling_key(element: Element) -> tuple:
    return element.parent, element.tag, _get_style_key(element)
