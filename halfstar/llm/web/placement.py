"""Compute tag-path weights and distances from the article's estimated location in the page.

Ratios alone cannot distinguish an article from a long comment or legal text, so they are penalized
for boilerplate keywords, menus, entries and distance from the top-scoring path. Weights are never
zero, so text with a high enough score can overcome any of these penalties.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import takewhile

from halfstar.llm.web.furniture import (
    DOUBTFUL,
    UNLIKELY,
    is_semantic_content,
    has_content_class,
)
from halfstar.llm.web.html_blocks import HEADING_TAGS, PAGE_TAGS, Element
from halfstar.llm.web.outline import LIST_TAGS, Node, Outline, with_ancestors
from halfstar.llm.web.path_scores import MIN_SCORE

# Decay factors for a ratio crossing a container boundary, inside the article and elsewhere.
NEAR, FAR = 0.9, 0.1

# An article starts soon after its headline. Without a headline, preceding text matters little.
LEAD_WEIGHT_WITHOUT_HEADLINE = 0.05


class ArticleRegion:
    """The region around the `peak` node, which is assumed to be on the article's paragraph path.

    Its extent is the `<article>` enclosing that path, or else the smallest container with both the
    path and the `headline`. The region is open (unbounded) if its extent is the whole page.
    """

    def __init__(self, outline: Outline, peak: Node):
        self._outline, self.peak = outline, peak
        self._body = [node for node in outline.nodes if node.path == peak.path]
        self._ancestors = with_ancestors(node.block.element for node in self._body)
        self._in_menus = outline.within(outline.menus - self._ancestors)
        self._core = self._around(self._body[0], self._body[-1])
        self.headline = self._find_headline()
        start = self.headline or self._body[0]
        has_boundary = self._core.tag in ("article", "td")
        self._extent = (
            self._core if has_boundary else self._around(start, self._body[-1])
        )
        self._is_open = not is_semantic_content(self._extent) and (
            self._extent.tag in PAGE_TAGS
            or (self._holds_all(self._extent) and self._has_menu(0, start.number))
        )
        self._factors = self._element_factors()

    def weights(self) -> list[float]:
        """Return the multiplier for each node's ratios."""
        nodes = self._outline.nodes
        path_weights = self._outline.along_paths(self._factors)
        unpenalized = {
            node.number for node in nodes if path_weights[node.block.element] == 1
        }

        # Adjacent unpenalized text may continue the article, up to any explicit boundary.
        inner = outer = self._core if self._is_open else self._extent
        while outer.parent and not is_semantic_content(outer) and outer.tag != "td":
            outer = outer.parent
        before = () if self.headline else range(inner.first - 1, outer.first - 1, -1)
        sides = before, range(inner.stop, outer.stop)
        adjacent = {
            index
            for side in sides
            for index in takewhile(unpenalized.__contains__, side)
        }

        def get_position_weight(node: Node) -> float:
            if not inner.holds(node.number):
                return DOUBTFUL if node.number in adjacent else UNLIKELY
            if not self._is_open or node.path == self.peak.path:
                return 1.0
            return (
                FAR
                if self.headline and node.number < self.headline.number
                else DOUBTFUL
            )

        return [
            path_weights[node.block.element] * get_position_weight(node)
            for node in nodes
        ]

    def closeness(self) -> dict[Element, float]:
        """Return the decay factor that smoothing applies at each element's boundary."""
        in_extent = self._outline.within([self._extent])
        decay_factors = {}
        for element in self._outline.elements:
            if element not in self._outline.containers:
                decay = 1.0
            elif element.parent not in in_extent or (
                self._is_open and element.parent is self._extent
            ):
                decay = FAR
            else:
                decay = 1.0 if element.size == element.parent.size else NEAR
            decay_factors[element] = decay * self._factors.get(element, 1.0)
        return decay_factors

    def furniture(self) -> set[Node]:
        """Return likely boilerplate nodes, which must meet the threshold even mid-article."""
        outline = self._outline
        flagged = outline.signed | outline.menus if self._is_open else outline.signed
        boilerplate = outline.within(
            e for e in self._factors if outline.words[e] or e in flagged
        )
        return {node for node in outline.nodes if node.block.element in boilerplate}

    def _element_factors(self) -> dict[Element, float]:
        """Return the element weights below 1. Ancestors of the top-scoring path are exempt."""
        outline = self._outline
        last_index = self._body[-1].number
        body_length = sum(node.block.prose_length for node in self._body)
        factors = {}
        for element in set(outline.elements) - self._ancestors:
            is_article_list = element.tag in LIST_TAGS and self._extent.holds(
                element.first
            )
            is_menu = element in outline.menus and (
                self._is_open or not is_article_list
            )
            is_short_entry = (
                element in outline.entries and outline.prose(element) < body_length
            )
            is_comment = element.first > last_index and (
                is_short_entry or element in outline.signed or element.tag == "article"
            )
            is_boilerplate = is_menu or is_comment or element in outline.repeated
            if (
                factor := UNLIKELY if is_boilerplate else outline.name_weights[element]
            ) < 1:
                factors[element] = factor
        return factors

    def _around(self, first: Node, last: Node) -> Element:
        """Return the `<article>` enclosing both nodes, or else their smallest common container."""
        container = last.block.element
        while not (
            container in self._outline.containers and container.holds(first.number)
        ):
            container = container.parent
        article = container
        while article and article.tag != "article":
            article = article.parent
        return article or container

    def _find_headline(self) -> Node | None:
        """Find the headline, usually the last h1 before the body unless that is the site name."""
        outline = self._outline
        core = self._core
        start = self._body[0]
        flagged = {
            element for element, keywords in outline.words.items() if keywords
        } - self._ancestors
        boilerplate = outline.within(
            e for e in flagged if outline.words[e] != {"header"}
        )
        titles = [
            node
            for node in outline.nodes[: outline.nodes.index(start)]
            if node.block.element.tag in ("h1", "h2")
            and node.block.element not in boilerplate
        ]
        core_title = next((title for title in titles if core.holds(title.number)), None)
        last_h1 = next(
            (title for title in reversed(titles) if title.block.element.tag == "h1"),
            None,
        )
        if (
            not last_h1
            or core.holds(last_h1.number)
            or (core_title and core.tag == "article")
        ):
            return core_title
        headers = flagged.union(
            element for element in outline.elements if element.tag == "header"
        )
        in_header = last_h1.block.element in outline.within(headers - self._ancestors)
        is_separate = in_header or self._has_menu(last_h1.number + 1, start.number)
        return (
            core_title
            if is_separate and self._holds_all(self._around(last_h1, start))
            else last_h1
        )

    def _holds_all(self, element: Element) -> bool:
        return element.size == len(self._outline.blocks)

    def _has_menu(self, start: int, stop: int) -> bool:
        return any(
            block.element in self._in_menus
            for block in self._outline.blocks[start:stop]
        )


def find_peak_node(outline: Outline, scores: Sequence[float]) -> Node | None:
    """Return the node most likely to be an article paragraph. Ties go to the earliest node."""
    weights = _compute_initial_weights(outline)
    headings = (
        n
        for n in outline.nodes
        if n.block.element.tag == "h1" and weights[n] > UNLIKELY
    )
    headline = next(headings, None)
    lead_weight = 1 if headline else LEAD_WEIGHT_WITHOUT_HEADLINE
    lengths = Counter()
    for node in outline.nodes:
        lengths[node.path, node.host] += node.block.prose_length

    peak, best_score, lead_length = None, 0.0, 0.0
    for node, score in zip(outline.nodes, scores, strict=True):
        is_before_body = headline and node.number <= headline.number
        weighted_score = score * weights[node]
        length = lengths[node.path, node.host]
        if weighted_score >= MIN_SCORE and length:
            weighted_score *= FAR if is_before_body else length / (length + lead_length)
            weighted_score *= UNLIKELY if node.block.element.tag in HEADING_TAGS else 1
            if weighted_score > best_score:
                peak, best_score = node, weighted_score
        if not is_before_body:
            lead_length += lead_weight * weights[node] * node.block.prose_length
    return peak


def _compute_initial_weights(outline: Outline) -> dict[Node, float]:
    """Weight each node by markup alone. Content signals soften boilerplate keyword penalties."""
    h1_ancestors = with_ancestors(
        element for element in outline.elements if element.tag == "h1"
    )
    factors = dict(outline.name_weights)
    for element, weight in factors.items():
        if weight < 1 and (
            (is_semantic_content(element) and outline.blocks[element.first].is_title)
            or (element in h1_ancestors and "header" not in outline.words[element])
            or has_content_class(element)
        ):
            factors[element] = DOUBTFUL
    for entry in (outline.repeated | outline.signed) - h1_ancestors:
        if entry in outline.repeated:
            factors[entry] *= UNLIKELY
        elif not (entry.first and outline.blocks[entry.first - 1].element.tag == "h1"):
            # A signature directly after the headline is the article's byline, so it is exempt.
            factors[entry] *= FAR
    path_weights = outline.along_paths(factors)

    candidates = {
        e for e in outline.elements if is_semantic_content(e) and path_weights[e] > FAR
    }
    scope, outside_weight = _find_semantic_scope(outline, candidates, h1_ancestors)
    in_scope = outline.within(scope)
    return {
        node: path_weights[node.block.element]
        * (1 if node.block.element in in_scope else outside_weight)
        for node in outline.nodes
    }


def _find_semantic_scope(
    outline: Outline, candidates: set[Element], h1_ancestors: set[Element]
) -> tuple[set[Element], float]:
    """Return the trusted `<article>` or `<main>` elements and the weight for text outside them.

    Teasers and comments also use `<article>`, but they are repeated or start with a link.
    """
    articles = {element for element in candidates if element.tag == "article"}
    if articles & h1_ancestors:
        return articles & h1_ancestors, UNLIKELY
    if len(articles) == 1:
        (first_block,) = (outline.blocks[article.first] for article in articles)
        if first_block.is_title or not (h1_ancestors or first_block.link_share):
            return articles, FAR
    if candidates & h1_ancestors:
        return candidates & h1_ancestors, UNLIKELY
    return candidates, DOUBTFUL if candidates else 1.0
