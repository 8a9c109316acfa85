"""Aggregate, smooth, fuse and threshold tag-path ratios."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from halfstar.llm.web.html_blocks import Element
from halfstar.llm.web.outline import Node

# Pseudocount added to every block so that blocks without punctuation do not score zero.
BASE_PUNCTUATION_COUNT = 0.5

# A single-character block scores slightly above this unless it is penalized.
MIN_SCORE = 0.5

_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？،؛؟।]")

# Preformatted text is mostly code, where commas and semicolons do not indicate prose.
_SENTENCE_END = re.compile(r"[.!?](?!\S)|[。！？؟।]")


def compute_path_ratios(nodes: Sequence[Node]) -> list[list[float]]:
    """Compute four ratios per node: its path's text length and punctuation, per host and per block.

    An article's paragraphs share one host, whereas each comment is its own host.
    """
    lengths = Counter()
    punct_counts = Counter()
    n_blocks = Counter(node.path for node in nodes)
    for node in nodes:
        lengths[node.path] += node.block.prose_length
        pattern = _SENTENCE_END if node.block.element.tag == "pre" else _PUNCTUATION
        punct_counts[node.path] += (
            len(pattern.findall(node.block.text)) + BASE_PUNCTUATION_COUNT
        )
    n_hosts = Counter(path for path, _ in {(node.path, node.host) for node in nodes})
    return [
        [totals[node.path] / counts[node.path] for node in nodes]
        for totals in (lengths, punct_counts)
        for counts in (n_hosts, n_blocks)
    ]


def smooth(
    ratios: Sequence[float],
    nodes: Sequence[Node],
    decay_factors: Mapping[Element, float],
) -> list[float]:
    """Raise each node's ratio to the maximum propagated to it from any node.

    A propagated ratio is multiplied by the decay factor of every element on exactly one of the
    two tag paths. Headings and short lists therefore inherit the ratio of nearby paragraphs,
    however many occur in a row. `decay_factors` must list parents before children, so that one
    bottom-up pass and one top-down pass cover all pairs.
    """
    max_ratios = dict.fromkeys([None, *decay_factors], 0.0)
    for node, ratio in zip(nodes, ratios, strict=True):
        max_ratios[node.block.element] = max(max_ratios[node.block.element], ratio)
    for element, decay in reversed(decay_factors.items()):
        max_ratios[element.parent] = max(
            max_ratios[element.parent], decay * max_ratios[element]
        )
    for element, decay in decay_factors.items():
        max_ratios[element] = max(
            max_ratios[element], decay * max_ratios[element.parent]
        )
    return [max_ratios[node.block.element] for node in nodes]


def fuse_ratios(ratios: Sequence[Sequence[float]]) -> list[float]:
    """Score each node as the geometric mean of its ratios."""
    return [
        math.prod(node_ratios) ** (1 / len(ratios))
        for node_ratios in zip(*ratios, strict=True)
    ]


def compute_page_threshold(scores: Iterable[float], fraction: float) -> float:
    """Return the given fraction of the page's typical high score.

    The typical high score is the self-weighted mean of the distinct scores. Unlike a plain mean
    or standard deviation, it does not decrease as the number of menu items or comments grows.
    """
    distinct_scores = {float(f"{score:.3g}") for score in scores}
    return (
        fraction
        * math.fsum(value**2 for value in distinct_scores)
        / math.fsum(distinct_scores)
    )
