"""Each tag-path scoring step matches a reference implementation and affects the extracted text."""

import math
import re
from statistics import geometric_mean

import pytest

from halfstar.llm.web import tag_paths
from halfstar.llm.web.outline import Outline
from halfstar.llm.web.path_scores import (
    fuse_ratios,
    compute_page_threshold,
    compute_path_ratios,
)
from halfstar.llm.web.placement import ArticleRegion, find_peak_node
from halfstar.llm.web.tag_paths import extract_main_text, score_nodes
from tests.llm.test_extraction import (
    BODIES,
    LAYOUTS,
    PARAGRAPHS,
    BOILERPLATE_PARTS,
    line,
    extract_visible_text,
)

# A synthetic page with no semantic tags or class names to identify its parts.
PAGE = LAYOUTS["nameless"].format(headline="", body=BODIES["rich"], **BOILERPLATE_PARTS)


def steps(node):
    element, path_elements = node.block.element, set()
    while element:
        path_elements.add(element)
        element = element.parent
    return path_elements


def reference_ratios(node, nodes):
    same_path_nodes = [other for other in nodes if other.path == node.path]
    length = sum(other.block.prose_length for other in same_path_nodes)
    punctuation_count = sum(
        len(re.findall("[.,;:!?]", other.block.text)) + 0.5 for other in same_path_nodes
    )
    divisors = len({other.host for other in same_path_nodes}), len(same_path_nodes)
    return [total / n for total in (length, punctuation_count) for n in divisors]


def test_ratios_match_hand_computed_values():
    page = """<div class="a"><p>One, two.</p><p>Three <a href="/">four</a>.</p></div>
        <div class="a"><p>Five.</p><h2>Six</h2></div><div class="b"><p>Seven!</p></div>"""
    paragraph_ratios = (21 / 2, 21 / 3, 5.5 / 2, 5.5 / 3)
    expected = [*[paragraph_ratios] * 3, (3, 3, 0.5, 0.5), (6, 6, 1.5, 1.5)]
    actual = zip(*compute_path_ratios(Outline(page).nodes), strict=True)
    assert list(actual) == list(map(pytest.approx, expected))


def test_preformatted_text_counts_only_sentence_ending_punctuation():
    page = "<pre>f(a.b, c); Done. Why?</pre><p>f(a.b, c); Done. Why?</p>"
    assert compute_path_ratios(Outline(page).nodes)[-1] == [2.5, 5.5]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("body", ["rich", "wrapped"])
def test_scores_match_all_pairs_reference(layout, body):
    outline = Outline(
        LAYOUTS[layout].format(headline="", body=BODIES[body], **BOILERPLATE_PARTS)
    )
    nodes = outline.nodes
    ratios = compute_path_ratios(outline.nodes)
    region = ArticleRegion(outline, find_peak_node(outline, fuse_ratios(ratios)))
    weights = dict(zip(nodes, region.weights(), strict=True))
    closeness = region.closeness()
    ratios_by_node = {node: reference_ratios(node, nodes) for node in nodes}

    def compute_score(node):
        contributions = []
        for other in nodes:
            decay = math.prod(
                closeness[element] for element in steps(node) ^ steps(other)
            )
            contributions.append(
                [decay * weights[other] * ratio for ratio in ratios_by_node[other]]
            )
        return geometric_mean(map(max, zip(*contributions, strict=True)))

    assert score_nodes(nodes, ratios, region) == pytest.approx(
        {n: compute_score(n) for n in nodes}
    )


def test_threshold_scales_with_scores_and_ignores_low_score_count():
    assert (
        compute_page_threshold([30, 10], 0.5)
        == compute_page_threshold([30, *[10] * 999], 0.5)
        == 12.5
    )
    assert compute_page_threshold([3000, 1000], 0.5) == 1250


def test_threshold_is_inclusive():
    # Eight characters and a punctuation pseudocount of 0.5 give a score of exactly 2.
    assert extract_main_text("<p>abcdefgh</p>", threshold=1) == "abcdefgh"
    assert extract_main_text("<p>abcdefgh</p>", threshold=1.0001) == ""


def test_threshold_controls_extracted_text():
    assert extract_main_text(PAGE) == extract_visible_text(BODIES["rich"])
    assert extract_main_text(PAGE, threshold=0) == extract_visible_text(
        re.sub("<button>.*?</button>", "", PAGE)
    )
    assert extract_main_text(PAGE, threshold=math.inf) == ""


def test_short_trailing_block_is_dropped_without_smoothing(monkeypatch):
    monkeypatch.setattr(tag_paths, "smooth", lambda ratios, *_: ratios)
    assert extract_main_text(PAGE) == extract_visible_text(
        BODIES["rich"].rpartition("<ol>")[0]
    )


@pytest.mark.parametrize(
    ("beside", "is_content"),
    [(line(7, 80), True), (line(7, 20), False), (line(7, 80).replace(".", ""), False)],
    ids=["prose", "short", "no punctuation"],
)
def test_length_and_punctuation_determine_content_in_identical_markup(
    beside, is_content
):
    body = "".join(PARAGRAPHS)
    page = f"<div class='a'>{body}</div><div class='b'><p>{beside}</p></div>"
    assert extract_main_text(page) == extract_visible_text(page if is_content else body)
