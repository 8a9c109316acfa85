"""Extract the main text of web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

An article's paragraphs share a tag path with a lot of text and punctuation, both in total and per
node, unlike menus, teasers and notices. Aggregating both measures by path gives each node four
ratios. These are weighted (`placement`), smoothed by the distance between paths, and fused into a
score (`path_scores`). Nodes that meet a threshold derived from the page's own scores are kept as
content, along with any non-boilerplate nodes between them.
"""

from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm.tables import select_pages
from halfstar.llm.tasks import Columns, map_batches
from halfstar.llm.web.html_blocks import HEADING_TAGS
from halfstar.llm.web.outline import Node, Outline
from halfstar.llm.web.path_scores import (
    fuse_ratios,
    compute_page_threshold,
    compute_path_ratios,
    smooth,
)
from halfstar.llm.web.placement import ArticleRegion, find_peak_node

# Minimum score for a content node, as a fraction of the page's typical high score.
THRESHOLD = 0.35


def extract_page_text(pages_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and its `n_chars` for each row, without a shuffle.

    Null or empty HTML and boilerplate-only pages produce empty text. The threshold is inclusive.
    If two separate article candidates tie, the first is selected.

    Duplicate rows and rows with a null id each produce an output row. Long pages are not
    truncated, extra columns are ignored, and empty input returns no rows.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        raw_pages = batch["html"].cast(pa.large_binary()).to_pylist()
        texts = [
            extract_main_text(html.decode(errors="replace"), threshold)
            for html in raw_pages
        ]
        lengths = [len(text) for text in texts]
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": texts,
            "n_chars": lengths,
        }

    schema = "page_id bigint, url string, text string, n_chars bigint"
    return map_batches(select_pages(pages_df), extract_batch, schema, sized_by="html")


def extract_main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the article's blocks, including the headline, joined by spaces in document order."""
    outline = Outline(html)
    ratios = compute_path_ratios(outline.nodes)
    peak = find_peak_node(outline, fuse_ratios(ratios))
    if not peak:
        return ""
    region = ArticleRegion(outline, peak)
    scores = score_nodes(outline.nodes, ratios, region)
    cutoff = compute_page_threshold(scores.values(), threshold)
    content = {node for node, score in scores.items() if score >= cutoff}
    selected = _fill_content_gaps(outline.nodes, content, region.furniture())
    return " ".join(node.block.text for node in selected)


def score_nodes(
    nodes: list[Node], ratios: list[list[float]], region: ArticleRegion
) -> dict[Node, float]:
    """Weight, smooth and fuse the ratios into scores. The headline gets the peak node's score."""
    weights = region.weights()
    decay_factors = region.closeness()
    smoothed = [
        smooth(list(map(mul, values, weights)), nodes, decay_factors)
        for values in ratios
    ]
    scores = dict(zip(nodes, fuse_ratios(smoothed), strict=True))
    if region.headline:
        scores[region.headline] = scores[region.peak]
    return scores


def _fill_content_gaps(
    nodes: list[Node], content: set[Node], boilerplate: set[Node]
) -> list[Node]:
    """Return the content nodes and any non-boilerplate nodes between them."""
    indices = [index for index, node in enumerate(nodes) if node in content]
    content_span = nodes[indices[0] : indices[-1] + 1] if indices else []
    selected = [
        node for node in content_span if node in content or node not in boilerplate
    ]
    # Drop trailing headings whose sections were filtered out.
    while len(selected) > 1 and _is_dangling_heading(selected[-1]):
        selected.pop()
    return selected


def _is_dangling_heading(node: Node) -> bool:
    return node.block.element.tag in HEADING_TAGS and node.host.holds(node.number + 1)
