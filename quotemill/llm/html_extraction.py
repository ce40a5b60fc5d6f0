"""Extract the main text of web pages using text-to-tag ratios.

The method follows Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (WWW 2010). Each line
has a ratio of characters to tags. The ratios are smoothed with a Gaussian kernel and split into two
clusters. The dense cluster marks the regions that contain the article. These are extracted in full, so
that a short paragraph at the edge of an article is not lost.
"""

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import Columns, map_texts
from quotemill.llm.html_lines import Container, Line, parse_html_lines

_MAX_LINK_DENSITY = 0.7
# Weight multiplier for dense text under the page title.
_TITLE_BONUS = 4


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Extract the main text from each page's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``sigma`` is the smoothing width, in lines. Null, empty and boilerplate-only pages yield empty text. Rows are
    processed independently, regardless of id, with no shuffle. Pages are never truncated, other columns are
    ignored, and empty input gives empty output.
    """

    def extract_batch(column: pa.Array) -> Columns:
        sources = column.cast(pa.binary()).fill_null(b"").to_pylist()
        return [
            [main_text(source.decode("utf-8", "replace"), sigma) for source in sources]
        ]

    texts = map_texts(
        pages, extract_batch, "text string", keep=["page_id", "url"], text="html"
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str, sigma: float = 1.0) -> str:
    """Return the main article's text blocks, joined by spaces. If articles tie on density, the first is used."""
    lines = parse_html_lines(html)
    eligible = _content_candidate_mask(lines)
    if not any(eligible):
        return ""
    ratios = np.array(
        [
            len(line.text) / max(line.tags, 1) if ok else 0.0
            for line, ok in zip(lines, eligible)
        ]
    )
    regions = _find_content_regions(lines, _find_dense_lines(ratios, sigma).tolist())
    selected: set[int] = set()
    max_end = 0
    for region in sorted(regions, key=lambda region: region.start):
        if region.tag != "body":
            selected.update(range(max(region.start, max_end), region.end))
            max_end = max(max_end, region.end)
        else:
            # For an article directly in the body, exclude lines that belong to nested containers.
            selected.update(
                i
                for i in range(region.start, region.end)
                if lines[i].container is region
            )
    first = min(selected)
    if first and lines[first - 1].heading and not lines[first].heading:
        selected.add(first - 1)
    return " ".join(lines[i].text for i in sorted(selected) if eligible[i])


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the smallest value of the upper cluster in the two-way split that minimises within-cluster variance."""
    ordered = np.sort(values)
    if len(ordered) == 1:
        return ordered[0]
    low_sizes = np.arange(1, len(ordered))
    low_sums = np.cumsum(ordered - ordered.mean())[:-1]
    return ordered[np.argmax(low_sums**2 / (low_sizes * low_sizes[::-1])) + 1]


def _content_candidate_mask(lines: list[Line]) -> list[bool]:
    """Flag lines that are neither boilerplate nor link lists. If any are inside a landmark, flag only those."""
    # A boilerplate score shared by a heading and all other lines comes from a wrapper element, so ignore it.
    min_score = min((line.suspicion for line in lines), default=0)
    baseline_score = (
        min_score
        if any(line.heading and line.suspicion == min_score for line in lines)
        else 0
    )
    content_mask = [
        not line.furniture and line.suspicion <= baseline_score for line in lines
    ]
    link_mask = [
        ok and line.link_chars > _MAX_LINK_DENSITY * len(line.text)
        for line, ok in zip(lines, content_mask)
    ]
    candidate_mask = [
        ok
        and (
            not is_link or line.heading or bool(line.landmark and not (before or after))
        )
        for line, ok, before, is_link, after in zip(
            lines, content_mask, [False, *link_mask], link_mask, [*link_mask[1:], False]
        )
    ]
    landmark_mask = [
        ok and line.landmark is not None for line, ok in zip(lines, candidate_mask)
    ]
    return landmark_mask if any(landmark_mask) else candidate_mask


def _find_dense_lines(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Return the line indices in the dense cluster. Smoothing can lower a line's ratio but never raise it."""
    density = np.minimum(smooth(ratios, sigma), ratios)
    return np.flatnonzero((density >= cluster_threshold(density)) & (ratios > 0))


def _find_content_regions(
    lines: list[Line], dense_indices: list[int]
) -> list[Container]:
    """Return the element with the most dense text, plus other elements of the same article that have dense text.

    These are the elements with the same tag path or under the same title. Multiple single-line siblings are
    treated as paragraphs of their parent.
    """
    weights: Counter[Container] = Counter()
    for line in (lines[i] for i in dense_indices):
        weights[line.landmark or line.container] += len(line.text)
    title_indices = [i for i, line in enumerate(lines) if line.heading == "h1"]
    title_nodes = {lines[i].landmark or lines[i].container for i in title_indices}
    main = max(
        weights,
        key=lambda node: weights[node] * (_TITLE_BONUS if node in title_nodes else 1),
    )
    same_path = [node for node in weights if _have_same_tag_path(node, main)]
    siblings = [node for node in same_path if node.parent is main.parent]
    are_paragraphs = (
        len(siblings) > 1
        and main.tag == "div"
        and all(node.end == node.start + 1 for node in siblings)
    )
    article = _find_enclosing_story(
        main, title_indices, [i for i in dense_indices if not lines[i].heading]
    )
    in_article = [
        node
        for node in weights
        if article.start <= node.start and node.end <= article.end
    ]
    return list(
        {
            *in_article,
            *same_path,
            main.parent if are_paragraphs and main.parent.tag != "body" else main,
        }
    )


def _have_same_tag_path(left: Container | None, right: Container | None) -> bool:
    """Return whether two elements have the same tags and classes up to their common ancestor."""
    while (
        left
        and right
        and left is not right
        and (left.tag, left.classes) == (right.tag, right.classes)
    ):
        left, right = left.parent, right.parent
    return left is right


def _find_enclosing_story(
    node: Container, title_indices: list[int], dense_indices: list[int]
) -> Container:
    """Return the nearest ancestor-or-self with a title and more dense text than a one-line lead, or else the root."""

    def count_in_node(indices: list[int]) -> int:
        return bisect_left(indices, node.end) - bisect_left(indices, node.start)

    while node.parent and not (
        count_in_node(title_indices) and count_in_node(dense_indices) > 1
    ):
        node = node.parent
    return node
