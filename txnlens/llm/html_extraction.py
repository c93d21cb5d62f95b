"""Main text extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Each line's ratio of non-link text to tags is smoothed with a Gaussian kernel, and the smoothed
ratios are split into a high and a low cluster. Runs of high-ratio lines are the content regions.

Ratios alone miss an article's short first and last lines, and misclassify long reader comments as
content. Elements marked as boilerplate are therefore treated as markup without text, and each
content region is aligned to its containing element, even if the article spans several containers.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txnlens.llm.batches import apply_text_udf
from txnlens.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    parse_lines,
)
from txnlens.llm.rows import sanitize_text
from txnlens.schemas import require_columns

# The standard deviation of the smoothing kernel, in lines.
SMOOTHING = 1.0

_MENU_LINK_DENSITY = 0.6
# Score multiplier for containers that start at the page title, used to select the main container.
_TITLE_BONUS = 4
# Semantic tags that explicitly delimit a page's main content.
_MAIN_CONTENT_TAGS = ("article", "main")


def extract_main_text(pages: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Add a ``text`` column with the article from each page's full ``html``, one block per line.

    Character references are decoded, and whitespace within a block is collapsed to one space. A
    null page, or one without content, yields an empty string; malformed HTML is parsed on a
    best-effort basis. No shuffle is required.
    """
    require_columns(pages, ["html"], "HTML extraction")

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, smoothing) for html in html_batch.to_pylist()], pa.string()
        )

    return pages.withColumn(
        "text", apply_text_udf(extract_batch, "string", sanitize_text("html"))
    )


def main_text(html: str, smoothing: float = SMOOTHING) -> str:
    """Extract the main text of a single page."""
    lines, elements = parse_lines(html)
    non_link_chars = np.array(
        [max(len(line.text) - line.link_chars, 0) for line in lines]
    )
    is_eligible = _mask_non_boilerplate(lines, elements, non_link_chars)
    text_lengths = non_link_chars * is_eligible
    if not text_lengths.any():
        return ""
    raw_ratios = text_lengths / [max(line.tags, 1) for line in lines]
    smoothed_ratios = smooth(raw_ratios, smoothing)
    threshold = cluster_threshold(smoothed_ratios[is_eligible])
    is_content = is_eligible & (smoothed_ratios >= threshold)
    in_article = _select_article_lines(
        lines, elements, text_lengths, is_content, raw_ratios >= threshold
    )
    selected = is_eligible & in_article & ~_mask_menu_lines(lines, is_content)
    return "\n".join(
        line.text for line, is_selected in zip(lines, selected) if is_selected
    )


def smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth the ratios with a Gaussian kernel of standard deviation ``sigma``."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / (sigma or 1)) ** 2)
    return np.convolve(np.pad(ratios, radius), kernel / kernel.sum(), "valid")


def cluster_threshold(ratios: np.ndarray) -> float:
    """Return the minimum ratio in the high cluster of the optimal two-cluster split.

    The low centroid is fixed at zero, the ratio of pure markup, so that a page which is all
    content is not split. Square roots keep one very long paragraph from forming its own cluster.
    """
    descending = np.sort(ratios)[::-1]
    explained_sum_squares = np.cumsum(np.sqrt(descending)) ** 2 / np.arange(
        1, len(ratios) + 1
    )
    return descending[explained_sum_squares.argmax()]


def _mask_within_elements(elements: list[Element], num_lines: int) -> np.ndarray:
    mask = np.zeros(num_lines, bool)
    for element in elements:
        mask[element.first : element.stop] = True
    return mask


def _mask_by_tags(lines: list[Line], tags: frozenset[str] | set[str]) -> np.ndarray:
    return np.array([line.element.tag in tags for line in lines], bool)


def _mask_non_boilerplate(
    lines: list[Line], elements: list[Element], text_lengths: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines that the page's markup does not rule out as content."""
    articles = [element for element in elements if element.tag in _MAIN_CONTENT_TAGS]
    in_article = _mask_within_elements(
        [article for article in articles if not article.marks], len(lines)
    )
    is_title = _mask_by_tags(lines, {"h1"})
    half_length = text_lengths.sum() / 2

    def is_article_wrapper(element: Element) -> bool:
        span = slice(element.first, element.stop)
        return (
            is_title[span].any()
            and text_lengths[span].sum() > half_length
            and element.tag != "header"
        )

    boilerplate = [
        element
        for element in elements
        if element.marks and not is_article_wrapper(element)
    ]
    in_header = _mask_within_elements(
        [element for element in boilerplate if element.marks == {"header"}], len(lines)
    )
    in_other_boilerplate = _mask_within_elements(
        [element for element in boilerplate if element.marks != {"header"}], len(lines)
    )
    is_eligible = ~in_other_boilerplate & (
        ~in_header | in_article & _mask_by_tags(lines, HEADING_TAGS)
    )
    return (
        is_eligible & in_article
        if text_lengths[is_eligible & in_article].any()
        else is_eligible
    )


def _select_article_lines(
    lines: list[Line],
    elements: list[Element],
    text_lengths: np.ndarray,
    is_content: np.ndarray,
    is_dense: np.ndarray,
) -> np.ndarray:
    """Return a mask of the article's lines. ``is_dense`` flags lines with a high unsmoothed ratio."""
    num_lines = len(lines)
    containers = _find_line_containers(lines, elements)
    main_container = _find_main_container(lines, containers, text_lengths * is_content)
    title_index = _find_title_line(lines, main_container)
    ancestor_chain = [main_container]
    while ancestor_chain[-1].parent:
        ancestor_chain.append(ancestor_chain[-1].parent)
    root = _find_article_root(ancestor_chain, title_index)
    in_main = _mask_within_elements([main_container], num_lines)
    in_root = _mask_within_elements([root], num_lines)

    matches_main = in_main | _mask_within_elements(
        _find_matching_containers([main_container], elements), num_lines
    )
    # Inside the article root, assume a wrapper's class, if any, would mark it if it held comments.
    comments = [
        candidate
        for candidate in _find_unmarked_comments(
            lines, elements, ancestor_chain, is_dense
        )
        if not (candidate.parent.classes and root.first <= candidate.first < root.stop)
    ]
    is_comment = ~matches_main & _mask_within_elements(comments, num_lines)
    in_scope = in_root | matches_main
    if root.tag not in _MAIN_CONTENT_TAGS:
        # No semantic tag marks the end of the article, so it may extend up to the comments.
        stop = min(
            root.stop + np.flatnonzero(is_comment[root.stop :]), default=num_lines
        )
        in_scope[title_index:stop] = True
    in_scope &= ~is_comment
    longest_line_element = lines[np.where(in_main, text_lengths, -1).argmax()].element
    is_text = np.where(
        in_root,
        is_dense | _mask_by_tags(lines, PROSE_TAGS - HEADING_TAGS),
        is_dense & _mask_by_tags(lines, {"p", longest_line_element.tag}),
    )
    region_mask = in_scope & is_content & is_text

    region_containers = {
        container for container, in_region in zip(containers, region_mask) if in_region
    }
    article_containers = [main_container, *region_containers.difference(ancestor_chain)]
    article_containers += [
        element
        for element in _find_matching_containers(article_containers, elements)
        if element.tag != "article"
    ]
    in_container = in_scope & _mask_within_elements(article_containers, num_lines)
    container_kinds = {container.kind for container in article_containers}
    matches_longest = np.array(
        [line.element.kind == longest_line_element.kind for line in lines]
    )
    is_direct_text = np.array([line.element.kind in container_kinds for line in lines])
    is_prose = _mask_by_tags(
        lines,
        PROSE_TAGS if main_container.tag in ("", "body") else PROSE_TAGS | {"td", "th"},
    )
    is_body_text = (
        is_content & matches_longest
        | is_direct_text
        | is_prose
        | (main_container.tag in _MAIN_CONTENT_TAGS)
    )
    selected = region_mask | in_container & is_body_text
    if root.tag not in ("", "body"):
        selected |= is_prose & np.array([container is root for container in containers])
    if root.tag in _MAIN_CONTENT_TAGS:
        selected[title_index:] |= (
            in_root & in_scope & is_prose & ~_mask_by_tags(lines, HEADING_TAGS)
        )[title_index:]
    if len(selected_indices := np.flatnonzero(selected & (text_lengths > 0))):
        span = slice(selected_indices[0], selected_indices[-1])
        selected[span] |= (in_container | in_scope & is_prose)[span]
    if title_index is not None:
        selected[title_index] = True
    return selected


def _find_line_containers(lines: list[Line], elements: list[Element]) -> list[Element]:
    """Return each line's enclosing ``article``, falling back to its innermost container."""
    page = elements[0]
    nearest_container = {page: page}
    nearest_article = {page: None}
    for element in elements[1:]:
        # Treat a container whose only content is one line of direct text as a paragraph.
        is_paragraph = (
            element.stop == element.first + 1
            and lines[element.first].element is element
        )
        is_container = element.tag in CONTAINER_TAGS and not is_paragraph
        nearest_container[element] = (
            element if is_container else nearest_container[element.parent]
        )
        nearest_article[element] = (
            element if element.tag == "article" else nearest_article[element.parent]
        )
    return [
        nearest_article[line.element] or nearest_container[line.element]
        for line in lines
    ]


def _find_main_container(
    lines: list[Line], containers: list[Element], content_lengths: np.ndarray
) -> Element:
    """Return the container with the most content text, favouring those that start at a title."""
    scores: Counter[Element] = Counter()
    for container, length in zip(containers, content_lengths):
        scores[container] += length
    is_title = _mask_by_tags(lines, {"h1"})
    for element in scores:
        if (
            element.tag != "body"
            and is_title[max(element.first - 1, 0) : element.first + 2].any()
        ):
            scores[element] *= _TITLE_BONUS
    return max(scores, key=scores.get)


def _find_title_line(lines: list[Line], main_container: Element) -> int | None:
    """Return the line index of the first ``h1`` in the main container, or else the last before it."""
    title_indices = np.flatnonzero(_mask_by_tags(lines[: main_container.stop], {"h1"}))
    return min(
        title_indices[title_indices >= main_container.first],
        default=max(title_indices, default=None),
    )


def _find_article_root(
    ancestor_chain: list[Element], title_index: int | None
) -> Element:
    """Return the main container or the ancestor that most reliably bounds the article."""
    semantic_elements = [
        element for element in ancestor_chain if element.tag in _MAIN_CONTENT_TAGS
    ]
    candidates = semantic_elements or ancestor_chain
    containing_title = (
        element
        for element in candidates
        if title_index is not None and element.first <= title_index
    )
    return next(containing_title, candidates[0])


def _find_matching_containers(
    containers: list[Element], elements: list[Element]
) -> list[Element]:
    """Return the elements with the same tag and class path as an identifiable container."""
    path_ids: dict[tuple[int, str, str], int] = {}
    path_id_by_element = {None: -1}
    for element in elements:
        path_key = path_id_by_element[element.parent], element.tag, element.classes
        path_id_by_element[element] = path_ids.setdefault(path_key, len(path_ids))

    def is_identifiable(container: Element) -> bool:
        if container.tag == "div":
            return bool(container.classes) or container.parent.tag == "section"
        return container.tag in ("article", "section")

    target_path_ids = {
        path_id_by_element[container]
        for container in containers
        if is_identifiable(container)
    }
    return [
        element
        for element in elements
        if path_id_by_element[element] in target_path_ids
    ]


def _find_unmarked_comments(
    lines: list[Line],
    elements: list[Element],
    ancestor_chain: list[Element],
    is_dense: np.ndarray,
) -> list[Element]:
    """Detect comments as repeated sibling containers, most of which start with a byline.

    Direct children of the main container or its ancestors are excluded.
    """
    ancestors = set(ancestor_chain)
    candidates = [
        element
        for element in elements
        if element.tag in ("article", "div")
        and element.parent not in ancestors
        and element.stop > element.first + 1
    ]
    is_byline = ~is_dense & ~_mask_by_tags(lines, PROSE_TAGS | {"td", "th"})
    kind_counts = Counter(candidate.kind for candidate in candidates)
    byline_counts = Counter(
        candidate.kind for candidate in candidates if is_byline[candidate.first]
    )
    comment_kinds = {
        kind
        for kind, count in byline_counts.items()
        if count > max(kind_counts[kind] / 2, 1)
    }
    return [element for element in elements if element.kind in comment_kinds]


def _mask_menu_lines(lines: list[Line], is_content: np.ndarray) -> np.ndarray:
    """Return a mask of link-heavy lines, except isolated headings and content paragraphs."""
    is_link_heavy = np.array(
        [line.link_chars > _MENU_LINK_DENSITY * len(line.text) for line in lines]
    )
    padded = np.pad(is_link_heavy, 1)
    is_prose = _mask_by_tags(lines, HEADING_TAGS) | is_content & _mask_by_tags(
        lines, {"p"}
    )
    return is_link_heavy & (padded[:-2] | padded[2:] | ~is_prose)
