"""Main content extraction using text-to-tag ratios (Weninger, Hsu and Han, WWW 2010)."""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from gridsheaf.llm.kernels.arrays import bounds_from_lengths
from gridsheaf.llm.kernels.page_lines import HEADINGS, Element, Line, parse_lines
from gridsheaf.llm.kernels.text import rebatch_texts

_BATCH_BYTES = 2 << 20
_MAX_LINK_DENSITY = 0.8
# Score multiplier for the region under the page's headline.
_HEADLINE_WEIGHT = 8
# Maximum length of a byline or date line.
_SHORT_LINE_CHARS = 50
_BYLINE_TAGS = ("div", "footer", "header")


def extract_batches(
    batches: Iterable[pa.Array], sigma: float
) -> Iterator[pa.RecordBatch]:
    """Extract the main content of each HTML page into a ``text`` column."""
    for pages in rebatch_texts(batches, _BATCH_BYTES):
        texts = [main_text(html, sigma) for html in pages.to_pylist()]
        yield pa.record_batch({"text": pa.array(texts, pa.string())})


def main_text(html: str, sigma: float) -> str:
    """Return the main content lines of a page, joined by spaces."""
    lines, elements = parse_lines(html)
    n_chars = np.array([len(line.text) for line in lines], np.int64)
    n_unlinked = n_chars - [
        0 if line.block.tag in HEADINGS else line.n_linked for line in lines
    ]
    is_text = n_unlinked > (1 - _MAX_LINK_DENSITY) * n_chars
    is_text &= _non_boilerplate_mask(lines, elements, n_chars)
    if not is_text.any():
        return ""
    ratios = is_text * n_unlinked / [max(line.n_tags, 1) for line in lines]
    smoothed = smooth(np.log1p(ratios), sigma) * is_text
    dense_indices = np.flatnonzero(smoothed >= cluster_threshold(smoothed))
    is_content = _content_region(lines, dense_indices.tolist(), is_text) & is_text
    return " ".join(lines[index].text for index in np.flatnonzero(is_content))


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = int(3 * sigma) + 1
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weighted, weights = (np.convolve(x, kernel) for x in (values, np.ones(len(values))))
    return weighted[radius:-radius] / weights[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Split values into two clusters and return the minimum of the upper cluster.

    The split minimizes the squared error with the lower centroid fixed at zero. Fixing that
    centroid avoids splitting a page that consists entirely of content.
    """
    descending = np.sort(values)[::-1]
    explained = np.cumsum(descending) ** 2 / np.arange(1, len(values) + 1)
    return descending[np.argmax(explained)]


def _non_boilerplate_mask(
    lines: list[Line], elements: list[Element], n_chars: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines that the markup does not identify as boilerplate."""
    cum_chars = bounds_from_lengths(n_chars)
    is_heading = np.array([line.block.tag in HEADINGS for line in lines], bool)
    cum_headlines = bounds_from_lengths([line.block.tag == "h1" for line in lines])
    main_elements = [element for element in elements if element.tag == "main"]

    def range_sum(prefix_sums: np.ndarray, element: Element) -> int:
        return prefix_sums[element.end] - prefix_sums[element.first]

    def wraps_content(element: Element) -> bool:
        is_large = (
            element.tag == "article"
            or 2 * range_sum(cum_chars, element) > cum_chars[-1]
        )
        has_body = (
            element.end - element.first > 1 and range_sum(cum_headlines, element) > 0
        )
        return element.holds_main or (is_large and has_body)

    boilerplate = [e for e in elements if e.is_furniture and not wraps_content(e)]
    # Keep only the headings from an article's header.
    headers = {
        e
        for e in boilerplate
        if e.article and "header" in f"{e.tag} {e.style_class.lower()}"
    }
    is_candidate = ~_coverage_mask(
        [e for e in boilerplate if e not in headers], len(lines)
    )
    is_candidate &= is_heading | ~_coverage_mask(headers, len(lines))

    # If the markup explicitly identifies the content, treat everything else as boilerplate.
    cum_candidates = bounds_from_lengths(is_candidate)
    articles = [e for e in elements if e.article is e and range_sum(cum_candidates, e)]
    headline_articles = [e for e in articles if range_sum(cum_headlines, e)]
    content_elements = headline_articles or (
        articles if len(articles) == 1 else main_elements
    )
    is_content = is_candidate & _coverage_mask(content_elements, len(lines))
    return is_content if is_content.any() else is_candidate


def _coverage_mask(elements: Iterable[Element], n_lines: int) -> np.ndarray:
    depth_deltas = [0] * (n_lines + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.end] -= 1
    return np.cumsum(depth_deltas[:-1]) > 0


def _content_region(
    lines: list[Line], dense_indices: list[int], is_text: np.ndarray
) -> np.ndarray:
    """Expand text-dense lines to their containers and return a mask of the article's lines.

    This recovers headings and short paragraphs within the content and excludes dense text outside
    it. The lead (the first paragraph below the headline) is always treated as dense.
    """
    text_lines = np.flatnonzero(is_text).tolist()
    headline = next(
        (index for index in text_lines if lines[index].block.tag == "h1"), len(lines)
    )
    body_lines = (index for index in text_lines if index > headline)
    lead = next(
        (index for index in body_lines if len(lines[index].text) > _SHORT_LINE_CHARS),
        None,
    )
    dense_lines: dict[Element, list[int]] = defaultdict(list)
    for index in sorted({*dense_indices, lead} - {None}):
        dense_lines[_get_container(lines[index])].append(index)
    lead_container = None if lead is None else _get_container(lines[lead])
    containers = _best_sibling_group(lines, dense_lines, lead_container)
    if lead_container is not None:
        containers += _find_article_parts(lines, containers[0], headline, is_text)

    first = min(dense_lines[c][0] if c.parent is None else c.first for c in containers)
    last = max(
        dense_lines[c][-1] if c.parent is None else c.end - 1 for c in containers
    )
    while first > 0 and _continues_region(lines[first], lines[first - 1], HEADINGS):
        first -= 1
    while last + 1 < len(lines) and _continues_region(lines[last], lines[last + 1], ()):
        last += 1
    mask = np.zeros(len(lines), bool)
    mask[first : last + 1] = True
    if lead is not None and first <= lead <= last:
        mask[headline] = True
    return mask & ~_coverage_mask(
        _find_embedded_boilerplate(lines, first, last + 1, containers), len(lines)
    )


def _best_sibling_group(
    lines: list[Line],
    dense_lines: dict[Element, list[int]],
    lead_container: Element | None,
) -> list[Element]:
    """Group siblings by tag and class and return the group with the most dense text.

    If every sibling has a byline, as in a comment thread, only the largest counts toward the score.
    """
    sibling_groups: dict[tuple, list[Element]] = defaultdict(list)
    for container in dense_lines:
        sibling_groups[_kind(container)].append(container)

    def score_group(containers: list[Element]) -> int:
        sizes = [
            sum(len(lines[index].text) for index in dense_lines[c]) for c in containers
        ]
        size = (
            max(sizes) if all(_has_byline(c, lines) for c in containers) else sum(sizes)
        )
        return size * (_HEADLINE_WEIGHT if lead_container in containers else 1)

    return max(sibling_groups.values(), key=score_group)


def _find_article_parts(
    lines: list[Line], part: Element, headline: int, is_text: np.ndarray
) -> list[Element]:
    """Return the prose sections in the headline's container, such as the summary and body.

    The result is empty unless ``part`` also belongs to that container.
    """
    article = lines[headline].block.container

    def is_in_article(node: Element) -> bool:
        return node is article or (
            node.parent is not None and node.parent.container is article
        )

    if article.parent is None or not is_in_article(part):
        return []
    body_lines = (
        lines[index] for index in range(headline + 1, article.end) if is_text[index]
    )
    prose_lines = (line for line in body_lines if len(line.text) > _SHORT_LINE_CHARS)
    return [
        node
        for node in filter(
            is_in_article, dict.fromkeys(map(_get_container, prose_lines))
        )
        if node is article
        or (
            is_text[node.first : node.end].mean() > 0.5 and not _has_byline(node, lines)
        )
    ]


def _find_embedded_boilerplate(
    lines: list[Line], start: int, end: int, containers: list[Element]
) -> list[Element]:
    """Find unmarked ads and comment threads in an article made of paragraphs.

    An ad is a single line with a link, outside any paragraph. A comment thread is an element at
    the end of the article whose paragraphs all belong to posts with a byline.
    """
    paragraphs = [line.block for line in lines[start:end] if line.block.tag == "p"]
    posts = {
        p.container for p in paragraphs if _has_byline(p.container, lines)
    }.difference(containers)
    body = [paragraph for paragraph in paragraphs if paragraph.container not in posts]
    if not body:
        return []
    link_blocks = (line.block for line in lines[start : body[-1].end] if line.n_linked)
    ads = [e for e in link_blocks if e.tag == "div" and e.end - e.first == 1]
    threads = [
        e for e in {post.parent for post in posts} if e and e.first >= body[-1].end
    ]
    return threads + (ads if len(ads) < len(body) else [])


def _has_byline(container: Element, lines: list[Line]) -> bool:
    """Return whether an element starts with a short non-prose line, as user comments do."""
    first_line = lines[container.first]
    is_byline = (
        len(first_line.text) <= _SHORT_LINE_CHARS
        and first_line.block.tag in _BYLINE_TAGS
    )
    return is_byline and container.end - container.first > 1


def _get_container(line: Line) -> Element:
    """Return the line's enclosing article, falling back to its paragraph's container."""
    block = line.block
    is_paragraph = block.parent is not None and block.end - block.first == 1
    return block.article or (block.parent if is_paragraph else block).container


def _kind(container: Element) -> tuple:
    return container.parent, container.tag, container.style_class


def _continues_region(line: Line, neighbour: Line, headings: Iterable[str]) -> bool:
    """Return whether the line adjacent to a region is a sibling paragraph or heading."""
    is_sibling = neighbour.block.parent is line.block.parent
    return (
        is_sibling
        and neighbour.block.tag in ("p", *headings)
        and line.block.tag != "h1"
    )
