"""Main content extraction from web pages using per-line text-to-tag ratios.

The standard library's HTML parser streams each page into lines. The ratios are smoothed with a
Gaussian and split into two clusters, and the elements containing the high-ratio cluster are taken
as content. Text in links, or in elements marked up as navigation, adverts or comments, counts
towards the tags. Pages are processed independently, so no shuffle is needed.
"""

from functools import partial

from pyspark.sql import DataFrame

from gridsheaf.llm.frames import sanitize_text, with_kernel_columns
from gridsheaf.llm.kernels.tag_ratios import extract_batches


def extract_main_text(
    pages: DataFrame, html_column: str = "html", sigma: float = 1.5
) -> DataFrame:
    """Add or replace ``text`` with each page's content blocks, joined in order by a single space.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages produce empty text. Malformed markup is parsed on a best-effort basis,
    with no limit on page length or nesting depth. As in a browser, an unterminated tag or comment
    produces no text. All rows are preserved, including duplicates. Ties between equally weighted
    regions go to the first. Empty input produces an empty result.

    Args:
        sigma: standard deviation of the Gaussian, in lines.
    """
    if sigma <= 0:
        raise ValueError(f"sigma must be positive, not {sigma}")
    kernel = partial(extract_batches, sigma=sigma)
    return with_kernel_columns(pages, sanitize_text(html_column), kernel, "text string")
