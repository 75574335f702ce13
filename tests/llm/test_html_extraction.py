"""Tests for main text extraction from synthetic HTML pages in several layouts."""

import html
import re
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridsheaf.llm import extract_main_text, queries
from gridsheaf.llm.kernels.tag_ratios import cluster_threshold, main_text, smooth
from tests.llm.layouts import STYLES, RandomPage
from tests.llm.support import documents, prose
from tests.support.session import get_data_folder

TITLE = "A title"
FIRST = prose(1, 60)
SHORT = "So."
LAST = prose(2, 45)
ARTICLE = f"{TITLE} {FIRST} {SHORT} {LAST}"
BODY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SHORT}</p><p>{LAST}</p>"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n, 2)}</a>' for n in range(8))
    + "</ul>"
)
NOISE = prose(3, 12)
COMMENTS = "".join(
    f'<div class="k"><b>name</b><p>{prose(n, 40)}</p></div>' for n in range(5, 9)
)
LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}<footer>{NOISE}"
        f"</footer><article>{NOISE}</article></article><aside><p>{FIRST}</aside></main>{COMMENTS}"
    ),
    "named": (
        f'<div id="topMenu">{LINKS}</div><div class="cookie-notice"><p>{LAST}</p></div><div>{BODY}'
        f'<div class="ads">{NOISE}</div></div><div id="comments">{COMMENTS * 9}</div>'
    ),
    "unnamed": (
        f'<div class="a">{LINKS}</div><div class="b">{NOISE}</div><div class="c">{BODY}</div>'
        f'<div class="d">{COMMENTS}</div><div class="e">{LINKS}<p>{NOISE}</p></div>'
    ),
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>{LINKS}<tr><td><i>{NOISE}</i></table>",
    "breaks": f"<div>{LINKS}</div><div>{TITLE}<br>{FIRST}<br><br>{SHORT}<br/>{LAST}</div>{LINKS}",
    "bare": f"{LINKS}{BODY}{LINKS}<div>Imprint</div>",
    "wrapped": f'<form><div class="with-sidebar"><div>{BODY}</div><nav>{LINKS}</nav></div></form>',
    "interrupted": (
        f"<article><header><h1>{TITLE}</h1><p>by someone</p></header><p>{FIRST}<script>x='</p>'"
        f"</script></p><form><label>{NOISE}</label></form><p hidden>{NOISE}<p><b>{SHORT}<!-- no -->"
        f"<p>{LAST}{LINKS}</article>"
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<!DOCTYPE html><html><head><title>x</title></head><body>{LAYOUTS[layout]}"
    assert main_text(page, 1.5) == ARTICLE


@pytest.mark.parametrize("style", STYLES)
def test_extracts_articles_from_pages_with_summaries_ads_and_comments(style):
    pages = [RandomPage(seed, style) for seed in range(1_000, 1_200)]
    assert (
        sum(main_text(page.html, 1.5) == " ".join(page.blocks) for page in pages) >= 196
    )


def test_decodes_html_entities_and_preserves_words_across_inline_tags():
    page = (
        "<p> a&amp;b &#233;\n\t&lt;i&gt; un<b>bro</b>ken <a href=x>link</a> text </p>"
    )
    assert main_text(page, 1.5) == "a&b é <i> unbroken link text"


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ('<p>kept <a href="http://cut', "kept"),
        ("<p>kept</p", "kept"),
        ("<p>kept</p><!-- an open comment <p>draft</p>", "kept"),
        ("<!--><p>kept</p>", "kept"),
        ("<!-- note --!><p>kept</p>", "kept"),
        ("<p>1 < 2 <", "1 < 2 <"),
        ("<p>R&D &amp", "R&D &"),
    ],
)
def test_excludes_unterminated_markup(page, expected):
    assert main_text(page, 1.5) == expected


@pytest.mark.parametrize(
    "opening", ["<a ", '<a x=">" ', "<!--", "<!--x>", "</", "<?", "<!["]
)
def test_repeated_unterminated_markup_does_not_stall_extraction(opening):
    start_time = time.process_time()
    assert main_text("<p>kept</p>" + opening * 30_000, 1.5) == "kept"
    assert time.process_time() - start_time < 3


def test_smoothing_and_clustering():
    assert smooth(np.full(5, 3.0), 2) == pytest.approx(3)
    impulse_response = smooth(np.eye(21)[10], 1)
    assert impulse_response[11] / impulse_response[10] == pytest.approx(np.exp(-0.5))
    assert cluster_threshold(np.array([0, 1, 9, 8, 0.5, 10])) == 8
    assert cluster_threshold(np.array([7.0, 9, 8])) == 7


TAGS = "p div a li td tr article main nav h1 script svg b br form header".split()
MARKUP = [
    *(f"<{end}{tag}>" for tag in TAGS for end in ("", "/")),
    "<![x",
    "<!--",
    "&#",
    "<",
    "ab ",
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([*MARKUP, *["word "] * 9]), max_size=30))
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = main_text("".join(fragments), 1.5)
    assert text == " ".join(text.split())


def test_extracts_article_elements_from_sample_pages(spark):
    expected = {}
    for page in pq.read_table(f"{get_data_folder('sf0.1')}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page["page_id"]] = (page["url"], text, len(text))
    actual = queries.page_articles(spark, get_data_folder("sf0.1")).collect()
    assert {row[0]: tuple(row[1:]) for row in actual} == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    cases = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav><footer>{NOISE}</footer>": "",
        "no markup": "no markup",
        "<div>" * 20_000 + "deep": "deep",
        f"<p>{FIRST}" * 3_000: " ".join([FIRST] * 3_000),
        f"a&#{'9' * 5_000};": "a\ufffd",
    }
    pages_df = documents(spark, [(None, page) for page in cases] * 2).selectExpr(
        "*", "text AS html"
    )
    actual = extract_main_text(pages_df).select("html", "text").collect()
    assert len(actual) == 2 * len(cases) and dict(actual) == cases
    assert extract_main_text(pages_df.limit(0)).collect() == []
