"""Tests for main-text extraction on synthetic pages, with and without semantic markup."""

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stitchcast.llm import queries
from stitchcast.llm.html_text import (
    extract_main_text,
    gaussian_smooth,
    extract_page_text,
    upper_cluster_mask,
)
from tests.llm.corpus import collect_multiset, table, words

ARTICLE_BLOCKS = [
    "A title",
    " ".join(words(60, 1)),
    "Yes.",
    " ".join(words(45, 2)),
    "The end.",
]
ARTICLE_HTML = "<h1>{}</h1><p>{}<p>{}</p><p>{}</p><p>{}</p>".format(*ARTICLE_BLOCKS)
NAV_LINKS_HTML = "".join(f'<li><a href="/{word}">{word}</a>' for word in words(8, 3))
OTHER_TEXT = " ".join(words(150, 4))
HTML_FRAGMENTS = (
    "<p> </p> <li> <td> <div> </div> <a <![ <!-- <? &# x > <h1> <br>".split()
)

LAYOUTS = {
    "semantic": f"""<title>x</title><header><h1>Site</h1></header><nav><ul>{NAV_LINKS_HTML}</ul></nav>
        <main><article>{ARTICLE_HTML}<aside>{OTHER_TEXT}</aside></article></main><footer>{OTHER_TEXT}</footer>""",
    "named": f"""<div id="cookieNotice">{OTHER_TEXT}</div><div>{ARTICLE_HTML}<div class="ad top">Buy</div></div>
        <section class="comments"><article><p>{OTHER_TEXT}</p></article></section>
        <form>{OTHER_TEXT}</form>""",
    "nameless": f"""<div><ul>{NAV_LINKS_HTML}</ul></div><div>Sale now on</div><div>{ARTICLE_HTML}</div>
        <div><div>About us</div><div>All rights reserved</div></div>""",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>Contact us</table>",
    "wrapped": f'<form><div class="has-sidebar">{ARTICLE_HTML}<div id="sidebar">More</div></div></form>',
    "bare": f"<script>var a = '</p>{OTHER_TEXT}'</script>{ARTICLE_HTML}<div hidden>{OTHER_TEXT}</div><div>Top</div>",
    "title apart": "<div><h1>{}</h1><div><p>{}<p>{}<p>{}<p>{}</div></div>".format(
        *ARTICLE_BLOCKS
    ),
    "parts": """<div class="post-header"><h1>{}</h1></div><div class=a><p>{}</div><div>Sale</div>
        <div class=a><p>{}</div><div class=a><p>{}</div><div class=a><p>{}</div>""".format(
        *ARTICLE_BLOCKS
    ),
    "breaks": "<table><td>Home<td>{}<br><br>{}<br> <br/>{}<br><br>{}<br><br>{}".format(
        *ARTICLE_BLOCKS
    ),
    "tagged": f'<article class="tag-social">{ARTICLE_HTML}</article><div id="post-comments">{OTHER_TEXT}</div>',
    "divs": "<div><div>{}</div><div>{}</div><div>{}</div><div>{}</div>{}</div>Top".format(
        *ARTICLE_BLOCKS
    ),
    "outweighed": f"<article>{ARTICLE_HTML}</article><div>{f'<p>{OTHER_TEXT}' * 9}</div>",
    "reader articles": f"<article>{ARTICLE_HTML}</article><div><article><p>{OTHER_TEXT}</article></div>",
    "announced": f"<div>{ARTICLE_HTML}</div><div><h2>Kommentare</h2><h3>Ada</h3><p>{OTHER_TEXT}</div>",
    "counted": f"<article>{ARTICLE_HTML}<h3>2 comments</h3><ol><li>{OTHER_TEXT}<li>{OTHER_TEXT}</ol></article>",
    "labelled": f'<div>{ARTICLE_HTML}<p itemprop="comment">{OTHER_TEXT}<p aria-label="Advert">{OTHER_TEXT}</div>',
    "much discussed": f'<div class="post tag-social">{ARTICLE_HTML}</div><div id="comments">{OTHER_TEXT}</div>',
    "long footer": f"<form><main>{ARTICLE_HTML}</main></form><footer>{OTHER_TEXT}</footer>",
    "long sidebar": f'<div class="has-sidebar"><article>{ARTICLE_HTML}</article></div><aside>{OTHER_TEXT}',
    "open link": f'<a href="/">Home<a href="/news">News</a><article>{ARTICLE_HTML}</article>',
    "adverts": f'<article>{ARTICLE_HTML}<div class="advertising">Buy</div><noframes>No</noframes>',
    "teaser": f'<div>{ARTICLE_HTML}</div><article><h1><a href="/next">Next</a></h1><p>Soon</article>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n") == ARTICLE_BLOCKS


def test_keeps_article_section_titled_comments():
    for tag in ("article", "div"):
        page = f"<{tag}>{ARTICLE_HTML}<h2>Comments</h2><p>{OTHER_TEXT}</{tag}>"
        assert extract_page_text(page).split("\n") == [
            *ARTICLE_BLOCKS,
            "Comments",
            OTHER_TEXT,
        ]


def test_keeps_article_text_after_reader_comments():
    page = f"<article>{ARTICLE_HTML}<h2>Comments (1)</h2><p>First!<h2>Update</h2><p>{OTHER_TEXT}</article>"
    assert extract_page_text(page).split("\n") == [
        *ARTICLE_BLOCKS,
        "Update",
        OTHER_TEXT,
    ]


def test_prefers_short_article_over_longer_surrounding_text():
    page = f"<article><h1>Closed</h1><p>Back soon.</article><div><p>{OTHER_TEXT}</div>"
    assert extract_page_text(page) == "Closed\nBack soon."


def test_boilerplate_only_page_returns_empty_text():
    page = f'<div id="header"><h1>Site</h1><p>Since 1990</div><div id="footer">{OTHER_TEXT}</div>'
    assert extract_page_text(page) == ""


def test_anchors_and_highlighted_code_are_not_treated_as_boilerplate():
    page = f"""<article>{ARTICLE_HTML}<h2 id="social-history">Social history</h2>
        <pre><code>x = 1 <span class="token comment"># one</span></code></pre></article>"""
    assert extract_page_text(page).split("\n") == [
        *ARTICLE_BLOCKS,
        "Social history",
        "x = 1 # one",
    ]


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<p> a&amp;b\n\t&lt;i&gt;&nbsp;<b>&#233;</b>t<a href=x>&#xE9;</a><br>c </p>"
    assert extract_page_text(page) == "a&b <i> été c"


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.array([0, 0, 1.0, 0]), 1) == pytest.approx(
        [0.054, 0.242, 0.399, 0.242], abs=1e-3
    )
    assert upper_cluster_mask(np.array([1, 9, 2, 8.0])).tolist() == [
        False,
        True,
        False,
        True,
    ]
    assert (
        upper_cluster_mask(np.array([5.0, 5.0])).all()
        and not upper_cluster_mask(np.zeros(3)).any()
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert "\n\n" not in extract_page_text("".join(fragments))


def test_edge_case_pages(spark):
    long_text = " ".join(words(300_000))
    pages = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{OTHER_TEXT}</nav><article></article>", ""),
        (None, "plain text", "plain text"),
        (5, "<div>" * 50_000 + long_text, long_text),
        *[(6, f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;", "� A")] * 2,
    ]
    schema = "page_id BIGINT, url STRING, html STRING, text INT"
    df = spark.createDataFrame(
        [(page_id, None, page, 0) for page_id, page, _ in pages], schema
    )
    assert collect_multiset(extract_main_text(df)) == Counter(
        (page_id, None, text) for page_id, _, text in pages
    )
    assert extract_main_text(df.limit(0)).collect() == []


def test_query_extracts_article_from_every_sample_page(spark, data_dir):
    expected = Counter()
    for page in table(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert collect_multiset(queries.page_texts(spark, data_dir)) == expected
