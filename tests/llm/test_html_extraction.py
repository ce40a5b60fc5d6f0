"""Test main-text extraction on synthetic HTML pages with various layouts."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.html_extraction import cluster_threshold, main_text, smooth
from quotemill.llm.queries import page_texts
from tests.llm.support import query
from tests.support import assert_rows

FIRST_PARAGRAPH = (
    "Pears were dear this week, as late frost had thinned the crop in most of the northern orchards. "
    * 3
    + "So."
)
SECOND_PARAGRAPH = (
    "Traders expect prices to ease once the southern harvest reaches the wholesale markets in May. "
    * 3
    + "Yes."
)
BODY_HTML = f"<h1>Pears</h1><p>{FIRST_PARAGRAPH}</p><p>Oh.</p><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
LEAD = f"<p>{FIRST_PARAGRAPH}</p><p>Oh.</p>"
REST = f"<p>{SECOND_PARAGRAPH}</p><p>End.</p>"
ARTICLE_TEXT = f"Pears {FIRST_PARAGRAPH} Oh. {SECOND_PARAGRAPH} End."
LINKS_HTML = "<ul>" + '<li><a href="/x">Another story</a></li>' * 6 + "</ul>"
COMMENT_TEXT = (
    "I have never read such nonsense about fruit, and I will say so at some length. "
    * 12
)

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{LINKS_HTML}</nav><article>{BODY_HTML}</article><aside>{COMMENT_TEXT}</aside><footer>Us",
    "named": f'<div id="topMenu">Home</div><div class="post has-sidebar">{BODY_HTML}</div><div id="comments">{COMMENT_TEXT}</div>',
    "anonymous": f"<div>{LINKS_HTML}</div><div>Buy now</div><div>{BODY_HTML}</div><div>{LINKS_HTML}<p>About</p></div><div>2024</div>",
    "flat": f"<div>Site</div>{BODY_HTML}<div>2024</div>",
    "outshouted": f'<div class="a">{BODY_HTML}</div><div class="b"><p>{COMMENT_TEXT}</p></div>',
    "table": f"<table><tr><td>{LINKS_HTML}<td>{BODY_HTML}<td>Weather: fine</table>",
    "inside": f'<article>{BODY_HTML}<div class="ad">Buy</div>{LINKS_HTML}<form>Mail <input></form><ol class="comments">{COMMENT_TEXT}',
    "split": f"<h1>Pears</h1><div><p>{FIRST_PARAGRAPH}</p><p>Oh.</p></div><div>{LINKS_HTML}</div><div><p>{SECOND_PARAGRAPH}</p><p>End.</p></div>",
    "unlike": f'<div><h1>Pears</h1><div class="lead">{LEAD}</div><div class="body">{REST}</div></div>{LINKS_HTML}',
    "nested": f"<h1>Pears</h1><section><div>{LEAD}</div></section><section><div>{REST}</div></section><div>2024</div>",
    "bounded": f'<div><h1>Pears</h1><div class="a">{LEAD}</div><section>{REST}</section></div><div>{COMMENT_TEXT[:250]}</div>',
    "led": f'<div class="lead"><h1>Pears</h1>{LEAD}</div><div class="body">{REST}</div><div>2024</div>',
    "divs": f"<div>{LINKS_HTML}</div><div>{BODY_HTML.replace('p>', 'div>')}</div><div>{LINKS_HTML}</div><div>2024</div>",
    "titled": f"<main><article><header><h1>Pears</h1><p>By me</p></header>{BODY_HTML[14:]}</article><p>More</p></main>",
    "wrapped": f'<form id="page"><div class="sidebar-layout"><nav>{LINKS_HTML}</nav><main>{BODY_HTML}</main></div></form>',
    "unseen": f"<title>{COMMENT_TEXT}</title><script>'</p>{COMMENT_TEXT}'</script><!--{COMMENT_TEXT}--><div>{BODY_HTML}<p hidden>{COMMENT_TEXT}</p></div>",
}
TAGS = re.findall("<[^>]*>", "".join(LAYOUTS.values()))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert (
        main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize("layout", ["unlike", "nested"])
def test_extracts_split_article_without_title(layout):
    assert main_text(
        LAYOUTS[layout].replace("<h1>Pears</h1>", "")
    ) == ARTICLE_TEXT.removeprefix("Pears ")


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("<nav>Home</nav>", ""),
        ("bare text", "bare text"),
        ("<p> a&amp;b\n\t&lt;c&gt;&#233;&#x1F600; </p>", "a&b <c>é😀"),
        (
            "<p>in<b>line</b> <a href=x>link</a> stays here<br>broken<p>open",
            "inline link stays here broken open",
        ),
        ("<![bogus]><p>after</p></div></p>", "after"),
    ],
)
def test_small_pages(page, text):
    assert main_text(page) == text


def test_long_deeply_nested_page_is_not_truncated():
    assert main_text("<div>" * 20_000 + "<p><b>word<br>" * 20_000) == " ".join(
        ["word"] * 20_000
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([*TAGS, "x", " ", "<", "&#", "<!", "<![", "<?"])))
def test_handles_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_smoothing_and_clustering():
    assert smooth(np.full(4, 3.0), sigma=2) == pytest.approx([3] * 4)
    assert smooth(np.eye(21)[10], sigma=1)[9:12] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert cluster_threshold(np.array([1.0, 40, 2, 55, 3, 0])) == 40


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in query(sample_dir, "FROM pages"):
        article = re.sub(
            "<[^>]*>", " ", re.search("<article>.*</article>", page, re.DOTALL)[0]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(page_texts(spark, sample_dir), expected)
