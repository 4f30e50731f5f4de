"""Tests for main text extraction from HTML. All pages defined here are synthetic."""

import html
import re

import pytest
from pyspark.sql import functions as F

from scentlake.llm import queries
from scentlake.llm.blocks import extract_blocks
from scentlake.llm.main_text import main_text
from tests.support import evaluate, read_input_rows, values

PROSE = " ".join(
    [
        "It was the first of the long days in which the bees came to the hill, and we were glad."
    ]
    * 3
)
OTHER_PROSE = PROSE.replace("bees", "wasps")
NAV_LINKS_HTML = "<div><a href=/>Home</a> | <a href=/all>All our pages</a></div>"

PAGES = {
    "short blocks follow their neighbours": (
        f"{NAV_LINKS_HTML}<div>Since 1999</div>{NAV_LINKS_HTML}<h2>Bees</h2><div><p>{PROSE}<p>Yes.<p>{OTHER_PROSE}<p>The end.</div>"
        f"<div>Printed in Atlantis</div>{NAV_LINKS_HTML}",
        f"Bees\n{PROSE}\nYes.\n{OTHER_PROSE}\nThe end.",
    ),
    "a long list of keywords is not prose": (
        f"<div>{'cheap pills casino ' * 20}</div>{NAV_LINKS_HTML}<p>{PROSE}",
        PROSE,
    ),
    "prose of links is a menu": (
        f"<p>{PROSE}<div><a href=/next>{OTHER_PROSE}</a></div>",
        PROSE,
    ),
    "furniture goes however well it reads": (
        f"<header>{OTHER_PROSE}</header><div id=cookieBar>{OTHER_PROSE}</div><div class='page has-sidebar'><p>{PROSE}</p></div>"
        f"<aside>{OTHER_PROSE}</aside><form>{OTHER_PROSE}<input></form>"
        f"<section class=user-comments><article>{OTHER_PROSE}</article></section>",
        PROSE,
    ),
    "a marked article is kept around its adverts": (
        f"<div>{OTHER_PROSE}</div><article><header><h1><a href=/>Hi</a></h1></header><p>a | b<div class=ad-slot>Buy</div>"
        f"<ul><li>one<li>see <a href=/x>two</a></ul>{NAV_LINKS_HTML}</article><p>Bye",
        "Hi\na | b\none\nsee two",
    ),
    "references, white space and inline markup": (
        "<main><p title='a > b'>x &lt;b&gt;&nbsp;&amp;amp;\n\t y<b>z</b>&#233; 1 < 2<br>on<br> <br>next",
        "x <b> &amp; yzé 1 < 2 on\nnext",
    ),
    "what a browser does not show": (
        '<title>T</title><style>p{}</style><SCRIPT>a="</p><p>no"</SCRIPT><!-- <p>no --><svg/><p>shown'
        '<span style="display: none">no</span><button>no</button><p hidden>no',
        "shown",
    ),
    "a form around the whole page": (
        f"<form><h1>Bees</h1><p>{PROSE}<aside>{OTHER_PROSE}</aside></form>",
        f"Bees\n{PROSE}",
    ),
    "a wrapper named after its sidebar": (
        f"<div class=content-sidebar-wrap><article><h1>Bees</h1><p>They came.<p>They left.</article>"
        f"<aside><h1>Wasps</h1><p>{OTHER_PROSE}</aside></div><p>Bye",
        "Bees\nThey came.\nThey left.",
    ),
    "a header with a headline and prose wraps nothing": (
        f"<header><h1>Our site</h1><p>{OTHER_PROSE}</header><div><h2>Bees</h2><p>{PROSE}</div>",
        f"Bees\n{PROSE}",
    ),
    "anchors and highlighted code are not furniture": (
        f"<article><h2 id=social-life>Social life</h2><p>{PROSE}<h2><span id=Navigation>Navigation</span></h2>"
        "<pre><code>fly() <span class='token comment'># by the sun</span></code></pre></article>",
        f"Social life\n{PROSE}\nNavigation\nfly() # by the sun",
    ),
    "a copyright notice in a table layout": (
        f"<table><tr><td>{NAV_LINKS_HTML}<td><h1>Bees</h1>{PROSE}<tr><td>&copy; 1999 The Hill</table>",
        f"Bees\n{PROSE}",
    ),
    "an article may speak of copyright and comments": (
        f"<article><p>© is a sign.<h2>Comments</h2><p>{PROSE}</article>",
        f"© is a sign.\nComments\n{PROSE}",
    ),
    "reader comments that only a heading announces": (
        f"<div><h1>Bees</h1><p>{PROSE}</div><div><h3>2 Comments</h3><h4>Kim</h4><p>{OTHER_PROSE}<h4>Lee</h4><p>{OTHER_PROSE}</div>",
        f"Bees\n{PROSE}",
    ),
    "comments end at the next heading of their rank": (
        f"<p>{PROSE}<h2>Comments (1)</h2><p>{OTHER_PROSE}<h2>Later</h2><p>{PROSE}",
        f"{PROSE}\nLater\n{PROSE}",
    ),
    "only furniture": (f"<nav>{PROSE}</nav>{NAV_LINKS_HTML}", ""),
    "plain text": ("just words", "just words"),
    "empty": ("", ""),
    "null": (None, ""),
    "very long": ("<article>" + f"<p>{PROSE}" * 10_000, "\n".join([PROSE] * 10_000)),
}


@pytest.fixture(scope="module")
def extracted(spark):
    return dict(
        zip(PAGES, evaluate(spark, main_text, [page for page, _ in PAGES.values()]))
    )


@pytest.mark.parametrize("case", PAGES)
def test_extracts_expected_main_text(extracted, case):
    assert extracted[case] == PAGES[case][1]


@pytest.mark.parametrize(
    "fragment",
    ["<div>", "<b></i>", "<a x='", "<!--", "<", "<script>", "<p a=b ", "&#1", "9"],
)
def test_parses_malformed_html(fragment):
    assert extract_blocks("start &#" + fragment * 60_000)[0].text.startswith("start")


def test_empty_input_returns_no_rows(spark):
    assert (
        spark.createDataFrame([], "html string")
        .select(main_text(F.col("html")))
        .collect()
        == []
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_input_rows(sample_dir, "pages"):
        parts = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", part)).split())
                    for part in parts
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert values(
        queries.page_texts(spark, sample_dir), "page_id", "url", "text", "n_chars"
    ) == sorted(expected)
