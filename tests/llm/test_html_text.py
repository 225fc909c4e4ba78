import numpy as np
import pytest

from keyfold.llm.html_text import cluster_threshold, extract_pages, gaussian_smooth
from keyfold.runtime import create_local_df
from tests.llm.helpers import collect_by_id, generate_text, with_clashing_columns

# All pages here are synthetic test data.
FIRST, SECOND, ASIDE = (
    " ".join(generate_text(seed, num_words).split())
    for seed, num_words in ((1, 80), (2, 60), (3, 25))
)
ARTICLE_HTML = (
    f"<h1>A title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p><p>The end.</p>"
)
ARTICLE_TEXT = f"A title\n{FIRST}\nYes.\n{SECOND}\nThe end."
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
CASES = {
    "null": (None, ""),
    "empty": ("", ""),
    "bare text": ("just  words", "just words"),
    "only furniture": (
        f'<nav>{LINKS}</nav><div class="ad">{ASIDE}</div><article></article><footer>Bye</footer>',
        "",
    ),
    "marked furniture": (
        f'<title>T</title><style>p{{}}</style><script>var t="</p>";</script><header><h1>Site</h1></header>'
        f'<div id="cookieNotice">{ASIDE}</div><!-- x --><article>{ARTICLE_HTML}<div class="share-bar">Share this</div>'
        f'<section class="comments"><article><p>{FIRST}</p></article></section></article><aside>{FIRST}</aside>'
        f"<form><label>Mail</label><input><button>Go</button></form><footer>{ASIDE}</footer>",
        ARTICLE_TEXT,
    ),
    "nothing marked": (
        f"<body><div>{LINKS}</div><div>{ARTICLE_HTML}</div><div>{LINKS}<p>{ASIDE}</p></div><div>&copy; 2024 Site</div></body>",
        ARTICLE_TEXT,
    ),
    "flat page": (
        f"<body>{LINKS}{ARTICLE_HTML}{LINKS}<div>&copy; 2024 Site</div></body>",
        ARTICLE_TEXT,
    ),
    "layout table": (
        f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td><i>&copy; Site</i></table>",
        ARTICLE_TEXT,
    ),
    "title above its container": (
        f"{LINKS}<h1>A title</h1><div><p>{FIRST}</p></div>",
        f"A title\n{FIRST}",
    ),
    "sections": (
        f"<main><section><p>{FIRST}</p></section><section><h2>Two</h2><p>Short.</p></section></main><div>{ASIDE}</div>",
        f"{FIRST}\nTwo\nShort.",
    ),
    "short article beside a long promotion": (
        f"<div>{ASIDE}</div><article><h1>Hi</h1><p>Only a few words are here.</p></article>",
        "Hi\nOnly a few words are here.",
    ),
    "wrappers with misleading names": (
        f'<body class="sidebar"><form><div class="has-sidebar"><article>{ARTICLE_HTML}</article></div></form>',
        ARTICLE_TEXT,
    ),
    "article named after its topics": (
        f'<article class="post tag-social comments-open">{ARTICLE_HTML}<div class="share-bar">Share this</div></article>'
        f'<div class="comment-list"><p>{FIRST}</p><p>{FIRST}</p><p>{SECOND}</p></div>',
        ARTICLE_TEXT,
    ),
    "wrapper named after its sidebar": (
        f'<div class="menu-closed"><div class="content-sidebar-wrap"><div>{ARTICLE_HTML}</div>'
        f'<div class="sidebar"><p>{FIRST}</p></div></div></div><div>&copy; 2024 Site</div>',
        ARTICLE_TEXT,
    ),
    "page inside a form": (
        f"<form><div>{LINKS}</div><div>{ARTICLE_HTML}</div></form>",
        ARTICLE_TEXT,
    ),
    "titled notice without an article": (
        f'<div class="cookie-banner"><h1>Cookies</h1><p>{FIRST}</p></div>',
        "",
    ),
    "titled sidebar beside a short article": (
        f'<div class="left-sidebar"><h1>About</h1><p>{FIRST}</p></div><div><h1>Hi</h1><p>Only a few words.</p></div>',
        "Hi\nOnly a few words.",
    ),
    "comments without an article": (
        f'<div id="comments"><article class="comment-body">{FIRST}</article></div>',
        "",
    ),
    "unmarked comments nested in the article": (
        f"<article>{ARTICLE_HTML}<section><article><p>{ASIDE}</p></article></section></article>",
        ARTICLE_TEXT,
    ),
    "article nested in an empty one": (
        f"<article><article>{ARTICLE_HTML}</article></article>",
        ARTICLE_TEXT,
    ),
    "unmarked menus inside the article": (
        f'<article><div><a href="/">Home</a> &gt; <a href="/news">News</a></div>{ARTICLE_HTML}{LINKS}</article>',
        ARTICLE_TEXT,
    ),
    "links that belong to the article": (
        f'<article><h1><a href="/1">A title</a></h1><p>{FIRST}</p><p><a href="/2">The source</a></p>'
        '<p>See <a class="related-link" href="/3">this</a> too.</p></article>',
        f"A title\n{FIRST}\nThe source\nSee this too.",
    ),
    "heading anchors and highlighted code": (
        f'<article><h2 id="related-work">Related work</h2><p>{FIRST}</p>'
        '<pre><code>x = 1 <span class="comment"># one</span></code></pre></article>',
        f"Related work\n{FIRST}\nx = 1 # one",
    ),
    "header of a post without an article tag": (
        '<div class="site-header"><h1>Site</h1></div><div class="entry-header"><h1>A title</h1><div>By someone</div>'
        f'</div><div class="entry-content"><p>{FIRST}</p></div>',
        f"A title\n{FIRST}",
    ),
    "article header": (
        f"<article><header><h1>A title</h1><div>By someone</div></header><p>{FIRST}</p></article>",
        f"A title\n{FIRST}",
    ),
    "inline markup and references": (
        '<article><p> un<b>bro</b>ken\n\t <a href="/">link</a> &amp;&#233;&lt;p&gt;<span hidden>x<span>y</span>z</span>'
        "<p><b>open<br><p>next</span></div><ul><li>one<li>two</ul></article>",
        "unbroken link &é<p>\nopen\nnext\none\ntwo",
    ),
    "unknown declaration": (
        f"<![if x]><![bogus <p>x</p><article>{ARTICLE_HTML}",
        ARTICLE_TEXT,
    ),
    "deep nesting": ("<div>" * 20_000 + ARTICLE_HTML, ARTICLE_TEXT),
    "very long": (
        f"<article>{f'<p>{FIRST}</p>' * 3000}</article>",
        "\n".join([FIRST] * 3000),
    ),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(name, html, "old") for name, (html, _) in CASES.items()]
    pages = create_local_df(spark, rows, "url string, html string, text string")
    return collect_by_id(extract_pages(with_clashing_columns(pages)), "text", "url")


@pytest.mark.parametrize("case", CASES)
def test_extracts_article_text_without_boilerplate(extracted, case):
    assert extracted[case] == CASES[case][1]


def test_smoothing_assigns_short_line_between_long_lines_to_high_cluster():
    ratios = gaussian_smooth(
        np.array([0, 0, 0, 0, 5, 5, 1, 5, 5, 0, 0, 0, 1, 0, 0.0]), 1.0
    )
    assert list(np.flatnonzero(ratios >= cluster_threshold(ratios))) == [4, 5, 6, 7, 8]


def test_handles_duplicate_rows_and_empty_table(spark):
    for count in (0, 2):
        pages = create_local_df(spark, [("<p>a</p>",)] * count, "html string")
        assert [row.text for row in extract_pages(pages).collect()] == ["a"] * count
