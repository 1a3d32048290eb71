"""Main text of made-up pages whose markup names little or misleads."""

from __future__ import annotations

import pytest

from skein.llm.html_text import extract_pages, text_blocks

PAGES = "page_id long, url string, html string"
# Each with a number for {0}; the article is a title and a text, {0} in both.
LAYOUTS = {
    "unnamed furniture around an article": '<body><div class="top">Site name</div><article><h1>Title {0}</h1><p>Text {0}.</p></article><p>© 2024 Site</p></body>',
    "neutral class names": '<body><div class="a1">Site name and a long slogan that every page repeats</div><div class="b2"><h1>Title {0}</h1><div class="c3"><p>Text {0}.</p></div></div><div class="d4">© 2024</div></body>',
    "names that only sound like side matter": '<body><article><section class="social-history"><h2>Title {0}</h2></section><div class="search-results"><p>Text {0}.</p></div></article></body>',
    "named side matter inside the article": '<body><article><h1>Title {0}</h1><div class="shareButtons">Share {0}</div><p>Text {0}.</p><div id="comment-list"><p>I like number {0}!</p></div></article></body>',
    "a stray quote in a tag": "<body><article><h1>Title {0}</h1><div class=x'><p title=\"a > b\">Text {0}.</p></div></article></body>",
    "a header in the main part": "<body><header>Site</header><main><header><h1>Title {0}</h1></header><p>Text {0}.</p></main><footer>End</footer></body>",
}


@pytest.fixture(scope="module")
def found(spark):
    """Texts by layout and number; each layout is a host of its own with three pages."""
    rows = [(10 * i + n, f"https://host{i}.example/{n}", page.replace("{0}", str(n))) for i, page in enumerate(LAYOUTS.values()) for n in range(3)]
    clashing = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], f"{PAGES}, path string, host string, furniture string")
    result = extract_pages(clashing)
    assert result.columns == ["page_id", "url", "html", "path", "host", "furniture", "text"]
    return {r.page_id: r.text for r in result.where("path = 'a' and host = 'b' and furniture = 'c'").collect()}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_the_article_and_nothing_else(found, layout):
    i = list(LAYOUTS).index(layout)
    assert [found[10 * i + n] for n in range(3)] == [f"Title {n}\nText {n}." for n in range(3)]


def test_two_templates_on_one_host(spark):
    """Only the whole body holds the text of both kinds of page, so each page looks further inside."""
    kinds = ['<body><div class="top">Site</div><div class="story"><h1>Title {0}</h1><p>Text {0}.</p></div></body>', '<body><div class="top">Site</div><div class="entry"><h1>Title {0}</h1><p>Text {0}.</p></div></body>']
    pages = spark.createDataFrame([(n, "http://a.example", kinds[n % 2].replace("{0}", str(n))) for n in range(6)], PAGES)
    assert {r.page_id: r.text for r in extract_pages(pages).collect()} == {n: f"Title {n}\nText {n}." for n in range(6)}


def test_equal_pages_keep_their_text(spark):
    pages = spark.createDataFrame([(1, "http://a.example", "<div><p>Only text.</p></div>")] * 4 + [(2, None, "<p>No host.</p>"), (3, "http://b.example", None)], PAGES)
    assert sorted(r.text for r in extract_pages(pages).collect()) == ["", "No host."] + ["Only text."] * 4


def test_long_broken_markup_is_read_in_linear_time():
    blocks = text_blocks("<p>start</p>" + "<a b='" * 20_000)
    assert blocks[0][3] == "start"
