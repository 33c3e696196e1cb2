"""Main text of small pages written for the test."""

from __future__ import annotations

import time

import pytest

from countrypanel.llm.pages import extract, main_text

LONG = "This paragraph tells enough of the story to count as text, with commas, and more of it follows here."


@pytest.mark.parametrize("html, text", [
    ("", ""), ("plain  words", "plain words"), ("<p>a<p>b", "a\nb"), ("<p>x &amp; y&nbsp;&lt;z&gt; &#233;</p>", "x & y <z> é"),
    (f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy now</div>"
     f"<article><h1>Head</h1><p><b>Bold<br>line<p>{LONG}</p><script>var a='</p>'</script><div id=comments><p>{LONG}</p></div>"
     f"<p>End<!-- no --> here</p></article><aside>{LONG}</aside><footer>&copy; x</footer></body></html>",
     f"Head\nBold line\n{LONG}\nEnd here"),
    (f"<body><div class='cookie-notice'><p>{LONG}</p></div><div><div><a href=a>one</a> <a href=b>two</a></div><div><p>{LONG}</p>"
     f"<ul><li>First<li>Second</ul><p>{LONG}</p></div></div><form><p>{LONG}</p></form></body>",
     f"{LONG}\nFirst\nSecond\n{LONG}"),
])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("start, end", [
    ("<article class='post category-social'>", "</article>"), ("<div class='content has-sidebar'>", "</div>"),
    ("<form id=aspnet><div class='page no-ads'><article>", "</article></div></form>"), ("<div class='widget'><main>", "</main></div>")])
def test_marked_wrappers_keep_the_article(start, end):
    nav, ad = "<nav><a href=a>Home</a></nav>", "<div class='ad'>Buy now</div>"
    assert main_text(f"<body>{nav}{start}{ad}<p>{LONG}</p><p>{LONG}</p>{end}<footer>x</footer></body>") == f"{LONG}\n{LONG}"


def test_the_article_may_be_less_than_half_of_the_text():
    others = "".join(f"<div class='comment'><p>{LONG}</p></div>" for _ in range(5))
    assert main_text(f"<body><article class='post social'><p>{LONG}</p></article>{others}<aside><article>{LONG * 2}</article></aside></body>") == LONG


def test_deep_and_broken_markup_ends():
    assert main_text("<div>" * 5000 + "x" + "</div>" * 10) == "x"
    main_text("<a href=\"" * 2000 + "<<<>>>" + "<p" * 2000)


@pytest.mark.parametrize("part", ["<div></b>", "<a ", "<a<a", "<p><li><h1>", "<title>", "<a 'b>c'", "<b>", "<header>", "<!--", "</p ", "<ul><td><p>", "<a \"b>c\" '"])
def test_long_broken_pages_take_seconds(part):
    start = time.process_time()
    for end in ("", "'", '"', "'>"):
        main_text(part * (1_000_000 // len(part)) + end)
    assert time.process_time() - start < 60


def test_rows(spark):
    pages = spark.createDataFrame([(1, None, "u"), (2, "<p>a b</p>", None), (2, "<p>a b</p>", None)], "page_id long, html string, main string")
    rows = extract(pages, ["page_id", "main"], name="found").collect()
    assert [r["found"]["text"] for r in rows] == ["", "a b", "a b"]
    assert extract(pages.limit(0), ["page_id"]).count() == 0
