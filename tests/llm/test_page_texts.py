"""Main text of made-up pages in common layouts."""
import pytest

from molar.llm.html_text import extract, main_text

LONG = "A sentence of the article that goes on for quite a while, with commas. " * 2
BODY = f"<h2>Title</h2><p>{LONG}</p><p>Short.</p><ul><li>one</li><li>two</li></ul><p>{LONG}</p><p>The end.</p>"
WHOLE = "\n".join(["Title", LONG.strip(), "Short.", "one", "two", LONG.strip(), "The end."])
MENU = "<div>" + "".join(f"<p><a href='/{i}'>Some other page of this site {i}</a></p>" for i in range(9)) + "</div>"
TEASERS = "".join(f"<article><h3><a href='/{i}'>Story {i}</a></h3><p>Read what happened there.</p></article>" for i in range(4))


@pytest.mark.parametrize("page", [
    f"<article>{BODY}</article>",
    f"{MENU}<div>{BODY}</div>{MENU}",
    f"<div class='content-sidebar-wrap'><article>{BODY}</article></div>",
    f"<div class='no-sidebar'><div class='post category-social'>{BODY}</div></div>",
    f"<div class='sidebar'><p>Aside</p><main>{BODY}</main></div>",
    f"<div>{BODY}</div><div>{TEASERS}</div>",
    f"<body>{BODY}<div class='comments-area'><article><p>{LONG * 9}</p></article></div></body>",
    f"<nav>{LONG}</nav><aside>{LONG}</aside><div class='site-footer'>{LONG}</div><section>{BODY}</section><footer>{LONG}</footer>",
])
def test_whole_article_and_nothing_else(page):
    assert main_text(page) == WHOLE


def test_tables_and_captions_stay_in_the_article():
    page = f"<p>{LONG}<div class='table-responsive'><table><tr><td>Cell<td>5<br/>6</table></div><figure><figcaption>A view</figcaption></figure>"
    for shell in ("<article>{}</article>", "<div>{}</div>"):
        assert main_text(shell.format(page)) == f"{LONG.strip()}\nCell\n5 6\nA view"


def test_short_pages_keep_their_text():
    assert main_text(f"<p>Closed   today &amp; tomorrow</p>{MENU}") == "Closed today & tomorrow"
    assert main_text("") == main_text(None) == main_text("<script>x</script>") == ""


def test_every_row_has_a_text(spark):
    rows = [(1, "u", f"<div>{BODY}</div>", 0), (1, "u", f"<div>{BODY}</div>", 0), (2, None, None, 0), (3, "v", "", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = sorted(map(tuple, extract(pages).collect()))
    assert [(r[0], r[2], r[3]) for r in got] == [(1, WHOLE, len(WHOLE))] * 2 + [(2, "", 0), (3, "", 0)]
    assert extract(pages.limit(0)).collect() == []
