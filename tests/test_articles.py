"""Page text extraction against a brute-force HTML walk, on built pages and stored pages."""

from __future__ import annotations

from html.parser import HTMLParser

from tests.conftest import data_root
from tickerflow.operators.articles import extract_article_text
from tickerflow.sources.tables import read_table


class ContainerText(HTMLParser):
    """Collects the text of the first div with the given id; every tag inside reads as a space."""

    def __init__(self, ident: str):
        super().__init__(convert_charrefs=False)
        self.ident, self.depth, self.parts, self.found, self.done = ident, 0, [], False, False

    def handle_starttag(self, tag, attrs):
        if self.depth:
            self.depth += tag == "div"
            self.parts.append(" ")
        elif not self.done and tag == "div" and dict(attrs).get("id") == self.ident:
            self.depth, self.found = 1, True

    def handle_endtag(self, tag):
        if self.depth:
            if tag == "div":
                self.depth -= 1
                if not self.depth:
                    self.done = True
                    return
            self.parts.append(" ")

    def handle_startendtag(self, tag, attrs):
        if self.depth:
            self.parts.append(" ")

    def handle_data(self, data):
        if self.depth:
            self.parts.append(data)

    def handle_entityref(self, name):
        self.handle_data(f"&{name};")

    def handle_charref(self, name):
        self.handle_data(f"&#{name};")

    def handle_comment(self, data):
        if self.depth:
            self.parts.append(" ")


def brute_force(html: str, ident: str = "article-body"):
    p = ContainerText(ident)
    p.feed(html)
    p.close()
    return " ".join("".join(p.parts).split()) if p.found else None


# Made-up pages for the test: nesting, upper-case tags, quoting, a missing and an unclosed container.
PAGES = [
    (1, '<html><body><div id="article-body"><p>One <b>two</b></p></div><footer>x</footer></body></html>'),
    (2, '<div id="article-body">a<div class="ad">ad <div>deep</div></div>b</div>after'),
    (3, "<DIV class='c' id='article-body'>Upper\n\n  case<br/>tags</DIV><div>no</div>"),
    (4, '<div id="story-content"><p>elsewhere</p></div>'),
    (5, '<div id="article-body-extra">not it</div><div id="article-body">it</div>'),
    (6, '<div id="article-body"><p>never closed <div>inner</div> tail'),
    (7, '<div id="article-body"></div>'),
    (8, '<div id="article-body"><!-- note -->x&amp;y</div>'),
]


def test_built_pages(spark):
    df = spark.createDataFrame(PAGES, "article_id long, page_html string")
    got = {r.article_id: r.text for r in extract_article_text(df).collect()}
    for article_id, html in PAGES:
        assert got[article_id] == brute_force(html), (article_id, got[article_id], brute_force(html))


def test_stored_pages(spark):
    root = str(data_root() / "sf0.01")
    raw = read_table(spark, root, "wire_articles")
    got = {r.article_id: r.text for r in extract_article_text(raw).collect()}
    pages = raw.where("page_html IS NOT NULL").select("article_id", "page_html").collect()
    assert len(got) == len(pages) > 0
    for r in pages:
        assert got[r.article_id] == brute_force(r.page_html), r.article_id
