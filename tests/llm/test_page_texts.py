"""Main texts of made-up pages in several templates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagtrends.llm import page_texts

WORDS = "river stone cloud amber violet copper meadow lantern harbor willow".split()


def sentence(n):
    """Made-up text that differs for every n."""
    return f"{' '.join(WORDS[(n * k + k) % 10] for k in range(1, 9))} {n}."


def semantic(n):
    parts = "".join(f"<p>{sentence(n * 10 + k)}</p>" for k in range(n % 4 + 1))
    return (f"<!DOCTYPE html><head><title>T{n}</title><script>if (a<b) document.write('</p><article>no</article>')</script></head><body>"
            f"<header><h1>Site</h1></header><nav><ul><li><a href='/{n}'>Menu {n}</a></ul></nav><!-- <p>gone</p> --><div class='cookie-notice'>We use cookies</div>"
            f"<main><article class='post comments-open'><header><h1>Title {n}</h1>by someone</header>{parts}<aside>Related {n}</aside>"
            f"<form><label>Mail</label><button>Send</button></form></article><section id=comments><article class='comment'><p>First! {n}</p></article></section></main>"
            f"<div class='sidebar'>Side {n}</div><footer>&copy; {n}</footer></body>")


def plain(n):
    """No element tells what the article is, and one notice has no name."""
    parts = "".join(f"<p>{sentence(n * 10 + k)}" for k in range(n % 3 + 2))
    return (f"<html><body><div><a href=/a{n}>Home {n}</a> <a href=/b>News</a></div><div><h1>Title {n}</h1><table><tr><td>{parts}</td></tr></table></div>"
            f"<div><p>Subscribers read every story first.</p></div></body></html>")


def want(n, template):
    count = n % 4 + 1 if template is semantic else n % 3 + 2
    return " ".join([f"Title {n}", *(sentence(n * 10 + k) for k in range(count))])


COPY = "<html><body><div>%s</div><article><h1>One</h1><p>Same &amp;<b>  bold</b>ly<br>said&nbsp;twice.</article></body></html>"
ODD = {
    "": "", "plain text": "plain text", "<p>a<p>b": "a b", "<nav>x": "", "<article>a<b>b</b>c <i>d</i><br>e</article>": "abc d e",
    "<div><article><p>cut off</p><p class='": "cut off", "<article>1 < 2 & 3 &lt; 4</article>": "1 < 2 & 3 < 4", "<script>never ends": "",
    "</div></p><p>left</span> over</p>": "left over", "<div>" * 3000 + "deep" + "</div>" * 3000: "deep", "<article><p hidden>no</p><p>yes</p></article>": "yes",
    "<body class='has-sidebar'><form class=page-menu-wide><h1>All in a form</h1><p>text</p></form>": "All in a form text",
    "<article>" + "<p>long</p><ul><li>x</li></ul>" * 5000 + "</article>": " ".join(["long x"] * 5000),
}


@pytest.fixture(scope="module")
def pages():
    rows = [(f"{template.__name__}.example", template(n), want(n, template)) for template in (semantic, plain) for n in range(1, 14)]
    rows += [("copies.example", COPY % n, "One Same & boldly said twice.") for n in range(6)]
    rows += [(None if n % 2 else f"odd{n}.example", html, text) for n, (html, text) in enumerate(ODD.items())]
    return [*rows, (None, None, ""), rows[0]]


@pytest.mark.parametrize("partitions,together,hosts", [(1, 64, 2000), (9, 2, 2)])
def test_main_texts(spark, monkeypatch, pages, partitions, together, hosts):
    monkeypatch.setattr(page_texts, "ROUND", together)
    monkeypatch.setattr(page_texts, "MOST_HOSTS", hosts)
    table = spark.createDataFrame([(h, p, w, "old") for h, p, w in pages], "host string, html string, want string, text string").repartition(partitions)
    found = page_texts.page_texts(table, F.col("host"))
    assert found.columns == ["host", "html", "want", "text"]
    rows = found.collect()
    assert len(rows) == len(pages)
    assert [(r.html[:80], r.text[:300]) for r in rows if r.html and r.text != r.want] == []
    assert [r.text for r in rows if r.html is None] == [""]


def test_wrappers_have_optional_repeated_and_text_parts():
    held = None
    for html in ("<h1>a</h1><p>x</p>", "<h1>b</h1><p>x</p><p>y</p>", "<h1>c</h1><hr><table><td>t</td></table><p>x</p>"):
        held = page_texts.align(held, page_texts._wrap(html))
    heading, table, paragraph = held[0]["items"]
    assert (heading["many"], heading["optional"], heading["items"][0]["text"]) == (False, False, None)
    assert (table["label"], table["optional"], table["pages"]) == ("table", True, 1)
    assert (paragraph["many"], paragraph["optional"], paragraph["pages"]) == (True, False, 3)


def test_empty_table(spark):
    assert page_texts.page_texts(spark.createDataFrame([], "html string"), F.lit("x")).count() == 0
