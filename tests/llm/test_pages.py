"""Main text of web pages."""

from __future__ import annotations

import os
import re
from html import unescape

import pytest

from opinionflow.llm import page_text


@pytest.fixture(scope="module")
def pages(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))


@pytest.fixture(scope="module")
def field(pages):
    return page_text.field_for(pages)


def test_blocks_of_unseen_layouts(pages, field):
    unseen = [r["html"] for r in pages.orderBy("page_id").limit(60).collect()]
    blocks = [page_text.page_blocks(page) for page in page_text.marked_layouts(unseen, seed=11)]
    right = [label == b.label for page in blocks for label, b in zip(field.decode(page), page, strict=True)]
    assert sum(right) / len(right) > 0.97


def test_text_of_a_page_without_article_element(field):
    # A page made up for the test.
    page = """<body><div class="menu"><a href="/">Home</a></div><div class="cookie-notice">We use cookies.</div>
    <div class="story"><h1>A &amp; B</h1><script>var x = "<p>no</p>";</script><p>One   line,<br>and another
    of the <b>main</b> text.<p>The last line of the text is this one.</div>
    <div id="comments"><p>I do not agree at all with this.</p></div><footer>&copy; 2020</footer>"""
    assert page_text.main_text(page, field) == "A & B One line, and another of the main text. The last line of the text is this one."
    assert page_text.main_text(None, field) == page_text.main_text("", field) == ""


def test_every_landed_page_has_its_article(pages, field, spark):
    texts = {r["page_id"]: r["text"] for r in page_text.page_texts(pages, field).collect()}
    assert len(texts) == pages.count()
    for row in pages.limit(50).collect():
        title = unescape(re.search(r"<article><h1>([^<]*)", row["html"])[1]).split()
        assert texts[row["page_id"]].split()[:len(title)] == title
    assert page_text.page_texts(pages.limit(0), field).count() == 0


def test_viterbi_finds_the_best_labelling():
    from itertools import product
    field = page_text.Field()
    field.weights, field.pairs = {"a": 1.0, "b": -0.6}, [[0.7, -0.4], [-0.3, 0.5]]
    blocks = [page_text.Block("", (f,), None) for f in "abbabbbaab"]

    def score(labels):
        return (sum(s for s, y in zip(field.scores(blocks), labels, strict=True) if y)
                + sum(field.pairs[a][b] for a, b in zip(labels, labels[1:], strict=False)))

    assert tuple(field.decode(blocks)) == max(product((0, 1), repeat=len(blocks)), key=score)


def article_text(html: str) -> str:
    """The text of a landed page's article, by plain patterns."""
    article = re.search(r"(?s)<article\b[^>]*>(.*?)</article>", html)[1]
    article = re.sub(r"(?s)<(script|style|aside|nav|form)\b.*?</\1>", " ", article)
    return " ".join(unescape(re.sub(r"</?(?:b|i|a|em|strong|span)\b[^>]*>", "", article).replace("<", " <")).replace(">", "> ").split())


def test_whole_text_of_every_landed_page(spark, data_root):
    got = {r["page_id"]: r for r in page_text.extract_page_texts(spark, os.path.join(data_root, "sf0.01")).collect()}
    rows = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet")).collect()
    assert len(got) == len(rows)
    for row in rows:
        wanted = " ".join(re.sub(r"<[^>]*>", " ", article_text(row["html"])).split())
        assert got[row["page_id"]]["text"] == wanted, row["page_id"]
        assert got[row["page_id"]]["n_chars"] == len(wanted) and got[row["page_id"]]["url"] == row["url"]


# Pages made up for the test: what an article may hold besides paragraphs.
PARTS = {
    "<ul><li>Take two large eggs from the fridge.</li><li>Beat them well for a minute.</li></ul>": "Take two large eggs from the fridge. Beat them well for a minute.",
    "<ul><li>Eggs</li><li>Flour</li><li>Milk</li></ul>": "Eggs Flour Milk",
    "<ol><li>First we go there.<li>Then we go back.</ol>": "First we go there. Then we go back.",
    "<table><tr><th>Year</th><th>Rain</th></tr><tr><td>1999</td><td>12 mm</td></tr></table>": "Year Rain 1999 12 mm",
    "<blockquote><p>To be or not to be.</p></blockquote>": "To be or not to be.",
    "<pre><code>x = 1\ny = 2</code></pre>": "x = 1 y = 2",
    "<figure><img src=a.png><figcaption>The old bridge.</figcaption></figure>": "The old bridge.",
    "<p>The area is <math><mrow><mi>x</mi><mo> </mo><mtext>squared</mtext></mrow></math> here.</p>": "The area is x squared here.",
    "<svg><title>chart</svg><p>A line after a broken drawing.</p>": "A line after a broken drawing.",
    "<div><svg><g></div><p>A line after one that never ends.</p>": "A line after one that never ends.",
    "<template><div>no</div></template><p>A line after a template.</p>": "A line after a template.",
}


@pytest.mark.parametrize("part", PARTS)
def test_articles_keep_all_their_parts(field, part):
    before, after = "The first paragraph of the story says what it is about.", "The last paragraph ends the story as it should."
    page = f"""<html><body><nav class="menu"><ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul></nav>
    <article><h1>A story</h1><p>{before}</p>{part}<p>{after}</p></article>
    <aside class="sidebar"><ul><li>Popular posts</li></ul></aside><footer><p>© 2020 Someone</p></footer></body></html>"""
    assert page_text.main_text(page, field) == f"A story {before} {PARTS[part]} {after}"


def test_deep_and_repeated_pages(spark, field):
    import time
    deep = "<article>" + "<div>" * 20_000 + "<p>At the bottom.</p>" + "</div>" * 20_000 + "<p>At the top.</p></article>"
    began = time.monotonic()
    assert [b.text for b in page_text.page_blocks(deep)] == ["At the bottom.", "At the top."] and time.monotonic() - began < 5
    rows = [(1, "u", "<p>x</p>", "y"), (1, "u", "<p>x</p>", "y"), (2, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    got = sorted(map(tuple, page_text.page_texts(pages, field).collect()))
    assert got[0] == got[1] and got[2] == (2, None, "")
    with pytest.raises(ValueError, match="article"):
        page_text.field_for(pages)
