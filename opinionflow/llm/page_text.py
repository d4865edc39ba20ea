"""Main text of web pages by a linear-chain conditional random field.

A page is a sequence of text blocks, the leaves of its element tree. The field scores each
block by the tags and names of the elements around it and by simple traits of its text, and
each pair of neighbours by whether both belong to the main text. Viterbi decoding finds the
best labelling of the whole page.

Elements marked ``data-main="1"`` or ``"0"`` label the blocks of a training page. Landed pages
are labelled by their ``article`` element, and shown in varied layouts with furniture around
and inside it, so that the field also knows pages that are built otherwise.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinionflow.llm.storage import landed, stored

#: Bounds of the training sample.
SAMPLE_PAGES, SAMPLE_PAGE_CHARACTERS = 150, 20_000
LAYOUTS = 5
EPOCHS = 8
LEARNING_RATE, DECAY = 0.5, 1e-4

#: Elements that run within a line of text. So does everything in a formula.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
SILENT = frozenset("script style noscript template title svg iframe object select textarea".split())
#: An element that ends where another of its kind begins.
UNCLOSED = frozenset("p li dt dd tr td th option".split())

#: Names and tags of what surrounds an article.
FURNITURE_NAMES = ("ad ads advert advertisement banner promo sponsored cookie consent notice alert disclaimer menu nav navbar "
                   "breadcrumb header masthead topbar footer copyright sidebar widget related recommended share social "
                   "comments comment reply discussion form newsletter subscribe signup login search popup modal tags").split()
FURNITURE_TAGS = "div section aside nav header footer form ul".split()
ARTICLE_OPENINGS = ["article", "main", "div", "section", 'div class="content"', 'div class="article body"', 'div class="post entry"',
                    'div id="story"', 'div class="text"', 'article class="post"', 'div role="main"']
ARTICLE = re.compile(r"<article\b[^>]*>(.*?)(?:</article\s*>|\Z)", re.S | re.I)
PARAGRAPH = re.compile(r"<p\b[^>]*>", re.I)
WHOLE_PARAGRAPH = re.compile(r"<p\b[^>]*>((?:(?!</?p\b).)*)</p\s*>", re.S | re.I)
#: What a paragraph of an article may look like instead: around it all, and around each of its sentences.
ARTICLE_FORMS = [("<ul>", "<li>{}</li>", "</ul>"), ("<ol>", "<li>{}</li>", "</ol>"), ("<ul>", "<li><p>{}</p></li>", "</ul>"),
                 ("<table><tbody>", "<tr><td>{}</td></tr>", "</tbody></table>"), ("<table><tr>", "<td>{}</td>", "</tr></table>"),
                 ("<blockquote><p>", "{}", "</p></blockquote>"), ("<pre><code>", "{}\n", "</code></pre>"),
                 ("<figure><img src=a.png><figcaption>", "{}", "</figcaption></figure>"), ("<dl>", "<dt>{}</dt>", "</dl>"),
                 ("<section>", "<div>{}</div>", "</section>"), ("<details><summary>", "{}", "</summary></details>"), ("<h3>", "{}", "</h3>")]


class Block(NamedTuple):
    text: str
    features: tuple[str, ...]
    label: int | None


class Element(NamedTuple):
    tag: str
    features: tuple[str, ...]
    label: int | None  # its own or that of the nearest element around it


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[Element] = []
        self.tags: Counter[str] = Counter()  # of the open elements
        self.around: Counter[str] = Counter()  # their features
        self.silent: list[str] = []  # an element without text, and those open within it
        self.formulas = 0
        self.parts: list[str] = []
        self.linked, self.links = 0, 0

    def push(self, element: Element) -> None:
        self.open.append(element)
        self.tags[element.tag] += 1
        self.around.update(element.features)

    def pop(self) -> str:
        element = self.open.pop()
        self.tags[element.tag] -= 1
        for feature in element.features:
            self.around[feature] -= 1
            if not self.around[feature]:
                del self.around[feature]
        return element.tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent or tag in SILENT:
            if tag not in VOID:
                self.silent.append(tag)
            return
        if tag == "br":
            self.parts.append(" ")
        self.formulas += tag == "math"
        if tag in INLINE or self.formulas:
            self.links += tag == "a"
            return
        if tag == "br":
            return
        self.flush()
        if tag in VOID:
            return
        # A paragraph ends before any block; lists and tables hold their own rows.
        if self.open and (self.open[-1].tag == "p" or tag in UNCLOSED and self.open[-1].tag == tag):
            self.pop()
        named = dict(attrs)
        words = re.findall(r"[a-z]+", " ".join(named.get(k) or "" for k in ("class", "id", "role", "itemprop")).lower())
        label = named.get("data-main")
        outer = self.open[-1].label if self.open else None
        self.push(Element(tag, (f"in {tag}", *(f"named {w}" for w in words)), outer if label is None else int(label == "1")))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in SILENT:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag in self.silent:
                while self.silent.pop() != tag:
                    pass
                return
            if not self.tags[tag]:
                return
            self.silent.clear()  # an element around it ends, so it was never closed
        self.formulas -= tag == "math" and self.formulas > 0
        if tag in INLINE or tag == "math":
            self.links -= tag == "a" and self.links > 0
            return
        if self.formulas and self.tags[tag]:
            self.formulas = 0
        if tag in VOID or self.formulas:
            return
        self.flush()
        if self.tags[tag]:
            while self.pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            around = {*self.around, f"as {self.open[-1].tag if self.open else 'text'}", f"length {min(len(text), 999).bit_length()}",
                      f"linked {min(2, 2 * self.linked // len(text))}", f"sentence {text[-1] in '.!?:'}", f"mark {'©' in text}"}
            self.blocks.append(Block(text, tuple(sorted(around)), self.open[-1].label if self.open else None))
        self.parts, self.linked, self.links = [], 0, 0


def page_blocks(html: str | None) -> list[Block]:
    """The page's text blocks in their order; white space within a block is one space."""
    parser = _BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


class Field:
    """Binary linear-chain field: log-odds of each feature for "main", and scores of label pairs."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.pairs = [[0.0, 0.0], [0.0, 0.0]]

    def scores(self, blocks: list[Block]) -> list[float]:
        return [sum(self.weights.get(f, 0.0) for f in b.features) for b in blocks]

    def decode(self, blocks: list[Block]) -> list[int]:
        """The labelling with the highest score, by Viterbi's algorithm."""
        best, back = [0.0, 0.0], []
        for at, score in enumerate(self.scores(blocks)):
            before = [max((best[a] + (self.pairs[a][b] if at else 0.0), -a) for a in (0, 1)) for b in (0, 1)]
            back.append([-before[0][1], -before[1][1]])
            best = [before[0][0], before[1][0] + score]
        label, labels = int(best[1] > best[0]), []
        for step in reversed(back):
            labels.append(label)
            label = step[label]
        return labels[::-1]

    def _marginals(self, blocks: list[Block]) -> tuple[list[float], list[list[float]]]:
        """Probability of "main" for each block, and expected numbers of label pairs."""
        odds = [math.exp(min(30.0, max(-30.0, s))) for s in self.scores(blocks)]
        step = [[math.exp(x) for x in row] for row in self.pairs]
        ahead = []
        for at, o in enumerate(odds):
            a0, a1 = (1.0, 1.0) if not at else (ahead[-1][0] * step[0][0] + ahead[-1][1] * step[1][0],
                                                ahead[-1][0] * step[0][1] + ahead[-1][1] * step[1][1])
            a1 *= o
            ahead.append((a0 / (a0 + a1), a1 / (a0 + a1)))
        expected, main, behind = [[0.0, 0.0], [0.0, 0.0]], [0.0] * len(odds), (1.0, 1.0)
        for at in range(len(odds) - 1, -1, -1):
            p0, p1 = ahead[at][0] * behind[0], ahead[at][1] * behind[1]
            main[at] = p1 / (p0 + p1)
            if at:
                later = behind[0], behind[1] * odds[at]
                joint = [[ahead[at - 1][a] * step[a][b] * later[b] for b in (0, 1)] for a in (0, 1)]
                total = sum(map(sum, joint))
                for a in (0, 1):
                    for b in (0, 1):
                        expected[a][b] += joint[a][b] / total
                b0, b1 = (step[a][0] * later[0] + step[a][1] * later[1] for a in (0, 1))
                behind = b0 / (b0 + b1), b1 / (b0 + b1)
        return main, expected

    def fit(self, pages: list[list[Block]], epochs: int = EPOCHS, seed: int = 0) -> Field:
        """Raises the likelihood of the pages' labels by stochastic gradient steps."""
        shuffled, squares = random.Random(seed), {}
        for _ in range(epochs):
            for page in shuffled.sample(pages, len(pages)):
                main, expected = self._marginals(page)
                change: dict = {}
                for block, p in zip(page, main, strict=True):
                    for f in block.features:
                        change[f] = change.get(f, 0.0) + block.label - p
                for before, after in zip(page, page[1:], strict=False):
                    expected[before.label][after.label] -= 1
                change |= {(a, b): -expected[a][b] for a in (0, 1) for b in (0, 1)}
                for key, x in change.items():
                    old = self.pairs[key[0]][key[1]] if isinstance(key, tuple) else self.weights.get(key, 0.0)
                    x -= DECAY * old
                    squares[key] = squares.get(key, 1e-6) + x * x
                    new = old + LEARNING_RATE * x / math.sqrt(squares[key])
                    if isinstance(key, tuple):
                        self.pairs[key[0]][key[1]] = new
                    else:
                        self.weights[key] = new
        return self


def marked_layouts(pages: Iterable[str], layouts: int = LAYOUTS, seed: int = 0) -> Iterator[str]:
    """Training pages from landed ones: each as it is, with its article marked, and in ``layouts``
    other forms, with furniture that holds sentences of other pages' articles, and with lists, tables and
    the like within the article."""
    rng = random.Random(seed)
    articles = [(page, m) for page in pages if (m := ARTICLE.search(page))]
    texts = [" ".join(b.text for b in page_blocks(m[1])).split(". ") for _, m in articles]

    def furniture() -> str:
        tag, name = rng.choice(FURNITURE_TAGS), rng.choice(FURNITURE_NAMES)
        named = f' class="{name}"' if tag in ("div", "section", "ul") or rng.random() < 0.5 else ""
        lines = ["{}.".format(rng.choice(rng.choice(texts))) for _ in range(rng.choice((1, 1, 2, 4)))]
        inner = "".join(rng.choice(("<p>{}</p>", "<div>{}</div>", '<a href="#">{}</a>', "{}", "<h3>{}</h3>")).format(x) for x in lines)
        return f'<{tag}{named} data-main="0">{inner}</{tag}>'

    def reformed(paragraph: re.Match) -> str:
        if rng.random() < 0.6:
            return paragraph[0]
        before, each, after = rng.choice(ARTICLE_FORMS)
        sentences = re.split(r"(?<=[.!?])\s+", paragraph[1].strip())
        if rng.random() < 0.5:  # short items, such as those of menus
            sentences = [" ".join(x.split()[:rng.randint(1, 5)]).rstrip(".") for x in sentences]
        return before + " ".join(each.format(x) for x in sentences) + after

    for page, m in articles:
        yield f'<div data-main="0">{page[:m.start()]}<article data-main="1">{m[1]}</article>{page[m.end():]}'
        for _ in range(layouts):
            opening, article = rng.choice(ARTICLE_OPENINGS), WHOLE_PARAGRAPH.sub(reformed, m[1])
            starts = [p.start() for p in PARAGRAPH.finditer(article)] or [0]
            cut = rng.choice(starts) if rng.random() < 0.3 else len(article)
            inside = furniture() if rng.random() < 0.6 else ""
            before, after = ("".join(furniture() for _ in range(rng.randint(0, 4))) for _ in range(2))
            yield (f'<body data-main="0">{before}<{opening} data-main="1">{article[:cut]}{inside}{article[cut:]}'
                   f"</{opening.split()[0]}>{after}")


def trained_field(pages: list[str]) -> Field:
    labelled = [page_blocks(page) for page in marked_layouts(pages)]
    return Field().fit([page for page in labelled if page and all(b.label is not None for b in page)])


def main_text(html: str | None, field: Field) -> str:
    blocks = page_blocks(html)
    return " ".join(b.text for b, label in zip(blocks, field.decode(blocks), strict=True) if label)


def _text_batches(batches: Iterator[pa.RecordBatch], field: Field) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py(), field) for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         names=["page_id", "url", "text"])


def page_texts(pages: DataFrame, field: Field) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each row of ``pages``.

    ``pages`` needs these and ``html``; other columns are ignored. Null and empty pages, and pages
    without main text, have an empty text. Repeated rows get equal texts; an empty table gives no rows.
    """
    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html").mapInArrow(
        partial(_text_batches, field=field), "page_id bigint, url string, text string")


def field_for(pages: DataFrame) -> Field:
    """A field trained on a sample of ``pages`` that depends on their ids alone: at most
    ``SAMPLE_PAGES`` pages with an article and up to ``SAMPLE_PAGE_CHARACTERS`` characters.

    The sample is picked by hashes alone, so that no task sends pages that others then displace. Pages
    none of which has a usable article are an error; no pages give a field that finds nothing.
    """
    usable = pages.where(F.lower("html").contains("<article") & (F.length("html") <= SAMPLE_PAGE_CHARACTERS)).select(
        F.xxhash64("page_id").alias("key"), F.xxhash64("html").alias("content"), "html")
    chosen = stored(usable.select("key", "content").orderBy("key", "content").limit(SAMPLE_PAGES), "page-sample").distinct()
    rows = usable.join(F.broadcast(chosen), ["key", "content"]).groupBy("key", "content").agg(F.min("html").alias("html")).collect()
    if not rows and not pages.where("html != ''").isEmpty():
        raise ValueError("no page has an article to learn from; pass a field that was trained on other pages")
    return trained_field([row["html"] for row in sorted(rows)])


def extract_page_texts(spark: SparkSession, tables_dir: str, field: Field | None = None) -> DataFrame:
    """The main text of all landed pages, found by ``field`` or by one that is trained on them."""
    pages = landed(spark, tables_dir, "pages")
    return page_texts(pages, field or field_for(pages)).withColumn("n_chars", F.length("text").cast("long"))
