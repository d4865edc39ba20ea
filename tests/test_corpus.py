"""Corpus files: tolerant parsing, rejects, balance, preview and round trips."""

from __future__ import annotations

from opinionflow.operators import corpus as C
from opinionflow.sources.corpus import corpus_elements, corpus_rejects, read_corpus, write_corpus

# Corpus bodies made up for the test: one complete with a raw control
# character, one holding only "[", one cut short mid-record.
BODIES = [
    ("app=1/a.txt", '[{"id":50000000002,"text":"fun\u0001 game","positive":1},\n'
                    '{"id":7,"text":"meh","positive":0},\n{"id":7,"positive":1}]'),
    ("app=2/b.txt", "["),
    ("app=3/c.txt", '[{"id":1,"text":"ok","positive":1},\n{"id":2,"te'),
]


def files(spark):
    return spark.createDataFrame(BODIES, "path string, body string")


def test_complete_arrays_only_and_rejects(spark):
    rows = sorted((tuple(r) for r in corpus_elements(files(spark)).collect()), key=repr)
    assert rows == sorted([("app=1/a.txt", "50000000002", "fun\u0001 game", 1), ("app=1/a.txt", "7", None, 1),
                           ("app=1/a.txt", "7", "meh", 0)], key=repr)
    assert sorted(r["path"] for r in corpus_rejects(files(spark)).collect()) == ["app=2/b.txt", "app=3/c.txt"]


def test_label_balance(spark):
    got = {r["path"]: tuple(r)[1:] for r in C.label_balance(files(spark)).collect()}
    assert got == {"app=1/a.txt": (True, 3, 2, 1, 1), "app=2/b.txt": (False, 0, 0, 0, 0),
                   "app=3/c.txt": (False, 0, 0, 0, 0)}


def test_preview_orders_ids_as_numbers(spark):
    got = [(r["id"], r["text_preview"]) for r in C.preview(corpus_elements(files(spark)), n=2).collect()]
    # Numeric id first (7 before 50000000002), then path, then text with nulls last.
    assert got == [("7", "meh"), ("7", None)]
    long_text = spark.createDataFrame([("p", "1", "x" * 25, 1)], "path string, id string, text string, positive int")
    assert C.preview(long_text).first()["text_preview"] == "x" * 17 + "..."


def test_written_corpus_reads_back_exactly(spark, scratch):
    rows = spark.createDataFrame(
        [(str(i), f'quote " back \\ tab \t ctl \u0001 é 😀 {i}', i % 2) for i in range(25)] + [("99", "", 0)],
        "id string, text string, positive int")
    write_corpus(rows, f"{scratch}/corpus", file_bytes=400)
    back = read_corpus(spark, f"{scratch}/corpus")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in rows.collect())
    # Writing again replaces the previous corpus instead of adding to it.
    write_corpus(rows.limit(3), f"{scratch}/corpus")
    assert read_corpus(spark, f"{scratch}/corpus").count() == 3
