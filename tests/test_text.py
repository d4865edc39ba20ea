"""Classifier tokens, hash buckets, review cleaning, labels and rule words."""

from __future__ import annotations

from pyspark.sql import functions as F

from opinionflow.functions.text import clean_review_text, distinct_words, token_buckets, tokenize, vote_label
from opinionflow.operators.model import features


def test_tokens_keep_inner_and_leading_empties(spark):
    cases = [("Good  GAME", ["good", "", "game"]), ("fun ", ["fun"]), (" lag", ["", "lag"]),
             ("", [""]), ("   ", []), ("a\nb\tc", ["a", "b", "c"]), ("wow!", ["wow!"]),
             ("x y", ["x y"]), (None, None)]
    df = spark.createDataFrame(cases, "text string, want array<string>")
    rows = tokenize(df, "text").collect()
    for r in rows:
        assert r["tokens"] == r["want"], r


def test_token_buckets_are_murmur3_seed42(spark):
    want = {"": 249180, "a": 107107, "lag": 23990, "good": 113432, "beautiful": 259145, "é": 33439}
    df = spark.createDataFrame([(t,) for t in want], "token string")
    got = {r["token"]: r["bucket"] for r in token_buckets(df, "token").collect()}
    assert got == want


def test_repeated_tokens_count_per_bucket(spark):
    df = spark.createDataFrame([("d1", "good good lag")], "id string, text string")
    got = {(r["bucket"], r["n"]) for r in features(df, ["id"], "text").collect()}
    assert got == {(113432, 2), (23990, 1)}


def test_cleaning_deletes_quotes_breaks_tabs_backslashes(spark):
    df = spark.createDataFrame([("good\ngame",), ('say "hi"\t\\o/\r\n',), ("Keep  spaces é",), (None,)],
                               "t string")
    got = [r[0] for r in df.select(clean_review_text(F.col("t"))).collect()]
    assert got == ["goodgame", "say hio/", "Keep  spaces é", None]


def test_vote_label_unknown_is_negative(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "v boolean")
    assert [r[0] for r in df.select(vote_label(F.col("v"))).collect()] == [1, 0, 0]


def test_rule_words_are_letter_digit_runs(spark):
    df = spark.createDataFrame([("Forge a STAR!",), ("star-forge #2",), ("café Cafe",), ("!!!",), (None,)],
                               "t string")
    got = [r[0] for r in df.select(distinct_words(F.col("t"))).collect()]
    assert got == [["a", "forge", "star"], ["2", "forge", "star"], ["cafe", "café"], [], None]
