"""The language model on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from opinionflow.llm import word_model

SCHEMA = "doc_id bigint, text string, key string, n_tokens string, word string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Two kinds of texts with words of their own, so that words tell what follows; odd rows at the end."""
    rng = random.Random(8)
    kinds = [["".join(rng.choice(letters) for _ in range(rng.randint(1, 4))) for _ in range(60)] for letters in ("abcde", "uvwxyz")]
    texts = [" ".join(rng.choices(kinds[k % 2], k=rng.choice((5, 60, 200)))) for k in range(400)]
    texts += [None, "", " \t\n", "É é A B\x0bnever-seen", texts[0], texts[0].upper(), "x" * 3_000_000, "ab cd\n" * 400_000]
    return [(k, t, "x", "y", "z") for k, t in enumerate(texts)]


def test_scores_of_learned_and_new_texts(spark, rows, monkeypatch):
    monkeypatch.setattr(word_model, "FREQUENT_WORDS", 50)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = {r["doc_id"]: r for r in word_model.scored(docs, F.col("doc_id") % 4 != 1, "doc_id").collect()}
    assert len(got) == len(rows)
    split = {k: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""] for k, t, *_ in rows}
    counts = Counter(word for k, words in split.items() if k % 4 != 1 for word in words)
    everything = sum(counts.values())
    for k, words in split.items():
        base = sum(n * math.log10((counts[w] + 0.5) / (everything + 0.5 * (len(counts) + 1))) for w, n in Counter(words).items())
        assert (got[k]["n_tokens"], got[k]["n_known"], got[k]["train_tokens"]) == (len(words), sum(w in counts for w in words), everything)
        assert got[k]["base_score"] == pytest.approx(base, rel=1e-9)
    new = [got[k] for k in range(400) if k % 4 == 1]
    assert sum(r["score"] for r in new) > 0.95 * sum(r["base_score"] for r in new)
    assert got[400]["score"] == pytest.approx(got[401]["score"]) == pytest.approx(got[402]["score"])


def test_chances_of_all_words_sum_to_one(spark, rows):
    docs = spark.createDataFrame(rows[:60], SCHEMA)
    counts = word_model.word_counts(docs)
    model = word_model.train(docs, word_model.untrained(counts))
    assert np.abs(model.weights).max() > 0
    words = counts.collect()
    rng = random.Random(1)
    for _ in range(5):
        before = [word_model.code(bytes(w["word"])) for w in rng.sample(words, 2)]
        # Every word with its share, and what each bucket sets aside for words never seen.
        total = 0.0
        for leaf in range(256):
            seen = word_model.tokens(np.array([*before, leaf]))
            chance = 10 ** word_model._token_logs(model, seen)[0]
            total += chance * (sum(w["n"] + 0.5 for w in words if w["leaf"] == leaf) + 0.5)
        assert total == pytest.approx(1, abs=1e-4)


def test_nothing_to_score_or_to_learn(spark, rows):
    empty = spark.createDataFrame([], SCHEMA)
    assert word_model.scored(empty, F.lit(True), "doc_id").count() == 0
    got = word_model.scored(spark.createDataFrame(rows[:3], SCHEMA), F.lit(False), "doc_id", "word").collect()
    assert all(r["n_known"] == r["train_tokens"] == 0 and r["word"] == "z" and r["score"] < 0 for r in got)
