"""First-wins de-duplication and the insert-if-absent store."""

from __future__ import annotations

import datetime as dt
import json
import pathlib
import random

from pyspark.sql import functions as F

from opinionflow.operators import topics as TP
from opinionflow.schemas import TOPIC_LOG

T0 = dt.datetime(2026, 3, 1)


def wrapped_log(spark, n=400, seed=3):
    """Wrapped-topic records where one id holds a third of all records (made up)."""
    rng = random.Random(seed)
    rows, truth = [], {}
    for i in range(n):
        pid = "hot" if rng.random() < 0.34 else f"p{rng.randint(0, 60)}"
        part = rng.randint(0, 3)
        ts = T0 + dt.timedelta(seconds=rng.randint(0, 5000))
        text = f"text {i}"
        msg = json.dumps({"id": pid, "text": text, "timestamp": "2026-03-01T00:00:00"})
        rows.append((pid.encode(), json.dumps({"message": msg}).encode(), "posts.wrapped", part, i, ts))
        key = (ts, part, i)
        if pid not in truth or key < truth[pid][0]:
            truth[pid] = (key, text)
    return spark.createDataFrame(rows, TOPIC_LOG).repartition(7), {k: v[1] for k, v in truth.items()}


def test_first_arrival_wins_with_a_hot_id(spark):
    log, truth = wrapped_log(spark)
    got = {r["id"]: r["text"] for r in TP.first_arrivals(TP.wrapped_posts(log)).collect()}
    assert got == truth


def test_relay_losses_equal_brute_force(spark):
    # Raw and wrapped records made up for the test; id "hot" is on both topics,
    # "lost" only on the raw one, and one raw value is not JSON.
    def rec(topic, i, payload, hour):
        return (None, payload.encode() if payload is not None else None, topic, 0, i,
                T0 + dt.timedelta(hours=hour, minutes=i))
    raw = [rec("posts.raw", i, json.dumps({"id": pid, "text": "t"}), h)
           for i, (pid, h) in enumerate([("hot", 0), ("hot", 0), ("lost", 0), ("hot", 1), ("lost", 2)])]
    raw.append(rec("posts.raw", 9, "oops", 1))
    wrapped = [rec("posts.wrapped", 20, json.dumps({"message": json.dumps({"id": "hot", "text": "t"})}), 3)]
    log = spark.createDataFrame(raw + wrapped, TOPIC_LOG)
    got = {r["hour"]: (r["n_raw"], r["n_missing"]) for r in TP.relay_losses(log).collect()}
    assert got == {T0: (3, 1), T0 + dt.timedelta(hours=1): (1, 0), T0 + dt.timedelta(hours=2): (1, 1)}
