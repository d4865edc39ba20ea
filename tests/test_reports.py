"""Dashboard panels and approximate reports against exact brute force."""

from __future__ import annotations

import collections
import re
import datetime as dt

from pyspark.sql import functions as F

from opinionflow.operators import reports as RP
from opinionflow.operators import topics as TP
from opinionflow.plans import reports as report_jobs
from opinionflow.plans import topics as topic_jobs
from opinionflow.schemas import SCORED_DOCS


def store(spark, rows):
    """Stored documents (made up for the test): (id, tweet, prediction, timestamp)."""
    return RP.flatten(spark.createDataFrame([(i, (t, p, ts)) for i, t, p, ts in rows], SCORED_DOCS))


def test_time_range_is_half_open(spark):
    docs = store(spark, [("a", "x", 1.0, "2026-03-01T00:00:00"), ("b", "x", 0.0, "2026-03-02T00:00:00"),
                         ("c", "x", 1.0, "2026-03-01 12:30"), ("d", "x", 1.0, None), ("e", "x", None, "bad")])
    ranged = RP.share(RP.in_range(docs, "2026-03-01 00:00:00", "2026-03-02 00:00:00"))
    assert {r["prediction"]: r["n_posts"] for r in ranged.collect()} == {1.0: 2}
    whole = {r["prediction"]: (r["n_posts"], round(r["pct"], 6)) for r in RP.share(docs).collect()}
    assert whole == {1.0: (3, 60.0), 0.0: (1, 20.0), None: (1, 20.0)}


def test_auto_width(spark):
    assert RP.auto_width(30 * 86400) == 43200
    assert RP.auto_width(0) == 1
    assert RP.auto_width(100) == 1
    assert RP.auto_width(101) == 5
    assert RP.auto_width(10 ** 12) == 31536000
    docs = store(spark, [("a", "x", 1.0, "2026-03-01T00:00:00"), ("b", "x", 0.0, "2026-03-31T00:00:00")])
    out = RP.auto_interval_timeline(docs).collect()
    assert {r["width_s"] for r in out} == {43200}


def test_old_posts_land_in_old_buckets(spark):
    docs = store(spark, [("a", "x", 1.0, "2025-12-24T10:59:59"), ("b", "x", 1.0, "2026-03-01T10:00:00")])
    got = sorted((r["bucket_start"], r["n"]) for r in RP.timeline(docs, 3600).collect())
    assert got == [(dt.datetime(2025, 12, 24, 10), 1), (dt.datetime(2026, 3, 1, 10), 1)]


def test_approx_share_within_bounds(spark, sf001):
    approx = {r["prediction"]: r["n_posts_est"]
              for r in report_jobs.approx_distinct_posts_by_class(spark, sf001).collect()}
    exact = {r["prediction"]: r["n_posts"] for r in report_jobs.sentiment_share_report(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n < 1000:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_top_tokens_are_exact_counts(spark, sf001):
    top = report_jobs.approx_top_tokens(spark, sf001).collect()
    docs = spark.read.parquet(f"{sf001}/scored_docs.parquet").select("doc.tweet").collect()
    counts = collections.Counter()
    for r in docs:
        if r["tweet"] is None:
            continue
        toks = r["tweet"].lower().rstrip(" \t\n\r\x0b\x0c")
        for tok in re.split(r"[ \t\n\r\x0b\x0c]", toks) if toks else []:
            if tok:
                counts[tok] += 1
    assert len(top) == min(100, len(counts))
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert r["n_est"] == counts[r["token"]]
    hundredth = sorted(counts.values(), reverse=True)[len(top) - 1]
    assert all(r["n_est"] >= hundredth for r in top)


def test_latency_quantiles_rank_error(spark, sf001):
    log = spark.read.parquet(f"{sf001}/topic_log.parquet")
    got = topic_jobs.approx_ingest_latency_quantiles(spark, sf001).collect()
    posts = TP.record_posts(log).where(F.col("post").isNotNull())
    from opinionflow.functions.times import parse_post_time
    timed = (posts.withColumn("pt", parse_post_time(F.col("post_timestamp"))).where(F.col("pt").isNotNull())
             .select("topic", F.date_trunc("hour", "record_ts").alias("hour"),
                     ((F.unix_micros("record_ts") - F.unix_micros("pt")) / 1e6).alias("d")).collect())
    groups = collections.defaultdict(list)
    for r in timed:
        groups[(r["topic"], r["hour"])].append(r["d"])
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r["topic"], r["hour"])])
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(1 for v in values if v < r[col])
            hi = sum(1 for v in values if v <= r[col])
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
