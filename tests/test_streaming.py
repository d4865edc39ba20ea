"""Streams equal their batch results, survive restarts and replays."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from opinionflow.plans import feed
from opinionflow.streaming import feed as stream_feed


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_keyword_stream_equals_batch(spark, sf0001, scratch):
    streamed = stream_feed.stream_keyword_filter(spark, sf0001, out_dir=os.path.join(scratch, "kw"))
    batch = feed.rule_set_asof_filter(spark, sf0001)
    assert rows_of(streamed, ["line_no", "id", "tags"]) == rows_of(batch, ["line_no", "id", "tags"])


def test_feed_ingest_stream_equals_batch_across_a_restart(spark, sf0001, scratch):
    out = os.path.join(scratch, "ingest")
    stream_feed.feed_to_topic_ingest(spark, sf0001, out_dir=out, max_batches=1)
    streamed = stream_feed.feed_to_topic_ingest(spark, sf0001, out_dir=out)
    batch = feed.feed_to_topic_ingest(spark, sf0001, out_dir=os.path.join(scratch, "ingest-batch"))
    cols = ["line_no", "id", "text", "timestamp"]
    assert rows_of(streamed, cols) == rows_of(batch, cols)


def test_landing_readers(spark, scratch):
    import json
    from opinionflow.sources.landing import read_feed_text, read_review_responses
    page_dir = os.path.join(scratch, "pages", "app_id=7", "page_no=1")
    os.makedirs(page_dir)
    with open(os.path.join(page_dir, "response.json"), "w") as fh:  # a made-up API response
        json.dump({"cursor": "c1", "success": 1, "reviews": [
            {"recommendationid": "11", "review": "Great fun", "voted_up": True, "votes_up": 3}]}, fh)
    pages = read_review_responses(spark, os.path.join(scratch, "pages")).collect()
    assert [(p["app_id"], p["page_no"], p["cursor"], p["reviews"][0]["review"]) for p in pages] == \
        [(7, 1, "c1", "Great fun")]
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    with open(os.path.join(feed_dir, "part.txt"), "w") as fh:  # made-up feed lines
        fh.write('{"data": {"id": "1", "text": "a"}}\n\n{"data": {"id": "2", "text": "b"}}\n')
    lines = read_feed_text(spark, feed_dir).orderBy("line_no").collect()
    assert [r["line"] for r in lines] == ['{"data": {"id": "1", "text": "a"}}', "", '{"data": {"id": "2", "text": "b"}}']


def test_dashboard_counts_every_id_once(spark, sf0001, scratch):
    share = feed.feed_to_dashboard(spark, sf0001, out_dir=os.path.join(scratch, "dash"))
    total = sum(r["n_posts"] for r in share.collect())
    ingested = feed.feed_to_topic_ingest(spark, sf0001, out_dir=os.path.join(scratch, "dash-ingest"))
    stored = spark.read.parquet(os.path.join(sf0001, "scored_docs.parquet")).select("id")
    assert total == stored.unionByName(ingested.select("id")).distinct().count()
    assert abs(sum(r["pct"] for r in share.collect()) - 100.0) < 1e-9


def test_exported_bodies_parse_back_to_documents(spark, sf0001, scratch):
    from opinionflow.plans import reports
    from opinionflow.schemas import SCORED_DOC
    out = os.path.join(scratch, "export")
    exported = reports.scored_doc_export(spark, sf0001, out_dir=out)
    parsed = exported.select("id", F.from_json("body", f"doc {SCORED_DOC.simpleString()}")["doc"].alias("doc"))
    stored = spark.read.parquet(os.path.join(sf0001, "scored_docs.parquet"))
    assert parsed.exceptAll(stored.select("id", "doc")).count() == 0
    assert stored.select("id", "doc").exceptAll(parsed).count() == 0
    # Exporting again never replaces an indexed document.
    again = reports.scored_doc_export(spark, sf0001, out_dir=out)
    assert again.count() == exported.count()
