"""Physical properties of the plans: each record is parsed once, filters
reach the scan, and reports read only the columns they need."""

from __future__ import annotations

from opinionflow.operators import feed as FD
from opinionflow.operators import reports as RP
from opinionflow.operators import topics as TP
from opinionflow.sources.tables import read_table


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_payloads_are_parsed_once(spark, sf001):
    log = read_table(spark, sf001, "topic_log")
    # One parse of the envelope and one of its message, however many fields
    # and filters use them.
    for df in (TP.wrapped_posts(log), TP.first_arrivals(TP.wrapped_posts(log)), TP.late_posts(log),
               TP.delivery_counts(log)):
        assert optimized(df).count("parseJson(") == 2


def test_feed_lines_are_parsed_once(spark, sf001):
    lines = read_table(spark, sf001, "feed_lines")
    assert optimized(FD.ingest_rows(FD.classify_lines(lines))).count("parseJson(") == 1


def test_topic_filter_reaches_the_scan(spark, sf001):
    plan = executed(TP.wrapped_posts(read_table(spark, sf001, "topic_log")))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,posts.wrapped)]" in plan


def test_share_reads_only_the_prediction(spark, sf001):
    plan = executed(RP.share(RP.flatten(read_table(spark, sf001, "scored_docs"))))
    assert "ReadSchema: struct<doc:struct<prediction:double>>" in plan
