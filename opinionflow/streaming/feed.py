"""Streaming jobs over the landed feed: keyword filtering and timed release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinionflow.functions.times import stamp
from opinionflow.operators import feed as FD
from opinionflow.plans.common import output_dir, table
from opinionflow.plans import feed as feed_jobs
from opinionflow.plans.feed import raw_topic_records
from opinionflow.schemas import FEED_LINES
from opinionflow.session import apply_session_defaults, join_path
from opinionflow.sources.topic import landed_stream
from opinionflow.streaming.common import read_output, run_foreach_batch, write_batch

POSTS = "line_no bigint, id string, text string, timestamp string"


def distinct_line_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed lines as a stream, each ``line_no`` once however late it comes.

    The numbers seen are state on disk that never expires.
    """
    apply_session_defaults(spark)
    return landed_stream(spark, tables_dir, "feed_lines", FEED_LINES).dropDuplicates(["line_no"])


def stream_keyword_filter(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_batches: int | None = None) -> DataFrame:
    """Filter the feed as a stream by the rule set active at each arrival.

    Per micro-batch: bad lines go to ``rejects/`` with their reason, matching
    posts go to ``matches/`` and are published to the raw topic ``topic/``.
    Returns ``line_no, id, text, timestamp, tags``.
    """
    out = output_dir(spark, out_dir, "stream_keyword_filter")
    rules = table(spark, tables_dir, "match_rules").persist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = FD.classify(batch).persist()
        write_batch(FD.line_rejects(classified), join_path(out, "rejects"), batch_id)
        posts = FD.ingest_rows(classified)
        if not posts.isEmpty():
            tagged = FD.filter_by_active_rules(posts, rules).select("line_no", "tags")
            matched = posts.join(tagged, "line_no").persist()
            write_batch(matched.select("line_no", "id", "text", "timestamp", "tags", "received_at"),
                        join_path(out, "matches"), batch_id)
            write_batch(raw_topic_records(matched), join_path(out, "topic"), batch_id)
            matched.unpersist()
        classified.unpersist()

    run_foreach_batch(distinct_line_stream(spark, tables_dir), handle, join_path(out, "checkpoint"),
                      max_batches=max_batches)
    rules.unpersist()
    return read_output(spark, join_path(out, "matches"), f"{POSTS}, tags array<string>")


def interval_flush_stamp(spark: SparkSession, tables_dir: str, interval: str = "1 second",
                         out_dir: str | None = None) -> DataFrame:
    """Release feed posts on a timed trigger, stamped with their release time.

    Posts that arrive between triggers wait for the next one; a trigger fires
    on time whether or not another post arrives, so none is left behind.
    Returns ``line_no, id, text, timestamp`` (the release stamp) and
    ``released_at``.
    """
    out = output_dir(spark, out_dir, "interval_flush_stamp")
    released = join_path(out, "released")

    def handle(batch: DataFrame, batch_id: int) -> None:
        posts = FD.ingest_rows(FD.classify(batch))
        now = F.current_timestamp()
        write_batch(posts.select("line_no", "id", "text", stamp(now).alias("timestamp"),
                                 now.alias("released_at")), released, batch_id)

    run_foreach_batch(distinct_line_stream(spark, tables_dir), handle, join_path(out, "checkpoint"),
                      processing_time=interval)
    return read_output(spark, released, f"{POSTS}, released_at timestamp")


def feed_to_topic_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         max_batches: int | None = None) -> DataFrame:
    """Ingest landed feed lines as a stream into the raw topic.

    Per micro-batch: keep-alives vanish, bad lines go to ``rejects/`` with
    their reason, posts are published unkeyed to ``topic/`` (the raw topic)
    and kept in ``posts/``. A line landed twice is ingested once. Returns
    ``line_no, id, text, timestamp``.
    """
    out = output_dir(spark, out_dir, "feed_to_topic_ingest")

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = FD.classify(batch).persist()
        write_batch(FD.line_rejects(classified), join_path(out, "rejects"), batch_id)
        posts = FD.ingest_rows(classified).persist()
        write_batch(posts.select("line_no", "id", "text", "timestamp"), join_path(out, "posts"), batch_id)
        write_batch(raw_topic_records(posts), join_path(out, "topic"), batch_id)
        posts.unpersist()
        classified.unpersist()

    run_foreach_batch(distinct_line_stream(spark, tables_dir), handle, join_path(out, "checkpoint"),
                      max_batches=max_batches)
    return read_output(spark, join_path(out, "posts"), POSTS)


# Reference SQL (DuckDB, tables as views): the keyword stream's final rows
# equal the batch filter by the active rule set, with text and stamp.
STREAM_KEYWORD_FILTER_SQL = """
WITH """ + feed_jobs._FEED_POSTS_SQL + """,""" + feed_jobs._ACTIVE_MATCHES_SQL + """
SELECT line_no, id, text, strftime(received_at, '%Y-%m-%dT%H:%M:%S') AS timestamp, tags FROM matches
"""
