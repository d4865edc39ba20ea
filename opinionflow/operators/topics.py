"""Topic records: reading posts out of payloads, validation, arrival order,
first-wins de-duplication and per-partition / per-hour load summaries.

Arrival order is (record timestamp, partition, offset). One post id may carry
a large share of all records, so every per-id reduction here is an
aggregate with map-side partial aggregation (``min_by`` and counts), never a
window that would sort all copies of the hot id in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinionflow.functions import records as R
from opinionflow.functions.times import parse_post_time, utc_hour
from opinionflow.schemas import RAW_TOPIC, WRAPPED_TOPIC

ARRIVAL = ["record_ts", "partition", "offset"]


def record_posts(log: DataFrame) -> DataFrame:
    """Records with their post read out: raw value or envelope message.

    Adds ``post`` (VARIANT object or null), ``id``, ``text``, ``post_timestamp``
    (strings as sent; numbers as digits) and ``record_ts``.
    """
    base = log.select("topic", "partition", "offset", "key", "value",
                      F.col("timestamp").alias("record_ts"))
    with_post = R.with_record_post(base)
    return with_post.select(
        "*",
        R.text_member(F.col("post"), "id").alias("id"),
        R.text_member(F.col("post"), "text").alias("text"),
        R.text_member(F.col("post"), "timestamp").alias("post_timestamp"))


def wrapped_posts(log: DataFrame) -> DataFrame:
    """Counting records of the wrapped topic: a readable post with id and text.

    Columns: ``id, text, timestamp`` (string as sent), ``partition, offset,
    record_ts``.
    """
    wrapped = log.where(F.col("topic") == WRAPPED_TOPIC)
    posts = record_posts(wrapped).select("id", "text", F.col("post_timestamp").alias("timestamp"),
                                         "partition", "offset", "record_ts", "post")
    counting = F.col("post").isNotNull() & F.col("id").isNotNull() & F.col("text").isNotNull()
    return R.where_parsed(posts, counting).drop("post")


def first_arrivals(posts: DataFrame, order: list[str] = ARRIVAL) -> DataFrame:
    """One row per id: the fields of its earliest arrival by ``order``.

    ``min_by`` over the arrival key is a partial aggregate: every task keeps
    only its earliest copy of each id before the shuffle, so a hot id costs
    one row per task, not all its copies in one task.
    """
    carry = [c for c in posts.columns if c != "id"]
    pick = F.min_by(F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order]))
    return posts.groupBy("id").agg(pick.alias("_f")).select("id", "_f.*")


def checked_wrapped(log: DataFrame) -> DataFrame:
    """Wrapped-topic records with their status and post fields, parsed once.

    status, first that applies: tombstone, not_utf8, bad_json (value not a
    JSON object), no_message (message missing, null or not a string),
    bad_post (message not a JSON object, empty included), no_id, no_text,
    else ok. Adds ``id, text, timestamp`` (strings as sent), ``ts_ok``
    (an ok record whose post time parses) and ``record_ts``.
    """
    w = log.where(F.col("topic") == WRAPPED_TOPIC)
    text = R.payload_text(F.col("value"))
    staged = R.with_object(w, "_env", F.when(F.is_valid_utf8(text), text))
    staged = staged.withColumn("_msg_kind", R.kind(R.member(F.col("_env"), "message")))
    staged = R.with_object(staged, "_post", R.string_member(F.col("_env"), "message"))
    post = F.col("_post")
    status = (F.when(F.col("value").isNull(), F.lit("tombstone"))
              .when(~R.is_utf8(F.col("value")), F.lit("not_utf8"))
              .when(F.col("_env").isNull(), F.lit("bad_json"))
              .when(F.coalesce(F.col("_msg_kind") != F.lit("STRING"), F.lit(True)), F.lit("no_message"))
              .when(post.isNull(), F.lit("bad_post"))
              .when(~R.has_value(post, "id"), F.lit("no_id"))
              .when(~R.has_value(post, "text"), F.lit("no_text"))
              .otherwise(F.lit("ok")))
    fields = staged.select(
        "partition", "offset", "value", F.col("timestamp").alias("record_ts"), status.alias("status"),
        R.text_member(post, "id").alias("id"), R.text_member(post, "text").alias("text"),
        R.text_member(post, "timestamp").alias("timestamp"))
    ts_ok = F.coalesce(parse_post_time(F.col("timestamp")).isNotNull(), F.lit(False))
    return fields.withColumn("ts_ok", ts_ok & (F.col("status") == F.lit("ok")))


def records_to_store(log: DataFrame, had: DataFrame | None = None) -> DataFrame:
    """The records of the wrapped topic that a store of first arrivals needs, with the columns of a log.

    These are the first with each post id, and all that can't be read, so that they can be rejected. Those
    with a post id or place that ``had`` (earlier such records) has are left out. Their order no longer matters.
    """
    def named(records: DataFrame) -> DataFrame:
        name = F.when(F.col("status") == "ok", F.concat(F.lit("post "), "id")).otherwise(F.concat_ws(":", "partition", "offset"))
        return checked_wrapped(records).withColumn("id", name).select("id", "value", "partition", "offset", "record_ts")

    first = first_arrivals(named(log))
    if had is not None:
        first = first.join(named(had).select("id"), "id", "left_anti")
    return first.select(F.lit(None).cast("binary").alias("key"), "value", F.lit(WRAPPED_TOPIC).alias("topic"), "partition", "offset",
                        F.col("record_ts").alias("timestamp"))


def validate_wrapped(log: DataFrame) -> DataFrame:
    """Status of each wrapped-topic record and whether its post time parses."""
    return checked_wrapped(log).select("partition", "offset", "value", "status", "ts_ok")


def wrapped_rejects(log: DataFrame) -> DataFrame:
    """Wrapped-topic records that can't be scored, with the reason: ``partition, offset, value, status``."""
    return R.where_parsed(checked_wrapped(log).select("partition", "offset", "value", "status"), F.col("status") != "ok")


def partition_summary(log: DataFrame) -> DataFrame:
    """Counts, offset range and gaps, unkeyed records, tombstones, time range."""
    agg = log.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("n_unkeyed"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_tombstones"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))
    missing = F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records")
    return agg.select("topic", "partition", "n_records", "min_offset", "max_offset",
                      missing.alias("n_missing"), "n_unkeyed", "n_tombstones", "first_ts", "last_ts")


def consumer_lag(log: DataFrame, instant) -> DataFrame:
    """Committed offset at ``instant``, end offset and lag per partition."""
    t = F.lit(instant).cast("timestamp")
    return log.groupBy("topic", "partition").agg(
        F.max(F.when(F.col("timestamp") <= t, F.col("offset"))).alias("committed_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count(F.when(F.col("timestamp") > t, 1)).alias("lag"))


def delivery_counts(log: DataFrame) -> DataFrame:
    """Deliveries, distinct texts and first/last record time per (topic, id)."""
    posts = R.where_parsed(record_posts(log), F.col("post").isNotNull() & F.col("id").isNotNull())
    return posts.groupBy("topic", "id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("text").alias("n_texts"),
        F.min("record_ts").alias("first_ts"),
        F.max("record_ts").alias("last_ts"))


def late_posts(log: DataFrame, lag_limit_s: int = 3600) -> DataFrame:
    """Records whose post time is more than ``lag_limit_s`` before arrival."""
    p = record_posts(log).withColumn("post_time", parse_post_time(F.col("post_timestamp")))
    lag_us = F.unix_micros("record_ts") - F.unix_micros("post_time")
    late = R.where_parsed(p.select("topic", "partition", "offset", "id", "post_time", "record_ts", "post"),
                          F.col("post").isNotNull() & F.col("post_time").isNotNull()
                          & (lag_us > F.lit(lag_limit_s * 1_000_000)))
    return late.select("topic", "partition", "offset", "id", "post_time",
                       F.col("record_ts").alias("record_time"),
                       F.floor(lag_us / F.lit(1_000_000)).cast("long").alias("lag_s"))


def hourly_volume(log: DataFrame) -> DataFrame:
    """Records and distinct readable post ids per topic and arrival hour."""
    posts = record_posts(log).withColumn("hour", utc_hour(F.col("record_ts")))
    readable_id = F.when(F.col("post").isNotNull(), F.col("id"))
    return posts.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct(readable_id).alias("n_ids"))


# Relative standard error of the approximate distinct counts; 1% keeps the
# estimate within 5% of the exact count with a wide margin.
APPROX_RSD = 0.01


def approx_ids_per_hour(log: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct post ids per topic and hour (HyperLogLog++)."""
    posts = (R.where_parsed(record_posts(log), F.col("post").isNotNull() & F.col("id").isNotNull())
             .withColumn("hour", utc_hour(F.col("record_ts"))))
    return posts.groupBy("topic", "hour").agg(
        F.approx_count_distinct("id", rsd).cast("long").alias("n_ids_est"))


# Accuracy of the approximate percentiles: rank error at most 1/10000 of n.
PERCENTILE_ACCURACY = 10000


def ingest_latency_quantiles(log: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per topic and hour: post count and approximate delay percentiles."""
    timed = record_posts(log).withColumn("post_time", parse_post_time(F.col("post_timestamp")))
    p = R.where_parsed(timed.select("topic", "record_ts", "post_time", "post"),
                       F.col("post").isNotNull() & F.col("post_time").isNotNull())
    delay = (F.unix_micros("record_ts") - F.unix_micros("post_time")) / F.lit(1e6)
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    agg = (p.withColumn("hour", utc_hour(F.col("record_ts")))
           .groupBy("topic", "hour").agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return agg.select("topic", "hour", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def timestamp_audit(log: DataFrame, store: DataFrame) -> DataFrame:
    """Posts, missing and unparseable post timestamps per source."""
    readable = record_posts(log.where(F.col("topic").isin(RAW_TOPIC, WRAPPED_TOPIC)))
    posts = R.where_parsed(readable.select(F.col("topic").alias("source"),
                                           F.col("post_timestamp").alias("ts"), "post"),
                           F.col("post").isNotNull()).drop("post")
    docs = store.select(F.lit("scored_docs").alias("source"), F.col("doc.timestamp").alias("ts"))
    both = posts.unionByName(docs)
    return both.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("ts").isNull(), 1)).alias("n_missing"),
        F.count(F.when(F.col("ts").isNotNull() & parse_post_time(F.col("ts")).isNull(), 1))
        .alias("n_bad"))


def envelope_records(raw: DataFrame) -> DataFrame:
    """Relay raw-topic records into wrapped-topic records.

    Every record with a value is forwarded, valid JSON or not: the payload
    decoded as UTF-8 (bad bytes as U+FFFD) becomes the string ``message`` of
    an envelope. Key, partition and offset are kept, so order within a
    partition is preserved. Tombstones are skipped.
    """
    message = R.decode_utf8(F.col("value"))
    return raw.where(F.col("value").isNotNull()).select(
        "key", F.encode(R.wrap_envelope(message), "UTF-8").alias("value"),
        F.lit(WRAPPED_TOPIC).alias("topic"), "partition", "offset", "timestamp")


def envelope_message(wrapped: DataFrame) -> DataFrame:
    """``partition, offset, message`` read back from relayed envelopes."""
    env = F.from_json(R.payload_text(F.col("value")), "message string")
    return wrapped.select("partition", "offset", env["message"].alias("message"))


def relay_losses(log: DataFrame) -> DataFrame:
    """Per arrival hour on the raw topic: readable posts with an id, and how
    many of them have an id that never appears on the wrapped topic.

    Raw posts are first counted per (hour, id), so a hot id is one row per
    hour before the anti-join; the wrapped side is its distinct ids.
    """
    posts = R.where_parsed(record_posts(log).select("topic", "id", "record_ts", "post"),
                           F.col("post").isNotNull() & F.col("id").isNotNull())
    raw = (posts.where(F.col("topic") == RAW_TOPIC)
           .groupBy(utc_hour(F.col("record_ts")).alias("hour"), "id")
           .agg(F.count(F.lit(1)).alias("n")))
    relayed = posts.where(F.col("topic") == WRAPPED_TOPIC).select("id").distinct()
    missing = raw.join(relayed, "id", "left_anti").groupBy("hour").agg(F.sum("n").alias("n_missing"))
    totals = raw.groupBy("hour").agg(F.sum("n").alias("n_raw"))
    return (totals.join(missing, "hour", "left")
            .select("hour", F.col("n_raw").cast("long").alias("n_raw"),
                    F.coalesce(F.col("n_missing"), F.lit(0)).cast("long").alias("n_missing")))


def store_differences(log: DataFrame, store: DataFrame) -> DataFrame:
    """How each stored document compares with the first arrival of its id.

    Arrivals are reduced to one row per id before they meet the store, with
    partial minima per task. Returns ``id, n_records, status`` for each id of
    either side; status: not_stored, not_on_log, text_differs, time_differs or
    same.
    """
    first = F.min_by(F.struct("text", "timestamp"), F.struct(*ARRIVAL))
    arrivals = wrapped_posts(log).groupBy("id").agg(F.count(F.lit(1)).alias("n_records"), first.alias("sent"))
    status = (F.when(F.col("doc").isNull(), "not_stored")
              .when(F.col("sent").isNull(), "not_on_log")
              .when(~F.col("doc.tweet").eqNullSafe(F.col("sent.text")), "text_differs")
              .when(~F.col("doc.timestamp").eqNullSafe(F.col("sent.timestamp")), "time_differs")
              .otherwise("same"))
    return arrivals.join(store.select("id", "doc"), "id", "full").select(
        "id", F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"), status.alias("status"))
