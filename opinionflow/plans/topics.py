"""Jobs over the message topics: audits, load figures and first-wins posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinionflow.functions import records as R
from opinionflow.operators import lag as LG
from opinionflow.operators import load as LD
from opinionflow.operators import model as M
from opinionflow.operators import topics as TP
from opinionflow.plans.bucket_sql import stand_in_margins_ctes
from opinionflow.plans.common import materialize, output_dir, table
from opinionflow.schemas import POST, SCORED_DOC, WRAPPED_TOPIC
from opinionflow.session import join_path, new_version, run_dir
from opinionflow.sources.store import UniqueTable, as_documents, document_store, flat_store
from opinionflow.sources.write_log import WriteLog

# Instant used by the lag and follow jobs when none is given: the middle of
# the landed month.
DEFAULT_INSTANT = "2026-03-16 00:00:00"


MERGED_DOC = T.StructType([T.StructField("id", T.StringType()), T.StructField("run_id", T.LongType()),
                           T.StructField("batch_id", T.LongType()), *SCORED_DOC.fields])


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "topic_log")


def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.partition_summary(_log(spark, tables_dir))


def consumer_lag_report(spark: SparkSession, tables_dir: str, instant: str = DEFAULT_INSTANT) -> DataFrame:
    return TP.consumer_lag(_log(spark, tables_dir), instant)


def consumer_lag_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records had each consumer group not yet committed, hour by hour?

    Returns ``consumer_group, topic, partition, hour, committed_offset, lag, n_commits, n_resets``.
    """
    log, work = _log(spark, tables_dir), run_dir(spark, "consumer_lag_timeline")
    hours = materialize(LG.commit_hours(table(spark, tables_dir, "consumer_commits"), log), join_path(work, "hours"))
    counts = materialize(LG.counts_between_positions(log, hours), join_path(work, "counts"))
    return LG.with_lags(hours, counts).select(*LG.CONSUMER, "hour", "committed_offset", "lag", "n_commits", "n_resets")


def post_delivery_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.delivery_counts(_log(spark, tables_dir))


def late_post_report(spark: SparkSession, tables_dir: str, lag_limit_s: int = 3600) -> DataFrame:
    return TP.late_posts(_log(spark, tables_dir), lag_limit_s)


def hourly_post_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.hourly_volume(_log(spark, tables_dir))


def approx_distinct_ids_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.approx_ids_per_hour(_log(spark, tables_dir))


def distinct_posts_any_range(spark: SparkSession, tables_dir: str, ranges: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """How many distinct posts did each topic have in any range of hours?

    One pass over the log writes a sketch per topic and hour to ``hours/``; ``ranges`` (``range_start,
    range_end``, by default the last 1, 7 and 30 days at each day's end) are answered from these alone.
    """
    out = output_dir(spark, out_dir, "distinct_posts_any_range")
    hours = materialize(LD.hourly_ids(_log(spark, tables_dir)), new_version(join_path(out, "hours")))
    return LD.ids_in_ranges(hours, LD.trailing_ranges(hours) if ranges is None else ranges)


def topic_outage_report(spark: SparkSession, tables_dir: str, gap_s: int = 300) -> DataFrame:
    """When did a topic partition receive nothing, and was the rest of its topic silent too?"""
    return LD.outages(_log(spark, tables_dir), gap_s)


def approx_ingest_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.ingest_latency_quantiles(_log(spark, tables_dir))


def relay_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-topic posts per hour and how many never reach the wrapped topic."""
    return TP.relay_losses(_log(spark, tables_dir))


def timestamp_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.timestamp_audit(_log(spark, tables_dir), table(spark, tables_dir, "scored_docs"))


def scored_topic_validate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status of each wrapped-topic record; bad ones go to ``rejects/``."""
    out = output_dir(spark, out_dir, "scored_topic_validate")
    checked = materialize(TP.validate_wrapped(_log(spark, tables_dir)), join_path(out, "checked"))
    (checked.where(F.col("status") != "ok").select("partition", "offset", "value", "status")
     .write.mode("errorifexists").parquet(join_path(out, "rejects")))
    return checked.select("partition", "offset", "status", "ts_ok")


def first_wins_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first arrival of each post id on the wrapped topic."""
    first = TP.first_arrivals(TP.wrapped_posts(_log(spark, tables_dir)))
    return first.select("id", "text", "timestamp", "partition", "offset")


def store_insert_if_absent(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the first arrivals of the wrapped topic into a copy of the store.

    New ids are scored with the fixed stand-in weights; stored documents
    never change and are read in place (only new documents are written, to
    ``store/``). Returns the merged store ``id, tweet, prediction, timestamp``.
    """
    out = output_dir(spark, out_dir, "store_insert_if_absent")
    store = document_store(spark, join_path(out, "store"), base=table(spark, tables_dir, "scored_docs"))
    first = TP.first_arrivals(TP.wrapped_posts(_log(spark, tables_dir)))
    scored = M.weights_margin(first, ["id"], "text", M.rule_weights(spark))
    new = as_documents(first.join(scored, "id"))
    store.insert_if_absent(new, store.new_run())
    return flat_store(store.read())


def store_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay out the landed writes as a store, compact it and read it back.

    Returns ``run_id, batch_id, written_at, id, tweet, prediction, timestamp``.
    """
    store = WriteLog(spark, run_dir(spark, "store_compaction"))
    store.add(table(spark, tables_dir, "store_writes"))
    store.compact()
    return store.documents()


def store_runs_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the documents of all landed writes into one store that holds each id once, the earliest write winning.

    ``store/`` takes further writes for good, and a run on the same ``out_dir`` adds what is new. Documents
    without id go to ``rejects/`` with their write. Returns ``id, run_id, batch_id, tweet, prediction, timestamp``.
    """
    out = output_dir(spark, out_dir, "store_runs_merge")
    docs = table(spark, tables_dir, "store_writes").select("written_at", "run_id", "batch_id", F.posexplode("docs").alias("place", "doc"))
    docs = docs.select("written_at", "run_id", "batch_id", "place", "doc.*")
    docs.where("id is null").write.parquet(new_version(join_path(out, "rejects")))
    first = TP.first_arrivals(docs.where("id is not null"), ["written_at", "run_id", "batch_id", "place"])
    store = UniqueTable(spark, join_path(out, "store"), MERGED_DOC, "id")
    store.insert_if_absent(first, store.new_run())
    return store.read()


def store_log_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which posts were never stored, and which documents differ from what first arrived?"""
    return TP.store_differences(_log(spark, tables_dir), table(spark, tables_dir, "scored_docs"))


def strict_posts(wrapped: DataFrame) -> DataFrame:
    """Parse envelopes and inner posts in FAILFAST mode.

    Evaluating the result fails with the parser's error at the first record
    that is not valid JSON; tombstones and missing fields give nulls.
    """
    strict = {"mode": "FAILFAST"}
    env = F.from_json(R.payload_text(F.col("value")), "message string", strict)
    post = F.from_json(env["message"], POST, strict)
    return wrapped.select("partition", "offset", post.alias("p")).select(
        "partition", "offset", "p.id", "p.text", "p.timestamp")


def first_unparseable(wrapped: DataFrame) -> DataFrame:
    """The earliest record (arrival order) whose envelope or message is not
    one valid JSON object, with the reason."""
    text = R.payload_text(F.col("value"))
    env = R.parse_json(text)
    msg = R.text_member(env, "message")
    reason = (F.when(text.isNotNull() & (F.trim(text) != "") & (env.isNull() | (R.kind(env) != "OBJECT")),
                     F.lit("envelope is not a JSON object"))
              .when(msg.isNotNull() & (F.trim(msg) != "")
                    & (R.parse_json(msg).isNull() | (R.kind(R.parse_json(msg)) != "OBJECT")),
                    F.lit("message is not a JSON object")))
    bad = wrapped.select("timestamp", "partition", "offset", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())
    return bad.orderBy("timestamp", "partition", "offset").limit(1)


def strict_envelope_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the wrapped topic strictly, stopping at the first invalid record.

    Runs the FAILFAST parse over the whole topic. Returns one row:
    ``stopped`` (true when the parse failed), ``partition, offset, reason``
    of the earliest record that stops it (null when none does) and the
    parser's ``error`` message.
    """
    wrapped = _log(spark, tables_dir).where(F.col("topic") == WRAPPED_TOPIC)
    error = None
    try:
        strict_posts(wrapped).write.format("noop").mode("overwrite").save()
    except Exception as err:  # the strict parse stopping is the expected outcome here
        lines = str(err).splitlines()
        error = next((ln for ln in lines if "MALFORMED" in ln or "Exception:" in ln), lines[0])[:500]
    first = first_unparseable(wrapped).first() if error else None
    row = (error is not None, error,
           first["partition"] if first else None, first["offset"] if first else None,
           first["reason"] if first else None)
    return spark.createDataFrame([row], STRICT_RESULT)


STRICT_RESULT = "stopped boolean, error string, partition int, offset bigint, reason string"


# Reference SQL (DuckDB, tables as views) for the topic jobs.

TOPIC_PARTITION_SUMMARY_SQL = """
SELECT topic, partition, count(*) AS n_records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS n_missing,
       count(*) FILTER (WHERE key IS NULL) AS n_unkeyed,
       count(*) FILTER (WHERE value IS NULL) AS n_tombstones,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM topic_log GROUP BY topic, partition
"""

CONSUMER_LAG_REPORT_SQL = """
SELECT topic, partition,
       max("offset") FILTER (WHERE timestamp <= TIMESTAMPTZ '""" + DEFAULT_INSTANT + """+00') AS committed_offset,
       max("offset") + 1 AS end_offset,
       count(*) FILTER (WHERE timestamp > TIMESTAMPTZ '""" + DEFAULT_INSTANT + """+00') AS lag
FROM topic_log GROUP BY topic, partition
"""

CONSUMER_LAG_TIMELINE_SQL = """
WITH records AS (
  SELECT topic, partition, "offset", CAST(date_trunc('hour', timestamp AT TIME ZONE 'UTC') AS TIMESTAMP) AS hour FROM topic_log
),
commits AS (
  SELECT *, CAST(date_trunc('hour', committed_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS hour,
         committed_offset < lag(committed_offset) OVER (PARTITION BY consumer_group, topic, partition ORDER BY committed_at) AS back
  FROM consumer_commits
),
hours AS (
  SELECT consumer_group, topic, partition,
         unnest(generate_series(min(hour), (SELECT max(hour) FROM (SELECT hour FROM records UNION ALL SELECT hour FROM commits)),
                                INTERVAL 1 HOUR)) AS hour
  FROM commits GROUP BY consumer_group, topic, partition
),
positions AS (
  SELECT h.consumer_group, h.topic, h.partition, h.hour, arg_max(c.committed_offset, c.committed_at) AS committed_offset,
         count(*) FILTER (WHERE c.hour = h.hour) AS n_commits, count(*) FILTER (WHERE c.hour = h.hour AND c.back) AS n_resets
  FROM hours h JOIN commits c ON c.consumer_group = h.consumer_group AND c.topic = h.topic AND c.partition = h.partition AND c.hour <= h.hour
  GROUP BY ALL
)
SELECT p.*, (SELECT count(*) FROM records r WHERE r.topic = p.topic AND r.partition = p.partition
               AND r.hour <= p.hour AND r."offset" >= p.committed_offset) AS lag
FROM positions p
"""

# The post of a record: the value itself on the raw topic, the envelope's
# string message on the wrapped topic; both must be valid UTF-8 JSON objects.
_RECORD_POSTS_SQL = """
decoded AS (
  SELECT *, try(decode(value)) AS txt FROM topic_log
),
enveloped AS (
  SELECT *,
         CASE WHEN topic = 'posts.raw' AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt
              WHEN topic = 'posts.wrapped' AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                   AND json_type(json_extract(txt, '$.message')) = 'VARCHAR'
                   THEN json_extract_string(txt, '$.message') END AS post_txt
  FROM decoded
),
posts AS (
  SELECT topic, partition, "offset", timestamp AS record_ts,
         CASE WHEN json_valid(post_txt) AND json_type(post_txt) = 'OBJECT' THEN post_txt END AS post
  FROM enveloped
)"""

FIRST_WINS_DEDUP_SQL = """
WITH """ + _RECORD_POSTS_SQL + """,
counting AS (
  SELECT json_extract_string(post, '$.id') AS id, json_extract_string(post, '$.text') AS text,
         json_extract_string(post, '$.timestamp') AS timestamp, partition, "offset", record_ts
  FROM posts WHERE topic = 'posts.wrapped' AND post IS NOT NULL
)
SELECT id, text, timestamp, partition, "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY record_ts, partition, "offset") AS rn
  FROM counting WHERE id IS NOT NULL AND text IS NOT NULL) WHERE rn = 1
"""

HOURLY_POST_VOLUME_SQL = """
WITH """ + _RECORD_POSTS_SQL + """
SELECT topic, CAST(date_trunc('hour', record_ts AT TIME ZONE 'UTC') AS TIMESTAMP) AS hour,
       count(*) AS n_records, count(DISTINCT json_extract_string(post, '$.id')) AS n_ids
FROM posts GROUP BY ALL
"""

POST_DELIVERY_COUNTS_SQL = """
WITH """ + _RECORD_POSTS_SQL + """,
readable AS (
  SELECT topic, json_extract_string(post, '$.id') AS id, json_extract_string(post, '$.text') AS text,
         record_ts
  FROM posts WHERE post IS NOT NULL
)
SELECT topic, id, count(*) AS n_records, count(DISTINCT text) AS n_texts,
       min(record_ts) AS first_ts, max(record_ts) AS last_ts
FROM readable WHERE id IS NOT NULL GROUP BY topic, id
"""

# A post time: the zone-less string when shaped yyyy-MM-dd[T ]HH:mm[:ss[.f]].
_POST_TIME_SQL = """CASE WHEN regexp_full_match({ts}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)?')
     THEN try_cast(replace({ts}, 'T', ' ') AS TIMESTAMP) END"""

LATE_POST_REPORT_SQL = """
WITH """ + _RECORD_POSTS_SQL + """,
timed AS (
  SELECT topic, partition, "offset", json_extract_string(post, '$.id') AS id, record_ts,
         """ + _POST_TIME_SQL.format(ts="json_extract_string(post, '$.timestamp')") + """ AS post_time
  FROM posts WHERE post IS NOT NULL
)
SELECT topic, partition, "offset", id, post_time, record_ts AS record_time,
       CAST(floor((epoch_us(record_ts) - epoch_us(post_time)) / 1000000) AS BIGINT) AS lag_s
FROM timed WHERE post_time IS NOT NULL AND epoch_us(record_ts) - epoch_us(post_time) > 3600000000
"""

TIMESTAMP_PARSE_AUDIT_SQL = """
WITH """ + _RECORD_POSTS_SQL + """,
stamps AS (
  SELECT topic AS source, json_extract_string(post, '$.timestamp') AS ts FROM posts
  WHERE post IS NOT NULL AND topic IN ('posts.raw', 'posts.wrapped')
  UNION ALL
  SELECT 'scored_docs', doc.timestamp FROM scored_docs
)
SELECT source, count(*) AS n, count(*) FILTER (WHERE ts IS NULL) AS n_missing,
       count(*) FILTER (WHERE ts IS NOT NULL AND (""" + _POST_TIME_SQL.format(ts="ts") + """) IS NULL) AS n_bad
FROM stamps GROUP BY source
"""

SCORED_TOPIC_VALIDATE_SQL = """
WITH d AS (
  SELECT partition, "offset", value, try(decode(value)) AS txt FROM topic_log WHERE topic = 'posts.wrapped'
),
e AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS env FROM d
),
m AS (
  SELECT *, json_type(json_extract(env, '$.message')) AS msg_type,
         CASE WHEN json_type(json_extract(env, '$.message')) = 'VARCHAR'
              THEN json_extract_string(env, '$.message') END AS msg
  FROM e
),
p AS (
  SELECT *, CASE WHEN json_valid(msg) AND json_type(msg) = 'OBJECT' THEN msg END AS post FROM m
),
s AS (
  SELECT partition, "offset", post,
         CASE WHEN value IS NULL THEN 'tombstone'
              WHEN txt IS NULL THEN 'not_utf8'
              WHEN env IS NULL THEN 'bad_json'
              WHEN msg_type IS DISTINCT FROM 'VARCHAR' THEN 'no_message'
              WHEN post IS NULL THEN 'bad_post'
              WHEN coalesce(json_type(json_extract(post, '$.id')), 'NULL') = 'NULL' THEN 'no_id'
              WHEN coalesce(json_type(json_extract(post, '$.text')), 'NULL') = 'NULL' THEN 'no_text'
              ELSE 'ok' END AS status
  FROM p
)
SELECT partition, "offset", status,
       status = 'ok' AND (""" + _POST_TIME_SQL.format(ts="json_extract_string(post, '$.timestamp')") + """) IS NOT NULL
         AS ts_ok
FROM s
"""

STORE_INSERT_IF_ABSENT_SQL = """
WITH first AS (""" + FIRST_WINS_DEDUP_SQL + """),
new AS (SELECT * FROM first WHERE id NOT IN (SELECT id FROM scored_docs)),
""" + stand_in_margins_ctes("new", "id", "text") + """
SELECT id, doc.tweet AS tweet, doc.prediction AS prediction, doc.timestamp AS timestamp FROM scored_docs
UNION ALL
SELECT n.id, n.text, s.prediction, n.timestamp FROM new n JOIN scored s USING (id)
"""

RELAY_LOSS_REPORT_SQL = """
WITH """ + _RECORD_POSTS_SQL + """,
readable AS (
  SELECT topic, json_extract_string(post, '$.id') AS id, record_ts FROM posts WHERE post IS NOT NULL
),
raw AS (
  SELECT CAST(date_trunc('hour', record_ts AT TIME ZONE 'UTC') AS TIMESTAMP) AS hour, id
  FROM readable WHERE topic = 'posts.raw' AND id IS NOT NULL
),
relayed AS (SELECT DISTINCT id FROM readable WHERE topic = 'posts.wrapped' AND id IS NOT NULL)
SELECT hour, count(*) AS n_raw, count(*) FILTER (WHERE id NOT IN (SELECT id FROM relayed)) AS n_missing
FROM raw GROUP BY hour
"""

STORE_LOG_RECONCILE_SQL = """
WITH """ + _RECORD_POSTS_SQL + """,
arrivals AS (
  SELECT json_extract_string(post, '$.id') AS id, json_extract_string(post, '$.text') AS text,
         json_extract_string(post, '$.timestamp') AS sent_at,
         row_number() OVER (PARTITION BY json_extract_string(post, '$.id') ORDER BY record_ts, partition, "offset") AS place,
         count(*) OVER (PARTITION BY json_extract_string(post, '$.id')) AS n_records
  FROM posts
  WHERE topic = 'posts.wrapped' AND json_extract_string(post, '$.id') IS NOT NULL
    AND json_extract_string(post, '$.text') IS NOT NULL
),
first AS (SELECT * FROM arrivals WHERE place = 1)
SELECT coalesce(d.id, f.id) AS id, coalesce(n_records, 0) AS n_records,
       CASE WHEN d.id IS NULL THEN 'not_stored' WHEN f.id IS NULL THEN 'not_on_log'
            WHEN d.doc.tweet IS DISTINCT FROM f.text THEN 'text_differs'
            WHEN d.doc.timestamp IS DISTINCT FROM f.sent_at THEN 'time_differs' ELSE 'same' END AS status
FROM scored_docs d FULL JOIN first f ON d.id = f.id
"""

STORE_COMPACTION_SQL = """
SELECT run_id, batch_id, written_at, d.id AS id, d.tweet AS tweet, d.prediction AS prediction, d.timestamp AS timestamp
FROM (SELECT run_id, batch_id, written_at, unnest(docs) AS d FROM store_writes)
"""

STORE_RUNS_MERGE_SQL = """
WITH docs AS (
  SELECT run_id, batch_id, written_at, unnest(docs) AS doc, generate_subscripts(docs, 1) AS place FROM store_writes
)
SELECT doc.id AS id, run_id, batch_id, doc.tweet AS tweet, doc.prediction AS prediction, doc.timestamp AS timestamp
FROM docs WHERE doc.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doc.id ORDER BY written_at, run_id, batch_id, place) = 1
"""

TOPIC_OUTAGE_REPORT_SQL = """
WITH instants AS (SELECT DISTINCT topic, partition, timestamp FROM topic_log),
neighbours AS (
  SELECT topic, partition, timestamp AS started_at, lead(timestamp) OVER (PARTITION BY topic, partition ORDER BY timestamp) AS ended_at
  FROM instants
)
SELECT topic, partition, started_at, ended_at,
       CAST(floor((epoch_us(ended_at) - epoch_us(started_at)) / 1000000) AS BIGINT) AS silent_s,
       (SELECT count(*) FROM topic_log l WHERE l.topic = n.topic AND l.partition <> n.partition
          AND l.timestamp > n.started_at AND l.timestamp < n.ended_at) AS n_elsewhere
FROM neighbours n WHERE epoch_us(ended_at) - epoch_us(started_at) > 300000000
"""
