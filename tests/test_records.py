"""Reading posts out of topic payloads and feed lines; post times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from opinionflow.functions import records as R
from opinionflow.functions.times import parse_post_time
from opinionflow.operators import feed as FD
from opinionflow.operators import topics as TP
from opinionflow.schemas import TOPIC_LOG

T0 = dt.datetime(2026, 3, 5, 12, 0, 0)


def log_df(spark, values, topic="posts.wrapped"):
    """Topic records with the given payloads (made up for the test)."""
    rows = [(None, v if v is None or isinstance(v, bytes) else v.encode("utf-8"), topic, 0, i,
             T0 + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_LOG)


def test_inner_post_fields_read_as_strings(spark):
    import json
    posts = ['{"text": "x"}', '{"id": 7, "text": "x", "z": 1}', '{"id": "8", "text": {"a": 1}}']
    df = log_df(spark, [json.dumps({"message": p}) for p in posts])
    got = [(r["id"], r["text"], r["post_timestamp"]) for r in TP.record_posts(df).orderBy("offset").collect()]
    assert got == [(None, "x", None), ("7", "x", None), ("8", '{"a":1}', None)]


def test_wrapped_status_first_that_applies(spark):
    values = [None, b"\xff\xfe{}", "oops", '[{"id":"1"}]', '{"m": 1}', '{"message": null}',
              '{"message": {"id": "1", "text": "x"}}', '{"message": ""}', '{"message": "[1]"}',
              '{"message": "{\\"text\\": \\"x\\"}"}', '{"message": "{\\"id\\": 3, \\"text\\": null}"}',
              '{"message": "{\\"id\\": 3, \\"text\\": \\"ok\\", \\"timestamp\\": \\"2026-03-01 10:00\\"}"}',
              '{"message": "{\\"id\\": 4, \\"text\\": \\"ok\\", \\"timestamp\\": \\"soon\\"}"}']
    got = [(r["status"], r["ts_ok"]) for r in TP.validate_wrapped(log_df(spark, values)).orderBy("offset").collect()]
    assert got == [("tombstone", False), ("not_utf8", False), ("bad_json", False), ("bad_json", False),
                   ("no_message", False), ("no_message", False), ("no_message", False),
                   ("bad_post", False), ("bad_post", False), ("no_id", False), ("no_text", False),
                   ("ok", True), ("ok", False)]


def test_encode_wrap_unwrap_parse_is_identity(spark):
    rows = [("1", "so good", "2026-03-01T10:00:00"), ("2", 'quote " back \\ tab \t é 😀', None),
            ("3", "", "2026-03-01T10:00:01")]
    df = spark.createDataFrame(rows, "id string, text string, timestamp string")
    raw = df.select(F.lit(None).cast("binary").alias("key"),
                    R.encode_post(F.col("id"), F.col("text"), F.col("timestamp")).alias("value"),
                    F.lit("posts.raw").alias("topic"), F.lit(0).alias("partition"),
                    F.col("id").cast("long").alias("offset"), F.lit(T0).alias("timestamp"))
    wrapped = TP.envelope_records(raw)
    back = TP.wrapped_posts(wrapped).select("id", "text", "timestamp").collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)
    messages = {r["offset"]: r["message"] for r in TP.envelope_message(wrapped).collect()}
    decoded = {r["offset"]: r["v"] for r in raw.select("offset", R.decode_utf8(F.col("value")).alias("v")).collect()}
    assert messages == decoded


def test_invalid_bytes_relay_as_replacement_characters(spark):
    raw = log_df(spark, [b"ab\xffc", None], topic="posts.raw")
    out = TP.envelope_message(TP.envelope_records(raw)).collect()
    assert [r["message"] for r in out] == ["ab�c"]


def test_post_time_shapes(spark):
    cases = [("2026-03-01T10:00:00", dt.datetime(2026, 3, 1, 10)),
             ("2026-03-01 10:00", dt.datetime(2026, 3, 1, 10)),
             ("2026-03-01T10:00:00.123456", dt.datetime(2026, 3, 1, 10, 0, 0, 123456)),
             ("2026-03-01T10:00:00.1234567", dt.datetime(2026, 3, 1, 10, 0, 0, 123456)),
             ("2026-03-01T10:00:00Z", None), ("2026-3-1T10:00:00", None), ("2026-03-01T10:00:60", None),
             ("2026-03-01T10:00.5", None), ("bad", None), (None, None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = [r[0] for r in df.select(parse_post_time(F.col("t"))).collect()]
    assert got == [c[1] for c in cases]


def test_feed_line_status(spark):
    lines = ["", "\r", "  ", "oops", "[1]", '{"x": 1}', '{"data": 5}', '{"data": {"text": "t"}}',
             '{"data": {"id": null, "text": "t"}}', '{"data": {"id": 1}}', '{"data": {"id": 1, "text": null}}',
             '{"data": {"id": 1, "text": "t"}}', '{"data": {"id": "1", "text": "t"}, "matching_rules": []}']
    df = spark.createDataFrame([(i, ln) for i, ln in enumerate(lines)], "n int, line string")
    got = [r["s"] for r in FD.classify(df).select("n", F.col("status").alias("s")).orderBy("n").collect()]
    assert got == ["keepalive", "keepalive", "keepalive", "bad_json", "bad_json", "no_data", "no_data",
                   "no_id", "no_id", "no_text", "no_text", "ok", "ok"]


def test_rejects_of_the_wrapped_topic_parse_each_record_once(spark, scratch):
    """Values are made up for the test, two of them broken on purpose."""
    log_df(spark, ['{"message": "{\\"id\\": 1, \\"text\\": \\"a\\"}"}', "{", '{"message": 5}']).write.parquet(f"{scratch}/log")
    log = spark.read.parquet(f"{scratch}/log")
    bad = TP.wrapped_rejects(log)
    assert {(r["offset"], r["status"]) for r in bad.collect()} == {(1, "bad_json"), (2, "no_message")}
    plan = bad._jdf.queryExecution().optimizedPlan().toString()
    once = TP.checked_wrapped(log)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("parseJson") <= once.count("parseJson")
