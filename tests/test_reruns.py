"""Jobs that run again: new input counts once, and nothing stored is lost or replaced."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from opinionflow.functions.records import with_object
from opinionflow.plans import model
from opinionflow.plans.common import sentiment_model
from opinionflow.schemas import TOPIC_LOG
from opinionflow.session import path_exists
from opinionflow.sources.corpus import corpus_elements, read_corpus, write_corpus
from opinionflow.streaming import feed as stream_feed


def land(df, tables: str, name: str) -> None:
    df.coalesce(1).write.mode("append").parquet(os.path.join(tables, f"{name}.parquet"))


def keys(df, *names: str) -> list[tuple]:
    return sorted(tuple(r) for r in df.select(*names).collect())


def test_a_feed_line_may_come_days_late(spark, scratch):
    lines = spark.range(4).select(
        F.col("id").alias("line_no"), (F.lit("2026-03-10").cast("timestamp") - F.make_dt_interval(F.col("id") * 2)).alias("received_at"),
        F.format_string('{"data": {"id": "%s", "text": "a"}}', "id").alias("line"))
    for part in ("line_no < 2", "line_no != 1"):  # line 0 lands twice
        land(lines.where(part), scratch, "feed_lines")
        got = stream_feed.feed_to_topic_ingest(spark, scratch, out_dir=os.path.join(scratch, "out"))
    assert keys(got, "line_no") == [(0,), (1,), (2,), (3,)]


def test_training_uses_the_rows_as_they_are_now(spark, scratch):
    def body(good: int) -> str:
        return "[" + ",".join(f'{{"id": {k}, "text": "{("fine", "awful")[k % 2]}", "positive": {good ^ k % 2}}}' for k in range(20)) + "]"
    for run, good in enumerate((1, 0)):
        tables = os.path.join(scratch, "tables")
        files = spark.createDataFrame([("app=1/a.json", body(good))], "path string, body string")
        files.write.mode("overwrite").parquet(os.path.join(tables, "corpus_files.parquet"))
        spark.catalog.clearCache()
        scored = model.sentiment_model_train(spark, tables, os.path.join(scratch, "models"))
        assert scored.where("prediction = positive").count() == 20, run
    assert len([x for x in os.listdir(os.path.join(scratch, "models")) if x.startswith("version=")]) == 2


@pytest.mark.parametrize("text", ['{"a": 1} junk', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}', '{"a": 1}] junk', '[{"a": 1}]', "junk"])
def test_text_after_a_json_value_is_not_ignored(spark, text):
    df = spark.createDataFrame([(text,), (' {"a": 1} ',)], "t string")
    assert [r["value"] is not None for r in with_object(df, "value", F.col("t")).collect()] == [False, True]


def test_a_corpus_body_is_exactly_one_array(spark):
    row = '{"id": 1, "text": "a", "positive": 1}'
    bodies = [f"[{row}]", f"[{row}] junk", row, f"[{row}][{row}]", f"[{row}", "[", f"[{row},\n{row}]\n"]
    files = spark.createDataFrame([(str(k), b) for k, b in enumerate(bodies)], "path string, body string")
    assert sorted(r["path"] for r in corpus_elements(files).collect()) == ["0", "6", "6"]


def test_a_path_without_scheme_lies_on_the_default_file_system(spark, scratch):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    try:
        conf.set("fs.defaultFS", "viewfs://elsewhere/")
        conf.set("fs.viewfs.mounttable.elsewhere.link./shared", f"file://{scratch}")
        assert path_exists(spark, "/shared") and not path_exists(spark, scratch)
    finally:
        conf.set("fs.defaultFS", before or "file:///")


def test_unfinished_versions_do_not_count(spark, scratch):
    rows = spark.createDataFrame([("1", "fine", 1), ("2", "awful", 0)], "id string, text string, positive int")
    write_corpus(rows, os.path.join(scratch, "corpus"))
    os.makedirs(os.path.join(scratch, "corpus", "version=99999999999999-000000000"))  # a write that stopped at once
    assert read_corpus(spark, os.path.join(scratch, "corpus")).count() == 2
    body = '[{"id": 1, "text": "fine", "positive": 1}, {"id": 2, "text": "awful", "positive": 0}]'
    spark.createDataFrame([("app=1/a.json", body)], "path string, body string").write.parquet(os.path.join(scratch, "corpus_files.parquet"))
    models = os.path.join(scratch, "models")
    trained = sentiment_model(spark, scratch, models)
    os.makedirs(os.path.join(models, "version=99999999999999-000000000", "metadata"))
    assert sentiment_model(spark, scratch, models).stages[-1].coefficients == trained.stages[-1].coefficients


def test_posts_are_scored_by_a_model_of_the_current_corpus(spark, scratch):
    post = json.dumps({"id": "a", "text": "fine fine", "timestamp": "2026-03-01T00:00:00"})  # a post made up for the test
    spark.createDataFrame([(None, json.dumps({"message": post}).encode(), "posts.wrapped", 0, 0, dt.datetime(2026, 3, 1))], TOPIC_LOG).write.parquet(
        os.path.join(scratch, "topic_log.parquet"))
    for good in (1, 0, 0):
        body = "[" + ",".join(f'{{"id": {k}, "text": "{("fine", "awful")[k % 2]}", "positive": {good ^ k % 2}}}' for k in range(20)) + "]"
        spark.createDataFrame([("app=1/a.json", body)], "path string, body string").write.mode("overwrite").parquet(
            os.path.join(scratch, "corpus_files.parquet"))
        spark.catalog.clearCache()
        assert [tuple(r) for r in model.batch_score_posts(spark, scratch).collect()] == [("a", "fine fine", "2026-03-01T00:00:00", float(good))]
