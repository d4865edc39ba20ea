"""Jobs that follow, release and rate: against plain computations on the landed tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from opinionflow.plans import feed, model
from opinionflow.streaming import feed as stream_feed


def test_training_accuracy(spark, sf0001, scratch):
    scored = model.sentiment_model_train(spark, sf0001, os.path.join(scratch, "model")).collect()
    row = model.training_accuracy(spark, sf0001).first()
    right = sum(r["prediction"] == r["positive"] for r in scored)
    assert tuple(row) == (len(scored), sum(r["positive"] for r in scored), right / len(scored))


def test_every_post_is_released_with_a_stamp(spark, sf0001, scratch):
    released = stream_feed.interval_flush_stamp(spark, sf0001, out_dir=os.path.join(scratch, "released"))
    posts = feed.feed_posts(spark, sf0001)
    assert sorted(r["id"] for r in released.collect()) == sorted(r["id"] for r in posts.collect())
    assert released.where(~F.col("timestamp").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d$")).count() == 0
