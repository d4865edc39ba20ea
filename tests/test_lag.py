"""Lags of consumer groups against plain counting, on a made-up log whose times and offsets disagree."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from opinionflow.operators import lag as LG
from opinionflow.schemas import CONSUMER_COMMITS, TOPIC_LOG

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def hour_of(at: dt.datetime) -> dt.datetime:
    return at.replace(minute=0, second=0, microsecond=0)


@pytest.mark.parametrize("block", [4, 1000])
def test_lags_equal_plain_counts(spark, block):
    rng = random.Random(block)
    log = [(None, None, "posts", p, o, START + dt.timedelta(minutes=20 * o + rng.choice((0, 0, 0, 400)))) for p in (0, 1) for o in range(3, 60)
           if rng.random() < 0.8]
    commits = [(group, topic, p, rng.randrange(0, 70), START + dt.timedelta(minutes=rng.randrange(100, 1500), seconds=k))
               for k in range(25) for group in ("a", "A") for topic, p in (("posts", 0), ("posts", 1), ("unknown", 0))]
    records, committed = spark.createDataFrame(log, TOPIC_LOG), spark.createDataFrame(commits, CONSUMER_COMMITS)
    hours = LG.commit_hours(committed, records).cache()
    got = {tuple(r[c] for c in LG.CONSUMER) + (r["hour"].astimezone(dt.timezone.utc),): (r["committed_offset"], r["lag"], r["n_commits"], r["n_resets"])
           for r in LG.with_lags(hours, LG.counts_between_positions(records, hours, block).cache()).collect()}

    last, wanted = hour_of(max([r[-1] for r in log] + [c[-1] for c in commits])), {}
    for consumer in {c[:3] for c in commits}:
        mine = sorted((c[4], c[3]) for c in commits if c[:3] == consumer)
        hour = hour_of(mine[0][0])
        while hour <= last:
            end = hour + dt.timedelta(hours=1)
            offset = [o for at, o in mine if at < end][-1]
            lag = sum(r[2:4] == consumer[1:] and r[4] >= offset and r[5] < end for r in log)
            resets = sum(b < a and hour <= at < end for (_, a), (at, b) in zip(mine, mine[1:]))
            wanted[(*consumer, hour)] = offset, lag, sum(hour <= at < end for at, _ in mine), resets
            hour = end
    assert got == wanted
