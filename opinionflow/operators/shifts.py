"""Days on which opinion changed for good.

A tag's posts are first counted by day, so that all that ever meets in one task is one row per day. The
days are split where the negative share before and after differs most, measured by cumulative sums,
and both sides again, as long as the difference is too large to be chance.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinionflow.functions.records import where_parsed
from opinionflow.functions.times import parse_post_time

#: Days that each side of a shift has at least, and hundredths that its score exceeds.
SIDE_DAYS, SCORE = 3, 266


def tag_days(tagged: DataFrame) -> DataFrame:
    """``tag, day, n_posts, n_negative``; a post counts once for each of its tags."""
    posts = tagged.select("tags", F.col("doc.prediction").alias("prediction"), F.to_date(parse_post_time(F.col("doc.timestamp"))).alias("day"))
    usable = where_parsed(posts, F.col("day").isNotNull() & F.col("prediction").isin(0.0, 1.0))
    tags = F.explode(F.array_distinct(F.array_compact("tags"))).alias("tag")
    return usable.select(tags, "day", "prediction").groupBy("tag", "day").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count(F.when(F.col("prediction") == 0, 1)).alias("n_negative"))


def _split(posts: list[int], negative: list[int]) -> int | None:
    """The first of the later days at the best split, if there is one."""
    n, m = sum(posts), sum(negative)
    best, at, k, x = 0, None, sum(posts[:SIDE_DAYS - 1]), sum(negative[:SIDE_DAYS - 1])
    for day in range(SIDE_DAYS, len(posts) - SIDE_DAYS + 1):
        k, x = k + posts[day - 1], x + negative[day - 1]
        if (score := (x * n - k * m) ** 2) > best:
            best, at = score, day
    return at if 100 * best > SCORE * n * m * (n - m) else None


def _tag_shifts(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day")
    posts, negative = days["n_posts"].tolist(), days["n_negative"].tolist()
    shifts, spans = [], [(0, len(posts))]
    while spans:
        start, stop = spans.pop()
        if at := _split(posts[start:stop], negative[start:stop]):
            shifts.append(start + at)
            spans += [(start, start + at), (start + at, stop)]
    edges = [0, *sorted(shifts), len(posts)]
    shares = [100.0 * sum(negative[a:b]) / sum(posts[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
    return pd.DataFrame({"tag": days["tag"].iloc[0], "day": days["day"].iloc[edges[1:-1]], "pct_before": shares[:-1], "pct_after": shares[1:]})


def opinion_shifts(tagged: DataFrame) -> DataFrame:
    """``tag, day, pct_before, pct_after``: from ``day`` on, the negative share is another one."""
    return tag_days(tagged).groupBy("tag").applyInPandas(_tag_shifts, "tag string, day date, pct_before double, pct_after double")
