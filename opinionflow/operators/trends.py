"""Words that posts use more than they usually do.

A post counts less with every hour, half as much after one half-life. Such a count follows from the one
before it and the posts since, so a word's counts are carried from one of its hours to the next, and no
hour reads the posts of earlier ones again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinionflow.functions.records import where_parsed
from opinionflow.functions.text import distinct_words
from opinionflow.functions.times import parse_post_time

#: Half-lives in hours of what counts as recent and as usual.
RECENT, USUAL = 6, 168
TOP = 10


def _faded_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds each word's ``recent`` and ``usual`` count at its hours; rows come in the order of words and hours."""
    last, before, recent, usual = None, 0, 0.0, 0.0
    for batch in batches:
        counts = []
        for word, hour, n in zip(batch["word"], batch["hour"], batch["n"], strict=True):
            age = hour - before
            recent, usual = (n + recent * 2 ** (-age / RECENT), n + usual * 2 ** (-age / USUAL)) if word == last else (float(n), float(n))
            last, before = word, hour
            counts.append((recent, usual))
        yield batch.assign(recent=[r for r, _ in counts], usual=[u for _, u in counts])


def _faded(counts: DataFrame) -> DataFrame:
    """``word, hour, n, until, recent, usual``; ``until`` is the word's next hour."""
    until = F.lead("hour").over(Window.partitionBy("word").orderBy("hour"))
    rows = counts.repartition("word").withColumn("until", until).sortWithinPartitions("word", "hour")
    return rows.mapInPandas(_faded_counts, "word string, hour long, n long, until long, recent double, usual double")


def trending_words(docs: DataFrame, top: int = TOP) -> DataFrame:
    """``hour, rank, word, n_posts, rise``: per hour, the words whose recent share is most above their usual one.

    ``docs`` has ``tweet`` and ``timestamp``. ``rise`` is in percentage points; ``n_posts`` are the hour's own.
    """
    hour = F.floor(F.unix_timestamp(parse_post_time(F.col("timestamp"))) / 3600)
    posts = where_parsed(docs.select(hour.alias("hour"), "tweet"), F.col("hour").isNotNull() & F.col("tweet").isNotNull())
    # The empty word stands for all posts.
    words = posts.select("hour", F.explode(F.concat(distinct_words(F.col("tweet")), F.array(F.lit("")))).alias("word"))
    counts = words.groupBy("word", "hour").agg(F.count(F.lit(1)).alias("n"))
    totals = _faded(counts.where("word = ''")).select(F.col("hour").alias("at"), F.col("recent").alias("all_recent"), F.col("usual").alias("all_usual")).checkpoint()
    # A word's recent count never exceeds its usual one. So many hours after its last post, its share has sunk below the usual one.
    most = totals.agg(F.max(F.log2(F.col("all_usual") / F.col("all_recent")))).first()[0] or 0.0
    hours = math.ceil(most / (1 / RECENT - 1 / USUAL)) + 1
    age = F.explode(F.sequence(F.lit(0), F.least(F.col("until") - F.col("hour") - 1, F.lit(hours)).cast("int")))
    later = _faded(counts.where("word != ''")).select("word", "n", "recent", "usual", "hour", age.alias("age"))
    rise = 100 * (F.col("recent") * F.pow(F.lit(2.0), -F.col("age") / RECENT) / F.col("all_recent")
                  - F.col("usual") * F.pow(F.lit(2.0), -F.col("age") / USUAL) / F.col("all_usual"))
    risen = (later.withColumn("at", F.col("hour") + F.col("age")).join(totals, "at").withColumn("rise", F.round(rise, 6)).where("rise > 0")
             .withColumn("rank", F.row_number().over(Window.partitionBy("at").orderBy(F.desc("rise"), "word"))).where(F.col("rank") <= top))
    return risen.select(F.timestamp_seconds(F.col("at") * 3600).alias("hour"), "rank", "word",
                        F.when(F.col("age") == 0, F.col("n")).otherwise(0).cast("long").alias("n_posts"), "rise")
