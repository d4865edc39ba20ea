"""Dashboard panels over the store of scored posts.

The store holds one document per post id (``id, doc{tweet, prediction,
timestamp}``); that uniqueness is the store's invariant, so "distinct ids"
of a class is its row count and no panel has to shuffle ids. Post times
are the zone-less strings as sent, read as UTC; rows without a readable time
are stored but left out of time-based panels. Time buckets align to the
epoch and empty buckets are absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinionflow.functions.records import where_parsed
from opinionflow.functions.text import distinct_words, tokenize
from opinionflow.functions.times import floor_time, parse_post_time

# Candidate bucket widths of the automatic time axis, in seconds:
# 1s 5s 10s 30s 1m 5m 10m 30m 1h 3h 12h 1d 7d 30d 365d.
AUTO_WIDTHS_S = [1, 5, 10, 30, 60, 300, 600, 1800, 3600, 10800, 43200, 86400, 604800, 2592000,
                 31536000]


def flatten(store: DataFrame) -> DataFrame:
    """``id, tweet, prediction, timestamp, post_time`` of each stored doc."""
    return store.select("id", F.col("doc.tweet").alias("tweet"),
                        F.col("doc.prediction").alias("prediction"),
                        F.col("doc.timestamp").alias("timestamp"),
                        parse_post_time(F.col("doc.timestamp")).alias("post_time"))


def in_range(docs: DataFrame, start=None, end=None) -> DataFrame:
    """Rows whose post time lies in [start, end); all rows without a range."""
    if start is None and end is None:
        return docs
    cond = F.col("post_time").isNotNull()
    if start is not None:
        cond = cond & (F.col("post_time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("post_time") < F.lit(end).cast("timestamp"))
    return where_parsed(docs, cond)


def _pct(count_col: str, *partition: str) -> F.Column:
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return F.lit(100.0) * F.col(count_col) / F.sum(count_col).over(w)


def share(docs: DataFrame) -> DataFrame:
    """Pie panel: ``prediction, n_posts, pct``.

    Ids are present and unique in the store, so a class's distinct ids are
    its rows: counting rows leaves the id column unread.
    """
    agg = docs.groupBy("prediction").agg(F.count(F.lit(1)).alias("n_posts"))
    # The window runs over one row per class only.
    return agg.withColumn("pct", _pct("n_posts"))


def timeline(docs: DataFrame, width_s: int = 3600) -> DataFrame:
    """Stacked bars: ``bucket_start, prediction, n`` for timed rows."""
    timed = where_parsed(docs, F.col("post_time").isNotNull())
    return (timed.groupBy(floor_time(F.col("post_time"), width_s).alias("bucket_start"), "prediction")
            .agg(F.count(F.lit(1)).alias("n")))


def histogram(docs: DataFrame, width: float = 1.0) -> DataFrame:
    """``bucket, n`` with bucket = floor(prediction / width) * width."""
    bucket = F.floor(F.col("prediction") / F.lit(width)) * F.lit(width)
    return docs.groupBy(bucket.cast("double").alias("bucket")).agg(F.count(F.lit(1)).alias("n"))


def auto_width(span_s: float | None, max_buckets: int = 100) -> int:
    """The smallest candidate width giving at most ``max_buckets`` buckets."""
    if span_s is None:
        return AUTO_WIDTHS_S[-1]
    for w in AUTO_WIDTHS_S:
        if span_s / w <= max_buckets:
            return w
    return AUTO_WIDTHS_S[-1]


def auto_interval_timeline(docs: DataFrame, max_buckets: int = 100, start=None, end=None) -> DataFrame:
    """Timeline whose width is chosen from the span of the counted rows.

    The span comes from one small aggregate (two scalars) or the range.
    """
    timed = where_parsed(in_range(docs, start, end), F.col("post_time").isNotNull())
    if start is not None and end is not None:
        span = (F.unix_micros(F.lit(end).cast("timestamp"))
                - F.unix_micros(F.lit(start).cast("timestamp")))
        span_s = timed.sparkSession.range(1).select(span).first()[0] / 1e6
    else:
        row = timed.agg((F.max(F.unix_micros("post_time")) - F.min(F.unix_micros("post_time")))
                        .alias("s")).first()
        span_s = None if row["s"] is None else row["s"] / 1e6
    width = auto_width(span_s, max_buckets)
    return timeline(timed, width).select(F.lit(width).cast("long").alias("width_s"), "*")


def share_by_bucket(docs: DataFrame, width_s: int = 86400) -> DataFrame:
    """Per time bucket and class: rows and their share of the bucket."""
    counts = timeline(docs, width_s)
    return counts.withColumn("pct", _pct("n", "bucket_start"))


def approx_share(docs: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Pie panel from approximate distinct id counts (HyperLogLog++).

    Classes whose estimate could be under ``exact_below`` are recounted
    exactly; that second pass reads only those (by definition small) classes.
    """
    est = docs.groupBy("prediction").agg(F.approx_count_distinct("id", rsd).alias("n_posts_est"))
    rows = est.collect()  # one row per class
    margin = 1.0 + 10 * rsd
    small = [r["prediction"] for r in rows if r["n_posts_est"] < exact_below * margin]
    if small:
        keys = [p for p in small if p is not None]
        cond = F.col("prediction").isin(keys) if keys else F.lit(False)
        if None in small:
            cond = cond | F.col("prediction").isNull()
        exact = (docs.where(cond).groupBy("prediction")
                 .agg(F.countDistinct("id").alias("_exact")))
        est = (est.join(exact, est["prediction"].eqNullSafe(exact["prediction"]), "left")
               .select(est["prediction"],
                       F.coalesce(F.col("_exact"), F.col("n_posts_est")).alias("n_posts_est")))
    return est.select("prediction", F.col("n_posts_est").cast("long").alias("n_posts_est"),
                      _pct("n_posts_est").alias("pct"))


def token_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each non-empty classifier token over all stored posts."""
    toks = tokenize(docs.where(F.col("tweet").isNotNull()), "tweet")
    return (toks.select(F.explode("tokens").alias("token")).where(F.col("token") != "")
            .groupBy("token").agg(F.count(F.lit(1)).alias("n_est")))


def top_tokens(docs: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ranked 1 upward.

    Counting is a partial aggregate (common tokens collapse in every task);
    ordering plus limit is a distributed top-k.
    """
    top = token_counts(docs).orderBy(F.col("n_est").desc(), F.col("token").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("n_est").desc(), F.col("token").asc())).cast("int"))
    return ranked.select("rank", "token", F.col("n_est").cast("long").alias("n_est"))


def export_documents(store: DataFrame) -> DataFrame:
    """``id, body``: the search document ``{"doc": {...}}`` as JSON text."""
    body = F.to_json(F.struct(F.col("doc").alias("doc")), {"ignoreNullFields": "false"})
    return store.select("id", body.alias("body"))


def driver_terms(docs: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` words that set each class most apart from the other.

    A post counts once per word. ``diff`` is the share of the day's negative
    posts that hold the word minus that of its positive ones, in percent. Words
    are ranked by the exact fraction (its numerator over the day's common
    denominator), equal ones by code point. Each task keeps its own best ``k``
    words of a day before they are ranked together.
    """
    posts = (docs.where(F.col("prediction").isin(0.0, 1.0) & F.col("tweet").isNotNull() & F.col("post_time").isNotNull())
             .select(F.to_date("post_time").alias("day"), (F.col("prediction") == 0).cast("long").alias("negative"), "tweet"))
    both = F.sum("negative"), F.sum(1 - F.col("negative"))
    days = (posts.groupBy("day").agg(both[0].alias("all_negative"), both[1].alias("all_positive"))
            .where((F.col("all_negative") > 0) & (F.col("all_positive") > 0)))
    terms = (posts.select("day", "negative", F.explode(distinct_words(F.col("tweet"))).alias("word"))
             .groupBy("day", "word").agg(both[0].alias("n_negative"), both[1].alias("n_positive")).join(days, "day"))

    def crossed(n: str, total: str):
        return F.col(n).cast("decimal(18,0)") * F.col(total).cast("decimal(18,0)")

    apart = crossed("n_negative", "all_positive") - crossed("n_positive", "all_negative")
    diff = F.lit(100.0) * (F.col("n_negative") / F.col("all_negative") - F.col("n_positive") / F.col("all_positive"))
    sided = (terms.withColumn("apart", apart).where("apart != 0")
             .withColumn("direction", F.when(F.col("apart") > 0, "negative").otherwise("positive")))
    order = Window.partitionBy("day", "direction").orderBy(F.abs("apart").desc(), "word")
    return (sided.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("day", "direction", "rank", "word", "n_negative", "n_positive", diff.alias("diff")))


def vocabulary_drift(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Per day, how many tokens of the posts are not among ``known`` (``token``).

    Tokens are counted per day first, so a very common one is a single row when
    it meets the known ones. Days without tokens are absent.
    """
    tokens = tokenize(docs.where(F.col("tweet").isNotNull() & F.col("post_time").isNotNull()), "tweet")
    counts = (tokens.select(F.to_date("post_time").alias("day"), F.explode("tokens").alias("token")).where("token != ''")
              .groupBy("day", "token").agg(F.count(F.lit(1)).alias("n")))
    seen = known.select("token").distinct().withColumn("seen", F.lit(True))
    unseen = F.col("seen").isNull()
    return (counts.join(seen, "token", "left").groupBy("day")
            .agg(F.sum("n").alias("n_tokens"), F.sum(F.when(unseen, F.col("n")).otherwise(0)).alias("n_unseen"),
                 F.count(F.when(unseen, 1)).alias("n_unseen_terms"))
            .withColumn("pct_unseen", F.lit(100.0) * F.col("n_unseen") / F.col("n_tokens")))
