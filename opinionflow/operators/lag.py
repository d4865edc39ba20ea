"""How far consumer groups are behind their topics, hour by hour.

A partition may hold much of a log, so no task reads a whole one. Records are first counted between the
positions that groups have committed, in blocks of offsets; running totals of these counts give the lags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinionflow.functions.times import utc_hour

PARTITION = ["topic", "partition"]
CONSUMER = ["consumer_group", *PARTITION]
#: Offsets that are sorted together.
BLOCK = 65_536


def commit_hours(commits: DataFrame, log: DataFrame) -> DataFrame:
    """The position of each group at the end of every hour, from its first commit to the latest hour of ``log`` or ``commits``.

    Returns ``consumer_group, topic, partition, hour, committed_offset``, the commits within the hour
    (``n_commits``) and those that went back (``n_resets``).
    """
    at = commits.select(F.col("committed_at").alias("at")).unionByName(log.select(F.col("timestamp").alias("at")))
    last = F.lit(at.agg(utc_hour(F.max("at"))).first()[0]).cast("timestamp")

    before = F.lag("committed_offset").over(Window.partitionBy(*CONSUMER, "hour").orderBy("committed_at"))
    hours = (commits.withColumn("hour", utc_hour(F.col("committed_at"))).withColumn("back", F.col("committed_offset") < before)
             .groupBy(*CONSUMER, "hour").agg(
                 F.min_by("committed_offset", "committed_at").alias("first"), F.max_by("committed_offset", "committed_at").alias("committed_offset"),
                 F.count(F.lit(1)).alias("commits"), F.count_if("back").alias("resets")))
    by_hour, step = Window.partitionBy(*CONSUMER).orderBy("hour"), F.expr("interval 1 hour")
    back = F.coalesce(F.col("first") < F.lag("committed_offset").over(by_hour), F.lit(False))
    until = F.coalesce(F.lead("hour").over(by_hour) - step, last)
    filled = hours.select(*CONSUMER, F.col("hour").alias("committed"), "committed_offset", "commits", (F.col("resets") + back.cast("long")).alias("resets"),
                          F.sequence("hour", until, step).alias("hours")).withColumn("hour", F.explode("hours"))
    now = F.col("hour") == F.col("committed")
    return filled.select(*CONSUMER, "hour", "committed_offset", F.when(now, F.col("commits")).otherwise(0).alias("n_commits"),
                         F.when(now, F.col("resets")).otherwise(0).alias("n_resets"))


def counts_between_positions(log: DataFrame, hours: DataFrame, block: int = BLOCK) -> DataFrame:
    """Records of each partition by hour and by the highest committed position at or below their offset.

    Returns ``topic, partition, position, hour, n``; ``position`` is null below all of them. Each
    position has a row without an hour, too.
    """
    positions = hours.select(*PARTITION, F.col("committed_offset").alias("offset")).distinct()
    rows = log.select("topic", F.col("partition").cast("long").alias("partition"), "offset", utc_hour(F.col("timestamp")).alias("hour")).unionByName(
        positions.withColumn("position", F.col("offset")), allowMissingColumns=True).withColumn("block", F.floor(F.col("offset") / block))
    within = Window.partitionBy(*PARTITION, "block").orderBy("offset")  # equal offsets included
    counts = rows.withColumn("position", F.max("position").over(within)).groupBy(*PARTITION, "block", "position", "hour").agg(F.count("hour").alias("n"))
    lower = Window.partitionBy(*PARTITION).orderBy("block").rangeBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("position", F.coalesce("position", F.max("position").over(lower))).groupBy(*PARTITION, "position", "hour").agg(F.sum("n").alias("n"))


def with_lags(hours: DataFrame, counts: DataFrame) -> DataFrame:
    """``hours`` with ``lag``: the partition's records up to the hour's end that lie at the committed offset or above.

    These are all records until then, less those below the offset, plus those below it that only came
    later. The last kind is rare, as groups commit what they have read: only records with a later
    hour than some position above them are compared one by one.
    """
    ends = hours.select(*PARTITION, "hour", F.lit(0).cast("long").alias("n")).unionByName(counts.where("hour is not null").select(*PARTITION, "hour", "n"))
    so_far = Window.partitionBy(*PARTITION).orderBy("hour")
    arrived = ends.groupBy(*PARTITION, "hour").agg(F.sum("n").alias("n")).select(*PARTITION, "hour", F.sum("n").over(so_far).alias("arrived"))

    since = hours.groupBy(*PARTITION, F.col("committed_offset").alias("position")).agg(F.min("hour").alias("since"))
    lower = Window.partitionBy(*PARTITION).orderBy(F.asc_nulls_first("position")).rowsBetween(Window.unboundedPreceding, -1)
    higher = Window.partitionBy(*PARTITION).orderBy(F.desc_nulls_last("position")).rowsBetween(Window.unboundedPreceding, -1)
    places = counts.groupBy(*PARTITION, "position").agg(F.sum("n").alias("n")).join(since, [*PARTITION, "position"], "left").select(
        *PARTITION, "position", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("below"), F.min("since").over(higher).alias("passed"))

    late = (counts.select("topic", "partition", F.col("position").alias("under"), F.col("hour").alias("came"), "n")
            .join(places.select(*PARTITION, F.col("position").alias("under_too"), "passed"), PARTITION)
            .where(F.col("under").eqNullSafe(F.col("under_too")) & (F.col("came") > F.col("passed"))))
    asked = hours.select(*PARTITION, "hour", "committed_offset").distinct()
    later = asked.join(late, PARTITION).where("came > hour and (under is null or under < committed_offset)").groupBy(
        *PARTITION, "hour", "committed_offset").agg(F.sum("n").alias("later"))
    return (hours.join(arrived, [*PARTITION, "hour"]).join(places.withColumnRenamed("position", "committed_offset"), [*PARTITION, "committed_offset"])
            .join(later, [*PARTITION, "hour", "committed_offset"], "left")
            .withColumn("lag", F.col("arrived") - F.col("below") + F.coalesce("later", F.lit(0)))
            .select(*hours.columns, "lag"))
