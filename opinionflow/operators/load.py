"""Load and outages of topics: distinct posts of any range of hours, and stretches without records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinionflow.functions import records as R
from opinionflow.functions.times import utc_hour
from opinionflow.operators.topics import record_posts

#: Sketches have 2 ** SKETCH_SIZE registers, for a standard error of 0.8 %.
SKETCH_SIZE = 14
#: Days that the default ranges cover.
RANGE_DAYS = (1, 7, 30)


def hourly_ids(log: DataFrame) -> DataFrame:
    """``topic, hour, ids``: a sketch of the distinct post ids of each hour, which can be merged with others."""
    posts = R.where_parsed(record_posts(log).select("topic", "id", "record_ts", "post"), F.col("post").isNotNull() & F.col("id").isNotNull())
    return posts.groupBy("topic", utc_hour(F.col("record_ts")).alias("hour")).agg(F.hll_sketch_agg("id", SKETCH_SIZE).alias("ids"))


def trailing_ranges(hours: DataFrame) -> DataFrame:
    """``range_start, range_end``: the last 1, 7 and 30 days at the end of each day from the first hour's to the last's."""
    days = hours.agg(F.to_date(F.min("hour")).alias("first"), F.to_date(F.max("hour")).alias("last")).where("first is not null")
    ends = days.select(F.explode(F.sequence("first", "last")).alias("day"))
    ranges = ends.select("day", F.explode(F.array(*map(F.lit, RANGE_DAYS))).alias("days"))
    return ranges.select(F.date_sub("day", F.col("days") - 1).cast("timestamp").alias("range_start"), F.date_add("day", 1).cast("timestamp").alias("range_end"))


def ids_in_ranges(hours: DataFrame, ranges: DataFrame) -> DataFrame:
    """``topic, range_start, range_end, n_ids_est`` from the sketches of :func:`hourly_ids` alone."""
    covered = ranges.select("range_start", "range_end", F.explode(F.sequence(
        F.col("range_start"), F.col("range_end") - F.expr("interval 1 hour"), F.expr("interval 1 hour"))).alias("hour"))
    return hours.join(covered, "hour").groupBy("topic", "range_start", "range_end").agg(
        F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("n_ids_est"))


def outages(log: DataFrame, gap_s: int = 300) -> DataFrame:
    """Stretches of more than ``gap_s`` seconds in which a partition received no record.

    Two records within one slot of that length are never further apart, so a partition's records are first
    reduced to the first and last of each slot. Returns ``topic, partition, started_at, ended_at, silent_s``
    and ``n_elsewhere``, the records that the topic's other partitions received meanwhile.
    """
    gap = gap_s * 1_000_000
    records = log.select("topic", "partition", F.unix_micros("timestamp").alias("at")).withColumn("slot", F.floor(F.col("at") / gap))
    slots = records.groupBy("topic", "partition", "slot").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"))
    following = F.lead("first").over(Window.partitionBy("topic", "partition").orderBy("slot"))
    silent = slots.select("topic", "partition", F.col("last").alias("start"), following.alias("end")).where(F.col("end") - F.col("start") > gap)

    # Records of the topic up to an instant: those of earlier slots, and those before it in its own slot.
    earlier = F.sum("n").over(Window.partitionBy("topic").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    by_slot = slots.groupBy("topic", "slot").agg(F.sum("n").alias("n")).select("topic", "slot", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    instants = silent.select("topic", F.explode(F.array("start", F.col("end") - 1)).alias("instant"), F.col("end")).withColumn(
        "slot", F.floor(F.when(F.col("instant") == F.col("end") - 1, F.col("end")).otherwise(F.col("instant")) / gap)).drop("end").distinct()
    within = instants.join(records.groupBy("topic", "slot", "at").agg(F.count(F.lit(1)).alias("n")), ["topic", "slot"]).groupBy("topic", "slot", "instant").agg(
        F.sum(F.when(F.col("at") <= F.col("instant"), F.col("n")).otherwise(0)).alias("within"))
    until = within.join(by_slot, ["topic", "slot"]).select("topic", "instant", (F.col("earlier") + F.col("within")).alias("until"))
    at_start = until.select("topic", F.col("instant").alias("start"), F.col("until").alias("before"))
    at_end = until.select("topic", (F.col("instant") + 1).alias("end"), F.col("until").alias("after"))
    return silent.join(at_start, ["topic", "start"]).join(at_end, ["topic", "end"]).select(
        "topic", "partition", F.timestamp_micros("start").alias("started_at"), F.timestamp_micros("end").alias("ended_at"),
        F.floor((F.col("end") - F.col("start")) / 1_000_000).alias("silent_s"), (F.col("after") - F.col("before")).alias("n_elsewhere"))
