"""Classifiers of many groups of rows, all fitted at the same time.

Each group has a logistic regression of its own: hashed term counts, standardised within the group,
an L2 penalty and an intercept, fitted by L-BFGS. The term counts of a group of bounded size meet in one
task, which takes all steps there, so they are moved once, however many steps there are.

Larger groups are fitted together, each spread over many tasks. Their weights and gradients are rows by
(group, bucket), and the sums over reviews are grouped by these. Only a group's weights, which are no more
than there are buckets, ever meet in one task, where their next direction is computed.

Along a direction, a review's margin is a straight line. One pass over the margins therefore tries all
step lengths for all groups, and the number of Spark jobs depends on the number of steps alone.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinionflow.functions.text import term_counts, tokenize
from opinionflow.operators.model import INTERCEPT_BUCKET, MAX_ITER, REG_PARAM

#: Step lengths in the order in which they are preferred, in units of the first.
STEPS = [1.5 ** k for k in range(8)] + [0.5 ** k for k in range(1, 11)]
#: A step is right if it lowers the loss by this share of what the slope promises, and leaves at most this share of the slope.
DECREASE, FLATTER = 1e-4, 0.9
#: Buckets that count as varying within a group have a spread above this.
LEAST_SPREAD = 1e-9
#: Most term counts of a group that one task fits alone, which bounds the memory that this takes.
MOST_IN_A_TASK = 2_000_000


def _term_counts(rows: DataFrame) -> DataFrame:
    """``group, row, positive, buckets, n``: the buckets in each row's text and the count of each."""
    counted = term_counts(tokenize(rows.select("group", "row", "positive", "text"), "text", "tokens"), "tokens", "features")
    vector = F.unwrap_udt("features")
    return counted.select("group", "row", F.col("positive").cast("double").alias("positive"), vector["indices"].alias("buckets"), vector["values"].alias("n"))


def _next_way(slope: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, float]:
    """The next direction by the two loops of L-BFGS, and the length to try first. ``history`` holds each
    earlier step and the turn of the slope along it."""
    pairs = [(s, y) for s, y in history if s @ y > 0]
    found, shares = slope.copy(), []
    for s, y in reversed(pairs):
        shares.append(s @ found / (s @ y))
        found -= shares[-1] * y
    if pairs:
        found *= pairs[-1][0] @ pairs[-1][1] / (pairs[-1][1] @ pairs[-1][1])
    for (s, y), share in zip(pairs, reversed(shares), strict=True):
        found += (share - y @ found / (s @ y)) * s
    length = np.sqrt(found @ found)
    return -found, 1.0 if history else 1 / length if length else 0.0


def _fit_group(max_iter: int, reg_param: float) -> Callable[[pa.Table], pa.Table]:
    """Fit one group from its term counts: ``group, row, bucket, value``, the margin of each row and the weight of each bucket.
    Nothing if its rows are all of one class."""

    def fit(texts: pa.Table) -> pa.Table:
        size, positive = texts.num_rows, texts["positive"].to_numpy()
        if positive.min() == positive.max():
            nothing = texts.select(["group", "row"]).slice(0, 0)
            return nothing.append_column("bucket", pa.array([], pa.int32())).append_column("value", pa.array([], pa.float64()))
        row = np.repeat(np.arange(size), pc.list_value_length(texts["buckets"]).to_numpy())
        buckets, column = np.unique(pc.list_flatten(texts["buckets"]).to_numpy(), return_inverse=True)
        n = pc.list_flatten(texts["n"]).to_numpy()
        mean = np.bincount(column, n) / size
        spread = np.sqrt(np.maximum(np.bincount(column, n * n) - size * mean * mean, 0.0) / (size - 1))
        spread[spread <= LEAST_SPREAD] = np.inf  # counts that never differ weigh nothing
        x, centre = n / spread[column], mean / spread

        def moves(way: np.ndarray) -> np.ndarray:
            return np.bincount(row, x * way[column], size) + (way[-1] - way[:-1] @ centre)

        def slopes(margins: np.ndarray, weights: np.ndarray) -> np.ndarray:
            error = np.exp(-np.logaddexp(0.0, -margins)) - positive
            pull = np.bincount(column, x * error[row], len(buckets)) - centre * error.sum()
            return np.append(pull, error.sum()) / size + penalty * weights

        def loss(margins: np.ndarray, weights: np.ndarray) -> float:
            return (np.logaddexp(0.0, margins) - margins * positive).mean() + penalty * weights @ weights / 2

        # The intercept comes last and has no penalty.
        penalty = np.append(np.full(len(buckets), reg_param), 0.0)
        weights = np.append(np.zeros(len(buckets)), np.log(positive.mean() / (1 - positive.mean())))
        margins = np.full(size, weights[-1])
        slope, history = slopes(margins, weights), []
        for _ in range(max_iter):
            way, first = _next_way(slope, history)
            move, descent, now = moves(way), way @ slope, loss(margins, weights)
            lower, length = [], 0.0
            for t in (first * step for step in STEPS):
                there, held = margins + t * move, weights + t * way
                lost = loss(there, held)
                if lost <= now + DECREASE * t * descent:
                    lower.append((lost, t))
                    error = np.exp(-np.logaddexp(0.0, -there)) - positive
                    if abs(error @ move / size + penalty * held @ way) <= FLATTER * abs(descent):
                        length = t
                        break
            else:
                length = min(lower)[1] if lower else 0.0
            margins, weights, before = margins + length * move, weights + length * way, slope
            slope = slopes(margins, weights)
            history.append((length * way, slope - before))

        varied = np.isfinite(spread)
        value = np.concatenate([margins, (weights[:-1] / spread)[varied], [weights[-1] - weights[:-1] @ centre]])
        weighed = pa.array(np.append(buckets[varied], INTERCEPT_BUCKET), pa.int32())
        return pa.table({
            "group": pa.repeat(texts["group"][0], len(value)),
            "row": pa.concat_arrays([texts["row"].combine_chunks(), pa.nulls(len(weighed), texts["row"].type)]),
            "bucket": pa.concat_arrays([pa.nulls(size, pa.int32()), weighed]),
            "value": value})

    return fit


def _direction(history: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The next direction of one group, from ``history`` earlier steps."""

    def direction(weights: pd.DataFrame) -> pd.DataFrame:
        way, first = _next_way(weights["slope"].to_numpy(), [(weights[f"step{k}"].to_numpy(), weights[f"turn{k}"].to_numpy()) for k in range(history)])
        return weights.assign(way=way, first=first)

    return direction


def _chosen_step(loss: Column, slope: Column, tried: list[tuple[Column, Column, Column]]) -> Column:
    """The first of the (length, loss, slope) that is right, else the one that lowers the loss most, else none."""
    options = F.array(*[F.struct(loss_there.alias("loss"), length.alias("length"), F.abs(slope_there).alias("slope"))
                        for length, loss_there, slope_there in tried])
    lower = F.filter(options, lambda o: o["loss"] <= loss + DECREASE * o["length"] * slope)
    right = F.filter(lower, lambda o: o["slope"] <= FLATTER * F.abs(slope))
    return F.coalesce(F.get(right, F.lit(0))["length"], F.array_min(lower)["length"], F.lit(0.0))


def fit_groups(rows: DataFrame, stored: Callable[[DataFrame, str], DataFrame], max_iter: int = MAX_ITER,
               reg_param: float = REG_PARAM, most_in_a_task: int = MOST_IN_A_TASK) -> tuple[DataFrame, DataFrame]:
    """Fit a classifier to each group of ``rows`` (``group, row, text, positive``).

    ``row`` is a number of its own for each row. ``stored`` writes a table under a name and reads it back.
    Groups with more than ``most_in_a_task`` term counts are spread over many tasks. Returns ``row, margin``
    of the rows (positive above 0), and the weights ``group, bucket, weight`` on plain term counts, with the
    intercept at bucket -1. Groups whose rows are all of one class have neither.
    """
    texts = stored(_term_counts(rows), "texts")
    sizes = texts.groupBy("group").agg(F.sum(F.size("buckets")).alias("terms"), (F.min("positive") < F.max("positive")).alias("differ"))
    large = stored(sizes.where(F.col("terms") > most_in_a_task), "large")
    schema = texts.select("group", "row", F.lit(0).alias("bucket"), F.lit(0.0).alias("value")).schema
    for field in schema:
        field.nullable = True
    fitted = stored(texts.join(F.broadcast(large), "group", "left_anti").groupBy("group").applyInArrow(_fit_group(max_iter, reg_param), schema), "fitted")
    margins = fitted.where("row is not null").select("row", F.col("value").alias("margin"))
    weights = fitted.where("bucket is not null").select("group", "bucket", F.col("value").alias("weight"))
    large = large.where("differ")
    if large.isEmpty():
        return margins, weights
    more_margins, more_weights = _fit_large_groups(texts.join(F.broadcast(large), "group", "left_semi"), stored, max_iter, reg_param)
    return margins.unionByName(more_margins), weights.unionByName(more_weights)


def _fit_large_groups(rows: DataFrame, stored: Callable[[DataFrame, str], DataFrame], max_iter: int, reg_param: float) -> tuple[DataFrame, DataFrame]:
    """:func:`fit_groups` for groups of any size with rows of both classes, from their :func:`_term_counts`."""
    sizes = rows.groupBy("group").agg(F.count(F.lit(1)).alias("size"), F.avg("positive").alias("share"))
    sizes = stored(sizes, "sizes")
    counts = rows.select("group", "row", F.inline(F.arrays_zip(F.col("buckets").alias("bucket"), "n")))
    mean, squares = F.col("total") / F.col("size"), F.col("squares")
    spread = F.sqrt(F.greatest(squares - F.col("size") * mean * mean, F.lit(0.0)) / (F.col("size") - 1))
    scales = (counts.groupBy("group", "bucket").agg(F.sum("n").alias("total"), F.sum(F.col("n") * F.col("n")).alias("squares"))
              .join(sizes, "group").select("group", "bucket", spread.alias("spread"), (mean / spread).alias("centre")).where(F.col("spread") > LEAST_SPREAD))
    scales = stored(scales, "scales")
    ones = rows.select("group", "row", F.lit(INTERCEPT_BUCKET).alias("bucket"), F.lit(1.0).alias("x"))
    entries = stored(counts.join(scales, ["group", "bucket"]).select("group", "row", "bucket", (F.col("n") / F.col("spread")).alias("x"))
                     .unionByName(ones), "entries")

    odds = F.log(F.col("share") / (1 - F.col("share")))
    margins = stored(rows.join(sizes, "group").select("group", "row", "positive", odds.alias("margin")), "margins-0")
    penalty = F.when(F.col("bucket") != INTERCEPT_BUCKET, reg_param).otherwise(0.0)

    def slopes(margins: DataFrame) -> DataFrame:
        """``group, bucket, pull, all``: each bucket's sum of errors times counts, and the group's sum of errors."""
        error = 1 / (1 + F.exp(-F.col("margin"))) - F.col("positive")
        wrong = margins.select("group", "row", error.alias("error"))
        pulls = entries.join(wrong, ["group", "row"]).groupBy("group", "bucket").agg(F.sum(F.col("x") * F.col("error")).alias("pull"))
        return pulls.join(wrong.groupBy("group").agg(F.sum("error").alias("all")), "group")

    def slope() -> Column:
        return (F.col("pull") - F.col("centre") * F.col("all")) / F.col("size") + penalty * F.col("weight")

    intercepts = sizes.select("group", F.lit(INTERCEPT_BUCKET).alias("bucket"), F.lit(0.0).alias("centre"), odds.alias("weight"))
    weights = scales.select("group", "bucket", "centre", F.lit(0.0).alias("weight")).unionByName(intercepts)
    weights = stored(weights.join(slopes(margins), ["group", "bucket"]).join(sizes.select("group", "size"), "group").select(
        "group", "bucket", "centre", "size", "weight", slope().alias("slope")), "weights-0")

    # The loss and its slope at every step length, for all groups in one pass.
    sums = []
    for i, length in enumerate([0.0, *STEPS]):
        there = F.col("margin") + length * F.col("first") * F.col("move")
        lost = F.greatest(there, F.lit(0.0)) - there * F.col("positive") + F.log1p(F.exp(-F.abs(there)))
        sums += [F.sum(lost).alias(f"lost{i}"), F.sum((1 / (1 + F.exp(-there)) - F.col("positive")) * F.col("move")).alias(f"slope{i}")]
    tried = []
    for i, length in enumerate([0.0, *STEPS]):
        t = F.col("first") * length
        tried.append((t, F.col(f"lost{i}") / F.col("size") + F.col("held") / 2 + t * F.col("held_way") + t * t * F.col("way_way") / 2,
                      F.col(f"slope{i}") / F.col("size") + F.col("held_way") + t * F.col("way_way")))
    step = _chosen_step(tried[0][1], F.col("descent"), tried[1:])

    way, weight = F.col("way"), F.col("weight")
    for k in range(max_iter):
        schema = weights.select("*", F.lit(0.0).alias("way"), F.lit(0.0).alias("first")).schema
        ways = stored(weights.groupBy("group").applyInPandas(_direction(k), schema), f"ways-{k}")
        known = ways.groupBy("group").agg(
            F.first("size").alias("size"), F.first("first").alias("first"), F.sum(way * F.col("slope")).alias("descent"),
            F.sum(way * F.col("centre")).alias("shift"), *[F.sum(penalty * a * b).alias(name) for name, a, b in (
                ("held", weight, weight), ("held_way", weight, way), ("way_way", way, way))])
        known = stored(known, f"known-{k}")
        moves = entries.join(ways.select("group", "bucket", "way"), ["group", "bucket"]).groupBy("group", "row").agg(F.sum(F.col("x") * way).alias("move"))
        moving = stored(margins.join(moves, ["group", "row"]).join(known.select("group", "shift", "first"), "group").select(
            "group", "row", "positive", "margin", (F.col("move") - F.col("shift")).alias("move"), "first"), f"moving-{k}")

        steps = stored(moving.groupBy("group").agg(*sums).join(known, "group").select("group", step.alias("length")), f"steps-{k}")

        margins = stored(moving.join(steps, "group").select(
            "group", "row", "positive", (F.col("margin") + F.col("length") * F.col("move")).alias("margin")), f"margins-{k + 1}")
        moved = ways.withColumnRenamed("slope", "before").join(steps, "group").withColumn(f"step{k}", F.col("length") * way).withColumn(
            "weight", weight + F.col(f"step{k}"))
        weights = (moved.join(slopes(margins), ["group", "bucket"]).withColumn("slope", slope())
                   .withColumn(f"turn{k}", F.col("slope") - F.col("before")).drop("before", "way", "first", "length", "pull", "all"))
        weights = stored(weights, f"weights-{k + 1}")

    shift = weights.groupBy("group").agg(F.sum(F.col("weight") * F.col("centre")).alias("shift"))
    plain = weights.join(scales.select("group", "bucket", "spread"), ["group", "bucket"], "left").join(shift, "group").select(
        "group", "bucket", F.when(F.col("bucket") == INTERCEPT_BUCKET, F.col("weight") - F.col("shift"))
        .otherwise(F.col("weight") / F.col("spread")).alias("weight"))
    return margins.select("row", "margin"), plain
