"""The sentiment classifier: fit, save, load, score and export as weights.

The model is the MLlib pipeline ``Tokenizer -> HashingTF(2^18) ->
LogisticRegression``: lower-cased whitespace tokens, hashed term counts with
no IDF, and an L2-regularised, standardised binary logistic regression with
an intercept. Scoring is a narrow map (the coefficients travel to every task
once); scoring with an exported weight table is a join against at most
2^18 + 1 weight rows, which is why that table may always be broadcast.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinionflow.functions.text import NUM_BUCKETS, sparse_entries, term_counts, tokenize

# Training settings of the classifier: at most 10 L-BFGS iterations and an
# L2 penalty of 0.001 on standardised features.
MAX_ITER = 10
REG_PARAM = 0.001
# Settings of the fit run to convergence: same objective, stop when the
# relative change of the objective falls below 1e-6.
CONVERGED_MAX_ITER = 10000
CONVERGED_TOL = 1e-6

INTERCEPT_BUCKET = -1
WEIGHTS_SCHEMA = T.StructType([T.StructField("bucket", T.IntegerType()),
                               T.StructField("weight", T.DoubleType())])


def pipeline(max_iter: int = MAX_ITER, reg_param: float = REG_PARAM, tol: float = 1e-6) -> Pipeline:
    return Pipeline(stages=[
        Tokenizer(inputCol="text", outputCol="words"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=NUM_BUCKETS),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                           regParam=reg_param, tol=tol),
    ])


# Fewest training rows per partition. Every partition sends a dense 2^18
# gradient (2 MB) per iteration, so partitions much smaller than this cost
# more in merging than they save in parallel work.
ROWS_PER_FIT_PARTITION = 50_000


def fit(rows: DataFrame, max_iter: int = MAX_ITER, reg_param: float = REG_PARAM,
        tol: float = 1e-6) -> PipelineModel:
    """Fit the classifier on ``text, positive`` rows (both non-null).

    The rows are cached once, counted, and spread round-robin over as many
    partitions as their number warrants (corpus bodies are large single rows,
    so one file's rows otherwise come out of one task), up to the cluster's
    parallelism.
    """
    train = rows.select("text", F.col("positive").cast("double").alias("label")).persist()
    try:
        n_rows = train.count()
        parallel = max(train.sparkSession.sparkContext.defaultParallelism, train.rdd.getNumPartitions())
        parts = max(1, min(parallel, -(-n_rows // ROWS_PER_FIT_PARTITION)))
        return pipeline(max_iter, reg_param, tol).fit(train.repartition(parts))
    finally:
        train.unpersist()


def save(model: PipelineModel, path: str) -> None:
    """Save the model to a new folder (an existing folder is never replaced)."""
    model.write().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(model: PipelineModel, df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``prediction`` (0.0 or 1.0) to rows with non-null text."""
    cols = df.columns
    renamed = df if text_col == "text" else df.withColumn("text", F.col(text_col))
    out = model.transform(renamed)
    keep = cols + ([] if "prediction" in cols else ["prediction"])
    return out.select(*keep)


def calibrate(model: PipelineModel, rows: DataFrame) -> PipelineModel:
    """``model`` with one more stage that corrects its probabilities by isotonic regression on ``rows``.

    The stage adds ``calibrated``: of all functions that never fall as the model's probability rises, the one
    closest to the votes. Without rows the model stays as it is.
    """
    if rows.isEmpty():
        return model
    judged = model.transform(rows.withColumn("label", F.col("positive").cast("double")))
    isotonic = IsotonicRegression(featuresCol="probability", featureIndex=1, labelCol="label", predictionCol="calibrated")
    return PipelineModel([*model.stages, isotonic.fit(judged.select("probability", "label"))])


def probabilities(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``p_raw``, the probability of a positive text, and ``p``, the calibrated one."""
    judged = model.transform(rows)
    raw = F.unwrap_udt("probability")["values"][1]
    better = F.col("calibrated") if "calibrated" in judged.columns else raw
    return judged.select(*rows.columns, raw.alias("p_raw"), better.alias("p"))


def training_accuracy(scored: DataFrame) -> DataFrame:
    """Rows, positives and the share predicted right, as one row."""
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("positive") == 1, 1)).alias("n_positive"),
        F.avg((F.col("prediction") == F.col("positive").cast("double")).cast("double"))
        .alias("accuracy"))


def export_weights(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Non-zero bucket weights on the raw count scale plus the intercept (-1).

    MLlib reports coefficients in the original feature space even when it
    standardises internally, so margin = intercept + sum(count * weight).
    The table is bounded by the hash width, not by the data.
    """
    lr = model.stages[-1]
    coef = lr.coefficients.toArray()
    nz = np.nonzero(coef)[0]
    rows = [(int(i), float(coef[i])) for i in nz] + [(INTERCEPT_BUCKET, float(lr.intercept))]
    return spark.createDataFrame(rows, WEIGHTS_SCHEMA)


def features(df: DataFrame, key: list[str], text_col: str) -> DataFrame:
    """Sparse hashed token counts, one row per (key, bucket): ``bucket, n``.

    Rows whose text has no token keep one row with null bucket so that a
    scorer still sees them.
    """
    toks = tokenize(df.select(*key, text_col), text_col, "_tokens")
    vec = term_counts(toks, "_tokens", "_features")
    return (vec.select(*key, F.explode_outer(sparse_entries(F.col("_features"))).alias("_e"))
            .select(*key, F.col("_e.bucket").alias("bucket"), F.col("_e.n").cast("long").alias("n")))


def weights_margin(df: DataFrame, key: list[str], text_col: str, weights: DataFrame) -> DataFrame:
    """Score by joining hashed counts with a ``bucket, weight`` table.

    Returns ``key..., margin, prediction`` with prediction 1.0 when
    intercept + sum(count * weight) > 0. The weight table has at most one
    row per bucket (2^18 + 1), so it is broadcast and the exploded counts
    never shuffle; only one partial sum per row and task does.
    """
    w = F.broadcast(weights.where(F.col("bucket") >= 0).select("bucket", "weight"))
    feats = features(df.where(F.col(text_col).isNotNull()), key, text_col)
    summed = (feats.join(w, "bucket", "left")
              .groupBy(*key)
              .agg(F.sum(F.coalesce(F.col("n") * F.col("weight"), F.lit(0))).alias("_sum")))
    margin = F.col("_sum") + F.lit(intercept_of(weights))
    return summed.select(*key, margin.alias("margin"),
                         F.when(margin > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"))


def intercept_of(weights: DataFrame) -> float:
    """The intercept row of a weight table (0 when absent): one scalar."""
    row = weights.where(F.col("bucket") == INTERCEPT_BUCKET).agg(F.sum("weight")).first()
    return float(row[0]) if row and row[0] is not None else 0.0


def rule_weights(spark: SparkSession) -> DataFrame:
    """A fixed stand-in weight table: weight = (bucket mod 7) - 3, intercept 0.

    Lets scoring and reporting be checked without training. Built with
    ``range`` on the cluster, one row per bucket.
    """
    buckets = spark.range(NUM_BUCKETS).select(
        F.col("id").cast("int").alias("bucket"),
        (F.pmod(F.col("id"), F.lit(7)) - F.lit(3)).cast("double").alias("weight"))
    return buckets.unionByName(spark.createDataFrame([(INTERCEPT_BUCKET, 0.0)], WEIGHTS_SCHEMA))


def top_weights(weights: DataFrame, token_buckets: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` buckets pushing hardest towards each class, with their tokens.

    ``direction`` is ``positive`` (weights above 0) or ``negative`` (below 0),
    ranked by absolute weight, ties by smaller bucket. ``tokens`` are the
    sorted distinct tokens hashing to the bucket (empty when none).
    """
    w = weights.where(F.col("bucket") >= 0)
    pos = (w.where(F.col("weight") > 0).orderBy(F.col("weight").desc(), F.col("bucket").asc())
           .limit(n).withColumn("direction", F.lit("positive")))
    neg = (w.where(F.col("weight") < 0).orderBy(F.col("weight").asc(), F.col("bucket").asc())
           .limit(n).withColumn("direction", F.lit("negative")))
    top = pos.unionByName(neg)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.partitionBy("direction").orderBy(F.abs("weight").desc(), F.col("bucket").asc())))
    toks = (token_buckets.join(F.broadcast(top.select("bucket")), "bucket")
            .groupBy("bucket").agg(F.array_sort(F.collect_set("token")).alias("tokens")))
    return (ranked.join(toks, "bucket", "left")
            .select("direction", F.col("rank").cast("int").alias("rank"),
                    F.col("bucket").cast("int").alias("bucket"), "weight",
                    F.coalesce(F.col("tokens"), F.array().cast("array<string>")).alias("tokens")))
