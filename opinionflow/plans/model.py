"""Jobs that train, evaluate, export and apply the sentiment classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinionflow.operators import corpus as C
from opinionflow.operators import model as M
from opinionflow.operators import topics as TP
from opinionflow.plans.common import materialize, model_folder, output_dir, save_version, sentiment_model, table, train_sentiment_model
from opinionflow.session import join_path, new_version, run_dir
from opinionflow.sources.corpus import training_rows


def _training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_rows(table(spark, tables_dir, "corpus_files"))


def sentiment_model_train(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the classifier on the current corpus files and score these rows.

    The model is saved as the newest version where scoring jobs load it; training accuracy is
    printed. Returns ``path, id, positive, prediction``.
    """
    model = train_sentiment_model(spark, tables_dir, model_path)
    scored = M.score(model, _training(spark, tables_dir)).select("path", "id", "positive", "prediction")
    acc = M.training_accuracy(scored).first()
    print(f"training accuracy: {acc['accuracy']} over {acc['n_rows']} rows")
    return scored


def training_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n_rows, n_positive, accuracy`` of the model on its training rows."""
    model = train_sentiment_model(spark, tables_dir)
    return M.training_accuracy(M.score(model, _training(spark, tables_dir)))


def _numeric_id(col: str = "id"):
    return F.col(col).try_cast("decimal(38,0)")


def holdout_accuracy_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on rows whose id is not divisible by 5, test on the rest.

    Returns ``n_train, n_test, test_accuracy, majority_accuracy``.
    """
    rows = _training(spark, tables_dir)
    held = F.coalesce(_numeric_id() % 5 == 0, F.lit(False))
    train, test = rows.where(~held), rows.where(held)
    model = M.fit(train)
    counts = train.agg(F.count(F.lit(1)).alias("n"),
                       F.count(F.when(F.col("positive") == 1, 1)).alias("pos")).first()
    majority = 1 if counts["pos"] * 2 >= counts["n"] else 0
    scored = M.score(model, test)
    res = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("prediction") == F.col("positive").cast("double")).cast("double")).alias("test_accuracy"),
        F.avg((F.col("positive") == F.lit(majority)).cast("double")).alias("majority_accuracy"))
    return res.select(F.lit(counts["n"]).cast("long").alias("n_train"), "n_test", "test_accuracy",
                      "majority_accuracy")


#: Penalties that the tuning tries, and its folds.
PENALTIES, FOLDS = (0.0001, 0.001, 0.01, 0.1), 5


def model_tune_penalty(spark: SparkSession, tables_dir: str, penalties: tuple[float, ...] = PENALTIES,
                       model_path: str | None = None) -> DataFrame:
    """Choose the classifier's penalty by cross-validation, then fit and save it with the best one.

    A row's fold is its id modulo 5, so copies of an id stay together; rows without a whole number as
    id are left out. Ties go to the larger penalty. The model is saved under ``model_path``, by
    default apart from the untuned one; scoring jobs load it when given that path. Returns
    ``penalty, n_rows, accuracy, chosen``.
    """
    number = F.when(F.col("id").rlike("^-?[0-9]+$"), _numeric_id())
    rows = _training(spark, tables_dir).select(
        F.pmod(number, F.lit(FOLDS)).cast("int").alias("fold"), "text", "positive").where("fold is not null")
    rows = materialize(rows, run_dir(spark, "model_tune_penalty"))
    folds = [fold for (fold,) in rows.select("fold").distinct().collect()]  # five at most
    results = []
    for penalty in sorted(penalties):
        n_rows = n_right = 0
        for fold in folds:
            model = M.fit(rows.where(F.col("fold") != fold), reg_param=penalty)
            held = M.score(model, rows.where(F.col("fold") == fold)).agg(
                F.count(F.lit(1)), F.count(F.when(F.col("prediction") == F.col("positive"), 1))).first()
            n_rows, n_right = n_rows + held[0], n_right + held[1]
        results.append((penalty, n_rows, n_right / n_rows if n_rows else None))
    best = max(results, key=lambda r: (r[2] or 0.0, r[0]))[0]
    if folds:
        save_version(M.fit(rows, reg_param=best), model_path or model_folder(spark, tables_dir, "tuned"))
    return spark.createDataFrame([(*r, r[0] == best) for r in results],
                                 "penalty double, n_rows bigint, accuracy double, chosen boolean")


def calibrated_probabilities(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Turn the classifier's scores into probabilities that can be taken at their word.

    By its id modulo 5, a row tests (0), calibrates (1) or trains; rows without a whole number as id are left
    out. The calibration is saved as the last stage of the model: its column ``calibrated`` is there for every
    scoring job that loads it. The mean squared error before and after is printed. Returns ``path, id,
    positive, part, p_raw, p`` of the rows that did not train.
    """
    number = F.when(F.col("id").rlike("^-?[0-9]+$"), _numeric_id())
    rows = _training(spark, tables_dir).withColumn("rest", F.pmod(number, F.lit(5))).where("rest is not null")
    rows = materialize(rows, run_dir(spark, "calibrated_probabilities"))
    model = M.calibrate(M.fit(rows.where("rest > 1")), rows.where("rest = 1"))
    save_version(model, model_path or model_folder(spark, tables_dir, "calibrated"))
    judged = M.probabilities(model, rows.where("rest < 2")).select(
        "path", "id", "positive", F.when(F.col("rest") == 0, "test").otherwise("calibration").alias("part"), "p_raw", "p")
    errors = judged.where("part = 'test'").agg(*[F.avg((F.col(p) - F.col("positive")) ** 2).alias(p) for p in ("p_raw", "p")]).first()
    print(f"mean squared error on test rows: {errors['p_raw']} before calibration, {errors['p']} after")
    return judged


def model_export_weights(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The classifier as ``bucket, weight`` rows (bucket -1: intercept), saved as Parquet."""
    weights = M.export_weights(spark, train_sentiment_model(spark, tables_dir))
    out = output_dir(spark, out_dir, "model_export_weights")
    version = new_version(join_path(out, "weights"))
    weights.write.parquet(version)
    return spark.read.parquet(version)


def model_top_weights(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The buckets pushing hardest to each class, with the corpus tokens in them."""
    weights = M.export_weights(spark, train_sentiment_model(spark, tables_dir))
    tokens = C.distinct_token_buckets(table(spark, tables_dir, "corpus_files"))
    return M.top_weights(weights, tokens, n)


def logistic_fit_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same regularised objective, minimised to convergence."""
    model = M.fit(_training(spark, tables_dir), max_iter=M.CONVERGED_MAX_ITER, tol=M.CONVERGED_TOL)
    save_version(model, model_folder(spark, tables_dir, "converged"))
    return M.export_weights(spark, model)


def batch_score_posts(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Score the first arrival of every post id on the wrapped topic.

    Loads the saved classifier. Returns ``id, text, timestamp, prediction``.
    """
    model = sentiment_model(spark, tables_dir, model_path)
    first = TP.first_arrivals(TP.wrapped_posts(table(spark, tables_dir, "topic_log")))
    return M.score(model, first.select("id", "text", "timestamp"))


def store_model_agreement(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """How far stored predictions have drifted from the current classifier.

    Stored documents keep the prediction of the model that scored them,
    while every retraining changes the model. This re-scores every stored
    post with text and counts, per UTC day of its post time (null day for
    posts without a readable time), how often the current model disagrees
    with the stored class. Returns ``day, n_posts, n_disagree, disagree_pct``.
    """
    from opinionflow.operators import reports as RP

    docs = RP.flatten(table(spark, tables_dir, "scored_docs")).where(F.col("tweet").isNotNull())
    model = sentiment_model(spark, tables_dir, model_path)
    rescored = M.score(model, docs.select("id", F.col("tweet").alias("text"),
                                          F.col("prediction").alias("stored"), "post_time"))
    differs = ~F.col("prediction").eqNullSafe(F.col("stored"))
    agg = rescored.groupBy(F.to_date("post_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count(F.when(differs, 1)).alias("n_disagree"))
    return agg.withColumn("disagree_pct", F.lit(100.0) * F.col("n_disagree") / F.col("n_posts"))
