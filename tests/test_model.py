"""The classifier: save and load, the weight-table law and held-out checks."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from opinionflow.operators import model as M
from opinionflow.plans.common import SAVED
from opinionflow.session import newest_version

GOOD = ["great", "fun", "love", "smooth", "best"]
BAD = ["broken", "lag", "crash", "boring", "refund"]
FILLER = ["game", "the", "play", "map", "quest", "", "a"]


def corpus(spark, n=300, seed=11):
    """Labelled rows whose words carry the label (made up for the test)."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        positive = i % 3 != 0
        words = [rng.choice(GOOD if positive else BAD) for _ in range(rng.randint(1, 4))]
        words += [rng.choice(FILLER) for _ in range(rng.randint(0, 5))]
        rng.shuffle(words)
        text = " ".join(words).upper() if rng.random() < 0.2 else " ".join(words)
        rows.append((str(i), text, int(positive)))
    return spark.createDataFrame(rows, "id string, text string, positive int")


def test_save_load_keeps_predictions(spark, scratch):
    rows = corpus(spark)
    model = M.fit(rows)
    M.save(model, f"{scratch}/model")
    again = M.load(f"{scratch}/model")
    a = {r["id"]: r["prediction"] for r in M.score(model, rows).collect()}
    b = {r["id"]: r["prediction"] for r in M.score(again, rows).collect()}
    assert a == b


def test_weight_table_reproduces_model_predictions(spark):
    rows = corpus(spark)
    model = M.fit(rows)
    weights = M.export_weights(spark, model)
    by_model = {r["id"]: r["prediction"] for r in M.score(model, rows).collect()}
    by_join = {r["id"]: r["prediction"] for r in M.weights_margin(rows, ["id"], "text", weights).collect()}
    assert by_join == by_model
    assert weights.where(F.col("bucket") == M.INTERCEPT_BUCKET).count() == 1


def test_training_is_independent_of_partitioning(spark):
    rows = corpus(spark)
    a = M.fit(rows.repartition(1)).stages[-1]
    b = M.fit(rows.repartition(5)).stages[-1]
    assert abs(a.intercept - b.intercept) < 1e-9
    assert max(abs(x - y) for x, y in zip(a.coefficients.toArray(), b.coefficients.toArray())) < 1e-9


def test_held_out_accuracy_beats_majority(spark):
    rows = corpus(spark, n=600)
    held = (F.col("id").cast("int") % 5) == 0
    model = M.fit(rows.where(~held))
    test = M.score(model, rows.where(held))
    acc = test.agg(F.avg((F.col("prediction") == F.col("positive")).cast("double"))).first()[0]
    majority = test.agg(F.avg((F.col("positive") == 1).cast("double"))).first()[0]
    assert acc > majority


def test_equal_texts_get_equal_predictions(spark):
    rows = corpus(spark)
    model = M.fit(rows)
    twice = rows.unionByName(rows.withColumn("id", F.concat(F.lit("copy-"), "id")))
    per_text = M.score(model, twice).groupBy("text").agg(F.countDistinct("prediction").alias("k"))
    assert per_text.where("k > 1").count() == 0


def test_stand_in_weights_are_bucket_mod_7_minus_3(spark):
    w = {r["bucket"]: r["weight"] for r in M.rule_weights(spark).where("bucket < 9").collect()}
    assert w == {-1: 0.0, 0: -3.0, 1: -2.0, 2: -1.0, 3: 0.0, 4: 1.0, 5: 2.0, 6: 3.0, 7: -3.0, 8: -2.0}


def test_store_model_agreement_counts_each_post(spark, sf0001):
    from opinionflow.plans import model as jobs
    from opinionflow.plans.common import sentiment_model
    from opinionflow.operators import reports as RP

    got = jobs.store_model_agreement(spark, sf0001).collect()
    docs = RP.flatten(spark.read.parquet(f"{sf0001}/scored_docs.parquet")).where(F.col("tweet").isNotNull())
    scored = M.score(sentiment_model(spark, sf0001), docs.withColumnRenamed("prediction", "stored")
                     .withColumnRenamed("tweet", "text")).collect()
    assert sum(r["n_posts"] for r in got) == len(scored)
    assert sum(r["n_disagree"] for r in got) == sum(1 for r in scored if r["prediction"] != r["stored"])


def test_tuning_chooses_the_most_accurate_penalty(spark, sf0001, scratch):
    from opinionflow.plans.model import model_tune_penalty

    rows = model_tune_penalty(spark, sf0001, penalties=(0.001, 0.1), model_path=scratch + "/tuned").collect()
    best = max(rows, key=lambda r: (r["accuracy"], r["penalty"]))
    assert [r["chosen"] for r in rows] == [r is best for r in rows]
    assert len({r["n_rows"] for r in rows}) == 1
    saved = newest_version(spark, scratch + "/tuned", SAVED)
    assert M.load(saved).stages[-1].getRegParam() == best["penalty"]
