"""Fitted models: held-out quality, value ranges, tiers, and identical scores after reload.

Models have no exact reference, so these tests check laws: the category
model beats the majority class by a wide margin, the escalation model
ranks escalations well and finds most of them, and a saved and reloaded
pair of models scores every ticket exactly as before.
"""

import math

import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F

from deskpulse.operators import evaluation, features, models
from deskpulse.operators.boosting import SparseGBTClassifier
from deskpulse.plans import ml
from deskpulse.plans.ml import ModelData


@pytest.fixture(scope="module")
def fitted(spark, sf01):
    data = ModelData(spark, sf01)
    cat = data.fit_category()
    esc = data.fit_escalation()
    yield data, cat, esc


def test_category_model_beats_majority_class(fitted):
    data, cat, _ = fitted
    pred = models.category_predictions(cat, data.part(data.category_split, "test"))
    r = pred.agg(
        F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("acc"),
        F.min("confidence").alias("lo"), F.max("confidence").alias("hi"),
    ).first()
    assert r["acc"] >= 0.90
    k = len(cat.labels)
    assert 1.0 / k - 1e-9 <= r["lo"] and r["hi"] <= 1.0 + 1e-9
    assert {x["predicted"] for x in pred.select("predicted").distinct().collect()} <= set(cat.labels)


def test_escalation_model_ranks_and_recalls(fitted):
    data, _, esc = fitted
    pred = models.escalation_predictions(esc, data.part(data.escalation_split, "test"))
    auc = evaluation.roc_auc(pred, "label", "probability").first()["roc_auc"]
    recall = pred.where("label = 1").agg(F.avg(F.col("prediction").cast("double"))).first()[0]
    assert auc >= 0.75 and recall >= 0.70
    assert 1 <= esc.rounds <= 200


def test_feature_importance_and_top_terms(spark, fitted):
    _, cat, esc = fitted
    imp = {r["feature"]: r["importance"] for r in models.feature_importance(spark, esc).collect()}
    assert set(imp) == {"priority", "channel", "category", "sla_breached"}
    assert all(v >= 0 for v in imp.values()) and sum(imp.values()) <= 1.0 + 1e-9
    terms = models.top_terms(spark, cat).collect()
    for label in cat.labels:
        rows = [r for r in terms if r["category"] == label]
        assert len(rows) == min(15, len(cat.vocabulary))
        coefs = [r["coefficient"] for r in sorted(rows, key=lambda r: r["rank"])]
        assert coefs == sorted(coefs, reverse=True)
    billing = {r["term"] for r in terms if r["category"] == "billing"}
    assert any("invoice" in t or "refund" in t or "charge" in t for t in billing)


def test_scores_reload_identically(spark, fitted, scratch):
    data, cat, esc = fitted
    before = models.score_tickets(data.training_set, cat, esc, "2026-01-01 00:00:00")
    models.save_models(f"{scratch}/models", cat, esc)
    fresh = spark.newSession()
    cat2, esc2 = models.load_models(fresh, f"{scratch}/models")
    after = models.score_tickets(data.training_set, cat2, esc2, "2026-01-01 00:00:00")
    cols = ["ticket_id", "predicted_category", "category_confidence", "escalation_probability",
            "escalation_prediction", "escalation_risk_tier"]
    assert before.select(cols).exceptAll(after.select(cols)).count() == 0
    assert after.select(cols).exceptAll(before.select(cols)).count() == 0
    r = before.agg(F.min("escalation_probability"), F.max("escalation_probability"),
                   F.count_distinct("scored_at")).first()
    assert 0.0 <= r[0] and r[1] <= 1.0 and r[2] == 1
    bad = before.where(
        (F.col("escalation_prediction") == 1) & (F.col("escalation_probability") < 0.5)
    ).count()
    assert bad == 0


def test_boosting_ends_with_patience(fitted):
    losses = fitted[2].validation_loss
    assert len(losses) == min(200, fitted[2].rounds + 20) and min(losses) == losses[fitted[2].rounds - 1]


def test_sparse_boosting_equals_mllib(spark, scratch):
    from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
    from pyspark.ml.functions import array_to_vector, vector_to_array

    draw = lambda seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1000))
    rows = spark.range(3_000).select(
        "id", array_to_vector(F.array(*[F.greatest(draw(i) - 250 * i, F.lit(0)).cast("double") % 9 / 8 for i in range(4)])).alias("dense"),
        (draw(7) < 80).alias("held_out"), (1.0 + draw(8) % 3).alias("weight"), draw(9).alias("noise"),
    )
    x = vector_to_array("dense")
    label = ((x[0] > 0.5).cast("int") + (x[1] * x[2] > 0.1).cast("int") + (F.col("noise") < 150).cast("int") == 1).cast("double")
    # Half of the vectors are stored sparsely, as text features are.
    sparse = F.udf(lambda v: Vectors.sparse(4, [(i, x) for i, x in enumerate(v) if x]), VectorUDT())
    rows = rows.withColumn("label", label).withColumn("features", F.when(F.col("noise") < 500, sparse("dense")).otherwise(F.col("dense")))
    rows = rows.cache()
    settings = dict(weightCol="weight", maxIter=12, maxDepth=3, stepSize=0.3, checkpointInterval=5)
    whole = GBTClassifier(**settings).fit(rows.where("not held_out"))
    booster = SparseGBTClassifier(99, validationIndicatorCol="held_out", **settings)
    booster.fit(rows).write().save(f"{scratch}/model")
    found = GBTClassificationModel.load(f"{scratch}/model")
    chances = lambda model: [r[0][1] for r in model.transform(rows).orderBy("id").select("probability").collect()]
    assert chances(found) == pytest.approx(chances(whole), abs=1e-9)
    assert list(found.featureImportances.toArray()) == pytest.approx(list(whole.featureImportances.toArray()), abs=1e-9)
    assert booster.validation_loss == pytest.approx(whole.evaluateEachIteration(rows.where("held_out")), abs=1e-9)
    rows.unpersist()


def test_patience_rule():
    losses = [5, 4, 3, 3.5, 3.2, 3.1, 3.05, 3.01]
    assert models.patience_rounds(losses, 3) == 3
    assert models.patience_rounds([3, 2, 1], 20) == 3


def test_tfidf_matches_smoothed_idf_by_hand(spark):
    # Made-up comments: "refund" is in two of three, "invoice" in one.
    df = spark.createDataFrame([("a", "refund invoice"), ("b", "refund please"), ("c", "hello there")],
                               "ticket_id string, first_comment string")
    pipe, vocab = features.fit_tfidf(df, max_features=10, min_df=1, output_col="v")
    row = pipe.transform(df).where("ticket_id = 'a'").first()["v"].toArray()
    weights = {t: row[i] for i, t in enumerate(vocab) if row[i] != 0}
    raw = {"refund": math.log(4 / 3) + 1, "invoice": math.log(4 / 2) + 1, "refund invoice": math.log(4 / 2) + 1}
    norm = math.sqrt(sum(v * v for v in raw.values()))
    for t, v in raw.items():
        assert abs(weights[t] - v / norm) < 1e-9
    assert "please" in vocab and "there" not in vocab


def test_flat_weights_equal_the_vector_featuriser(spark, sf001):
    data = ModelData(spark, sf001)
    rows = data.training_set
    pipe, vocab = features.fit_tfidf(rows, max_features=300, min_df=2, output_col="v")
    _, idf = features.fit_idf(rows, max_features=300, min_df=2)
    flat = {(r["ticket_id"], r["term"]): r["weight"]
            for r in features.tfidf_weights(rows.dropDuplicates(["ticket_id"]), vocab, idf).collect()}
    dense = {}
    for r in pipe.transform(rows.dropDuplicates(["ticket_id"])).select("ticket_id", "v").collect():
        arr = r["v"].toArray()
        for i, x in enumerate(arr):
            if x != 0:
                dense[(r["ticket_id"], vocab[i])] = x
    assert flat.keys() == dense.keys()
    assert all(abs(flat[k] - dense[k]) < 1e-12 for k in dense)


def test_flat_weights_are_made_where_rows_are_read(spark):
    # Made-up comments; the first ticket comes twice and one has no known term.
    df = spark.createDataFrame([("a", "refund refund invoice"), ("a", "refund refund invoice"), ("b", "hello"), ("c", None)],
                               "ticket_id string, first_comment string")
    weights = features.tfidf_weights(df, ["refund", "invoice"], [1.0, 1.5])
    found = sorted((r["ticket_id"], r["term"], round(r["weight"], 9)) for r in weights.collect())
    assert found == [("a", "invoice", 0.6), ("a", "invoice", 0.6), ("a", "refund", 0.8), ("a", "refund", 0.8)]
    assert "hashpartitioning" not in weights._jdf.queryExecution().executedPlan().toString()
    assert features.tfidf_weights(df, [], []).collect() == []


def test_first_trees_equal_a_shorter_fit(spark, scratch):
    from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
    from pyspark.ml.feature import VectorAssembler

    rows = spark.range(300).selectExpr("double(id % 17) AS a", "double(id % 5) AS b", "double(id % 17 > 8 OR id % 7 = 0) AS label")
    rows = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows).cache()
    fit = lambda rounds: GBTClassifier(maxIter=rounds, maxDepth=2, seed=1).fit(rows)
    models.first_trees(fit(6), 3).write().save(f"{scratch}/cut")
    cut = GBTClassificationModel.load(f"{scratch}/cut")
    chances = lambda model: [r[0] for r in model.transform(rows).select("probability").collect()]
    assert cut.getNumTrees == 3 and chances(cut) == chances(fit(3))
    rows.unpersist()


def test_saved_models_score_and_publish_without_training(spark, fitted, sf01, scratch, monkeypatch):
    _, cat, esc = fitted
    assert not models.models_saved(spark, f"{scratch}/models")
    models.save_models(f"{scratch}/models", cat, esc)
    monkeypatch.setattr(ml, "ticket_ml_job", None)
    checks = {(r["column_name"], r["check_name"]): r["failures"] for r in ml.publish_ticket_scores(spark, sf01, scratch).collect()}
    published = spark.table("marts.fct_ticket_scores")
    repeated = published.groupBy("ticket_id").count().where("count > 1").count()
    assert checks == {
        ("ticket_id", "unique"): repeated, ("ticket_id", "not_null"): 0, ("predicted_category", "not_null"): 0,
        ("escalation_risk_tier", "accepted_values"): 0,
    }
    report = {(r["model"], r["label"]): r for r in ml.evaluate_ticket_models(spark, sf01, scratch).collect()}
    assert report["category", "accuracy"]["f1_score"] >= 0.9 and report["escalation", "1"]["recall"] >= 0.7
    written = spark.read.parquet(f"{scratch}/evaluation/escalation_confusion_matrix")
    assert written.agg(F.sum("rows")).first()[0] == report["escalation", "accuracy"]["support"]


def test_urgency_and_breaches_matter_more_than_the_channel(spark, fitted):
    importance = {r["feature"]: r["importance"] for r in models.feature_importance(spark, fitted[2]).collect()}
    assert min(importance["priority"], importance["sla_breached"]) > importance["channel"]


def test_area_under_the_curve_by_group(spark):
    rows = [("a", 1, 0.9), ("a", 0, 0.1), ("a", 1, 0.1), ("b", 0, 0.5), ("c", 1, 0.2), ("c", 0, 0.3), ("c", 1, None)]
    df = spark.createDataFrame(rows, "g string, label long, score double")
    found = {r["g"]: r["roc_auc"] for r in evaluation.roc_auc_by(df, "g", "label", "score").collect()}
    assert found == {"a": 0.75, "b": None, "c": 0.0}


@pytest.mark.parametrize("estimator, train", [
    ("LogisticRegression", lambda rows: models.train_category_model(rows)),
    ("GBTClassifier", lambda rows: models.train_escalation_model(rows, rows)),
])
def test_fits_use_more_than_one_task(spark, monkeypatch, estimator, train):
    class Reached(Exception):
        pass

    def fit(self, rows):
        raise Reached(rows.rdd.getNumPartitions())

    monkeypatch.setattr(getattr(models, estimator), "fit", fit)
    # Made-up tickets that all lie in one partition.
    rows = spark.range(0, 9_000, 1, 1).selectExpr(
        "string(id) AS ticket_id", "'low' AS priority", "'web' AS channel", "string(id % 2) AS category", "id % 3 = 0 AS sla_breached",
        "id % 5 = 0 AS is_escalated", "'printer is on fire' AS first_comment",
    )
    with pytest.raises(Reached) as reached:
        train(rows)
    assert reached.value.args[0] >= min(3, spark.sparkContext.defaultParallelism)
