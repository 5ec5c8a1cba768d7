"""Ticket classifiers: category from text, escalation risk from codes and text.

Both models are MLlib ``PipelineModel``s whose first stages are the
featurisers, so scoring new tickets is one ``transform`` that runs as a
narrow map on the executors.  Fitting runs as distributed MLlib jobs over
a persisted training frame.

* Category: TF-IDF (5,000 terms, min_df 2) and multinomial logistic
  regression with an L2 penalty ``C`` on the summed loss.  MLlib averages
  the loss, so ``regParam = 1 / (C * n)`` with standardisation off reaches
  the same optimum.
* Escalation: priority, channel, category and breach codes plus TF-IDF
  (500 terms) into weighted gradient-boosted trees.  Rounds are chosen
  with a patience rule on a validation part carved from the training rows:
  evaluate the validation loss after each round, end once ``patience``
  rounds brought no gain and keep the prefix that ends at the best round.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import JavaMLReader
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from deskpulse.functions.core import round_half_up
from deskpulse.functions.rules import risk_tier
from deskpulse.operators.boosting import SparseGBTClassifier
from deskpulse.operators.features import (
    CODED_FEATURES,
    class_weights,
    fit_tfidf,
    label_encoders,
    validation_flag,
)

SCORE_OUTPUT = [
    "ticket_id", "predicted_category", "category_confidence", "escalation_probability",
    "escalation_prediction", "escalation_risk_tier", "scored_at",
]


@dataclass
class CategoryModel:
    model: PipelineModel
    labels: list[str]
    vocabulary: list[str]


@dataclass
class EscalationModel:
    model: PipelineModel
    vocabulary: list[str]
    feature_order: list[str]
    rounds: int
    validation_loss: list[float] = field(default_factory=list)


def _spread(rows: DataFrame, n: int) -> DataFrame:
    """``rows``, ``n`` in number, dealt to tasks for a fit.

    Stored text is small, so many rows lie in few partitions, and every pass
    of a fit would leave most cores idle.  Their features are wide, so a
    partition must not hold too many rows either.  The order is fixed, so that
    equal rows give equal models.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = max(min(cores, math.ceil(n / 4_000)), math.ceil(n / 50_000), 1)
    return rows.repartition(tasks, *rows.columns).sortWithinPartitions(*rows.columns)


def train_category_model(train: DataFrame, text_col: str = "first_comment", label_col: str = "category",
                         max_features: int = 5000, min_df: int = 2, C: float = 1.0,
                         max_iter: int = 1000, tol: float = 1e-3) -> CategoryModel:
    """Fit TF-IDF plus multinomial logistic regression on the given (training) rows.

    Every iteration is a job of its own over the stored features, so their
    number decides how long the fit takes.  At a tolerance of 1e-3 it needs a
    quarter of the iterations that 1e-4 takes, at the same held-out accuracy.
    """
    rows = train.where(F.col(label_col).isNotNull())
    featuriser, vocab = fit_tfidf(rows, text_col, max_features, min_df, output_col="cat_features", prefix="_cat_")
    labels = [r["v"] for r in rows.select(F.col(label_col).alias("v")).distinct().orderBy("v").collect()]
    indexer = StringIndexerModel.from_labels(labels, inputCol=label_col, outputCol="_cat_label")
    n = rows.count()
    featured = indexer.transform(featuriser.transform(_spread(rows, n))).select("cat_features", "_cat_label")
    featured = featured.persist(StorageLevel.MEMORY_AND_DISK)
    lr = LogisticRegression(
        featuresCol="cat_features", labelCol="_cat_label", predictionCol="_cat_prediction",
        probabilityCol="_cat_probability", rawPredictionCol="_cat_raw", family="multinomial",
        regParam=1.0 / (C * n), elasticNetParam=0.0, standardization=False, maxIter=max_iter, tol=tol,
    )
    fitted = lr.fit(featured)
    featured.unpersist()
    to_label = IndexToString(inputCol="_cat_prediction", outputCol="predicted_category", labels=labels)
    model = PipelineModel(stages=[*featuriser.stages, fitted, to_label])
    return CategoryModel(model, labels, vocab)


def patience_rounds(losses: list[float], patience: int) -> int:
    """Rounds to keep: the best round once ``patience`` rounds in a row brought no gain."""
    best, best_i = float("inf"), 0
    for i, loss in enumerate(losses):
        if loss < best:
            best, best_i = loss, i
        elif i - best_i >= patience:
            break
    return best_i + 1


def first_trees(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The boosted model as it was after ``rounds`` rounds: its first trees with their weights."""
    sc = SparkSession.active().sparkContext
    ml, whole = sc._jvm.org.apache.spark.ml, model._java_obj
    trees = sc._gateway.new_array(ml.regression.DecisionTreeRegressionModel, rounds)
    weights = sc._gateway.new_array(sc._jvm.double, rounds)
    for i, (tree, weight) in enumerate(zip(list(whole.trees())[:rounds], model.treeWeights)):
        trees[i], weights[i] = tree, weight
    short = ml.classification.GBTClassificationModel(f"{model.uid}_{rounds}", trees, weights, model.numFeatures, 2)
    return model._copyValues(GBTClassificationModel(short), {model.maxIter: rounds})


def train_escalation_model(train: DataFrame, encode_on: DataFrame, text_col: str = "first_comment",
                           max_features: int = 500, max_rounds: int = 200, depth: int = 4,
                           learning_rate: float = 0.05, seed: int = 42, patience: int = 20,
                           validation_fraction: float = 0.2, checkpoint_interval: int = 10) -> EscalationModel:
    """Fit weighted boosted trees on codes plus TF-IDF of the given (training) rows.

    ``encode_on`` fixes the categorical codes (their value lists).  The
    TF-IDF vocabulary comes from ``train`` only; positives weigh
    negatives / positives.  A hash-chosen validation part of ``train``
    picks the number of rounds.
    """
    encoders = label_encoders(encode_on, prefix="_esc_")
    featuriser, vocab = fit_tfidf(train, text_col, max_features, 1, output_col="_esc_tfidf", prefix="_esc_")
    code_cols = [f"_esc_{c}_code" for c in CODED_FEATURES]
    assembler = VectorAssembler(inputCols=[*code_cols, "_esc_tfidf"], outputCol="esc_features", handleInvalid="keep")
    prep = PipelineModel(stages=[*encoders, *featuriser.stages, assembler])
    pos_weight = class_weights(train).select("pos_weight").first()["pos_weight"] or 1.0
    featured = prep.transform(_spread(train, train.count())).select(
        "esc_features",
        F.when(F.col("is_escalated"), 1.0).otherwise(0.0).alias("_esc_label"),
        F.when(F.col("is_escalated"), F.lit(float(pos_weight))).otherwise(1.0).alias("_esc_weight"),
        validation_flag("ticket_id", seed, validation_fraction).alias("_valid"),
    )
    featured = featured.persist(StorageLevel.MEMORY_AND_DISK)
    booster = SparseGBTClassifier(
        patience, featuresCol="esc_features", labelCol="_esc_label", weightCol="_esc_weight", predictionCol="_esc_prediction",
        maxIter=max_rounds, maxDepth=depth, stepSize=learning_rate, seed=seed, lossType="logistic",
        checkpointInterval=checkpoint_interval, validationIndicatorCol="_valid",
    )
    fitted = booster.setProbabilityCol("_esc_probability").setRawPredictionCol("_esc_raw").fit(featured)
    losses = booster.validation_loss
    rounds = patience_rounds(losses, patience) if losses else max_rounds
    if rounds < fitted.getNumTrees:
        fitted = first_trees(fitted, rounds)
    featured.unpersist()
    model = PipelineModel(stages=[*prep.stages, fitted])
    order = [*CODED_FEATURES, *[f"tfidf_{t}" for t in vocab]]
    return EscalationModel(model, vocab, order, rounds, losses)


def category_predictions(model: CategoryModel, rows: DataFrame) -> DataFrame:
    """ticket_id, actual, predicted and confidence (largest class probability)."""
    out = model.model.transform(rows)
    return out.select(
        "ticket_id", F.col("category").alias("actual"), "predicted_category",
        F.array_max(vector_to_array("_cat_probability")).alias("confidence"),
    ).withColumnRenamed("predicted_category", "predicted")


def escalation_predictions(model: EscalationModel, rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """ticket_id, 0/1 label, escalation probability and 0/1 prediction (probability > 0.5), then the columns ``carry``."""
    out = model.model.transform(rows)
    p = vector_to_array("_esc_probability")[1]
    return out.select(
        "ticket_id", F.when(F.col("is_escalated"), 1).otherwise(0).cast("long").alias("label"),
        p.alias("probability"), (p > 0.5).cast("long").alias("prediction"), *carry,
    )


def score_tickets(rows: DataFrame, category: CategoryModel, escalation: EscalationModel, scored_at=None) -> DataFrame:
    """Score every row with both models: category, confidence, escalation probability and tier.

    Probabilities are rounded to 4 dp; the 0/1 prediction uses the
    unrounded probability and the tier the rounded one.  ``scored_at`` is
    one instant for the whole run (the query start when not given).
    """
    both = escalation.model.transform(category.model.transform(rows))
    p = vector_to_array("_esc_probability")[1]
    at = F.current_timestamp().cast("timestamp_ntz") if scored_at is None else F.lit(scored_at).cast("timestamp_ntz")
    scored = both.select(
        "ticket_id", "predicted_category",
        round_half_up(F.array_max(vector_to_array("_cat_probability")), 4).alias("category_confidence"),
        round_half_up(p, 4).alias("escalation_probability"),
        (p > 0.5).cast("long").alias("escalation_prediction"),
        at.alias("scored_at"),
    )
    return scored.select(
        "ticket_id", "predicted_category", "category_confidence", "escalation_probability",
        "escalation_prediction", risk_tier("escalation_probability").alias("escalation_risk_tier"), "scored_at",
    )


def top_terms(spark: SparkSession, model: CategoryModel, k: int = 15) -> DataFrame:
    """The ``k`` terms with the largest signed coefficient per category (ties by term)."""
    lr = model.model.stages[-2]
    matrix = lr.coefficientMatrix.toArray()
    rows = [(model.labels[i], model.vocabulary[j], float(matrix[i, j]))
            for i in range(matrix.shape[0]) for j in range(matrix.shape[1])]
    coef = spark.createDataFrame(rows, "category string, term string, coefficient double")
    w = Window.partitionBy("category").orderBy(F.desc("coefficient"), F.asc("term"))
    return coef.select("*", F.row_number().over(w).cast("long").alias("rank")).where(F.col("rank") <= k).select(
        "category", "rank", "term", "coefficient"
    ).orderBy("category", "rank")


def feature_importance(spark: SparkSession, model: EscalationModel) -> DataFrame:
    """Importance share of the four structured features (not renormalised), ascending."""
    gbt = model.model.stages[-1]
    imp = gbt.featureImportances.toArray()
    rows = [(name, float(imp[i]) if i < len(imp) else 0.0) for i, name in enumerate(CODED_FEATURES)]
    return spark.createDataFrame(rows, "feature string, importance double").orderBy("importance", "feature")


def save_models(folder: str, category: CategoryModel, escalation: EscalationModel) -> None:
    """Write both models, the escalation vocabulary and its feature order, replacing earlier contents."""
    category.model.write().overwrite().save(f"{folder}/category_model")
    escalation.model.write().overwrite().save(f"{folder}/escalation_model")
    spark = SparkSession.getActiveSession()
    meta = {
        "category_labels": category.labels,
        "category_vocabulary": category.vocabulary,
        "escalation_vocabulary": escalation.vocabulary,
        "escalation_feature_order": escalation.feature_order,
        "escalation_rounds": escalation.rounds,
    }
    spark.createDataFrame([(json.dumps(meta),)], "metadata string").coalesce(1).write.mode("overwrite").text(
        f"{folder}/metadata"
    )


def models_saved(spark: SparkSession, folder: str) -> bool:
    """Whether ``save_models`` has completed in ``folder``: the metadata is what it writes last."""
    try:
        return not spark.read.text(f"{folder}/metadata").isEmpty()
    except AnalysisException:
        return False


def load_models(spark: SparkSession, folder: str) -> tuple[CategoryModel, EscalationModel]:
    """Load the models saved by ``save_models`` in the given session; nothing is refitted."""
    load = JavaMLReader(PipelineModel).session(spark).load
    meta = json.loads(spark.read.text(f"{folder}/metadata").first()["value"])
    cat = CategoryModel(load(f"{folder}/category_model"), meta["category_labels"],
                        meta["category_vocabulary"])
    esc = EscalationModel(load(f"{folder}/escalation_model"), meta["escalation_vocabulary"],
                          meta["escalation_feature_order"], meta["escalation_rounds"])
    return cat, esc


__all__ = [
    "CategoryModel",
    "EscalationModel",
    "category_predictions",
    "escalation_predictions",
    "feature_importance",
    "load_models",
    "models_saved",
    "patience_rounds",
    "save_models",
    "score_tickets",
    "top_terms",
    "train_category_model",
    "train_escalation_model",
]
