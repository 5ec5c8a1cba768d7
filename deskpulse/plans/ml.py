"""Ticket classifier jobs: model dataset, splits, features, fitting,
evaluation, scoring, persistence and the batch scoring run.

The model dataset and its splits are persisted (memory, then disk) for the
length of a job because every fit passes over them many times.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property, reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.core import month_label
from deskpulse.operators import evaluation, features, marts, models, quality
from deskpulse.operators.reuse import materialize
from deskpulse.plans.context import SupportTables
from deskpulse.plans.workspace import job_folder
from deskpulse.sources.io import publish_table, read_source, write_table
from deskpulse.sources.schemas import TICKET_ML_SCORES


class ModelData:
    """The model dataset of one export folder and its two stratified splits."""

    def __init__(self, spark: SparkSession, root: str, seed: int = 42, test_fraction: float = 0.2):
        self.spark = spark
        self.root = root
        self.seed = seed
        self.test_fraction = test_fraction
        self.tables = SupportTables(spark, root)

    @cached_property
    def first_comments(self) -> DataFrame:
        return features.first_customer_comment(self.tables.raw("ticket_comments"))

    @cached_property
    def training_set(self) -> DataFrame:
        return materialize(features.training_set(self.tables.fct_tickets, self.first_comments))

    @cached_property
    def escalation_split(self) -> DataFrame:
        return materialize(features.stratified_split(self.training_set, "is_escalated", "ticket_id",
                                                    self.test_fraction, self.seed))

    @cached_property
    def category_split(self) -> DataFrame:
        rows = self.training_set.where(F.col("category").isNotNull())
        return materialize(features.stratified_split(rows, "category", "ticket_id", self.test_fraction, self.seed))

    def part(self, split: DataFrame, name: str) -> DataFrame:
        return split.where(F.col("split") == name).drop("split")

    def fit_category(self) -> models.CategoryModel:
        return models.train_category_model(self.part(self.category_split, "train"))

    def fit_escalation(self, max_rounds: int = 200) -> models.EscalationModel:
        return models.train_escalation_model(self.part(self.escalation_split, "train"), self.training_set,
                                             max_rounds=max_rounds, seed=self.seed)


def _run_instant() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


# ------------------------------------------------------------- dataset jobs


def first_customer_comment(spark: SparkSession, root: str) -> DataFrame:
    """Earliest customer-written comment of each ticket."""
    return ModelData(spark, root).first_comments


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Model dataset: tickets with their first customer comment."""
    return features.training_set(SupportTables(spark, root).fct_tickets,
                                 features.first_customer_comment(read_source(spark, root, "ticket_comments")))


def category_mix(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share per category of the model dataset."""
    return evaluation.label_distribution(training_set(spark, root), "category")


def escalation_mix(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share escalated versus not in the model dataset."""
    return evaluation.label_distribution(training_set(spark, root), "is_escalated")


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """80/20 split of the model dataset stratified on escalation."""
    return features.stratified_split(materialize(training_set(spark, root)), "is_escalated")


def category_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """Category-model TF-IDF weights (fitted on training rows) of every model-dataset row."""
    data = ModelData(spark, root)
    vocab, idf = features.fit_idf(data.part(data.category_split, "train"), max_features=5000, min_df=2)
    return features.tfidf_weights(data.training_set, vocab, idf)


def escalation_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """Escalation-model TF-IDF weights (fitted on training rows) of every model-dataset row."""
    data = ModelData(spark, root)
    vocab, idf = features.fit_idf(data.part(data.escalation_split, "train"), max_features=500, min_df=1)
    return features.tfidf_weights(data.training_set, vocab, idf)


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Integer codes of the structured escalation features and the 0/1 label."""
    return features.encode_labels(materialize(training_set(spark, root)))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Escalation feature vector per model-dataset row: four codes, then TF-IDF weights."""
    data = ModelData(spark, root)
    featuriser, _ = features.fit_tfidf(data.part(data.escalation_split, "train"), max_features=500, min_df=1,
                                       output_col="_esc_tfidf", prefix="_esc_")
    codes = [f"_esc_{c}_code" for c in features.CODED_FEATURES]
    prep = PipelineModel(stages=[*features.label_encoders(data.training_set, prefix="_esc_"), *featuriser.stages,
                                 VectorAssembler(inputCols=[*codes, "_esc_tfidf"], outputCol="features",
                                                 handleInvalid="keep")])
    return prep.transform(data.training_set).select("ticket_id", vector_to_array("features").alias("features"))


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Positive-class weight among the training rows of the escalation split."""
    split = stratified_split(spark, root)
    return features.class_weights(split.where(F.col("split") == "train"))


# ------------------------------------------------------------ fitting jobs


def train_category_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the category model on training rows; held-out predictions."""
    data = ModelData(spark, root)
    model = data.fit_category()
    return models.category_predictions(model, data.part(data.category_split, "test"))


def train_escalation_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the escalation model on training rows; held-out predictions."""
    data = ModelData(spark, root)
    model = data.fit_escalation()
    return models.escalation_predictions(model, data.part(data.escalation_split, "test"))


def top_terms(spark: SparkSession, root: str) -> DataFrame:
    """Most indicative terms per category of the fitted category model."""
    return models.top_terms(spark, ModelData(spark, root).fit_category())


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importance of the four structured features of the fitted escalation model."""
    return models.feature_importance(spark, ModelData(spark, root).fit_escalation())


def score_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Score every model-dataset row with freshly fitted models."""
    data = ModelData(spark, root)
    return models.score_tickets(data.training_set, data.fit_category(), data.fit_escalation(), _run_instant())


def save_and_reload_models(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Fit, save, reload in a new session and score with the reloaded models."""
    data = ModelData(spark, root)
    cat, esc = data.fit_category(), data.fit_escalation()
    target = folder or f"{job_folder(spark, 'model_roundtrip', root)}/models"
    models.save_models(target, cat, esc)
    fresh = spark.newSession()
    cat2, esc2 = models.load_models(fresh, target)
    rows = features.training_set(SupportTables(fresh, root).fct_tickets,
                                 features.first_customer_comment(read_source(fresh, root, "ticket_comments")))
    return models.score_tickets(rows, cat2, esc2, _run_instant())


# --------------------------------------------------------------- ML runs


def ticket_ml_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Train, evaluate on held-out rows, score every ticket, write scores, save models,
    then rebuild the ticket score mart from the written scores.

    Returns one row per (model, metric) on the test rows.
    """
    folder = folder or job_folder(spark, "ticket_ml", root)
    data = ModelData(spark, root)
    cat, esc = data.fit_category(), data.fit_escalation()
    cat_pred = models.category_predictions(cat, data.part(data.category_split, "test"))
    esc_pred = models.escalation_predictions(esc, data.part(data.escalation_split, "test"))
    cat_report = evaluation.classification_report(cat_pred, "actual", "predicted")
    esc_report = evaluation.classification_report(
        esc_pred.select(F.col("label").cast("string").alias("a"), F.col("prediction").cast("string").alias("p")),
        "a", "p", classes=["0", "1"],
    )
    metric_rows = [
        cat_report.where(F.col("label") == "accuracy").select(F.lit("category").alias("model"),
                                                              F.lit("accuracy").alias("metric"),
                                                              F.col("f1_score").alias("value")),
        cat_report.where(F.col("label") == "macro avg").select(F.lit("category"), F.lit("macro_f1"),
                                                               F.col("f1_score")),
        evaluation.roc_auc(esc_pred, "label", "probability").select(F.lit("escalation"), F.lit("roc_auc"),
                                                                    F.col("roc_auc")),
        esc_report.where(F.col("label") == "1").select(F.lit("escalation"), F.lit("precision"), F.col("precision")),
        esc_report.where(F.col("label") == "1").select(F.lit("escalation"), F.lit("recall"), F.col("recall")),
        esc_pred.agg(F.avg(F.col("label").cast("double")).alias("v")).select(F.lit("escalation"),
                                                                               F.lit("base_rate"), F.col("v")),
    ]
    metrics = reduce(DataFrame.unionByName, [m.toDF("model", "metric", "value") for m in metric_rows])
    metrics_path = f"{folder}/metrics"
    write_table(metrics, metrics_path)

    scores = models.score_tickets(data.training_set, cat, esc, _run_instant())
    write_table(scores, f"{folder}/ticket_ml_scores", TICKET_ML_SCORES)
    models.save_models(f"{folder}/models", cat, esc)
    rebuild_ticket_scores(spark, root, folder)
    return spark.read.parquet(metrics_path)


def rebuild_ticket_scores(spark: SparkSession, root: str, folder: str, layer: str = "marts") -> DataFrame:
    """Publish the ticket score mart as ``<layer>.fct_ticket_scores`` from the scores table written in ``folder``."""
    scores = spark.read.schema(TICKET_ML_SCORES).parquet(f"{folder}/ticket_ml_scores")
    mart = marts.fct_ticket_scores(scores, SupportTables(spark, root).fct_tickets)
    return publish_table(spark, mart, layer, "fct_ticket_scores", f"{folder}/fct_ticket_scores")


def saved_models(spark: SparkSession, root: str, folder: str | None = None) -> tuple[models.CategoryModel, models.EscalationModel]:
    """The models that ``ticket_ml_job`` saved for this export folder; it runs first if it never has."""
    folder = folder or job_folder(spark, "ticket_ml", root)
    if not models.models_saved(spark, f"{folder}/models"):
        ticket_ml_job(spark, root, folder)
    return models.load_models(spark, f"{folder}/models")


def batch_score_tickets(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Score the current tickets with the saved models and publish the score mart anew; nothing is refitted."""
    folder = folder or job_folder(spark, "ticket_ml", root)
    scores = models.score_tickets(training_set(spark, root), *saved_models(spark, root, folder), _run_instant())
    write_table(scores, f"{folder}/ticket_ml_scores", TICKET_ML_SCORES)
    return rebuild_ticket_scores(spark, root, folder)


def publish_ticket_scores(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Score the current tickets, publish the score mart and run its declared checks on the published table.

    A failed check is reported; the table stays published.
    """
    return quality.run_checks({"fct_ticket_scores": batch_score_tickets(spark, root, folder)}, quality.SCORE_MART_CHECKS)


def evaluate_ticket_models(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Classification reports of both saved models on the rows held out from their training.

    Confusion matrices, the escalation model's ROC curve and its area are
    written to ``evaluation`` beside the models.
    """
    folder = folder or job_folder(spark, "ticket_ml", root)
    cat, esc = saved_models(spark, root, folder)
    data = ModelData(spark, root)
    category = materialize(models.category_predictions(cat, data.part(data.category_split, "test")))
    escalation = materialize(models.escalation_predictions(esc, data.part(data.escalation_split, "test")))
    as_text = escalation.select(F.col("label").cast("string").alias("actual"), F.col("prediction").cast("string").alias("predicted"))
    written = {
        "category_confusion_matrix": evaluation.confusion_matrix(category, "actual", "predicted"),
        "escalation_confusion_matrix": evaluation.confusion_matrix(escalation, "label", "prediction", classes=[0, 1]),
        "roc_curve": evaluation.roc_curve(escalation, "label", "probability"),
        "roc_auc": evaluation.roc_auc(escalation, "label", "probability"),
    }
    for name, table in written.items():
        write_table(table, f"{folder}/evaluation/{name}")
    reports = {
        "category": evaluation.classification_report(category, "actual", "predicted"),
        "escalation": evaluation.classification_report(as_text, "actual", "predicted", classes=["0", "1"]),
    }
    return reduce(DataFrame.unionByName, [r.select(F.lit(model).alias("model"), "*") for model, r in reports.items()])


def backtest_escalation_model(spark: SparkSession, root: str, until: str = "2025-01-01") -> DataFrame:
    """How the escalation model would have done: fitted on tickets created before ``until``, measured on each later month.

    Vocabulary, term weights, codes, class weight and stopping all come from
    the earlier tickets.
    """
    data = ModelData(spark, root)
    rows = materialize(features.training_set(data.tables.fct_tickets, data.first_comments, carry=("created_at",)))
    before = F.col("created_at") < F.lit(until).cast("timestamp_ntz")
    past, later = rows.where(before), rows.where(~before)
    model = models.train_escalation_model(past, past, seed=data.seed)
    scored = materialize(models.escalation_predictions(model, later, carry=("created_at",)).withColumn("month", month_label("created_at")))
    hit = F.when(F.col("label") == 1, F.col("prediction").cast("double"))
    by_month = scored.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("label").alias("escalated"), F.avg("probability").alias("mean_probability"),
        F.avg(hit).alias("recall"),
    )
    return by_month.join(evaluation.roc_auc_by(scored, "month", "label", "probability"), "month", "left").select(
        "month", "rows", "escalated", "mean_probability", "roc_auc", "recall"
    )
