"""Model evaluation over (actual, predicted, score) rows.

Everything reduces the rows first: the confusion matrix is one group-by
(k x k cells), per-class metrics follow from it, and the ROC curve groups
scores by distinct value before a distributed running total.  No row-level
data reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.rules import risk_tier
from deskpulse.operators.reuse import materialize
from deskpulse.operators.stats import running_totals


def _ratio0(num, den):
    """num / den, with 0 for a zero denominator."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def class_grid(counts: DataFrame) -> DataFrame:
    """Every ordered pair of classes, the classes being all values seen as actual or predicted.

    Built from the (actual, predicted) counts, one row per observed pair;
    the class list is one aggregated array (one entry per class), so the
    grid has k x k rows however many rows were scored.
    """
    classes = counts.select(F.col("actual").alias("c")).unionByName(
        counts.select(F.col("predicted").alias("c"))
    ).where(F.col("c").isNotNull()).agg(F.array_sort(F.collect_set("c")).alias("cs"))
    return classes.select(F.explode("cs").alias("actual"), "cs").select(
        "actual", F.explode("cs").alias("predicted")
    )


def confusion_matrix(df: DataFrame, actual: str, predicted: str, classes: list | None = None) -> DataFrame:
    """Actual-by-predicted counts with every cell of the class grid, empty cells 0.

    With ``classes`` the grid is that fixed list; otherwise it is every value
    seen in either column.
    """
    # One pass over the scored rows; the grid and the cells both read the stored counts.
    counts = materialize(df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("rows")
    ))
    if classes is None:
        grid = class_grid(counts)
    else:
        lits = F.array(*[F.lit(c) for c in classes])
        grid = df.sparkSession.range(1).select(F.explode(lits).alias("actual")).select(
            "actual", F.explode(lits).alias("predicted")
        ).select(
            F.col("actual").cast(counts.schema["actual"].dataType).alias("actual"),
            F.col("predicted").cast(counts.schema["predicted"].dataType).alias("predicted"),
        )
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    ).orderBy("actual", "predicted")


def classification_report(df: DataFrame, actual: str, predicted: str, classes: list | None = None) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages.

    A zero denominator gives 0.  Labels are text; the summary rows are
    ``accuracy`` (F1 column holds it), ``macro avg`` and ``weighted avg``.
    """
    cm = materialize(confusion_matrix(df, actual, predicted, classes))
    per_class = cm.select(
        F.explode(F.array(
            F.struct(F.col("actual").alias("label"), F.col("rows").alias("act"), F.lit(0).cast("long").alias("pred"),
                     F.when(F.col("actual") == F.col("predicted"), F.col("rows")).otherwise(0).alias("tp")),
            F.struct(F.col("predicted").alias("label"), F.lit(0).cast("long").alias("act"), F.col("rows").alias("pred"),
                     F.lit(0).cast("long").alias("tp")),
        )).alias("s")
    ).select("s.*").groupBy("label").agg(
        F.sum("act").alias("support"), F.sum("pred").alias("predicted_n"), F.sum("tp").alias("tp")
    )
    p = _ratio0(F.col("tp"), F.col("predicted_n"))
    r = _ratio0(F.col("tp"), F.col("support"))
    stats = per_class.select(
        F.col("label").cast("string").alias("label"), p.alias("precision"), r.alias("recall"),
        F.col("support").cast("long").alias("support"), "tp",
    ).withColumn(
        "f1_score", _ratio0(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )
    totals = stats.agg(
        F.sum("support").cast("long").alias("n"), F.sum("tp").alias("correct"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1_score").alias("mf"),
        F.try_divide(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
        F.try_divide(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
        F.try_divide(F.sum(F.col("f1_score") * F.col("support")), F.sum("support")).alias("wf"),
    )

    def row(label, precision, recall, f1, order):
        return F.struct(F.lit(label).alias("label"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1.cast("double").alias("f1_score"),
                        F.col("n").alias("support"), F.lit(order).alias("_ord"))

    summary = totals.select(F.inline(F.array(
        row("accuracy", F.lit(None), F.lit(None), _ratio0(F.col("correct"), F.col("n")), 1),
        row("macro avg", F.col("mp"), F.col("mr"), F.col("mf"), 2),
        row("weighted avg", F.col("wp"), F.col("wr"), F.col("wf"), 3),
    )))
    rows = stats.select("label", "precision", "recall", "f1_score", "support", F.lit(0).alias("_ord"))
    return rows.unionByName(summary).orderBy("_ord", "label").select(
        "label", "precision", "recall", "f1_score", "support"
    )


def score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    """Positives and negatives per distinct non-NULL score."""
    return df.where(F.col(score).isNotNull()).groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label).cast("boolean")).alias("pos"),
        F.count_if(~F.col(label).cast("boolean")).alias("neg"),
    )


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """True- and false-positive rate at every distinct score threshold (score >= t).

    Includes the origin as a row with NULL threshold; rates are NULL when a
    class is empty.  Presented by threshold descending, NULL first.
    """
    counts = materialize(score_counts(df, label, score))
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    cum = running_totals(counts, [F.desc("threshold")], ["pos", "neg"])
    P, N = totals.select("P").scalar(), totals.select("N").scalar()
    curve = cum.select(
        F.col("threshold").cast("double").alias("threshold"),
        F.try_divide(F.col("cum_pos").cast("double"), P.cast("double")).alias("tpr"),
        F.try_divide(F.col("cum_neg").cast("double"), N.cast("double")).alias("fpr"),
    )
    origin = df.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("tpr"), F.lit(0.0).alias("fpr")
    )
    return origin.unionByName(curve).orderBy(F.desc_nulls_first("threshold"))


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Positives, negatives and the area under the ROC curve.

    The area is the share of (positive, negative) pairs in which the
    positive scores higher, ties counting one half; computed from the
    per-score counts and a running total of negatives, without forming
    pairs.  NULL when either class is empty.
    """
    counts = score_counts(df, label, score)
    cum = running_totals(counts, ["threshold"], ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    agg = cum.agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (below.cast("double") + F.lit(0.5) * F.col("neg"))).alias("_wins"),
    )
    return agg.select(
        F.coalesce(F.col("positives"), F.lit(0)).alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).alias("negatives"),
        F.try_divide(F.col("_wins"), F.col("positives").cast("double") * F.col("negatives")).alias("roc_auc"),
    )


def roc_auc_by(df: DataFrame, group: str, label: str, score: str) -> DataFrame:
    """Area under the ROC curve of each value of ``group``, NULL where either class is missing.

    All groups share one running total of negatives; what lies before a
    group's first score is taken off again.
    """
    counts = df.where(F.col(score).isNotNull()).groupBy(group, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label).cast("boolean")).alias("pos"), F.count_if(~F.col(label).cast("boolean")).alias("neg")
    )
    below = F.col("cum_neg") - F.col("neg")
    sums = running_totals(counts, [group, "threshold"], ["neg"]).groupBy(group).agg(
        F.sum("pos").cast("double").alias("p"), F.sum("neg").cast("double").alias("n"), F.min(below).alias("before"),
        F.sum(F.col("pos") * (below + F.lit(0.5) * F.col("neg"))).alias("wins"),
    )
    return sums.select(group, F.try_divide(F.col("wins") - F.col("before") * F.col("p"), F.col("p") * F.col("n")).alias("roc_auc"))


def risk_tiers(scores: DataFrame, probability: str = "escalation_probability") -> DataFrame:
    """Escalation risk tier of each score row from its (rounded) probability."""
    return scores.select("ticket_id", probability, risk_tier(probability).alias("escalation_risk_tier"))


def label_distribution(df: DataFrame, col: str) -> DataFrame:
    """Rows and share per value of ``col`` (NULL is its own value); shares sum to 1."""
    counts = materialize(df.groupBy(col).agg(F.count(F.lit(1)).alias("rows")))
    total = counts.agg(F.sum("rows")).scalar()
    return counts.select(col, "rows", (F.col("rows") / total.cast("double")).alias("share")).orderBy(
        F.asc_nulls_first(col)
    )
