"""Distributed statistics: running totals, exact medians and the t-test.

``running_totals`` is the building block for anything that needs a global
order (medians, ROC curves): it range-partitions the rows, sums within
each partition, and adds the totals of all earlier partitions.  Only one
row per partition ever meets in a single task, so no group of rows is
pulled into one task or onto the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.operators.reuse import materialize


def running_totals(df: DataFrame, order_cols: list, value_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over all rows up to and including this one.

    Rows are ordered by ``order_cols`` (Column expressions or names, with
    any direction), which should identify a row uniquely.  The frame is
    range-partitioned on the order; within a partition a window gives the
    local running sum, and a small table of per-partition totals (one row per
    partition) gives each partition its offset.
    """
    spark = df.sparkSession
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored once: both the local sums and the partition totals read it.
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))
    local_w = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(v).over(local_w).alias(f"_local_{v}") for v in value_cols])
    totals = ranged.groupBy("_part").agg(*[F.sum(v).alias(f"_total_{v}") for v in value_cols])
    before_w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", *[F.coalesce(F.sum(f"_total_{v}").over(before_w), F.lit(0)).alias(f"_offset_{v}") for v in value_cols]
    )
    # One row per range partition: bounded by the partition count.
    out = local.join(F.broadcast(offsets), "_part")
    return out.select(
        *df.columns, *[(F.col(f"_local_{v}") + F.col(f"_offset_{v}")).alias(f"cum_{v}") for v in value_cols]
    )


def with_next(df: DataFrame, order_cols: list[str], value_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``next``: the ``value_cols`` of the row after this one, as a struct, NULL on the last row of all.

    Rows are ordered by ``order_cols``, ascending with NULL first.  Callers
    that want the next row of the same group order by the group first and
    compare it.  As in ``running_totals`` the order is cut into ranges, so a
    group of any size is spread over tasks; the first row of each range is
    handed to the range before it.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *order_cols).withColumn("_part", F.spark_partition_id()))
    values = F.struct(*value_cols)
    firsts = ranged.groupBy("_part").agg(F.min_by(values, F.struct(*order_cols)).alias("_first"))
    # One row per range partition: bounded by the partition count.
    edges = firsts.select("_part", F.lead("_first").over(Window.orderBy("_part")).alias("_edge"))
    # Sorted rows take far more memory than shuffled ones, so small ranges must not be put together in one task.
    spread = ranged.repartition(n, "_part")
    local = spread.withColumn("_next", F.lead(values).over(Window.partitionBy("_part").orderBy(*order_cols)))
    out = local.join(F.broadcast(edges), "_part")
    return out.select(*df.columns, F.coalesce("_next", "_edge").alias("next"))


def approx_median(df: DataFrame, col: str, accuracy: int = 10_000) -> Column:
    """An approximate median (a value of the column, rank error about n/accuracy).

    Uses the mergeable quantile sketch of ``percentile_approx``, whose
    memory is fixed by ``accuracy`` rather than by the number of rows.
    """
    return df.select(F.percentile_approx(col, 0.5, accuracy)).scalar()


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_incomplete_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def student_t_two_sided_p(t: float, dof: float) -> float | None:
    """Two-sided tail probability P(|T| >= |t|) of Student's t with ``dof`` degrees of freedom.

    Plain-Python version of ``t_two_sided_p`` for checking results and for
    use on values already on the driver.
    """
    if t is None or dof is None or math.isnan(t) or math.isnan(dof) or dof <= 0:
        return None
    if math.isinf(t):
        return 0.0
    return regularized_incomplete_beta(dof / 2.0, 0.5, dof / (dof + t * t))


# Lanczos approximation of the log-gamma function (g = 7, nine coefficients).
LANCZOS_G = 7
LANCZOS_COEFFICIENTS = [
    0.99999999999980993, 676.5203681218851, -1259.1392167224028, 771.32342877765313, -176.61502916214059,
    12.507343278686905, -0.13857109526572012, 9.9843695780195716e-6, 1.5056327351493116e-7,
]


def log_gamma(z: Column) -> Column:
    """ln Gamma(z) for z >= 0.5, as a Spark expression (Lanczos)."""
    zm = z - F.lit(1.0)
    series = F.lit(LANCZOS_COEFFICIENTS[0])
    for i, c in enumerate(LANCZOS_COEFFICIENTS[1:], start=1):
        series = series + F.lit(c) / (zm + F.lit(float(i)))
    t = zm + F.lit(LANCZOS_G + 0.5)
    return F.lit(0.5 * math.log(2 * math.pi)) + (zm + F.lit(0.5)) * F.log(t) - t + F.log(series)


def _continued_fraction(a: Column, b: Column, x: Column, steps: int = 300) -> Column:
    """Continued fraction of the incomplete beta function (modified Lentz), unrolled over ``steps``."""
    tiny = F.lit(1e-300)

    def guard(v):
        return F.when(F.abs(v) < tiny, tiny).otherwise(v)

    d0 = F.lit(1.0) / guard(F.lit(1.0) - (a + b) * x / (a + F.lit(1.0)))
    init = F.struct(F.lit(1.0).alias("c"), d0.alias("d"), d0.alias("h"))

    def step(acc, m):
        m = m.cast("double")
        m2 = F.lit(2.0) * m
        aa = m * (b - m) * x / ((a - F.lit(1.0) + m2) * (a + m2))
        d = F.lit(1.0) / guard(F.lit(1.0) + aa * acc["d"])
        c = guard(F.lit(1.0) + aa / acc["c"])
        h = acc["h"] * d * c
        aa2 = -(a + m) * (a + b + m) * x / ((a + m2) * (a + F.lit(1.0) + m2))
        d2 = F.lit(1.0) / guard(F.lit(1.0) + aa2 * d)
        c2 = guard(F.lit(1.0) + aa2 / c)
        return F.struct(c2.alias("c"), d2.alias("d"), (h * d2 * c2).alias("h"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step)["h"]


def incomplete_beta(a: Column, b: Column, x: Column) -> Column:
    """Regularised incomplete beta I_x(a, b) as a Spark expression (a, b >= 0.5)."""
    front = F.exp(log_gamma(a + b) - log_gamma(a) - log_gamma(b) + a * F.log(x) + b * F.log1p(-x))
    direct = front * _continued_fraction(a, b, x) / a
    mirrored = F.lit(1.0) - front * _continued_fraction(b, a, F.lit(1.0) - x) / b
    return (
        F.when(x <= 0, F.lit(0.0))
        .when(x >= 1, F.lit(1.0))
        .when(x < (a + F.lit(1.0)) / (a + b + F.lit(2.0)), direct)
        .otherwise(mirrored)
    )


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided Student-t tail probability as a Spark expression; NULL without a statistic."""
    x = dof / (dof + t * t)
    return F.when(t.isNull() | dof.isNull() | (dof <= 0), F.lit(None).cast("double")).otherwise(
        incomplete_beta(dof / F.lit(2.0), F.lit(0.5), x)
    )


def two_sample_t_test(df: DataFrame, value: str, group_flag: str, alpha: float = 0.05) -> DataFrame:
    """Pooled-variance two-sample t-test of ``value`` between flag false (W) and true (B).

    One aggregation gives both counts, means and sample variances; the
    statistic and its two-sided p-value follow from those six numbers.
    """
    v, g = F.col(value), F.col(group_flag)
    base = df.where(v.isNotNull() & g.isNotNull())
    s = base.agg(
        F.count_if(~g).alias("n_within"),
        F.count_if(g).alias("n_breached"),
        F.avg(F.when(~g, v)).alias("mean_within"),
        F.avg(F.when(g, v)).alias("mean_breached"),
        F.var_samp(F.when(~g, v)).alias("var_w"),
        F.var_samp(F.when(g, v)).alias("var_b"),
    )
    nw, nb = F.col("n_within").cast("double"), F.col("n_breached").cast("double")
    dof = nw + nb - F.lit(2.0)
    pooled = F.try_divide((nw - 1) * F.col("var_w") + (nb - 1) * F.col("var_b"), dof)
    se = F.sqrt(pooled * (F.try_divide(F.lit(1.0), nw) + F.try_divide(F.lit(1.0), nb)))
    t = F.try_divide(F.col("mean_within") - F.col("mean_breached"), se)
    out = s.select("n_within", "n_breached", "mean_within", "mean_breached", t.alias("t_stat"), dof.alias("_dof"))
    out = out.withColumn("p_value", t_two_sided_p(F.col("t_stat"), F.col("_dof")))
    return out.select(
        "n_within", "n_breached", "mean_within", "mean_breached", "t_stat", "p_value",
        (F.col("p_value") < F.lit(alpha)).alias("significant"),
    )
