"""Model dataset and text features for the ticket classifiers.

The classifiers read the first comment a customer wrote on each ticket.
Text features follow the usual TF-IDF recipe: lower-cased runs of two or
more word characters, English stop words removed, unigrams plus bigrams,
the most frequent terms of the training rows as vocabulary, smoothed IDF
``ln((1+n)/(1+df)) + 1`` and unit-length rows.  The vocabulary and IDF are
computed with Spark aggregations and frozen into standard MLlib
transformers, so a fitted pipeline saves, reloads and scores anywhere.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    NGram,
    Normalizer,
    RegexTokenizer,
    SQLTransformer,
    StopWordsRemover,
    StringIndexerModel,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.operators.reuse import materialize

# Word tokens: runs of two or more word characters, Unicode-aware.
TOKEN_PATTERN = r"(?U)\b\w\w+\b"

TRAINING_COLUMNS = [
    "ticket_id", "category", "priority", "channel", "is_escalated", "sla_breached", "csat_score", "status",
    "first_comment",
]

# Structured escalation features, in feature-vector order.
CODED_FEATURES = ["priority", "channel", "category", "sla_breached"]


def first_customer_comment(comments: DataFrame) -> DataFrame:
    """Earliest comment written by a customer on each ticket.

    Only ``author_type`` exactly ``customer`` counts.  The earliest instant
    wins, ties broken by the smallest comment id.  A minimum over a
    (time, id, body) struct is a mergeable aggregate, so the outage ticket
    with a huge thread is reduced map-side like any other.
    """
    c = comments.where(F.col("author_type") == "customer").select(
        "ticket_id", "comment_id", "body", F.col("created_at").cast("timestamp_ntz").alias("created_at")
    )
    first = c.groupBy("ticket_id").agg(F.min(F.struct("created_at", "comment_id", "body")).alias("f"))
    return first.select(
        "ticket_id", F.col("f.comment_id").alias("comment_id"), F.col("f.body").alias("first_comment"),
        F.col("f.created_at").alias("created_at"),
    )


def training_set(tickets: DataFrame, first_comments: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Ticket attributes and labels with the first customer comment.

    Tickets whose first customer comment has no body are dropped (an empty
    body is kept); repeated ticket-fact rows stay repeated.  ``carry`` names
    further ticket columns to keep.
    """
    fc = first_comments.where(F.col("first_comment").isNotNull()).select("ticket_id", "first_comment")
    return tickets.join(fc, "ticket_id", "inner").select(*TRAINING_COLUMNS, *carry)


def split_hash(key, seed: int) -> F.Column:
    """Lower-case hex MD5 of ``'<seed>:<key>'``: the row's place in the split order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key) if isinstance(key, str) else key))


def stratified_split(df: DataFrame, stratum: str, key: str = "ticket_id", test_fraction: float = 0.2,
                     seed: int = 42, bucket_hex_digits: int = 4) -> DataFrame:
    """Exact, reproducible split that keeps each stratum's share of test rows.

    Within a stratum of n rows, rows are ordered by the split hash, then by
    the other columns; the first round(test_fraction * n) are ``test``.

    The order is never built in one task.  Rows are first counted per hash
    bucket (the leading hex digits of the hash).  Running counts over the
    buckets of each stratum (at most 16^digits rows) find the bucket in which
    the cut falls.  All other rows are labelled where they are read; only the
    rows of that bucket are shuffled and ranked.
    """
    others = [c for c in df.columns if c != key]
    d = df.withColumn("_h", split_hash(key, seed)).withColumn(
        "_bucket", F.conv(F.substring("_h", 1, bucket_hex_digits), 16, 10).cast("long")
    )
    hist = d.groupBy(F.col(stratum).alias("_stratum"), "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    by_bucket = Window.partitionBy("_stratum").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    size = F.round(F.sum("_n").over(Window.partitionBy("_stratum")) * F.lit(test_fraction)).cast("long")
    hist = hist.select("_stratum", "_bucket", "_n", F.sum("_n").over(by_bucket).alias("_upto"), size.alias("_size"))
    # The first bucket that is not wholly test rows, and how many of its rows still are.
    cut = F.struct(F.col("_bucket").alias("_at"), (F.col("_size") - F.col("_upto") + F.col("_n")).alias("_take"))
    cuts = hist.where("_upto > _size").groupBy("_stratum").agg(F.min(cut).alias("_cut"))
    cuts = materialize(cuts.select("_stratum", "_cut.*"))
    # A stratum without a cut is all test rows.  One row per stratum is sent to the rows, which stay where they are.
    placed = d.join(F.broadcast(cuts), d[stratum].eqNullSafe(cuts["_stratum"]), "left")
    undecided = F.coalesce((F.col("_bucket") == F.col("_at")) & (F.col("_take") > 0), F.lit(False))
    train = F.coalesce(F.col("_bucket") >= F.col("_at"), F.lit(False))
    decided = placed.where(~undecided).select(*df.columns, F.when(train, "train").otherwise("test").alias("split"))
    place = F.row_number().over(Window.partitionBy("_stratum").orderBy("_h", *[F.asc_nulls_first(c) for c in others]))
    ranked = placed.where(undecided).select(*df.columns, F.when(place <= F.col("_take"), "test").otherwise("train").alias("split"))
    return decided.union(ranked)


def validation_flag(key: str, seed: int, fraction: float) -> F.Column:
    """Deterministic hash-based flag for carving a validation part out of training rows."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:validation:"), F.col(key))), 1, 8), 16, 10).cast("long")
    return h < F.lit(int(fraction * 16 ** 8))


def _text_prep(text_col: str, prefix: str) -> list:
    return [
        SQLTransformer(statement=f"SELECT *, coalesce({text_col}, '') AS {prefix}text FROM __THIS__"),
        RegexTokenizer(inputCol=f"{prefix}text", outputCol=f"{prefix}tokens", pattern=TOKEN_PATTERN, gaps=False,
                       toLowercase=True, minTokenLength=1),
        StopWordsRemover(inputCol=f"{prefix}tokens", outputCol=f"{prefix}words"),
        NGram(n=2, inputCol=f"{prefix}words", outputCol=f"{prefix}bigrams"),
        SQLTransformer(statement=f"SELECT *, concat({prefix}words, {prefix}bigrams) AS {prefix}terms FROM __THIS__"),
    ]


def term_statistics(df: DataFrame, text_col: str = "first_comment", prefix: str = "_") -> DataFrame:
    """Corpus frequency and document frequency of every unigram and bigram."""
    terms = F.col(f"{prefix}terms")
    prepared = PipelineModel(stages=_text_prep(text_col, prefix)).transform(df)
    # One pass over the text: every occurrence tagged 0 and every distinct term of a row tagged 1,
    # grouped by term alone so each task combines its rows down to one per term before the shuffle.
    tagged = F.concat(
        F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(0).alias("first"))),
        F.transform(F.array_distinct(terms), lambda t: F.struct(t.alias("term"), F.lit(1).alias("first"))),
    )
    occ = prepared.select(F.explode(tagged).alias("o")).select("o.term", "o.first")
    return occ.groupBy("term").agg(
        F.count_if(F.col("first") == 0).alias("tf"), F.count_if(F.col("first") == 1).alias("df")
    )


def fit_tfidf(df: DataFrame, text_col: str = "first_comment", max_features: int = 5000, min_df: int = 1,
              output_col: str = "tfidf", prefix: str = "_") -> tuple[PipelineModel, list[str]]:
    """Fit the TF-IDF featuriser on ``df``; returns the pipeline and its vocabulary.

    The vocabulary is the ``max_features`` terms with the highest corpus
    frequency among those in at least ``min_df`` rows, ties broken by term.
    Only the vocabulary (bounded by ``max_features``) reaches the driver.
    """
    vocab, idf = fit_idf(df, text_col, max_features, min_df, prefix)
    return _tfidf(vocab, idf, text_col, output_col, prefix), vocab


def _tfidf(vocab: list[str], idf: list[float], text_col: str, output_col: str, prefix: str) -> PipelineModel:
    """The TF-IDF featuriser of a fitted vocabulary."""
    return PipelineModel(stages=_text_prep(text_col, prefix) + [
        CountVectorizerModel.from_vocabulary(vocab, inputCol=f"{prefix}terms", outputCol=f"{prefix}tf"),
        ElementwiseProduct(scalingVec=Vectors.dense(idf) if idf else Vectors.dense([]), inputCol=f"{prefix}tf",
                           outputCol=f"{prefix}weighted"),
        Normalizer(p=2.0, inputCol=f"{prefix}weighted", outputCol=output_col),
    ])


def tfidf_weights(df: DataFrame, vocabulary: list[str], idf: list[float], text_col: str = "first_comment",
                  key: str = "ticket_id", prefix: str = "_") -> DataFrame:
    """TF-IDF weights as (key, term, weight) rows, without building dense vectors.

    The featuriser gives each row a sparse vector in the task that reads it;
    its entries become rows there, so no text and no term is shuffled.
    """
    if not vocabulary:
        return df.select(key, F.lit("").alias("term"), F.lit(0.0).alias("weight")).where(F.lit(False))
    weighed = _tfidf(vocabulary, idf, text_col, f"{prefix}tfidf", prefix).transform(df)
    vector = F.unwrap_udt(f"{prefix}tfidf")
    entries = weighed.select(key, vector["indices"].alias("_place"), vector["values"].alias("weight"))
    entries = entries.select(key, F.explode(F.arrays_zip("_place", "weight")).alias("_entry")).select(key, "_entry.*")
    # One row per vocabulary term: bounded by the size of the vocabulary, so it can be broadcast.
    terms = df.sparkSession.createDataFrame(list(enumerate(vocabulary)), "_place int, term string")
    return entries.join(F.broadcast(terms), "_place").select(key, "term", "weight")


def fit_idf(df: DataFrame, text_col: str = "first_comment", max_features: int = 5000, min_df: int = 1,
            prefix: str = "_") -> tuple[list[str], list[float]]:
    """Vocabulary (most frequent terms, ties by term) and smoothed IDF of ``df``'s rows."""
    n_docs = df.count()
    stats = term_statistics(df, text_col, prefix).where(F.col("df") >= min_df)
    top = stats.orderBy(F.desc("tf"), F.asc("term")).limit(max_features).collect()
    return [r["term"] for r in top], [math.log((1.0 + n_docs) / (1.0 + r["df"])) + 1.0 for r in top]


def sorted_texts(df: DataFrame, col: str) -> list[str]:
    """Distinct values of ``col`` as text (NULL as ``None``), in code-point order.

    Spark orders strings by their UTF-8 bytes, which is code-point order.
    The list holds one entry per distinct value of a categorical column.
    """
    rows = df.select(F.coalesce(F.col(col).cast("string"), F.lit("None")).alias("v")).distinct().orderBy("v").collect()
    return [r["v"] for r in rows]


def sorted_texts_by_column(df: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """``sorted_texts`` of several columns from one pass over ``df``."""
    tagged = F.array(*[
        F.struct(F.lit(c).alias("col"), F.coalesce(F.col(c).cast("string"), F.lit("None")).alias("v")) for c in cols
    ])
    rows = df.select(F.explode(tagged).alias("e")).select("e.col", "e.v").distinct().orderBy("col", "v").collect()
    out = {c: [] for c in cols}
    for r in rows:
        out[r["col"]].append(r["v"])
    return out


def label_encoders(df: DataFrame, cols: list[str] | None = None, prefix: str = "") -> list:
    """Transformers giving each categorical column its 0-based code-point rank among ``df``'s values.

    NULL is encoded as the text ``None``; a value never seen gets the next
    free code.  ``sla_breached`` becomes 1 when true, else 0.
    """
    stages = []
    text_exprs = ", ".join(
        f"coalesce(CAST({c} AS STRING), 'None') AS {prefix}{c}_text" for c in (cols or CODED_FEATURES[:3])
    )
    stages.append(SQLTransformer(statement=f"SELECT *, {text_exprs}, "
                                           f"CASE WHEN sla_breached THEN 1.0 ELSE 0.0 END AS {prefix}sla_breached_code "
                                           f"FROM __THIS__"))
    coded = cols or CODED_FEATURES[:3]
    texts = sorted_texts_by_column(df, coded)
    for c in coded:
        stages.append(StringIndexerModel.from_labels(
            texts[c], inputCol=f"{prefix}{c}_text", outputCol=f"{prefix}{c}_code", handleInvalid="keep"
        ))
    return stages


def encode_labels(df: DataFrame) -> DataFrame:
    """Integer codes of priority, channel and category, the breach code and the 0/1 label."""
    encoded = PipelineModel(stages=label_encoders(df)).transform(df)
    return encoded.select(
        "ticket_id",
        F.col("priority_code").cast("long").alias("priority_code"),
        F.col("channel_code").cast("long").alias("channel_code"),
        F.col("category_code").cast("long").alias("category_code"),
        F.col("sla_breached_code").cast("long").alias("sla_breached_code"),
        F.when(F.col("is_escalated"), 1).otherwise(0).cast("long").alias("label"),
    )


def class_weights(train: DataFrame, label: str = "is_escalated") -> DataFrame:
    """Positives, negatives and the positive-class weight negatives / positives."""
    g = train.agg(
        F.count_if(F.col(label)).alias("positives"), F.count_if(~F.col(label)).alias("negatives")
    )
    return g.select("positives", "negatives", F.try_divide(F.col("negatives").cast("double"),
                                                           F.col("positives").cast("double")).alias("pos_weight"))
