"""From raw documents to token files: a corpus pipeline for language-model training.

``STAGES`` run in order; each takes the documents that the one before it
left, written as Parquet in between, so a lost executor or a restart costs
one stage.  All but the last return the columns of the documents they get.
Documents need ``doc_id`` (missing or repeated ids do no harm), ``text`` and ``source``; a column
``n_chars`` is kept in step with the text.  An empty table passes through.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import bpe, mixing, near_dedup, secret_scan, weak_quality
from deskpulse.operators.reuse import materialize
from deskpulse.plans.workspace import work_root


def _whole(docs: DataFrame) -> DataFrame:
    """The text, and the document as one value that no new column can clash with."""
    return docs.select("text", F.struct("*").alias("doc"))


def _with_text(rows: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The documents of ``rows`` with another text."""
    rows = rows.select("doc", text.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in columns])


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents, stored with a new column that tells rows apart, and its name."""
    key = "row_key"
    while key in map(str.lower, docs.columns):
        key += "_"
    return materialize(docs.withColumn(key, F.monotonically_increasing_id())), key


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted to these documents, finds more likely good than bad."""
    scored = weak_quality.classify(_whole(docs), weak_quality.fit(docs), carry=["doc"])
    return scored.where("quality >= 0.5").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, that of least id."""
    rows, key = _keyed(docs)
    groups = near_dedup.near_duplicates(rows, key).select(key, "component_id")
    groups = materialize(groups.join(rows.select(key, "doc_id"), key))
    rank = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", key)
    kept = groups.groupBy("component_id").agg(F.min(rank)[key].alias(key), F.count(F.lit(1)).alias("n")).where("n > 1")
    others = groups.join(kept.select("component_id", F.col(key).alias("first")), "component_id").where(F.col(key) != F.col("first"))
    return rows.join(others.select(key), key, "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with ``[secret]`` in place of credentials."""
    return _with_text(secret_scan.scan(_whole(docs)), docs.columns, secret_scan.masked())


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents taken, left out or repeated so that sources weigh 3, 1 and 2 in turn."""
    rows, key = _keyed(docs)
    taken = mixing.mix(rows, weights=[3, 1, 2], share=1.5, most=2.0, key=key)
    mixed = mixing.mixed_documents(rows, taken, key)
    return _with_text(_whole(mixed), docs.columns, F.col("text"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packed token ids of each document, with its id and source."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bpe.encode(docs, ranks, carry=["doc_id", "source"])


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages on ``documents`` of ``folder``; stage results go below the session's checkpoint folder."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    root = f"{work_root(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
