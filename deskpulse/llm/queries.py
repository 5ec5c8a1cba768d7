"""Corpus jobs over a folder of tables: ``documents``, ``embeddings`` and ``pages`` as Parquet.

Each job runs one operator over every row and returns a row per document or
vector, with digests in place of long results, so that two runs can be
compared cheaply.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import (
    bpe,
    language_id,
    lattice_dedup,
    line_quality,
    mixing,
    near_dedup,
    secret_scan,
    source_divergence,
    token_counts,
    warc,
    weak_quality,
)
from deskpulse.plans.workspace import work_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of each document when sources weigh 3, 1 and 2 in turn and make 1.5 times the corpus."""
    return mixing.mix(_table(spark, folder, "documents"), weights=[3, 1, 2], share=1.5, most=2.0)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1,024 tokens."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    counted = token_counts.prefix_tokens(docs, _tokenizer("byte_bpe_50k.json"), carry=["doc_id", "n_bytes"])
    n_tokens = token_counts.total_tokens()
    return counted.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > 1024).alias("over_limit"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of the secrets in each document."""
    found = secret_scan.scan(_table(spark, folder, "documents"), carry=["doc_id"])
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(_joined(of("assign", "access", "hex")), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    tokens = bpe.encode(_table(spark, folder, "documents"), ranks, carry=["doc_id"])
    decoded = bpe.decode(tokens, ranks)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of each document, and the one document of it to keep."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document from a network trained on two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out")
    )
    network = language_id.fit(docs.where("not held_out"))
    return language_id.identify(docs, network, carry=["doc_id", "held_out"])


def line_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document and whether it survives cleaning by lines.

    Short texts and texts that mostly repeat themselves fail outright; others
    go when the lines removed held half of their words.
    """
    cleaned = line_quality.clean_lines(_table(spark, folder, "documents"), carry=["doc_id"])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return cleaned.select(
        "doc_id", *line_quality.COUNTS, failed.alias("base_failed"), (~failed & (F.col("kept_share") >= 0.5)).alias("kept")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document and whether it is kept, by a classifier fitted to the corpus itself."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = weak_quality.classify(docs, weak_quality.fit(docs), carry=["doc_id"])
    return scored.withColumn("kept", F.col("quality") >= 0.5)


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of each embedding among those of its label, at a cosine of 0.98 or more."""
    return lattice_dedup.near_vectors(_table(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as WARC archives below the session's shared folder and lists what the archives hold."""
    archives = f"{work_root(spark)}/archives/{uuid.uuid4().hex}"
    warc.write_archives(_table(spark, folder, "pages"), archives, date="2024-01-01T00:00:00Z")
    return warc.read_archives(spark, archives, payloads=False).drop("url")


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language and the words that set each source apart."""
    return source_divergence.divergence(_table(spark, folder, "documents"))
