"""Mixing the sources of a corpus to target weights.

Each source gets a budget of words.  Its documents are put in a random order
that is the same in every run (a hash of their id), their sizes are summed up
along that order across all partitions, and the mix takes words until the
budget is reached: whole passes over the source first, then the documents up
to the cut, the last one in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.words import WORD
from deskpulse.operators.reuse import materialize
from deskpulse.operators.stats import running_totals


def word_count(text: str) -> Column:
    """Number of words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Budget of every source: columns ``source``, ``source_size``, ``before`` and ``target``.

    Sources in order of their name, null last, take ``weights`` in turn and
    share ``share`` times all words by weight.  No target exceeds ``most``
    times its source's size; what lies above is shared among the others, again
    by weight, until none is above.  ``before`` is the size of all earlier
    sources.
    """
    by_name = [F.col("source").asc_nulls_last()]
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("one", F.lit(1))
    sources = running_totals(sources, by_name, ["source_size", "one"])
    turn = (F.col("cum_one") - 1) % len(weights)
    sources = sources.select(
        "source",
        "source_size",
        (F.col("cum_source_size") - F.col("source_size")).alias("before"),
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")).alias("weight"),
        (F.col("source_size") * F.lit(float(most))).alias("cap"),
    )
    # Sources reach their cap in order of cap per weight.  With all earlier ones at their cap, the rest
    # share what is left at some rate of words per weight; the highest such rate is the final one.
    sources = running_totals(sources, [F.col("cap") / F.col("weight"), *by_name], ["cap", "weight"])
    sources = materialize(sources)
    words = sources.agg(F.sum("source_size")).scalar()
    weight = sources.agg(F.sum("weight")).scalar()
    left = words * F.lit(float(share)) - (F.col("cum_cap") - F.col("cap"))
    rate = left / (weight - (F.col("cum_weight") - F.col("weight")))
    rates = materialize(sources.select(rate.alias("rate")))
    target = F.least("cap", rates.agg(F.max("rate")).scalar() * F.col("weight"))
    return sources.select("source", "source_size", "before", target.alias("target"))


def mix(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.0,
    most: float = 2.0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    key: str | None = None,
) -> DataFrame:
    """How many words of each document a mix of its source takes.

    Returns ``doc_id``, ``size`` (words in the text), ``source_size``,
    ``target`` (the source's budget) and ``taken``: words taken of this
    document, repeats counted.  The words taken of a source add up to its
    target, rounded.  Null and empty texts have size 0 and give nothing;
    documents without a source form one of their own.  See
    ``source_targets`` for ``weights``, ``share`` and ``most``.  Where ids may
    be missing or repeated, ``key`` names a stored column that tells rows
    apart; it is returned in place of ``doc_id``.
    """
    key = key or doc_id
    place = F.when(docs[doc_id].isNull(), F.xxhash64(docs[text])).otherwise(F.xxhash64(docs[doc_id]))
    sized = docs.select(
        docs[key].alias("id"), docs[source].alias("source"), word_count(docs[text]).alias("size"), place.alias("place")
    )
    sized = materialize(sized)
    targets = source_targets(sized, weights, share, most)
    order = [F.col("source").asc_nulls_last(), F.col("place"), F.col("id"), F.col("size")]
    placed = running_totals(sized, order, ["size"]).withColumnRenamed("source", "name")
    joined = placed.join(targets, placed["name"].eqNullSafe(targets["source"]))
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    ahead = F.col("cum_size") - F.col("size") - F.col("before")
    part = F.greatest(F.lit(0), F.least(F.col("size"), budget - passes * F.col("source_size") - ahead))
    taken = F.col("size") * passes + part
    return joined.select(
        F.col("id").alias(key), "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, taken: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document is repeated for every whole pass over it.  Where the budget of
    its source ends within it, its first words, joined by single spaces, come
    once more.  ``taken`` is the result of ``mix``; ids are unique
    (else give its ``key`` as ``doc_id``).
    """
    parts = taken.where("taken > 0").select(F.col(doc_id).alias("id"), "size", "taken")
    rows = docs.select(docs[doc_id].alias("id"), F.struct("*").alias("doc")).join(parts, "id")
    whole = F.array_repeat(F.lit(-1), F.floor(F.col("taken") / F.col("size")).cast("int"))
    rest = F.filter(F.array(F.pmod("taken", "size").cast("int")), lambda n: n > 0)
    rows = rows.select("doc", F.explode(F.concat(whole, rest)).alias("words"))
    every = F.regexp_extract_all(F.col("doc")[text], F.lit(WORD), F.lit(0))
    start = F.array_join(F.slice(every, 1, F.greatest("words", F.lit(1))), " ")
    cut = F.when(F.col("words") < 0, F.col("doc")[text]).otherwise(start)
    return rows.select(*[(cut if c == text else F.col("doc")[c]).alias(c) for c in docs.columns])
