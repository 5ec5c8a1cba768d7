"""A stored ticket fact that follows the change log.

The fact is stored by month of creation.  An update takes the changes since
the last one and writes only the months again that hold a changed ticket;
with years of tickets stored, a night's changes touch a few of them.  Each
stored row carries the change it stems from, so changes may be delivered
late or again without replacing newer ones, and an update that was stopped
can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.core import month_label
from deskpulse.operators import marts
from deskpulse.operators.reuse import materialize
from deskpulse.operators.versions import ticket_current_state

CHANGE = ("changed_at", "version_id")
MONTH = "created_month"


def _facts(states: DataFrame, dim: DataFrame, customers: DataFrame) -> DataFrame:
    facts = marts.fct_tickets(states, dim, customers, carry=CHANGE)
    return facts.withColumn(MONTH, F.coalesce(month_label("created_at"), F.lit("none")))


def read_ticket_mart(spark: SparkSession, path: str) -> DataFrame:
    """The stored ticket fact, with the change each row stems from and its month."""
    # Months look like dates to partition discovery, so their type is given.
    stored = spark.read.parquet(path)
    return spark.read.schema(stored.drop(MONTH).schema.add(MONTH, "string")).parquet(path)


def build_ticket_mart(versions: DataFrame, dim: DataFrame, customers: DataFrame, path: str) -> None:
    """Store the ticket fact of all ``versions`` at ``path``, replacing an earlier one."""
    facts = _facts(ticket_current_state(versions), dim, customers)
    facts.repartition(MONTH, F.pmod(F.xxhash64("ticket_id"), F.lit(8))).write.mode("overwrite").partitionBy(MONTH).parquet(path)


def update_ticket_mart(spark: SparkSession, changes: DataFrame, dim: DataFrame, customers: DataFrame, path: str) -> list[str]:
    """Bring the ticket fact at ``path`` up to date with ``changes`` and return the months written again.

    A ticket whose creation time was corrected moves to its new month.  All
    other months keep their files.
    """
    stored = read_ticket_mart(spark, path)
    states = materialize(ticket_current_state(changes))
    known = stored.select("ticket_id", F.struct(*CHANGE).alias("old"), MONTH).join(
        states.select("ticket_id", F.struct(*CHANGE).alias("new")), "ticket_id"
    ).distinct()
    known = materialize(known)
    outdated = known.where("old > new").select("ticket_id")
    states = materialize(states.join(outdated, "ticket_id", "left_anti"))
    fresh = _facts(states, dim, customers)
    months = known.where("old <= new").select(MONTH).union(states.select(F.coalesce(month_label("created_at"), F.lit("none"))))
    touched = sorted(row[0] for row in months.distinct().collect())  # bounded by the months of the log

    rest = stored.where(F.col(MONTH).isin(touched)).join(states.select("ticket_id"), "ticket_id", "left_anti")
    rows = materialize(rest.select(*fresh.columns).union(fresh))
    spread = rows.repartition(MONTH, F.pmod(F.xxhash64("ticket_id"), F.lit(8)))
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)
    filled = {row[0] for row in rows.select(MONTH).distinct().collect()}
    for month in touched:
        if month not in filled:  # its only tickets moved away
            rows.limit(0).drop(MONTH).write.mode("overwrite").parquet(f"{path}/{MONTH}={month}")
    return touched


def month_summary(mart: DataFrame, changes: DataFrame) -> DataFrame:
    """Per month of the stored fact: tickets, rows, resolved rows, and tickets that ``changes`` mention."""
    changed = changes.select("ticket_id").distinct().withColumn("changed", F.lit(1))
    per_ticket = mart.groupBy(F.col(MONTH).alias("month"), "ticket_id").agg(
        F.count(F.lit(1)).alias("mart_rows"), F.count_if("is_resolved").alias("resolved_rows")
    )
    return per_ticket.join(changed, "ticket_id", "left").groupBy("month").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("mart_rows").alias("mart_rows"),
        F.sum("resolved_rows").alias("resolved_rows"), F.count("changed").alias("changed_tickets"),
    )
