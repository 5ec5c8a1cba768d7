"""Live tables that follow the change log of tickets, with every change taken back where it no longer holds.

A ticket belongs to a live table only as long as its newest state says so.
Counting changes as they come would go wrong with late, repeated or
reordered deliveries, so two things are kept instead:

* the stream's state holds the newest state of every ticket; a late older
  one changes nothing;
* next to the live table lies the list of the tickets that are in it.  Each
  batch merges the tickets it touched into the list, drops those that don't
  belong there any more, and derives the table from the rest.  A batch so
  costs as much as there are unresolved or late tickets, not as the history.

The list has two copies that batches write in turn.  A batch that is run
again after a failure finds the copy before it untouched, and replaces what
its first run left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.rules import sla_target_hours
from deskpulse.operators.reuse import materialize
from deskpulse.streaming.ticket_streams import _run, read_stream

STATE_COLUMNS = ["agent_id", "priority", "status", "created_at", "first_response_at"]


def newest_states(versions: DataFrame) -> DataFrame:
    """``ticket_id`` and ``newest``: greatest change time, then greatest version, with the columns needed here."""
    times = {"changed_at", "created_at", "first_response_at"}
    fields = [
        F.col(c).cast("timestamp_ntz").alias(c) if c in times else F.col(c)
        for c in ["changed_at", "version_id", *STATE_COLUMNS]
    ]
    return versions.groupBy("ticket_id").agg(F.max(F.struct(*fields)).alias("newest"))


def _live_table(out: str, belongs: Column, table: Callable[[DataFrame], DataFrame]):
    """A sink that keeps ``table`` of all tickets that ``belongs`` holds for."""

    def update(batch: DataFrame, batch_id: int) -> None:
        copy = lambda number: f"{out}/tickets/{number % 2}"
        if batch_id:
            batch = batch.unionByName(batch.sparkSession.read.parquet(copy(batch_id - 1)))
        newest = materialize(batch.groupBy("ticket_id").agg(F.max("newest").alias("newest")))
        # The latest change of all stays in the list, wherever it belongs: it is the clock of the table.
        clock = F.lit(newest.agg(F.max("newest.changed_at")).first()[0]).cast("timestamp_ntz")
        inside = F.coalesce(belongs, F.lit(False))
        newest.where(inside | (F.col("newest.changed_at") == clock)).write.mode("overwrite").parquet(copy(batch_id))
        current = newest.where(inside).select("ticket_id", "newest.*", clock.alias("clock"))
        table(current).write.mode("overwrite").parquet(f"{out}/table")

    return update


def _follow(spark: SparkSession, path: str, out: str, checkpoint: str, belongs: Column,
            table: Callable[[DataFrame], DataFrame], max_files: int | None) -> DataFrame:
    states = newest_states(read_stream(spark, path, "ticket_versions", max_files))
    _run(states.writeStream.outputMode("update").foreachBatch(_live_table(out, belongs, table)), checkpoint)
    return spark.read.parquet(f"{out}/table")


def open_queue(tickets: DataFrame) -> DataFrame:
    """Unresolved tickets per agent and priority; NULL is an agent or priority like any other."""
    return tickets.groupBy("agent_id", "priority").agg(
        F.count_if(F.col("status") == "open").alias("open_tickets"),
        F.count_if(F.col("status") == "pending").alias("pending_tickets"),
        F.count_if(F.col("first_response_at").isNull()).alias("unanswered"),
        F.min("created_at").alias("oldest_created_at"),
    )


def stream_open_queue(spark: SparkSession, versions_path: str, out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the queue of unresolved tickets per agent and priority current as ticket changes arrive.

    A ticket that is solved, reassigned or given another priority leaves its
    old group, an empty group disappears, and a reopened ticket returns.
    Reads all files that have arrived since the last run and returns the
    queue as it then stands.
    """
    unresolved = F.col("newest.status").isin("open", "pending")
    return _follow(spark, versions_path, out, checkpoint, unresolved, open_queue, max_files_per_trigger)


def _due(created_at: Column, priority: Column, policy: dict | None) -> Column:
    return created_at + F.make_dt_interval(hours=sla_target_hours(priority, policy).cast("int"))


def stream_sla_alerts(spark: SparkSession, versions_path: str, out: str, checkpoint: str,
                      policy: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a list of the tickets whose first response is overdue or came too late.

    The latest change read so far is the present: a ticket appears once its
    due time has passed, also without a change of its own, and is withdrawn
    when a newer state shows that its target was kept.  Priorities without a
    target never appear.
    """
    late = lambda due, response: response.isNull() | (response > due)
    due = _due(F.col("newest.created_at"), F.col("newest.priority"), policy)

    def alerts(tickets: DataFrame) -> DataFrame:
        dated = tickets.withColumn("due_at", _due(F.col("created_at"), F.col("priority"), policy))
        return dated.where("due_at < clock").select(
            "ticket_id", "agent_id", "priority", "due_at", F.col("first_response_at").isNotNull().alias("answered")
        )

    belongs = due.isNotNull() & late(due, F.col("newest.first_response_at"))
    return _follow(spark, versions_path, out, checkpoint, belongs, alerts, max_files_per_trigger)
