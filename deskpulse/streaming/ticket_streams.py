"""Structured Streaming versions of the incremental help-desk jobs.

Each job reads arriving export files (a folder or a glob of Parquet files)
under the declared raw schema, keeps its progress and state in a
checkpoint folder, and can be stopped and restarted at any point: files
already committed are never read twice and none is skipped.

No job uses a watermark, because late exports must still count however
old their timestamps are.  State stays small anyway: per priority, per
agent-week or per ticket, one row of running sums or minima.  For very
large state set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider before starting the job.

Sinks are exactly-once:

* aggregates in complete mode are written by ``foreachBatch`` as a full
  overwrite, so replaying a batch after a failure rewrites the same table;
* the first-comment job emits updated tickets per batch into a change log
  partitioned by batch id (a replayed batch overwrites its own
  partition) and readers take the minimum over the log;
* the comment ingest uses the Parquet file sink, whose commit log makes
  each batch appear exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.core import count_true, rate_pct, round_half_up, surrogate_key
from deskpulse.functions.rules import PRIORITY_ORDER
from deskpulse.operators import marts, staging
from deskpulse.operators.marts import AGENT_WEEK_KEYS
from deskpulse.operators.reports import ordered_values
from deskpulse.sources.io import schema_of


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the export files at ``path`` (folder or glob) under ``table``'s declared schema."""
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _overwrite_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _run(query_builder, checkpoint: str) -> None:
    """Process every file that has arrived since the last run, then stop.

    Scheduling these runs (hourly, nightly) gives incremental maintenance;
    the checkpoint makes each run start exactly where the previous ended.
    """
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ------------------------------------------------------ SLA by priority


def sla_priority_partials(fct: DataFrame) -> DataFrame:
    """Running sums per listed priority, from which the report's means and rates follow."""
    return fct.where(F.col("priority").isin(PRIORITY_ORDER)).groupBy("priority").agg(
        F.count(F.lit(1)).alias("total_tickets"),
        count_true("sla_breached").alias("breached_tickets"),
        F.sum("first_response_hours").alias("response_sum"),
        F.count("first_response_hours").alias("response_n"),
        F.sum("sla_target_hours").alias("target_sum"),
        F.count("sla_target_hours").alias("target_n"),
    )


def finish_sla_by_priority(partials: DataFrame) -> DataFrame:
    """The breach-rate-by-priority report from the running sums (four rows, urgent to low)."""
    out = ordered_values(partials.sparkSession, "priority", PRIORITY_ORDER).join(partials, "priority", "left")
    return out.orderBy("_ord").select(
        "priority", "total_tickets", "breached_tickets",
        rate_pct("breached_tickets", "total_tickets").alias("breach_rate"),
        round_half_up(F.try_divide(F.col("response_sum"), F.col("response_n").cast("double")), 2)
        .alias("avg_response_hours"),
        round_half_up(F.try_divide(F.col("target_sum").cast("double"), F.col("target_n").cast("double")), 0)
        .alias("sla_target_hours"),
    )


def stream_sla_by_priority(spark: SparkSession, tickets_path: str, dim: DataFrame, customers: DataFrame,
                           out: str, checkpoint: str) -> DataFrame:
    """Keep the SLA-by-priority report current as ticket exports arrive.

    The ticket stream is enriched like the ticket fact (stream-static left
    joins to the current agent periods and customers), reduced to running
    sums per priority, and the full state is rewritten to ``out`` after
    each batch.  Returns the finished report over what has been read.
    """
    fct = marts.fct_tickets(staging.stg_tickets(read_stream(spark, tickets_path, "tickets")), dim, customers)
    query = sla_priority_partials(fct).writeStream.outputMode("complete").foreachBatch(_overwrite_sink(out))
    _run(query, checkpoint)
    return finish_sla_by_priority(spark.read.parquet(out))


# ------------------------------------------- weekly agent performance


def agent_week_partials(fct: DataFrame) -> DataFrame:
    """Running counts and sums per agent-week group over resolved tickets."""
    return fct.where(F.col("is_resolved")).groupBy(*AGENT_WEEK_KEYS).agg(
        F.count(F.lit(1)).alias("tickets_resolved"),
        F.sum("first_response_hours").alias("response_sum"), F.count("first_response_hours").alias("response_n"),
        F.sum("resolution_hours").alias("resolution_sum"), F.count("resolution_hours").alias("resolution_n"),
        F.sum("csat_score").alias("csat_sum"), F.count("csat_score").alias("csat_n"),
        count_true("sla_breached").alias("sla_breaches"),
        count_true("is_escalated").alias("escalations"),
    )


def finish_agent_weeks(partials: DataFrame) -> DataFrame:
    """The weekly agent mart from the running sums."""
    def mean(s, n):
        return F.try_divide(F.col(s), F.col(n).cast("double"))

    return partials.select(
        surrogate_key("agent_id", "ticket_week").alias("performance_key"), *AGENT_WEEK_KEYS,
        F.col("tickets_resolved").cast("long").alias("tickets_resolved"),
        mean("response_sum", "response_n").alias("avg_first_response_hours"),
        mean("resolution_sum", "resolution_n").alias("avg_resolution_hours"),
        mean("csat_sum", "csat_n").alias("avg_csat_score"),
        F.col("sla_breaches").cast("long").alias("sla_breaches"),
        F.col("escalations").cast("long").alias("escalations"),
        rate_pct("sla_breaches", "tickets_resolved").alias("sla_breach_rate"),
        rate_pct("escalations", "tickets_resolved").alias("escalation_rate"),
    )


def stream_agent_weekly_performance(spark: SparkSession, tickets_path: str, dim: DataFrame, customers: DataFrame,
                                    out: str, checkpoint: str) -> DataFrame:
    """Keep the weekly agent KPIs current as resolved tickets arrive.

    Late exports update their own (old) week; a ticket re-exported as
    solved adds a row, exactly as in the batch mart.
    """
    fct = marts.fct_tickets(staging.stg_tickets(read_stream(spark, tickets_path, "tickets")), dim, customers)
    query = agent_week_partials(fct).writeStream.outputMode("complete").foreachBatch(_overwrite_sink(out))
    _run(query, checkpoint)
    return finish_agent_weeks(spark.read.parquet(out))


# --------------------------------------------- first customer comment


def _changelog_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def stream_first_customer_comment(spark: SparkSession, comments_path: str, out: str, checkpoint: str) -> DataFrame:
    """Maintain each ticket's first customer comment as comments stream in.

    A later-arriving but earlier-stamped comment replaces the current
    first one; nothing is dropped for lateness.  The state is the running
    minimum (time, id, body) per ticket; each batch emits the tickets it
    touched, and the result is the minimum per ticket over all emissions.
    """
    c = read_stream(spark, comments_path, "ticket_comments").where(F.col("author_type") == "customer").select(
        "ticket_id", "comment_id", "body", F.col("created_at").cast("timestamp_ntz").alias("created_at")
    )
    firsts = c.groupBy("ticket_id").agg(F.min(F.struct("created_at", "comment_id", "body")).alias("f"))
    query = firsts.writeStream.outputMode("update").foreachBatch(_changelog_sink(out))
    _run(query, checkpoint)
    log = spark.read.parquet(out)
    best = log.groupBy("ticket_id").agg(F.min("f").alias("f"))
    return best.select(
        "ticket_id", F.col("f.comment_id").alias("comment_id"), F.col("f.body").alias("first_comment"),
        F.col("f.created_at").alias("created_at"),
    )


# --------------------------------------------------- comment ingest


def ingest_ticket_comments(spark: SparkSession, comments_path: str, table_path: str, checkpoint: str) -> DataFrame:
    """Append arriving comment exports, typed as in staging, to a Parquet table exactly once."""
    typed = staging.stg_ticket_comments(read_stream(spark, comments_path, "ticket_comments"))
    query = typed.writeStream.format("parquet").outputMode("append").option("path", table_path)
    _run(query, checkpoint)
    return spark.read.parquet(table_path)
