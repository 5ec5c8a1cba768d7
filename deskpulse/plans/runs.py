"""Runnable entry points for the nightly build, the reports and the streams.

Each takes the Spark session and an export folder.  Outputs, checkpoints
and model folders go below the session's shared working folder
(``spark.checkpoint.dir``), in a folder fixed by the job and its input, so
a rerun replaces the build and a restarted stream resumes from its
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse import __version__
from deskpulse.operators.reuse import materialize
from deskpulse.plans import build, clean, report_tables as report_build, ticket_mart, versions
from deskpulse.plans.context import SupportTables
from deskpulse.plans.workspace import job_folder
from deskpulse.streaming import ticket_changes, ticket_streams


def export_glob(root: str, table: str) -> str:
    """Files of one exported table, as a path a file stream can watch."""
    return f"{root.rstrip('/')}/{table}.parque[t]"


def nightly_build(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild staging views and the four marts from the export folder; row counts per object."""
    return build.build_support_marts(spark, root, job_folder(spark, "support_marts", root))


def clean_build(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild staging tables and marts from good rows only; row and quarantine counts per table."""
    t = SupportTables(spark, root)
    staged = {name: getattr(t, name) for name in ("stg_agents", "stg_agent_team_history", "stg_customers", "stg_ticket_comments")}
    staged["stg_tickets"] = clean.staged_tickets(versions.ticket_current_state(spark, root))
    return clean.build_clean_marts(spark, staged, job_folder(spark, "clean_marts", root))


def report_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store the ticket and agent-week marts, then refresh every report table from them; row counts per report."""
    folder = job_folder(spark, "report_tables", root)
    report_build.store_marts(SupportTables(spark, root), folder)
    return report_build.refresh_reports(spark, folder)


def ticket_mart_update(spark: SparkSession, root: str, since: str = "2025-12-01") -> DataFrame:
    """Store the ticket fact as of ``since``, update it with all later changes, and sum it up by month."""
    t = SupportTables(spark, root)
    log = versions.staged_versions(spark, root)
    later = F.col("changed_at") >= F.lit(since).cast("timestamp_ntz")
    path = job_folder(spark, "ticket_mart", root)
    ticket_mart.build_ticket_mart(log.where(~later), t.dim_agents, t.stg_customers, path)
    ticket_mart.update_ticket_mart(spark, log.where(later), t.dim_agents, t.stg_customers, path)
    return ticket_mart.month_summary(ticket_mart.read_ticket_mart(spark, path), log.where(later))


SLA_REPORT_COLUMNS = [
    "priority", "channel", "assigned_team", "ticket_date", "sla_target_hours", "sla_performance", "sla_breached",
    "first_response_hours", "resolution_hours", "csat_score",
]


def sla_report(spark: SparkSession, root: str) -> DataFrame:
    """The SLA analysis report as long rows."""
    return build.sla_analysis_report(materialize(SupportTables(spark, root).fct_tickets.select(*SLA_REPORT_COLUMNS)))


def agent_report(spark: SparkSession, root: str) -> DataFrame:
    """The agent performance report as long rows."""
    return build.agent_performance_report(materialize(SupportTables(spark, root).fct_agent_performance))


def _stream_folder(spark: SparkSession, job: str, root: str) -> str:
    return job_folder(spark, f"{job}-v{__version__}", root)


def sla_by_priority_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streamed SLA breach rate by priority over the ticket exports."""
    folder = _stream_folder(spark, "stream_sla_by_priority", root)
    t = SupportTables(spark, root)
    return ticket_streams.stream_sla_by_priority(
        spark, export_glob(root, "tickets"), t.dim_agents, t.stg_customers, f"{folder}/state", f"{folder}/checkpoint"
    )


def agent_weekly_performance_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streamed weekly agent KPIs over the ticket exports."""
    folder = _stream_folder(spark, "stream_agent_weekly_performance", root)
    t = SupportTables(spark, root)
    return ticket_streams.stream_agent_weekly_performance(
        spark, export_glob(root, "tickets"), t.dim_agents, t.stg_customers, f"{folder}/state", f"{folder}/checkpoint"
    )


def first_customer_comment_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streamed first customer comment per ticket over the comment exports."""
    folder = _stream_folder(spark, "stream_first_customer_comment", root)
    return ticket_streams.stream_first_customer_comment(
        spark, export_glob(root, "ticket_comments"), f"{folder}/changes", f"{folder}/checkpoint"
    )


def comment_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Exactly-once ingest of the comment exports into a typed comments table."""
    folder = _stream_folder(spark, "ingest_ticket_comments", root)
    return ticket_streams.ingest_ticket_comments(
        spark, export_glob(root, "ticket_comments"), f"{folder}/ticket_comments", f"{folder}/checkpoint"
    )


def open_queue_stream(spark: SparkSession, root: str) -> DataFrame:
    """Live queue of unresolved tickets per agent and priority over the ticket change log."""
    folder = _stream_folder(spark, "stream_open_queue", root)
    return ticket_changes.stream_open_queue(
        spark, export_glob(root, "ticket_versions"), f"{folder}/queue", f"{folder}/checkpoint"
    )


def sla_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Live list of tickets with an overdue or late first response over the ticket change log."""
    folder = _stream_folder(spark, "stream_sla_alerts", root)
    return ticket_changes.stream_sla_alerts(
        spark, export_glob(root, "ticket_versions"), f"{folder}/alerts", f"{folder}/checkpoint"
    )
