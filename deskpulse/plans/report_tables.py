"""Report tables for dashboards, refreshed from stored marts.

Deriving the marts from the exports is the expensive part and happens once
a night.  Reports read the stored marts, so they agree with each other and
can be refreshed, changed or added without touching the exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.operators import marts, reports
from deskpulse.operators.reuse import materialize
from deskpulse.plans.build import object_counts
from deskpulse.plans.context import SupportTables
from deskpulse.sources.io import write_table


def store_marts(tables: SupportTables, folder: str) -> None:
    """Write both marts that reports read, replacing earlier ones; the second is derived from the stored first."""
    write_table(tables.fct_tickets, f"{folder}/marts/fct_tickets", partition_by=["ticket_year"])
    stored = SupportTables(tables.spark, tables.root, tables.as_of, marts_root=folder).fct_tickets
    write_table(marts.fct_agent_performance(stored), f"{folder}/marts/fct_agent_performance")


def all_reports(tickets: DataFrame, weeks: DataFrame) -> dict[str, DataFrame]:
    """Every SLA and agent report by name; reports that others build on are computed once."""
    by_team_channel = materialize(reports.sla_by_team_channel(tickets))
    agents = materialize(reports.agent_summary(weeks))
    levels = materialize(reports.level_performance(weeks))
    teams = materialize(reports.team_performance(weeks))
    trend = materialize(reports.weekly_team_trend(weeks))
    return {
        "sla_overview": reports.sla_overview(tickets),
        "sla_by_priority": reports.sla_by_priority(tickets),
        "sla_by_team_channel": by_team_channel,
        "sla_team_channel_pivot": reports.sla_team_channel_pivot(by_team_channel),
        "sla_team_average": reports.sla_team_average(by_team_channel),
        "csat_histogram": reports.csat_histogram(tickets),
        "csat_by_priority_breach": reports.csat_by_priority_breach(tickets),
        "csat_ttest": reports.csat_ttest(tickets),
        "sla_monthly_trend": reports.sla_monthly_trend(tickets),
        "agent_summary": agents,
        "top_agents": reports.top_agents(agents),
        "level_performance": levels,
        "team_performance": teams,
        "agent_quadrants": reports.agent_quadrants(agents),
        "weekly_team_trend": trend,
        "weekly_team_csat_pivot": reports.weekly_team_pivot(trend, "avg_csat"),
        "weekly_team_breach_pivot": reports.weekly_team_pivot(trend, "breach_rate"),
        "key_findings": reports.key_findings(teams, levels),
        "level_gap": reports.level_gap(levels),
    }


def refresh_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write one table per report from the marts stored in ``folder``, replacing earlier ones; row counts per report."""
    stored = SupportTables(spark, "", marts_root=folder)
    tables = {}
    for name, report in all_reports(stored.fct_tickets, stored.fct_agent_performance).items():
        write_table(report, f"{folder}/reports/{name}")
        tables[name] = spark.read.parquet(f"{folder}/reports/{name}")
    return object_counts(tables).withColumnRenamed("table_name", "report_name")
