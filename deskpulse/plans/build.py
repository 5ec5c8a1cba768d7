"""Nightly full build and the two analysis reports.

``build_support_marts`` publishes the raw exports as external tables
under their declared schemas, the staging layer as views over them, and
writes the four support marts as Parquet tables, replacing earlier
contents.  Later marts read the stored earlier ones (the ticket fact is
computed once for three marts).  All declared checks run after the
build; failures are logged and written to a results table but never stop
the build.  A rerun, also after a stop part-way, rebuilds every object
from the raw tables.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.operators import marts, quality, reports
from deskpulse.operators.reuse import materialize
from deskpulse.operators.staging import STAGING, staging_sql
from deskpulse.plans.context import DEFAULT_AS_OF
from deskpulse.sources.io import publish_table, publish_view, register_raw, write_table
from deskpulse.sources.schemas import RAW_TABLES

log = logging.getLogger(__name__)

BUILT_OBJECTS = [
    "stg_agents", "stg_agent_team_history", "stg_customers", "stg_tickets", "stg_ticket_comments",
    "dim_agents", "fct_tickets", "fct_agent_performance", "fct_customer_health",
]


def build_support_marts(spark: SparkSession, raw_root: str, out_root: str, as_of: str = DEFAULT_AS_OF,
                        raw_layer: str = "raw", staging_layer: str = "staging",
                        marts_layer: str = "marts") -> DataFrame:
    """Rebuild staging and marts from the raw exports; returns row counts per built object."""
    register_raw(spark, raw_root, raw_layer)
    for name, (source, _) in STAGING.items():
        publish_view(spark, staging_layer, name, staging_sql(name, f"`{raw_layer}`.`{source}`"))
    stg = {name: spark.table(f"`{staging_layer}`.`{name}`") for name in STAGING}
    out = out_root.rstrip("/")
    dim = publish_table(spark, marts.dim_agents(stg["stg_agents"], stg["stg_agent_team_history"], as_of),
                        marts_layer, "dim_agents", f"{out}/marts/dim_agents")
    fct = publish_table(spark, marts.fct_tickets(stg["stg_tickets"], dim, stg["stg_customers"]),
                        marts_layer, "fct_tickets", f"{out}/marts/fct_tickets",
                        partition_by=["ticket_year"])
    perf = publish_table(spark, marts.fct_agent_performance(fct), marts_layer, "fct_agent_performance",
                         f"{out}/marts/fct_agent_performance")
    health = publish_table(spark, marts.fct_customer_health(fct, stg["stg_customers"], as_of), marts_layer,
                           "fct_customer_health", f"{out}/marts/fct_customer_health")

    raw = {name: spark.table(f"`{raw_layer}`.`{name}`") for name in RAW_TABLES}
    built = {"dim_agents": dim, "fct_tickets": fct, "fct_agent_performance": perf, "fct_customer_health": health}
    checks = quality.quality_report(
        quality.run_checks(raw, quality.SOURCE_CHECKS),
        quality.run_checks(stg, quality.STAGING_CHECKS),
        quality.run_checks(built, quality.MART_CHECKS),
    )
    report_checks(checks, f"{out}/quality/build_checks")

    objects = {**stg, **built}
    return object_counts({name: objects[name] for name in BUILT_OBJECTS})


def report_checks(checks: DataFrame, path: str) -> None:
    """Store check results at ``path`` and log those that failed."""
    write_table(checks, path)
    for r in checks.sparkSession.read.parquet(path).where(F.col("status") == "fail").collect():
        log.warning("check failed: %s %s.%s %s (%d)", r["layer"], r["table_name"], r["column_name"],
                    r["check_name"], r["failures"])


def object_counts(objects: dict[str, DataFrame]) -> DataFrame:
    """``table_name`` and ``row_count`` of each object."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in objects.items()]
    return reduce(DataFrame.unionByName, counts)


# ------------------------------------------------------------------ reports

REPORT_SCHEMA = T.StructType([
    T.StructField("section", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def report_rows(section: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """A report section as long rows: section, row key (key values joined by ``|``), metric, value."""
    numeric = [f.name for f in df.schema.fields if f.name not in keys
               and isinstance(f.dataType, (T.NumericType, T.BooleanType))]
    key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys]) if keys \
        else F.lit("")
    wide = df.select(key.alias("row_key"), *[F.col(c).cast("double").alias(c) for c in numeric])
    long = wide.unpivot(["row_key"], numeric, "metric", "value")
    return long.select(F.lit(section).alias("section"), "row_key", "metric", "value")


def sla_analysis_report(tickets: DataFrame) -> DataFrame:
    """SLA report over the ticket fact: overview, by priority, team-channel matrix and averages,
    CSAT histogram, CSAT by priority and breach, the t-test and the monthly trend, as long rows."""
    by_tc = materialize(reports.sla_by_team_channel(tickets))
    sections = [
        report_rows("sla_overview", reports.sla_overview(tickets), ["priority", "sla_target_hours", "sla_performance"]),
        report_rows("sla_by_priority", reports.sla_by_priority(tickets), ["priority"]),
        report_rows("sla_by_team_channel", by_tc, ["assigned_team", "channel"]),
        report_rows("sla_team_channel_pivot", reports.sla_team_channel_pivot(by_tc), ["assigned_team"]),
        report_rows("sla_team_average", reports.sla_team_average(by_tc), ["assigned_team"]),
        report_rows("csat_histogram", reports.csat_histogram(tickets), ["sla_breached", "bin"]),
        report_rows("csat_by_priority_breach", reports.csat_by_priority_breach(tickets), ["priority", "sla_breached"]),
        report_rows("csat_ttest", reports.csat_ttest(tickets), []),
        report_rows("sla_monthly_trend", reports.sla_monthly_trend(tickets), ["month"]),
    ]
    return reduce(DataFrame.unionByName, sections)


def agent_performance_report(perf: DataFrame) -> DataFrame:
    """Agent report over the weekly agent mart: per agent, level and team, top ten, quadrants,
    weekly trends and headline findings, as long rows."""
    summary = materialize(reports.agent_summary(perf))
    team = materialize(reports.team_performance(perf))
    level = materialize(reports.level_performance(perf))
    trend = materialize(reports.weekly_team_trend(perf))
    quadrants = reports.agent_quadrants(summary).withColumn(
        "is_star", F.col("quadrant") == "Stars"
    ).withColumn("is_at_risk", F.col("quadrant") == "At risk")
    findings = reports.key_findings(team, level)
    def finding(name):
        return F.struct(F.lit("key_findings").alias("section"), F.lit(name).alias("row_key"),
                        F.col(name).alias("metric"), F.lit(None).cast("double").alias("value"))

    findings_rows = findings.select(F.inline(F.array(
        finding("best_csat_team"), finding("highest_breach_team"), finding("best_level")
    )))
    keys = reports.AGENT_KEYS
    sections = [
        report_rows("agent_summary", summary, keys),
        report_rows("top_agents", reports.top_agents(summary), ["rank", *keys]),
        report_rows("level_performance", level, ["agent_level"]),
        report_rows("team_performance", team, ["assigned_team"]),
        report_rows("agent_quadrants", quadrants, [*keys, "quadrant"]),
        report_rows("weekly_team_trend", trend, ["ticket_week", "assigned_team"]),
        report_rows("weekly_team_csat_pivot", reports.weekly_team_pivot(trend, "avg_csat"), ["ticket_week"]),
        report_rows("weekly_team_breach_pivot", reports.weekly_team_pivot(trend, "breach_rate"), ["ticket_week"]),
        report_rows("level_gap", reports.level_gap(level), []),
        findings_rows,
    ]
    return reduce(DataFrame.unionByName, sections)
