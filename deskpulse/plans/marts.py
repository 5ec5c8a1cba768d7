"""Jobs over one help-desk export folder: staging, lifecycle rules, marts,
SLA and agent reports, and data checks.

Each job takes the Spark session and the export folder (holding
``agents``, ``agent_team_history``, ``customers``, ``tickets`` and
``ticket_comments`` as Parquet) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.operators import lifecycle, marts, quality, reports
from deskpulse.operators.reuse import materialize
from deskpulse.plans.context import DEFAULT_AS_OF, SupportTables

# ------------------------------------------------------------------ staging


def stg_agents(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging view of agents."""
    return SupportTables(spark, root).stg_agents


def stg_agent_team_history(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging view of team assignment periods."""
    return SupportTables(spark, root).stg_agent_team_history


def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging view of customer accounts."""
    return SupportTables(spark, root).stg_customers


def stg_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging view of tickets."""
    return SupportTables(spark, root).stg_tickets


def stg_ticket_comments(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging view of ticket comments."""
    return SupportTables(spark, root).stg_ticket_comments


# ---------------------------------------------------------------- lifecycle


def sla_targets(spark: SparkSession, root: str) -> DataFrame:
    """Response target per ticket from its priority under the standard policy."""
    return lifecycle.sla_targets(SupportTables(spark, root).raw("tickets"))


def ticket_durations(spark: SparkSession, root: str) -> DataFrame:
    """Hours to first response and to resolution from the ticket timestamps."""
    return lifecycle.ticket_durations(SupportTables(spark, root).raw("tickets"))


def sla_breach_flag(spark: SparkSession, root: str) -> DataFrame:
    """Breach flag recomputed from timestamps and the priority policy."""
    return lifecycle.sla_breach_flag(SupportTables(spark, root).raw("tickets"))


def sla_flag_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored breach flags against flags recomputed from timestamps, per priority."""
    return lifecycle.sla_flag_audit(SupportTables(spark, root).raw("tickets"))


def scd2_periods(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 team periods rebuilt by chaining each agent's start dates."""
    return lifecycle.scd2_periods(SupportTables(spark, root).raw("agent_team_history"))


# -------------------------------------------------------------------- marts


def dim_agents(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Type-2 agent dimension."""
    return SupportTables(spark, root, as_of).dim_agents


def fct_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Ticket fact with current team, customer context, calendar labels and SLA measures."""
    return SupportTables(spark, root).fct_tickets


def fct_agent_performance(spark: SparkSession, root: str) -> DataFrame:
    """Weekly agent KPIs over resolved tickets."""
    return SupportTables(spark, root).fct_agent_performance


def fct_customer_health(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customer health mart, long-standing definition."""
    return SupportTables(spark, root, as_of).fct_customer_health(corrected=False)


def fct_customer_health_corrected(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customer health with true breach counts, the no_contact tier and the latest category."""
    return SupportTables(spark, root, as_of).fct_customer_health(corrected=True)


def tickets_team_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Team of each ticket's agent on the ticket's creation day."""
    t = SupportTables(spark, root)
    return marts.tickets_team_as_of(t.stg_tickets, t.dim_agents)


# -------------------------------------------------------------- SLA reports


def sla_overview(spark: SparkSession, root: str) -> DataFrame:
    """SLA overview by priority, target and SLA bucket."""
    return reports.sla_overview(SupportTables(spark, root).fct_tickets)


def sla_by_priority(spark: SparkSession, root: str) -> DataFrame:
    """SLA breach rate by priority, urgent to low."""
    return reports.sla_by_priority(SupportTables(spark, root).fct_tickets)


def sla_by_team_channel(spark: SparkSession, root: str) -> DataFrame:
    """Breach rate and mean CSAT by current team and channel."""
    return reports.sla_by_team_channel(SupportTables(spark, root).fct_tickets)


def sla_team_channel_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Team-by-channel matrix of breach rates."""
    return reports.sla_team_channel_pivot(sla_by_team_channel(spark, root))


def sla_team_average(spark: SparkSession, root: str) -> DataFrame:
    """Per team, plain means over channels of breach rate and CSAT."""
    return reports.sla_team_average(sla_by_team_channel(spark, root))


def csat_histogram(spark: SparkSession, root: str) -> DataFrame:
    """CSAT histogram in 20 bins per breach status."""
    return reports.csat_histogram(SupportTables(spark, root).fct_tickets)


def csat_by_priority_breach(spark: SparkSession, root: str) -> DataFrame:
    """Mean CSAT by priority and breach status."""
    return reports.csat_by_priority_breach(SupportTables(spark, root).fct_tickets)


def csat_ttest(spark: SparkSession, root: str) -> DataFrame:
    """t-test of CSAT within SLA against breached."""
    return reports.csat_ttest(SupportTables(spark, root).fct_tickets)


def sla_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly SLA trend."""
    return reports.sla_monthly_trend(SupportTables(spark, root).fct_tickets)


# ------------------------------------------------------------ agent reports


def agent_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-agent summary of weekly KPIs."""
    return reports.agent_summary(SupportTables(spark, root).fct_agent_performance)


def top_agents(spark: SparkSession, root: str) -> DataFrame:
    """Ten agents with the highest mean CSAT."""
    return reports.top_agents(agent_summary(spark, root))


def level_performance(spark: SparkSession, root: str) -> DataFrame:
    """KPIs by agent level."""
    return reports.level_performance(SupportTables(spark, root).fct_agent_performance)


def team_performance(spark: SparkSession, root: str) -> DataFrame:
    """KPIs by current team."""
    return reports.team_performance(SupportTables(spark, root).fct_agent_performance)


def agent_quadrants(spark: SparkSession, root: str) -> DataFrame:
    """CSAT-versus-breach quadrants at the exact medians."""
    return reports.agent_quadrants(agent_summary(spark, root))


def agent_quadrants_approx(spark: SparkSession, root: str) -> DataFrame:
    """CSAT-versus-breach quadrants at sketch medians."""
    return reports.agent_quadrants_approx(agent_summary(spark, root))


def weekly_team_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly trend per team."""
    return reports.weekly_team_trend(SupportTables(spark, root).fct_agent_performance)


def weekly_team_csat_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Week-by-team matrix of mean CSAT."""
    return reports.weekly_team_pivot(weekly_team_trend(spark, root), "avg_csat")


def weekly_team_breach_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Week-by-team matrix of breach rates."""
    return reports.weekly_team_pivot(weekly_team_trend(spark, root), "breach_rate")


def key_findings(spark: SparkSession, root: str) -> DataFrame:
    """Best-CSAT team, highest-breach team and best-CSAT level."""
    perf = materialize(SupportTables(spark, root).fct_agent_performance)
    return reports.key_findings(reports.team_performance(perf), reports.level_performance(perf))


def level_gap(spark: SparkSession, root: str) -> DataFrame:
    """Senior minus junior CSAT and junior minus senior breach rate."""
    return reports.level_gap(level_performance(spark, root))


# ------------------------------------------------------------------- checks


def _raw_tables(t: SupportTables) -> dict[str, DataFrame]:
    return {n: t.raw(n) for n in ("agents", "agent_team_history", "customers", "tickets", "ticket_comments")}


def _staged_tables(t: SupportTables) -> dict[str, DataFrame]:
    return {
        "stg_agents": t.stg_agents,
        "stg_agent_team_history": t.stg_agent_team_history,
        "stg_customers": t.stg_customers,
        "stg_tickets": t.stg_tickets,
        "stg_ticket_comments": t.stg_ticket_comments,
    }


def source_checks(spark: SparkSession, root: str) -> DataFrame:
    """The declared checks on the raw exports."""
    return quality.run_checks(_raw_tables(SupportTables(spark, root)), quality.SOURCE_CHECKS)


def staging_checks(spark: SparkSession, root: str) -> DataFrame:
    """The declared checks on the staging views."""
    return quality.run_checks(_staged_tables(SupportTables(spark, root)), quality.STAGING_CHECKS)


def mart_checks(spark: SparkSession, root: str, scores: DataFrame | None = None) -> DataFrame:
    """The declared checks on the marts, and on the ticket score mart when ``scores`` is given."""
    t = SupportTables(spark, root)
    # All marts are built from the ticket fact: stored once, without its long text.
    t.fct_tickets = materialize(t.fct_tickets.drop("subject"))
    tables = {
        "dim_agents": t.dim_agents,
        "fct_tickets": t.fct_tickets,
        "fct_agent_performance": t.fct_agent_performance,
        "fct_customer_health": t.fct_customer_health(),
    }
    declared = list(quality.MART_CHECKS)
    if scores is not None:
        tables["fct_ticket_scores"] = marts.fct_ticket_scores(scores, t.fct_tickets)
        declared += quality.SCORE_MART_CHECKS
    return quality.run_checks(tables, declared)


def quality_report(spark: SparkSession, root: str, scores: DataFrame | None = None) -> DataFrame:
    """All declared checks of the three layers in one report."""
    return quality.quality_report(
        source_checks(spark, root), staging_checks(spark, root), mart_checks(spark, root, scores)
    )


def duplicate_ticket_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ticket ids exported more than once, with rows and distinct versions."""
    return quality.duplicate_ticket_ids(SupportTables(spark, root).raw("tickets"))


def invalid_enum_values(spark: SparkSession, root: str) -> DataFrame:
    """Values failing the enumeration checks of the staging views."""
    return quality.invalid_enum_values(_staged_tables(SupportTables(spark, root)))
