"""Typed staging projections of the five raw exports.

Staging renames and casts only: every row is kept (repeats included),
nothing is trimmed, re-cased, deduplicated or filtered, and NULL stays
NULL.  Date and time text becomes ``date`` and ``timestamp_ntz`` (UTC wall
time, microseconds kept).  Each projection is a list of SQL expressions so
the same definition drives the DataFrame path and the published views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

STG_AGENTS_EXPRS = [
    "agent_id",
    "first_name",
    "last_name",
    "email",
    "team",
    "level AS agent_level",
    "CAST(hire_date AS DATE) AS hire_date",
    "is_active",
    "CAST(created_at AS TIMESTAMP_NTZ) AS created_at",
]

STG_AGENT_TEAM_HISTORY_EXPRS = [
    "history_id",
    "agent_id",
    "team",
    "CAST(effective_from AS DATE) AS effective_from",
    "CAST(effective_to AS DATE) AS effective_to",
    "is_current",
]

STG_CUSTOMERS_EXPRS = [
    "customer_id",
    "company_name",
    "contact_name",
    "email",
    "plan",
    "country",
    "mrr",
    "CAST(created_at AS TIMESTAMP_NTZ) AS created_at",
]

STG_TICKETS_EXPRS = [
    "ticket_id",
    "customer_id",
    "agent_id",
    "subject",
    "category",
    "priority",
    "status",
    "channel",
    "CAST(created_at AS TIMESTAMP_NTZ) AS created_at",
    "CAST(first_response_at AS TIMESTAMP_NTZ) AS first_response_at",
    "CAST(resolved_at AS TIMESTAMP_NTZ) AS resolved_at",
    "first_response_hours",
    "resolution_hours",
    # The nearest integer, half away from zero (a plain cast would truncate).
    "CAST(ROUND(sla_target_hours, 0) AS BIGINT) AS sla_target_hours",
    "sla_breached",
    "is_escalated",
    "csat_score",
    "satisfaction_rating",
]

STG_TICKET_COMMENTS_EXPRS = [
    "comment_id",
    "ticket_id",
    "author_type",
    "body",
    "CAST(created_at AS TIMESTAMP_NTZ) AS created_at",
]

# Staging view name -> (raw table it reads, projection).
STAGING = {
    "stg_agents": ("agents", STG_AGENTS_EXPRS),
    "stg_agent_team_history": ("agent_team_history", STG_AGENT_TEAM_HISTORY_EXPRS),
    "stg_customers": ("customers", STG_CUSTOMERS_EXPRS),
    "stg_tickets": ("tickets", STG_TICKETS_EXPRS),
    "stg_ticket_comments": ("ticket_comments", STG_TICKET_COMMENTS_EXPRS),
}


def staging_sql(name: str, source: str) -> str:
    """SELECT text of staging view ``name`` over the table or view ``source``."""
    _, exprs = STAGING[name]
    return f"SELECT {', '.join(exprs)} FROM {source}"


def stg_agents(raw: DataFrame) -> DataFrame:
    """Agents with ``level`` renamed ``agent_level`` and hire date and time cast."""
    return raw.selectExpr(*STG_AGENTS_EXPRS)


def stg_agent_team_history(raw: DataFrame) -> DataFrame:
    """Team assignment periods with both bounds cast to dates (an open end stays NULL)."""
    return raw.selectExpr(*STG_AGENT_TEAM_HISTORY_EXPRS)


def stg_customers(raw: DataFrame) -> DataFrame:
    """Customer accounts with the sign-up time cast, revenue placed before it."""
    return raw.selectExpr(*STG_CUSTOMERS_EXPRS)


def stg_tickets(raw: DataFrame) -> DataFrame:
    """Tickets with three timestamps cast and the SLA target made an integer."""
    return raw.selectExpr(*STG_TICKETS_EXPRS)


def stg_ticket_comments(raw: DataFrame) -> DataFrame:
    """Ticket comments with the comment time cast; bodies byte for byte."""
    return raw.selectExpr(*STG_TICKET_COMMENTS_EXPRS)


def stage_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All five staging frames from the raw tables, by staging name."""
    return {name: raw[source].selectExpr(*exprs) for name, (source, exprs) in STAGING.items()}
