"""Jobs over the change log of tickets (``ticket_versions``) of an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators import contacts, features, similar, staging, versions, waiting
from deskpulse.plans.context import SupportTables
from deskpulse.sources.io import read_source


def staged_versions(spark: SparkSession, root: str) -> DataFrame:
    """The change log with typed times."""
    return read_source(spark, root, "ticket_versions").selectExpr(
        "version_id", "CAST(changed_at AS TIMESTAMP_NTZ) AS changed_at", *staging.STG_TICKETS_EXPRS
    )


def ticket_current_state(spark: SparkSession, root: str) -> DataFrame:
    """The newest exported version of each ticket, so that every ticket counts once."""
    return versions.ticket_current_state(staged_versions(spark, root))


def _current(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return versions.ticket_current_state(staged_versions(spark, root), list(columns))


def first_response_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Exact first-response percentiles by priority and channel."""
    return versions.first_response_distribution(_current(spark, root, "priority", "channel", "first_response_hours"))


def first_response_distribution_approx(spark: SparkSession, root: str) -> DataFrame:
    """First-response percentiles by priority and channel from quantile sketches."""
    return versions.first_response_distribution_approx(_current(spark, root, "priority", "channel", "first_response_hours"))


def agent_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Unresolved tickets of each agent at the end of every day."""
    return versions.agent_backlog(_current(spark, root, "agent_id", "status", "created_at", "resolved_at"))


def first_contact_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of resolved tickets whose customer did not return with the same kind of problem within a week."""
    return versions.first_contact_resolution(
        _current(spark, root, "customer_id", "category", "status", "created_at", "resolved_at")
    )


def ticket_state_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours that tickets spend in each status, per priority and month."""
    return waiting.ticket_state_hours(staged_versions(spark, root))


def ticket_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """How long each ticket waited open and pending, and how often it was reopened or handed over."""
    return waiting.ticket_lifecycle(staged_versions(spark, root))


def response_working_hours(spark: SparkSession, root: str) -> DataFrame:
    """First-response time of each ticket between 09:00 and 17:00 on weekdays, and whether it exceeds the target."""
    return waiting.response_working_hours(_current(spark, root, "priority", "created_at", "first_response_at"))


def resolution_time_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of tickets still unresolved after each hour, per priority."""
    end = staged_versions(spark, root).agg(F.max("changed_at")).first()[0]
    tickets = _current(spark, root, "priority", "status", "created_at", "resolved_at")
    return waiting.resolution_time_curve(tickets, F.lit(end).cast("timestamp_ntz"))


def customer_contact_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Separate occasions on which each customer got in touch, over all their tickets."""
    comments = SupportTables(spark, root).stg_ticket_comments
    return contacts.customer_contact_sessions(comments, _current(spark, root, "customer_id"))


def breach_reach_cube(spark: SparkSession, root: str) -> DataFrame:
    """Customers that SLA breaches reach, at every level of team, channel and month."""
    return contacts.breach_reach_cube(SupportTables(spark, root).fct_tickets)


def suggest_similar_tickets(spark: SparkSession, root: str) -> DataFrame:
    """For every unresolved ticket the five resolved ones whose customers described the most similar problem."""
    comments = features.first_customer_comment(read_source(spark, root, "ticket_comments"))
    return similar.similar_tickets(_current(spark, root, "status", "resolved_at"), comments)
