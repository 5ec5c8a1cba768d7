"""Support marts: the type-2 agent dimension and the ticket, agent-week,
customer-health and ticket-score facts.

Every function maps staged (or mart) DataFrames to a DataFrame; none
collects rows.  Join strategy is left to the planner: the agent dimension
is small and will normally be broadcast under
``spark.sql.autoBroadcastJoinThreshold``, while customers may be large and
fall back to a sort-merge join.  Hot keys (one account files a large share
of tickets, one routing agent handles many) are handled by partial
aggregation before every shuffle and by adaptive skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.core import (
    count_true,
    months_crossed,
    rate_pct,
    round_half_up,
    safe_ratio,
    surrogate_key,
    week_label,
)
from deskpulse.functions.rules import (
    health_tier,
    is_high_value_at_risk,
    is_resolved,
    recommended_team,
    sla_performance,
    sla_usage_pct,
)

TICKET_COLUMNS = [
    "ticket_id", "customer_id", "agent_id", "subject", "category", "priority", "status", "channel",
    "created_at", "first_response_at", "resolved_at", "first_response_hours", "resolution_hours",
    "sla_target_hours", "sla_breached", "is_escalated", "csat_score", "satisfaction_rating",
]

# Columns of the ticket fact, in order.
FCT_TICKETS_COLUMNS = TICKET_COLUMNS + [
    "agent_first_name", "agent_last_name", "agent_level", "assigned_team",
    "company_name", "customer_plan", "customer_country", "customer_mrr",
    "ticket_date", "ticket_year", "ticket_month", "ticket_week", "is_resolved", "sla_performance", "sla_usage_pct",
]

AGENT_WEEK_KEYS = ["agent_id", "agent_first_name", "agent_last_name", "agent_level", "assigned_team", "ticket_week"]

SCORE_COLUMNS = [
    "ticket_id", "predicted_category", "category_confidence", "escalation_probability",
    "escalation_prediction", "escalation_risk_tier", "scored_at",
]


def _as_of_date(as_of) -> Column:
    """The run date: a literal date, or today when not given."""
    return F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")


def dim_agents(agents: DataFrame, history: DataFrame, as_of=None) -> DataFrame:
    """One row per agent team period (type-2), with tenure measures.

    Inner join of staged agents and team history on ``agent_id``: agents
    without history and periods of unknown agents give no row.  The team
    comes from the period, not from the agent row.  ``days_in_role`` runs to
    the period end, or to ``as_of`` while open; ``tenure_days_at_assignment``
    runs from hire to period start.  Both may be negative.
    """
    a = agents.select("agent_id", "first_name", "last_name", "email", "agent_level", "hire_date", "is_active")
    h = history.select(
        "history_id", "agent_id", F.col("team").alias("assigned_team"),
        "effective_from", "effective_to", "is_current",
    )
    joined = a.join(h, "agent_id", "inner")
    return joined.select(
        F.md5("history_id").alias("agent_key"),
        "agent_id", "first_name", "last_name", "email", "agent_level", "hire_date", "is_active",
        "assigned_team", "effective_from", "effective_to", "is_current",
        F.datediff(F.coalesce(F.col("effective_to"), _as_of_date(as_of)), F.col("effective_from"))
        .cast("long").alias("days_in_role"),
        F.datediff(F.col("effective_from"), F.col("hire_date")).cast("long").alias("tenure_days_at_assignment"),
    )


def current_agents(dim: DataFrame) -> DataFrame:
    """The open (current) period of each agent, as ticket-side agent columns."""
    return dim.where(F.col("is_current")).select(
        "agent_id",
        F.col("first_name").alias("agent_first_name"),
        F.col("last_name").alias("agent_last_name"),
        "agent_level",
        "assigned_team",
    )


def fct_tickets(tickets: DataFrame, dim: DataFrame, customers: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every staged ticket with its agent's current team, customer context,
    calendar labels and SLA measures.

    Left joins keep every ticket; an agent with two current periods (or a
    customer exported twice) pairs the ticket with each.  ``ticket_week``
    is the Monday-based ``YYYY-WW`` label.  ``carry`` names further ticket
    columns to keep at the end.
    """
    cust = customers.select(
        "customer_id",
        "company_name",
        F.col("plan").alias("customer_plan"),
        F.col("country").alias("customer_country"),
        F.col("mrr").alias("customer_mrr"),
    )
    joined = tickets.join(current_agents(dim), "agent_id", "left").join(cust, "customer_id", "left")
    ticket_date = F.to_date("created_at")
    return joined.select(
        *TICKET_COLUMNS,
        "agent_first_name", "agent_last_name", "agent_level", "assigned_team",
        "company_name", "customer_plan", "customer_country", "customer_mrr",
        ticket_date.alias("ticket_date"),
        F.year("created_at").cast("long").alias("ticket_year"),
        F.month("created_at").cast("long").alias("ticket_month"),
        week_label(ticket_date).alias("ticket_week"),
        is_resolved("status").alias("is_resolved"),
        sla_performance("sla_breached", "first_response_hours", "sla_target_hours").alias("sla_performance"),
        sla_usage_pct("first_response_hours", "sla_target_hours").alias("sla_usage_pct"),
        *carry,
    )


def fct_agent_performance(tickets: DataFrame) -> DataFrame:
    """Weekly KPIs per agent over resolved tickets, by creation week.

    Groups by agent id, names, level, team and week (NULL is a group
    value), so ``performance_key`` repeats when one agent-week splits over
    several name, level or team values.  Means are unrounded; rates are
    percentages at 1 dp.
    """
    g = tickets.where(F.col("is_resolved")).groupBy(*AGENT_WEEK_KEYS).agg(
        F.count(F.lit(1)).alias("tickets_resolved"),
        F.avg("first_response_hours").alias("avg_first_response_hours"),
        F.avg("resolution_hours").alias("avg_resolution_hours"),
        F.avg("csat_score").alias("avg_csat_score"),
        count_true("sla_breached").alias("sla_breaches"),
        count_true("is_escalated").alias("escalations"),
    )
    return g.select(
        surrogate_key("agent_id", "ticket_week").alias("performance_key"),
        *AGENT_WEEK_KEYS,
        "tickets_resolved", "avg_first_response_hours", "avg_resolution_hours", "avg_csat_score",
        "sla_breaches", "escalations",
        rate_pct("sla_breaches", "tickets_resolved").alias("sla_breach_rate"),
        rate_pct("escalations", "tickets_resolved").alias("escalation_rate"),
    )


def customer_ticket_stats(tickets: DataFrame, corrected: bool = False) -> DataFrame:
    """Per-customer ticket statistics over the ticket fact, one row per customer id.

    Aggregated before joining to customers so the shuffle carries one
    partial row per customer and map task, however many tickets a hot
    account files.  Without ``corrected`` the breach count counts every
    non-NULL flag (false too), as the published mart always has.
    """
    rated = F.col("csat_score").isNotNull()
    aggs = [
        F.count(F.lit(1)).alias("total_tickets"),
        count_true("is_resolved").alias("resolved_tickets"),
        count_true("is_escalated").alias("escalated_tickets"),
        (count_true("sla_breached") if corrected else F.count("sla_breached")).alias("sla_breached_tickets"),
        count_true(F.col("priority") == F.lit("urgent")).alias("urgent_tickets"),
        F.avg("csat_score").alias("avg_csat"),
        F.avg("resolution_hours").alias("avg_resolution_hours"),
        F.min("created_at").alias("first_ticket_at"),
        F.max("created_at").alias("last_ticket_at"),
        # Newest rated ticket, ties broken on ticket id, then score.
        F.max(F.when(rated, F.struct("created_at", "ticket_id", "csat_score")))["csat_score"].alias("latest_csat"),
        F.count_distinct(F.to_date("created_at")).alias("days_with_tickets"),
    ]
    if corrected:
        aggs.append(F.max(F.struct("created_at", "ticket_id", "category"))["category"].alias("latest_category"))
    return tickets.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(*aggs)


def fct_customer_health(tickets: DataFrame, customers: DataFrame, as_of=None, corrected: bool = False) -> DataFrame:
    """Health of every customer account from its tickets.

    One row per staged customers row (repeats kept).  The five counts are
    0 for an account without tickets; every other statistic stays NULL.
    ``tickets_per_month`` divides by the calendar months from sign-up to
    ``as_of``.  Without ``corrected`` the mart keeps its long-standing
    definition: breach counts include false flags and an account without
    tickets is ``healthy``.  ``corrected=True`` counts true flags only, adds
    the ``no_contact`` tier and the latest ticket's category.
    """
    stats = customer_ticket_stats(tickets, corrected)
    cust = customers.select(
        "customer_id", "company_name", "plan", "country", "mrr", F.col("created_at").alias("customer_since")
    )
    j = cust.join(stats, "customer_id", "left")
    counts = ["total_tickets", "resolved_tickets", "escalated_tickets", "sla_breached_tickets", "urgent_tickets"]
    months = months_crossed(_as_of_date(as_of), F.to_date("customer_since"))
    total0 = F.coalesce(F.col("total_tickets"), F.lit(0)).cast("long")
    cols = [
        "customer_id", "company_name", "plan", "country", "mrr", "customer_since",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        "avg_csat", "avg_resolution_hours", "first_ticket_at", "last_ticket_at", "latest_csat",
        "days_with_tickets",
        rate_pct("escalated_tickets", "total_tickets").alias("escalation_rate"),
        rate_pct("sla_breached_tickets", "total_tickets").alias("sla_breach_rate"),
        round_half_up(safe_ratio("total_tickets", months), 2).alias("tickets_per_month"),
        health_tier(
            F.coalesce(F.col("escalated_tickets"), F.lit(0)), F.col("avg_csat"),
            total0 if corrected else None,
        ).alias("health_tier"),
    ]
    if corrected:
        cols.append("latest_category")
    return j.select(*cols)


def tickets_team_as_of(tickets: DataFrame, dim: DataFrame) -> DataFrame:
    """The team of each ticket's agent on the ticket's creation day.

    A point-in-time lookup on the type-2 dimension: equi-join on agent and
    a half-open range condition on the period.  A ticket no period covers
    keeps one row with NULL key and team; overlapping periods give one row
    each.
    """
    t = tickets.select("ticket_id", "agent_id", F.to_date("created_at").alias("ticket_date"))
    d = dim.select(
        F.col("agent_id").alias("period_agent_id"), "agent_key",
        F.col("assigned_team").alias("team_as_of"), "effective_from", "effective_to",
    )
    covers = (
        (t.agent_id == d.period_agent_id)
        & (d.effective_from <= t.ticket_date)
        & (d.effective_to.isNull() | (t.ticket_date < d.effective_to))
    )
    return t.join(d, covers, "left").select("ticket_id", "agent_id", "ticket_date", "agent_key", "team_as_of")


def fct_ticket_scores(scores: DataFrame, tickets: DataFrame, routing: dict | None = None,
                      mrr_threshold: float = 500.0) -> DataFrame:
    """Model scores joined to ticket context, with correctness, risk and routing.

    Keeps every score row, paired with every ticket-fact row of its id.
    """
    t = tickets.select(
        "ticket_id", "customer_id", "agent_id", F.col("category").alias("actual_category"),
        "priority", "channel", "status", F.col("is_escalated").alias("actual_escalated"),
        "sla_breached", "sla_performance", "csat_score", "customer_plan", "customer_mrr",
        "agent_level", "assigned_team", "created_at",
    )
    j = scores.select(*SCORE_COLUMNS).join(t, "ticket_id", "left")
    return j.select(
        *SCORE_COLUMNS,
        "customer_id", "agent_id", "actual_category", "priority", "channel", "status", "actual_escalated",
        "sla_breached", "sla_performance", "csat_score", "customer_plan", "customer_mrr", "agent_level",
        "assigned_team", "created_at",
        (F.col("predicted_category") == F.col("actual_category")).alias("category_correct"),
        is_high_value_at_risk("escalation_risk_tier", "customer_mrr", mrr_threshold).alias("is_high_value_at_risk"),
        recommended_team("predicted_category", routing).alias("recommended_team"),
    )
