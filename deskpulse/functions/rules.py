"""Business rules of the help desk, as column expressions.

Thresholds and lists are parameters with the standard policy as default, so
a team can change a policy without touching the jobs that apply it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.functions.core import _col, lookup, safe_ratio, round_half_up

# Standard response-time targets in hours, by exact priority name.
SLA_POLICY_HOURS = {"low": 48, "normal": 24, "high": 8, "urgent": 2}

# Priorities from most to least pressing, the order reports present them in.
PRIORITY_ORDER = ["urgent", "high", "normal", "low"]

# Agent levels from least to most senior.
LEVEL_ORDER = ["junior", "mid", "senior"]

# The four support teams, the four ticket channels and the ticket categories.
TEAMS = ["billing", "technical", "general", "escalations"]
CHANNELS = ["email", "chat", "phone", "web"]
CATEGORIES = ["billing", "bug", "feature_request", "account", "performance", "integration"]

# Statuses that mean the ticket has been resolved.
RESOLVED_STATUSES = ["solved", "closed"]

# Team that a predicted category is routed to; anything else goes to general.
ROUTING = {"billing": "billing", "bug": "bug", "performance": "technical", "integration": "technical"}

# Upper bounds (inclusive) of the escalation risk tiers; (0, 0.25] is low.
RISK_TIER_BOUNDS = [(0.25, "low"), (0.5, "medium"), (0.75, "high"), (1.0, "critical")]


def sla_target_hours(priority, policy: dict | None = None) -> Column:
    """Response target for an exact priority name; NULL for any other value."""
    return lookup(priority, policy or SLA_POLICY_HOURS).cast("long")


def is_resolved(status) -> Column:
    """True for solved or closed tickets, false otherwise (NULL included)."""
    return F.coalesce(_col(status).isin(RESOLVED_STATUSES), F.lit(False))


def sla_performance(breached, response_hours, target_hours, slight_factor: float = 1.5) -> Column:
    """``within_sla``, ``slightly_breached`` (within 1.5x target) or ``severely_breached``.

    A NULL breach flag or a NULL comparison counts as false, so an
    unanswered ticket falls through to ``severely_breached``.
    """
    return (
        F.when(_col(breached) == F.lit(False), "within_sla")
        .when(_col(response_hours) <= F.lit(slight_factor) * _col(target_hours), "slightly_breached")
        .otherwise("severely_breached")
    )


def sla_usage_pct(response_hours, target_hours) -> Column:
    """Response time as a percentage of target, 1 dp; NULL on a zero or NULL target."""
    return round_half_up(F.lit(100.0) * safe_ratio(response_hours, target_hours), 1)


def health_tier(escalated, avg_csat, total=None, at_risk_escalations: int = 2,
                at_risk_csat: float = 2.5, attention_csat: float = 3.5) -> Column:
    """Customer health tier; the first matching rule wins.

    ``at_risk``: more than two escalations or mean CSAT below 2.5;
    ``needs_attention``: any escalation or mean CSAT below 3.5; with
    ``total`` given, ``no_contact`` when it is 0; otherwise ``healthy``.
    The mean is rounded to 6 dp first so that float noise in the mean cannot
    move a customer across a threshold.  NULL comparisons count as false.
    """
    csat = round_half_up(avg_csat, 6)
    tier = F.when((_col(escalated) > at_risk_escalations) | (csat < at_risk_csat), "at_risk").when(
        (_col(escalated) > 0) | (csat < attention_csat), "needs_attention"
    )
    if total is not None:
        tier = tier.when(_col(total) == 0, "no_contact")
    return tier.otherwise("healthy")


def risk_tier(probability) -> Column:
    """Right-closed escalation risk tiers; anything outside (0, 1] is the text ``nan``."""
    p = _col(probability)
    tier = None
    lower = 0.0
    for upper, name in RISK_TIER_BOUNDS:
        cond = (p > F.lit(lower)) & (p <= F.lit(upper))
        tier = F.when(cond, name) if tier is None else tier.when(cond, name)
        lower = upper
    return tier.otherwise("nan")


def recommended_team(predicted_category, routing: dict | None = None) -> Column:
    """Team a ticket of the predicted category is routed to; ``general`` by default."""
    return F.coalesce(lookup(predicted_category, routing or ROUTING), F.lit("general"))


def is_high_value_at_risk(tier, mrr, mrr_threshold: float = 500.0) -> Column:
    """High or critical escalation risk on an account above the revenue threshold; never NULL."""
    return F.coalesce(_col(tier).isin("high", "critical") & (_col(mrr) > F.lit(mrr_threshold)), F.lit(False))
