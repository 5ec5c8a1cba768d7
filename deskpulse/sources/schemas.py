"""Declared schemas of the raw exports and of the scores table.

Raw tables keep every column nullable and store dates and times as ISO-8601
text; staging casts them.  Reading under a declared schema (instead of
inferring one) keeps a job stable when a file happens to hold only NULLs in
a column.
"""

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_B = T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


AGENTS = _struct(
    ("agent_id", _S),
    ("first_name", _S),
    ("last_name", _S),
    ("email", _S),
    ("team", _S),
    ("level", _S),
    ("hire_date", _S),
    ("is_active", _B),
    ("created_at", _S),
)

AGENT_TEAM_HISTORY = _struct(
    ("history_id", _S),
    ("agent_id", _S),
    ("team", _S),
    ("effective_from", _S),
    ("effective_to", _S),
    ("is_current", _B),
)

CUSTOMERS = _struct(
    ("customer_id", _S),
    ("company_name", _S),
    ("contact_name", _S),
    ("email", _S),
    ("plan", _S),
    ("country", _S),
    ("created_at", _S),
    ("mrr", _D),
)

TICKETS = _struct(
    ("ticket_id", _S),
    ("customer_id", _S),
    ("agent_id", _S),
    ("subject", _S),
    ("category", _S),
    ("priority", _S),
    ("status", _S),
    ("channel", _S),
    ("created_at", _S),
    ("first_response_at", _S),
    ("resolved_at", _S),
    ("first_response_hours", _D),
    ("resolution_hours", _D),
    ("sla_target_hours", _D),
    ("sla_breached", _B),
    ("is_escalated", _B),
    ("csat_score", _D),
    ("satisfaction_rating", _S),
)

TICKET_COMMENTS = _struct(
    ("comment_id", _S),
    ("ticket_id", _S),
    ("author_type", _S),
    ("body", _S),
    ("created_at", _S),
)

# Change log of tickets: the whole ticket at each recorded state.
TICKET_VERSIONS = T.StructType([*_struct(("version_id", T.LongType()), ("changed_at", _S)).fields, *TICKETS.fields])

# Output of the ticket scoring job; input of the ticket score mart.
TICKET_ML_SCORES = _struct(
    ("ticket_id", _S),
    ("predicted_category", _S),
    ("category_confidence", _D),
    ("escalation_probability", _D),
    ("escalation_prediction", T.LongType()),
    ("escalation_risk_tier", _S),
    ("scored_at", T.TimestampNTZType()),
)

RAW_SCHEMAS = {
    "agents": AGENTS,
    "agent_team_history": AGENT_TEAM_HISTORY,
    "customers": CUSTOMERS,
    "tickets": TICKETS,
    "ticket_comments": TICKET_COMMENTS,
}

RAW_TABLES = tuple(RAW_SCHEMAS)
