"""Ticket and assignment lifecycle rules recomputed from the raw facts.

The exports carry stored SLA targets, durations, breach flags and period
ends.  These operators derive them again from priorities, timestamps and
start dates, which both documents the rules and lets a job repair rows the
source system got wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.core import hours_between, round_half_up
from deskpulse.functions.rules import SLA_POLICY_HOURS, is_resolved, sla_target_hours

_MICROS_PER_HOUR = 3_600_000_000


def sla_targets(tickets: DataFrame, policy: dict | None = None) -> DataFrame:
    """Response target in hours per ticket from its priority under ``policy``.

    Only exact priority names have a target; case variants, unknown codes
    and NULL give NULL.  The stored target column is not used.
    """
    return tickets.select(
        "ticket_id", "priority", sla_target_hours(F.col("priority"), policy).alias("target_hours")
    )


def ticket_durations(tickets: DataFrame) -> DataFrame:
    """Hours to first response and to resolution from the timestamps, 2 dp.

    Resolution hours exist only for solved or closed tickets; a NULL
    timestamp gives NULL.  Works on raw text or staged timestamps.
    """
    created = F.col("created_at").cast("timestamp_ntz")
    responded = F.col("first_response_at").cast("timestamp_ntz")
    resolved = F.col("resolved_at").cast("timestamp_ntz")
    return tickets.select(
        "ticket_id",
        round_half_up(hours_between(created, responded), 2).alias("response_hours"),
        F.when(is_resolved("status"), round_half_up(hours_between(created, resolved), 2))
        .alias("resolution_hours"),
    )


def sla_breach_flag(tickets: DataFrame, policy: dict | None = None) -> DataFrame:
    """Breach flag recomputed from timestamps: unrounded response time above target.

    Compared in whole microseconds, so a response exactly at the target is
    not a breach.  NULL when unanswered or when the priority has no target.
    """
    return tickets.select("ticket_id", breach_from_timestamps(policy).alias("breached"))


def breach_from_timestamps(policy: dict | None = None):
    """Column: unrounded hours from creation to first response above the priority's target."""
    created = F.col("created_at").cast("timestamp_ntz")
    responded = F.col("first_response_at").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", created, responded)
    target = sla_target_hours(F.col("priority"), policy or SLA_POLICY_HOURS)
    return micros > target * F.lit(_MICROS_PER_HOUR)


def sla_flag_audit(tickets: DataFrame, policy: dict | None = None) -> DataFrame:
    """Stored breach flags against flags recomputed from timestamps, counted per priority.

    One row per (priority, stored, recomputed) with its row count and
    whether the two agree (NULL-safe), so disagreeing exports stand out.
    """
    pairs = tickets.select(
        "priority", F.col("sla_breached").alias("stored"), breach_from_timestamps(policy).alias("recomputed")
    )
    g = pairs.groupBy("priority", "stored", "recomputed").agg(F.count(F.lit(1)).alias("rows"))
    return g.select(
        "priority", "stored", "recomputed", F.col("stored").eqNullSafe(F.col("recomputed")).alias("agrees"), "rows"
    ).orderBy(F.asc_nulls_first("priority"), F.asc_nulls_first("stored"), F.asc_nulls_first("recomputed"))


def scd2_periods(changes: DataFrame, key: str = "agent_id", start: str = "effective_from",
                 order_tiebreak: str = "history_id") -> DataFrame:
    """Chain assignment start dates into half-open type-2 periods.

    Within each ``key`` the rows are ordered by start date, then by
    ``order_tiebreak``; each period ends where the next starts and the last
    is open and current.  Stored ends and current flags are ignored, which
    repairs overlapping or doubly current periods.  The window is keyed by
    agent, and an agent holds only a handful of periods.
    """
    start_date = F.col(start).cast("date")
    w = Window.partitionBy(key).orderBy(start_date, F.col(order_tiebreak))
    return changes.select(
        order_tiebreak,
        key,
        "team",
        start_date.alias("effective_from"),
        F.lead(start_date).over(w).alias("effective_to"),
        F.lead(F.col(order_tiebreak)).over(w).isNull().alias("is_current"),
    )
