"""Where tickets spend their time: by status, by working hours and until they are resolved.

Inputs are the change log of tickets or the newest version of each ticket
(``ticket_current_state``), with times as ``timestamp_ntz`` in UTC.
Durations are summed in whole microseconds, so their order doesn't matter.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.rules import RESOLVED_STATUSES, is_resolved, sla_target_hours
from deskpulse.operators.stats import with_next

HOUR = 3_600_000_000  # in microseconds
DAY = 24 * HOUR
WORKING_DAYS = (0, 1, 2, 3, 4)  # Monday is 0
UNRESOLVED = ("open", "pending")


def _micros(start, end) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start) if isinstance(start, str) else start, F.col(end) if isinstance(end, str) else end)


def _states(versions: DataFrame, columns: list[str]) -> DataFrame:
    """Each recorded state once, with ``next``: the state that replaced it, NULL if it is still in force."""
    columns = ["ticket_id", "changed_at", "version_id", *columns]
    ordered = with_next(versions.select(*columns), columns[:3], columns)
    following = F.when(F.col("next.ticket_id") == F.col("ticket_id"), F.col("next"))
    # Repeated deliveries of a state lie next to each other; the last one stands for all.
    return ordered.withColumn("next", following).where("next is null or next.version_id <> version_id")


def ticket_state_hours(versions: DataFrame) -> DataFrame:
    """Hours that tickets spend in each status, per priority and month.

    A state lasts until the ticket's next one, the newest until the end of
    the log, so tickets that still wait count too.  Time is split where
    months end.  NULL is a status or priority like any other; states that
    last no time count nowhere.
    """
    end = versions.agg(F.max("changed_at")).first()[0]
    until = F.coalesce("next.changed_at", F.lit(end).cast("timestamp_ntz"))
    spans = _states(versions, ["status", "priority"]).withColumn("until", until).where("until > changed_at")
    months = F.sequence(F.trunc("changed_at", "month"), F.trunc("until", "month"), F.expr("interval 1 month"))
    parts = spans.withColumn("first", F.explode(months))
    start = F.greatest("changed_at", F.col("first").cast("timestamp_ntz"))
    stop = F.least("until", F.add_months("first", 1).cast("timestamp_ntz"))
    parts = parts.withColumn("micros", _micros(start, stop)).where("micros > 0")
    groups = ["status", "priority", F.date_format("first", "yyyy-MM").alias("month")]
    # A ticket that spent a whole month in one state is counted as it comes.  Others can return to a state within
    # the month, so only their parts are grouped by ticket.
    length = _micros(F.col("first").cast("timestamp_ntz"), F.add_months("first", 1).cast("timestamp_ntz"))
    returns = F.when(F.col("ticket_id").isNotNull() & (F.col("micros") == length), F.lit(False)).otherwise(F.lit(True))
    per_ticket = parts.groupBy(*groups, returns.alias("returns"), F.when(returns, F.col("ticket_id")).alias("ticket")).agg(
        F.count(F.lit(1)).alias("parts"), F.sum("micros").alias("micros")
    )
    return per_ticket.groupBy("status", "priority", "month").agg(
        F.sum(F.when(F.col("returns"), 1).otherwise(F.col("parts"))).alias("tickets"),
        (F.sum("micros") / F.lit(float(HOUR))).alias("hours"),
    )


def ticket_lifecycle(versions: DataFrame) -> DataFrame:
    """Per ticket: recorded states, hours open and pending, and how often it was reopened or handed over.

    The newest state has no end and adds no time.  A handover is a change
    from one agent to another; a first assignment is none.
    """
    states = _states(versions, ["status", "agent_id"])
    micros = _micros("changed_at", "next.changed_at")
    hours = lambda status: F.coalesce(F.sum(F.when(F.col("status") == status, micros)), F.lit(0)) / F.lit(float(HOUR))
    reopened = F.col("status").isin(RESOLVED_STATUSES) & F.col("next.status").isin(*UNRESOLVED)
    return states.groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("versions"),
        hours("open").alias("open_hours"),
        hours("pending").alias("pending_hours"),
        F.count_if(reopened).alias("reopened"),
        F.count_if(F.col("agent_id") != F.col("next.agent_id")).alias("handovers"),
    )


def working_micros(at, opens: float, closes: float, days=WORKING_DAYS, holidays: list[date] = ()) -> Column:
    """Working time from a fixed Monday to the instant ``at``, in microseconds.

    The difference of two such values is the working time between them, so no
    calendar table is joined and an interval of years costs as much as one of
    minutes.
    """
    length = round((closes - opens) * HOUR)
    monday = F.lit("1900-01-01").cast("timestamp_ntz")
    since = _micros(monday, at)
    day = F.floor(since / DAY)
    before = [sum(d < i for d in days) for i in range(7)]
    weekday = (day % 7).cast("int")
    worked = F.least(F.greatest(since - day * DAY - round(opens * HOUR), F.lit(0)), F.lit(length))
    off = sorted((h - date(1900, 1, 1)).days for h in set(holidays) if h.weekday() in days)
    off = F.array(*map(F.lit, off)).cast("array<long>")
    today = F.when(weekday.isin(*days) & ~F.array_contains(off, day), worked).otherwise(0)
    full = F.floor(day / 7) * len(days) + F.array(*map(F.lit, before))[weekday]
    return (full - F.size(F.filter(off, lambda h: h < day))) * length + today


def response_working_hours(tickets: DataFrame, opens: float = 9, closes: float = 17, days=WORKING_DAYS,
                           holidays: list[date] = (), policy: dict | None = None) -> DataFrame:
    """First-response time of each ticket in working hours, and whether it exceeds the target of its priority.

    Nights, days off and ``holidays`` don't count.  A response before the
    ticket's creation took 0 hours; without a response, or without a target,
    there is no verdict.
    """
    at = lambda c: working_micros(c, opens, closes, days, holidays)
    took = F.when(F.col("first_response_at") <= F.col("created_at"), F.lit(0)).otherwise(at("first_response_at") - at("created_at"))
    return tickets.select(
        "ticket_id",
        (took / F.lit(float(HOUR))).alias("working_hours"),
        (took > sla_target_hours(F.col("priority"), policy) * HOUR).alias("breached"),
    )


def resolution_time_curve(tickets: DataFrame, log_end: Column) -> DataFrame:
    """Share of tickets still unresolved after each hour, per priority (the product-limit estimate).

    Tickets without resolution count as unresolved until ``log_end``: they
    are part of the tickets at risk up to then and say nothing about later
    hours.  Tickets marked resolved without a time are left out.  Only counts
    per hour are put in order, never tickets.
    """
    known = tickets.where(F.col("resolved_at").isNotNull() | ~is_resolved("status"))
    hours = F.greatest(F.floor(_micros("created_at", F.coalesce("resolved_at", log_end)) / HOUR), F.lit(0))
    counts = known.groupBy("priority", hours.alias("hours")).agg(
        F.count(F.lit(1)).alias("n"), F.count("resolved_at").alias("resolved")
    )
    longest_first = Window.partitionBy("priority").orderBy(F.desc("hours"))
    steps = counts.withColumn("at_risk", F.sum("n").over(longest_first)).where("resolved > 0")
    # Only at the last hour can nobody be left.
    kept = F.log1p(F.when(F.col("resolved") < F.col("at_risk"), -F.col("resolved") / F.col("at_risk")))
    so_far = F.exp(F.sum(kept).over(Window.partitionBy("priority").orderBy("hours")))
    share = F.when(F.col("resolved") == F.col("at_risk"), F.lit(0.0)).otherwise(so_far)
    return steps.select("priority", "hours", "at_risk", "resolved", share.alias("unresolved_share"))
