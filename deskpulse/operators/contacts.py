"""Customer effort: how often customers have to get in touch, and how many of them SLA breaches reach."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.core import month_label, rate_pct

REACH_COLUMNS = ["team", "channel", "month"]


def customer_contact_sessions(comments: DataFrame, tickets: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Separate occasions on which customers wrote, over all their tickets.

    A comment at most ``gap_hours`` after the customer's previous one belongs
    to the same occasion.  ``tickets`` gives the customer of each ticket, once
    per ticket; comments without one are left out.  Repeated deliveries of a
    comment count once.

    Comments within one period of ``gap_hours`` always belong together, so
    they are first reduced to a row per ticket and period: only periods are
    put in order, however much one customer writes.
    """
    micros = gap_hours * 3_600_000_000
    since = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("created_at"))
    written = comments.where(F.col("author_type") == "customer").select(
        "ticket_id", "comment_id", F.floor(since / micros).alias("period"), "created_at"
    )
    once = written.groupBy("ticket_id", "period", "comment_id").agg(F.min("created_at").alias("created_at"))
    spans = [F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at"), F.count(F.lit(1)).alias("contacts")]
    owners = tickets.where("customer_id is not null").select("ticket_id", "customer_id")
    by_ticket = once.groupBy("ticket_id", "period").agg(*spans).join(owners, "ticket_id")

    periods = by_ticket.groupBy("customer_id", "period").agg(
        F.min("started_at").alias("first"), F.max("ended_at").alias("last")
    )
    order = Window.partitionBy("customer_id").orderBy("period")
    pause = F.timestamp_diff("MICROSECOND", F.lag("last").over(order), F.col("first"))
    periods = periods.withColumn("opens", F.when(pause.isNull() | (pause > micros), F.col("first")))
    session = F.max("opens").over(order).alias("session")
    placed = by_ticket.join(periods.select("customer_id", "period", session), ["customer_id", "period"])
    merged = [F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("contacts").alias("contacts")]
    per_ticket = placed.groupBy("customer_id", "session", "ticket_id").agg(*merged)
    return per_ticket.groupBy("customer_id", "session").agg(*merged, F.count(F.lit(1)).alias("tickets")).drop("session")


def breach_reach_cube(tickets: DataFrame) -> DataFrame:
    """Distinct customers, and those with a breached ticket, at every level of team, channel and month.

    Takes the ticket fact.  A level is named after the columns it keeps; the
    others are NULL in its rows, and NULL in a kept column is a value of its
    own.  Tickets are reduced to customers first, so a hot account is one row
    of each group from then on.
    """
    rows = tickets.select(
        F.col("assigned_team").alias("team"), "channel", month_label("ticket_date").alias("month"), "customer_id",
        F.coalesce("sla_breached", F.lit(False)).alias("breached"),
    )
    customers = rows.groupBy(*REACH_COLUMNS, "customer_id").agg(F.max("breached").alias("breached"))
    levels = [list(kept) for n in range(len(REACH_COLUMNS), -1, -1) for kept in combinations(REACH_COLUMNS, n)]
    level = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in REACH_COLUMNS]).alias("level")
    reached = customers.groupingSets([[*kept, "customer_id"] for kept in levels], *REACH_COLUMNS, "customer_id").agg(
        level, F.max("breached").alias("breached")
    )
    known = F.col("customer_id").isNotNull()
    counted = reached.groupBy("level", *REACH_COLUMNS).agg(
        F.count_if(known).alias("customers"), F.count_if(known & F.col("breached")).alias("breached_customers")
    )
    return counted.select(
        F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), *REACH_COLUMNS, "customers",
        "breached_customers", rate_pct("breached_customers", "customers").alias("breached_share"),
    )
