"""Declared data-quality checks and the reports built on them.

A check returns a failure count and passes at 0:

* ``unique``          -- distinct non-NULL values that occur in more than one row
* ``not_null``        -- rows where the column is NULL
* ``accepted_values`` -- distinct non-NULL values outside the list, compared
  exactly (case and white space count; NULL passes)

All checks of one table come from a single scan and aggregation (grouping
sets over the unique key and each enumerated column).  Every declared check
reports a row, with 0 failures when nothing failed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.rules import TEAMS

LEVELS = ["junior", "mid", "senior"]
PLANS = ["free", "starter", "pro", "enterprise"]
PRIORITIES = ["low", "normal", "high", "urgent"]
STATUSES = ["open", "pending", "solved", "closed"]
AUTHOR_TYPES = ["agent", "customer"]
SLA_BUCKETS = ["within_sla", "slightly_breached", "severely_breached"]
HEALTH_TIERS = ["at_risk", "needs_attention", "no_contact", "healthy"]
RISK_TIERS = ["low", "medium", "high", "critical", "nan"]


@dataclass
class TableChecks:
    """Checks declared on one table."""

    table_name: str
    unique: list[str] = field(default_factory=list)
    not_null: list[str] = field(default_factory=list)
    accepted: dict[str, list[str]] = field(default_factory=dict)

    def declared(self) -> list[tuple[str, str, str]]:
        """(table, column, check) in declaration order: unique/not_null per column, then enumerations."""
        out = []
        cols = list(dict.fromkeys(self.unique + self.not_null))
        for c in cols:
            if c in self.unique:
                out.append((self.table_name, c, "unique"))
            if c in self.not_null:
                out.append((self.table_name, c, "not_null"))
        out += [(self.table_name, c, "accepted_values") for c in self.accepted]
        return out


# Checks declared on the raw exports.
SOURCE_CHECKS = [
    TableChecks("agents", unique=["agent_id"], not_null=["agent_id"]),
    TableChecks("agent_team_history", unique=["history_id"], not_null=["history_id", "agent_id"]),
    TableChecks("customers", unique=["customer_id"], not_null=["customer_id"]),
    TableChecks("tickets", unique=["ticket_id"], not_null=["ticket_id", "customer_id", "agent_id"]),
    TableChecks("ticket_comments", unique=["comment_id"], not_null=["comment_id", "ticket_id"]),
]

# Checks declared on the staging views.
STAGING_CHECKS = [
    TableChecks("stg_agents", unique=["agent_id"], not_null=["agent_id"],
                accepted={"agent_level": LEVELS, "team": TEAMS}),
    TableChecks("stg_agent_team_history", unique=["history_id"], not_null=["history_id"]),
    TableChecks("stg_customers", unique=["customer_id"], not_null=["customer_id"], accepted={"plan": PLANS}),
    TableChecks("stg_tickets", unique=["ticket_id"], not_null=["ticket_id"],
                accepted={"priority": PRIORITIES, "status": STATUSES}),
    TableChecks("stg_ticket_comments", unique=["comment_id"], not_null=["comment_id"],
                accepted={"author_type": AUTHOR_TYPES}),
]

# Checks declared on the support marts.
MART_CHECKS = [
    TableChecks("dim_agents", unique=["agent_key"], not_null=["agent_key", "agent_id"],
                accepted={"assigned_team": TEAMS}),
    TableChecks("fct_tickets", unique=["ticket_id"], not_null=["ticket_id"],
                accepted={"sla_performance": SLA_BUCKETS}),
    TableChecks("fct_agent_performance", unique=["performance_key"], not_null=["performance_key", "agent_id"]),
    TableChecks("fct_customer_health", unique=["customer_id"], not_null=["customer_id"],
                accepted={"health_tier": HEALTH_TIERS}),
]

# Checks declared on the ticket score mart.
SCORE_MART_CHECKS = [
    TableChecks("fct_ticket_scores", unique=["ticket_id"], not_null=["ticket_id", "predicted_category"],
                accepted={"escalation_risk_tier": RISK_TIERS}),
]



def row_failures(declared: list[TableChecks]) -> Column:
    """The row checks among ``declared`` that a row fails, as an array of ``column check``.

    Only ``not_null`` and ``accepted_values`` are checks of a row by itself.
    """
    failures = {}
    for checks in declared:
        failures |= {f"{c} not_null": F.col(c).isNull() for c in checks.not_null}
        failures |= {f"{c} accepted_values": ~F.col(c).isin(values) for c, values in checks.accepted.items()}
    return F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in failures.items()]))


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` that occur in more than one row, with their row counts."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows")).where(
        F.col("rows") > 1
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: list[str]) -> DataFrame:
    """Non-NULL values of ``col`` outside ``values`` (compared exactly), with their row counts."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(values)).groupBy(col).agg(
        F.count(F.lit(1)).alias("rows")
    )


def invalid_values(df: DataFrame, table_name: str, accepted: dict[str, list[str]]) -> DataFrame:
    """Every non-NULL value outside its accepted list, with its row count.

    All enumerated columns of the table are unpivoted into
    (column_name, value) pairs and counted in one aggregation.
    """
    cols = list(accepted)
    if not cols:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, value string, rows bigint")
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value"
    )
    outside = None
    for c, values in accepted.items():
        cond = (F.col("column_name") == c) & ~F.col("value").isin(values)
        outside = cond if outside is None else outside | cond
    bad = long.where(F.col("value").isNotNull() & outside)
    return bad.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), "column_name", "value", "rows"
    )


def table_checks(df: DataFrame, checks: TableChecks) -> DataFrame:
    """Failure counts of every check declared on one table, from one scan.

    One aggregation with grouping sets groups the rows by each unique column
    and by each enumerated one; ``grouping()`` tells the sets apart.  Every
    set holds all rows, so NULLs are counted in the first one only.  Partial
    aggregation shrinks the enumeration sets to a few rows per task.
    """
    group_cols = list(dict.fromkeys([*checks.unique, *checks.accepted]))
    aggs = [F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in checks.not_null]]
    if group_cols:
        g = df.groupingSets([[c] for c in group_cols], *group_cols).agg(
            *aggs, *[F.grouping(c).alias(f"_g_{c}") for c in group_cols]
        )
        every_row = F.col(f"_g_{group_cols[0]}") == 0
    else:
        g = df.agg(*aggs)
        every_row = F.lit(True)
    results = [F.sum(F.when(every_row, F.col(f"_null_{c}"))).alias(f"{c}|not_null") for c in checks.not_null]
    for key in checks.unique:
        repeated = (F.col(f"_g_{key}") == 0) & F.col(key).isNotNull() & (F.col("_n") > 1)
        results.append(F.count_if(repeated).alias(f"{key}|unique"))
    for c, values in checks.accepted.items():
        outside = (F.col(f"_g_{c}") == 0) & F.col(c).isNotNull() & ~F.col(c).isin(values)
        results.append(F.count_if(outside).alias(f"{c}|accepted_values"))
    wide = g.agg(*results)
    long = wide.unpivot([], wide.columns, "_check", "failures")
    return long.select(
        F.lit(checks.table_name).alias("table_name"),
        F.split("_check", r"\|")[0].alias("column_name"),
        F.split("_check", r"\|")[1].alias("check_name"),
        F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"),
    )


def run_checks(tables: dict[str, DataFrame], declared: list[TableChecks]) -> DataFrame:
    """One row per declared check: table, column, check, failures and pass/fail status."""
    spark = next(iter(tables.values())).sparkSession
    parts = []
    spec_rows = []
    for checks in declared:
        spec_rows += checks.declared()
        parts.append(table_checks(tables[checks.table_name], checks))
    results = parts[0]
    for p in parts[1:]:
        results = results.unionByName(p)
    spec = spark.range(1).select(
        F.inline(F.array(*[
            F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(k).alias("check_name"),
                     F.lit(i).alias("_ord"))
            for i, (t, c, k) in enumerate(spec_rows)
        ]))
    )
    keys = ["table_name", "column_name", "check_name"]
    out = spec.join(results, keys, "left").select(*keys, "failures", "_ord")
    return out.orderBy("_ord").select(
        *keys, "failures", F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status")
    )


def quality_report(source: DataFrame, staging: DataFrame, marts: DataFrame) -> DataFrame:
    """All check results of the three layers, tagged ``source``, ``staging`` and ``marts``."""
    tagged = [r.select(F.lit(layer).alias("layer"), "*") for layer, r in
              (("source", source), ("staging", staging), ("marts", marts))]
    return tagged[0].unionByName(tagged[1]).unionByName(tagged[2])


def duplicate_ticket_ids(tickets: DataFrame) -> DataFrame:
    """Ticket ids exported more than once: row count and number of distinct versions.

    Repeated ids are found from the id column alone.  Of those tickets, exact
    repeats collapse first (one group per distinct full row, NULL equal to
    NULL), so the last aggregation sees one row per version.
    """
    repeated = tickets.groupBy("ticket_id").count().where("count > 1 and ticket_id is not null").select("ticket_id")
    versions = tickets.join(repeated, "ticket_id", "left_semi").groupBy(*tickets.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.where(F.col("ticket_id").isNotNull()).groupBy("ticket_id").agg(
        F.sum("_copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.where(F.col("rows") > 1).orderBy("ticket_id")


def invalid_enum_values(staged: dict[str, DataFrame], declared: list[TableChecks] | None = None) -> DataFrame:
    """Every value failing an enumeration check of the staging views, with its row count."""
    parts = [invalid_values(staged[c.table_name], c.table_name, c.accepted)
             for c in (declared or STAGING_CHECKS) if c.accepted]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name", "column_name", "value")
