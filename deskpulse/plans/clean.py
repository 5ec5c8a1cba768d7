"""Full build whose marts pass every declared check.

The nightly build keeps every exported row and reports what is wrong with
it.  This one sets bad rows aside instead: each goes to a quarantine table
with the checks it fails, so that it can be mended at its source, and the
marts are built from the rest.  Tickets come from the change log, newest
state only, so each counts once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.rules import TEAMS
from deskpulse.operators import marts, quality
from deskpulse.operators.lifecycle import scd2_periods
from deskpulse.operators.marts import TICKET_COLUMNS
from deskpulse.operators.quality import TableChecks
from deskpulse.operators.reuse import materialize
from deskpulse.plans.build import BUILT_OBJECTS, object_counts, report_checks
from deskpulse.plans.context import DEFAULT_AS_OF
from deskpulse.sources.io import publish_table, write_table

# A period's team becomes the team of its tickets, so it is checked where it comes from.
PERIOD_TEAMS = TableChecks("stg_agent_team_history", accepted={"team": TEAMS})


def tagged(name: str, staged: DataFrame) -> DataFrame:
    """Staged rows without exact repeats, with ``failed_checks``: the declared row checks that each fails."""
    declared = [
        checks for checks in [*quality.SOURCE_CHECKS, *quality.STAGING_CHECKS, PERIOD_TEAMS]
        if checks.table_name in (name, name.removeprefix("stg_"))
    ]
    return staged.distinct().withColumn("failed_checks", quality.row_failures(declared))


def quarantine_rows(name: str, rows: DataFrame) -> DataFrame:
    """The bad rows among ``tagged`` ones in a layout that all tables share, values as JSON."""
    bad = rows.where(F.size("failed_checks") > 0)
    values = F.to_json(F.struct(*[c for c in rows.columns if c != "failed_checks"]), {"ignoreNullFields": "false"})
    return bad.select(F.lit(name).alias("table_name"), "failed_checks", values.alias("row"))


def repaired_periods(history: DataFrame) -> DataFrame:
    """Team periods chained again, each ending where the agent's next one starts."""
    return scd2_periods(history).select(*history.columns)


def build_clean_marts(spark: SparkSession, staged: dict[str, DataFrame], out_root: str, as_of: str = DEFAULT_AS_OF,
                      staging_layer: str = "clean_staging", marts_layer: str = "clean_marts") -> DataFrame:
    """Build staging tables and marts from good rows only, replacing earlier ones.

    ``staged`` has the five staging tables by name, with the newest state of
    each ticket as ``stg_tickets``.  Publishes both layers below ``out_root``,
    writes ``quarantine`` and the results of all declared checks beside them,
    and returns ``table_name``, ``row_count`` and ``quarantined`` for each of
    the nine tables.
    """
    out = out_root.rstrip("/")
    rows = {name: materialize(tagged(name, df)) for name, df in staged.items()}
    write_table(reduce(DataFrame.union, [quarantine_rows(name, df) for name, df in rows.items()]), f"{out}/quarantine")

    stg = {}
    for name, df in rows.items():
        kept = df.where(F.size("failed_checks") == 0).drop("failed_checks")
        kept = repaired_periods(kept) if name == "stg_agent_team_history" else kept
        stg[name] = publish_table(spark, kept, staging_layer, name, f"{out}/staging/{name}")

    publish = lambda name, df: publish_table(spark, df, marts_layer, name, f"{out}/marts/{name}")
    built = {"dim_agents": publish("dim_agents", marts.dim_agents(stg["stg_agents"], stg["stg_agent_team_history"], as_of))}
    fct = marts.fct_tickets(stg["stg_tickets"], built["dim_agents"], stg["stg_customers"])
    built["fct_tickets"] = fct = publish("fct_tickets", fct)
    built["fct_agent_performance"] = publish("fct_agent_performance", marts.fct_agent_performance(fct))
    built["fct_customer_health"] = publish("fct_customer_health", marts.fct_customer_health(fct, stg["stg_customers"], as_of))

    layers = [("staging", stg, quality.STAGING_CHECKS), ("marts", built, quality.MART_CHECKS)]
    checks = [quality.run_checks(tables, declared).select(F.lit(layer).alias("layer"), "*") for layer, tables, declared in layers]
    report_checks(checks[0].union(checks[1]), f"{out}/quality/build_checks")

    objects = {**stg, **built}
    counts = object_counts({name: objects[name] for name in BUILT_OBJECTS})
    aside = spark.read.parquet(f"{out}/quarantine").groupBy("table_name").agg(F.count(F.lit(1)).alias("quarantined"))
    return counts.join(aside, "table_name", "left").na.fill(0, ["quarantined"])


def staged_tickets(current: DataFrame) -> DataFrame:
    """The newest state of each ticket in the columns of a staged ticket."""
    return current.select(*TICKET_COLUMNS)
