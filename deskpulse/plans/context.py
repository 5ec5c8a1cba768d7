"""Shared inputs of the jobs: staged tables and the marts they build on.

``SupportTables`` reads an export folder once and derives each staged
table and mart lazily, so a job that needs the ticket fact and the
agent-week mart builds one plan that Catalyst can prune and optimise as a
whole.  Nothing is computed until an action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators import marts, staging
from deskpulse.sources.io import read_source

# The run date of the marts: day counts of open periods and months since
# sign-up are measured to it.  Jobs take it as an argument.
DEFAULT_AS_OF = "2026-01-01"


class SupportTables:
    """Lazily staged help-desk tables and marts of one export folder.

    With ``marts_root`` (the output folder of the nightly build) the marts
    are read from their published Parquet tables instead of being derived
    again from the raw exports.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: str | None = DEFAULT_AS_OF,
                 marts_root: str | None = None):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.marts_root = marts_root.rstrip("/") if marts_root else None

    def _published(self, name: str) -> DataFrame | None:
        if self.marts_root is None:
            return None
        return self.spark.read.parquet(f"{self.marts_root}/marts/{name}")

    def raw(self, name: str) -> DataFrame:
        return read_source(self.spark, self.root, name)

    @cached_property
    def stg_agents(self) -> DataFrame:
        return staging.stg_agents(self.raw("agents"))

    @cached_property
    def stg_agent_team_history(self) -> DataFrame:
        return staging.stg_agent_team_history(self.raw("agent_team_history"))

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw("customers"))

    @cached_property
    def stg_tickets(self) -> DataFrame:
        return staging.stg_tickets(self.raw("tickets"))

    @cached_property
    def stg_ticket_comments(self) -> DataFrame:
        return staging.stg_ticket_comments(self.raw("ticket_comments"))

    @cached_property
    def dim_agents(self) -> DataFrame:
        published = self._published("dim_agents")
        if published is not None:
            return published
        return marts.dim_agents(self.stg_agents, self.stg_agent_team_history, self.as_of)

    @cached_property
    def fct_tickets(self) -> DataFrame:
        published = self._published("fct_tickets")
        if published is not None:
            # Partition columns come last in the stored layout; restore the mart's order.
            return published.withColumn("ticket_year", F.col("ticket_year").cast("long")).select(
                *marts.FCT_TICKETS_COLUMNS
            )
        return marts.fct_tickets(self.stg_tickets, self.dim_agents, self.stg_customers)

    @cached_property
    def fct_agent_performance(self) -> DataFrame:
        published = self._published("fct_agent_performance")
        if published is not None:
            return published
        return marts.fct_agent_performance(self.fct_tickets)

    def fct_customer_health(self, corrected: bool = False) -> DataFrame:
        return marts.fct_customer_health(self.fct_tickets, self.stg_customers, self.as_of, corrected)
