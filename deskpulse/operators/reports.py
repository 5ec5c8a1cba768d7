"""SLA and agent-performance reports over the support marts.

SLA reports read the ticket fact (unresolved tickets included); agent
reports read the weekly agent mart.  Agent-level means are plain means of
weekly values, not weighted by ticket counts, and the team average of the
team-by-channel report is a plain mean over channels: that is how these
reports have always been read, so they keep that definition.

Every report aggregates on the executors; results that need a fixed set of
rows (four priorities, three levels) left-join the aggregate to a literal
list of those values, so a value with no tickets still gets its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.core import count_true, month_label, rate_pct, round_half_up
from deskpulse.functions.rules import CHANNELS, LEVEL_ORDER, PRIORITY_ORDER, TEAMS
from deskpulse.operators.reuse import materialize
from deskpulse.operators.stats import approx_median, two_sample_t_test

AGENT_KEYS = ["agent_id", "agent_first_name", "agent_last_name", "agent_level", "assigned_team"]


def ordered_values(spark, column: str, values: list[str]) -> DataFrame:
    """A literal frame of ``values`` with their position ``_ord`` (no data is read)."""
    rows = F.array(*[F.struct(F.lit(v).alias(column), F.lit(i).alias("_ord")) for i, v in enumerate(values)])
    return spark.range(1).select(F.inline(rows))


# ---------------------------------------------------------------- SLA reports


def sla_overview(tickets: DataFrame) -> DataFrame:
    """Volume, mean times, breaches and breach rate by priority, target and SLA bucket."""
    g = tickets.groupBy("priority", "sla_target_hours", "sla_performance").agg(
        F.count(F.lit(1)).alias("tickets"),
        round_half_up(F.avg("first_response_hours"), 2).alias("avg_response_hours"),
        round_half_up(F.avg("resolution_hours"), 2).alias("avg_resolution_hours"),
        count_true("sla_breached").alias("breached"),
    )
    return g.withColumn("breach_rate", rate_pct("breached", "tickets")).orderBy(
        F.asc_nulls_first("sla_target_hours"), F.asc_nulls_first("priority"), F.asc_nulls_first("sla_performance")
    )


def sla_by_priority(tickets: DataFrame, priorities: list[str] | None = None) -> DataFrame:
    """Breach rate by priority, urgent to low; other priority values are ignored.

    A listed priority without tickets keeps its row with NULL metrics.
    """
    order = priorities or PRIORITY_ORDER
    g = tickets.where(F.col("priority").isin(order)).groupBy("priority").agg(
        F.count(F.lit(1)).alias("total_tickets"),
        count_true("sla_breached").alias("breached_tickets"),
        round_half_up(F.avg("first_response_hours"), 2).alias("avg_response_hours"),
        round_half_up(F.avg("sla_target_hours"), 0).alias("sla_target_hours"),
    )
    out = ordered_values(tickets.sparkSession, "priority", order).join(g, "priority", "left")
    return out.orderBy("_ord").select(
        "priority", "total_tickets", "breached_tickets",
        rate_pct("breached_tickets", "total_tickets").alias("breach_rate"),
        "avg_response_hours", "sla_target_hours",
    )


def sla_by_team_channel(tickets: DataFrame) -> DataFrame:
    """Breach rate and mean CSAT by the agent's current team and the ticket channel."""
    g = tickets.where(F.col("assigned_team").isNotNull()).groupBy("assigned_team", "channel").agg(
        F.count(F.lit(1)).alias("tickets"),
        count_true("sla_breached").alias("_breached"),
        round_half_up(F.avg("csat_score"), 2).alias("avg_csat"),
    )
    return g.select(
        "assigned_team", "channel", "tickets", rate_pct("_breached", "tickets").alias("breach_rate"), "avg_csat"
    ).orderBy("assigned_team", F.asc_nulls_first("channel"))


def sla_team_channel_pivot(by_team_channel: DataFrame, channels: list[str] | None = None) -> DataFrame:
    """Team-by-channel matrix of breach rates; a missing cell is 0.

    Only the listed channel spellings become columns.
    """
    chans = channels or CHANNELS
    p = by_team_channel.groupBy("assigned_team").pivot("channel", chans).agg(F.first("breach_rate"))
    return p.select("assigned_team", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in chans]).orderBy(
        "assigned_team"
    )


def sla_team_average(by_team_channel: DataFrame) -> DataFrame:
    """Per team, the plain mean over channels of the rounded breach rate and CSAT (not re-rounded)."""
    return (
        by_team_channel.groupBy("assigned_team")
        .agg(F.avg("breach_rate").alias("breach_rate"), F.avg("avg_csat").alias("avg_csat"))
        .orderBy("breach_rate", "assigned_team")
    )


def csat_histogram(tickets: DataFrame, bins: int = 20) -> DataFrame:
    """CSAT counts in ``bins`` equal bins over each breach group's own range.

    Scores are binned on integer tenths so that bin edges do not depend on
    floating-point noise; the maximum falls in the last bin, and a group
    whose scores are all equal gets a single bin.  Every bin is reported,
    empty ones with 0.
    """
    rated = tickets.where(F.col("csat_score").isNotNull() & F.col("sla_breached").isNotNull())
    # Counted per score once; bounds and bins both come from this small table.
    rated = materialize(rated.groupBy("sla_breached", "csat_score").agg(F.count(F.lit(1)).alias("n")))

    def tenths(c):
        return round_half_up(F.lit(10.0) * F.col(c), 0).cast("long")

    # One row per breach flag value: at most two rows, so broadcasting is safe.
    bounds = rated.groupBy("sla_breached").agg(F.min("csat_score").alias("a"), F.max("csat_score").alias("b"))
    bounds = materialize(bounds.select("*", tenths("a").alias("a10"), tenths("b").alias("b10")))
    x10 = tenths("csat_score")
    span = F.col("b10") - F.col("a10")
    bin_expr = F.when(span == 0, F.lit(0)).otherwise(
        F.least(F.lit(bins - 1), F.floor(F.lit(bins) * (x10 - F.col("a10")) / span))
    ).cast("long")
    counts = rated.join(F.broadcast(bounds), "sla_breached").groupBy("sla_breached", bin_expr.alias("bin")).agg(
        F.sum("n").alias("tickets")
    )
    grid = bounds.select(
        "sla_breached", "a", "b",
        F.explode(F.when(span == 0, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(bins - 1))))
        .alias("bin"),
    ).withColumn("bin", F.col("bin").cast("long"))
    width = (F.col("b") - F.col("a")) / F.lit(float(bins))
    return (
        grid.join(counts, ["sla_breached", "bin"], "left")
        .select(
            "sla_breached", "bin",
            (F.col("a") + F.col("bin") * width).alias("bin_low"),
            (F.col("a") + (F.col("bin") + 1) * width).alias("bin_high"),
            F.coalesce(F.col("tickets"), F.lit(0)).cast("long").alias("tickets"),
        )
        .orderBy("sla_breached", "bin")
    )


def csat_by_priority_breach(tickets: DataFrame) -> DataFrame:
    """Unrounded mean CSAT and ticket count by priority and breach status."""
    rated = tickets.where(
        F.col("csat_score").isNotNull() & F.col("priority").isNotNull() & F.col("sla_breached").isNotNull()
    )
    return rated.groupBy("priority", "sla_breached").agg(
        F.avg("csat_score").alias("avg_csat"), F.count(F.lit(1)).alias("tickets")
    ).orderBy("priority", "sla_breached")


def csat_ttest(tickets: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Two-sample t-test of CSAT within SLA against breached (pooled variance, two-sided)."""
    return two_sample_t_test(tickets, "csat_score", "sla_breached", alpha)


def sla_monthly_trend(tickets: DataFrame) -> DataFrame:
    """Tickets, breach rate, mean response time and mean CSAT per calendar month."""
    g = tickets.groupBy(month_label("ticket_date").alias("month")).agg(
        F.count(F.lit(1)).alias("total_tickets"),
        count_true("sla_breached").alias("_breached"),
        round_half_up(F.avg("first_response_hours"), 2).alias("avg_response_hours"),
        round_half_up(F.avg("csat_score"), 2).alias("avg_csat"),
    )
    return g.select(
        "month", "total_tickets", rate_pct("_breached", "total_tickets").alias("breach_rate"),
        "avg_response_hours", "avg_csat",
    ).orderBy(F.asc_nulls_first("month"))


# -------------------------------------------------------------- agent reports


def _weekly_means():
    return [
        round_half_up(F.avg("avg_csat_score"), 2).alias("avg_csat"),
        round_half_up(F.avg("sla_breach_rate"), 1).alias("avg_breach_rate"),
        round_half_up(F.avg("escalation_rate"), 1).alias("avg_escalation_rate"),
        round_half_up(F.avg("avg_resolution_hours"), 1).alias("avg_resolution_hours"),
    ]


def agent_summary(perf: DataFrame) -> DataFrame:
    """Per agent (id, names, level, team): total resolved and plain means of weekly KPIs."""
    g = perf.groupBy(*AGENT_KEYS).agg(F.sum("tickets_resolved").cast("long").alias("total_resolved"), *_weekly_means())
    return g.orderBy(F.desc_nulls_last("avg_csat"), *[F.asc_nulls_first(c) for c in AGENT_KEYS])


def top_agents(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` agents with the highest mean CSAT, ties broken on the agent columns."""
    order = [F.desc_nulls_last("avg_csat"), *[F.asc_nulls_first(c) for c in AGENT_KEYS]]
    top = summary.orderBy(*order).limit(k)
    # The window runs over the k kept rows only.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        *AGENT_KEYS, "avg_csat", "avg_breach_rate", "total_resolved",
    ).orderBy("rank")


def level_performance(perf: DataFrame, levels: list[str] | None = None) -> DataFrame:
    """KPIs per agent level, junior to senior; other level values are ignored."""
    order = levels or LEVEL_ORDER
    g = perf.where(F.col("agent_level").isin(order)).groupBy("agent_level").agg(
        F.count_distinct("agent_id").alias("agent_count"),
        *_weekly_means(),
        round_half_up(F.avg("tickets_resolved"), 1).alias("avg_weekly_tickets"),
    )
    out = ordered_values(perf.sparkSession, "agent_level", order).join(g, "agent_level", "left")
    return out.orderBy("_ord").select(
        "agent_level", "agent_count", "avg_csat", "avg_breach_rate", "avg_escalation_rate",
        "avg_resolution_hours", "avg_weekly_tickets",
    )


def team_performance(perf: DataFrame) -> DataFrame:
    """KPIs per current team (as stored): agents, total resolved and weekly means."""
    g = perf.where(F.col("assigned_team").isNotNull()).groupBy("assigned_team").agg(
        F.count_distinct("agent_id").alias("agent_count"),
        F.sum("tickets_resolved").cast("long").alias("total_resolved"),
        *_weekly_means(),
    )
    return g.orderBy(F.desc_nulls_last("avg_csat"), "assigned_team")


def _quadrants(summary: DataFrame, median_of) -> DataFrame:
    # One row per agent, read by both medians and by the output: stored once.
    rows = materialize(summary.where(F.col("avg_csat").isNotNull() & F.col("avg_breach_rate").isNotNull()))
    m_c = median_of(rows, "avg_csat")
    m_b = median_of(rows, "avg_breach_rate")
    high_csat = F.col("avg_csat") > m_c
    high_breach = F.col("avg_breach_rate") > m_b
    quadrant = (
        F.when(~high_breach & high_csat, "Stars")
        .when(high_breach & high_csat, "Investigate")
        .when(~high_breach & ~high_csat, "Unusual")
        .otherwise("At risk")
    )
    return rows.select(*AGENT_KEYS, "avg_csat", "avg_breach_rate", "total_resolved", quadrant.alias("quadrant"))


def agent_quadrants(summary: DataFrame) -> DataFrame:
    """CSAT-versus-breach quadrant per agent, split at the exact medians.

    "High" is strictly above the median.  Low breach and high CSAT are
    Stars; high and high, Investigate; low and low, Unusual; high breach
    with low CSAT, At risk.
    """
    return _quadrants(summary, lambda df, c: df.agg(F.median(c)).scalar())


def agent_quadrants_approx(summary: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As ``agent_quadrants`` with sketch-based medians, for very many agents."""
    return _quadrants(summary, lambda df, c: approx_median(df, c, accuracy))


def weekly_team_trend(perf: DataFrame) -> DataFrame:
    """Per week and team: tickets resolved, plain mean CSAT and breach rate of agent-weeks."""
    g = perf.where(F.col("assigned_team").isNotNull()).groupBy("ticket_week", "assigned_team").agg(
        F.sum("tickets_resolved").cast("long").alias("tickets_resolved"),
        round_half_up(F.avg("avg_csat_score"), 2).alias("avg_csat"),
        round_half_up(F.avg("sla_breach_rate"), 1).alias("breach_rate"),
    )
    return g.orderBy(F.asc_nulls_first("ticket_week"), "assigned_team")


def weekly_team_pivot(trend: DataFrame, metric: str, teams: list[str] | None = None) -> DataFrame:
    """Week-by-team matrix of ``metric``; a missing cell stays NULL."""
    names = teams or TEAMS
    p = trend.groupBy("ticket_week").pivot("assigned_team", names).agg(F.first(metric))
    return p.select("ticket_week", *names).orderBy(F.asc_nulls_first("ticket_week"))


def key_findings(team_perf: DataFrame, level_perf: DataFrame, levels: list[str] | None = None) -> DataFrame:
    """Team with the highest CSAT, team with the highest breach rate, level with the highest CSAT.

    Ties go to the alphabetically first team and to the earlier level.
    """
    order = levels or LEVEL_ORDER
    teams = team_perf.select(
        F.lit("team").alias("kind"), F.col("assigned_team").alias("label"), "avg_csat", "avg_breach_rate",
        F.lit(0).alias("ord"),
    )
    lv = level_perf.where(F.col("agent_level").isin(order)).select(
        F.lit("level").alias("kind"), F.col("agent_level").alias("label"), "avg_csat", "avg_breach_rate",
        F.array_position(F.array(*[F.lit(v) for v in order]), F.col("agent_level")).cast("int").alias("ord"),
    )
    u = teams.unionByName(lv)
    is_team, is_level = F.col("kind") == "team", F.col("kind") == "level"
    return u.agg(
        F.min_by("label", F.when(is_team & F.col("avg_csat").isNotNull(),
                                 F.struct(-F.col("avg_csat"), F.col("label")))).alias("best_csat_team"),
        F.min_by("label", F.when(is_team & F.col("avg_breach_rate").isNotNull(),
                                 F.struct(-F.col("avg_breach_rate"), F.col("label")))).alias("highest_breach_team"),
        F.min_by("label", F.when(is_level & F.col("avg_csat").isNotNull(),
                                 F.struct(-F.col("avg_csat"), F.col("ord")))).alias("best_level"),
    )


def level_gap(level_perf: DataFrame) -> DataFrame:
    """Senior minus junior CSAT (2 dp) and junior minus senior breach rate (1 dp).

    No row unless both levels have their metrics.
    """

    def pick(lvl, c):
        return F.max(F.when(F.col("agent_level") == lvl, F.col(c)))

    g = level_perf.agg(
        pick("senior", "avg_csat").alias("s_csat"), pick("junior", "avg_csat").alias("j_csat"),
        pick("senior", "avg_breach_rate").alias("s_breach"), pick("junior", "avg_breach_rate").alias("j_breach"),
    )
    complete = F.col("s_csat").isNotNull() & F.col("j_csat").isNotNull() & F.col("s_breach").isNotNull() & F.col(
        "j_breach"
    ).isNotNull()
    return g.where(complete).select(
        round_half_up(F.col("s_csat") - F.col("j_csat"), 2).alias("csat_gap"),
        round_half_up(F.col("j_breach") - F.col("s_breach"), 1).alias("breach_gap"),
    )
