"""Job behaviour: rebuilds replace, streams resume without double counting, reports run."""

from pyspark.sql import functions as F

from deskpulse.operators import reports as reports_module
from deskpulse.operators import stats
from deskpulse.operators.features import first_customer_comment
from deskpulse.plans import build, marts as mart_jobs
from deskpulse.plans.context import SupportTables
from deskpulse.streaming import ticket_streams


def test_rebuild_replaces_every_object(spark, sf001, scratch):
    first = {r["table_name"]: r["row_count"] for r in build.build_support_marts(spark, sf001, scratch).collect()}
    second = {r["table_name"]: r["row_count"] for r in build.build_support_marts(spark, sf001, scratch).collect()}
    assert first == second
    assert first["stg_tickets"] == spark.read.parquet(f"{sf001}/tickets.parquet").count()
    assert spark.table("marts.fct_tickets").count() == first["fct_tickets"]
    checks = spark.read.parquet(f"{scratch}/quality/build_checks")
    assert checks.count() == 14 + 16 + 13


def test_stream_resumes_without_double_counting(spark, sf001, scratch):
    t = SupportTables(spark, sf001)
    tickets = spark.read.parquet(f"{sf001}/tickets.parquet")
    land = f"{scratch}/landing"
    first, second = tickets.randomSplit([0.5, 0.5], seed=7)
    first.write.mode("overwrite").parquet(f"{land}/export=1")
    out, ckpt = f"{scratch}/state", f"{scratch}/checkpoint"
    ticket_streams.stream_sla_by_priority(spark, f"{land}/*", t.dim_agents, t.stg_customers, out, ckpt)
    # A restart with nothing new changes nothing.
    ticket_streams.stream_sla_by_priority(spark, f"{land}/*", t.dim_agents, t.stg_customers, out, ckpt)
    second.write.mode("overwrite").parquet(f"{land}/export=2")
    result = ticket_streams.stream_sla_by_priority(spark, f"{land}/*", t.dim_agents, t.stg_customers, out, ckpt)
    batch = mart_jobs.sla_by_priority(spark, sf001)
    assert sorted(result.collect()) == sorted(batch.collect())


def test_first_comment_stream_takes_earlier_late_arrivals(spark, sf001, scratch):
    comments = spark.read.parquet(f"{sf001}/ticket_comments.parquet")
    land = f"{scratch}/landing"
    late, early = comments.randomSplit([0.5, 0.5], seed=3)
    late.write.parquet(f"{land}/export=1")
    out, ckpt = f"{scratch}/changes", f"{scratch}/checkpoint"
    ticket_streams.stream_first_customer_comment(spark, f"{land}/*", out, ckpt)
    early.write.parquet(f"{land}/export=2")
    got = ticket_streams.stream_first_customer_comment(spark, f"{land}/*", out, ckpt)
    want = first_customer_comment(comments)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ingest_is_exactly_once(spark, sf001, scratch):
    comments = spark.read.parquet(f"{sf001}/ticket_comments.parquet")
    land = f"{scratch}/landing"
    comments.write.parquet(f"{land}/export=1")
    table, ckpt = f"{scratch}/table", f"{scratch}/checkpoint"
    ticket_streams.ingest_ticket_comments(spark, f"{land}/*", table, ckpt)
    got = ticket_streams.ingest_ticket_comments(spark, f"{land}/*", table, ckpt)
    assert got.count() == comments.count()
    assert got.where(F.col("body").isNull()).count() == comments.where(F.col("body").isNull()).count()


def test_reports_cover_every_section(spark, sf001):
    t = SupportTables(spark, sf001)
    sla = {r["section"] for r in build.sla_analysis_report(t.fct_tickets).select("section").distinct().collect()}
    assert {"sla_overview", "sla_by_priority", "csat_histogram", "csat_ttest", "sla_monthly_trend"} <= sla
    agent = {r["section"] for r in
             build.agent_performance_report(t.fct_agent_performance).select("section").distinct().collect()}
    assert {"agent_summary", "top_agents", "agent_quadrants", "weekly_team_trend", "key_findings"} <= agent


def test_reports_on_published_marts_equal_reports_from_exports(spark, sf001, scratch):
    build.build_support_marts(spark, sf001, scratch).collect()
    from_marts = SupportTables(spark, sf001, marts_root=scratch)
    from_raw = SupportTables(spark, sf001)
    assert from_marts.fct_tickets.schema.simpleString() == from_raw.fct_tickets.schema.simpleString()
    stored = {f.name: f.dataType for f in spark.table("marts.fct_tickets").schema.fields}
    assert stored == {f.name: f.dataType for f in from_raw.fct_tickets.schema.fields}
    for report in ("sla_by_priority", "sla_monthly_trend"):
        a = getattr(reports_module, report)(from_marts.fct_tickets)
        b = getattr(reports_module, report)(from_raw.fct_tickets)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approximate_quadrants_differ_only_between_medians(spark, sf01):
    summary = mart_jobs.agent_summary(spark, sf01)
    rows = summary.where(F.col("avg_csat").isNotNull() & F.col("avg_breach_rate").isNotNull())
    exact = {tuple(r[:5]): r for r in mart_jobs.agent_quadrants(spark, sf01).collect()}
    approx = {tuple(r[:5]): r for r in mart_jobs.agent_quadrants_approx(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    mc = rows.agg(F.median("avg_csat")).first()[0]
    mb = rows.agg(F.median("avg_breach_rate")).first()[0]
    vc = rows.select(F.percentile_approx("avg_csat", 0.5, 10_000)).first()[0]
    vb = rows.select(F.percentile_approx("avg_breach_rate", 0.5, 10_000)).first()[0]
    for k, e in exact.items():
        a = approx[k]
        if e["quadrant"] != a["quadrant"]:
            between_c = min(mc, vc) <= e["avg_csat"] <= max(mc, vc)
            between_b = min(mb, vb) <= e["avg_breach_rate"] <= max(mb, vb)
            assert between_c or between_b


def test_weekly_kpi_stream_matches_batch_after_two_exports(spark, sf001, scratch):
    t = SupportTables(spark, sf001)
    tickets = spark.read.parquet(f"{sf001}/tickets.parquet")
    land = f"{scratch}/landing"
    first, second = tickets.randomSplit([0.6, 0.4], seed=11)
    first.write.parquet(f"{land}/export=1")
    out, ckpt = f"{scratch}/state", f"{scratch}/checkpoint"
    ticket_streams.stream_agent_weekly_performance(spark, f"{land}/*", t.dim_agents, t.stg_customers, out, ckpt)
    second.write.parquet(f"{land}/export=2")
    got = ticket_streams.stream_agent_weekly_performance(spark, f"{land}/*", t.dim_agents, t.stg_customers, out, ckpt)
    want = mart_jobs.fct_agent_performance(spark, sf001)
    key = ["performance_key", "agent_id", "agent_first_name", "agent_last_name", "agent_level", "assigned_team",
           "ticket_week", "tickets_resolved", "sla_breaches", "escalations", "sla_breach_rate", "escalation_rate"]
    assert got.select(key).exceptAll(want.select(key)).count() == 0
    assert want.select(key).exceptAll(got.select(key)).count() == 0
