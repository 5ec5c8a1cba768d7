"""Hand-computed boundary cases for the rules, marts and statistics."""

import datetime as dt
import hashlib
import math

from pyspark.sql import Row
from pyspark.sql import functions as F

from deskpulse.functions import core, rules
from deskpulse.operators import lifecycle, marts, reports, stats
from deskpulse.operators.features import stratified_split
from deskpulse.operators.stats import running_totals, student_t_two_sided_p


def test_week_label_is_monday_based(spark):
    df = spark.createDataFrame([(d,) for d in ["2023-01-01", "2023-01-02", "2024-12-31", "2025-01-01"]], "d string")
    got = [r["w"] for r in df.select(core.week_label(F.col("d").cast("date")).alias("w")).collect()]
    assert got == ["2023-00", "2023-01", "2024-53", "2025-00"]


def test_week_label_matches_strftime_for_every_day(spark):
    start = dt.date(2019, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(366 * 8)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r["w"] for r in df.select(core.week_label("d").alias("w")).collect()]
    assert got == [d.strftime("%Y-%W") for d in days]


def test_round_half_up_and_sign(spark):
    df = spark.createDataFrame([(2.675,), (-2.675,), (0.125,), (None,)], "x double")
    got = [r["r"] for r in df.select(core.round_half_up("x", 2).alias("r")).collect()]
    assert got == [2.68, -2.68, 0.13, None]


def test_months_crossed_counts_boundaries(spark):
    v = spark.range(1).select(core.months_crossed(F.lit("2024-02-01").cast("date"),
                                                  F.lit("2024-01-31").cast("date")).alias("m")).first()["m"]
    assert v == 1


def test_breach_flag_at_the_target_is_not_a_breach(spark):
    # Made-up tickets: target 8 hours; 8.0 hours then 8.004 hours to first response.
    df = spark.createDataFrame([
        Row(ticket_id="a", priority="high", created_at="2024-01-01T00:00:00", first_response_at="2024-01-01T08:00:00"),
        Row(ticket_id="b", priority="high", created_at="2024-01-01T00:00:00",
            first_response_at="2024-01-01T08:00:14.400000"),
        Row(ticket_id="c", priority="High", created_at="2024-01-01T00:00:00", first_response_at="2024-01-02T00:00:00"),
        Row(ticket_id="d", priority="low", created_at="2024-01-01T00:00:00", first_response_at=None),
    ])
    got = {r["ticket_id"]: r["breached"] for r in lifecycle.sla_breach_flag(df).collect()}
    assert got == {"a": False, "b": True, "c": None, "d": None}


def test_sla_targets_need_exact_priority_names(spark):
    df = spark.createDataFrame([("a", "urgent"), ("b", "Urgent"), ("c", None), ("d", "low ")], "ticket_id string, priority string")
    got = {r["ticket_id"]: r["target_hours"] for r in lifecycle.sla_targets(df).collect()}
    assert got == {"a": 2, "b": None, "c": None, "d": None}


def test_sla_performance_buckets(spark):
    df = spark.createDataFrame(
        [(True, 12.0, 8), (True, 12.01, 8), (None, 1.0, 8), (False, 100.0, 8), (True, None, 8)],
        "b boolean, h double, t bigint",
    )
    got = [r["p"] for r in df.select(rules.sla_performance("b", "h", "t").alias("p")).collect()]
    assert got == ["slightly_breached", "severely_breached", "slightly_breached", "within_sla", "severely_breached"]


def test_usage_pct_null_on_zero_target(spark):
    df = spark.createDataFrame([(5.0, 0), (5.0, 8), (5.0, None)], "h double, t bigint")
    got = [r["u"] for r in df.select(rules.sla_usage_pct("h", "t").alias("u")).collect()]
    assert got == [None, 62.5, None]


def test_is_resolved_treats_null_as_false(spark):
    df = spark.createDataFrame([("solved",), ("closed",), ("Solved",), (None,)], "s string")
    assert [r["r"] for r in df.select(rules.is_resolved("s").alias("r")).collect()] == [True, True, False, False]


def test_health_tier_thresholds(spark):
    df = spark.createDataFrame([(0, 2.4, 1), (0, 2.5, 1), (0, 3.5, 1), (0, None, 1), (3, 4.0, 4), (0, None, 0)],
                               "e int, c double, t int")
    plain = [r["h"] for r in df.select(rules.health_tier("e", "c").alias("h")).collect()]
    assert plain == ["at_risk", "needs_attention", "healthy", "healthy", "at_risk", "healthy"]
    corrected = [r["h"] for r in df.select(rules.health_tier("e", "c", "t").alias("h")).collect()]
    assert corrected[-1] == "no_contact"


def test_risk_tiers_are_right_closed(spark):
    df = spark.createDataFrame([(p,) for p in [0.0, 0.0001, 0.25, 0.5, 0.75, 1.0, None]], "p double")
    got = [r["t"] for r in df.select(rules.risk_tier("p").alias("t")).collect()]
    assert got == ["nan", "low", "low", "medium", "high", "critical", "nan"]


def test_high_value_and_routing(spark):
    df = spark.createDataFrame([("high", 500.0, "bug"), ("high", 500.01, "account"), ("high", None, None)],
                               "t string, m double, c string")
    got = df.select(rules.is_high_value_at_risk("t", "m").alias("h"), rules.recommended_team("c").alias("r")).collect()
    assert [(r["h"], r["r"]) for r in got] == [(False, "bug"), (True, "general"), (False, "general")]


def _staged_agents(spark):
    agents = spark.createDataFrame(
        [("A1", "Ann", "Lee", None, "billing", "mid", dt.date(2023, 1, 1), True, None),
         ("A2", "Bo", "Ng", None, "billing", "junior", dt.date(2023, 1, 1), True, None)],
        "agent_id string, first_name string, last_name string, email string, team string, agent_level string, "
        "hire_date date, is_active boolean, created_at timestamp_ntz",
    )
    history = spark.createDataFrame(
        [("H1", "A1", "billing", dt.date(2023, 1, 1), dt.date(2024, 3, 1), False),
         ("H2", "A1", "technical", dt.date(2024, 3, 1), None, True)],
        "history_id string, agent_id string, team string, effective_from date, effective_to date, is_current boolean",
    )
    return agents, history


def test_dim_agents_drops_agents_without_history(spark):
    agents, history = _staged_agents(spark)
    dim = marts.dim_agents(agents, history, "2026-01-01").collect()
    assert {r["agent_id"] for r in dim} == {"A1"}
    open_row = [r for r in dim if r["effective_to"] is None][0]
    assert open_row["days_in_role"] == (dt.date(2026, 1, 1) - dt.date(2024, 3, 1)).days


def test_current_team_versus_team_as_of(spark):
    agents, history = _staged_agents(spark)
    dim = marts.dim_agents(agents, history, "2026-01-01")
    tickets = spark.createDataFrame(
        [("T1", "A1", dt.datetime(2024, 2, 29, 12)), ("T2", "A1", dt.datetime(2024, 3, 1, 9)),
         ("T3", None, dt.datetime(2024, 3, 1, 9))],
        "ticket_id string, agent_id string, created_at timestamp_ntz",
    )
    as_of = {r["ticket_id"]: r["team_as_of"] for r in marts.tickets_team_as_of(tickets, dim).collect()}
    assert as_of == {"T1": "billing", "T2": "technical", "T3": None}
    current = {r["agent_id"]: r["assigned_team"] for r in marts.current_agents(dim).collect()}
    assert current == {"A1": "technical"}


def test_scd2_periods_chain_start_dates(spark):
    df = spark.createDataFrame(
        [("H3", "A", "x", "2024-06-01", None, True), ("H1", "A", "y", "2023-01-01", None, True),
         ("H2", "A", "z", "2024-01-01", "2030-01-01", False)],
        "history_id string, agent_id string, team string, effective_from string, effective_to string, "
        "is_current boolean",
    )
    got = {r["history_id"]: (str(r["effective_to"]), r["is_current"]) for r in lifecycle.scd2_periods(df).collect()}
    assert got == {"H1": ("2024-01-01", False), "H2": ("2024-06-01", False), "H3": ("None", True)}


def _fct(spark, rows):
    schema = ("ticket_id string, customer_id string, created_at timestamp_ntz, csat_score double, "
              "is_resolved boolean, is_escalated boolean, sla_breached boolean, priority string, "
              "resolution_hours double, category string")
    return spark.createDataFrame(rows, schema)


def test_customer_health_quirk_and_correction(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(f"T{i}", "C1", t0 + dt.timedelta(days=i), 4.0, True, False, i == 0, "low", 1.0, "bug")
            for i in range(4)]
    # The newer ticket is unrated: the latest CSAT stays that of the older one.
    rows.append(("T9", "C1", t0 + dt.timedelta(days=30), None, False, False, None, "low", None, "billing"))
    fct = _fct(spark, rows)
    customers = spark.createDataFrame(
        [("C1", "Co", "p", "DE", 1.0, dt.datetime(2023, 1, 31)), ("C2", "Co2", "p", "DE", 1.0, None)],
        "customer_id string, company_name string, plan string, country string, mrr double, created_at timestamp_ntz",
    )
    plain = {r["customer_id"]: r for r in marts.fct_customer_health(fct, customers, "2026-01-01").collect()}
    assert plain["C1"]["sla_breached_tickets"] == 4 and plain["C1"]["sla_breach_rate"] == 80.0
    assert plain["C1"]["latest_csat"] == 4.0
    assert plain["C2"]["total_tickets"] == 0 and plain["C2"]["avg_csat"] is None
    assert plain["C2"]["health_tier"] == "healthy"
    fixed = {r["customer_id"]: r for r in marts.fct_customer_health(fct, customers, "2026-01-01", True).collect()}
    assert fixed["C1"]["sla_breached_tickets"] == 1 and fixed["C1"]["sla_breach_rate"] == 20.0
    assert fixed["C2"]["health_tier"] == "no_contact"
    assert fixed["C1"]["latest_category"] == "billing"


def test_tickets_per_month_from_signup(spark):
    fct = _fct(spark, [(f"T{i}", "C1", dt.datetime(2024, 1, 31), None, False, False, None, "low", None, None)
                       for i in range(3)])
    cust = spark.createDataFrame([("C1", "Co", "p", "DE", 1.0, dt.datetime(2024, 1, 31, 10))],
                                 "customer_id string, company_name string, plan string, country string, "
                                 "mrr double, created_at timestamp_ntz")
    same = marts.fct_customer_health(fct, cust, "2024-01-31").first()["tickets_per_month"]
    nxt = marts.fct_customer_health(fct, cust, "2024-02-01").first()["tickets_per_month"]
    assert same is None and nxt == 3.0


def test_agent_means_are_unweighted(spark):
    perf = spark.createDataFrame(
        [("A", "x", "y", "mid", "billing", "2024-01", 1, 100.0, 0.0, 4.0, 1.0),
         ("A", "x", "y", "mid", "billing", "2024-02", 9, 0.0, 0.0, 4.0, 1.0)],
        "agent_id string, agent_first_name string, agent_last_name string, agent_level string, "
        "assigned_team string, ticket_week string, tickets_resolved bigint, sla_breach_rate double, "
        "escalation_rate double, avg_csat_score double, avg_resolution_hours double",
    )
    r = reports.agent_summary(perf).first()
    assert r["avg_breach_rate"] == 50.0 and r["total_resolved"] == 10


def test_ttest_matches_hand_computation(spark):
    within = [4.0, 4.5, 3.9, 5.0, 4.2]
    breached = [3.0, 2.5, 3.6, 3.1]
    df = spark.createDataFrame([(v, False) for v in within] + [(v, True) for v in breached] + [(None, True)],
                               "csat_score double, sla_breached boolean")
    r = stats.two_sample_t_test(df, "csat_score", "sla_breached").first()
    assert r["n_within"] == 5 and r["n_breached"] == 4
    assert math.isclose(r["t_stat"], 4.23636, rel_tol=1e-5)
    assert math.isclose(r["p_value"], 0.003858, rel_tol=1e-3)
    assert r["significant"] is True


def test_student_t_tail_known_values():
    # t = 2.228 with 10 degrees of freedom is the two-sided 5% point.
    assert math.isclose(student_t_two_sided_p(2.228138852, 10), 0.05, rel_tol=1e-6)
    assert student_t_two_sided_p(0.0, 5) == 1.0


def test_spark_t_tail_matches_python(spark):
    cases = [(4.23636, 7.0), (2.228138852, 10.0), (0.0, 5.0), (-1.5, 3.0), (0.5, 1.0), (1.96, 30000.0), (None, 4.0)]
    df = spark.createDataFrame(cases, "t double, v double")
    for r in df.select("t", "v", stats.t_two_sided_p(F.col("t"), F.col("v")).alias("p")).collect():
        want = student_t_two_sided_p(r["t"], r["v"])
        assert (r["p"] is None and want is None) or math.isclose(r["p"], want, rel_tol=1e-9, abs_tol=1e-15)


def test_running_totals_match_cumsum(spark):
    rows = [(i * 0.37 % 1.0, i % 3) for i in range(500)]
    df = spark.createDataFrame(rows, "s double, v long").groupBy("s").agg(F.sum("v").alias("v"))
    got = running_totals(df, ["s"], ["v"], partitions=7).orderBy("s").collect()
    acc = 0
    for r in got:
        acc += r["v"]
        assert r["cum_v"] == acc


def test_stratified_split_sizes_and_order(spark):
    # Made-up model rows: 1,000 with 7% positives, plus exact repeats.
    rows = [(f"T{i}", i % 100 < 7) for i in range(1000)] + [("T1", False), ("T1", False)]
    df = spark.createDataFrame(rows, "ticket_id string, is_escalated boolean")
    out = stratified_split(df, "is_escalated", bucket_hex_digits=1).collect()
    assert len(out) == len(rows)
    for flag in (True, False):
        part = [r for r in out if r["is_escalated"] == flag]
        n_test = sum(r["split"] == "test" for r in part)
        assert n_test == math.floor(0.2 * len(part) + 0.5)
        ranked = sorted(part, key=lambda r: hashlib.md5(f"42:{r['ticket_id']}".encode()).hexdigest())
        assert {r["split"] for r in ranked[:n_test]} == {"test"}


def test_stratified_split_leaves_rows_where_they_are(spark):
    df = spark.range(200).selectExpr("string(id) AS ticket_id", "id % 4 = 0 AS is_escalated")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)  # as for tables whose size isn't known to be small
    try:
        plan = stratified_split(df, "is_escalated")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
