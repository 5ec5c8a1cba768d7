"""The clean build and the ticket fact that follows the change log."""

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from deskpulse.operators.marts import FCT_TICKETS_COLUMNS
from deskpulse.plans import clean, marts as mart_jobs, runs, ticket_mart
from deskpulse.plans.context import SupportTables
from deskpulse.plans.versions import staged_versions
from deskpulse.plans.workspace import job_folder


@pytest.fixture(scope="module")
def built(spark, odd):
    counts = {r["table_name"]: r for r in runs.clean_build(spark, odd).collect()}
    return counts, job_folder(spark, "clean_marts", odd)


def test_every_declared_check_passes_on_clean_marts(spark, built):
    counts, folder = built
    checks = spark.read.parquet(f"{folder}/quality/build_checks").collect()
    assert len(checks) == 16 + 13 and {r["status"] for r in checks} == {"pass"}
    assert counts["fct_tickets"]["row_count"] == counts["stg_tickets"]["row_count"] > 0


def test_quarantine_names_the_failed_checks(spark, built):
    counts, folder = built
    rows = spark.read.parquet(f"{folder}/quarantine").collect()
    assert len(rows) == sum(r["quarantined"] for r in counts.values()) > 0
    for row in rows:
        values = json.loads(row["row"])
        for failed in row["failed_checks"]:
            column, check = failed.split()
            assert (values[column] is None) == (check == "not_null")


def test_a_row_can_fail_several_checks(spark):
    rows = spark.createDataFrame([(None, "lead", "sales"), ("a", None, "general"), ("a", None, "general")],
                                 "agent_id string, agent_level string, team string")
    found = sorted(clean.tagged("stg_agents", rows).select("failed_checks").collect(), key=lambda r: len(r[0]))
    assert [r[0] for r in found] == [[], ["agent_id not_null", "agent_level accepted_values", "team accepted_values"]]


def _files(path):
    return {os.path.join(folder, f) for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_updated_mart_equals_a_full_build_and_keeps_other_months(spark, odd, scratch):
    log = staged_versions(spark, odd)
    t = SupportTables(spark, odd)
    path = f"{scratch}/mart"
    # One ticket of June 2023 is corrected to a month of its own, and back again by a late older change.
    one = log.where("created_at >= '2023-06-01' AND created_at < '2023-07-01'").orderBy("ticket_id", "version_id").limit(1)
    moved = lambda to, when, version: one.select(*[
        {"created_at": F.lit(to), "changed_at": F.lit(when), "version_id": F.lit(version).cast("long")}.get(c, F.col(c)).alias(c)
        for c in log.columns
    ]).to(log.schema)
    far = moved(datetime(2031, 1, 5), datetime(2030, 1, 1), 10**9)
    ticket_mart.build_ticket_mart(log, t.dim_agents, t.stg_customers, path)
    before = _files(path)
    assert ticket_mart.update_ticket_mart(spark, far, t.dim_agents, t.stg_customers, path) == ["2023-06", "2031-01"]
    changed = {f.split("created_month=")[1][:7] for f in before ^ _files(path)}
    assert changed == {"2023-06", "2031-01"}

    def rows():
        stored = ticket_mart.read_ticket_mart(spark, path).select(*FCT_TICKETS_COLUMNS)
        return sorted(map(repr, stored.collect()))

    full = f"{scratch}/full"
    ticket_mart.build_ticket_mart(log.union(far), t.dim_agents, t.stg_customers, full)
    expected = sorted(map(repr, ticket_mart.read_ticket_mart(spark, full).select(*FCT_TICKETS_COLUMNS).collect()))
    assert rows() == expected
    # An older change that arrives late, and the same change once more, alter nothing.
    late = moved(datetime(2022, 1, 1), datetime(2023, 7, 1), 1)
    assert ticket_mart.update_ticket_mart(spark, late, t.dim_agents, t.stg_customers, path) == []
    ticket_mart.update_ticket_mart(spark, far, t.dim_agents, t.stg_customers, path)
    assert rows() == expected
    # A month whose only ticket leaves it is empty afterwards.
    back = moved(datetime(2023, 6, 5), datetime(2032, 1, 1), 2 * 10**9)
    ticket_mart.update_ticket_mart(spark, back, t.dim_agents, t.stg_customers, path)
    assert ticket_mart.read_ticket_mart(spark, path).where("created_month = '2031-01'").count() == 0


def test_reports_come_from_the_stored_marts(spark, odd):
    counts = {r["report_name"]: r["row_count"] for r in runs.report_tables(spark, odd).collect()}
    assert len(counts) == 19 and counts["sla_by_priority"] == 4 and counts["key_findings"] == 1
    folder = job_folder(spark, "report_tables", odd)
    for name, count in counts.items():
        expected = getattr(mart_jobs, name)(spark, odd)
        stored = spark.read.parquet(f"{folder}/reports/{name}")
        assert stored.columns == expected.columns and stored.count() == count == expected.count(), name
