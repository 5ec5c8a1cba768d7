"""Data checks on small made-up tables, with a broken input for each kind of check."""

from deskpulse.__main__ import JOBS, main
from deskpulse.operators import quality


def _tickets(spark):
    # Made-up ticket rows: a repeated id, a NULL id and values outside the lists.
    rows = [("T1", "low", "open"), ("T1", "low", "open"), ("T2", "Urgent", "solved"), (None, "p1", None),
            ("T3", "high", "closed ")]
    return spark.createDataFrame(rows, "ticket_id string, priority string, status string")


def test_single_checks_return_offenders(spark):
    df = _tickets(spark)
    assert [(r["ticket_id"], r["rows"]) for r in quality.check_unique(df, "ticket_id").collect()] == [("T1", 2)]
    assert quality.check_not_null(df, "ticket_id").count() == 1
    bad = {r["priority"]: r["rows"] for r in
           quality.check_accepted_values(df, "priority", quality.PRIORITIES).collect()}
    assert bad == {"Urgent": 1, "p1": 1}


def test_run_checks_reports_every_declared_check(spark):
    declared = [quality.TableChecks("stg_tickets", unique=["ticket_id"], not_null=["ticket_id"],
                                    accepted={"priority": quality.PRIORITIES, "status": quality.STATUSES})]
    out = {(r["column_name"], r["check_name"]): (r["failures"], r["status"]) for r in
           quality.run_checks({"stg_tickets": _tickets(spark)}, declared).collect()}
    assert out == {
        ("ticket_id", "unique"): (1, "fail"),
        ("ticket_id", "not_null"): (1, "fail"),
        ("priority", "accepted_values"): (2, "fail"),
        ("status", "accepted_values"): (1, "fail"),
    }
    clean = spark.createDataFrame([("T1", "low", "open")], "ticket_id string, priority string, status string")
    statuses = {r["status"] for r in quality.run_checks({"stg_tickets": clean}, declared).collect()}
    assert statuses == {"pass"}


def test_duplicate_ids_count_versions(spark):
    df = spark.createDataFrame([("T1", "open"), ("T1", "open"), ("T1", "solved"), ("T2", "open"), (None, "x")],
                               "ticket_id string, status string")
    got = [(r["ticket_id"], r["rows"], r["versions"]) for r in quality.duplicate_ticket_ids(df).collect()]
    assert got == [("T1", 3, 2)]


def test_cli_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "sla_by_priority" in listed and len(listed) == len(JOBS)


def test_every_unique_column_is_checked_and_nulls_count_once(spark):
    rows = [("a", "x", None), ("b", "x", "low"), ("c", "y", None)]
    df = spark.createDataFrame(rows, "id string, code string, priority string")
    two_keys = quality.TableChecks("t", unique=["id", "code"], not_null=["priority"], accepted={})
    no_key = quality.TableChecks("u", unique=[], not_null=["priority"],
                                 accepted={"priority": ["low"], "code": ["x", "y"]})
    out = {(r[0], r[1], r[2]): (r["failures"], r["status"]) for r in
           quality.run_checks({"t": df, "u": df}, [two_keys, no_key]).collect()}
    assert out["t", "id", "unique"] == (0, "pass")
    assert out["t", "code", "unique"] == (1, "fail")
    assert out["t", "priority", "not_null"] == out["u", "priority", "not_null"] == (2, "fail")
