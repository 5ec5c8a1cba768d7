"""Every SQL-expressible job against its reference SQL, on real and on odd inputs.

The odd folder holds NULLs, exact repeats, repeated keys and values outside
the documented lists.
"""

import pytest

from deskpulse.plans import marts as mart_jobs
from deskpulse.plans import marts_sql, ml as ml_jobs, ml_sql, runs, versions, versions_sql
from oracle_compare import compare, duckdb_result, type_mismatches

JOBS = {
    **{name: getattr(mart_jobs, name) for name in marts_sql.ORACLES if hasattr(mart_jobs, name)},
    **{name: getattr(ml_jobs, name) for name in ml_sql.ORACLES if hasattr(ml_jobs, name)},
    **{name: getattr(versions, name) for name in versions_sql.ORACLES if hasattr(versions, name)},
    "build_support_marts": runs.nightly_build,
    "stream_sla_by_priority": runs.sla_by_priority_stream,
    "stream_agent_weekly_performance": runs.agent_weekly_performance_stream,
    "stream_first_customer_comment": runs.first_customer_comment_stream,
    "ingest_ticket_comments": runs.comment_ingest,
    "build_clean_marts": runs.clean_build,
    "update_ticket_mart": runs.ticket_mart_update,
    "stream_open_queue": runs.open_queue_stream,
    "stream_sla_alerts": runs.sla_alert_stream,
}
SQL = {**marts_sql.ORACLES, **ml_sql.ORACLES, **versions_sql.ORACLES}


def test_every_oracle_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    expected = duckdb_result(folder, SQL[name])
    result = JOBS[name](spark, folder)
    assert not type_mismatches(folder, SQL[name], result)
    problems = compare(result, expected)
    assert not problems, problems
