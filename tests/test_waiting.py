"""Waiting times, contacts and breach reach on small tables with known answers."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from deskpulse.operators import contacts, stats, waiting

LOG = "version_id long, changed_at timestamp_ntz, ticket_id string, agent_id string, status string, priority string"
TICKETS = "ticket_id string, priority string, status string, created_at timestamp_ntz, {} timestamp_ntz"


def at(month, day, hour=0, minute=0):
    return datetime(2025, month, day, hour, minute)


def test_next_row_across_ranges_and_groups(spark):
    rows = spark.createDataFrame([(g, i) for g in "ab" for i in range(40)] + [(None, 0)], "g string, i long").repartition(3)
    found = stats.with_next(rows, ["g", "i"], ["g", "i"], partitions=7).collect()
    after = {(r["g"], r["i"]): r["next"] and tuple(r["next"]) for r in found}
    order = [(None, 0)] + [(g, i) for g in "ab" for i in range(40)]
    assert after == dict(zip(order, order[1:] + [None]))


def test_state_hours_split_at_month_ends_and_run_to_the_end_of_the_log(spark):
    rows = [
        (1, at(1, 31, 20), "t1", "a", "open", "high"),
        (2, at(2, 1, 3), "t1", "a", "solved", "high"),
        (2, at(2, 1, 3), "t1", "a", "solved", "high"),  # delivered twice
        (3, at(2, 1, 3), "t2", None, "open", None),
        (4, at(2, 1, 3), "t2", None, "pending", None),  # the state before it lasted no time
        (5, at(4, 1), "t3", None, "open", "low"),
    ]
    found = waiting.ticket_state_hours(spark.createDataFrame(rows, LOG)).collect()
    assert {(r["status"], r["priority"], r["month"]): (r["tickets"], r["hours"]) for r in found} == {
        ("open", "high", "2025-01"): (1, 4.0), ("open", "high", "2025-02"): (1, 3.0),
        ("solved", "high", "2025-02"): (1, 669.0), ("solved", "high", "2025-03"): (1, 744.0),
        ("pending", None, "2025-02"): (1, 669.0), ("pending", None, "2025-03"): (1, 744.0),
    }


def test_small_ranges_keep_tasks_of_their_own(spark):
    rows = spark.range(100).selectExpr("id AS i")
    assert stats.with_next(rows, ["i"], ["i"], partitions=7).rdd.getNumPartitions() == 7


def test_whole_months_in_a_state_and_returns_to_it(spark):
    rows = [
        (1, at(1, 1), "t", None, "open", "low"), (2, at(2, 10), "t", None, "pending", "low"), (3, at(2, 11), "t", None, "open", "low"),
        (4, at(1, 1), "u", None, "open", "low"), (5, at(3, 1), "v", None, "open", "low"),
    ]
    found = waiting.ticket_state_hours(spark.createDataFrame(rows, LOG)).collect()
    assert {(r["status"], r["month"]): (r["tickets"], r["hours"]) for r in found} == {
        ("open", "2025-01"): (2, 1488.0), ("open", "2025-02"): (2, 1320.0), ("pending", "2025-02"): (1, 24.0),
    }


def test_lifecycle_counts_reopenings_and_handovers(spark):
    rows = [
        (1, at(1, 1), "t", None, "open", "low"), (2, at(1, 2), "t", "a", "pending", "low"),
        (3, at(1, 2, 6), "t", "b", "solved", "low"), (3, at(1, 2, 6), "t", "b", "solved", "low"),
        (4, at(1, 3), "t", "b", "open", "low"),
    ]
    row = waiting.ticket_lifecycle(spark.createDataFrame(rows[::-1], LOG)).first()
    assert row.asDict() == {
        "ticket_id": "t", "versions": 4, "open_hours": 24.0, "pending_hours": 6.0, "reopened": 1, "handovers": 1
    }


# 6 June 2025 is a Friday.
@pytest.mark.parametrize("created, answered, priority, hours, breached", [
    (at(6, 6, 16), at(6, 9, 10), "urgent", 2.0, False),
    (at(6, 6, 16), at(6, 9, 10, 1), "urgent", 2 + 1 / 60, True),
    (at(6, 7, 9), at(6, 8, 18), "urgent", 0.0, False),
    (at(6, 5), at(7, 3), "Urgent", 160.0, None),
    (at(6, 6, 12), at(6, 6, 11), "high", 0.0, False),
    (at(6, 6, 12), None, "high", None, None),
])
def test_working_hours(spark, created, answered, priority, hours, breached):
    ticket = spark.createDataFrame([("t", priority, "open", created, answered)], TICKETS.format("first_response_at"))
    row = waiting.response_working_hours(ticket).first()
    assert row["working_hours"] == (None if hours is None else pytest.approx(hours)) and row["breached"] is breached


def test_holidays_and_other_weeks(spark):
    ticket = spark.createDataFrame([("t", "low", "open", at(6, 6, 9), at(6, 11, 10))], TICKETS.format("first_response_at"))
    free = [date(2025, 6, 9), date(2025, 6, 8)]
    assert waiting.response_working_hours(ticket, holidays=free).first()["working_hours"] == 8 + 8 + 1
    assert waiting.response_working_hours(ticket, 0, 24, range(7)).first()["working_hours"] == 121


def test_curve_counts_open_tickets_as_long_as_they_are_known(spark):
    rows = [
        ("a", None, "solved", at(1, 1), at(1, 1, 1, 59)), ("b", None, "open", at(1, 1), None),
        ("c", None, "closed", at(1, 1), at(1, 1, 5)), ("d", None, "closed", at(1, 1), None),
        ("e", None, None, at(1, 1, 8), None), ("f", None, "solved", at(1, 1), at(1, 1, 10)),
    ]
    end = F.lit(at(1, 1, 10)).cast("timestamp_ntz")
    curve = waiting.resolution_time_curve(spark.createDataFrame(rows, TICKETS.format("resolved_at")), end)
    found = [tuple(r)[1:] for r in curve.orderBy("hours").collect()]
    assert [r[:3] for r in found] == [(1, 5, 1), (5, 3, 1), (10, 2, 1)]
    assert [r[3] for r in found] == pytest.approx([0.8, 0.8 * 2 / 3, 0.8 / 3])


def test_contacts_join_sessions_across_tickets(spark):
    comment = lambda i, ticket, when, author="customer": (i, ticket, author, when)
    rows = [
        comment("1", "t1", at(1, 1, 12)), comment("2", "t2", at(1, 2, 12)), comment("2", "t2", at(1, 2, 12)),
        comment("3", "t1", at(1, 3, 12, 1)), comment("4", "t1", at(1, 3, 2), "agent"), comment("5", "t9", at(1, 2)),
    ]
    comments = spark.createDataFrame(rows, "comment_id string, ticket_id string, author_type string, created_at timestamp_ntz")
    owners = spark.createDataFrame([("t1", "c"), ("t2", "c"), ("t9", None)], "ticket_id string, customer_id string")
    found = contacts.customer_contact_sessions(comments, owners).orderBy("started_at").collect()
    assert list(map(tuple, found)) == [
        ("c", at(1, 1, 12), at(1, 2, 12), 2, 2), ("c", at(1, 3, 12, 1), at(1, 3, 12, 1), 1, 1)
    ]


def test_a_customer_counts_once_at_every_level(spark):
    rows = [
        ("billing", "web", date(2025, 1, 5), "c", True), ("billing", "chat", date(2025, 2, 5), "c", None),
        (None, "web", date(2025, 1, 6), "d", False), (None, None, date(2025, 1, 6), None, True),
    ]
    tickets = spark.createDataFrame(
        rows, "assigned_team string, channel string, ticket_date date, customer_id string, sla_breached boolean"
    )
    found = {tuple(r)[:4]: tuple(r)[4:] for r in contacts.breach_reach_cube(tickets).collect()}
    assert found["all", None, None, None] == (2, 1, 50.0)
    assert found["team", "billing", None, None] == (1, 1, 100.0)
    assert found["team", None, None, None] == (1, 0, 0.0)
    assert found["team+channel+month", None, None, "2025-01"] == (0, 0, None)
    assert len({level for level, *_ in found}) == 8
