"""Reference SQL (DuckDB) for the jobs over the change log of tickets, stated as plainly as possible."""

from deskpulse.plans.marts_sql import (
    FCT_TICKETS_SQL,
    STG_AGENT_TEAM_HISTORY_SQL,
    STG_AGENTS_SQL,
    STG_CUSTOMERS_SQL,
    STG_TICKET_COMMENTS_SQL,
    fct_tickets_of,
)

CURRENT = """
SELECT version_id, CAST(changed_at AS TIMESTAMP) AS changed_at, ticket_id, customer_id, agent_id, subject, category,
  priority, status, channel, CAST(created_at AS TIMESTAMP) AS created_at,
  CAST(first_response_at AS TIMESTAMP) AS first_response_at, CAST(resolved_at AS TIMESTAMP) AS resolved_at,
  first_response_hours, resolution_hours, CAST(sla_target_hours AS BIGINT) AS sla_target_hours, sla_breached,
  is_escalated, csat_score, satisfaction_rating
FROM ticket_versions
QUALIFY row_number() OVER (PARTITION BY ticket_id
  ORDER BY CAST(changed_at AS TIMESTAMP) DESC NULLS LAST, version_id DESC NULLS LAST) = 1
"""

FIRST_RESPONSE = f"""
SELECT priority, channel, count(*) AS responses,
  quantile_cont(first_response_hours, 0.5) AS p50, quantile_cont(first_response_hours, 0.9) AS p90,
  quantile_cont(first_response_hours, 0.95) AS p95, quantile_cont(first_response_hours, 0.99) AS p99
FROM ({CURRENT}) WHERE first_response_hours IS NOT NULL GROUP BY ALL
"""

BACKLOG = f"""
WITH t AS (
  SELECT agent_id, CAST(created_at AS DATE) AS created, CAST(resolved_at AS DATE) AS resolved FROM ({CURRENT})
  WHERE NOT coalesce(status IN ('solved', 'closed') AND resolved_at IS NULL, false)
), days AS (
  SELECT agent_id, CAST(unnest(generate_series(min(created), (SELECT max(created) FROM t), INTERVAL 1 DAY)) AS DATE) AS day
  FROM t GROUP BY agent_id
)
SELECT d.agent_id, d.day, count(t.created) AS backlog
FROM days d LEFT JOIN t ON t.agent_id IS NOT DISTINCT FROM d.agent_id AND t.created <= d.day
  AND (t.resolved IS NULL OR t.resolved > d.day)
GROUP BY ALL
"""

FIRST_CONTACT = f"""
WITH t AS ({CURRENT}), r AS (
  SELECT category, strftime(resolved_at, '%Y-%m') AS month, EXISTS (
    SELECT 1 FROM t o WHERE o.customer_id = t.customer_id AND o.category = t.category
      AND o.ticket_id IS DISTINCT FROM t.ticket_id
      AND o.created_at > t.resolved_at AND o.created_at <= t.resolved_at + INTERVAL 168 HOUR) AS again
  FROM t WHERE status IN ('solved', 'closed') AND resolved_at IS NOT NULL AND customer_id IS NOT NULL AND category IS NOT NULL
)
SELECT category, month, count(*) AS resolved_tickets, CAST(count(*) FILTER (again) AS BIGINT) AS repeat_contacts,
  floor(100.0::DOUBLE * count(*) FILTER (NOT again) / count(*) * 10 + 0.5 + 1e-9) / 10 AS resolution_rate
FROM r GROUP BY ALL
"""

SPANS = """
SELECT *, lead(changed) OVER w AS until, lead(status) OVER w AS next_status, lead(agent_id) OVER w AS next_agent
FROM (SELECT DISTINCT ticket_id, version_id, CAST(changed_at AS TIMESTAMP) AS changed, status, priority, agent_id FROM ticket_versions)
WINDOW w AS (PARTITION BY ticket_id ORDER BY changed, version_id)
"""

STATE_HOURS = f"""
WITH s AS (
  SELECT ticket_id, status, priority, changed,
    coalesce(until, (SELECT max(CAST(changed_at AS TIMESTAMP)) FROM ticket_versions)) AS until FROM ({SPANS})
), m AS (
  SELECT *, unnest(generate_series(date_trunc('month', changed), until, INTERVAL 1 MONTH)) AS first FROM s
), p AS (
  SELECT *, date_diff('microsecond', greatest(changed, first), least(until, first + INTERVAL 1 MONTH)) AS micros FROM m
)
SELECT status, priority, strftime(first, '%Y-%m') AS month, count(DISTINCT ticket_id) AS tickets,
  CAST(sum(micros) AS DOUBLE) / 3.6e9 AS hours
FROM p WHERE micros > 0 GROUP BY ALL
"""

LIFECYCLE = f"""
SELECT ticket_id, count(*) AS versions,
  coalesce(CAST(sum(date_diff('microsecond', changed, until)) FILTER (status = 'open') AS DOUBLE), 0) / 3.6e9 AS open_hours,
  coalesce(CAST(sum(date_diff('microsecond', changed, until)) FILTER (status = 'pending') AS DOUBLE), 0) / 3.6e9
    AS pending_hours,
  count(*) FILTER (status IN ('solved', 'closed') AND next_status IN ('open', 'pending')) AS reopened,
  count(*) FILTER (agent_id <> next_agent) AS handovers
FROM ({SPANS}) GROUP BY ALL
"""

# Working time counted day by day.
WORKING_HOURS = f"""
WITH t AS ({CURRENT}), d AS (
  SELECT ticket_id, created_at, first_response_at, unnest(generate_series(date_trunc('day', created_at),
    greatest(first_response_at, created_at), INTERVAL 1 DAY)) AS day
  FROM t WHERE first_response_at IS NOT NULL
), w AS (
  SELECT ticket_id, CAST(sum(CASE WHEN isodow(day) <= 5 THEN greatest(0, date_diff('microsecond',
      greatest(created_at, day + INTERVAL 9 HOUR), least(first_response_at, day + INTERVAL 17 HOUR))) ELSE 0 END) AS DOUBLE)
    / 3.6e9 AS working_hours
  FROM d GROUP BY ALL
)
SELECT t.ticket_id, working_hours, working_hours >
  CASE priority WHEN 'low' THEN 48 WHEN 'normal' THEN 24 WHEN 'high' THEN 8 WHEN 'urgent' THEN 2 END AS breached
FROM t LEFT JOIN w USING (ticket_id)
"""

CURVE = f"""
WITH t AS (
  SELECT priority, resolved_at IS NOT NULL AS done, CAST(greatest(0, floor(date_diff('microsecond', created_at,
    coalesce(resolved_at, (SELECT max(CAST(changed_at AS TIMESTAMP)) FROM ticket_versions))) / 3.6e9)) AS BIGINT) AS hours
  FROM ({CURRENT}) WHERE resolved_at IS NOT NULL OR NOT coalesce(status IN ('solved', 'closed'), false)
), n AS (
  SELECT priority, hours, count(*) AS n, count(*) FILTER (done) AS resolved FROM t GROUP BY ALL
), r AS (
  SELECT priority, hours, resolved, CAST(sum(n) OVER (PARTITION BY priority ORDER BY hours DESC) AS BIGINT) AS at_risk FROM n
)
SELECT priority, hours, at_risk, resolved,
  product(1 - resolved / at_risk) OVER (PARTITION BY priority ORDER BY hours) AS unresolved_share
FROM r WHERE resolved > 0
"""

SESSIONS = f"""
WITH c AS (
  SELECT customer_id, ticket_id, CAST(c.created_at AS TIMESTAMP) AS written
  FROM (SELECT DISTINCT comment_id, ticket_id, created_at FROM ticket_comments WHERE author_type = 'customer') c
    JOIN ({CURRENT}) t USING (ticket_id) WHERE customer_id IS NOT NULL
), g AS (
  SELECT *, coalesce(written - lag(written) OVER (PARTITION BY customer_id ORDER BY written) > INTERVAL 24 HOUR, true) AS opens FROM c
), s AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY written, opens DESC, ticket_id
    ROWS UNBOUNDED PRECEDING) AS session FROM g
)
SELECT customer_id, min(written) AS started_at, max(written) AS ended_at, count(*) AS contacts, count(DISTINCT ticket_id) AS tickets
FROM s GROUP BY customer_id, session
"""

REACH = f"""
WITH f AS (
  SELECT assigned_team AS team, channel, strftime(ticket_date, '%Y-%m') AS month, customer_id, sla_breached
  FROM ({FCT_TICKETS_SQL})
), c AS (
  SELECT CASE GROUPING(team, channel, month) WHEN 0 THEN 'team+channel+month' WHEN 1 THEN 'team+channel'
      WHEN 2 THEN 'team+month' WHEN 4 THEN 'channel+month' WHEN 3 THEN 'team' WHEN 5 THEN 'channel' WHEN 6 THEN 'month'
      ELSE 'all' END AS level, team, channel, month,
    count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) FILTER (sla_breached) AS breached_customers
  FROM f GROUP BY CUBE (team, channel, month)
)
SELECT *, CASE WHEN customers > 0 THEN floor(100.0::DOUBLE * breached_customers / customers * 10 + 0.5 + 1e-9) / 10 END
  AS breached_share FROM c
"""

QUEUE = f"""
SELECT agent_id, priority, count(*) FILTER (status = 'open') AS open_tickets,
  count(*) FILTER (status = 'pending') AS pending_tickets, count(*) FILTER (first_response_at IS NULL) AS unanswered,
  min(created_at) AS oldest_created_at
FROM ({CURRENT}) WHERE status IN ('open', 'pending') GROUP BY ALL
"""

ALERTS = f"""
SELECT ticket_id, agent_id, priority, due_at, first_response_at IS NOT NULL AS answered
FROM (
  SELECT *, created_at + INTERVAL 1 HOUR *
    CASE priority WHEN 'low' THEN 48 WHEN 'normal' THEN 24 WHEN 'high' THEN 8 WHEN 'urgent' THEN 2 END AS due_at
  FROM ({CURRENT})
)
WHERE due_at < (SELECT max(CAST(changed_at AS TIMESTAMP)) FROM ticket_versions)
  AND (first_response_at IS NULL OR first_response_at > due_at)
"""

TICKET_MART = f"""
WITH f AS (
  SELECT *, strftime(created_at, '%Y-%m') AS month
  FROM ({fct_tickets_of(f"SELECT * EXCLUDE (version_id, changed_at) FROM ({CURRENT})")})
)
SELECT month, count(DISTINCT ticket_id) AS tickets, count(*) AS mart_rows,
  count(*) FILTER (is_resolved) AS resolved_rows,
  count(DISTINCT ticket_id) FILTER (ticket_id IN (
    SELECT ticket_id FROM ticket_versions WHERE CAST(changed_at AS TIMESTAMP) >= TIMESTAMP '2025-12-01')) AS changed_tickets
FROM f GROUP BY ALL
"""

# Kept rows by table; every mart has a row for each of a known set of them.
CLEAN_MARTS = f"""
WITH a AS (
  SELECT *, agent_id IS NOT NULL AND coalesce(agent_level IN ('junior', 'mid', 'senior'), true)
    AND coalesce(team IN ('billing', 'technical', 'general', 'escalations'), true) AS good
  FROM (SELECT DISTINCT * FROM ({STG_AGENTS_SQL}))
), h AS (
  SELECT *, history_id IS NOT NULL AND agent_id IS NOT NULL
    AND coalesce(team IN ('billing', 'technical', 'general', 'escalations'), true) AS good
  FROM (SELECT DISTINCT * FROM ({STG_AGENT_TEAM_HISTORY_SQL}))
), c AS (
  SELECT *, customer_id IS NOT NULL AND coalesce(plan IN ('free', 'starter', 'pro', 'enterprise'), true) AS good
  FROM (SELECT DISTINCT * FROM ({STG_CUSTOMERS_SQL}))
), t AS (
  SELECT *, ticket_id IS NOT NULL AND customer_id IS NOT NULL AND agent_id IS NOT NULL
    AND coalesce(priority IN ('low', 'normal', 'high', 'urgent'), true)
    AND coalesce(status IN ('open', 'pending', 'solved', 'closed'), true) AS good
  FROM ({CURRENT})
), m AS (
  SELECT *, comment_id IS NOT NULL AND ticket_id IS NOT NULL AND coalesce(author_type IN ('agent', 'customer'), true) AS good
  FROM (SELECT DISTINCT * FROM ({STG_TICKET_COMMENTS_SQL}))
), weeks AS (
  SELECT DISTINCT agent_id, strftime(created_at, '%Y-%W') FROM t WHERE good AND status IN ('solved', 'closed')
)
SELECT 'stg_agents' AS table_name, count(*) FILTER (good) AS row_count, count(*) FILTER (NOT good) AS quarantined FROM a
UNION ALL SELECT 'stg_agent_team_history', count(*) FILTER (good), count(*) FILTER (NOT good) FROM h
UNION ALL SELECT 'stg_customers', count(*) FILTER (good), count(*) FILTER (NOT good) FROM c
UNION ALL SELECT 'stg_tickets', count(*) FILTER (good), count(*) FILTER (NOT good) FROM t
UNION ALL SELECT 'stg_ticket_comments', count(*) FILTER (good), count(*) FILTER (NOT good) FROM m
UNION ALL SELECT 'dim_agents', count(*), 0 FROM a JOIN h USING (agent_id) WHERE a.good AND h.good
UNION ALL SELECT 'fct_tickets', count(*), 0 FROM t WHERE good
UNION ALL SELECT 'fct_agent_performance', count(*), 0 FROM weeks
UNION ALL SELECT 'fct_customer_health', count(*), 0 FROM c WHERE good
"""

SIMILAR = f"""
WITH c AS (
  SELECT ticket_id, body FROM ticket_comments WHERE author_type = 'customer'
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY CAST(created_at AS TIMESTAMP), comment_id) = 1
), t AS (
  SELECT ticket_id, status, resolved_at, list_distinct(regexp_extract_all(lower(body), '[\\p{{L}}\\p{{N}}]+')) AS words
  FROM ({CURRENT}) JOIN c USING (ticket_id)
), p AS (
  SELECT a.ticket_id, b.ticket_id AS similar_ticket_id, b.resolved_at, len(list_intersect(a.words, b.words)) AS common,
    common / (len(a.words) + len(b.words) - common) AS similarity
  FROM t a JOIN t b ON a.status IN ('open', 'pending') AND b.status IN ('solved', 'closed')
)
SELECT ticket_id, row_number() OVER (PARTITION BY ticket_id
  ORDER BY similarity DESC, resolved_at DESC NULLS LAST, similar_ticket_id) AS rank, similar_ticket_id, similarity
FROM p WHERE common > 0 QUALIFY rank <= 5
"""

ORACLES = {
    "ticket_current_state": CURRENT,
    "first_response_distribution": FIRST_RESPONSE,
    "agent_backlog": BACKLOG,
    "first_contact_resolution": FIRST_CONTACT,
    "ticket_state_hours": STATE_HOURS,
    "ticket_lifecycle": LIFECYCLE,
    "response_working_hours": WORKING_HOURS,
    "resolution_time_curve": CURVE,
    "customer_contact_sessions": SESSIONS,
    "breach_reach_cube": REACH,
    "suggest_similar_tickets": SIMILAR,
    "build_clean_marts": CLEAN_MARTS,
    "update_ticket_mart": TICKET_MART,
    "stream_open_queue": QUEUE,
    "stream_sla_alerts": ALERTS,
}
