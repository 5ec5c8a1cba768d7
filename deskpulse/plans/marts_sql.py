"""Reference SQL (DuckDB dialect) stating the exact results of the mart,
report and check jobs in ``deskpulse.plans.marts``.

Each constant is a complete query over views named after the raw tables
(``agents``, ``agent_team_history``, ``customers``, ``tickets``,
``ticket_comments``); tests run it next to the Spark job and compare.
Rounding is written out as half away from zero with a small epsilon,
``sign(x) * floor(|x| * 10^n + 0.5 + 1e-9) / 10^n``, the rule the jobs use.
"""

from __future__ import annotations


def _r(expr: str, n: int) -> str:
    """Half-up rounding of ``expr`` to ``n`` decimals, in doubles."""
    scale = f"{10 ** n}.0"
    return f"(sign(({expr})) * floor(abs(({expr})) * {scale} + 0.5 + 1e-9) / {scale})"


def _rate(count: str, total: str) -> str:
    return _r(f"100.0 * (cast({count} as double) / nullif(cast({total} as double), 0))", 1)


STG_AGENTS_SQL = """
select agent_id, first_name, last_name, email, team, level as agent_level,
       cast(hire_date as date) as hire_date, is_active, cast(created_at as timestamp) as created_at
from agents
"""

STG_AGENT_TEAM_HISTORY_SQL = """
select history_id, agent_id, team, cast(effective_from as date) as effective_from,
       cast(effective_to as date) as effective_to, is_current
from agent_team_history
"""

STG_CUSTOMERS_SQL = """
select customer_id, company_name, contact_name, email, plan, country, mrr,
       cast(created_at as timestamp) as created_at
from customers
"""

STG_TICKETS_SQL = """
select ticket_id, customer_id, agent_id, subject, category, priority, status, channel,
       cast(created_at as timestamp) as created_at,
       cast(first_response_at as timestamp) as first_response_at,
       cast(resolved_at as timestamp) as resolved_at,
       first_response_hours, resolution_hours,
       cast(round(sla_target_hours) as bigint) as sla_target_hours,
       sla_breached, is_escalated, csat_score, satisfaction_rating
from tickets
"""

STG_TICKET_COMMENTS_SQL = """
select comment_id, ticket_id, author_type, body, cast(created_at as timestamp) as created_at
from ticket_comments
"""

_STAGED = f"""
stg_agents as ({STG_AGENTS_SQL}),
stg_agent_team_history as ({STG_AGENT_TEAM_HISTORY_SQL}),
stg_customers as ({STG_CUSTOMERS_SQL}),
stg_tickets as ({STG_TICKETS_SQL})
"""

_DIM_AGENTS_BODY = """
select md5(h.history_id) as agent_key, a.agent_id, a.first_name, a.last_name, a.email, a.agent_level,
       a.hire_date, a.is_active, h.team as assigned_team, h.effective_from, h.effective_to, h.is_current,
       cast(date_diff('day', h.effective_from, coalesce(h.effective_to, date '2026-01-01')) as bigint)
           as days_in_role,
       cast(date_diff('day', a.hire_date, h.effective_from) as bigint) as tenure_days_at_assignment
from stg_agents a join stg_agent_team_history h on a.agent_id = h.agent_id
"""

DIM_AGENTS_SQL = f"with {_STAGED} {_DIM_AGENTS_BODY}"

_FCT_TICKETS_BODY = f"""
select t.*,
       cur.agent_first_name, cur.agent_last_name, cur.agent_level, cur.assigned_team,
       c.company_name, c.plan as customer_plan, c.country as customer_country, c.mrr as customer_mrr,
       cast(t.created_at as date) as ticket_date,
       cast(year(t.created_at) as bigint) as ticket_year,
       cast(month(t.created_at) as bigint) as ticket_month,
       strftime(cast(t.created_at as date), '%Y-%W') as ticket_week,
       coalesce(t.status in ('solved', 'closed'), false) as is_resolved,
       case when t.sla_breached = false then 'within_sla'
            when t.first_response_hours <= 1.5 * t.sla_target_hours then 'slightly_breached'
            else 'severely_breached' end as sla_performance,
       {_r("100.0 * (t.first_response_hours / nullif(cast(t.sla_target_hours as double), 0))", 1)} as sla_usage_pct
from stg_tickets t
left join (select agent_id, first_name as agent_first_name, last_name as agent_last_name, agent_level,
                  assigned_team
           from dim_agents where is_current) cur on t.agent_id = cur.agent_id
left join stg_customers c on t.customer_id = c.customer_id
"""

_MARTS = f"""
{_STAGED},
dim_agents as ({_DIM_AGENTS_BODY}),
fct_tickets as ({_FCT_TICKETS_BODY})
"""

FCT_TICKETS_SQL = f"with {_MARTS} select * from fct_tickets"


def fct_tickets_of(tickets_sql: str) -> str:
    """The ticket fact over other staged tickets than the exported ones."""
    return FCT_TICKETS_SQL.replace(STG_TICKETS_SQL, tickets_sql)

_PERF_BODY = f"""
select md5(concat(coalesce(agent_id, '_dbt_utils_surrogate_key_null_'), '-',
                  coalesce(ticket_week, '_dbt_utils_surrogate_key_null_'))) as performance_key,
       agent_id, agent_first_name, agent_last_name, agent_level, assigned_team, ticket_week,
       cast(count(*) as bigint) as tickets_resolved,
       avg(first_response_hours) as avg_first_response_hours,
       avg(resolution_hours) as avg_resolution_hours,
       avg(csat_score) as avg_csat_score,
       cast(count(*) filter (where sla_breached) as bigint) as sla_breaches,
       cast(count(*) filter (where is_escalated) as bigint) as escalations,
       {_rate("count(*) filter (where sla_breached)", "count(*)")} as sla_breach_rate,
       {_rate("count(*) filter (where is_escalated)", "count(*)")} as escalation_rate
from fct_tickets where is_resolved
group by agent_id, agent_first_name, agent_last_name, agent_level, assigned_team, ticket_week
"""

FCT_AGENT_PERFORMANCE_SQL = f"with {_MARTS} {_PERF_BODY}"

_WITH_PERF = f"with {_MARTS}, perf as ({_PERF_BODY})"


def _health_parts(corrected: bool) -> tuple[str, str]:
    """The per-customer stats CTE and the customer-level select of the health mart."""
    breached = "count(*) filter (where sla_breached)" if corrected else "count(sla_breached)"
    latest_cat = (
        ", arg_max_null(category, (created_at, ticket_id, coalesce(category, ''))) as latest_category" if corrected else ""
    )
    tier_total = "when coalesce(s.total_tickets, 0) = 0 then 'no_contact'" if corrected else ""
    csat = _r("s.avg_csat", 6)
    months = "(12 * (2026 - year(c.created_at)) + 1 - month(c.created_at))"
    stats = f"""
stats as (
    select customer_id,
           count(*) as total_tickets,
           count(*) filter (where is_resolved) as resolved_tickets,
           count(*) filter (where is_escalated) as escalated_tickets,
           {breached} as sla_breached_tickets,
           count(*) filter (where priority = 'urgent') as urgent_tickets,
           avg(csat_score) as avg_csat,
           avg(resolution_hours) as avg_resolution_hours,
           min(created_at) as first_ticket_at,
           max(created_at) as last_ticket_at,
           arg_max(csat_score, (created_at, ticket_id, csat_score)) filter (where csat_score is not null)
               as latest_csat,
           count(distinct cast(created_at as date)) as days_with_tickets
           {latest_cat}
    from fct_tickets where customer_id is not null
    group by customer_id
)"""
    select = f"""
select c.customer_id, c.company_name, c.plan, c.country, c.mrr, c.created_at as customer_since,
       cast(coalesce(s.total_tickets, 0) as bigint) as total_tickets,
       cast(coalesce(s.resolved_tickets, 0) as bigint) as resolved_tickets,
       cast(coalesce(s.escalated_tickets, 0) as bigint) as escalated_tickets,
       cast(coalesce(s.sla_breached_tickets, 0) as bigint) as sla_breached_tickets,
       cast(coalesce(s.urgent_tickets, 0) as bigint) as urgent_tickets,
       s.avg_csat, s.avg_resolution_hours, s.first_ticket_at, s.last_ticket_at, s.latest_csat,
       cast(s.days_with_tickets as bigint) as days_with_tickets,
       {_rate("s.escalated_tickets", "s.total_tickets")} as escalation_rate,
       {_rate("s.sla_breached_tickets", "s.total_tickets")} as sla_breach_rate,
       {_r(f"cast(s.total_tickets as double) / nullif({months}, 0)", 2)} as tickets_per_month,
       case when coalesce(s.escalated_tickets, 0) > 2 or {csat} < 2.5 then 'at_risk'
            when coalesce(s.escalated_tickets, 0) > 0 or {csat} < 3.5 then 'needs_attention'
            {tier_total}
            else 'healthy' end as health_tier
       {", s.latest_category" if corrected else ""}
from stg_customers c left join stats s on c.customer_id = s.customer_id
"""
    return stats, select


def _health(corrected: bool) -> str:
    stats, select = _health_parts(corrected)
    return f"with {_MARTS}, {stats} {select}"


FCT_CUSTOMER_HEALTH_SQL = _health(False)
FCT_CUSTOMER_HEALTH_CORRECTED_SQL = _health(True)

TICKETS_TEAM_AS_OF_SQL = f"""
with {_STAGED}, dim_agents as ({_DIM_AGENTS_BODY})
select t.ticket_id, t.agent_id, cast(t.created_at as date) as ticket_date, d.agent_key,
       d.assigned_team as team_as_of
from stg_tickets t
left join dim_agents d
  on t.agent_id = d.agent_id
 and d.effective_from <= cast(t.created_at as date)
 and (d.effective_to is null or cast(t.created_at as date) < d.effective_to)
"""

SLA_TARGETS_SQL = """
select ticket_id, priority,
       cast(case priority when 'low' then 48 when 'normal' then 24 when 'high' then 8 when 'urgent' then 2 end
            as bigint) as target_hours
from tickets
"""

_MICROS = "date_diff('microsecond', cast(created_at as timestamp), cast({end} as timestamp))"

TICKET_DURATIONS_SQL = f"""
select ticket_id,
       {_r(_MICROS.format(end="first_response_at") + " / 3.6e9", 2)} as response_hours,
       case when status in ('solved', 'closed')
            then {_r(_MICROS.format(end="resolved_at") + " / 3.6e9", 2)} end as resolution_hours
from tickets
"""

SLA_BREACH_FLAG_SQL = f"""
select ticket_id,
       {_MICROS.format(end="first_response_at")}
         > cast(case priority when 'low' then 48 when 'normal' then 24 when 'high' then 8 when 'urgent' then 2 end
                as bigint) * 3600000000 as breached
from tickets
"""

SLA_FLAG_AUDIT_SQL = f"""
with x as ({SLA_BREACH_FLAG_SQL.replace("select ticket_id,", "select priority, sla_breached as stored,", 1)})
select priority, stored, breached as recomputed, stored is not distinct from breached as agrees,
       cast(count(*) as bigint) as rows
from x group by priority, stored, breached
"""

SCD2_PERIODS_SQL = """
select history_id, agent_id, team, cast(effective_from as date) as effective_from,
       lead(cast(effective_from as date)) over w as effective_to,
       lead(history_id) over w is null as is_current
from agent_team_history
window w as (partition by agent_id order by cast(effective_from as date), history_id)
"""

SLA_OVERVIEW_SQL = f"""
with {_MARTS}
select priority, sla_target_hours, sla_performance,
       cast(count(*) as bigint) as tickets,
       {_r("avg(first_response_hours)", 2)} as avg_response_hours,
       {_r("avg(resolution_hours)", 2)} as avg_resolution_hours,
       cast(count(*) filter (where sla_breached) as bigint) as breached,
       {_rate("count(*) filter (where sla_breached)", "count(*)")} as breach_rate
from fct_tickets
group by priority, sla_target_hours, sla_performance
"""

SLA_BY_PRIORITY_SQL = f"""
with {_MARTS},
p(priority, ord) as (values ('urgent', 0), ('high', 1), ('normal', 2), ('low', 3)),
g as (
    select priority, count(*) as n, count(*) filter (where sla_breached) as b,
           avg(first_response_hours) as resp, avg(sla_target_hours) as tgt
    from fct_tickets where priority in ('urgent', 'high', 'normal', 'low') group by priority
)
select p.priority, cast(g.n as bigint) as total_tickets, cast(g.b as bigint) as breached_tickets,
       {_rate("g.b", "g.n")} as breach_rate,
       {_r("g.resp", 2)} as avg_response_hours,
       {_r("g.tgt", 0)} as sla_target_hours
from p left join g on p.priority = g.priority
order by p.ord
"""

_BY_TEAM_CHANNEL_BODY = f"""
select assigned_team, channel, cast(count(*) as bigint) as tickets,
       {_rate("count(*) filter (where sla_breached)", "count(*)")} as breach_rate,
       {_r("avg(csat_score)", 2)} as avg_csat
from fct_tickets where assigned_team is not null
group by assigned_team, channel
"""

SLA_BY_TEAM_CHANNEL_SQL = f"with {_MARTS} {_BY_TEAM_CHANNEL_BODY}"

SLA_TEAM_CHANNEL_PIVOT_SQL = f"""
with {_MARTS}, tc as ({_BY_TEAM_CHANNEL_BODY})
select assigned_team,
       coalesce(max(breach_rate) filter (where channel = 'email'), 0.0) as email,
       coalesce(max(breach_rate) filter (where channel = 'chat'), 0.0) as chat,
       coalesce(max(breach_rate) filter (where channel = 'phone'), 0.0) as phone,
       coalesce(max(breach_rate) filter (where channel = 'web'), 0.0) as web
from tc group by assigned_team
"""

SLA_TEAM_AVERAGE_SQL = f"""
with {_MARTS}, tc as ({_BY_TEAM_CHANNEL_BODY})
select assigned_team, avg(breach_rate) as breach_rate, avg(avg_csat) as avg_csat
from tc group by assigned_team
"""

CSAT_HISTOGRAM_SQL = f"""
with {_MARTS},
rated as (select sla_breached, csat_score from fct_tickets
          where csat_score is not null and sla_breached is not null),
b as (select sla_breached, min(csat_score) as a, max(csat_score) as b,
             cast({_r("10 * min(csat_score)", 0)} as bigint) as a10,
             cast({_r("10 * max(csat_score)", 0)} as bigint) as b10
      from rated group by sla_breached),
binned as (
    select r.sla_breached,
           case when b.b10 = b.a10 then 0
                else least(19, cast(floor(20 * (cast({_r("10 * r.csat_score", 0)} as bigint) - b.a10)
                                          / (b.b10 - b.a10)) as bigint)) end as bin
    from rated r join b on r.sla_breached = b.sla_breached
),
counts as (select sla_breached, bin, count(*) as n from binned group by sla_breached, bin),
grid as (
    select b.sla_breached, b.a, b.b, cast(g.bin as bigint) as bin
    from b, range(0, 20) g(bin)
    where b.b10 <> b.a10 or g.bin = 0
)
select g.sla_breached, g.bin, g.a + g.bin * (g.b - g.a) / 20.0 as bin_low,
       g.a + (g.bin + 1) * (g.b - g.a) / 20.0 as bin_high,
       cast(coalesce(c.n, 0) as bigint) as tickets
from grid g left join counts c on g.sla_breached = c.sla_breached and g.bin = c.bin
"""

CSAT_BY_PRIORITY_BREACH_SQL = f"""
with {_MARTS}
select priority, sla_breached, avg(csat_score) as avg_csat, cast(count(*) as bigint) as tickets
from fct_tickets
where csat_score is not null and priority is not null and sla_breached is not null
group by priority, sla_breached
"""

SLA_MONTHLY_TREND_SQL = f"""
with {_MARTS}
select strftime(ticket_date, '%Y-%m') as month, cast(count(*) as bigint) as total_tickets,
       {_rate("count(*) filter (where sla_breached)", "count(*)")} as breach_rate,
       {_r("avg(first_response_hours)", 2)} as avg_response_hours,
       {_r("avg(csat_score)", 2)} as avg_csat
from fct_tickets group by 1
"""

_WEEKLY_MEANS = f"""
       {_r("avg(avg_csat_score)", 2)} as avg_csat,
       {_r("avg(sla_breach_rate)", 1)} as avg_breach_rate,
       {_r("avg(escalation_rate)", 1)} as avg_escalation_rate,
       {_r("avg(avg_resolution_hours)", 1)} as avg_resolution_hours
"""

_SUMMARY_BODY = f"""
select agent_id, agent_first_name, agent_last_name, agent_level, assigned_team,
       cast(sum(tickets_resolved) as bigint) as total_resolved, {_WEEKLY_MEANS}
from perf group by agent_id, agent_first_name, agent_last_name, agent_level, assigned_team
"""

AGENT_SUMMARY_SQL = f"{_WITH_PERF} {_SUMMARY_BODY}"

TOP_AGENTS_SQL = f"""
{_WITH_PERF}, s as ({_SUMMARY_BODY})
select cast(row_number() over (order by avg_csat desc nulls last, agent_id asc nulls first,
            agent_first_name asc nulls first, agent_last_name asc nulls first, agent_level asc nulls first,
            assigned_team asc nulls first) as bigint) as rank,
       agent_id, agent_first_name, agent_last_name, agent_level, assigned_team, avg_csat, avg_breach_rate,
       total_resolved
from s
order by rank limit 10
"""

_LEVEL_BODY = f"""
select l.agent_level, g.agent_count, g.avg_csat, g.avg_breach_rate, g.avg_escalation_rate,
       g.avg_resolution_hours, g.avg_weekly_tickets
from (values ('junior', 0), ('mid', 1), ('senior', 2)) l(agent_level, ord)
left join (
    select agent_level, cast(count(distinct agent_id) as bigint) as agent_count, {_WEEKLY_MEANS},
           {_r("avg(tickets_resolved)", 1)} as avg_weekly_tickets
    from perf where agent_level in ('junior', 'mid', 'senior') group by agent_level
) g on l.agent_level = g.agent_level
order by l.ord
"""

LEVEL_PERFORMANCE_SQL = f"{_WITH_PERF} {_LEVEL_BODY}"

_TEAM_BODY = f"""
select assigned_team, cast(count(distinct agent_id) as bigint) as agent_count,
       cast(sum(tickets_resolved) as bigint) as total_resolved, {_WEEKLY_MEANS}
from perf where assigned_team is not null group by assigned_team
"""

TEAM_PERFORMANCE_SQL = f"{_WITH_PERF} {_TEAM_BODY}"

AGENT_QUADRANTS_SQL = f"""
{_WITH_PERF}, s as ({_SUMMARY_BODY}),
r as (select * from s where avg_csat is not null and avg_breach_rate is not null),
m as (select median(avg_csat) as mc, median(avg_breach_rate) as mb from r)
select agent_id, agent_first_name, agent_last_name, agent_level, assigned_team, avg_csat, avg_breach_rate,
       total_resolved,
       case when not (avg_breach_rate > m.mb) and avg_csat > m.mc then 'Stars'
            when avg_breach_rate > m.mb and avg_csat > m.mc then 'Investigate'
            when not (avg_breach_rate > m.mb) and not (avg_csat > m.mc) then 'Unusual'
            else 'At risk' end as quadrant
from r, m
"""

_TREND_BODY = f"""
select ticket_week, assigned_team, cast(sum(tickets_resolved) as bigint) as tickets_resolved,
       {_r("avg(avg_csat_score)", 2)} as avg_csat,
       {_r("avg(sla_breach_rate)", 1)} as breach_rate
from perf where assigned_team is not null group by ticket_week, assigned_team
"""

WEEKLY_TEAM_TREND_SQL = f"{_WITH_PERF} {_TREND_BODY}"


def _weekly_pivot(metric: str) -> str:
    cols = ",\n       ".join(
        f"max({metric}) filter (where assigned_team = '{t}') as {t}"
        for t in ("billing", "technical", "general", "escalations")
    )
    return f"{_WITH_PERF}, tr as ({_TREND_BODY}) select ticket_week, {cols} from tr group by ticket_week"


WEEKLY_TEAM_CSAT_PIVOT_SQL = _weekly_pivot("avg_csat")
WEEKLY_TEAM_BREACH_PIVOT_SQL = _weekly_pivot("breach_rate")

KEY_FINDINGS_SQL = f"""
{_WITH_PERF}, tp as ({_TEAM_BODY}), lp as ({_LEVEL_BODY})
select (select assigned_team from tp where avg_csat is not null
        order by avg_csat desc, assigned_team limit 1) as best_csat_team,
       (select assigned_team from tp where avg_breach_rate is not null
        order by avg_breach_rate desc, assigned_team limit 1) as highest_breach_team,
       (select agent_level from lp where avg_csat is not null
        order by avg_csat desc, case agent_level when 'junior' then 0 when 'mid' then 1 else 2 end
        limit 1) as best_level
"""

LEVEL_GAP_SQL = f"""
{_WITH_PERF}, lp as ({_LEVEL_BODY}),
x as (select max(avg_csat) filter (where agent_level = 'senior') as sc,
             max(avg_csat) filter (where agent_level = 'junior') as jc,
             max(avg_breach_rate) filter (where agent_level = 'senior') as sb,
             max(avg_breach_rate) filter (where agent_level = 'junior') as jb
      from lp)
select {_r("sc - jc", 2)} as csat_gap, {_r("jb - sb", 1)} as breach_gap
from x where sc is not null and jc is not null and sb is not null and jb is not null
"""


def _check_rows(table: str, source: str, unique: list[str], not_null: list[str],
                accepted: dict[str, list[str]]) -> list[str]:
    rows = []
    for c in unique:
        rows.append(f"select '{table}' as table_name, '{c}' as column_name, 'unique' as check_name, "
                    f"cast((select count(*) from (select {c} from {source} where {c} is not null "
                    f"group by {c} having count(*) > 1)) as bigint) as failures")
    for c in not_null:
        rows.append(f"select '{table}', '{c}', 'not_null', "
                    f"cast((select count(*) from {source} where {c} is null) as bigint)")
    for c, values in accepted.items():
        lst = ", ".join(f"'{v}'" for v in values)
        rows.append(f"select '{table}', '{c}', 'accepted_values', "
                    f"cast((select count(distinct {c}) from {source} where {c} is not null "
                    f"and {c} not in ({lst})) as bigint)")
    return rows


def _checks_sql(prefix: str, specs: list[tuple]) -> str:
    rows = []
    for spec in specs:
        rows += _check_rows(*spec)
    body = "\nunion all\n".join(rows)
    return f"""{prefix}
select table_name, column_name, check_name, failures,
       case when failures = 0 then 'pass' else 'fail' end as status
from ({body}) checks
"""


_TEAMS = ["billing", "technical", "general", "escalations"]

SOURCE_CHECKS_SPECS = [
    ("agents", "agents", ["agent_id"], ["agent_id"], {}),
    ("agent_team_history", "agent_team_history", ["history_id"], ["history_id", "agent_id"], {}),
    ("customers", "customers", ["customer_id"], ["customer_id"], {}),
    ("tickets", "tickets", ["ticket_id"], ["ticket_id", "customer_id", "agent_id"], {}),
    ("ticket_comments", "ticket_comments", ["comment_id"], ["comment_id", "ticket_id"], {}),
]

STAGING_CHECKS_SPECS = [
    ("stg_agents", "stg_agents", ["agent_id"], ["agent_id"],
     {"agent_level": ["junior", "mid", "senior"], "team": _TEAMS}),
    ("stg_agent_team_history", "stg_agent_team_history", ["history_id"], ["history_id"], {}),
    ("stg_customers", "stg_customers", ["customer_id"], ["customer_id"],
     {"plan": ["free", "starter", "pro", "enterprise"]}),
    ("stg_tickets", "stg_tickets", ["ticket_id"], ["ticket_id"],
     {"priority": ["low", "normal", "high", "urgent"], "status": ["open", "pending", "solved", "closed"]}),
    ("stg_ticket_comments", "stg_ticket_comments", ["comment_id"], ["comment_id"],
     {"author_type": ["agent", "customer"]}),
]

MART_CHECKS_SPECS = [
    ("dim_agents", "dim_agents", ["agent_key"], ["agent_key", "agent_id"], {"assigned_team": _TEAMS}),
    ("fct_tickets", "fct_tickets", ["ticket_id"], ["ticket_id"],
     {"sla_performance": ["within_sla", "slightly_breached", "severely_breached"]}),
    ("fct_agent_performance", "perf", ["performance_key"], ["performance_key", "agent_id"], {}),
    ("fct_customer_health", "health", ["customer_id"], ["customer_id"],
     {"health_tier": ["at_risk", "needs_attention", "no_contact", "healthy"]}),
]

_STAGED_ALL = f"with {_STAGED}, stg_ticket_comments as ({STG_TICKET_COMMENTS_SQL})"

SOURCE_CHECKS_SQL = _checks_sql("", SOURCE_CHECKS_SPECS)
STAGING_CHECKS_SQL = _checks_sql(_STAGED_ALL, STAGING_CHECKS_SPECS)

DUPLICATE_TICKET_IDS_SQL = """
select ticket_id, cast(sum(copies) as bigint) as rows, cast(count(*) as bigint) as versions
from (select ticket_id, customer_id, agent_id, subject, category, priority, status, channel, created_at,
             first_response_at, resolved_at, first_response_hours, resolution_hours, sla_target_hours,
             sla_breached, is_escalated, csat_score, satisfaction_rating, count(*) as copies
      from tickets
      group by all) v
where ticket_id is not null
group by ticket_id
having sum(copies) > 1
"""


def _invalid(table: str, col: str, values: list[str]) -> str:
    lst = ", ".join(f"'{v}'" for v in values)
    return (f"select '{table}' as table_name, '{col}' as column_name, cast({col} as varchar) as value, "
            f"cast(count(*) as bigint) as rows from {table} where {col} is not null and {col} not in ({lst}) "
            f"group by {col}")


INVALID_ENUM_VALUES_SQL = _STAGED_ALL + "\n" + "\nunion all\n".join(
    _invalid(t, c, v) for t, _, _, _, acc in STAGING_CHECKS_SPECS for c, v in acc.items()
)

_COUNTED = ["stg_agents", "stg_agent_team_history", "stg_customers", "stg_tickets", "stg_ticket_comments",
            "dim_agents", "fct_tickets", "perf", "health"]
_COUNT_NAMES = {"perf": "fct_agent_performance", "health": "fct_customer_health"}

BUILD_SUPPORT_MARTS_SQL = (
    f"with {_MARTS}, stg_ticket_comments as ({STG_TICKET_COMMENTS_SQL}), perf as ({_PERF_BODY}), "
    f"{_health_parts(False)[0]}, health as ({_health_parts(False)[1]})\n"
    + "\nunion all\n".join(
        f"select '{_COUNT_NAMES.get(t, t)}' as table_name, cast(count(*) as bigint) as row_count from {t}"
        for t in _COUNTED
    )
)


ORACLES = {
    "stg_agents": STG_AGENTS_SQL,
    "stg_agent_team_history": STG_AGENT_TEAM_HISTORY_SQL,
    "stg_customers": STG_CUSTOMERS_SQL,
    "stg_tickets": STG_TICKETS_SQL,
    "stg_ticket_comments": STG_TICKET_COMMENTS_SQL,
    "sla_targets": SLA_TARGETS_SQL,
    "ticket_durations": TICKET_DURATIONS_SQL,
    "sla_breach_flag": SLA_BREACH_FLAG_SQL,
    "sla_flag_audit": SLA_FLAG_AUDIT_SQL,
    "scd2_periods": SCD2_PERIODS_SQL,
    "dim_agents": DIM_AGENTS_SQL,
    "fct_tickets": FCT_TICKETS_SQL,
    "fct_agent_performance": FCT_AGENT_PERFORMANCE_SQL,
    "fct_customer_health": FCT_CUSTOMER_HEALTH_SQL,
    "fct_customer_health_corrected": FCT_CUSTOMER_HEALTH_CORRECTED_SQL,
    "tickets_team_as_of": TICKETS_TEAM_AS_OF_SQL,
    "sla_overview": SLA_OVERVIEW_SQL,
    "sla_by_priority": SLA_BY_PRIORITY_SQL,
    "sla_by_team_channel": SLA_BY_TEAM_CHANNEL_SQL,
    "sla_team_channel_pivot": SLA_TEAM_CHANNEL_PIVOT_SQL,
    "sla_team_average": SLA_TEAM_AVERAGE_SQL,
    "csat_histogram": CSAT_HISTOGRAM_SQL,
    "csat_by_priority_breach": CSAT_BY_PRIORITY_BREACH_SQL,
    "sla_monthly_trend": SLA_MONTHLY_TREND_SQL,
    "agent_summary": AGENT_SUMMARY_SQL,
    "top_agents": TOP_AGENTS_SQL,
    "level_performance": LEVEL_PERFORMANCE_SQL,
    "team_performance": TEAM_PERFORMANCE_SQL,
    "agent_quadrants": AGENT_QUADRANTS_SQL,
    "weekly_team_trend": WEEKLY_TEAM_TREND_SQL,
    "weekly_team_csat_pivot": WEEKLY_TEAM_CSAT_PIVOT_SQL,
    "weekly_team_breach_pivot": WEEKLY_TEAM_BREACH_PIVOT_SQL,
    "key_findings": KEY_FINDINGS_SQL,
    "level_gap": LEVEL_GAP_SQL,
    "source_checks": SOURCE_CHECKS_SQL,
    "staging_checks": STAGING_CHECKS_SQL,
    "duplicate_ticket_ids": DUPLICATE_TICKET_IDS_SQL,
    "invalid_enum_values": INVALID_ENUM_VALUES_SQL,
    "build_support_marts": BUILD_SUPPORT_MARTS_SQL,
    "stream_sla_by_priority": SLA_BY_PRIORITY_SQL,
    "stream_agent_weekly_performance": FCT_AGENT_PERFORMANCE_SQL,
    "ingest_ticket_comments": STG_TICKET_COMMENTS_SQL,
}
