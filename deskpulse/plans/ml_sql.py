"""Reference SQL (DuckDB dialect) for the model-dataset jobs in ``deskpulse.plans.ml``.

Fitted models have no SQL statement of their results; these constants
cover the dataset, the split, the label mixes, the codes and the class
weights, which are exact.
"""

from __future__ import annotations

from deskpulse.plans.marts_sql import _MARTS

FIRST_CUSTOMER_COMMENT_SQL = """
select ticket_id, comment_id, body as first_comment, created_at
from (
    select ticket_id, comment_id, body, cast(created_at as timestamp) as created_at,
           row_number() over (partition by ticket_id
                              order by cast(created_at as timestamp), comment_id, body nulls first) as rn
    from ticket_comments
    where author_type = 'customer'
) c
where rn = 1
"""

_TRAINING_BODY = f"""
select f.ticket_id, f.category, f.priority, f.channel, f.is_escalated, f.sla_breached, f.csat_score, f.status,
       fc.first_comment
from fct_tickets f join ({FIRST_CUSTOMER_COMMENT_SQL}) fc on f.ticket_id = fc.ticket_id
where fc.first_comment is not null
"""

_WITH_TS = f"with {_MARTS}, ts as ({_TRAINING_BODY})"

TRAINING_SET_SQL = f"{_WITH_TS} select * from ts"


def _mix(col: str) -> str:
    return (f"{_WITH_TS} select {col}, cast(count(*) as bigint) as rows, "
            f"cast(count(*) as double) / (select count(*) from ts) as share from ts group by {col}")


CATEGORY_MIX_SQL = _mix("category")
ESCALATION_MIX_SQL = _mix("is_escalated")

_ORDER_REST = ", ".join(
    f"{c} asc nulls first"
    for c in ("category", "priority", "channel", "is_escalated", "sla_breached", "csat_score", "status",
              "first_comment")
)

_SPLIT_BODY = f"""
select *, case when row_number() over (partition by is_escalated order by md5('42:' || ticket_id), {_ORDER_REST})
                    <= round(0.2 * count(*) over (partition by is_escalated)) then 'test' else 'train' end as split
from ts
"""

STRATIFIED_SPLIT_SQL = f"{_WITH_TS} {_SPLIT_BODY}"


def _codes(col: str) -> str:
    return (f"{col}_codes as (select v, cast(row_number() over (order by v) - 1 as bigint) as code "
            f"from (select distinct coalesce(cast({col} as varchar), 'None') as v from ts))")


ENCODE_LABELS_SQL = f"""
{_WITH_TS}, {_codes("priority")}, {_codes("channel")}, {_codes("category")}
select ts.ticket_id, p.code as priority_code, ch.code as channel_code, ca.code as category_code,
       cast(case when ts.sla_breached then 1 else 0 end as bigint) as sla_breached_code,
       cast(case when ts.is_escalated then 1 else 0 end as bigint) as label
from ts
join priority_codes p on coalesce(ts.priority, 'None') = p.v
join channel_codes ch on coalesce(ts.channel, 'None') = ch.v
join category_codes ca on coalesce(ts.category, 'None') = ca.v
"""

CLASS_WEIGHTS_SQL = f"""
{_WITH_TS}, sp as ({_SPLIT_BODY})
select cast(count(*) filter (where is_escalated) as bigint) as positives,
       cast(count(*) filter (where not is_escalated) as bigint) as negatives,
       cast(count(*) filter (where not is_escalated) as double)
           / nullif(count(*) filter (where is_escalated), 0) as pos_weight
from sp where split = 'train'
"""

ORACLES = {
    "first_customer_comment": FIRST_CUSTOMER_COMMENT_SQL,
    "stream_first_customer_comment": FIRST_CUSTOMER_COMMENT_SQL,
    "training_set": TRAINING_SET_SQL,
    "category_mix": CATEGORY_MIX_SQL,
    "escalation_mix": ESCALATION_MIX_SQL,
    "stratified_split": STRATIFIED_SPLIT_SQL,
    "encode_labels": ENCODE_LABELS_SQL,
    "class_weights": CLASS_WEIGHTS_SQL,
}
