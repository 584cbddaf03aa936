"""DuckDB reference queries for the graph jobs. Ring detection uses naive reachability and only suits small data."""

from txnrisk.plans.common_sql import (
    EVENTS,
    DEDUPLICATED_MESSAGES,
    VALID_REQUESTS,
    time_cutoff,
    exact_sum,
    sharing_features_sql,
)


def ring_sizes(relation: str, order_by: str) -> str:
    """Build SQL for point-in-time ring sizes. Two nodes are connected once all edges of a path between them exist."""
    return f"""
with recursive steps as (
    select transaction_id, 'c' || card_id as card, 'd' || device_info as device,
        row_number() over (order by {order_by}) as step
    from {relation}
), links as (
    select unnest([card, device]) as a, unnest([device, card]) as b, step
    from (select card, device, min(step) as step from steps where device is not null group by all)
), reach(card, node, since) using key (card, node) as (
    select distinct card, card, 0::bigint from steps
    union all
    select reach.card, b, min(greatest(reach.since, step))
    from reach join links on a = reach.node
        left join recurring.reach known on known.card = reach.card and known.node = b
    where known.since is null or greatest(reach.since, step) < known.since
    group by all
), growth as (
    select card, since, sum(count(*)) over (partition by card order by since) as n_cards
    from reach where node like 'c%' group by card, since
)
select transaction_id, n_cards::bigint as ring_card_count
from steps asof join growth on steps.card = growth.card and step >= since"""


def _ring_ids(relation: str) -> str:
    """Build SQL that labels each card with the smallest card id in its connected component."""
    return f"""(
with recursive uses as (select distinct card_id, device_info from {relation}),
links as (
    select unnest(['c' || card_id, 'd' || device_info]) as a, unnest(['d' || device_info, 'c' || card_id]) as b
    from uses where device_info is not null
), labels(node, ring_id) using key (node) as (
    select distinct 'c' || card_id, card_id from uses
    union all
    select b, min(labels.ring_id)
    from labels join links on a = labels.node left join recurring.labels known on known.node = b
    where known.ring_id is null or labels.ring_id < known.ring_id
    group by b
)
select node[2:] as card_id, ring_id from labels where node like 'c%')"""


SHARING_FEATURES = f"select * from {sharing_features_sql()}"

RING_SIZES = ring_sizes(EVENTS, "transaction_dt, transaction_id")

GRAPH_FEATURES = (
    f"select * from {sharing_features_sql()} join ({RING_SIZES}) using (transaction_id)"
)

RING_EXPOSURE = f"""
select ring_id, count(distinct card_id) as n_cards, count(distinct device_info) as n_devices,
    count(*) as n_transactions, count(*) filter (is_fraud = 1) as n_fraud,
    {exact_sum("is_fraud * transaction_amt")} as fraud_amount
from {EVENTS} join {_ring_ids(EVENTS)} using (card_id)
group by ring_id having n_cards >= 2"""

_CARD_DEVICE_EDGES = f"(select card_id, device_info from {EVENTS} union select card_id, device_info from {DEDUPLICATED_MESSAGES})"

RING_MEMBERSHIP = f"""
select card_id, earlier.ring_id as old_ring_id, later.ring_id,
    count(*) over (partition by later.ring_id) as ring_card_count
from {_ring_ids(_CARD_DEVICE_EDGES)} later left join {_ring_ids(EVENTS)} earlier using (card_id)"""

_STORED_EVENTS = f"(select * from {EVENTS} where transaction_dt <= {time_cutoff(0.8)})"

SERVED_GRAPH_FEATURES = f"""
with stored as {_STORED_EVENTS}, rings as {_ring_ids(_STORED_EVENTS)}
select request_id, card_id,
    if(device_info is null, null, (select count(distinct card_id) from stored where device_info = r.device_info))
        as device_n_cards,
    if(device_info is null, null, (select count(*) from stored where device_info = r.device_info)) as device_n_txn,
    (select count(distinct device_info) from stored where card_id = r.card_id) as card_n_devices,
    if(addr1 is null, null, (select count(distinct card_id) from stored where addr1 = r.addr1)) as addr_n_cards,
    1 + (select count(*) from rings where card_id != r.card_id and ring_id in (
        select ring_id from stored join rings using (card_id) where card_id = r.card_id or device_info = r.device_info))
        as ring_card_count
from {VALID_REQUESTS} r"""
