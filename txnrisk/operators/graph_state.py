"""Card, device and address state used to compute graph features for new transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.rings import CARD_PREFIX, DEVICE_PREFIX, RingGrowth
from txnrisk.operators.sharing import ENTITY, entity_uses, pair_counts
from txnrisk.operators.skew import lookup_join, stage_if_large


def build_graph_state(transactions: DataFrame) -> DataFrame:
    """Build one fixed-size row for each device, each address and each card that has used a device.

    Each row holds the entity's degree and usage count. Cards and devices also get their ring and its card count.
    """
    transactions = stage_if_large(transactions)
    entity_counts = (
        pair_counts(transactions).groupBy(*ENTITY).agg(F.count("*"), F.sum("n_uses"))
    )
    nodes = RingGrowth(transactions.dropna(subset="device_info")).linked_nodes()
    rings = lookup_join(
        nodes, nodes.groupBy("ring").agg(F.sum("weight").alias("ring_cards")), ["ring"]
    )
    node_id = F.expr(
        f"decode(kind, 'card', '{CARD_PREFIX}', 'device', '{DEVICE_PREFIX}', kind) || entity"
    )
    node_counts = entity_counts.toDF(*ENTITY, "n_partners", "n_uses").withColumn(
        "node", node_id
    )
    return node_counts.join(rings, "node", "left").drop("node", "weight")


def lookup_graph_features(
    requests: DataFrame, state: DataFrame, request_key: str
) -> DataFrame:
    """Return ``card_id`` and the five graph features per request, treating each as the only new transaction."""

    def entity_value_sql(kind: str, value: str) -> str:
        return f"max(if(kind = '{kind}', {value}, null))"

    n_partners = "coalesce(n_partners, 0)"
    n_uses = "coalesce(n_uses, 0)"
    other_ring_cards = f"if({entity_value_sql('card', 'ring')} <=> {entity_value_sql('device', 'ring')}, 0, coalesce({entity_value_sql('device', 'ring_cards')}, 0))"
    return (
        lookup_join(entity_uses(requests, request_key, "card_id"), state, ENTITY)
        .groupBy(request_key, "card_id")
        .agg(
            F.expr(f"{entity_value_sql('device', n_partners)} as device_n_cards"),
            F.expr(f"{entity_value_sql('device', n_uses)} as device_n_txn"),
            F.expr(f"{entity_value_sql('card', n_partners)} as card_n_devices"),
            F.expr(f"{entity_value_sql('address', n_partners)} as addr_n_cards"),
            F.expr(
                f"coalesce({entity_value_sql('card', 'ring_cards')}, 1) + {other_ring_cards} as ring_card_count"
            ),
        )
    )
