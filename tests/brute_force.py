"""Brute-force reference implementations used to verify the distributed operators."""

from math import fsum

from txnrisk.operators.velocity import WINDOWS


def time_order(event: dict) -> tuple:
    return event["transaction_dt"], event["transaction_id"]


def velocity(
    event: dict, history: list[dict], recent_events: list[dict] | None = None
) -> dict:
    """Compute the velocity features of ``event`` from ``history``, the prior events of all cards.

    If ``recent_events`` is given, the window aggregates use only those events.
    """
    card_history = [prior for prior in history if prior["card1"] == event["card1"]]
    event_time = event["transaction_dt"]
    mean_amount = (
        fsum(prior["transaction_amt"] for prior in card_history) / len(card_history)
        if card_history
        else None
    )
    features = {
        "card_txn_count_prior": len(card_history),
        "time_since_last_txn": (
            event_time - max(prior["transaction_dt"] for prior in card_history)
            if card_history
            else None
        ),
        "card_amt_mean_prior": mean_amount,
        "amt_vs_card_mean_ratio": (
            event["transaction_amt"] / mean_amount if mean_amount else None
        ),
    }
    for name, seconds in WINDOWS.items():
        window_amounts = [
            prior["transaction_amt"]
            for prior in (card_history if recent_events is None else recent_events)
            if event_time - seconds <= prior["transaction_dt"] < event_time
        ]
        features |= {
            f"card_txn_count_{name}": len(window_amounts),
            f"card_amt_sum_{name}": fsum(window_amounts),
        }
    for name, field in (("new_location", "addr1"), ("new_device", "device_info")):
        features[name] = (
            None
            if event[field] is None
            else int(all(prior[field] != event[field] for prior in card_history))
        )
    return features


def sharing_features(event: dict, history: list[dict]) -> dict:
    def get_matching_events(field):
        return [prior for prior in history if prior[field] == event[field]]

    has_device = event["device_info"] is not None
    return {
        "device_n_cards": (
            len({prior["card1"] for prior in get_matching_events("device_info")})
            if has_device
            else None
        ),
        "device_n_txn": len(get_matching_events("device_info")) if has_device else None,
        "card_n_devices": len(
            {prior["device_info"] for prior in get_matching_events("card1")} - {None}
        ),
        "addr_n_cards": (
            None
            if event["addr1"] is None
            else len({prior["card1"] for prior in get_matching_events("addr1")})
        ),
    }


def ring(card, events: list[dict]) -> set:
    edges = {
        (event["card1"], event["device_info"])
        for event in events
        if event["device_info"] is not None
    }
    cards, prev_size = {card}, 0
    while len(cards) > prev_size:
        prev_size = len(cards)
        devices = {device for card_id, device in edges if card_id in cards}
        cards |= {card_id for card_id, device in edges if device in devices}
    return cards


def average_precision(labels: list[int], scores: list[float]) -> float:
    pairs = list(zip(labels, scores))
    alerts_by_threshold = [
        [label for label, score in pairs if score >= threshold]
        for is_fraud, threshold in pairs
        if is_fraud
    ]
    return (
        fsum(sum(alerts) / len(alerts) for alerts in alerts_by_threshold)
        / len(alerts_by_threshold)
        if alerts_by_threshold
        else 0.0
    )


def roc_auc(labels: list[int], scores: list[float]) -> float:
    pos_scores, neg_scores = (
        [score for label, score in zip(labels, scores) if label == target]
        for target in (1, 0)
    )
    return fsum((a > b) + (a == b) / 2 for a in pos_scores for b in neg_scores) / (
        len(pos_scores) * len(neg_scores)
    )


def cost(labels, scores, amounts, threshold: float) -> float:
    rows = list(zip(labels, scores, amounts))
    false_negative_cost = fsum(
        amount for label, score, amount in rows if label and score < threshold
    )
    return false_negative_cost + 25 * sum(
        not label and score >= threshold for label, score, _ in rows
    )
