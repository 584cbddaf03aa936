"""DuckDB reference queries for the evaluation jobs."""

from txnrisk.plans.common_sql import (
    CHAMPION,
    EVENTS,
    SCORED,
    time_cutoff,
    exact_sum,
    nan_to_null,
    sharing_features_sql,
    velocity_features_sql,
)
from txnrisk.plans.feedback_sql import labels_as_of

_VALIDATION = f"(select * from {SCORED} where transaction_dt > {time_cutoff(0.8)})"
_CALIBRATION = f"(select * from {SCORED} where transaction_dt > {time_cutoff(0.7)} and transaction_dt <= {time_cutoff(0.8)})"
_THRESHOLD = f"coalesce({nan_to_null('block_threshold')}, 0.08)"
_N_FRAUD = "count(*) filter (is_fraud = 1)"

# Aggregates over ``_with_ranks`` output: PR-AUC is the mean precision at the fraud rows,
# and ROC-AUC is the normalised Mann-Whitney U statistic.
_PR_AUC = "coalesce(avg(precision_here) filter (is_fraud = 1), 0)"
_ROC_AUC = f"(avg(mean_rank) filter (is_fraud = 1) - ({_N_FRAUD} + 1) / 2) / nullif(count(*) filter (is_fraud = 0), 0)"


def _with_ranks(relation: str, partition_by: str) -> str:
    return f"""(
        select *, avg(is_fraud) over (partition by {partition_by} order by score desc) as precision_here,
            (rank() over upwards + count(*) over upwards) / 2 as mean_rank
        from {relation} window upwards as (partition by {partition_by} order by score))"""


def _total_cost(threshold: str) -> str:
    missed_fraud_amount = exact_sum(
        f"if(is_fraud = 1 and score < {threshold}, transaction_amt, 0)"
    )
    return f"{missed_fraud_amount} + 25 * count(*) filter (is_fraud = 0 and score >= {threshold})"


def _sweep(relation: str) -> str:
    return f"""
select model_version, grid_no, threshold,
    {exact_sum("if(is_fraud = 1 and score < threshold, transaction_amt, 0)")} as missed_fraud_amount,
    count(*) filter (is_fraud = 0 and score >= threshold) as n_false_blocks,
    missed_fraud_amount + 25 * n_false_blocks as total_cost
from (select *, grid_no * 0.002::double as threshold from (select *, unnest(range(501))::int as grid_no from {relation}))
group by model_version, grid_no, threshold"""


PR_CURVE = f"""
select distinct model_version, score, count(*) over downwards as n_flagged, {_N_FRAUD} over downwards as n_caught,
    n_caught / n_flagged as precision_value,
    n_caught / greatest({_N_FRAUD} over (partition by model_version), 1) as recall_value
from {_VALIDATION} window downwards as (partition by model_version order by score desc)"""

SCORE_REPORT = f"""
select model_version, count(*) as n_rows, {_N_FRAUD} as n_fraud, avg(is_fraud) as base_rate, {_PR_AUC} as pr_auc,
    pr_auc / nullif(base_rate, 0) as lift_over_base, {_ROC_AUC} as roc_auc,
    avg((score - is_fraud) ^ 2) as brier_score,
    count(*) filter (score >= 0.999) as n_saturated, n_saturated / n_rows as saturated_share
from {_with_ranks(_VALIDATION, "model_version")} group by model_version"""

WHOLE_LOG_RANKING = f"""
select model_version, count(*) as n_rows, {_N_FRAUD} as n_fraud, {_PR_AUC} as pr_auc, {_ROC_AUC} as roc_auc
from {_with_ranks(SCORED, "model_version")} group by model_version"""

PRECISION_AT_K = f"""
select model_version, alert_budget, count(*) filter (place <= alert_budget) as n_alerts,
    count(*) filter (place <= alert_budget and is_fraud = 1) as n_caught,
    n_caught / n_alerts as precision_value, n_caught / greatest({_N_FRAUD}, 1) as recall_value
from (
    select *, row_number() over (partition by model_version order by score desc, transaction_id) as place,
        unnest([100, 500, 1000, 2000, 5000]) as alert_budget
    from {_VALIDATION})
group by model_version, alert_budget"""

RELIABILITY_TABLE = f"""
select model_version, bin_no, count(*) filter (bin = bin_no) as n_rows, n_rows / count(*) as row_share,
    avg(score) filter (bin = bin_no) as mean_score, avg(is_fraud) filter (bin = bin_no) as observed_rate
from (
    select *, len([i for i in range(1, 10) if i * 0.1::double <= score]) as bin, unnest(range(10))::int as bin_no
    from {_VALIDATION})
group by model_version, bin_no"""

COST_CURVE = _sweep(_VALIDATION)

BEST_THRESHOLD = f"""
select model_version, chosen.threshold, chosen.total_cost as cost_at_threshold, cost_block_none, cost_block_all,
    later.total_cost as validation_cost
from (
    select * from ({_sweep(_CALIBRATION)})
    qualify row_number() over (partition by model_version order by round(total_cost, 4), grid_no) = 1) chosen
join (
    select model_version, {_total_cost("1.01")} as cost_block_none, {_total_cost("0")} as cost_block_all
    from {_CALIBRATION} group by model_version) using (model_version)
left join ({COST_CURVE}) later using (model_version, grid_no)"""

OPERATING_POINT = f"""
select model_version, threshold, count(*) filter (blocked) as n_blocked, n_blocked / count(*) as block_rate,
    count(*) filter (blocked and is_fraud = 1) as tp, count(*) filter (blocked and is_fraud = 0) as fp,
    count(*) filter (not blocked and is_fraud = 1) as fn,
    tp / greatest(tp + fp, 1) as precision_value, tp / greatest(tp + fn, 1) as recall_value,
    coalesce(sum(is_fraud * transaction_amt) filter (blocked) / nullif(sum(is_fraud * transaction_amt), 0), 0)
        as fraud_amount_recall,
    {_total_cost("threshold")} as total_cost
from (
    select *, {_THRESHOLD} as threshold, score >= threshold as blocked
    from {_VALIDATION} left join model_versions using (model_version))
group by model_version, threshold"""

BLOCK_DECISIONS = f"""
select *, case when score >= threshold then 'block' when score < threshold then 'allow' end as decision
from (
    select distinct model_version, transaction_id, {nan_to_null("score")} as score, {_THRESHOLD} as threshold
    from model_scores left join model_versions using (model_version))"""

_SEGMENTED = f"""(
    select scored.*, coalesce(product_cd, '(none)') as product_cd, has_identity
    from {_VALIDATION} scored join {EVENTS} using (transaction_id))"""

SEGMENT_REPORT = f"""
select model_version, product_cd, has_identity, count(*) as n_rows, {_N_FRAUD} as n_fraud,
    {_PR_AUC} as pr_auc, {_ROC_AUC} as roc_auc, {_total_cost("0.08")} as total_cost
from {_with_ranks(_SEGMENTED, "model_version, product_cd, has_identity")} group by 1, 2, 3"""

# Max-min formula for isotonic regression: the fitted value at score x is the maximum over a <= x
# of the minimum over b >= x of the mean label in the score interval [a, b].
CALIBRATED_SCORES = f"""
with points as (
    select model_version, score, count(*) as n, sum(is_fraud) as frauds,
        sum(count(*)) over upwards as n_through, sum(sum(is_fraud)) over upwards as frauds_through
    from {_CALIBRATION} group by model_version, score
    window upwards as (partition by model_version order by score)
), runs as (
    select a.model_version, b.score,
        min((b.frauds_through - a.frauds_through + a.frauds) / (b.n_through - a.n_through + a.n))
            over (partition by a.model_version, a.score order by b.score desc) as least_mean
    from points a join points b on a.model_version = b.model_version and a.score <= b.score
), fitted as (select model_version, score as x, max(least_mean) as y from runs group by all)
select v.model_version, transaction_id, score,
    coalesce(low.y + (high.y - low.y) * (score - low.x) / (high.x - low.x), low.y, high.y) as calibrated_score
from {_VALIDATION} v
    asof left join fitted low on v.model_version = low.model_version and score >= low.x
    asof left join fitted high on v.model_version = high.model_version and score < high.x
where calibrated_score is not null"""

CHAMPION_CHALLENGER = f"""
with holdout as (select * from {SCORED} where transaction_dt >= {time_cutoff(0.8)}),
challengers as (select * from holdout where model_version is distinct from {CHAMPION}),
shared as (
    select challengers.*, champion.score as champion_score
    from challengers left join (select * from holdout where model_version = {CHAMPION}) champion using (transaction_id)
    where champion_score is not null or {CHAMPION} is null
), own as (
    select model_version, count(*) as n_rows, {_PR_AUC} as pr_auc from {_with_ranks("shared", "model_version")} group by 1
), defence as (
    select model_version, {_PR_AUC} as pr_auc
    from {_with_ranks("(select * replace (champion_score as score) from shared)", "model_version")} group by 1
)
select *, coalesce(challenger_pr_auc > champion_pr_auc + 1e-12, true) as promoted
from (
    select model_version, {CHAMPION} as champion_version, coalesce(n_rows, 0) as n_rows,
        coalesce(own.pr_auc, 0) as challenger_pr_auc,
        if({CHAMPION} is null, null, coalesce(defence.pr_auc, 0)) as champion_pr_auc
    from (select distinct model_version from challengers)
        left join own using (model_version) left join defence using (model_version))"""

_WEEKLY = f"""(
    select model_version, floor(transaction_dt / 604800)::bigint as week_no, score, labels.is_fraud
    from {SCORED} left join {labels_as_of("(select max(transaction_dt) from card_transactions)")} labels
        using (transaction_id))"""

WEEKLY_QUALITY = f"""
select model_version, week_no, count(*) as n_scored, count(is_fraud) as n_labelled, {_N_FRAUD} as n_fraud,
    if(n_labelled > 0, {_PR_AUC}, null) as pr_auc, avg((score - is_fraud) ^ 2) as brier_score
from {_with_ranks(_WEEKLY, "model_version, week_no")} group by model_version, week_no"""

ALERT_QUEUE = f"""
select day_no, alert_rank, transaction_id, score, alerts.transaction_amt, card_id, card_txn_count_24h, new_device,
    device_n_cards
from (
    select *, floor(transaction_dt / 86400)::bigint as day_no,
        (row_number() over (partition by day_no order by score desc, transaction_id))::int as alert_rank
    from {SCORED} where model_version = {CHAMPION} qualify alert_rank <= 100) alerts
join {velocity_features_sql()} using (transaction_id) join {sharing_features_sql()} using (transaction_id)"""
