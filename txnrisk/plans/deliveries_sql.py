"""DuckDB reference queries for the features that the ``deliveries`` jobs compute before scoring."""

from txnrisk.plans.common_sql import (
    CARD_ID,
    EVENTS,
    FEATURE_LIST,
    velocity_features_sql,
)
from txnrisk.plans.ingestion_sql import PARSED_LINES

_HISTORY_AND_DELIVERED = f"""(
    from {EVENTS}
    union all by name
    select *, {CARD_ID} as card_id from ({PARSED_LINES}) anti join card_transactions using (transaction_id)
    where transaction_id is not null and transaction_dt is not null and transaction_amt is not null
    qualify row_number() over (partition by transaction_id order by file_name, line_no) = 1)"""

DELIVERED_FEATURES = f"""
select transaction_id, file_name, line_no, card_id, {FEATURE_LIST}
from {velocity_features_sql(_HISTORY_AND_DELIVERED)} where file_name is not null"""
