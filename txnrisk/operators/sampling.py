"""Sampling and range splitting of the transaction history."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.literals import collection_literal
from txnrisk.operators.ordered import top_per_group
from txnrisk.operators.quantiles import RankIndex
from txnrisk.schema import TIME_ORDER


def earliest(transactions: DataFrame, n: int, time_index: RankIndex) -> DataFrame:
    """Return the first ``n`` transactions in time order, with a 1-based ``replay_position``.

    The cutoff timestamp is looked up in ``time_index`` so that the scan can skip later rows.
    """
    if time_index.n_rows > n > 0:
        [cutoff] = time_index.at_positions([n - 1])
        transactions = transactions.filter(F.col("transaction_dt") <= cutoff.value)
    return top_per_group(transactions, [], TIME_ORDER, n, "replay_position")


def seeded_sample(
    df: DataFrame, group_col: str, seeds: Mapping[str, int], size: int
) -> DataFrame:
    """Sample ``size`` transactions per group, uniformly without replacement, numbered by ``draw_no``.

    Selects the rows with the smallest seeded hash of their id, so the result is independent of input order
    and partitioning. Hashes are uniform, so only rows below a threshold need to be shuffled: a hash range
    expected to contain ``2 * size + 1000`` rows contains fewer than ``size`` with probability below e^-500.
    """
    counts = (
        df.filter(F.col(group_col).isin(list(seeds)))
        .groupBy(group_col)
        .count()
        .collect()
    )
    thresholds = {
        name: (2 * size + 1000) / n_rows * 2.0**64 - 2.0**63 for name, n_rows in counts
    }
    id_hash = F.xxhash64(
        collection_literal(seeds, "map<string, bigint>")[F.col(group_col)],
        "transaction_id",
    )
    candidates = df.withColumn("_ticket", id_hash).filter(
        id_hash
        <= collection_literal(thresholds, "map<string, double>")[F.col(group_col)]
    )
    return top_per_group(
        candidates, [group_col], ["_ticket", "transaction_id"], size, "draw_no"
    ).drop("_ticket")


def split_by_range(df: DataFrame, column: str, n_ranges: int) -> Iterator[DataFrame]:
    """Split ``df`` into at most ``n_ranges`` ascending ranges of ``column`` with roughly equal row counts."""
    if n_ranges > 1:
        [bounds] = df.agg(
            F.percentile_approx(column, [i / n_ranges for i in range(1, n_ranges)], 100)
        ).first()
        for bound in sorted(set(bounds or ())):
            yield df.filter(F.col(column) <= bound)
            df = df.filter(F.col(column) > bound)
    yield df
