"""Prepare labelled feature vectors for iterative model training."""

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from txnrisk.schema import DataError
from txnrisk.sources.scratch import checkpoint

# Each iteration launches one task per partition, so use few partitions for small inputs and cap their size for large ones.
MIN_PARTITION_ROWS = 20_000
MAX_PARTITION_ROWS = 500_000
DEFAULT_PARTITIONS = 64

# Tree training uses a multiple of this partition count, which divides evenly among 2, 3, 4 or 6 executors.
TREE_PARTITIONS = 12


def class_counts(train_df: DataFrame) -> tuple[int, int]:
    """Return the legitimate and fraudulent row counts. Raises ``DataError`` if either class is missing."""
    counts = train_df.select(
        *(F.count_if(F.col("is_fraud") == label) for label in (0, 1))
    ).first()
    if not all(counts):
        raise DataError(
            f"training needs both classes, got {counts[0]} legitimate rows and {counts[1]} frauds"
        )
    return tuple(counts)


def fraud_weight(n_legitimate: int, n_fraud: int) -> Column:
    """Return a class-balancing sample weight: ``n_legitimate / n_fraud`` for fraud rows, otherwise 1."""
    return F.when(F.col("is_fraud") == 1, n_legitimate / n_fraud).otherwise(1.0)


def get_num_partitions(n_rows: int) -> int:
    """Return the training partition count. Rows are sampled per partition, so this must not depend on the cluster."""
    return max(
        min(DEFAULT_PARTITIONS, math.ceil(n_rows / MIN_PARTITION_ROWS)),
        math.ceil(n_rows / MAX_PARTITION_ROWS),
    )


def get_num_tree_partitions(n_rows: int) -> int:
    """Like ``get_num_partitions``, but for trees: minimize the partition count while keeping partition size bounded."""
    required_partitions = TREE_PARTITIONS * math.ceil(
        n_rows / MAX_PARTITION_ROWS / TREE_PARTITIONS
    )
    return min(math.ceil(n_rows / MIN_PARTITION_ROWS), required_partitions)


def prepare_training_examples(
    vectors: DataFrame, weight: Column, n_partitions: int
) -> DataFrame:
    """Checkpoint ``is_fraud``, ``weight`` and ``features`` in a layout determined only by the ids and ``n_partitions``.

    This makes seeded row sampling independent of input order, and lets a partition be recovered
    unchanged after executor loss.
    """
    return checkpoint(_repartition_examples(vectors, weight, n_partitions))


def prepare_examples_with_digest(
    vectors: DataFrame, weight: Column, n_partitions: int
) -> tuple[DataFrame, str]:
    """Like ``prepare_training_examples``, but also return a content digest computed during the checkpoint write."""
    examples = _repartition_examples(vectors, weight, n_partitions)
    observation = Observation()
    checksum = F.sum(F.xxhash64(*examples.columns).cast("decimal(38, 0)")).cast(
        "string"
    )
    examples = checkpoint(
        examples.observe(
            observation, F.count(F.lit(1)).alias("n_rows"), checksum.alias("hashes")
        )
    )
    return examples, "{n_rows}:{hashes}".format_map(observation.get)


def _repartition_examples(
    vectors: DataFrame, weight: Column, n_partitions: int
) -> DataFrame:
    examples = vectors.select(
        "transaction_id", "is_fraud", weight.alias("weight"), "features"
    )
    return examples.repartition(n_partitions, "transaction_id").sortWithinPartitions(
        "transaction_id"
    )
