"""Blocking for set similarity joins: partition sets into neighbourhoods so that similar sets always share one.

If two sets differ in at most ``d`` tokens and their tokens are hashed into more than ``d`` buckets, at most ``d``
bucket signatures differ. With signatures ordered by ascending frequency, the first ``d + 1`` of each set must
therefore overlap (prefix filtering). Neighbourhoods are the connected components of these overlaps. No candidate
pairs are generated here, and a widely quoted passage links documents only if they contain little else.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.batches import lengths_to_offsets, positions_within_runs
from txnrisk.llm.components import smallest_reachable
from txnrisk.llm.shingle_sets import ShingleSets, splitmix64
from txnrisk.operators.skew import lookup_join
from txnrisk.sources.scratch import stage

GROUPINGS_TYPE = "array<struct<n_spare: long, contents: array<long>>>"

# Maximum set size in each size class.
CLASS_LIMITS = np.ceil(1.5 ** np.arange(53)).astype(np.int64)

# Buckets per allowed token difference. All sets in a size class are hashed into the same buckets.
GROUPS_PER_DIFFERENCE = 1.25


def groupings(sets: ShingleSets, min_similarity_pct: int) -> pa.ListArray:
    """Compute each hashed set's bucket signatures for every size class the smaller set of a similar pair can be in.

    ``contents`` holds one signature per bucket, of which ``n_spare`` can be dropped without missing a similar set.
    A set too small to be similar to anything but itself gets no signatures.
    """
    min_class, max_class = np.searchsorted(
        CLASS_LIMITS, [-(-sets.sizes * min_similarity_pct // 100), sets.sizes]
    )
    set_ids = np.repeat(np.arange(len(sets.sizes)), max_class - min_class + 1)
    size_limits = CLASS_LIMITS[
        min_class[set_ids] + positions_within_runs(max_class - min_class + 1)
    ]
    max_diffs = (
        np.minimum(sets.sizes[set_ids], size_limits)
        * (100 - min_similarity_pct)
        // min_similarity_pct
    )
    set_ids, size_limits, max_diffs = (
        values[max_diffs > 0] for values in (set_ids, size_limits, max_diffs)
    )
    n_buckets = (
        np.ceil(
            size_limits
            * (100 - min_similarity_pct)
            // min_similarity_pct
            * GROUPS_PER_DIFFERENCE
        ).astype(np.int64)
        + 1
    )

    sizes = sets.sizes[set_ids]
    bucket_offsets = lengths_to_offsets(n_buckets)
    tokens = sets.members[
        np.repeat(lengths_to_offsets(sets.sizes)[set_ids], sizes)
        + positions_within_runs(sizes)
    ]
    bucket_ids = (tokens % np.repeat(n_buckets, sizes).view(np.uint64)).view(np.int64)
    signatures = splitmix64(
        (
            (np.repeat(size_limits, n_buckets) << 32) + positions_within_runs(n_buckets)
        ).view(np.uint64)
    )
    np.add.at(signatures, np.repeat(bucket_offsets[:-1], sizes) + bucket_ids, tokens)

    fields = [
        n_buckets - max_diffs - 1,
        pa.ListArray.from_arrays(bucket_offsets, signatures.view(np.int64)),
    ]
    set_offsets = lengths_to_offsets(np.bincount(set_ids, minlength=len(sets.sizes)))
    return pa.ListArray.from_arrays(
        set_offsets, pa.StructArray.from_arrays(fields, ["n_spare", "contents"])
    )


def assign_neighbourhoods(sets: DataFrame) -> DataFrame:
    """Return (``node``, ``neighbourhood``) for the distinct ``sets`` (``node``, ``groupings``), omitting isolated nodes."""
    indexed = stage(
        sets.select("node", F.inline("groupings")).withColumn(
            "grouping", F.monotonically_increasing_id()
        )
    )
    signatures = indexed.select("grouping", F.explode("contents").alias("content"))
    shared_signatures = lookup_join(
        signatures,
        signatures.groupBy("content").count().filter("count > 1"),
        ["content"],
        "inner",
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("grouping").orderBy(F.desc("count"), "content")
    )
    ranked = shared_signatures.join(indexed.drop("contents"), "grouping").withColumn(
        "rank", frequency_rank
    )
    prefix_signatures = stage(ranked.filter("rank > n_spare").select("content", "node"))

    min_nodes = prefix_signatures.groupBy("content").agg(F.min("node").alias("host"))
    roots = smallest_reachable(
        lookup_join(prefix_signatures, min_nodes, ["content"])
        .selectExpr("node a", "host b")
        .distinct()
    )
    return roots.union(roots.select("root", "root").distinct()).toDF(
        "node", "neighbourhood"
    )
