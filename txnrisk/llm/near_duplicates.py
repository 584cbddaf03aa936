"""Near-duplicate detection using SimHash fingerprints and pivot-based filtering.

Each distinct fingerprint is mapped to its Hamming distances from a fixed set of reference fingerprints
(pivots). By the triangle inequality, the difference between two fingerprints' distances to any pivot is a
lower bound on the distance between them. A pair is pruned if its largest such difference exceeds the search
radius, and only the remaining candidates are compared bitwise.

Random pivots alone would still require an all-pairs comparison. Most pivots are therefore two bits from the
origin and grouped into families with disjoint bits. Flipping a bit changes the distances to all other
families' pivots by the same amount as the distance to the origin. Fingerprints ``r`` bits apart thus have
equal origin-relative distances in all but at most ``r`` families, so candidates are found with an equi-join
on bucket keys (``cell``) that each exclude ``r`` families.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from txnrisk.llm.batches import as_bytes, map_texts
from txnrisk.llm.components import smallest_reachable
from txnrisk.operators.skew import lookup_join
from txnrisk.sources.scratch import stage

BITS = 64
SHINGLE_SEED = 42

N_FAMILIES = 8
NEAR_PIVOTS = [0b11 << bit for bit in range(0, BITS, 2)]
FAR_PIVOTS = [xxh64_intdigest(b"pivot", seed) for seed in range(15)]
PIVOTS = np.array([0, *NEAR_PIVOTS, *FAR_PIVOTS], np.uint64).view(np.int64).tolist()

# Buckets with more fingerprints than this are salted to spread the join across tasks.
CELL_SLICE = 128


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return (``doc_id``, ``fingerprint``, ``component_id``) for each row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest ``doc_id`` in the connected component. Fingerprints are deduplicated before the search,
    so exact duplicates are never paired. Null texts and texts without words share fingerprint 0. Rows with the
    same id are assumed to be duplicates and are all returned; rows with a null id are dropped. Other columns are
    ignored. Texts are never truncated, and empty input gives empty output.
    """
    valid_docs = docs.filter("doc_id is not null")
    fingerprints = stage(
        valid_docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    nodes = stage(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    roots = smallest_reachable(find_close_pairs(nodes, max_distance))
    components = nodes.join(roots, "node", "left").selectExpr(
        "fingerprint", "coalesce(root, node) as component_id"
    )
    return lookup_join(fingerprints, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each of the ``near_duplicate_groups``, with all its columns.

    Ties on that id are broken by the smallest text, then by the smallest JSON representation of the row.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    id_stats = groups.groupBy("doc_id").agg(
        F.expr("any(doc_id = component_id) as is_first"), F.expr("count(*) as n_rows")
    )
    duplicate_ids = stage(id_stats.filter("n_rows > 1 or not is_first"))
    rows = docs.select("doc_id", F.struct("*").alias("row")).filter(
        "doc_id is not null"
    )
    deduplicated = rows.join(duplicate_ids, "doc_id", "left_anti")
    if not (tied_ids := duplicate_ids.filter("is_first")).isEmpty():
        min_row = F.expr("min_by(row, struct(row.text, to_json(row))) as row")
        deduplicated = deduplicated.union(
            lookup_join(rows, tied_ids, ["doc_id"], "left_semi")
            .groupBy("doc_id")
            .agg(min_row)
        )
    return deduplicated.select("row.*")


def simhash(text_col: str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash as a long. A bit is set if over half of the shingles' XXH64 hashes set it.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle counts as one shingle.
    """

    def compute_fingerprint(data: bytes) -> bytes:
        words = data.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(compute_fingerprint, as_bytes(texts))), "<i8")
        )

    return map_texts(text_col, fingerprint_batch, "long")


def find_close_pairs(
    nodes: DataFrame, max_distance: int, rows_per_salt: int = CELL_SLICE
) -> DataFrame:
    """Return each pair (``a``, ``b``) of nodes within Hamming distance ``max_distance`` exactly once.

    ``nodes`` (``fingerprint``, ``node``) must have one row per distinct fingerprint.
    """
    if not 0 <= max_distance < N_FAMILIES:
        raise ValueError(f"max_distance must be from 0 to {N_FAMILIES - 1}")
    layouts = list(combinations(range(N_FAMILIES), max_distance))
    bucketed = _assign_cells(_with_pivot_distances(nodes), layouts)
    shared_buckets = bucketed.groupBy("cell").count().filter("count > 1")
    candidates = lookup_join(bucketed, stage(shared_buckets), ["cell"], "inner")
    # Pivot distances depend only on the fingerprint, and recomputing them is cheaper than storing them per bucket.
    members = _with_pivot_distances(stage(candidates)).withColumn(
        "slices", F.ceil(F.col("count") / rows_per_salt)
    )

    left = members.withColumn(
        "slice", F.pmod(F.xxhash64("fingerprint"), F.col("slices"))
    ).alias("l")
    right = members.withColumn(
        "slice", F.expr("explode(sequence(0L, slices - 1))")
    ).alias("r")
    lower_bound = f"greatest({', '.join(f'abs(l.d{pivot} - r.d{pivot})' for pivot in range(len(PIVOTS)))})"
    diff_bits = "(l.fingerprint ^ r.fingerprint)"
    return (
        left.join(right, ["cell", "slice"])
        .filter("l.fingerprint < r.fingerprint")
        .filter(f"{lower_bound} <= {max_distance}")
        .filter(f"bit_count({diff_bits}) <= {max_distance}")
        .filter(f"l.layout = {_first_layout_without(diff_bits, layouts)}")
        .selectExpr("l.node as a", "r.node as b")
    )


def _with_pivot_distances(df: DataFrame) -> DataFrame:
    """Add the Hamming distance to each pivot: ``d0`` for the origin, ``d1`` for the next pivot, and so on."""
    distances = (
        f"tinyint(bit_count(fingerprint ^ {pivot}L)) as d{index}"
        for index, pivot in enumerate(PIVOTS)
    )
    return df.selectExpr("*", *distances)


def _assign_cells(
    pivot_distances: DataFrame, layouts: list[tuple[int, ...]]
) -> DataFrame:
    """Explode to one row per ``layout`` (a set of excluded families), hashing the other families into ``cell``."""
    family_hashes = (
        f"hash({', '.join(f'd{pivot} - d0' for pivot in pivots)}) as f{family}"
        for family, pivots in enumerate(
            np.split(np.arange(len(NEAR_PIVOTS)) + 1, N_FAMILIES)
        )
    )
    bucket_keys = (
        F.xxhash64(
            F.lit(layout_id),
            *(f"f{family}" for family in range(N_FAMILIES) if family not in excluded),
        )
        for layout_id, excluded in enumerate(layouts)
    )
    hashed = pivot_distances.selectExpr("fingerprint", "node", *family_hashes)
    return hashed.select(
        "fingerprint",
        "node",
        F.posexplode(F.array(*bucket_keys)).alias("layout", "cell"),
    )


def _first_layout_without(diff_bits: str, layouts: list[tuple[int, ...]]) -> str:
    """Build SQL for the first layout that excludes all ``diff_bits``, used to deduplicate pairs across layouts."""
    width = BITS // N_FAMILIES
    included_bits = (
        sum(
            (2**width - 1) << (family * width)
            for family in range(N_FAMILIES)
            if family not in excluded
        )
        for excluded in layouts
    )
    masks = np.fromiter(included_bits, np.uint64).view(np.int64)
    return f"case {' '.join(f'when {diff_bits} & {mask}L = 0 then {layout_id}' for layout_id, mask in enumerate(masks))} end"
