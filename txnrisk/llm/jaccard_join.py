"""Exact Jaccard similarity self-join of documents on word shingles, using R-trees of count vectors.

High-dimensional bounding boxes overlap, so searching a single tree of the whole corpus would take nearly quadratic
time. Instead, shingle sets are deduplicated, grouped by ``assign_neighbourhoods``, and packed into tiles of bounded
size. Each task indexes a tile's sets in a ``CountTree``, queries it with each set, and verifies the candidate pairs
by exact comparison.

A neighbourhood too large for one tile is split into blocks, and every set queries every block. When only connected
components are needed, each block is first self-joined. This merges most near duplicates in an oversized
neighbourhood, so only the sets outside its largest component still need to be used as queries.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from txnrisk.llm.batches import map_texts, sanitize_text
from txnrisk.llm.components import smallest_reachable
from txnrisk.llm.count_tree import N_GROUPS, CountTree, count_vectors
from txnrisk.llm.neighbourhoods import GROUPINGS_TYPE, groupings, assign_neighbourhoods
from txnrisk.llm.shingle_sets import ShingleSets
from txnrisk.operators.skew import lookup_join
from txnrisk.sources.scratch import stage

# Approximate tile size, measured in shingles plus count vector coordinates.
TILE_WEIGHT = 250_000

EDGE_FIELDS = ("a", "b", "n_shared", "n_union")


@dataclass(frozen=True)
class SimilaritySettings:
    """Two documents match if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent."""

    shingle_words: int = 3
    min_percent: int = 90

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                f"need a shingle of a word or more, and a percentage from 1 to 100: {self}"
            )


class JaccardJoin:
    """A similarity self-join of ``docs`` (``doc_id``, ``text``); other columns are ignored.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle size forms a single
    shingle. Null or blank texts have no shingles and match nothing. Texts are never truncated. Rows with the same
    id are treated as duplicates and are all returned; rows with a null id are dropped. Empty input produces empty
    results. ``tile_weight`` bounds per-task memory and does not affect the results.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilaritySettings = SimilaritySettings(),
        tile_weight: int = TILE_WEIGHT,
    ):
        self._texts = docs.filter("doc_id is not null").select("doc_id", "text")
        self._similarity = similarity
        self._tile_weight = tile_weight
        self._partitions = int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``representative`` (minimum id with the same shingles)."""
        doc_digests = self._described.drop("groupings")
        representatives = (
            doc_digests.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("node"))
        )
        joined = lookup_join(doc_digests, representatives, ["digest"])
        return joined.selectExpr(
            "doc_id", "n_shingles", "coalesce(node, doc_id) as representative"
        )

    def links(self) -> DataFrame:
        """Return (``a``, ``b``, ``n_shared``, ``n_union``), with ``a < b``, per matching pair of representatives."""
        return self._search(
            self._tiles(_with_initial_labels(self._members)), spanning=False
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (minimum id in its connected component)."""
        block_roots = self._links_inside_blocks(self._members.filter("n_blocks > 1"))
        edges = self._search(
            self._tiles(_with_component_labels(self._members, block_roots)),
            spanning=True,
        )
        roots = smallest_reachable(edges.select("a", "b").union(block_roots)).toDF(
            "representative", "root"
        )
        joined = lookup_join(self.membership(), roots, ["representative"])
        return joined.selectExpr(
            "doc_id", "n_shingles", "coalesce(root, representative) as component_id"
        )

    @cached_property
    def _described(self) -> DataFrame:
        schema = f"n_shingles long, digest binary, groupings {GROUPINGS_TYPE}"
        summary = map_texts(
            "text",
            partial(_summarise_shingle_sets, similarity=self._similarity),
            schema,
        )
        return stage(
            self._texts.select("doc_id", summary.alias("set")).select("doc_id", "set.*")
        )

    @cached_property
    def _members(self) -> DataFrame:
        """(``node``, ``weight``, ``neighbourhood``, ``n_blocks``) for each representative that has neighbours."""
        distinct_sets = self._described.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("node"), F.any_value("groupings").alias("groupings")
        )
        weights = distinct_sets.groupBy("node").agg(
            (F.max("n_shingles") + N_GROUPS).alias("weight")
        )
        members = stage(assign_neighbourhoods(distinct_sets).join(weights, "node"))
        block_counts = members.groupBy("neighbourhood").agg(
            self._n_tiles("weight").alias("n_blocks")
        )
        return stage(lookup_join(members, block_counts, ["neighbourhood"]))

    @cached_property
    def _member_texts(self) -> DataFrame:
        texts = self._texts.select(F.col("doc_id").alias("node"), "text").join(
            self._members, "node", "left_semi"
        )
        return stage(
            texts.groupBy("node").agg(F.max(sanitize_text("text")).alias("text"))
        )

    def _n_tiles(self, weight_col: str) -> Column:
        return F.expr(f"ceil(sum({weight_col}) / {self._tile_weight})")

    def _links_inside_blocks(self, oversized: DataFrame) -> DataFrame:
        """Return (``node``, ``root``) from intra-block edges. Neighbourhoods are split two ways so blocks overlap."""
        if oversized.isEmpty():
            return oversized.selectExpr("node", "node as root")
        replicated = _with_initial_labels(oversized).selectExpr(
            "*", "explode(array(0, 1)) as cut", "true as is_indexed", "true as asks"
        )
        tiles = replicated.withColumn(
            "tile",
            F.expr("xxhash64(neighbourhood, cut, pmod(xxhash64(node, cut), n_blocks))"),
        )
        return smallest_reachable(self._search(tiles, spanning=True))

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Assign tiles so that each query set (``is_sought``) is paired with each neighbour in exactly one tile."""
        [single_block_weight] = (
            members.filter("n_blocks = 1")
            .selectExpr("coalesce(sum(weight), 1)")
            .first()
        )
        n_shared_tiles = max(
            math.ceil(single_block_weight / self._tile_weight), self._partitions
        )
        shared_tile_expr = f"pmod(xxhash64(neighbourhood), {n_shared_tiles})"
        packed = members.filter("n_blocks = 1").selectExpr(
            "*", f"{shared_tile_expr} tile", "true is_indexed", "true asks"
        )

        oversized = members.filter("n_blocks > 1")
        query_part_counts = (
            oversized.filter("is_sought")
            .groupBy("neighbourhood")
            .agg(self._n_tiles("weight").alias("n_parts"))
        )
        tile_template = "xxhash64(neighbourhood, {}, {}) as tile"
        index_expr = f"struct({tile_template.format('pmod(xxhash64(node), n_blocks)', 'i')}, true is_indexed, false asks)"
        query_expr = f"struct({tile_template.format('i', 'pmod(xxhash64(node), n_parts)')}, false is_indexed, true asks)"
        assignments_expr = (
            f"concat(transform(sequence(0L, n_parts - 1), i -> {index_expr}), "
            f"if(is_sought, transform(sequence(0L, n_blocks - 1), i -> {query_expr}), array()))"
        )
        replicated = lookup_join(
            oversized, query_part_counts, ["neighbourhood"], "inner"
        ).selectExpr("*", f"inline({assignments_expr})")
        return packed.unionByName(replicated.drop("n_parts"))

    def _search(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        tile_texts = tiles.select(
            "tile", "node", "label", "is_sought", "is_indexed", "asks"
        ).join(self._member_texts, "node")
        similarity = self._similarity
        # Tiles are compute-heavy relative to their size, so repartition explicitly to prevent size-based coalescing.
        return (
            tile_texts.repartition(self._partitions, "tile")
            .groupBy("tile")
            .applyInArrow(
                lambda tile: _find_tile_edges(tile, similarity, spanning),
                " long, ".join(EDGE_FIELDS) + " long",
            )
        )


def _with_initial_labels(members: DataFrame) -> DataFrame:
    return members.selectExpr("*", "node as label", "true as is_sought")


def _with_component_labels(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the component ``label`` and ``is_sought``, which is false in an oversized neighbourhood's largest component."""
    labelled = members.join(roots, "node", "left").selectExpr(
        *members.columns, "coalesce(root, node) as label"
    )
    component_sizes = (
        labelled.filter("n_blocks > 1").groupBy("neighbourhood", "label").count()
    )
    largest = component_sizes.groupBy("neighbourhood").agg(
        F.expr("max(struct(count, label)).label as largest")
    )
    joined = lookup_join(labelled, largest, ["neighbourhood"])
    return stage(
        joined.selectExpr(
            *labelled.columns, "label is distinct from largest as is_sought"
        )
    )


def _summarise_shingle_sets(
    texts: pa.Array, similarity: SimilaritySettings
) -> pa.StructArray:
    shingle_sets = ShingleSets.hashed(texts, similarity.shingle_words)
    digests = pa.array(
        [xxh3_128_digest(shingles) for shingles in shingle_sets.split()], pa.binary()
    )
    fields = [
        shingle_sets.sizes,
        digests,
        groupings(shingle_sets, similarity.min_percent),
    ]
    return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "groupings"])


def _find_tile_edges(
    tile: pa.Table, similarity: SimilaritySettings, spanning: bool
) -> pa.Table:
    """Find the edges between a tile's query sets (``asks``) and its indexed sets.

    If both sets have ``is_sought``, the one with the smaller node id emits the edge. With ``spanning``, pairs
    already in the same component are skipped.
    """
    shingle_sets = ShingleSets.numbered(
        tile["text"].combine_chunks(), similarity.shingle_words
    )
    vectors = count_vectors(shingle_sets)
    shingles = shingle_sets.split()
    nodes = tile["node"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    indexed_rows = np.flatnonzero(tile["is_indexed"])
    tree = CountTree(vectors[indexed_rows], similarity.min_percent)
    indexed_nodes = nodes[indexed_rows]
    is_index_only = ~tile["is_sought"].to_numpy()[indexed_rows]

    edges = []
    in_query = np.zeros(shingle_sets.members.max(initial=0) + 1, bool)
    for query in np.flatnonzero(tile["asks"]).tolist():
        candidate_mask = (labels[indexed_rows] != labels[query]) & (
            is_index_only | (indexed_nodes > nodes[query])
        )
        if not candidate_mask.any():
            continue
        in_query[shingles[query]] = True
        for candidate in indexed_rows[
            tree.search(vectors[query], candidate_mask)
        ].tolist():
            if labels[candidate] == labels[query]:
                continue
            n_shared = np.count_nonzero(in_query[shingles[candidate]])
            n_union = len(shingles[query]) + len(shingles[candidate]) - n_shared
            if n_shared and 100 * n_shared >= similarity.min_percent * n_union:
                edges.append(
                    (*sorted((nodes[query], nodes[candidate])), n_shared, n_union)
                )
                if spanning:
                    labels[labels == labels[candidate]] = labels[query]
        in_query[shingles[query]] = False
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, len(EDGE_FIELDS)).T), EDGE_FIELDS
    )
