"""Merkle tree over a corpus, with a root digest covering all rows and a short inclusion proof for each row.

The tree is stored in aligned blocks. Each level of a block is a single string of concatenated hex digests, so a
parent is the hash of a fixed-width substring and a node's siblings are the adjacent substrings. The block roots of
one tier are the input nodes of the next. Proofs are propagated top-down at block level and only expanded to
individual leaves after the last shuffle. Only built-in Spark SQL functions are used.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.columns import quoted
from txnrisk.functions.literals import records_to_df
from txnrisk.operators.ordered import with_running_aggregates
from txnrisk.operators.skew import lookup_join
from txnrisk.sources import files
from txnrisk.sources.scratch import short_lived_staging, stage

DIGEST_HEX_LENGTH = 64

PATH_SCHEMA = (
    "tree string, block long, proof array<struct<left: string, right: string>>"
)
SUMMARY_SCHEMA = (
    "root string, n_tiers int, n_crown_tiers int, "
    "layout struct<columns: array<string>, key: string, section: string, fan_out: int, block_levels: int>"
)


@dataclass(frozen=True)
class ManifestLayout:
    """The columns a manifest hashes and the shape of its tree.

    Each value of ``section`` has its own subtree, with leaves sorted by ``key``. Every ``fan_out`` consecutive nodes
    (or fewer, in the last group) share a parent, up to a single subroot. The subroots, sorted by section with nulls
    first, form the top-level tree (``crown``) in the same way. A block spans ``block_levels`` levels, a setting
    that does not affect any digest.
    """

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    section: str = "lang"
    fan_out: int = 8
    block_levels: int = 2

    def __post_init__(self):
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError(
                f"a parent needs room for two children, and a block for a level: {self}"
            )

    @property
    def block_size(self) -> int:
        return self.fan_out**self.block_levels

    def leaf(self) -> Column:
        """Return the SHA-256 of a row's columns, each encoded as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
        values = (F.col(quoted(name)).cast("string") for name in self.columns)
        length_prefixed = (
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
            for value in values
        )
        return F.sha2(
            F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
        )

    def row_key(self) -> Column:
        """Wrap the key in a struct for null-safe joins and sorting."""
        key = F.col(quoted(self.key))
        return F.struct(key.isNotNull().alias("is_known"), key.alias("value")).alias(
            "key"
        )

    def plain_key(self) -> Column:
        """Extract the original key column from the ``row_key`` struct."""
        return F.col("key.value").alias(self.key)


class Manifest:
    """A manifest stored in a directory. ``root`` is the Merkle root, or None for an empty table."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._folder = spark, path
        self._summary = (
            spark.read.schema(SUMMARY_SCHEMA).parquet(f"{path}/summary").first()
        )
        self.root: str | None = self._summary.root
        self.layout = ManifestLayout(**self._summary.layout.asDict())

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return files.exists(spark, f"{path}/summary/_SUCCESS")

    @classmethod
    def write(
        cls, docs: DataFrame, path: str, layout: ManifestLayout = ManifestLayout()
    ) -> "Manifest":
        """Write the manifest of ``docs`` to a new directory. It can be opened only after the write completes.

        Every row becomes a leaf, including duplicates, and texts are hashed without truncation. Nulls and empty
        strings hash differently. Null keys sort first, ties are broken by digest, and extra columns are ignored.
        """
        section = F.coalesce(
            F.concat(F.lit("="), F.col(quoted(layout.section)).cast("string")),
            F.lit(""),
        )
        with short_lived_staging():
            digests = stage(
                docs.select(
                    section.alias("tree"),
                    layout.row_key(),
                    layout.leaf().alias("digest"),
                )
            )
            leaves = _write_and_reload(
                _with_positions(digests, ["key", "digest"]), f"{path}/leaves"
            )
        n_tiers, tree_roots = _write_tiers(leaves, f"{path}/blocks", layout)
        sections = tree_roots.selectExpr("'' as tree", "tree as section", "digest")
        subroots = _write_and_reload(
            _with_positions(sections, ["section"]), f"{path}/subroots"
        )
        n_crown_tiers, root_node = _write_tiers(subroots, f"{path}/crown", layout)

        [root] = root_node.agg(F.max("digest")).first()
        summary = {
            "root": root,
            "n_tiers": n_tiers,
            "n_crown_tiers": n_crown_tiers,
            "layout": asdict(layout),
        }
        records_to_df(docs.sparkSession, [summary], SUMMARY_SCHEMA).write.parquet(
            f"{path}/summary"
        )
        return cls(docs.sparkSession, path)

    def proofs(self) -> DataFrame:
        """Return the key, ``leaf``, ``subroot``, ``root`` and ``proof`` of every leaf.

        A proof has one step per level, from the leaf upwards, holding the ``left`` and ``right`` sibling digests.
        """
        return self._proven(self._read("leaves"))

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return ``proofs`` with ``folded_root``, the root recomputed from the row in ``docs``, and a ``verified`` flag.

        A leaf whose key is missing from ``docs`` has a null ``folded_root`` and fails verification. For duplicate
        keys, a matching row is used if there is one, otherwise the smallest digest. See ``unlisted`` for extra rows.
        """
        digests = stage(
            docs.select(
                self.layout.row_key(), self.layout.leaf().alias("digest")
            ).distinct()
        )
        matched = lookup_join(
            self._read("leaves"),
            digests.selectExpr("*", "digest as same"),
            ["key", "digest"],
        )
        candidates = lookup_join(
            matched, digests.groupBy("key").agg(F.min("digest").alias("other")), ["key"]
        )
        proofs = self._proven(
            candidates.withColumn("offered", F.coalesce("same", "other")), "offered"
        )
        recomputed = proofs.withColumn(
            "folded_root", compute_root_from_proof("offered", "proof")
        ).drop("offered")
        return recomputed.selectExpr("*", "folded_root <=> root as verified")

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the keys of new or changed rows in ``docs``, whose digests are not in the manifest."""
        digests = docs.select(self.layout.row_key(), self.layout.leaf().alias("digest"))
        manifest_digests = self._read("leaves").select("digest").distinct()
        return lookup_join(
            stage(digests), manifest_digests, ["digest"], "left_anti"
        ).select(self.layout.plain_key())

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/{name}")

    def _proven(self, leaves: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return each leaf's key and ``passthrough_cols`` with its inclusion proof."""
        block_size = self.layout.block_size
        proofs = records_to_df(
            self._spark, [{"tree": "", "block": 0, "proof": []}], PATH_SCHEMA
        )
        for tier in reversed(range(self._summary.n_crown_tiers)):
            proofs = self._handed_down(proofs, f"crown/{tier}")
        subroots = self._read("subroots").join(
            proofs.selectExpr("block as position", "proof"), "position"
        )
        proofs = subroots.selectExpr(
            "section as tree", "0L as block", "digest as subroot", "proof"
        )
        for tier in reversed(range(1, self._summary.n_tiers)):
            proofs = self._handed_down(proofs, f"blocks/{tier}")

        requested_leaves = F.collect_list(
            F.struct(
                F.expr(f"int(position % {block_size}) as slot"),
                "key",
                *passthrough_cols,
            )
        ).alias("asked")
        leaves_by_block = leaves.groupBy(
            "tree", F.expr(f"position div {block_size} as block")
        ).agg(requested_leaves)
        blocks = (
            self._read("blocks/0")
            .join(leaves_by_block, ["tree", "block"])
            .join(proofs, ["tree", "block"])
        )
        return blocks.select("*", F.inline("asked")).select(
            self.layout.plain_key(),
            *passthrough_cols,
            F.expr(
                f"substring(level0, slot * {DIGEST_HEX_LENGTH} + 1, {DIGEST_HEX_LENGTH}) as leaf"
            ),
            "subroot",
            F.lit(self.root).cast("string").alias("root"),
            _extend_proof(self.layout).alias("proof"),
        )

    def _handed_down(self, proofs: DataFrame, tier_path: str) -> DataFrame:
        """Propagate proofs from a tier's blocks to their nodes, which are the blocks of the tier below."""
        slots = F.expr(
            f"explode(sequence(0, int(length(level0) / {DIGEST_HEX_LENGTH}) - 1))"
        )
        nodes = (
            self._read(tier_path)
            .join(proofs, ["tree", "block"])
            .withColumn("slot", slots)
        )
        child_cols = {
            "block": F.expr(f"block * {self.layout.block_size} + slot"),
            "proof": _extend_proof(self.layout),
        }
        # Hint a sort-merge join: the optimizer cannot estimate the exploded row count and might broadcast the result.
        return nodes.withColumns(child_cols).select(proofs.columns).hint("merge")


def compute_root_from_proof(leaf_col: str, proof_col: str) -> Column:
    """Recompute the Merkle root from a leaf digest and its proof."""
    return F.aggregate(
        proof_col,
        F.col(leaf_col),
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def proof_digest(proof_col: str = "proof") -> Column:
    """Return the SHA-256 of all sibling digests in a proof, concatenated by level and then left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof_col, lambda step: F.concat(step["left"], step["right"])),
            "",
        ),
        256,
    )


def _with_positions(nodes: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add a zero-based ``position`` and the count ``n_nodes`` per ``tree``, numbering each range partition separately."""
    partitioned = nodes.repartitionByRange("tree", *order_cols).sortWithinPartitions(
        "tree", *order_cols
    )
    indexed = stage(
        partitioned.selectExpr(
            "*",
            "spark_partition_id() as range_no",
            "monotonically_increasing_id() as place",
        )
    )
    partition_stats = indexed.groupBy("tree", "range_no").agg(
        F.count("*").alias("n"), F.min("place").alias("first")
    )
    offsets = with_running_aggregates(
        partition_stats,
        ["tree"],
        ["range_no"],
        sums={"start": "n"},
        totals={"n_nodes": "n"},
        inclusive=False,
    )
    with_offsets = indexed.join(stage(offsets), ["tree", "range_no"])
    return with_offsets.selectExpr(
        *nodes.columns, "start + place - first as position", "n_nodes"
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_tiers(
    nodes: DataFrame, path: str, layout: ManifestLayout
) -> tuple[int, DataFrame]:
    """Write tiers of blocks until each tree is reduced to its root. Return the tier count and the roots."""
    [max_nodes] = nodes.selectExpr("coalesce(max(n_nodes), 0)").first()
    n_tiers, block_size = 0, layout.block_size
    while n_tiers == 0 or block_size**n_tiers < max_nodes:
        blocks = _write_and_reload(_build_blocks(nodes, layout), f"{path}/{n_tiers}")
        n_blocks = f"(n_nodes + {block_size - 1}) div {block_size} as n_nodes"
        nodes = blocks.selectExpr(
            "tree",
            "block as position",
            n_blocks,
            f"level{layout.block_levels} as digest",
        )
        n_tiers += 1
    return n_tiers, nodes


def _build_blocks(nodes: DataFrame, layout: ManifestLayout) -> DataFrame:
    """Build one row per block, with its nodes in ``level0`` and the levels above. A tree's root is not rehashed."""
    level0 = F.expr(
        "array_join(sort_array(collect_list(struct(position, digest))).digest, '') as level0"
    )
    blocks = nodes.groupBy(
        "tree", "n_nodes", F.expr(f"position div {layout.block_size} as block")
    ).agg(level0)
    width = layout.fan_out * DIGEST_HEX_LENGTH
    for level in range(layout.block_levels):
        child_col = f"level{level}"
        parents = f"transform(sequence(1, length({child_col}), {width}), at -> sha2(substring({child_col}, at, {width}), 256))"
        parent_level = f"if(n_nodes > {layout.fan_out**level}, array_join({parents}, ''), {child_col})"
        blocks = blocks.withColumn(f"level{level + 1}", F.expr(parent_level))
    return blocks


def _extend_proof(layout: ManifestLayout) -> Column:
    """Extend a block's ``proof`` by prepending the steps from the node in ``slot`` up to the block root."""
    steps, is_hashed, fan_out = [], [], layout.fan_out
    for level in range(layout.block_levels):
        node = f"int(slot div {fan_out**level})"
        n_left = f"({node} % {fan_out})"
        left = f"substring(level{level}, ({node} - {n_left}) * {DIGEST_HEX_LENGTH} + 1, {n_left} * {DIGEST_HEX_LENGTH})"
        right = f"substring(level{level}, ({node} + 1) * {DIGEST_HEX_LENGTH} + 1, ({fan_out - 1} - {n_left}) * {DIGEST_HEX_LENGTH})"
        steps.append(f"named_struct('left', {left}, 'right', {right})")
        is_hashed.append(f"int(n_nodes > {fan_out**level})")
    return F.expr(
        f"concat(slice(array({', '.join(steps)}), 1, {' + '.join(is_hashed)}), proof)"
    )
