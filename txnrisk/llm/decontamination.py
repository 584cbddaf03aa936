"""Detect benchmark contamination in documents using only built-in Spark functions.

1. Compute SimHash fingerprints over sliding word windows slightly shorter than an item, with a stride of one word
   for items and a quarter window for documents. A verbatim copy therefore shares a window with its item, and an
   edited copy has fingerprints within a small Hamming distance.
2. Split fingerprints into blocks for multi-index hashing (Norouzi, Punjani and Fleet, 2012). With ``radius // 2 + 1``
   blocks, two fingerprints within the radius have a block that differs in at most one bit. The index contains each
   block and all its single-bit flips, so an equi-join finds every such pair.
3. Verify candidates by weighted shingle containment, comparing the item with every passage around a hit that has
   the item's length plus a small margin.

Exact search replaces the first two steps with prefix filtering: a join on each item's highest-weighted shingles
(anchors), chosen so that the remaining shingles cannot reach the similarity threshold on their own. It is also used
for items that are too short for a window.

The corpus is scanned without a shuffle; only candidate passages are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.skew import lookup_join
from txnrisk.sources.scratch import stage

BITS = 64

# Window size in words -> stride in a document. Sizes are odd to avoid ties in the SimHash majority vote.
STRIDES = {7: 2, 11: 3, 15: 4, 23: 6, 31: 8, 47: 12, 63: 16}

# Words up to this length are hashed as bigrams. As unigrams they are so common that unrelated windows look similar.
SHORT_WORD = 3

# Extra words allowed on each side of a passage, since an edited copy may be longer than the item.
MARGIN = 2

# Exceeds the floating-point error in a cumulative weight share, so rounding never drops a required anchor.
SHARE_TOLERANCE = 1e-9

# Approximate rows (four numbers each) per index partition. Partitions are broadcast one at a time; each costs one scan.
MAX_BROADCAST_ROWS = 4_000_000

# Masks for the lowest bit of each nibble and each byte of a long.
NIBBLE_LOW_BITS = 0x1111111111111111
BYTE_LOW_BITS = 0x0101010101010101
SIGN_BIT = -(2**63)


@dataclass(frozen=True)
class MatchSettings:
    """Match criteria and search strategy for finding copies of benchmark items.

    Window search finds every verbatim copy, and edited copies with a fingerprint within ``radius`` bits. ``exact``
    search ignores the radius and has no false negatives, even for copies that are reordered or omit a long template.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11
    exact: bool = False

    def __post_init__(self):
        if not 0 <= self.radius < BITS // 2:
            raise ValueError(f"radius must be from 0 to {BITS // 2 - 1}")
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")

    @property
    def blocks(self) -> list[tuple[int, int]]:
        """The bit offset and width of each fingerprint block."""
        n_blocks = max(2, self.radius // 2 + 1)
        return [
            (start, stop - start)
            for start, stop in pairwise(
                BITS * i // n_blocks for i in range(n_blocks + 1)
            )
        ]


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchSettings = MatchSettings(),
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return (``doc_id``, ``item_id``, ``similarity``, ``first_word``) for each item found in a document.

    ``docs`` needs ``doc_id`` and ``text``, and ``benchmark`` needs ``item_id`` and ``text``; other columns are ignored.
    Words are case-insensitive runs of letters and digits. ``similarity`` is the fraction of the item's shingle weight
    contained in the best passage. Shingles are weighted by inverse item frequency, which downweights question templates.
    A passage is any span up to ``2 * MARGIN`` words longer than the item; ``MatchSettings`` controls which are found.
    ``first_word`` is the zero-based position of the best passage's first shared shingle; ties go to the earliest.

    An item shorter than a shingle must match in full. Null texts and texts without words never match, and duplicate
    rows have no effect. Items with identical words are deduplicated to the smallest ID. Null is treated as a valid ID.
    Texts are never truncated, and the result is empty if either input is empty.
    """
    items = stage(_weighted_items(benchmark, matching.shingle_words))
    use_anchors = F.lit(matching.exact) | _window_size().isNull()
    doc_words = docs.select("doc_id", _words().alias("words"))
    hit_dfs = chain(
        _find_window_hits(
            doc_words, items.filter(~use_anchors), matching, max_broadcast_rows
        ),
        _find_anchor_hits(
            doc_words, items.filter(use_anchors), matching, max_broadcast_rows
        ),
    )
    empty_df = doc_words.limit(0).selectExpr(
        "doc_id", "0L as item", "words as region", "0 as place"
    )
    # Run a separate job per index partition. A single plan would hold all the broadcasts in memory at once.
    candidates = reduce(
        DataFrame.union,
        (stage(_group_hits_into_regions(hits)) for hits in hit_dfs),
        empty_df,
    )

    pairs = lookup_join(candidates, items.drop("words", "size"), ["item"], "inner")
    matches = _score_passages(pairs, matching.shingle_words).filter(
        F.col("similarity") >= matching.min_similarity
    )
    first_word = F.expr("min_by(place, struct(-similarity, place)) as first_word")
    return matches.groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity"), first_word
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return (``doc_id``, ``contaminated``, ``n_items``, ``similarity``) per row; the last two are 0 for clean rows."""
    matches = find_benchmark_items(docs, benchmark, matching)
    match_stats = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    joined = docs.select("doc_id").join(
        match_stats.withColumnRenamed("doc_id", "hit"), F.expr("doc_id <=> hit"), "left"
    )
    doc_stats = joined.fillna(0, ["n_items", "similarity"])
    return doc_stats.selectExpr(
        "doc_id", "n_items > 0 as contaminated", "n_items", "similarity"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows of ``docs`` with no match from ``find_benchmark_items``, preserving all columns."""
    contaminated_ids = stage(
        find_benchmark_items(docs, benchmark, matching).select("doc_id").distinct()
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def window_fingerprint(hashes_col: str, max_size: int) -> Column:
    """Compute the SimHash (bitwise majority) of an array of at most ``max_size`` (up to 127) hashes.

    Bits are counted in parallel in the lanes of a long (SWAR): fifteen hashes at a time in four-bit lanes,
    which are then widened to bytes. Adding ``63 - size // 2`` sets bit 6 of exactly the bytes that hold
    a majority. Plain arithmetic supports Spark code generation, which a higher-order function would not.
    """
    # Keep this non-nullable, or Spark adds a null check to the join that duplicates the whole expression.
    bias = f"(63 - shiftright(coalesce(size({hashes_col}), 0), 1)) * {BYTE_LOW_BITS}L"
    bit_planes = []
    for bit in range(8):
        batch_votes = (
            _nibble_votes(hashes_col, positions, bit % 4)
            for positions in batched(range(max_size), 15)
        )
        votes = " + ".join(
            f"(shiftright({lanes}, {bit - bit % 4}) & {15 * BYTE_LOW_BITS}L)"
            for lanes in batch_votes
        )
        bit_planes.append(
            f"shiftleft(shiftright({votes} + {bias}, 6) & {BYTE_LOW_BITS}L, {bit})"
        )
    return F.expr(" | ".join(bit_planes))


def _nibble_votes(hashes_col: str, positions: tuple[int, ...], bit: int) -> str:
    """Build SQL that sums ``bit`` per nibble, flipping the sign bit during the sum to avoid overflow in the top lane."""
    first, *rest = (
        f"(shiftright(coalesce(get({hashes_col}, {i}), 0L), {bit}) & {NIBBLE_LOW_BITS}L)"
        for i in positions
    )
    return f"(({' + '.join([f'({first} ^ {SIGN_BIT}L)', *rest])}) ^ {SIGN_BIT}L)"


def _words() -> Column:
    return F.regexp_extract_all(
        F.upper(F.coalesce("text", F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _shingles(words_col: str, length: int) -> Column:
    """Build shingles of ``length`` words, or of ``n_words`` if the item is shorter."""
    word_exprs = ", ".join(
        f"if({offset} < n_words, get({words_col}, at + {offset}), null)"
        for offset in range(length)
    )
    last_start = f"greatest(size({words_col}) - least({length}, n_words), 0)"
    return F.expr(
        f"transform(sequence(0, {last_start}), at -> concat_ws(' ', {word_exprs}))"
    )


def _weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return (``item``, ``item_id``, ``words``, ``size``, ``n_words``, ``shingles``) per distinct word sequence."""
    items = (
        benchmark.groupBy(_words().alias("words"))
        .agg(F.min("item_id").alias("item_id"))
        .filter("size(words) > 0")
        .selectExpr(
            "xxhash64(words) as item",
            "item_id",
            "words",
            f"least(size(words), {shingle_words}) as size",
        )
        .withColumn("n_words", F.size("words"))
    )
    occurrences = items.select(
        "item", F.explode(_shingles("words", shingle_words)).alias("shingle")
    )
    occurrences = occurrences.groupBy("item", "shingle").count()
    inverse_freq = occurrences.groupBy("shingle").agg(
        (1 / F.count("*")).alias("rarity")
    )
    weighted = F.struct("shingle", (F.col("count") * F.col("rarity")).alias("weight"))
    shingles = (
        lookup_join(occurrences, inverse_freq, ["shingle"])
        .groupBy("item")
        .agg(F.sort_array(F.collect_list(weighted)))
    )
    return items.join(shingles.toDF("item", "shingles"), "item")


def _select_anchor_shingles(items: DataFrame, min_similarity: float) -> DataFrame:
    """Return the ``words`` of each item's top-weighted shingles; a passage with none cannot reach ``min_similarity``."""
    # Break weight ties in favour of longer shingles, since short words are more common.
    cumulative_weight = (
        "sum(weight) over (partition by item order by weight, length(shingle), shingle)"
    )
    return (
        items.selectExpr("item", "size", "n_words", "inline(shingles)")
        .withColumn(
            "share",
            F.expr(f"{cumulative_weight} / sum(weight) over (partition by item)"),
        )
        .filter(F.col("share") >= min_similarity - SHARE_TOLERANCE)
        .select("item", "size", "n_words", F.split("shingle", " ").alias("words"))
    )


def _find_anchor_hits(
    docs: DataFrame, items: DataFrame, matching: MatchSettings, max_rows: int
) -> Iterator[DataFrame]:
    """Yield the document shingles that match an item's anchor, as one DataFrame per index partition."""
    sizes = [size for (size,) in items.select("size").distinct().collect()]
    if not sizes:
        return
    anchors = _select_anchor_shingles(items, matching.min_similarity).selectExpr(
        "xxhash64(words) as key", "item", "n_words"
    )
    probes = (
        docs.withColumn("size", F.explode(F.lit(sizes)))
        .filter("size(words) >= size")
        .withColumn("start", F.expr("explode(sequence(0, size(words) - size))"))
        .withColumn("key", F.expr("xxhash64(slice(words, start + 1, size))"))
    )
    for partition in _broadcast_parts(anchors, max_rows):
        yield probes.join(partition, "key")


def _find_window_hits(
    docs: DataFrame, items: DataFrame, matching: MatchSettings, max_rows: int
) -> Iterator[DataFrame]:
    """Yield the document windows within the Hamming radius of an item window, as one DataFrame per index partition."""
    items = items.withColumn("size", _window_size())
    sizes = [size for (size,) in items.select("size").distinct().collect()]
    if not sizes:
        return
    size_strides = ", ".join(
        f"({size} as size, {STRIDES[size]} as stride)" for size in sorted(sizes)
    )
    windows = _with_window_fingerprints(
        _with_hashes(docs).selectExpr("*", f"inline(array({size_strides}))"), max(sizes)
    )
    probes = windows.withColumn(
        "key", F.expr(f"explode(array({', '.join(_block_keys(matching))}))")
    )
    for partition in _broadcast_parts(
        _build_index(items, max(sizes), matching), max_rows
    ):
        yield probes.join(partition, "key").filter(
            f"bit_count(fingerprint ^ item_fingerprint) <= {matching.radius}"
        )


def _broadcast_parts(index: DataFrame, max_rows: int) -> Iterator[DataFrame]:
    index = stage(index)
    n_partitions = math.ceil(index.count() / max_rows)
    return (
        F.broadcast(index.filter(F.pmod(F.xxhash64("*"), F.lit(n_partitions)) == i))
        for i in range(n_partitions)
    )


def _window_size() -> Column:
    """Return the largest window size guaranteed to fit in a copy of ``n_words`` at any offset, or null if none fits."""
    return F.coalesce(
        *(
            F.when(F.col("n_words") >= size + STRIDES[size], size)
            for size in reversed(STRIDES)
        )
    )


def _with_hashes(df: DataFrame) -> DataFrame:
    """Add SimHash input ``hashes``, one per word except the last, since the word after it may differ in a copy."""
    hash_lambda = (
        f"(word, next) -> xxhash64(word, if(length(word) <= {SHORT_WORD}, next, null))"
    )
    n_hashes = "greatest(size(words) - 1, 0)"
    hashes_expr = f"zip_with(slice(words, 1, {n_hashes}), slice(words, 2, {n_hashes}), {hash_lambda})"
    return df.withColumn("hashes", F.expr(hashes_expr))


def _with_window_fingerprints(df: DataFrame, max_size: int) -> DataFrame:
    """Explode ``hashes`` into sliding windows by ``size`` and ``stride``, adding ``start`` and ``fingerprint``."""
    return (
        df.filter("size(hashes) >= size")
        .withColumn(
            "start", F.expr("explode(sequence(0, size(hashes) - size, stride))")
        )
        .withColumn("window", F.expr("slice(hashes, start + 1, size)"))
        .withColumn("fingerprint", window_fingerprint("window", max_size))
    )


def _block_keys(matching: MatchSettings) -> list[str]:
    """Build SQL for each block's 64-bit join key: window size and block index in the high half, block bits in the low."""
    return [
        f"shiftleft(bigint(size * {BITS} + {block_index}), 32) | (shiftright(fingerprint, {start}) & {2**width - 1}L)"
        for block_index, (start, width) in enumerate(matching.blocks)
    ]


def _build_index(items: DataFrame, max_size: int, matching: MatchSettings) -> DataFrame:
    neighbour_keys = (
        f"transform(array({', '.join(f'{(1 << bit) >> 1}L' for bit in range(width + 1))}), flip -> ({key}) ^ flip)"
        for key, (_, width) in zip(_block_keys(matching), matching.blocks)
    )
    return _with_window_fingerprints(
        _with_hashes(items).withColumn("stride", F.lit(1)), max_size
    ).selectExpr(
        f"explode(concat({', '.join(neighbour_keys)})) as key",
        "fingerprint as item_fingerprint",
        "item",
        "n_words",
    )


def _group_hits_into_regions(hits: DataFrame) -> DataFrame:
    """Group hits (``size`` words from ``start``) into (``doc_id``, ``item``, ``region``) with the earliest ``place``.

    Documents are split into passage-length tiles. A region spans the tile containing a hit's midpoint and both adjacent
    tiles, so it covers every passage containing that word, and the hits of one copy deduplicate to one or two regions.
    """
    tile_size = f"(n_words + {2 * MARGIN})"
    midpoint = "(start + shiftright(size, 1))"
    tile_start = f"({midpoint} - {midpoint} % {tile_size})"
    hits_with_offset = hits.withColumn(
        "place", F.expr(f"greatest({tile_start} - {tile_size}, 0)")
    )
    region_expr = (
        f"slice(words, place + 1, {tile_start} + 2 * {tile_size} - place) as region"
    )
    regions = hits_with_offset.selectExpr("doc_id", "item", "place", region_expr)
    return regions.groupBy("doc_id", "item", "region").agg(
        F.min("place").alias("place")
    )


def _score_passages(regions: DataFrame, shingle_words: int) -> DataFrame:
    """Return (``doc_id``, ``item_id``, ``place``, ``similarity``) for each passage starting with a shingle of its item."""

    def sum_weights(indices: str) -> str:
        return f"aggregate({indices}, 0D, (total, number) -> total + shingles[number - 1].weight)"

    # Map each region shingle to its 1-based index in the item's shingles, or 0 if absent.
    indices_expr = "transform(found, shingle -> int(array_position(known, shingle)))"
    n_shingles = f"n_words + {2 * MARGIN} - least({shingle_words}, n_words) + 1"
    shared_weight = sum_weights(
        f"sort_array(array_distinct(array_remove(slice(numbers, at + 1, {n_shingles}), 0)))"
    )
    return (
        regions.withColumn("found", _shingles("region", shingle_words))
        # Generators force a single evaluation; a plain column could be inlined and recomputed for every shingle.
        .selectExpr("*", "explode(array(shingles.shingle)) as known")
        .selectExpr(
            "*",
            f"inline(array(({indices_expr} as numbers, {sum_weights('sequence(1, size(shingles))')} as whole)))",
        )
        .selectExpr("*", "posexplode(numbers) as (at, first_number)")
        .filter("first_number > 0")
        .selectExpr(
            "doc_id",
            "item_id",
            "place + at as place",
            f"round({shared_weight} / whole, 12) as similarity",
        )
    )
