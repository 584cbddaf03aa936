"""Test SimHash fingerprints, near-duplicate pairs and clusters against a brute-force all-pairs reference."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.builders import write_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_prose,
    table,
)
from txnrisk.llm import jobs
from txnrisk.llm.components import smallest_reachable
from txnrisk.llm.near_duplicates import find_close_pairs, drop_near_duplicates


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_clusters_match_brute_force(spark, tmp_path):
    words = generate_prose(1, 700).split()
    shifted_texts = [" ".join(words[shift : shift + 600]) for shift in range(0, 60, 2)]
    texts = [
        *EDGE_CASE_TEXTS,
        *shifted_texts,
        shifted_texts[0].upper(),
        generate_prose(2, 20_000),
        *[generate_prose(3, 40)] * 20,
    ]
    random.Random(0).shuffle(texts)
    fingerprints = list(map(fingerprint, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    expected = connected_components(range(len(texts)), edges)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 2
        for doc_id, root in expected.items()
    )

    rows = collect_sorted(
        jobs.near_duplicates(
            spark, write_tables(tmp_path, documents=documents(spark, texts))
        )
    )
    assert [tuple(row) for row in rows] == [
        (doc_id, f"{fingerprints[doc_id]:016x}", expected[doc_id])
        for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize(("max_distance", "cell_slice"), [(2, 128), (3, 4)])
def test_finds_each_close_pair_exactly_once(spark, max_distance, cell_slice):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    bit_flips = [
        rng.sample(bits, rng.randint(0, 4)) for bits in [range(64), range(54, 64)] * 200
    ]
    fingerprints = list(
        {rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )
    signed_rows = (
        (node, value - (value >> 63 << 64)) for node, value in enumerate(fingerprints)
    )
    actual = find_close_pairs(
        table(spark, signed_rows, "node long, fingerprint long"),
        max_distance,
        cell_slice,
    ).collect()
    pairs = combinations(range(len(fingerprints)), 2)
    expected = [
        [a, b]
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    assert sorted(map(sorted, actual)) == expected


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(-500, 500), 160)
    edges = [
        *zip(nodes[:60], nodes[1:60]),
        *((nodes[60], leaf) for leaf in nodes[61:150]),
        (nodes[150],) * 2,
    ]
    roots = dict(
        smallest_reachable(table(spark, edges + edges[:5], "a long, b long")).collect()
    )
    assert roots == {
        node: root
        for node, root in connected_components(nodes, edges).items()
        if node != root
    }


def test_hub_with_max_id_connects_all_neighbours(spark, tiny_slices):
    edges_df = table(spark, ((999, leaf) for leaf in range(200)), "a long, b long")
    assert dict(smallest_reachable(edges_df).collect()) == dict.fromkeys(
        [*range(1, 200), 999], 0
    )


def test_deduplicates_skewed_cluster_and_preserves_columns(spark, tiny_slices):
    rows = [
        *((doc_id, generate_prose(1, 30)) for doc_id in [5, 5, *range(6, 90)]),
        (1, generate_prose(2, 30)),
        (2, None),
        (3, ""),
    ]
    docs = table(spark, [*rows, (None, "no id")]).withColumns(
        {"component_id": F.lit("mine"), "row": F.lit(7)}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [
        (row.doc_id, row.component_id) for row in collect_sorted(deduplicated_df)
    ] == [(1, "mine"), (2, "mine"), (5, "mine")]


def test_keeps_smallest_row_on_tied_id_and_text_and_handles_empty_table(spark):
    docs = table(
        spark,
        [(1, "same", source) for source in "cab"],
        "doc_id long, text string, source string",
    )
    assert drop_near_duplicates(docs).collect() == [(1, "same", "a")]
    assert drop_near_duplicates(docs.limit(0)).isEmpty()
