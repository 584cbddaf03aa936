"""Test windowed and exact benchmark matching against a brute-force comparison of all passages and items."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_prose,
    table,
)
from txnrisk.llm import jobs
from txnrisk.llm.decontamination import (
    MatchSettings,
    find_benchmark_items,
    flag_contaminated,
    window_fingerprint,
)

BENCHMARK_SCHEMA = "item_id long, text string"
EXACT = MatchSettings(exact=True)

parametrize_search_modes = pytest.mark.parametrize(
    "matching", [MatchSettings(), EXACT], ids=["windows", "exact"]
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").upper())


def make_shingles(words: list[str]) -> list[tuple]:
    return [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]


def brute_force(
    texts: list, items: list[str], extra_words: int = 0
) -> dict[tuple[int, int], float]:
    item_count_by_shingle = Counter(
        shingle for item in items for shingle in set(make_shingles(words_of(item)))
    )
    matches = {}
    for doc_id, words in enumerate(map(words_of, texts)):
        doc_shingles = set(make_shingles(words))
        for item_id, item_words in enumerate(map(words_of, items)):
            weights = [
                (shingle, 1 / item_count_by_shingle[shingle])
                for shingle in make_shingles(item_words)
            ]
            if len(item_words) >= 5 and doc_shingles.isdisjoint(
                make_shingles(item_words)
            ):
                continue
            length = len(item_words) + extra_words
            passages = (
                set(make_shingles(words[max(start, 0) : start + length]))
                for start in range(-length, len(words))
            )
            max_weight = max(
                sum(weight for shingle, weight in weights if shingle in passage)
                for passage in passages
            )
            if (similarity := max_weight / sum(weight for _, weight in weights)) >= 0.8:
                matches[doc_id, item_id] = similarity
    return matches


def collect_matches(spark, texts, items, **options) -> dict:
    matches_df = find_benchmark_items(
        documents(spark, texts),
        table(spark, enumerate(items), BENCHMARK_SCHEMA),
        **options,
    )
    return {(row.doc_id, row.item_id): row for row in matches_df.collect()}


def test_fingerprint_is_bitwise_majority(spark):
    rng = random.Random(0)
    windows = [
        [rng.getrandbits(64) - 2**63 for _ in range(size)] for size in range(64)
    ] + [[-1] * 63, [-1] * 15]
    hashes_df = table(spark, enumerate(windows), "doc_id long, hashes array<long>")
    actual = [
        row.bits % 2**64
        for row in collect_sorted(
            hashes_df.withColumn("bits", window_fingerprint("hashes", 63))
        )
    ]
    assert actual == [
        sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in w) > len(w))
        for w in windows
    ]


@pytest.mark.parametrize("radius", range(32))
def test_blocks_guarantee_recall_within_hamming_radius(radius):
    blocks = MatchSettings(radius=radius).blocks
    assert [
        bit for start, width in blocks for bit in range(start, start + width)
    ] == list(range(64))
    assert 2 * len(blocks) > radius and max(width for _, width in blocks) <= 32


@parametrize_search_modes
def test_finds_verbatim_items_at_any_length_and_offset(spark, matching):
    items = [
        f"item{length} {generate_prose(length, length)}"
        for length in [*range(1, 82), 400]
    ]
    offsets = [i % 17 for i in range(len(items))]
    texts = [
        f"{generate_prose(900 + i, offsets[i])} {item.upper()} {generate_prose(i, i % 3)}"
        for i, item in enumerate(items)
    ]
    texts += [*EDGE_CASE_TEXTS, generate_prose(1_000, 50_000)]
    broadcast_batch_size = 500 if matching.exact else 60_000
    matches = collect_matches(
        spark,
        texts,
        [*items, None, "?!"],
        matching=matching,
        max_broadcast_rows=broadcast_batch_size,
    )
    assert {key: (row.similarity, row.first_word) for key, row in matches.items()} == {
        (i, i): (1, offset) for i, offset in enumerate(offsets)
    }


@parametrize_search_modes
def test_recall_and_similarity_of_edited_copies(spark, matching):
    rng = random.Random(1)
    template = "which one of the following statements about it is true"
    items = [
        f"{template} " * (seed % 2) + generate_prose(seed, rng.randint(25, 70))
        for seed in range(40)
    ]
    texts = [f"{template} {generate_prose(99, 80)}"]
    for seed in range(240):
        words = items[seed % 40].split()
        edit_idx = rng.randrange(len(words))
        variants = [
            [*words[:edit_idx], "changed", *words[edit_idx + 1 :]],
            words[3:],
            words[:-3],
            words[: len(words) // 2],
        ]
        texts.append(
            f"{generate_prose(1_000 + seed, seed % 23)} {' '.join(rng.choice(variants))} {generate_prose(2_000 + seed, 9)}"
        )
    expected = brute_force(texts, items)
    matches = collect_matches(spark, texts, items, matching=matching)
    assert len(expected) > 120 and matches.keys() == expected.keys()
    assert [row.similarity for row in matches.values()] == pytest.approx(
        [expected[key] for key in matches]
    )


def edited_copies(items: list[str]) -> list[str]:
    """Generate texts containing each item with 2-4 middle words replaced, inserted or deleted, or its halves swapped."""
    rng, texts = random.Random(2), []
    for words in map(str.split, items):
        for n_edits in (2, 3, 4):
            edit_idx = rng.randint(len(words) // 3, 2 * len(words) // 3 - n_edits)
            head = words[:edit_idx]
            tail = words[edit_idx:]
            new_words = generate_prose(rng.random(), n_edits).split()
            for variant in (
                head + new_words + tail[n_edits:],
                head + new_words + tail,
                head + tail[n_edits:],
                tail + head,
            ):
                texts.append(
                    f"{generate_prose(rng.random(), rng.randrange(100))} {' '.join(variant)} {generate_prose(rng.random(), 9)}"
                )
    return texts


def test_window_search_has_high_recall_on_edited_benchmark_items(spark, data_dir):
    items = sorted(
        {row.text for row in jobs.read_table(spark, data_dir, "benchmark").collect()}
    )
    texts = edited_copies(items)
    expected = brute_force(texts, items, extra_words=4)
    matches = collect_matches(spark, texts, items)
    assert {key: row.similarity for key, row in matches.items()} == pytest.approx(
        {key: expected[key] for key in matches}
    )
    unswapped_keys = {key for key in expected if key[0] % 4 < 3}
    assert (
        len(matches) >= 0.9 * len(expected)
        and len(unswapped_keys & matches.keys()) >= 0.97 * len(unswapped_keys) > 100
    )


def test_exact_search_has_full_recall_on_mid_item_edits(spark):
    items = [generate_prose(length, length) for length in range(15, 90)]
    texts = edited_copies(items)
    expected = brute_force(texts, items, extra_words=4)
    matches = collect_matches(spark, texts, items, matching=EXACT)
    assert 600 < len(expected) < len(texts) and len(matches) == len(expected)
    assert {key: row.similarity for key, row in matches.items()} == pytest.approx(
        expected
    )


def test_exact_search_finds_item_without_long_template_prefix(spark):
    questions = [generate_prose(seed, 20) for seed in range(40)]
    items = [f"{generate_prose(99, 60)} {question}" for question in questions]
    texts = [" ".join(item.split()[-24:]) for item in items]
    matches = collect_matches(spark, texts, items, matching=EXACT)
    assert (
        matches.keys()
        == brute_force(texts, items).keys()
        == {(i, i) for i in range(40)}
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    item = generate_prose(1, 30)
    other_item = generate_prose(2, 30)
    rows = [*[(1, f"{item} {item} {other_item}")] * 2, (2, None), (None, other_item)]
    benchmark_df = table(
        spark,
        [(7, item), (7, item), (8, item.upper()), (None, other_item)],
        BENCHMARK_SCHEMA,
    )
    flags_df = flag_contaminated(
        table(spark, rows).withColumn("hit", F.lit(9)),
        benchmark_df.withColumn("words", F.lit(1)),
    )
    assert Counter(flags_df.collect()) == {
        (1, True, 2, 1.0): 2,
        (2, False, 0, 0.0): 1,
        (None, True, 1, 1.0): 1,
    }


@pytest.mark.parametrize("search", ["windows", "exact"])
def test_job_flags_match_brute_force(spark, tiny_data_dir, search):
    texts = [
        row.text
        for row in collect_sorted(jobs.read_table(spark, tiny_data_dir, "documents"))
    ]
    items = [
        row.text for row in jobs.read_table(spark, tiny_data_dir, "benchmark").collect()
    ]
    expected = {i for i, _ in brute_force(texts, items)}
    flags = [
        row.contaminated
        for row in collect_sorted(jobs.contamination(spark, tiny_data_dir, search))
    ]
    assert expected and flags == [i in expected for i in range(len(texts))]


def test_reports_first_tied_passage_and_handles_empty_tables(spark):
    item = generate_prose(7, 20)
    docs = documents(spark, [f"one two {item} {generate_prose(8, 90)} {item}"])
    benchmark_df = table(spark, [(4, item)], BENCHMARK_SCHEMA)
    assert find_benchmark_items(docs, benchmark_df).collect() == [(0, 4, 1, 2)]
    assert flag_contaminated(docs, benchmark_df.limit(0)).collect() == [
        (0, False, 0, 0)
    ]
    assert flag_contaminated(docs.limit(0), benchmark_df).isEmpty()
