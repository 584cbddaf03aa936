"""Test periodic run detection against a brute-force search over all periods. All texts are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import definitions
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_prose,
    table,
)
from txnrisk.llm import jobs
from txnrisk.llm.periodic_runs import find_periodic_runs, longest_run
from txnrisk.llm.suffix_automaton import maximal_runs, repeated_suffixes


def fibonacci_word(length: int) -> str:
    prev_word, word = "a", "ab"
    while len(word) < length:
        prev_word, word = word, word + prev_word
    return word[:length]


def assert_matches_reference(rows, texts, min_words: int) -> None:
    for row, text in zip(rows, texts, strict=True):
        words = definitions.split_words(text)
        expected = definitions.runs(words, min_words)
        assert (row.n_words, [tuple(run) for run in row.runs]) == (len(words), expected)
        assert row.collapsed == definitions.collapsed(words, expected)


@given(st.text("abc", max_size=40))
def test_repeated_suffixes_report_previous_end_position(text):
    for stop, suffixes in enumerate(repeated_suffixes(text), start=1):
        start_by_length = {
            length: text.rfind(text[stop - length : stop], 0, stop - 1)
            for length in range(stop)
        }
        max_length_by_end = {
            start + length - 1: length
            for length, start in start_by_length.items()
            if start >= 0
        }
        assert {end: length for length, end in suffixes} == max_length_by_end


@settings(max_examples=400)
@given(st.text("ab", max_size=80) | st.text("abcd", max_size=80))
def test_maximal_runs_match_brute_force(text):
    assert maximal_runs(text) == definitions.runs(text, 2)


def test_maximal_runs_on_highly_repetitive_fibonacci_word():
    assert maximal_runs(fibonacci_word(1_000)) == definitions.runs(
        fibonacci_word(1_000), 2
    )


@pytest.mark.parametrize("min_words", [2, 5, 12])
def test_finds_nested_overlapping_and_minimum_length_runs(spark, min_words):
    rng = random.Random(min_words)
    phrases = [
        " ".join(rng.choices("abcA", k=rng.randint(1, 9))) + rng.choice(" \n\t")
        for _ in range(12)
    ]
    texts = [
        "".join(rng.choice(phrases) * rng.randint(1, 4) for _ in range(8))
        for _ in range(60)
    ]
    texts += [
        "x " * 11,
        "x " * 12,
        "x " * 6,
        "x " * 6,
        "a b c d e f " * 2,
        "a b c d e f g a b c d e f",
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_reference(
        collect_sorted(find_periodic_runs(documents(spark, texts), min_words)),
        texts,
        min_words,
    )


def test_longest_run_returns_first_on_tie(spark):
    texts = ["a b c " * 4 + "a stop " + "x " * 13, "none here"]
    rows = collect_sorted(
        find_periodic_runs(documents(spark, texts)).select(
            "doc_id", longest_run().alias("run")
        )
    )
    assert (tuple(rows[0].run), rows[1].run) == ((0, 13, 3, 4333), None)


def test_handles_very_long_texts(spark):
    passage = " ".join(generate_prose(1, 30_000).split())
    first, second = collect_sorted(
        find_periodic_runs(
            documents(spark, ["x " * 200_000, f"Once {passage} {passage}"])
        )
    )
    assert (first.runs, first.collapsed) == ([(0, 200_000, 1)], "x")
    assert (second.runs, second.collapsed) == ([(1, 60_000, 30_000)], f"Once {passage}")


def test_handles_duplicate_rows_column_name_collisions_and_empty_table(spark):
    docs = table(spark, [(None, "x " * 12)] * 2).withColumns(
        {"runs": F.lit(1), "start": F.lit("kept")}
    )
    assert (
        find_periodic_runs(docs).select("start", "runs").collect()
        == [("kept", [(0, 12, 1)])] * 2
    )
    assert find_periodic_runs(docs.limit(0)).isEmpty()
    assert find_periodic_runs(documents(spark, [None])).first().collapsed == ""
    with pytest.raises(ValueError, match="two words"):
        find_periodic_runs(docs, 1)


def test_job_matches_reference_for_all_documents(spark, tiny_data_dir):
    texts = [
        row.text
        for row in collect_sorted(jobs.read_table(spark, tiny_data_dir, "documents"))
    ]
    assert_matches_reference(
        collect_sorted(jobs.collapsed_loops(spark, tiny_data_dir)), texts, 12
    )
