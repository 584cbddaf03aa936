"""Test forward-backward against exhaustive enumeration, and language identification on held-out text."""

from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import write_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_prose,
    table,
)
from txnrisk.llm import jobs
from txnrisk.llm.language_id import ChainBatch, fit_language_model, identify_languages

# Three synthetic languages that share some syllables.
SYLLABLES = {
    "aa": "ka ki ko ta ti la mo".split(),
    "bb": "sch ung ei ber ta la mo".split(),
    "cc": "жи ло на ве mo".split(),
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_prose(seed, 150, SYLLABLES[lang]), lang)
        for seed, lang in enumerate([*SYLLABLES] * 20)
    ]
    edge_case_rows = [
        (100, None, "aa"),
        (101, "unlabelled", None),
        (102, "123", "digits"),
        rows[0],
    ]
    return fit_language_model(table(spark, rows + edge_case_rows, LABELLED_SCHEMA))


def test_forward_backward_matches_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 3])
    potentials = rng.random((lengths.sum(), 3))
    transition_weights = rng.random((3, 3))
    marginals = np.zeros_like(potentials)
    transition_counts = np.zeros_like(transition_weights)
    for start, stop in pairwise([0, *np.cumsum(lengths)]):
        word_indices = np.arange(start, stop)
        path_weights = {
            path: potentials[word_indices, list(path)].prod()
            * np.prod([transition_weights[transition] for transition in pairwise(path)])
            for path in product(range(3), repeat=len(word_indices))
        }
        for path, weight in path_weights.items():
            marginals[word_indices, list(path)] += weight / sum(path_weights.values())
            for transition in pairwise(path):
                transition_counts[transition] += weight / sum(path_weights.values())
    actual = ChainBatch(lengths).expectations(potentials, transition_weights)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_detects_language_switch_boundaries(spark, model):
    segments = [("aa", 30), ("cc", 12), ("bb", 60)]
    mixed_text = " ".join(
        generate_prose(500 + length, length, SYLLABLES[lang])
        for lang, length in segments
    )
    shared_word_texts = ["kakiko mo tala mo kotiki", "schungei mo tala mo berung"]
    row, *shared_word_rows = collect_sorted(
        identify_languages(documents(spark, [mixed_text, *shared_word_texts]), model)
    )
    assert [span.lang for span in row.spans] == ["aa", "cc", "bb"]
    assert [span.first_word for span in row.spans] == pytest.approx([0, 30, 42], abs=2)
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(60 / 102, abs=0.05))
    assert [[tuple(span) for span in row.spans] for row in shared_word_rows] == [
        [(0, 5, "aa")],
        [(0, 5, "bb")],
    ]


def test_handles_edge_case_and_long_texts(spark, model):
    long_text = (
        generate_prose(1, 2_000, SYLLABLES["aa"])
        + " "
        + generate_prose(2, 30_000, SYLLABLES["bb"])
    )
    docs = documents(spark, [*EDGE_CASE_TEXTS, long_text]).withColumn(
        "score", F.lit("clash")
    )
    rows = collect_sorted(identify_languages(docs, model))
    assert model.languages == ["aa", "bb", "cc"] and rows[-1].lang_pred == "bb"
    for row in rows:
        assert (
            (row.lang_pred != "und")
            == any(map(str.isalpha, row.text or ""))
            == (0 < row.score <= 1)
        )
    assert identify_languages(documents(spark, [None]), model).first()[2:] == (
        "und",
        0,
        [],
    )


@pytest.mark.parametrize(
    "rows", [[(1, "some text", None)], []], ids=["no labels", "empty table"]
)
def test_predicts_undetermined_without_training_data(spark, tmp_path, rows):
    predictions_df = jobs.languages(
        spark, write_tables(tmp_path, documents=table(spark, rows, LABELLED_SCHEMA))
    )
    assert [(row.lang_pred, row.score) for row in predictions_df.collect()] == [
        ("und", 0)
    ] * len(rows)


def test_job_is_accurate_with_held_out_labels_masked(spark, data_dir, tmp_path):
    docs = jobs.read_table(spark, data_dir, "documents")
    masked_df = docs.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 5 = 0, 'hidden', lang)")
    )
    held_out_df = (
        jobs.languages(spark, write_tables(tmp_path, documents=masked_df))
        .join(docs, "doc_id")
        .filter("held_out")
    )
    assert np.mean([row.lang_pred == row.lang for row in held_out_df.collect()]) > 0.97


def test_training_does_not_truncate_long_texts(spark):
    def make_text(word):
        return f"{word} " * 300 + "mo " * 9_000 + f"{word[::-1]} " * 300

    fitted_model = fit_language_model(
        table(
            spark,
            [(1, make_text("kati"), "aa"), (2, make_text("berung"), "bb")],
            LABELLED_SCHEMA,
        ),
        steps=20,
    )
    assert sorted(fitted_model.lexicon.to_pylist()) == [
        "berung",
        "gnureb",
        "itak",
        "kati",
        "mo",
    ]
    predictions = fitted_model.predict(
        pa.array(["kati", "itak", "berung", "gnureb"])
    ).field("lang_pred")
    assert predictions.to_pylist() == ["aa", "aa", "bb", "bb"]


def test_ties_resolve_to_first_language_for_all_duplicate_rows(spark, model):
    uniform_model = replace(
        model, emissions=0 * model.emissions, transitions=0 * model.transitions
    )
    rows = identify_languages(
        table(spark, [(1, "жило наве")] * 2), uniform_model
    ).collect()
    assert [(row.lang_pred, row.score) for row in rows] == [
        ("aa", pytest.approx(1 / 3))
    ] * 2
