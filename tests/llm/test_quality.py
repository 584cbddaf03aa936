"""Test the quality rules against a reference implementation and the quality classifier on held-out documents."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import write_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_low_quality_text,
    generate_prose,
    table,
)
from txnrisk.llm import jobs
from txnrisk.llm.quality_classifier import (
    N_FEATURES,
    QualityModel,
    fit_quality_model,
    initial_parameters,
    loss_gradient,
    passage_features,
    score_quality,
)
from txnrisk.llm.quality_rules import BASE_COUNTS, QualityRules, apply_quality_rules

WORD = r"[^\x20\x09-\x0D]+"


def base_counts(text: str) -> list[int]:
    words = re.findall(WORD, text)
    lines = text.split("\n")
    ngrams = [words[i : i + 8] for i in range(len(words) - 7)]
    repeated_indices = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for k in range(8)
    }
    n_dup_lines = sum(
        bool(re.search(WORD, line)) and line in lines[:i]
        for i, line in enumerate(lines)
    )
    return [
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_dup_lines,
        len(repeated_indices),
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"aé|#\n\n\r\x0b \u00a0\x1c", "a b c d ", "a a a a a "]),
        max_size=40,
    ).map("".join)
)
def test_base_counts_match_reference(text):
    verdict = QualityRules().judge(text.encode())
    assert [verdict[name] for name in BASE_COUNTS] == base_counts(text)


@pytest.mark.parametrize(
    ("line", "fault"),
    [
        ("Yes.", None),
        ("Stop!", None),
        ('She said, "it costs $5."', None),
        ("これは文です。", None),
        ("A longer sentence, which was wrapped before it came to its", None),
        ("Buy cheap watches", "punctuation"),
        ("one two three four five six seven eight nine ten", "punctuation"),
        ("BUY!! NOW!! CHEAP!!", "punctuation"),
        ("Home | News | Sport | Weather.", "navigation"),
        ("Read more...", "navigation"),
        ("This site uses cookies to improve your visit.", "boilerplate"),
    ],
)
def test_line_rules(line, fault):
    assert QualityRules().line_fault(line.encode(), line.encode().split()) == fault


def test_removes_failing_lines_and_rejects_heavily_filtered_documents(spark):
    prose = generate_prose(1, 200)
    menu = "Home | News | Sport | Weather"
    texts = [
        prose,
        f"{menu}\n{prose}\nAll rights reserved.",
        f"{generate_low_quality_text(0, 300)}\n{prose}",
        generate_prose(2, 19),
        f"{prose}\n{prose}",
    ]
    rows = collect_sorted(
        apply_quality_rules(
            documents(spark, [*texts, generate_prose(3, 200_000)]).withColumn(
                "kept", F.lit("?")
            )
        )
    )
    assert [row.kept for row in rows] == [True, True, False, False, False, True]
    assert [row.base_failed for row in rows] == [False, False, False, True, True, False]
    assert [rows[i].clean_text for i in (0, 1, 2, 4)] == [prose] * 4
    assert (
        rows[1].n_navigation_lines,
        rows[1].n_boilerplate_lines,
        rows[0].lost_share,
    ) == (1, 1, 0)


@pytest.mark.parametrize(
    "texts", [EDGE_CASE_TEXTS * 2, []], ids=["odd texts", "empty table"]
)
def test_rule_job(spark, tmp_path, texts):
    rows = collect_sorted(
        jobs.rule_verdicts(
            spark, write_tables(tmp_path, documents=documents(spark, texts))
        )
    )
    assert [[row[name] for name in BASE_COUNTS] for row in rows] == [
        base_counts(text or "") for text in texts
    ]
    assert all(row.base_failed and not row.kept for row in rows)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    texts = pa.array([generate_prose(1, 150), generate_low_quality_text(1, 200), ""])
    labels = np.array([1, 0, 1])
    parameters = {
        name: rng.normal(0, 0.5, value.shape)
        for name, value in initial_parameters(0).items()
    }

    def compute_loss(name, delta):
        model = QualityModel(
            parameters | {name: parameters[name] + delta}, np.zeros(N_FEATURES), 16
        )
        return -np.log(
            np.abs(1 - labels - model.score(texts).field("score").to_numpy())
        ).mean()

    for name, gradient in loss_gradient(
        parameters, *passage_features(texts, 16), labels
    ).items():
        step = rng.normal(0, 1e-3, gradient.shape)
        assert (gradient * step).sum() == pytest.approx(
            (compute_loss(name, step) - compute_loss(name, -step)) / 2,
            rel=0.01,
            abs=2e-8,
        )


def test_features_do_not_depend_on_other_texts_in_batch():
    texts = [
        text or ""
        for text in [
            *EDGE_CASE_TEXTS,
            generate_prose(1, 200),
            generate_prose(1, 200),
            generate_low_quality_text(3, 100),
        ]
    ]
    unbatched_features = np.concatenate(
        [passage_features(pa.array([text]), 64)[0] for text in texts]
    )
    assert (passage_features(pa.array(texts), 64)[0] == unbatched_features).all()


def test_attention_locates_low_quality_passage_from_document_labels(spark):
    def generate_text(seed):
        passages = [
            " ".join(generate_prose(10 * seed + i, 64).split()) for i in range(6)
        ]
        if seed % 2:
            passages[seed % 5] = passages[seed % 5].replace(" ", "$$$ ")
        return "\n".join(passages)

    docs = documents(spark, map(generate_text, range(160)))
    labels = table(
        spark,
        [(doc_id, 1 - doc_id % 2) for doc_id in range(120)] + [(121, None)],
        "doc_id long, label int",
    )
    model = fit_quality_model(docs, labels, max_documents=100)
    for row in collect_sorted(score_quality(docs.filter("doc_id >= 120"), model)):
        assert (row.score < 0.3) == bool(row.doc_id % 2) and sum(
            row.attention
        ) == pytest.approx(1)
        assert row.doc_id % 2 == 0 or np.argmax(row.attention) == row.doc_id % 5

    edge_case_docs = documents(
        spark, [*EDGE_CASE_TEXTS, generate_prose(1, 100_000)]
    ).withColumn("score", F.lit("clash"))
    scores = [row.score for row in collect_sorted(score_quality(edge_case_docs, model))]
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
        and scores[-1] > 0.3
    )


def test_classifier_job_is_accurate_without_label_leakage(spark, data_dir, tmp_path):
    docs, labels = (
        jobs.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    rows = collect_sorted(jobs.quality_scores(spark, data_dir))
    true_labels = dict(labels.select("doc_id", "quality").collect())
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in true_labels
            ]
        )
        > 0.95
    )

    flipped_labels = labels.withColumn(
        "quality", F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    )
    rerun_df = jobs.quality_scores(
        spark,
        write_tables(tmp_path, documents=docs.repartition(3), labels=flipped_labels),
    )
    assert [row.score for row in collect_sorted(rerun_df)] == pytest.approx(
        [row.score for row in rows], abs=1e-8
    )


def test_learns_from_single_low_quality_passage_anywhere_in_long_document(spark):
    def generate_text(seed):
        words = generate_prose(seed, 128 * 16).split()
        start = 16 * (2 * (seed % 64) + 1)
        return " ".join(
            word + "$$$" * (seed % 2 and start <= i < start + 16)
            for i, word in enumerate(words)
        )

    docs = documents(spark, map(generate_text, range(80)))
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(60)] * 2 + [(0, 0)]
    model = fit_quality_model(
        docs.union(docs),
        table(spark, labels, "doc_id long, label int"),
        100,
        passage_words=16,
    )
    held_out_scores = score_quality(docs.union(docs).filter("doc_id >= 60"), model)
    assert [row.score < 0.3 for row in collect_sorted(held_out_scores)] == [
        False,
        False,
        True,
        True,
    ] * 10
    assert score_quality(docs.limit(0), model).isEmpty()


def test_rows_with_duplicate_ids_are_evaluated_independently(spark):
    rows = apply_quality_rules(
        table(
            spark,
            [(1, generate_prose(1, 200)), (1, generate_prose(1, 200)), (1, "short")],
        )
    ).collect()
    assert sorted(row.kept for row in rows) == [False, True, True]
