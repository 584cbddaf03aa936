"""Test that each corpus pipeline stage removes exactly the content it targets."""

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.builders import write_tables
from tests.llm.corpus import (
    documents,
    collect_sorted,
    generate_low_quality_text,
    generate_prose,
    table,
)
from txnrisk.sources.scratch import stage
from txnrisk.sources.workspace import Workspace

LABELS_SCHEMA = "doc_id long, quality int"
BENCHMARK_SCHEMA = "item_id long, text string"


def test_each_stage_drops_only_targeted_documents(spark, tmp_path):
    item = generate_prose(500, 30)
    long_text = generate_prose(501, 30_000)
    body_text = generate_prose(502, 300)
    valid_texts = [
        *(generate_prose(seed, 120) for seed in range(60)),
        long_text,
        f"Home | News | Sport\n{body_text}",
    ]
    rejected_by_stage = [
        [generate_low_quality_text(seed, 150) for seed in range(100, 140)],
        [None, generate_prose(503, 15)],
        [valid_texts[0], long_text.replace(" ", " also ", 1)],
        [f"{generate_prose(504, 80)} {item} {generate_prose(505, 80)}"],
    ]
    texts = [*valid_texts, *(text for group in rejected_by_stage for text in group)]
    labels = [
        (doc_id, int(text not in rejected_by_stage[0]))
        for doc_id, text in enumerate(texts)
    ]
    input_dir = write_tables(
        tmp_path,
        labels=table(spark, labels, LABELS_SCHEMA),
        benchmark=table(spark, [(1, item)], BENCHMARK_SCHEMA),
    )
    colliding_columns = {
        name: F.lit(name)
        for name in ("score", "kept", "row", "fingerprint", "words", "ids", "a.b")
    }
    docs = documents(spark, texts).withColumns(
        {"n_chars": F.length("text").cast("long"), **colliding_columns}
    )

    next_rejected_id = len(valid_texts)
    for (_, stage_fn), rejected_texts in zip(corpus_pipeline.STAGES, rejected_by_stage):
        output_df, next_rejected_id = stage(
            stage_fn(spark, docs, input_dir)
        ), next_rejected_id + len(rejected_texts)
        assert output_df.dtypes == docs.dtypes
        assert [row.doc_id for row in collect_sorted(output_df)] == [
            *range(len(valid_texts)),
            *range(next_rejected_id, len(texts)),
        ]
        docs = output_df

    cleaned_rows = collect_sorted(docs)
    assert cleaned_rows[-1][1:] == (body_text, len(body_text), *colliding_columns)
    encoded_rows = collect_sorted(corpus_pipeline.STAGES[-1][1](spark, docs, input_dir))
    assert [row.decoded_sha256 for row in encoded_rows] == [
        hashlib.sha256(row.text.encode()).hexdigest() for row in cleaned_rows
    ]


def test_only_rules_and_deduplication_drop_documents_without_labels_or_benchmark(
    spark, tmp_path
):
    docs = table(
        spark,
        [
            (1, generate_prose(1, 50)),
            (1, generate_prose(1, 50)),
            (2, ""),
            (3, generate_prose(3, 50)),
        ],
    )
    empty_tables = {
        "labels": table(spark, [], LABELS_SCHEMA),
        "benchmark": table(spark, [], BENCHMARK_SCHEMA),
    }
    rows = collect_sorted(
        corpus_pipeline.run(
            spark, write_tables(tmp_path, documents=docs, **empty_tables)
        )
    )
    assert [row.doc_id for row in rows] == [1, 3]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    reference_tables = {
        "labels": table(spark, [(1, 1)], LABELS_SCHEMA),
        "benchmark": table(spark, [(1, generate_prose(1, 20))], BENCHMARK_SCHEMA),
    }
    assert corpus_pipeline.run(
        spark,
        write_tables(tmp_path, documents=documents(spark, []), **reference_tables),
    ).isEmpty()


def test_interrupted_run_resumes_unless_inputs_change(spark, tmp_path, monkeypatch):
    def raise_interrupt(*_):
        raise InterruptedError

    def interrupt_at_stages(*stage_numbers):
        patched_stages = [
            (name, raise_interrupt if stage_no in stage_numbers else stage_fn)
            for stage_no, (name, stage_fn) in enumerate(original_stages, start=1)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", patched_stages)

    original_stages = corpus_pipeline.STAGES
    item = generate_prose(9, 30)
    work_dir = tmp_path / "work"
    docs = documents(
        spark,
        [
            generate_prose(1, 50),
            generate_prose(1, 50),
            None,
            f"{generate_prose(2, 40)} {item}",
            generate_prose(3, 50),
        ],
    )
    reference_tables = {
        "labels": table(spark, [], LABELS_SCHEMA),
        "benchmark": table(spark, [(1, item)], BENCHMARK_SCHEMA),
    }
    input_dir = write_tables(tmp_path, documents=docs, **reference_tables)

    interrupt_at_stages(4)
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_resumably(spark, input_dir, work_dir)
    interrupt_at_stages(1, 2, 3)
    assert [
        row.doc_id
        for row in collect_sorted(
            corpus_pipeline.run_resumably(spark, input_dir, work_dir)
        )
    ] == [0, 4]
    [checkpoint_dir] = work_dir.iterdir()
    funnel = collect_sorted(
        Workspace(spark, checkpoint_dir).table("funnel").read(), "stage_no"
    )
    assert [(row.n_in, row.n_out) for row in funnel] == [
        (5, 5),
        (5, 4),
        (4, 3),
        (3, 2),
        (2, 2),
    ]

    docs.write.mode("append").parquet(f"{input_dir}/documents.parquet")
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_resumably(spark, input_dir, work_dir)
