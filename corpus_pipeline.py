"""Turn raw documents into token ids: filter by quality, clean, deduplicate, decontaminate and encode.

Each stage takes a SparkSession, the output of the previous stage, and the data directory, which contains
``documents``, ``labels`` and ``benchmark``. Every stage but the last preserves its input columns, including extra
columns of any name. Null text is treated as empty, long text is never truncated, and empty input produces
empty output. Duplicate rows are kept or dropped together until near-deduplication reduces them to one row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import cli
from txnrisk.functions.literals import records_to_df
from txnrisk.llm.decontamination import drop_contaminated
from txnrisk.llm.jobs import (
    MIN_QUALITY_SCORE,
    train_quality_model,
    read_table,
    table_path,
    tokenise_documents,
)
from txnrisk.llm.near_duplicates import drop_near_duplicates
from txnrisk.llm.quality_classifier import score_quality
from txnrisk.llm.quality_rules import apply_quality_rules
from txnrisk.sources import files
from txnrisk.sources.scratch import IterationStager, short_lived_staging, stage
from txnrisk.sources.workspace import Workspace

INPUT_TABLES = ("documents", "labels", "benchmark")
FUNNEL_SCHEMA = "stage_no int, stage_name string, n_in bigint, n_out bigint"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If no document is labelled, all are kept."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_quality(_pack_row_struct(docs), model, "row.text")
        .filter(F.col("score") >= MIN_QUALITY_SCORE)
        .select("row.*")
    )


def clean_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including empty ones, and remove failing lines from the rest."""
    valid_df = apply_quality_rules(_pack_row_struct(docs), text="row.text").filter(
        "kept"
    )
    cleaned_row = F.col("row").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        cleaned_row = cleaned_row.withField(
            "n_chars", F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        )
    return valid_df.select(cleaned_row.alias("row")).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash fingerprint, keeping one row with the smallest id per near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_to_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded bytes."""
    return tokenise_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", clean_by_rules),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode_to_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``.

    Each stage's output is staged as Parquet in the shared directory and deleted once the next output is written.
    """
    docs, (*filter_stages, (_, final_stage_fn)) = (
        read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with IterationStager() as stager:
        for _, stage_fn in filter_stages:
            docs = stager.stage(stage_fn(spark, docs, sf_dir))
        return stage(final_stage_fn(spark, docs, sf_dir))


def run_resumably(
    spark: SparkSession, sf_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Like ``run``, but checkpoint each stage so that an interrupted run resumes after its last completed stage.

    Checkpoints are stored in a subdirectory of ``work_dir`` keyed by a fingerprint of the input files, so changed
    inputs trigger a full rerun; code changes require a new ``work_dir``. The ``funnel`` table in the same
    subdirectory records each stage's input and output row counts.
    """
    input_fingerprint = files.fingerprint(
        spark, [table_path(sf_dir, name) for name in INPUT_TABLES]
    )
    workspace = Workspace(spark, work_dir).within(f"corpus-{input_fingerprint}")
    docs = read_table(spark, sf_dir, "documents")
    funnel = []
    for stage_no, (name, stage_fn) in enumerate(STAGES, start=1):
        checkpoint = workspace.table(f"{stage_no}-{name}")
        if not checkpoint.exists():
            with short_lived_staging():
                checkpoint.replace(stage_fn(spark, docs, sf_dir))
        n_in, docs = docs.count(), checkpoint.read()
        funnel.append(
            {
                "stage_no": stage_no,
                "stage_name": name,
                "n_in": n_in,
                "n_out": docs.count(),
            }
        )
    workspace.table("funnel").replace(records_to_df(spark, funnel, FUNNEL_SCHEMA))
    return docs


def _pack_row_struct(docs: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct so that columns added by an operator cannot overwrite them."""
    return docs.select(F.struct("*").alias("row"))


if __name__ == "__main__":
    cli.main(offered={"run": run, "run_resumably": run_resumably})
