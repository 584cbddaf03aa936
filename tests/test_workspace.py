import pytest
from pyspark.sql import functions as F

from tests.builders import collect_column
from txnrisk.plans.features import velocity_feature_table
from txnrisk.session import run_concurrently
from txnrisk.sources import files
from txnrisk.sources import workspace as workspace_module
from txnrisk.sources.feature_table import FeatureTable
from txnrisk.sources.scratch import (
    IterationStager,
    get_scratch_root,
    short_lived_staging,
    stage,
    stage_and_check_any,
)
from txnrisk.sources.workspace import Workspace


def ids(df) -> list[int]:
    return collect_column(df, "id", "id")


def test_failed_write_preserves_previous_contents(spark, tmp_path):
    table = Workspace(spark, tmp_path).table("numbers")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) as id")
        )
    assert ids(table.read()) == [0, 1, 2]
    assert ids(table.replace(table.read().selectExpr("id + 1 as id"))) == [1, 2, 3]


def test_append_is_idempotent_per_commit_number(spark, tmp_path):
    table = Workspace(spark, tmp_path).table("numbers")
    assert table.scan() is None
    table.append(spark.range(2), 0)
    table.append(spark.range(2, 4), 1)
    assert ids(table.append(spark.range(50), 1)) == [2, 3]
    assert ids(table.read()) == [0, 1, 2, 3]
    assert ids(table.scan(before=1)) == [0, 1]


def test_table_is_compacted_when_max_parts_is_exceeded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace_module, "MAX_PARTS", 2)
    table = Workspace(spark, tmp_path).table(
        "total", fold=lambda df: df.agg(F.sum("id").alias("id"))
    )
    for commit_number in range(4):
        table.append(spark.range(10, 11), commit_number)
    assert ids(table.scan()) == [10, 30]
    assert ids(table.read()) == [40]
    assert ids(table.scan(before=2)) == [10, 10]
    assert ids(table.added(2)) == [10]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Workspace(spark, tmp_path).table("nothing").read()


def test_intermediate_results_are_written_under_scratch_root(spark):
    scratch_root = get_scratch_root(spark).removeprefix("file:")
    assert all(scratch_root in path for path in stage(spark.range(3)).inputFiles())
    assert scratch_root in Workspace(spark).root


@pytest.mark.parametrize(
    ("kept", "condition", "expected"),
    [
        ("true", "id = 2", True),
        ("true", "id > 2", False),
        ("id > 2", "true", False),
        ("false", "true", False),
    ],
)
def test_staging_reports_whether_any_row_matches_condition(
    spark, kept, condition, expected
):
    df = spark.range(3).filter(kept).join(spark.range(3).repartition(2), "id")
    staged_df, has_match = stage_and_check_any(df, condition)
    assert (ids(staged_df), has_match) == (ids(df), expected)


def test_short_lived_staging_removes_only_its_own_files(spark):
    retained_df = stage(spark.range(3))
    with short_lived_staging():
        [paths] = run_concurrently(spark, lambda: stage(retained_df).inputFiles())
    assert not any(files.exists(spark, path) for path in paths)
    assert ids(retained_df) == [0, 1, 2]


def test_iteration_stager_retains_only_latest_result(spark):
    with IterationStager() as stager:
        first_df = stager.stage(spark.range(3))
        paths = [
            first_df.inputFiles()[0],
            (second_df := stager.stage(first_df)).inputFiles()[0],
        ]
        assert ids(second_df) == [0, 1, 2] and [
            files.exists(spark, path) for path in paths
        ] == [False, True]
    assert not files.exists(spark, paths[1])


def test_feature_table_is_reused_only_when_complete(spark, tiny_data_dir, tmp_path):
    incomplete_dir = tmp_path / "features" / "00000000-full-0a"
    incomplete_dir.mkdir(parents=True)
    # Simulate an interrupted write with a truncated Parquet file.
    (incomplete_dir / "part-0.parquet").write_bytes(b"PAR1")

    def get_table_files(**options):
        return set(
            velocity_feature_table(
                spark, tiny_data_dir, tmp_path, **options
            ).inputFiles()
        )

    initial_files = get_table_files()
    assert get_table_files() == initial_files
    assert get_table_files(rebuild=True).isdisjoint(initial_files)
    features_df = FeatureTable(Workspace(spark, tmp_path)).read()
    assert features_df.count() == 1000
    assert {"is_fraud", "v1", "id_38", "has_identity", "new_device"} <= set(
        features_df.columns
    )
