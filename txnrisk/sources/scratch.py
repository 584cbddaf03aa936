"""Staging intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txnrisk.sources import files

_staging_scope: ContextVar[ExitStack | None] = ContextVar("staging_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir`` or the SparkContext's checkpoint folder.

    If neither is set, a local session uses a temporary folder and any other session raises ``RuntimeError``.
    """
    sc = spark.sparkContext
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if scratch_root:
        return scratch_root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="txnrisk-"))
    return sc.getCheckpointDir()


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's folder under the scratch root."""
    return f"{get_scratch_root(spark)}/txnrisk-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the application folder (see ``get_application_folder``)."""
    return f"{get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet and read it back, truncating its lineage.

    Unlike ``checkpoint()``, Parquet allows column pruning and gives the optimizer accurate size statistics.
    The files are deleted when the enclosing ``short_lived_staging`` block exits, or otherwise on application exit.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.parquet(path)
    file_system, hadoop_path = files.resolve_path(spark, path)
    if (scope := _staging_scope.get()) is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scope.callback(file_system.delete, hadoop_path, True)
    return spark.read.schema(df.schema).parquet(path)


def stage_and_check_any(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, bool]:
    """Return the staged DataFrame and whether any row matches the SQL ``condition``.

    The check is observed during the write, which saves one Spark job per iteration when used in a loop.
    """
    observation = Observation()
    staged_df = stage(
        df.observe(observation, F.expr(f"count_if({condition}) as n_rows"))
    )
    return staged_df, observation.get["n_rows"] > 0


@contextmanager
def short_lived_staging() -> Iterator[None]:
    """Delete files staged inside the block on exit, so they do not accumulate in a long-running stream."""
    with ExitStack() as scope:
        scope.callback(_staging_scope.reset, _staging_scope.set(scope))
        yield


class IterationStager(ExitStack):
    """Stages each loop iteration's result. Each is deleted once the next is written, and the last on block exit."""

    def stage(self, df: DataFrame) -> DataFrame:
        with self.pop_all() as previous_scope:
            previous_scope.callback(_staging_scope.reset, _staging_scope.set(self))
            return stage(df)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Use instead of ``stage`` when partitioning and row order must be preserved exactly."""
    scratch_root = get_scratch_root(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_root)
    return df.checkpoint()
