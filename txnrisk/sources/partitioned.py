"""Tables that support reading and overwriting individual partitions."""

import math
from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from txnrisk.sources import files
from txnrisk.sources.workspace import SUCCESS_MARKER_OPTIONS, Part, Table

# Number of hash buckets for a new table. Defaults to the shuffle partition count, capped at four per core.
BUCKETS_SETTING = "spark.txnrisk.buckets"
BUCKETS_MARKER_PREFIX = "_buckets-"


def get_or_init_bucket_count(spark: SparkSession, table_path: str) -> int:
    """Return the number of hash buckets for the table at ``table_path``, persisting it on the first call."""
    for name in files.list_child_names(spark, table_path):
        if name.startswith(BUCKETS_MARKER_PREFIX):
            return int(name.removeprefix(BUCKETS_MARKER_PREFIX))
    default_count = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        4 * spark.sparkContext.defaultParallelism,
    )
    bucket_count = int(spark.conf.get(BUCKETS_SETTING, str(default_count)))
    files.make_folder(spark, f"{table_path}/{BUCKETS_MARKER_PREFIX}{bucket_count}")
    return bucket_count


class PartitionedTable(Table):
    """A table whose parts are partitioned by an integer column.

    A ``rewritten`` part supersedes only the partitions it contains.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_col: str,
        schema: str | None = None,
        order: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema=schema, order=order)
        self._column = partition_col

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"no complete table at {self.path}")
        return self.partitions()

    def partitions(
        self, partition_values: Collection[int] | None = None, before: float = math.inf
    ) -> DataFrame:
        """Read all partitions, or only those in ``partition_values``. Files in other partitions are not listed."""
        paths = []
        for part, active_partitions, n_written in self._current(before):
            selected_paths = [
                path
                for value, path in active_partitions.items()
                if partition_values is None or value in partition_values
            ]
            paths += [part.path] if len(selected_paths) == n_written else selected_paths
        return self._load(paths)

    def scan(self, before: float = math.inf) -> DataFrame | None:
        return self.partitions(before=before) if any(self._parts(before)) else None

    def folders(
        self, kind: str | None = None, before: float = math.inf
    ) -> list[tuple[int, str]]:
        """Return (value, path) for each active partition, optionally limited to parts of the given ``kind``."""
        partitions_by_part = (
            active_partitions
            for part, active_partitions, _ in self._current(before)
            if kind in (None, part.kind)
        )
        return [
            partition
            for active_partitions in partitions_by_part
            for partition in active_partitions.items()
        ]

    def rewrite(
        self, df: DataFrame, partition_values: Collection[int], part_number: int
    ) -> None:
        """Overwrite the partitions in ``partition_values`` with ``df``, written as part ``part_number``."""
        is_full_rewrite = all(
            value in partition_values
            for value, _ in self.folders(before=part_number + 1)
        )
        self._write(df, part_number, "full" if is_full_rewrite else "rewritten")

    def _current(self, before: float) -> Iterator[tuple[Part, dict[int, str], int]]:
        """Yield each part, its partition paths not superseded by a later part, and its original partition count."""
        prefix, superseded = f"{self._column}=", set()
        for part in self._parts(before):
            names = (
                name
                for name in files.list_child_names(self.spark, part.path)
                if name.startswith(prefix)
            )
            partition_paths = {
                int(name.removeprefix(prefix)): f"{part.path}/{name}" for name in names
            }
            yield part, {
                value: path
                for value, path in partition_paths.items()
                if value not in superseded
            }, len(partition_paths)
            if part.kind != "added":
                superseded.update(partition_paths)

    def _save(self, df: DataFrame, path: str) -> None:
        # Range partitioning keeps the file count per partition low while still splitting large ones across tasks.
        sorted_df = df.repartitionByRange(
            self._column, *self._order
        ).sortWithinPartitions(self._column, *self._order)
        sorted_df.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy(
            self._column
        ).parquet(path)
