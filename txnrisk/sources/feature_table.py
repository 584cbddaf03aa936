"""Feature table storage, partitioned by time period and bucketed by transaction id.

Filters on ``period_no`` use partition pruning, and joins on the id avoid shuffling the wide rows. Spark reads
bucketing metadata only from its catalog, so each version is registered there on read. The session's in-memory
catalog is sufficient.
"""

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import quoted
from txnrisk.operators.splits import stored_period
from txnrisk.sources.partitioned import PartitionedTable, get_or_init_bucket_count
from txnrisk.sources.scratch import stage
from txnrisk.sources.workspace import SUCCESS_MARKER_OPTIONS, Workspace


class FeatureTable(PartitionedTable):
    """A workspace's feature table, with one row per transaction."""

    def __init__(self, workspace: Workspace):
        super().__init__(workspace.spark, workspace.path("features"), "period_no")

    def read(self) -> DataFrame:
        """Return the current rows, including the ``period_no`` partition column."""
        latest_part = next(self._parts(), None)
        partition_paths = self.folders()
        if latest_part is None:
            raise FileNotFoundError(f"no complete table at {self.path}")
        if not partition_paths:
            return self.spark.read.parquet(latest_part.path)
        table_name = _catalog_name(latest_part.path)
        if not self.spark.catalog.tableExists(table_name):
            columns_ddl = ", ".join(
                f"{quoted(column)} {dtype}"
                for column, dtype in self.spark.read.parquet(
                    partition_paths[0][1]
                ).dtypes
            )
            self.spark.sql(
                f"create table if not exists {table_name} ({columns_ddl}, period_no int) using parquet partitioned by (period_no)"
                f" clustered by (transaction_id) sorted by (transaction_id) into {self._n_buckets} buckets"
                f" location {latest_part.path!r}"
            )
        partitions_ddl = " ".join(
            f"partition (period_no = {period}) location {path!r}"
            for period, path in partition_paths
        )
        self.spark.sql(f"alter table {table_name} add if not exists {partitions_ddl}")
        return self.spark.table(table_name)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert transactions by rewriting the affected partitions, and return the updated table."""
        df = stage(_with_period(df))
        if periods := [
            row.period_no for row in df.select("period_no").distinct().collect()
        ]:
            unchanged_df = (
                self.read()
                .filter(F.col("period_no").isin(periods))
                .join(df, "transaction_id", "left_anti")
            )
            self.rewrite(df.unionByName(unchanged_df), periods, self.next_number())
        return self.read()

    @cached_property
    def _n_buckets(self) -> int:
        return get_or_init_bucket_count(self.spark, self.path)

    def _save(self, df: DataFrame, path: str) -> None:
        df = _with_period(df)
        table_name = f"{_catalog_name(path)}_writing"
        writer = df.repartition(self._n_buckets, "transaction_id").write.partitionBy(
            "period_no"
        )
        bucketed_writer = writer.bucketBy(self._n_buckets, "transaction_id").sortBy(
            "transaction_id"
        )
        bucketed_writer.saveAsTable(
            table_name, "parquet", path=path, **SUCCESS_MARKER_OPTIONS
        )
        # The table is external, so dropping it leaves the data files in place.
        self.spark.sql(f"drop table {table_name}")
        self._schema = df.drop("period_no").schema
        if not self.folders():
            df.limit(0).write.mode("append").parquet(path)


def _with_period(df: DataFrame) -> DataFrame:
    return df.withColumn("period_no", stored_period(F.col("transaction_dt")))


def _catalog_name(path: str) -> str:
    return f"txnrisk_features_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
