"""Input table readers. Each table is a ``<table>.parquet`` or ``<table>.csv`` path in the data directory."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.columns import nan_to_null
from txnrisk.operators.identity import join_identities
from txnrisk.operators.quantiles import RankIndex
from txnrisk.operators.splits import TimeCuts
from txnrisk.schema import MESSAGE_FIELDS
from txnrisk.sources import files
from txnrisk.sources.csv_exports import read_clean_csv
from txnrisk.sources.scratch import stage

FORMATS = ("parquet", "csv")


class InputTables:
    """Reads the tables in a data directory, converting NaN to null."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def has(self, name: str, formats: Sequence[str] = FORMATS) -> bool:
        return any(
            files.exists(self.spark, f"{self.data_dir}/{name}.{suffix}")
            for suffix in formats
        )

    def read(self, name: str) -> DataFrame:
        return nan_to_null(self._stored(name))

    def _stored(self, name: str) -> DataFrame:
        if name not in self._opened:
            if self.has(name, ["csv"]) and not self.has(name, ["parquet"]):
                self._opened[name] = stage(
                    read_clean_csv(self.spark, f"{self.data_dir}/{name}.csv")
                )
            else:
                self._opened[name] = self.spark.read.parquet(
                    f"{self.data_dir}/{name}.parquet"
                )
        return self._opened[name]

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a Parquet table as a file stream. Consumers must not depend on row order."""
        reader = self.spark.readStream.schema(self._stored(name).schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # The file stream source only accepts a single file if its path is a glob pattern.
        return nan_to_null(reader.parquet(f"{self.data_dir}/{{{name}.parquet}}"))

    @cached_property
    def transactions(self) -> DataFrame:
        """The labelled historical transactions."""
        return self.read("card_transactions")

    @cached_property
    def identities(self) -> DataFrame | None:
        """Device and session data for a subset of transactions, or None if the table does not exist."""
        return self.read("txn_identities") if self.has("txn_identities") else None

    @cached_property
    def joined(self) -> DataFrame:
        """Transactions enriched with identity columns and the ``has_identity`` flag."""
        return join_identities(self.transactions, self.identities)

    @cached_property
    def joined_by_id(self) -> DataFrame:
        """``joined`` partitioned by ``transaction_id``, for jobs that process all columns.

        A large join shuffles on this key anyway. Repartitioning first also uses all cores when there are few files.
        """
        repartitioned_df = self._stored("card_transactions").repartition(
            "transaction_id"
        )
        return join_identities(nan_to_null(repartitioned_df), self.identities)

    def events(self, *extra_columns: str) -> DataFrame:
        """Select the message fields and ``extra_columns`` from ``joined``."""
        columns = self.joined.columns
        fields = (
            name if name in columns else f"cast(null as {t}) as {name}"
            for name, t in MESSAGE_FIELDS.items()
        )
        return self.joined.selectExpr(*fields, *extra_columns)

    def events_until(self, fraction: float) -> DataFrame:
        """Return the ``events`` at or before the ``fraction`` quantile of transaction time."""
        if not 0 < fraction <= 1:
            raise ValueError(f"need 0 < cutoff {fraction=} <= 1")
        [cutoff] = self.times.lower(fraction)
        return self.events().filter(F.col("transaction_dt") <= F.lit(cutoff))

    def fingerprint(self, *extra_tables: str) -> str:
        """Fingerprint transactions, identities and ``extra_tables`` to detect changes, using file metadata only."""
        names = ("card_transactions", "txn_identities", *extra_tables)
        paths = [
            f"{self.data_dir}/{name}.{suffix}"
            for name in names
            for suffix in FORMATS
            if self.has(name, [suffix])
        ]
        return files.fingerprint(self.spark, paths)

    def payments(self) -> DataFrame:
        """Select the columns needed for all velocity features except the two flags, avoiding the identity join."""
        return self.transactions.select(
            "transaction_id", "transaction_dt", "transaction_amt", "card1"
        )

    @cached_property
    def times(self) -> RankIndex:
        """An index for exact quantiles of transaction time."""
        return RankIndex(self.transactions)

    @cached_property
    def cuts(self) -> TimeCuts:
        """The time boundaries of the training, calibration and validation splits."""
        return TimeCuts.of(self.times)
