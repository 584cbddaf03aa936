"""Tables persisted between job runs, stored as standard Spark outputs in versioned subdirectories (parts).

A part is committed only once Spark writes its ``_SUCCESS`` marker. As a result, an interrupted write leaves the
previous version readable, a table can be rebuilt from itself, and a retried micro-batch is detected by its
batch ID. Data is never deleted or overwritten. Concurrent writers to a table are not supported.
"""

import math
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from txnrisk.session import run_concurrently
from txnrisk.sources import files
from txnrisk.sources.scratch import new_scratch_path

PART_NAME = re.compile(r"(\d+)-([a-z]+)-[0-9a-f]+")

# A table with a merge function is compacted when its active part count exceeds this threshold.
MAX_PARTS = 32

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
FORMAT_OPTIONS = {"parquet": {}, "csv": {"header": "true"}}

MergeFunction = Callable[[DataFrame], DataFrame]


class Part(NamedTuple):
    number: int
    kind: str
    path: str


class Table:
    """A directory of versioned parts, each either a snapshot (``full``) or an incremental append (``added``).

    ``fold`` merges rows from multiple parts into the current state, for example by keeping the latest row per key.
    Rows are sorted by ``order`` on write, so filters on its first column benefit from data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fold: MergeFunction | None = None,
        file_format: str = "parquet",
        schema: str | None = None,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._fold = fold
        self._format = file_format
        self._schema = schema
        self._order = order

    def exists(self) -> bool:
        return self.next_number() > 0

    def next_number(self) -> int:
        return next((part.number + 1 for part in self._parts()), 0)

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        paths = [part.path for part in self._parts()]
        if not paths:
            raise FileNotFoundError(f"no complete table at {self.path}")
        df = self._load(paths)
        return self._fold(df) if self._fold and len(paths) > 1 else df

    def scan(self, before: float = math.inf) -> DataFrame | None:
        """Read the unmerged rows as they were prior to version ``before``, or None if no earlier part exists."""
        paths = [part.path for part in self._parts(before)]
        return self._load(paths) if paths else None

    def folder_of(self, version: int, kind: str = "added") -> str | None:
        """Return the path of the given part, or None if it has not been committed."""
        attempts = (
            part
            for part in self._attempts()
            if (part.number, part.kind) == (version, kind)
        )
        return next((part.path for part in attempts if self._is_complete(part)), None)

    def added(self, version: int) -> DataFrame | None:
        """Return the rows appended in ``version``, or None if there is no such part."""
        part_path = self.folder_of(version)
        return None if part_path is None else self._load([part_path])

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new full snapshot and return it read back from storage."""
        return self._write(df, self.next_number(), "full")

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``df`` and return the stored rows. Skip the write if ``version`` was already appended."""
        version = self.next_number() if version is None else version
        written_df = self.added(version)
        if written_df is None:
            written_df = self._write(df, version, "added")
            if self._fold and len(list(self._parts())) > MAX_PARTS:
                merged_df = self.read()
                self._write(
                    (
                        merged_df.repartitionByRange(*self._order)
                        if self._order
                        else merged_df
                    ),
                    version,
                    "full",
                )
        return written_df

    def _attempts(self) -> list[Part]:
        """List all parts, committed or not, newest first. Within a version, the snapshot precedes the append."""
        matches = filter(
            None,
            map(PART_NAME.fullmatch, files.list_child_names(self.spark, self.path)),
        )
        return sorted(
            (
                Part(int(match[1]), match[2], f"{self.path}/{match[0]}")
                for match in matches
            ),
            reverse=True,
        )

    def _is_complete(self, part: Part) -> bool:
        return files.exists(self.spark, f"{part.path}/_SUCCESS")

    def _parts(self, before: float = math.inf) -> Iterator[Part]:
        """Yield committed parts prior to version ``before``, newest first, ending at the first full snapshot."""
        for part in self._attempts():
            if part.number < before and self._is_complete(part):
                yield part
                before = 0 if part.kind == "full" else part.number

    def _write(self, df: DataFrame, version: int, kind: str) -> DataFrame:
        path = f"{self.path}/{version:08d}-{kind}-{uuid.uuid4().hex[:12]}"
        self._save(df, path)
        return self._load([path])

    def _save(self, df: DataFrame, path: str) -> None:
        sorted_df = df.sortWithinPartitions(*self._order) if self._order else df
        sorted_df.write.options(**SUCCESS_MARKER_OPTIONS).save(
            path, self._format, **FORMAT_OPTIONS[self._format]
        )
        self._schema = df.schema

    def _load(self, paths: list[str]) -> DataFrame:
        options = FORMAT_OPTIONS[self._format]
        return self.spark.read.load(
            paths, self._format, self._schema, recursiveFileLookup=True, **options
        )


class Workspace:
    """A directory of tables, models and streaming checkpoints. ``root`` defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "work")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def within(self, name: str) -> "Workspace":
        return Workspace(self.spark, self.path(name))

    def table(self, name: str, **options) -> Table:
        """Return the named table, forwarding ``options`` to ``Table``."""
        return Table(self.spark, self.path(name), **options)

    def replace_all(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Build and replace independent tables concurrently, and return them read back from storage."""

        def write(name):
            return self.table(name).replace(builders[name]())

        return dict(
            zip(
                builders,
                run_concurrently(
                    self.spark, *(partial(write, name) for name in builders)
                ),
            )
        )
