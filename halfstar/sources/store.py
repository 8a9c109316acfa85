"""Versioned Parquet table storage that isolates readers from failed writes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.session import run_concurrently
from halfstar.sources.scratch import resolve_hadoop_path, new_shared_path


@dataclass(frozen=True)
class Store:
    """Versioned tables stored at `<folder>/<name>/version=<n>`.

    Each write creates a new version, and readers see the latest committed one, identified by
    Spark's `_SUCCESS` marker. Nothing is overwritten or deleted, so a table can be replaced while
    it is being read, and partial writes are never visible. Assumes one writer per table at a time.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> "Store":
        """Return the store at `folder`, defaulting to a new shared scratch directory."""
        return cls(spark, folder or new_shared_path(spark, "output"))

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> DataFrame:
        """Write `rows` as a new table version with the given Parquet options and read it back."""
        path = self.next_path(name)
        rows.write.options(**options).partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    def write_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write multiple tables concurrently and return the stored DataFrames by name."""
        write_tasks = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(
            zip(tables, run_concurrently(self.spark, *write_tasks), strict=True)
        )

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read a table version, defaulting to the latest committed one."""
        path = self._path(name, version) if version else self.current_path(name)
        return self.spark.read.parquet(path)

    def read_history(self, name: str) -> DataFrame:
        """Read all committed versions of a table, with `version` as a partition column."""
        paths = [self._path(name, version) for version in self.versions(name)]
        return self.spark.read.option("basePath", f"{self.folder}/{name}").parquet(
            *paths
        )

    def has(self, *names: str) -> bool:
        """Return whether every named table has a committed version."""
        return all(self.versions(name) for name in names)

    def ensure(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read a table, building and writing it first if it has no committed version."""
        return self.read(name) if self.has(name) else self.write(name, build_fn())

    def versions(self, name: str) -> list[int]:
        """Return a table's committed version numbers in ascending order."""
        return self._list(name, "/_SUCCESS")

    def current_path(self, name: str) -> str:
        """Return the path of a table's latest committed version."""
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"No complete table {name!r} in {self.folder}")
        return self._path(name, versions[-1])

    def next_path(self, name: str) -> str:
        """Return the path for a table's next version, skipping any left by failed writes."""
        return self._path(name, max(self._list(name), default=0) + 1)

    def _path(self, name: str, version: int | str) -> str:
        return f"{self.folder}/{name}/version={version}"

    def _list(self, name: str, marker: str = "") -> list[int]:
        file_system, pattern = resolve_hadoop_path(
            self.spark, self._path(name, "*") + marker
        )
        statuses = file_system.globStatus(pattern)
        paths = (
            status.getPath().toString().removesuffix(marker)
            for status in statuses or ()
        )
        return sorted(int(path.rpartition("=")[2]) for path in paths)
