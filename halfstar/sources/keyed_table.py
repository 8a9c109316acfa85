"""Upserts on plain Parquet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.sources.store import Store


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus later change sets.

    Upserts are idempotent and write only the incoming rows. After `max_change_sets` non-empty
    upserts, the changes are compacted into a new snapshot to keep reads cheap.
    Key comparisons are null-safe.
    """

    store: Store
    name: str
    keys: tuple[str, ...]
    max_change_sets: int = 16

    def exists(self) -> bool:
        """Return whether the table exists in the store."""
        return self.store.has(self.name)

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace the rows in `df`, which must have unique keys."""
        if not self.exists():
            self.store.write(self.name, df)
            return
        _, changes_table = self._latest()
        self.store.write(changes_table, df)
        if len(self.store.versions(changes_table)) >= self.max_change_sets:
            non_empty_versions = (
                self.store.read_history(changes_table).select("version").distinct()
            )
            if non_empty_versions.count() >= self.max_change_sets:
                self.store.write(self.name, self.read())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        version, changes_table = self._latest()
        snapshot = self.store.read(self.name, version)
        if not self.store.has(changes_table):
            return snapshot
        latest_row = F.max_by(F.struct(*snapshot.columns), "version").alias("newest")
        latest_changes = (
            self.store.read_history(changes_table).groupBy(*self.keys).agg(latest_row)
        )
        join_condition = [
            snapshot[key].eqNullSafe(latest_changes[key]) for key in self.keys
        ]
        return snapshot.join(latest_changes, join_condition, "left_anti").union(
            latest_changes.select("newest.*")
        )

    def _latest(self) -> tuple[int, str]:
        """Return the latest snapshot version and the name of the table of subsequent changes."""
        version = self.store.versions(self.name)[-1]
        return version, f"{self.name}_changes/since_{version}"
