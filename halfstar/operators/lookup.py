"""Left joins from a large, skewed fact table to lookup tables of any size.

Per-user and per-movie tables grow with the data, and Spark's size estimates for aggregates are
unreliable, so each lookup table is materialised once and measured to choose a join strategy. Small
tables are broadcast. Medium tables are joined map-side, with each task reading the keys it needs
from the table's files. Neither strategy shuffles the fact table. Larger tables use a shuffle join,
with hot keys salted across many tasks.
"""

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property, partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    LongType,
    NumericType,
    StringType,
    StructType,
)

from halfstar.functions.literals import local_table
from halfstar.operators.side_table import (
    PARQUET_WRITE_OPTIONS,
    SideTable,
    join_side_tables,
)
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import (
    is_arrow_accessible,
    checkpoint_with_metrics,
    write_scratch_with_metrics,
)

MAX_BROADCAST_BYTES_KEY = "spark.halfstar.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20
MAX_SIDE_TABLE_BYTES_KEY = "spark.halfstar.maxSideTableBytes"
DEFAULT_MAX_SIDE_TABLE_BYTES = 8 * 2**30
HOT_KEY_SAMPLE_FRACTION = 0.01
ROW_OVERHEAD_BYTES = 24
HOT_KEY_CACHE_SIZE = 64

# Hot keys of recently sampled columns, keyed by application, query plan and number of slots.
_hot_key_cache: deque[tuple[tuple, list[Row]]] = deque(maxlen=HOT_KEY_CACHE_SIZE)


class _FileLineage(NamedTuple):
    """Backing `files` and the `selectExpr` steps that derive `rows` from them."""

    rows: DataFrame
    files: SideTable
    steps: tuple[Sequence[str], ...] = ()


@dataclass(frozen=True)
class Lookup:
    """A materialised lookup table with its join key and measured size."""

    rows: DataFrame
    key: str
    n_bytes: int
    null_is_key: bool = False
    keys_repeat: bool = False
    origin: _FileLineage | None = None

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= _get_broadcast_limit(self.rows.sparkSession)

    @property
    def is_read_by_tasks(self) -> bool:
        """Whether the table is too large to broadcast, but can be joined as a `side_table`."""
        return not self.is_small and self.fits_side_table

    @property
    def fits_side_table(self) -> bool:
        """Whether the table qualifies for a map-side join in which each task scans its files."""
        spark = self.rows.sparkSession
        return (
            self.n_bytes <= _get_side_table_limit(spark)
            and self.rows.schema[self.key].dataType == LongType()
            and len(self.rows.columns) > 1
            and not (self.null_is_key or self.keys_repeat)
            and is_arrow_accessible(spark)
        )

    @cached_property
    def side_table(self) -> SideTable:
        """A file-backed copy of the table that tasks can read, written on first access."""
        return SideTable.of(self.rows, self.key, self.n_bytes)

    @property
    def recipe(self) -> _FileLineage:
        """The lineage for map-side joins: the original files if still valid, otherwise a copy."""
        return (
            self.origin if self._has_files else _FileLineage(self.rows, self.side_table)
        )

    @property
    def _has_files(self) -> bool:
        # `replace` may have swapped in a different DataFrame, leaving the files stale.
        return self.origin is not None and self.origin.rows is self.rows

    @property
    def shuffle_strategy(self) -> str:
        """The shuffle join hint: hash if each partition is known to fit, otherwise sort-merge."""
        spark = self.rows.sparkSession
        fits_per_task = self.n_bytes <= _get_broadcast_limit(
            spark
        ) * get_shuffle_partitions(spark)
        # A duplicated key could overflow a hash table, whereas a sort-merge join spills to disk.
        return "shuffle_hash" if fits_per_task and not self.keys_repeat else "merge"

    def select(self, *expressions: str) -> "Lookup":
        """Select the join key and the given SQL expressions, which must not increase row size."""
        return replace(self, rows=self.rows.selectExpr(self.key, *expressions))

    def derive(self, input_cols: Sequence[str], *expressions: str) -> "Lookup":
        """Replace `input_cols` with SQL expressions over them, without rewriting the files.

        The expressions may be applied after a join, so they must propagate nulls.
        """
        projection = (f"* EXCEPT ({', '.join(input_cols)})", *expressions)
        rows = self.rows.selectExpr(*projection)
        origin = None
        if self._has_files:
            origin = _FileLineage(
                rows, self.origin.files, (*self.origin.steps, projection)
            )
        return replace(self, rows=rows, origin=origin)

    def drop(self, *columns: str) -> "Lookup":
        """Drop columns without rewriting the files. They must not be `derive` inputs or outputs."""
        rows, origin = self.rows.drop(*columns), None
        if self._has_files:
            origin = _FileLineage(
                rows, self.origin.files.drop(*columns), self.origin.steps
            )
        return replace(self, rows=rows, origin=origin)


def build_lookup(rows: DataFrame, key: str, null_is_key: bool = False) -> Lookup:
    """Materialise `rows` as a lookup and measure its size. `null_is_key` makes joins null-safe."""
    return replace(build_lookup_with_metrics(rows, key)[0], null_is_key=null_is_key)


def build_lookup_with_metrics(
    rows: DataFrame, key: str, **aggregates: str
) -> tuple[Lookup, dict[str, Any]]:
    """Like `build_lookup`, but also compute the named SQL aggregates in the same pass."""
    materialised, metrics = checkpoint_with_metrics(
        rows, n_bytes=estimate_bytes_sql(rows.schema), **aggregates
    )
    return Lookup(materialised, key, metrics.pop("n_bytes")), metrics


def build_file_backed_lookup(
    rows: DataFrame, key: str, **aggregates: str
) -> tuple[Lookup, dict[str, Any]]:
    """Like `build_lookup_with_metrics`, but write files that tasks can read directly.

    This avoids copying a large table for map-side joins.
    """
    size_aggregates = {"n_bytes": estimate_bytes_sql(rows.schema), "n_keys": "count(*)"}
    materialised, metrics = write_scratch_with_metrics(
        rows, PARQUET_WRITE_OPTIONS, **size_aggregates, **aggregates
    )
    n_bytes, n_keys = map(metrics.pop, size_aggregates)
    side_table = SideTable.in_place(materialised, key, n_bytes / max(n_keys, 1))
    return (
        Lookup(
            materialised, key, n_bytes, origin=_FileLineage(materialised, side_table)
        ),
        metrics,
    )


def estimate_bytes_sql(schema: StructType) -> str:
    """Return a SQL aggregate estimating the bytes rows of `schema` occupy in a join hash table."""
    field_bytes_sql = " + ".join(
        _value_bytes_sql(f"`{field.name}`", field.dataType) for field in schema
    )
    return f"coalesce(sum({ROW_OVERHEAD_BYTES} + {field_bytes_sql}), 0)"


def join_lookups(
    rows: DataFrame, *lookups: Lookup, sample_from: DataFrame | None = None
) -> DataFrame:
    """Left-join each lookup to `rows`, which must have its join key and none of its other columns.

    Hot keys are detected by sampling `sample_from`, which defaults to `rows`. A stream cannot be
    sampled, so pass a batch read of its source; otherwise skew is bounded only by micro-batch size.
    """
    joined = rows
    sample_source = sample_from or rows
    pending = deque(lookups)
    while pending:
        lineages = []
        while pending and _can_use_side_table(joined, pending[0]):
            lineages.append(pending.popleft().recipe)
        if lineages:
            joined = join_side_tables(joined, [lineage.files for lineage in lineages])
            for projection in (step for lineage in lineages for step in lineage.steps):
                joined = joined.selectExpr(*projection)
        elif (lookup := pending.popleft()).is_small:
            joined = _left_join(
                joined, F.broadcast(lookup.rows), lookup.key, lookup.null_is_key
            )
        elif sample_source.isStreaming:
            joined = _left_join(
                joined, lookup.rows.hint("merge"), lookup.key, lookup.null_is_key
            )
        else:
            salts = _HotKeySalts(sample_source, lookup.key)
            joined = salts.join(salts.add_to(joined), lookup)
    return joined


def join_on_unique_key(rows: DataFrame, lookup: Lookup) -> DataFrame:
    """Left-join `lookup` to `rows` whose join keys are unique and therefore need no salting."""
    strategy = "broadcast" if lookup.is_small else lookup.shuffle_strategy
    return _left_join(rows, lookup.rows.hint(strategy), lookup.key, lookup.null_is_key)


def semi_join(rows: DataFrame, lookup: Lookup) -> DataFrame:
    """Keep the rows whose key exists in `lookup`. Assumes that `rows` has no hot keys."""
    keys = lookup.rows.select(lookup.key).hint(
        "broadcast" if lookup.is_small else "merge"
    )
    return rows.join(keys, lookup.key, "left_semi")


def cluster_by(
    rows: DataFrame, key: str, sample_from: DataFrame | None = None
) -> DataFrame:
    """Partition and locally sort by `key`, salting hot keys, for efficient partial aggregation."""
    return (
        _HotKeySalts(sample_from or rows, key)
        .shuffle(rows)
        .drop("_salt")
        .sortWithinPartitions(key)
    )


def aggregate_pairs(
    rows: DataFrame,
    key: str,
    secondary_key: str,
    *aggregates: Column,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Aggregate by both keys and cluster by `key` as in `cluster_by`, using a single shuffle."""
    shuffled = _HotKeySalts(sample_from or rows, key).shuffle(
        rows, by=f"xxhash64({secondary_key})"
    )
    aggregated = shuffled.groupBy(key, "_salt", secondary_key).agg(*aggregates)
    return aggregated.drop("_salt").sortWithinPartitions(key, secondary_key)


class FactTable:
    """The large side of repeated lookup joins, shuffled at most once per join key.

    Use it as a context manager to unpersist the shuffled copies on exit. If `rows` is expensive to
    compute, pass a cheaper DataFrame with the same keys as `sample_from`.
    """

    def __init__(self, rows: DataFrame, sample_from: DataFrame | None = None):
        self.rows = rows
        self._salts = cache(partial(_HotKeySalts, sample_from or rows))
        self._shuffled: dict[str, DataFrame] = {}

    def __enter__(self) -> "FactTable":
        return self

    def __exit__(self, *_: object) -> None:
        for cached_df in self._shuffled.values():
            cached_df.unpersist()

    def clustered_by(self, key: str) -> DataFrame:
        """Return the rows partitioned by `key` with hot keys salted, persisted for later joins."""
        if key not in self._shuffled:
            self._shuffled[key] = self._salts(key).shuffle(self.rows).persist()
        return self._shuffled[key]

    def join(self, lookup: Lookup, then_by: str | None = None) -> DataFrame:
        """Left-join a lookup with non-null keys.

        A shuffle scatters all other keys, making later partial aggregation on them ineffective.
        If those aggregates are wider than the input rows, pass their grouping key as `then_by` to
        repartition by it first.
        """
        if lookup.is_small:
            rows = next(iter(self._shuffled.values()), self.rows)
            return join_lookups(rows.drop("_salt"), lookup)
        joined = self._salts(lookup.key).join(self.clustered_by(lookup.key), lookup)
        return self._salts(then_by).shuffle(joined).drop("_salt") if then_by else joined


class _HotKeySalts:
    """Salting scheme for the hot keys of one column.

    By default, a row's salt is derived from its partition id. This spreads out identical rows and
    stays deterministic across task retries.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._key = key
        self._hot_keys = F.broadcast(_find_hot_keys(rows, key))
        self._n_partitions = get_shuffle_partitions(rows.sparkSession)

    def add_to(self, rows: DataFrame, by: str = "spark_partition_id()") -> DataFrame:
        """Add a `_salt` column that assigns each row one of its key's salt values."""
        return self._with(rows, f"int(pmod({by}, coalesce(_n_salts, 1))) AS _salt")

    def shuffle(self, rows: DataFrame, by: str = "spark_partition_id()") -> DataFrame:
        """Salt the rows and repartition them by key and salt."""
        return self.add_to(rows, by).repartition(self._n_partitions, self._key, "_salt")

    def join(self, salted: DataFrame, lookup: Lookup) -> DataFrame:
        """Left-join on key and salt, replicating each lookup row for every salt of its key."""
        explode_salts_sql = (
            "explode(sequence(0, coalesce(_n_salts, 1) - 1)) AS _lookup_salt"
        )
        right = self._with(lookup.rows, explode_salts_sql).hint(lookup.shuffle_strategy)
        joined = _left_join(
            salted, right, self._key, lookup.null_is_key, "_salt = _lookup_salt"
        )
        return joined.drop("_salt", "_lookup_salt")

    def _with(self, rows: DataFrame, salt_sql: str) -> DataFrame:
        rows = _left_join(rows, self._hot_keys, self._key, null_is_key=True)
        return rows.selectExpr("*", salt_sql).drop("_n_salts")


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(
        spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(DEFAULT_MAX_BROADCAST_BYTES))
    )


def _get_side_table_limit(spark: SparkSession) -> int:
    # Default to the broadcast limit if one is set, since side tables are also read by every task.
    default = spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(DEFAULT_MAX_SIDE_TABLE_BYTES))
    return int(spark.conf.get(MAX_SIDE_TABLE_BYTES_KEY, default))


def _can_use_side_table(rows: DataFrame, lookup: Lookup) -> bool:
    return (
        lookup.is_read_by_tasks
        and not rows.isStreaming
        and (lookup.key, "bigint") in rows.dtypes
    )


def _left_join(
    left: DataFrame, right: DataFrame, key: str, null_is_key: bool, *conditions: str
) -> DataFrame:
    key_condition = f"{key} {'<=>' if null_is_key else '='} _lookup_key"
    join_condition = F.expr(" AND ".join([key_condition, *conditions]))
    return left.join(
        right.withColumnRenamed(key, "_lookup_key"), join_condition, "left"
    ).drop("_lookup_key")


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the keys that would fill over half a shuffle partition, with their salt counts.

    There are at most two hot keys per partition. They affect only partitioning, never the result,
    so each column is sampled once and its hot keys are cached for all joins on it.
    """
    spark = rows.sparkSession
    key_df = rows.select(key)
    n_slots = 2 * get_shuffle_partitions(spark)
    cache_key = (
        spark.sparkContext.applicationId,
        key_df.semanticHash(),
        *key_df.dtypes,
        n_slots,
    )
    hot_keys = dict(_hot_key_cache.copy()).get(cache_key)
    if hot_keys is None:
        sample = key_df.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        counts, metrics = checkpoint_with_metrics(
            sample.groupBy(key).agg(F.expr("count(*) AS _n")),
            total="coalesce(sum(_n), 1)",
        )
        n_salts_sql = f"int(ceil(_n / {metrics['total']} * {n_slots})) AS _n_salts"
        hot_keys = counts.selectExpr(key, n_salts_sql).filter("_n_salts > 1").collect()
        _hot_key_cache.append((cache_key, hot_keys))
    return local_table(
        spark, hot_keys, StructType([*key_df.schema]).add("_n_salts", "integer")
    )


def _value_bytes_sql(value: str, data_type: DataType) -> str:
    match data_type:
        case StringType() | BinaryType():
            return f"16L + coalesce(octet_length({value}), 0)"
        case StructType(fields=fields):
            sizes = (
                _value_bytes_sql(f"{value}.`{field.name}`", field.dataType)
                for field in fields
            )
            return " + ".join(["16L", *sizes])
        case AtomicType():
            return "8L"
        case ArrayType(elementType=NumericType()):
            return f"24L + coalesce(8L * array_size({value}), 0)"
        case ArrayType(elementType=element_type):
            merge_sql = f"(total, element) -> total + {_value_bytes_sql('element', element_type)}"
            return f"24L + coalesce(aggregate({value}, 0L, {merge_sql}), 0)"
    raise TypeError(f"Cannot measure {value} of type {data_type.simpleString()}")
