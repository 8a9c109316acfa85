"""Seeded hashes used as deterministic pseudorandom numbers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.functions.literals import sql_array, sql_double


def row_hash(columns: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniform 64-bit hash that depends only on the row's values, the seed and the salt.

    Unlike `rand`, it is stable across repartitioning and task retries. Hashes with different
    salts are independent, even with the same seed.
    """
    # Spark's hash skips nulls, so without the flags (1, null) and (null, 1) would collide.
    null_flags = [F.isnull(column) for column in columns]
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *columns, *null_flags)


def random_vector(key: str, length: int, seed: int) -> str:
    """Return SQL for an array of uniform values in [-0.5, 0.5], determined by key and seed."""
    hash_range = sql_double(2**64)
    return sql_array(
        f"xxhash64({seed}, {i}, {key}) / {hash_range}" for i in range(length)
    )
