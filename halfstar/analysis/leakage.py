"""Detect data leakage between held-out ratings and earlier subsets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.lookup import Lookup, join_lookups, build_lookup
from halfstar.sources.tables import RATING_COLUMNS

# Each join key is wrapped in a struct, which makes the comparison null-safe.
_KEYS = {"pair": ("user_id", "movie_id"), "copy": RATING_COLUMNS}


def flag_overlap(ratings: DataFrame, subsets: Sequence[str]) -> DataFrame:
    """Return the rows of each `subset` after the first, flagging `overlap` with earlier subsets.

    The flag is "copy" if an earlier row is identical (null-safe), "pair" if one only shares the
    user and movie, and "none" otherwise. Only keys found in multiple subsets are joined back.
    """
    subset_position = F.array_position(F.lit(list(subsets)), F.col("subset"))
    keyed = ratings.withColumns(
        {"turn": subset_position, **{key: F.struct(*_KEYS[key]) for key in _KEYS}}
    )
    pair_lookup = _first_subset_by_key(keyed, "pair")
    duplicate_lookup = _first_subset_by_key(
        join_lookups(keyed, pair_lookup).filter("first_pair IS NOT NULL"), "copy"
    )
    overlap_expr = """CASE WHEN first_copy < turn THEN 'copy' WHEN first_pair < turn THEN 'pair'
        ELSE 'none' END AS overlap"""
    held_out = join_lookups(keyed.filter("turn > 1"), pair_lookup, duplicate_lookup)
    return held_out.selectExpr(*ratings.columns, overlap_expr)


def _first_subset_by_key(df: DataFrame, key: str) -> Lookup:
    """Build a lookup of the first subset for each `key` value found in multiple subsets."""
    first = F.min("turn").alias(f"first_{key}")
    last = F.max("turn").alias("last")
    shared_keys = df.groupBy(*_KEYS[key]).agg(first, last).filter(f"first_{key} < last")
    return build_lookup(
        shared_keys.select(F.struct(*_KEYS[key]).alias(key), f"first_{key}"), key
    )
