"""Top-k unseen items per user from a global ranking."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.ordering import ascending_nulls_last, top_k_rows_per_group
from halfstar.sources.scratch import checkpoint

PAGE_SIZE = 64


def find_top_unseen_ranks(
    users_df: DataFrame, seen_df: DataFrame, n_ranks: int, k: int
) -> DataFrame:
    """Return a row for each of a user's `k` lowest unseen `rank` values, with its `position`.

    `seen_df` has `user_id` and `rank`, which ranges from 0 to `n_ranks` - 1. The ranking is split
    into pages, with one bitmask of seen ranks per user and page. Most users need only the first
    page, and each nearly exhausted page adds the following pages as candidates. The result is
    therefore exact even for a user who has seen almost everything, and that user's pages are still
    distributed across tasks.
    """
    masks_df = checkpoint(
        seen_df.groupBy("user_id", F.expr(f"rank DIV {PAGE_SIZE} AS page")).agg(
            F.expr(f"bit_or(shiftleft(1L, int(rank % {PAGE_SIZE}))) AS mask")
        )
    )
    min_unseen_per_page = min(k, PAGE_SIZE // 2)
    exhausted_pages_df = masks_df.filter(
        f"{PAGE_SIZE} - bit_count(mask) < {min_unseen_per_page}"
    ).drop("mask")
    next_pages_sql = f"explode(sequence(page + 1, page + {math.ceil(k / min_unseen_per_page)})) AS page"
    unset_bits_sql = f"filter(sequence(0, {PAGE_SIZE - 1}), bit -> getbit(coalesce(mask, 0), bit) = 0)"
    candidates_df = (
        exhausted_pages_df.union(users_df.selectExpr("user_id", "-1L"))
        .selectExpr("user_id", next_pages_sql)
        .distinct()
        .join(masks_df, ["user_id", "page"], "left")
        .selectExpr("*", f"explode(slice({unset_bits_sql}, 1, {k})) AS bit")
        .selectExpr("user_id", f"page * {PAGE_SIZE} + bit AS rank")
        .filter(f"rank < {n_ranks}")
    )
    return users_df.join(
        top_k_rows_per_group(candidates_df, "user_id", ascending_nulls_last("rank"), k),
        "user_id",
    )
