"""Count aggregations: shares of group totals and zero-filled counts per label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.literals import local_table
from halfstar.operators.lookup import join_lookups, build_lookup
from halfstar.sources.scratch import checkpoint


def with_share(counts: DataFrame, count_col: str, within: str) -> DataFrame:
    """Add a `share` column: `count_col` divided by its total over the row's `within` group."""
    counts = checkpoint(counts)
    totals = counts.groupBy(within).agg(F.sum(count_col).alias("_total"))
    joined = join_lookups(counts, build_lookup(totals, within, null_is_key=True))
    return joined.select(*counts.columns, F.expr(f"{count_col} / _total AS share"))


def count_by_label(
    rows: DataFrame, by: str, labels: Sequence[str], **count_exprs: str
) -> DataFrame:
    """Compute the named SQL counts for each of `labels` in column `by`, with 0 for absent labels."""
    all_labels = local_table(
        rows.sparkSession, [[label] for label in labels], f"{by} string"
    )
    counts = rows.groupBy(by).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items())
    )
    return all_labels.join(counts, by, "left").fillna(0)
