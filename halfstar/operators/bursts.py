"""Sessionisation and peak activity per key, for event histories of any length."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Length of a time chunk, as a multiple of its overlap with the next chunk.
LOOKAHEADS_PER_CHUNK = 48


def compute_session_stats(
    df: DataFrame, key: str, time_col: str, session_gap: int, window_size: int
) -> DataFrame:
    """Compute `n_sessions` and `n_peak` for each key with a non-null timestamp.

    Timestamps must be integers. A gap longer than `session_gap` ends a session. `n_peak` is the
    maximum row count in any sliding window [t, t + `window_size`). Both metrics need only a bounded
    lookahead, so histories are split into time chunks that each overlap the start of the next.
    A chunk has at most one row per time unit.
    """
    lookahead = max(session_gap, window_size)
    chunk_size = LOOKAHEADS_PER_CHUNK * lookahead
    event_counts = (
        df.select(key, F.col(time_col).alias("moment"))
        .dropna()
        .groupBy(key, "moment")
        .count()
    )
    chunks_sql = f"sequence(floor((moment - {lookahead}) / {chunk_size}), floor(moment / {chunk_size}))"
    chunked = event_counts.selectExpr("*", f"explode({chunks_sql}) AS chunk")

    window_spec = Window.partitionBy(key, "chunk").orderBy("moment")
    # Subtract two running totals, because Spark would re-sum a sliding frame for every row.
    total_at_start, total_at_end = (
        F.zeroifnull(
            F.sum("count").over(
                window_spec.rangeBetween(Window.unboundedPreceding, end)
            )
        )
        for end in (-1, window_size - 1)
    )
    gap_to_next = F.lead("moment").over(window_spec) - F.col("moment")
    windowed = chunked.withColumns(
        {"in_span": total_at_end - total_at_start, "pause": gap_to_next}
    )
    return (
        windowed.filter(f"chunk = floor(moment / {chunk_size})")
        .groupBy(key)
        .agg(
            F.expr(f"count_if(pause IS NULL OR pause > {session_gap}) AS n_sessions"),
            F.expr("max(in_span) AS n_peak"),
        )
    )
