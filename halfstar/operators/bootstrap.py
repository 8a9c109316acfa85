"""Single-pass bootstrap confidence interval for root mean squared error (RMSE)."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

N_RESAMPLES = 2_000
PERCENTILES = (2.5, 97.5)
UNITS_PER_BLOCK = 128
# Number of random bits per draw, used to index a table of Poisson quantiles.
DRAW_BITS = 14


class ErrorInterval(NamedTuple):
    """RMSE over `n_scored` predictions, with the bounds of its 95% confidence interval."""

    n_scored: int
    rmse: float | None = None
    rmse_low: float | None = None
    rmse_high: float | None = None


def bootstrap_rmse(sampling_units: DataFrame, seed: int) -> ErrorInterval:
    """Compute the RMSE and its confidence interval using a Poisson bootstrap.

    Each row of `sampling_units` holds the summed `squared_error` of `n_scored` predictions and is
    resampled as a whole. It gets a Poisson-distributed weight in each resample, so tasks sample
    independently and return only two sums per resample. Weights are derived from the row's random
    64-bit `ticket`, so they do not depend on partitioning.
    """
    multipliers = (
        np.random.default_rng(seed).integers(2**64, size=N_RESAMPLES, dtype=np.uint64)
        | 1
    )
    poisson_cdf = np.cumsum([1 / math.e / math.factorial(n) for n in range(DRAW_BITS)])
    quantiles = (
        np.searchsorted(poisson_cdf, (np.arange(2**DRAW_BITS) + 0.5) / 2**DRAW_BITS)
        * 1.0
    )

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Column 0 holds the sums for the original sample.
        sums = np.zeros((2, 1 + N_RESAMPLES))
        for batch in batches:
            unit_seeds, *metrics = (column.to_numpy() for column in batch.columns)
            values = np.array(metrics)
            sums[:, 0] += values.sum(axis=1)
            for start in range(0, batch.num_rows, UNITS_PER_BLOCK):
                block = slice(start, start + UNITS_PER_BLOCK)
                draws = np.outer(unit_seeds[block].view(np.uint64), multipliers) >> (
                    64 - DRAW_BITS
                )
                sums[:, 1:] += values[:, block] @ quantiles.take(draws.view(np.int64))
        yield pa.record_batch(
            [np.arange(1 + N_RESAMPLES), *sums], ["resample", "n", "error"]
        )

    partial_sums = sampling_units.select(
        "ticket", "n_scored", "squared_error"
    ).mapInArrow(resample_partition, "resample bigint, n double, error double")
    totals = (
        partial_sums.groupBy("resample")
        .sum("n", "error")
        .filter("`sum(n)` > 0")
        .collect()
    )
    if not totals:
        return ErrorInterval(0)
    _, counts, squared_errors = np.transpose(sorted(totals))
    rmse, *resampled_rmses = np.sqrt(squared_errors / counts).tolist()
    return ErrorInterval(
        int(counts[0]), rmse, *np.percentile(resampled_rmses, PERCENTILES).tolist()
    )
