"""Top singular values of a sparse matrix that is too large to collect along either dimension.

Uses a block Krylov method (Musco and Musco, 2015): multiply a block of vectors by A'A, extend the
basis with the orthonormalised product, and estimate the singular values from A'A projected onto
that basis. The vectors stay in DataFrames; only their inner products are collected. A large matrix
is stored both by row and by column, and each basis block is written once, so an iteration transfers
only its own block.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.hashing import random_vector
from halfstar.functions.literals import sql_array
from halfstar.operators.lookup import (
    FactTable,
    Lookup,
    join_on_unique_key,
    build_lookup,
)
from halfstar.operators.matrices import compute_gram_matrix, times
from halfstar.operators.runs import Runs
from halfstar.operators.side_table import join_side_tables
from halfstar.sources.scratch import (
    write_scratch_with_metrics,
    drop_scratch_table,
    write_scratch_table,
)

OVERSAMPLING_VECTORS = 7
# Directions below this fraction of a block's squared norm are treated as floating-point noise.
RELATIVE_NOISE_TOLERANCE = 1e-13


class Spectrum(NamedTuple):
    """Top singular values in descending order, and the matrix's squared Frobenius norm."""

    values: list[float]
    energy: float


def leading_singular_values(
    entries_df: DataFrame,
    row_key: str,
    col_key: str,
    k: int,
    tolerance: float = 1e-3,
    max_steps: int = 30,
) -> Spectrum:
    """Compute the `k` largest singular values, or fewer if the matrix has fewer rows or columns.

    `entries_df` must have one `value` per distinct (`row_key`, `col_key`). Iteration stops when no
    singular value changes by more than the relative `tolerance`.
    """
    stored_df = (
        entries_df if Runs(entries_df).is_stored else write_scratch_table(entries_df)
    )
    with FactTable(stored_df) as matrix, Runs(stored_df) as runs:
        spectrum = _search(matrix, runs, row_key, col_key, k, tolerance, max_steps)
    if stored_df is not entries_df:
        drop_scratch_table(stored_df)
    return spectrum


def _search(
    matrix: FactTable,
    runs: Runs,
    row_key: str,
    col_key: str,
    k: int,
    tolerance: float,
    max_steps: int,
) -> Spectrum:
    block_size = k + OVERSAMPLING_VECTORS
    # Leading singular vectors concentrate on high-norm columns, so scale the random start by norm.
    init_sql = f"transform({random_vector(col_key, block_size, seed=0)}, x -> x * sqrt(energy)) AS vectors"
    entries_df = runs.by(col_key) if runs.suit() else matrix.rows
    energy_df = entries_df.groupBy(col_key).agg(F.expr("sum(value * value) AS energy"))
    state_df, metrics = write_scratch_with_metrics(
        energy_df.selectExpr("*", init_sql),
        energy="coalesce(sum(energy), 0)",
        n_columns="count(*)",
    )
    k = (
        matrix.rows.select(row_key)
        .distinct()
        .limit(min(k, metrics["n_columns"]))
        .count()
    )

    # `vectors` holds the `basis_size` basis vectors, followed by A'A times the latest basis block.
    basis_size = 0
    projected = np.zeros((0, 0))
    values = np.zeros(k)
    scratch_df, blocks = state_df, []
    for step in range(max_steps):
        gram = compute_gram_matrix(state_df, "vectors", basis_size + block_size)
        if basis_size:
            projected = np.pad(projected, (0, block_size))
            projected[:, -block_size:] = gram[:basis_size, basis_size:]
            projected[-block_size:, :] = gram[basis_size:, :basis_size]
            previous_values = values
            values = _compute_ritz_values(projected, gram[:basis_size, :basis_size], k)
            if np.all(np.abs(values - previous_values) <= tolerance * values):
                break
        coefficients = _orthonormalise_directions(gram, basis_size)
        block_size = coefficients.shape[1]
        if not block_size:
            break
        block_col = f"block_{step}"
        previous_df = scratch_df
        blocks.append(
            build_lookup(
                state_df.select(
                    col_key, times("vectors", coefficients).alias(block_col)
                ),
                col_key,
            )
        )
        left_block = build_lookup(
            _multiply(matrix, runs, blocks[-1], row_key, block_size), row_key
        )
        product_df = _multiply(matrix, runs, left_block, col_key, block_size)
        if runs.suit(*blocks):
            scratch_df = write_scratch_table(product_df)
            vectors = F.concat(*(f"block_{n}" for n in range(len(blocks))), "product")
            state_df = join_side_tables(
                scratch_df, [block.side_table for block in blocks]
            )
            state_df = state_df.select(col_key, vectors.alias("vectors"))
        else:
            vectors = F.concat(
                F.slice("vectors", 1, basis_size), block_col, "product"
            ).alias("vectors")
            extended_df = join_on_unique_key(state_df, blocks[-1]).join(
                product_df, col_key
            )
            scratch_df = state_df = write_scratch_table(
                extended_df.select(col_key, vectors)
            )
        drop_scratch_table(previous_df)
        basis_size += block_size
    else:
        raise RuntimeError(f"The singular values did not settle in {max_steps} steps")
    drop_scratch_table(scratch_df)
    return Spectrum(values.tolist(), metrics["energy"])


def _multiply(
    matrix: FactTable, runs: Runs, vectors: Lookup, output_key: str, block_size: int
) -> DataFrame:
    if runs.suit(vectors):
        terms = [f"part_{j}" for j in range(block_size)]
        terms_df = runs.sums(
            output_key,
            ["value"],
            vectors,
            lambda xs, value: (value * x for x in xs),
            terms,
        )
    else:
        terms = [f"value * {vectors.rows.columns[1]}[{j}]" for j in range(block_size)]
        terms_df = matrix.join(vectors)
    sums_sql = sql_array(f"sum({term})" for term in terms)
    return terms_df.groupBy(output_key).agg(F.expr(f"{sums_sql} AS product"))


def _orthonormalise_directions(gram: np.ndarray, basis_size: int) -> np.ndarray:
    """Return coefficients mapping the stored vectors to an orthonormal block orthogonal to the basis."""
    cross_gram = gram[:basis_size, basis_size:]
    block_gram = gram[basis_size:, basis_size:]
    projection = np.linalg.solve(gram[:basis_size, :basis_size], cross_gram)
    eigvals, eigvecs = np.linalg.eigh(block_gram - cross_gram.T @ projection)
    keep = eigvals > RELATIVE_NOISE_TOLERANCE * np.trace(block_gram)
    return np.vstack([-projection, np.eye(len(block_gram))]) @ (
        eigvecs[:, keep] / np.sqrt(eigvals[keep])
    )


def _compute_ritz_values(
    projected: np.ndarray, basis_gram: np.ndarray, k: int
) -> np.ndarray:
    """Estimate the top `k` singular values, correcting for loss of orthogonality in the basis."""
    whitening = np.linalg.inv(np.linalg.cholesky(basis_gram))
    eigvals = np.pad(
        np.linalg.eigvalsh(whitening @ projected @ whitening.T)[::-1], (0, k)
    )[:k]
    return np.sqrt(
        np.where(eigvals > RELATIVE_NOISE_TOLERANCE * eigvals[0], eigvals, 0)
    )
