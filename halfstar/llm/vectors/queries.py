"""Spark jobs that process the embeddings in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.literals import sql_array, sql_double
from halfstar.llm.tables import read_corpus_table
from halfstar.llm.vectors.deviation import (
    DEVIATION_TERMS,
    deviation_sql,
    with_deviation_terms,
)
from halfstar.llm.vectors.whitening import (
    identity_error,
    sum_vectors,
    filter_valid_vectors,
    whiten,
)

N_COMPONENTS = 32

# Entries are quantized to integers in steps of 1/64, so that their sums are exact in any order.
STEPS_PER_UNIT = 64
CODE_OF_ZERO = 1_000_000


def whitened_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = N_COMPONENTS
) -> DataFrame:
    """Return whitened coordinates, with one row per embedding and leading principal component.

    Each row also has the embedding count `n`, the component's explained variance ratio `explained`,
    and the `identity_error` of the whole result. `deviation` is the exact squared distance of the
    quantized embedding from the mean, times n squared. It is null on 64-bit overflow, which occurs
    at tens of millions of rows; `wide_deviation` holds the same value as a decimal.
    """
    vectors, dimension = filter_valid_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    quantize_sql = f"floor({STEPS_PER_UNIT} * entry) + {sql_double(CODE_OF_ZERO)}"
    quantized = vectors.selectExpr(
        "vec_id", f"transform(vector, entry -> {quantize_sql}) AS vector"
    )
    totals = sum_vectors(quantized, dimension)
    with_terms = with_deviation_terms(quantized, totals)
    whitened, model = whiten(
        with_terms, totals, n_components, ["vec_id", *DEVIATION_TERMS]
    )

    variance_ratios = (
        f"CAST({sql_array(map(sql_double, model.explained))} AS array<double>)"
    )
    df = whitened.selectExpr(
        "vec_id", "vector", f"{deviation_sql(totals)} AS wide_deviation"
    )
    df = df.selectExpr("*", "try_cast(wide_deviation AS bigint) AS deviation")
    return df.selectExpr("* EXCEPT (vector)", "posexplode(vector)").selectExpr(
        "vec_id",
        "pos + 1 AS component",
        f"{totals.n}L AS n",
        "deviation",
        "col AS whitened",
        f"{variance_ratios}[pos] AS explained",
        f"{sql_double(identity_error(whitened, len(model.variances)))} AS identity_error",
        "wide_deviation",
    )
