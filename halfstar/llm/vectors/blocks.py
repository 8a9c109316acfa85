"""A tall matrix of centred vectors, stored as row blocks and multiplied with MLlib's BlockMatrix.

Blocks are transferred between NumPy and the JVM as Arrow columns in MLlib's own layout. PySpark's
constructor and its `blocks` property would convert every entry to a Python float, so this module
calls the underlying JVM methods directly.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from halfstar.llm.tasks import Columns, map_partitions
from halfstar.sources.scratch import checkpoint_with_metrics

# During a multiplication, each task holds its blocks from both operands in memory.
VALUES_PER_BLOCK = 2**20
VALUES_PER_TASK = 2**23

_DENSE = 1


class RowBlocks:
    """Row blocks of `vector` minus `mean`, checkpointed once so that they survive executor loss.

    `labels` names non-null bigint columns. Each is appended to the matrix as two columns, its high
    and low 32 bits, which doubles represent exactly. `times` passes them through with their rows,
    so the product needs no join. The last block of a partition may be partial, which does not
    affect the products.
    """

    def __init__(self, rows: DataFrame, mean: np.ndarray, labels: Sequence[str]):
        self._spark = rows.sparkSession
        self._labels = list(labels)
        self._dimension = len(mean)
        self._width = len(mean) + 2 * len(labels)
        self._height = rows_per_block = max(1, VALUES_PER_BLOCK // self._width)

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            chunks = (
                np.hstack(
                    [
                        as_matrix(batch["vector"], len(mean)) - mean,
                        _labels_to_uint32_pairs(batch, labels),
                    ]
                )
                for batch in batches
            )
            for block_index, block in enumerate(_rechunk_rows(chunks, rows_per_block)):
                yield {
                    "part": [TaskContext.get().partitionId()],
                    "place": [block_index],
                    **_to_block_column(block),
                }

        blocks, metrics = checkpoint_with_metrics(
            map_partitions(
                rows.select("vector", *labels),
                build_blocks,
                _block_schema("part int, place int"),
            ),
            n_parts="coalesce(max(part), 0) + 1",
            n_places="coalesce(max(place), 0) + 1",
        )
        self._blocks = blocks.selectExpr(
            f"place * {metrics['n_parts']} + part AS number", "block"
        )
        self._n_blocks = metrics["n_parts"] * metrics["n_places"]
        self._n_tasks = math.ceil(self._n_blocks * VALUES_PER_BLOCK / VALUES_PER_TASK)

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix `X.T @ X` of the centred vectors."""
        tall_matrix = _to_block_matrix(
            self._blocks, "number, 0", (self._height, self._width), (self._n_blocks, 1)
        )
        # The product is a single block, so one task would process all rows unless the inner
        # dimension is split. Only the JVM's `multiply` exposes that option.
        n_splits = max(self._n_tasks, self._blocks.rdd.getNumPartitions())
        product = _jvm(tall_matrix.transpose()).multiply(_jvm(tall_matrix), n_splits)
        blocks = _iter_matrices(
            _get_matrix_blocks(BlockMatrix(product, self._width, self._width)).toArrow()
        )
        total = sum(blocks, np.zeros((self._width, self._width)))
        return total[: self._dimension, : self._dimension]

    def times(self, matrix: np.ndarray) -> DataFrame:
        """Multiply each row by a local matrix, returning its labels and the product as `vector`.

        MLlib partitions a product on a square grid, so a single column of blocks would get only the
        square root of the tasks it needs. The blocks are therefore rearranged into a square grid
        and multiplied by a block-diagonal matrix of copies of `matrix`.
        """
        labels, n_columns = self._labels, matrix.shape[1]
        augmented = np.zeros((self._width, n_columns + 2 * len(labels)))
        augmented[: self._dimension, :n_columns] = matrix
        augmented[self._dimension :, n_columns:] = np.eye(2 * len(labels))

        def replicate_matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                yield from (
                    {"id": [i], **_to_block_column(augmented)}
                    for i in batch["id"].to_pylist()
                )

        def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for block in _iter_matrices(batch):
                    uint32_pairs = np.ascontiguousarray(block[:, n_columns:], np.uint32)
                    label_columns = dict(
                        zip(labels, uint32_pairs.view(np.int64).T, strict=True)
                    )
                    yield label_columns | {"vector": as_vectors(block[:, :n_columns])}

        grid_size = math.isqrt(self._n_blocks - 1) + 1
        diagonal_indices = self._spark.range(grid_size, numPartitions=self._n_tasks)
        diagonal_blocks = map_partitions(
            diagonal_indices, replicate_matrix, _block_schema("id bigint")
        )
        right = _to_block_matrix(
            diagonal_blocks, "id, id", augmented.shape, (grid_size, grid_size)
        )
        index_sql = f"number DIV {grid_size}, number % {grid_size}"
        left = _to_block_matrix(
            self._blocks, index_sql, (self._height, self._width), (grid_size, grid_size)
        )
        schema = ", ".join(
            [*(f"`{name}` bigint" for name in labels), "vector array<double>"]
        )
        return map_partitions(
            _get_matrix_blocks(left.multiply(right)), unpack_blocks, schema
        )


def as_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """View a column of equal-length arrays as the rows of a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), dimension)


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to a column of arrays."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _labels_to_uint32_pairs(batch: pa.RecordBatch, labels: Sequence[str]) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy() for name in labels]).view(np.uint32)


def _rechunk_rows(
    chunks: Iterator[np.ndarray], rows_per_block: int
) -> Iterator[np.ndarray]:
    """Regroup rows into blocks of `rows_per_block`, with any remainder in a final partial block."""
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(map(len, buffer)) >= rows_per_block:
            rows = np.vstack(buffer)
            *full_blocks, remainder = np.split(
                rows, range(rows_per_block, len(rows) + 1, rows_per_block)
            )
            yield from full_blocks
            buffer = [remainder]
    if sum(map(len, buffer)):
        yield np.vstack(buffer)


def _block_schema(keys: str) -> StructType:
    return StructType.fromDDL(keys).add("block", MatrixUDT())


def _to_block_column(matrix: np.ndarray) -> Columns:
    """Encode a dense matrix as a single-row `block` column, in column-major order."""
    fields = {
        "type": [_DENSE],
        "numRows": [matrix.shape[0]],
        "numCols": [matrix.shape[1]],
        "colPtrs": [None],
        "rowIndices": [None],
        "values": as_vectors(matrix.T.reshape(1, -1)),
        "isTransposed": [False],
    }
    schema = pa.schema(list(to_arrow_type(MatrixUDT.sqlType())))
    return {"block": pa.record_batch(fields, schema=schema).to_struct_array()}


def _iter_matrices(rows: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
    for block in rows["block"]:
        shape = block["numRows"].as_py(), block["numCols"].as_py()
        order = "C" if block["isTransposed"].as_py() else "F"
        yield block["values"].values.to_numpy().reshape(shape, order=order)


def _to_block_matrix(
    blocks: DataFrame, place: str, block_shape: tuple[int, int], grid: tuple[int, int]
) -> BlockMatrix:
    """Build a BlockMatrix, where `place` is SQL for each block's row and column index in `grid`."""
    indexed_blocks = blocks.selectExpr(
        f"CAST(struct({place}) AS struct<i: bigint, j: bigint>)", "block"
    )
    shape = (size * n for size, n in zip(block_shape, grid, strict=True))
    java_matrix = callMLlibFunc(
        "createBlockMatrix", indexed_blocks, *block_shape, *shape
    )
    return BlockMatrix(java_matrix, *block_shape)


def _get_matrix_blocks(matrix: BlockMatrix) -> DataFrame:
    return (
        callMLlibFunc("getMatrixBlocks", _jvm(matrix))
        .toDF("place", "block")
        .select("block")
    )


def _jvm(matrix: BlockMatrix) -> object:
    return matrix._java_matrix_wrapper._java_model
