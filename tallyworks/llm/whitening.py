"""PCA whitening: project embeddings onto the top principal components and scale to unit variance.

The covariance matrix is never materialized. Vectors are checkpointed once as dense blocks, and the
eigensolver (see ``jacobi_davidson``) requests matrix products a few columns at a time. Each task
centres its blocks before multiplying, so a large common offset causes no loss of precision. Partial
results are summed by tree aggregation, so the data collected to the driver depends only on the
dimensionality.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import counts_to_offsets, to_bytes
from tallyworks.llm.jacobi_davidson import leading_eigenpairs, residual_tolerance
from tallyworks.llm.workers import map_batches, broadcast_value
from tallyworks.session import materialize

COMPONENTS = 8

_BLOCK_BYTES = 1 << 20
_TASK_BYTES = 128 << 20
_FAN_IN = 64


@dataclass(frozen=True)
class Whitening:
    """Fitted transform. ``components`` has unit-norm columns, sorted by descending variance."""

    rows: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)


def filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Keep rows whose ``embedding`` is non-null and contains only finite values."""
    is_finite = "ifnull(abs(double(entry)) < double('inf'), false)"
    return embeddings.filter(f"forall(embedding, entry -> {is_finite})")


def fit_whitening(embeddings: DataFrame, num_components: int = COMPONENTS) -> Whitening:
    """Fit the top principal components of the population covariance of all valid embeddings.

    Rows are not deduplicated, and shorter vectors are zero-padded to the maximum length.
    Zero-variance directions cannot be whitened and are dropped, so small, constant or empty inputs
    yield fewer components or none. Components with equal variance form an arbitrary orthonormal
    basis of their eigenspace. Each component's largest-magnitude entry is positive. Columns other
    than ``embedding`` are ignored.
    """
    if num_components < 1:
        raise ValueError("at least one component is needed")
    vectors = filter_valid_embeddings(embeddings).select(
        F.col("embedding").cast("array<double>")
    )
    num_rows, dimensions = vectors.agg(
        F.count("*"), F.zeroifnull(F.max(F.size("embedding")))
    ).first()
    if not dimensions:
        return Whitening(num_rows, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0)
    covariance = Covariance(vectors, num_rows, dimensions)
    eigvals, eigvecs = leading_eigenpairs(covariance.times, dimensions, num_components)
    eigvecs *= np.sign(eigvecs[np.abs(eigvecs).argmax(axis=0), np.arange(len(eigvals))])
    has_variance = eigvals > residual_tolerance(dimensions) * eigvals[0]
    return Whitening(
        num_rows,
        covariance.mean,
        eigvecs[:, has_variance],
        eigvals[has_variance],
        covariance.trace(),
    )


def whiten(embeddings: DataFrame, whitening: Whitening) -> DataFrame:
    """Filter to valid embeddings and add ``whitened``, an array with one value per component.

    Rows are transformed independently, including duplicates and rows with null ids. Values beyond
    the fitted dimensions are ignored. An existing ``whitened`` is replaced and all other columns
    are preserved. Empty input produces an empty result.
    """
    scaled_components = whitening.components / np.sqrt(whitening.variances)
    get_broadcast = broadcast_value(
        embeddings.sparkSession, (whitening.mean, scaled_components)
    )

    def project(vectors):
        mean, projection_matrix = get_broadcast()
        projected = (_to_matrix(vectors, len(mean)) - mean) @ projection_matrix
        offsets = counts_to_offsets(np.full(len(vectors), projection_matrix.shape[1]))
        return pa.ListArray.from_arrays(offsets, projected.ravel())

    truncated = F.slice(
        F.col("embedding").cast("array<double>"), 1, len(whitening.mean)
    )
    return filter_valid_embeddings(embeddings).withColumn(
        "whitened", F.arrow_udf(project, "array<double>")(truncated)
    )


class Covariance:
    """Matrix-free covariance operator over a DataFrame of vectors. Each operation is one pass."""

    def __init__(self, vectors: DataFrame, num_rows: int, dimensions: int) -> None:
        # Shift by the first vector so that equal values cancel exactly and the sums stay small.
        shift = _to_matrix(
            pa.array([vectors.first()[0]], pa.list_(pa.float64())), dimensions
        )[0]

        def pack_blocks(batch):
            rows_per_block = max(_BLOCK_BYTES // (8 * dimensions), 1)
            for start in range(0, len(batch), rows_per_block):
                block = (
                    _to_matrix(
                        batch["embedding"][start : start + rows_per_block], dimensions
                    )
                    - shift
                )
                yield [[block.tobytes()]]

        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        total_bytes = 8 * num_rows * dimensions
        num_partitions = max(
            total_bytes // _TASK_BYTES, min(parallelism, total_bytes // _BLOCK_BYTES), 1
        )
        self._blocks = materialize(
            map_batches(vectors, pack_blocks, "block binary")
        ).coalesce(num_partitions)
        self._rows = num_rows
        self._dimensions = dimensions
        self._tasks = num_partitions
        self._centre = np.zeros(dimensions)
        self._centre = self._average(lambda block: block.sum(axis=0))
        self.mean = shift + self._centre

    def times(self, columns: np.ndarray) -> np.ndarray:
        """Multiply the covariance matrix by ``columns``."""
        return self._average(lambda block: block.T @ (block @ columns)).reshape(
            columns.shape
        )

    def trace(self) -> float:
        """Return the total variance across all dimensions."""
        return float(self._average(lambda block: np.square(block).sum())[0])

    def _average(self, block_func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum ``block_func`` over all centred blocks and divide by the row count."""
        centre = self._centre
        dimensions = self._dimensions
        partial_sums = _sum_blocks_per_partition(
            self._blocks, lambda flat: block_func(flat.reshape(-1, dimensions) - centre)
        )
        num_partitions = self._tasks
        while num_partitions > _FAN_IN:
            num_partitions = -(-num_partitions // _FAN_IN)
            partial_sums = _sum_blocks_per_partition(
                partial_sums.repartition(num_partitions), lambda flat: flat
            )
        return sum(_iter_blocks(partial_sums.toArrow().to_batches())) / self._rows


def _sum_blocks_per_partition(
    blocks: DataFrame, block_func: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Sum ``block_func`` over the blocks of each partition, emitting one block unless it is empty."""

    def sum_partition(batches):
        totals = map(block_func, _iter_blocks(batches))
        if (first := next(totals, None)) is not None:
            yield pa.record_batch({"block": [sum(totals, first).tobytes()]})

    return blocks.mapInArrow(sum_partition, blocks.schema)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        data, offsets = to_bytes(batch["block"])
        yield from np.split(data.view(np.float64), offsets[1:] // 8)[:-1]


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions))
    has_value = np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix
