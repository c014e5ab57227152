"""Convert Arrow list arrays to NumPy matrices. All vectors must be finite and non-zero."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VECTOR_BATCH_SIZE = 2048


def batch_by_dimension(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the rows into small batches in which every `vector` has the same dimension."""
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for dim in np.unique(dims):
            same_dim_batch = batch.filter(dims == dim)
            for start in range(0, same_dim_batch.num_rows, VECTOR_BATCH_SIZE):
                yield same_dim_batch.slice(start, VECTOR_BATCH_SIZE)


def to_scaled_matrix(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row per vector, and the L2 norms of its rows.

    Each float64 vector is scaled by a power of two to avoid overflow when squaring.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    if vectors.type.value_type == pa.float64():
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


def l2_normalize(vectors: pa.ListArray) -> np.ndarray:
    """Return the vectors as matrix rows with unit L2 norm."""
    matrix, norms = to_scaled_matrix(vectors)
    return matrix / norms[:, None]
