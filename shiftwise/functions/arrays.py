"""NumPy helpers used inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# A multiple of the row block sizes used by BLAS kernels.
_TILE_ROWS = 192

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_SMALL_DIGAMMAS = (
    np.concatenate([[np.nan, 0.0], np.cumsum(1.0 / np.arange(1, 1023))])
    - np.euler_gamma
)


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute ``1 / (1 + exp(-margin))``."""
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-margin))


def signed_log1p(x: np.ndarray) -> np.ndarray:
    """Compute ``sign(x) * ln(1 + |x|)``."""
    result = np.abs(x)
    return np.copysign(np.log1p(result, out=result), x, out=result)


def digamma(counts: np.ndarray) -> np.ndarray:
    """Evaluate digamma at positive integers, using harmonic numbers or, for large inputs, the asymptotic series."""
    counts = np.atleast_1d(counts)
    values = _SMALL_DIGAMMAS.take(counts, mode="clip")
    is_large = counts >= len(_SMALL_DIGAMMAS)
    if is_large.any():
        x = counts[is_large].astype(np.float64)
        values[is_large] = np.log(x) - 1 / (2 * x) - 1 / (12 * x**2)
    return values


def deterministic_matmul(x: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``x @ matrix`` so that each result row is bitwise identical regardless of the surrounding rows.

    BLAS uses a different summation order for partial blocks at the edge of a matrix. Identical rows could then
    score one ULP apart and fall on opposite sides of a threshold, so the rows are padded to full tiles. This is
    sufficient with the single BLAS thread that Spark gives each task.
    """
    result = np.empty((len(x), *matrix.shape[1:]))
    tile = np.zeros((_TILE_ROWS, x.shape[1]))
    for start in range(0, len(x), _TILE_ROWS):
        rows = x[start : start + _TILE_ROWS]
        tile[: len(rows)] = rows
        result[start : start + _TILE_ROWS] = (tile @ matrix)[: len(rows)]
    return result


def _mix64(state: np.ndarray) -> np.ndarray:
    state = state + _GOLDEN_GAMMA
    state ^= state >> np.uint64(30)
    state *= _MIX_1
    state ^= state >> np.uint64(27)
    state *= _MIX_2
    state ^= state >> np.uint64(31)
    return state


def hashed_bits(
    ids: np.ndarray, seed: int, streams: np.ndarray | int, n_bits: int
) -> np.ndarray:
    """Return pseudorandom integers below ``2**n_bits``, one row per stream and one column per id.

    Values are keyed by id rather than row position, so retried tasks produce the same values.
    """
    stream_keys = _mix64(
        _mix64(np.array([seed]).astype(np.uint64))
        + np.atleast_1d(streams).astype(np.uint64)
    )
    state = _mix64(stream_keys[:, None] ^ _mix64(ids.astype(np.uint64)))
    return (state >> np.uint64(64 - n_bits)).view(np.int64)


def hashed_uniform(ids: np.ndarray, seed: int, streams: np.ndarray | int) -> np.ndarray:
    """Return ``hashed_bits`` scaled to uniform values in [0, 1)."""
    return hashed_bits(ids, seed, streams, 53) * 2.0**-53


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a float64 matrix."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(list_array), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(matrix).ravel())
