"""Embedding vectors of a table as arrays, batch by batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def usable(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values (n x ``dims``) of the vectors that have ``dims`` components, none null or non-finite."""
    whole = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), dims), False).to_numpy(zero_copy_only=False))
    values = column.take(pa.array(whole)).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
    values = values if values.dtype == np.float32 else values.astype(np.float64)
    finite = np.isfinite(values).all(axis=1)
    return whole[finite], values[finite]


def scaled(values: np.ndarray, factor: int, largest: int) -> np.ndarray:
    """floor(factor * x) of every component, as doubles that hold whole numbers."""
    whole = np.floor(values.astype(np.float64) * factor)
    if len(whole) and np.abs(whole).max() > largest:
        raise ValueError(f"A component exceeds {largest / factor}; scale the vectors down so that integer scores stay exact")
    return whole
