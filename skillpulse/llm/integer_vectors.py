"""Vectors of integers: real vectors scaled, rounded down and checked."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False))), F.lit(False))


def rounded_down(vector: Column, scale: int) -> Column:
    """Every component times ``scale``, rounded down to an integer."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def widest(vectors: DataFrame, vector: str) -> int:
    """The most components that a vector has; 0 without vectors."""
    return vectors.agg(F.max(F.size(vector))).first()[0] or 0


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """A list column as rows of ``width`` integers; shorter lists end in zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(lengths.size, width)
    out = np.zeros((lengths.size, width), np.int64)
    ends = np.cumsum(lengths)
    out[np.repeat(np.arange(lengths.size), lengths), np.arange(values.size) - np.repeat(ends - lengths, lengths)] = values
    return out
