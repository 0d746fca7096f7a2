"""Embedding vectors as whole numbers, so that scores and distances are exact and alike on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Below this, sums of products of up to 8,192 components are exact as doubles.
MOST = 1 << 20


def integer_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """(``id``, ``vector``): each component x as floor(scale * x), taken as a double.

    Vectors that are null or hold a null or non-finite component are left out. A finite component
    whose result is beyond a million raises an error.
    """

    def whole(x: Column) -> Column:
        value = F.floor(x.cast("double") * scale)
        return F.when(F.abs(value) < MOST, value.cast("int")).otherwise(
            F.raise_error(F.lit(f"a vector component times {scale} is beyond {MOST}")).cast("int"))

    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), F.transform(vector_col, whole).alias("vector"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as one row per vector; shorter vectors end in zeros, and longer ones are cut at ``width``."""
    length = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy()
    if (length == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(length), width), values.dtype)
    row = np.repeat(np.arange(len(length)), length)
    at = np.arange(len(values)) - np.repeat(np.cumsum(length) - length, length)
    inside = at < width
    out[row[inside], at[inside]] = values[inside]
    return out
