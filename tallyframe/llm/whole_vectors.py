"""Vectors of whole numbers, which give the same distances and products on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, scale: int, below: float) -> DataFrame:
    """``vec_id``, ``label``, and ``vector``: ``embedding`` times ``scale``, rounded down.

    Rows take no part if the vector is null or empty, or holds a null or a non-finite number. Nor do
    those whose squares add up to ``below`` or more, as their products would not be exact.
    """
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    return (rows.where("embedding is not null and size(embedding) > 0")
            .where(~F.exists("embedding", odd))
            .select(F.col("vec_id").cast("long").alias("vec_id"), "label", scaled.alias("vector"))
            .where(squares < below))


def usual_length(rows: DataFrame) -> tuple[int, int]:
    """How many components most vectors have, and how many have so many; the smaller number on a
    tie, zeros without rows."""
    first = (rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"))
             .orderBy(F.desc("n"), "size").first())
    return (first["size"], first["n"]) if first else (0, 0)


def matrix(column: pa.Array, kind=np.int64) -> np.ndarray:
    """A list column whose lists are equally long, as one row for each list."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def lists(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as a list column."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))
