"""What searches over embedding tables share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is complete: not null, no null or non-finite
    component, and of the table's most frequent length."""
    x = F.col(vector)
    complete = df.where(
        x.isNotNull() & (F.size(x) > 0) & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    )
    length = complete.groupBy(F.size(x).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return complete.where(F.size(x) == (length["length"] if length else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as rows of doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def bounded_sample(df: DataFrame, key: str, columns: list[str], rows: int) -> pa.Table:
    """``rows`` rows at most, the same for the same table: those whose key hashes lowest."""
    return df.orderBy(F.xxhash64(key), key).limit(rows).select(*columns).toArrow()
