"""Reading tables, running Arrow functions over texts, cutting lineage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import prepare, scratch_path, ship_package

#: Rows per Arrow batch: long texts make even small batches large.
BATCH_ROWS = 1000
#: Text bytes handled at once inside a batch.
SLICE_BYTES = 4_000_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``, with the session set up for Arrow functions."""
    set_up(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def set_up(spark: SparkSession) -> None:
    prepare(spark)
    ship_package(spark)
    if spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") != str(BATCH_ROWS):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back: later
    jobs start from the files, so a lost executor costs no recomputation."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """``batch`` in consecutive parts of about ``SLICE_BYTES`` of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(cuts, cuts[1:]):
        if stop > start:
            yield batch.slice(start, stop - start)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's texts; null is the empty text."""
    return [x or "" for x in batch.column(column).to_pylist()]


def with_text_columns(
    df: DataFrame,
    new: dict[str, str],
    load: Callable[[], Callable[[list[str]], list[pa.Array]]],
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """The ``keep`` columns of ``df`` (all when None) and the ``new`` ones (name
    to Spark type), which ``load()``, called once per task, computes from lists
    of whole texts. A new column replaces a kept one of the same name."""
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    source = text if text in kept else "_text_"
    given = df.select(*(F.col(f"`{c}`") for c in kept), *([] if source == text else [F.col(f"`{text}`").alias(source)]))
    fields = [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept]
    schema = ", ".join([*fields, *(f"`{c}` {kind}" for c, kind in new.items())])
    names = [*kept, *new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = load()
        for batch in batches:
            for part in text_slices(batch, source):
                made = compute(texts_of(part, source))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *made], names=names)

    return given.mapInArrow(run, schema)


def summed_vectors(df: DataFrame, key: str, vector: str) -> dict[object, np.ndarray]:
    """The sum of a vector column per key. Sums form in the cluster, position
    by position; the driver gets one vector per key, so keys must be few."""
    rows = (
        df.select(key, F.posexplode(vector).alias("position", "value"))
        .groupBy(key, "position")
        .agg(F.sum("value").alias("value"))
        .toPandas()
    )
    return {
        name: part.sort_values("position")["value"].to_numpy(dtype=float) for name, part in rows.groupby(key)
    }
