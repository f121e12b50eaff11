"""Tables that are replaced as a whole while others read them.

A table's folder holds one folder of data per version and a small table of
versions. A new version is written in full before its row is added there, so
readers see the old rows or the new ones, also when a write fails halfway. One
job at a time may publish to a folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import path_exists

VERSIONS = "version bigint, folder string"


def _latest(spark: SparkSession, root: str) -> tuple[int, str] | None:
    path = f"{root}/versions"
    if not path_exists(spark, path):
        return None
    row = spark.read.schema(VERSIONS).parquet(path).orderBy("version", ascending=False).first()
    return None if row is None else tuple(row)


def publish(rows: DataFrame, root: str) -> DataFrame:
    """Puts ``rows`` (which may be read from ``root``) in place of the table at
    ``root`` and returns them as published."""
    spark = rows.sparkSession
    folder = f"data-{uuid.uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(f"{root}/{folder}")
    latest = _latest(spark, root)
    switch = spark.createDataFrame([(latest[0] + 1 if latest else 1, folder)], VERSIONS)
    switch.coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return read_published(spark, root)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the latest version."""
    latest = _latest(spark, root)
    if latest is None:
        raise FileNotFoundError(f"nothing is published at {root}")
    return spark.read.parquet(f"{root}/{latest[1]}")
