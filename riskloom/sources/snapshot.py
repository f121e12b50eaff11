"""Raw JSON-lines snapshots with a manifest of counts and digests.

Each table is written as one folder of JSON lines: one compact object per row
with keys sorted, decimals as quoted strings with their scale, instants as
ISO-8601 UTC with microseconds, nulls kept. The manifest lists per table the
row count and the content fingerprint, plus a snapshot id over the sorted
entries, so it ignores paths and partitioning.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, TimestampType

from riskloom.functions.columns import is_json_object
from riskloom.operators import lineage
from riskloom.session import prepare
from riskloom.sources.tables import schema_of

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_FORMAT}
MANIFEST_SCHEMA = "table_name string, row_count bigint, fingerprint string, snapshot_id string"


def json_lines(df: DataFrame) -> DataFrame:
    """One ``value`` column holding each row as compact, key-sorted JSON."""
    fields = []
    for f in sorted(df.schema.fields, key=lambda f: f.name):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, DecimalType):
            c = c.cast("string")
        fields.append(c.alias(f.name))
    return df.select(F.to_json(F.struct(*fields), JSON_OPTIONS).alias("value"))


def read_json_lines(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Reads a snapshot folder back with the table's declared schema."""
    prepare(spark)
    schema = schema_of(table)
    as_text = ", ".join(
        f"{f.name} string" if isinstance(f.dataType, (DecimalType, TimestampType)) else f"{f.name} {f.dataType.simpleString()}"
        for f in schema.fields
    )
    raw = spark.read.schema(as_text).option("mode", "FAILFAST").json(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, TimestampType):
            c = F.to_timestamp(c, TIMESTAMP_FORMAT)
        elif isinstance(f.dataType, DecimalType):
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def read_raw_jsonl(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Reads raw JSON lines of ``table`` with its fixed schema, one row per line.

    A line that is not one whole JSON object is kept with its text in
    ``_corrupt_record`` and nulls elsewhere, so the validation that follows can
    quarantine it instead of losing it. A value that does not fit its column
    is null."""
    prepare(spark)
    schema = schema_of(table)
    as_text = ", ".join(
        f"{f.name} string" if isinstance(f.dataType, (DecimalType, TimestampType)) else f"{f.name} {f.dataType.simpleString()}"
        for f in schema.fields
    )
    whole = is_json_object(F.col("value"))
    lines = spark.read.text(path).select(
        F.when(whole, F.from_json("value", as_text)).alias("row"), F.when(~whole, F.col("value")).alias("_corrupt_record")
    )
    cols = []
    for f in schema.fields:
        c = F.col(f"row.{f.name}")
        if isinstance(f.dataType, TimestampType):
            c = F.coalesce(F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT)), c.try_cast("timestamp"))
        elif isinstance(f.dataType, DecimalType):
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return lines.select(*cols, "_corrupt_record")


def snapshot_id(entries: list[tuple[str, int, str]]) -> str:
    text = "\n".join(f"{name}\t{count}\t{fp}" for name, count, fp in sorted(entries))
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Writes every table below ``root/<name>`` and the manifest below
    ``root/_manifest``; returns the manifest."""
    prepare(spark)
    root = root.rstrip("/")
    entries = []
    for name, df in tables.items():
        json_lines(df).write.mode("overwrite").text(f"{root}/{name}")
        count, fp = lineage.fingerprint_value(df)
        entries.append((name, count, fp))
    sid = snapshot_id(entries)
    manifest = spark.createDataFrame([(n, c, fp, sid) for n, c, fp in sorted(entries)], MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{root}/_manifest")
    return spark.read.parquet(f"{root}/_manifest")
