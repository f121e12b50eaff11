"""Content digests and manifests that ignore row order and partitioning.

Each row is hashed natively in the JVM (``xxhash64`` over every column plus a
null flag per column, so a null never hashes like a missing value, and
instants hash as microseconds). The table digest combines commutative
aggregates of two independent row hashes - the count and two 64-bit hash sums
kept as exact decimals - so it is a single partial aggregate: each task
reduces its rows to one record before the shuffle, whatever the table size or
skew, and no row text is ever built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


class EmptyTableError(ValueError):
    """A digest of an empty table was asked for."""


def _hashable(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, MapType):
        return F.array_sort(F.map_entries(c))
    return c


def row_hash_inputs(df: DataFrame) -> list[Column]:
    """Every column followed by its null flag, in schema order."""
    parts: list[Column] = []
    for f in df.schema.fields:
        parts += [_hashable(df, f.name), F.col(f"`{f.name}`").isNull()]
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            # Hashing skips nulls inside a nested value; its text shows them.
            parts.append(F.to_json(F.struct(_hashable(df, f.name).alias("value")), {"ignoreNullFields": "false"}))
    return parts


def fingerprint_aggregates(df: DataFrame) -> list[Column]:
    inputs = row_hash_inputs(df)
    h1 = F.xxhash64(*inputs)
    h2 = F.xxhash64(F.lit("riskloom-second-hash"), *inputs)
    return [
        F.count(F.lit(1)).alias("row_count"),
        F.sum(h1.cast("decimal(38,0)")).alias("_h1"),
        F.sum(h2.cast("decimal(38,0)")).alias("_h2"),
    ]


def fingerprint_column() -> Column:
    return F.sha2(
        F.concat_ws(
            "|",
            F.col("row_count").cast("string"),
            F.col("_h1").cast("string"),
            F.col("_h2").cast("string"),
        ),
        256,
    )


def table_fingerprint(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` and a 64-hex ``fingerprint`` of the multiset of
    rows. Raises ``EmptyTableError`` lazily at collection if empty."""
    agg = df.agg(*fingerprint_aggregates(df))
    checked = agg.withColumn(
        "row_count",
        F.when(F.col("row_count") > 0, F.col("row_count")).otherwise(
            F.raise_error(F.lit("table_fingerprint: the table is empty"))
        ),
    )
    return checked.select(F.col("row_count").cast("bigint"), fingerprint_column().alias("fingerprint"))


def fingerprint_value(df: DataFrame) -> tuple[int, str]:
    """Row count and fingerprint collected as Python values (one row)."""
    row = df.agg(*fingerprint_aggregates(df)).select("row_count", fingerprint_column().alias("fp")).first()
    if row is None or row["row_count"] == 0:
        raise EmptyTableError("cannot fingerprint an empty table")
    return int(row["row_count"]), row["fp"]


def fingerprint_of(values: dict) -> str:
    """The fingerprint from already gathered ``fingerprint_aggregates``
    (for example an ``Observation`` taken while another job read the table)."""
    import hashlib

    if not values.get("row_count"):
        raise EmptyTableError("cannot fingerprint an empty table")
    text = "|".join(str(values[k]) for k in ("row_count", "_h1", "_h2"))
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def schema_text(df: DataFrame) -> str:
    return df.schema.simpleString()


def dataset_manifest(
    features: DataFrame, source_id: str, feature_version: str, date_col: str = "event_date"
) -> DataFrame:
    """One-row manifest of a feature dataset with a content-based id that
    ignores output path and partitioning."""
    aggs = fingerprint_aggregates(features) + [
        F.count_if(F.col("is_fraud")).alias("fraud_count"),
        F.count_distinct(F.col(date_col)).alias("partition_count"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.array_join(F.sort_array(F.collect_set(F.col(date_col).cast("string"))), ",").alias("_dates"),
    ]
    m = features.agg(*aggs).withColumn("fingerprint", fingerprint_column())
    id_text = F.concat_ws(
        "\n",
        F.lit(source_id),
        F.lit(schema_text(features)),
        F.lit(feature_version),
        F.col("row_count").cast("string"),
        F.col("fraud_count").cast("string"),
        F.col("partition_count").cast("string"),
        F.col("_dates"),
        F.col("fingerprint"),
    )
    return m.select(
        F.sha2(id_text, 256).alias("dataset_id"),
        F.col("row_count").cast("bigint"),
        F.col("fraud_count").cast("bigint"),
        F.col("partition_count").cast("bigint"),
        F.col("first_date"),
        F.col("last_date"),
        F.lit(feature_version).alias("feature_version"),
        F.col("fingerprint"),
    )
