"""Typed access to the raw tables.

Every table is read with a fixed schema: columns are selected by name and cast
to the declared type, so a reader never depends on how a file happens to be
typed, and the projection lets Parquet prune columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.session import prepare

SCHEMAS: dict[str, str] = {
    "accounts": (
        "id string, external_ref string, home_country string, home_region string, "
        "opened_at timestamp, segment string"
    ),
    "merchants": (
        "id string, external_ref string, category_code string, country string, "
        "region string, risk_tier string"
    ),
    "account_updates": (
        "id string, external_ref string, home_country string, home_region string, "
        "opened_at timestamp, segment string, changed_at timestamp"
    ),
    "transactions": (
        "id string, account_id string, merchant_id string, event_time timestamp, "
        "amount decimal(18,2), currency string, channel string, country string, "
        "region string, device_id string, ip_hash string, is_fraud boolean, scenario string"
    ),
    "payloads": "seq bigint, received_at timestamp, body string",
    "risk_scores": (
        "id string, transaction_id string, model_version_id string, feature_version string, "
        "probability decimal(8,7), threshold decimal(8,7), contributions array<float>, "
        "scored_at timestamp"
    ),
    "review_actions": (
        "action_id string, score_id string, kind string, target_status string, "
        "outcome string, note string, actor_ref string, requested_at timestamp"
    ),
    "model_versions": (
        "id string, name string, version string, feature_version string, dataset_id string, "
        "artifact_uri string, artifact_sha256 string, metrics map<string,double>, "
        "threshold decimal(8,7), status string, created_at timestamp, activated_at timestamp"
    ),
}

TRANSACTION_COLUMNS = [
    "id",
    "account_id",
    "merchant_id",
    "event_time",
    "amount",
    "currency",
    "channel",
    "country",
    "region",
    "device_id",
    "ip_hash",
    "is_fraud",
    "scenario",
]


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared schema of table ``name``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(name).fields])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table with its declared schema, in UTC."""
    prepare(spark)
    return conform(spark.read.parquet(table_path(tables_dir, name)), name)


class Tables:
    """Lazy accessor for the raw tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)
