"""Releasing models: register a candidate, check it, put it into service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.plans import batch, feature_job, training
from riskloom.session import scratch_path
from riskloom.sources import published
from riskloom.sources.tables import Tables


class ArtifactChanged(ValueError):
    """A model's files are not those that were registered."""


def register(registry_root: str, candidate: DataFrame) -> DataFrame:
    """Adds a model version to the registry published at ``registry_root``."""
    registry = published.read_published(candidate.sparkSession, registry_root)
    return published.publish(registry.unionByName(candidate), registry_root)


def activate(spark: SparkSession, registry_root: str, model_id: str) -> DataFrame:
    """Puts one version into service and retires those active until then, all
    at once. Fails without any change if its files differ from their hash."""
    registry = published.read_published(spark, registry_root)
    chosen = registry.where(F.col("id") == model_id).first()
    if chosen is None:
        raise KeyError(model_id)
    if training.directory_sha256(spark, chosen["artifact_uri"]) != chosen["artifact_sha256"]:
        raise ArtifactChanged(chosen["artifact_uri"])
    new = F.col("id") == model_id
    status = F.when(new, "active").when(F.col("status") == "active", "retired").otherwise(F.col("status"))
    switched = registry.withColumns(
        {"status": status, "activated_at": F.when(new, F.current_timestamp()).otherwise(F.col("activated_at"))}
    )
    return published.publish(switched, registry_root)


def activate_trained_model(spark: SparkSession, tables_dir: str, registry_root: str | None = None) -> DataFrame:
    """Trains a model and releases it into the registry at ``registry_root``, by
    default a new one that starts with the stored model versions."""
    if registry_root is None:
        registry_root = scratch_path(spark, "registry")
        published.publish(Tables(spark, tables_dir).model_versions, registry_root)
    run = batch.run_features(spark, tables_dir)
    dataset_id = spark.read.parquet(run.manifest_path).first()["dataset_id"]
    features = feature_job.read_features(spark, run.features_path)
    trained = training.run_training_job(spark, features, dataset_id, scratch_path(spark, "training"), status="candidate")
    register(registry_root, spark.read.parquet(trained.registry_path))
    released = activate(spark, registry_root, trained.registration["id"])
    return released.select("id", "version", "feature_version", "threshold", "status", "activated_at")
