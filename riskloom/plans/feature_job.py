"""The batch feature job: validate, quarantine, build features, publish.

``run_feature_job`` is the whole job: it reads the three raw inputs with fixed
schemas, writes quarantined rows with their reason, writes the eight
point-in-time features as Parquet partitioned by ``event_date``, writes a
manifest with a content-based dataset id, and appends a run record to a runs
table - also when the run fails. Validated rows are written once to the shared
scratch folder and feed both outputs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import contract
from riskloom.operators import features as feat
from riskloom.operators import lineage, quality
from riskloom.session import prepare, scratch_path, stored
from riskloom.sources import snapshot
from riskloom.sources.tables import TRANSACTION_COLUMNS, conform

RAW_TABLES = ("transactions", "accounts", "merchants")
RUN_SCHEMA = (
    "job_name string, status string, error_class string, processed_rows bigint, "
    "rejected_rows bigint, published_rows bigint, input_fingerprints map<string,string>, "
    "started_at timestamp, finished_at timestamp"
)


@dataclass
class FeatureRun:
    output_dir: str
    features_path: str
    quarantine_path: str
    manifest_path: str
    runs_path: str
    status: str = "running"
    error_class: str | None = None
    processed_rows: int | None = None
    rejected_rows: int | None = None
    published_rows: int | None = None
    input_fingerprints: dict[str, str] = field(default_factory=dict)
    started_at: dt.datetime | None = None
    finished_at: dt.datetime | None = None


def layout(output_dir: str) -> dict[str, str]:
    root = output_dir.rstrip("/")
    return {
        "features_path": f"{root}/features",
        "quarantine_path": f"{root}/quarantine",
        "manifest_path": f"{root}/manifest",
        "runs_path": f"{root}/runs",
    }


def source_id(fingerprints: dict[str, str]) -> str:
    """Id of the raw inputs: a digest of their sorted fingerprints."""
    text = "\n".join(f"{k}={v}" for k, v in sorted(fingerprints.items()))
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def append_run_record(spark: SparkSession, run: FeatureRun) -> DataFrame:
    row = [
        (
            "features",
            run.status,
            run.error_class,
            run.processed_rows,
            run.rejected_rows,
            run.published_rows,
            run.input_fingerprints,
            run.started_at,
            run.finished_at,
        )
    ]
    record = spark.createDataFrame(row, RUN_SCHEMA)
    record.write.mode("append").parquet(run.runs_path)
    return record


def write_features(features: DataFrame, path: str, replace_dates: bool = False) -> None:
    """Date-partitioned Parquet (with ``replace_dates`` only the dates that have
    rows are replaced), rows of one date sorted by account and time so
    per-date scans for an account read contiguous row groups.

    A rebalance on the date lets adaptive execution split a busy date over
    several tasks and merge small ones, so files stay few and large without a
    sampling pass over the data."""
    (
        features.hint("rebalance", "event_date")
        .sortWithinPartitions("event_date", "account_id", "event_time")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if replace_dates else "static")
        .option("compression", "zstd")
        .partitionBy("event_date")
        .parquet(path)
    )


def read_features(
    spark: SparkSession, path: str, start_date: dt.date | None = None, end_date: dt.date | None = None
) -> DataFrame:
    """The published feature rows, distributed; an inclusive date range
    prunes whole ``event_date`` partitions at the scan."""
    rows = spark.read.parquet(path)
    if start_date is not None:
        rows = rows.where(F.col("event_date") >= F.lit(start_date))
    if end_date is not None:
        rows = rows.where(F.col("event_date") <= F.lit(end_date))
    return rows.select(*feat.FEATURE_DATASET_COLUMNS)


def run_feature_job(
    spark: SparkSession,
    transactions: DataFrame,
    accounts: DataFrame,
    merchants: DataFrame,
    output_dir: str,
    account_updates: DataFrame | None = None,
) -> FeatureRun:
    """Run the whole batch job into ``output_dir``; always appends a run record.

    With ``account_updates`` every transaction meets its account as it was at the
    time, and the dataset also holds the ``home_country`` of that time."""
    prepare(spark)
    run = FeatureRun(output_dir=output_dir, **layout(output_dir))
    run.started_at = _now()
    try:
        transactions = conform(transactions, "transactions")
        accounts = conform(accounts, "accounts")
        merchants = conform(merchants, "merchants")
        # One aggregate per input: its result stays right when lost tasks run again.
        shape = transactions.agg(*lineage.fingerprint_aggregates(transactions)).first().asDict()
        run.input_fingerprints = {
            "accounts": lineage.fingerprint_value(accounts)[1],
            "merchants": lineage.fingerprint_value(merchants)[1],
            "transactions": lineage.fingerprint_of(shape),
        }
        if account_updates is not None:
            account_updates = conform(account_updates, "account_updates")
            run.input_fingerprints["account_updates"] = lineage.fingerprint_value(account_updates)[1]
        run.processed_rows = int(shape["row_count"])
        # The quarantine and the features both read the classified rows.
        classified = quality.classify_transactions(transactions, accounts, merchants, account_updates)
        needed = [*TRANSACTION_COLUMNS, "home_country", "risk_tier", "quarantine_reason"]
        classified = stored(classified.select(*needed), "classified")
        rejected = classified.where(F.col("quarantine_reason").isNotNull())
        rejected.select(*TRANSACTION_COLUMNS, "quarantine_reason").write.mode("overwrite").parquet(run.quarantine_path)
        run.rejected_rows = rejected.count()

        valid = classified.where(F.col("quarantine_reason").isNull()).drop("quarantine_reason")
        also = () if account_updates is None else ("home_country",)
        write_features(feat.build_features(valid, also=also), run.features_path)

        # The manifest describes what was written (read back), and its row
        # count is the published count; the range-partitioned write samples
        # its input first, so counting during the write would count twice.
        written = read_features(spark, run.features_path)
        manifest = lineage.dataset_manifest(written, source_id(run.input_fingerprints), contract.FEATURE_VERSION)
        manifest.coalesce(1).write.mode("overwrite").parquet(run.manifest_path)
        run.published_rows = int(spark.read.parquet(run.manifest_path).first()["row_count"])
        run.status = "succeeded"
    except Exception as exc:
        run.status = "failed"
        run.error_class = type(exc).__name__
        raise
    finally:
        run.finished_at = _now()
        append_run_record(spark, run)
    return run


def run_feature_job_on_files(spark: SparkSession, raw_dir: str, output_dir: str) -> FeatureRun:
    """The whole job over JSON-lines files in ``raw_dir/<table>``. A line that is
    no whole JSON object is a row of nulls, which the validation quarantines."""
    tables = {name: snapshot.read_raw_jsonl(spark, f"{raw_dir.rstrip('/')}/{name}", name) for name in RAW_TABLES}
    return run_feature_job(spark, **tables, output_dir=output_dir)


def rows_of_run(spark: SparkSession, run: FeatureRun) -> DataFrame:
    """One row per input row: its features if published, else the reason why not."""
    names = [*contract.FEATURE_NAMES, "event_date"]
    refused = spark.read.parquet(run.quarantine_path).select("id", "event_time", "quarantine_reason")
    made = read_features(spark, run.features_path).select(
        "id", "event_time", F.lit(None).cast("string").alias("quarantine_reason"), *names
    )
    return made.unionByName(refused, allowMissingColumns=True)


def renew_manifest(
    spark: SparkSession,
    transactions: DataFrame,
    accounts: DataFrame,
    merchants: DataFrame,
    features_path: str,
    manifest_path: str,
) -> None:
    """Describes a changed dataset and the inputs it now stands for."""
    inputs = {"accounts": accounts, "merchants": merchants, "transactions": transactions}
    source = source_id({name: lineage.fingerprint_value(conform(df, name))[1] for name, df in inputs.items()})
    manifest = lineage.dataset_manifest(read_features(spark, features_path), source, contract.FEATURE_VERSION)
    manifest.coalesce(1).write.mode("overwrite").parquet(manifest_path)


def refresh_accounts(
    spark: SparkSession,
    transactions: DataFrame,
    old_accounts: DataFrame,
    accounts: DataFrame,
    merchants: DataFrame,
    features_path: str,
    manifest_path: str,
) -> DataFrame:
    """Brings a published dataset up to date with changed ``accounts`` and returns
    the feature rows that this added or changed, with ``change`` and
    ``previous_country_mismatch``.

    Features and validity of a row depend on its own account only, besides the
    other rows of its id. So only transactions of new accounts and of those that
    moved are computed again, and only dates with a difference are rewritten.
    """
    prepare(spark)
    home = old_accounts.select("id", F.struct("home_country").alias("old"))
    moved = stored(
        accounts.join(home, "id", "left")
        .where(F.col("old").isNull() | ~F.struct("home_country").eqNullSafe(F.col("old")))
        .select(F.col("id").alias("account_id")),
        "changed-accounts",
    )
    ids = transactions.join(moved, "account_id", "left_semi").select("id")
    rows = transactions.join(ids, "id", "left_semi").select(*TRANSACTION_COLUMNS)
    valid = quality.valid_enriched(rows, accounts, merchants).join(moved, "account_id", "left_semi")
    columns = feat.FEATURE_DATASET_COLUMNS
    before = read_features(spark, features_path).join(moved, "account_id", "left_semi")
    before = before.select("id", F.struct(*columns).alias("before"))
    changes = stored(
        feat.build_features(valid, counted=rows)
        .join(before, "id", "left")
        .where(F.col("before").isNull() | ~F.struct(*columns).eqNullSafe(F.col("before")))
        .select(
            *columns,
            F.when(F.col("before").isNull(), "added").otherwise("changed").alias("change"),
            F.col("before.country_mismatch").alias("previous_country_mismatch"),
        ),
        "feature-changes",
    )
    kept = (
        read_features(spark, features_path)
        .join(changes.select("event_date").distinct(), "event_date", "left_semi")
        .join(changes.select("id"), "id", "left_anti")
    )
    write_features(stored(kept.select(*columns).unionByName(changes.select(*columns)), "refreshed-features"), features_path, replace_dates=True)
    renew_manifest(spark, transactions, accounts, merchants, features_path, manifest_path)
    return changes


def backfill_feature_dates(
    spark: SparkSession,
    transactions: DataFrame,
    accounts: DataFrame,
    merchants: DataFrame,
    features_path: str,
    start_date: dt.date,
    end_date: dt.date,
    manifest_path: str | None = None,
) -> DataFrame:
    """Recompute and replace only the ``event_date`` partitions in
    ``[start_date, end_date]``; other partitions stay untouched. A date that
    has no rows any more becomes an empty partition. The manifest at
    ``manifest_path``, if given, is brought up to date.

    Validation still sees every input row (a first copy may lie outside the
    range), and the windows see valid rows from 30 days before ``start_date``.
    """
    prepare(spark)
    valid = quality.valid_enriched(
        conform(transactions, "transactions"), conform(accounts, "accounts"), conform(merchants, "merchants")
    )
    lookback = dt.datetime.combine(start_date, dt.time()) - dt.timedelta(seconds=contract.THIRTY_DAYS_SECONDS)
    upper = dt.datetime.combine(end_date + dt.timedelta(days=1), dt.time())
    valid = valid.where(
        (F.col("event_time") >= F.lit(lookback.isoformat(sep=" ")).cast("timestamp"))
        & (F.col("event_time") < F.lit(upper.isoformat(sep=" ")).cast("timestamp"))
    ).select(*TRANSACTION_COLUMNS, "home_country", "risk_tier")
    rows = feat.build_features(valid, counted=transactions).where(
        F.col("event_date").between(F.lit(start_date), F.lit(end_date))
    )
    rows = stored(rows, "backfilled-features")
    held = read_features(spark, features_path, start_date, end_date).select("event_date").distinct()
    emptied = [r["event_date"] for r in held.join(rows, "event_date", "left_anti").collect()]
    write_features(rows, features_path, replace_dates=True)
    for date in emptied:
        rows.where("false").drop("event_date").coalesce(1).write.mode("overwrite").parquet(f"{features_path}/event_date={date}")
    if manifest_path is not None:
        renew_manifest(spark, transactions, accounts, merchants, features_path, manifest_path)
    return read_features(spark, features_path, start_date, end_date)
