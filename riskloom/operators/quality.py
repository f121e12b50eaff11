"""Data quality for raw transactions: duplicates, references and quarantine.

Design for scale: a count of id hashes tells which ids may repeat, and only
their rows are shuffled. The first row of each comes from one aggregate, combined
in each task before the shuffle, so a hot id costs one row per task. Valid rows
are always first rows, so jobs that need only those stop there. Every other
row repeats an id; exact copies among them travel as one row with a count and
are written out again in bounded runs spread over all tasks.
Reference checks are left equi-joins on the key, so AQE can split a hot
account's partition or broadcast a small dimension at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import contract
from riskloom.operators.ordered import positions
from riskloom.operators.account_state import at_event_time
from riskloom.session import stored
from riskloom.sources.tables import TRANSACTION_COLUMNS

COPIES = "_copies"
#: Copies of one row that one task writes out at a time.
COPY_RUN = 100_000
#: Hashes of ids that every task may hold.
HELD_HASHES = 2_000_000


def _order_columns() -> list[str]:
    """Order of rows within one id: event_time, then every column in schema
    order, nulls first."""
    return ["event_time", *TRANSACTION_COLUMNS]


def few(hashes: DataFrame) -> DataFrame:
    """``hashes``, sent to every task where these can hold them."""
    return F.broadcast(hashes) if hashes.count() <= HELD_HASHES else hashes


def by_repetition(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose id surely occurs once, and all others."""
    hashed = transactions.select(*TRANSACTION_COLUMNS, F.xxhash64("id").alias("_hash"))
    repeated = few(stored(hashed.groupBy("_hash").count().where("count > 1").select("_hash"), "repeated-ids"))
    return tuple(hashed.join(repeated, "_hash", how).drop("_hash") for how in ("left_anti", "left_semi"))


def first_rows(transactions: DataFrame) -> DataFrame:
    """The first row of every id (a null id counts as one), with ``_copies``,
    the number of rows of that id."""
    names = [f"_o{i}" for i in range(len(TRANSACTION_COLUMNS) + 1)]
    row = F.struct(*[F.col(c).alias(n) for c, n in zip(_order_columns(), names)])
    firsts = transactions.groupBy(F.col("id").alias("_id")).agg(F.min(row).alias("_row"), F.count(F.lit(1)).alias(COPIES))
    return firsts.select(*[F.col(f"_row.{n}").alias(c) for c, n in zip(TRANSACTION_COLUMNS, names[1:])], COPIES)


def repeated_rows(transactions: DataFrame, firsts: DataFrame) -> DataFrame:
    """Every row but the first of its id, with ``copy_number`` (from 2)."""
    repeated = firsts.where(F.col(COPIES) > 1).select(
        F.col("id").alias("_id"), F.struct(*TRANSACTION_COLUMNS).alias("_first")
    )
    rows = transactions.join(repeated, F.col("id").eqNullSafe(F.col("_id")), "inner")
    is_first = F.struct(*TRANSACTION_COLUMNS).eqNullSafe(F.col("_first"))
    variants = (
        rows.select(*TRANSACTION_COLUMNS, is_first.cast("long").alias("_is_first"))
        .groupBy(*TRANSACTION_COLUMNS)
        .agg((F.count(F.lit(1)) - F.max("_is_first")).alias(COPIES))
        .where(F.col(COPIES) > 0)
    )
    minute = F.coalesce(F.floor(F.unix_micros("event_time") / F.lit(60_000_000)), F.lit(-(2**62)))
    keyed = variants.withColumn("_key", F.struct("id")).withColumn("_minute", minute)
    order = [F.col(c).asc_nulls_first() for c in _order_columns()]
    numbered = positions(keyed, ["_key"], "_minute", order, "_position", copies=COPIES)
    tasks = int(transactions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = numbered.withColumn("_from", F.explode(F.sequence(F.lit(0), F.col(COPIES) - 1, F.lit(COPY_RUN).cast("long"))))
    last = F.least(F.col("_from") + COPY_RUN, F.col(COPIES)) - 1
    copies = runs.repartition(tasks).withColumn("_k", F.explode(F.sequence("_from", last)))
    return copies.select(*TRANSACTION_COLUMNS, (F.col("_position") + F.col("_k") + 1).cast("int").alias("copy_number"))


def flag_duplicates(transactions: DataFrame) -> DataFrame:
    """All rows with ``copy_number`` and ``is_duplicate`` (every row but the
    first of its id, in event_time then row-value order)."""
    once, others = by_repetition(transactions)
    firsts = first_rows(others)
    rows = once.unionByName(firsts.drop(COPIES)).withColumn("copy_number", F.lit(1)).unionByName(repeated_rows(others, firsts))
    return rows.withColumn("is_duplicate", F.col("copy_number") > 1)


def _account_keys(accounts: DataFrame) -> DataFrame:
    return (
        accounts.select(F.col("id").alias("_acc_id"), "home_country", "home_region")
        .dropDuplicates(["_acc_id"])
        .withColumn("_account_known", F.lit(True))
    )


def _merchant_keys(merchants: DataFrame) -> DataFrame:
    return (
        merchants.select(F.col("id").alias("_mer_id"), "risk_tier", F.col("external_ref").alias("merchant_ref"))
        .dropDuplicates(["_mer_id"])
        .withColumn("_merchant_known", F.lit(True))
    )


def with_references(rows: DataFrame, accounts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Adds ``account_known``, ``merchant_known`` and, when known, the
    account's home location and the merchant's tier and reference. Repeated
    dimension ids never multiply rows."""
    joined = rows.join(_account_keys(accounts), F.col("account_id") == F.col("_acc_id"), "left").join(
        _merchant_keys(merchants), F.col("merchant_id") == F.col("_mer_id"), "left"
    )
    return (
        joined.withColumn("account_known", F.coalesce(F.col("_account_known"), F.lit(False)))
        .withColumn("merchant_known", F.coalesce(F.col("_merchant_known"), F.lit(False)))
        .drop("_acc_id", "_mer_id", "_account_known", "_merchant_known")
    )


def quarantine_reason(duplicate: F.Column) -> F.Column:
    """The first rule that a row with reference flags breaks, or null.

    In order: missing_required_field, duplicate_transaction, invalid_amount,
    unsupported_currency, unknown_account, unknown_merchant."""
    missing = F.lit(False)
    for c in contract.REQUIRED_TRANSACTION_FIELDS:
        missing = missing | F.col(c).isNull()
    return (
        F.when(missing, F.lit("missing_required_field"))
        .when(duplicate, F.lit("duplicate_transaction"))
        .when(F.col("amount") <= 0, F.lit("invalid_amount"))
        .when(~F.col("currency").isin(*contract.BATCH_CURRENCIES), F.lit("unsupported_currency"))
        .when(~F.col("account_known"), F.lit("unknown_account"))
        .when(~F.col("merchant_known"), F.lit("unknown_merchant"))
    )


def _classified_firsts(
    firsts: DataFrame, accounts: DataFrame, merchants: DataFrame, account_updates: DataFrame | None = None
) -> DataFrame:
    rows = with_references(firsts.select(*TRANSACTION_COLUMNS), accounts, merchants)
    if account_updates is not None:
        # Rows without an account or a time are quarantined whatever their state.
        placed = F.col("account_id").isNotNull() & F.col("event_time").isNotNull()
        rows = at_event_time(rows.where(placed), account_updates).unionByName(rows.where(~placed))
    return rows.withColumn("quarantine_reason", quarantine_reason(F.lit(False)))


def classify_transactions(
    transactions: DataFrame, accounts: DataFrame, merchants: DataFrame, account_updates: DataFrame | None = None
) -> DataFrame:
    """Every input row (repeats included) with ``quarantine_reason`` (null when
    valid, see ``quarantine_reason``) and ``copy_number``. The first row of
    each id also has its reference flags and the enrichment columns
    ``home_country``, ``home_region``, ``risk_tier`` and ``merchant_ref``;
    they are null for the others, whose reason doesn't depend on them. With
    ``account_updates`` an account is taken as it was at the time of the event.
    """
    known, repeats = _firsts_and_repeats(transactions, accounts, merchants, account_updates)
    return known.unionByName(repeats, allowMissingColumns=True)


def _firsts_and_repeats(
    transactions: DataFrame, accounts: DataFrame, merchants: DataFrame, account_updates: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """The two parts of ``classify_transactions``: the first row of each id and all others."""
    once, others = by_repetition(transactions)
    firsts = first_rows(others)
    known = _classified_firsts(once.unionByName(firsts.drop(COPIES)), accounts, merchants, account_updates).withColumn("copy_number", F.lit(1))
    # References are looked at last, so a repeat needs none.
    unknown = F.lit(None).cast("boolean")
    repeats = (
        repeated_rows(others, firsts)
        .withColumn("account_known", unknown)
        .withColumn("merchant_known", unknown)
        .withColumn("quarantine_reason", quarantine_reason(F.lit(True)))
    )
    return known, repeats


def validate_transactions(
    transactions: DataFrame, accounts: DataFrame, merchants: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) rows, each with the transaction columns; the
    quarantined rows add ``quarantine_reason``."""
    known, repeats = _firsts_and_repeats(transactions, accounts, merchants)
    valid = known.where(F.col("quarantine_reason").isNull()).select(*TRANSACTION_COLUMNS)
    refused = known.where(F.col("quarantine_reason").isNotNull()).unionByName(repeats, allowMissingColumns=True)
    return valid, refused.select(*TRANSACTION_COLUMNS, "quarantine_reason")


def valid_enriched(transactions: DataFrame, accounts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Valid rows with home location and merchant tier attached (no re-join)."""
    once, others = by_repetition(transactions)
    rows = _classified_firsts(once.unionByName(first_rows(others).drop(COPIES)), accounts, merchants)
    return rows.where(F.col("quarantine_reason").isNull()).select(
        *TRANSACTION_COLUMNS, "home_country", "home_region", "risk_tier", "merchant_ref"
    )


def reason_counts(classified: DataFrame) -> DataFrame:
    """Rows per quarantine reason plus ``valid``; all seven always present."""
    names = list(contract.QUARANTINE_REASONS) + ["valid"]
    label = F.coalesce(F.col("quarantine_reason"), F.lit("valid"))
    counts = classified.select(*[F.count_if(label == F.lit(n)).alias(n) for n in names])
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {stack}) as (quarantine_reason, rows)")


def check_references(transactions: DataFrame, accounts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Every transaction row with ``account_known`` and ``merchant_known``."""
    return with_references(transactions, accounts, merchants).select(
        "id", "account_id", "merchant_id", "account_known", "merchant_known"
    )


def enrich_transactions(transactions: DataFrame, accounts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Rows whose account and merchant exist, with home location and tier."""
    acc = accounts.select(F.col("id").alias("_acc_id"), "home_country", "home_region").dropDuplicates(["_acc_id"])
    mer = merchants.select(F.col("id").alias("_mer_id"), "risk_tier").dropDuplicates(["_mer_id"])
    return (
        transactions.join(acc, F.col("account_id") == F.col("_acc_id"), "inner")
        .join(mer, F.col("merchant_id") == F.col("_mer_id"), "inner")
        .select(
            "id",
            "account_id",
            "merchant_id",
            "event_time",
            "amount",
            "country",
            "home_country",
            "home_region",
            "risk_tier",
        )
    )
