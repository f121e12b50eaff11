"""Fixed domain constants: the feature contract, code lists and labels.

The feature order is the model's input order and the tie-break order for
explanations, so every list here is kept in contract order.
"""

from __future__ import annotations

from dataclasses import dataclass

FEATURE_VERSION = "1.0.0"


@dataclass(frozen=True)
class Feature:
    name: str
    dtype: str
    default: float
    low: float
    high: float
    label: str


# The eight model features in contract order: name, type, default,
# inclusive bounds and the explanation label shown to analysts.
FEATURES: tuple[Feature, ...] = (
    Feature("amount", "double", 0.0, 0.0, 1e7, "Transaction amount"),
    Feature("hour_sin", "double", 0.0, -1.0, 1.0, "Time of day (sine)"),
    Feature("hour_cos", "double", 1.0, -1.0, 1.0, "Time of day (cosine)"),
    Feature("account_tx_count_1h", "bigint", 0.0, 0.0, 1e5, "Recent transaction frequency"),
    Feature("account_avg_amount_30d", "double", 0.0, 0.0, 1e7, "Typical account amount"),
    Feature("amount_to_avg_ratio", "double", 1.0, 0.0, 1e5, "Amount compared with account average"),
    Feature("country_mismatch", "bigint", 0.0, 0.0, 1.0, "Country differs from account home"),
    Feature("merchant_risk_score", "double", 0.0, 0.0, 1.0, "Merchant risk tier"),
)

FEATURE_NAMES: tuple[str, ...] = tuple(f.name for f in FEATURES)

# Look-back windows of the two account history features, in seconds.
HOUR_SECONDS = 3_600
THIRTY_DAYS_SECONDS = 2_592_000

# Merchant risk tier to score.
RISK_TIER_SCORES = {"low": 0.1, "medium": 0.5, "high": 0.9}

# Currencies accepted by batch validation (exact match, case and spaces count).
BATCH_CURRENCIES = ("USD", "GBP", "CAD", "EUR")

# Payment channels accepted by online ingest.
CHANNELS = ("card_present", "ecommerce", "wallet", "atm")

# Quarantine reasons, in the order their rules are checked.
QUARANTINE_REASONS = (
    "missing_required_field",
    "duplicate_transaction",
    "invalid_amount",
    "unsupported_currency",
    "unknown_account",
    "unknown_merchant",
)

# Columns that must be present for a transaction to be considered at all.
REQUIRED_TRANSACTION_FIELDS = ("id", "account_id", "merchant_id", "event_time", "amount", "currency")

# Risk bands: upper exclusive limits, then the top band.
RISK_BANDS = (("low", 0.3), ("medium", 0.7), ("high", 0.9))
TOP_RISK_BAND = "critical"
RISK_BAND_NAMES = ("low", "medium", "high", "critical")

# Keys whose values are masked wherever they appear, compared ignoring case.
SENSITIVE_KEYS = (
    "account_number",
    "authorization",
    "card_number",
    "cvv",
    "database_url",
    "password",
    "pin",
    "secret",
    "token",
)
REDACTED = "[REDACTED]"

# Keys of an ingest payload, exactly as sent.
PAYLOAD_KEYS = (
    "id",
    "eventTime",
    "accountId",
    "merchantId",
    "amount",
    "currency",
    "channel",
    "country",
    "region",
    "deviceId",
    "ipHash",
)

# Alert workflow.
ALERT_STATUSES = ("open", "in_review", "closed")
ALLOWED_TRANSITIONS = (
    ("open", "in_review"),
    ("open", "closed"),
    ("in_review", "open"),
    ("in_review", "closed"),
    ("closed", "open"),
)
REVIEW_OUTCOMES = ("confirmed_fraud", "legitimate", "needs_review")
UNLABELED = "unlabeled"
MAX_NOTE_CHARS = 2_000
SYSTEM_ACTOR = "system"

# Model metrics a serving model must report.
REQUIRED_MODEL_METRICS = (
    "precision",
    "recall",
    "pr_auc",
    "true_positive",
    "false_positive",
    "true_negative",
    "false_negative",
    "alert_volume",
)
