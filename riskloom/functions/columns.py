"""Reusable Column expressions. All of them run inside the JVM (codegen)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom import contract


def is_json_object(text: Column) -> Column:
    """Whether a text is exactly one JSON object without a repeated key.

    The lenient JSON functions read the first value and ignore what follows. As
    the only element of an array, the text is parsed whole and strictly."""
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    first = F.try_variant_get(whole, "$[0]", "variant")
    single = first.isNotNull() & F.try_variant_get(whole, "$[1]", "variant").isNull()
    return F.coalesce(single & F.schema_of_variant(first).startswith("OBJECT<"), F.lit(False))


def risk_band(probability: Column) -> Column:
    """Band of a probability: low < 0.3 <= medium < 0.7 <= high < 0.9 <= critical."""
    expr = None
    for name, limit in contract.RISK_BANDS:
        cond = probability < F.lit(limit)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.when(probability.isNotNull(), F.lit(contract.TOP_RISK_BAND))


def merchant_risk_score(tier: Column) -> Column:
    """0.1, 0.5, 0.9 for tier low, medium, high; null for any other tier."""
    pairs = []
    for key, value in contract.RISK_TIER_SCORES.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), tier)


def hour_of_day(ts: Column) -> Column:
    """Hour of day with minutes as a fraction (UTC session)."""
    return F.hour(ts).cast("double") + F.minute(ts).cast("double") / F.lit(60.0)


def hour_sin(ts: Column) -> Column:
    return F.sin(F.lit(2.0 * math.pi) * hour_of_day(ts) / F.lit(24.0))


def hour_cos(ts: Column) -> Column:
    return F.cos(F.lit(2.0 * math.pi) * hour_of_day(ts) / F.lit(24.0))


def amount_ratio(amount: Column, mean: Column) -> Column:
    """Amount over the prior mean when that mean is positive, else 1."""
    return F.when(mean > 0, amount.cast("double") / mean).otherwise(F.lit(1.0))


def micros(ts: Column) -> Column:
    """Microseconds since the epoch."""
    return F.unix_micros(ts)


def code_point_key(s: Column) -> Column:
    """Sort key equal to code-point order of a string.

    Spark compares strings by UTF-8 bytes, which already is code-point order,
    so this is the string itself; it exists to document the intent.
    """
    return s


def json_string(s: Column) -> Column:
    """JSON string literal of ``s`` with ASCII-only escaping.

    Matches the common canonical form: quotes, backslashes and control
    characters escaped, everything outside printable ASCII written as
    ``\\uXXXX`` UTF-16 code units in lower-case hex. Null gives ``null``.
    Plain printable ASCII, the usual case, skips the per-character path.
    """
    units = F.regexp_extract_all(F.hex(F.encode(s, "UTF-16BE")), F.lit("(.{4})"), F.lit(1))

    def one(u: Column) -> Column:
        code = F.conv(u, 16, 10).cast("int")
        return (
            F.when(code == 0x22, F.lit('\\"'))
            .when(code == 0x5C, F.lit("\\\\"))
            .when(code == 0x0A, F.lit("\\n"))
            .when(code == 0x0D, F.lit("\\r"))
            .when(code == 0x09, F.lit("\\t"))
            .when(code == 0x08, F.lit("\\b"))
            .when(code == 0x0C, F.lit("\\f"))
            .when((code >= 0x20) & (code < 0x7F), F.chr(code))
            .otherwise(F.concat(F.lit("\\u"), F.lower(u)))
        )

    escaped = F.array_join(F.transform(units, one), "")
    plain = s.rlike(r"^[\x20\x21\x23-\x5B\x5D-\x7E]*\z")
    body = F.when(plain, s).otherwise(escaped)
    return F.when(s.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), body, F.lit('"')))


def canonical_json(fields: list[tuple[str, Column]]) -> Column:
    """Compact JSON object with keys sorted by code point, values as strings."""
    parts = []
    for i, (key, value) in enumerate(sorted(fields, key=lambda kv: kv[0])):
        prefix = ("{" if i == 0 else ",") + f'"{key}":'
        parts += [F.lit(prefix), json_string(value)]
    parts.append(F.lit("}"))
    return F.concat(*parts)


def utc_iso_micros(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS.ffffffZ' of an instant (UTC session)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def two_decimals(amount: Column) -> Column:
    """A decimal amount written with exactly two decimals."""
    return amount.cast("decimal(38,2)").cast("string")
