"""Whole jobs and the queries that run them over a folder of raw tables."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference SQL ``<name>.sql`` kept beside the query code.

    The SQL states a query's result by brute force over the raw tables (as
    views named after them) and is used to test the Spark plans.
    """
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
