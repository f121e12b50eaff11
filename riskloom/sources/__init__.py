"""Readers and writers for raw and published datasets."""

from riskloom.sources.tables import SCHEMAS, TRANSACTION_COLUMNS, Tables, conform, read_table, schema_of

__all__ = ["SCHEMAS", "TRANSACTION_COLUMNS", "Tables", "conform", "read_table", "schema_of"]
