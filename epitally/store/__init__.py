"""Keyed Parquet tables stored under a single root folder."""

from epitally.store.derived import Derivation
from epitally.store.store import MissingTablesError, Store
from epitally.store.table import Layout, Table

__all__ = ["Derivation", "Layout", "MissingTablesError", "Store", "Table"]
