"""The table store: a root folder that holds all tables of a deployment."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from epitally.folders import create_scratch_folder
from epitally.operators.keyed import union_by_name
from epitally.session import run_concurrently
from epitally.store.layouts import LOADED_LAYOUTS, REQUIRED_LAYOUTS
from epitally.store.table import Layout, Table
from epitally.study import STUDY, Study


class MissingTablesError(ValueError):
    """Raised when required tables are missing from the store. ``names`` lists all of them."""

    def __init__(self, names: Sequence[str]) -> None:
        super().__init__(f"The store lacks these tables: {', '.join(names)}")
        self.names = list(names)


@dataclass(frozen=True)
class Store:
    """The tables for one study period, stored under ``folder`` on any file system that Spark can access."""

    spark: SparkSession
    folder: str
    study: Study = STUDY

    @classmethod
    def scratch(cls, spark: SparkSession, study: Study = STUDY) -> "Store":
        """Create an empty temporary store in the cluster's shared folder. It lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, "store"), study)

    def table(self, layout: Layout) -> Table:
        """Return a handle to the table with this layout, whether or not it exists yet."""
        return Table(self.spark, f"{self.folder}/{layout.name}", layout, self.study)

    def read(self, layout: Layout) -> DataFrame:
        """Read the current rows of a table."""
        return self.table(layout).read()

    def ensure_tables(self, layouts: Sequence[Layout] = REQUIRED_LAYOUTS) -> None:
        """Create any missing tables as empty tables, leaving existing ones unchanged."""
        run_concurrently(self.spark, *[self.table(layout).create for layout in layouts])

    def compact(
        self, layouts: Sequence[Layout] = LOADED_LAYOUTS, min_parts: int = 2
    ) -> None:
        """Compact each table with at least ``min_parts`` parts. Contents are unchanged, even if interrupted."""
        run_concurrently(
            self.spark,
            *[partial(self.table(layout).compact, min_parts) for layout in layouts],
        )

    def require(self, layouts: Sequence[Layout] = REQUIRED_LAYOUTS) -> None:
        """Check that the tables exist, raising a single ``MissingTablesError`` that lists any that do not."""
        missing = [layout.name for layout in layouts if not self.table(layout).exists()]
        if missing:
            raise MissingTablesError(missing)

    def audit(
        self, layouts: Sequence[Layout] = REQUIRED_LAYOUTS, strict: bool = False
    ) -> DataFrame:
        """Return one row per table with its current status: ``table_name``, ``present`` and ``n_rows``.

        If ``strict`` is true, raise ``MissingTablesError`` when any table is missing.
        """
        if strict:
            self.require(layouts)
        return union_by_name(
            table.read().select(
                lit(table.layout.name).alias("table_name"),
                lit(table.exists()).alias("present"),
                count("*").alias("n_rows"),
            )
            for table in map(self.table, layouts)
        )
