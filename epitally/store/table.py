"""Insert-if-absent and upsert on plain Parquet, using merge-on-read.

Parquet files are immutable, and the cost of rewriting a table on every load would grow with the table's size.
Instead, each write appends a versioned *part*, a folder that holds only the rows of that write. A part is
committed once Spark writes its ``_SUCCESS`` marker, which makes every write atomic. When a key appears in
several parts, readers take the latest row. Nothing is ever overwritten or physically deleted: a row is
soft-deleted by writing a tombstone, a copy with the ``hidden`` column set.

In tables with a date column, all but the smallest parts are partitioned by month, so a small batch reads only
the months it affects. Concurrent writes to the same key are not supported.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from epitally import folders
from epitally.operators.keyed import conform_columns, last_per_key
from epitally.sizes import is_much_larger_than, is_worth_splitting
from epitally.store.reach import (
    CORRECTIONS,
    FULL_SCAN,
    UNFILED,
    ScanFilter,
    Span,
    month_partition,
    build_scan_filter,
    same_day,
)
from epitally.study import STUDY, Study

_LABEL_PATTERN = r"[A-Za-z0-9_.-]+"
_PART_NAME_PATTERN = re.compile(
    rf"(?P<version>[0-9]+)-(?P<kind>rows|snapshot|schema)-(?P<label>{_LABEL_PATTERN})"
)


@dataclass(frozen=True)
class Layout:
    """A table's name, schema and key. The first key column identifies the series.

    Only ``revisable`` tables support upserts. Tables with a ``day`` column are partitioned by its month.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    revisable: bool = False
    day: str | None = None


@dataclass(frozen=True, order=True)
class Part:
    """The output of one write: new ``rows``, a ``snapshot`` of all earlier parts, or an empty table's ``schema``."""

    version: int
    kind: str
    label: str
    path: str


class Table:
    """A stateless handle to a table folder. Every call reads the current state from the file system."""

    def __init__(
        self, spark: SparkSession, folder: str, layout: Layout, study: Study = STUDY
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.layout = layout
        self.study = study
        # Detects a layout mismatch, where a key column would read as null and distinct rows would silently merge.
        self._key_marker = "-".join(["_key", *layout.key])

    def parts(self) -> list[Part]:
        """List the committed parts from the latest snapshot onward, oldest first."""
        success_markers = folders.glob(self.spark, self.folder, "*/_SUCCESS")
        parts = [
            part
            for part in self._started_parts()
            if f"{part.path}/_SUCCESS" in success_markers
        ]
        return parts[
            max(
                (index for index, part in enumerate(parts) if part.kind == "snapshot"),
                default=0,
            ) :
        ]

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return bool(self.parts())

    def is_blank(self) -> bool:
        """Return whether the table has no committed data parts."""
        return not self._parts_with_rows()

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max((part.version for part in self.parts()), default=0)

    def read(self, scan_filter: ScanFilter = FULL_SCAN) -> DataFrame:
        """Read the current rows that match ``scan_filter``. A missing table yields an empty DataFrame."""
        return self.current(scan_filter).drop("version")

    def current(
        self,
        scan_filter: ScanFilter = FULL_SCAN,
        after: int = 0,
        with_hidden: bool = False,
    ) -> DataFrame:
        """Return the current rows written after version ``after``, including their ``version``."""
        df = (
            self._latest(self._parts_with_rows(after), scan_filter)
            .filter(f"version > {after}")
            .drop("corrects")
        )
        return df if with_hidden else df.filter("hidden IS NOT TRUE").drop("hidden")

    def additions(self, after: int = 0) -> DataFrame:
        """Return the rows written after version ``after``, including their ``version``.

        Superseded rows are included; corrections are not.
        """
        df = self._scan(self._parts_with_rows(after)).filter(
            f"version > {after} AND corrects IS NOT TRUE"
        )
        return df.drop("hidden", "corrects")

    def reach(self, batch: DataFrame, span: Span = same_day) -> ScanFilter:
        """Build a scan filter for ``batch``, or return ``FULL_SCAN`` if it is too large to justify the extra pass."""
        if not is_much_larger_than(self.folder, batch):
            return FULL_SCAN
        return build_scan_filter(batch, self.layout.key[0], self.layout.day, span)

    def compare_with(self, version: int) -> DataFrame:
        """Return the current rows, with their values as of ``version`` in ``<column>_before``.

        ``outcome`` indicates whether later writes ``inserted``, ``replaced`` or ``kept`` the row.
        """
        df = self._scan(self._parts_with_rows()).drop("corrects")
        value_columns = [
            name
            for name in df.columns
            if name not in (*self.layout.key, "version", "hidden")
        ]
        prior_version = when(col("version") <= version, col("version"))
        outcome = (
            when(F.min("version") > version, "inserted")
            .when(F.max("version") > version, "replaced")
            .otherwise("kept")
        )
        comparison = df.groupBy(*self.layout.key).agg(
            *[
                max_by(name, "version").alias(name)
                for name in (*value_columns, "hidden")
            ],
            *[
                max_by(name, prior_version).alias(f"{name}_before")
                for name in value_columns
            ],
            outcome.alias("outcome"),
        )
        return comparison.filter("hidden IS NOT TRUE").drop("hidden")

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self._write(self._scan([]), "schema", "created")

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df`` without deduplicating. ``label`` is included in the new part's folder name."""
        if missing_columns := set(self.layout.key) - set(df.columns):
            raise ValueError(
                f"Rows for {self.layout.name} lack the key columns {sorted(missing_columns)}"
            )
        self._write(
            conform_columns(
                df, f"{self.layout.columns}, hidden BOOLEAN, corrects BOOLEAN"
            ),
            "rows",
            label,
        )

    def insert_if_absent(
        self,
        df: DataFrame,
        label: str,
        precedes: Callable[[Column], Column] | None = None,
    ) -> None:
        """Insert rows with new keys, leaving existing rows unchanged. ``df`` must be unique by key.

        For tables with a date column, the optional predicate ``precedes(stored)`` selects incoming rows that
        take precedence over the existing row with the same key. These are written as corrections and replace it.
        """
        if self.is_blank():
            return self.append(df, label)
        key_columns = list(self.layout.key)
        existing = self.read(self.reach(df))
        if precedes is None:
            # Force a sort-merge join: sorted keys compress so well that millions of them could fall under
            # the broadcast threshold.
            return self.append(
                df.join(existing.hint("merge"), key_columns, "left_anti"), label
            )
        joined = df.join(
            existing.select(*key_columns, struct("*").alias("stored")),
            key_columns,
            "left",
        )
        flagged = joined.withColumn("corrects", col("stored").isNotNull())
        return self.append(
            flagged.filter(~col("corrects") | precedes(col("stored"))), label
        )

    def upsert(self, df: DataFrame, label: str) -> None:
        """Replace rows with matching keys and insert new ones, keeping all others. ``df`` must be unique by key."""
        if not self.layout.revisable:
            raise ValueError(f"Rows of {self.layout.name} are never revised")
        self.append(df, label)

    def compact(self, min_parts: int = 2) -> None:
        """Compact the data parts into one snapshot if there are at least ``min_parts``, so reads need no merge.

        Must not run concurrently with other writes to the table. Parts older than the snapshot are no longer
        read, and a retention policy may expire them.
        """
        parts = self._parts_with_rows()
        if len(parts) >= min_parts:
            self._write(self._latest(parts, FULL_SCAN), "snapshot", parts[-1].label)

    def _latest(self, parts: list[Part], scan_filter: ScanFilter) -> DataFrame:
        """Return the latest row for each key. Only rewritten keys need deduplication; other rows pass through."""
        key_columns = list(self.layout.key)
        if self.layout.revisable and len(parts) > 1:
            base, updates = self._scan(parts[:1], scan_filter), self._scan(
                parts[1:], scan_filter
            )
            if not is_much_larger_than(parts[0].path, updates):
                return last_per_key(base.unionByName(updates), key_columns, "version")
        elif self.layout.day and parts:
            df = self._filed(parts, scan_filter)
            base, updates = df.drop("month"), df.filter(
                col("month") == CORRECTIONS
            ).drop("month")
            if updates.isEmpty():
                return base
        else:
            return self._scan(parts, scan_filter)
        unchanged = base.join(
            updates,
            [base[name].eqNullSafe(updates[name]) for name in key_columns],
            "left_anti",
        )
        return unchanged.unionByName(last_per_key(updates, key_columns, "version"))

    def _started_parts(self) -> list[Part]:
        names = folders.list_names(self.spark, self.folder)
        matches = [match for match in map(_PART_NAME_PATTERN.fullmatch, names) if match]
        if matches and self._key_marker not in names:
            raise ValueError(
                f"{self.folder} was not written with the key {list(self.layout.key)}"
            )
        return sorted(
            Part(
                int(match["version"]),
                match["kind"],
                match["label"],
                f"{self.folder}/{match.string}",
            )
            for match in matches
        )

    def _parts_with_rows(self, after: int = 0) -> list[Part]:
        return [
            part
            for part in self.parts()
            if part.kind != "schema" and part.version > after
        ]

    def _scan(
        self, parts: list[Part], scan_filter: ScanFilter = FULL_SCAN
    ) -> DataFrame:
        df = self._filed(parts, scan_filter)
        return df.drop("month") if self.layout.day else df

    def _filed(self, parts: list[Part], scan_filter: ScanFilter) -> DataFrame:
        """Read ``parts`` with ``scan_filter`` applied, keeping the ``month`` partition column if there is one."""
        schema = f"{self.layout.columns}, hidden BOOLEAN, corrects BOOLEAN, version INT"
        if self.layout.day:
            schema += ", month STRING"
        if not parts:
            return conform_columns(self.spark.range(0).limit(0), schema)
        # Each part is a separate root path. Without this option, partition discovery allows only one root.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return scan_filter.narrow(
            reader.parquet(*(part.path for part in parts)), self.layout.day
        )

    def _by_month(self, df: DataFrame, kind: str) -> DataFrameWriter:
        month = when(col("corrects") & lit(kind == "rows"), CORRECTIONS)
        if is_worth_splitting(df):
            month = month.otherwise(month_partition(self.layout.day, self.study))
            df = df.withColumn("month", month).hint("rebalance", "month")
        else:
            df = df.withColumn("month", month.otherwise(UNFILED))
        return df.sortWithinPartitions("month", *self.layout.key).write.partitionBy(
            "month"
        )

    def _write(self, df: DataFrame, kind: str, label: str) -> None:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"Use only letters, digits and '_.-' to name a write or run, not {label!r}"
            )
        version = max((part.version for part in self._started_parts()), default=0) + 1
        if version == 1:
            folders.make_folder(self.spark, f"{self.folder}/{self._key_marker}")
        if kind == "rows":
            df = df.withColumn("version", lit(version))
        writer = (
            self._by_month(df, kind)
            if self.layout.day and kind != "schema"
            else df.write
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(f"{self.folder}/{version:06d}-{kind}-{label}")
