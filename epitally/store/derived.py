"""Incremental maintenance of derived tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from epitally.operators.keyed import semi_join
from epitally.store.reach import FULL_SCAN, Span
from epitally.store.store import Store
from epitally.store.table import Layout
from epitally.study import Study

_WATERMARK_PREFIX = "through-"


@dataclass(frozen=True)
class Derivation:
    """An incremental update of the revisable table ``target`` from ``source``, which has the same series key.

    ``derive(rows, stored, study)`` returns the target rows to upsert. ``rows`` contains the new source rows,
    flagged by ``is_new``, plus at least the rows of the same series within the ``span`` of their dates. Without
    a span it contains only the new rows. ``stored`` contains at least the existing target rows for those series.
    """

    source: Layout
    target: Layout
    derive: Callable[[DataFrame, DataFrame, Study], DataFrame]
    span: Span | None = None

    def catch_up(self, store: Store) -> None:
        """Apply unprocessed source changes to the target.

        Each write is labelled with the source version it covers (its high-water mark), so rows missed by an
        interrupted load are processed on the next call, from any run.
        """
        source = store.table(self.source)
        target = store.table(self.target)
        labels = [
            part.label
            for part in target.parts()
            if part.label.startswith(_WATERMARK_PREFIX)
        ]
        watermark = max(
            (int(label.removeprefix(_WATERMARK_PREFIX)) for label in labels), default=0
        )
        source_version = source.version()
        if source_version <= watermark:
            return
        source_rows = new_rows = source.current(after=watermark)
        scan_filter = FULL_SCAN
        if watermark and self.span:
            scan_filter = source.reach(new_rows, self.span)
            source_rows = source.current(scan_filter)
        target_rows = target.read(scan_filter)
        if scan_filter is not FULL_SCAN:
            source_rows, target_rows = (
                semi_join(df, new_rows, self.source.key[0])
                for df in (source_rows, target_rows)
            )
        flagged_rows = source_rows.withColumn(
            "is_new", col("version") > watermark
        ).drop("version")
        target.upsert(
            self.derive(flagged_rows, target_rows, store.study),
            f"{_WATERMARK_PREFIX}{source_version}",
        )
