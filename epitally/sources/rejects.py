"""The shared quarantine schema for rejected records from all sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from epitally.operators.keyed import conform_columns

REJECT_COLUMNS = (
    "feed STRING, source STRING, record_id BIGINT, src_pos INT, reject_reason STRING, bad_value STRING, "
    "api_message STRING, record STRING"
)

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def to_quarantine_records(
    validated_df: DataFrame, feed: str, source: str, record_columns: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of ``validated_df`` that have a ``reject_reason``, in the quarantine schema.

    ``record_columns`` are serialized losslessly as JSON; the first is the record ID. ``bad_value``,
    ``api_message`` and ``src_pos`` (an entry's position in its response) are passed through if present.
    """
    rejected_df = validated_df.filter(col("reject_reason").isNotNull()).withColumns(
        {
            "feed": lit(feed),
            "source": lit(source),
            "record_id": col(record_columns[0]),
            "record": to_json(struct(*record_columns), _LOSSLESS_JSON_OPTIONS),
        }
    )
    return conform_columns(rejected_df, REJECT_COLUMNS).distinct()
