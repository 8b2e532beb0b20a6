"""Input tables and their explicit schemas. Schema inference is never used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# A feed's first column is an id assigned in arrival order; rows with the same id are duplicates.
SCHEMAS = {
    "case_reports": (
        "report_id BIGINT, region_key BIGINT, report_date STRING, cases BIGINT, landed_at TIMESTAMP_NTZ"
    ),
    "weather_readings": (
        "reading_id BIGINT, location_id BIGINT, obs_time STRING, tavg DOUBLE, tmin DOUBLE, tmax DOUBLE, "
        "landed_at TIMESTAMP_NTZ"
    ),
    "ili_reports": (
        "report_id BIGINT, region_code STRING, epiweek INT, num_ili BIGINT, landed_at TIMESTAMP_NTZ"
    ),
    "case_responses": (
        "response_id BIGINT, region_key BIGINT, fetched_at TIMESTAMP_NTZ, http_status INT, body STRING"
    ),
    "ili_responses": (
        "response_id BIGINT, requested STRING, fetched_at TIMESTAMP_NTZ, http_status INT, body STRING"
    ),
    "provisional_weeks": "region_key BIGINT, week_code STRING, entered_cases BIGINT",
    "load_ledger": (
        "entry_id BIGINT, run_id STRING, feed STRING, region_key BIGINT, location_id BIGINT, "
        "rows_before BIGINT, rows_after BIGINT, finished_at TIMESTAMP_NTZ"
    ),
    "health_regions": (
        "region_key BIGINT, region_code STRING, region_name STRING, region_kind STRING, parent_key BIGINT, "
        "population BIGINT, latitude DOUBLE, longitude DOUBLE"
    ),
    "weather_locations": (
        "location_id BIGINT, location_name STRING, region_key BIGINT, latitude DOUBLE, longitude DOUBLE"
    ),
    "seasons": "season_start DATE, season_end DATE, season STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be one file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def split_by_arrival(feed: DataFrame, parts: int) -> list[DataFrame]:
    """Split a feed into consecutive ranges of its arrival id (the first column)."""
    arrival_id = col(feed.columns[0])
    min_id, max_id = feed.select(F.min(arrival_id), F.max(arrival_id)).first()
    if min_id is None:
        return [feed] * parts
    lower_bounds = [min_id + (max_id - min_id) * i // parts for i in range(parts)]
    predicates = [
        (arrival_id >= start) & (arrival_id < end)
        for start, end in zip(lower_bounds, lower_bounds[1:])
    ]
    return [
        feed.filter(predicate)
        for predicate in (*predicates, arrival_id >= lower_bounds[-1])
    ]
