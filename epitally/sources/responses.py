"""Validate case and ILI API responses and flatten their JSON bodies."""

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode,
    schema_of_variant,
    split,
    when,
    zip_with,
)

from epitally.functions.binding import let, evaluate_once
from epitally.operators.keyed import first_per_key
from epitally.sources.records import validate_ili, valid_ili, with_day
from epitally.sources.rejects import to_quarantine_records
from epitally.study import STUDY, Study

# Response format of each API: the name of the record array and the schema used to read its entries.
CASE_ARRAY = "actualsTimeseries"
CASE_ENTRY = "date STRING, cases BIGINT"
ILI_ARRAY = "epidata"
ILI_ENTRY = "region STRING, epiweek INT, num_ili BIGINT"
ILI_SUCCESS = 1

ResponseValidator = Callable[[DataFrame], DataFrame]

_ENTRY_ID = ("response_id", "src_pos")
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}
# The sentinel is random so that a response body cannot spoof the envelope it is parsed in.
_SEAL = f"seal_{secrets.token_hex(16)}"


def _parse_json_strict(body: Column, data_type: str) -> Column:
    """Parse ``body`` as ``data_type``, which must support a ``message`` field.

    Returns null unless ``body`` is exactly one JSON value whose field types match.
    """
    # The parser ignores content after the first value. The sentinel is the envelope's second element only if
    # the body has no trailing content.
    envelope = concat(lit(f'{{"{_SEAL}":['), body, lit(f',{{"message":"{_SEAL}"}}]}}'))

    def unwrap_if_valid(parsed: Column) -> Column:
        has_sentinel = get(parsed[_SEAL], 1)["message"] == _SEAL
        return when(has_sentinel & parsed["_corrupt"].isNull(), parsed[_SEAL][0])

    return let(
        from_json(
            envelope, f"{_SEAL} ARRAY<{data_type}>, _corrupt STRING", _JSON_OPTIONS
        ),
        unwrap_if_valid,
    )


def _parse_response_body(body: Column, array_field: str, entry_schema: str) -> Column:
    """Parse ``body`` into a struct of ``result``, ``message`` and the typed record array.

    Returns null if ``body`` is not a JSON object. A body that matches the schema is parsed once. On a type
    mismatch it is reparsed entry by entry, so a malformed entry yields nulls without affecting the others.
    """
    header_schema = "result DOUBLE, message STRING"
    strict_result = _parse_json_strict(
        body, f"STRUCT<{header_schema}, {array_field} ARRAY<STRUCT<{entry_schema}>>>"
    )
    is_object = _parse_json_strict(body, "MAP<STRING, STRING>").isNotNull()

    def parse_entry(text: Column, variant: Column) -> Column:
        """Parse an object entry, using the variant to distinguish objects from strings that contain JSON."""
        is_string = schema_of_variant(variant).eqNullSafe("STRING")
        return when(
            text.startswith("{") & ~is_string,
            from_json(text, entry_schema, _JSON_OPTIONS),
        )

    def with_typed_entries(parsed: Column) -> Column:
        variants = from_json(body, f"{array_field} ARRAY<VARIANT>", _JSON_OPTIONS)[
            array_field
        ]
        return parsed.withField(
            array_field,
            zip_with(parsed[array_field], coalesce(variants, array()), parse_entry),
        )

    untyped = from_json(
        body, f"{header_schema}, {array_field} ARRAY<STRING>", _JSON_OPTIONS
    )
    return coalesce(strict_result, when(is_object, let(untyped, with_typed_entries)))


def _validate_responses(
    responses: DataFrame,
    status_ok: Column,
    array_field: str,
    entry_schema: str,
    check_result: bool,
) -> DataFrame:
    status_ok = coalesce(status_ok, lit(False))
    parsed_body = when(
        status_ok, _parse_response_body(col("body"), array_field, entry_schema)
    )
    entries = col("answer")[array_field]
    reject_reason = (
        when(~status_ok, "http_error")
        .when(col("answer").isNull(), "bad_json")
        .when(
            lit(check_result) & ~col("answer.result").eqNullSafe(ILI_SUCCESS),
            "api_error",
        )
        .when(coalesce(array_size(entries), lit(0)) == 0, "no_records")
    )
    is_accepted = col("reject_reason").isNull()
    return (
        responses.withColumn("answer", evaluate_once(parsed_body))
        .withColumn("reject_reason", reject_reason)
        .withColumns(
            {
                "api_message": when(
                    col("reject_reason") == "api_error", col("answer.message")
                ),
                "n_records": when(is_accepted, array_size(entries)),
                "entries": when(is_accepted, entries),
                "body": when(~is_accepted, col("body")),
            }
        )
        .drop("answer")
    )


def gate_case_responses(responses: DataFrame) -> DataFrame:
    """Validate and parse each case response.

    Accepted responses get a null body and a typed ``entries`` array of length ``n_records``. Rejected responses
    keep their body and get the first ``reject_reason`` that applies: ``http_error`` (any status but 200),
    ``bad_json`` (not a JSON object) or ``no_records`` (the record array is missing, empty or not an array).
    """
    return _validate_responses(
        responses, col("http_status") == 200, CASE_ARRAY, CASE_ENTRY, check_result=False
    )


def gate_ili_responses(responses: DataFrame) -> DataFrame:
    """Validate and parse each ILI response like ``gate_case_responses``, with two differences.

    Any status below 400 is allowed, and a body that does not report success is rejected as ``api_error``,
    with the API's error message in ``api_message``.
    """
    return _validate_responses(
        responses, col("http_status") < 400, ILI_ARRAY, ILI_ENTRY, check_result=True
    )


def accepted_responses(gated: DataFrame, series: str) -> DataFrame:
    """Return the id, ``series`` column and entries of accepted responses, deduplicated by id."""
    accepted = gated.filter(col("reject_reason").isNull())
    return accepted.select("response_id", series, "entries").dropDuplicates(
        ["response_id"]
    )


def case_entries(responses: DataFrame) -> DataFrame:
    """Explode validated case responses into one row per entry, indexed by ``src_pos``.

    Entries without a valid date are kept and flagged with a ``reject_reason``.
    """
    exploded = responses.select(
        "response_id", "region_key", posexplode("entries").alias("src_pos", "entry")
    )
    dated = with_day(
        exploded.select("response_id", "src_pos", "region_key", "entry.*"),
        "date",
        "report_day",
    )
    has_bad_date = col("report_day").isNull()
    return dated.withColumns(
        {
            "reject_reason": when(has_bad_date, "bad_date"),
            "bad_value": when(has_bad_date, col("date")),
        }
    )


def _flatten_ili(responses: DataFrame, entries: Column) -> DataFrame:
    exploded = responses.select(
        "response_id", "requested", posexplode(entries).alias("src_pos", "entry")
    )
    region_code = col("entry.region").alias("region_code")
    return exploded.select(
        "response_id",
        "requested",
        "src_pos",
        region_code,
        "entry.epiweek",
        "entry.num_ili",
    )


def ili_entries(responses: DataFrame, regions: DataFrame) -> DataFrame:
    """Explode validated ILI responses into one row per entry, with its region key and dates or a ``reject_reason``."""
    return validate_ili(_flatten_ili(responses, col("entries")), regions, _ENTRY_ID)


def requested_ili_entries(responses: DataFrame, study: Study = STUDY) -> DataFrame:
    """Return the entries that match the requested region codes and fall within the study's epiweeks.

    ``src_pos`` is assigned after filtering, so it is contiguous within each response.
    """
    with_codes = responses.withColumn("codes", evaluate_once(split("requested", ",")))
    matching_entries = F.filter(
        "entries",
        lambda entry: array_contains("codes", entry["region"])
        & study.covers_epiweek(entry["epiweek"]),
    )
    return _flatten_ili(with_codes, matching_entries)


def rejected_responses(gated: DataFrame, feed: str, source: str) -> DataFrame:
    """Convert responses that failed validation to quarantine records containing the full response."""
    validation_columns = ("reject_reason", "api_message", "n_records", "entries")
    return to_quarantine_records(
        gated,
        feed,
        source,
        [name for name in gated.columns if name not in validation_columns],
    )


def case_rejects(gated: DataFrame) -> DataFrame:
    """Return quarantine records for rejected case responses and for entries with invalid dates in accepted ones."""
    rejected_entries = to_quarantine_records(
        case_entries(gated),
        "cases",
        "case_responses",
        ["response_id", "region_key", "date", "cases"],
    )
    return rejected_responses(gated, "cases", "case_responses").unionByName(
        rejected_entries
    )


def ili_rejects(gated: DataFrame, regions: DataFrame) -> DataFrame:
    """Return quarantine records for rejected ILI responses and entries with an unknown region or invalid epiweek."""
    payload_columns = ["response_id", "region_code", "epiweek", "num_ili"]
    rejected_entries = to_quarantine_records(
        ili_entries(gated, regions), "ili", "ili_responses", payload_columns
    )
    return rejected_responses(gated, "ili", "ili_responses").unionByName(
        rejected_entries
    )


def storable_case_entries(responses: DataFrame) -> DataFrame:
    """Return the entries with a valid date from validated case responses."""
    valid_entries = case_entries(responses).filter(col("reject_reason").isNull())
    return valid_entries.select(
        "response_id", "src_pos", "region_key", "report_day", "cases"
    )


def storable_ili_entries(
    responses: DataFrame, regions: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Return the entries with a known region and a valid epiweek in the study period from validated ILI responses."""
    return valid_ili(
        _flatten_ili(responses, col("entries")), regions, study, _ENTRY_ID
    ).drop("region_code")


def extract_case_days(gated: DataFrame) -> DataFrame:
    """Return the earliest cumulative total for each region and day, with its response id as ``source_id``."""
    return _first_entry_per_key(
        storable_case_entries(gated), ["region_key", "report_day"]
    )


def extract_ili_weeks(
    gated: DataFrame, regions: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Return one ILI count per known region and epiweek in the study period; see ``extract_case_days``."""
    entries = _flatten_ili(gated, col("entries")).drop("requested")
    return valid_ili(
        _first_entry_per_key(entries, ["region_code", "epiweek"]), regions, study
    ).drop("region_code")


def _first_entry_per_key(entries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the earliest entry by response id and then position."""
    # Packing both values into one decimal instead of a struct keeps this a hash aggregation.
    # Positions are below 2 ** 31.
    arrival_order = col("response_id").cast("decimal(19,0)") * 2**31 + col("src_pos")
    deduplicated = first_per_key(
        entries.withColumn("arrival", arrival_order), key, "arrival"
    )
    return deduplicated.drop("arrival", "src_pos").withColumnRenamed(
        "response_id", "source_id"
    )
