import json
import math
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from py4j.protocol import Py4JJavaError

from epitally.sources import landing, records, responses
from epitally.sources.tables import split_by_arrival
from tests.support import LANDED_AT, day, create_dataframe, collect_sorted_rows

# All response bodies in this file, including the malformed ones, are synthetic test data.
CASES_BODY = '{"actualsTimeseries": [{"date": "2021-01-01", "cases": 5}]}'
ILI_BODY = (
    '{"epidata": [{"region": "nat", "epiweek": 202101, "num_ili": 7}], "result": 1}'
)


def test_case_responses_get_first_matching_reject_reason(spark):
    test_cases = [
        (200, CASES_BODY, None),
        (200, f"\n {CASES_BODY} \n", None),
        (304, CASES_BODY, "http_error"),
        (None, "<html>", "http_error"),
        (200, None, "bad_json"),
        (200, "[]", "bad_json"),
        (200, CASES_BODY[:-1], "bad_json"),
        (200, CASES_BODY + "}", "bad_json"),
        (200, CASES_BODY + CASES_BODY, "bad_json"),
        (200, "{}", "no_records"),
        (200, '{"actualsTimeseries": {"date": "2021-01-01"}}', "no_records"),
    ]
    rows = [
        (response_id, 1, LANDED_AT, status, body)
        for response_id, (status, body, _) in enumerate(test_cases)
    ]
    validated_df = responses.gate_case_responses(
        create_dataframe(spark, "case_responses", rows)
    )
    assert [
        reason
        for _, reason in collect_sorted_rows(
            validated_df, "response_id", "reject_reason"
        )
    ] == [case[2] for case in test_cases]


@pytest.mark.parametrize(
    "gate, table, series, body",
    [
        (responses.gate_case_responses, "case_responses", 1, CASES_BODY),
        (responses.gate_ili_responses, "ili_responses", "nat", ILI_BODY),
    ],
)
def test_rejects_body_that_is_not_a_single_valid_json_object(
    spark, gate, table, series, body
):
    suffixes = [
        ',"x":1',
        ',"complete":true} junk',
        f",{body}",
        f'],"x":[{body}',
        ',{"message":"seal"}]} junk',
        ",",
    ]
    bodies = [
        *(body + suffix for suffix in suffixes),
        body[:-1] + ', "x": NaN}',
        body[:-1] + ', "x": -Infinity}',
        f"[{body}",
    ]
    validated_df = gate(
        create_dataframe(
            spark, table, [(1, series, LANDED_AT, 200, payload) for payload in bodies]
        )
    )
    assert collect_sorted_rows(validated_df, "reject_reason") == [("bad_json",)] * len(
        bodies
    )


def test_json_encoded_string_entry_parses_as_null(spark):
    entry = {"date": "2021-01-01", "cases": 5}
    body = json.dumps({"actualsTimeseries": [json.dumps(entry), entry, [entry]]})
    validated_df = responses.gate_case_responses(
        create_dataframe(spark, "case_responses", [(1, 1, LANDED_AT, 200, body)])
    )
    assert collect_sorted_rows(
        responses.case_entries(validated_df), "src_pos", "cases"
    ) == [(0, None), (1, 5), (2, None)]


def test_ili_error_preserves_api_message(spark):
    rows = [
        (1, "nat", LANDED_AT, 304, ILI_BODY),
        (2, "nat", LANDED_AT, 200, '{"result": -2, "message": "none \\u2013 yet"}'),
    ]
    validated_df = responses.gate_ili_responses(
        create_dataframe(spark, "ili_responses", rows)
    )
    assert collect_sorted_rows(
        validated_df, "response_id", "reject_reason", "api_message", "n_records"
    ) == [
        (1, None, None, 1),
        (2, "api_error", "none – yet", None),
    ]


def test_malformed_entry_does_not_affect_other_entries(spark):
    entries = [
        {"date": "2021-01-01", "cases": "5"},
        7,
        None,
        {"cases": 8, "date": [1]},
        {"date": "2021-01-02", "cases": 9},
    ]
    responses_df = create_dataframe(
        spark,
        "case_responses",
        [(1, 1, LANDED_AT, 200, json.dumps({"actualsTimeseries": entries}))],
    )
    entries_df = responses.case_entries(responses.gate_case_responses(responses_df))
    assert collect_sorted_rows(entries_df, "src_pos", "report_day", "cases") == [
        (0, day("2021-01-01"), None),
        (1, None, None),
        (2, None, None),
        (3, None, 8),
        (4, day("2021-01-02"), 9),
    ]


def test_rejected_records_are_deduplicated_and_keep_all_fields(spark):
    report = (7, 1, "17/04/2021", None, datetime(2021, 4, 18, 1, 2, 3, 456789))
    [rejected_row] = records.rejected_case_reports(
        create_dataframe(spark, "case_reports", [report, report])
    ).collect()
    assert (
        rejected_row.feed,
        rejected_row.record_id,
        rejected_row.reject_reason,
        rejected_row.bad_value,
    ) == ("cases", 7, "bad_date", report[2])
    assert json.loads(rejected_row.record) == {
        "report_id": 7,
        "region_key": 1,
        "report_date": "17/04/2021",
        "cases": None,
        "landed_at": "2021-04-18T01:02:03.456789",
    }


def test_csv_round_trip_preserves_values(spark, tmp_path):
    readings = [
        (
            1,
            1,
            " 2021-01-01 ",
            0.1 + 0.2,
            -0.0,
            5e-324,
            datetime(2021, 1, 2, 3, 4, 5, 678901),
        ),
        (2, 1, '2021-01-02,"a"\\\nb', math.nan, math.inf, -math.inf, LANDED_AT),
        (3, 1, "", None, None, None, LANDED_AT),
        (4, 1, None, 1.0, 2.0, 3.0, LANDED_AT),
    ]
    landing.write_csv(
        create_dataframe(spark, "weather_readings", readings), str(tmp_path)
    )
    assert repr(
        collect_sorted_rows(landing.read_csv(spark, str(tmp_path), "weather_readings"))
    ) == repr(readings)


def test_missing_csv_column_reads_as_null(spark, tmp_path):
    (tmp_path / "sent.csv").write_text(
        "obs_time,tmax,snow,location_id,reading_id\n2021-01-01,4.5,deep,8,1\n"
    )
    assert collect_sorted_rows(
        landing.read_csv(spark, str(tmp_path), "weather_readings")
    ) == [(1, 8, "2021-01-01", None, None, 4.5, None)]


def test_read_csv_raises_on_header_mismatch(spark, tmp_path):
    (tmp_path / "sent.csv").write_text("reading_id,tmax,tmin\n1,9,2\n")
    with pytest.raises((Py4JJavaError, SparkRuntimeException), match="header"):
        landing.read_csv(
            spark, str(tmp_path), "weather_readings", ["reading_id", "tmin", "tmax"]
        ).collect()


def test_saved_bodies_read_as_successful_responses(spark, tmp_path):
    (tmp_path / "requested=aa,nat").mkdir()
    (tmp_path / "requested=aa,nat" / "41.json").write_text(
        ILI_BODY.replace(", ", ",\n")
    )
    responses_df = landing.read_response_files(spark, str(tmp_path), "ili_responses")
    entries_df = responses.requested_ili_entries(
        responses.gate_ili_responses(responses_df)
    )
    assert collect_sorted_rows(entries_df) == [(41, "aa,nat", 0, "nat", 202101, 7)]


def test_bodies_are_saved_unchanged_for_any_partition_value(spark, tmp_path):
    input_rows = [
        (-1, "a/b=c %", ILI_BODY),
        *[(2, "", "é\r\n")] * 2,
        (3, "x," * 300, "{"),
        (4, "a", ""),
        (5, "a", None),
    ]
    responses_df = create_dataframe(
        spark,
        "ili_responses",
        [(key, codes, LANDED_AT, 500, body) for key, codes, body in input_rows],
    )
    landing.save_response_files(responses_df, str(tmp_path))
    saved_df = landing.read_response_files(spark, str(tmp_path), "ili_responses")
    saved_rows = collect_sorted_rows(saved_df, "response_id", "body", "requested")
    assert [row[:2] for row in saved_rows] == [
        (-1, ILI_BODY),
        (2, "é\r\n"),
        (3, "{"),
    ] and saved_rows[0][2] == "a/b=c %"


@pytest.mark.parametrize("ids", [[], [5], [-(2**63), 0, 0, 2**63 - 1], list(range(10))])
def test_split_by_arrival_preserves_all_rows_in_order(spark, ids):
    batches = split_by_arrival(
        create_dataframe(spark, "id BIGINT", [(row_id,) for row_id in ids]), 3
    )
    assert [
        row_id for batch_df in batches for (row_id,) in collect_sorted_rows(batch_df)
    ] == ids


def test_many_small_files_use_few_partitions_and_are_listed_on_executors(
    spark, tmp_path
):
    n_files = 100 * spark.sparkContext.defaultParallelism
    for response_id in range(n_files):
        (tmp_path / f"region_key={response_id // 2}").mkdir(exist_ok=True)
        (
            tmp_path / f"region_key={response_id // 2}" / f"{response_id}.json"
        ).write_text(CASES_BODY)
    responses_df = landing.read_response_files(spark, str(tmp_path), "case_responses")
    assert responses_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert not any(path.endswith(".json") for path in responses_df.inputFiles())
    assert collect_sorted_rows(responses_df, "response_id", "region_key", "body") == [
        (n, n // 2, CASES_BODY) for n in range(n_files)
    ]


def test_spark_fallback_reader_matches_arrow_reader(spark, tmp_path, monkeypatch):
    partition_dir = tmp_path / "requested=a%2Fb,nat"
    partition_dir.mkdir()
    for name, body in {
        "1.json": "é\r\n{",
        "2.json": "",
        "_3.json": "{}",
        ".4.json": "{}",
        "5.txt": "{}",
    }.items():
        (partition_dir / name).write_bytes(body.encode())
    arrow_rows = collect_sorted_rows(
        landing.read_response_files(spark, str(tmp_path), "ili_responses")
    )
    monkeypatch.setattr(landing, "_arrow_reaches", lambda uri: False)
    assert (
        collect_sorted_rows(
            landing.read_response_files(spark, str(tmp_path), "ili_responses")
        )
        == arrow_rows
    )
    assert [row[:2] for row in arrow_rows] == [(1, "a/b,nat")]
