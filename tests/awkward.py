"""Input tables with a high proportion of edge cases. All values, including the malformed ones, are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta

from tests.support import write_tables

NAN, INF = math.nan, math.inf

BAD_DATES = [
    None,
    "",
    "n/a",
    "2021-02-30",
    "2021-13-01",
    "2021-4-7",
    "2021-04-7 ",
    " 2021-04-17",
    "2021-04",
    "20210417",
    "17/04/2021",
    "0000-00-00",
    "+2021-04-1",
    "２０２１-04-17",
    '2021-04-1"7,\n',
    "\n2021-04-17",
]
FAR_DATES = [
    "1970-01-01",
    "2202-01-14",
    "2020-02-29",
    "2020-03-01",
    "2023-03-01",
    "2023-03-01T23:59:59",
    "2023-03-02",
]
DATE_SUFFIXES = ["", "", "", "", " 00:00:00", "T23:59:59", 'x", \\ \n9']
BAD_EPIWEEKS = [
    None,
    -1,
    0,
    2021,
    20211,
    202054,
    202100,
    202153,
    202199,
    2021001,
    202009,
    202311,
    199753,
]
BAD_CODES = [None, "", "zz", "NAT", " aa ", "aa\t", "Éa", "éA"]
BAD_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "7",
    '"text"',
    "<html>busy</html>",
    "{}",
    "{'ARRAY': [{}], 'result': 1}",
    '{"result": 1, "ARRAY": [{"date": "2021-01-01", "cases": 1}',
    '{"result": 1, "ARRAY": [{"date": "2021-01-01", "cases": 1}]} trailing',
    '[{"result": 1, "ARRAY": [{"date": "2021-01-01", "cases": 1}]}]',
    '{"result": 1, "ARRAY": []}',
    '{"result": 1, "ARRAY": null}',
    '{"result": 1, "ARRAY": "[1]"}',
    '{"ARRAY": {"date": "2021-01-01"}, "result": 1}',
    '{"result": 1, "Array": [{}]}',
    '{"result": 1, "ARRAY": [null]}',
    '{"result": "1", "ARRAY": [{}]}',
    '{"result": true, "ARRAY": [{}], "message": "odd"}',
    '{"Result": 1, "ARRAY": [{}]}',
    '{"ARRAY": [3], "result": -2, "message": "none \\u2013 \\"yet\\""}',
]
BAD_ENTRIES = [
    None,
    5,
    "text",
    [],
    [{"cases": 1}],
    {},
    {"date": 20210101, "region": 7},
    {"Date": "2021-05-05"},
]
BAD_NUMBERS = [None, "12", 12.5, True, [1], {"value": 1}, 10**30]

REGIONS = [
    (2, "nat", "Nation", "nation", None, 900_000, None, None),
    (1, "aa", "Twin", "state", 2, 40_000, 45.0, -93.0),
    (3, "aa-1", "Twin", "county", 1, 9_000, 45.05, -93.0),
    (4, "aa-2", None, "county", 1, 5_000, 45.2, -93.0),
    (5, "aa-3", "Chain end", "town", 4, 3_000, 45.35, -93.05),
    (6, "AA", "Dateline west", "town", 99, 4_000, -17.0, 179.95),
    (7, "éa", "Dateline east", "town", 8, 4_000, -17.0, -179.95),
    (8, "loop-1", "Loop", "district", 9, 0, 89.95, 10.0),
    (9, "loop-2", "Loop", "County", 8, None, NAN, 0.0),
    (-10, "own", "Own parent", "county", -10, 2_000, 95.0, 0.0),
    (11, "silent", "Never reports", "county", -10, -5, 45.0, -93.0),
]
LOCATIONS = [
    (1, "A", 1, 45.0, -93.1),
    (2, "B", 1, 45.0, -93.1),
    (3, "C", 3, 45.1, -93.0),
    (4, None, None, -17.05, 180.0),
    (5, "Constant", 4, 89.95, -170.0),
    (6, "Unlisted region", 77, 45.2, -93.2),
    (7, "Silent", 2, 45.01, -93.0),
    (8, "Off the globe", 2, 45.0, 267.0),
]
SEASONS = [
    (date(2021, 6, 1), date(2021, 8, 31), "summer"),
    (date(2021, 12, 1), date(2022, 2, 28), "winter"),
    (date(2021, 12, 20), date(2022, 1, 10), "winter"),
    (date(2021, 8, 30), date(2021, 9, 6), "Summer"),
    (date(2022, 4, 1), date(2022, 3, 1), "summer"),
]
FIRST_DAY, N_DAYS = date(2021, 7, 20), 270


def write_edge_case_tables(output_dir, seed=7):
    """Write the ten input tables to ``output_dir``."""
    rng = random.Random(seed)
    write_tables(
        output_dir,
        case_reports=_make_feed(rng, _generate_case_reports(rng)),
        weather_readings=_make_feed(rng, _generate_weather_readings(rng)),
        ili_reports=_make_feed(rng, _generate_ili_reports(rng)),
        case_responses=_make_feed(
            rng,
            _generate_responses(
                rng, "actualsTimeseries", [1, 2, 2, 2, 3, 77], _generate_case_entries
            ),
        ),
        ili_responses=_make_feed(
            rng,
            _generate_responses(
                rng,
                "epidata",
                ["aa,nat", "aa,nat", "nat, aa", "zz,"],
                _generate_ili_entries,
            ),
        ),
        load_ledger=_make_feed(rng, _generate_ledger(rng)),
        provisional_weeks=list(_generate_provisional_weeks(rng)),
        health_regions=REGIONS,
        weather_locations=LOCATIONS,
        seasons=SEASONS,
    )


def _make_feed(chance, rows):
    """Assign random signed IDs unrelated to the timestamps, add duplicate rows, and shuffle the result."""
    rows = list(rows)
    feed_rows = [
        (row_id, *row)
        for row_id, row in zip(chance.sample(range(-(2**40), 2**62), len(rows)), rows)
    ]
    feed_rows += chance.choices(feed_rows, k=len(rows) // 8)
    chance.shuffle(feed_rows)
    return feed_rows


def _maybe_corrupt(chance, probability, bad_values, value):
    return chance.choice(bad_values) if chance.random() < probability else value


def _generate_arrivals(chance, reporting_rate):
    """Yield the day offset, raw date string and arrival timestamp of each row from a single source."""
    for day_offset in range(N_DAYS):
        if chance.random() < reporting_rate and not 100 < day_offset < 112:
            day = FIRST_DAY + timedelta(day_offset)
            for _ in range(chance.choice([1, 1, 1, 2, 3])):
                raw_date = _maybe_corrupt(
                    chance,
                    0.06,
                    BAD_DATES + FAR_DATES,
                    f"{day}{chance.choice(DATE_SUFFIXES)}",
                )
                delay = timedelta(
                    chance.choice([-1, 0, 1, 1, 1, 7, 8, 14, 15, 90]),
                    chance.choice([0, 86_399]),
                )
                yield day_offset, raw_date, datetime.combine(
                    day, datetime.min.time()
                ) + delay


def _generate_case_reports(chance):
    reporting_rates = {
        1: 1,
        2: 1,
        3: 0.9,
        4: 0.5,
        5: 0.9,
        6: 0.8,
        7: 0.8,
        8: 0.15,
        9: 0.01,
        -10: 0.5,
        77: 0.5,
    }
    for region_id, reporting_rate in reporting_rates.items():
        for day_offset, raw_date, landed_at in _generate_arrivals(
            chance, reporting_rate
        ):
            total = day_offset * 3 + chance.randrange(8)
            yield region_id, raw_date, _maybe_corrupt(
                chance, 0.08, [None, None, 0, total * 10], total
            ), landed_at
    yield 12, "2021-08-01", 5, datetime(2021, 8, 2)
    yield 13, "2022-02-02", None, datetime(2022, 2, 3)
    yield 14, "n/a", 5, datetime(2021, 8, 2)


def _generate_weather_readings(chance):
    for location_id, reporting_rate in {
        1: 1,
        2: 0.5,
        3: 0.9,
        4: 0.05,
        5: 0.8,
        6: 0.6,
        99: 0.2,
    }.items():
        for day_offset, raw_date, landed_at in _generate_arrivals(
            chance, reporting_rate
        ):
            mean = round(20 * math.cos(day_offset / 58) + chance.uniform(-3, 3), 1)
            edge_values = [None, NAN, INF, -INF, 99.9, -99.9, 0.0, -0.0]
            readings = [
                _maybe_corrupt(chance, 0.1, edge_values, value)
                for value in (mean, mean - 4.5, mean + 5.5)
            ]
            yield location_id, raw_date, *(
                (10.1, 10.1, None) if location_id == 5 else readings
            ), landed_at


def _epiweeks():
    return [
        *range(202045, 202054),
        *range(202101, 202153),
        *range(202201, 202230),
        202010,
        202310,
    ]


def _generate_ili_reports(chance):
    for region_code in ("nat", "aa", "aa-1", "aa-2", "AA", "éa", "loop-1"):
        for epiweek in _epiweeks():
            for _ in range(chance.choice([0, 1, 1, 1, 2, 2, 4])):
                ili_count = (
                    9
                    if region_code == "aa-1"
                    else _maybe_corrupt(
                        chance, 0.2, [None, None, 0, -1, 1500], chance.randrange(20, 24)
                    )
                )
                landed_at = datetime(2021, 1, 1) + timedelta(
                    seconds=chance.randrange(10**8)
                )
                yield _maybe_corrupt(
                    chance, 0.04, BAD_CODES, region_code
                ), _maybe_corrupt(
                    chance, 0.04, BAD_EPIWEEKS, epiweek
                ), ili_count, landed_at


def _generate_case_entries(chance):
    for day_offset, raw_date, _ in _generate_arrivals(
        chance, chance.choice([0.05, 0.5])
    ):
        yield {
            "cases": _maybe_corrupt(
                chance, 0.1, BAD_NUMBERS, day_offset * 500 + chance.randrange(3)
            ),
            "date": raw_date,
            "more": [1],
        }


def _generate_ili_entries(chance):
    for epiweek in chance.choices(_epiweeks(), k=chance.choice([10, 150])):
        yield {
            "region": _maybe_corrupt(
                chance, 0.1, BAD_CODES, chance.choice(["aa", "nat", "éa"])
            ),
            "epiweek": _maybe_corrupt(
                chance, 0.1, [*BAD_EPIWEEKS, str(epiweek), 2**40], epiweek
            ),
            "num_ili": _maybe_corrupt(
                chance, 0.1, BAD_NUMBERS, chance.randrange(-1, 2000)
            ),
        }


def _generate_responses(chance, array_field, series_keys, generate_entries):
    bodies = [body and body.replace("ARRAY", array_field) for body in BAD_BODIES]
    for _ in range(30):
        entries = [
            _maybe_corrupt(chance, 0.03, BAD_ENTRIES, entry)
            for entry in generate_entries(chance)
        ]
        payload = {
            array_field: entries[:: chance.choice([1, -1])],
            "result": 1,
            "message": "fine – thanks",
        }
        bodies.append(
            json.dumps(
                payload,
                indent=chance.choice([None, 1]),
                ensure_ascii=chance.random() < 0.5,
            )
        )
    for body in bodies:
        for status in (200, chance.choice([None, 204, 304, 400, 500])):
            yield chance.choice(series_keys), datetime(2021, 12, 28) + timedelta(
                hours=chance.randrange(200)
            ), status, body


def _generate_ledger(chance):
    for series_id, n_runs in {
        1: 1,
        2: 4,
        3: 5,
        4: 3,
        5: 7,
        6: 2,
        77: 2,
        None: 2,
    }.items():
        for feed in ("cases", "ili", "weather", "Cases"):
            for run in [*range(n_runs), 0]:
                n_before, n_after = (
                    _maybe_corrupt(chance, 0.25, [None, 5000], chance.randrange(200))
                    for _ in range(2)
                )
                other_id = chance.choice([None, 1])
                keys = (
                    (other_id, series_id)
                    if feed == "weather"
                    else (series_id, other_id)
                )
                yield f"run {run}", feed, *keys, n_before, n_after, datetime(2023, 4, 2)


def _generate_provisional_weeks(chance):
    codes = [
        "202100",
        "202152",
        "202153",
        "202154",
        "202200",
        "202205",
        "20225",
        "2021",
        "202000",
        "202400",
        "21",
        "",
        "tbd",
        " 202140",
        "202140\n",
        "2021040",
        "2021-4",
        "２０２１01",
        "000001",
        "+20211",
    ]
    for region_id in (1, 3, 77, 500):
        for code in codes:
            yield region_id, code, chance.choice([None, -4, 0, 7, 1200, 1200])
