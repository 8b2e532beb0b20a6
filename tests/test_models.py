"""Test models against brute-force references and synthetic series with known ground truth."""

import math
from datetime import timedelta
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from epitally.analytics.panel import WEEKLY_PANEL
from epitally.models import attribution, curves, forecast, ili, repair, transmission
from epitally.plans.inputs import Inputs
from tests.support import (
    LANDED_AT,
    assert_same_rows,
    day,
    create_dataframe,
    collect_sorted_rows,
)

MONDAY = day("2020-03-02")
TOTALS_SCHEMA = "region_key BIGINT, report_day DATE, cases BIGINT"


def week(offset):
    return MONDAY + timedelta(weeks=offset)


@given(st.lists(st.integers(-(10**12), 10**12), min_size=1, max_size=12))
def test_isotonic_regression_matches_max_min_formula(values):
    n = len(values)
    expected = [
        max(
            min(sum(values[start : end + 1]) / (end + 1 - start) for end in range(i, n))
            for start in range(i + 1)
        )
        for i in range(n)
    ]
    assert repair.pool_adjacent_violators(np.array(values)).tolist() == pytest.approx(
        expected
    )


def test_removes_spikes_and_preserves_increasing_totals(spark):
    reported = [10, 12, 140, 16, 18, 0, 22, 24]
    totals_df = create_dataframe(
        spark,
        TOTALS_SCHEMA,
        [(1, MONDAY + timedelta(i), cases) for i, cases in enumerate(reported)],
    )
    assert [
        cases for *_, cases in collect_sorted_rows(repair.remove_spikes(totals_df))
    ] == [10, 12, 16, 18, 22, 24]


def compute_daily_incidence(spark, new_cases):
    totals = [
        (1, MONDAY + timedelta(i - 1), int(total))
        for i, total in enumerate(accumulate([0, *new_cases]))
    ]
    return transmission.daily_incidence(
        create_dataframe(
            spark, TOTALS_SCHEMA, [*totals, (2, MONDAY, 5), (3, MONDAY, None)]
        )
    )


def test_recovers_reproduction_number_of_simulated_epidemic(spark):
    rng = np.random.default_rng(1)
    interval = transmission.serial_interval()
    new_cases = [200] * 14
    for true_r in [1.4] * 40 + [0.8] * 40:
        new_cases.append(rng.poisson(true_r * np.dot(interval, new_cases[:-15:-1])))
    estimates = transmission.reproduction_number(
        compute_daily_incidence(spark, new_cases)
    ).collect()
    by_day = {(row.calendar_day - MONDAY).days: row for row in estimates}
    assert [by_day[n].reason for n in sorted(by_day)] == ["short_history"] * 20 + [
        None
    ] * 74
    steady_state = [(by_day[n], 1.4) for n in range(20, 54)] + [
        (by_day[n], 0.8) for n in range(60, 94)
    ]
    assert all(
        row.r_mean == pytest.approx(true_r, rel=0.06) for row, true_r in steady_state
    )
    assert (
        np.mean([row.r_low < true_r < row.r_high for row, true_r in steady_state])
        > 0.85
    )


def test_reproduction_number_ignores_outlier_in_latest_total(spark):
    estimates_df = transmission.reproduction_number(
        compute_daily_incidence(spark, [100] * 40 + [37_000])
    )
    daily_rows = collect_sorted_rows(estimates_df, "calendar_day", "r_mean")
    assert len(daily_rows) == 41 and daily_rows[-1][1] == pytest.approx(1)


@pytest.mark.parametrize("correction", [1_000, 3_000])
def test_weekly_downward_correction_yields_unknown_incidence_without_rebound(
    spark, correction
):
    totals = [(1, week(n), 5_000 + 700 * n - correction * (n >= 7)) for n in range(14)]
    estimates = transmission.reproduction_number(
        transmission.daily_incidence(create_dataframe(spark, TOTALS_SCHEMA, totals))
    ).collect()
    assert [
        row.calendar_day for row in estimates if row.reason == "unknown_incidence"
    ] == [week(7)]
    assert all(
        row.r_mean == pytest.approx(1) for row in estimates if row.reason is None
    )


def test_low_counts_and_overdispersion_widen_interval(spark):
    def get_latest_estimate(new_cases):
        return (
            transmission.reproduction_number(compute_daily_incidence(spark, new_cases))
            .orderBy("calendar_day")
            .tail(1)[0]
        )

    steady, sparse, noisy = map(
        get_latest_estimate, ([100] * 70, [1, 0, 0] * 24, np.repeat([50, 150] * 5, 7))
    )
    assert (
        steady.r_high / steady.r_low < 1.2
        and min(sparse.r_high / sparse.r_low, noisy.r_high / noisy.r_low) > 5
    )


def test_short_series_is_retained_and_flagged_too_short(spark):
    phases_df = transmission.fit_trend_phases(compute_daily_incidence(spark, [5, 6, 7]))
    assert collect_sorted_rows(
        phases_df, "n_weeks", "total_cases", "weekly_growth", "trend"
    ) == [(1, 18, None, "too_short")]


def test_detects_change_points_in_noisy_series(spark):
    weekly_growth = [0.25] * 15 + [-0.2] * 20 + [0.15] * 15
    daily_means = 30 * np.exp(np.cumsum(np.repeat(weekly_growth, 7)) / 7)
    phases_df = transmission.fit_trend_phases(
        compute_daily_incidence(spark, np.random.default_rng(2).poisson(daily_means))
    )
    first, second, third = phases_df.orderBy("phase").collect()
    assert [
        math.log1p(phase.weekly_growth) for phase in (first, second, third)
    ] == pytest.approx([0.25, -0.2, 0.15], abs=0.02)
    assert (first.turning_point, second.turning_point, third.turning_point) == (
        None,
        "peak",
        "trough",
    )
    assert week(14) <= second.turning_week <= week(15) and week(
        34
    ) <= third.turning_week <= week(35)
    assert first.n_weeks + second.n_weeks + third.n_weeks == 50


def test_recovers_known_cold_effect_without_seasonal_confounding(spark):
    rng, rows, true_fraction = np.random.default_rng(3), [], {}
    seasonality = np.cos(np.arange(156) * 2 * np.pi / 52)
    for region in range(30):
        temperature = 35 + region - 22 * seasonality + rng.normal(0, 6, 156)
        cold = np.maximum(65 - temperature, 0) / 10
        frost = np.maximum(32 - temperature, 0) / 10
        risk = np.exp(0.04 * cold + 0.08 * np.roll(cold, 1) + 0.05 * np.roll(frost, 1))
        flu, covid = rng.poisson(400 * np.exp(0.3 * seasonality) * risk), rng.poisson(
            400 * np.exp(seasonality)
        )
        true_fraction[region] = 1 - (flu / risk)[3:].sum() / flu[3:].sum()
        covid[rng.integers(156, size=2)] = [-5, 40_000]
        rows += [
            (region, week(n), int(covid[n]), int(flu[n]), temperature[n], None, None)
            for n in range(156)
        ]
    rows += [(98, week(n), 0, None, 80.0, None, None) for n in range(60)] + [
        (99, MONDAY, 1, 1, None, None, None)
    ]
    rows += [(97, *row[1:]) for row in rows[:9]]

    estimates_df = attribution.cold_attributable_illness(
        create_dataframe(spark, WEEKLY_PANEL.columns, rows)
    )
    actual = {(row.disease, row.region_key): row for row in estimates_df.collect()}
    assert len(actual) == 63 and actual["covid", 98].attributable_illness == 0
    assert actual["flu", 97].freezing_risk_ratio == pytest.approx(
        actual["flu", 97].pooled_risk_ratio, rel=0.01
    )
    for region, fraction in true_fraction.items():
        flu, covid = actual["flu", region], actual["covid", region]
        assert flu.fraction_low < flu.attributable_fraction < flu.fraction_high
        assert (
            flu.attributable_fraction,
            covid.attributable_fraction,
        ) == pytest.approx((fraction, 0), abs=0.05)
    assert actual["flu", 0].pooled_risk_ratio == pytest.approx(
        math.exp(0.12 * 3.3), rel=0.05
    )


def test_region_week_effects_converge_on_sparsely_connected_regions(spark):
    rows = [
        (region, 202101 + region + step, 10 ** (region % 5) + 7 * step)
        for region in range(40)
        for step in (0, 1)
    ]
    rows += [(50, 202201, 3), (50, 202202, 9), (51, 202201, 9), (51, 202202, 3)]
    weekly_df = create_dataframe(
        spark, "region_key BIGINT, epiweek INT, num_ili BIGINT", rows
    )
    fitted_df = ili.region_week_effects(
        weekly_df, create_dataframe(spark, "health_regions", [])
    )
    # The chain of regions has as many free parameters as observations, so its fit is exact.
    expected = [
        (region, epiweek, 6.0 if region >= 50 else float(num_ili))
        for region, epiweek, num_ili in rows
    ]
    assert_same_rows(
        collect_sorted_rows(fitted_df, "region_key", "epiweek", "expected_ili"),
        expected,
        tolerance=1e-7,
    )


def test_case_forecast_has_no_leakage_from_current_or_future_weeks(spark):
    counts = np.random.default_rng(4).poisson(50, size=(8, 40)) - 35

    def predict(factor):
        rows = [
            (key, week(n), int(count) * (factor if n >= 35 else 1))
            for (key, n), count in np.ndenumerate(counts)
        ]
        weekly_df = create_dataframe(
            spark, "region_key BIGINT, week_start DATE, weekly_cases BIGINT", rows
        )
        forecast_df = forecast.forecast_weekly_cases(weekly_df, week(30), week(39))
        return [
            row
            for row in collect_sorted_rows(
                forecast_df, "region_key", "week_start", "predicted_cases"
            )
            if row[1] <= week(35)
        ]

    assert_same_rows(predict(1), predict(100))


@pytest.mark.parametrize("n_training_regions", [0, 1])
def test_forecast_with_under_100_training_rows_beats_naive_baseline(
    spark, sample_dir, n_training_regions
):
    weekly_df = Inputs(spark, sample_dir).weekly_cases()
    first_week = day("2022-03-07")
    training_keys = [
        key
        for (key,) in collect_sorted_rows(
            weekly_df.filter("week_start = '2021-01-04'"), "region_key"
        )[:n_training_regions]
    ]
    start_date = when(
        col("region_key").isin(training_keys), day("2020-06-01")
    ).otherwise(first_week - timedelta(7))
    forecast_df = forecast.forecast_weekly_cases(
        weekly_df.filter(col("week_start") >= start_date), first_week, day("2023-02-20")
    )
    actual, previous, predicted = np.log1p(
        collect_sorted_rows(
            forecast_df, "actual_cases", "previous_cases", "predicted_cases"
        )
    ).T
    assert len(actual) > 1_000 and np.linalg.norm(
        predicted - actual
    ) < 0.98 * np.linalg.norm(previous - actual)


def test_ili_forecast_uses_only_completed_weather_weeks(spark):
    rng = np.random.default_rng(5)
    temperature = rng.normal(50, 5, size=(8, 40))
    visits = rng.poisson(np.exp(9 - 0.05 * np.roll(temperature, 2, axis=1)))
    ili_rows = [
        (key, week(n) - timedelta(1), int(count))
        for (key, n), count in np.ndenumerate(visits)
    ]
    ili_df = create_dataframe(
        spark, "region_key BIGINT, week_date DATE, num_ili BIGINT", ili_rows
    )

    def predict(shift):
        rows = [
            (key, week(n), value + (shift if n == 34 else 0))
            for (key, n), value in np.ndenumerate(temperature)
        ]
        forecast_df = forecast.forecast_ili(
            ili_df,
            create_dataframe(
                spark, "region_key BIGINT, week_start DATE, tavg_f DOUBLE", rows
            ),
            week(30),
        )
        return collect_sorted_rows(
            forecast_df, "week_date", "region_key", "predicted_ili"
        )

    changed_weeks = [
        base[0]
        for base, shifted in zip(predict(0), predict(-8))
        if base[2] != pytest.approx(shifted[2])
    ]
    assert min(changed_weeks) == week(34) + timedelta(13)


def test_nowcast_uses_regional_revision_ratio_with_pooled_fallback(spark):
    regions_df = create_dataframe(
        spark,
        "health_regions",
        [
            (key, code, None, "state", None, 1, None, None)
            for key, code in enumerate("abc")
        ],
    )
    history = [
        (code, 202100 + week_number, 100, final)
        for code, final in (("a", 200), ("b", 100))
        for week_number in range(1, 51)
    ]
    recent = [(code, 202210, 100, 5) for code in "abc"]
    reports = [
        (2 * i + revision, code, epiweek, counts[revision], LANDED_AT)
        for i, (code, epiweek, *counts) in enumerate(history + recent)
        for revision in (0, 1)
    ]
    nowcast_df = repair.nowcast_ili_revisions(
        create_dataframe(spark, "ili_reports", reports), regions_df, 202210
    )
    assert_same_rows(
        collect_sorted_rows(nowcast_df, "region_key", "predicted_ili"),
        enumerate([200.0, 100.0, 141.4]),
        tolerance=0.01,
    )


def test_imputed_mean_ignores_holdout_days_and_stays_within_min_max(spark):
    training_rows = [
        (1, MONDAY + timedelta(offset), 8.0, 0.0, 10.0) for offset in range(7)
    ]
    rows_to_impute = [
        (1, week(1), 0.0, 0.0, 20.0),
        (1, week(2), None, 3.0, 3.0),
        (2, MONDAY, None, 0.0, 5.0),
    ]
    invalid_rows = [
        (3, MONDAY, None, 5.0, 0.0),
        (3, week(1), None, None, 5.0),
        (3, week(2), None, 0.0, 99.9),
    ]
    daily_df = create_dataframe(
        spark,
        "location_id BIGINT, obs_day DATE, tavg DOUBLE, tmin DOUBLE, tmax DOUBLE",
        training_rows + rows_to_impute + invalid_rows,
    )
    expected = [
        (1, week(1), 0.0, 16.0),
        (1, week(2), None, 3.0),
        (2, MONDAY, None, 4.0),
    ]
    assert_same_rows(
        repair.impute_mean_temperature(daily_df, week(1)).collect(), expected
    )


@pytest.mark.parametrize("n_profiles", [1, 2, 4])
def test_assigns_one_cluster_per_profile_when_few_are_distinct(spark, n_profiles):
    months = [1] * 40 + list(range(2, n_profiles + 1))
    rows = [
        (region, day(f"2021-0{month}-05"), region + 1)
        for region, month in enumerate(months)
    ] + [(99, MONDAY, -3)]
    clustered_df = curves.cluster_epidemic_curves(
        create_dataframe(
            spark, "region_key BIGINT, report_day DATE, new_cases BIGINT", rows
        )
    )
    actual = collect_sorted_rows(clustered_df, "cluster_id", "distance")
    assert len(actual) == len(months) and set(actual) == {
        (cluster, 0) for cluster in range(n_profiles)
    }
