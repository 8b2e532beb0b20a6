"""Test jobs with no full SQL equivalent: compare exact outputs with SQL and check accuracy on realistic data."""

import math

import numpy as np
import pytest

from epitally.plans import (
    auditing,
    auditing_sql,
    jobs,
    modelling,
    modelling_sql,
    places,
    places_sql,
)
from tests.support import assert_matches_sql, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_pandas(df):
    return df.toArrow().to_pandas()


def query_to_pandas(sql, data_dir):
    return run_sql(sql, data_dir).to_pandas()


def absolute_log_errors(pdf, prediction_col, actual_col):
    assert np.isfinite(pdf[prediction_col]).all() and (pdf[prediction_col] >= 0).all()
    return np.abs(np.log1p(pdf[prediction_col]) - np.log1p(pdf[actual_col]))


def test_case_forecasts_outperform_naive_baseline(spark, data_dir):
    result = modelling.forecast_weekly_cases(spark, data_dir)
    targets_sql = modelling_sql.CASE_WEEKS_TO_FORECAST
    assert_matches_sql(result.drop("predicted_cases"), targets_sql, data_dir)
    pdf = to_pandas(result)
    model_error, naive_error = (
        np.linalg.norm(absolute_log_errors(pdf, column, "actual_cases"))
        for column in ("predicted_cases", "previous_cases")
    )
    assert model_error < 0.9 * naive_error


def test_ili_forecasts_outperform_naive_baseline(spark, data_dir):
    result = modelling.forecast_ili_with_weather(spark, data_dir)
    targets_sql = modelling_sql.ILI_WEEKS_TO_FORECAST
    assert_matches_sql(result.drop("predicted_ili"), targets_sql, data_dir)
    pdf = to_pandas(result)
    model_error, naive_error = (
        np.linalg.norm(absolute_log_errors(pdf, column, "num_ili"))
        for column in ("predicted_ili", "previous_ili")
    )
    assert model_error < 0.9 * naive_error


def test_nowcasts_cover_revised_weeks_in_third_year(spark, data_dir):
    targets_sql = modelling_sql.ILI_WEEKS_TO_NOWCAST
    assert_matches_sql(
        modelling.nowcast_ili_revisions(spark, data_dir).drop("predicted_ili"),
        targets_sql,
        data_dir,
    )


def test_nowcasts_outperform_initial_report(spark, sample_dir):
    pdf = to_pandas(modelling.nowcast_ili_revisions(spark, sample_dir))
    model_error, naive_error = (
        absolute_log_errors(pdf, column, "final_ili").mean()
        for column in ("predicted_ili", "first_ili")
    )
    assert model_error < 0.4 * naive_error


def test_temperature_imputation_outperforms_midpoint_baseline(spark, sample_dir):
    targets_sql = modelling_sql.DAYS_TO_IMPUTE
    result = modelling.impute_mean_temperature(spark, sample_dir)
    assert_matches_sql(
        result.drop("predicted_tavg"),
        f"SELECT location_id, obs_day, tavg FROM ({targets_sql})",
        sample_dir,
    )
    pdf = query_to_pandas(targets_sql, sample_dir).merge(to_pandas(result.drop("tavg")))
    assert pdf.predicted_tavg.between(pdf.tmin, pdf.tmax).all()
    assert (pdf.predicted_tavg - pdf.tavg).abs().mean() < 0.9 * (
        (pdf.tmin + pdf.tmax) / 2 - pdf.tavg
    ).abs().mean()


def test_repaired_totals_satisfy_isotonic_optimality_conditions(spark, data_dir):
    result = modelling.monotone_case_totals(spark, data_dir)
    totals_sql = modelling_sql.TOTALS_TO_REPAIR
    assert_matches_sql(result.drop("repaired_cases"), totals_sql, data_dir)
    for _, series in to_pandas(result).sort_values("report_day").groupby("region_key"):
        increments = np.append(np.diff(series.repaired_cases), 1)
        cum_residuals = np.cumsum(series.cases - series.repaired_cases)
        assert (
            (increments >= 0).all()
            and (cum_residuals > -1e-4).all()
            and (cum_residuals[increments > 0].abs() < 1e-4).all()
        )


def test_seasonal_baselines_match_least_squares_fits(spark, data_dir):
    result = modelling.ili_seasonal_baseline(spark, data_dir)
    series_sql = modelling_sql.YEAR_LONG_ILI_SERIES
    assert assert_matches_sql(
        result.drop("expected_ili", "excess_ratio"), series_sql, data_dir
    )
    for _, series in to_pandas(result).groupby("region_key"):
        years = (
            series.week_date.to_numpy("datetime64[D]") - np.datetime64("2020-03-01")
        ).astype(float) / 365.25
        design_matrix = np.column_stack(
            [years**0, years, np.sin(2 * np.pi * years), np.cos(2 * np.pi * years)]
        )
        expected = np.expm1(
            design_matrix
            @ np.linalg.lstsq(design_matrix, np.log1p(series.num_ili), rcond=None)[0]
        )
        np.testing.assert_allclose(series.expected_ili, expected, rtol=1e-8)
        np.testing.assert_allclose(
            series.excess_ratio, (1 + series.num_ili) / (1 + expected), rtol=1e-8
        )


def test_region_week_effects_match_iterative_proportional_fitting(spark, data_dir):
    pdf = to_pandas(modelling.ili_region_week_effects(spark, data_dir))
    ili_counts = query_to_pandas(modelling_sql.POSITIVE_REGIONAL_ILI, data_dir)
    observed = ili_counts.pivot(
        index="region_key", columns="epiweek", values="num_ili"
    ).to_numpy()
    expected = observed / observed
    for axis in [0, 1] * 500:
        expected *= np.nansum(observed, axis, keepdims=True) / np.nansum(
            expected, axis, keepdims=True
        )
    np.testing.assert_allclose(
        pdf.pivot(index="region_key", columns="epiweek", values="expected_ili"),
        expected,
        rtol=1e-8,
    )
    np.testing.assert_allclose(pdf.excess_ratio, pdf.num_ili / pdf.expected_ili)


def test_similar_curves_approximate_exact_nearest_neighbours(spark, data_dir):
    weekly_cases = query_to_pandas(modelling_sql.POSITIVE_CASE_WEEKS, data_dir)
    curves = weekly_cases.pivot(
        index="region_key", columns="week_start", values="weekly_cases"
    ).fillna(0)
    curves = curves.div(np.linalg.norm(curves, axis=1), axis=0)
    cosine_similarities = curves @ curves.T
    pdf = to_pandas(modelling.similar_case_curves(spark, data_dir)).sort_values("place")
    similarity_gaps = []
    for region in curves.index:
        neighbours = pdf[pdf.region_key == region]
        exact_similarities = cosine_similarities[region].drop(region)
        assert (
            list(neighbours.place) == [1, 2, 3, 4, 5]
            and neighbours.similar_key.is_unique
        )
        assert neighbours.similarity.is_monotonic_decreasing
        np.testing.assert_allclose(
            neighbours.similarity,
            exact_similarities.loc[neighbours.similar_key],
            atol=1e-12,
        )
        similarity_gaps += list(
            exact_similarities.nlargest(5).to_numpy() - neighbours.similarity
        )
    assert np.mean(np.array(similarity_gaps) <= 0.02) >= 0.95


def test_clustering_converges_to_compact_clusters(spark, data_dir):
    monthly_cases_sql = modelling_sql.POSITIVE_CASE_MONTHS
    profiles = (
        query_to_pandas(monthly_cases_sql, data_dir)
        .pivot(index="region_key", columns="month", values="total")
        .fillna(0)
    )
    pdf = to_pandas(modelling.cluster_epidemic_curves(spark, data_dir)).sort_values(
        "region_key"
    )
    assert list(pdf.region_key) == list(profiles.index) and set(pdf.cluster_id) == {
        0,
        1,
        2,
        3,
    }
    shares = profiles.div(profiles.sum(axis=1), axis=0).to_numpy()
    centroids = np.array(
        [shares[pdf.cluster_id == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(shares[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        pdf.distance, distances[np.arange(len(pdf)), pdf.cluster_id], atol=1e-12
    )
    assert np.mean(distances.argmin(axis=1) == pdf.cluster_id) >= 0.98
    assert (pdf.distance**2).sum() <= 0.85 * ((shares - shares.mean(axis=0)) ** 2).sum()


def test_incidence_quantile_rank_error_is_within_one_percent(spark, data_dir):
    rates_sql = places_sql.SORTED_WEEKLY_RATES
    weekly_quantiles = to_pandas(
        places.approx_incidence_quantiles(spark, data_dir)
    ).merge(query_to_pandas(rates_sql, data_dir), how="outer")
    for week in weekly_quantiles.itertuples():
        n = len(week.rates)
        assert week.n_regions == n and week.p10 <= week.p50 <= week.p90
        for quantile, estimate in ((0.1, week.p10), (0.5, week.p50), (0.9, week.p90)):
            min_rank = max(math.floor((quantile - 0.01) * n), 1)
            max_rank = math.ceil((quantile + 0.01) * n)
            assert week.rates[min_rank - 1] <= estimate <= week.rates[max_rank - 1]


def test_reporting_reach_is_within_five_percent_of_exact_counts(spark, data_dir):
    exact_sql = auditing_sql.EXACT_REPORTING_REACH
    monthly_counts = to_pandas(auditing.approx_reporting_reach(spark, data_dir)).merge(
        query_to_pandas(exact_sql, data_dir), how="outer"
    )
    assert (monthly_counts.n_rows == monthly_counts.true_rows).all()
    np.testing.assert_allclose(
        monthly_counts[["n_regions", "n_region_days"]],
        monthly_counts[["true_regions", "true_days"]],
        rtol=0.05,
    )


def test_trend_phases_are_contiguous(spark, data_dir):
    phases = to_pandas(modelling.case_trend_change_points(spark, data_dir)).sort_values(
        "phase"
    )
    assert len(phases) and np.isfinite(phases.weekly_growth).all()
    for _, region_phases in phases.groupby("region_key"):
        assert list(region_phases.phase) == list(range(1, len(region_phases) + 1))
        assert all(
            (start - end).days == 7
            for start, end in zip(
                region_phases.first_week.iloc[1:], region_phases.last_week
            )
        )


def test_reproduction_numbers_are_within_interval_bounds(spark, data_dir):
    estimates = to_pandas(modelling.reproduction_number(spark, data_dir))
    assert (estimates.r_mean.isna() == estimates.reason.notna()).all()
    estimates = estimates[estimates.reason.isna()]
    assert (
        (estimates.r_low > 0)
        & (estimates.r_low < estimates.r_mean)
        & (estimates.r_mean < estimates.r_high)
    ).all()
    assert estimates.r_mean.median() == pytest.approx(1, abs=0.3)


def test_cold_attributable_flu_fraction_is_between_zero_and_one(spark, sample_dir):
    pdf = to_pandas(modelling.temperature_attributable_illness(spark, sample_dir))
    assert set(pdf.disease) == {"covid", "flu"} and np.isfinite(
        pdf.drop(columns="disease")
    ).all(axis=None)
    assert pdf[pdf.disease == "flu"].attributable_fraction.between(0, 1).all()


@pytest.mark.parametrize(
    "name",
    [name for name, job in jobs().items() if job.__module__ == modelling.__name__],
)
def test_modelling_jobs_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert jobs()[name](spark, empty_dir).isEmpty()


def test_monthly_skill_matches_recomputed_forecast_errors(spark, awkward_dir):
    monthly_skill = to_pandas(modelling.forecast_skill_by_month(spark, awkward_dir))
    forecast_jobs = {
        "covid": modelling.forecast_weekly_cases,
        "flu": modelling.forecast_ili_with_weather,
    }
    for disease, job in forecast_jobs.items():
        forecasts = to_pandas(
            job(spark, awkward_dir).toDF(
                "region_key", "week", "actual", "previous", "predicted"
            )
        )
        disease_skill = monthly_skill[monthly_skill.disease == disease]
        assert disease_skill.n_forecasts.sum() == len(forecasts)
        for month in disease_skill.itertuples():
            month_forecasts = forecasts[
                [week.replace(day=1) == month.month_start for week in forecasts.week]
            ]
            model_error, naive_error = (
                np.mean(absolute_log_errors(month_forecasts, column, "actual") ** 2)
                ** 0.5
                for column in ("predicted", "previous")
            )
            assert (month.model_error, month.naive_error, month.skill) == pytest.approx(
                (model_error, naive_error, 1 - model_error / naive_error)
            )
