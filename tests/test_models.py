"""Tests for the ML models: case coverage, data leakage, and accuracy against baselines."""

from collections import defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from stormlake.models import forecasting
from stormlake.models.track_families import cluster_tracks
from stormlake.operators.fixes import get_current_fixes
from stormlake.plans import forecasts
from stormlake.plans.equivalent_sql import complete
from stormlake.sources.inputs import read_input
from tests.brute_force import great_circle_km, run_reference_sql, unit_vectors
from tests.builders import HOUR, START, make_dataframe, make_report
from tests.comparison import assert_same_rows, connect_duckdb, collect_rows

CUTOFF = datetime(2014, 1, 1)
JOIN_KEYS = ["storm_id", "observed_at"]


def cases(data_dir: str, required_column: str) -> pd.DataFrame:
    """Return the holdout cases, joined to the fixes 12 hours earlier and 24 hours later."""
    sql = f"""
        SELECT storm_id, f.observed_at, f.wind, a.wind AS wind_ahead, f.lat, f.lon,
            b.lat AS lat_back, b.lon AS lon_back, a.lat AS lat_ahead, a.lon AS lon_ahead
        FROM fixes f JOIN fixes b USING (storm_id) JOIN fixes a USING (storm_id)
        WHERE f.is_synoptic AND f.{required_column} IS NOT NULL AND b.{required_column} IS NOT NULL AND a.{required_column} IS NOT NULL
            AND b.observed_at = f.observed_at - INTERVAL 12 HOUR
            AND a.observed_at = f.observed_at + INTERVAL 24 HOUR"""
    cases_pdf = connect_duckdb(data_dir).sql(complete(sql)).df()
    return cases_pdf[cases_pdf.observed_at >= CUTOFF]


def join_cases_with_forecasts(holdout_pdf: pd.DataFrame, forecast) -> pd.DataFrame:
    """Join the holdout cases to their forecasts, asserting exactly one finite forecast per case."""
    forecast = pd.DataFrame(collect_rows(forecast), columns=forecast.columns)
    assert len(forecast) == len(holdout_pdf) > 0 and np.isfinite(
        forecast.select_dtypes("number")
    ).all(axis=None)
    joined_pdf = holdout_pdf.merge(forecast, on=JOIN_KEYS, validate="one_to_one")
    assert len(joined_pdf) == len(holdout_pdf)
    return joined_pdf


def test_wind_forecast_beats_persistence_baseline(spark, sample_dir):
    pdf = join_cases_with_forecasts(
        cases(sample_dir, "wind"), forecasts.intensity_forecast_24h(spark, sample_dir)
    )
    assert (pdf.wind_now == pdf.wind).all() and (
        pdf.actual_wind == pdf.wind_ahead
    ).all()
    model_mae, baseline_mae = (
        (pdf[c] - pdf.actual_wind).abs().mean() for c in ("predicted_wind", "wind_now")
    )
    assert model_mae < 0.9 * baseline_mae


def test_rapid_intensification_meets_auc_and_brier_thresholds(spark, sample_dir):
    forecast_df = forecasts.rapid_intensification_probability(spark, sample_dir)
    pdf = join_cases_with_forecasts(cases(sample_dir, "wind"), forecast_df)
    assert (pdf.intensified == (pdf.wind_ahead - pdf.wind >= 30)).all()
    assert pdf.probability.between(0, 1).all()
    pos_scores, neg_scores = (
        pdf.probability[pdf.intensified == label].to_numpy() for label in (True, False)
    )
    assert (pos_scores[:, None] > neg_scores).mean() > 0.75
    model_brier, base_rate_brier = (
        ((p - pdf.intensified) ** 2).mean()
        for p in (pdf.probability, pdf.intensified.mean())
    )
    assert model_brier < base_rate_brier


def test_track_forecast_beats_extrapolation_baseline(spark, sample_dir):
    pdf = join_cases_with_forecasts(
        cases(sample_dir, "lat"), forecasts.track_forecast_24h(spark, sample_dir)
    )
    assert (pdf.actual_lat == pdf.lat_ahead).all() and (
        pdf.actual_lon == pdf.lon_ahead
    ).all()
    model_error_km, baseline_error_km = (
        np.median(great_circle_km(lat, lon, pdf.actual_lat, pdf.actual_lon))
        for lat, lon in (
            (pdf.predicted_lat, pdf.predicted_lon),
            (3 * pdf.lat - 2 * pdf.lat_back, 3 * pdf.lon - 2 * pdf.lon_back),
        )
    )
    assert model_error_km < 0.95 * baseline_error_km


def test_satellite_intensity_estimate_beats_mean_baseline(spark, sample_dir):
    sql = """
        SELECT scene_id, scanned_at < '2014-01-01', wind FROM scenes JOIN fixes USING (storm_id)
        WHERE band = 13 AND wind IS NOT NULL AND abs(epoch(scanned_at - observed_at)) <= 10800
            AND scene_id IN (SELECT scene_id FROM cells)
        QUALIFY row_number() OVER (
            PARTITION BY scene_id ORDER BY abs(epoch(scanned_at - observed_at)), observed_at) = 1"""
    labels = run_reference_sql(sample_dir, sql)
    pdf = forecasts.satellite_intensity_estimate(spark, sample_dir).toPandas()
    assert dict(zip(pdf.scene_id, pdf.actual_wind)) == {
        n: wind for n, is_train, wind in labels if not is_train
    }
    train_mean = np.mean([wind for _, is_train, wind in labels if is_train])
    model_mae, baseline_mae = (
        (wind - pdf.actual_wind).abs().mean()
        for wind in (pdf.estimated_wind, train_mean)
    )
    assert model_mae < 0.85 * baseline_mae


@pytest.mark.parametrize(
    ("query", "known"),
    [
        (forecasts.intensity_forecast_24h, "wind"),
        (forecasts.rapid_intensification_probability, "wind"),
        (forecasts.track_forecast_24h, "lat"),
    ],
)
def test_forecasts_are_finite_for_outlier_fixes(spark, awkward_dir, query, known):
    join_cases_with_forecasts(cases(awkward_dir, known), query(spark, awkward_dir))


@pytest.mark.parametrize(
    "model", [forecasting.forecast_wind, forecasting.forecast_position]
)
def test_forecast_does_not_leak_future_data(spark, sample_dir, model):
    fixes_df = get_current_fixes(read_input(spark, sample_dir, "storm_reports"))
    storm_id, as_of = (
        cases(sample_dir, "lat").dropna().sort_values(JOIN_KEYS)[JOIN_KEYS].iloc[0]
    )
    is_future = f"storm_id = {storm_id} AND observed_at > TIMESTAMP '{as_of}Z'"
    perturbed_df = fixes_df.selectExpr(
        *(
            column
            for column in fixes_df.columns
            if column not in ("max_wind_knots", "lat")
        ),
        f"if({is_future}, 150, max_wind_knots) AS max_wind_knots",
        f"if({is_future}, lat + 1, lat) AS lat",
    )

    def collect_predictions(history_df):
        forecast_df = model(history_df).where(
            f"storm_id = {storm_id} AND observed_at = TIMESTAMP '{as_of}Z'"
        )
        return collect_rows(
            forecast_df.select(
                *(c for c in forecast_df.columns if c.startswith("predicted"))
            )
        )

    assert_same_rows(collect_predictions(perturbed_df), collect_predictions(fixes_df))


def test_wind_forecast_falls_back_to_persistence_without_training_data(spark):
    reports = [
        make_report(n, 1, START + 12 * n * HOUR, max_wind_knots=50 + 10 * n)
        for n in range(4)
    ]
    forecast_df = forecasting.forecast_wind(
        get_current_fixes(make_dataframe(spark, "storm_reports", reports))
    )
    assert collect_rows(forecast_df) == [(1, START + 12 * HOUR, 60, 80, 60.0)]


def test_major_hurricane_probability_matches_value_iteration(spark, data_dir):
    sql = """
        SELECT wind, lat, lead((wind, lat)) OVER (PARTITION BY storm_id ORDER BY observed_at)
        FROM fixes WHERE is_synoptic AND wind IS NOT NULL AND lat IS NOT NULL"""

    def to_state(wind, lat):
        return "major" if wind >= 96 else (wind // 10 * 10, int(abs(lat) // 5 * 5))

    transitions = defaultdict(list)
    for wind, lat, next_fix in run_reference_sql(data_dir, sql):
        if wind < 96:
            transitions[to_state(wind, lat)].append(
                to_state(*next_fix) if next_fix else "ended"
            )
    probs = defaultdict(float, major=1.0)
    for _ in range(400):
        probs.update(
            {
                state: sum(probs[t] for t in targets) / len(targets)
                for state, targets in transitions.items()
            }
        )
    expected = [
        (*state, len(targets), probs[state]) for state, targets in transitions.items()
    ]
    assert_same_rows(forecasts.major_hurricane_odds(spark, data_dir), expected)


def test_track_clustering_converges(spark, data_dir):
    sql = """
        SELECT storm_id, arg_min([lat, lon], observed_at) || arg_max([lat, lon], observed_at)
        FROM fixes WHERE lat IS NOT NULL GROUP BY storm_id HAVING count(*) > 1 ORDER BY storm_id"""
    storm_ids, endpoints = zip(*run_reference_sql(data_dir, sql))
    vectors = unit_vectors(
        np.array(endpoints)[:, ::2], np.array(endpoints)[:, 1::2]
    ).reshape(-1, 6)
    pdf = forecasts.track_clusters(spark, data_dir).toPandas().sort_values("storm_id")
    assert tuple(pdf.storm_id) == storm_ids and set(pdf.cluster_no) == set(range(8))

    centroids = np.array(
        [vectors[pdf.cluster_no == cluster_id].mean(axis=0) for cluster_id in range(8)]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=-1)
    assert np.allclose(
        pdf.squared_distance, distances[np.arange(len(pdf)), pdf.cluster_no]
    )
    assert (distances.argmin(axis=1) == pdf.cluster_no).mean() >= 0.98
    assert (
        pdf.squared_distance.sum() < ((vectors - vectors.mean(axis=0)) ** 2).sum() / 4
    )


def test_track_clustering_converges_on_large_input_regardless_of_partitioning(spark):
    rng = np.random.default_rng(2)
    true_centers = rng.uniform([-40, -170, -40, -170], [40, 170, 40, 170], (8, 4))
    endpoints = np.round(
        true_centers[rng.integers(8, size=6_000)] + rng.uniform(-8, 8, (6_000, 4)), 1
    )
    rows = [
        (n, START + i * HOUR, *coords[2 * i : 2 * i + 2])
        for n, coords in enumerate(endpoints)
        for i in (0, 1)
    ]
    fixes_df = make_dataframe(
        spark, "storm_id bigint, observed_at timestamp, lat double, lon double", rows
    )
    assignments = sorted(collect_rows(cluster_tracks(fixes_df.repartition(7))))
    assert_same_rows(cluster_tracks(fixes_df.coalesce(1)), assignments)

    _, cluster_ids, squared_distances = np.array(assignments).T
    vectors = unit_vectors(endpoints[:, ::2], endpoints[:, 1::2]).reshape(-1, 6)
    centroids = np.array([vectors[cluster_ids == n].mean(axis=0) for n in range(8)])
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=-1)
    assert len(np.unique(vectors, axis=0)) > 4_096 and set(cluster_ids) == set(range(8))
    assert np.allclose(
        squared_distances,
        distances[np.arange(len(assignments)), cluster_ids.astype(int)],
    )
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.98
    assert squared_distances.sum() < ((vectors - vectors.mean(axis=0)) ** 2).sum() / 4


@pytest.mark.parametrize("storms", [0, 6])
def test_fewer_distinct_tracks_than_clusters_yields_one_cluster_each(spark, storms):
    rows = [
        (n, START + i * HOUR, 10.0 * (n % 3), 5.0 * i)
        for n in range(storms)
        for i in (0, 1)
    ]
    fixes_df = make_dataframe(
        spark, "storm_id bigint, observed_at timestamp, lat double, lon double", rows
    )
    assignments = sorted(collect_rows(cluster_tracks(fixes_df)))
    assert [cluster_id for _, cluster_id, _ in assignments[:3]] == [
        cluster_id for _, cluster_id, _ in assignments[3:]
    ]
    assert sorted(row[1:] for row in assignments[:3]) == [
        (cluster_id, 0.0) for cluster_id in range(storms // 2)
    ]


def test_track_clustering_is_independent_of_input_partitioning(spark, awkward_dir):
    fixes_df = get_current_fixes(read_input(spark, awkward_dir, "storm_reports"))
    assert_same_rows(
        cluster_tracks(fixes_df.repartition(7)), collect_rows(cluster_tracks(fixes_df))
    )
