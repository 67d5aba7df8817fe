"""Tests that the models outperform naive baselines on held-out data without data leakage."""

from collections.abc import Callable
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from roadloom.models import (
    day_shapes,
    flow,
    horizons,
    intervals,
    next_segment,
    per_sensor,
    reconstruction,
    selection,
)
from roadloom.models.learning import TRAINING_END
from roadloom.models.live_speed import (
    LiveSpeedModel,
    aggregate_live_totals,
    train_live_model,
)
from roadloom.sources.tables import Tables
from tests.building import make_df, make_reading, write_tables
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.odd_tables import generate_edge_case_tables

LAST_MORNING = datetime(2014, 10, 31, 7, 30)


def to_pandas(df: DataFrame, prediction_col: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    assert np.isfinite(pdf[prediction_col]).all() and (pdf[prediction_col] >= 0).all()
    return pdf


def rmse(errors: pd.Series) -> float:
    return np.sqrt((errors**2).mean())


def write_perturbed_tables(
    folder,
    is_held_out: Callable[[dict], bool],
    weather_cutoff: datetime = datetime.max,
    **tables,
) -> str:
    """Write the edge-case tables, perturbing held-out PZS readings and the weather from `weather_cutoff` onward."""
    rows_by_table = generate_edge_case_tables()
    for row in rows_by_table["pzs_readings"]:
        if row["sensor_id"] is not None and row["ts"] and is_held_out(row):
            row.update(
                {
                    name: 3 * row[name]
                    for name in ("registration", "velocity")
                    if row[name]
                }
            )
    for name in ("temperature_series", "rainfall_series"):
        rows_by_table[name] = [
            (ts, 40.0 if ts and ts >= weather_cutoff else value)
            for ts, value in rows_by_table[name]
        ]
    return write_tables(folder, **rows_by_table | tables)


def test_speed_forecast_beats_persistence_baseline(spark, medium_dir, tmp_path):
    pdf = to_pandas(
        next_segment.speed_forecast(spark, medium_dir, str(tmp_path)), "predicted"
    )
    assert len(pdf) > 5000 and pdf.segment_start.min() == TRAINING_END
    assert rmse(pdf.predicted - pdf.velocity) <= 0.97 * rmse(
        pdf.previous_velocity - pdf.velocity
    )
    assert PipelineModel.load(f"{tmp_path}/model").stages


def test_jam_forecast_meets_auc_threshold(spark, medium_dir):
    pdf = to_pandas(next_segment.jam_forecast(spark, medium_dir), "probability")
    n_positive = pdf.jam.sum()
    n_negative = (~pdf.jam).sum()
    auc = (
        pdf.probability.rank()[pdf.jam].sum() - n_positive * (n_positive + 1) / 2
    ) / (n_positive * n_negative)
    assert min(n_positive, n_negative) >= 50 and pdf.probability.max() <= 1
    assert auc >= 0.8


def test_prediction_intervals_cover_about_90_percent_of_held_out_speeds(
    spark, medium_dir
):
    pdf = to_pandas(intervals.speed_forecast_intervals(spark, medium_dir), "lower")
    assert len(pdf) > 5000 and pdf.predicted.between(pdf.lower, pdf.upper).all()
    assert pdf.velocity.between(pdf.lower, pdf.upper).mean() == pytest.approx(
        0.9, abs=0.04
    )


def test_rare_traffic_states_fall_back_to_global_margins(spark):
    common_state_rows = [(0.0, 50.0, 50.0 + error) for error in (-1, 0, 2) * 40]
    schema = "to_mean double, predicted double, target_velocity double"
    margins = intervals.calibrate_intervals(
        make_df(
            spark,
            schema,
            common_state_rows + [(99.0, 20.0, 5.0), (99.0, 20.0, 60.0)] * 20,
        )
    )
    intervals_df = intervals.with_prediction_intervals(
        make_df(spark, schema, [(0.0, 50.0), (99.0, 10.0)]), margins
    )
    assert collect_sorted_rows(intervals_df.select("predicted", "lower", "upper")) == [
        (10.0, 0.0, 50.0),
        (50.0, 49.0, 52.0),
    ]


@pytest.mark.parametrize(
    "job, forecast",
    [
        (next_segment.speed_forecast, "predicted"),
        (next_segment.jam_forecast, "probability"),
        (intervals.speed_forecast_intervals, "upper"),
    ],
)
def test_next_segment_forecasts_have_no_target_leakage(
    spark, odd_dir, tmp_path, job, forecast
):
    labels = generate_edge_case_tables()["jam_labels"]
    labels = [
        (*key, ts, jam if ts < TRAINING_END or jam is None else True)
        for *key, ts, jam in labels
    ]
    perturbed_dir = write_perturbed_tables(
        tmp_path, lambda row: row["ts"] >= LAST_MORNING, LAST_MORNING, jam_labels=labels
    )
    unaffected_filter = f"segment_start <= TIMESTAMP_NTZ '{LAST_MORNING}'"
    original_df, perturbed_df = (
        job(spark, folder)
        .where(unaffected_filter)
        .select("sensor_id", "segment_start", forecast)
        for folder in (odd_dir, perturbed_dir)
    )
    assert (
        original_df.where(f"segment_start = TIMESTAMP_NTZ '{LAST_MORNING}'").count() > 0
    )
    assert_same_rows(original_df, perturbed_df)


def test_flow_forecast_beats_sensor_mean_baseline(spark, medium_dir):
    pdf = to_pandas(flow.flow_forecast(spark, medium_dir), "predicted")
    assert len(pdf) > 1000
    assert (pdf.predicted - pdf.flow).abs().mean() <= 0.7 * (
        pdf.baseline - pdf.flow
    ).abs().mean()


def test_flow_forecast_has_no_leakage_from_test_period(spark, odd_dir, tmp_path):
    perturbed_dir = write_perturbed_tables(
        tmp_path, lambda row: row["ts"] >= TRAINING_END
    )
    assert_same_rows(
        *(
            flow.flow_forecast(spark, folder).drop("flow")
            for folder in (odd_dir, perturbed_dir)
        )
    )


def test_flow_estimates_beat_mean_baseline_at_sites_with_both_sensor_types(
    spark, medium_dir
):
    pdf = to_pandas(flow.aba_flow_estimate(spark, medium_dir), "estimated_flow")
    hourly_pdf = (
        flow.aggregate_hourly_traffic(Tables(spark, medium_dir).pzs)
        .toArrow()
        .to_pandas()
        .dropna()
    )
    mean_flow = hourly_pdf.flow[~hourly_pdf.sensor_id.isin(pdf.sensor_id)].mean()
    pdf = pdf.dropna()
    assert len(pdf) > 500
    baseline_mae = (mean_flow - pdf.measured_flow).abs().mean()
    assert (pdf.estimated_flow - pdf.measured_flow).abs().mean() <= 0.8 * baseline_mae


def test_flow_estimates_have_no_leakage_from_target_site_counts(spark, tmp_path):
    aba_rows = [
        row
        for row in generate_edge_case_tables()["aba_readings"]
        if row["sensor_id"] in (182, 500, None)
    ]
    original_dir = write_perturbed_tables(
        tmp_path / "one", lambda row: False, aba_readings=aba_rows
    )
    perturbed_dir = write_perturbed_tables(
        tmp_path / "other",
        lambda row: row["sensor_id"] in (182, 500),
        aba_readings=aba_rows,
    )
    assert_same_rows(
        *(
            flow.aba_flow_estimate(spark, folder).drop("measured_flow")
            for folder in (original_dir, perturbed_dir)
        )
    )


def test_reconstruction_beats_sensor_mean_baseline_on_held_out_days(spark, medium_dir):
    pdf = to_pandas(
        reconstruction.long_gap_reconstruction(spark, medium_dir), "estimate"
    )
    readings_pdf = (
        Tables(spark, medium_dir)
        .pzs.toArrow()
        .to_pandas()
        .dropna(subset=["sensor_id", "ts"])
    )
    readings_pdf = readings_pdf.query(
        "velocity > 0 and '2014-10-20' <= ts < '2014-11-03' and (sensor_id + ts.dt.day) % 7 != 0"
    )
    observed_by_sensor = (
        readings_pdf.groupby(["sensor_id", readings_pdf.ts.dt.floor("15min")])
        .velocity.mean()
        .groupby("sensor_id")
    )
    assert (
        len(pdf) + observed_by_sensor.size().sum()
        == observed_by_sensor.ngroups * 14 * 96
    )
    held_out_pdf = pdf.dropna()
    assert len(held_out_pdf) > 1000
    baseline = held_out_pdf.sensor_id.map(observed_by_sensor.mean())
    assert rmse(held_out_pdf.estimate - held_out_pdf.hidden_velocity) <= 0.95 * rmse(
        baseline - held_out_pdf.hidden_velocity
    )


def test_reconstruction_has_no_leakage_from_held_out_days(spark, odd_dir, tmp_path):
    perturbed_dir = write_perturbed_tables(
        tmp_path, lambda row: (row["sensor_id"] + row["ts"].day) % 7 == 0
    )
    estimates = (
        reconstruction.long_gap_reconstruction(spark, folder)
        for folder in (odd_dir, perturbed_dir)
    )
    assert_same_rows(*(df.drop("hidden_velocity") for df in estimates))


def test_live_model_beats_persistence_baseline(spark, medium_dir, tmp_path):
    readings_df = Tables(spark, medium_dir).aba
    train_live_model(readings_df, str(tmp_path), TRAINING_END)
    totals_df = aggregate_live_totals(
        readings_df.where(f"ts >= TIMESTAMP_NTZ '{TRAINING_END}'")
    )
    pdf = to_pandas(
        LiveSpeedModel(spark, str(tmp_path)).forecast(totals_df), "predicted_next"
    )
    next_segment_pdf = pdf.assign(
        segment_start=pdf.segment_start - timedelta(minutes=15)
    )
    joined_pdf = pdf.merge(
        next_segment_pdf, on=["sensor_id", "segment_start"], suffixes=("", "_after")
    )
    assert len(joined_pdf) > 2000
    assert rmse(joined_pdf.predicted_next - joined_pdf.velocity_after) < rmse(
        joined_pdf.velocity - joined_pdf.velocity_after
    )


def test_sensor_models_match_least_squares_when_solution_is_unique(spark, tmp_path):
    rng = Random(6)
    hours = [datetime(2014, 10, 20) + timedelta(hours=hour) for hour in range(60)]
    temperature = [rng.uniform(-5, 15) for _ in hours]
    # Rainfall is zero on the second day and collinear with temperature on the third.
    rain = (
        [rng.random() for _ in range(24)]
        + [0.0] * 24
        + [20 - 2 * value for value in temperature[48:]]
    )
    segments_by_sensor = {
        1: range(96),
        2: range(96, 192),
        3: range(192, 240),
        4: range(30),
    }
    speed = [rng.uniform(20, 100) for _ in range(240)]
    rows = [
        make_reading(sensor, hours[0] + timedelta(minutes=15 * i), 1, speed[i])
        for sensor, segments in segments_by_sensor.items()
        for i in segments
    ]
    weather_tables = {
        "temperature_series": zip(hours, temperature),
        "rainfall_series": zip(hours, rain),
    }
    models_df = per_sensor.sensor_speed_models(
        spark, write_tables(tmp_path, pzs_readings=rows, **weather_tables)
    )
    predictors = [
        (1, speed[i - 1], rain[i // 4], temperature[i // 4]) for i in range(1, 96)
    ]
    coefficients, (sum_squared_errors,), *_ = np.linalg.lstsq(predictors, speed[1:96])
    assert collect_sorted_rows(models_df) == [
        pytest.approx((1, 95, *coefficients, np.sqrt(sum_squared_errors / 95))),
        (2, 95, None, None, None, None, None),
        (3, 47, None, None, None, None, None),
    ]


def test_daily_profiles_form_compact_clusters_and_centroids_are_saved(
    spark, medium_dir, tmp_path
):
    clustered_df = day_shapes.daily_pattern_clusters(spark, medium_dir, str(tmp_path))
    pdf = to_pandas(clustered_df, "distance").set_index("sensor_id")
    readings_pdf = (
        Tables(spark, medium_dir)
        .pzs.toArrow()
        .to_pandas()
        .query("registration >= 0")
        .dropna(subset="ts")
    )
    hourly_means = readings_pdf.groupby(
        ["sensor_id", readings_pdf.ts.dt.hour]
    ).registration.mean()
    flows = hourly_means.unstack(fill_value=0).loc[pdf.index]
    profiles = flows.div(flows.sum(axis=1), axis=0)
    clusters = profiles.groupby(pdf.cluster.values)
    np.testing.assert_allclose(pdf.total_flow, flows.sum(axis=1))
    np.testing.assert_allclose(
        pdf.distance,
        np.linalg.norm(profiles - clusters.transform("mean"), axis=1),
        atol=1e-12,
    )
    assert (pdf.distance**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    centroids_pdf = pd.read_parquet(tmp_path / "mean_profiles").sort_values("cluster")
    assert list(centroids_pdf.cluster) == [0, 1, 2, 3]
    np.testing.assert_allclose(np.stack(centroids_pdf.mean_profile), clusters.mean())


def test_model_selection_holds_out_last_day_and_refits_best_model_on_all_data(
    spark, medium_dir, tmp_path, monkeypatch
):
    test_day_counts = []
    original_train = next_segment.train

    def train_spy(training_df: DataFrame, *args) -> PipelineModel:
        test_day_counts.append(
            training_df.selectExpr(
                "count_if(date(target_start) = '2014-11-02')"
            ).first()[0]
        )
        return original_train(training_df, *args)

    monkeypatch.setattr(next_segment, "train", train_spy)
    scores_pdf = to_pandas(
        selection.forecast_model_selection(spark, medium_dir, str(tmp_path), days=1),
        "rmse",
    )
    assert list(map(str, scores_pdf.test_day)) == ["2014-11-02"] * len(
        selection.CANDIDATES
    )
    assert test_day_counts == [0] * len(selection.CANDIDATES) + [
        scores_pdf.forecasts[0]
    ]
    assert scores_pdf.selected.equals(
        scores_pdf.overall_rmse == scores_pdf.overall_rmse.min()
    )
    assert (scores_pdf.rmse < scores_pdf.persistence_rmse)[scores_pdf.selected].all()
    assert PipelineModel.load(f"{tmp_path}/model").stages


def test_longer_horizons_beat_persistence_baseline_by_larger_margin(
    spark, medium_dir, tmp_path
):
    pdf = to_pandas(
        horizons.multi_horizon_speed_forecast(spark, medium_dir, str(tmp_path)),
        "predicted",
    )
    errors_pdf = pd.read_parquet(tmp_path / "errors").set_index("horizon_minutes")
    assert pdf.segment_start.min() == TRAINING_END
    for minutes, max_rmse_ratio in ((30, 0.92), (60, 0.85)):
        horizon_pdf = pdf[pdf.horizon_minutes == minutes].set_index(
            ["sensor_id", "segment_start"]
        )
        target_keys = [
            (sensor, start + timedelta(minutes=minutes))
            for sensor, start in horizon_pdf.index
        ]
        np.testing.assert_array_equal(
            horizon_pdf.target_velocity, horizon_pdf.velocity.reindex(target_keys)
        )
        assert errors_pdf.rmse[minutes] == pytest.approx(
            rmse(horizon_pdf.predicted - horizon_pdf.target_velocity)
        )
        assert errors_pdf.rmse[minutes] <= max_rmse_ratio * rmse(
            horizon_pdf.velocity - horizon_pdf.target_velocity
        )


def test_multi_horizon_forecasts_have_no_leakage_from_future_segments(
    spark, odd_dir, tmp_path
):
    perturbed_dir = write_perturbed_tables(
        tmp_path, lambda row: row["ts"] >= LAST_MORNING, LAST_MORNING
    )
    forecasts = (
        horizons.multi_horizon_speed_forecast(spark, folder, horizons=[60])
        for folder in (odd_dir, perturbed_dir)
    )
    unaffected_filter = f"segment_start < TIMESTAMP_NTZ '{LAST_MORNING}'"
    assert_same_rows(
        *(df.where(unaffected_filter).drop("target_velocity") for df in forecasts)
    )
