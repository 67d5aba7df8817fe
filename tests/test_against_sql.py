"""Check that each job expressible in SQL returns the same rows as its straightforward reference query in DuckDB."""

import pytest

from roadloom.features import (
    clean,
    history,
    point_in_time,
    sensors,
    statistics,
    table,
    time_grid,
)
from roadloom.ingest import file_reports, reading_lines, weather_lines
from roadloom.models import baselines
from roadloom.plans import (
    backfill,
    libsvm,
    refresh,
    relocation,
    requests,
    retention,
    sensor_folders,
    upsert,
)
from roadloom.quality import (
    continuity,
    deliveries,
    outliers,
    side_tables,
    stuck,
    validation,
)
from roadloom.spatial import map_cells, nearest, neighbour_speeds, spillback
from roadloom.traffic import congestion, jams, patterns, speeds, volumes
from tests.comparing import assert_same_rows, run_sql
from tests.together import run_jobs_concurrently

SQL_BY_JOB = {
    table.segment_features: table.SEGMENT_FEATURES_SQL,
    table.feature_preview: table.FEATURE_PREVIEW_SQL,
    table.multi_interval_features: table.MULTI_INTERVAL_FEATURES_SQL,
    table.enriched_readings: table.ENRICHED_READINGS_SQL,
    clean.clean_segment_features: clean.CLEAN_SEGMENT_FEATURES_SQL,
    clean.latest_weather_features: clean.LATEST_WEATHER_FEATURES_SQL,
    history.next_segment_features: history.NEXT_SEGMENT_FEATURES_SQL,
    history.rolling_segment_stats: history.ROLLING_SEGMENT_STATS_SQL,
    history.filled_segment_series: history.FILLED_SEGMENT_SERIES_SQL,
    sensors.sensor_ids: sensors.SENSOR_IDS_SQL,
    sensors.valid_sensor_readings: sensors.VALID_SENSOR_READINGS_SQL,
    time_grid.segment_assignment: time_grid.SEGMENT_ASSIGNMENT_SQL,
    time_grid.segment_calendar: time_grid.SEGMENT_CALENDAR_SQL,
    time_grid.local_day_totals: time_grid.LOCAL_DAY_TOTALS_SQL,
    sensor_folders.sensor_folder_export: sensor_folders.SENSOR_FOLDER_LINES_SQL,
    libsvm.libsvm_export: libsvm.LIBSVM_LINES_SQL,
    requests.run_request_check: requests.RUN_REQUEST_CHECK_SQL,
    requests.requested_runs: requests.REQUESTED_RUNS_SQL,
    refresh.incremental_feature_refresh: table.SEGMENT_FEATURES_SQL,
    upsert.readings_upsert: upsert.MERGED_READINGS_SQL,
    backfill.weather_revision_backfill: backfill.REVISED_SEGMENTS_SQL,
    reading_lines.reading_lines_load: reading_lines.LOADED_READINGS_SQL,
    reading_lines.raw_lines_to_segments: reading_lines.LINE_SEGMENTS_SQL,
    weather_lines.weather_lines_load: weather_lines.GOOD_WEATHER_LINES_SQL,
    file_reports.delivery_file_report: file_reports.DELIVERY_FILE_REPORT_SQL,
    file_reports.reading_field_types: file_reports.READING_FIELD_TYPES_SQL,
    validation.reading_validation: validation.READING_VERDICTS_SQL,
    side_tables.position_audit: side_tables.POSITION_AUDIT_SQL,
    side_tables.join_loss_report: side_tables.JOIN_LOSS_REPORT_SQL,
    side_tables.weather_gaps: side_tables.WEATHER_GAPS_SQL,
    deliveries.repeated_readings: deliveries.DUPLICATE_READINGS_SQL,
    deliveries.arrival_delays: deliveries.ARRIVAL_DELAYS_SQL,
    continuity.daily_completeness: continuity.DAILY_COMPLETENESS_SQL,
    continuity.sensor_outages: continuity.SENSOR_OUTAGES_SQL,
    stuck.stuck_sensor_runs: stuck.STUCK_SENSOR_RUNS_SQL,
    outliers.speed_outliers: outliers.SPEED_OUTLIERS_SQL,
    volumes.traffic_rollup: volumes.TRAFFIC_ROLLUP_SQL,
    volumes.daily_peak_hour: volumes.DAILY_PEAK_HOUR_SQL,
    volumes.flow_speed_curve: volumes.FLOW_SPEED_CURVE_SQL,
    speeds.speed_percentiles: speeds.SPEED_PERCENTILES_SQL,
    speeds.rain_speed_effect: speeds.RAIN_SPEED_EFFECT_SQL,
    speeds.sensor_type_agreement: speeds.SENSOR_TYPE_AGREEMENT_SQL,
    patterns.typical_day_profile: patterns.TYPICAL_DAY_PROFILE_SQL,
    patterns.unusual_slowdowns: patterns.UNUSUAL_SLOWDOWNS_SQL,
    jams.jam_episodes: jams.JAM_EPISODES_SQL,
    jams.jam_hotspots: jams.JAM_HOTSPOTS_SQL,
    jams.jam_limit_scores: jams.JAM_LIMIT_SCORES_SQL,
    congestion.travel_time_reliability: congestion.TRAVEL_TIME_RELIABILITY_SQL,
    congestion.congestion_delay: congestion.CONGESTION_DELAY_SQL,
    spillback.jam_spillback: spillback.JAM_SPILLBACK_SQL,
    nearest.nearest_sensors: nearest.NEAREST_SENSORS_SQL,
    map_cells.map_cell_traffic: map_cells.MAP_CELL_TRAFFIC_SQL,
    neighbour_speeds.neighbour_speed_fill: neighbour_speeds.NEIGHBOUR_SPEED_FILL_SQL,
    neighbour_speeds.neighbour_lag_correlation: neighbour_speeds.NEIGHBOUR_LAG_CORRELATION_SQL,
    baselines.baseline_forecast_errors: baselines.BASELINE_FORECAST_ERRORS_SQL,
    statistics.feature_correlations: statistics.FEATURE_CORRELATIONS_SQL,
    statistics.feature_drift: statistics.FEATURE_DRIFT_SQL,
    point_in_time.point_in_time_features: point_in_time.KNOWN_AT_LABELS_SQL,
    relocation.position_revision_backfill: relocation.RELOCATED_FEATURES_SQL,
    retention.readings_retention: retention.RETAINED_READINGS_SQL,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir):
    return run_jobs_concurrently(request, "job", lambda job: job(spark, odd_dir))


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, small_dir):
    return run_jobs_concurrently(request, "job", lambda job: job(spark, small_dir))


@parametrize_jobs
def test_matches_reference_sql_on_edge_cases(on_odd_rows, odd_dir, job):
    expected = run_sql(SQL_BY_JOB[job], odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(on_odd_rows[job].result(), expected)


@parametrize_jobs
def test_matches_reference_sql_on_sample_tables(on_sample_tables, small_dir, job):
    assert_same_rows(
        on_sample_tables[job].result(), run_sql(SQL_BY_JOB[job], small_dir)
    )
