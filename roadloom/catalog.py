"""The jobs that can be started by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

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
from roadloom.models import (
    baselines,
    day_shapes,
    flow,
    horizons,
    intervals,
    next_segment,
    per_sensor,
    reconstruction,
    selection,
)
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
    shifts,
    side_tables,
    stuck,
    validation,
)
from roadloom.spatial import (
    corridors,
    jam_clusters,
    map_cells,
    nearest,
    neighbour_speeds,
    spillback,
)
from roadloom.streaming.alerts import SlowTrafficAlerts
from roadloom.streaming.forecast import LiveSpeedForecast
from roadloom.streaming.job import StreamJob
from roadloom.streaming.readings import DistinctSpeeds, LineIngest
from roadloom.streaming.segments import LiveFeatures, OnTimeSegments, SlidingSpeed
from roadloom.streaming.status import SensorBoard
from roadloom.streaming.weather import LiveWeatherSegments
from roadloom.traffic import congestion, jams, patterns, sketches, speeds, volumes

# Each takes a session and the folder of the input tables. Those that store something also take an ``output`` folder.
TABLE_JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        table.segment_features,
        table.feature_preview,
        table.multi_interval_features,
        table.enriched_readings,
        clean.clean_segment_features,
        clean.latest_weather_features,
        history.next_segment_features,
        history.rolling_segment_stats,
        history.filled_segment_series,
        history.smoothed_speed,
        statistics.feature_correlations,
        statistics.feature_drift,
        point_in_time.point_in_time_features,
        sensors.sensor_ids,
        sensors.valid_sensor_readings,
        time_grid.segment_assignment,
        time_grid.segment_calendar,
        time_grid.local_day_totals,
        sensor_folders.sensor_folder_export,
        libsvm.libsvm_export,
        requests.run_request_check,
        requests.requested_runs,
        refresh.incremental_feature_refresh,
        upsert.readings_upsert,
        backfill.weather_revision_backfill,
        relocation.position_revision_backfill,
        retention.readings_retention,
        reading_lines.reading_lines_load,
        reading_lines.raw_lines_to_segments,
        weather_lines.weather_lines_load,
        file_reports.delivery_file_report,
        file_reports.reading_field_types,
        validation.reading_validation,
        side_tables.position_audit,
        side_tables.join_loss_report,
        side_tables.weather_gaps,
        deliveries.repeated_readings,
        deliveries.arrival_delays,
        continuity.daily_completeness,
        continuity.sensor_outages,
        stuck.stuck_sensor_runs,
        outliers.speed_outliers,
        shifts.speed_level_shifts,
        volumes.traffic_rollup,
        volumes.daily_peak_hour,
        volumes.flow_speed_curve,
        speeds.speed_percentiles,
        speeds.rain_speed_effect,
        speeds.sensor_type_agreement,
        patterns.typical_day_profile,
        patterns.unusual_slowdowns,
        jams.jam_episodes,
        jams.jam_hotspots,
        jams.jam_limit_scores,
        congestion.travel_time_reliability,
        congestion.congestion_delay,
        sketches.approx_speed_quantiles,
        sketches.approx_network_coverage,
        sketches.approx_flooding_sensors,
        nearest.nearest_sensors,
        map_cells.map_cell_traffic,
        neighbour_speeds.neighbour_speed_fill,
        neighbour_speeds.neighbour_lag_correlation,
        corridors.sensor_corridors,
        corridors.corridor_speeds,
        corridors.route_to_counting_sensor,
        jam_clusters.jam_clusters,
        spillback.jam_spillback,
        baselines.baseline_forecast_errors,
        next_segment.speed_forecast,
        intervals.speed_forecast_intervals,
        horizons.multi_horizon_speed_forecast,
        next_segment.jam_forecast,
        flow.flow_forecast,
        flow.aba_flow_estimate,
        per_sensor.sensor_speed_models,
        day_shapes.daily_pattern_clusters,
        reconstruction.long_gap_reconstruction,
        selection.forecast_model_selection,
    )
}

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "segment_features": LiveFeatures,
    "line_ingest": LineIngest,
    "on_time_segments": OnTimeSegments,
    "distinct_readings": DistinctSpeeds,
    "sliding_speed": SlidingSpeed,
    "slow_traffic_alerts": SlowTrafficAlerts,
    "sensor_status": SensorBoard,
    "weather_enrichment": LiveWeatherSegments,
    "speed_forecast": LiveSpeedForecast,
}
