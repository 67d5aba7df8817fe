"""Error metrics for naive lagged speed forecasts. A model is only worth maintaining if it beats these baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt

from roadloom.domain import SEGMENT_MINUTES
from roadloom.functions.time import MINUTES_PER_DAY, MINUTES_PER_WEEK
from roadloom.operators.segments import (
    PZS_SPEEDS_SQL,
    with_segment_number,
    aggregate_segment_speeds,
    value_at_offset,
)
from roadloom.sources.tables import Tables

BASELINE_LAGS = {
    "previous_segment": SEGMENT_MINUTES,
    "previous_day": MINUTES_PER_DAY,
    "previous_week": MINUTES_PER_WEEK,
}


def evaluate_baselines(speeds: DataFrame) -> DataFrame:
    """Compute the prediction count, MAE and RMSE per sensor and baseline method."""
    errors = with_segment_number(speeds).select(
        "sensor_id",
        *(
            (col("velocity") - value_at_offset("velocity", -lag)).alias(name)
            for name, lag in BASELINE_LAGS.items()
        ),
    )
    valid_errors = errors.unpivot(
        "sensor_id", list(BASELINE_LAGS), "method", "error"
    ).filter(col("error").isNotNull())
    return valid_errors.groupBy("sensor_id", "method").agg(
        count("*").alias("predictions"),
        avg(F.abs("error")).alias("mae"),
        sqrt(avg(col("error") * col("error"))).alias("rmse"),
    )


def baseline_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the 15-minute, one-day and one-week lagged speed baselines for each counting sensor."""
    return evaluate_baselines(aggregate_segment_speeds(Tables(spark, data_dir).pzs))


BASELINE_FORECAST_ERRORS_SQL = f"""
SELECT s.sensor_id, method, count(*) AS predictions, avg(abs(s.velocity - p.velocity)) AS mae,
       sqrt(avg(pow(s.velocity - p.velocity, 2))) AS rmse
FROM (SELECT *, unnest(['previous_segment', 'previous_day', 'previous_week']) AS method,
             unnest([15, 1440, 10080]) AS minutes
      FROM {PZS_SPEEDS_SQL}) s
JOIN {PZS_SPEEDS_SQL} p ON p.sensor_id = s.sensor_id AND p.segment_start = s.segment_start - to_minutes(minutes)
GROUP BY ALL
"""
