"""Per-sensor linear speed models, all fitted in a single aggregation."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, when

from roadloom.domain import SEGMENT_MINUTES
from roadloom.functions.columns import any_of, sum_of
from roadloom.operators.segments import (
    with_segment_number,
    aggregate_segment_speeds,
    value_at_offset,
)
from roadloom.operators.weather import aggregate_hourly_maxima, join_hourly
from roadloom.sources.tables import Tables, Weather

# Maps each predictor column to its coefficient column.
COEFFICIENTS = {
    "previous": "previous_coef",
    "rainfall": "rain_coef",
    "temperature": "temperature_coef",
}

# Predictors are collinear, up to rounding error, if the determinant of their correlation matrix is below this.
_COLLINEARITY_THRESHOLD = 1e-12


def fit_speed_models(
    speeds: DataFrame, weather: Weather, min_examples: int = 30
) -> DataFrame:
    """Fit a least-squares regression of speed on lagged speed, hourly rainfall and temperature for each sensor.

    The fit needs only means and covariances, so the three normal equations are solved row-wise using Cramer's rule.
    The intercept, coefficients and ``rmse`` are null if there is no unique solution.
    """
    variables = [*COEFFICIENTS, "velocity"]
    lagged = with_segment_number(speeds).withColumn(
        "previous", value_at_offset("velocity", -SEGMENT_MINUTES)
    )
    moments = (
        join_hourly(lagged, aggregate_hourly_maxima(weather))
        .dropna(subset=variables)
        .groupBy("sensor_id")
        .agg(
            count("*").alias("examples"),
            any_of(F.min(name) == F.max(name) for name in COEFFICIENTS).alias(
                "has_constant"
            ),
            *(avg(name).alias(f"mean_{name}") for name in variables),
            *(
                covar_pop(a, b).alias(f"cov_{a}_{b}")
                for a, b in combinations_with_replacement(sorted(variables), 2)
            ),
        )
        .filter(col("examples") >= min_examples)
    )

    determinant = _determinant(list(COEFFICIENTS))
    var_previous, var_rain, var_temp = (
        _covariance(name, name) for name in COEFFICIENTS
    )
    is_full_rank = ~col("has_constant") & (
        determinant > _COLLINEARITY_THRESHOLD * var_previous * var_rain * var_temp
    )
    numerators = {
        coefficient: _determinant(
            ["velocity" if name == predictor else name for name in COEFFICIENTS]
        )
        for predictor, coefficient in COEFFICIENTS.items()
    }
    solved = moments.withColumn("determinant", when(is_full_rank, determinant))
    solved = solved.withColumns(
        {name: numerator / col("determinant") for name, numerator in numerators.items()}
    )
    explained_mean = sum_of(
        col(coefficient) * col(f"mean_{name}")
        for name, coefficient in COEFFICIENTS.items()
    )
    explained_variance = sum_of(
        col(coefficient) * _covariance(name, "velocity")
        for name, coefficient in COEFFICIENTS.items()
    )
    return solved.select(
        "sensor_id",
        "examples",
        (col("mean_velocity") - explained_mean).alias("intercept"),
        *COEFFICIENTS.values(),
        sqrt(F.abs(_covariance("velocity", "velocity") - explained_variance)).alias(
            "rmse"
        ),
    )


def sensor_speed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each counting sensor's speed on its previous speed, rainfall and temperature."""
    tables = Tables(spark, data_dir)
    return fit_speed_models(aggregate_segment_speeds(tables.pzs), tables.weather)


def _covariance(col1: str, col2: str) -> Column:
    return col("_".join(["cov", *sorted([col1, col2])]))


def _determinant(columns: list[str]) -> Column:
    """Return the determinant of the 3x3 matrix of covariances between the predictors and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance(row, column) for column in columns] for row in COEFFICIENTS
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
