"""Sensor network constants and validators shared by all jobs."""

from datetime import datetime

# PZS sensors count vehicles and measure their speed; ABA sensors measure speed only.
COUNTING_SENSOR_TYPE = "PZS"
SPEED_ONLY_SENSOR_TYPE = "ABA"
SENSOR_TYPES = (COUNTING_SENSOR_TYPE, SPEED_ONLY_SENSOR_TYPE)

# Names of the weather time series.
WEATHER_SERIES = ("temperature", "rainfall")

# Inclusive bounds for a single-sensor run: sensor ids in the original network, and segment lengths in minutes.
SENSOR_ID_RANGE = (182, 1222)
INTERVAL_RANGE = (1, 59)

# Study period (end exclusive). Timestamps outside it come from faulty clocks.
STUDY_START = datetime(2009, 1, 1)
STUDY_END = datetime(2015, 1, 1)

# Local time zone of the road network. Timestamps are stored in UTC.
LOCAL_TIMEZONE = "Europe/Berlin"

# Default segment length in minutes, and the mean speed in km/h below which a segment counts as jammed.
SEGMENT_MINUTES = 15
JAM_SPEED_THRESHOLD = 30.0


def normalize_sensor_type(sensor_type: str) -> str:
    """Return the sensor type in upper case, or raise ``ValueError`` if it is unknown."""
    if not isinstance(sensor_type, str) or sensor_type.upper() not in SENSOR_TYPES:
        raise ValueError(
            f"sensor type must be one of {', '.join(SENSOR_TYPES)}, not {sensor_type!r}"
        )
    return sensor_type.upper()


def validate_interval(minutes: int) -> None:
    """Raise ``ValueError`` unless ``minutes`` is a valid segment length."""
    _validate_range("interval in minutes", minutes, *INTERVAL_RANGE)


def validate_sensor_id(sensor_id: int) -> None:
    """Raise ``ValueError`` unless ``sensor_id`` is valid for a single-sensor run."""
    _validate_range("sensor id", sensor_id, *SENSOR_ID_RANGE)


def validate_jam_limit(jam_limit: float) -> None:
    """Raise ``ValueError`` unless ``jam_limit`` is a positive speed."""
    if not jam_limit > 0:
        raise ValueError(f"jam limit must be above 0, not {jam_limit!r}")


def _validate_range(name: str, value: int, min_value: int, max_value: int) -> None:
    if not isinstance(value, int) or not min_value <= value <= max_value:
        raise ValueError(
            f"{name} must be a whole number from {min_value} to {max_value}, not {value!r}"
        )
