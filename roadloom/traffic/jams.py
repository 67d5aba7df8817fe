"""Per-sensor traffic jam detection. A segment is jammed if its mean measured speed is below the jam threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    try_divide,
)

from roadloom.domain import JAM_SPEED_THRESHOLD, SEGMENT_MINUTES, validate_jam_limit
from roadloom.functions.measures import is_jammed
from roadloom.functions.time import utc_date, next_segment_start, segment_start
from roadloom.operators.places import SENSOR_LOCATIONS_SQL, get_sensor_coordinates
from roadloom.operators.segments import (
    POOLED_SPEEDS_SQL,
    PZS_SPEEDS_SQL,
    QUARTER_HOUR_SQL,
    aggregate_segment_speeds,
)
from roadloom.operators.spans import merge_spans
from roadloom.sources.tables import Tables


def find_episodes(
    speeds: DataFrame, jam_limit: float = JAM_SPEED_THRESHOLD
) -> DataFrame:
    """Merge each sensor's consecutive jammed 15-minute segments into episodes.

    A non-jammed or missing segment ends the episode.
    """
    validate_jam_limit(jam_limit)
    jammed = speeds.filter(is_jammed("velocity", jam_limit))
    episodes = merge_spans(
        jammed.withColumns(
            {
                "first_ts": col("segment_start"),
                "last_ts": next_segment_start("segment_start"),
            }
        ),
        0,
        count("*").alias("segments"),
        F.min("velocity").alias("min_velocity"),
        avg("velocity").alias("mean_velocity"),
    )
    return episodes.withColumnsRenamed(
        {"first_ts": "episode_start", "last_ts": "episode_end"}
    )


def rank_hotspots(
    speeds: DataFrame,
    positions: DataFrame,
    top_n: int = 10,
    jam_limit: float = JAM_SPEED_THRESHOLD,
) -> DataFrame:
    """Return each day's ``top_n`` sensors by jammed segment count, with coordinates where available.

    Ties go to the sensor with the fewest measured segments.
    """
    validate_jam_limit(jam_limit)
    daily_counts = speeds.groupBy(
        utc_date("segment_start").alias("day"), "sensor_id"
    ).agg(
        count_if(is_jammed("velocity", jam_limit)).alias("jammed_segments"),
        count("*").alias("segments"),
    )
    # Spark also applies the row_number limit before the shuffle, so only each input partition's top rows are shuffled.
    rank_window = Window.partitionBy("day").orderBy(
        desc("jammed_segments"), "segments", "sensor_id"
    )
    ranked = daily_counts.filter(col("jammed_segments") > 0).withColumn(
        "day_rank", row_number().over(rank_window)
    )
    hotspots = ranked.filter(col("day_rank") <= top_n).join(
        get_sensor_coordinates(positions), "sensor_id", "left"
    )
    return hotspots.select(
        "day",
        "day_rank",
        "sensor_id",
        "jammed_segments",
        "segments",
        "latitude",
        "longitude",
    )


def aggregate_segment_labels(labels: DataFrame) -> DataFrame:
    """Aggregate non-null operator labels per sensor and 15-minute segment; ``jam`` is true if any label is true."""
    non_null_labels = labels.filter(col("jam").isNotNull())
    by_segment = non_null_labels.groupBy(
        "sensor_id", segment_start("ts", SEGMENT_MINUTES).alias("segment_start")
    )
    return by_segment.agg(bool_or("jam").alias("jam"))


def evaluate_jam_limits(
    speeds: DataFrame, labels: DataFrame, limits: Sequence[int] = range(5, 81, 5)
) -> DataFrame:
    """Compute the confusion matrix and F1 score of each candidate jam threshold against the operator labels."""
    exploded_limits = explode(lit(sorted(set(limits)))).alias("jam_limit")
    labelled = speeds.join(
        aggregate_segment_labels(labels), ["sensor_id", "segment_start"]
    ).select("velocity", "jam", exploded_limits)
    predicted = is_jammed("velocity", col("jam_limit"))
    actual = col("jam")
    outcomes = {
        "hits": predicted & actual,
        "false_alarms": predicted & ~actual,
        "misses": ~predicted & actual,
        "quiet": ~predicted & ~actual,
    }
    counts = labelled.groupBy("jam_limit").agg(
        *(count_if(condition).alias(name) for name, condition in outcomes.items())
    )
    scores = (
        speeds.sparkSession.range(1)
        .select(exploded_limits)
        .join(counts, "jam_limit", "left")
        .fillna(0)
    )
    f1_numerator = 2 * col("hits")
    return scores.withColumn(
        "f1",
        try_divide(f1_numerator, f1_numerator + col("false_alarms") + col("misses")),
    )


def jam_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and severity of every jam at a counting sensor."""
    return find_episodes(aggregate_segment_speeds(Tables(spark, data_dir).pzs))


def jam_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most congested sites, pooling both sensor types by sensor ID."""
    tables = Tables(spark, data_dir)
    return rank_hotspots(aggregate_segment_speeds(tables.readings), tables.positions)


def jam_limit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidate jam thresholds by how well they match the operator labels."""
    tables = Tables(spark, data_dir)
    return evaluate_jam_limits(
        aggregate_segment_speeds(tables.pzs), tables.load("jam_labels")
    )


JAM_EPISODES_SQL = f"""
SELECT sensor_id, min(segment_start) AS episode_start, max(segment_start) + INTERVAL 15 MINUTE AS episode_end,
       count(*) AS segments, min(velocity) AS min_velocity, avg(velocity) AS mean_velocity
FROM (SELECT *, segment_start - to_minutes(15 * row_number() OVER w) AS episode
      FROM {PZS_SPEEDS_SQL} WHERE velocity < 30 WINDOW w AS (PARTITION BY sensor_id ORDER BY segment_start))
GROUP BY sensor_id, episode
"""

JAM_HOTSPOTS_SQL = f"""
SELECT day, (row_number() OVER w)::INTEGER AS day_rank, sensor_id, jammed_segments, segments, latitude, longitude
FROM (SELECT segment_start::DATE AS day, sensor_id, count(*) FILTER (velocity < 30) AS jammed_segments,
             count(*) AS segments
      FROM {POOLED_SPEEDS_SQL} GROUP BY ALL)
LEFT JOIN {SENSOR_LOCATIONS_SQL} USING (sensor_id)
WHERE jammed_segments > 0
WINDOW w AS (PARTITION BY day ORDER BY jammed_segments DESC, segments, sensor_id)
QUALIFY day_rank <= 10
"""

JAM_LIMIT_SCORES_SQL = f"""
WITH judged AS (
    FROM {PZS_SPEEDS_SQL}
    JOIN (SELECT sensor_id, {QUARTER_HOUR_SQL} AS segment_start, bool_or(jam) AS jam
          FROM jam_labels WHERE jam IS NOT NULL GROUP BY ALL) USING (sensor_id, segment_start)
)
SELECT *, 2 * hits / nullif(2 * hits + false_alarms + misses, 0) AS f1
FROM (SELECT speed::INTEGER AS jam_limit,
             (SELECT count(*) FROM judged WHERE velocity < speed AND jam) AS hits,
             (SELECT count(*) FROM judged WHERE velocity < speed AND NOT jam) AS false_alarms,
             (SELECT count(*) FROM judged WHERE velocity >= speed AND jam) AS misses,
             (SELECT count(*) FROM judged WHERE velocity >= speed AND NOT jam) AS quiet
      FROM range(5, 81, 5) limits(speed))
"""
