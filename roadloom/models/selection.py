"""Speed model selection by walk-forward validation: train on all data before a day, then forecast that day."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, time, timedelta
from functools import partial, reduce
from itertools import product

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GeneralizedLinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, inline, lit, sqrt, struct

from roadloom.functions.time import utc_date, in_period
from roadloom.models.learning import ridge
from roadloom.models.next_segment import forecast_speeds, speed_rmse, train_speed_model
from roadloom.models.situations import (
    ALL_FEATURES,
    DAILY_FEATURES,
    RECENT_FEATURES,
    build_samples,
)
from roadloom.session import run_concurrently
from roadloom.sources.scratch import materialize, create_scratch_folder
from roadloom.sources.tables import Tables

FEATURE_SETS = {
    "recent": RECENT_FEATURES,
    "recent+daily": (*RECENT_FEATURES, *DAILY_FEATURES),
    "all": ALL_FEATURES,
}


@dataclass(frozen=True)
class Candidate:
    """A model type with its hyperparameters and one of the ``FEATURE_SETS``."""

    model: str
    settings: str
    feature_set: str
    estimator: Callable[[], Estimator]


_TREE = partial(DecisionTreeRegressor, minInstancesPerNode=20, seed=0)
_FOREST = partial(
    RandomForestRegressor, minInstancesPerNode=10, featureSubsetStrategy="0.6", seed=0
)
CANDIDATES = (
    *(
        Candidate("ridge", "penalty=0.001", feature_set, partial(ridge, 0.001))
        for feature_set in FEATURE_SETS
    ),
    Candidate("ridge", "penalty=1", "all", partial(ridge, 1.0)),
    Candidate("tree", "depth=6", "recent+daily", partial(_TREE, maxDepth=6)),
    Candidate(
        "forest", "trees=8 depth=7", "all", partial(_FOREST, numTrees=8, maxDepth=7)
    ),
)
# Each tree-based fit caches its own copy of the training data. Above this many total rows, concurrent fits evict each
# other's cached data to disk.
_CACHED_ROWS = 2_000_000
_CANDIDATE_KEY = ("model", "settings", "feature_set")
_SCORES_SCHEMA = (
    "model string, settings string, feature_set string, test_day date, forecasts bigint, mae double, rmse double, "
    "persistence_rmse double, overall_rmse double"
)


def select_backtest_days(
    samples: DataFrame, num_days: int, min_fraction: float = 0.01
) -> list[datetime]:
    """Return the last ``num_days`` days with targets, excluding the earliest day, which has no prior training data.

    Days with less than ``min_fraction`` of the busiest day's target count are skipped as artifacts of faulty clocks.
    """
    labelled_samples = samples.filter(col("target_velocity").isNotNull())
    daily_counts = dict(
        labelled_samples.groupBy(utc_date("target_start")).count().collect()
    )
    min_count = min_fraction * max(daily_counts.values(), default=0)
    return sorted(
        datetime.combine(day, time())
        for day, count in daily_counts.items()
        if count >= min_count
    )[1:][-num_days:]


def backtest(
    samples: DataFrame, candidates: Sequence[Candidate], days: Sequence[datetime]
) -> DataFrame:
    """Return each candidate's error metrics for every test day with targets, plus its ``overall_rmse`` across days.

    ``persistence_rmse`` is the error of the persistence baseline (repeating the last speed) on the same targets.
    """
    labelled_samples = samples.filter(col("target_velocity").isNotNull())

    def fit(trial: tuple[Candidate, datetime]) -> PipelineModel:
        candidate, day = trial
        return train_speed_model(
            labelled_samples,
            day,
            candidate.estimator(),
            FEATURE_SETS[candidate.feature_set],
        )

    def fit_all(
        candidate_group: Sequence[Candidate], parallelism: int
    ) -> dict[tuple[Candidate, datetime], PipelineModel]:
        trials = list(product(candidate_group, days))
        return dict(
            zip(
                trials, run_concurrently(samples.sparkSession, fit, trials, parallelism)
            )
        )

    linear_candidates = [
        c for c in candidates if isinstance(c.estimator(), GeneralizedLinearRegression)
    ]
    tree_candidates = [c for c in candidates if c not in linear_candidates]
    tree_parallelism = max(
        1, min(len(candidates), _CACHED_ROWS // max(1, samples.count()))
    )
    models = fit_all(linear_candidates, len(candidates)) | fit_all(
        tree_candidates, tree_parallelism
    )
    forecasts = (
        _forecast_day(labelled_samples, day, {c: models[c, day] for c in candidates})
        for day in days
    )
    by_day = reduce(DataFrame.unionByName, forecasts).groupBy(
        *_CANDIDATE_KEY, utc_date("target_start").alias("test_day")
    )
    scores = by_day.agg(
        F.count("*").alias("forecasts"),
        avg(F.abs(col("predicted") - col("target_velocity"))).alias("mae"),
        speed_rmse("predicted").alias("rmse"),
        speed_rmse("velocity").alias("persistence_rmse"),
    )
    candidate_window = Window.partitionBy(*_CANDIDATE_KEY)
    mse = F.sum(col("forecasts") * col("rmse") ** 2).over(candidate_window) / F.sum(
        "forecasts"
    ).over(candidate_window)
    return materialize(scores.withColumn("overall_rmse", sqrt(mse)))


def select_speed_model(
    samples: DataFrame,
    path: str,
    days: Sequence[datetime],
    candidates: Sequence[Candidate] = CANDIDATES,
) -> DataFrame:
    """Backtest the candidates, refit the best one on all samples, and save it to ``path``.

    Returns the scores, with the best candidate's rows marked ``selected``. If no day has targets, no model is saved.
    """
    scores = (
        backtest(samples, candidates, days)
        if days
        else samples.sparkSession.createDataFrame([], _SCORES_SCHEMA)
    )
    best_key = (
        scores.orderBy("overall_rmse", *_CANDIDATE_KEY).select(*_CANDIDATE_KEY).first()
    )
    if best_key is None:
        return scores.withColumn("selected", lit(False))
    best_candidate = next(
        c for c in candidates if (c.model, c.settings, c.feature_set) == tuple(best_key)
    )
    train_speed_model(
        samples,
        None,
        best_candidate.estimator(),
        FEATURE_SETS[best_candidate.feature_set],
    ).save(path)
    return scores.withColumn("selected", array(*_CANDIDATE_KEY) == lit(list(best_key)))


def forecast_model_selection(
    spark: SparkSession, data_dir: str, output: str | None = None, days: int = 3
) -> DataFrame:
    """Backtest speed models on the last ``days`` days of counting-sensor data, save the best and return all scores."""
    if days < 1:
        raise ValueError(f"at least one day must be tested, not {days}")
    tables = Tables(spark, data_dir)
    path = f"{output or create_scratch_folder(spark, 'model-selection')}/model"
    samples = build_samples(tables.pzs, tables.positions, tables.weather)
    return select_speed_model(samples, path, select_backtest_days(samples, days))


def _forecast_day(
    samples: DataFrame, day: datetime, models: dict[Candidate, PipelineModel]
) -> DataFrame:
    """Return one forecast row per candidate and target on ``day``, scoring all candidates in a single scan."""
    df = samples.filter(in_period("target_start", day, day + timedelta(days=1)))
    forecasts = []
    for index, (candidate, model) in enumerate(models.items()):
        df = forecast_speeds(model, df).withColumnRenamed(
            "predicted", f"predicted_{index}"
        )
        key_columns = (
            lit(getattr(candidate, name)).alias(name) for name in _CANDIDATE_KEY
        )
        forecasts.append(
            struct(*key_columns, col(f"predicted_{index}").alias("predicted"))
        )
    return df.select(
        "target_start", "target_velocity", "velocity", inline(array(*forecasts))
    )
