"""Helpers for training, saving and applying MLlib models on named feature columns.

The regressions fit the residual of a base forecast rather than the target itself, so they fall back to the base
forecast when there is no training data.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, greatest, lit

from roadloom.functions.columns import ColumnOrName, as_column

# Train/test cutoff: models are trained on data before this time and evaluated on the rest.
TRAINING_END = datetime(2014, 10, 30)


def ridge(penalty: float = 0.001) -> GeneralizedLinearRegression:
    """Return a single-pass ridge regression estimator whose fit doesn't depend on how the data is partitioned."""
    # ``LinearRegression`` fits the same model, but scans the data again to compute a training summary we don't use.
    return GeneralizedLinearRegression(family="gaussian", regParam=penalty)


def train(
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
    estimator: Estimator,
    anchors: Sequence[float] = (0.0,),
) -> PipelineModel:
    """Fit ``estimator`` to ``examples``, which should be cheap to compute since MLlib may scan them several times.

    One synthetic row with all-zero features is appended for each label in ``anchors``. These rows barely affect the
    fit, but yield a neutral model instead of an error when the training set is empty or a class is missing.
    """
    train_df = examples.select(label.cast("double").alias("label"), *features)
    synthetic_df = examples.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(list(anchors))).alias("label"),
        *(lit(0.0).alias(name) for name in features)
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return Pipeline(stages=[assembler, estimator]).fit(
        train_df.unionByName(synthetic_df)
    )


def apply_residual_correction(base_forecast: ColumnOrName) -> Column:
    """Add the model's ``prediction`` to the base forecast, clipping at zero as speeds and flows can't be negative."""
    return greatest(as_column(base_forecast) + col("prediction"), lit(0.0))
