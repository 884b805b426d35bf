"""Cycle-time and breakdown-risk models on Spark ML, saved with their feature layout.

Both models see one feature, the machine's type, one-hot encoded over the feature levels
(``features.feature_levels``). The type indexer and encoder are fitted on all runs, so
every level exists even if a rare type falls wholly into the test part; the boosted trees
are fitted on the training part only. Indexer, encoder and trees are stored together as
one ``PipelineModel``, so a loaded model carries its own ordered levels.
"""

from __future__ import annotations

import logging
import warnings
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

N_TREES = 50
MAX_DEPTH = 3
STEP_SIZE = 0.3
SEED = 42
MIN_RUNS = 10
MIN_BREAKDOWNS = 5


@dataclass
class Trained:
    model: PipelineModel
    experiment: str
    training_rows: int


def counted(runs: DataFrame, *more: str) -> DataFrame:
    """Equal runs as one row with their number in ``times``; columns in ``more`` tell runs apart too.

    The models and their figures know a run by its type, length, end and part of the split,
    so a long history becomes a small table, read once for all steps of a training.
    """
    found = runs.groupBy("type", "duration_minutes", "ended_in_breakdown", *more).agg(F.count(F.lit(1)).alias("times"))
    return found.persist(StorageLevel.MEMORY_AND_DISK)


def _times(runs: DataFrame) -> Column:
    """How many runs a row stands for."""
    return F.col("times") if "times" in runs.columns else F.lit(1).cast("long")


def number(runs: DataFrame) -> int:
    """The number of runs, counted or not."""
    return runs.agg(F.coalesce(F.sum(_times(runs)), F.lit(0))).first()[0]


def _fit(estimator, encoder: PipelineModel, train: DataFrame, label: str):
    """Fits on one weighted row per type and label value.

    Type is the only feature, so equal runs differ in nothing; boosting then passes over a
    few rows however long the history is. Runs of a single type leave nothing to split, so
    their mean is the model; without any run it predicts NULL.
    """
    groups = train.groupBy("type", F.col(label).cast("double").alias("label")).agg(
        F.sum(_times(train)).cast("double").alias("weight")
    )
    mean = F.try_divide(F.sum(F.col("label") * F.col("weight")), F.sum("weight"))
    kinds, mean = groups.agg(F.count_distinct(F.struct("type")), mean).first()
    if kinds < 2:
        value = "NULL" if mean is None else repr(mean)
        return SQLTransformer(statement=f"SELECT *, CAST({value} AS DOUBLE) AS prediction FROM __THIS__")
    slim = encoder.transform(groups).select("features", "label", "weight").coalesce(1)
    slim = slim.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return estimator.fit(slim)
    finally:
        slim.unpersist()


def _encoder(runs: DataFrame) -> PipelineModel:
    indexer = StringIndexer(
        inputCol="type", outputCol="type_index", stringOrderType="alphabetAsc", handleInvalid="keep"
    ).fit(runs)
    # The indexer puts NULL and unseen types last, and the last category is dropped: all zeros.
    # Without any type there is only that category, which must then stay.
    typed = len(indexer.labelsArray[0]) > 0
    encoder = OneHotEncoder(
        inputCols=["type_index"], outputCols=["features"], dropLast=typed, handleInvalid="error"
    ).fit(indexer.transform(runs))
    return PipelineModel(stages=[indexer, encoder])


def levels_of(model: PipelineModel) -> list[str]:
    """The ordered feature levels stored in a fitted model."""
    return list(model.stages[0].labelsArray[0])


def train_cycle_time(runs: DataFrame, split: DataFrame) -> Trained:
    """Boosted regression of run minutes on machine type, fitted on the training part."""
    enc = _encoder(runs)
    train = split.filter(~F.col("is_test"))
    n = number(train)
    if (found := number(runs)) < MIN_RUNS:
        warnings.warn(f"only {found} runs for the cycle-time model", stacklevel=2)
    gbt = GBTRegressor(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        predictionCol="prediction",
        maxIter=N_TREES,
        maxDepth=MAX_DEPTH,
        stepSize=STEP_SIZE,
        seed=SEED,
    )
    model = PipelineModel(stages=[*enc.stages, _fit(gbt, enc, train, "duration_minutes")])
    return Trained(model, "cycle_time", n)


def train_breakdown_risk(runs: DataFrame, split: DataFrame) -> Trained:
    """Boosted classifier of whether a run ends in a breakdown, on the training part."""
    enc = _encoder(runs)
    train = split.filter(~F.col("is_test"))
    n = number(train)
    breakdowns = number(runs.filter(F.col("ended_in_breakdown") == 1))
    if breakdowns < MIN_BREAKDOWNS:
        warnings.warn(f"only {breakdowns} breakdown runs for the breakdown-risk model", stacklevel=2)
    gbt = GBTClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        maxIter=N_TREES,
        maxDepth=MAX_DEPTH,
        stepSize=STEP_SIZE,
        seed=SEED,
    )
    model = PipelineModel(stages=[*enc.stages, _fit(gbt, enc, train, "ended_in_breakdown")])
    return Trained(model, "breakdown_risk", n)


def predict_minutes(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``predicted_minutes`` from a cycle-time model; ``df`` needs a ``type`` column."""
    return model.transform(df).withColumnRenamed("prediction", "predicted_minutes").drop(
        "type_index", "features"
    )


def predict_risk(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``breakdown_probability`` (probability of label 1) from a breakdown model."""
    scored = model.transform(df)
    # a model that is a mean has no vector of class probabilities
    boosted = "probability" in scored.columns
    probability = vector_to_array(F.col("probability"))[1] if boosted else F.col("prediction")
    return scored.withColumn("breakdown_probability", probability).drop(
        "type_index", "features", "rawPrediction", "probability", "prediction"
    )


def per_level(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per stored level plus a NULL type: the inputs to report a model by type."""
    levels = levels_of(model)
    rows = [(lv,) for lv in levels] + [(None,)]
    return spark.createDataFrame(rows, "type string")


def mean_error(times: Column) -> Column:
    """Mean absolute error in minutes over rows that each stand for ``times`` runs."""
    error = F.abs(F.col("duration_minutes") - F.col("predicted_minutes"))
    return F.try_divide(F.sum(error * times), F.sum(F.when(error.isNotNull(), times)))


def mae(model: PipelineModel, split: DataFrame) -> DataFrame:
    """Held-out mean absolute error in minutes, with the number of test runs."""
    test = split.filter(F.col("is_test"))
    scored = predict_minutes(model, test)
    return scored.agg(F.coalesce(F.sum(_times(test)), F.lit(0)).alias("test_rows"), mean_error(_times(test)).alias("mae"))


def auc(spark: SparkSession, model: PipelineModel, split: DataFrame) -> DataFrame:
    """Held-out ROC AUC (ties count one half); NULL when the test part has one class."""
    test = split.filter(F.col("is_test")).groupBy("type", "ended_in_breakdown").agg(F.sum(_times(split)).alias("times"))
    test = predict_risk(model, test).withColumn("label", F.col("ended_in_breakdown").cast("double")).cache()
    stats = test.agg(F.coalesce(F.sum("times"), F.lit(0)).alias("n"), F.count_distinct("label").alias("k")).first()
    value = None
    if stats["k"] == 2:
        value = BinaryClassificationEvaluator(
            rawPredictionCol="breakdown_probability",
            labelCol="label",
            weightCol="times",
            metricName="areaUnderROC",
            numBins=0,
        ).evaluate(test)
    test.unpersist()
    return spark.createDataFrame([(stats["n"], value)], "test_rows bigint, auc double")


def save(model: PipelineModel, path: str) -> None:
    """Stores the model at a new path; an existing path is never replaced."""
    model.write().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
