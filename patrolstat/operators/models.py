"""Distributed model training and scoring with Spark MLlib.

Every task is one preset over a shared path: a feature table
`(id, features array<double>, label)`, a chronological or k-fold split,
an MLlib estimator fitted on the executors, and predictions scored by the
operators in `patrolstat.operators.evaluation`. Training data is
checkpointed to the shared checkpoint folder before fitting, so the many
passes of tree ensembles read materialised rows and an executor loss does
not replay the cleaning job.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LogisticRegression, RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstat.session import materialise, scratch_path


# Tree ensembles grow many nodes per pass over the data when given more
# aggregation memory, and remember node ids instead of re-walking trees.
FOREST_TUNING = {"maxMemoryInMB": 1024, "cacheNodeIds": True}


def classifier(preset: str, weight_col: str | None = "weight", seed: int = 42):
    """Classifier presets; `weight_col` carries balanced class weights."""
    w = {"weightCol": weight_col} if weight_col else {}
    w_forest = {**w, **FOREST_TUNING}
    if preset == "forest":
        return RandomForestClassifier(numTrees=300, maxDepth=12, seed=seed, **w_forest)
    if preset == "forest_small":
        return RandomForestClassifier(numTrees=100, maxDepth=8, seed=seed, **w_forest)
    if preset == "logistic":
        return LogisticRegression(maxIter=1000, **w)
    if preset == "boosting":
        return GBTClassifier(maxIter=300, maxDepth=6, stepSize=0.05, seed=seed, **w)
    if preset == "boosting_small":
        return GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=seed, **w)
    if preset == "type_boosting":
        return GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=seed, **w)
    if preset == "domestic_boosting":
        return GBTClassifier(maxIter=200, maxDepth=5, stepSize=0.05, seed=seed, **w)
    if preset == "hotspot_forest":
        return RandomForestClassifier(numTrees=80, maxDepth=6, seed=seed, **w_forest)
    if preset == "night_logistic":
        return LogisticRegression(maxIter=500, **w)
    if preset == "type_forest":
        return RandomForestClassifier(numTrees=300, maxDepth=15, seed=seed, **w_forest)
    if preset == "location_forest":
        return RandomForestClassifier(numTrees=200, maxDepth=10, seed=seed, **w_forest)
    if preset == "season_tree":
        return DecisionTreeClassifier(maxDepth=8, seed=seed, **w)
    raise ValueError(f"unknown classifier preset {preset!r}")


def regressor(preset: str, n_train: int | None = None, label_std: float | None = None, seed: int = 42):
    """Regressor presets. Ridge with penalty alpha on the unscaled sum of
    squares corresponds to regParam = alpha * std(y) / n with no
    standardisation in MLlib's parameterisation."""
    if preset == "boosting":
        return GBTRegressor(maxIter=100, seed=seed)
    if preset == "boosting_small":
        return GBTRegressor(maxIter=30, maxDepth=4, stepSize=0.15, seed=seed)
    if preset == "hour_boosting":
        return GBTRegressor(maxIter=200, maxDepth=5, stepSize=0.05, seed=seed)
    if preset == "lag_boosting":
        return GBTRegressor(maxIter=200, maxDepth=4, stepSize=0.05, seed=seed)
    if preset == "forest":
        return RandomForestRegressor(numTrees=300, maxDepth=12, seed=seed, **FOREST_TUNING)
    if preset == "linear":
        return LinearRegression(regParam=0.0, solver="normal")
    if preset == "ridge":
        reg = 1.0 * (label_std or 1.0) / max(n_train or 1, 1)
        return LinearRegression(regParam=reg, elasticNetParam=0.0, standardization=False, solver="normal")
    raise ValueError(f"unknown regressor preset {preset!r}")


def to_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))



def balanced_weights(df: DataFrame, label: str = "label") -> DataFrame:
    from patrolstat.operators.features import class_weights
    return class_weights(df, label, "balanced")


def fit(train: DataFrame, estimator, scale: bool = False) -> PipelineModel:
    """Fit a pipeline (optional centring and scaling by the population std,
    then the estimator) on a vector feature table.

    The model comes without its training summary. Scoring sends the model to the executors, a summary brings the Spark
    session along, and a session that ever observed a DataFrame can't be sent: "Task not serializable".
    """
    stages = []
    if scale:
        stages.append(StandardScaler(inputCol="features", outputCol="_scaled", withMean=True, withStd=True))
        estimator = estimator.copy().setFeaturesCol("_scaled")
    stages.append(estimator)
    model = Pipeline(stages=stages).fit(train)
    fitted = model.stages[-1]
    if getattr(fitted, "hasSummary", False):
        fitted._java_obj.setSummary(train.sparkSession._jvm.scala.Option.empty())
    return model


def score_binary(model: PipelineModel, df: DataFrame, key: str = "id") -> DataFrame:
    """id, label, prediction (0/1) and the probability of class 1.

    Scores are stored here and in the other functions that score, so that no later plan carries the model.
    """
    out = model.transform(df)
    return materialise(out.select(key, "label", F.col("prediction").cast("double"),
                                  vector_to_array("probability")[1].alias("probability")))


class TypeModel:
    """A model of several classes: either one that knows them all, or a booster for each class against the others."""

    def __init__(self, train: DataFrame, classes: int, preset: str):
        """Fits `train` (features, label), where labels are 0 to `classes` - 1."""
        self.classes, self.each = classes, "boosting" in preset
        if self.each:
            known = {int(r["label"]) for r in train.select("label").distinct().collect()}
            with ThreadPoolExecutor(4) as pool:  # a booster is a long row of small jobs
                self.models = dict(zip(sorted(known), pool.map(
                    lambda c: fit(train.withColumn("label", (F.col("label") == c).cast("double")), classifier(preset, None)), sorted(known))))
        else:
            self.models = {0: fit(train, classifier(preset, None))}

    def score(self, df: DataFrame) -> DataFrame:
        """Adds `scores`, one for each class, and `prediction`, the class with the highest score (the first of equals)."""
        columns = df.columns
        for c, model in self.models.items():
            known = df.columns
            df = model.transform(df).select(*known, vector_to_array("probability").alias(f"_p{c}"))
        if self.each:
            scores = F.array(*(F.col(f"_p{c}")[1] if c in self.models else F.lit(0.0) for c in range(self.classes)))
        else:
            scores = F.transform(F.sequence(F.lit(0), F.lit(self.classes - 1)), lambda c: F.coalesce(F.get("_p0", c), F.lit(0.0)))
        return df.select(*columns, scores.alias("scores")) \
            .withColumn("prediction", (F.array_position("scores", F.array_max("scores")) - 1).cast("double"))

    def save(self, path: str) -> None:
        for c, model in self.models.items():
            model.write().save(f"{path}/{c}")


def score_regression(model: PipelineModel, df: DataFrame, key: str = "id") -> DataFrame:
    return materialise(model.transform(df).select(key, F.col("label").alias("actual"), F.col("prediction").cast("double")))


def save(model: PipelineModel, spark, name: str) -> str:
    """Save a fitted model into a new folder below the shared checkpoint folder."""
    path = scratch_path(spark, "models", name, uuid.uuid4().hex)
    model.write().save(path)
    return path


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def write_metrics(metrics: DataFrame, spark, name: str) -> str:
    path = scratch_path(spark, "metrics", name, uuid.uuid4().hex)
    metrics.coalesce(1).write.json(path)
    return path


def feature_importances(model: PipelineModel, names, top_n: int = 20):
    """(feature, importance, rank) rows of a tree model, top n by importance, ties by name."""
    tree = model.stages[-1]
    imp = tree.featureImportances.toArray()
    rows = sorted(zip(names, (float(v) for v in imp)), key=lambda r: (-r[1], r[0]))[:top_n]
    return [(n, v, i + 1) for i, (n, v) in enumerate(rows)]
