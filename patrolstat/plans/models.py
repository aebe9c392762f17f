"""Prediction tasks as `(spark, tables_dir)` jobs.

Each task builds its feature table from the analysis table, splits it
chronologically (earliest 80% by time train) or into seeded folds, fits an
MLlib preset on the executors and returns the scored test rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstat.operators import describe as D
from patrolstat.operators import evaluation as E
from patrolstat.operators import features as FE
from patrolstat.operators import models as M
from patrolstat.operators import series as TS
from patrolstat.operators.cleaning import segment_flags
from patrolstat.operators.oversample import smote
from patrolstat.operators.ranking import keep_top_categories, temporal_split
from patrolstat.functions.lookup import severity_rank_expr
from patrolstat.plans.tables import _over_clean, clean
from patrolstat.session import stored


def _flag01(c: str):
    return F.coalesce(F.col(c).cast("int"), F.lit(0)).cast("double")


def with_flags(c: DataFrame) -> DataFrame:
    """Adds the arrest and domestic flags as 0/1, NULL as 0."""
    return c.withColumns({"arrest_i": _flag01("arrest"), "domestic_i": _flag01("domestic")})


def prepared(spark, tables_dir) -> DataFrame:
    """The analysis table with 0/1 flags and the chronological split,
    checkpointed once so every later pass reads stored rows."""
    c = M.materialise(with_flags(clean(spark, tables_dir)))
    return M.materialise(temporal_split(c, 0.8))


def _matrix(c: DataFrame, target: str, numeric, categorical, mode="drop", keep=()):
    """Features of all labelled rows. Training rows with a NULL feature are dropped; other rows keep it as 0, so
    that every one of them gets a prediction."""
    train_rows = c.where(F.col("split") == "train")
    parts = [FE.feature_matrix(rows, target, numeric, categorical, how, fit_rows=train_rows, keep=("split", *keep))
             for rows, how in ((train_rows, mode), (c.where(F.col("split") != "train"), "fill"))]
    return parts[0].unionByName(parts[1])


class BinaryTask(NamedTuple):
    """What a two-class task predicts from the prepared analysis table, and how."""

    target: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    preset: str
    labelled: Callable[[DataFrame], DataFrame] = lambda c: c
    weighted: bool = True


ARREST_NUMERIC = ("hour", "month", "day_of_week", "district", "community_area", "latitude", "longitude")
CODES = ("primary_type", "location_category")

BINARY_TASKS = {
    "arrest_classifier": BinaryTask("arrest", ARREST_NUMERIC, CODES, "forest"),
    "domestic_classifier": BinaryTask("domestic", ARREST_NUMERIC, CODES, "domestic_boosting"),
    "hotspot_classifier": BinaryTask("is_hotspot", ("hour", "month", "day_of_week", "district", "latitude", "longitude"),
                                     ("primary_type",), "hotspot_forest", D.hotspot_label),
    "night_classifier": BinaryTask("is_night", ("month", "day_of_week", "district", "latitude", "longitude", "arrest_i", "domestic_i"),
                                   CODES, "night_logistic", segment_flags, weighted=False),
}


def fit_binary(c: DataFrame, task: BinaryTask, preset: str | None = None):
    """The fitted model of a task, its feature table and the scored test rows. The feature table is stored, so that
    neither fitting nor scoring repeats the joins behind it."""
    preset = preset or task.preset
    fm = M.materialise(M.to_vectors(_matrix(task.labelled(c), task.target, task.numeric, task.categorical)))
    train = fm.where(F.col("split") == "train")
    if task.weighted:
        train = M.materialise(M.balanced_weights(train))
    model = M.fit(train, M.classifier(preset, "weight" if task.weighted else None), scale=preset == "logistic")
    return model, fm, M.score_binary(model, fm.where(F.col("split") == "test"))


def arrest_model(spark, tables_dir, preset: str = "forest"):
    return fit_binary(prepared(spark, tables_dir), BINARY_TASKS["arrest_classifier"], preset)


def arrest_classifier(spark, tables_dir, preset: str = "forest"):
    """Arrest from time, place and type; the fitted model is saved and the
    test accuracy, macro F1 and AUC are written next to it."""
    model, _, scored = arrest_model(spark, tables_dir, preset)
    M.save(model, spark, "arrest_classifier")
    M.write_metrics(binary_metrics(scored), spark, "arrest_classifier")
    return scored


def binary_metrics(scored: DataFrame) -> DataFrame:
    """accuracy, macro F1 and AUC of a scored binary table, as one row."""
    cm = E.confusion_matrix(scored, "label", "prediction", classes=(0.0, 1.0))
    rep = E.classification_report(cm)
    acc = rep.where(F.col("class") == "accuracy").select(F.col("f1").alias("accuracy"))
    f1 = rep.where(F.col("class") == "macro avg").select(F.col("f1").alias("f1_macro"))
    auc = E.roc_auc(scored.select("label", F.col("probability").alias("score"))).select("auc")
    return acc.join(f1, how="cross").join(auc, how="cross")


def domestic_classifier(spark, tables_dir):
    return fit_binary(prepared(spark, tables_dir), BINARY_TASKS["domestic_classifier"])[2]


def hotspot_classifier(spark, tables_dir):
    return fit_binary(prepared(spark, tables_dir), BINARY_TASKS["hotspot_classifier"])[2]


def night_classifier(spark, tables_dir):
    return fit_binary(prepared(spark, tables_dir), BINARY_TASKS["night_classifier"])[2]


def _multiclass(c: DataFrame, label_col: str, numeric, categorical, preset: str):
    """Multi-class task: labels indexed in text order on the training rows,
    balanced weights, predictions mapped back to label text. Returns the model and the scored test rows."""
    c = c.where(F.col(label_col).isNotNull())
    train_rows = c.where(F.col("split") == "train")
    idx = StringIndexer(inputCol=label_col, outputCol="_label_idx", stringOrderType="alphabetAsc",
                        handleInvalid="keep").fit(train_rows)
    c = idx.transform(c)
    fm = M.materialise(M.to_vectors(_matrix(c, "_label_idx", numeric, categorical, keep=(label_col,))))
    train = M.balanced_weights(fm.where(F.col("split") == "train"))
    model = M.fit(M.materialise(train), M.classifier(preset, "weight"))
    out = model.transform(fm.where(F.col("split") == "test"))
    back = IndexToString(inputCol="prediction", outputCol="_pred_text", labels=idx.labels)
    return model, M.materialise(back.transform(out).select("id", F.col(label_col).alias("label"), F.col("_pred_text").alias("prediction")))


TYPE_NUMERIC = ("hour", "month", "day_of_week", "district", "community_area", "latitude", "longitude", "arrest_i", "domestic_i")


def fit_types(c: DataFrame, preset: str = "type_forest", k: int = 10):
    """The model of the k most frequent incident types, and the scored test rows."""
    return _multiclass(keep_top_categories(c, "primary_type", k), "primary_type", TYPE_NUMERIC, ("location_category",), preset)


def type_classifier(spark, tables_dir):
    return fit_types(prepared(spark, tables_dir))[1]


def location_classifier(spark, tables_dir):
    c = prepared(spark, tables_dir).where(F.col("location_category") != "UNKNOWN")
    numeric = ("hour", "month", "day_of_week", "district", "latitude", "longitude", "arrest_i", "domestic_i")
    return _multiclass(c, "location_category", numeric, ("primary_type",), "location_forest")[1]


def season_classifier(spark, tables_dir):
    numeric = ("hour", "day_of_week", "district", "latitude", "longitude", "arrest_i", "domestic_i")
    return _multiclass(prepared(spark, tables_dir), "season", numeric, CODES, "season_tree")[1]


def fit_regression(c: DataFrame, target: str, numeric, categorical, preset: str):
    """The fitted model and the scored test rows (id, actual, prediction)."""
    fm = M.materialise(M.to_vectors(_matrix(c, target, numeric, categorical)))
    train = fm.where(F.col("split") == "train")
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("label").alias("s")).first()
    model = M.fit(train, M.regressor(preset, stats["n"], stats["s"]))
    return model, M.score_regression(model, fm.where(F.col("split") == "test"))


SEVERITY_NUMERIC = ("hour", "month", "day_of_week", "district", "arrest_i", "domestic_i")
DAILY_NUMERIC = ("month", "day_of_week", "year", "weekend_i")
LAG_NUMERIC = ("lag_1", "lag_7", "lag_14", "lag_30", "roll_7", "roll_30", "day_of_week", "month", "year")


def severity_regressor(spark, tables_dir):
    c = prepared(spark, tables_dir).withColumn("severity_rank", severity_rank_expr())
    return fit_regression(c, "severity_rank", SEVERITY_NUMERIC, (), "ridge")[1]


def hour_regressor(spark, tables_dir):
    c = prepared(spark, tables_dir).withColumn("hour_target", F.col("hour"))
    numeric = ("month", "day_of_week", "district", "latitude", "longitude", "arrest_i", "domestic_i")
    return fit_regression(c, "hour_target", numeric, CODES, "hour_boosting")[1]


def _date_split(daily: DataFrame, frac: float = 0.8) -> DataFrame:
    d = daily.withColumn("_ts", F.col("date").cast("timestamp_ntz")).withColumn("id", F.unix_date("date").cast("bigint"))
    return temporal_split(d, frac, ts="_ts", key="id").drop("_ts")


def split_days(c: DataFrame) -> DataFrame:
    """Daily counts with their calendar features, the earliest 80% of the dates marked for training."""
    return M.materialise(_date_split(D.daily_counts(c)).withColumn("weekend_i", F.col("is_weekend").cast("int")))


def split_lags(c: DataFrame) -> DataFrame:
    """Daily counts with lagged counts, the earliest 80% of the rows marked for training."""
    return M.materialise(_date_split(M.materialise(TS.daily_forecast_features(D.daily_counts(c))).withColumnRenamed("y", "n_target")))


def _dated(scored: DataFrame) -> DataFrame:
    return scored.select(F.date_from_unix_date(F.col("id").cast("int")).alias("date"), "actual", "prediction")


def daily_count_regressor(spark, tables_dir, preset: str = "boosting"):
    return _dated(fit_regression(split_days(clean(spark, tables_dir)), "n", DAILY_NUMERIC, (), preset)[1])


def daily_lag_forecast(spark, tables_dir):
    """Each day's count from earlier counts; the test MAE and R squared are written to the shared folder."""
    scored = _dated(fit_regression(split_lags(clean(spark, tables_dir)), "n_target", LAG_NUMERIC, (), "lag_boosting")[1])
    M.write_metrics(E.regression_metrics(scored).select("n", "mae", "r2"), spark, "daily_lag_forecast")
    return scored


def district_count_regressor(spark, tables_dir, train_share: float = 0.8):
    panel = D.district_month_panel(clean(spark, tables_dir))
    lagged = TS.lag_features(panel).dropna(subset=["n_lag1", "n_lag2", "n_lag3", "n_lag12"])
    lagged = M.materialise(lagged.withColumn("ym", F.col("year") * 12 + F.col("month") - 1))
    # distinct months are bounded by the time span, not by the data
    months = sorted(r["ym"] for r in lagged.select("ym").distinct().collect())
    cut = months[max(int(math.floor(len(months) * train_share)) - 1, 0)]
    d = lagged.withColumns({"split": F.when(F.col("ym") <= cut, "train").otherwise("test"),
                            "id": F.col("district").cast("bigint") * 100000 + F.col("ym")})
    numeric = ("district", "year", "month", "n_lag1", "n_lag2", "n_lag3", "n_lag12")
    fm = M.to_vectors(FE.feature_matrix(d, "n", numeric, (), "drop", keep=("split",)))
    model = M.fit(M.materialise(fm.where(F.col("split") == "train")), M.regressor("forest"))
    ym = F.col("id") % 100000
    scored = M.score_regression(model, fm.where(F.col("split") == "test"))
    return scored.select(
        (F.col("id") / 100000).cast("int").alias("district"), (ym / 12).cast("int").alias("year"),
        (ym % 12 + 1).cast("int").alias("month"), "actual", "prediction")


def feature_importance(spark, tables_dir, top_n: int = 20):
    model, _, _ = arrest_model(spark, tables_dir, "forest")
    names = list(ARREST_NUMERIC) + [f"{c}_code" for c in CODES]
    rows = M.feature_importances(model, names, top_n)
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def batch_score(spark, tables_dir):
    """Fit the arrest forest, save it, reload it and score every row with
    complete features, whether its arrest flag is known or not; the reloaded
    model's scores are returned."""
    c = prepared(spark, tables_dir)
    model, _, _ = fit_binary(c, BINARY_TASKS["arrest_classifier"])
    fm = M.to_vectors(FE.feature_matrix(c.withColumn("_known", F.lit(True)), "_known", ARREST_NUMERIC, CODES, "drop",
                                        fit_rows=c.where(F.col("split") == "train")))
    path = M.save(model, spark, "arrest_classifier")
    reloaded = M.load(path)
    return M.score_binary(reloaded, fm).select("id", "prediction", "probability")


def cross_validate_classifier(spark, tables_dir, preset: str = "forest_small", k: int = 5, seed: int = 42, oversample: bool = False):
    """Stratified k-fold CV of the arrest flag over the default feature columns: mean and population std of accuracy,
    macro F1 and AUC over the folds (4 dp). With `oversample`, synthetic rows made from the training folds alone even
    out the classes; otherwise weights do."""
    fm = FE.assign_folds(FE.feature_matrix(prepared(spark, tables_dir), mode="fill"), k, seed, stratified=True)
    fm = M.materialise(fm.repartition("id"))  # dealing out folds leaves the rows of a class together
    per_fold = []
    for f in range(k):
        train = fm.where(F.col("fold") != f)
        train = M.materialise(M.to_vectors(smote(train, seed=seed) if oversample else M.balanced_weights(train)))
        model = M.fit(train, M.classifier(preset, None if oversample else "weight"), scale=preset == "logistic")
        m = binary_metrics(M.score_binary(model, M.to_vectors(fm.where(F.col("fold") == f)))).first()
        per_fold.append((m["accuracy"], m["f1_macro"], m["auc"]))
    return _summarise(spark, ("accuracy", "f1_macro", "auc"), per_fold, (4, 4, 4))


def cross_validate_regressor(spark, tables_dir, preset: str = "boosting", k: int = 5, seed: int = 42):
    """Shuffled k-fold CV of a daily-count regressor: MAE, RMSE (2 dp), R² (4 dp)."""
    daily = M.materialise(D.daily_counts(clean(spark, tables_dir))).withColumns({  # read several times
        "id": F.unix_date("date").cast("bigint"), "weekend_i": F.col("is_weekend").cast("int")})
    fm = FE.feature_matrix(daily, "n", ("month", "day_of_week", "year", "weekend_i"), (), "drop")
    fm = M.materialise(M.to_vectors(FE.assign_folds(fm, k, seed, stratified=False)))
    per_fold = []
    for f in range(k):
        train = fm.where(F.col("fold") != f)
        stats = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("label").alias("s")).first()
        model = M.fit(train, M.regressor(preset, stats["n"], stats["s"]))
        m = E.regression_metrics(M.score_regression(model, fm.where(F.col("fold") == f))).first()
        per_fold.append((m["mae"], m["rmse"], m["r2"]))
    return _summarise(spark, ("mae", "rmse", "r2"), per_fold, (2, 2, 4))


def _summarise(spark, names, per_fold, digits):
    """Mean and population std per metric over k fold results (k rows)."""
    rows = []
    for i, name in enumerate(names):
        vals = [r[i] for r in per_fold if r[i] is not None]
        mean = sum(vals) / len(vals) if vals else None
        std = math.sqrt(sum((v - mean) ** 2 for v in vals) / len(vals)) if vals else None
        rows.append((name, None if mean is None else round(mean, digits[i]),
                     None if std is None else round(std, digits[i]), len(per_fold)))
    return spark.createDataFrame(rows, "metric string, mean double, std double, folds int")


def feature_matrix(spark, tables_dir):
    return FE.feature_matrix(clean(spark, tables_dir))


def ordinal_encode(spark, tables_dir, column: str = "primary_type"):
    c = temporal_split(stored(clean(spark, tables_dir)), 0.8)  # read three times
    levels = FE.ordinal_levels(c.where(F.col("split") == "train"), column)
    return FE.ordinal_encode(c, column, levels, "code").select("id", column, "code")


def one_hot_encode(spark, tables_dir, column: str = "location_category"):
    return FE.one_hot_long(clean(spark, tables_dir), column)


def class_weights(spark, tables_dir, mode: str = "balanced"):
    fm = FE.feature_matrix(clean(spark, tables_dir))
    return FE.class_weights(fm, "label", mode).select("id", "label", "weight")


def assign_folds(spark, tables_dir, k: int = 5, seed: int = 42, stratified: bool = True):
    rows = stored(FE.feature_matrix(clean(spark, tables_dir)).select("id", "label"))  # read three times
    return FE.assign_folds(rows, k, seed, stratified).select("id", "label", "fold")


def knn_beat_classifier(spark, tables_dir, k: int = 5, q: float = 0.75):
    """Beats labelled top-quartile by incident count, classified by a vote of
    their k nearest other beats on standardised location and rates."""
    from patrolstat.operators.neighbours import knn_vote, standardise

    c = clean(spark, tables_dir).where(F.col("beat").isNotNull())
    beats = c.groupBy("beat").agg(
        F.count(F.lit(1)).alias("n"), F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"),
        F.avg(F.col("arrest").cast("int")).alias("arrest_rate"), F.avg(F.col("domestic").cast("int")).alias("domestic_rate"))
    thr = beats.agg(F.percentile(F.col("n").cast("double"), F.lit(q)).alias("_t"))
    from patrolstat.operators.ranking import attach_scalar
    beats = attach_scalar(beats, thr).withColumn("label", (F.col("n") >= F.col("_t")).cast("int")).drop("_t")
    feats = ("lat", "lon", "arrest_rate", "domestic_rate")
    beats = standardise(beats.fillna(0.0, subset=list(feats)), feats)
    beats = M.materialise(beats)
    return knn_vote(beats, "beat", feats, "label", k).select(
        F.col("beat").cast("int"), "label", "prediction", "probability")


def smote_oversample(spark, tables_dir, k: int = 5, seed: int = 42):
    """The chronological training rows of the arrest feature matrix, with
    each smaller class raised to the largest by SMOTE."""
    c = prepared(spark, tables_dir)
    fm = _matrix(c, "arrest", ARREST_NUMERIC, CODES, "fill").where(F.col("split") == "train").drop("split")
    return smote(M.materialise(fm), k, seed)


# ---- reference SQL ---------------------------------------------------------
# DuckDB statements for the encoders, over the raw tables.

ONE_HOT_ENCODE_SQL = _over_clean("""
, lv AS (SELECT level FROM (SELECT DISTINCT location_category AS level FROM clean
                            WHERE location_category IS NOT NULL)
         ORDER BY level OFFSET 1)
SELECT c.id, lv.level, CAST(CASE WHEN c.location_category = lv.level THEN 1 ELSE 0 END AS INTEGER) AS value
FROM clean c CROSS JOIN lv""")

ORDINAL_ENCODE_SQL = _over_clean("""
, ordered AS (SELECT *, row_number() OVER (ORDER BY ts NULLS LAST, id) AS pos, count(*) OVER () AS total
              FROM clean),
train AS (SELECT * FROM ordered WHERE pos <= floor(0.8 * total)),
lv AS (SELECT level, CAST(dense_rank() OVER (ORDER BY level) - 1 AS INTEGER) AS code
       FROM (SELECT DISTINCT coalesce(primary_type, 'nan') AS level FROM train))
SELECT c.id, c.primary_type, coalesce(lv.code, -1) AS code
FROM clean c LEFT JOIN lv ON coalesce(c.primary_type, 'nan') = lv.level""")
