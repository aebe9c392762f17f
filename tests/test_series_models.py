"""Invariants of the series kernels, grouped jobs and models."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F


def test_arrest_model_beats_chance_and_reloads_identically(spark, sf0001):
    from patrolstat.operators import models as M
    from patrolstat.plans import models as PM

    model, fm, scored = PM.arrest_model(spark, sf0001, "forest_small")
    auc = PM.binary_metrics(scored).first()["auc"]
    assert auc > 0.6
    path = M.save(model, spark, "test_arrest")
    a = {r["id"]: (r["prediction"], r["probability"]) for r in M.score_binary(model, fm).collect()}
    b = {r["id"]: (r["prediction"], r["probability"]) for r in M.score_binary(M.load(path), fm).collect()}
    assert a == b


@pytest.mark.parametrize("preset", ["night_logistic", "hotspot_forest"])
def test_models_score_in_a_session_that_observed_rows(spark, preset):
    from pyspark.sql import Observation

    from patrolstat.operators import models as M

    rows = M.to_vectors(spark.range(200).selectExpr("id", "array(cast(id % 7 as double), cast(id % 2 as double)) as features",
                                                    "cast(id % 2 as double) as label"))
    seen = Observation()
    rows.observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 200
    model = M.fit(rows, M.classifier(preset, None))
    assert M.score_binary(model, rows).where("prediction = label").count() == 200


@pytest.mark.parametrize("name", ["ordinal_encode", "assign_folds"])
def test_the_export_is_cleaned_once(spark, sf0001, name):
    """Both read their rows several times, which must not repeat the cleaning."""
    from patrolstat.plans import models as PM

    assert not any("incident_raw" in path for path in getattr(PM, name)(spark, sf0001).inputFiles())


class Reached(Exception):
    """Ends a job at the step that a test looks at."""


def reached(monkeypatch, module, name):
    """Replaces a function by one that keeps its first argument and ends the job."""
    seen = []

    def stop(df, *args, **kwargs):
        seen.append(df)
        raise Reached
    monkeypatch.setattr(module, name, stop)
    return seen


def test_daily_counts_are_made_once_for_all_folds(spark, sf0001, monkeypatch):
    from patrolstat.plans import models as PM

    seen = reached(monkeypatch, PM.FE, "assign_folds")
    with pytest.raises(Reached):
        PM.cross_validate_regressor(spark, sf0001)
    assert not any("incident_raw" in path for path in seen[0].inputFiles())


def test_folds_are_trained_on_rows_that_are_spread_out(spark, sf0001, monkeypatch):
    """Each class has hundreds of rows; they must not lie in one partition per class."""
    from patrolstat.plans import models as PM

    seen = reached(monkeypatch, PM.M, "fit")
    monkeypatch.setattr(PM, "prepared", lambda *_: PM.M.materialise(PM.clean(spark, sf0001)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # which joins partitions as small as these
    try:
        with pytest.raises(Reached):
            PM.cross_validate_classifier(spark, sf0001)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert seen[0].select(F.spark_partition_id()).distinct().count() == 8
