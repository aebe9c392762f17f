"""The report over all prediction tasks, and the choice of the model for incident types."""

import glob
import os

import numpy as np
import pytest

from patrolstat.operators import models as M


def made_up_types(spark, n=600):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(n):
        label = int(rng.choice(3, p=[0.7, 0.2, 0.1]))
        rows.append((i, [float(label + rng.normal(0, 0.3)), float(rng.normal()), float(i % 3)], float(label), i % 3))
    return spark.createDataFrame(rows, "id long, features array<double>, label double, fold int")


def test_boosters_choose_among_classes(spark):
    fm = M.to_vectors(made_up_types(spark))
    for preset in ("type_boosting", "season_tree"):
        scored = M.TypeModel(fm.where("fold > 0"), 4, preset).score(fm.where("fold = 0")).collect()
        assert np.mean([r.label == r.prediction for r in scored]) > 0.85
        assert all(len(r.scores) == 4 and r.scores[3] == 0 for r in scored)
