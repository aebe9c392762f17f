"""Audits, map tables, bands and model inputs against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from patrolstat.operators import describe, features, quality, spatial


def test_column_audit(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "a"), (5, "b")], "id long, t string")
    got = {r["column_name"]: tuple(r)[1:] for r in quality.column_audit(df).collect()}
    assert got == {"id": ("bigint", 0, 0.0, 5, "1"), "t": ("string", 1, 20.0, 2, "a")}


def test_area_profile(spark):
    square = [[[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0]]]]
    areas = spark.createDataFrame([(n, "community", area, f"area {area}", square) for n, area in enumerate((5, 7, 9))],
                                  "shape_id long, layer string, area_id int, name string, polygons array<array<array<array<double>>>>")
    incidents = spark.createDataFrame(
        [(5, "THEFT", True), (5, "THEFT", False), (5, "ARSON", None), (7, "THEFT", True), (7, "ARSON", True), (None, "ARSON", True)],
        "community_area int, primary_type string, arrest boolean")
    got = {r["area_id"]: r for r in spatial.area_profile(incidents, areas).collect()}
    columns = ("n", "arrest_rate", "top_type", "rank", "band", "center_lon", "center_lat")
    assert {a: tuple(r[c] for c in columns) for a, r in got.items()} == {
        5: (3, 0.5, "THEFT", 1, "1-10", 2.0, 2.0), 7: (2, 1.0, "ARSON", 2, "1-10", 2.0, 2.0), 9: (0, None, None, None, None, 2.0, 2.0)}


def test_hexbins(spark):
    def bins(points):
        df = spark.createDataFrame(points, "longitude double, latitude double")
        return {(r["cx"], r["cy"]): r["n"] for r in spatial.hexbin_counts(df, nx=2).collect()}

    assert bins([(0.0, 0.0), (2.0, 1.0), (0.5, 0.5), (0.6, 0.5)]) == {(0.0, 0.0): 1, (2.0, 1.0): 1, (0.5, 0.5): 2}
    assert bins([(3.0, 4.0)] * 2) == {(3.0, 4.0): 2}


def test_stacked_bands(spark):
    january, february = dt.datetime(2020, 1, 9), dt.datetime(2020, 2, 3)
    df = spark.createDataFrame([(january, "A"), (january, "A"), (january, "B"), (february, "B"), (None, "B")],
                               "ts timestamp_ntz, primary_type string")
    got = {(r["month_start"].month, r["primary_type"]): (r["n"], r["lower"], r["upper"]) for r in describe.stacked_bands(df).collect()}
    assert got == {(1, "A"): (2, -1.5, 0.5), (1, "B"): (1, 0.5, 1.5), (2, "A"): (0, -0.5, -0.5), (2, "B"): (1, -0.5, 0.5)}


def test_feature_matrix(spark):
    df = spark.createDataFrame([(1, True, 5, "B"), (2, False, None, "A"), (3, None, 7, "A"), (4, False, 9, None)],
                               "id long, arrest boolean, hour int, primary_type string")

    def matrix(mode):
        rows = features.feature_matrix(df, numeric=("hour",), categorical=("primary_type",), mode=mode).collect()
        return {r["id"]: (r["features"], r["label"]) for r in rows}

    whole = {1: ([5.0, 1.0], 1.0), 4: ([9.0, 2.0], 0.0)}
    assert matrix("drop") == whole
    assert matrix("fill") == whole | {2: ([0.0, 0.0], 0.0)}


@pytest.mark.parametrize("mode, positive, negative", [("balanced", 2.0, 2 / 3), ("ratio", 3.0, 1.0)])
def test_class_weights(spark, mode, positive, negative):
    df = spark.createDataFrame([(1.0,), (0.0,), (0.0,), (0.0,)], "label double")
    got = {r["label"]: r["weight"] for r in features.class_weights(df, mode=mode).collect()}
    assert got == {1.0: pytest.approx(positive), 0.0: pytest.approx(negative)}
