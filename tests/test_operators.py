"""Operators against hand-computed values and brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from patrolstat.operators import cleaning as C
from patrolstat.operators import describe as D
from patrolstat.operators import features as FE
from patrolstat.operators import quality as Q
from patrolstat.operators import ranking as R
from patrolstat.operators import series as TS
from patrolstat.operators import spatial as S
from patrolstat.plans.clean import clean_incidents_basic
from patrolstat.sources.incidents import load_typed


def test_dedup_keeps_lowest_id_and_one_null_case(spark):
    rows = [(3, "A", None), (1, "A", None), (5, None, None), (4, None, None), (2, "B", None)]
    df = spark.createDataFrame(rows, "id long, case_number string, updated_on timestamp_ntz")
    got = {(r["case_number"], r["id"]) for r in C.dedup_first_case(df).collect()}
    assert got == {("A", 1), ("B", 2), (None, 4)}


def test_cleaner_box_keeps_missing_coordinates(spark):
    df = spark.createDataFrame([(1, 41.60, -87.95), (2, 0.0, 0.0), (3, None, -87.6), (4, 42.2, -87.6)],
                               "id long, latitude double, longitude double")
    assert sorted(r["id"] for r in C.filter_city_box(df, "cleaner").collect()) == [1, 3]
    assert sorted(r["id"] for r in C.filter_city_box(df, "map").collect()) == []


def test_impute_district_rules(spark):
    df = spark.createDataFrame([(111, None), (1234, None), (1234, 7)], "beat int, district int")
    assert [r[0] for r in df.select(C.district_from_beat()).collect()] == [1, 12, 7]
    assert [r[0] for r in df.select(C.district_from_beat(rule="prefix")).collect()] == [11, 12, 7]


def test_hotspot_threshold(spark):
    beats = [1] * 1 + [2] * 2 + [3] * 3 + [4] * 10
    df = spark.createDataFrame([(i, b) for i, b in enumerate(beats)] + [(99, None)], "id long, beat int")
    out = D.hotspot_label(df).collect()
    assert all(r["threshold"] == pytest.approx(5.8) for r in out)
    assert {r["beat"] for r in out if r["is_hotspot"] == 1} == {4}


def test_temporal_split_counts_and_matches_brute_force(spark, monkeypatch):
    base = dt.datetime(2020, 1, 1)
    rows = [(i, base + dt.timedelta(hours=i % 13, days=i % 5)) for i in range(7)]
    df = spark.createDataFrame(rows, "id long, ts timestamp_ntz")
    got = R.temporal_split(df, 0.8).collect()
    assert sum(r["split"] == "train" for r in got) == 5
    # many rows with repeated times and NULLs: force the bucket refinement path
    monkeypatch.setattr(R, "_EXACT_LIMIT", 5)
    rng = random.Random(1)
    rows = [(i, None if i % 17 == 0 else base + dt.timedelta(minutes=rng.randrange(300))) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, ts timestamp_ntz").repartition(7)
    got = {r["id"]: r["split"] for r in R.temporal_split(df, 0.63).collect()}
    order = sorted(rows, key=lambda r: (r[1] is None, r[1] or base, r[0]))
    want = {r[0]: ("train" if i < int(400 * 0.63) else "test") for i, r in enumerate(order)}
    assert got == want


def test_sample_rows_exact_and_partition_independent(spark):
    df = spark.range(1000).withColumnRenamed("id", "id")
    a = {r["id"] for r in R.sample_rows(df, 100, seed=3).collect()}
    b = {r["id"] for r in R.sample_rows(df.repartition(13), 100, seed=3).collect()}
    assert len(a) == 100 and a == b
    assert R.sample_rows(df, 5000).count() == 1000


def test_assign_folds_balanced_within_label(spark):
    rows = [(i, float(i % 3 == 0)) for i in range(503)]
    df = spark.createDataFrame(rows, "id long, label double")
    out = FE.assign_folds(df, 5, seed=9, rows_per_bucket=37)
    sizes = out.groupBy("label", "fold").count().collect()
    for lab in (0.0, 1.0):
        counts = [r["count"] for r in sizes if r["label"] == lab]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1
    again = {r["id"]: r["fold"] for r in FE.assign_folds(df.repartition(3), 5, seed=9, rows_per_bucket=37).collect()}
    assert again == {r["id"]: r["fold"] for r in out.collect()}


def test_rolling_and_moving_windows(spark):
    panel = spark.createDataFrame([(1, 2020, m, n) for m, n in zip((1, 2, 3), (1, 2, 4))],
                                  "district int, year int, month int, n long")
    r = TS.rolling_features(panel, windows=(3,)).orderBy("month").collect()
    assert [round(x["n_rollmean3"], 4) for x in r] == [1.0, 1.5, 2.3333]
    assert r[0]["n_rollstd3"] is None and round(r[1]["n_rollstd3"], 4) == 0.7071 and round(r[2]["n_rollstd3"], 4) == 1.5275
    ys = [10.0] * 11 + [50.0]
    periods = [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(12)]
    ser = spark.createDataFrame([(1, p, y) for p, y in zip(periods, ys)], "district int, period date, y double")
    an = TS.rolling_anomalies(ser, window=12).orderBy("period").collect()
    assert [x["anomaly"] for x in an] == [False] * 11 + [True]


def test_resample_gap_fill_and_smoothing(spark):
    df = spark.createDataFrame([(1, dt.datetime(2020, 1, 5)), (1, dt.datetime(2020, 3, 7))],
                               "district int, ts timestamp_ntz")
    out = TS.resample_counts(df).orderBy("period").collect()
    assert [(r["period"], r["y"]) for r in out] == [(dt.date(2020, 1, 1), 1.0), (dt.date(2020, 2, 1), 0.0),
                                                   (dt.date(2020, 3, 1), 1.0)]
    ser = spark.createDataFrame([(1, dt.date(2020, m, 1), y) for m, y in ((1, 10.0), (2, 20.0), (3, 30.0))],
                                "district int, period date, y double")
    sm = TS.exp_smoothing(ser, alphas=(0.5,)).orderBy("period").collect()
    assert [r["smoothed"] for r in sm] == [10.0, 15.0, 22.5]


def test_acf_matches_numpy(spark):
    import numpy as np
    ys = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.0]
    ser = spark.createDataFrame([(1, dt.date(2020 + i // 12, i % 12 + 1, 1), y) for i, y in enumerate(ys)],
                                "district int, period date, y double")
    got = {r["lag"]: r["acf"] for r in TS.acf(ser, max_lag=4).collect()}
    y = np.array(ys) - np.mean(ys)
    for k in range(5):
        assert got[k] == pytest.approx(float(y[:len(y) - k] @ y[k:] / (y @ y)))


def test_yoy_zero_base(spark):
    rows = [(2019, "A")] * 0 + [(2020, "A")] * 5 + [(2021, "A")] * 10 + [(2019, "B")] + [(2022, "A")]
    df = spark.createDataFrame(rows, "year int, primary_type string")
    got = {(r["year"], r["primary_type"]): r["pct"] for r in D.yoy_change(df).collect()}
    assert got[(2020, "A")] is None and got[(2021, "A")] == pytest.approx(100.0)


def test_centroid_of_closed_ring(spark):
    ring = [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]
    df = spark.createDataFrame([(1, "community", 5, [[ring]])],
                               "shape_id long, layer string, area_id int, polygons array<array<array<array<double>>>>")
    r = S.boundary_centroids(df).first()
    assert (r["center_lon"], r["center_lat"]) == (pytest.approx(0.4), pytest.approx(0.4))


def _inside(poly, x, y):
    """Brute-force even-odd test over all rings; points on an edge are outside."""
    crossings = 0
    for part in poly:
        for ring in part:
            n = len(ring)
            for i in range(n):
                (ax, ay), (bx, by) = ring[i], ring[(i + 1) % n]
                if (bx - ax) * (y - ay) - (by - ay) * (x - ax) == 0 and min(ax, bx) <= x <= max(ax, bx) \
                        and min(ay, by) <= y <= max(ay, by):
                    return False
                if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
                    crossings += 1
    return crossings % 2 == 1


def test_spatial_impute_matches_brute_force(spark):
    square_with_hole = [[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]],
                        [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]]
    triangle = [[[5.0, 0.0], [7.0, 0.0], [6.0, 2.0], [5.0, 0.0]]]
    two_parts = [[[[0.0, 5.0], [1.0, 5.0], [1.0, 6.0], [0.0, 6.0], [0.0, 5.0]]],
                 [[[2.0, 5.0], [3.0, 5.0], [3.0, 6.0], [2.0, 6.0], [2.0, 5.0]]]]
    overlap = [[[3.0, 3.0], [6.0, 3.0], [6.0, 6.0], [3.0, 6.0], [3.0, 3.0]]]
    feats = [(1, "ward", 10, "a", 0, [square_with_hole]), (2, "ward", 20, "b", 1, [triangle]),
             (3, "ward", 30, "c", 2, two_parts), (4, "ward", 40, "d", 3, [overlap])]
    fdf = spark.createDataFrame(feats, "shape_id long, layer string, area_id int, name string, feature_pos int, "
                                       "polygons array<array<array<array<double>>>>")
    rng = random.Random(5)
    pts = [(i, rng.uniform(-0.5, 7.5), rng.uniform(-0.5, 6.5)) for i in range(300)]
    pts += [(900, 1.5, 1.5), (901, 4.0, 2.0), (902, 0.0, 0.0), (903, 3.5, 3.5), (904, 6.0, 1.0), (905, None, 1.0)]
    df = spark.createDataFrame([(i, y, x, None) for i, x, y in pts],
                               "id long, latitude double, longitude double, ward int")
    got = {r["id"]: r["ward"] for r in S.spatial_impute(df, fdf, layers=("ward",), cell=0.7).collect()}
    for i, x, y in pts:
        want = None
        if x is not None:
            for _, _, area, _, _, poly in feats:
                if _inside(poly, x, y):
                    want = area
                    break
        assert got[i] == want, (i, x, y)
    assert got[903] == 10 and got[900] is None and got[901] is None


def test_top_types_per_season_window_is_per_season(spark):
    rows = [("Winter", "A")] * 3 + [("Winter", "B")] * 2 + [("Summer", "B")] * 4
    df = spark.createDataFrame(rows, "season string, primary_type string")
    out = {(r["season"], r["primary_type"]): r for r in D.top_types_per_season(df, k=1).collect()}
    assert set(out) == {("Winter", "A"), ("Summer", "B")}
    assert out[("Winter", "A")]["season_total"] == 5
    assert out[("Summer", "B")]["season_share"] == pytest.approx(100 * 4 / 9)


def test_grid_knn_equals_brute_force(spark):
    from patrolstat.operators.neighbours import knn
    rng = random.Random(4)
    pts = [(i, rng.gauss(0, 1), rng.gauss(0, 1), rng.uniform(-3, 3)) for i in range(150)]
    pts += [(500, 40.0, 40.0, 40.0), (501, 40.5, 40.0, 40.0)]  # far-away outliers need coarser rounds
    df = spark.createDataFrame(pts, "id long, a double, b double, c double")
    got = {}
    for r in knn(df, "id", ("a", "b", "c"), k=4, cell=0.3).collect():
        got.setdefault(r["id"], []).append((r["rank"], r["neighbour"]))
    for i, *p in pts:
        others = sorted(((sum((x - y) ** 2 for x, y in zip(p, q)) ** 0.5, j) for j, *q in pts if j != i))
        want = [j for _, j in others[:4]]
        assert [n for _, n in sorted(got[i])] == want, i


def rows_of(rows, label):
    return [{"features": f} for _, f, lab in rows if lab == label]


def _density_brute_force(pts, box, g, bandwidth, blur_sigma, gamma, truncate):
    import math

    import numpy as np

    lat_min, lat_max, lon_min, lon_max = box
    dx, dy = (lon_max - lon_min) / g, (lat_max - lat_min) / g
    lon = np.array([p[0] for p in pts]); lat = np.array([p[1] for p in pts])
    counts = np.zeros((g, g))
    for x, y in zip(lon, lat):
        i = min(max(math.floor((x - lon_min) / dx), 0), g - 1)
        j = min(max(math.floor((y - lat_min) / dy), 0), g - 1)
        counts[i, j] += 1
    cov = np.cov(lon, lat)
    f2 = bandwidth ** 2
    a, b, c = cov[0, 0] * f2 / dx ** 2, cov[0, 1] * f2 / (dx * dy), cov[1, 1] * f2 / dy ** 2
    det = a * c - b * b
    kde = np.zeros((g, g))
    for i in range(g):
        for j in range(g):
            for si in range(g):
                for sj in range(g):
                    if counts[si, sj]:
                        ox, oy = i - si, j - sj
                        m2 = (c * ox * ox - 2 * b * ox * oy + a * oy * oy) / det
                        if m2 <= truncate ** 2:
                            kde[i, j] += counts[si, sj] * math.exp(-0.5 * m2)
    r = math.ceil(truncate * blur_sigma)
    w = np.array([math.exp(-0.5 * (o / blur_sigma) ** 2) for o in range(-r, r + 1)])
    w /= w.sum()

    def reflect(k):
        return -k - 1 if k < 0 else 2 * g - k - 1 if k >= g else k

    def blur(m, axis):
        out = np.zeros_like(m)
        for i in range(g):
            for t, o in zip(w, range(-r, r + 1)):
                src = reflect(i + o)
                if axis == 0:
                    out[i, :] += t * m[src, :]
                else:
                    out[:, i] += t * m[:, src]
        return out

    smooth = blur(blur(kde, 0), 1)
    return (smooth / smooth.max()) ** gamma


def test_density_grid_matches_brute_force(spark):
    rng = random.Random(11)
    box = (41.0, 42.0, -88.0, -87.0)
    # a dense cluster, a spread of background points, a point on the box edge
    pts = ([(rng.gauss(-87.6, 0.05), rng.gauss(41.7, 0.04)) for _ in range(120)]
           + [(rng.uniform(-88.0, -87.0), rng.uniform(41.0, 42.0)) for _ in range(60)]
           + [(-87.0, 42.0)])
    df = spark.createDataFrame(pts, "longitude double, latitude double")
    g = 12
    got = {(r.ix, r.iy): r.density
           for r in S.density_grid(df, box=box, g=g, bandwidth=0.5, blur_sigma=1.0).collect()}
    want = _density_brute_force(pts, box, g, 0.5, 1.0, 0.45, 4.0)
    assert len(got) == g * g
    for (i, j), v in got.items():
        assert v == pytest.approx(want[i, j], rel=1e-9, abs=1e-12)


def test_dedup_ties_resolve_the_same_way_under_any_partitioning(spark):
    # made-up versions: id 1 has two rows with one export time that differ
    # only in a blanked case number; case C9 has two ids
    rows = [(1, "C1", "2020-01-01 00:00:00", "A"), (1, None, "2020-01-01 00:00:00", "A"),
            (1, "C1", "2019-01-01 00:00:00", "B"), (2, "C9", None, "X"), (2, "C9", None, "Y"),
            (3, "C9", "2021-01-01 00:00:00", "Z")]
    base = spark.createDataFrame(rows, "id long, case_number string, u string, t string").select(
        "id", "case_number", F.col("u").cast("timestamp_ntz").alias("updated_on"), "t")
    seen = set()
    for n in (1, 3, 7):
        df = base.repartition(n)
        per_id = C.latest_version_per_id(df)
        per_case = C.dedup_first_case(per_id)
        seen.add((tuple(sorted(map(tuple, per_id.collect()), key=str)),
                  tuple(sorted(map(tuple, per_case.collect()), key=str))))
    assert len(seen) == 1
    per_id, per_case = seen.pop()
    assert len(per_id) == 3 and {r[0] for r in per_id} == {1, 2, 3}
    assert [r[3] for r in per_id if r[0] == 1] == ["A"]
    assert len(per_case) == 2 and {r[0] for r in per_case if r[1] == "C9"} == {2}


@pytest.mark.parametrize("attach", [
    lambda df: FE.class_weights(df), lambda df: FE.ordinal_encode(df, "label", FE.ordinal_levels(df, "label"))])
def test_weights_and_codes_leave_the_rows_spread_out(spark, attach):
    """A model fitted on the result must not run in as many tasks as there are classes."""
    df = spark.range(0, 8000, 1, 8).withColumn("label", (F.col("id") % 2).cast("double")).checkpoint()
    large = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}  # plan as for large tables
    before = {name: spark.conf.get(name) for name in large}
    for name, value in large.items():
        spark.conf.set(name, value)
    try:
        assert attach(df).checkpoint().select(F.spark_partition_id()).distinct().count() == 8
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_column_audit_reads_the_table_once(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    spark.createDataFrame([(1, "b", None), (2, "a", None), (3, None, None)], "id int, kind string, empty string").write.parquet(path)
    audit = Q.column_audit(spark.read.parquet(path))
    assert audit._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
    assert {r["column_name"]: (r["missing"], r["n_distinct"], r["top_value"]) for r in audit.collect()} == \
        {"id": (0, 3, "1"), "kind": (1, 2, "a"), "empty": (3, 0, None)}


def test_basic_cleaning_is_done_before_the_split(spark, sf0001):
    """The search for the split reads its rows several times, which must not repeat the cleaning."""
    table = clean_incidents_basic(load_typed(spark, f"{sf0001}/incident_raw.parquet"))
    assert not any("incident_raw" in path for path in table.inputFiles())
