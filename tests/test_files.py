"""Daily exports with differing headers, boundary files, and ties between versions of an incident."""

import json
import os

import pytest

from patrolstat.operators.cleaning import dedup_first_case, latest_version_per_id
from patrolstat.plans import tables
from patrolstat.sources.boundaries import boundary_features, key_property, read_boundary_files
from patrolstat.sources.exports import landed, load_exports
from patrolstat.sources.incidents import load_typed


def write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)


# made-up exports
FIRST = ('ID,Case Number,Date,Primary Type,Arrest,Domestic,Beat,District,Year,Latitude,Longitude,Description,Colour\n'
         '7,AB1,01/02/2024 03:04:05 AM,THEFT,true,false,0111,001,2024,41.8,-87.6,"a, ""b""\nc",red\n'
         'x,AB2,13/45/2024,THEFT,perhaps,false,0111,001,2024,north,-87.6,,\n')
SECOND = ('long,lat,lon,year,district_num,BEAT_NUM,domestic,arrested,primarytype,date,case_number,id\n' +
          '1,41.9,-87.7,2024,2.0,0211,False,True,ASSAULT,2024-01-03T00:00:00,AB3,8\n' * 2)
BAD = "id,case_number,date,primary_type,arrest,domestic,beat,district,year,latitude\n9,AB4,,,,,,,,\n"


def test_exports_load_once_whatever_their_headers(spark, scratch_dir):
    files, store = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "store")
    write(files, "2024-01-04/day one.csv", FIRST)
    write(files, "2024-01-06.csv", BAD)
    log = {str(r.export_date): r for r in load_exports(spark, files, store).collect()}
    assert log["2024-01-04"].rows == 2 and log["2024-01-06"].missing == ["longitude"]
    write(files, "export_2024-01-05.csv", SECOND)
    # a load that was stopped before it reached the log doesn't count
    spark.range(3).write.parquet(os.path.join(store, "rows", "load=stopped"))
    assert [r.rows for r in load_exports(spark, files, store).where("rows is not null").collect()] == [2]
    assert load_exports(spark, files, store).where("rows is not null").count() == 0
    rows = {(r.id, r.case_number): r for r in landed(spark, store).collect()}
    assert landed(spark, store).count() == 4 and len(rows) == 3
    one, odd, last = rows[7, "AB1"], rows[None, "AB2"], rows[8, "AB3"]
    assert one.description == 'a, "b"\nc' and one.arrest is True and one.beat == 111 and str(one.ts) == "2024-01-02 03:04:05"
    assert odd.ts is None and odd.latitude is None and odd.arrest is None and odd.longitude == -87.6
    assert (last.latitude, last.longitude, last.district, last.arrest) == (41.9, -87.7, 2, True)
    assert str(last.export_date) == "2024-01-05"


def test_boundary_files_equal_the_table(spark, scratch_dir, sf0001):
    shapes = spark.read.parquet(os.path.join(sf0001, "area_shape.parquet"))
    names = {"district": "dist_num", "ward": "Ward", "community": "area_num_1", "beat": "Beat_ID"}
    for layer, key in names.items():
        rows = sorted((r for r in shapes.collect() if r.layer == layer), key=lambda r: r.shape_id)
        features = [{"properties": {"colour": None, key: r.area_key, "NAME": r.name}, "geometry": json.loads(r.geometry or "null"),
                     "type": "Feature", "id": r.shape_id} for r in rows]
        write(scratch_dir, f"{layer}.geojson", json.dumps({"type": "FeatureCollection", "features": features}, indent=1))
    got = boundary_features(read_boundary_files(spark, scratch_dir))
    want = boundary_features(shapes)
    assert got.columns == want.columns and got.count() == want.count() > 300
    assert got.exceptAll(want).count() == 0
    with pytest.raises(FileNotFoundError, match="ward"):
        read_boundary_files(spark, os.path.join(scratch_dir, "none"), ("ward",))


def test_key_property_by_name():
    assert key_property("community", ["shape_area", "AREA_NUM_1", "area_numbe"]) == "area_numbe"
    assert key_property("beat", ["colour", "Beat_ID"]) == "Beat_ID"
    with pytest.raises(ValueError, match="colour"):
        key_property("ward", ["colour"])


def test_the_first_of_tied_rows_stays_whole(spark, scratch_dir, sf0001):
    """Copies of one version that differ in a field, in an order that no hash of the rows follows."""
    row = spark.read.parquet(os.path.join(sf0001, "incident_raw.parquet")).where("case_number is not null").limit(1).toPandas()
    path = os.path.join(scratch_dir, "incident_raw.parquet")
    many = row.loc[row.index.repeat(60)].reset_index(drop=True)
    many["id"] = [k // 3 for k in range(60)]
    many["case_number"] = [f"C{k // 3}" for k in range(60)]
    many["block"] = [f"block {k % 3}" for k in range(60)]
    many.to_parquet(path)
    typed = load_typed(spark, path)
    for kept in (latest_version_per_id(typed), dedup_first_case(typed)):
        assert {r.block for r in kept.collect()} == {"block 0"} and kept.count() == 20


def test_narrow_queries_read_few_columns(spark, sf0001):
    plan = tables.clean(spark, sf0001).groupBy("year").count()._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "case_number" in line)
    assert "description" not in scan and "iucr" not in scan
