"""Rules of the cleaning plan and the map grids that hold for odd input."""

import re

from patrolstat.operators.spatial import density_grid, hexbin_counts
from patrolstat.plans import tables
from patrolstat.plans.clean import clean_incidents
from patrolstat.sources.incidents import TYPED_COLUMNS, typed_incidents


def test_cleaning_its_own_output_changes_nothing(spark, sf0001):
    typed = tables.typed(spark, sf0001)
    feats = tables.features(spark, sf0001)
    # made up for the test: a located row with neither beat nor district
    typed = typed.selectExpr(*(f"if(id % 50 = 0, null, {c}) as {c}" if c in ("beat", "district") else c for c in TYPED_COLUMNS))
    once = clean_incidents(typed, feats).persist()
    again = clean_incidents(once.select(*TYPED_COLUMNS), feats)
    assert once.count() > 1000 and once.where("beat is not null and district is null").count() == 0
    assert once.exceptAll(again).count() == again.exceptAll(once).count() == 0


def test_counting_by_year_shuffles_few_columns(spark, sf0001):
    plan = tables.clean(spark, sf0001).groupBy("year").count()._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    shuffled = [m.split(",") for m in re.findall(r"Exchange\n(?:Input|Output) \[\d+\]: \[(.*)\]", plan)]
    assert shuffled and all(len(columns) <= 10 for columns in shuffled)


def test_unreadable_coordinates_are_null(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/incident_raw.parquet").limit(3).selectExpr("* except (latitude)", "'north' as latitude")
    assert [r.latitude for r in typed_incidents(raw).collect()] == [None] * 3


def test_grids_of_single_and_collinear_points(spark):
    same = spark.createDataFrame([(-87.7, 41.8)] * 4, "longitude double, latitude double")
    assert [r.n for r in hexbin_counts(same).collect()] == [4]
    line = spark.createDataFrame([(-87.7, 41.7 + i / 100) for i in range(5)], "longitude double, latitude double")
    assert sum(r.n for r in hexbin_counts(line).collect()) == 5
    for points in (same, same.limit(1), line):
        assert density_grid(points, g=40).agg({"density": "max"}).first()[0] == 1.0
    assert density_grid(same.limit(0), g=40).agg({"density": "max"}).first()[0] == 0.0
