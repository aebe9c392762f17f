"""Versions of incidents and changes of monthly figures, against values worked out by hand."""

from __future__ import annotations

import datetime as dt

from patrolstat.operators import history
from patrolstat.plans import history as jobs


def test_versions(spark):
    day = [None, *(dt.datetime(2024, 1, n) for n in range(1, 6))]
    rows = [(1, day[1], 1, "THEFT", False), (1, day[2], 1, "THEFT", True), (1, day[2], 0, "THEFT", False), (1, day[3], 0, "THEFT", None),
            (1, day[5], 0, "THEFT", False), (1, day[4], 0, "THEFT", None), (1, day[4], 0, "THEFT", None), (2, None, 1, "ARSON", True)]
    df = spark.createDataFrame(rows, "id long, updated_on timestamp_ntz, precedence int, primary_type string, arrest boolean") \
        .selectExpr("*", "'0110' as iucr", "cast(null as string) as location_description", "false as domestic")
    got = {(r["id"], r["version"]): (r["valid_from"], r["valid_to"], r["is_current"], r["arrest"]) for r in history.versions(df).collect()}
    assert got == {(1, 1): (day[1], day[3], False, False), (1, 2): (day[3], day[5], False, None), (1, 3): (day[5], None, True, False),
                   (2, 1): (None, None, True, True)}


def test_monthly_changes(spark):
    may, june = dt.datetime(2024, 5, 3), dt.datetime(2024, 6, 9)
    schema = "id long, ts timestamp_ntz, arrest boolean"
    before = spark.createDataFrame([(1, may, True), (2, may, None), (3, may, False), (4, None, True)], schema)
    after = spark.createDataFrame([(1, may, True), (2, june, True), (5, june, None), (4, None, False)], schema)
    got = {r["month"].month: tuple(r)[1:] for r in history.monthly_changes(before, after).collect()}
    assert got == {5: (3, 1, 1, 1, 0, 1, 0, 3.0), 6: (0, 2, 0, 1, 1, 0, 1, 0.0)}


def test_versions_of_all_deliveries(spark, sf0001):
    found = jobs.incident_versions(spark, sf0001).cache()
    ids = jobs.raw(spark, sf0001).select("id").union(jobs.raw(spark, sf0001, "incident_refresh").select("id")).distinct().count()
    assert found.where("is_current").count() == found.select("id").distinct().count() == ids
    assert found.where("valid_to <= valid_from").isEmpty()


def test_refresh_impact(spark, sf0001):
    total = jobs.refresh_impact(spark, sf0001).selectExpr("sum(n_before)", "sum(n_after)", "sum(n_late)").first()
    assert 0 < total[0] < total[1] and total[2] > 0
