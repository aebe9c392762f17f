"""Column expressions on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from patrolstat.functions.calendar import calendar_columns, holiday_expr
from patrolstat.functions.lookup import (
    code_mismatch_expr, location_category_expr, location_group_expr, severity_rank_expr, severity_tier_expr,
)
from patrolstat.functions.text import clean_text, parse_flag, parse_timestamp, whole_number
from patrolstat.sources.incidents import load_typed


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_timestamp_formats_and_bad_text(spark):
    got = one_col(spark, ["01/05/2020 12:30:00 AM", "1/5/2020 1:30:00 PM", "2019-03-04T05:06:07",
                          "2019-03-04 05:06:07", "02/30/2020 01:00:00 PM", "02/28/2019 25:00:00 PM",
                          "N/A", "", None, " 12/31/2020 11:59:59 PM\t"], parse_timestamp)
    assert got == [dt.datetime(2020, 1, 5, 0, 30), dt.datetime(2020, 1, 5, 13, 30),
                   dt.datetime(2019, 3, 4, 5, 6, 7), dt.datetime(2019, 3, 4, 5, 6, 7),
                   None, None, None, None, None, dt.datetime(2020, 12, 31, 23, 59, 59)]


def test_parse_timestamp_ignores_session_zone_and_keeps_field_widths(spark):
    # Wall-clock times that fall in a daylight-saving gap or overlap of the
    # session zone keep their written value; over-wide fields are rejected.
    values = ["03/10/2019 02:30:00 AM", "11/03/2019 01:30:00 AM", "2019-03-10T02:30:00",
              "001/05/2019 01:02:03 PM", "01/05/2019 001:02:03 PM", "2019-01-005T13:02:03",
              "01/05/2019 00:10:00 AM", "01/05/2019 1:02:03PM", "2019-01-05T13:02"]
    expected = [dt.datetime(2019, 3, 10, 2, 30), dt.datetime(2019, 11, 3, 1, 30),
                dt.datetime(2019, 3, 10, 2, 30), None, None, None, None, None, None]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("America/Chicago", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert one_col(spark, values, parse_timestamp) == expected, tz
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_text_numbers_and_flags(spark):
    assert one_col(spark, ["35.0", "0111", "x", "35.5", "", None, " 7 "], whole_number) == [
        35, 111, None, None, None, None, 7]
    assert one_col(spark, ["true", "True", "TRUE", "false", "False", "Y", "", None], parse_flag) == [
        True, True, None, False, False, None, None, None]
    assert one_col(spark, ["\tSTREET", " apartment ", "   ", "Café"], clean_text) == [
        "STREET", "apartment", None, "Café"]


def test_location_lookups(spark):
    assert one_col(spark, [" apartment ", "STREET", None, "NOWHERE"], location_group_expr) == [
        "Residential", "Street / Alley", "Other", "Other"]
    assert one_col(spark, ["apartment", "APARTMENT"], lambda c: location_group_expr(c, "script")) == [
        "Other", "Residential"]
    assert one_col(spark, ["PARKING LOT", "WAREHOUSE", "CEMETERY", None, "CTA BUS"], location_category_expr) == [
        "PARK / OUTDOOR", "RESIDENCE", "OTHER", "UNKNOWN", "VEHICLE / TRANSIT"]


def test_code_mismatch_and_severity(spark):
    df = spark.createDataFrame([("9901", "homicide"), (None, "HOMICIDE"), ("0820", "HOMICIDE"), (" 9 ", " HOMICIDE ")],
                               "iucr string, primary_type string")
    assert [r[0] for r in df.select(code_mismatch_expr()).collect()] == [True, False, False, True]
    sev = spark.createDataFrame([("HOMICIDE", "01A"), ("UNKNOWN TYPE", "ZZ"), (None, None)],
                                "primary_type string, fbi_code string")
    assert [tuple(r) for r in sev.select(severity_tier_expr(), severity_rank_expr()).collect()] == [
        (5, 1), (2, 10), (2, 10)]


def test_calendar_and_holidays(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 13, 0),), (None,)], "ts timestamp_ntz")
    cal = calendar_columns("ts")
    r = df.select(*[v.alias(k) for k, v in cal.items()]).collect()
    assert (r[0]["day_of_week"], r[0]["day_name"], r[0]["season"], r[0]["is_weekend"], r[0]["month_name"]) == (
        0, "Monday", "Winter", False, "January")
    assert all(v is None for v in r[1].asDict().values())
    days = [dt.date(2021, 7, 4), dt.date(2021, 7, 5), dt.date(2021, 12, 31), dt.date(2020, 6, 19),
            dt.date(2021, 6, 18), dt.date(2024, 11, 28), dt.date(2024, 5, 27), dt.date(2024, 5, 20)]
    got = one_col(spark, days, holiday_expr, "date")
    assert got == [True, True, True, False, True, True, True, False]


def test_typing_all_columns_is_one_method_that_the_jvm_compiles(spark, sf0001, capsys):
    """The JVM never compiles methods of more than 8,000 bytes, which doubles the time of every job on the export."""
    load_typed(spark, f"{sf0001}/incident_raw.parquet").explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
