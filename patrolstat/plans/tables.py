"""Table-level jobs over a folder of incident tables.

Each public function takes `(spark, tables_dir)`, reads the tables it needs
from that folder (`incident_raw.parquet`, `incident_refresh.parquet`,
`area_shape.parquet`) and returns a DataFrame. These are the entry points a
scheduler or notebook calls; the operators they compose live in
`patrolstat.operators`.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.calendar import holiday_expr
from patrolstat.functions.lookup import (
    code_mismatch_expr, location_category_expr, location_group_expr,
    severity_rank_expr, severity_tier_expr,
)
from patrolstat.functions.text import parse_timestamp
from patrolstat.operators import cleaning as C
from patrolstat.operators import quality as Q
from patrolstat.operators import spatial as S
from patrolstat.plans.clean import clean_incidents as _clean
from patrolstat.plans.clean import read_clean_table, run_clean_basic_job, run_clean_job
from patrolstat.session import scratch_path
from patrolstat.sources.boundaries import boundary_features as _features
from patrolstat.sources.incidents import load_typed, read_raw_parquet
from patrolstat.sources.incidents import typed_incidents as _typed


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def raw(spark: SparkSession, tables_dir: str, name: str = "incident_raw") -> DataFrame:
    """One raw table of the folder."""
    if name == "area_shape":
        return spark.read.parquet(table_path(tables_dir, name))
    return read_raw_parquet(spark, table_path(tables_dir, name))


def typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(raw(spark, tables_dir))


def features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(raw(spark, tables_dir, "area_shape"))


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(load_typed(spark, table_path(tables_dir, "incident_raw")), features(spark, tables_dir))


# ---- typing and cleaning ---------------------------------------------------

def typed_incidents(spark, tables_dir):
    """The raw export with the declared typed schema."""
    return typed(spark, tables_dir)


def clean_incidents(spark, tables_dir):
    """Store the analysis table by year, with a report of its NULLs, and return what was stored."""
    out = scratch_path(spark, "clean_incidents", uuid.uuid4().hex)
    run_clean_job(spark, table_path(tables_dir, "incident_raw"), table_path(tables_dir, "area_shape"),
                  f"{out}/table", f"{out}/null_report")
    return read_clean_table(spark, f"{out}/table")


def clean_incidents_basic(spark, tables_dir):
    """Store the lighter cleaning and its train and test parts as CSV, and return the stored table."""
    return run_clean_basic_job(spark, table_path(tables_dir, "incident_raw"),
                               scratch_path(spark, "clean_incidents_basic", uuid.uuid4().hex))


def drop_unlocated(spark, tables_dir):
    return C.drop_unlocated(typed(spark, tables_dir)).select(
        "id", "case_number", "latitude", "longitude", "location")


def dedup_first_case(spark, tables_dir):
    return C.dedup_first_case(load_typed(spark, table_path(tables_dir, "incident_raw"))).select(
        "case_number", "id", "ts", "primary_type", "updated_on")


def parse_timestamps(spark, tables_dir, on_error: str = "null"):
    df = raw(spark, tables_dir).select("id", F.col("date").alias("date_text"))
    df = df.withColumn("ts", parse_timestamp("date_text"))
    return C.parse_policy(df, "date_text", "ts", on_error)


def filter_city_box(spark, tables_dir, variant: str = "cleaner"):
    return C.filter_city_box(typed(spark, tables_dir), variant).select("id", "latitude", "longitude")


def impute_district(spark, tables_dir, rule: str = "div"):
    df = typed(spark, tables_dir)
    return df.select("id", "beat", "district", C.district_from_beat(rule=rule).alias("district_filled"))


def location_group(spark, tables_dir, preset: str = "library"):
    return typed(spark, tables_dir).select(
        "id", "location_description", location_group_expr("location_description", preset).alias("location_group"))


def location_category(spark, tables_dir):
    return typed(spark, tables_dir).select(
        "id", "location_description", location_category_expr().alias("location_category"))


def code_mismatch_flag(spark, tables_dir):
    return typed(spark, tables_dir).select("id", "iucr", "primary_type", code_mismatch_expr().alias("code_mismatch"))


def severity_scores(spark, tables_dir):
    return clean(spark, tables_dir).select(
        "id", "primary_type", "fbi_code", severity_tier_expr().alias("severity_tier"),
        severity_rank_expr().alias("severity_rank"))


def segment_flags(spark, tables_dir):
    return C.segment_flags(clean(spark, tables_dir)).select("id", "hour", "primary_type", "is_night", "is_violent")


def calendar_features(spark, tables_dir):
    return C.add_calendar(typed(spark, tables_dir)).select(
        "id", "ts", "year", "quarter", "month", "month_name", "day", "hour", "day_of_week",
        "day_name", "is_weekend", "season")


def holiday_flag(spark, tables_dir):
    return clean(spark, tables_dir).select("id", "ts", holiday_expr("ts").alias("is_holiday"))


# ---- quality ---------------------------------------------------------------

def null_summary(spark, tables_dir):
    return Q.null_summary(typed(spark, tables_dir))


def column_audit(spark, tables_dir):
    return Q.column_audit(typed(spark, tables_dir))


def nullity_correlation(spark, tables_dir):
    return Q.nullity_correlation(typed(spark, tables_dir))


# ---- boundaries and spatial ------------------------------------------------

def boundary_features(spark, tables_dir):
    return features(spark, tables_dir)


def boundary_centroids(spark, tables_dir):
    return S.boundary_centroids(features(spark, tables_dir))


def spatial_impute(spark, tables_dir):
    out = S.spatial_impute(typed(spark, tables_dir), features(spark, tables_dir))
    return out.select("id", "latitude", "longitude", "ward", "community_area", "beat")


def area_counts(spark, tables_dir, layer: str = "community"):
    return S.area_counts(clean(spark, tables_dir), features(spark, tables_dir), layer)


# ---- reference SQL ---------------------------------------------------------
# DuckDB statements over the raw tables (views named incident_raw and
# area_shape) that state what the typing and cleaning jobs return, including
# the point-in-polygon imputation. Tests compare the Spark results with them.

def _t(c: str) -> str:
    return f"NULLIF(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '')"


def _ts(c: str) -> str:
    t = _t(c)
    return (f"CAST(coalesce(try_strptime({t}, '%m/%d/%Y %I:%M:%S %p'), "
            f"try_strptime({t}, '%Y-%m-%dT%H:%M:%S'), try_strptime({t}, '%Y-%m-%d %H:%M:%S')) AS TIMESTAMP)")


def _int(c: str) -> str:
    t = _t(c)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.]0*)?') "
            f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END")


def _flag(c: str) -> str:
    t = _t(c)
    return f"CASE WHEN {t} IN ('true', 'True') THEN true WHEN {t} IN ('false', 'False') THEN false END"


def _category_sql(c: str) -> str:
    from patrolstat.presets import LOCATION_CATEGORY_RULES
    arms = " ".join(f"WHEN regexp_matches(lower({c}), '{p}') THEN '{label}'"
                    for p, label in LOCATION_CATEGORY_RULES)
    return f"CASE WHEN {c} IS NULL THEN 'UNKNOWN' {arms} ELSE 'OTHER' END"


def _map_sql(key: str, mapping: dict, default) -> str:
    arms = " ".join(f"WHEN '{k}' THEN {v!r}" for k, v in mapping.items())
    return f"coalesce(CASE {key} {arms} END, {default!r})"


TYPED_CTE_SQL = f"""
typed AS (
  SELECT CAST(id AS BIGINT) AS id, {_t('case_number')} AS case_number, {_ts('date')} AS ts,
    {_t('block')} AS block, {_t('iucr')} AS iucr, {_t('primary_type')} AS primary_type,
    {_t('description')} AS description, {_t('location_description')} AS location_description,
    {_flag('arrest')} AS arrest, {_flag('domestic')} AS domestic,
    {_int('beat')} AS beat, {_int('district')} AS district, {_int('ward')} AS ward,
    {_int('community_area')} AS community_area, {_t('fbi_code')} AS fbi_code,
    {_int('x_coordinate')} AS x_coordinate, {_int('y_coordinate')} AS y_coordinate,
    {_int('year')} AS year, {_ts('updated_on')} AS updated_on,
    CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
    CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
    {_t('location')} AS location
  FROM incident_raw
)"""

def _contains_duck(polys: str, x: str, y: str) -> str:
    """DuckDB boolean: point strictly inside a multipolygon (odd crossings over
    all rings, points on an edge excluded)."""
    ax, ay = "r[i][1]", "r[i][2]"
    bx, by = "r[(i % len(r)) + 1][1]", "r[(i % len(r)) + 1][2]"
    cross = (f"CASE WHEN ({ay} > {y}) <> ({by} > {y}) THEN CASE WHEN {x} < ({bx} - {ax}) * ({y} - {ay}) "
             f"/ ({by} - {ay}) + {ax} THEN 1 ELSE 0 END ELSE 0 END")
    edge = (f"CASE WHEN ({bx} - {ax}) * ({y} - {ay}) - ({by} - {ay}) * ({x} - {ax}) = 0 "
            f"AND {x} BETWEEN least({ax}, {bx}) AND greatest({ax}, {bx}) "
            f"AND {y} BETWEEN least({ay}, {by}) AND greatest({ay}, {by}) THEN 1 ELSE 0 END")

    def total(term):
        return (f"coalesce(list_sum([coalesce(list_sum([CASE WHEN len(r) < 2 THEN 0 ELSE "
                f"coalesce(list_sum([{term} FOR i IN range(1, len(r) + 1)]), 0) END FOR r IN p]), 0) "
                f"FOR p IN {polys}]), 0)")
    return f"({total(cross)} % 2 = 1 AND {total(edge)} = 0)"


BOUNDARY_CTE_SQL = f"""
shapes AS (
  SELECT shape_id, layer, {_int('area_key')} AS area_id, name,
    CASE json_extract_string(geometry, '$.type')
      WHEN 'Polygon' THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
      WHEN 'MultiPolygon' THEN CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS raw_polys
  FROM area_shape
), parts AS (
  SELECT * EXCLUDE (raw_polys),
    [q FOR q IN [[r FOR r IN p IF len(r) > 0] FOR p IN raw_polys] IF len(q) > 0] AS polygons
  FROM shapes
), feat AS (
  SELECT shape_id, layer, area_id, name,
    CAST(row_number() OVER (PARTITION BY layer ORDER BY shape_id) - 1 AS INTEGER) AS feature_pos, polygons
  FROM parts WHERE area_id IS NOT NULL AND area_id <> 0 AND polygons IS NOT NULL AND len(polygons) > 0
)"""


def _impute_cte(source: str, out: str) -> str:
    """CTE `out`: rows of `source` with NULL ward, community area and beat
    filled from the feature (lowest feature_pos) that contains the point."""
    contains = _contains_duck("f.polygons", "n.longitude", "n.latitude")
    return f""",
need_{out} AS (
  SELECT id, latitude, longitude FROM {source}
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    AND (ward IS NULL OR community_area IS NULL OR beat IS NULL)
), hits_{out} AS (
  SELECT n.id, f.layer, arg_min(f.area_id, f.feature_pos) AS area_id
  FROM need_{out} n JOIN feat f ON f.layer IN ('ward', 'community', 'beat') AND {contains}
  GROUP BY n.id, f.layer
), {out} AS (
  SELECT s.* REPLACE (
    CAST(coalesce(s.ward, (SELECT h.area_id FROM hits_{out} h WHERE h.id = s.id AND h.layer = 'ward')) AS INTEGER) AS ward,
    CAST(coalesce(s.community_area, (SELECT h.area_id FROM hits_{out} h
                                     WHERE h.id = s.id AND h.layer = 'community')) AS INTEGER) AS community_area,
    CAST(coalesce(s.beat, (SELECT h.area_id FROM hits_{out} h WHERE h.id = s.id AND h.layer = 'beat')) AS INTEGER) AS beat)
  FROM {source} s
)"""


CLEAN_CTE_SQL = TYPED_CTE_SQL + "," + BOUNDARY_CTE_SQL + f""",
per_id AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC NULLS LAST) = 1
), per_case AS (
  SELECT * FROM per_id
  QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY id, updated_on DESC NULLS LAST) = 1
), boxed AS (
  SELECT * FROM per_case
  WHERE NOT ((latitude IS NOT NULL AND (latitude = 0 OR latitude NOT BETWEEN 41.60 AND 42.05))
          OR (longitude IS NOT NULL AND (longitude = 0 OR longitude NOT BETWEEN -87.95 AND -87.50)))
){_impute_cte('boxed', 'located')}, clean AS (
  SELECT * REPLACE (year(ts) AS year, coalesce(district, beat // 100) AS district),
    {_category_sql('location_description')} AS location_category,
    coalesce(starts_with(iucr, '9') AND upper(primary_type) = 'HOMICIDE', false) AS code_mismatch,
    quarter(ts) AS quarter, month(ts) AS month, monthname(ts) AS month_name, day(ts) AS day,
    hour(ts) AS hour, isodow(ts) - 1 AS day_of_week, dayname(ts) AS day_name,
    isodow(ts) >= 6 AS is_weekend,
    CASE WHEN month(ts) IN (12, 1, 2) THEN 'Winter' WHEN month(ts) IN (3, 4, 5) THEN 'Spring'
         WHEN month(ts) IN (6, 7, 8) THEN 'Summer' WHEN month(ts) IN (9, 10, 11) THEN 'Fall' END AS season
  FROM located
)"""


def _over_typed(body: str) -> str:
    return f"WITH {TYPED_CTE_SQL}\n{body}"


def _over_clean(body: str) -> str:
    return f"WITH {CLEAN_CTE_SQL}\n{body}"


TYPED_INCIDENTS_SQL = _over_typed("SELECT * FROM typed")

DROP_UNLOCATED_SQL = _over_typed(
    "SELECT id, case_number, latitude, longitude, location FROM typed "
    "WHERE location IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")

DEDUP_FIRST_CASE_SQL = _over_typed(
    "SELECT case_number, id, ts, primary_type, updated_on FROM typed "
    "QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY id, updated_on DESC NULLS LAST) = 1")

PARSE_TIMESTAMPS_SQL = f"SELECT id, date AS date_text, {_ts('date')} AS ts FROM incident_raw"

FILTER_CITY_BOX_SQL = _over_typed(
    "SELECT id, latitude, longitude FROM typed "
    "WHERE NOT ((latitude IS NOT NULL AND (latitude = 0 OR latitude NOT BETWEEN 41.60 AND 42.05)) "
    "OR (longitude IS NOT NULL AND (longitude = 0 OR longitude NOT BETWEEN -87.95 AND -87.50)))")

IMPUTE_DISTRICT_SQL = _over_typed(
    "SELECT id, beat, district, coalesce(district, beat // 100) AS district_filled FROM typed")


def _location_group_library_sql() -> str:
    from patrolstat.presets import LOCATION_GROUP_LIBRARY
    key = f"upper({_t('location_description')})"
    return _over_typed(f"SELECT id, location_description, "
                       f"{_map_sql(key.replace(_t('location_description'), 'location_description'), LOCATION_GROUP_LIBRARY, 'Other')} "
                       f"AS location_group FROM typed")


LOCATION_GROUP_SQL = _location_group_library_sql()

LOCATION_CATEGORY_SQL = _over_typed(
    f"SELECT id, location_description, {_category_sql('location_description')} AS location_category FROM typed")

CODE_MISMATCH_FLAG_SQL = _over_typed(
    "SELECT id, iucr, primary_type, "
    "coalesce(starts_with(iucr, '9') AND upper(primary_type) = 'HOMICIDE', false) AS code_mismatch FROM typed")

CALENDAR_FEATURES_SQL = _over_clean(
    "SELECT t.id, t.ts, year(t.ts) AS year, quarter(t.ts) AS quarter, month(t.ts) AS month, "
    "monthname(t.ts) AS month_name, day(t.ts) AS day, hour(t.ts) AS hour, isodow(t.ts) - 1 AS day_of_week, "
    "dayname(t.ts) AS day_name, isodow(t.ts) >= 6 AS is_weekend, "
    "CASE WHEN month(t.ts) IN (12, 1, 2) THEN 'Winter' WHEN month(t.ts) IN (3, 4, 5) THEN 'Spring' "
    "WHEN month(t.ts) IN (6, 7, 8) THEN 'Summer' WHEN month(t.ts) IN (9, 10, 11) THEN 'Fall' END AS season "
    "FROM typed t")


def _severity_sql() -> tuple[str, str]:
    from patrolstat import presets as P
    return (_map_sql("primary_type", P.SEVERITY_TIER, P.SEVERITY_TIER_DEFAULT),
            _map_sql("fbi_code", P.SEVERITY_RANK, P.SEVERITY_RANK_DEFAULT))


SEVERITY_TIER_SQL, SEVERITY_RANK_SQL = _severity_sql()

SEVERITY_SCORES_SQL = _over_clean(
    f"SELECT id, primary_type, fbi_code, CAST({SEVERITY_TIER_SQL} AS INTEGER) AS severity_tier, "
    f"CAST({SEVERITY_RANK_SQL} AS INTEGER) AS severity_rank FROM clean")

SEGMENT_FLAGS_SQL = _over_clean(
    "SELECT id, hour, primary_type, coalesce(hour IN (22, 23, 0, 1, 2, 3), false) AS is_night, "
    "coalesce(primary_type IN ('ASSAULT', 'BATTERY', 'ROBBERY', 'HOMICIDE', 'CRIM SEXUAL ASSAULT'), false) "
    "AS is_violent FROM clean")


def _null_summary_sql() -> str:
    from patrolstat.sources.incidents import TYPED_COLUMNS
    arms = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null FROM typed"
        for c in TYPED_COLUMNS)
    return _over_typed(
        f"SELECT column_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_null AS BIGINT) AS n_null, "
        f"100.0 * n_null / n_rows AS pct_null, "
        f"CASE WHEN 100.0 * n_null / n_rows > 20 THEN 'bad' WHEN 100.0 * n_null / n_rows > 5 THEN 'warn' "
        f"ELSE 'good' END AS grade FROM ({arms})")


NULL_SUMMARY_SQL = _null_summary_sql()


CLEAN_INCIDENTS_SQL = _over_clean(
    "SELECT id, case_number, ts, block, iucr, primary_type, description, location_description, arrest, "
    "domestic, beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate, year, updated_on, "
    "latitude, longitude, location, location_category, code_mismatch, quarter, month, month_name, day, hour, "
    "day_of_week, day_name, is_weekend, season FROM clean")

SPATIAL_IMPUTE_SQL = ("WITH " + TYPED_CTE_SQL + "," + BOUNDARY_CTE_SQL + _impute_cte("typed", "filled")
                      + "\nSELECT id, latitude, longitude, ward, community_area, beat FROM filled")

BOUNDARY_FEATURES_SQL = "WITH " + BOUNDARY_CTE_SQL + "\nSELECT * FROM feat"

AREA_COUNTS_SQL = _over_clean("""
SELECT f.layer, f.shape_id, f.area_id, f.name, c.n FROM feat f
LEFT JOIN (SELECT community_area AS area_id, count(*) AS n FROM clean
           WHERE community_area IS NOT NULL GROUP BY 1) c ON c.area_id = f.area_id
WHERE f.layer = 'community'""")


def _nullity_correlation_sql() -> str:
    from itertools import combinations

    from patrolstat.sources.incidents import TYPED_COLUMNS
    cols = sorted(TYPED_COLUMNS)
    ind = ", ".join(f"CAST({c} IS NULL AS DOUBLE) AS {c}" for c in cols)
    arms = " UNION ALL ".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, sum({a}) AS sa, sum({b}) AS sb, count(*) AS n, "
        f"corr({b}, {a}) AS r FROM i" for a, b in combinations(cols, 2))
    return _over_typed(f", i AS (SELECT {ind} FROM typed)\nSELECT col_a, col_b, r FROM ({arms}) "
                       f"WHERE sa > 0 AND sa < n AND sb > 0 AND sb < n")


NULLITY_CORRELATION_SQL = _nullity_correlation_sql()
