"""Descriptive tables as `(spark, tables_dir)` jobs over the analysis table."""

from __future__ import annotations

from pyspark.sql import functions as F

from patrolstat.operators import describe as D
from patrolstat.operators import ranking as R
from patrolstat.operators.describe import CORRELATION_COLUMNS
from patrolstat.plans.tables import SEVERITY_TIER_SQL, _over_clean, clean
from patrolstat.session import stored


def annual_counts(spark, tables_dir, drop_last: bool = False):
    return D.annual_counts(clean(spark, tables_dir), drop_last)


def monthly_seasonality(spark, tables_dir):
    return D.monthly_seasonality(clean(spark, tables_dir))


def weekday_counts(spark, tables_dir):
    return D.weekday_counts(clean(spark, tables_dir))


def hourly_counts(spark, tables_dir):
    return D.hourly_counts(clean(spark, tables_dir))


def arrest_rate_by_type(spark, tables_dir, k: int = 20):
    """Which incident types most often end in an arrest."""
    return D.arrest_rate_by_type(clean(spark, tables_dir), k)


def arrest_split_by_type(spark, tables_dir, k: int = 12):
    return D.arrest_split_by_type(clean(spark, tables_dir), k)


def domestic_by_year(spark, tables_dir, drop_last: bool = False):
    return D.domestic_by_year(clean(spark, tables_dir), drop_last)


def hour_weekday_matrix(spark, tables_dir):
    return D.hour_weekday_matrix(clean(spark, tables_dir))


def year_month_matrix(spark, tables_dir):
    return D.year_month_matrix(clean(spark, tables_dir))


def district_profile(spark, tables_dir):
    return D.district_profile(clean(spark, tables_dir))


def district_month_panel(spark, tables_dir):
    return D.district_month_panel(clean(spark, tables_dir))


def daily_counts(spark, tables_dir):
    return D.daily_counts(clean(spark, tables_dir))


def weekend_vs_weekday(spark, tables_dir):
    return D.weekend_vs_weekday(D.daily_counts(clean(spark, tables_dir)))


def severity_distribution(spark, tables_dir, k: int = 6):
    return D.severity_distribution(clean(spark, tables_dir), k)


def season_daily_distribution(spark, tables_dir):
    return D.season_daily_distribution(D.daily_counts(clean(spark, tables_dir)))


def correlation_matrix(spark, tables_dir, pairwise: bool = False):
    return D.correlation_matrix(clean(spark, tables_dir), pairwise=pairwise)


def type_colocation(spark, tables_dir, k: int = 8):
    return D.type_colocation(clean(spark, tables_dir), k)


def severity_hour_trend(spark, tables_dir):
    return D.severity_hour_trend(clean(spark, tables_dir))


def arrest_rate_change(spark, tables_dir, early_max: int = 2015, late_min: int = 2020):
    return D.arrest_rate_change(clean(spark, tables_dir), early_max, late_min)


def type_share_change(spark, tables_dir, top_n: int = 10):
    return D.type_share_change(clean(spark, tables_dir), top_n)


def top_types_per_season(spark, tables_dir):
    return D.top_types_per_season(clean(spark, tables_dir))


def extreme_groups(spark, tables_dir):
    return D.extreme_groups(clean(spark, tables_dir))


def yoy_change(spark, tables_dir):
    return D.yoy_change(clean(spark, tables_dir))


def stacked_bands(spark, tables_dir):
    return D.stacked_bands(clean(spark, tables_dir))


def attach_type_arrest_rate(spark, tables_dir):
    return D.attach_type_arrest_rate(clean(spark, tables_dir)).select("id", "primary_type", "type_arrest_rate")


def hotspot_label(spark, tables_dir, q: float = 0.80):
    return D.hotspot_label(clean(spark, tables_dir), q).select(
        "id", "beat", F.col("beat_count").cast("bigint"), "threshold", "is_hotspot")


def minmax_profile(spark, tables_dir):
    return D.minmax_profile(clean(spark, tables_dir))


def standard_scale(spark, tables_dir):
    return D.standard_scale(clean(spark, tables_dir))


def cyclical_features(spark, tables_dir):
    return D.cyclical_features(clean(spark, tables_dir))


def keep_top_categories(spark, tables_dir, column: str = "primary_type", k: int = 10):
    return R.keep_top_categories(clean(spark, tables_dir), column, k).select("id", column)


def top_values(spark, tables_dir, column: str = "primary_type", k: int | None = None):
    return R.top_values(clean(spark, tables_dir), column, k)


def temporal_split(spark, tables_dir, frac: float = 0.8):
    """Which incidents are the earliest `frac` of all; the cleaned times are stored once, as the search reads them several times."""
    return R.temporal_split(stored(clean(spark, tables_dir).select("id", "ts")), frac)


def sample_rows(spark, tables_dir, n: int = 1000, seed: int = 42):
    return R.sample_rows(clean(spark, tables_dir), n, seed).select("id")


# ---- reference SQL ---------------------------------------------------------
# DuckDB statements over the raw tables stating what each descriptive job
# returns; tests compare them with the Spark results.


ANNUAL_COUNTS_SQL = _over_clean(
    "SELECT CAST(year AS INTEGER) AS year, count(*) AS n FROM clean WHERE year IS NOT NULL GROUP BY year")

MONTHLY_SEASONALITY_SQL = _over_clean(
    "SELECT CAST(month AS INTEGER) AS month, count(*) AS n, "
    "count(*) / (SELECT count(DISTINCT year) FROM clean WHERE year IS NOT NULL) AS avg_count "
    "FROM clean WHERE month IS NOT NULL GROUP BY month")

WEEKDAY_COUNTS_SQL = _over_clean(
    "SELECT CAST(d.i AS INTEGER) AS day_of_week, "
    "['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][d.i + 1] AS day_name, "
    "coalesce(c.n, 0) AS n FROM range(7) d(i) "
    "LEFT JOIN (SELECT day_of_week, count(*) AS n FROM clean WHERE day_of_week IS NOT NULL "
    "GROUP BY 1) c ON c.day_of_week = d.i")

HOURLY_COUNTS_SQL = _over_clean(
    "SELECT CAST(hour AS INTEGER) AS hour, count(*) AS n FROM clean WHERE hour IS NOT NULL GROUP BY hour")

ARREST_RATE_BY_TYPE_SQL = _over_clean("""
SELECT primary_type, n, arrests, round(100.0 * arrests / n, 1) AS rate_pct,
       round(100.0 * sum(arrests) OVER () / sum(n) OVER (), 1) AS overall_pct
FROM (SELECT primary_type, count(*) AS n, count(*) FILTER (WHERE arrest) AS arrests
      FROM clean WHERE primary_type IS NOT NULL AND arrest IS NOT NULL GROUP BY primary_type)
ORDER BY arrests / n DESC, primary_type LIMIT 20""")

ARREST_SPLIT_BY_TYPE_SQL = _over_clean("""
SELECT primary_type, arrested, not_arrested FROM (
  SELECT primary_type, count(*) AS n, count(*) FILTER (WHERE arrest) AS arrested,
         count(*) FILTER (WHERE NOT arrest) AS not_arrested
  FROM clean WHERE primary_type IS NOT NULL GROUP BY primary_type)
ORDER BY n DESC, primary_type LIMIT 12""")

DOMESTIC_BY_YEAR_SQL = _over_clean("""
SELECT CAST(year AS INTEGER) AS year, count(*) FILTER (WHERE domestic) AS domestic_n,
       count(*) FILTER (WHERE NOT domestic) AS other_n,
       100.0 * count(*) FILTER (WHERE domestic) / count(*) AS domestic_pct
FROM clean WHERE year IS NOT NULL AND domestic IS NOT NULL GROUP BY year""")

HOUR_WEEKDAY_MATRIX_SQL = _over_clean("""
SELECT CAST(h.i AS INTEGER) AS hour, CAST(d.i AS INTEGER) AS day_of_week, coalesce(c.n, 0) AS n
FROM range(24) h(i) CROSS JOIN range(7) d(i)
LEFT JOIN (SELECT hour, day_of_week, count(*) AS n FROM clean WHERE ts IS NOT NULL GROUP BY 1, 2) c
  ON c.hour = h.i AND c.day_of_week = d.i""")

YEAR_MONTH_MATRIX_SQL = _over_clean("""
SELECT CAST(y.year AS INTEGER) AS year, CAST(m.i AS INTEGER) AS month, coalesce(c.n, 0) AS n
FROM (SELECT DISTINCT year FROM clean WHERE ts IS NOT NULL) y CROSS JOIN range(1, 13) m(i)
LEFT JOIN (SELECT year, month, count(*) AS n FROM clean WHERE ts IS NOT NULL GROUP BY 1, 2) c
  ON c.year = y.year AND c.month = m.i""")

DISTRICT_PROFILE_SQL = _over_clean(f"""
SELECT CAST(district AS INTEGER) AS district, n, arrest_rate, avg_severity,
       avg(arrest_rate) OVER () AS city_avg_rate
FROM (SELECT district, count(arrest) AS n, avg(CAST(arrest AS INTEGER)) AS arrest_rate,
             avg({SEVERITY_TIER_SQL}) AS avg_severity
      FROM clean WHERE district IS NOT NULL GROUP BY district)""")

DISTRICT_MONTH_PANEL_SQL = _over_clean("""
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(district AS INTEGER) AS district, count(*) AS n
FROM clean WHERE year IS NOT NULL AND month IS NOT NULL AND district IS NOT NULL GROUP BY 1, 2, 3""")

_DAILY = ("SELECT CAST(ts AS DATE) AS date, count(*) AS n FROM clean WHERE ts IS NOT NULL GROUP BY 1")

DAILY_COUNTS_SQL = _over_clean(f"""
SELECT date, n, month(date) AS month, isodow(date) - 1 AS day_of_week, year(date) AS year,
       isodow(date) >= 6 AS is_weekend FROM ({_DAILY})""")

WEEKEND_VS_WEEKDAY_SQL = _over_clean(f"""
SELECT isodow(date) >= 6 AS is_weekend, count(*) AS days, avg(n) AS avg_daily
FROM ({_DAILY}) GROUP BY 1""")

SEVERITY_DISTRIBUTION_SQL = _over_clean(f"""
, top AS (SELECT primary_type FROM clean WHERE primary_type IS NOT NULL
             GROUP BY 1 ORDER BY count(*) DESC, primary_type LIMIT 6),
s AS (SELECT primary_type, CAST({SEVERITY_TIER_SQL} AS DOUBLE) AS s FROM clean
      WHERE primary_type IN (SELECT primary_type FROM top))
SELECT primary_type, count(*) AS n, avg(s) AS mean, min(s) AS min, quantile_cont(s, 0.25) AS q1,
       quantile_cont(s, 0.5) AS median, quantile_cont(s, 0.75) AS q3, max(s) AS max
FROM s GROUP BY primary_type""")

SEASON_DAILY_DISTRIBUTION_SQL = _over_clean(f"""
, d AS (SELECT *, CASE WHEN month(date) IN (12, 1, 2) THEN 'Winter' WHEN month(date) IN (3, 4, 5)
        THEN 'Spring' WHEN month(date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
        FROM ({_DAILY})),
st AS (SELECT season, count(*) AS days, avg(n) AS mean, quantile_cont(n, 0.25) AS q1,
       quantile_cont(n, 0.5) AS median, quantile_cont(n, 0.75) AS q3, quantile_cont(n, 0.95) AS p95
       FROM d GROUP BY season),
w AS (SELECT st.*, q3 - q1 AS iqr,
        (SELECT min(n) FROM d WHERE d.season = st.season AND n >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
        (SELECT max(n) FROM d WHERE d.season = st.season AND n <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM st)
SELECT season, days, mean, q1, median, q3, iqr, p95, lower_whisker, upper_whisker,
  (SELECT count(*) FROM d WHERE d.season = w.season AND (n < lower_whisker OR n > upper_whisker))
  AS n_outliers FROM w""")


def _correlation_sql() -> str:
    from itertools import combinations
    cols = CORRELATION_COLUMNS
    pairs = list(combinations(cols, 2))
    sel = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols if c != "severity_tier")
    arms = " UNION ALL ".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
        f"CASE WHEN var_pop({a}) > 0 AND var_pop({b}) > 0 THEN corr({b}, {a}) END AS r FROM v"
        for a, b in pairs)
    where = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return _over_clean(f", v AS (SELECT * FROM (SELECT {sel}, CAST({SEVERITY_TIER_SQL} AS DOUBLE) "
                       f"AS severity_tier FROM clean) WHERE {where})\n{arms}")


CORRELATION_MATRIX_SQL = _correlation_sql()

SEVERITY_HOUR_TREND_SQL = _over_clean(f"""
, b AS (SELECT CAST(hour AS DOUBLE) AS x, CAST({SEVERITY_TIER_SQL} AS DOUBLE) AS y, arrest
        FROM clean WHERE hour IS NOT NULL AND arrest IS NOT NULL),
g AS (SELECT 'all' AS grp, * FROM b UNION ALL
      SELECT CASE WHEN arrest THEN 'arrested' ELSE 'other' END, * FROM b)
SELECT grp, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       regr_r2(y, x) AS r2, avg(CAST(arrest AS INTEGER)) AS arrest_rate
FROM g GROUP BY grp HAVING count(*) > 50""")

ARREST_RATE_CHANGE_SQL = _over_clean("""
SELECT primary_type, early_pct, late_pct, late_pct - early_pct AS change_pp FROM (
  SELECT primary_type,
         100.0 * avg(CAST(arrest AS INTEGER)) FILTER (WHERE year <= 2015) AS early_pct,
         100.0 * avg(CAST(arrest AS INTEGER)) FILTER (WHERE year >= 2020) AS late_pct
  FROM clean WHERE primary_type IS NOT NULL AND year IS NOT NULL AND arrest IS NOT NULL
  GROUP BY primary_type)
WHERE early_pct IS NOT NULL AND late_pct IS NOT NULL
ORDER BY (early_pct + late_pct) / 2 DESC, primary_type LIMIT 12""")

TYPE_SHARE_CHANGE_SQL = _over_clean("""
, yt AS (SELECT year, primary_type, count(*) AS n FROM clean
         WHERE primary_type IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2),
yr AS (SELECT year, dense_rank() OVER (ORDER BY year) AS up, dense_rank() OVER (ORDER BY year DESC) AS down
       FROM (SELECT DISTINCT year FROM yt)),
per AS (SELECT primary_type, sum(CASE WHEN up <= 5 THEN n ELSE 0 END) AS e,
               sum(CASE WHEN down <= 5 THEN n ELSE 0 END) AS r
        FROM yt JOIN yr USING (year) GROUP BY primary_type)
SELECT primary_type, 100.0 * e / sum(e) OVER () AS early_share,
       coalesce(100.0 * r / sum(r) OVER (), 0.0) AS recent_share
FROM per ORDER BY early_share DESC, primary_type LIMIT 10""")

TOP_TYPES_PER_SEASON_SQL = _over_clean("""
, st AS (SELECT season, primary_type, count(*) AS n FROM clean
         WHERE season IS NOT NULL AND primary_type IS NOT NULL GROUP BY 1, 2)
SELECT season, primary_type, n, season_total, season_share FROM (
  SELECT *, row_number() OVER (PARTITION BY season ORDER BY n DESC, primary_type) AS rn,
         sum(n) OVER (PARTITION BY season) AS season_total,
         100.0 * sum(n) OVER (PARTITION BY season) / sum(n) OVER () AS season_share
  FROM st) WHERE rn <= 5""")

ATTACH_TYPE_ARREST_RATE_SQL = _over_clean("""
SELECT c.id, c.primary_type, r.type_arrest_rate FROM clean c LEFT JOIN (
  SELECT primary_type, avg(CAST(arrest AS INTEGER)) AS type_arrest_rate FROM clean
  WHERE primary_type IS NOT NULL GROUP BY 1) r ON c.primary_type = r.primary_type""")

CYCLICAL_FEATURES_SQL = _over_clean("""
SELECT id, sin(2 * pi() * coalesce(hour, 0) / 24) AS hour_sin, cos(2 * pi() * coalesce(hour, 0) / 24) AS hour_cos,
       sin(2 * pi() * coalesce(day_of_week, 0) / 7) AS dow_sin, cos(2 * pi() * coalesce(day_of_week, 0) / 7) AS dow_cos,
       sin(2 * pi() * coalesce(month, 0) / 12) AS month_sin, cos(2 * pi() * coalesce(month, 0) / 12) AS month_cos
FROM clean""")

KEEP_TOP_CATEGORIES_SQL = _over_clean("""
SELECT id, primary_type FROM clean WHERE primary_type IN (
  SELECT primary_type FROM clean WHERE primary_type IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, primary_type LIMIT 10)""")

TOP_VALUES_SQL = _over_clean("""
SELECT primary_type AS value, n, 100.0 * n / (SELECT count(*) FROM clean) AS pct,
       CAST(row_number() OVER (ORDER BY n DESC, primary_type) AS INTEGER) AS rank
FROM (SELECT primary_type, count(*) AS n FROM clean WHERE primary_type IS NOT NULL GROUP BY 1)
ORDER BY n DESC, primary_type LIMIT 15""")

TEMPORAL_SPLIT_SQL = _over_clean("""
SELECT id, ts, CASE WHEN row_number() OVER (ORDER BY ts NULLS LAST, id)
                         <= floor(0.8 * count(*) OVER ()) THEN 'train' ELSE 'test' END AS split
FROM clean""")

STANDARD_SCALE_SQL = _over_clean("""
, b AS (SELECT id, CAST(hour AS DOUBLE) AS hour, CAST(month AS DOUBLE) AS month,
               CAST(day_of_week AS DOUBLE) AS day_of_week, CAST(district AS DOUBLE) AS district FROM clean
        WHERE hour IS NOT NULL AND month IS NOT NULL AND day_of_week IS NOT NULL AND district IS NOT NULL)
SELECT id,
  CASE WHEN stddev_pop(hour) OVER () > 0 THEN (hour - avg(hour) OVER ()) / stddev_pop(hour) OVER () ELSE 0.0 END AS hour_z,
  CASE WHEN stddev_pop(month) OVER () > 0 THEN (month - avg(month) OVER ()) / stddev_pop(month) OVER () ELSE 0.0 END AS month_z,
  CASE WHEN stddev_pop(day_of_week) OVER () > 0
       THEN (day_of_week - avg(day_of_week) OVER ()) / stddev_pop(day_of_week) OVER () ELSE 0.0 END AS day_of_week_z,
  CASE WHEN stddev_pop(district) OVER () > 0
       THEN (district - avg(district) OVER ()) / stddev_pop(district) OVER () ELSE 0.0 END AS district_z
FROM b""")

MINMAX_PROFILE_SQL = _over_clean(f"""
, rates AS (SELECT primary_type, avg(CAST(arrest AS INTEGER)) AS rate FROM clean
            WHERE primary_type IS NOT NULL GROUP BY 1),
top AS (SELECT primary_type FROM clean WHERE primary_type IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, primary_type LIMIT 5),
b AS (SELECT c.id, c.primary_type, CAST(c.hour AS DOUBLE) AS h, CAST(c.month AS DOUBLE) AS m,
             CAST({SEVERITY_TIER_SQL.replace("primary_type", "c.primary_type")} AS DOUBLE) AS s,
             r.rate AS r, CAST(c.district AS DOUBLE) AS d
      FROM clean c JOIN rates r ON c.primary_type = r.primary_type
      WHERE c.primary_type IN (SELECT primary_type FROM top)
        AND c.hour IS NOT NULL AND c.month IS NOT NULL AND c.district IS NOT NULL)
SELECT id, primary_type,
  (h - min(h) OVER ()) / (max(h) OVER () - min(h) OVER () + 1e-9) AS hour_s,
  (m - min(m) OVER ()) / (max(m) OVER () - min(m) OVER () + 1e-9) AS month_s,
  (s - min(s) OVER ()) / (max(s) OVER () - min(s) OVER () + 1e-9) AS severity_s,
  (r - min(r) OVER ()) / (max(r) OVER () - min(r) OVER () + 1e-9) AS rate_s,
  (d - min(d) OVER ()) / (max(d) OVER () - min(d) OVER () + 1e-9) AS district_s
FROM b""")


def _fixed_holiday_sql(d: str) -> str:
    return (f"((month({d}) = 1 AND day({d}) = 1) OR (month({d}) = 6 AND day({d}) = 19 AND year({d}) >= 2021) "
            f"OR (month({d}) = 7 AND day({d}) = 4) OR (month({d}) = 11 AND day({d}) = 11) "
            f"OR (month({d}) = 12 AND day({d}) = 25))")


HOLIDAY_FLAG_SQL = _over_clean(f"""
, d AS (SELECT id, ts, CAST(ts AS DATE) AS d FROM clean)
SELECT id, ts, CASE WHEN d IS NULL THEN NULL ELSE (
  {_fixed_holiday_sql('d')}
  OR (isodow(d) = 5 AND {_fixed_holiday_sql("CAST(d + INTERVAL 1 DAY AS DATE)")})
  OR (isodow(d) = 1 AND {_fixed_holiday_sql("CAST(d - INTERVAL 1 DAY AS DATE)")})
  OR (isodow(d) = 1 AND month(d) IN (1, 2) AND day(d) BETWEEN 15 AND 21)
  OR (isodow(d) = 1 AND month(d) = 5 AND day(d) >= 25)
  OR (isodow(d) = 1 AND month(d) = 9 AND day(d) <= 7)
  OR (isodow(d) = 1 AND month(d) = 10 AND day(d) BETWEEN 8 AND 14)
  OR (isodow(d) = 4 AND month(d) = 11 AND day(d) BETWEEN 22 AND 28)) END AS is_holiday
FROM d""")

HOTSPOT_LABEL_SQL = _over_clean("""
, beats AS (SELECT beat, count(*) AS beat_count FROM clean WHERE beat IS NOT NULL GROUP BY 1),
thr AS (SELECT quantile_cont(beat_count, 0.8) AS threshold FROM beats)
SELECT c.id, c.beat, b.beat_count, t.threshold,
       CAST(CASE WHEN b.beat_count >= t.threshold THEN 1 ELSE 0 END AS INTEGER) AS is_hotspot
FROM clean c LEFT JOIN beats b ON c.beat = b.beat CROSS JOIN thr t""")

EXTREME_GROUPS_SQL = _over_clean("""
, m AS (SELECT strftime(ts, '%Y-%m') AS k, count(*) AS n FROM clean WHERE ts IS NOT NULL GROUP BY 1),
d AS (SELECT district AS k, count(*) AS n FROM clean WHERE district IS NOT NULL GROUP BY 1),
a AS (SELECT community_area AS k, count(*) AS n FROM clean WHERE community_area IS NOT NULL GROUP BY 1)
SELECT * FROM (SELECT 'peak_month' AS kind, 1 AS rank, k AS key_value, n FROM m ORDER BY n DESC, k LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'busiest_district', 1, CAST(k AS VARCHAR), n FROM d ORDER BY n DESC, k LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'quietest_district', 1, CAST(k AS VARCHAR), n FROM d ORDER BY n, k LIMIT 1)
UNION ALL SELECT 'top_area', CAST(row_number() OVER (ORDER BY n DESC, k) AS INTEGER), CAST(k AS VARCHAR), n
  FROM (SELECT * FROM a ORDER BY n DESC, k LIMIT 5)
UNION ALL SELECT 'bottom_area', CAST(row_number() OVER (ORDER BY n, k) AS INTEGER), CAST(k AS VARCHAR), n
  FROM (SELECT * FROM a ORDER BY n, k LIMIT 5)""")

TYPE_COLOCATION_SQL = _over_clean("""
, top AS (SELECT primary_type, count(*) AS n FROM clean WHERE beat IS NOT NULL AND primary_type IS NOT NULL
          GROUP BY 1 ORDER BY n DESC, primary_type LIMIT 8),
bt AS (SELECT beat, primary_type, count(*) AS c FROM clean
       WHERE beat IS NOT NULL AND primary_type IN (SELECT primary_type FROM top) GROUP BY 1, 2),
grid AS (SELECT b.beat, t.primary_type, coalesce(bt.c, 0) AS c
         FROM (SELECT DISTINCT beat FROM bt) b CROSS JOIN top t LEFT JOIN bt USING (beat, primary_type)),
sh AS (SELECT beat, primary_type, c / sum(c) OVER (PARTITION BY beat) AS share FROM grid),
pairs AS (SELECT a.primary_type AS type_a, b.primary_type AS type_b, a.share AS x, b.share AS y
          FROM sh a JOIN sh b ON a.beat = b.beat AND a.primary_type < b.primary_type),
r AS (SELECT type_a, type_b, CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END AS r
      FROM pairs GROUP BY 1, 2)
SELECT r.type_a, r.type_b, r.r, abs(r.r) > 0.45 AS strong, ta.n AS n_a, tb.n AS n_b
FROM r JOIN top ta ON ta.primary_type = r.type_a JOIN top tb ON tb.primary_type = r.type_b""")
