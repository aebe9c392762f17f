"""Per-district series jobs and scoring jobs as `(spark, tables_dir)` functions."""

from __future__ import annotations

from pyspark.sql import functions as F

from patrolstat.operators import describe as D
from patrolstat.operators import evaluation as E
from patrolstat.operators import series as TS
from patrolstat.operators.ranking import keep_top_categories
from patrolstat.plans.tables import _over_clean as _clean_sql
from patrolstat.plans.tables import clean


def resample_counts(spark, tables_dir, keys=("district",), freq: str = "month", start_year=None,
                    label: str = "start"):
    return TS.resample_counts(clean(spark, tables_dir), keys, freq, start_year, label)


def monthly_district_series(spark, tables_dir):
    return TS.resample_counts(clean(spark, tables_dir), ("district",), "month")


def beat_type_series(spark, tables_dir):
    """Monthly counts of every pair of beat and incident type, the input of models over thousands of keys."""
    return TS.resample_counts(clean(spark, tables_dir), ("beat", "primary_type"), "month")


def multiclass_auc(spark, tables_dir, k: int = 10):
    """How well a beat's mix of incident types tells each of the k most frequent types from the rest."""
    rows = keep_top_categories(clean(spark, tables_dir).select("beat", "primary_type"), "primary_type", k)
    return E.group_share_auc(rows.where("beat is not null"), "primary_type", "beat")


def lag_features(spark, tables_dir, lags=(1, 2, 3, 12)):
    panel = D.district_month_panel(clean(spark, tables_dir))
    out = TS.lag_features(panel, lags=lags)
    return out.select("district", "year", "month", "n", *[f"n_lag{k}" for k in lags])


def rolling_features(spark, tables_dir, windows=(3, 6, 12)):
    panel = D.district_month_panel(clean(spark, tables_dir))
    out = TS.rolling_features(panel, windows=windows)
    stats = [c for w in windows for c in (f"n_rollmean{w}", f"n_rollstd{w}")]
    return out.select("district", "year", "month", *stats)


def moving_average(spark, tables_dir, window: int = 12):
    return TS.moving_average(monthly_district_series(spark, tables_dir), window=window)


def rolling_anomalies(spark, tables_dir, window: int = 12):
    return TS.rolling_anomalies(monthly_district_series(spark, tables_dir), window=window)


def exp_smoothing(spark, tables_dir, alphas=(0.3, 0.05)):
    return TS.exp_smoothing(monthly_district_series(spark, tables_dir), alphas=alphas)


def acf(spark, tables_dir, max_lag: int = 36):
    return TS.acf(monthly_district_series(spark, tables_dir), max_lag=max_lag)


def forecast_features(spark, tables_dir):
    return TS.daily_forecast_features(D.daily_counts(clean(spark, tables_dir)))


def regression_metrics(spark, tables_dir):
    """Error of the trailing 7-day mean as a forecast of the daily count."""
    feats = TS.daily_forecast_features(D.daily_counts(clean(spark, tables_dir)))
    return E.regression_metrics(feats.select(F.col("y").alias("actual"), F.col("roll_7").alias("prediction")))


def _rule_scored(spark, tables_dir):
    rated = D.attach_type_arrest_rate(clean(spark, tables_dir)).where(F.col("arrest").isNotNull())
    return rated.select(F.col("arrest").alias("label"), F.col("type_arrest_rate").alias("score"),
                        F.coalesce(F.col("type_arrest_rate") >= 0.5, F.lit(False)).alias("prediction"))


def roc_auc(spark, tables_dir):
    """AUC of the type arrest rate as a score for the arrest flag."""
    s = _rule_scored(spark, tables_dir)
    return E.roc_auc(s.select(F.col("label").cast("int").alias("label"), "score"))


def confusion_matrix(spark, tables_dir):
    """Arrest against the rule 'type arrest rate at least one half'."""
    return E.confusion_matrix(_rule_scored(spark, tables_dir), classes=(False, True))


def classification_report(spark, tables_dir):
    cm = E.confusion_matrix(_rule_scored(spark, tables_dir), classes=(False, True))
    return E.classification_report(cm)


# ---- grouped per-district models -------------------------------------------

def holt_winters(spark, tables_dir, alpha: float = 0.3, beta: float = 0.05, gamma: float = 0.3):
    from patrolstat.operators import grouped as G
    return G.holt_winters(monthly_district_series(spark, tables_dir), alpha=alpha, beta=beta, gamma=gamma)


def classical_decompose(spark, tables_dir, model: str = "additive"):
    from patrolstat.operators import grouped as G
    return G.classical_decompose(monthly_district_series(spark, tables_dir), model=model)


def pacf(spark, tables_dir, max_lag: int = 36):
    from patrolstat.operators import grouped as G
    return G.pacf(monthly_district_series(spark, tables_dir), max_lag=max_lag)


# ---- reference SQL ---------------------------------------------------------
# DuckDB statements over the raw tables for the series and scoring jobs.


_PANEL = ("SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, "
          "CAST(district AS INTEGER) AS district, count(*) AS n FROM clean "
          "WHERE year IS NOT NULL AND month IS NOT NULL AND district IS NOT NULL GROUP BY 1, 2, 3")

LAG_FEATURES_SQL = _clean_sql(f"""
, p AS ({_PANEL})
SELECT district, year, month, n,
  lag(n, 1) OVER w AS n_lag1, lag(n, 2) OVER w AS n_lag2, lag(n, 3) OVER w AS n_lag3, lag(n, 12) OVER w AS n_lag12
FROM p WINDOW w AS (PARTITION BY district ORDER BY year, month)""")

ROLLING_FEATURES_SQL = _clean_sql(f"""
, p AS ({_PANEL})
SELECT district, year, month,
  avg(n) OVER w3 AS n_rollmean3, stddev_samp(n) OVER w3 AS n_rollstd3,
  avg(n) OVER w6 AS n_rollmean6, stddev_samp(n) OVER w6 AS n_rollstd6,
  avg(n) OVER w12 AS n_rollmean12, stddev_samp(n) OVER w12 AS n_rollstd12
FROM p WINDOW w3 AS (PARTITION BY district ORDER BY year, month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
              w6 AS (PARTITION BY district ORDER BY year, month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
              w12 AS (PARTITION BY district ORDER BY year, month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)""")

_SERIES = """
, c AS (SELECT CAST(district AS INTEGER) AS district, CAST(date_trunc('month', ts) AS DATE) AS period, count(*) AS y
        FROM clean WHERE ts IS NOT NULL AND district IS NOT NULL GROUP BY 1, 2),
bounds AS (SELECT district, min(period) AS lo, max(period) AS hi FROM c GROUP BY 1),
spine AS (SELECT district, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS period FROM bounds),
series AS (SELECT s.district, s.period, CAST(coalesce(c.y, 0) AS DOUBLE) AS y
           FROM spine s LEFT JOIN c USING (district, period))"""

RESAMPLE_COUNTS_SQL = _clean_sql(_SERIES + "\nSELECT district, period, y FROM series")

MOVING_AVERAGE_SQL = _clean_sql(_SERIES + """
SELECT district, period, y,
  CASE WHEN count(y) OVER w = 12 THEN avg(y) OVER w END AS ma,
  CASE WHEN count(y) OVER w = 12 THEN stddev_samp(y) OVER w END AS sd
FROM series WINDOW w AS (PARTITION BY district ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)""")

_FEATURES = """
, daily AS (SELECT CAST(ts AS DATE) AS date, count(*) AS n FROM clean WHERE ts IS NOT NULL GROUP BY 1),
f AS (SELECT date, n AS y, lag(n, 1) OVER w AS lag_1, lag(n, 7) OVER w AS lag_7, lag(n, 14) OVER w AS lag_14,
        lag(n, 30) OVER w AS lag_30,
        CASE WHEN count(n) OVER w7 = 7 THEN avg(n) OVER w7 END AS roll_7,
        CASE WHEN count(n) OVER w30 = 30 THEN avg(n) OVER w30 END AS roll_30,
        isodow(date) - 1 AS day_of_week, month(date) AS month, year(date) AS year
      FROM daily WINDOW w AS (ORDER BY date),
        w7 AS (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
        w30 AS (ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)),
feats AS (SELECT * FROM f WHERE lag_1 IS NOT NULL AND lag_7 IS NOT NULL AND lag_14 IS NOT NULL
          AND lag_30 IS NOT NULL AND roll_7 IS NOT NULL AND roll_30 IS NOT NULL)"""

FORECAST_FEATURES_SQL = _clean_sql(_FEATURES + "\nSELECT * FROM feats")

REGRESSION_METRICS_SQL = _clean_sql(_FEATURES + """
SELECT count(*) AS n, sqrt(avg((y - roll_7) * (y - roll_7))) AS rmse, avg(abs(y - roll_7)) AS mae,
  CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - roll_7) * (y - roll_7)) / (var_pop(y) * count(*)) END AS r2,
  100 * avg(abs(y - roll_7) / greatest(abs(y), 1e-6)) AS mape
FROM feats""")

_RULE = """
, rates AS (SELECT primary_type, avg(CAST(arrest AS INTEGER)) AS rate FROM clean
            WHERE primary_type IS NOT NULL GROUP BY 1),
scored AS (SELECT c.arrest AS label, r.rate AS score, coalesce(r.rate >= 0.5, false) AS prediction
           FROM clean c LEFT JOIN rates r ON c.primary_type = r.primary_type WHERE c.arrest IS NOT NULL)"""

CONFUSION_MATRIX_SQL = _clean_sql(_RULE + """
SELECT a.v AS actual, p.v AS predicted, count(s.label) AS n
FROM (VALUES (false), (true)) a(v) CROSS JOIN (VALUES (false), (true)) p(v)
LEFT JOIN scored s ON s.label = a.v AND s.prediction = p.v GROUP BY 1, 2""")

ROC_AUC_SQL = _clean_sql(_RULE + """
, s AS (SELECT * FROM scored WHERE score IS NOT NULL),
r AS (SELECT label, (rank() OVER (ORDER BY score) + rank() OVER (ORDER BY score)
                     + count(*) OVER (PARTITION BY score) - 1) / 2.0 AS avg_rank FROM s)
SELECT CASE WHEN count(*) FILTER (WHERE label) > 0 AND count(*) FILTER (WHERE NOT label) > 0
       THEN (sum(avg_rank) FILTER (WHERE label)
             - count(*) FILTER (WHERE label) * (count(*) FILTER (WHERE label) + 1) / 2.0)
            / (count(*) FILTER (WHERE label) * count(*) FILTER (WHERE NOT label)) END AS auc,
  count(*) FILTER (WHERE label) AS n_pos, count(*) FILTER (WHERE NOT label) AS n_neg
FROM r""")

BEAT_TYPE_SERIES_SQL = _clean_sql("""
, counts AS (SELECT beat, primary_type, date_trunc('month', ts)::DATE AS period, count(*) AS n FROM clean
  WHERE ts IS NOT NULL AND beat IS NOT NULL AND primary_type IS NOT NULL GROUP BY ALL),
spine AS (SELECT beat, primary_type, unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period
  FROM counts GROUP BY beat, primary_type)
SELECT beat, primary_type, period, coalesce(n, 0)::DOUBLE AS y FROM spine LEFT JOIN counts USING (beat, primary_type, period)""")

MULTICLASS_AUC_SQL = _clean_sql("""
, top AS (SELECT primary_type FROM clean WHERE primary_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, primary_type LIMIT 10),
counts AS (SELECT beat, primary_type, count(*) AS n FROM clean SEMI JOIN top USING (primary_type) WHERE beat IS NOT NULL GROUP BY ALL),
scored AS (SELECT t.primary_type AS label, coalesce(c.n, 0) AS pos, b.n - coalesce(c.n, 0) AS neg, coalesce(c.n, 0) / b.n AS s
  FROM (SELECT DISTINCT primary_type FROM counts) t CROSS JOIN (SELECT beat, sum(n) AS n FROM counts GROUP BY 1) b
  LEFT JOIN counts c ON c.beat = b.beat AND c.primary_type = t.primary_type),
sums AS (SELECT a.label, sum(a.pos * b.neg * CASE WHEN a.s > b.s THEN 1 WHEN a.s = b.s THEN 0.5 ELSE 0 END)::DOUBLE AS u
  FROM scored a JOIN scored b ON a.label = b.label GROUP BY 1),
auc AS (SELECT label, u / nullif(sum(pos) * sum(neg), 0)::DOUBLE AS auc, sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg
  FROM scored JOIN sums USING (label) GROUP BY label, u)
SELECT * FROM auc UNION ALL SELECT 'macro', avg(auc), NULL, NULL FROM auc""")
