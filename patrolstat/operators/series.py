"""Keyed time series built from the incident table, and the native (JVM-side)
operators over them.

A series is a long table `(keys..., period, y)`. Spark reduces the fact
table to one short series per key with a partial aggregate; every operator
below works on those aggregated rows, partitioned by key, so the fact rows
are never windowed. Recurrences that a window cannot express (smoothing)
run over the key's series as an array with `aggregate`, which is bounded by
the number of periods of one series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys or [])


def resample_counts(df: DataFrame, keys=("district",), freq: str = "month", start_year: int | None = None,
                    label: str = "start", ts: str = "ts") -> DataFrame:
    """Counts per key and month (or quarter), every period from the key's first
    to last observed one, gaps as 0. `label='end'` labels periods by their last day."""
    keys = _keys(keys)
    unit = {"month": "month", "quarter": "quarter"}[freq]
    step = F.expr("INTERVAL 1 MONTH") if freq == "month" else F.expr("INTERVAL 3 MONTH")
    base = df.where(F.col(ts).isNotNull())
    for k in keys:
        base = base.where(F.col(k).isNotNull())
    if start_year is not None:
        base = base.where(F.year(ts) >= start_year)
    period = F.trunc(F.to_date(ts), unit).alias("period")
    counts = base.groupBy(*keys, period).agg(F.count(F.lit(1)).alias("y"))
    bounds = counts.groupBy(*keys).agg(F.min("period").alias("_lo"), F.max("period").alias("_hi"))
    spine = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi", step)).alias("period"))
    out = spine.join(counts, [*keys, "period"], "left").select(
        *keys, "period", F.coalesce("y", F.lit(0)).cast("double").alias("y"))
    if label == "end":
        end = F.last_day(F.add_months("period", 0 if freq == "month" else 2))
        out = out.withColumn("period", end)
    return out


def lag_features(panel: DataFrame, keys=("district",), order=("year", "month"), target: str = "n",
                 lags=(1, 2, 3, 12)) -> DataFrame:
    """`{target}_lag{k}`: the target of the k-th earlier row of the key (rows, not periods)."""
    w = Window.partitionBy(*_keys(keys)).orderBy(*order)
    return panel.withColumns({f"{target}_lag{k}": F.lag(target, k).over(w) for k in lags})


def rolling_features(panel: DataFrame, keys=("district",), order=("year", "month"), target: str = "n",
                     windows=(3, 6, 12)) -> DataFrame:
    """Trailing mean and sample std over the current row and up to w-1 earlier rows."""
    w = Window.partitionBy(*_keys(keys)).orderBy(*order)
    cols = {}
    for n in windows:
        frame = w.rowsBetween(-(n - 1), 0)
        cols[f"{target}_rollmean{n}"] = F.avg(target).over(frame)
        cols[f"{target}_rollstd{n}"] = F.stddev_samp(target).over(frame)
    return panel.withColumns(cols)


def moving_average(series: DataFrame, keys=("district",), window: int = 12) -> DataFrame:
    """Trailing mean `ma` and sample std `sd` over full frames of `window` periods."""
    w = Window.partitionBy(*_keys(keys)).orderBy("period")
    frame = w.rowsBetween(-(window - 1), 0)
    full = F.count("y").over(frame) == window
    return series.withColumns({"ma": F.when(full, F.avg("y").over(frame)),
                               "sd": F.when(full, F.stddev_samp("y").over(frame))})


def rolling_anomalies(series: DataFrame, keys=("district",), window: int = 12, z: float = 1.96) -> DataFrame:
    """Band ma +- z sd; an anomaly lies strictly outside it; MAE of y against ma
    from 0-based position `window` on, the same on every row of the key."""
    keys = _keys(keys)
    ma = moving_average(series, keys, window)
    pos = F.row_number().over(Window.partitionBy(*keys).orderBy("period")) - 1
    ma = ma.withColumns({"lower": F.col("ma") - z * F.col("sd"), "upper": F.col("ma") + z * F.col("sd"),
                         "_pos": pos})
    anomaly = F.coalesce((F.col("y") < F.col("lower")) | (F.col("y") > F.col("upper")), F.lit(False))
    mae = F.avg(F.when(F.col("_pos") >= window, F.abs(F.col("y") - F.col("ma")))).over(Window.partitionBy(*keys))
    return ma.select(*keys, "period", "y", "lower", "upper", anomaly.alias("anomaly"), mae.alias("mae"))


def _series_arrays(series: DataFrame, keys) -> DataFrame:
    """One row per key with its periods and values in period order."""
    keys = _keys(keys)
    return (series.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct("period", "y"))).alias("_s"))
            .select(*keys, F.col("_s.period").alias("periods"), F.col("_s.y").alias("ys")))


def exp_smoothing(series: DataFrame, keys=("district",), alphas=(0.3, 0.05)) -> DataFrame:
    """Simple exponential smoothing per key and alpha: s[0] = y[0],
    s[t] = alpha y[t] + (1 - alpha) s[t-1]."""
    keys = _keys(keys)
    arr = _series_arrays(series, keys)
    arr = arr.withColumn("alpha", F.explode(F.array(*[F.lit(float(a)) for a in alphas])))

    def step(acc, y):
        prev = F.element_at(acc, -1)
        nxt = F.when(F.size(acc) == 0, y).otherwise(F.col("alpha") * y + (1 - F.col("alpha")) * prev)
        return F.concat(acc, F.array(nxt))

    smoothed = F.aggregate("ys", F.array().cast("array<double>"), step)
    out = arr.select(*keys, "alpha", F.arrays_zip("periods", "ys", smoothed.alias("s")).alias("z"))
    return (out.select(*keys, "alpha", F.explode("z").alias("z"))
            .select(*keys, "alpha", F.col("z.periods").alias("period"), F.col("z.ys").alias("y"),
                    F.col("z.s").alias("smoothed")))


def acf(series: DataFrame, keys=("district",), max_lag: int = 36, z: float = 1.96) -> DataFrame:
    """Autocorrelation per key for lags 0..min(max_lag, n-1) with the
    whole-series mean, and Bartlett's band (NULL at lag 0)."""
    keys = _keys(keys)
    arr = _series_arrays(series, keys).withColumn("n", F.size("ys"))
    arr = arr.withColumn("m", F.aggregate("ys", F.lit(0.0), lambda a, x: a + x) / F.col("n"))
    arr = arr.withColumn("c", F.transform("ys", lambda x: x - F.col("m")))
    arr = arr.withColumn("ss", F.aggregate("c", F.lit(0.0), lambda a, x: a + x * x))
    lags = arr.withColumn("lag", F.explode(F.sequence(F.lit(0), F.least(F.lit(max_lag), F.col("n") - 1))))

    def cov(c: Column, k: Column) -> Column:
        idx = F.sequence(F.lit(0), F.col("n") - 1 - k)
        return F.aggregate(idx, F.lit(0.0), lambda a, t: a + F.element_at(c, t + 1) * F.element_at(c, t + 1 + k))

    r = F.when(F.col("ss") > 0, cov(F.col("c"), F.col("lag")) / F.col("ss"))
    out = lags.select(*keys, "lag", "n", r.alias("acf"))
    w = Window.partitionBy(*keys).orderBy("lag")
    prior = F.sum(F.when(F.col("lag") >= 1, F.col("acf") * F.col("acf"))).over(w.rowsBetween(Window.unboundedPreceding, -1))
    band = F.when(F.col("lag") >= 1, z * F.sqrt((1 + 2 * F.coalesce(prior, F.lit(0.0))) / F.col("n")))
    return out.select(*keys, F.col("lag").cast("int"), "acf", F.when(F.col("acf").isNotNull(), band).alias("band"))


def daily_forecast_features(daily: DataFrame, keys=(), lags=(1, 7, 14, 30), rolls=(7, 30)) -> DataFrame:
    """Lags of the daily count and trailing means of the previous rows
    (the current day excluded); rows lacking any feature are dropped.

    Runs on the daily aggregate (one row per key and date), never on
    incident rows.
    """
    keys = _keys(keys)
    w = Window.partitionBy(*keys).orderBy("date")
    cols = {f"lag_{k}": F.lag("n", k).over(w) for k in lags}
    for r in rolls:
        frame = w.rowsBetween(-r, -1)
        cols[f"roll_{r}"] = F.when(F.count("n").over(frame) == r, F.avg("n").over(frame))
    out = daily.withColumns(cols).dropna(subset=list(cols))
    return out.select(*keys, "date", F.col("n").alias("y"), *cols, "day_of_week", "month", "year")
