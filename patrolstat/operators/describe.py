"""Descriptive tables of the analysis table.

Each is a pruned scan, a partial aggregate, one shuffle and a final
aggregate; anything that follows (ranking, shares, zero-filling) runs on the
aggregated rows, whose size is bounded by the number of groups, never on
the fact rows. Small dimension spines (hours, weekdays, months) are built
with `sequence`/`explode` and joined to the counts.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patrolstat.functions.calendar import season_of_month
from patrolstat.functions.lookup import severity_tier_expr
from patrolstat.functions.stats import pearson
from patrolstat.operators.ranking import (
    attach_scalar, keep_top_categories, top_k, top_values_list, value_counts,
)
from patrolstat.presets import DAY_NAMES
from patrolstat.session import materialise


def _all() -> Window:
    """A window over all rows; used only on aggregated (group-sized) rows."""
    return Window.partitionBy()


def _flag(c: str):
    return F.col(c).cast("int")


def annual_counts(df: DataFrame, drop_last: bool = False) -> DataFrame:
    """Incidents per year; `drop_last` leaves out the greatest (incomplete) year."""
    out = value_counts(df, "year")
    if drop_last:
        out = out.withColumn("_max", F.max("year").over(_all())).where("year < _max").drop("_max")
    return out.select(F.col("year").cast("int"), F.col("n").cast("bigint"))


def monthly_seasonality(df: DataFrame) -> DataFrame:
    """Rows per calendar month divided by the number of distinct years of the
    whole input (partial years included)."""
    ym = df.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"))
    years = ym.where(F.col("year").isNotNull()).agg(F.count_distinct("year").alias("n_years"))
    per_month = (ym.where(F.col("month").isNotNull()).groupBy("month")
                 .agg(F.sum("n").alias("n")))
    return attach_scalar(per_month, years).select(
        F.col("month").cast("int"), F.col("n").cast("bigint"),
        (F.col("n") / F.col("n_years")).alias("avg_count"))


def weekday_counts(df: DataFrame) -> DataFrame:
    """Seven rows, Monday (0) to Sunday (6), zero when a weekday has no rows."""
    counts = value_counts(df, "day_of_week")
    spine = df.sparkSession.range(7).select(F.col("id").cast("int").alias("day_of_week"))
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return (spine.join(counts, "day_of_week", "left")
            .select("day_of_week", F.element_at(names, F.col("day_of_week") + 1).alias("day_name"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def hourly_counts(df: DataFrame) -> DataFrame:
    return value_counts(df, "hour").select(F.col("hour").cast("int"), F.col("n").cast("bigint"))


def arrest_rate_by_type(df: DataFrame, k: int = 20) -> DataFrame:
    """Types with the highest arrest rates (% to 1 dp) and the overall rate.

    The overall rate comes from the per-type sums, before the top-k cut.
    """
    per_type = (df.where(F.col("primary_type").isNotNull() & F.col("arrest").isNotNull())
                .groupBy("primary_type")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if("arrest").alias("arrests")))
    with_all = per_type.withColumns({
        "overall_pct": F.round(100.0 * F.sum("arrests").over(_all()) / F.sum("n").over(_all()), 1),
        "_rate": F.col("arrests") / F.col("n"),
    })
    return (with_all.orderBy(F.col("_rate").desc(), F.col("primary_type").asc()).limit(k)
            .select("primary_type", F.col("n").cast("bigint"), F.col("arrests").cast("bigint"),
                    F.round(100.0 * F.col("_rate"), 1).alias("rate_pct"), "overall_pct"))


def arrest_split_by_type(df: DataFrame, k: int = 12) -> DataFrame:
    """Arrest and no-arrest counts of the k most frequent types."""
    per_type = (df.where(F.col("primary_type").isNotNull()).groupBy("primary_type")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col("arrest")).alias("arrested"),
                     F.count_if(~F.col("arrest")).alias("not_arrested")))
    return top_k(per_type, "primary_type", k).select(
        "primary_type", F.col("arrested").cast("bigint"), F.col("not_arrested").cast("bigint"))


def domestic_by_year(df: DataFrame, drop_last: bool = False) -> DataFrame:
    out = (df.where(F.col("year").isNotNull() & F.col("domestic").isNotNull()).groupBy("year")
           .agg(F.count_if("domestic").alias("domestic_n"), F.count_if(~F.col("domestic")).alias("other_n")))
    if drop_last:
        out = out.withColumn("_max", F.max("year").over(_all())).where("year < _max").drop("_max")
    return out.select(
        F.col("year").cast("int"), F.col("domestic_n").cast("bigint"), F.col("other_n").cast("bigint"),
        (100.0 * F.col("domestic_n") / (F.col("domestic_n") + F.col("other_n"))).alias("domestic_pct"))


def hour_weekday_matrix(df: DataFrame) -> DataFrame:
    """All 168 (hour, weekday) cells with their counts, 0 when empty."""
    counts = (df.where(F.col("ts").isNotNull()).groupBy("hour", "day_of_week")
              .agg(F.count(F.lit(1)).alias("n")))
    spine = df.sparkSession.range(24 * 7).select(
        (F.col("id") / 7).cast("int").alias("hour"), (F.col("id") % 7).cast("int").alias("day_of_week"))
    return (spine.join(counts, ["hour", "day_of_week"], "left")
            .select("hour", "day_of_week", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def year_month_matrix(df: DataFrame) -> DataFrame:
    """Every month of every observed year, 0 when a month has no rows."""
    counts = (df.where(F.col("ts").isNotNull()).groupBy("year", "month")
              .agg(F.count(F.lit(1)).alias("n")))
    spine = (counts.select("year").distinct()
             .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12)))))
    return (spine.join(counts, ["year", "month"], "left")
            .select(F.col("year").cast("int"), F.col("month").cast("int"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def district_profile(df: DataFrame) -> DataFrame:
    """Per district: rows with a known arrest flag, arrest rate, mean severity
    tier; and the unweighted mean of the district rates."""
    per = (df.where(F.col("district").isNotNull()).groupBy("district")
           .agg(F.count("arrest").alias("n"), F.avg(_flag("arrest")).alias("arrest_rate"),
                F.avg(severity_tier_expr()).alias("avg_severity")))
    return per.select(F.col("district").cast("int"), F.col("n").cast("bigint"), "arrest_rate",
                      "avg_severity", F.avg("arrest_rate").over(_all()).alias("city_avg_rate"))


def district_month_panel(df: DataFrame) -> DataFrame:
    """Rows per observed (year, month, district); gaps stay absent."""
    return (df.where(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("district").isNotNull())
            .groupBy("year", "month", "district").agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("year").cast("int"), F.col("month").cast("int"),
                    F.col("district").cast("int"), F.col("n").cast("bigint")))


def daily_counts(df: DataFrame) -> DataFrame:
    """Rows per observed date with calendar attributes derived from the date."""
    d = F.col("date")
    return (df.where(F.col("ts").isNotNull()).groupBy(F.to_date("ts").alias("date"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("date", F.col("n").cast("bigint"), F.month(d).alias("month"),
                    F.weekday(d).alias("day_of_week"), F.year(d).alias("year"),
                    (F.weekday(d) >= 5).alias("is_weekend")))


def weekend_vs_weekday(daily: DataFrame) -> DataFrame:
    return (daily.groupBy("is_weekend")
            .agg(F.count(F.lit(1)).cast("bigint").alias("days"), F.avg("n").alias("avg_daily")))


def severity_distribution(df: DataFrame, k: int = 6) -> DataFrame:
    """Severity tier summary of the k most frequent types; quantiles are exact
    and interpolate linearly (`percentile`, not the approximate one)."""
    top = keep_top_categories(df.where(F.col("primary_type").isNotNull()), "primary_type", k)
    s = severity_tier_expr().cast("double")
    q = F.percentile(s, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (top.groupBy("primary_type")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(s).alias("mean"),
                 F.min(s).alias("min"), q.alias("_q"), F.max(s).alias("max"))
            .select("primary_type", "n", "mean", "min", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max"))


def season_daily_distribution(daily: DataFrame) -> DataFrame:
    """Per season, the distribution of daily counts: quartiles, IQR, p95,
    whiskers at the last counts within 1.5 IQR, and the number of outliers."""
    d = daily.withColumn("season", season_of_month(F.month("date")))
    n = F.col("n").cast("double")
    stats = d.groupBy("season").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"), F.avg(n).alias("mean"),
        F.percentile(n, F.array(*[F.lit(x) for x in (0.25, 0.5, 0.75, 0.95)])).alias("_q"))
    stats = stats.select("season", "days", "mean", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3"), F.col("_q")[3].alias("p95"))
    stats = stats.withColumns({"iqr": F.col("q3") - F.col("q1")})
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    whisk = (d.join(stats.select("season", lo.alias("_lo"), hi.alias("_hi")), "season")
             .groupBy("season").agg(
                 F.min(F.when(F.col("n") >= F.col("_lo"), F.col("n"))).alias("lower_whisker"),
                 F.max(F.when(F.col("n") <= F.col("_hi"), F.col("n"))).alias("upper_whisker")))
    out = stats.join(whisk, "season")
    flagged = (d.join(out.select("season", "lower_whisker", "upper_whisker"), "season")
               .groupBy("season").agg(F.count_if((F.col("n") < F.col("lower_whisker"))
                                                 | (F.col("n") > F.col("upper_whisker"))).alias("n_outliers")))
    return out.join(flagged, "season").select(
        "season", "days", "mean", "q1", "median", "q3", "iqr", "p95",
        F.col("lower_whisker").cast("bigint"), F.col("upper_whisker").cast("bigint"),
        F.col("n_outliers").cast("bigint"))


CORRELATION_COLUMNS = ("hour", "month", "day_of_week", "district", "severity_tier", "arrest", "domestic")


def correlation_matrix(df: DataFrame, columns=CORRELATION_COLUMNS, pairwise: bool = False) -> DataFrame:
    """Pearson r for each pair (col_a listed before col_b); flags count as 0/1.

    Listwise deletion by default; `pairwise` drops NULLs per pair instead.
    One aggregation computes every pair.
    """
    src = df.withColumn("severity_tier", severity_tier_expr()) if "severity_tier" in columns else df
    vals = src.select(*[F.col(c).cast("double").alias(c) for c in columns])
    if not pairwise:
        vals = vals.dropna(how="any")
    pairs = list(combinations(columns, 2))
    row = vals.agg(*[pearson(b, a).alias(f"r{i}") for i, (a, b) in enumerate(pairs)])
    body = ", ".join(f"'{a}', '{b}', r{i}" for i, (a, b) in enumerate(pairs))
    return row.selectExpr(f"stack({len(pairs)}, {body}) as (col_a, col_b, r)")


def type_colocation(df: DataFrame, k: int = 8, strong: float = 0.45) -> DataFrame:
    """Correlation across beats of the shares of the k most frequent types.

    Beat x type counts are pivoted to one row per beat (a partial aggregate,
    so a beat holding a large share of rows is combined map-side); the
    correlations of all type pairs are one aggregation over those rows.
    """
    base = df.where(F.col("beat").isNotNull() & F.col("primary_type").isNotNull())
    # beats x types is small and read twice below: aggregate once, store it
    bt = materialise(base.groupBy("beat", "primary_type").agg(F.count(F.lit(1)).alias("n")))
    top = top_k(bt.groupBy("primary_type").agg(F.sum("n").alias("n")), "primary_type", k).collect()
    types = [r["primary_type"] for r in top]
    totals = {r["primary_type"]: r["n"] for r in top}
    names = {t: f"t{i}" for i, t in enumerate(types)}
    grid = (bt.where(F.col("primary_type").isin(*types))
            .groupBy("beat").pivot("primary_type", types).agg(F.sum("n")).fillna(0))
    grid = grid.select("beat", *[F.col(f"`{t}`").alias(names[t]) for t in types])
    total = sum((F.col(names[t]) for t in types), F.lit(0))
    shares = grid.select(*[(F.col(names[t]) / total).alias(names[t]) for t in types])
    pairs = list(combinations(sorted(types), 2))
    row = shares.agg(*[pearson(names[b], names[a]).alias(f"r{i}") for i, (a, b) in enumerate(pairs)])
    rows = []
    for i, (a, b) in enumerate(pairs):
        rows.append(F.struct(F.lit(a).alias("type_a"), F.lit(b).alias("type_b"), F.col(f"r{i}").alias("r"),
                             F.lit(totals[a]).cast("bigint").alias("n_a"),
                             F.lit(totals[b]).cast("bigint").alias("n_b")))
    if not rows:
        return df.sparkSession.createDataFrame(
            [], "type_a string, type_b string, r double, strong boolean, n_a bigint, n_b bigint")
    return (row.select(F.explode(F.array(*rows)).alias("p")).select("p.*")
            .select("type_a", "type_b", "r", (F.abs("r") > strong).alias("strong"), "n_a", "n_b"))


def severity_hour_trend(df: DataFrame, min_rows: int = 50) -> DataFrame:
    """Least squares of severity tier on hour for all, arrested and other rows
    (groups need more than `min_rows`), with R² and the arrest rate.

    A rollup on the arrest flag computes the three groups in one pass.
    """
    base = (df.where(F.col("hour").isNotNull() & F.col("arrest").isNotNull())
            .withColumn("severity_tier", severity_tier_expr().cast("double")))
    y, x = F.col("severity_tier"), F.col("hour").cast("double")
    agg = base.rollup("arrest").agg(
        F.grouping("arrest").alias("_g"), F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"), F.avg(_flag("arrest")).alias("arrest_rate"))
    grp = F.when(F.col("_g") == 1, "all").when(F.col("arrest"), "arrested").otherwise("other")
    return agg.where(F.col("n") > min_rows).select(
        grp.alias("grp"), F.col("n").cast("bigint"), "slope", "intercept", "r2", "arrest_rate")


def arrest_rate_change(df: DataFrame, early_max: int = 2015, late_min: int = 2020, k: int = 12) -> DataFrame:
    """Arrest % per type in an early and a late period and the change in points."""
    base = df.where(F.col("primary_type").isNotNull() & F.col("year").isNotNull() & F.col("arrest").isNotNull())
    a = _flag("arrest")
    per = base.groupBy("primary_type").agg(
        (100.0 * F.avg(F.when(F.col("year") <= early_max, a))).alias("early_pct"),
        (100.0 * F.avg(F.when(F.col("year") >= late_min, a))).alias("late_pct"))
    per = per.where(F.col("early_pct").isNotNull() & F.col("late_pct").isNotNull())
    return (per.orderBy(((F.col("early_pct") + F.col("late_pct")) / 2).desc(), F.col("primary_type"))
            .limit(k).select("primary_type", "early_pct", "late_pct",
                             (F.col("late_pct") - F.col("early_pct")).alias("change_pp")))


def type_share_change(df: DataFrame, top_n: int = 10, years: int = 5) -> DataFrame:
    """Type share (%) in the first and last `years` distinct years (which may
    overlap); the top types by early share, a missing recent share is 0."""
    yt = (df.where(F.col("primary_type").isNotNull() & F.col("year").isNotNull())
          .groupBy("year", "primary_type").agg(F.count(F.lit(1)).alias("n")))
    yr = yt.select("year").distinct().select(
        "year", F.dense_rank().over(Window.orderBy("year")).alias("_up"),
        F.dense_rank().over(Window.orderBy(F.desc("year"))).alias("_down"))
    tagged = yt.join(yr, "year")
    early, recent = F.col("_up") <= years, F.col("_down") <= years
    per = tagged.groupBy("primary_type").agg(
        F.sum(F.when(early, F.col("n")).otherwise(0)).alias("_e"),
        F.sum(F.when(recent, F.col("n")).otherwise(0)).alias("_r"))
    per = per.withColumns({"early_share": 100.0 * F.col("_e") / F.sum("_e").over(_all()),
                           "recent_share": F.coalesce(100.0 * F.col("_r") / F.sum("_r").over(_all()), F.lit(0.0))})
    return (per.orderBy(F.desc("early_share"), "primary_type").limit(top_n)
            .select("primary_type", "early_share", "recent_share"))


def top_types_per_season(df: DataFrame, k: int = 5) -> DataFrame:
    st = (df.where(F.col("season").isNotNull() & F.col("primary_type").isNotNull())
          .groupBy("season", "primary_type").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("season").orderBy(F.desc("n"), "primary_type")
    st = st.withColumns({"_rn": F.row_number().over(w),
                         "season_total": F.sum("n").over(Window.partitionBy("season"))})
    st = st.withColumn("season_share", 100.0 * F.col("season_total") / F.sum("n").over(_all()))
    return st.where(F.col("_rn") <= k).select(
        "season", "primary_type", F.col("n").cast("bigint"), F.col("season_total").cast("bigint"),
        "season_share")


def extreme_groups(df: DataFrame, k: int = 5) -> DataFrame:
    """Peak month, busiest and quietest district, top and bottom community areas."""
    def ranked(counts, key_col, kind, n, ascending=False):
        order = [F.asc("n") if ascending else F.desc("n"), F.asc(key_col)]
        return (counts.orderBy(*order).limit(n)
                .select(F.lit(kind).alias("kind"),
                        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                        F.col(key_col).cast("string").alias("key_value"), F.col("n").cast("bigint")))

    months = value_counts(df.withColumn("ym", F.date_format("ts", "yyyy-MM")), "ym")
    districts = value_counts(df, "district")
    areas = value_counts(df, "community_area")
    parts = [ranked(months, "ym", "peak_month", 1),
             ranked(districts, "district", "busiest_district", 1),
             ranked(districts, "district", "quietest_district", 1, ascending=True),
             ranked(areas, "community_area", "top_area", k),
             ranked(areas, "community_area", "bottom_area", k, ascending=True)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def yoy_change(df: DataFrame, k_types: int = 15, keep: int = 8) -> DataFrame:
    """Year-over-year % change for the types that changed most (latest year dropped)."""
    base = df.where(F.col("primary_type").isNotNull() & F.col("year").isNotNull())
    yt = base.groupBy("year", "primary_type").agg(F.count(F.lit(1)).alias("n"))
    yt = yt.withColumn("_max", F.max("year").over(_all())).where("year < _max").drop("_max")
    # years x types is small and read by every step below: store it once so
    # the incidents are aggregated in one pass, not once per step
    yt = materialise(yt)
    totals = yt.groupBy("primary_type").agg(F.sum("n").alias("n"))
    # at most k_types names: the grid is the observed years times this short list
    types = [r["primary_type"] for r in top_k(totals, "primary_type", k_types).collect()]
    grid = yt.select("year").distinct().withColumn(
        "primary_type", F.explode(F.array(*[F.lit(t) for t in types]) if types else F.array().cast("array<string>")))
    full = grid.join(yt, ["year", "primary_type"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    w = Window.partitionBy("primary_type").orderBy("year")
    prev = F.lag("n").over(w)
    full = full.withColumn("_prev", prev).where(F.col("_prev").isNotNull())
    full = full.withColumn("pct", F.when(F.col("_prev") != 0,
                                         100.0 * (F.col("n") - F.col("_prev")) / F.col("_prev")))
    score = full.groupBy("primary_type").agg(F.avg(F.abs("pct")).alias("_s"))
    chosen = score.orderBy(F.desc_nulls_last("_s"), "primary_type").limit(keep).select("primary_type")
    return full.join(chosen, "primary_type", "left_semi").select(
        F.col("year").cast("int"), "primary_type", F.col("n").cast("bigint"), "pct")


def stacked_bands(df: DataFrame, k: int = 6) -> DataFrame:
    """Stream-graph bands: monthly counts of the top types stacked in rank
    order from a baseline of minus half the month's total."""
    base = df.where(F.col("ts").isNotNull() & F.col("primary_type").isNotNull())
    base = base.withColumn("month_start", F.trunc(F.to_date("ts"), "month"))
    # months x types is small and read by every step below: aggregate the
    # incidents once and store the result
    mt = materialise(base.groupBy("month_start", "primary_type").agg(F.count(F.lit(1)).alias("n")))
    totals = mt.groupBy("primary_type").agg(F.sum("n").alias("n"))
    # at most k names, in frequency order
    types = [r["primary_type"] for r in top_k(totals, "primary_type", k).collect()]
    ranks = F.array(*[F.struct(F.lit(t).alias("primary_type"), F.lit(i + 1).alias("_rank"))
                      for i, t in enumerate(types)]) if types else F.array().cast(
        "array<struct<primary_type:string,_rank:int>>")
    months = mt.select("month_start").distinct()
    counts = mt.where(F.col("primary_type").isin(*types))
    grid = months.withColumn("_t", F.explode(ranks)).select("month_start", "_t.primary_type", "_t._rank")
    full = grid.join(counts, ["month_start", "primary_type"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    wm = Window.partitionBy("month_start")
    below = F.sum("n").over(wm.orderBy("_rank").rowsBetween(Window.unboundedPreceding, -1))
    lower = -F.sum("n").over(wm) / 2.0 + F.coalesce(below, F.lit(0))
    return full.select("month_start", "primary_type", F.col("n").cast("bigint"),
                       lower.cast("double").alias("lower"), (lower + F.col("n")).cast("double").alias("upper"))


def attach_type_arrest_rate(df: DataFrame) -> DataFrame:
    """Each row gets its type's arrest rate (NULL for a NULL type).

    The per-type table is joined without a hint: adaptive execution
    broadcasts it when its measured size is small, and shuffles otherwise.
    """
    rates = (df.where(F.col("primary_type").isNotNull()).groupBy("primary_type")
             .agg(F.avg(_flag("arrest")).alias("type_arrest_rate")))
    return df.join(rates, "primary_type", "left")


def hotspot_label(df: DataFrame, q: float = 0.80) -> DataFrame:
    """is_hotspot = 1 when the row's beat count reaches the linear q-quantile
    of beat counts; a NULL beat gives 0."""
    beats = value_counts(df, "beat").withColumnRenamed("n", "beat_count")
    thr = beats.agg(F.percentile(F.col("beat_count").cast("double"), F.lit(q)).alias("threshold"))
    out = attach_scalar(df.join(beats, "beat", "left"), thr)
    hot = F.coalesce((F.col("beat_count") >= F.col("threshold")).cast("int"), F.lit(0))
    return out.withColumn("is_hotspot", hot)


def minmax_profile(df: DataFrame, k: int = 5, eps: float = 1e-9) -> DataFrame:
    """Min-max scaled hour, month, severity, type arrest rate and district of
    the k most frequent types, over rows with hour, month and district."""
    rated = attach_type_arrest_rate(df)
    base = keep_top_categories(rated, "primary_type", k).withColumn("severity_tier", severity_tier_expr())
    base = base.dropna(subset=["hour", "month", "district"])
    cols = {"hour_s": "hour", "month_s": "month", "severity_s": "severity_tier",
            "rate_s": "type_arrest_rate", "district_s": "district"}
    bounds = base.agg(*[F.min(c).alias(f"_min_{c}") for c in cols.values()],
                      *[F.max(c).alias(f"_max_{c}") for c in cols.values()])
    j = attach_scalar(base, bounds)
    return j.select("id", "primary_type", *[
        ((F.col(c) - F.col(f"_min_{c}")) / (F.col(f"_max_{c}") - F.col(f"_min_{c}") + eps)).alias(name)
        for name, c in cols.items()])


def standard_scale(df: DataFrame, columns=("hour", "month", "day_of_week", "district")) -> DataFrame:
    """(x - mean) / population std over rows with all columns; constant gives 0."""
    base = df.dropna(subset=list(columns))
    stats = base.agg(*[F.avg(c).alias(f"_m_{c}") for c in columns],
                     *[F.stddev_pop(c).alias(f"_s_{c}") for c in columns])
    j = attach_scalar(base, stats)
    return j.select("id", *[
        F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).otherwise(0.0).alias(f"{c}_z")
        for c in columns])


def cyclical_features(df: DataFrame) -> DataFrame:
    """sin/cos of 2*pi*v/P for hour (24), weekday (7) and month (12); NULL as 0."""
    def enc(c, period):
        v = F.coalesce(F.col(c), F.lit(0)).cast("double")
        a = 2 * F.pi() * v / period
        return F.sin(a), F.cos(a)

    hs, hc = enc("hour", 24)
    ds, dc = enc("day_of_week", 7)
    ms, mc = enc("month", 12)
    return df.select("id", hs.alias("hour_sin"), hc.alias("hour_cos"), ds.alias("dow_sin"),
                     dc.alias("dow_cos"), ms.alias("month_sin"), mc.alias("month_cos"))


def top_types_list(df: DataFrame, k: int) -> list:
    return top_values_list(df, "primary_type", k)
