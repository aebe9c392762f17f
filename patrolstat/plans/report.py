"""One job that writes every descriptive table of the analysis table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from patrolstat.operators import describe as D
from patrolstat.operators import quality as Q
from patrolstat.operators import ranking as R
from patrolstat.operators import series as TS
from patrolstat.session import materialise
from patrolstat.operators.spatial import area_counts
from patrolstat.plans.tables import clean, features
from patrolstat.session import scratch_path


def descriptive_tables(incidents: DataFrame, feats: DataFrame) -> dict[str, DataFrame]:
    """Every descriptive table, keyed by output name."""
    daily = D.daily_counts(incidents)
    return {
        "annual_counts": D.annual_counts(incidents, drop_last=True),
        "monthly_seasonality": D.monthly_seasonality(incidents),
        "weekday_counts": D.weekday_counts(incidents),
        "hourly_counts": D.hourly_counts(incidents),
        "top_types": R.top_values(incidents, "primary_type", 15),
        "top_districts": R.top_values(incidents, "district", 20),
        "top_blocks": R.top_values(incidents, "block", 10),
        "arrest_rate_by_type": D.arrest_rate_by_type(incidents),
        "arrest_split_by_type": D.arrest_split_by_type(incidents),
        "domestic_by_year": D.domestic_by_year(incidents),
        "hour_weekday_matrix": D.hour_weekday_matrix(incidents),
        "year_month_matrix": D.year_month_matrix(incidents),
        "district_profile": D.district_profile(incidents),
        "daily_counts": daily,
        "weekend_vs_weekday": D.weekend_vs_weekday(daily),
        "severity_distribution": D.severity_distribution(incidents),
        "season_daily_distribution": D.season_daily_distribution(daily),
        "correlation_matrix": D.correlation_matrix(incidents),
        "type_colocation": D.type_colocation(incidents),
        "severity_hour_trend": D.severity_hour_trend(incidents),
        "arrest_rate_change": D.arrest_rate_change(incidents),
        "type_share_change": D.type_share_change(incidents),
        "top_types_per_season": D.top_types_per_season(incidents),
        "extreme_groups": D.extreme_groups(incidents),
        "yoy_change": D.yoy_change(incidents),
        "stacked_bands": D.stacked_bands(incidents),
        "monthly_series": TS.resample_counts(incidents, (), "month"),
        "moving_average_12": TS.moving_average(TS.resample_counts(incidents, (), "month"), (), 12),
        "null_summary": Q.null_summary(incidents),
        "district_counts": area_counts(incidents, feats, "district"),
    }


def run_descriptive_report(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """Write each descriptive table under `out_dir/<name>` (Parquet) from one
    checkpointed copy of the analysis table; returns (table, rows, path)."""
    out_dir = out_dir or scratch_path(spark, "descriptive_report", uuid.uuid4().hex)
    inc = materialise(clean(spark, tables_dir))
    feats = materialise(features(spark, tables_dir))
    rows = []
    for name, df in descriptive_tables(inc, feats).items():
        path = f"{out_dir}/{name}"
        df.write.parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "table string, rows bigint, path string")


def descriptive_report(spark, tables_dir):
    return run_descriptive_report(spark, tables_dir)
