"""Each query with a reference statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from patrolstat.plans import descriptive as D
from patrolstat.plans import history as H
from patrolstat.plans import models as MO
from patrolstat.plans import series as SE
from patrolstat.plans import tables as T
from sqlcheck import assert_same

CASES = {
    "typed_incidents": (T.typed_incidents, T.TYPED_INCIDENTS_SQL),
    "clean_incidents": (T.clean_incidents, T.CLEAN_INCIDENTS_SQL),
    "spatial_impute": (T.spatial_impute, T.SPATIAL_IMPUTE_SQL),
    "boundary_features": (T.boundary_features, T.BOUNDARY_FEATURES_SQL),
    "area_counts": (T.area_counts, T.AREA_COUNTS_SQL),
    "drop_unlocated": (T.drop_unlocated, T.DROP_UNLOCATED_SQL),
    "dedup_first_case": (T.dedup_first_case, T.DEDUP_FIRST_CASE_SQL),
    "parse_timestamps": (T.parse_timestamps, T.PARSE_TIMESTAMPS_SQL),
    "filter_city_box": (T.filter_city_box, T.FILTER_CITY_BOX_SQL),
    "impute_district": (T.impute_district, T.IMPUTE_DISTRICT_SQL),
    "location_group": (T.location_group, T.LOCATION_GROUP_SQL),
    "location_category": (T.location_category, T.LOCATION_CATEGORY_SQL),
    "code_mismatch_flag": (T.code_mismatch_flag, T.CODE_MISMATCH_FLAG_SQL),
    "calendar_features": (T.calendar_features, T.CALENDAR_FEATURES_SQL),
    "severity_scores": (T.severity_scores, T.SEVERITY_SCORES_SQL),
    "segment_flags": (T.segment_flags, T.SEGMENT_FLAGS_SQL),
    "null_summary": (T.null_summary, T.NULL_SUMMARY_SQL),
    "annual_counts": (D.annual_counts, D.ANNUAL_COUNTS_SQL),
    "monthly_seasonality": (D.monthly_seasonality, D.MONTHLY_SEASONALITY_SQL),
    "weekday_counts": (D.weekday_counts, D.WEEKDAY_COUNTS_SQL),
    "hourly_counts": (D.hourly_counts, D.HOURLY_COUNTS_SQL),
    "arrest_rate_by_type": (D.arrest_rate_by_type, D.ARREST_RATE_BY_TYPE_SQL),
    "arrest_split_by_type": (D.arrest_split_by_type, D.ARREST_SPLIT_BY_TYPE_SQL),
    "domestic_by_year": (D.domestic_by_year, D.DOMESTIC_BY_YEAR_SQL),
    "hour_weekday_matrix": (D.hour_weekday_matrix, D.HOUR_WEEKDAY_MATRIX_SQL),
    "year_month_matrix": (D.year_month_matrix, D.YEAR_MONTH_MATRIX_SQL),
    "district_profile": (D.district_profile, D.DISTRICT_PROFILE_SQL),
    "district_month_panel": (D.district_month_panel, D.DISTRICT_MONTH_PANEL_SQL),
    "daily_counts": (D.daily_counts, D.DAILY_COUNTS_SQL),
    "weekend_vs_weekday": (D.weekend_vs_weekday, D.WEEKEND_VS_WEEKDAY_SQL),
    "severity_distribution": (D.severity_distribution, D.SEVERITY_DISTRIBUTION_SQL),
    "season_daily_distribution": (D.season_daily_distribution, D.SEASON_DAILY_DISTRIBUTION_SQL),
    "correlation_matrix": (D.correlation_matrix, D.CORRELATION_MATRIX_SQL),
    "severity_hour_trend": (D.severity_hour_trend, D.SEVERITY_HOUR_TREND_SQL),
    "arrest_rate_change": (D.arrest_rate_change, D.ARREST_RATE_CHANGE_SQL),
    "type_share_change": (D.type_share_change, D.TYPE_SHARE_CHANGE_SQL),
    "top_types_per_season": (D.top_types_per_season, D.TOP_TYPES_PER_SEASON_SQL),
    "attach_type_arrest_rate": (D.attach_type_arrest_rate, D.ATTACH_TYPE_ARREST_RATE_SQL),
    "cyclical_features": (D.cyclical_features, D.CYCLICAL_FEATURES_SQL),
    "keep_top_categories": (D.keep_top_categories, D.KEEP_TOP_CATEGORIES_SQL),
    "top_values": (D.top_values, D.TOP_VALUES_SQL),
    "temporal_split": (D.temporal_split, D.TEMPORAL_SPLIT_SQL),
    "hotspot_label": (D.hotspot_label, D.HOTSPOT_LABEL_SQL),
    "extreme_groups": (D.extreme_groups, D.EXTREME_GROUPS_SQL),
    "type_colocation": (D.type_colocation, D.TYPE_COLOCATION_SQL),
    "nullity_correlation": (T.nullity_correlation, T.NULLITY_CORRELATION_SQL),
    "one_hot_encode": (MO.one_hot_encode, MO.ONE_HOT_ENCODE_SQL),
    "ordinal_encode": (MO.ordinal_encode, MO.ORDINAL_ENCODE_SQL),
    "standard_scale": (D.standard_scale, D.STANDARD_SCALE_SQL),
    "minmax_profile": (D.minmax_profile, D.MINMAX_PROFILE_SQL),
    "holiday_flag": (T.holiday_flag, D.HOLIDAY_FLAG_SQL),
    "lag_features": (SE.lag_features, SE.LAG_FEATURES_SQL),
    "rolling_features": (SE.rolling_features, SE.ROLLING_FEATURES_SQL),
    "resample_counts": (SE.resample_counts, SE.RESAMPLE_COUNTS_SQL),
    "moving_average": (SE.moving_average, SE.MOVING_AVERAGE_SQL),
    "forecast_features": (SE.forecast_features, SE.FORECAST_FEATURES_SQL),
    "regression_metrics": (SE.regression_metrics, SE.REGRESSION_METRICS_SQL),
    "confusion_matrix": (SE.confusion_matrix, SE.CONFUSION_MATRIX_SQL),
    "roc_auc": (SE.roc_auc, SE.ROC_AUC_SQL),
    "multiclass_auc": (SE.multiclass_auc, SE.MULTICLASS_AUC_SQL),
    "beat_type_series": (SE.beat_type_series, SE.BEAT_TYPE_SERIES_SQL),
    "soft_duplicates": (H.soft_duplicates, H.SOFT_DUPLICATES_SQL),
    "prior_activity": (H.prior_activity, H.PRIOR_ACTIVITY_SQL),
    "space_time_hotspots": (H.space_time_hotspots, H.SPACE_TIME_HOTSPOTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf001), sql, sf001)
