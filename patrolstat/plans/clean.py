"""The cleaning jobs: raw export to the analysis table.

`clean_incidents` is one lazy plan: scan, two deduplicating shuffles (by id,
then by case number), the box filter, broadcast polygon join, projections.
`run_clean_job` adds the write, the NULL report and row counts that are
collected with `DataFrame.observe` during the write itself, so logging them
costs no extra pass over the data.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from patrolstat.operators import cleaning as C
from patrolstat.operators.spatial import spatial_impute
from patrolstat.session import stored as store
from patrolstat.sources.boundaries import boundary_features
from patrolstat.sources.incidents import TYPED_COLUMNS, load_typed

log = logging.getLogger(__name__)

CALENDAR_EXTRA = ("quarter", "month", "month_name", "day", "hour",
                  "day_of_week", "day_name", "is_weekend", "season")
CLEAN_COLUMNS = TYPED_COLUMNS + ("location_category", "code_mismatch") + CALENDAR_EXTRA


def _count(df: DataFrame, obs: Observation | None) -> DataFrame:
    return df if obs is None else df.observe(obs, F.count(F.lit(1)).alias("rows"))


def clean_incidents(typed: DataFrame, features: DataFrame, observations: dict | None = None) -> DataFrame:
    """Full cleaning of typed incidents.

    Latest version per id; lowest id per case number (NULL case numbers are
    one group); cleaner box (missing coordinates stay); ward, community area
    and beat from the containing boundary, then district from beat; location
    category, code-mismatch flag and calendar columns (year from ts).
    Running it on its own output changes nothing.
    """
    obs = observations or {}
    df = C.with_tie(_count(typed.select(*(c for c in typed.columns if c in (*TYPED_COLUMNS, C.TIE))), obs.get("input")))
    df = _count(C.latest_version_per_id(df), obs.get("per_id"))
    return clean_latest_versions(df, features, obs)


def clean_latest_versions(df: DataFrame, features: DataFrame, observations: dict | None = None) -> DataFrame:
    """The cleaning steps after the per-id reduction: lowest id per case,
    box filter, imputation and enrichment. Takes one typed row per id."""
    obs = observations or {}
    kept = [c for c in df.columns if c in (*TYPED_COLUMNS, C.TIE)]
    df = _count(C.dedup_first_case(df.select(*kept)), obs.get("per_case"))
    df = _count(C.filter_city_box(df, "cleaner"), obs.get("in_box"))
    return clean_rows(df, features)


def clean_rows(df: DataFrame, features: DataFrame) -> DataFrame:
    """The steps that look at one row alone: filling in areas and enrichment.
    Columns that aren't part of the analysis table follow unchanged."""
    return enrich_rows(spatial_impute(df, features))


def enrich_rows(df: DataFrame) -> DataFrame:
    """Adds district, location category, code mismatch and calendar columns."""
    more = [c for c in df.columns if c not in (*CLEAN_COLUMNS, C.TIE)]
    df = C.impute_district(df)
    df = C.add_location_category(df)
    df = C.add_code_mismatch(df)
    df = C.add_calendar(df)
    return df.select(*CLEAN_COLUMNS, *more)


def load_clean(spark: SparkSession, raw_path: str, shapes_path: str) -> DataFrame:
    """Clean incidents straight from the raw export and the boundary table."""
    typed = load_typed(spark, raw_path)
    feats = boundary_features(spark.read.parquet(shapes_path))
    return clean_incidents(typed, feats)


def run_clean_job(spark: SparkSession, raw_path: str, shapes_path: str, out_path: str,
                  report_path: str | None = None) -> dict:
    """Write the analysis table partitioned by year, plus its NULL report.

    Returns the row counts around each reduction step.
    """
    from patrolstat.operators.quality import null_summary

    names = ("input", "per_id", "per_case", "in_box")
    observations = {n: Observation(n) for n in names}
    typed = load_typed(spark, raw_path)
    feats = boundary_features(spark.read.parquet(shapes_path))
    clean = clean_incidents(typed, feats, observations)
    clean.write.mode("overwrite").partitionBy("year").parquet(out_path)
    counts = {n: observations[n].get["rows"] for n in names}
    for before, after in zip(names, names[1:]):
        log.info("%s -> %s: %d -> %d rows", before, after, counts[before], counts[after])
    if report_path:
        stored = read_clean_table(spark, out_path)
        null_summary(stored).coalesce(1).write.mode("overwrite").option("header", True).csv(report_path)
    return counts


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored analysis table back in its canonical column order."""
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)


BASIC_COLUMNS = ("id", "case_number", "ts", "primary_type", "arrest", "domestic", "beat",
                 "district", "ward", "community_area", "latitude", "longitude", "year",
                 "month", "hour", "day_of_week", "season", "location_group")


def clean_incidents_basic(typed: DataFrame, train_frac: float = 0.8) -> DataFrame:
    """The lighter cleaning of the analysis scripts, with a train/test split.

    Drops unlocated rows first, then keeps the lowest id per case number, so a
    located duplicate can replace an unlocated first row; then drops rows whose
    time did not parse; adds calendar columns and the case-sensitive location
    group; `split` marks the earliest share of rows by (ts, id) as train.
    """
    from patrolstat.operators.ranking import temporal_split

    df = C.drop_unlocated(typed)
    df = C.dedup_first_case(df)
    df = df.where(F.col("ts").isNotNull())
    df = C.add_calendar(df)
    df = C.add_location_group(df, "script")
    df = temporal_split(store(df), train_frac)  # read several times
    return df.select(*BASIC_COLUMNS, "split")


def run_clean_basic_job(spark: SparkSession, raw_path: str, out_dir: str,
                        train_frac: float = 0.8) -> DataFrame:
    """Write the cleaned table and its train and test parts as CSV with headers,
    and log the NULL counts of columns that have NULLs and the location groups."""
    from patrolstat.operators.quality import null_summary

    table = clean_incidents_basic(load_typed(spark, raw_path), train_frac)
    table.write.mode("overwrite").option("header", True).csv(os.path.join(out_dir, "cleaned"))
    stored = (spark.read.option("header", True).schema(table.schema)
              .csv(os.path.join(out_dir, "cleaned")))
    for part in ("train", "test"):
        (table.where(F.col("split") == part).drop("split").write.mode("overwrite")
         .option("header", True).csv(os.path.join(out_dir, part)))
    for r in null_summary(table).where("n_null > 0").collect():
        log.info("NULLs in %s: %d (%.2f%%)", r["column_name"], r["n_null"], r["pct_null"])
    for r in table.groupBy("location_group").count().orderBy(F.desc("count")).collect():
        log.info("location group %s: %d", r["location_group"], r["count"])
    return stored
