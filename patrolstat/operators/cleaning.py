"""Row-reducing and repairing operators of the cleaning job.

All are `DataFrame -> DataFrame` and compose with `DataFrame.transform`.
Deduplication uses `row_number() == 1` windows; Spark plans those with a
partial group limit before the shuffle, so a hot key (for instance many
NULL case numbers) collapses on the map side instead of in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patrolstat import presets
from patrolstat.functions.calendar import calendar_columns
from patrolstat.functions.lookup import (
    code_mismatch_expr, location_category_expr, location_group_expr,
)


def drop_unlocated(df: DataFrame, columns=("location", "latitude", "longitude")) -> DataFrame:
    """Keep rows whose location columns are all present."""
    cols = [c for c in columns if c in df.columns]
    return df.dropna(how="any", subset=cols)


#: Column that settles ties between rows: the place in the export, or else a row hash.
TIE = "_tie"


def with_tie(df: DataFrame) -> DataFrame:
    """Adds the tie-break column if there is none, so that the windows that
    follow need no other column for it and shuffle only what the query asks for."""
    return df.withColumn(TIE, _tie(df))


def _tie(df: DataFrame) -> Column:
    """The last tie-break of the deduplicating windows.

    Rows that tie on every ordering key but differ elsewhere (a copy with
    one field blanked, say) are resolved by their place in the export, which
    `sources.incidents.load_typed` adds. Without it a hash of every column
    decides. Either way a recomputed stage can never keep a different row than
    the one downstream stages already saw.
    """
    return F.col(TIE) if TIE in df.columns else F.xxhash64(*[F.col(c) for c in df.columns])


def latest_version_per_id(df: DataFrame, key="id", version="updated_on", tiebreak=()) -> DataFrame:
    """One row per id: the latest `updated_on` (NULL is oldest), then the
    latest of the `tiebreak` columns (for example the export date), then the
    place in the export (see `_tie`); exact copies collapse."""
    order = ([F.col(version).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tiebreak]
             + [_tie(df)])
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def dedup_first_case(df: DataFrame, key="case_number", order_by=("id",),
                     version="updated_on") -> DataFrame:
    """Keep the first row per case number: lowest id, then the latest version,
    then the place in the export (see `_tie`).

    All NULL case numbers form one group that keeps one row, as a pandas
    `drop_duplicates` would.
    """
    order = [F.col(c).asc_nulls_last() for c in order_by]
    if version in df.columns:
        order.append(F.col(version).desc_nulls_last())
    order.append(_tie(df))
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def box_condition(variant: str = "cleaner", box=None) -> Column:
    """Filter condition of one of the city boxes.

    cleaner: closed box; a zero or out-of-box coordinate drops the row, but a
    missing coordinate keeps it. map / density: open boxes that drop NULLs.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    if variant == "cleaner":
        lat_min, lat_max, lon_min, lon_max = box or presets.CLEANER_BOX
        bad_lat = lat.isNotNull() & ((lat == 0) | ~lat.between(lat_min, lat_max))
        bad_lon = lon.isNotNull() & ((lon == 0) | ~lon.between(lon_min, lon_max))
        return ~(bad_lat | bad_lon)
    if variant in ("map", "density"):
        lat_min, lat_max, lon_min, lon_max = box or (
            presets.MAP_BOX if variant == "map" else presets.DENSITY_BOX)
        return F.coalesce((lat > lat_min) & (lat < lat_max)
                          & (lon > lon_min) & (lon < lon_max), F.lit(False))
    raise ValueError(f"unknown box variant {variant!r}")


def filter_city_box(df: DataFrame, variant: str = "cleaner", box=None) -> DataFrame:
    """Keep rows inside the chosen city box; rows are unchanged."""
    return df.where(box_condition(variant, box))


def district_from_beat(beat="beat", district="district", rule: str = "div") -> Column:
    """District filled from the beat: `beat div 100`, or with rule='prefix' the
    first two digits of the unpadded beat (111 gives 11)."""
    b = F.col(beat)
    if rule == "div":
        derived = F.floor(b / 100).cast("int")
    elif rule == "prefix":
        derived = F.substring(b.cast("string"), 1, 2).cast("int")
    else:
        raise ValueError(f"unknown district rule {rule!r}")
    return F.coalesce(F.col(district), derived)


def impute_district(df: DataFrame, rule: str = "div", out: str = "district") -> DataFrame:
    return df.withColumn(out, district_from_beat(rule=rule))


def add_location_category(df: DataFrame) -> DataFrame:
    return df.withColumn("location_category", location_category_expr("location_description"))


def add_location_group(df: DataFrame, preset: str = "library") -> DataFrame:
    return df.withColumn("location_group", location_group_expr("location_description", preset))


def add_code_mismatch(df: DataFrame) -> DataFrame:
    return df.withColumn("code_mismatch", code_mismatch_expr())


def add_calendar(df: DataFrame, ts: str = "ts", columns=None) -> DataFrame:
    """Add (or overwrite) the calendar columns of `ts`; `year` is recomputed."""
    cal = calendar_columns(ts)
    wanted = columns or list(cal)
    return df.withColumns({c: cal[c] for c in wanted})


def add_severity(df: DataFrame) -> DataFrame:
    from patrolstat.functions.lookup import severity_rank_expr, severity_tier_expr
    return df.withColumns({"severity_tier": severity_tier_expr(),
                           "severity_rank": severity_rank_expr()})


def segment_flags(df: DataFrame, night_hours=presets.NIGHT_HOURS,
                  violent_types=presets.VIOLENT_TYPES) -> DataFrame:
    """is_night (hour in the night list) and is_violent (exact type in the list)."""
    return df.withColumns({
        "is_night": F.coalesce(F.col("hour").isin(*night_hours), F.lit(False)),
        "is_violent": F.coalesce(F.col("primary_type").isin(*violent_types), F.lit(False)),
    })


def parse_policy(df: DataFrame, text_col: str, out: str, on_error: str = "null") -> DataFrame:
    """Apply an error policy to a parsed timestamp column.

    null: keep NULL; drop: remove rows whose text did not parse (blank text
    included); raise: fail the job when any non-blank text does not parse.
    """
    if on_error == "null":
        return df
    if on_error == "drop":
        return df.where(F.col(out).isNotNull())
    if on_error == "raise":
        blank = F.coalesce(F.regexp_replace(F.col(text_col), r"^\s+|\s+$", "") == "", F.lit(True))
        return df.withColumn(out, F.when(
            F.col(out).isNull() & ~blank,
            F.raise_error(F.concat(F.lit("unparsable time: "), F.col(text_col)))
        ).otherwise(F.col(out)))
    raise ValueError(f"unknown on_error policy {on_error!r}")
