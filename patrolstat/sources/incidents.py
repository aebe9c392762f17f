"""Reading the raw incident export and giving it the declared typed schema."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patrolstat.functions.text import (
    clean_text, nan_to_null, parse_flag, parse_timestamp, whole_number,
)
from patrolstat.presets import REQUIRED_RAW_COLUMNS

# The raw export: every field is text except the id and the coordinates.
RAW_COLUMNS = (
    "id", "case_number", "date", "block", "iucr", "primary_type", "description",
    "location_description", "arrest", "domestic", "beat", "district", "ward",
    "community_area", "fbi_code", "x_coordinate", "y_coordinate", "year",
    "updated_on", "latitude", "longitude", "location",
)

RAW_CSV_SCHEMA = T.StructType([
    T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS
])

TEXT_COLUMNS = ("case_number", "block", "iucr", "primary_type", "description",
                "location_description", "fbi_code", "location")
INT_COLUMNS = ("beat", "district", "ward", "community_area",
               "x_coordinate", "y_coordinate", "year")

# The typed incident table, in column order.
TYPED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("case_number", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("block", T.StringType()),
    T.StructField("iucr", T.StringType()),
    T.StructField("primary_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("location_description", T.StringType()),
    T.StructField("arrest", T.BooleanType()),
    T.StructField("domestic", T.BooleanType()),
    T.StructField("beat", T.IntegerType()),
    T.StructField("district", T.IntegerType()),
    T.StructField("ward", T.IntegerType()),
    T.StructField("community_area", T.IntegerType()),
    T.StructField("fbi_code", T.StringType()),
    T.StructField("x_coordinate", T.IntegerType()),
    T.StructField("y_coordinate", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("updated_on", T.TimestampNTZType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("location", T.StringType()),
])
TYPED_COLUMNS = tuple(f.name for f in TYPED_SCHEMA.fields)


def conform_columns(df: DataFrame) -> DataFrame:
    """Rename export headers such as 'Case Number' to snake_case ('case_number')."""
    def snake(name: str) -> str:
        return re.sub(r"\W+", "_", name.strip()).strip("_").lower()
    return df.select(*[F.col(f"`{c}`").alias(snake(c)) for c in df.columns])


def require_columns(df: DataFrame, required=REQUIRED_RAW_COLUMNS) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"incident table lacks required columns: {missing}")


def typed_incidents(raw: DataFrame, keep=()) -> DataFrame:
    """Give raw export rows the declared schema; unreadable values become NULL.

    One output row per input row (repeats kept). Text loses outer white
    space and empty text is NULL; flags accept only true/True/false/False;
    area ids accept whole numbers such as '0111' or '35.0'; NaN coordinates
    are NULL. Missing optional columns come out as NULL. Columns named in
    `keep` are passed through unchanged after the typed ones.
    """
    require_columns(raw)
    have = set(raw.columns)

    def src(name):
        return F.col(name) if name in have else F.lit(None).cast("string")

    exprs = {
        "id": src("id").try_cast("bigint"),
        "ts": parse_timestamp(src("date")),
        "arrest": parse_flag(src("arrest")),
        "domestic": parse_flag(src("domestic")),
        "updated_on": parse_timestamp(src("updated_on")),
        "latitude": nan_to_null(src("latitude").try_cast("double")),
        "longitude": nan_to_null(src("longitude").try_cast("double")),
    }
    for c in TEXT_COLUMNS:
        exprs[c] = clean_text(src(c).cast("string"))
    for c in INT_COLUMNS:
        exprs[c] = whole_number(src(c).cast("string"))
    return raw.select(*[exprs[c].cast(TYPED_SCHEMA[c].dataType).alias(c) for c in TYPED_COLUMNS], *keep)


def read_raw_parquet(spark: SparkSession, path: str) -> DataFrame:
    """The raw export stored as Parquet (text columns, double coordinates)."""
    return spark.read.parquet(path)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw export as CSV with a header row, read as text with a declared
    schema (no inference pass over the data)."""
    head = spark.read.option("header", True).option("escape", '"').csv(path).columns
    df = (spark.read.option("header", True).option("escape", '"')
          .schema(T.StructType([T.StructField(c, T.StringType()) for c in head]))
          .csv(path))
    return conform_columns(df)


def load_typed(spark: SparkSession, path: str) -> DataFrame:
    """Typed incidents from a raw Parquet export, each with its place in the export.

    The place (file, then row) settles which of several versions of an incident
    stays where nothing else does, so reading a few columns is enough to decide.
    """
    place = F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    return typed_incidents(read_raw_parquet(spark, path).select("*", place.alias("_tie")), keep=("_tie",))
