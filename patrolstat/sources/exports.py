"""Loading daily CSV exports, whose headers vary, into one typed landing table.

A store folder holds `rows/load=<name>`, one folder for each load, and `log`,
one row for each file and load. A load counts once its files are in the log,
which is written last. So a load that was stopped leaves nothing behind that
readers see, and its files are picked up again.
"""

from __future__ import annotations

import csv
import logging
import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from patrolstat.presets import COLUMN_ALIASES, REQUIRED_RAW_COLUMNS
from patrolstat.sources.incidents import RAW_COLUMNS, TYPED_COLUMNS, TYPED_SCHEMA, typed_incidents

log = logging.getLogger(__name__)

LANDED = tuple(c for c in TYPED_COLUMNS if c not in ("x_coordinate", "y_coordinate", "year", "location"))
LOG = "file string, export_date date, rows bigint, load string, missing array<string>"
#: Quotes inside quoted fields are doubled; line breaks and outer blanks belong to the field.
_CSV = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def resolve(header: list[str]) -> dict[str, int]:
    """The position of each known column in a header, by its own name or else by an alias; case and blanks don't matter."""
    names = [re.sub(r"[\s_]+", "_", name.removeprefix("\ufeff").strip().lower()) for name in header]
    found = {}
    for column in RAW_COLUMNS:
        for name in (column, *COLUMN_ALIASES.get(column, ())):
            if name in names:
                found[column] = names.index(name)
                break
    return found


def headers(spark: SparkSession, files: list[str]) -> dict[str, str]:
    """The first line of each file."""
    lines = spark.read.text(files).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                                          F.monotonically_increasing_id().alias("at"))
    first = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    return {r["file"]: r["header"] for r in first.collect()}


def load_exports(spark: SparkSession, exports: str, store: str) -> DataFrame:
    """Adds the CSV files below `exports` that `store` doesn't have yet, and returns the log of this load.

    The export date is the date in a file's path. A file that lacks a required column is refused: the log names the
    column, and the file is tried again next time. Unreadable values become NULL.
    """
    spark.createDataFrame([], LOG).write.mode("ignore").parquet(f"{store}/log")
    known = spark.read.schema(LOG).parquet(f"{store}/log").where(F.size("missing") == 0).select("file")
    there = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option("recursiveFileLookup", True).load(exports) \
        .where("length > 0").select(F.col("_metadata.file_path").alias("file"), "path")
    files = {r["file"]: r["path"] for r in there.join(known, "file", "left_anti").collect()}
    load = uuid.uuid4().hex
    by_header: dict[str, list[str]] = {}
    for file, header in (headers(spark, list(files.values())) if files else {}).items():
        by_header.setdefault(header, []).append(file)

    tables, entries = [], []
    for header, group in sorted(by_header.items()):
        names = next(csv.reader([header]))
        at = resolve(names)
        missing = [c for c in REQUIRED_RAW_COLUMNS if c not in at]
        entries += [(file, missing) for file in group]
        if missing:
            log.warning("refused %s: no column for %s", ", ".join(group), ", ".join(missing))
            continue
        rows = spark.read.options(**_CSV).schema(", ".join(f"c{k} string" for k in range(len(names)))).csv([files[file] for file in group])
        raw = rows.select(*(F.col(f"c{k}").alias(column) for column, k in at.items()), F.col("_metadata.file_path").alias("_file"))
        tables.append(typed_incidents(raw, keep=("_file",)))
    date = F.regexp_extract("file", r".*(\d{4}-\d{2}-\d{2})", 1).try_cast("date")
    done = spark.createDataFrame(entries, "file string, missing array<string>").withColumns({"export_date": date, "load": F.lit(load)})
    if tables:
        path = f"{store}/rows/load={load}"
        reduce(DataFrame.union, tables).write.parquet(path)
        counts = spark.read.parquet(path).groupBy(F.col("_file").alias("file")).agg(F.count("*").alias("rows"))
        done = done.join(counts, "file", "left")
    else:
        done = done.withColumn("rows", F.lit(None).cast("bigint"))
    rows = F.when(F.size("missing") == 0, F.coalesce("rows", F.lit(0).cast("bigint")))
    entries = done.select("file", "export_date", rows.alias("rows"), "load", "missing").collect()  # a row per file
    if entries:
        for r in entries:
            log.info("%s: %s rows", r["file"], r["rows"])
        spark.createDataFrame(entries, LOG).coalesce(1).write.mode("append").parquet(f"{store}/log")
    return spark.read.schema(LOG).parquet(f"{store}/log").where(F.col("load") == load)


def landed(spark: SparkSession, store: str) -> DataFrame:
    """The landing table: a typed row for each delivered row of the files in the log."""
    files = spark.read.schema(LOG).parquet(f"{store}/log").where(F.size("missing") == 0)
    loads = [r["load"] for r in files.where("rows > 0").select("load").distinct().collect()]
    if not loads:
        return spark.createDataFrame([], StructType([StructField("export_date", DateType()), *(TYPED_SCHEMA[c] for c in LANDED)]))
    rows = spark.read.parquet(*(f"{store}/rows/load={load}" for load in loads))
    return rows.join(files.select(F.col("file").alias("_file"), "export_date"), "_file").select("export_date", *LANDED)
