"""Incidents that lie close together: likely double reports, and places and months with more than chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstat.operators.history import wall_micros

#: Cells of a hundredth of a degree that cover the city: first and last, west to east and south to north.
CITY_CELLS = ((-8795, -8750), (4160, 4205))


def soft_duplicates(incidents: DataFrame) -> DataFrame:
    """Groups of incidents of one type on one block and day: their number, ids and the minutes they are spread over."""
    keys = [F.to_date("ts").alias("date"), "block", "primary_type"]
    rows = incidents.select("id", wall_micros("ts").alias("t"), *keys).dropna(subset=["date", "block", "primary_type"])
    return rows.groupBy("date", "block", "primary_type").agg(
        F.count("*").alias("n"), F.sort_array(F.collect_list("id")).alias("ids"),
        ((F.max("t") - F.min("t")) / 60_000_000).alias("minutes_apart")).where("n > 1")


def space_time_hotspots(incidents: DataFrame, cells=CITY_CELLS) -> DataFrame:
    """Getis-Ord Gi* of each map cell and month with incidents, over a cube of all cells and months.

    Neighbours differ by at most one cell and one month. Empty cells count in the mean and the deviation, but are
    never built: after the first count, the work depends on the number of occupied cells alone.
    """
    (west, east), (south, north) = cells
    counts = incidents.select(
        F.floor(100 * F.col("longitude")).cast("int").alias("cell_x"), F.floor(100 * F.col("latitude")).cast("int").alias("cell_y"),
        (12 * F.year("ts") + F.month("ts") - 1).alias("m")).dropna() \
        .where(F.col("cell_x").between(west, east) & F.col("cell_y").between(south, north)) \
        .groupBy("cell_x", "cell_y", "m").agg(F.count("*").alias("n"))

    area = (east - west + 1) * (north - south + 1)
    cube = counts.agg(F.min("m").alias("first"), F.max("m").alias("last"), F.sum("n").alias("total"),
                      F.sum(F.col("n") * F.col("n")).alias("squares")) \
        .withColumn("size", (F.col("last") - F.col("first") + 1) * F.lit(area).cast("double")).withColumn("mean", F.col("total") / F.col("size")) \
        .withColumn("deviation", F.sqrt(F.greatest(F.col("squares") / F.col("size") - F.col("mean") * F.col("mean"), F.lit(0.0))))

    spread = counts
    for axis in ("cell_x", "cell_y", "m"):
        spread = spread.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    around = spread.groupBy("cell_x", "cell_y", "m").agg(F.sum("n").alias("near"))

    def width(axis: str, first, last):
        return 3 - (F.col(axis) == first).cast("int") - (F.col(axis) == last).cast("int")

    scored = counts.join(around, ["cell_x", "cell_y", "m"]).crossJoin(F.broadcast(cube)).withColumn(
        "k", width("cell_x", west, east) * width("cell_y", south, north) * width("m", F.col("first"), F.col("last")))
    return scored.select(
        "cell_x", "cell_y", F.make_date(F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1)).alias("month"), "n",
        F.expr("try_divide(near - k * mean, deviation * sqrt((size * k - k * k) / (size - 1)))").alias("z"))
