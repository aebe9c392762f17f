"""Mixing sources to target weights by weighted fair queueing.

Each source is served in shuffled order. A document's virtual finish time is
the number of its source's words served up to its end, divided by the source's
target, so sources with a larger target advance faster. Sorting all documents
by finish time and stopping at the total budget gives every source its share.
A source that is asked for more than it has is served again from its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patrolstat.session import stored

#: Running sums go over this many slices, so that no source, however large, has to be summed in one task.
_SLICES = 4096


def n_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def repeating_weights(totals: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Adds `weight` to one row per source: the given weights in turn, sources in code point order, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return totals.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int")))


def targets(totals: DataFrame, most_repeats: int) -> DataFrame:
    """Adds `target` to (source, source_size, weight): all sizes together, shared by weight.

    A source gets at most `most_repeats` times its size; what it can't take goes
    to the others by weight. In the order of limit over weight, the sources that
    reach their limit come first, so one running sum finds the common level.
    """
    order = Window.orderBy("reach", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filled = totals.withColumn("limit", most_repeats * F.col("source_size")).withColumn("reach", F.col("limit") / F.col("weight")) \
        .withColumn("level", (F.sum("source_size").over(everything)
                              - F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                    / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))) \
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("reach"), F.struct("reach", "level"))).over(everything)["level"])
    return filled.select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def served(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
           weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3, seed: int = 0) -> DataFrame:
    """`docs` with `_size`, `_source_size`, `_target` and `_finish`, the finish time of each time the row is served.

    Rows without words have no finish times. A column `_size` that is already there is taken as it is.
    """
    rows = (docs if "_size" in docs.columns else docs.withColumn("_size", n_words(F.col(text_column)))) \
        .withColumn("_turn", F.xxhash64(F.lit(seed), F.col(id_column), "_size")).withColumn("_slice", F.pmod("_turn", F.lit(_SLICES)))
    slices = rows.groupBy(F.col(source_column).alias("source"), "_slice").agg(F.sum("_size").alias("slice_size"))
    totals = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    before = slices.withColumn("before", F.sum("slice_size").over(Window.partitionBy("source").orderBy("_slice")) - F.col("slice_size"))
    plan = before.join(targets(repeating_weights(totals, weights), most_repeats).withColumnRenamed("source", "_s"),
                       F.col("source").eqNullSafe(F.col("_s"))).select(
        F.col("source").alias("_s"), F.col("_slice").alias("_sl"), "before", F.col("source_size").alias("_source_size"), F.col("target").alias("_target"))
    within = Window.partitionBy(source_column, "_slice").orderBy("_turn", id_column, "_size").rowsBetween(Window.unboundedPreceding, 0)
    timed = rows.withColumn("_run", F.sum("_size").over(within)).join(
        plan, F.col(source_column).eqNullSafe(F.col("_s")) & (F.col("_slice") == F.col("_sl")))
    times = F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)),
                        lambda k: (F.col("before") + F.col("_run") + k * F.col("_source_size")) / F.col("_target"))
    return timed.withColumn("_finish", F.when((F.col("_size") > 0) & (F.col("_target") > 0), times).otherwise(F.array().cast("array<double>"))) \
        .drop("_turn", "_slice", "_run", "before", "_s", "_sl")


def last_finish(timed: DataFrame) -> float:
    """The finish time at which the total budget, the size of all documents, is used up."""
    budget = timed.agg(F.sum("_size")).first()[0] or 0
    services = timed.select("_size", F.explode("_finish").alias("finish")).withColumn("part", F.floor(F.col("finish") * _SLICES))
    parts = services.groupBy("part").agg(F.sum("_size").alias("size"))
    parts = parts.withColumn("until", F.sum("size").over(Window.orderBy("part")))
    edge = parts.where(F.col("until") > budget).orderBy("part").first()
    if edge is None:
        return float("inf")
    running = F.sum("_size").over(Window.orderBy("finish"))
    inside = services.where(F.col("part") == edge["part"]).withColumn("until", running + edge["until"] - edge["size"])
    return inside.where(F.col("until") <= budget).agg(F.max("finish")).first()[0] or edge["part"] / _SLICES


def sized(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """Id, source and size of every row, stored, so that texts are read once and not in each step of the plan."""
    return stored(docs.select(id_column, source_column, n_words(F.col(text_column)).alias("_size")))


def mix(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", **options) -> DataFrame:
    """The mixed corpus: rows of `docs` in the order of their finish times, repeated as often as they are served.

    All sources, NULL included, take part; rows without words are left out. The
    columns are those of `docs`. Options are those of `served`.
    """
    rows = docs.select(F.col(id_column).alias("_id"), F.col(source_column).alias("_source"), n_words(F.col(text_column)).alias("_size"),
                       F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"))
    options |= {"id_column": "_id", "source_column": "_source"}
    end = last_finish(served(stored(rows.drop("_row")), **options))
    return served(rows, **options).select("_row", F.explode("_finish").alias("_at")).where(F.col("_at") <= end) \
        .repartitionByRange("_at").sortWithinPartitions("_at").select("_row.*")


def taken(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", **options) -> DataFrame:
    """How much of each document the mix takes: id, size, source_size, target and `taken`, in words, repeats counted."""
    timed = served(sized(docs, id_column, text_column, source_column), id_column=id_column, source_column=source_column, **options)
    timed = timed.select(id_column, "_size", "_source_size", "_target", "_finish")
    end = last_finish(timed)
    times = F.size(F.filter("_finish", lambda t: t <= end))
    return timed.select(id_column, F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
                        F.col("_target").cast("double").alias("target"), (F.col("_size") * times).alias("taken"))
