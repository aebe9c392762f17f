"""Model features: ordinal and one-hot encodings, feature matrices, class
weights and seeded folds.

Vocabularies are distinct values of a categorical column, reduced with an
aggregate and broadcast to the rows, as are the weights of the classes: a
shuffle by such a value would leave most rows in one or two partitions, and
whatever is fitted on them would run there alone.
Folds are balanced exactly without a window over all rows: rows are spread
over many hash buckets, bucket sizes give running offsets, and the rank of a
row is its bucket offset plus its position inside the bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NULL_LEVEL = "nan"


def _level(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(NULL_LEVEL))


def ordinal_levels(fit_rows: DataFrame, column: str) -> DataFrame:
    """Levels of a column (NULL as the text 'nan') with their 0-based code in
    byte-wise text order."""
    levels = fit_rows.select(_level(column).alias("_level")).distinct()
    return levels.select("_level", (F.dense_rank().over(Window.orderBy("_level")) - 1).cast("int").alias("_code"))


def ordinal_encode(df: DataFrame, column: str, levels: DataFrame, out: str | None = None) -> DataFrame:
    """Attach the code of each row's level; a level unseen when fitting is -1."""
    out = out or f"{column}_code"
    j = df.withColumn("_level", _level(column)).join(F.broadcast(levels), "_level", "left")
    return j.withColumn(out, F.coalesce("_code", F.lit(-1))).drop("_level", "_code")


def one_hot_long(df: DataFrame, column: str, key: str = "id") -> DataFrame:
    """Long one-hot table: one row per input row and level except the first
    (sorted) level, value 1 when the row has that level; NULL is 0 everywhere."""
    levels = (df.where(F.col(column).isNotNull())
              .agg(F.array_sort(F.collect_set(F.col(column).cast("string"))).alias("_lv")))
    from patrolstat.operators.ranking import attach_scalar

    kept = levels.select(F.slice("_lv", 2, F.greatest(F.size("_lv") - 1, F.lit(0))).alias("_lv"))
    j = attach_scalar(df.select(key, F.col(column).cast("string").alias("_v")), kept)
    return j.select(key, F.explode("_lv").alias("level"), "_v").select(
        key, "level", F.coalesce((F.col("_v") == F.col("level")).cast("int"), F.lit(0)).alias("value"))


DEFAULT_NUMERIC = ("hour", "month", "day_of_week", "district", "beat", "ward", "community_area",
                   "latitude", "longitude")
DEFAULT_CATEGORICAL = ("primary_type", "location_category")


def label_expr(target: str) -> Column:
    t = F.col(target)
    return t.cast("int").cast("double") if target in ("arrest", "domestic") else t.cast("double")


def feature_matrix(df: DataFrame, target: str = "arrest", numeric=DEFAULT_NUMERIC,
                   categorical=DEFAULT_CATEGORICAL, mode: str = "drop", fit_rows: DataFrame | None = None,
                   key: str = "id", keep=()) -> DataFrame:
    """`(id, features array<double>, label)` in the given column order.

    Rows with a NULL target are dropped. mode='drop' drops rows with any NULL
    feature, mode='fill' sets them to 0. Categorical columns are ordinal
    codes fitted on `fit_rows` (default: all rows). Booleans are only used
    when listed, as 0/1.
    """
    base = df.where(F.col(target).isNotNull())
    fit_rows = fit_rows if fit_rows is not None else base
    for c in categorical:
        base = ordinal_encode(base, c, ordinal_levels(fit_rows, c))
    cols = [F.col(c).cast("double") for c in numeric] + [F.col(f"{c}_code").cast("double") for c in categorical]
    names = list(numeric) + [f"{c}_code" for c in categorical]
    base = base.select(key, *keep, *[c.alias(n) for c, n in zip(cols, names)], label_expr(target).alias("label"))
    if mode == "drop":
        base = base.dropna(subset=names)
    elif mode == "fill":
        base = base.fillna(0.0, subset=names)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return base.select(key, *keep, F.array(*names).alias("features"), "label")


def class_weights(df: DataFrame, label: str = "label", mode: str = "balanced") -> DataFrame:
    """Per-row training weight: balanced n / (classes * n_label), or with
    mode='ratio' negatives/positives on positives and 1 on negatives."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    every = Window.partitionBy()  # over the per-class counts only
    w = counts.withColumns({"_total": F.sum("_n").over(every), "_k": F.count(F.lit(1)).over(every),
                            "_pos": F.sum(F.when(F.col(label) == 1, F.col("_n"))).over(every),
                            "_neg": F.sum(F.when(F.col(label) == 0, F.col("_n"))).over(every)})
    if mode == "balanced":
        w = w.select(label, (F.col("_total") / (F.col("_k") * F.col("_n"))).alias("weight"))
    elif mode == "ratio":
        w = w.select(label, F.when(F.col(label) == 1, F.col("_neg") / F.col("_pos")).otherwise(1.0).alias("weight"))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return df.join(F.broadcast(w), label, "left")


def bucketed_rank(df: DataFrame, order_key: Column, group=(), key: str = "id",
                  rows_per_bucket: int = 2_000_000, n_rows: int | None = None) -> DataFrame:
    """Add `_rank`, a 0-based position of each row within its group, without
    a window over a whole group. The order is by a hash bucket of
    `order_key`, then `order_key` and `key` inside the bucket: a fixed,
    repeatable order (not the sorted order of `order_key`), which is what
    seeded folds and deals need.

    Rows are spread over hash buckets of about `rows_per_bucket` rows; a
    running sum over the small bucket-size table gives each bucket's offset,
    and the rank is the offset plus the position inside the bucket.
    """
    n = n_rows if n_rows is not None else df.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    grp = list(group)
    d = df.withColumns({"_o": order_key, "_b": F.pmod(F.xxhash64(order_key), F.lit(buckets))})
    sizes = d.groupBy(*grp, "_b").agg(F.count(F.lit(1)).alias("_size"))
    w_off = Window.partitionBy(*grp).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_size").over(w_off), F.lit(0))).drop("_size")
    d = d.join(offsets, [*grp, "_b"], "left")
    w_in = Window.partitionBy(*grp, "_b").orderBy("_o", key)
    return d.withColumn("_rank", F.col("_off") + F.row_number().over(w_in) - 1).drop("_o", "_b", "_off")


def assign_folds(df: DataFrame, k: int = 5, seed: int = 42, stratified: bool = True,
                 label: str = "label", key: str = "id", rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Seeded k-fold assignment; within each label (or overall) fold sizes
    differ by at most one, and the result does not depend on partitioning.

    Rows are ranked within the label by a seeded hash of the key (see
    `bucketed_rank`) and dealt to folds round-robin.
    """
    h = F.xxhash64(F.lit(int(seed)), F.col(key))
    grp = [label] if stratified else []
    ranked = bucketed_rank(df, h, grp, key, rows_per_bucket)
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_rank")
