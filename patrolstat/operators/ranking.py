"""Top-k, chronological splits and seeded samples.

Ranking breaks ties by key ascending everywhere. Nothing here uses a window
without a partition: global order questions are answered with small
aggregates (counts per bucket) that narrow down a threshold, and the fact
rows are then split by a plain comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A candidate set at or below this many rows is small enough to rank on the driver.
_EXACT_LIMIT = 10_000


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of `df`.

    The right side is a global aggregate, so it has exactly one row and its
    broadcast is bounded; this is not a join of two data-sized tables.
    """
    return df.join(F.broadcast(one_row), how="cross")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-NULL value (pandas `value_counts` drops NULL)."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("n")))


def top_k(counts: DataFrame, key: str, k: int, by: str = "n") -> DataFrame:
    """The k rows with the largest `by`, ties by `key` ascending."""
    return counts.orderBy(F.col(by).desc(), F.col(key).asc()).limit(k)


def top_values_list(df: DataFrame, column: str, k: int) -> list:
    """The k most frequent values of a column (ties by value) as a Python list.

    Bounded by k: used to pass a short vocabulary (for example to `pivot`).
    """
    return [r[column] for r in top_k(value_counts(df, column), column, k).collect()]


def keep_top_categories(df: DataFrame, column: str = "primary_type", k: int = 10) -> DataFrame:
    """Rows whose value is among the k most frequent ones.

    The top-k table has at most k rows, so broadcasting it into a semi join
    has a proven size bound and the fact table is not shuffled.
    """
    top = top_k(value_counts(df, column), column, k).select(column)
    return df.join(F.broadcast(top), column, "left_semi")


def top_values(df: DataFrame, column: str = "primary_type", k: int | None = None) -> DataFrame:
    """Most frequent values with their share of all rows (NULLs included in the
    denominator) and a 1-based rank."""
    if k is None:
        k = {"district": 20, "community_area": 20, "ward": 20, "block": 10}.get(column, 15)
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    ranked = top_k(counts.where(F.col("value").isNotNull()), "value", k)
    w = Window.orderBy(F.col("n").desc(), F.col("value").asc())
    # the window runs over the k-row result only
    return (attach_scalar(ranked, total)
            .select(F.col("value").cast("string").alias("value"), F.col("n").cast("bigint"),
                    (100.0 * F.col("n") / F.col("total")).alias("pct"),
                    F.row_number().over(w).cast("int").alias("rank")))


def seeded_hash(seed: int, *cols) -> Column:
    """A repeatable pseudo-random key from a seed and row columns; unlike
    `rand()` it does not depend on partitioning."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def sample_rows(df: DataFrame, n: int, seed: int = 42, key: str = "id") -> DataFrame:
    """Exactly min(n, rows) distinct rows chosen by a seeded hash of the key.

    Each partition keeps only its n best candidates before the merge, so the
    cost is bounded by n, which is the feature's own limit.
    """
    h = seeded_hash(seed, key)
    return df.withColumn("_h", h).orderBy("_h", key).limit(int(n)).drop("_h")


def order_threshold(df: DataFrame, rank: int, ts: str = "ts", key: str = "id",
                    n_rows: int | None = None, tie: str | None = None) -> dict | None:
    """The row at 1-based position `rank` in the order (ts NULLs last, ts, key, row hash).

    Found by counting rows per bucket over a shrinking candidate set: NULL or
    not, then day, then second of the day, then key digit ranges. Each pass
    reads only the two order columns, and each intermediate result is bounded
    by the bucket count, not by the data. Once at most a few thousand
    candidates remain they are ranked exactly (the row hash breaks exact ties).
    """
    if rank <= 0:
        return None
    t, k = F.col(ts), F.col(key)
    levels = [
        t.isNull(),
        F.to_date(t),
        F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t),
    ]
    levels += [F.floor(k / F.lit(10 ** p)) for p in range(18, -1, -1)]
    cand = df
    remaining = rank
    total = n_rows if n_rows is not None else df.count()
    for bucket in levels:
        if total <= _EXACT_LIMIT:
            break
        counts = (cand.groupBy(bucket.alias("_b")).agg(F.count(F.lit(1)).alias("n"))
                  .orderBy(F.col("_b").asc_nulls_last()).collect())
        for row in counts:
            if remaining <= row["n"]:
                chosen, total = row["_b"], row["n"]
                break
            remaining -= row["n"]
        else:
            return None
        cand = cand.where(bucket.isNull() if chosen is None else bucket == F.lit(chosen))
    h = F.col(tie) if tie else F.xxhash64(*[F.col(c) for c in df.columns])
    rows = (cand.select(t.alias("_t"), k.alias("_k"), h.alias("_h"))
            .orderBy(F.col("_t").asc_nulls_last(), F.col("_k").asc_nulls_last(), "_h")
            .limit(remaining).collect())
    if len(rows) < remaining:
        return None
    last = rows[-1]
    return {"ts": last["_t"], "key": last["_k"], "hash": last["_h"]}


def at_or_before(threshold: dict | None, df_columns, ts: str = "ts", key: str = "id") -> Column:
    """Condition: the row sorts at or before the threshold row."""
    if threshold is None:
        return F.lit(False)
    h = F.xxhash64(*[F.col(c) for c in df_columns])
    t, k = F.col(ts), F.col(key)
    lt, lk, lh = threshold["ts"], threshold["key"], threshold["hash"]
    if lt is None:
        same = t.isNull() & ((k < F.lit(lk)) | ((k == F.lit(lk)) & (h <= F.lit(lh))))
        return F.coalesce(t.isNotNull() | same, F.lit(False))
    lit_t = F.lit(lt).cast("timestamp_ntz")
    cond = (t < lit_t) | ((t == lit_t) & ((k < F.lit(lk)) | ((k == F.lit(lk)) & (h <= F.lit(lh)))))
    return F.coalesce(cond, F.lit(False))


def temporal_split(df: DataFrame, frac: float = 0.8, ts: str = "ts", key: str = "id",
                   out: str = "split") -> DataFrame:
    """Mark the earliest floor(n * frac) rows by (ts, id), NULL ts last, as
    'train' and the rest as 'test'. Fails unless 0 < frac < 1."""
    if not 0 < frac < 1:
        raise ValueError("frac must lie strictly between 0 and 1")
    # the threshold search makes several passes over the order columns only;
    # store that narrow projection once in the shared checkpoint folder
    from patrolstat.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    narrow = df.select(F.col(ts).alias("_t"), F.col(key).alias("_k"), h.alias("_h")).checkpoint(eager=True)
    n = narrow.count()
    k = int(n * frac)
    thr = order_threshold(narrow, k, "_t", "_k", n_rows=n, tie="_h")
    cond = at_or_before(thr, df.columns, ts, key)
    return df.withColumn(out, F.when(cond, "train").otherwise("test"))
