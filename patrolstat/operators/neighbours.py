"""Exact k-nearest neighbours without comparing all pairs.

Points are placed on a grid; every query looks only at the 3^d cells around
its own. The answer is exact once the k-th distance found is at most the
cell size, because any point outside that block is at least one cell away.
Queries that are not settled are retried on a grid twice as coarse, so each
round is an equi-join on cell ids whose size follows the local density, and
the number of rounds grows with the logarithm of the data's extent.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _cells(cols, h):
    return [F.floor(F.col(c) / F.lit(h)).cast("long") for c in cols]


def knn(points: DataFrame, key: str, features, k: int = 5, cell: float = 0.5,
        exclude_self: bool = True, grid_dims: int = 3,
        candidates: DataFrame | None = None) -> DataFrame:
    """(key, neighbour, dist, rank) for the k nearest points of every point,
    Euclidean distance over all features, ties by neighbour key ascending.

    Only the `grid_dims` features with the widest spread are gridded: a point
    outside the searched block differs by more than one cell in a gridded
    feature, so it is farther than the cell size whatever the other features
    are, and the stopping rule stays exact. `candidates` (default: the
    points themselves) is the set neighbours are drawn from."""
    from patrolstat.session import checkpoint_dir

    checkpoint_dir(points.sparkSession)
    feats = list(features)
    d = len(feats)
    pts = points.select(F.col(key).alias("_k"), *[F.col(c).cast("double").alias(f"_f{i}") for i, c in enumerate(feats)])
    pool = pts if candidates is None else candidates.select(
        F.col(key).alias("_k"), *[F.col(c).cast("double").alias(f"_f{i}") for i, c in enumerate(feats)])
    fcols = [f"_f{i}" for i in range(d)]
    spread = pool.unionByName(pts).agg(*[(F.max(c) - F.min(c)).alias(c) for c in fcols]).first()
    widths = {c: spread[c] or 0.0 for c in fcols}
    gcols = sorted(fcols, key=lambda c: -widths[c])[:max(1, min(grid_dims, d))]
    gcols = [c for c in fcols if c in gcols]
    g = len(gcols)
    offsets = F.array(*[F.array(*[F.lit(o) for o in combo]) for combo in itertools.product((-1, 0, 1), repeat=g)])
    extent = max([widths[c] for c in gcols] + [0.0])
    n_points = pool.count()
    wanted = min(k, n_points - (1 if exclude_self and candidates is None else 0))
    pending = pts
    results = None
    h = cell
    while True:
        last = h > extent
        cand = pool.select(F.col("_k").alias("_n"), *[F.col(c).alias(f"_n{c}") for c in fcols],
                           *[x.alias(f"_c{i}") for i, x in enumerate(_cells(gcols, h))])
        q = pending.withColumn("_off", F.explode(offsets)).select(
            "_k", *fcols, *[(x + F.col("_off")[i]).alias(f"_c{i}") for i, x in enumerate(_cells(gcols, h))])
        pairs = q.join(cand, [f"_c{i}" for i in range(g)])
        if exclude_self:
            pairs = pairs.where(F.col("_k") != F.col("_n"))
        dist = F.sqrt(sum(((F.col(c) - F.col(f"_n{c}")) ** 2 for c in fcols), F.lit(0.0)))
        w = Window.partitionBy("_k").orderBy("dist", "_n")
        ranked = (pairs.select("_k", "_n", dist.alias("dist"))
                  .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= wanted))
        stats = ranked.groupBy("_k").agg(F.count(F.lit(1)).alias("_got"), F.max("dist").alias("_kth"))
        settled_keys = stats.where((F.col("_got") >= wanted) & ((F.col("_kth") <= h) | F.lit(last))).select("_k")
        if last:
            settled_keys = pending.select("_k")
        done = ranked.join(settled_keys, "_k", "left_semi")
        results = done if results is None else results.unionByName(done)
        if last:
            break
        # cut the lineage between rounds in the shared checkpoint folder
        pending = pending.join(settled_keys, "_k", "left_anti").checkpoint(eager=True)
        if pending.limit(1).count() == 0:
            break
        h *= 2
    return results.select(F.col("_k").alias(key), F.col("_n").alias("neighbour"), "dist", "rank")


def standardise(df: DataFrame, columns) -> DataFrame:
    """(x - mean) / population std per column; a constant column gives 0."""
    from patrolstat.operators.ranking import attach_scalar

    stats = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"_s_{c}") for c in columns])
    out = attach_scalar(df, stats)
    return out.select(*[c for c in df.columns if c not in columns], *[
        F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).otherwise(0.0).alias(c)
        for c in columns])


def knn_vote(points: DataFrame, key: str, features, label: str, k: int = 5) -> DataFrame:
    """Majority vote of the k nearest other points: prediction and the share of
    votes for label 1 as probability."""
    nn = knn(points, key, features, k)
    labels = points.select(F.col(key).alias("neighbour"), F.col(label).alias("_nl"))
    votes = nn.join(labels, "neighbour").groupBy(key).agg(F.avg(F.col("_nl").cast("double")).alias("probability"))
    return (points.select(key, label).join(votes, key, "left")
            .select(key, F.col(label).cast("int").alias("label"),
                    (F.col("probability") > 0.5).cast("int").alias("prediction"), "probability"))

