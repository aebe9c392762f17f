"""Groups of ids that links or shared buckets connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstat.session import stored

#: So many rows of an id and a number fit any executor.
FEW = 1_000_000


def components(edges: DataFrame) -> DataFrame:
    """The smallest id (`root`) that each `id` reaches over `edges` (a, b); ids without edges have no row.

    Every round each node takes the smallest label around it, then that
    label's own label, so that long chains shorten by half.
    """
    edges = stored(edges.union(edges.select("b", "a")).distinct())
    roots = stored(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("root")))
    while True:
        around = edges.join(roots.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(
            F.min("root").alias("near"))
        nearer = roots.join(around, "id").select("id", F.col("root").alias("old"), F.least("root", "near").alias("via"))
        after = stored(nearer.join(roots.select(F.col("id").alias("via"), F.col("root").alias("far")), "via")
                       .select("id", "old", F.least("via", "far").alias("root")))
        roots = after.select("id", "root")
        if after.where("old <> root").isEmpty():
            return roots


def spokes(members: DataFrame) -> DataFrame:
    """Links (a, b) that connect the ids of `members` (id, bucket) just as their shared buckets do.

    An id and the smallest ids of all its buckets meet the smallest of these. So most ids have one link, however many
    buckets they share, and links between smallest ids are the same for whole crowds.
    """
    shared = members.groupBy("bucket").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    met = members.join(shared.select("bucket", "least"), "bucket").groupBy("id").agg(F.min("least").alias("b"), F.collect_set("least").alias("others"))
    return met.select(F.explode(F.array_union(F.array("id"), "others")).alias("a"), "b").where("a <> b").distinct()


def clusters(members: DataFrame) -> DataFrame:
    """The ids of `members` (id, bucket) that share a bucket with another, and `cluster`: equal if a chain of buckets connects them.

    Crowded buckets cost no more than others. The result is marked for broadcasting if it has few rows; otherwise joins
    with it shuffle.
    """
    found = stored(components(spokes(members)).select("id", F.col("root").alias("cluster")))
    return F.broadcast(found) if found.count() <= FEW else found
