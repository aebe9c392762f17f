"""Comparing sets of tokens in blocks, through a matrix of tokens by groups of sets.

Candidates come in clusters, outside of which nothing is alike. Small clusters
share a block; a large one is cut into several, and each two of these meet in a
task of their own. In a block, similar sets form groups. A group's union of
tokens bounds how much any of its members can share with another set, so only
groups that may hold a partner are opened. A block returns a row for each set,
however many pairs are alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstat.llm.links import components
from patrolstat.session import stored

#: A function that gives text number and token hash of all tokens of the texts, without repeats.
Tokens = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def overlaps(doc: np.ndarray, row: np.ndarray, matrix: np.ndarray, n: int) -> np.ndarray:
    """How many of each set's rows are true in each column of `matrix`, whose width is a multiple of 8; `doc` is sorted."""
    out = np.zeros((n, matrix.shape[1]), dtype=np.int32)
    if len(doc):
        # eight columns are added at once, a byte each, so no more than 255 rows at a time
        begin = np.searchsorted(doc, doc)
        piece = np.flatnonzero((np.arange(len(doc)) - begin) % 255 == 0)
        sums = np.add.reduceat(matrix.view(np.uint64)[row], piece, axis=0).view(np.uint8)
        owner = doc[piece]
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        out[owner[first]] = np.add.reduceat(sums, first, axis=0, dtype=np.int32)
    return out


def _wide(n: int) -> int:
    return -(-n // 8) * 8


def alike(doc: np.ndarray, token: np.ndarray, size: np.ndarray, asks: np.ndarray, holds: np.ndarray, percent: int,
          members: int = 64) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Which of the sets that ask are alike to those that hold: rows of sets, columns of sets, and a matrix of the links.

    Sets are alike if 100 times the size of their intersection is at least `percent` times that of their union.
    """
    _, row, often = np.unique(token, return_inverse=True, return_counts=True)
    shared = often[row] > 1
    row, doc = np.unique(row[shared], return_inverse=True)[1], doc[shared]
    height = int(row.max()) + 1 if len(row) else 0

    # sets with the same rarest hash stand side by side
    least = np.full(len(size), np.iinfo(np.int64).max)
    np.minimum.at(least, doc, row)
    holders = np.flatnonzero(holds)
    holders = holders[np.lexsort((size[holders], least[holders]))]
    groups = -(-len(holders) // members)
    group = np.full(len(size), -1)
    group[holders] = np.arange(len(holders)) // members
    smallest = np.minimum.reduceat(size[holders], np.arange(groups) * members) if groups else size[:0]

    union = np.zeros((height, _wide(groups)), dtype=bool)
    held = holds[doc]
    union[row[held], group[doc[held]]] = True
    asked = asks[doc]
    doc_asking, row_asking = doc[asked], row[asked]
    bound = np.zeros((len(size), groups), dtype=bool)
    for first in range(0, len(size), 4096):  # bounds the memory
        a, b = np.searchsorted(doc_asking, [first, first + 4096])
        part = size[first:first + 4096]
        most = overlaps(doc_asking[a:b] - first, row_asking[a:b], union, len(part))[:, :groups]
        bound[first:first + 4096] = most * (100 + percent) >= percent * (part[:, None] + smallest[None, :])
    bound &= asks[:, None]

    for g in range(groups):
        asking = np.flatnonzero(bound[:, g])
        held_by = holders[g * members:(g + 1) * members]
        if not len(asking):
            continue
        column, number = np.full(len(size), -1), np.full(len(size), -1)
        column[held_by], number[asking] = np.arange(len(held_by)), np.arange(len(asking))
        mine = column[doc] >= 0
        known, at = np.unique(row[mine], return_inverse=True)
        inside = np.zeros((len(known), _wide(len(held_by))), dtype=bool)
        inside[at, column[doc[mine]]] = True
        place = np.full(height, -1)
        place[known] = np.arange(len(known))
        use = (number[doc_asking] >= 0) & (place[row_asking] >= 0)
        shares = overlaps(number[doc_asking[use]], place[row_asking[use]], inside, len(asking))[:, :len(held_by)]
        yield asking, held_by, shares * (100 + percent) >= percent * (size[asking][:, None] + size[held_by][None, :])


def joined(labels: np.ndarray, rows: np.ndarray, columns: np.ndarray, links: np.ndarray) -> None:
    """Gives sets that are linked the smallest of their labels, in place."""
    for row, linked in zip(rows, links):
        found = np.append(labels[columns[linked]], labels[row])
        if (found != found[0]).any():
            labels[np.isin(labels, found)] = found.min()


def dealt(sets: DataFrame, block: int = 1 << 21) -> DataFrame:
    """Adds `home`, `low`, `high` and `slot` to `sets` (text, id, cluster): all pairs of a cluster meet in a group of the first three.

    A group holds about `block` characters of many small clusters, or one or two slots of a large cluster.
    """
    sets = stored(sets.withColumn("room", F.length("text") + 1))
    rooms = sets.groupBy("cluster").agg(F.ceil(F.sum("room") / block).cast("int").alias("slots"), F.sum("room").alias("all"))
    bins = max(1, -(-(rooms.where("slots = 1").agg(F.sum("all")).first()[0] or 0) // block))
    slot = F.pmod(F.xxhash64("id"), F.col("slots")).cast("int")
    seated = sets.drop("room").join(rooms.drop("all"), "cluster").withColumn("slot", slot).withColumns({
        "home": F.when(F.col("slots") > 1, F.xxhash64("cluster")).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(bins))),
        "other": F.explode(F.sequence(F.lit(0), F.col("slots") - 1))})
    return seated.withColumns({"low": F.least("slot", "other"), "high": F.greatest("slot", "other")}).drop("slots", "other")


def linked_sets(sets: DataFrame, tokens: Tokens, percent: int, block: int = 1 << 21) -> DataFrame:
    """Compares `sets` (id, text, copies, cluster) within each cluster; returns (id, root, links).

    `root` is the smallest id reached over links, and `links` counts the linked texts, each as often as its `copies`.
    Sets without tokens are linked with nothing. `block` is the number of characters that a task compares with as many.
    """
    kind = sets.schema["id"].dataType.simpleString()
    def compared(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        low, high, slot = (table.column(c).to_numpy() for c in ("low", "high", "slot"))
        texts = table.column("text").combine_chunks()
        doc, token = tokens(texts)
        size = np.bincount(doc, minlength=len(table))
        copies = table.column("copies").to_numpy()
        within = low[0] == high[0]
        labels, links = np.arange(len(table)), np.zeros(len(table), dtype=np.int64)
        for rows, columns, link in alike(doc, token, size, slot == low, slot == high, percent):
            link &= (size[rows] > 0)[:, None]
            joined(labels, rows, columns, link)
            if within:
                link &= rows[:, None] != columns[None, :]
            links[rows] += link @ copies[columns]
            if not within:
                links[columns] += copies[rows] @ link
        ids = table.column("id").combine_chunks()
        order = ids.to_pylist()
        least: dict[int, int] = {}
        for at, label in enumerate(labels.tolist()):
            if label not in least or order[at] < order[least[label]]:
                least[label] = at
        roots = ids.take(pa.array([least[label] for label in labels.tolist()]))
        return pa.Table.from_arrays([ids, roots, pa.array(links)], ["id", "near", "links"])

    found = stored(dealt(sets, block).drop("cluster").groupBy("home", "low", "high").applyInArrow(compared, f"id {kind}, near {kind}, links bigint"))
    roots = components(found.where("id <> near").select(F.col("id").alias("a"), F.col("near").alias("b")))
    return found.groupBy("id").agg(F.sum("links").alias("links")).join(roots, "id", "left") \
        .select("id", F.coalesce("root", "id").alias("root"), "links")
