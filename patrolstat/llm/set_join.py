"""Documents whose sets of word shingles are nearly the same.

Candidates are found without losing a link. Tokens are dealt into so many
parts, by their hash, that two alike sets can't differ in all of them: each
token that only one set has spoils one part. So alike sets have an equal part,
while sets that only share a phrase have none, since a part holds several tokens
from all over the text. How many parts it takes depends on the size; a set
states its parts for its own class of sizes and for the one below. Sets with a
chain of equal parts form a cluster, and `set_blocks` compares each cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstat.llm.links import clusters
from patrolstat.llm.set_blocks import linked_sets
from patrolstat.llm.text import mix, shingles, slices
from patrolstat.session import stored

_STEP = np.uint64(0x9E3779B97F4A7C15)


def distinct_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each distinct shingle; letters A to Z count as lower case."""
    doc, token = shingles(pc.ascii_lower(texts.fill_null("")), size)
    order = np.lexsort((token, doc))
    doc, token = doc[order], token[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (token[1:] != token[:-1])
    return doc[new], token[new]


def size_classes(largest: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower ends of the classes of sizes, the number of parts and the number of spare parts of each.

    Alike sets are of one class or of two that follow each other. A class in which only equal sets are alike has no parts.
    """
    low = [1]
    while low[-1] <= largest:
        low.append(low[-1] * 100 // percent + 1)
    most = np.array(low[1:], dtype=np.int64) - 1
    differ = (100 - percent) * (most + most * 100 // percent) // (100 + percent)
    spare = np.where(differ > 0, 1 + differ // 32, 0)
    return np.array(low[:-1]), np.where(differ > 0, differ + 1 + spare, 0), spare


def parts(doc: np.ndarray, token: np.ndarray, n: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Set number and hash of the parts of each of `n` sets: two alike sets that differ have one in common.

    Empty parts say nothing and are left out. There are spare parts to make up for them; a set with more empty parts
    than that states them too.
    """
    size = np.bincount(doc, minlength=n)
    low, wanted, spare = size_classes(int(size.max(initial=0)), percent)
    own = np.searchsorted(low, size, side="right") - 1
    owners, hashes = [], []
    dealt = mix(token + _STEP)
    for level in (own, own - 1):
        count = np.where(level >= 0, wanted[np.maximum(level, 0)], 0) if len(low) else np.zeros(n, dtype=np.int64)
        begin = np.cumsum(count) - count
        mine = count[doc] > 0
        at = begin[doc[mine]] + (dealt[mine] % count[doc[mine]].astype(np.uint64)).astype(np.int64)
        total = int(count.sum())
        value = token[mine]
        high = np.bincount(at, weights=value >> np.uint64(32), minlength=total).astype(np.uint64)
        rest = np.bincount(at, weights=value & np.uint64(0xFFFFFFFF), minlength=total).astype(np.uint64)
        owner = np.repeat(np.arange(n), count)
        place = (np.arange(total) - begin[owner]).astype(np.uint64) + (level[owner].astype(np.uint64) << np.uint64(40))
        empty = np.bincount(at, minlength=total) == 0
        gaps = np.bincount(owner[empty], minlength=n)
        stated = ~empty | (gaps > np.where(level >= 0, spare[np.maximum(level, 0)], 0))[owner] if len(low) else ~empty
        owners.append(owner[stated])
        hashes.append(mix(mix(high * _STEP + rest) + place)[stated])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return owner[order], np.concatenate(hashes)[order]


def near_sets(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, percent: int = 90) -> DataFrame:
    """One row per document: its id, `n_shingles`, `component_id` and `n_links`.

    Two documents are linked if the intersection of their sets of shingles has at least `percent` percent of the size of
    the union. `component_id` is the smallest id that links reach, the document's own included; `n_links` counts the linked
    documents. A text with fewer words than a shingle has one shingle of them all. A text without words, NULL included,
    has none and is linked with nothing. Rows without an id have no component and no links. Rows that repeat an id with
    another text each count, and the id has the smallest of their components. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            n = batch.num_rows
            doc, token = distinct_shingles(batch.column("text"), shingle)
            owner, part = parts(doc, token, n, percent)
            count = np.bincount(doc, minlength=n)
            filled = np.flatnonzero(count)
            sums = np.zeros((2, n), dtype=np.uint64)
            for k, value in enumerate((token, mix(token ^ _STEP))):
                sums[k, filled] = np.add.reduceat(value, (np.cumsum(count) - count)[filled]) if len(filled) else 0
            offsets = np.append(0, np.cumsum(np.bincount(owner, minlength=n))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(count), *(pa.array(s.view(np.int64)) for s in sums),
                 pa.ListArray.from_arrays(offsets, pa.array(part.view(np.int64)))], ["id", "n", "one", "two", "parts"])

    marked = stored(docs.mapInArrow(described, f"id {kind}, n bigint, one bigint, two bigint, parts array<bigint>"))
    same = ["n", "one", "two"]
    filled = marked.where("n > 0 and id is not null")
    firsts = stored(filled.groupBy(*same).agg(F.min("id").alias("first"), F.count("*").alias("copies")))

    distinct = filled.join(firsts.select(*same, F.col("first").alias("id")), [*same, "id"], "left_semi")
    near = clusters(distinct.select("id", F.explode("parts").alias("bucket")))

    copies = firsts.groupBy(F.col("first").alias("id")).agg(F.sum("copies").alias("copies"))
    sets = docs.join(near, "id").join(copies, "id").distinct()
    linked = linked_sets(sets, lambda texts: distinct_shingles(texts, shingle), percent)

    classes = filled.join(firsts, same).join(linked.select(F.col("id").alias("first"), "root", "links"), "first", "left")
    found = classes.groupBy("id").agg(F.min(F.coalesce("root", "first")).alias("component"),
                                      F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return marked.select("id", "n").join(found, "id", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"))
