"""Near-duplicate documents by weighted MinHash over bags of word shingles.

A document is the multiset of its five-word shingles; two are near copies when
the multisets overlap by at least 0.8 (sum of smaller counts over sum of
larger counts). Signatures follow BagMinHash: a shingle that occurs c times
owns the Poisson points with height up to c, and each register keeps the
earliest point. Heights fall into ranges that double in width, each with a
process of its own, so a count costs its logarithm. Only points before a
horizon are drawn; where a register stays empty, the horizon is moved out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstat.llm.links import clusters
from patrolstat.llm.set_blocks import linked_sets
from patrolstat.llm.text import mix, shingles, slices
from patrolstat.session import stored

_LOW = np.uint64((1 << 44) - 1)


def bags(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, 44-bit shingle hash and count of each distinct shingle of a text, for up to 2^20 texts."""
    doc, value = shingles(texts, size)
    keys, counts = np.unique((doc.astype(np.uint64) << np.uint64(44)) | (value & _LOW), return_counts=True)
    return (keys >> np.uint64(44)).astype(np.int64), keys & _LOW, counts


def signatures(doc: np.ndarray, element: np.ndarray, count: np.ndarray, n: int, registers: int,
               reach: float = 3.0) -> np.ndarray:
    """BagMinHash registers (n x registers); those of an empty bag are infinite."""
    weight = np.bincount(doc, weights=count, minlength=n)
    horizon = (np.log(registers) + reach) / np.maximum(weight, 1)
    earliest = np.full(n * registers, np.inf)
    lowest = 0
    while len(doc):
        # heights of this range: (lowest, 2 * lowest], or (0, 1] for the first
        width = max(lowest, 1)
        row, time, drawn, block = np.arange(len(doc)), np.zeros(len(doc)), 1, 1
        base = mix(element + np.uint64(lowest << 44))
        while len(row):
            seed = mix(base[row, None] + np.arange(drawn, drawn + block, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            gaps = np.log(((seed >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / (registers * width)
            times = time[:, None] - np.cumsum(gaps, axis=1)
            soon = times < horizon[doc[row], None]
            place, owner = mix(~seed[soon]), row[np.nonzero(soon)[0]]
            height = lowest + 1 + ((place >> np.uint64(32)) % np.uint64(width)).astype(np.int64)
            own = height <= count[owner]
            register = (place[own] & np.uint64(0xFFFFFFFF)) % np.uint64(registers)
            np.minimum.at(earliest, doc[owner[own]] * registers + register.astype(np.int64), times[soon][own])
            row, time = row[soon[:, -1]], times[soon[:, -1], -1]
            drawn, block = drawn + block, min(2 * block, 256)
        lowest = 2 * lowest if lowest else 1
        higher = count > lowest
        doc, element, count = doc[higher], element[higher], count[higher]
    return earliest.reshape(n, registers)


def signed(texts: pa.Array, size: int, registers: int) -> np.ndarray:
    """Signatures of the texts, as 32-bit floats: equal registers mean the same point."""
    doc, element, count = bags(texts, size)
    n, reach = len(texts), 3.0
    out = signatures(doc, element, count, n, registers, reach)
    filled = np.bincount(doc, minlength=n) > 0
    while (open_ := filled & np.isinf(out).any(axis=1)).any():
        reach *= 2
        mine = open_[doc]
        out[open_] = signatures(doc[mine], element[mine], count[mine], n, registers, reach)[open_]
    return out.astype(np.float32)


def occurrences(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each occurrence of a shingle. The n-th one of a text only equals the n-th one of another."""
    doc, element, count = bags(texts, size)
    doc, element = np.repeat(doc, count), np.repeat(element, count)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    return doc, mix(element + (nth.astype(np.uint64) << np.uint64(44)))


def near_copies(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5,
                percent: int = 80, bands: int = 16, rows: int = 4) -> DataFrame:
    """One row per document: its id, `group_id` (the smallest id of its group of near copies) and `kept` (true for that one).

    Documents are in one group when a chain of pairs, each with an overlap of
    `percent` percent or more, connects them. With 16 bands of 4 registers a pair
    at 80 percent meets in a band with a probability of 0.9998. Documents that a
    chain of equal bands connects are all compared. Exact copies are grouped first
    and stand for one document from then on, so their number costs nothing.

    Texts without words, NULL included, are copies of one another. A NULL id has
    group NULL and is kept. Rows that
    repeat an id with another text each count; the id then links their groups.
    Other columns are ignored.
    """
    said = F.when(F.col(text_column).rlike(r"[^\x20\x09-\x0D]"), F.col(text_column)).otherwise(F.lit(""))
    docs = docs.select(F.col(id_column).alias("id"), said.alias("text"))
    known = docs.where("id is not null")

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            points = signed(batch.column("text"), shingle, bands * rows).view(np.uint32).astype(np.uint64)
            value = np.zeros((len(points), bands), dtype=np.uint64)
            for k in range(rows):
                value = mix(value * np.uint64(0x9E3779B97F4A7C15) + points[:, k::rows] + np.arange(1, bands + 1, dtype=np.uint64))
            offsets = np.arange(0, value.size + 1, bands, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("digest"),
                                              pa.ListArray.from_arrays(offsets, pa.array(value.ravel().view(np.int64)))], ["id", "digest", "buckets"])

    kind = known.schema["id"].dataType.simpleString()
    marked = stored(known.select("id", "text", F.unhex(F.md5("text")).alias("digest"))
                    .mapInArrow(banded, f"id {kind}, digest binary, buckets array<bigint>"))
    firsts = stored(marked.groupBy("digest").agg(F.min(F.struct("id", "buckets")).alias("first")).select("digest", "first.*"))

    near = clusters(firsts.select("id", F.explode("buckets").alias("bucket")))
    sets = known.join(near, "id").distinct().withColumn("copies", F.lit(1).cast("bigint"))
    roots = linked_sets(sets, lambda texts: occurrences(texts, shingle), percent).select(F.col("id").alias("first"), "root")

    exact = marked.select("id", "digest").join(firsts.select("digest", F.col("id").alias("first")), "digest")
    groups = exact.join(roots, "first", "left").groupBy("id").agg(F.min(F.coalesce("root", "first")).alias("group_id"))
    return docs.select("id").join(groups, "id", "left").select(
        F.col("id").alias(id_column), "group_id", F.coalesce(F.col("id") == F.col("group_id"), F.lit(True)).alias("kept"))
