"""Drawing documents whose word features resemble those of a target text collection.

Features are words and pairs of neighbouring words, hashed into buckets. A
bucket's gain is the log ratio of its share among the target's features to that
among all documents. Documents are drawn without replacement by their mean gain
plus Gumbel noise, which is importance resampling.

A line end separates words, so the corpus counts come from lines: equal lines
are counted first, each distinct line is hashed once, and its counts are
multiplied by how often it occurs. Pairs of words that a line end parts are
added on their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patrolstat.llm.text import slices
from patrolstat.session import stored

#: Lower case for A to Z, blanks for other ASCII characters that are no letters or digits; a line end stays.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c == 10 or 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def line_features(words: list[bytes], buckets: int) -> np.ndarray:
    """Buckets of the words of a line and of its pairs of neighbours."""
    return np.array([crc32(w) for w in words] + [crc32(b" ".join(pair)) for pair in zip(words, words[1:])], dtype=np.int64) % buckets


def across_lines(lines: list[list[bytes]], buckets: int) -> np.ndarray:
    """Buckets of the pairs that line ends part; lines without words don't part others."""
    filled = [words for words in lines if words]
    return np.array([crc32(a[-1] + b" " + b[0]) for a, b in zip(filled, filled[1:])], dtype=np.int64) % buckets


def lines_of(text: str) -> list[bytes]:
    """The lines with lower-case letters and blanks between words."""
    return text.encode("utf-8", "surrogatepass").translate(_WORDS).split(b"\n")


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all `texts` (text) each bucket holds."""
    def counted(batches: Iterator[pa.RecordBatch], per_batch) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in slices(batches, "text"):
            total += per_batch(batch)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    def within(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(buckets, dtype=np.int64)
        found = [line_features(lines_of(line)[0].split(), buckets) for line in batch.column("text").to_pylist()]
        np.add.at(total, np.concatenate(found), np.repeat(batch.column("times").to_numpy(), list(map(len, found))))
        return total

    def between(batch: pa.RecordBatch) -> np.ndarray:
        # only the words beside line ends matter, so lines aren't split in full
        found = []
        for text in batch.column("text").to_pylist():
            lines = (line.strip(b" ") for line in lines_of(text))
            found.append(across_lines([[line.partition(b" ")[0], line.rpartition(b" ")[2]] for line in lines if line], buckets))
        return np.bincount(np.concatenate(found), minlength=buckets)

    texts = texts.where("text is not null")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("text")).groupBy("text").agg(F.count("*").alias("times"))
    fields = "bucket bigint, n bigint"
    parts = lines.mapInArrow(lambda batches: counted(batches, within), fields) \
        .union(texts.where(F.contains("text", F.lit("\n"))).select("text").mapInArrow(lambda batches: counted(batches, between), fields))
    out = np.zeros(buckets, dtype=np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row for each bucket at most
        out[row["bucket"]] = row["n"]
    return out


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousand times the log ratio of the smoothed shares, rounded down."""
    t, s, n = target.astype(float), corpus.astype(float), float(len(target))
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def weighed(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """`n_words`, `n_features` and `weight`, the rounded down mean gain of a document's features, of `docs` (id, text)."""
    kind, buckets = docs.schema["id"].dataType.simpleString(), len(gain)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows, known = [], {}  # equal lines of a batch are hashed once
            for text in batch.column("text").to_pylist():
                lines = [line.split() for line in lines_of(text or "")]
                words, total = sum(map(len, lines)), int(gain[across_lines(lines, buckets)].sum())
                for line in lines:
                    key = b" ".join(line)
                    if key not in known:
                        known[key] = int(gain[line_features(line, buckets)].sum())
                    total += known[key]
                n = max(2 * words - 1, 0)
                rows.append((words, n, total // n if n else 0))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(x, pa.int64()) for x in zip(*rows))],
                                             ["id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(scored, f"id {kind}, n_words bigint, n_features bigint, weight bigint")


def noise(id_column: Column, seed: int) -> Column:
    """Thousand times a Gumbel variable that depends on the seed and the id alone, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), id_column.cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, *, percent: int = 25, id_column: str = "doc_id", text_column: str = "text",
             target_column: str = "text", buckets: int = 10_000, least_words: int = 20, seed: int = 7) -> DataFrame:
    """One row per document: its id, `n_features`, `weight`, `score` and `rank`, which only drawn documents have.

    Of the documents with `least_words` words or more, `percent` percent with the highest scores are drawn; ties go to the
    smaller id. The same seed and tables give the same draw. A NULL or empty text has no features and weighs 0. Rows
    without an id have no score and aren't drawn. Repeated rows each count. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    gain = gains(bucket_counts(target.select(F.col(target_column).alias("text")), buckets), bucket_counts(docs.select("text"), buckets))
    scored = stored(weighed(docs, gain).withColumn("score", F.col("weight") + noise(F.col("id"), seed)))

    able = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    drawn = scored.where(able).count() * percent // 100
    # scores are whole thousandths of a logarithm, so there are few different ones, however many documents there are
    better = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    levels = stored(scored.where(able).groupBy("score").agg(F.count("*").alias("n")).select("score", better.alias("better")).where(F.col("better") < drawn))
    lowest = levels.agg(F.min("score")).first()[0]
    high = able & (F.col("score") >= lowest) if lowest is not None else F.lit(False)
    place = F.col("better") + F.row_number().over(Window.partitionBy("score").orderBy("id"))
    ranked = scored.where(high).join(levels, "score").withColumn("rank", F.when(place <= drawn, place).cast("bigint"))
    return ranked.unionByName(scored.where(~high).withColumn("rank", F.lit(None).cast("bigint")), allowMissingColumns=True) \
        .select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank")
