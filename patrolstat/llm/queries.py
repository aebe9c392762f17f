"""Ready-made jobs over a folder of tables: `documents`, `labels`, `benchmark` and `pages`.

Each takes (spark, tables_dir) and runs one operator over a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.llm import classifier, minhash, mixing, packing, quality_rules, resampling, set_join, suffix_dedup, unit_dedup, warc
from patrolstat.session import scratch_path, stored


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document, and whether it is the one that stays."""
    return minhash.near_copies(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to web archives that hold each payload once, and lists the records found there."""
    path = scratch_path(spark, f"archives-{os.urandom(8).hex()}")
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path, payload=False).select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The JSON text of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each token piece of every document lies in training sequences of 4096 tokens."""
    return packing.pack(_table(spark, tables_dir, "documents"), vocabulary())


def held_out(id_column: str) -> Column:
    """A fixed quarter of the ids, whose labels are never learned."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores all `docs` with a classifier fitted on `labels` (doc_id, quality) outside the held-out quarter."""
    statistics = stored(classifier.text_statistics(docs))
    known = labels.select("doc_id", "quality").where(~held_out("doc_id"))
    return classifier.scored(statistics, classifier.fit(statistics.join(known, "doc_id"), "quality"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a document is of good quality, for every document."""
    scores = scored_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return scores.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score", "predicted")


def mixed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.taken(_table(spark, tables_dir, "documents"))


def without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document once strings of 100 bytes that occur earlier are cut."""
    found = suffix_dedup.drop_repeated_strings(_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that earlier ones hold, and where those stood."""
    return unit_dedup.drop_repeats(_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, the quality rules it breaks and whether it stays."""
    return quality_rules.judge(_table(spark, tables_dir, "documents"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents nearly hold the same three-word shingles, as connected components."""
    return set_join.near_sets(_table(spark, tables_dir, "documents"))


def resembling_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words resemble those of the benchmark texts."""
    return resampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
