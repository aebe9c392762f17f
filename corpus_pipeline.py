"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the
last return the columns of `documents`. `run` stores what a stage returns and
hands it to the next, so a failed stage can be repeated on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.llm import minhash, mixing, packing, queries, unit_dedup
from patrolstat.session import stored


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that a classifier trained on `labels` rejects. Of rows that share an id, all stay if one may."""
    scores = queries.scored_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    rejected = scores.groupBy(F.col("doc_id").alias("rejected_id")).agg(F.max("predicted").alias("predicted")).where("predicted = 0")
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["rejected_id"]), "left_anti")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    gone = minhash.near_copies(docs).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def new_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that earlier documents hold; documents of which no word is left go."""
    cut = unit_dedup.drop_repeats(docs)
    return cut.where((F.size("removed") == 0) | (F.trim("text") != "")) \
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mixes the sources to their target weights; documents of scarce sources come up to three times."""
    return mixing.mix(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the token pieces of all documents, with their ids, into sequences of 4096 tokens; `packing.sequences` joins them."""
    return packing.pack(docs, queries.vocabulary(), ids=True)


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_near_copies),
    ("repeated passages", new_passages),
    ("source mix", weighted_sources),
    ("sequence packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table `documents` in `tables_dir`."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
