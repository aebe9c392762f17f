"""Text quality by regularised quadratic discriminant analysis.

Each class is a normal density over transformed statistics of a document's
text. Means and covariances come from one distributed aggregation over the
labelled documents; every covariance is shrunk towards its own diagonal and
the pooled one, which keeps it regular where a class hardly varies. A score
needs only the factors kept in the model: a triangular solve for each class
and the difference of the log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolstat.llm.statistics import with_counts


def features() -> dict[str, Column]:
    """Transformed statistics: square roots steady the spread of shares, a logarithm that of lengths."""
    per_word = {name: F.sqrt(F.col(name) / F.greatest("n_words", F.lit(1))) for name in
                ("n_symbols", "n_upper", "n_digits", "n_marks", "n_ends", "n_lines", "n_distinct_words", "n_repeat_words")}
    return per_word | {
        "length": F.log1p("n_words"), "word_length": F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))),
        "dup_lines": F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)))}


@dataclass(frozen=True)
class Discriminant:
    """For class 0 and 1: mean, inverse Cholesky factor of the covariance, and log prior less half the log determinant."""

    names: tuple[str, ...]
    means: np.ndarray
    whiten: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of `x`."""
        log = [c - 0.5 * np.square((x - m) @ w.T).sum(axis=1) for m, w, c in zip(self.means, self.whiten, self.constants)]
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -700, 700)))


def fit(labelled: DataFrame, label_column: str, *, own_shrinkage: float = 0.1, pooled_shrinkage: float = 0.1) -> Discriminant:
    """Fit on rows with the columns of `text_statistics` and a 0/1 label; rows with another or no label are ignored.

    With a class missing, that class gets the pooled covariance and the prior of half a row, so
    that scores are defined. Without any labelled row the fit fails with a ValueError.
    """
    names = tuple(features())
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    moments = labelled.select(F.col(label_column).cast("int").alias("_label"), *(c.alias(n) for n, c in features().items())) \
        .where("_label in (0, 1)").groupBy("_label").agg(
            F.count("*").alias("n"), *(F.avg(a).alias(f"m_{a}") for a in names),
            *(F.covar_pop(a, b).alias(f"c_{a}_{b}") for a, b in pairs)).collect()
    if not moments:
        raise ValueError("no labelled rows to fit on")
    k = len(names)
    count, means, spread = np.full(2, 0.5), np.zeros((2, k)), np.zeros((2, k, k))
    for row in moments:
        at = row["_label"]
        count[at] = row["n"]
        means[at] = [row[f"m_{a}"] for a in names]
        for a, b in pairs:
            i, j = names.index(a), names.index(b)
            spread[at, i, j] = spread[at, j, i] = row[f"c_{a}_{b}"]
    present = count >= 1
    pooled = (count[present, None, None] * spread[present]).sum(axis=0) / count[present].sum()
    means[~present] = means[present].mean(axis=0)
    spread[~present] = pooled
    floor = np.diag(np.diag(pooled)) + 1e-4 * np.eye(k)
    whiten, constants = np.zeros_like(spread), np.zeros(2)
    for at in (0, 1):
        own = (1 - own_shrinkage) * spread[at] + own_shrinkage * np.diag(np.diag(spread[at]))
        factor = np.linalg.cholesky((1 - pooled_shrinkage) * own + pooled_shrinkage * floor)
        whiten[at] = np.linalg.inv(factor)
        constants[at] = np.log(count[at] / count.sum()) - np.log(np.diag(factor)).sum()
    return Discriminant(names, means, whiten, constants)


def text_statistics(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id and text counts of every row, computed from whole texts; NULL texts count as empty."""
    return with_counts(docs, text_column, [id_column])


def scored(statistics: DataFrame, model: Discriminant, *, threshold: float = 0.7) -> DataFrame:
    """Adds `score` (0 to 1, higher: class 1 likelier) and `predicted` (1 from `threshold` on) to text statistics."""
    names = list(model.names)
    rest = [c for c in statistics.columns]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch.column(f"_{n}").to_numpy() for n in names])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(model.score(x))], [*rest, "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in statistics.schema) + ", score double"
    return statistics.select("*", *(c.alias(f"_{n}") for n, c in features().items())).mapInArrow(judged, fields) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
