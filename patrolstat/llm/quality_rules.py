"""Quality rules whose cutoffs follow the data.

A few absolute rules drop texts that are too short or mostly repetition. All
further cutoffs are fences around the usual values of a document's language
and source, read from quantile sketches. Sketches merge, so a group with few
documents leans on the values of its whole language, less so as it grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolstat.llm.statistics import with_counts
from patrolstat.session import stored

#: Share of a document per word (or line), and the least spread its fence assumes.
_RULES = {"symbols": 0.05, "upper": 0.15, "marks": 0.05, "repeats": 0.05, "dup_lines": 0.1, "word_length": 0.7}


def _shares() -> dict[str, Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {"symbols": F.col("n_symbols") / words, "upper": F.col("n_upper") / words, "marks": F.col("n_marks") / words,
            "repeats": F.col("n_repeat_words") / words, "dup_lines": F.col("n_dup_lines") / lines,
            "word_length": F.col("word_chars") / words}


def judge(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
          source_column: str = "source", fence: float = 3.0, enough: int = 200, sketch_size: int = 200) -> DataFrame:
    """One row per row of `docs`: id, text counts, `base_failed`, the names of broken adaptive rules and `kept`.

    `base_failed`: under 20 words, or over 30% of the words in repeated runs of
    eight. A share breaks its rule when it lies more than `fence` times the
    spread between quartiles beyond them, on either side. Quartiles come from
    the documents of the same language and source that passed the base rules;
    they are averaged with those of the whole language, which weigh as much as `enough` documents. NULL is a language and a
    source of its own, and a NULL text has no words. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("_id"), F.col(lang_column).alias("_lang"), F.col(source_column).alias("_source"),
                       F.col(text_column).alias("_body"))
    counts = with_counts(rows, "_body", ["_id", "_lang", "_source"]).withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    counts = stored(counts)
    shares = counts.select("*", *(c.alias(name) for name, c in _shares().items()))

    sketches = shares.where("not base_failed").groupBy("_lang", "_source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(name, F.lit(sketch_size)).alias(name) for name in _RULES))
    sketches = stored(sketches)
    whole = sketches.groupBy("_lang").agg(*(F.kll_merge_agg_double(name, F.lit(sketch_size)).alias(f"all_{name}") for name in _RULES))
    own = sketches.alias("own").join(whole.alias("whole"), F.expr("own._lang <=> whole._lang"))
    quartiles = F.array(F.lit(0.25), F.lit(0.75))
    weight = F.col("n") / (F.col("n") + enough)
    fences = own.select("own._lang", "own._source", *(F.zip_with(
        F.kll_sketch_get_quantile_double(name, quartiles), F.kll_sketch_get_quantile_double(f"all_{name}", quartiles),
        lambda mine, all_: weight * mine + (1 - weight) * all_).alias(f"q_{name}") for name in _RULES))

    def outside(name: str) -> Column:
        low, high = F.col(f"q_{name}")[0], F.col(f"q_{name}")[1]
        margin = fence * F.greatest(high - low, F.lit(_RULES[name]))
        return (F.col(name) > high + margin) | (F.col(name) < low - margin)

    judged = shares.alias("doc").join(fences.alias("fence"), F.expr("doc._lang <=> fence._lang and doc._source <=> fence._source"), "left")
    broken = F.filter(F.array(*(F.when(outside(name), name) for name in _RULES)), lambda x: x.isNotNull())
    return judged.select(F.col("_id").alias(id_column), *(F.col(f"doc.{c}") for c in counts.columns if c[0] != "_"),
                         broken.alias("broken_rules")) \
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
