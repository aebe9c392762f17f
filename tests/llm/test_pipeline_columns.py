"""Operators that return the columns of their documents, with columns whose names they use themselves."""

from pyspark.sql import functions as F

from patrolstat.llm.mixing import mix
from patrolstat.llm.unit_dedup import drop_repeats


def made_up_docs(spark):
    """Invented texts with a line that all share, a very long, an empty and a missing one."""
    line = "the same line of eight words or more here"
    rows = [(i, f"{line}\nown text {i} " + "more " * (i % 7)) for i in range(40)] + [(50, None), (51, ""), (52, "long " * 400_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.concat(F.lit("s"), F.col("doc_id") % 3))
    return docs.withColumns({c: F.col("doc_id") * 2 for c in ("before", "_size", "removed", "id", "start", "_spans2", "digest", "_target")})


def test_mix_keeps_rows_whole(spark):
    docs = made_up_docs(spark)
    known = {tuple(r) for r in docs.where("doc_id <> 52").collect()}
    mixed = mix(docs.where("doc_id <> 52"))
    assert mixed.columns == docs.columns
    rows = [tuple(r) for r in mixed.collect()]
    assert set(rows) <= known and max(map(rows.count, rows)) <= 3
    assert mix(docs.limit(0)).count() == 0


def test_cut_documents_keep_other_columns(spark):
    docs = made_up_docs(spark)
    rows = {r.doc_id: r for r in drop_repeats(docs).collect()}
    assert len(rows) == 43 and all(r.digest == r.before == 2 * i for i, r in rows.items())
    assert rows[0].text.startswith("the same line") and rows[0].removed == []
    assert all(rows[i].text.strip().startswith("own text") and rows[i].removed[0].start == 0 for i in range(1, 40))
    assert rows[50].text is None and rows[51].text == "" and drop_repeats(docs.limit(0)).count() == 0
