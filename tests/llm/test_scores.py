"""Text statistics, the classifier, the quality rules and the source mix."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from patrolstat.llm import classifier, mixing, quality_rules
from patrolstat.llm.queries import held_out, scored_documents
from patrolstat.llm.statistics import text_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    runs = defaultdict(list)
    for i in range(len(words) - 7):
        runs[tuple(words[i:i + 8])].append(i)
    again = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(8)}
    lines = Counter(x for x in text.split("\n") if WORD.search(x))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(again))


def test_counts_equal_plain_loops():
    texts = ["", None, " \n\t", "one", "é ü\u00a0x #1 $$\nsame line\nsame line\n \nsame line ", "a b c d e f g h " * 3 + "i j",
             "a b c d e f g h i a b c d e f g h", "w" * 70 + " " + "w" * 71, "x\x0by\x0cz\x1cq"]
    got = text_counts(pa.array(texts))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert list(zip(*(got[n].tolist() for n in names))) == [counts(t) for t in texts]


def test_classifier_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scores = scored_documents(docs, labels).withColumn("out", held_out("doc_id")).join(labels, "doc_id").where("out").collect()
    right = np.mean([r.predicted == r.quality for r in scores])
    clean = np.mean([r.predicted for r in scores if r.quality == 1])
    assert len(scores) > 60 and right > 0.93 and clean > 0.95


def test_classifier_with_odd_rows(spark):
    docs = spark.createDataFrame([(i, "plain words in a row " * (i % 5 + 1), "x") for i in range(12)] + [(12, None, "x"), (None, "", "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, 1 if i < 10 else None) for i in range(14)], "doc_id long, quality int")
    rows = scored_documents(docs, labels).collect()
    assert len(rows) == 14 and all(0 <= r.score <= 1 for r in rows)
    with pytest.raises(ValueError, match="no labelled rows"):
        classifier.fit(classifier.text_statistics(docs).selectExpr("*", "null as q"), "q")


def test_rules_spare_ordinary_texts(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality_rules.judge(docs).join(labels, "doc_id").collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in rows:
        base = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == base
        assert r.base_failed == (base[0] < 20 or 100 * base[4] > 30 * base[0])
    assert np.mean([r.kept for r in rows if r.quality == 1]) > 0.95
    assert np.mean([r.kept for r in rows if r.quality == 0]) < 0.3


def test_rules_with_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None, 1), (None, "a b " * 30, "en", None, 1), (3, "", "en", "s", 1)],
                                 "doc_id long, text string, lang string, source string, n int")
    rows = quality_rules.judge(docs).collect()
    assert len(rows) == 3 and all(r.base_failed and not r.kept for r in rows)
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_one_more_document_changes_no_verdict(spark):
    """Invented texts: a small source uses longer words than the rest of its language."""
    def verdicts(n):
        rows = [(i, " ".join(f"{chr(97 + k)}" * (4 if i < 1000 else 10) for k in range(24)), "en", "big" if i < 1000 else "small") for i in range(1000 + n)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
        return {r.doc_id: r.kept for r in quality_rules.judge(docs).collect() if r.doc_id < 1199}

    assert verdicts(199) == verdicts(200)


def fair_targets(sizes, most=3):
    """Targets by repeated resharing."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    fixed, total = {}, sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in fixed]
        rest = total - sum(fixed.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if share[s] > most * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: most * sizes[s] for s in over}


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(3)
    rows = [(i, "w " * int(n), s) for i, (n, s) in enumerate(zip(rng.integers(0, 60, 3000), rng.choice(["a", "b", "B", None, "é", "z"], 3000, p=[.5, .3, .1, .05, .04, .01])))]
    docs = spark.createDataFrame(rows + [(9999, None, "empty"), (None, "x y", "a"), (5, rows[5][1], rows[5][2])], "doc_id long, text string, source string")
    got = mixing.taken(docs).join(docs.select("doc_id", "source").distinct(), "doc_id").collect()
    sizes = Counter()
    for r in docs.collect():
        sizes[r.source] += len((r.text or "").split())
    want, took = fair_targets(sizes), Counter()
    for r in mixing.taken(docs.dropDuplicates(["doc_id"])).collect():
        assert 0 <= r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
    for r in got:
        took[r.source] += r.taken
        assert r.target == pytest.approx(want[r.source])
    for source, target in want.items():
        assert abs(took[source] - target) <= 200, source
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    total = sum(len(r.text.split()) for r in mixed.collect())
    assert sum(sizes.values()) - 60 <= total <= sum(sizes.values())


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.taken(docs).count() == 0 and mixing.mix(docs).count() == 0
