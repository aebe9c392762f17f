"""Runs of repeated words against a search over all periods."""

import numpy as np
import pytest

from patrolstat.llm.periodic_runs import collapse_runs


def brute(text, least=12):
    words = (text or "").encode().split()
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    dropped = {k for (start, length), q in found.items() for k in range(start + q, start + length)}
    runs = sorted((start, q, length) for (start, length), q in found.items())
    return runs, b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()


@pytest.fixture(scope="module")
def made_up_texts():
    """Invented texts of few different words, with periodic parts of all lengths, nested and adjacent ones, and odd texts."""
    rng = np.random.default_rng(9)
    texts = [" ".join(rng.choice(["a", "b", "c"], rng.integers(0, 300), p=[.7, .2, .1])) for _ in range(150)]
    for k in range(150):
        n, period = rng.integers(20, 900), rng.integers(1, 90)
        words = [f"w{i}" for i in rng.integers(0, 3000, n)]
        a = rng.integers(0, n)
        words = words[:a] + [words[a:][i % min(period, n - a)] for i in range(n - a)] + words[: k % 5]
        texts.append(" ".join(words))
    unit = ["x"] * 13 + ["y"]
    texts += [" ".join(unit * 40), "again " * 700, "tick tock " * 6, "one " * 11, "one " * 12, None, "", " \n\t ", "é é " * 20, " a\x0b\x0cb\r" * 9]
    return texts


@pytest.mark.parametrize("options", [{}, {"width": 64, "spread": 500}])
def test_equals_brute_force(spark, made_up_texts, options):
    """As whole texts, and cut into small tiles."""
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(made_up_texts)], "doc_id long, text string, mark int, runs int")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs, **options).collect()}
    assert len(got) == len(made_up_texts)
    for i, text in enumerate(made_up_texts):
        assert got[i] == brute(text), text


def test_null_and_repeated_ids_and_empty_table(spark):
    rows = [(None, "go " * 20), (None, "stop"), (1, "go " * 20), (1, "go " * 20), (1, "go stop " * 20), (1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, len(r.runs), r.collapsed) for r in collapse_runs(docs).collect()), key=str)
    assert got == sorted([(None, 1, "go"), (None, 0, "stop"), (1, 1, "go"), (1, 1, "go"), (1, 1, "go stop"), (1, 0, "")], key=str)
    assert collapse_runs(docs.limit(0)).count() == 0


def test_very_long_text(spark):
    """Three million words in one document: a long period, and one repeated word at the end."""
    docs = spark.range(1).selectExpr(
        "id doc_id", "concat_ws(' ', transform(sequence(0, 1999999), i -> i % 700000)) || repeat(' end', 1000000) text")
    (row,) = collapse_runs(docs).collect()
    assert [tuple(r) for r in row.runs] == [(0, 700_000, 2_000_000), (2_000_000, 1, 1_000_000)]
    assert row.collapsed.count(" ") == 700_000
