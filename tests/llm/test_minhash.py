"""Near-duplicate groups against a comparison of all pairs."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from patrolstat.llm.minhash import near_copies, signatures, signed


def bag(text):
    words = (text or "").encode().split()
    size = min(5, len(words))
    return Counter(tuple(words[i:i + size]) for i in range(len(words) - size + 1)) if words else Counter()


def likeness(a, b):
    a, b = bag(a), bag(b)
    return sum((a & b).values()) / sum((a | b).values()) if a or b else 1.0


def brute_groups(rows, threshold=0.8):
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (i, a), (j, b) in combinations(rows, 2):
        if likeness(a, b) >= threshold:
            i, j = find(i), find(j)
            root[max(i, j)] = min(i, j)
    return {i: find(i) for i, _ in rows}


@pytest.fixture(scope="module")
def made_up_rows():
    """Invented texts: originals, edited copies, exact copies, repetitive, short and empty ones."""
    rng = np.random.default_rng(5)
    words = np.array([f"word{i}" for i in range(3000)])
    rows = []
    for k in range(30):
        base = rng.choice(words, 200)
        rows.append(" ".join(base))
        for edits in (0, 2, 4, 9)[: 1 + k % 4]:
            copy = base.copy()
            copy[rng.choice(200, edits, replace=False)] = "edited"
            rows.append(" ".join(copy))
    rows += ["again " * 900, "again " * 800, "again " * 300, "one two", "one two", "one", None, "", None, " \n", "é " * 30]
    order = rng.permutation(len(rows))
    return [(int(i) + 1, rows[i]) for i in order]


def test_groups_equal_brute_force(spark, made_up_rows):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in made_up_rows], "doc_id long, text string, id string, root string")
    got = {r.doc_id: r for r in near_copies(docs).collect()}
    assert {i: r.group_id for i, r in got.items()} == brute_groups(made_up_rows)
    assert all(r.kept == (r.group_id == i) for i, r in got.items())


def test_star_of_copies_is_one_group(spark):
    """Copies that are each close to one original but not to one another are linked through it."""
    words = [f"w{i}" for i in range(400)]
    rows = [(50, " ".join(words))]
    for k in range(30):
        copy = words.copy()
        for at in range(k, 400, 47):
            copy[at] = f"new{k}"
        rows.append((k, " ".join(copy)))
    want = brute_groups(rows)
    assert likeness(rows[1][1], rows[2][1]) < 0.8 < likeness(rows[0][1], rows[1][1])
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.group_id for r in got.collect()} == want


def test_empty_table_and_null_id(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, None)], "doc_id long, text string")
    assert near_copies(docs.limit(0)).count() == 0
    assert [(r.group_id, r.kept) for r in near_copies(docs).collect()] == [(None, True)] * 2


def test_signature_estimates_overlap():
    base = [f"t{i} " * (1 + i % 3) for i in range(300)]
    texts = ["".join(base), "".join(base[:250]) + "other words here " * 20]
    a, b = signed(pa.array(texts[:1]), 5, 4096), signed(pa.array(texts[1:]), 5, 4096)
    assert (a == b).mean() == pytest.approx(likeness(*texts), abs=0.04)


def test_signature_weighs_a_second_occurrence():
    """Shared elements occur twice and others once: 400 of 500 are shared."""
    count = np.array([2] * 200 + [1] * 50)
    one, other = np.arange(250, dtype=np.uint64), np.arange(250, dtype=np.uint64)
    other[200:] += np.uint64(1000)
    a, b = (signatures(np.zeros(250, dtype=np.int64), x, count, 1, 8192) for x in (one, other))
    assert (a == b).mean() == pytest.approx(0.8, abs=0.03)


def test_pairs_in_a_large_family_are_found(spark):
    """Invented texts with one long common part: all are alike to about 0.7, and only partners to 0.8 or more."""
    common = " ".join(f"form{i}" for i in range(300))
    rows = []
    for k in range(1500):
        own = [f"own{k % 1400}x{i}" for i in range(25)] + [f"end{k}x{i}" for i in range(35)]
        rows.append((k, f"{common} {' '.join(own)}"))
    assert likeness(rows[0][1], rows[1][1]) < 0.75 and likeness(rows[0][1], rows[1400][1]) > 0.8
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.group_id for r in got.collect()} == {k: k % 1400 for k in range(1500)}
