"""Linked shingle sets against a comparison of all pairs."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from patrolstat.llm.set_join import distinct_shingles, near_sets, parts


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def linked(a, b):
    return bool(a) and 100 * len(a & b) >= 90 * len(a | b)


def brute(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    root, links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    for i, j in combinations(sets, 2):
        if linked(sets[i], sets[j]):
            links[i] += 1
            links[j] += 1
            old, new = sorted((root[i], root[j]), reverse=True)
            root = {k: new if r == old else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i], links[i]) for i in sets}


@pytest.fixture(scope="module")
def made_up_rows():
    """Invented texts: originals with copies of all degrees around the threshold, sets of all small sizes, odd ones."""
    rng = np.random.default_rng(3)
    words = np.array([f"Word{i}" for i in range(4000)])
    rows = []
    for k in range(60):
        base = rng.choice(words, rng.integers(9, 260))
        rows.append(" ".join(base))
        for edits in range(1 + k % 6):
            copy = list(base)
            for at in rng.choice(len(base), edits, replace=False):
                copy[at] = f"new{rng.integers(1 << 30)}"
            rows.append(" ".join(copy[: len(copy) - k % 3]))
    shared = rng.choice(words, 300)
    rows += [" ".join([*shared, *rng.choice(words, n)]) for n in range(0, 90, 3)]
    for n in range(1, 30):
        rows += [" ".join(f"s{n}x{i}" for i in range(n)), " ".join(f"s{n}x{i}" for i in range(n + 1))]
    rows += ["a b", "A  b\n", "a", "", None, " \t", "again " * 900, "again " * 50, "é ü ñ", "É ü ñ"]
    order = rng.permutation(len(rows))
    return [(int(i), rows[i]) for i in order]


@pytest.mark.parametrize("block", [1 << 21, 2000])
def test_components_and_links_equal_brute_force(spark, made_up_rows, block, monkeypatch):
    """With small blocks too, where clusters are cut and their pieces meet in several tasks."""
    from patrolstat.llm import set_join
    whole = set_join.linked_sets
    monkeypatch.setattr(set_join, "linked_sets", lambda *args: whole(*args, block=block))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in made_up_rows], "doc_id long, text string, id string, root int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in near_sets(docs).collect()}
    assert got == brute(made_up_rows)


def test_alike_sets_share_a_part():
    """Pairs right at the threshold, of every size up to 400."""
    for n in range(9, 400, 7):
        apart = 2 * n // 19  # as many tokens as two sets of size n may differ in, half of them on each side
        a = [f"{n}.{i}" for i in range(n)]
        b = a[apart // 2:] + [f"{n}-{i}" for i in range(apart // 2)]
        doc = np.repeat([0, 1], n)
        token = np.array([hash(x) & 0xFFFFFFFFFFFFFFFF for x in a + b], dtype=np.uint64)
        owner, part = parts(doc, token, 2, 90)
        assert apart < 2 or set(part[owner == 0]) & set(part[owner == 1])


def test_null_ids_repeated_ids_and_empty_table(spark):
    rows = [(None, "a b c d"), (None, None), (1, "a b c d"), (2, "a b c d"), (2, "p q r s"), (3, "p q r s"), (3, "p q r s"), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_sets(docs.limit(0)).count() == 0
    got = {(r.doc_id, r.component_id) for r in near_sets(docs).collect()}
    assert got == {(None, None), (1, 1), (2, 1), (3, 2), (4, 4)}


def test_very_long_text():
    doc, token = distinct_shingles(pa.array(["w " * 3_000_000, " ".join(map(str, range(400_000)))]), 3)
    assert np.bincount(doc).tolist() == [1, 399_998]
