"""Importance resampling against a plain count of every feature."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from patrolstat.llm.resampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    return len(words), [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def brute(docs, target, percent=25):
    s, t = (Counter(f for text in texts for f in features(text)[1]) for texts in ([x for _, x in docs], target))
    total, wanted = sum(s.values()), sum(t.values())
    rows, able = {}, []
    for i, text in docs:
        n, found = features(text)
        gain = [math.floor(1000 * math.log((t[f] + 1) * (total + 10_000) / ((s[f] + 1) * (wanted + 10_000)))) for f in found]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [len(found), weight, score, None]
        if n >= 20:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[: percent * len(able) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


@pytest.fixture(scope="module")
def made_up_rows():
    """Invented texts with repeated lines, words across line ends, odd separators and empty lines."""
    rng = np.random.default_rng(1)
    words = np.array(["Solar", "wind", "x9", "ÄRA", "café", "grid", "of", "THE", "日本", "tide", "a", "zero\x7fone", "don't", "k l"])
    lines = [" ".join(rng.choice(words, rng.integers(0, 9))) for _ in range(40)] + ["", "--", "  ", "\t.", "\r"]
    texts = ["\n".join(rng.choice(lines, rng.integers(1, 12))) for _ in range(300)]
    texts += [None, "", "\n\n", "one", "one\n two", "A\n\n-\nb", "\x00a\x0bb\x0cc", "grid " * 50_000]
    return [(i * 3, text) for i, text in enumerate(texts)]


def test_equals_brute_force(spark, made_up_rows):
    target = ["solar grid\nof the tide", None, "", "solar\nwind solar wind"]
    docs = spark.createDataFrame([(i, t, 1, "s") for i, t in made_up_rows], "doc_id long, text string, score int, id string")
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == brute(made_up_rows, target)


def test_null_ids_repeated_rows_and_empty_tables(spark):
    text = "word " * 30
    docs = spark.createDataFrame([(None, text)] * 4 + [(5, text)] * 8 + [(6, None)], "doc_id long, text string")
    target = docs.select("text")
    rows = resample(docs, target.limit(0)).collect()
    assert sorted(r.rank for r in rows if r.rank) == [1, 2] and len(rows) == 13
    assert all(r.score is None and r.rank is None for r in rows if r.doc_id is None)
    assert resample(docs.limit(0), target).count() == 0
