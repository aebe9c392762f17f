"""Edit fingerprints: equal texts agree, small edits change little, other texts differ."""

import numpy as np
from pyspark.sql import functions as F

from patrolstat.llm.edit_fingerprint import fingerprints, groups, likeness, near_copies, with_fingerprints


def made_up_texts(n=30, size=900):
    rng = np.random.default_rng(4)
    return ["".join(rng.choice(list("etaoin shrdlué"), size)) for _ in range(n)]


def test_likeness_follows_edits():
    texts = made_up_texts()
    whole = fingerprints(texts, 256)
    assert (whole == fingerprints(texts[::-1], 256)[::-1]).all()
    replaced = fingerprints([t[:-225] + u[:225] for t, u in zip(texts, texts[1:] + texts[:1])], 256)
    assert 0.7 < (whole == replaced).mean() < 0.85
    inserted = fingerprints([t[:450] + "x" + t[450:] for t in texts], 256)
    assert (whole == inserted).mean() > 0.85
    assert (whole == np.roll(whole, 1, axis=0)).mean() < 0.2


def test_groups_and_odd_rows(spark):
    texts = made_up_texts(12)
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, t[:880] + "changed at the end") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "x") for r in rows + [(200, None), (201, ""), (None, "a"), (7, texts[7])]], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in near_copies(docs).collect()}
    assert all(got[100 + i].group_id == got[i].group_id == i for i in range(12))
    assert got[201].group_id == 200 and got[None].group_id is None
    pair = with_fingerprints(docs.limit(1).selectExpr("doc_id", "text", "'' as other"), {"text": "a", "other": "b"})
    assert pair.select(likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("a"))).first()[:] == (0.0, 1.0)
    assert near_copies(docs.limit(0)).count() == 0


def test_every_pair_at_the_threshold_is_grouped(spark):
    """Made-up fingerprints: pairs of which 52 of 64 cells agree are grouped, pairs with 51 are not."""
    rng = np.random.default_rng(5)
    one = rng.integers(0, 64, (1200, 64), dtype=np.uint8)
    other = one.copy()
    for i, row in enumerate(other):
        row[rng.choice(64, 12 + i % 2, replace=False)] ^= 1
    rows = [(2 * i + k, row.tobytes().hex()) for k, side in enumerate((one, other)) for i, row in enumerate(side)]
    got = {r.doc_id: r.group_id for r in groups(spark.createDataFrame(rows, "doc_id long, fingerprint string")).collect()}
    assert got == {i: i - i % 2 if i // 2 % 2 == 0 else i for i in range(2400)}
