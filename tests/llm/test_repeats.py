"""Repeated strings and passages against plain loops over all texts."""

import random

import numpy as np

from patrolstat.llm import suffix_dedup
from patrolstat.llm.suffix_dedup import drop_repeated_strings, suffix_order
from patrolstat.llm.unit_dedup import cut_out, drop_repeats


def brute(texts, width):
    seen, out = set(), []
    for text in texts:
        text = (text or "").encode()
        gone = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if text[i:i + width] in seen:
                gone[i:i + width] = b"\1" * width
            seen.add(text[i:i + width])
        out.append(bytes(b for b, g in zip(text, gone) if not g))
    return out


def made_up_texts():
    """Invented texts that share passages, repeat themselves or are nearly empty."""
    rng = random.Random(2)
    prose = ["".join(rng.choices("abcdefgh ", k=400)) for _ in range(12)]
    shared = "".join(rng.choices("xyzé ", k=260))
    texts = [p[:200] + shared[k:] + p[200:] for k, p in enumerate(prose)]
    return texts + [prose[0], prose[0], None, "", "ab" * 300, "a" * 99, "a" * 100, "a" * 250, "é" * 120, shared[30:125], prose[3][100:300]]


def test_repeated_strings_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], "doc_id long, text string, key string, id int").repartition(5)
    rows = {r.doc_id: r for r in drop_repeated_strings(docs).collect()}
    assert [bytes(rows[i].kept) for i in range(len(texts))] == brute(texts, 100)
    for i, r in rows.items():
        assert r.n_bytes == len((texts[i] or "").encode()) == len(r.kept) + sum(s.end - s.start for s in r.removed)
        assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:]))


def test_strings_around_frequent_anchors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_BLOCK", 400)
    texts = made_up_texts()
    rows = drop_repeated_strings(spark.createDataFrame(list(enumerate(texts)) * 2, "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == dict(enumerate(brute(texts, 100)))


def test_a_frequent_anchor_is_not_gathered():
    """Different stretches around one anchor leave one by one, before the next is read."""
    read = []

    def rows():
        for k in range(1000):
            read.append(k)
            yield k, k, k, 0, 100, b"%0100d" % k, True

    assert [(row[1], len(read)) for row in suffix_dedup._settled(rows(), 100)] == [(k, k + 1) for k in range(1000)]


def test_repeated_rows_share_one_result(spark):
    docs = spark.createDataFrame([(None, "q" * 150), (1, "r" * 99), (1, "r" * 99), (2, None)], "doc_id long, text string")
    assert sorted(len(r.kept) for r in drop_repeated_strings(docs).collect()) == [0, 1, 99, 99]
    assert drop_repeated_strings(docs.limit(0)).count() == 0


def test_suffixes_are_in_order():
    for text in (b"mississippi" * 4, b"\x00\x01\x00\x00\xff\xff", b"aaaa", b"banana"):
        order = suffix_order(np.frombuffer(text, dtype=np.uint8), 12)
        keys = [text[i:i + 12].ljust(12, b"\0") for i in order]
        assert keys == sorted(keys) and sorted(order.tolist()) == list(range(len(text)))


def test_passages_leave_later_documents(spark):
    passage = "A made up passage of some length. It has two sentences and more than eight words."
    texts = [f"First text here. {passage} The end of the first text is here today.", None, "", "Short. Short. Short.",
             f"Another text starts in its own way. {passage.upper()}\nIt ends differently from the first one too.",
             "Round and round it goes. " * 40, passage]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)] + [(None, passage, "s")], "doc_id long, text string, start string")
    rows = {r.doc_id: r for r in drop_repeats(docs).collect()}
    assert [rows[i].text for i in (0, 1, 2, 3)] == texts[:4] and rows[None].text == passage
    assert rows[4].text == "Another text starts in its own way. \nIt ends differently from the first one too."
    assert [texts[4][s.start:s.end] for s in rows[4].removed] == [passage.upper()]
    assert rows[5].text.strip() == "Round and round it goes. Round and round it goes." and rows[6].text == ""
    assert drop_repeats(docs.limit(0)).columns == ["doc_id", "text", "start", "removed"]


def test_short_lines_and_last_sentences_leave_too(spark):
    """Invented texts whose repeated parts are shorter than a run of sentences, or end in a short sentence."""
    whole = "This sentence alone has more than eight words in it. So it ends."
    texts = [f"{whole}\nShare this page\n这是一个没有空格的句子", whole, "Something new\nshare this  page\nAnother new line\n这是一个没有空格的句子",
             f"New words come first. {whole} Then others follow here."]
    rows = drop_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {r.doc_id: r.text.split() for r in rows}
    assert got == {0: texts[0].split(), 1: [], 2: "Something new Another new line".split(), 3: "New words come first. Then others follow here.".split()}


def test_cut_out_merges_spans():
    assert cut_out("ab cd ef gh", [(3, 5), (6, 8), (6, 7)]) == ("ab  gh", [(3, 8)])
