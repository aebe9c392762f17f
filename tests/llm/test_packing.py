"""Packing: every token lands in exactly one place, and few sequences are needed."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from patrolstat.llm.packing import WordEncoder, configurations, pack, sequences

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["Hello world, it's 2024!", "", None, "<|endoftext|> and<|endoftext|>s", "ΟΔΟΣ Straße ÉCOLE e\u0301 \u0301x", "a\u00a0b\u2003c\x1cd",
         "word " * 3000, "many different words " * 400, "x", "x", "don't won't we'll", "long" * 4000]


@pytest.fixture(scope="module")
def vocabulary():
    with open(FILE, encoding="utf-8") as file:
        return file.read()


def test_remembered_words_equal_whole_texts(vocabulary):
    whole = Tokenizer.from_file(FILE)
    texts = [t or "" for t in TEXTS]
    for text, code in zip(texts, WordEncoder(vocabulary).encode(texts)):
        assert np.frombuffer(code, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text[:40]


def test_variants_of_words_equal_whole_texts(vocabulary):
    # made-up words: capitals, runs of punctuation, contractions, combining marks, digits, letters without tokens of their own
    words = ["House", "house", "HOUSE.", "house...", 'house".', "house's,", "IT'S", "H\u0331at", "h\u0331at", "H\u0331.", "\u00c9t\u00e9", "E\u0301te\u0301!",
             "A1", "a1.", "12,", "...", ".", "\u03a3\u039f\u03a3", "\u1e9e", "\u212a", "\u4e2d\u6587", "\u4e2d\u6587,", "\U0001f600", "a\U0001f600b;", "\x01", "x\x01.", "\u0130."]
    plain, encoder = Tokenizer.from_str(vocabulary), WordEncoder(vocabulary, most_words=20)
    for texts in ([" ".join(words)], words, [" ".join(reversed(words))], ["", " "], words):
        expected = [plain.encode(text, add_special_tokens=False).ids for text in texts]
        assert [np.frombuffer(code, "<u4").tolist() for code in encoder.encode(texts)] == expected


def test_places_hold_all_tokens_without_gaps(spark, vocabulary):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], 7)], "doc_id long, text string, length int")
    packed = pack(docs, vocabulary, capacity=256, ids=True)
    rows, whole = packed.collect(), Tokenizer.from_file(FILE)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        want = whole.encode(text or "", add_special_tokens=False).ids + [1]
        parts = sorted(by_doc[i], key=lambda r: r.piece)
        if i:
            assert [x for r in parts for x in r.ids] == want and all(r.start == 256 * r.piece for r in parts)
        else:
            assert len(parts) == 2
    for spans in by_sequence.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 256
    assert sorted(len(r.ids) for r in sequences(packed).collect()) == sorted(sum(n for _, n in s) for s in by_sequence.values())


def test_configurations_use_each_length_and_little_space():
    rng = np.random.default_rng(1)
    lengths = Counter(np.minimum(rng.lognormal(6.5, 1, 20000).astype(int) + 1, 4096).tolist())
    plan = configurations(dict(lengths), 4096)
    used = Counter()
    for taken, times in plan:
        assert sum(length * n for length, n in taken.items()) <= 4096
        for length, n in taken.items():
            used[length] += n * times
    assert used == lengths
    least = sum(length * n for length, n in lengths.items()) / 4096
    assert sum(times for _, times in plan) <= 1.01 * least + 1


def test_no_documents(spark, vocabulary):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0


def test_last_stage_of_the_pipeline_gives_whole_sequences(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    result = corpus_pipeline.packed(spark, docs, "")
    tokens = result.agg({"length": "sum"}).first()[0]
    assert sum(len(r.ids) for r in sequences(result).collect()) == tokens > 0
