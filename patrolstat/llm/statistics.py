"""Counts that describe how a text is written, for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolstat.llm.text import mix, slices, utf8, windows, words

#: What `text_counts` returns, in this order.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_marks",
          "n_ends", "n_lines", "n_distinct_words")
_KINDS = {"n_symbols": b"#*$%&|<>", "n_upper": bytes(range(65, 91)), "n_digits": b"0123456789", "n_marks": b"!?", "n_ends": b"."}
_WINDOW = 8


def _repeats(doc: np.ndarray, value: np.ndarray) -> np.ndarray:
    """True where the same value occurs more than once in the same text."""
    key = mix(value + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    out = np.zeros(len(key), dtype=bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """For each text: words and the characters in them, characters of some kinds, lines with a word and those of them
    that equal an earlier one, distinct words, and words within runs of eight words that the text holds twice or more."""
    data, offsets = utf8(texts)
    found, n = words(data, offsets), len(texts)

    def summed(flag: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flag)])[offsets])

    out = {"n_words": np.bincount(found.doc, minlength=n)}
    starts_char = (data & 0xC0) != 0x80
    white = np.isin(data, np.frombuffer(b" \t\n\x0b\x0c\r", dtype=np.uint8))
    out["word_chars"] = summed(starts_char & ~white)
    for name, letters in _KINDS.items():
        out[name] = summed(np.isin(data, np.frombuffer(letters, dtype=np.uint8)))

    first, value = windows(found, _WINDOW)
    again = first[_repeats(found.doc[first], value)]
    cover = np.zeros(len(found.doc) + 1, dtype=np.int64)
    cover[again] += 1
    np.subtract.at(cover, again + _WINDOW, 1)
    out["n_repeat_words"] = np.bincount(found.doc[np.cumsum(cover[:-1]) > 0], minlength=n)
    key = np.unique(mix(found.hash + found.doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    out["n_distinct_words"] = np.bincount(found.doc[key], minlength=n)

    body = data.tobytes()
    lines = [[x for x in body[a:b].split(b"\n") if x.strip()] for a, b in zip(offsets[:-1], offsets[1:])]
    out["n_lines"] = np.array([len(x) for x in lines], dtype=np.int64)
    out["n_dup_lines"] = np.array([len(x) - len(set(x)) for x in lines], dtype=np.int64)
    return {name: out[name] for name in COUNTS}


def with_counts(docs: DataFrame, text_column: str, keep: list[str]) -> DataFrame:
    """The columns `keep` of `docs` and the counts of its texts (NULL counts as empty). The text itself is left out."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            counts = text_counts(batch.column("_text"))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *map(pa.array, counts.values())], [*keep, *COUNTS])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema] + [f"{c} bigint" for c in COUNTS]
    return docs.select(*keep, F.col(text_column).alias("_text")).mapInArrow(counted, ", ".join(fields))
