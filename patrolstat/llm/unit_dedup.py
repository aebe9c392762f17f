"""Removing passages that earlier documents already hold, by hashes of lines and sentences.

The units compared are whole lines of any length, and short runs of whole
sentences within a document: from each sentence on, and up to each sentence, as
many as it takes to reach a few words. A line end closes a sentence too. So a
repeated passage is found wherever it stands in a line, to its first and last
sentence, while short phrases that occur within lines by chance stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from patrolstat.llm.text import slices

_BORDER = re.compile(r"(?<=[.!?])[ \t]+|\s*\n\s*")


def units(text: str, least_words: int) -> Iterator[tuple[bytes, int, int]]:
    """Digest, start and end (in characters) of each line, and of each run of sentences that just reaches `least_words` words.

    Case and spacing don't count.
    """
    starts, ends, said, counts = [], [], [], []
    runs: set[tuple[int, int]] = set()
    at = line = 0
    for border in [*_BORDER.finditer(text), None]:
        end = border.start() if border else len(text)
        if words := text[at:end].lower().split():
            starts.append(at)
            ends.append(end)
            said.append(" ".join(words))
            counts.append(len(words))
        if line < len(said) and (border is None or "\n" in border[0]):
            runs.add((line, len(said)))
            line = len(said)
        at = border.end() if border else end
    first = count = 0
    for last, added in enumerate(counts, 1):
        count += added
        while count - counts[first] >= least_words:
            if count - added < least_words:
                runs.add((first, last))
            count -= counts[first]
            first += 1
        if count >= least_words:
            runs.add((first, last))
    for first, last in runs:
        unit = " ".join(said[first:last])
        yield blake2b(unit.encode("utf-8", "surrogatepass"), digest_size=16).digest(), starts[first], ends[last - 1]


def cut_out(text: str, spans: list[tuple[int, int]]) -> tuple[str, list[tuple[int, int]]]:
    """The text without `spans`, and the spans sorted and merged. White space between removed units goes with them."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and not text[merged[-1][1]:start].strip():
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    kept, at = [], 0
    for start, end in merged:
        kept.append(text[at:start])
        at = end
    return "".join(kept) + text[at:], merged


def drop_repeats(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", least_words: int = 8) -> DataFrame:
    """`docs` with its repeated units taken out of the text, and `removed`: their (start, end) in the original text.

    Of all occurrences of a unit, the one with the smallest document id, then the first in the text, stays. Where a
    text repeats itself without a break, the first round stays. NULL texts stay NULL. Rows without an id keep their
    text and don't count as occurrences; rows that repeat an id are cut at the same places. All columns are
    kept, but for one named `removed`.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            rows = [(at, *unit) for at, text in enumerate(batch.column("_text").to_pylist()) for unit in units(text, least_words)]
            if rows:
                at, digest, start, end = zip(*rows)
                yield pa.RecordBatch.from_arrays([batch.column("_id").take(pa.array(at)), pa.array(digest, pa.binary()),
                                                  pa.array(start, pa.int32()), pa.array(end, pa.int32())], ["id", "digest", "start", "end"])

    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).where("_id is not null and _text is not null")
    found = texts.mapInArrow(listed, f"id {kind}, digest binary, start int, end int")
    firsts = found.groupBy("digest").agg(F.min(F.struct("id", "start", "end")).alias("first"), F.count("*").alias("n")) \
        .where("n > 1").select("digest", "first")
    again = found.join(firsts, "digest").where((F.col("id") != F.col("first.id")) | (F.col("start") != F.col("first.start")))
    overlapping = (F.col("id") == F.col("first.id")) & (F.col("start") < F.col("first.end"))
    spans = again.select("id", F.when(overlapping, F.col("first.end")).otherwise(F.col("start")).alias("start"), "end") \
        .where("start < end").groupBy(F.col("id").alias("_cut_id")).agg(F.collect_set(F.struct("start", "end")).alias("_spans"))

    names = [c for c in docs.columns if c != "removed"]
    removed = StructField("removed", spans.schema["_spans"].dataType)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            texts, found = batch.column(text_column).to_pylist(), batch.column("_spans").to_pylist()
            done = [cut_out(text, [(s["start"], s["end"]) for s in spans]) if spans and text else (text, []) for text, spans in zip(texts, found)]
            text, gone = zip(*done)
            columns = [pa.array(text, batch.column(c).type) if c == text_column else batch.column(c) for c in names]
            gone = pa.array([[{"start": start, "end": end} for start, end in one] for one in gone], batch.column("_spans").type)
            yield pa.RecordBatch.from_arrays([*columns, gone], [*names, "removed"])

    marked = docs.select(*names).join(spans, F.col(id_column) == F.col("_cut_id"), "left").drop("_cut_id")
    return marked.mapInArrow(cut, StructType([*docs.select(*names).schema.fields, removed]))
