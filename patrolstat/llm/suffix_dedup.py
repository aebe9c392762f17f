"""Removing repeated byte strings with suffix arrays, across a whole corpus.

Every 100-byte string of a text is assigned to an anchor: the 32 bytes in it
with the smallest hash. Equal strings have equal anchors, so each anchor can
be settled by itself, and anchors that occur once need no further look. For
the others, the stretches of text around them are brought together, and equal
stretches are recognised as a whole. The rest goes into suffix arrays, built in
two stages: only suffixes smaller than their successor are sorted directly, the
others follow from a scan of the buckets of first bytes. Neighbours with a
common prefix of 100 bytes are repeats. Around frequent anchors, each string of
the different stretches is compared by its digest instead, so that no task has
to hold all that surrounds one anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patrolstat.llm.text import eight_bytes, in_blocks, mix, slices, utf8

_GRAM = 32
_BLOCK = 1 << 20


def grams(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 32 bytes from each position on."""
    x = data.astype(np.uint64)
    for step in (1, 2, 4):
        x = x[:-step] | (x[step:] << np.uint64(8 * step))
    for step, factor in ((8, 0x9E3779B97F4A7C15), (16, 0xC2B2AE3D27D4EB4F)):
        x = (x[:-step] * np.uint64(factor)) ^ (x[step:] >> np.uint64(29)) ^ (x[step:] * np.uint64(0x165667B19E3779F9))
    return mix(x)


def anchors(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, text number, first byte and length of each stretch whose strings of `width` bytes share an anchor."""
    none = np.zeros(0, dtype=np.int64)
    if len(data) < width:
        return none.astype(np.uint64), none, none, none
    value, span = grams(data), width - _GRAM + 1
    place = np.uint64((1 << int(len(data)).bit_length()) - 1)
    # the position in the low bits makes the leftmost of equal grams the smallest
    low = (value & ~place) | np.arange(len(value), dtype=np.uint64)
    reach = 1
    while 2 * reach <= span:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if span > reach:
        low = np.minimum(low[:reach - span], low[span - reach:])
    at = (low & place).astype(np.int64)

    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = doc[:len(at)] == doc[width - 1:]
    new = whole.copy()
    new[1:] &= (at[1:] != at[:-1]) | ~whole[:-1]
    last = whole.copy()
    last[:-1] &= (at[1:] != at[:-1]) | ~whole[1:]
    start, end = np.flatnonzero(new), np.flatnonzero(last) + width
    return value[at[start]], doc[start], start - offsets[doc[start]], end - start


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes of `text`, ordered by their first `depth` bytes."""
    n = len(text)
    rises = np.zeros(n, dtype=bool)
    change = np.flatnonzero(text[1:] != text[:-1])
    if len(change):
        # a suffix compares with its successor as its first differing byte does
        upward = text[change + 1] > text[change]
        rises[:change[-1] + 1] = np.repeat(upward, np.diff(np.concatenate([[-1], change])))
    padded = np.concatenate([text, np.zeros(depth, dtype=np.uint8)])
    direct = np.flatnonzero(rises)
    strings = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(strings.view(f"S{depth}").ravel(), kind="stable")]
    begin = np.searchsorted(text[direct], np.arange(257))

    falls = ~rises
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    order = []

    def induce(found: np.ndarray, byte: int) -> np.ndarray:
        """Queue the predecessors of `found` in their buckets; those of this same bucket are returned."""
        before = found[found > 0] - 1
        before = before[falls[before]]
        first = text[before]
        turn = np.argsort(first, kind="stable")
        before, first = before[turn], first[turn]
        cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
        same = before[:0]
        for part in np.split(before, cuts) if len(before) else []:
            if text[part[0]] == byte:
                same = part
            else:
                waiting[text[part[0]]].append(part)
        return same

    for byte in range(256):
        found = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, dtype=np.int64)
        while len(found):
            order.append(found)
            found = induce(found, byte)
        found = direct[begin[byte]:begin[byte + 1]]
        order.append(found)
        induce(found, byte)
    return np.concatenate(order)


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """True where a suffix shares its first `most` bytes with the one before it in `order`."""
    blocks = in_blocks(np.concatenate([text, np.zeros(most + 8, dtype=np.uint8)]))
    same = np.arange(1, len(order))
    for at in range(0, most, 8):
        apart = eight_bytes(blocks, order[same] + at) ^ eight_bytes(blocks, order[same - 1] + at)
        if most - at < 8:
            apart &= np.uint64((1 << (8 * (most - at))) - 1)
        same = same[apart == 0]
    out = np.zeros(len(order), dtype=bool)
    out[same] = True
    return out


def repeated_strings(parts: list[bytes], width: int) -> list[tuple[int, int, int]]:
    """(part, start, end) of the stretches of `parts` covered by strings of `width` bytes that occur earlier in the list."""
    text = np.frombuffer(b"".join(parts), dtype=np.uint8)
    length = np.array([len(p) for p in parts])
    order = suffix_order(text, width)
    part = np.repeat(np.arange(len(parts)), length)
    order = order[order + width <= np.cumsum(length)[part[order]]]
    group = np.cumsum(~common_prefixes(text, order, width))
    # within a group of equal strings, all but the first in the text are repeats
    first = np.full(group[-1] + 1 if len(group) else 1, len(text))
    np.minimum.at(first, group, order)
    again = np.sort(order[order != first[group]])
    breaks = np.flatnonzero((np.diff(again) > 1) | (np.diff(part[again]) > 0)) + 1
    begin = np.cumsum(length) - length
    return [(int(part[run[0]]), int(run[0] - begin[part[run[0]]]), int(run[-1] - begin[part[run[0]]] + width))
            for run in np.split(again, breaks) if len(run)]


def _number(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "little", signed=True)


def _in_text(anchor: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """A number for each pair of anchor and text."""
    return mix(anchor + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _settled(rows: Iterator[tuple], width: int) -> Iterator[tuple]:
    """(anchor, id, key, start, end, stretch, frequent) of repeats, from such rows in the order of anchor and occurrence.

    Rows without a stretch are known repeats and pass through; so are all rows returned, but for the strings of
    `frequent` stretches. Those have their stretch for an anchor: the first of equal ones is returned as a row for each
    of its strings, with the digest in place of the stretch, to be settled once more.
    """
    def repeat(key: int, start: int, end: int) -> tuple:
        return start, None, key, start, end, None, False

    known: dict[bytes, tuple[int, int]] = {}
    block: list[tuple[int, int, bytes]] = []
    size, current = 0, None

    def finish() -> Iterator[tuple[int, int, int]]:
        for at, start, end in repeated_strings([x[2] for x in block], width) if block else []:
            key, begin, _ = block[at]
            yield repeat(key, begin + start, begin + end)

    for anchor, id_, key, start, end, stretch, frequent in rows:
        if stretch is None:
            yield repeat(key, start, end)
            continue
        if anchor != current:
            if len(known) > 1:
                block += [(*where, text) for text, where in known.items()]
                size += sum(map(len, known))
            if size > _BLOCK:
                yield from finish()
                block, size = [], 0
            known, current = {}, anchor
        new = stretch not in known
        # a repeated row brings the same occurrence again
        if known.setdefault(stretch, (key, start)) != (key, start):
            yield repeat(key, start, end)
        elif frequent and new:
            for at in range(len(stretch) - width + 1):
                digest = hashlib.blake2b(stretch[at:at + width], digest_size=16).digest()
                yield _number(digest), id_, key, start + at, start + at + width, digest, False
    if len(known) > 1:
        block += [(*where, text) for text, where in known.items()]
    yield from finish()


def drop_repeated_strings(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", width: int = 100) -> DataFrame:
    """Cut every byte that lies in a string of `width` bytes with an earlier occurrence.

    Earlier means a smaller id, or an earlier start in the same text; occurrences may overlap. Repeats are judged on
    the texts as given. Returns the id, `kept` (the remaining bytes), n_bytes, and `removed`: (start, end) in bytes of
    each maximal stretch that is cut. NULL is an empty text. A NULL id counts as smaller than any other. Rows that
    repeat an id and a text are one document and get the same result; other rows with one id are ordered by a hash of
    the text. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text")) \
        .withColumn("key", F.xxhash64("id", "text"))

    names = ["anchor", "id", "key", "start", "end", "stretch", "frequent"]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            value, doc, _, _ = anchors(*utf8(batch.column("text")), width)
            _, first, times = np.unique(_in_text(value, doc), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(value[first].view(np.int64)), batch.column("key").take(pa.array(doc[first])),
                                              pa.array(times)], ["anchor", "key", "times"])

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            value, doc, start, length = anchors(*utf8(batch.column("text")), width)
            wanted, texts_ = batch.column("anchors"), batch.column("text").to_pylist()
            row = np.repeat(np.arange(len(wanted)), wanted.value_lengths())
            here = _in_text(value, doc)
            shared = np.isin(here, _in_text(wanted.flatten().to_numpy().view(np.uint64), row))
            many = batch.column("frequent")
            row = np.repeat(np.arange(len(many)), many.value_lengths())
            frequent = np.isin(here, _in_text(many.flatten().to_numpy().view(np.uint64), row))
            out, seen, last = [], {}, -1
            for anchor, at, begin, size, often in zip(*(x[shared].tolist() for x in (value.view(np.int64), doc, start, length, frequent))):
                if at != last:
                    seen, last = {}, at
                text = texts_[at][begin:begin + size]
                if text not in seen:
                    seen[text] = True
                    if often:
                        anchor = _number(hashlib.blake2b(text, digest_size=8).digest())
                    out.append([anchor, at, begin, begin + size, text, often])
                # a stretch that the same text holds before is a repeat whatever other texts say
                elif out[-1][4] is None and out[-1][1] == at and begin <= out[-1][3]:
                    out[-1][3] = begin + size
                else:
                    out.append([begin, at, begin, begin + size, None, False])
            if out:
                anchor, at, begin, end, text, often = zip(*out)
                where = pa.array(at)
                yield pa.RecordBatch.from_arrays([pa.array(anchor, pa.int64()), batch.column("id").take(where), batch.column("key").take(where),
                                                  pa.array(begin, pa.int32()), pa.array(end, pa.int32()), pa.array(text, pa.binary()), pa.array(often)], names)

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = []

        def rows():
            for batch in batches:
                types[:] = batch.schema.types
                yield from zip(*(batch.column(c).to_pylist() for c in names))

        found = []
        for row in _settled(rows(), width):
            found.append(row)
            if len(found) == 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), types)], names)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), types)], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            kept, removed = [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                merged, parts, at = [], [], 0
                for start, end in sorted((s["start"], s["end"]) for s in spans or []):
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"start": start, "end": end})
                for span in merged:
                    parts.append(text[at:span["start"]])
                    at = span["end"]
                kept.append(b"".join(parts) + text[at:])
                removed.append(merged)
            size = pa.array(np.diff(utf8(batch.column("text"))[1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.binary()), size,
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["id", "kept", "n_bytes", "removed"])

    kind = texts.schema["id"].dataType.simpleString()
    fields = f"anchor bigint, id {kind}, key bigint, start int, end int, stretch binary, frequent boolean"
    listing = texts.select("key", "text").mapInArrow(listed, "anchor bigint, key bigint, times bigint")
    shared = listing.withColumn("n", F.sum("times").over(Window.partitionBy("anchor"))).where("n > 1")
    frequent = F.when(F.col("n") > _BLOCK // (2 * width), F.col("anchor"))
    wanted = shared.groupBy("key").agg(F.collect_set("anchor").alias("anchors"), F.collect_set(frequent).alias("frequent"))
    around = texts.join(wanted, "key").select("id", "key", "text", "anchors", "frequent").mapInArrow(stretches, fields)
    # the second time settles the strings around frequent anchors
    for _ in range(2):
        around = around.repartition("anchor").sortWithinPartitions("anchor", "id", "key", "start").mapInArrow(repeats, fields)
    spans = around.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts.join(spans, "key", "left").select("id", "text", "spans") \
        .mapInArrow(cut, f"id {kind}, kept binary, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>") \
        .withColumnRenamed("id", id_column)
