"""Packing tokenised documents into as few training sequences as possible.

How lengths combine is decided on the histogram of lengths, whose size depends
on the sequence length alone. A linear program over configurations (lists of
lengths that fit one sequence) is solved by multiplicative weights: each step
prices lengths by how little of them is covered yet and adds the most valuable
configuration, found by dynamic programming. The fractional solution is
rounded down, and what is left is filled best fit first. All of this works on
counts; the documents then look up their place by their rank among those of
equal length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patrolstat.llm.text import slices
from patrolstat.session import stored

_SLICES = 1024
_MARK = "\x01"


class WordEncoder:
    """Token ids of whole texts, as little-endian 32-bit integers, from remembered words.

    The vocabulary never joins characters across white space, so a text's ids are
    those of its words in a row. Words are encoded once and kept, up to a limit.
    New words are encoded many at a time, with a control character between them
    whose id shows where each ends.
    """

    def __init__(self, vocabulary: str, most_words: int = 1_000_000):
        self.tokenizer, self.known, self.most_words = Tokenizer.from_str(vocabulary), {}, most_words
        self.mark = self._ids([_MARK])[0]

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        parts = [words[at:at + 256] for at in range(0, len(words), 256)]
        for part, ids in zip(parts, self._ids([f" {_MARK} ".join([w.decode() for w in part]) for part in parts])):
            marks = np.flatnonzero(ids == self.mark[0])
            if len(self.mark) == 1 and len(marks) == len(part) - 1:
                starts, ends = [0, *(4 * marks + 4).tolist()], [*(4 * marks).tolist(), 4 * len(ids)]
                code = ids.tobytes()
                self.known.update((w, code[start:end]) for w, start, end in zip(part, starts, ends))
            else:  # a word holds the control character itself
                self.known.update((w, one.tobytes()) for w, one in zip(part, self._ids([w.decode() for w in part])))

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.encode().split() for text in texts]
        if len(self.known) > self.most_words:
            self.known = {}
        self._learn(list({word for words in split for word in words if word not in self.known}))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def pieces(docs: DataFrame, vocabulary: str, *, id_column: str = "doc_id", text_column: str = "text", capacity: int = 4096,
           end_id: int = 1, ids: bool = False) -> DataFrame:
    """Token pieces of every document: id, piece, start, length, ids_crc32 and, on request, the ids.

    `vocabulary` is the JSON text of a tokenizer. `end_id` closes each document; only documents with
    more than `capacity` ids are cut. A NULL or empty text is `end_id` alone.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    names = [id_column, "piece", "start", "length", "ids_crc32"] + ["ids"] * ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; waiting threads would take it from others
        encoder, end = WordEncoder(vocabulary), np.array([end_id], dtype="<u4").tobytes()
        for batch in slices(batches, "_text"):
            rows = []
            for at, code in enumerate(encoder.encode([t or "" for t in batch.column("_text").to_pylist()])):
                code += end
                for piece, start in enumerate(range(0, len(code), 4 * capacity)):
                    part = code[start:start + 4 * capacity]
                    rows.append((at, piece, start // 4, len(part) // 4, zlib.crc32(part), part))
            at, piece, start, length, crc, part = zip(*rows)
            columns = [batch.column("_id").take(pa.array(at)), pa.array(piece, pa.int32()),
                       *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            if ids:
                flat = pa.array(np.frombuffer(b"".join(part), dtype="<i4"))
                columns.append(pa.ListArray.from_arrays(np.cumsum([0, *length], dtype=np.int32), flat))
            yield pa.RecordBatch.from_arrays(columns, names)

    fields = f"`{id_column}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * ids
    return docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).mapInArrow(cut, fields)


def best_configuration(value: np.ndarray) -> Counter:
    """The most valuable multiset of sizes 1..n whose sum is at most n; `value[s]` is that of size s."""
    n = len(value) - 1
    best, choice = np.zeros(n + 1), np.zeros(n + 1, dtype=np.int64)
    for room in range(1, n + 1):
        worth = value[1:room + 1] + best[room - 1::-1]
        choice[room] = np.argmax(worth) + 1
        best[room] = worth[choice[room] - 1]
    out, room = Counter(), n
    while room > 0 and value[choice[room]] > 0:
        out[int(choice[room])] += 1
        room -= choice[room]
    return out


def fractional_cover(demand: np.ndarray, steps: int = 1000, rate: float = 0.05) -> list[tuple[Counter, float]]:
    """Configurations and how often each is used, so that each size s is covered `demand[s]` times, by multiplicative weights."""
    used: dict[tuple, float] = {}
    wanted = demand > 0
    covered = np.zeros(len(demand))
    for _ in range(steps if wanted.any() else 0):
        price = np.where(wanted, np.exp(-rate * (covered - covered[wanted].min())) / np.maximum(demand, 1), 0)
        found = best_configuration(price)
        times = min(demand[s] / n for s, n in found.items())
        for s, n in found.items():
            covered[s] += times * n / demand[s]
        key = tuple(sorted(found.items()))
        used[key] = used.get(key, 0) + times
    scale = covered[wanted].min() if wanted.any() else 1
    return [(Counter(dict(key)), times / max(scale, 1e-9)) for key, times in used.items()]


def configurations(histogram: dict[int, int], capacity: int, unit: int = 16) -> list[tuple[Counter, int]]:
    """Whole numbers of configurations that together hold exactly the given number of each length.

    The linear program sees lengths in units of `unit`, rounded up. Each rounded configuration is then
    made of real lengths, and its free space goes to the longest lengths that fit.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in histogram.items():
        left[length] = n
    size = -(-np.arange(capacity + 1) // unit)
    demand = np.bincount(size, weights=left, minlength=-(-capacity // unit) + 1)
    plan = sorted(((sum(c.values()), sorted(c.items(), reverse=True), int(times)) for c, times in fractional_cover(demand)), reverse=True)
    out, free = [], left > 0

    def use(sizes: list[tuple[int, int]], times: int) -> int:
        taken, room = Counter(), capacity

        def take(most: int, least: int) -> int:
            """Takes the longest free length within the bounds; 0 if there is none."""
            length = most - int(free[least:most + 1][::-1].argmax()) if least <= most else 0
            if not free[length]:
                return 0
            taken[length] += 1
            free[length] = left[length] > taken[length]
            return length

        for s, n in sizes:
            for _ in range(n):
                room -= take(min(room, s * unit), (s - 1) * unit + 1)
        while room and (length := take(room, 1)):
            room -= length
        if taken:
            times = min(times, min(int(left[length]) // n for length, n in taken.items()))
            for length, n in taken.items():
                left[length] -= times * n
                free[length] = left[length] > 0
            out.append((taken, times))
        return times if taken else 0

    for _, sizes, times in plan:
        while times > 0 and (done := use(sizes, times)):
            times -= done
    while left.any():
        use([], int(left.max()))
    return out


def places(plan: list[tuple[Counter, int]]) -> np.ndarray:
    """Rows (length, first rank, number per sequence, first sequence, offset), sorted: where pieces of a length and rank go."""
    rows, rank, sequence = [], Counter(), 0
    for taken, times in plan:
        offset = 0
        for length, n in taken.items():
            rows.append((length, rank[length], n, sequence, offset))
            rank[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(docs: DataFrame, vocabulary: str, *, capacity: int = 4096, id_column: str = "doc_id", **options) -> DataFrame:
    """Adds `sequence_id` and `offset` to the token pieces of `docs`; sequences hold at most `capacity` ids without gaps.

    Takes the options of `pieces`. Rows that repeat an id are packed each for itself. Other columns are ignored.
    """
    cut = stored(pieces(docs, vocabulary, capacity=capacity, id_column=id_column, **options))
    histogram = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    table = places(configurations(histogram, capacity))

    sliced = cut.withColumn("_slice", F.pmod(F.xxhash64(id_column, "piece"), F.lit(_SLICES)))
    before = sliced.groupBy("length", "_slice").agg(F.count("*").alias("_n")).withColumn(
        "_before", F.sum("_n").over(Window.partitionBy("length").orderBy("_slice")) - F.col("_n")).drop("_n")
    nth = F.row_number().over(Window.partitionBy("length", "_slice").orderBy(id_column, "piece", "ids_crc32"))
    ranked = sliced.withColumn("_nth", nth).join(before, ["length", "_slice"]) \
        .select(*cut.columns, (F.col("_before") + F.col("_nth") - 1).alias("_rank"))

    names = [*cut.columns, "sequence_id", "offset"]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            _, first, each, sequence, offset = table[np.searchsorted(known, (length << 48) + rank, side="right") - 1].T
            sequence, offset = sequence + (rank - first) // each, offset + (rank - first) % each * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], names)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cut.schema)
    return ranked.mapInArrow(placed, fields + ", sequence_id bigint, offset bigint")


def sequences(packed: DataFrame) -> DataFrame:
    """The finished sequences (sequence_id, ids) of pieces that were packed with their ids."""
    parts = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("ids"))
