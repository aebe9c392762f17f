"""Stretches of a text that repeat the same words with a fixed period.

A run is a stretch of words in which words a period apart are equal, at least
two periods long, that can't be extended. Periods are handled by octaves. For
each octave a document is cut into overlapping tiles, and each tile is solved on
its own: at borders set so densely that every run crosses one, it finds how far
the words on both sides equal those a period on (the Z-function from the border,
forwards and backwards, for the periods of the octave). That gives fragments of
runs, which are shuffled by document and period and stitched together. A tile of
a small octave covers most documents whole; the tiles of long documents are
spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patrolstat.llm.links import FEW
from patrolstat.llm.text import slices, utf8, words
from patrolstat.session import stored

#: Primes below 2^31 and bases for comparing stretches of words by their hashes.
_PRIMES, _BASES = (2147483629, 2147483587), (1103515245, 747796405)


_TILE = ["id", "mark", "n", "first", "last", "low", "high", "offset", "codes"]


def octaves(n: int, least: int) -> list[tuple[int, int, int]]:
    """Lowest period, end of the periods and distance of the borders for each octave of a text of `n` words.

    The words that equal those a period on form a stretch of at least `least` - period and of at least one period, so one
    of them stands at a border.
    """
    first = max(2, least // 2 + 1)
    out, low = [(1, first, least - first + 1)], first
    while 2 * low <= n:
        out.append((low, 2 * low, low))
        low *= 2
    return out


class Prefixes:
    """Hashes of all stretches of a sequence of word numbers, from sums up to each word."""

    def __init__(self, code: np.ndarray):
        self.sums, self.powers = [], []
        for prime, base in zip(_PRIMES, _BASES):
            power = np.ones(len(code) + 1, dtype=np.int64)
            done, step = 1, base
            while done < len(power):
                power[done:2 * done] = power[:len(power[done:2 * done])] * step % prime
                done, step = 2 * done, step * step % prime
            self.powers.append(power)
            self.sums.append(np.append(0, np.cumsum((code % prime + 1) * power[:-1] % prime)))

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the words from `a` on equal those from `b` on, which lie behind, for `length` words."""
        same = np.ones(len(a), dtype=bool)
        for total, power, prime in zip(self.sums, self.powers, _PRIMES):
            same &= (total[a + length] - total[a]) % prime * power[b - a] % prime == (total[b + length] - total[b]) % prime
        return same


def reach(hashes: Prefixes, a: np.ndarray, b: np.ndarray, most: np.ndarray, backwards: bool) -> np.ndarray:
    """How many words from `a` on (or before `a`) equal those from `b` on (or before `b`), up to `most`."""
    known = np.zeros(len(a), dtype=np.int64)
    step = 1 << int(most.max(initial=0)).bit_length()
    while step:
        more = known + step
        able = np.flatnonzero(more <= most)
        back = more[able] if backwards else 0
        good = able[hashes.equal(a[able] - back, b[able] - back, more[able])]
        known[good] = more[good]
        step >>= 1
    return known


def tiles(batches: Iterator[pa.RecordBatch], least: int, width: int) -> Iterator[pa.RecordBatch]:
    """Cuts texts (id, mark, text) of more than `width` words into tiles of about that many; each other text is one tile.

    A tile is responsible for the borders from `low` to `high` of the octaves `first` to `last`, and holds the hashes of
    the words around them, from word `offset` on.
    """
    for batch in slices(batches, "text"):
        found = words(*utf8(batch.column("text")))
        count = np.bincount(found.doc, minlength=batch.num_rows)
        ends = np.cumsum(count)
        code = found.hash.view(np.int64)
        rows = []
        for at in np.flatnonzero(count >= least).tolist():
            n, begin = int(count[at]), int(ends[at] - count[at])
            if n <= width:
                rows.append((at, n, 0, 64, 0, n, 0, begin, begin + n))
                continue
            levels = octaves(n, least)
            small = sum(8 * high <= width for _, high, _ in levels)
            for first, last in [(0, small), *((k, k + 1) for k in range(small, len(levels)))]:
                reach = levels[last - 1][1]
                for low in range(0, n, wide := max(width, 8 * reach)):
                    high = min(n, low + wide)
                    start, stop = max(0, low - reach), min(n, high + 2 * reach)
                    rows.append((at, n, first, last, low, high, start, begin + start, begin + stop))
        if rows:
            at, n, first, last, low, high, offset, start, stop = zip(*rows)
            parts = [code[a:b] for a, b in zip(start, stop)]
            borders = np.cumsum([0, *map(len, parts)]).astype(np.int32)
            owner = pa.array(at)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(owner), batch.column("mark").take(owner), *(pa.array(x, pa.int64()) for x in (n, first, last, low, high, offset)),
                 pa.ListArray.from_arrays(borders, pa.array(np.concatenate(parts)))], _TILE)


def merged(key: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joins the intervals of a key that overlap or touch."""
    order = np.lexsort((start, key))
    key, start, stop = key[order], start[order], stop[order]
    _, number = np.unique(key, return_inverse=True)
    room = int(stop.max(initial=0)) + 1
    so_far = np.maximum.accumulate(stop + number * room)
    new = np.ones(len(key), dtype=bool)
    new[1:] = start[1:] + number[1:] * room > so_far[:-1]
    first = np.flatnonzero(new)
    return key[first], start[first], (np.maximum.reduceat(stop, first) if len(first) else stop)


def solve(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Stretches of words, from `start` to `stop`, that equal those `period` on, as far as the tiles show them."""
    for batch in batches:
        if not batch.num_rows:
            continue
        n, first, last, low, high, offset = (batch.column(c).to_numpy() for c in _TILE[2:8])
        lists = batch.column("codes")
        edge = lists.offsets.to_numpy().astype(np.int64)
        code = lists.values.to_numpy()
        hashes = Prefixes(code)
        begin, end = edge[:-1], edge[1:]
        keys, starts, stops = [], [], []
        for level, (shortest, longest, gap) in enumerate(octaves(int(n.max()), least)):
            tile = np.flatnonzero((first <= level) & (level < last) & (n >= 2 * shortest))
            next_border = -(-low[tile] // gap) * gap
            times = np.maximum(0, -(-(high[tile] - next_border) // gap))
            number = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            border = np.repeat(next_border - offset[tile] + begin[tile], times) + number * gap
            tile = np.repeat(tile, times)
            period = np.arange(shortest, longest)
            for at in range(0, len(border), step := max(1, (1 << 22) // len(period))):  # bounds the memory
                one = border[at:at + step]
                other = one[:, None] + period
                row, column = np.nonzero((other < end[tile[at:at + step], None]) & (code[np.minimum(other, len(code) - 1)] == code[one][:, None]))
                a, b, home = one[row], other[row, column], tile[at:at + step][row]
                after = reach(hashes, a, b, np.minimum(gap, end[home] - b), False)
                before = reach(hashes, a, b, np.minimum(gap, a - begin[home]), True)
                enough = np.flatnonzero(before + after >= gap)
                word = a[enough] - begin[home[enough]] + offset[home[enough]]
                keys.append(home[enough] << 40 | period[column[enough]])
                starts.append(word - before[enough])
                stops.append(word + after[enough])
        key, start, stop = merged(*(np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (keys, starts, stops)))
        home, period = key >> 40, key & ((1 << 40) - 1)
        # in a text seen whole, a stretch that ends where one with a shorter period does only repeats that one
        whole = high[home] - low[home] == n[home]
        keep = ~whole | (stop - start >= np.maximum(period, least - period))
        home, period, start, stop, whole = (x[keep] for x in (home, period, start, stop, whole))
        order = np.lexsort((period, stop + period, start, home))
        home, period, start, stop, whole = (x[order] for x in (home, period, start, stop, whole))
        again = np.zeros(len(home), dtype=bool)
        again[1:] = whole[1:] & (home[1:] == home[:-1]) & (start[1:] == start[:-1]) & ((stop + period)[1:] == (stop + period)[:-1])
        tile = pa.array(home[~again])
        yield pa.RecordBatch.from_arrays([batch.column("id").take(tile), batch.column("mark").take(tile),
                                          *(pa.array(x[~again]) for x in (period, start, stop))], ["id", "mark", "period", "start", "stop"])


def _runs(texts: DataFrame, least: int, width: int, spread: int) -> DataFrame:
    """The runs (start, length, period) of `texts` (id, mark, text), by id and mark."""
    kind = texts.schema["id"].dataType.simpleString()
    fragment = f"id {kind}, mark bigint, period bigint, start bigint, stop bigint"
    tile = f"id {kind}, mark bigint, {', '.join(f'{c} bigint' for c in _TILE[2:8])}, codes array<bigint>"
    long = F.length("text") > spread
    found = texts.where(~long).mapInArrow(lambda batches: solve(tiles(batches, least, width), least), fragment).union(
        texts.where(long).mapInArrow(lambda batches: tiles(batches, least, width), tile)
        .repartition("id", "mark", "first", "low").mapInArrow(lambda batches: solve(batches, least), fragment))

    by_start = Window.partitionBy("id", "mark", "period").orderBy("start", "stop")
    before = F.max("stop").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    piece = F.sum(F.when(F.col("start") <= F.col("before"), 0).otherwise(1)).over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    stitched = found.withColumn("before", before).withColumn("piece", piece).groupBy("id", "mark", "period", "piece") \
        .agg(F.min("start").alias("start"), (F.max("stop") + F.col("period")).alias("end"))
    return stitched.where(F.col("end") - F.col("start") >= F.greatest(F.lit(least), 2 * F.col("period"))) \
        .groupBy("id", "mark", "start", "end").agg(F.min("period").alias("period")) \
        .select("id", "mark", "start", (F.col("end") - F.col("start")).alias("length"), "period")


def collapse_runs(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", least: int = 12, width: int = 1 << 16,
                  spread: int = 1 << 20) -> DataFrame:
    """One row per document: its id, `runs` (start, length, period; by start, then period) and `collapsed`.

    Runs have at least `least` words and two periods; of the periods of a stretch the smallest counts. `collapsed` is the
    text without the words that any run holds after its first period, with single blanks between words. Texts of more than
    `spread` characters are solved by several tasks, in tiles of about `width` words. NULL, empty and short texts have no
    runs. Repeated rows and rows without an id each keep their own. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")).withColumn("mark", F.xxhash64("text"))
    kind = texts.schema["id"].dataType.simpleString()
    runs = stored(_runs(texts.select("id", "mark", "text"), least, width, spread))
    lists = runs.groupBy(F.col("id").alias("run_id"), F.col("mark").alias("run_mark")) \
        .agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    lists = F.broadcast(lists) if runs.count() <= FEW else lists
    marked = texts.join(lists, F.col("id").eqNullSafe(F.col("run_id")) & (F.col("mark") == F.col("run_mark")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                said = text.encode("utf-8", "surrogatepass").split()
                if found:
                    keep = np.ones(len(said), dtype=bool)
                    for run in found:
                        keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
                    said = [said[at] for at in np.flatnonzero(keep).tolist()]
                out.append(b" ".join(said))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("runs"), pa.array(out, pa.binary()).cast(pa.string())],
                                             ["id", "runs", "collapsed"])

    run = "array<struct<start:bigint,period:bigint,length:bigint>>"
    return marked.select("id", "text", F.coalesce("runs", F.array().cast(run)).alias("runs")) \
        .mapInArrow(cut, f"id {kind}, runs {run}, collapsed string").withColumnRenamed("id", id_column)
