"""Document fingerprints that tolerate edits, by random walks over characters.

All texts are read by the same walk: at each step it notes the character it
stands on and moves on or stays, as a shared coin for that step and character
says. Two texts that differ by a few edits fall back into step soon after each
edit, so a small edit distance becomes a small number of differing notes. A
fingerprint keeps a fixed sample of the notes. Each of its cells follows its
own random series of steps and holds the last note taken in the series, which
spreads the cells evenly over a text of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolstat.llm.links import components
from patrolstat.llm.set_blocks import dealt
from patrolstat.llm.text import mix, slices
from patrolstat.session import stored

#: Characters fall into this many classes; the note 64 stands for "no character".
_CLASSES = 64
_STEPS = 1024


def _coins(first: int) -> np.ndarray:
    """For steps `first`..., whether a walk moves on from each class of character. It never leaves the end of a text."""
    draws = mix(np.arange(first, first + _STEPS, dtype=np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    bits = np.unpackbits(draws.astype("<u8").view(np.uint8).reshape(_STEPS, 8), axis=1)
    return np.hstack([bits, np.zeros((_STEPS, 1), dtype=np.uint8)]).astype(np.int64)


def _next_steps(cell: np.ndarray, step: np.ndarray) -> np.ndarray:
    """The step after `step` at which each cell takes a new note. Up to any step, the last one is uniformly distributed."""
    draw = (mix(cell.astype(np.uint64) << np.uint64(40) ^ step.astype(np.uint64)) >> np.uint64(11)) * 2.0 ** -53
    return ((step + 1) / np.maximum(draw, 1e-12)).astype(np.int64)


def fingerprints(texts: list[str], cells: int) -> np.ndarray:
    """Notes of each text (texts x cells), from walks over all of its characters."""
    points = np.frombuffer("\0".join(texts).encode("utf-32-le", "surrogatepass") + bytes(4), dtype="<u4")
    classes = (mix(points.astype(np.uint64)) & np.uint64(_CLASSES - 1)).astype(np.uint8)
    length = np.array([len(t) for t in texts])
    begin = np.cumsum(length + 1) - length - 1
    classes[begin + length] = _CLASSES

    out = np.full((len(texts), cells), _CLASSES, dtype=np.uint8)
    walking = np.flatnonzero(length)
    at = begin[walking]
    cell, due = np.arange(cells), np.zeros(cells, dtype=np.int64)
    soonest, step = 0, 0
    while len(walking):
        for coins in _coins(step):
            note = classes[at]
            if step == soonest:
                noting, on = np.flatnonzero(due == step), note < _CLASSES
                out[walking[on][:, None], noting] = note[on][:, None]
                due[noting] = _next_steps(cell[noting], due[noting])
                soonest = int(due.min())
            at += coins[note]
            step += 1
        on = classes[at] < _CLASSES
        walking, at = walking[on], at[on]
    return out


def with_fingerprints(docs: DataFrame, columns: dict[str, str], *, cells: int = 64) -> DataFrame:
    """Adds a fingerprint for each text column named in `columns` (text column: new column) and leaves the texts out.

    A fingerprint has two hexadecimal digits for each cell. NULL and empty texts share one that no other text has.
    """
    rest = [c for c in docs.columns if c not in columns]

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for column in columns:
                notes = [fingerprints([t or "" for t in part.column(column).to_pylist()], cells)
                         for part in slices([batch], column, 64 << 20)]
                text = np.concatenate(notes).tobytes().hex() if notes else ""
                found.append(pa.array([text[i:i + 2 * cells] for i in range(0, len(text), 2 * cells)], pa.string()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *found], [*rest, *columns.values()])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*rest).schema] + [f"`{c}` string" for c in columns.values()]
    return docs.select(*rest, *columns).mapInArrow(marked, ", ".join(fields))


def likeness(one: Column, other: Column, *, cells: int = 64) -> Column:
    """Share of equal cells of two fingerprints, 0 to 1."""
    same = [(F.substring(one, 2 * i + 1, 2) == F.substring(other, 2 * i + 1, 2)).cast("int") for i in range(cells)]
    return sum(same[1:], same[0]) / F.lit(float(cells))


def linked(cluster: np.ndarray, notes: np.ndarray, equal: int) -> np.ndarray:
    """For each row, the first row of its cluster that a chain of rows with `equal` or more equal notes leads to.

    Rows of a cluster stand side by side. In each round one row of every cluster is compared with those that no chain has
    reached yet, so a cluster of near copies is settled after a round or two.
    """
    n = len(cluster)
    first, reached, left = np.arange(n), np.zeros(n, dtype=bool), np.arange(n)
    while len(left):
        begin = np.flatnonzero(np.append(True, cluster[left[1:]] != cluster[left[:-1]]))
        size = np.diff(np.append(begin, len(left)))
        # rows that are reached go first, so that a chain is followed to its end before the next one starts
        probe = np.repeat(np.minimum.reduceat(left + n * ~reached[left], begin) % n, size)
        asked = ~reached[left] & (left != probe)
        row, by = left[asked], probe[asked]
        near = np.concatenate([np.count_nonzero(notes[row[i:i + 65536]] == notes[by[i:i + 65536]], axis=1) >= equal
                               for i in range(0, len(row), 65536)] or [np.zeros(0, dtype=bool)])
        first[row[near]] = first[by[near]]
        reached[row[near]] = True
        open_ = np.repeat(np.logical_or.reduceat(~reached[left] & (left != probe), begin), size)
        left = left[open_ & (left != probe)]
    return first


def groups(marked: DataFrame, *, id_column: str = "doc_id", threshold: float = 0.8, cells: int = 64) -> DataFrame:
    """Each id of `marked` (id, fingerprint), and `group_id`: the smallest id of its group of alike fingerprints.

    Two fingerprints are alike if at least the share `threshold` of their cells agree. The cells are dealt into one part
    more than may differ, so alike fingerprints have an equal part; only those that share one are compared. Documents with
    equal fingerprints stand for one from the start. A NULL id has group NULL; rows that repeat an id link the groups of
    their texts.
    """
    marked = marked.select(F.col(id_column).alias("id"), "fingerprint").where("id is not null")
    firsts = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("id")))
    equal = max(1, int(np.ceil(threshold * cells - 1e-6)))
    parts = cells - equal + 1
    keys = [F.xxhash64(F.lit(part), *(F.substring("fingerprint", 2 * i + 1, 2) for i in range(part, cells, parts))) for part in range(parts)]
    members = firsts.select("id", F.unhex("fingerprint").alias("text"), F.explode(F.array(*keys)).alias("cluster"))
    shared = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("cluster")

    def compared(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("id", "ascending")]).combine_chunks()
        notes = np.frombuffer(b"".join(table.column("text").to_pylist()), dtype=np.uint8).reshape(len(table), cells)
        first = linked(table.column("cluster").to_numpy(), notes, equal)
        own = np.flatnonzero(first != np.arange(len(table)))
        ids = table.column("id").combine_chunks()
        return pa.Table.from_arrays([ids.take(pa.array(own)), ids.take(pa.array(first[own]))], ["a", "b"])

    kind = marked.schema["id"].dataType.simpleString()
    links = dealt(members.join(shared, "cluster")).groupBy("home", "low", "high").applyInArrow(compared, f"a {kind}, b {kind}")
    roots = components(links.where("a <> b")).select(F.col("id").alias("first"), "root")
    named = firsts.join(roots, firsts["id"] == roots["first"], "left").select("fingerprint", F.coalesce("root", "id").alias("group_id"))
    return marked.join(named, "fingerprint").groupBy(F.col("id").alias(id_column)).agg(F.min("group_id").alias("group_id"))


def near_copies(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", cells: int = 64, **options) -> DataFrame:
    """The id, fingerprint and `group_id` of all documents; takes the options of `groups`. Other columns are ignored."""
    marked = stored(with_fingerprints(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("_text")), {"_text": "fingerprint"}, cells=cells))
    return marked.join(groups(marked, id_column="id", cells=cells, **options), "id", "left").withColumnRenamed("id", id_column)
