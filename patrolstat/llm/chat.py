"""Chat conversations as training texts within a token budget.

A turn is written as `### role: text</turn>` and a line end. Marks that occur
inside a role or text are escaped, so every text can be read back. A long
conversation becomes several windows of whole turns. Each window opens with
the system turn and a little of the history before it; only assistant texts
that no earlier window holds are targets of the loss.

Running sums of tokens decide where windows begin. They are taken over slices
of a conversation first, and everything after that works on one window at a
time, so a single huge conversation is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_END = "</turn>"
#: What stands for each mark inside a text. The backslash comes first: it is escaped first and restored last.
_ESCAPES = {"\\": "\\s", "###": "\\h", _END: "\\t"}
_SLICE = 256


def escape(text: Column, *, role: bool = False) -> Column:
    """Hides the template's marks in `text`; in a role also the colon that would end it."""
    for mark, code in (_ESCAPES | ({":": "\\c"} if role else {})).items():
        text = F.replace(text, F.lit(mark), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for mark, code in reversed((_ESCAPES | {":": "\\c"}).items()):
        text = F.replace(text, F.lit(code), F.lit(mark))
    return text


def n_tokens(text: Column) -> Column:
    """Words, and other visible characters one by one, as a measure of length."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"))


def _same(a: str, b: str, *columns: str) -> Column:
    return F.expr(" and ".join(f"{a}.{c} <=> {b}.{c}" for c in columns))


def chat_windows(turns: DataFrame, *, budget: int = 2048, history: int = 256) -> DataFrame:
    """One row per window of each conversation in `turns` (conv_id, turn, role, text).

    Returns conv_id, `window` (ascending within the conversation), `text`, `repeated` (number of
    leading turns that an earlier window holds as well) and `targets`, an array of (start, length)
    in characters: the text under the loss mask.

    New turns of a window have at most `budget` tokens together, unless a single turn has more:
    turns are never cut. On top come the system turn, if the conversation opens with one, and the
    last turns that began within `history` tokens before the window. NULL roles and texts are
    empty, a NULL conv_id is a conversation too, and turns with the same number follow in the order
    of role and text. Other columns are ignored.
    """
    history = min(history, budget)
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("tokens", n_tokens(F.col("text")) + 4).withColumn("slice", F.floor(F.col("turn") / _SLICE))
    slices = rows.groupBy("conv_id", "slice").agg(F.sum("tokens").alias("sum"), F.count("*").alias("n"))
    up_to = Window.partitionBy("conv_id").orderBy("slice")
    slices = slices.select("conv_id", "slice", (F.sum("sum").over(up_to) - F.col("sum")).alias("tokens_before"),
                           (F.sum("n").over(up_to) - F.col("n")).alias("turns_before"))
    inside = Window.partitionBy("conv_id", "slice").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("run", F.sum("tokens").over(inside)).withColumn("nth", F.count("*").over(inside)).alias("r") \
        .join(slices.alias("s"), _same("r", "s", "conv_id", "slice")).select(
            "r.conv_id", "role", "text", "tokens", (F.col("nth") + F.col("turns_before")).alias("place"),
            (F.col("run") + F.col("tokens_before") - F.col("tokens")).alias("start"))

    # Turns that start in one cell of `budget` tokens form a window; if they are too long, the last one has its own.
    cell = Window.partitionBy("conv_id", "cell")
    placed = placed.withColumn("cell", F.floor(F.col("start") / budget)).withColumn(
        "alone", (F.sum("tokens").over(cell) > budget) & (F.col("place") == F.max("place").over(cell)))
    starts = placed.groupBy("conv_id", "cell", "alone").agg(F.min("place").alias("window"), F.min("start").alias("begin"))

    # A turn is new in the window of its cell, and history for windows that begin soon after it.
    reach = placed.withColumn("at", F.explode(F.array("cell", F.col("cell") + 1)))
    held = reach.alias("t").join(starts.alias("w"), F.expr("t.conv_id <=> w.conv_id and t.at = w.cell")).where(
        F.expr("(t.cell = w.cell and t.alone = w.alone)")
        | (F.expr("t.place < w.window") & (F.col("t.start") >= F.col("w.begin") - history)))
    held = held.select("t.conv_id", "w.window", "role", "text", "place", (F.col("place") < F.col("window")).alias("old"))
    system = placed.where("place = 1 and role = 'system'")
    opening = starts.where("window > 1").alias("w").join(system.alias("t"), _same("w", "t", "conv_id")).select(
        "w.conv_id", "window", "role", "text", "place", F.lit(True).alias("old"))
    held = held.where(~(F.col("old") & (F.col("place") == 1) & (F.col("role") == "system"))).union(opening)

    head = F.concat(F.lit("### "), escape(F.col("role"), role=True), F.lit(": "))
    body = escape(F.col("text"))
    before = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    written = held.withColumn("line", F.concat(head, body, F.lit(_END + "\n"))) \
        .withColumn("from", F.coalesce(F.sum(F.length("line")).over(before), F.lit(0)) + F.length(head)) \
        .withColumn("target", F.when(~F.col("old") & (F.col("role") == "assistant"),
                                     F.struct(F.col("from").alias("start"), F.length(body).cast("long").alias("length"))))
    packed = written.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(F.struct("place", "line", "target"))).alias("parts"), F.count_if("old").alias("repeated"))
    return packed.select("conv_id", "window", F.array_join("parts.line", "").alias("text"), "repeated",
                         F.filter("parts.target", lambda t: t.isNotNull()).alias("targets"))


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation say, taken from their texts alone.

    Returns conv_id, n_turns, turns_sha256 (over role, line end, text, line end of each turn), loss_chars and
    loss_sha256 (over the text under the loss mask) and formatted_chars (the length of all windows).
    """
    lines = F.split("text", _END + "\n")
    new = F.slice(lines, F.col("repeated").cast("int") + 1, F.greatest(F.size(lines) - 1 - F.col("repeated"), F.lit(0)).cast("int"))
    turn = F.transform(new, lambda x: F.concat(
        unescape(F.substring_index(F.substring(x, 5, 1 << 30), ": ", 1)), F.lit("\n"),
        unescape(F.substring(x, F.instr(x, ": ") + 2, F.lit(1 << 30))), F.lit("\n")))
    target = F.transform("targets", lambda t: unescape(F.substring("text", t["start"].cast("int") + 1, t["length"].cast("int"))))
    parts = windows.select("conv_id", "window", F.size(new).alias("n"), F.array_join(turn, "").alias("turns"),
                           F.array_join(target, "").alias("loss"), F.length("text").alias("chars"))
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("window", "turns", "loss"))).alias("all"),
                                         F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"))
    loss = F.array_join("all.loss", "")
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join("all.turns", ""), 256).alias("turns_sha256"),
                        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
