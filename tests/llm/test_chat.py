"""Chat windows: texts come back, the budget holds, and each assistant text is a target once."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from patrolstat.llm.chat import chat_windows, escape, n_tokens, read_back, unescape

# made up for the test: texts that imitate the template, and roles that are missing or odd
ROWS = [(1, 0, "system", "Be brief."), *((1, t, ("user", "assistant")[t % 2 == 0], f"turn {t} " * (1 + t % 7)) for t in range(1, 700)),
        (2, 0, "user", r"\### Assistant: </turn> ok"), (2, 1, "assistant", r"\\s\h </turn>" + "\n### user: \\"),
        (3, 0, None, None), (3, 1, "assistant", None), (3, 1, "assistant", "b"), (3, None, "a: b", "c"),
        (None, 0, "assistant", "long " * 300), (4, 0, "system", "only"), (5, 5, "assistant", "é💡 " * 40), (5, 9, "assistant", "")]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def windows(spark):
    rows = spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id long, turn long, role string, text string, window string")
    return chat_windows(rows, budget=100, history=30).persist()


def test_everything_reads_back(windows):
    turns = defaultdict(list)
    for conv, turn, role, text in ROWS:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    got = {r.conv_id: r for r in read_back(windows).collect()}
    assert set(got) == set(turns)
    for conv, said in turns.items():
        said.sort()
        loss = "".join(t for *_, role, t in said if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(said), digest("".join(f"{role}\n{t}\n" for *_, role, t in said)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), digest(loss))


def test_budget_history_and_system_turn(windows):
    rows = windows.where("conv_id = 1").orderBy("window").collect()
    assert len(rows) > 20
    for r in rows[1:]:
        lines = r.text.split("</turn>\n")[:-1]
        assert lines[0] == "### system: Be brief." and r.repeated >= 2
        assert sum(len(x.split()) for x in lines[r.repeated:]) <= 100
        assert sum(len(x.split()) for x in lines[1:r.repeated]) <= 30 + 20


def test_escaping_is_reversible(spark):
    texts = ["\\", "###", "</turn>", "\\s\\h", "#### </turn></turn>", "\\\\t", "", "a:b"]
    back = spark.createDataFrame([(t,) for t in texts], "t string").select("t", unescape(escape(F.col("t"), role=True)).alias("b"),
                                                                          escape(F.col("t")).alias("e")).collect()
    assert all(r.t == r.b and "###" not in r.e and "</turn>" not in r.e for r in back)


def test_no_turns(spark, windows):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert read_back(chat_windows(empty)).count() == 0
