"""Training windows of conversations, read back and compared with what went in."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderlake.llm import chat_windows
from orderlake.llm.jobs import training_windows_report

SCHEMA = "conv_id long, turn long, role string, text string, window string"


@pytest.fixture(scope="module")
def turns():
    """Made-up chat turns: short and long ones, odd roles, marks inside texts, missing values, repeated rows."""
    rows = []
    for conv in range(40):
        if conv % 3 == 0:
            rows.append((conv, 0, "system", f"Be brief, {conv}."))
        for turn in range(1, 2 + conv % 13):
            rows.append((conv, turn, "user" if turn % 2 else "assistant", f"say{turn} " * (1 + (7 * conv + 11 * turn) % 60)))
    marks = ["</turn>", "<turn assistant>x", "<\\/turn> <\\\\turn", "a\\", "<", "\n</turn>\n", ""]
    rows += [(100, i, "assistant", text) for i, text in enumerate(marks)]
    rows += [(101, 1, "a >b\n<c", "odd role"), (101, None, "user", "no number"), (101, 2, None, None), (101, -5, "assistant", None)]
    rows += [(102, 1, "user", "twice"), (102, 1, "user", "twice"), (102, 2, "assistant", "yes"), (102, 2, "assistant", "no")]
    rows += [(None, 1, "user", "whose?"), (None, 2, "assistant", "nobody's")]
    rows += [(103, 0, "system", "Stay kind.")] + [(103, i * 1000, ("assistant", "user")[i % 2], f"part {i}") for i in range(1, 12)]
    return [(*row, "extra") for row in rows]


def in_order(turns):
    out = defaultdict(list)
    for conv, turn, role, text, _ in sorted(turns, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        out[conv].append((role or "", text or ""))
    return out


def windows_of(spark, turns, **options):
    found = chat_windows.chat_windows(spark.createDataFrame(turns, SCHEMA).repartition(3), **options)
    read = found.withColumns({"turns": chat_windows.read_turns(F.col("text")), "learned": chat_windows.read_learned(F.col("text"), F.col("loss"))})
    out = defaultdict(list)
    for row in sorted(read.collect(), key=lambda r: (r.stretch, r.window)):
        out[row.conv_id].append(row)
    return out


def test_every_turn_is_new_once_and_every_answer_learned_once(spark, turns):
    found = windows_of(spark, turns, budget=120, history=30)
    for conv, wanted in in_order(turns).items():
        fresh = [tuple(turn) for w in found[conv] for turn in w.turns[w.n_repeated :]]
        assert fresh == wanted
        assert [t for w in found[conv] for t in w.learned] == [text for role, text in wanted if role == "assistant"]


def test_windows_keep_to_the_budget_and_repeat_context(spark, turns):
    budget, history = 120, 30
    found = windows_of(spark, turns, budget=budget, history=history)
    assert max(len(windows) for windows in found.values()) > 3
    wanted = in_order(turns)
    for conv, windows in found.items():
        system = next((turn for turn in wanted[conv] if turn[0] == "system"), None)
        for before, window in zip([None] + windows, windows):
            assert window.n_tokens <= budget or len(window.turns) == window.n_repeated + 1
            repeated = [tuple(turn) for turn in window.turns[: window.n_repeated]]
            if before is None:
                assert repeated == []
                continue
            if system:
                assert repeated.pop(0) == system
            earlier = [tuple(turn) for turn in before.turns[before.n_repeated :]]
            assert repeated == earlier[len(earlier) - len(repeated) :]


def test_report_has_digests_of_what_went_in(spark, turns):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.conv_id: tuple(r)[1:5] for r in training_windows_report(spark.createDataFrame(turns, SCHEMA)).collect()}
    wanted = {}
    for conv, rows in in_order(turns).items():
        learned = "".join(text for role, text in rows if role == "assistant")
        wanted[conv] = (len(rows), digest("".join(f"{role}\n{text}\n" for role, text in rows)), len(learned), digest(learned))
    assert got == wanted


def test_empty_table(spark):
    assert chat_windows.chat_windows(spark.createDataFrame([], SCHEMA)).collect() == []
