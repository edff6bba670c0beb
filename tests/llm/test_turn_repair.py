"""Repair of conversations against a plain search over all edits, one turn at a time."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import turn_repair
from orderlake.llm.jobs import repair_report

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
SPACE = re.compile(r"[\x20\x09-\x0D]")
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain_repair(rows):
    """Counts of faults, unsound neighbours, cost, edits and repaired lines for ``(role, text)`` in order."""
    seen, faults = set(), []
    for role, text in rows:
        said = SPACE.sub("", text)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "fine" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    unsound = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))

    def offer(best, state, *way):
        if state is not None and (state not in best or way[:2] < best[state][:2]):
            best[state] = way

    def with_insertions(best):
        for _ in range(3):
            for state, (cost, edits, lines) in list(best.items()):
                for role in ("user", "assistant"):
                    offer(best, NEXT.get((state, role[0])), cost + 2, edits + "I", lines + (f"{role}:",))
        return best

    best = with_insertions({"": (0, "", ())})
    for (role, text), fault in zip(rows, faults):
        after = {}
        for state, (cost, edits, lines) in best.items():
            offer(after, state, cost + 3, edits + "D", lines)
            if fault in ("fine", "truncated"):
                extra = int(fault == "truncated")
                offer(after, NEXT.get((state, role[:1])), cost + extra, edits + "K", lines + (f"{role}:{text}",))
                for other in ("user", "assistant"):
                    offer(after, NEXT.get((state, other[0])), cost + 2 + extra, edits + "R", lines + (f"{other}:{text}",))
        best = with_insertions(after)
    cost, edits, lines = min(best[state] for state in ("", "a") if state in best)
    counts = [faults.count(kind) for kind in ("blank", "duplicate", "truncated")]
    return (*counts, unsound, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def turns():
    """Made-up chat turns with every kind of fault, in conversations of up to 700 turns."""
    random = np.random.default_rng(11)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", "ok. ", "Done.\n", "…", "x" * 50 + "."]
    roles = ["user", "assistant", "system", "tool", "User", "", None]
    rows = []
    for conv in range(120):
        for turn in range(int(random.integers(1, 12)) if conv else 700):
            role = ("user", "assistant")[turn % 2] if random.random() < 0.7 else roles[random.integers(len(roles))]
            text = f"Say {turn}." if random.random() < 0.6 else texts[random.integers(len(texts))]
            rows += [(conv if conv != 5 else None, turn * (1 + conv % 3) if turn or conv % 4 else None, role, text, "extra")] * int(1 + (random.random() < 0.1))
    return rows + [(500, 3, "user", None, None), (501, None, None, None, None)]


def wanted(turns):
    of_conversation = defaultdict(list)
    for conv, turn, role, text, _ in turns:
        of_conversation[conv].append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, rows in of_conversation.items():
        numbers = {row[1] for row in rows if row[0]}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        out[conv] = (gaps, *plain_repair([row[2:] for row in sorted(rows, key=lambda row: row[:2])]))
    return out


def test_repairs_equal_a_plain_search(spark, turns):
    rows = spark.createDataFrame(turns, SCHEMA).repartition(5)
    more = spark.createDataFrame([(900, 1, "user", "Lost.", "")], SCHEMA)
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(rows, rows.unionAll(more)).collect()}
    assert got == wanted(turns) | {900: (0,) * 6 + ("", hashlib.sha256(b"").hexdigest())}


def test_shared_stretches_are_evaluated_once():
    random = np.random.default_rng(2)
    strings = [bytes(random.integers(0, 12, n, dtype=np.uint8)) for n in random.integers(1, 40, 50)] + [bytes([3]) * 100, bytes([0, 3]) * 4000]
    flat, rules = turn_repair._compressed(np.frombuffer(strings[-1], np.uint8).astype(np.int64))
    assert len(flat) <= 10 and len(rules) < 20
    for string, stretch in turn_repair.evaluated(strings + strings).items():
        one_by_one = turn_repair.TURNS[string[0]]
        for symbol in string[1:]:
            one_by_one = turn_repair._joined(one_by_one, turn_repair.TURNS[symbol])
        assert stretch[1:] == one_by_one[1:]
        written_out = lambda matrix: {states: (cost, turn_repair.edits_of(rope)) for states, (cost, rope) in matrix.items()}
        assert written_out(stretch[0]) == written_out(one_by_one[0])


def test_pieces_of_a_conversation_give_the_same_repair(monkeypatch):
    random = np.random.default_rng(6)
    symbols = pa.array(random.integers(0, 12, 500), pa.int32())
    copies = pa.array(random.integers(1, 3, 500), pa.int64())
    keys = pa.array([1] * 300 + [None] * 4 + [2] * 196, pa.int64())
    rows = pa.RecordBatch.from_arrays([keys, pa.array([0] * 500, pa.int32()), symbols, copies], ["conv_id", "part", "symbol", "count"])
    found = []
    for piece, together, cut in ((1 << 16, 1 << 20, 500), (7, 50, 130)):
        monkeypatch.setattr(turn_repair, "PIECE", piece)
        monkeypatch.setattr(turn_repair, "TOGETHER", together)
        pieces = list(turn_repair._pieces(rows.slice(at, cut) for at in range(0, 500, cut)))
        found.append([row for batch in turn_repair._whole(iter(pieces)) for row in batch.to_pylist()])
    assert found[0] == found[1] and [row["conv_id"] for row in found[0]] == [1, None, 2]


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    plans = turn_repair.repair_plans(none)
    assert plans.collect() == [] and turn_repair.repaired_turns(none, plans).collect() == []
