"""Repairing the order of roles in conversations at the least cost.

A sound conversation is ``(s?(ua)+)?`` in the first letters of its roles: perhaps a system
turn, then user and assistant in turn. Edits make it so: keep a turn (``K``, free), give it the
role user or assistant (``R``), delete it (``D``) or insert an empty turn (``I``). Blank and
repeated turns must go, and a truncated turn that stays costs a little.

Each turn becomes one of twelve symbols: its role's letter and its fault. What a stretch of
symbols does to a conversation is a small matrix: from each state in which the roles before it
may leave the conversation to each state after it, the least cost and the edits for it. The
matrix of two stretches is the product of theirs, with sums for products and the least for
sums. Conversations are full of the same stretches, so the symbol strings of a task are
compressed by Re-Pair: the most frequent pairs of neighbours become new symbols, again and
again. Every such rule has its matrix computed once, for all conversations that it occurs in.
Edits are kept as ropes, pairs of shorter ropes, and written out only at the end.

Because products may be taken piece by piece, a very long conversation is spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import written

RETAG, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: White space, and the signs that end a complete turn.
SPACE = " \t\n\x0b\x0c\r"
ENDS = (".", "!", "?")

#: States: nothing yet, after system, after user, after assistant. The first and last may end a conversation.
STATES = range(4)
SOUND_ENDS = (0, 3)
#: The state after a turn whose role starts with s, u or a, where that is sound.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
LETTERS = "sua-"
SOUND_PAIRS = {"su", "ua", "au"}

#: What is wrong with a turn: nothing, it is truncated, or it must go.
FINE, CUT_OFF, MUST_GO = range(3)

#: Symbols of one conversation that are evaluated as one piece.
PIECE = 1 << 16
#: Symbols that are compressed together.
TOGETHER = 1 << 20

#: Stands for a missing turn number, which comes first.
NO_TURN = -(2**63)

Rope = str | tuple
#: For each pair of states: the least cost and its edits.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def edits_of(rope: Rope) -> str:
    out, stack = [], [rope]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            stack += (part[1], part[0])
    return "".join(out)


def _keep_least(matrix: Matrix, states: tuple[int, int], cost: int, rope: Rope) -> None:
    """Keep the cheaper way; of equal ones that whose edits come first in the alphabet."""
    have = matrix.get(states)
    if have is None or cost < have[0] or (cost == have[0] and edits_of(rope) < edits_of(have[1])):
        matrix[states] = cost, rope


def _product(one: Matrix, other: Matrix) -> Matrix:
    out: Matrix = {}
    for (a, b), (cost, rope) in one.items():
        for c in STATES:
            then = other.get((b, c))
            if then:
                _keep_least(out, (a, c), cost + then[0], (rope, then[1]) if rope and then[1] else rope or then[1])
    return out


def _inserted() -> Matrix:
    """Up to two insertions: more in a row are never needed."""
    once: Matrix = {(a, a): (0, "") for a in STATES}
    for (a, letter), b in NEXT.items():
        if letter != "s":
            once[a, b] = INSERT, "I"
    return _product(once, once)


INSERTED = _inserted()


def _of_symbol(letter: str, fault: int) -> Matrix:
    """One turn, with insertions before it."""
    out: Matrix = {}
    for a in STATES:
        _keep_least(out, (a, a), DELETE, "D")
        if fault != MUST_GO:
            extra = TRUNCATED if fault == CUT_OFF else 0
            for role in "ua":
                if (a, role) in NEXT:
                    _keep_least(out, (a, NEXT[a, role]), RETAG + extra, "R")
            if (a, letter) in NEXT:
                _keep_least(out, (a, NEXT[a, letter]), extra, "K")
    return _product(INSERTED, out)


def _unsound(before: int, after: int) -> int:
    return LETTERS[before] + LETTERS[after] not in SOUND_PAIRS


#: A stretch of turns: its matrix, how many neighbours have roles that can't follow each other,
#: and the numbers of its first and last letters.
Stretch = tuple[Matrix, int, int, int]

TURNS: list[Stretch] = [(_of_symbol(letter, fault), 0, i, i) for i, letter in enumerate(LETTERS) for fault in (FINE, CUT_OFF, MUST_GO)]


def _joined(one: Stretch, other: Stretch) -> Stretch:
    return _product(one[0], other[0]), one[1] + other[1] + _unsound(one[3], other[2]), one[2], other[3]


def _compressed(flat: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Re-Pair: ``flat`` in new symbols, and the pair that each stands for. Negative entries part strings.

    In each round the most frequent pairs are replaced together, as long as they share no symbol.
    """
    rules: list[tuple[int, int]] = []
    while len(flat) > 1:
        base = len(TURNS) + len(rules)
        places = np.flatnonzero((flat[:-1] >= 0) & (flat[1:] >= 0))
        pairs = flat[places] * base + flat[places + 1]
        kinds, counts = np.unique(pairs, return_counts=True)
        new_symbol, taken = {}, set()
        for i in np.argsort(-counts, kind="stable"):
            a, b = divmod(int(kinds[i]), base)
            if counts[i] < 2:
                break
            if a not in taken and b not in taken:
                taken |= {a, b}
                new_symbol[int(kinds[i])] = base + len(new_symbol)
                rules.append((a, b))
        if not new_symbol:
            break
        chosen = np.isin(pairs, list(new_symbol))
        places, pairs = places[chosen], pairs[chosen]
        # Of overlapping pairs, as in a row of equal symbols, every other one is replaced.
        first = np.ones(len(places), bool)
        first[1:] = np.diff(places) > 1
        order = np.arange(len(places))
        own = (order - np.maximum.accumulate(np.where(first, order, 0))) % 2 == 0
        places, pairs = places[own], pairs[own]
        flat = flat.copy()
        flat[places] = [new_symbol[p] for p in pairs.tolist()]
        flat = np.delete(flat, places + 1)
    return flat, rules


def evaluated(strings: Iterable[bytes]) -> dict[bytes, Stretch]:
    """Each string of symbols as one stretch; what strings share is computed once."""
    distinct = sorted(set(strings) - {b""})
    sizes = np.array([len(s) for s in distinct], np.int64)
    flat = np.insert(np.frombuffer(b"".join(distinct), np.uint8).astype(np.int64), np.cumsum(sizes), -1)
    flat, rules = _compressed(flat)
    stretches = list(TURNS)
    for a, b in rules:
        stretches.append(_joined(stretches[a], stretches[b]))
    out, done = {}, 0
    for string, end in zip(distinct, np.flatnonzero(flat < 0).tolist()):
        parts = [stretches[symbol] for symbol in flat[done:end].tolist()]
        while len(parts) > 1:  # in halves, so that long strings are copied rarely when edits are compared
            parts = [_joined(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        out[string], done = parts[0], end + 1
    return out


PIECES = "conv_id {}, part int, piece int, costs array<int>, edits array<string>, unsound bigint, first int, last int"


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Evaluate the turns of a task, which come in order, in pieces of one conversation each."""
    waiting: list[tuple[object, bytes]] = []
    number = size = 0

    def flushed() -> pa.RecordBatch:
        found = evaluated(string for _, string in waiting)
        rows = [found[string] for _, string in waiting]
        cells = [[row[0].get((a, b)) for a in STATES for b in STATES] for row in rows]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([key for key, _ in waiting], kind), pa.array(np.full(len(rows), part), pa.int32()),
                pa.array(np.arange(number, number + len(rows)), pa.int32()),
                pa.array([[cell and cell[0] for cell in row] for row in cells], pa.list_(pa.int32())),
                pa.array([[cell and edits_of(cell[1]) for cell in row] for row in cells], pa.list_(pa.string())),
                pa.array([row[1] for row in rows], pa.int64()), *(pa.array([row[i] for row in rows], pa.int32()) for i in (2, 3)),
            ],
            ["conv_id", "part", "piece", "costs", "edits", "unsound", "first", "last"],
        )

    for batch in batches:
        if not batch.num_rows:
            continue
        keys, kind = batch.column(0), batch.schema.field(0).type
        part = batch.column(1)[0].as_py()
        symbol, copies = (batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))
        # Further copies of a turn must go.
        flat = np.repeat(symbol, copies)
        begins = np.cumsum(copies) - copies
        again = np.ones(len(flat), bool)
        again[begins] = False
        flat = np.where(again, flat // 3 * 3 + MUST_GO, flat).astype(np.uint8)
        keys = keys.to_pylist()
        cuts = [0] + [i for i in range(1, len(keys)) if keys[i] != keys[i - 1]] + [len(keys)]
        places = np.append(begins, len(flat))
        for a, b in zip(cuts, cuts[1:]):
            string = flat[places[a] : places[b]].tobytes()
            for at in range(0, len(string), PIECE):
                waiting.append((keys[a], string[at : at + PIECE]))
                size += len(waiting[-1][1])
                if size >= TOGETHER:
                    yield flushed()
                    number, size = number + len(waiting), 0
                    waiting.clear()
    if waiting:
        yield flushed()


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the pieces of each conversation, which come in order, and choose how it ends."""
    key, state, unsound, last = None, None, 0, None

    def ended():
        ends = {}
        for (a, b), (cost, rope) in _product(state, INSERTED).items():
            if a == 0 and b in SOUND_ENDS:
                _keep_least(ends, (0, 0), cost, rope)
        return key, unsound, *ends[0, 0]

    for batch in batches:
        done = []
        for conv, costs, edits, inside, first, final in zip(*(batch.column(i).to_pylist() for i in (0, 3, 4, 5, 6, 7))):
            matrix = {(i // 4, i % 4): (cost, text) for i, (cost, text) in enumerate(zip(costs, edits)) if cost is not None}
            if state is None or conv != key:
                if state is not None:
                    done.append(ended())
                key, state, unsound, last = conv, {(0, 0): (0, "")}, 0, None
            state = _product(state, matrix)
            unsound += inside + (last is not None and _unsound(last, first))
            last = final
        if done:
            yield _plans(done, batch.schema.field(0).type)
        kind = batch.schema.field(0).type
    if state is not None:
        yield _plans([ended()], kind)


def _plans(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    keys, unsound, costs, ropes = zip(*rows)
    columns = [pa.array(keys, kind), pa.array(unsound, pa.int64()), pa.array(costs, pa.int64()), pa.array([edits_of(r) for r in ropes])]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "illegal", "cost", "audit"])


def _ordered_fields(turns: DataFrame) -> tuple[list[Column], Column]:
    """Columns by which turns are in order: number, role, and a hash that only texts of one turn and role need."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    place = F.coalesce(F.col("turn").cast("long"), F.lit(NO_TURN))
    return [place.alias("place"), role.alias("role"), F.xxhash64(role, text).alias("key")], text


def repair_plans(turns: DataFrame) -> DataFrame:
    """The faults of each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) and its cheapest repair.

    Returns one row per ``conv_id``: ``gaps`` (missing turn numbers between the least and the
    greatest), ``blank``, ``duplicate`` (role and text occurred before) and ``truncated`` (no
    sign ends the text) turns, each counted by its first fault, ``illegal`` (neighbours whose
    roles can't follow each other), ``cost`` and ``audit``, the letters of the edits.

    Turns go by number, missing ones first, then by role and a hash of the text. A null role
    fits nowhere, a null text is blank, rows without a ``conv_id`` are one conversation, and
    repeated rows are duplicates. Further columns are ignored. Texts are compared by 64-bit
    hashes within their conversation.
    """
    order, text = _ordered_fields(turns)
    trimmed = F.rtrim(text, F.lit(SPACE))
    letter = F.instr(F.lit(LETTERS[:3]), F.substring(F.coalesce("role", F.lit("")), 1, 1))
    rows = turns.select(
        "conv_id", *order, F.when((letter == 0) | (F.coalesce("role", F.lit("")) == ""), 3).otherwise(letter - 1).alias("letter"),
        (trimmed == "").alias("blank"), (~F.right(trimmed, F.lit(1)).isin(*ENDS)).alias("cut_off"),
    )
    rows = written(rows.groupBy(rows.columns).count(), "turns")

    # The first turn with a role and text stands; all others are duplicates.
    same = rows.groupBy(F.col("conv_id").alias("same_conv"), F.col("key").alias("same_key")).agg(F.min("place").alias("first_place"))
    rows = rows.join(same, F.col("conv_id").eqNullSafe(F.col("same_conv")) & (F.col("key") == F.col("same_key")))
    stands = ~F.col("blank") & (F.col("place") == F.col("first_place"))
    fault = F.when(~stands, MUST_GO).when(F.col("cut_off"), CUT_OFF).otherwise(FINE)
    rows = written(rows.select("conv_id", "place", "role", "key", "blank", "count", (F.col("letter") * 3 + fault).alias("symbol")), "turn-symbols")

    number = F.when(F.col("place") != NO_TURN, F.col("place"))
    is_fault = lambda kind: (F.col("symbol") % 3 == kind)
    counts = rows.groupBy("conv_id").agg(
        F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("count")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("blank"), 0).otherwise(F.col("count") - F.when(is_fault(MUST_GO), 0).otherwise(1))).alias("duplicate"),
        F.count_if(is_fault(CUT_OFF)).alias("truncated"),
    )

    kind = turns.schema["conv_id"].dataType.simpleString()
    by = ["conv_id", "place", "role", "key"]
    pieces = rows.repartitionByRange(*by).sortWithinPartitions(*by).select("conv_id", F.spark_partition_id().alias("part"), "symbol", "count")
    pieces = pieces.mapInArrow(_pieces, PIECES.format(kind))
    by = ["conv_id", "part", "piece"]
    plans = pieces.repartition("conv_id").sortWithinPartitions(*by).mapInArrow(_whole, f"conv_id {kind}, illegal bigint, cost bigint, audit string")
    plans = plans.withColumnRenamed("conv_id", "plan_id")
    return counts.join(plans, F.col("conv_id").eqNullSafe(F.col("plan_id"))).drop("plan_id")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the edits: each conversation's audit comes first, then its turns in order."""
    key, audit, at, expected, number = None, "", 0, "user", 0
    for batch in batches:
        kind = batch.schema.field(0).type
        out: list[tuple] = []

        def add(role: str, text: str) -> None:
            nonlocal expected, number
            out.append((key, number, role, text))
            expected, number = "assistant" if role[:1] == "u" else "user", number + 1

        for conv, edits, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if edits is not None:
                key, audit, at, expected, number = conv, edits, 0, "user", 0
            else:
                if audit[at] == "K":
                    add(role, text)
                elif audit[at] == "R":
                    add(expected, text)
                at += 1
            while audit[at : at + 1] == "I":
                add(expected, "")
                at += 1
        if out:
            columns = zip(*out)
            kinds = [kind, pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["conv_id", "turn", "role", "text"])


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that ``plans``, a result of ``repair_plans`` for the same rows, leave of each conversation.

    Turns are numbered from 0. The rows of a conversation stand together and in order. One task
    handles a conversation, row by row, so that its length doesn't matter to memory.
    """
    order, text = _ordered_fields(turns)
    none = F.lit(None)
    rows = turns.select("conv_id", none.cast("string").alias("audit"), *order, text.alias("text"))
    heads = plans.select("conv_id", "audit", F.lit(NO_TURN).alias("place"), none.cast("string").alias("role"), none.cast("long").alias("key"), none.cast("string").alias("text"))
    rows = rows.unionByName(heads).repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", F.col("audit").isNull(), "place", "role", "key").select("conv_id", "audit", "role", "text")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(_apply, f"conv_id {kind}, turn bigint, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, digest = None, None
    for batch in batches:
        kind = batch.schema.field(0).type
        done = []
        for conv, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if turn == 0:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = conv, hashlib.sha256()
            digest.update(f"{chr(10) if turn else ''}{role}:{text}".encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], kind), pa.array([d for _, d in done])], ["conv_id", "sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([key], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def turn_digests(repaired: DataFrame) -> DataFrame:
    """``sha256`` of each conversation's lines ``role:text``, for a result of ``repaired_turns`` as it is."""
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_digests, f"conv_id {kind}, sha256 string")
