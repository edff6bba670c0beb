"""Conversations as training texts that fit a token budget.

A conversation is cut between turns into windows. Prefix sums of the turns' tokens tell each
turn its window. A window starts with the conversation's system turn and the last few turns
before it, which only give context: the loss mask covers the assistant texts that are new in
the window, so each is learned once.

A turn is written as ``<turn ROLE>TEXT</turn>`` and a line break. Wherever a text itself has
``<turn`` or ``</turn``, a backslash goes in after the ``<`` (one more if there are some), so
no text can end its turn, and ``read_turns`` gives back exactly what went in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import written

#: A rough count of tokens: parts of words of up to six letters, of numbers of up to three digits, and single signs.
TOKEN = r"\p{L}{1,6}|\p{N}{1,3}|[^\s\p{L}\p{N}]"
#: Tokens counted for the marks around each turn.
MARKS = 4

#: Turn numbers are handled in stretches of two to this power, so that a very long conversation
#: is spread over tasks. No window crosses from one stretch to the next.
STRETCH_BITS = 12

#: Stands for a missing turn number, which comes first.
NO_TURN = -(2**63)

END = "</turn>\n"


def count_tokens(text: Column) -> Column:
    return F.regexp_count(text, F.lit(TOKEN))


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescaped(text: Column) -> Column:
    """A text as it was before it went into a window."""
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", "<$1$2")


def read_turns(formatted: Column) -> Column:
    """The turns of a window, repeated ones included, as an array of ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, END), lambda turn: turn != "")
    role = lambda turn: F.url_decode(F.regexp_extract(turn, "^<turn ([^>]*)>", 1))
    return F.transform(turns, lambda turn: F.struct(role(turn).alias("role"), unescaped(F.regexp_replace(turn, "^<turn [^>]*>", "")).alias("text")))


def read_learned(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were before they went into the window."""
    return F.transform(loss, lambda span: unescaped(F.substring(formatted, span["begin"] + 1, span["length"])))


def _first_system_turns(turns: DataFrame) -> DataFrame | None:
    """The system turn of each conversation that has several stretches; None if there is no such conversation."""
    long = turns.where("stretch != 0").select(F.col("conv_id").alias("long_id")).distinct()
    first = turns.where("role = 'system'").join(long, F.col("conv_id").eqNullSafe(F.col("long_id")), "left_semi")
    first = written(first.groupBy(F.col("conv_id").alias("long_id")).agg(F.min(F.struct("turn", "form", "tokens")).alias("known")), "system-turns")
    return None if first.isEmpty() else first


def chat_windows(turns: DataFrame, budget: int = 1024, history: int = 256, tokens=count_tokens) -> DataFrame:
    """Windows over the conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``budget`` is the most tokens in a window, ``history`` the most in its repeated turns
    besides the system turn; ``tokens`` counts those of a text column. Turns are never cut: one
    that takes more than half of the room for new turns has a window to itself, and only such
    a window may exceed the budget.

    Returns one row per window: ``conv_id``, ``stretch`` and ``window``, which give its place
    in the conversation, ``text``, ``n_repeated`` (how many of its first turns are repeated),
    ``loss`` (``begin`` from 0 and ``length`` in code points of each text to learn) and
    ``n_tokens``.

    Rows go by turn, missing numbers first, then by role and text; repeated rows are turns like
    any other. A null role or text is read as an empty one. Rows without a ``conv_id`` are one
    conversation. Further columns are ignored.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">"))
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(NO_TURN))
    rows = turns.select(
        "conv_id", F.shiftright(turn, STRETCH_BITS).alias("stretch"), turn.alias("turn"), role.alias("role"), F.length(head).alias("head"),
        F.concat(head, _escaped(text), F.lit(END)).alias("form"), (tokens(text) + MARKS).cast("long").alias("tokens"),
    )

    part = Window.partitionBy("conv_id", "stretch")
    ordered = part.orderBy("turn", "form")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    system = F.first(F.when(F.col("role") == "system", F.struct("turn", "form", "tokens")), ignorenulls=True).over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    known = _first_system_turns(rows)
    if known is not None:
        rows = rows.join(known, F.col("conv_id").eqNullSafe(F.col("long_id")), "left").drop("long_id")
        system = F.coalesce("known", system)
    rows = rows.withColumn("system", system).withColumns({
        "start": F.sum("tokens").over(so_far) - F.col("tokens"),
        "at": F.sum(F.length("form")).over(so_far) - F.length("form"),
        "room": F.greatest(budget - history - F.coalesce("system.tokens", F.lit(0)), F.lit(1)),
    })

    # Turns whose tokens begin in the same interval are together; its width leaves room for the last of them.
    alone = F.col("tokens") > F.col("room") / 2
    rows = rows.withColumn("alone", alone)
    longest = F.coalesce(F.max(F.when(~F.col("alone"), F.col("tokens"))).over(part), F.lit(0))
    rows = rows.withColumn("interval", F.floor(F.col("start") / (F.col("room") - longest)))
    before = lambda c: F.lag(c).over(ordered)
    cut = before("interval").isNull() | (before("interval") != F.col("interval")) | F.col("alone") | before("alone")
    rows = rows.withColumn("cut", cut.cast("int")).withColumn("window", F.sum("cut").over(so_far))

    fresh = F.struct("start", "turn", "form", "at", "head", "role", "tokens")
    windows = rows.groupBy("conv_id", "stretch", "window").agg(F.sort_array(F.collect_list(fresh)).alias("fresh"), F.first("system").alias("system"))
    last = F.lag("fresh").over(part.orderBy("window"))
    windows = windows.withColumn("last", F.coalesce(last, F.slice("fresh", 1, 0))).withColumn("first", F.get("fresh", F.lit(0)))

    key = lambda turn: F.struct(turn["turn"], turn["form"])
    lead = F.when(F.col("system").isNotNull() & (key(F.col("system")) < key(F.col("first"))), F.array(F.struct("system.form", "system.tokens")))
    recent = F.filter("last", lambda x: (F.col("first.start") - x["start"] <= history) & ~F.coalesce(key(x) == key(F.col("system")), F.lit(False)))
    recent = F.transform(recent, lambda x: F.struct(x["form"].alias("form"), x["tokens"].alias("tokens")))
    windows = windows.withColumn("repeated", F.concat(F.coalesce(lead, F.slice(recent, 1, 0)), recent))

    joined = lambda turns: F.array_join(F.transform(turns, lambda x: x["form"]), "")
    total = lambda turns: F.aggregate(turns, F.lit(0).cast("long"), lambda n, x: n + x["tokens"])
    context = joined("repeated")
    learned = F.transform(
        F.filter("fresh", lambda x: x["role"] == "assistant"),
        lambda x: F.struct(
            (F.length(context) + x["at"] - F.col("first.at") + x["head"]).cast("int").alias("begin"),
            (F.length(x["form"]) - x["head"] - len(END)).alias("length"),
        ),
    )
    return windows.select(
        "conv_id", "stretch", "window", F.concat(context, joined("fresh")).alias("text"), F.size("repeated").alias("n_repeated"),
        learned.alias("loss"), reduce(Column.__add__, [total("repeated"), total("fresh")]).alias("n_tokens"),
    )
