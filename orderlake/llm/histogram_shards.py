"""Shards of nearly equal bytes, by a histogram sort.

Documents are sorted by a key whose upper half is a hash of the text and whose lower half
is one of the id. The boundaries between shards are found without sorting: the exact bytes
below evenly spaced candidate keys are counted, the candidates are refined around each
boundary, and so on until all are within the tolerance. Only then do rows move, once.

Copies of a text lie next to each other in this order, so they share a shard unless the
tolerance could not be met without splitting them. Rows that are equal in text and id have
one key and stay together. Null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import written

#: Candidate keys between the ends of each range that is searched.
PROBES = 4096
#: Rows that are numbered together.
ROWS_PER_RUN = 100_000


def sort_key(text_hash: Column, doc_id: Column) -> Column:
    """31 bits of the text's hash, then 32 bits of the id's."""
    upper = F.shiftleft(F.shiftrightunsigned(text_hash, 33), 32)
    return upper.bitwiseOR(F.shiftrightunsigned(F.xxhash64(doc_id), 32))


def _splitters(keys: DataFrame, shards: int, tolerance: float) -> tuple[list[int], int]:
    """The first key of each shard but the first, and the number of rows."""
    total, rows = keys.agg(F.sum("size"), F.count(F.lit(1))).first()
    if not rows:
        return [], 0
    found: dict[int, int] = {}
    # For each boundary the range of keys that holds it, and the bytes below that range.
    open_ranges = {i: (0, 1 << 63, 0) for i in range(1, shards)}
    while open_ranges:
        ranges = sorted(set(open_ranges.values()))
        place = None
        for number, (low, high, _) in enumerate(ranges):
            step = -(-(high - low) // PROBES)
            inside = (F.col("key") >= low) & (F.col("key") <= high - 1)
            value = F.struct(F.lit(number).alias("range"), F.expr(f"(key - {low}L) div {step}L").alias("probe"))
            place = F.when(inside, value) if place is None else place.when(inside, value)
        counts = keys.select(place.alias("place"), "size").where("place is not null")
        counts = counts.groupBy("place.range", "place.probe").agg(F.sum("size").alias("bytes")).collect()
        for boundary, bounds in list(open_ranges.items()):
            low, high, below = bounds
            number, step, wanted = ranges.index(bounds), -(-(high - low) // PROBES), total * boundary / shards
            for probe, size in sorted((x["probe"], x["bytes"]) for x in counts if x["range"] == number):
                if below + size >= wanted:
                    break
                below += size
            begin, end = low + probe * step, min(low + (probe + 1) * step, high)
            under, over = wanted - below, below + size - wanted
            if min(under, over) <= tolerance * total / shards or step == 1:
                found[boundary] = begin if under <= over else end
                del open_ranges[boundary]
            else:
                open_ranges[boundary] = (begin, end, below)
    return [found[i] for i in range(1, shards)], rows


def shard_by_bytes(docs: DataFrame, size: Column, text_hash: Column, shards: int = 16, tolerance: float = 0.01) -> DataFrame:
    """All rows and columns of ``docs`` with ``shard`` and ``slot``, its place in the shard without gaps from 0.

    ``size`` and ``text_hash`` are expressions over ``docs``. ``tolerance`` is the error that
    a boundary may have, as a part of one shard; rows with one key or one large document can
    make it larger. Columns of ``docs`` that are named like a new one are replaced.
    """
    docs = docs.drop("shard", "slot") if {"shard", "slot"} & set(docs.columns) else docs
    names = docs.columns
    own = docs.select(*(F.col(f"`{c}`").alias(f"c_{c}") for c in names), sort_key(text_hash, F.col("doc_id")).alias("key"))
    keys = written(docs.select(sort_key(text_hash, F.col("doc_id")).alias("key"), size.cast("long").alias("size")), "shard-keys")
    splitters, rows = _splitters(keys, shards, tolerance)

    def placed(df: DataFrame) -> DataFrame:
        shard = F.lit(0)
        for key in splitters:
            shard = shard + (F.col("key") > key - 1).cast("int")
        return df.withColumn("shard", shard).withColumn("run", F.pmod(F.xxhash64("key"), F.lit(rows // shards // ROWS_PER_RUN + 1)))

    runs = placed(keys).groupBy("shard", "run").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("shard", "run", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "run").orderBy("key"))
    return placed(own).join(runs, ["shard", "run"]).select(
        *(F.col(f"`c_{c}`").alias(c) for c in names), "shard", (F.col("before") + number - 1).alias("slot")
    )
