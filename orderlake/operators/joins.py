"""Left joins that keep every pair of rows of a key and hold up when a key has very many.

``fanout_left_join`` joins one table to several right sides on one key, each possibly with
many rows per key (an order's payments and its lines), and keeps every combination. A key
with thousands of rows on two sides has millions of combinations, which adaptive execution
cannot divide between tasks, as it never splits the right side of a left join. So such keys
are spread over cells: each right side deals its rows of the key to groups of bounded size,
a cell is one group of each side, and every combination of rows meets in exactly one cell.

``hot_keys`` finds these keys from samples. They stay a table throughout, so there may be
any number of them, and whether to broadcast it is left to Spark. What it finds only steers
how the work is spread: the result is that of plain left joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL = "_cell"
GROUPS = "_groups"
SALT = "_salt"
MARK = "_matched"


def hot_keys(samples: Sequence[tuple[DataFrame, float]], key: str, min_rows: int, group_rows: int) -> DataFrame:
    """Keys with more than about ``min_rows`` rows on a side, and each side's number of groups.

    ``samples`` gives for each side some of its rows and the fraction of all rows that they
    are; ``min_rows`` times that fraction should be ten or so, or chance decides. The result
    has ``key`` and, for side ``i``, ``_groups<i>``, so that a group has about ``group_rows``
    rows. Smaller groups spread a key more evenly, but its rows are repeated more often
    before the join.
    """
    names = [f"{GROUPS}{i}" for i in range(len(samples))]
    rows = reduce(
        DataFrame.unionAll,
        [
            side.select(key, *(F.lit(1 / fraction if i == j else 0.0).alias(c) for j, c in enumerate(names)))
            for i, (side, fraction) in enumerate(samples)
        ],
    )
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(*(F.sum(c).alias(c) for c in names))
    hot = counts.where(reduce(Column.__or__, [F.col(c) > min_rows for c in names]))
    return hot.select(key, *(F.greatest(F.ceil(F.col(c) / group_rows), F.lit(1)).alias(c) for c in names))


def add_salt(df: DataFrame, seed: int) -> DataFrame:
    """Attach a random number to every row, by which hot keys are dealt to groups.

    Call this right after the scan of a right side: a file scan returns rows in a fixed
    order per split, so a task that runs again draws the same numbers and the shuffle stays
    consistent when an executor is lost.
    """
    return df.withColumn(SALT, F.floor(F.rand(seed) * (1 << 30)))


def _copies(number: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), number.cast("bigint") - 1))


def fanout_left_join(
    left: DataFrame, rights: Sequence[DataFrame], key: str, hot: DataFrame | None = None
) -> DataFrame:
    """``left`` left-joined to every side in ``rights`` on ``key``, in order.

    ``hot`` is a result of ``hot_keys`` for the same sides, which must then carry the column
    of ``add_salt``. Without it this is a plain chain of left joins. Either way each input is
    shuffled once by the join key, and the intermediate result isn't shuffled again. With
    ``hot`` the number of partitions is fixed: adaptive execution would judge the cells by
    their few input bytes, not by what they give, and merge them into one task.
    """
    if hot is None:
        return reduce(lambda out, right: out.join(right.drop(SALT), key, "left"), rights, left)

    names = [f"{GROUPS}{i}" for i in range(len(rights))]
    groups = [F.coalesce(F.col(c), F.lit(1)) for c in names]

    def product(some: list[Column]) -> Column:
        return reduce(Column.__mul__, some, F.lit(1))

    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = left.join(hot, key, "left").withColumn(CELL, _copies(product(groups))).repartition(tasks, key, CELL)
    for i, right in enumerate(rights):
        # Cells are numbered with the first side's group as the lowest digit.
        lower, higher = product(groups[:i]), product(groups[i + 1 :])
        own = F.pmod(F.col(SALT), groups[i])
        copy = F.col(CELL)
        cell = copy % lower + lower * (own + groups[i] * F.floor(copy / lower))
        spread = (
            right.join(hot, key, "left")
            .withColumn(CELL, _copies(lower * higher))
            .withColumn(CELL, cell)
            .drop(SALT, *names)
            .withColumn(f"{MARK}{i}", F.lit(True))
            .repartition(tasks, key, CELL)
        )
        out = out.join(spread, [key, CELL], "left")

    # A side with several groups has rows of the key, so a cell without any isn't an answer.
    empty = [(groups[i] > 1) & F.col(f"{MARK}{i}").isNull() for i in range(len(rights))]
    return out.where(~reduce(Column.__or__, empty)).drop(CELL, *names, *(f"{MARK}{i}" for i in range(len(rights))))
