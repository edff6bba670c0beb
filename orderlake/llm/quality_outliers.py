"""Quality rules: fixed limits, then robust outliers among documents of one language and source.

Simple statistics of each text are transformed to a vector. For each group of documents the
centre and covariance of the vectors are those of its most central part, so that junk does not
widen the limits it is judged by. That part is the one whose covariance has the least
determinant. It is approached from several starts by concentration steps (keep the closest
part, estimate anew, repeat), and the start that ends with the least determinant counts.
Documents far from the centre by Mahalanobis distance are rejected.

Groups with few documents are judged by their language, or by all documents. Null languages
and sources are values of their own. Null and empty texts have no words and are rejected.
Everything is built of DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import erf, exp, gamma, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import written

#: What the vectors are made of, and the least standard deviation that each is taken to have.
#: The floors keep a statistic that is nearly always the same from rejecting on a trifle.
VECTOR = {
    "log_words": ("ln(1 + n_words)", 0.5),
    "log_word_length": ("ln(1 + word_chars / greatest(n_words, 1))", 0.1),
    "log_symbols": ("ln(1 + 100 * n_symbols / greatest(word_chars, 1))", 0.3),
    "log_dup_lines": ("ln(1 + n_dup_lines)", 0.5),
    "log_repeats": ("ln(1 + 100 * n_repeat_words / greatest(n_words, 1))", 0.5),
}


@dataclass(frozen=True)
class OutlierRules:
    """Settings of the estimate and the limit."""

    central_part: float = 0.75
    steps: int = 3
    least_group: int = 500
    limit: float = 60.0  # squared distance; beyond 1e-11 of a normal distribution


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``.

    Words lie between ASCII white space. ``n_repeat_words`` counts the words inside windows
    of three words that occur twice or more. Windows are sorted by a 64-bit hash, which tells
    them apart.
    """
    space = r"[\x20\x09-\x0D]"
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, space + "+"), lambda w: w != "")
    docs = docs.withColumn("words", words)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    windows = F.expr(
        "sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) -> "
        "struct(xxhash64(w, get(words, i + 1), get(words, i + 2)) as hash, i as place)))"
    )
    docs = docs.withColumn("windows", windows)
    equals = "coalesce(v.hash = get(windows, i {}).hash, false)"
    twice = F.expr(f"filter(windows, (v, i) -> {equals.format('- 1')} or {equals.format('+ 1')})")
    docs = docs.withColumn("twice", twice)
    starts = F.sort_array("twice.place")
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda x, at: F.struct((x["n"] + F.least(at - x["last"], F.lit(3))).alias("n"), at.alias("last")),
    )["n"]
    docs = docs.select(
        *(c for c in docs.columns if c not in ("words", "windows", "twice")),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.when(F.size("twice") > 0, covered).otherwise(0).cast("long").alias("n_repeat_words"),
    )
    return docs.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def _group(level: int) -> Column:
    """Number of a document's group: 0 for language and source, 1 for language, 2 for all."""
    named = [F.lit(level)]
    for column in ("lang", "source")[: 2 - level]:
        named += [F.isnull(column), F.coalesce(F.col(column).cast("string"), F.lit(""))]
    return F.xxhash64(*named)


def _spread_of_part(part: float) -> float:
    """How much less a normal distribution's covariance is in its central ``part`` than on the whole.

    The part ends at a squared distance with the chi-squared chance ``part``; the ratio follows
    from the chance of that distance with two more dimensions.
    """

    def chance(x: float, dimensions: int) -> float:
        at_two_less = erf(sqrt(x / 2)) if dimensions < 3 else chance(x, dimensions - 2)
        k = dimensions - 2
        return at_two_less if dimensions < 3 else at_two_less - (x / 2) ** (k / 2) * exp(-x / 2) / gamma(k / 2 + 1)

    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if chance(middle, len(VECTOR)) < part else (low, middle)
    return chance(low, len(VECTOR) + 2) / part


#: An estimate belongs to a group and a start.
KEYS = ["group", "start"]
STARTS = 3


def _moments(vectors: DataFrame, spread: float = 1.0) -> DataFrame:
    """For each key the centre and the lower triangular root of the covariance over ``spread``, floors added."""
    names, floors = list(VECTOR), [floor for _, floor in VECTOR.values()]
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    found = vectors.groupBy(*KEYS).agg(
        *(F.avg(c).alias(f"m{i}") for i, c in enumerate(names)),
        *(F.covar_pop(names[i], names[j]).alias(f"c{i}{j}") for i, j in pairs),
    )
    for i, j in pairs:  # Cholesky's method, one column at a time
        value = F.col(f"c{i}{j}") / spread + (floors[i] ** 2 if i == j else 0.0)
        for k in range(j):
            value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        found = found.withColumn(f"l{i}{j}", F.sqrt(value) if i == j else value / F.col(f"l{j}{j}"))
    return found.select(*KEYS, *(f"m{i}" for i in range(len(names))), *(f"l{i}{j}" for i, j in pairs))


def _quartiles(vectors: DataFrame) -> DataFrame:
    """Like ``_moments``, from medians and quartiles of each statistic alone."""
    names, floors = list(VECTOR), [floor for _, floor in VECTOR.values()]
    found = vectors.groupBy(*KEYS).agg(*(F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(c) for c in names))
    spread = [F.greatest((F.col(c)[2] - F.col(c)[0]) / 1.349, F.lit(floor)) for c, floor in zip(names, floors)]
    return found.select(
        *KEYS, *(F.col(c)[1].alias(f"m{i}") for i, c in enumerate(names)),
        *((spread[i] if i == j else F.lit(0.0)).alias(f"l{i}{j}") for i in range(len(names)) for j in range(i + 1)),
    )


def _distances(vectors: DataFrame, moments: DataFrame, keys: list[str]) -> DataFrame:
    """``vectors`` with the squared ``distance`` from the centre that belongs to their ``keys``."""
    out = vectors.join(moments, keys)
    for i, name in enumerate(VECTOR):
        value = F.col(name) - F.col(f"m{i}")
        for k in range(i):
            value = value - F.col(f"l{i}{k}") * F.col(f"y{k}")
        out = out.withColumn(f"y{i}", value / F.col(f"l{i}{i}"))
    return out.select(*vectors.columns, sum((F.col(f"y{i}") ** 2 for i in range(len(VECTOR))), F.lit(0.0)).alias("distance"))


def _estimate(vectors: DataFrame, rules: OutlierRules) -> DataFrame:
    """Centre and covariance of each group's central part.

    The small tables of every step are written, so that Spark knows their size and sends them to
    the vectors instead of gathering those by group.
    """
    # The starts: the quartiles of each statistic, all vectors, and a tenth of them.
    tenth = F.pmod(F.xxhash64(*VECTOR), F.lit(10)) == 0
    start = lambda i: vectors.withColumn("start", F.lit(i))
    moments = _quartiles(start(0)).unionByName(_moments(start(1))).unionByName(_moments(start(2).where(tenth)))
    moments = written(moments, "central-moments")
    every = vectors.withColumn("start", F.explode(F.array(*(F.lit(i) for i in range(STARTS)))))
    for _ in range(rules.steps):
        near = _distances(every, moments, KEYS)
        edge = near.groupBy(*KEYS).agg(F.percentile_approx("distance", rules.central_part, 1000).alias("edge"))
        inside = near.join(written(edge, "central-edges"), KEYS).where("distance <= edge")
        moments = written(_moments(inside, _spread_of_part(rules.central_part)), "central-moments")
    determinant = sum((F.log(f"l{i}{i}") for i in range(len(VECTOR))), F.lit(0.0))
    columns = [c for c in moments.columns if c not in KEYS]
    best = moments.groupBy("group").agg(F.min_by(F.struct(*columns), F.struct(determinant, "start")).alias("best"))
    return written(best.select("group", "best.*"), "central-moments")


def quality_verdicts(docs: DataFrame, rules: OutlierRules = OutlierRules()) -> DataFrame:
    """Every row of ``docs`` with its statistics, ``base_failed``, ``distance`` and ``kept``.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; the result has ``doc_id`` and
    the new columns. ``distance`` is null where the fixed limits already reject a text.
    """
    found = with_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text")
    found = written(found, "text-statistics")
    passed = found.where("not base_failed")
    levels = passed.select(F.explode(F.array(*(_group(i) for i in range(3)))).alias("group")).groupBy("group").count()
    large = levels.where(F.col("count") >= rules.least_group).select("group")
    vectors = found.select("*", *(F.expr(x).alias(c) for c, (x, _) in VECTOR.items()))
    every = vectors.where("not base_failed").select(
        F.explode(F.array(*(_group(i) for i in range(3)))).alias("group"), *VECTOR
    )
    all_of = docs.sparkSession.range(1).select(_group(2).alias("group"))
    usable = written(large.unionByName(all_of).distinct(), "groups")
    moments = _estimate(written(every.join(usable, "group", "left_semi"), "vectors"), rules)
    for level in range(2):
        mark = usable.select(F.col("group").alias(f"group{level}"))
        vectors = vectors.withColumn(f"own{level}", _group(level)).join(mark, F.col(f"own{level}") == F.col(f"group{level}"), "left")
    vectors = vectors.withColumn("group", F.coalesce("group0", "group1", _group(2)))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = _distances(vectors.where("not base_failed").select(*columns, "group", *VECTOR), moments, ["group"])
    judged = judged.select(*columns, "distance", (F.col("distance") <= rules.limit).alias("kept"))
    return judged.unionByName(
        found.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    )
