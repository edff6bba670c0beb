"""Secrets in text, with false findings removed by a random forest.

Every run of at least 16 characters of the alphabet of keys and tokens that has a digit is
a candidate. Its length, the changes between kinds of characters, how much of it common
words cover, whether it is part of a path, and the neighbouring words are what a forest,
trained on labelled findings, judges it by. Everything is built of DataFrame functions.

Only the first characters of a finding are returned, with its length and place. Null and
empty texts have no candidates.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.session import new_run_dir

VALUE = r"[A-Za-z0-9+/_=\-]{16,}"
#: Neighbouring words that name a credential, and those that name another kind of identifier.
CREDENTIAL_WORDS = r"(?i)(key|token|secret|passw|pwd|auth|credential|bearer)"
OTHER_WORDS = r"(?i)(commit|sha|md5|checksum|digest|hash|uuid|guid|example|sample|dummy|test|phone|card|order)"
#: So many of the most frequent words around candidates serve as the dictionary.
DICTIONARY_WORDS = 300
FEATURES = [
    "length", "changes", "digits", "letters_beyond_f", "upper", "covered", "in_path",
    "after_sign", "quoted", "credential_before", "other_before", "other_after",
]


def candidates(docs: DataFrame) -> DataFrame:
    """All runs with a digit: ``doc_id``, ``word_at``, ``run_at``, the ``value`` and what stands around it.

    ``word_at`` is the word's number and ``run_at`` the run's number in the word, both from 0.
    ``before`` and ``after`` are the neighbouring words. ``own`` is the run's own word, from
    the run before it to the run after it, and ``lead`` the part of ``own`` before the value.
    """
    words = docs.select("doc_id", F.split("text", r"[\x20\x09-\x0D]+").alias("words")).where("words is not null")
    fits = f"length(w) >= 16 and w rlike '{VALUE}' and w rlike '[0-9]'".replace("\\", "\\\\")
    places = F.expr(f"filter(transform(words, (w, i) -> if({fits}, i, null)), i -> i is not null)")
    found = words.select("doc_id", "words", F.explode(places).alias("word_at"))
    found = found.select(
        "doc_id", "word_at", F.expr("words[word_at]").alias("own"),
        F.expr("array_join(slice(words, greatest(word_at - 2, 1), least(word_at, 3)), ' ')").alias("before"),
        F.expr("array_join(slice(words, word_at + 2, 2), ' ')").alias("after"),
    )
    found = found.withColumns({"runs": F.regexp_extract_all("own", F.lit(VALUE), F.lit(0)), "gaps": F.split("own", VALUE)})
    around = F.expr(
        "transform(runs, (run, i) -> struct(i as run_at, run as value, concat(if(i = 0, '', get(runs, i - 1)), gaps[i]) as lead, "
        "concat(gaps[i + 1], coalesce(get(runs, i + 1), '')) as rest))"
    )
    found = found.select("doc_id", "word_at", "before", "after", F.explode(F.filter(around, lambda x: x["value"].rlike("[0-9]"))).alias("x"))
    return found.select("doc_id", "word_at", "x.run_at", "x.value", "before", "x.lead", F.concat("x.lead", "x.value", "x.rest").alias("own"), "after")


def assigned_to(names: str) -> Column:
    """Whether a candidate is assigned to one of ``names``, with or without spaces and quotes around the sign."""
    outside = F.concat_ws(" ", "before", "lead").rlike(rf"(?i)({names})[\"']?\s*[=:]\W*$")
    return outside | F.col("value").rlike(f"(?i)({names})=+[^=]")


def dictionary(found: DataFrame) -> list[str]:
    """The most frequent words of four letters or more around candidates."""
    near = found.select(F.explode(F.split(F.lower(F.concat_ws(" ", "before", "after")), r"[^a-z]+")).alias("word"))
    near = near.where("length(word) >= 4").groupBy("word").count().orderBy(F.desc("count"), "word")
    return [x["word"] for x in near.limit(DICTIONARY_WORDS).collect()]


def with_features(found: DataFrame, words: list[str]) -> DataFrame:
    """Candidates with the numbers that the forest judges."""
    value, size = F.col("value"), F.length("value")
    longest_first = "|".join(sorted(words, key=lambda w: (-len(w), w))) or "(?!)"

    def share(pattern: str):
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / size

    kinds = F.regexp_replace(value, r"[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+", "x")
    columns = {
        "length": size, "changes": F.length(kinds) / size, "digits": share("[0-9]"), "letters_beyond_f": share("[g-zG-Z]"),
        "upper": share("[A-Z]"), "covered": share(f"(?i)({longest_first})"),
        "in_path": F.col("own").rlike(r"(?i)^[a-z]+://|/[^/]+/|\\|\.[a-z]{2,4}$"),
        "after_sign": F.concat_ws(" ", "before", "lead").rlike(r"[=:]\s*[\"']?$") | value.rlike("[^=]=+[^=]"),
        "quoted": F.col("own").rlike("[\"']"), "credential_before": F.concat_ws(" ", "before", "own").rlike(CREDENTIAL_WORDS),
        "other_before": F.col("before").rlike(OTHER_WORDS), "other_after": F.col("after").rlike(OTHER_WORDS),
    }
    return found.withColumns({c: columns[c].cast("double") for c in FEATURES})


def train(
    findings: DataFrame, words: list[str], trees: int = 20, depth: int = 6, sample: int = 50_000, seed: int = 11
) -> PipelineModel | None:
    """Fit a forest to labelled findings: the columns of ``candidates`` and ``is_secret`` (0 or 1).

    About ``sample`` findings are used at most, chosen by a hash of their text. Without any
    secret among them there is nothing to learn, and no forest.
    """
    findings = findings.where("is_secret is not null")
    share = int(1_000_000 * min(1.0, sample / max(findings.count(), 1)))
    findings = findings.where(F.pmod(F.xxhash64("before", "own", "after", F.lit(seed)), F.lit(1_000_000)) < share)
    if findings.where("is_secret = 1").isEmpty():
        return None
    rows = with_features(findings, words).withColumn("label", F.col("is_secret").cast("double"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="sqrt")
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows.select("label", *FEATURES))
    # A fitted model keeps a summary with its training rows, which would be sent to every task; a loaded one has none.
    path = f"{new_run_dir(findings.sparkSession, 'secret-forest')}/model"
    model.save(path)
    return PipelineModel.load(path)


def find_secrets(docs: DataFrame, findings: DataFrame, least_chance: float = 0.5) -> DataFrame:
    """All candidates of ``docs`` with the forest's ``chance`` and whether it takes them for a secret.

    ``doc_id``, ``word_at``, ``run_at``, ``shown`` (the first four characters), ``length``,
    ``chance`` and ``is_secret``. If ``findings`` has no secrets, every chance is 0.
    """
    words = dictionary(findings)
    model = train(findings, words)
    if model is None:
        judged, chance = candidates(docs), F.lit(0.0)
    else:
        judged = model.transform(with_features(candidates(docs), words))
        chance = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return judged.select(
        "doc_id", "word_at", "run_at", F.substring("value", 1, 4).alias("shown"), F.length("value").alias("length"),
        chance.alias("chance"), (chance >= least_chance).alias("is_secret"),
    )
