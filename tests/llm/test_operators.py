"""Corpus operators against plain versions of what they compute, and on odd tables."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm import (
    cross_entropy, histogram_shards, poisson_mix, quality_fm, quality_outliers, run_length_dedup, secret_forest, shingle_join, site_spread, spaced_seeds,
)
from orderlake.llm.tables import components
from orderlake.llm.textarrays import flat_texts
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def earlier_passages(corpus, length):
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(corpus, key=lambda row: row[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if data[at : at + length] in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(data[at : at + length])
        out[doc_id] = bytes(x for x, cut in zip(data, gone) if not cut)
    return out


def test_passage_removal_equals_a_plain_search(docs, corpus):
    got = {r.doc_id: bytes(r.kept) for r in run_length_dedup.remove_earlier_passages(docs).collect()}
    assert got == earlier_passages(corpus, 100)


def test_crowded_anchors_give_the_same_result(docs, corpus, monkeypatch):
    monkeypatch.setattr(run_length_dedup, "CROWDED_IN_BATCH", 2)
    got = {r.doc_id: bytes(r.kept) for r in run_length_dedup.remove_earlier_passages(docs.coalesce(1)).collect()}
    assert got == earlier_passages(corpus, 100)


def test_passages_are_cut_row_by_row_without_unique_ids(spark):
    random = np.random.default_rng(8)
    shared, *own = (prose(random, n) for n in (60, 90, 90, 25, 90))
    rows = [(None, f"{own[0]} {shared}"), (None, f"{own[1]} {shared}"), (None, own[2]), (7, own[3]), (7, "short"), (8, own[3]), (8, own[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = sorted(((r.doc_id, bytes(r.kept).decode()) for r in run_length_dedup.remove_earlier_passages(docs).collect()), key=str)
    wanted = [(None, f"{own[0]} {shared}"), (None, own[1]), (None, own[2]), (7, own[3]), (7, "short"), (8, ""), (8, "")]
    assert got == sorted(wanted, key=str)


@pytest.mark.parametrize("letters,length", [(1, 5), (2, 6), (3, 9)])
def test_run_length_index_marks_repeated_windows(letters, length):
    text = np.append(np.random.default_rng(letters).integers(97, 97 + letters, 500), 255).astype(np.uint8)
    windows = [text[i : i + length].tobytes() for i in range(len(text))]
    wanted = [len(w) == length and w in windows[:i] for i, w in enumerate(windows)]
    assert run_length_dedup.RunLengthIndex(text).repeated(length).tolist() == wanted


def groups(corpus):
    sets = {}
    for doc_id, text, *_ in corpus:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("shared", [4, 2])
def test_near_duplicate_groups_equal_all_pairs(docs, corpus, monkeypatch, shared):
    monkeypatch.setattr(shingle_join, "SHARED_IN_BATCH", shared)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(docs.coalesce(1)).collect()}
    assert got == groups(corpus)


def test_candidates_grow_with_the_number_of_near_copies(spark, monkeypatch):
    """Copies of one text, each with its own changes, thinly spread over many partitions."""
    random = np.random.default_rng(9)
    original, rows = prose(random, 250).split(" "), []
    for i in range(400):
        words = list(original)
        for at in random.choice(250, int(random.integers(0, 9)), replace=False):
            words[at] = f"change{i}"
        rows.append((i, " ".join(words)))
    written, candidates = shingle_join.written, []

    def counted(df, name):
        out = written(df, name)
        if name == "candidates":
            candidates.append(out.count())
        return out

    monkeypatch.setattr(shingle_join, "written", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(100)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(docs).collect()}
    assert got == groups(rows)
    assert max(candidates) < 20 * len(rows)  # all pairs would be 200 for each


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (100, 102), (7, 7), (200, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100, 200: 200}


def test_benchmark_items_are_found_despite_replaced_words(spark, docs, corpus):
    words = corpus[10][1].split()[20:50]
    exact, changed, apart = list(words), list(words), list(words)
    changed[4] = changed[13] = changed[22] = "other"
    apart[::2] = ["other"] * len(apart[::2])
    items = spark.createDataFrame([(1, " ".join(exact)), (2, " ".join(changed).upper()), (3, " ".join(apart)), (4, None), (5, "one")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.n_common, r.first_word) for r in spaced_seeds.benchmark_overlaps(docs, items).collect()}
    assert found == {(10, 1): (30, 20), (10, 2): (27, 20)}
    assert spaced_seeds.without_benchmark(docs, items).count() == len(corpus) - 1


@pytest.mark.parametrize("size", range(5, 15))
def test_benchmark_items_of_any_length_are_found_with_a_fifth_replaced(spark, size):
    item = [f"word{i}" for i in range(size)]
    texts = [["x"] + ["other" if i in out else w for i, w in enumerate(item)] + ["y"] for out in combinations(range(size), min(size, 13) // 5)]
    too_many = ["other" if i % 4 == 0 else w for i, w in enumerate(item)]
    texts += [item, item[1:], item[:-1], too_many]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id for r in spaced_seeds.benchmark_overlaps(docs, items).collect()}
    assert found == set(range(len(texts) - 1))


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 97).cast("int")).alias("text"), F.lit(1).alias("shard"), F.lit(1).alias("key"))
    docs = docs.withColumn("text", F.when(F.col("doc_id") % 3 == 0, "one text of a third of all rows").otherwise(F.concat("text", F.col("doc_id").cast("string"))))
    rows = histogram_shards.shard_by_bytes(docs, F.length("text") + 1, F.xxhash64("text"), shards=8).toPandas()
    sizes = (rows.text.str.len() + 1).groupby(rows.shard).sum()
    assert len(rows) == 6000 and len(sizes) == 8 and sizes.max() < 1.03 * sizes.min()
    for _, slots in rows.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_text_statistics_equal_plain_counts(docs, corpus):
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = {r.doc_id: tuple(r[c] for c in columns) for r in quality_outliers.with_statistics(docs).collect()}
    for doc_id, text, *_ in corpus:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert got[doc_id] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))


def test_outliers_go_and_ordinary_texts_stay(spark, corpus):
    random = np.random.default_rng(3)
    texts = [" ".join("word%d" % x for x in random.integers(0, 9999, int(n))) for n in random.integers(80, 400, 900)]
    texts += [t.replace(" ", "#%& ") for t in texts[:100]]
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_outliers.quality_verdicts(docs).where("kept").collect()}
    assert kept == set(range(900))


def test_poisson_copies_reach_the_target_shares(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    weights = spark.createDataFrame([("small", 3.0), ("large", 1.0)], "source string, weight double")
    rates = poisson_mix.source_rates(docs, weights, epochs=4.0)
    assert {r.source: round(r.rate, 6) for r in rates.collect()} == {"small": 30.0, "large": round(10 / 9, 6)}
    out = poisson_mix.replicate(docs, rates)
    counts = out.groupBy("source", "doc_id").count().toPandas()
    small = counts[counts.source == "small"]["count"]
    assert abs(small.mean() - 30) < 0.5 and abs(small.var() - 30) < 4
    assert abs((counts[counts.source == "large"]["count"].sum()) / 27_000 - 10 / 9) < 0.03


def test_lines_of_many_sites_are_cut(spark):
    rows = [(i, f"own {i}\nshared line \nrare", f"s{i % 9}") for i in range(90)] + [(100, "two sites", "s1"), (101, "two sites", "s2"), (102, None, "s3")]
    rows = [(i, t if i % 45 < 3 or t is None or i > 90 else t.replace("\nrare", ""), s) for i, t, s in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in site_spread.without_shared_lines(docs, least_sites=4).collect()}
    assert got == {i: t if t is None else t.replace("\nshared line ", "") for i, t, _ in rows}


def test_lines_are_cut_row_by_row_without_unique_ids(spark):
    rows = [(None, f"shared\nown {i}", f"s{i}") for i in range(6)] + [(None, "first\nsecond", "s1"), (5, "first too\nshared", "s1"), (5, "shared\nlast", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = sorted(r.text for r in site_spread.without_shared_lines(docs).collect())
    assert got == sorted([*(f"own {i}" for i in range(6)), "first\nsecond", "first too", "last"])


def test_quality_scores_tell_held_out_junk(spark, corpus):
    texts = [t for _, t, *_ in corpus[:80]]
    rows = [(i, t if i % 2 else t.replace(" ", " ## ")) for i, t in enumerate(texts * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    machine = quality_fm.train(docs, docs.where("doc_id % 5 != 0").selectExpr("doc_id", "doc_id % 2 as label"))
    scores = {r.doc_id: r.score for r in quality_fm.with_scores(docs, machine).where("doc_id % 5 = 0").collect()}
    assert all((score > 0.5) == (i % 2 == 1) for i, score in scores.items())


def test_pair_sum_equals_the_square_identity():
    machine = quality_fm.FactorisationMachine.new(20, 3, seed=1)
    number, value = np.array([1, 4, 9, 2]), np.array([0.5, 1.0, -2.0, 3.0], np.float32)
    pairs = sum(machine.factors[number[i]] @ machine.factors[number[j]] * value[i] * value[j] for i in range(4) for j in range(i))
    assert np.allclose(machine.scores(number, value, np.array([0])), 1 / (1 + np.exp(-pairs)))


def test_texts_like_the_target_have_lower_differences(docs, spark):
    target = spark.createDataFrame([("the cat sat on the mat " * 50,)], "text string")
    extra = spark.createDataFrame([(900, "the cat sat on the mat")], "doc_id long, text string")
    got = {r.doc_id: r for r in cross_entropy.cross_entropy_difference(docs.select("doc_id", "text").union(extra), target).collect()}
    assert got[900].difference < min(r.difference for i, r in got.items() if i < 60)
    assert all((r.difference is None) == (r.n_words == 0) for r in got.values())


def test_differences_equal_those_of_plain_counts_of_all_words(docs, corpus, spark):
    good = [t for i, t, *_ in corpus if i % 5 == 0]
    models = []
    for texts in ([t for _, t, *_ in corpus], good):
        words = [WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
        models.append((Counter(w for x in words for w in x), Counter(p for x in words for p in zip([None, *x], x)), sum(map(bool, words))))
    distinct = len(models[0][0] | models[1][0])

    def loss(model, before, word):
        single, pairs, texts = model
        share = (single[word] + 0.5) / (single.total() + 0.5 * distinct)
        return -np.log((pairs[before, word] + 20 * share) / ((texts if before is None else single[before]) + 20))

    target = spark.createDataFrame([(t,) for t in good], "text string")
    got = {r.doc_id: r.difference for r in cross_entropy.cross_entropy_difference(docs, target).collect()}
    for doc_id, text, *_ in corpus:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        wanted = [loss(models[1], *p) - loss(models[0], *p) for p in zip([None, *words], words)]
        assert got[doc_id] == (pytest.approx(np.mean(wanted)) if words else None)


def test_forest_drops_values_that_neighbours_name_otherwise(spark):
    # Made-up values, no real credentials.
    value = F.sha1(F.col("id").cast("string"))
    texts = F.when(F.col("id") % 2 == 0, F.concat(F.lit("set token = "), value, F.lit(" now"))).otherwise(F.concat(F.lit("see commit "), value, F.lit(" now")))
    docs = spark.range(400).select(F.col("id").alias("doc_id"), texts.alias("text"))
    findings = secret_forest.candidates(docs.where("doc_id < 200")).withColumn("is_secret", (F.col("doc_id") % 2 == 0).cast("int"))
    got = secret_forest.find_secrets(docs.where("doc_id >= 200"), findings).collect()
    assert len(got) == 200 and all(r.is_secret == (r.doc_id % 2 == 0) for r in got)


def test_findings_without_secrets_give_no_secrets(spark):
    # Made-up values, no real credentials.
    texts = ["see commit 0123456789abcdef0123", "key = 0123456789abcdef0123"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_forest.candidates(docs)
    for findings in (found.withColumn("is_secret", F.lit(0)), found.withColumn("is_secret", F.lit(0)).where("false")):
        got = secret_forest.find_secrets(docs, findings).collect()
        assert [(r.chance, r.is_secret) for r in got] == [(0.0, False)] * 2


def test_statistics_equal_a_plain_count(spark, corpus):
    random = np.random.default_rng(12)
    texts = ["w2608692 b c k1 w2789139 b c k2 w2608692 b c", "a b c\na b c\n \n#x $y", None, "", *(t for _, t, *_ in corpus)]
    texts += [" ".join(f"w{i}" for i in random.integers(0, 12, n)) for n in random.integers(1, 150, 60)]
    got = quality_outliers.with_statistics(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert got[0].n_repeat_words == 6
    for row, text in zip(sorted(got), texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        wanted = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == wanted
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_junk_does_not_widen_the_limits_that_it_is_judged_by(spark):
    random = np.random.default_rng(13)
    good = [(i, prose(random, int(random.integers(80, 400)))) for i in range(600)]
    junk = [(1000 + i, " ".join(["#$%" * 9 + "x" * int(n) for n in random.integers(40, 90, 200)])) for i in range(120)]
    docs = spark.createDataFrame([(*row, "en", "web") for row in good + junk], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in quality_outliers.quality_verdicts(docs).collect()}
    assert not any(kept[i] for i, _ in junk) and sum(kept[i] for i, _ in good) > 590


def test_central_parts_are_narrower_by_the_expected_ratio():
    values = np.random.default_rng(14).normal(size=(200_000, len(quality_outliers.VECTOR)))
    distance = (values**2).sum(1)
    inside = values[distance <= np.quantile(distance, 0.75)]
    assert quality_outliers._spread_of_part(0.75) == pytest.approx(inside.var(0).mean(), rel=0.01)


def test_every_run_of_a_word_is_a_candidate(spark):
    # Made-up values, no real credentials.
    one, two = "wJalrMadeUp0123456789", "zzMadeUpToo9876543210"
    texts = [f'{{"aws_secret_access_key":"{one}","note":"{two}"}}', f"API_KEY={one}", f'token="{one}"', f"password: {one}", f"see commit {one}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_forest.candidates(docs).withColumn("assigned", secret_forest.assigned_to("token|key|secret|password"))
    got = sorted((r.doc_id, r.run_at, r.value, r.assigned) for r in found.collect())
    assert got == [(0, 1, one, True), (0, 2, two, False), (1, 0, f"API_KEY={one}", True), (2, 0, one, True), (3, 0, one, True), (4, 0, one, False)]


def _secrets(docs):
    found = secret_forest.candidates(docs)
    return secret_forest.find_secrets(docs, found.withColumn("is_secret", secret_forest.assigned_to("token|key").cast("int"))).withColumnRenamed("length", "size")


def everything(docs, spark):
    items = spark.createDataFrame([(1, "never found in any of the texts at all")], "item_id long, text string")
    yield run_length_dedup.remove_earlier_passages(docs)
    yield shingle_join.near_duplicates(docs)
    yield quality_outliers.quality_verdicts(docs)
    yield cross_entropy.cross_entropy_difference(docs, docs)
    yield spaced_seeds.without_benchmark(docs, items)
    yield histogram_shards.shard_by_bytes(docs, F.lit(1), F.xxhash64("text"))
    yield site_spread.without_shared_lines(docs)
    yield docs.join(_secrets(docs).groupBy("doc_id").count(), "doc_id", "left")
    yield quality_fm.with_scores(docs, quality_fm.train(docs, docs.selectExpr("doc_id", "1 as label")))


def test_odd_tables(spark, corpus):
    rows = [(*row, "clash", 1, 2) for row in (*corpus[-12:], corpus[-1], (None, "text without an id", None, None, None))]
    odd = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, bucket string, n int, key int")
    for result in everything(odd, spark):
        assert result.count() == len(rows)
    for result in everything(odd.where("false"), spark):
        assert result.count() == 0
    assert poisson_mix.replicate(odd.where("false"), poisson_mix.source_rates(odd.where("false"))).count() == 0


def test_pipeline_stages_keep_their_promises(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "never found in any of the texts at all")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == [*docs.columns, "shard", "slot"] and 0 < out.count() < 3 * docs.count()


def test_stages_decide_row_by_row_without_unique_ids(spark, corpus):
    good, other, bad = corpus[0][1], corpus[1][1], "too short"
    rows = [(None, good), (None, good), (None, other), (None, bad), (3, other), (3, other), (4, bad), (4, corpus[2][1])]
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in rows], "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.keep_good(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.text for r in kept.collect()) == sorted(t for _, t in rows if t != bad)
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    got = sorted(((r.doc_id, r.text) for r in single.collect()), key=str)
    assert got == sorted([(None, good), (None, other), (None, bad), (4, corpus[2][1])], key=str)


def test_ngram_hashes_are_sent_in_less_than_eight_bytes():
    """Made-up text. What blocks of text send is most of what the operator shuffles."""
    data, starts = flat_texts(pa.array([prose(np.random.default_rng(i), 2_000) for i in range(20)]))
    sent = cross_entropy._packed_counts(data, starts, 3, 7, 0)
    grams = cross_entropy._Grams(data, starts)
    keys, n = ([cross_entropy._from_bytes(x) for x in sent[c].to_pylist()] for c in ("keys", "n"))
    assert np.array_equal(np.concatenate([np.cumsum(x, dtype=np.uint64) for x in keys]), grams.keys)
    assert np.array_equal(np.concatenate(n), grams.count)
    assert sum(len(x) for c in ("keys", "n") for x in sent[c].to_pylist()) < 7.5 * len(grams.keys)


def test_summaries_grow_with_sets():
    """Made-up shingles. A short text's summary is small, as it is shuffled with every candidate."""
    token = np.random.default_rng(2).integers(0, 2**63, 1_200, dtype=np.uint64)
    size = np.array([200, 1_000])
    bits = shingle_join._fitting_summaries(token, np.repeat([0, 1], size), size)
    assert [8 * len(x) for x in bits] == [512, 2048]


def test_near_duplicate_groups_are_the_same_when_entries_are_shuffled(docs, monkeypatch):
    few = sorted(map(tuple, shingle_join.near_duplicates(docs).collect()))
    monkeypatch.setattr(shingle_join, "SENT_MEMBERS", 0)
    assert sorted(map(tuple, shingle_join.near_duplicates(docs).collect())) == few
