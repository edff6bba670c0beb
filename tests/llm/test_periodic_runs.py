"""Periodic runs against a search that tries every period at every place."""

import hashlib
import re

import numpy as np
import pytest

from orderlake.llm import periodic_runs
from orderlake.llm.jobs import repeats_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words):
    out = []
    for period in range(1, len(words) // 4 + 1):
        begin = 0
        while begin + period < len(words):
            end = begin
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - begin + period
            inside = words[begin : begin + length]
            smallest = not any(inside[d:] == inside[:-d] for d in range(1, period))
            if end > begin and length >= max(6, 4 * period) and smallest:
                out.append((begin, length, period))
            begin = end + 1
    return sorted(out, key=lambda run: (run[0], run[2]))


def plain_collapse(words):
    again = {i for begin, length, period in plain_runs(words) for i in range(begin + period, begin + length)}
    return " ".join(word for i, word in enumerate(words) if i not in again)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of few words, many with a periodic end, and odd ones."""
    random = np.random.default_rng(3)
    out = [None, "", " \n\t ", "one", "a " * 5, "a " * 6, "ab\tab  ab\nab ab ab", "é è é è é è é è ü", "x y " * 700 + "end"]
    for _ in range(300):
        words = [f"w{i}" for i in random.integers(0, random.integers(2, 8), random.integers(1, 90))]
        begin, period = int(random.integers(len(words))), int(random.integers(1, 14))
        tail = words[begin : begin + period]
        out.append(" ".join(words[:begin] + (tail * 90)[: len(words) - begin]))
    return out + out[5:9]


def test_runs_equal_a_plain_search(spark, texts):
    rows = [(i if i % 9 else None, text, "extra", [i]) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, collapsed string, runs array<int>").repartition(3)
    got = periodic_runs.collapse_runs(docs).collect()
    plain = [(row[0], WORD.findall(row[1] or "")) for row in rows]
    wanted = [(i, len(words), plain_runs(words), plain_collapse(words)) for i, words in plain]
    assert sorted([(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got], key=str) == sorted(wanted, key=str)


def test_convolution_finds_the_least_distance_of_each_block():
    random = np.random.default_rng(4)
    for block in (1, 2, 8, 64):
        ids = np.resize(random.integers(0, 3, 3 * block), 9 * block).astype(np.uint64)
        begins = np.arange(0, 6 * block, max(block // 2, 1))
        same = lambda b, d: (ids[b : b + block] == ids[b + d : b + d + block]).all()
        wanted = [next((d for d in range(1, block + 1) if same(b, d)), 0) for b in begins]
        assert periodic_runs._distances(ids, begins, block).tolist() == wanted


def test_report_names_the_run_with_the_highest_exponent(spark):
    text = "a b a b a b a b q r r r r r r r z z z z z z z"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    one, none = sorted(repeats_report(docs).collect())
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert one[1:6] == (3, 9, 7, 1, 7000)
    assert one[6:] == (digest("0,8,2\n9,7,1\n16,7,1\n"), digest("a b q r z"))
    assert none[1:] == (0, None, None, None, None, digest(""), digest(""))


def test_empty_table(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
