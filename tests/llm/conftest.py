import os
import sys

import numpy as np
import pytest

TESTS = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if TESTS not in sys.path:
    sys.path.insert(0, TESTS)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(random, words):
    """Made-up text of invented words."""
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    return " ".join("".join(random.choice(letters, random.integers(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def corpus():
    """Made-up rows: prose, near and exact copies, shared passages, repetitive and odd texts."""
    random = np.random.default_rng(5)
    texts = [prose(random, int(n)) for n in random.integers(60, 300, 60)]
    passage = prose(random, 40)
    texts += [f"{prose(random, 80)}\n{passage}\n{prose(random, 80)}" for _ in range(20)]
    for i in range(12):  # a chain of copies that drift apart
        words = texts[-1 if i else 0].split(" ")
        words[int(random.integers(len(words)))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[3]] * 5 + [texts[4].upper(), texts[5].replace(" ", "\n")]
    texts += [None, "", " \n\t", "one", "one two three", "One two  three", "again " * 400, "aaaa" * 100, "é" * 300, prose(random, 30_000)]
    return [(i, t, ("en", "de", None)[i % 3], f"s{i % 7}" if i % 11 else None, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(3)


