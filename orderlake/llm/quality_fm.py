"""Text quality scores from a factorisation machine.

A document's features are its hashed words, statistics of its structure and its length.
The machine adds a weight for each feature and, for each pair of features, the product of
two short factor vectors; the sum over all pairs costs no more than one over the features,
as it is half the square of the summed factors less their summed squares.

Training uses a bounded sample of the labelled documents (``sample``); scoring reads every
text whole. Null and empty texts have no words and get the score of their statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.textarrays import SliceHashes, chunks, first_of_runs, flat_texts, words

#: Hashed words share this many places.
WORD_PLACES = 1 << 14
_CLASSES = np.zeros((6, 256), bool)  # upper case, digits, ASCII symbols, sentence marks, line breaks, white space
_CLASSES[0, 65:91] = _CLASSES[1, 48:58] = True
_CLASSES[2, [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:!?'\"-()"]] = True
_CLASSES[3, [ord(c) for c in ".,;:!?"]] = True
_CLASSES[4, 10] = True
_CLASSES[5, [9, 10, 11, 12, 13, 32]] = True
STATISTICS = 12


def features(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, their values, and where each text's features begin.

    Word values have the length 1 in each text; statistics lie between about -1 and 1 and
    take the places after the words.
    """
    texts = len(starts) - 1
    begin, end, text = words(data, starts)
    word = SliceHashes(data, lower=True)(begin, end)
    count = np.bincount(text, minlength=texts)
    order = np.argsort((text.astype(np.uint64) << np.uint64(40)) | (word >> np.uint64(24)))
    text, key = text[order], word[order] >> np.uint64(24)
    at = np.flatnonzero(first_of_runs(text) | first_of_runs(key))
    value = np.log1p(np.diff(np.append(at, len(text))))
    text, place = text[at], (key[at] % np.uint64(WORD_PLACES)).astype(np.int64)
    distinct = np.bincount(text, minlength=texts)
    length = np.sqrt(np.bincount(text, value**2, texts))
    value = value / length[text]
    size = np.diff(starts)
    sums = np.zeros((6, len(data) + 1), np.int32)
    for i, kind in enumerate(_CLASSES):
        np.cumsum(kind[data], out=sums[i, 1:])
    share = (sums[:, starts[1:]] - sums[:, starts[:-1]]) / np.maximum(size, 1)
    one = np.maximum(count, 1)
    statistics = np.stack([
        np.ones(texts), np.log1p(size) / 8 - 1, np.log1p(count) / 6 - 1, np.minimum((size / one) / 10, 3) - 0.6,
        distinct / one, np.minimum(share[0] * 10, 3), np.minimum(share[1] * 10, 3), np.minimum(share[2] * 20, 3),
        np.minimum(share[3] * 20, 3), np.minimum(share[4] * 50, 3), share[5] * 3, length / np.sqrt(one),
    ], 1)
    ends = np.cumsum(distinct)
    slots = np.arange(len(text)) + STATISTICS * text
    number, values = np.empty(len(text) + STATISTICS * texts, np.int64), np.empty(len(text) + STATISTICS * texts, np.float32)
    number[slots], values[slots] = place, value
    rest = (ends + STATISTICS * np.arange(texts))[:, None] + np.arange(STATISTICS)
    number[rest], values[rest] = WORD_PLACES + np.arange(STATISTICS), statistics
    return number, values, ends - distinct + STATISTICS * np.arange(texts)


@dataclass
class FactorisationMachine:
    """A weight and a vector of factors for each feature."""

    weight: np.ndarray
    factors: np.ndarray

    @classmethod
    def new(cls, size: int, rank: int, seed: int) -> FactorisationMachine:
        random = np.random.default_rng(seed)
        return cls(np.zeros(size, np.float32), random.normal(0, 0.05, (size, rank)).astype(np.float32))

    def _sums(self, number, value, begin):
        own = self.factors[number] * value[:, None]
        summed = np.add.reduceat(own, begin)
        pairs = 0.5 * (summed**2 - np.add.reduceat(own**2, begin)).sum(1)
        return np.add.reduceat(self.weight[number] * value, begin) + pairs, summed

    def scores(self, number: np.ndarray, value: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text."""
        return 1 / (1 + np.exp(-self._sums(number, value, begin)[0].astype(np.float64)))

    def fit(self, number, value, begin, end, label, epochs: int, rate: float, decay: float, seed: int) -> None:
        """Logistic loss, by steps over small groups of texts that shrink where a feature has moved much (Adagrad)."""
        random = np.random.default_rng(seed)
        seen_weight, seen_factors = np.full_like(self.weight, 1e-6), np.full_like(self.factors, 1e-6)
        for _ in range(epochs):
            for group in np.array_split(random.permutation(len(begin)), max(1, len(begin) // 64)):
                size = end[group] - begin[group]
                first = np.cumsum(size) - size
                take = np.arange(size.sum()) + np.repeat(begin[group] - first, size)
                own, x = number[take], value[take]
                total, summed = self._sums(own, x, first)
                wrong = np.repeat((1 / (1 + np.exp(-total)) - label[group]) / len(group), size).astype(np.float32)
                places, back = np.unique(own, return_inverse=True)
                step = np.bincount(back, wrong * x) + decay * self.weight[places]
                seen_weight[places] += step**2
                self.weight[places] -= rate * step / np.sqrt(seen_weight[places])
                slope = (wrong * x)[:, None] * (np.repeat(summed, size, 0) - self.factors[own] * x[:, None])
                step = np.stack([np.bincount(back, column) for column in slope.T], 1) + decay * self.factors[places]
                seen_factors[places] += step**2
                self.factors[places] -= rate * step / np.sqrt(seen_factors[places])


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, starts = flat_texts(batch["text"])
        for a, b in chunks(starts):
            number, value, begin = features(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
            cuts = np.append(begin, len(number)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"][a:b], "label": batch["label"][a:b], "number": pa.ListArray.from_arrays(cuts, number.astype(np.int32)),
                "value": pa.ListArray.from_arrays(cuts, value),
            })


def train(docs: DataFrame, labels: DataFrame, sample: int = 12_000, rank: int = 6, epochs: int = 6, seed: int = 7) -> FactorisationMachine:
    """Fit a machine to ``labels`` (``doc_id`` and ``label``, 0 or 1).

    At most about ``sample`` labelled documents are used, chosen by a hash of their ids, so
    that the driver's memory is bounded. Without any usable label all scores are the same.
    """
    labels = labels.where("label is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    share = int(1_000_000 * min(1.0, sample / max(labels.count(), 1)))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < share)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "label")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, label int, number array<int>, value array<float>"
    rows = rows.mapInArrow(_feature_rows, schema).toArrow().combine_chunks()
    machine = FactorisationMachine.new(WORD_PLACES + STATISTICS, rank, seed)
    if len(rows):
        number, value = (rows[c].combine_chunks() for c in ("number", "value"))
        cuts, order = number.offsets.to_numpy().astype(np.int64), np.argsort(rows["doc_id"].to_numpy(), kind="stable")
        label = rows["label"].to_numpy()[order]
        machine.fit(number.values.to_numpy(), value.values.to_numpy(), cuts[:-1][order], cuts[1:][order], label, epochs, 0.08, 1e-5, seed)
    return machine


def with_scores(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score``, between 0 and 1, of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = flat_texts(batch["text"])
            for a, b in chunks(starts):
                scores = machine.scores(*features(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a]))
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"][a:b], "score": scores})

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
