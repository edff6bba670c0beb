"""Benchmark passages in training documents, found although some of their words were replaced.

Fixed masks pick some of the words in a window and ignore the others. The hashes of the
picked words of all benchmark items are joined with those of all document windows; a hit
proposes where an item would lie in a document, and the words there are compared in place.
An item counts as found where a stretch of ``stretch`` words (all words of a shorter item)
has at least ``percent`` percent of them in common with the document. Items shorter than a
stretch have masks for every choice of words that may differ.

Words are what lies between ASCII white space, with A-Z in lower case. Items of fewer than
``least_words`` words can't be told from ordinary prose and match nothing; nor do null and
empty texts. Documents are read once and never shuffled. Benchmark items are handed to the
tasks in blocks of bounded size, one pass over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.textarrays import chunks, first_of_runs, flat_texts, mix, word_hashes

#: Bytes of benchmark text that a task holds at a time.
BLOCK_BYTES = 16_000_000

#: Candidates proposed at a time, and words compared at a time: a phrase that many items and
#: documents share gives very many of both. An item longer than that is compared alone.
CANDIDATES_AT_ONCE = 200_000
WORDS_AT_ONCE = 2_000_000

#: An odd factor for each place in a window.
_FACTORS = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


@dataclass(frozen=True)
class Seeds:
    """Masks (1: the word counts, 0: it may differ) and what makes an overlap.

    Whichever two words of a stretch of 13 differ, one of the masks picks none of them.
    """

    masks: tuple[str, ...] = ("11101011", "110110010111", "1010011101101", "1111001001111")
    stretch: int = 13
    percent: int = 80
    least_words: int = 5


    def short_masks(self, size: int) -> set[str]:
        """Masks for items of ``size`` words: one for each choice of as many words as may differ.

        Words left out at an end only make the window narrower.
        """
        differ = size * (100 - self.percent) // 100
        return {"".join("01"[i not in out] for i in range(size)).strip("0") for out in combinations(range(size), differ)} - {""}


def _picked(word: np.ndarray, text: np.ndarray, masks: list[str]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """For each mask the first word of each window that fits into one text, and the hash of the words that it picks.

    The hash is a sum over the words, so masks of one width share its terms.
    """
    for width in sorted({len(mask) for mask in masks}):
        at = np.flatnonzero(text[: len(text) - width + 1] == text[width - 1 :]) if len(word) >= width else np.zeros(0, int)
        terms = [word[at + i] * _FACTORS[i] for i in range(width)]
        total = sum(terms, np.zeros(len(at), np.uint64))
        for mask in masks:
            if len(mask) == width:
                value = total.copy()
                for i in range(width):
                    if mask[i] == "0":
                        value -= terms[i]
                yield mask, at, value


class _Items:
    """The hashed windows of a block of benchmark items."""

    def __init__(self, ids: list, texts: pa.Array, seeds: Seeds):
        data, starts = flat_texts(texts)
        self.word, text = word_hashes(data, starts, lower=True)
        self.ids, self._seeds = ids, seeds
        self.size = np.bincount(text, minlength=len(ids))
        self.first = np.cumsum(self.size) - self.size
        longest = max(map(len, seeds.masks))
        masks = {mask: self.size >= longest for mask in seeds.masks} if (self.size >= longest).any() else {}
        for n in np.unique(self.size[(self.size >= seeds.least_words) & (self.size < longest)]):
            for mask in seeds.short_masks(int(n)):
                masks[mask] = masks.get(mask, False) | (self.size == n)
        self.tables = {}
        for mask, at, value in _picked(self.word, text, list(masks)):
            fits = masks[mask][text[at]]
            at, value = at[fits], value[fits]
            order = np.argsort(value)
            maybe = np.zeros(1 << 20, bool)
            maybe[value >> np.uint64(44)] = True
            self.tables[mask] = value[order], text[at[order]], at[order] - self.first[text[at[order]]], maybe

    def found(self, word: np.ndarray, text: np.ndarray) -> dict[str, np.ndarray]:
        """Text number, item number, words in common and the text's word where the item would begin."""
        # Windows with a hash of the items', in the order of the text, and where their items are listed.
        windows = [(np.zeros(0, np.int64),) * 4]
        for number, (mask, at, own) in enumerate(_picked(word, text, list(self.tables))):
            value, *_, maybe = self.tables[mask]
            keep = maybe[own >> np.uint64(44)]
            at, own = at[keep], own[keep]
            a, b = np.searchsorted(value, own, "left"), np.searchsorted(value, own, "right")
            windows.append(tuple(x[b > a] for x in (at, np.full(len(at), number), a, b - a)))
        at, table, first, size = (np.concatenate(x) for x in zip(*windows))
        order = np.argsort(at, kind="stable")
        at, table, first, size = at[order], table[order], first[order], size[order]
        best = [np.zeros((0, 4), np.int64)]
        for a, b in _slices(size, CANDIDATES_AT_ONCE):
            hits = np.unique(np.concatenate([self._proposed(text, at[a:b], first[a:b], size[a:b], table[a:b] == i, t) for i, t in enumerate(self.tables.values())]), axis=0)
            for c, d in _slices(self.size[hits[:, 1]], WORDS_AT_ONCE):
                best.append(self._compared(word, text, hits[c:d]))
        number, item, common, begin = _best(np.concatenate(best)).T
        return {"text": number, "item": item, "common": common, "begin": begin}

    @staticmethod
    def _proposed(text, at, first, size, own, table) -> np.ndarray:
        """Text, item and where the item would begin, for the windows that are a mask's ``own``."""
        _, item, place, _ = table
        at, first, size = at[own], first[own], size[own]
        take = np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)
        at = np.repeat(at, size)
        return np.stack([text[at], item[take], at - place[take]], 1)

    def _compared(self, word: np.ndarray, text: np.ndarray, hits: np.ndarray) -> np.ndarray:
        """Of the proposed places those with enough words in common, the best for each text and item."""
        number, item, begin = hits.T
        size = self.size[item]
        ends = np.cumsum(size)
        step = np.arange(ends[-1]) - np.repeat(ends - size, size)
        place = np.repeat(begin, size) + step
        inside = (place >= 0) & (place < len(word))
        place = np.where(inside, place, 0)
        same = inside & (text[place] == np.repeat(number, size))
        same &= word[place] == self.word[np.repeat(self.first[item], size) + step]
        sums = np.concatenate([[0], np.cumsum(same)])
        stretch = np.minimum(size, self._seeds.stretch)
        end = np.flatnonzero(step + 1 >= np.repeat(stretch, size))
        width = np.repeat(stretch, size)[end]
        good = 100 * (sums[end + 1] - sums[end + 1 - width]) >= self._seeds.percent * width
        owner = np.unique(np.repeat(np.arange(len(size)), size)[end[good]])
        common = sums[ends[owner]] - sums[ends[owner] - size[owner]]
        return _best(np.stack([number[owner], item[owner], common, begin[owner]], 1))


def _slices(size: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of entries with sizes of at most ``limit`` together, or of one larger entry."""
    ends, first = np.cumsum(size), 0
    while first < len(size):
        last = int(np.searchsorted(ends, limit + (ends[first - 1] if first else 0), "right"))
        yield first, max(last, first + 1)
        first = max(last, first + 1)


def _best(found: np.ndarray) -> np.ndarray:
    """For each text and item the row with most words in common, the earliest of several."""
    number, item, common, begin = found.T
    found = found[np.lexsort((begin, -common, item, number))]
    return found[first_of_runs(found[:, 0]) | first_of_runs(found[:, 1])]


def _blocks(benchmark: DataFrame, seeds: Seeds) -> Iterator[_Items]:
    """All items with a text, in blocks of about BLOCK_BYTES."""
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // BLOCK_BYTES + 1
    for block in range(count):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).toArrow()
        if len(part):
            yield _Items(part["item_id"].to_pylist(), part["text"], seeds)


def _each_batch(items: _Items, out: Callable) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = flat_texts(batch["text"])
            found = []
            for a, b in chunks(starts):
                word, text = word_hashes(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], lower=True)
                own = items.found(word, text)
                first = np.searchsorted(text, own["text"])
                found.append(own | {"text": own["text"] + a, "begin": own["begin"] - first})
            if found:
                yield out(batch, {c: np.concatenate([x[c] for x in found]) for c in found[0]})

    return run


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, seeds: Seeds = Seeds()) -> DataFrame:
    """One row for each document and benchmark item found in it.

    ``doc_id``, ``item_id``, ``n_item_words``, ``n_common`` (words equal in place) and
    ``first_word`` (where in the document the item begins; negative if its beginning is cut
    off). A repeated document row gives repeated results; repeated items do as well.
    """
    kinds = {x.name: x.dataType.simpleString() for x in (*docs.schema, *benchmark.schema)}
    schema = f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, n_item_words long, n_common long, first_word long"

    def overlaps(items):
        def out(batch, found):
            ids = pa.array(items.ids).take(pa.array(found["item"]))
            return pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].take(pa.array(found["text"])), "item_id": ids,
                "n_item_words": items.size[found["item"]], "n_common": found["common"], "first_word": found["begin"],
            })

        return docs.select("doc_id", "text").mapInArrow(_each_batch(items, out), schema)

    result = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark, seeds):
        result = result.unionByName(overlaps(items))
    return result


def without_benchmark(docs: DataFrame, benchmark: DataFrame, seeds: Seeds = Seeds()) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns."""

    def clean(batch, found):
        keep = np.ones(len(batch), bool)
        keep[found["text"]] = False
        return batch.filter(pa.array(keep))

    for items in _blocks(benchmark, seeds):
        docs = docs.mapInArrow(_each_batch(items, clean), docs.schema)
    return docs
