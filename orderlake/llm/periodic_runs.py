"""Finding and collapsing stretches of words that repeat with a period, by block convolution.

A run is a stretch of words with smallest period ``q`` that holds the period at least
``MIN_REPEATS`` times, and that no neighbouring word extends. For every power of two ``B``,
texts are cut into blocks of ``B`` words, half overlapping. A run whose period lies between
``B / 2`` and ``B`` holds such a block and the same block one period on. So each block is laid
against the words that follow it: the sum of squared differences between their codes, for all
distances at once, comes from a number-theoretic transform, and is zero where they agree. The
least such distance is the period of any run around the block, which is then extended both ways.
Sums are taken modulo a prime, so each agreement found is checked word by word.

Most blocks of ordinary prose hold a word that doesn't return within ``B`` words. They can't
match anywhere, so only the others are transformed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlake.llm.textarrays import chunks, first_of_runs, flat_texts, mix, word_hashes, words

#: A run has at least this many words, and holds its period at least this many times.
MIN_WORDS = 6
MIN_REPEATS = 4

#: A prime with roots of unity for transforms of up to 2^27 words, and a generator of its group.
#: A run with a period of more than 2^26 words isn't found; its text would have 2^28 words.
PRIME = 15 * 2**27 + 1
GENERATOR = 31

#: Words transformed at once, so that the arrays stay small. A longer block is transformed alone.
WORDS_AT_ONCE = 1 << 18

RUNS_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _transform(values: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row of ``values``, modulo ``PRIME``; the length is a power of two.

    Each pass combines the transforms of even and odd places, for all rows and places at once.
    """
    rows, size = values.shape
    out = values.reshape(rows, size, 1)
    half = 1
    while half < size:
        root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
        if inverse:
            root = pow(root, PRIME - 2, PRIME)
        turns = _powers(root, half)
        count = size // (2 * half)
        even, odd = out[:, :count], out[:, count:] * turns % PRIME
        out = np.concatenate([(even + odd) % PRIME, (even + PRIME - odd) % PRIME], axis=2)
        half *= 2
    out = out.reshape(rows, size)
    return out * pow(size, PRIME - 2, PRIME) % PRIME if inverse else out


def _powers(root: int, count: int) -> np.ndarray:
    """``root`` to the powers 0 to ``count - 1``; ``count`` is a power of two."""
    out = np.ones(1, np.int64)
    step = root
    while len(out) < count:
        out = np.concatenate([out, out * step % PRIME])
        step = step * step % PRIME
    return out


def _distances(ids: np.ndarray, begins: np.ndarray, block: int) -> np.ndarray:
    """For each block, the least distance from 1 to ``block`` at which it occurs again; 0 if none."""
    own_words = np.arange(block)
    around = ids.take(begins[:, None] + np.arange(2 * block), mode="clip")
    around = (around % np.uint64(PRIME)).astype(np.int64)
    pattern = np.zeros_like(around)
    pattern[:, 0] = around[:, 0]
    pattern[:, 2 * block - np.arange(1, block)] = around[:, 1:block]  # reversed, so that a product is a correlation
    products = _transform(_transform(around) * _transform(pattern) % PRIME, inverse=True)[:, : block + 1]
    squares = np.zeros((len(begins), 2 * block + 1), np.int64)
    np.cumsum(around * around % PRIME, axis=1, out=squares[:, 1:])
    own = squares[:, block : block + 1]
    difference = (own + squares[:, block:] - squares[:, : block + 1] - 2 * products) % PRIME
    same = difference[:, 1:] == 0
    out = np.zeros(len(begins), np.int64)
    left = np.flatnonzero(same.any(axis=1))
    while len(left):
        out[left] = same[left].argmax(axis=1) + 1
        places = begins[left][:, None] + own_words
        wrong = (ids[places] != ids.take(places + out[left][:, None], mode="clip")).any(axis=1)
        same[left[wrong], out[left[wrong]] - 1] = False
        out[left[wrong]] = 0
        left = left[wrong & same[left].any(axis=1)]
    return out


def _agreement(ids: np.ndarray, one: int, other: int, limit: int, step: int) -> int:
    """How many words agree from places ``one`` and ``other`` on, going by ``step``; at most ``limit``."""
    done, width = 0, 64
    while done < limit:
        width = min(width * 2, limit - done)
        if step > 0:
            differ = ids[one + done : one + done + width] != ids[other + done : other + done + width]
        else:
            differ = ids[one - done - width + 1 : one - done + 1][::-1] != ids[other - done - width + 1 : other - done + 1][::-1]
        if differ.any():
            return done + int(differ.argmax())
        done += width
    return done


def find_runs(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Runs of several texts, as rows ``(begin, length, period)`` by begin and period.

    ``ids`` has one number for each word of all texts, equal for equal words; ``starts`` says
    where each text begins, with one more entry for the end. No run crosses from text to text.
    """
    count = len(ids)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    in_text = mix(ids + text.astype(np.uint64))  # tells equal words of different texts apart
    order = np.argsort(in_text, kind="stable")
    gap = np.full(count, count + 1)  # from each word to its next occurrence in the text
    gap[order[:-1]] = np.where(first_of_runs(in_text[order])[1:], count + 1, np.diff(order))

    longest = int(np.diff(starts).max(initial=0))
    found: dict[tuple[int, int], int] = {}
    block = 1
    while MIN_REPEATS * (block // 2 + 1) <= longest:
        stride = max(block // 2, 1)
        places = np.arange(0, count - block + 1, stride)
        # Both halves of a block hold only words that return soon enough.
        worst = np.maximum.reduceat(gap, np.arange(0, count, stride))
        halves = worst[: len(places)] if block == 1 else np.maximum(worst[: len(places)], worst[1 : len(places) + 1])
        # A block inside a run found before, with room for its period, occurs again at that shorter one.
        covered = np.zeros(count, np.int64)
        for (begin, period), length in found.items():
            covered[begin] = max(covered[begin], begin + length - period)
        covered = np.maximum.accumulate(covered)[places] >= places + block
        places = places[(halves <= block) & ~covered]
        at_once = max(WORDS_AT_ONCE // (2 * block), 1)
        for first in range(0, len(places), at_once):
            some = places[first : first + at_once]
            distance = _distances(ids, some, block)
            # Neighbouring blocks with one distance lie in one run.
            known = np.zeros(len(some), bool)
            known[1:] = (np.diff(some) == stride) & (np.diff(distance) == 0)
            hit = (distance > block // 2) & ~known
            _extend(ids, starts, text, some[hit], distance[hit], found)
        block *= 2
    runs = np.array([(begin, length, period) for (begin, period), length in found.items()], np.int64).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _extend(ids, starts, text, places, periods, found) -> None:
    """Add to ``found`` the run around each place that has the given period, if it is long enough."""
    reach: dict[int, int] = {}
    for place, period in zip(places.tolist(), periods.tolist()):
        if place + period < reach.get(period, 0):
            continue  # inside the run found last for this period
        low, high = int(starts[text[place]]), int(starts[text[place] + 1])
        if place + period >= high:
            continue  # the agreement lies in the next text
        after = _agreement(ids, place, place + period, high - place - period, 1)
        before = _agreement(ids, place - 1, place - 1 + period, place - low, -1)
        length = before + after + period
        reach[period] = place + after + period
        if length >= max(MIN_WORDS, MIN_REPEATS * period):
            found[place - before, period] = length


def _collapsed(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, text: np.ndarray, count: int) -> pa.Array:
    """The given words of each text, joined by single spaces."""
    last = np.ones(len(text), bool)
    last[:-1] = text[1:] != text[:-1]
    change = np.zeros(len(data) + 2, np.int8)
    change[begins] += 1
    np.add.at(change, ends + ~last, -1)  # with the white space after each word but a text's last
    data = data.copy()
    data[ends[~last]] = 32
    kept = data[np.cumsum(change[: len(data)], dtype=np.int8) > 0]
    sizes = np.bincount(text, ends - begins + ~last, count).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.Array.from_buffers(pa.large_string(), count, [None, pa.py_buffer(offsets), pa.py_buffer(kept.tobytes())])


def _runs_of_batch(texts: pa.Array) -> Iterator[tuple[pa.Array, pa.Array, pa.Array]]:
    """``(n_words, runs, collapsed)`` for all texts of a batch, some texts at a time."""
    data, starts = flat_texts(texts)
    for first, last in chunks(starts):
        part = data[starts[first] : starts[last]]
        edges = starts[first : last + 1] - starts[first]
        count = last - first
        begins, ends, text = words(part, edges)
        ids, _ = word_hashes(part, edges)
        sizes = np.bincount(text, minlength=count)
        places = np.concatenate([[0], np.cumsum(sizes)])
        runs = find_runs(ids, places)

        dropped = np.zeros(len(ids) + 1, np.int64)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(dropped[:-1]) == 0

        of_text = text[runs[:, 0]] if len(runs) else np.zeros(0, np.int64)
        offsets = np.searchsorted(of_text, np.arange(count + 1)).astype(np.int32)
        columns = [runs[:, 0] - places[of_text], runs[:, 1], runs[:, 2]]
        rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
        listed = pa.ListArray.from_arrays(pa.array(offsets), rows)
        yield pa.array(sizes.astype(np.int64)), listed, _collapsed(part, begins[kept], ends[kept], text[kept], count)


def collapse_runs(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, ``n_words``, ``runs`` and ``collapsed`` for every row of ``docs``.

    Words are stretches without ASCII white space. ``runs`` has the word number where each run
    starts, its length in words and its smallest period, by start and period. ``collapsed``
    is the text without what repeats: the words that no run contains after its first period,
    joined by single spaces. A null or empty text has no words, no runs and an empty result.
    Repeated rows and rows without a key are judged one by one; further columns are ignored.
    Words are compared by 64-bit hashes. Nothing is shuffled, and a text is handled whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for sizes, runs, collapsed in _runs_of_batch(batch.column(1)):
                keys = batch.column(0).slice(done, len(sizes))
                done += len(sizes)
                yield pa.RecordBatch.from_arrays([keys, sizes, runs, collapsed.cast(pa.string())], ["key", "n_words", "runs", "collapsed"])

    kind = docs.schema[key].dataType.simpleString()
    out = docs.select(key, "text").mapInArrow(run, f"key {kind}, n_words bigint, runs {RUNS_TYPE}, collapsed string")
    return out.withColumnRenamed("key", key)
