"""Removal of long passages that occur earlier in the corpus, byte by byte.

A byte goes when a string of ``length`` bytes covers it that also starts earlier: in a
document with a smaller ``doc_id``, or earlier in the same document. The result is exact:

1. Each window of ``length`` bytes is known by the least hash of the short strings in it.
   Equal windows have equal such anchors, so the windows around an anchor, cut out as one
   piece of text, only have to be compared with pieces of the same anchor.
2. Of equal pieces all but the earliest go whole. What remains are different pieces with
   one anchor: where a shared passage begins or ends, mostly.
3. Their texts go into indexes of a few megabytes. Each is a run-compressed
   Burrows-Wheeler transform that keeps samples at run ends only; matching statistics for
   every position are read off the samples in one pass, and long matches are marked.

An anchor with very many different pieces (a passage that a third of all documents quote)
has them cut into single windows, which spread by their own hashes.

Texts count as UTF-8 bytes, null as empty. Rows with one ``doc_id`` and one text are one
document; different texts with one ``doc_id`` are documents of their own. So is each row
without a ``doc_id``; these come before all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import NO_ID, partitions, written
from orderlake.llm.textarrays import SliceHashes, chunks, first_of_runs, flat_texts, mix, packed, unpacked

#: Length of the short strings whose least hash is a window's anchor.
ANCHOR_BYTES = 24
#: Pieces (32 bytes each) that one task compares at a time.
BUCKET_PIECES = 1_000_000
#: Bytes of text in one index.
INDEX_BYTES = 3_000_000
#: An anchor with so many different pieces in one batch may be cut into single windows.
CROWDED_IN_BATCH = 64
#: Most anchors that are cut so.
CROWDED_ANCHORS = 1 << 20

_SEPARATOR = 0xFF  # never a byte of UTF-8


def _of_next(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """For each place the least or greatest (by ``choose``) of the ``width`` values from there on."""
    have = 1
    while have * 2 <= width:
        values = choose(values[:-have], values[have:])
        have *= 2
    rest = width - have
    return choose(values[: len(values) - rest], values[rest:]) if rest else values


def pieces(data: np.ndarray, starts: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows with one anchor: anchor, content hash, text number, first window, windows.

    ``loops`` is true where the anchor occurs twice in the piece, as it does if the piece
    itself holds a window twice.
    """
    if len(data) < length:
        none = np.zeros(0, int)
        return {"anchor": none.view(np.uint64), "content": none.view(np.uint64), "text": none, "at": none, "windows": none, "loops": none > 0}
    hashes = SliceHashes(data)
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    value, width = hashes(at, at + ANCHOR_BYTES), length - ANCHOR_BYTES + 1
    anchor = _of_next(np.minimum, value, width)
    around = np.concatenate([np.zeros(width - 1, np.uint64), anchor, np.zeros(width - 1, np.uint64)])
    chosen = np.flatnonzero(_of_next(np.maximum, around, width) == value)
    again = np.zeros(len(value) + 1, np.int32)
    again[chosen[1:]] = value[chosen[1:]] == value[chosen[:-1]]
    again = np.cumsum(again)
    new = first_of_runs(anchor)
    whole = np.zeros(len(data) + 1, np.int32)  # windows that lie within one text
    long = np.diff(starts) >= length
    np.add.at(whole, starts[:-1][long], 1)
    np.add.at(whole, starts[1:][long] - length + 1, -1)
    whole = np.cumsum(whole)[: len(anchor)] > 0
    new[starts[:-1][long]] = True
    new[1:] |= whole[1:] != whole[:-1]
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(anchor))
    begin, end = begin[whole[begin]], end[whole[begin]]
    text = np.searchsorted(starts, begin, "right") - 1
    return {"anchor": anchor[begin], "content": hashes(begin, end + length - 1), "text": text, "at": begin - starts[text], "windows": end - begin, "loops": again[end + width - 2] > again[begin]}


def _windows(data: np.ndarray, starts: np.ndarray, cut: dict[str, np.ndarray], length: int) -> dict[str, np.ndarray]:
    """The given pieces as single windows; each is its own anchor."""
    text = np.repeat(cut["text"], cut["windows"])
    step = np.arange(len(text)) - np.repeat(np.cumsum(cut["windows"]) - cut["windows"], cut["windows"])
    at = np.repeat(cut["at"], cut["windows"]) + step
    content = SliceHashes(data)(starts[text] + at, starts[text] + at + length)
    return {"anchor": mix(content ^ np.uint64(length)), "content": content, "text": text, "at": at, "windows": np.ones(len(at), int), "loops": np.zeros(len(at), bool)}


def _crowded(length: int):
    """Anchors with many different pieces in this batch, and how many."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = flat_texts(batch["text"])
            found = [pieces(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], length) for a, b in chunks(starts)]
            anchor, content = (np.concatenate([np.zeros(0, np.uint64), *(x[c] for x in found)]) for c in ("anchor", "content"))
            order = np.argsort(anchor)
            anchor, content = anchor[order], content[order]
            begin = np.flatnonzero(first_of_runs(anchor))
            size = np.diff(np.append(begin, len(anchor)))
            many = [(anchor[a], len(np.unique(content[a : a + n]))) for a, n in zip(begin[size >= CROWDED_IN_BATCH], size[size >= CROWDED_IN_BATCH])]
            many = [(a, n) for a, n in many if n >= CROWDED_IN_BATCH]
            yield pa.RecordBatch.from_pydict({
                "anchor": np.array([a for a, _ in many], np.uint64).view(np.int64), "n": np.array([n for _, n in many], np.int64),
                "pieces": np.full(len(many), 0),
            })
            yield pa.RecordBatch.from_pydict({"anchor": pa.array([None], pa.int64()), "n": np.array([0]), "pieces": np.array([len(anchor)])})

    return run


def _packed_pieces(length: int, crowded: np.ndarray, buckets: int):
    """Pieces packed by anchor; later copies within a batch are packed apart, as they are known to go.

    The number of windows is negative for a piece that may repeat itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = flat_texts(batch["text"])
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            found = []
            for a, b in chunks(starts):
                part, begins = data[starts[a] : starts[b]], starts[a : b + 1] - starts[a]
                cut = pieces(part, begins, length)
                if len(crowded) and len(cut["anchor"]):
                    at = np.minimum(np.searchsorted(crowded, cut["anchor"]), len(crowded) - 1)
                    hit = crowded[at] == cut["anchor"]
                    if hit.any():
                        single = _windows(part, begins, {c: x[hit] for c, x in cut.items()}, length)
                        cut = {c: np.concatenate([x[~hit], single[c]]) for c, x in cut.items()}
                cut["doc"] = ids[a + cut.pop("text")]
                found.append(cut)
            if not found:
                continue
            anchor, content, doc, at, windows, loops = (np.concatenate([x[c] for x in found]) for c in ("anchor", "content", "doc", "at", "windows", "loops"))
            at, windows = at.astype(np.int32), np.where(loops, -windows, windows).astype(np.int32)
            order = np.lexsort((at, doc, mix(anchor ^ mix(content))))
            later = np.zeros(len(anchor), bool)
            same = (anchor[order][1:] == anchor[order][:-1]) & (content[order][1:] == content[order][:-1])
            same &= (doc[order][1:] != doc[order][:-1]) | (at[order][1:] != at[order][:-1])
            later[order[1:][same]] = True
            for known in (False, True):
                keep = later if known else ~later
                spread = mix(doc.view(np.uint64) if known else anchor)[keep]
                columns = {"anchor": anchor, "content": content, "doc": doc, "at": at, "windows": windows}
                out = packed(spread, {c: x[keep] for c, x in columns.items()}, buckets)
                yield out.append_column("known", pa.array([known] * len(out), pa.bool_()))

    return run


_PACKED = "bucket int, anchor binary, content binary, doc binary, at binary, windows binary, known boolean"
_SPANS = "doc_id long, at int, windows int, anchor long"


def _compare(table: pa.Table) -> pa.Table:
    """Windows that go because their piece has an earlier copy; and, with their anchor, pieces left to be compared."""

    def columns(part):
        kinds = {"anchor": np.uint64, "content": np.uint64, "doc": np.int64, "at": np.int32, "windows": np.int32}
        return [unpacked(part[c], kind) for c, kind in kinds.items()]

    _, _, doc, at, windows = columns(table.filter(table["known"]))
    gone = [(doc, at, windows)]
    anchor, content, doc, at, windows = columns(table.filter(pc.invert(table["known"])))
    order = np.argsort(anchor)
    first = first_of_runs(anchor[order])
    several = ~first
    several[:-1] |= ~first[1:]
    order = order[several | (windows[order] < 0)]
    order = order[np.lexsort((at[order], doc[order], content[order], anchor[order]))]
    anchor, content, doc, at, windows = anchor[order], content[order], doc[order], at[order], windows[order]
    new_anchor = first_of_runs(anchor)
    earliest = new_anchor | first_of_runs(content)
    group = np.cumsum(earliest) - 1
    start = np.flatnonzero(earliest)[group] if len(group) else group
    copy = (doc != doc[start]) | (at != at[start])  # a repeated row isn't a copy of itself
    gone.append((doc[copy], at[copy], windows[copy]))
    number = np.cumsum(new_anchor) - 1
    kinds = np.bincount(number[earliest], minlength=number[-1] + 1 if len(number) else 0)
    left = earliest & ((kinds[number] > 1) | (windows < 0)) if len(number) else earliest
    doc, at, windows = (np.concatenate([*(x[i] for x in gone), y[left]]) for i, y in enumerate((doc, at, windows)))
    mask = np.arange(len(doc)) < len(doc) - left.sum()
    anchor = np.concatenate([np.zeros(mask.sum(), np.int64), anchor[left].view(np.int64)])
    return pa.table({"doc_id": doc, "at": at, "windows": np.abs(windows), "anchor": pa.array(anchor, pa.int64(), mask=mask)})


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Places of a text in the order of what follows them, by doubling the length that is compared."""
    n = len(text)
    key = np.zeros(n + 8, np.uint64)
    key[:n] = text
    for step in (1, 2, 4):
        key[: n + 8 - step] = (key[: n + 8 - step] << np.uint64(8 * step)) | key[step:]
    order = np.argsort(key[:n])
    first = first_of_runs(key[order])
    rank = np.zeros(n + 1, np.int64)  # beyond the end: 0, before all others
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0)) + 1
    length = 8
    while True:
        tied = ~first
        tied[:-1] |= ~first[1:]
        slots = np.flatnonzero(tied)
        if not len(slots):
            return order
        places = order[slots]
        key = (rank[places] << 32) | rank[np.minimum(places + length, n)]
        by_key = np.argsort(key)
        order[slots], key = places[by_key], key[by_key]
        first[slots] = first_of_runs(key)
        rank[order[slots]] = np.maximum.accumulate(np.where(first[slots], slots, 0)) + 1
        length *= 2


class RunLengthIndex:
    """A Burrows-Wheeler transform kept as its runs, with a sample for the first row of each.

    A sample holds the row's place in the text, the place that the row above stands for, and
    how many bytes both have in common. For any other place both are one step on from those
    of the place before it, with one byte less in common, so the samples alone give every
    place its longest match.
    """

    def __init__(self, text: np.ndarray):
        order = _suffix_order(text)
        before = text[order - 1].astype(np.int16)
        before[order == 0] = -1
        head = first_of_runs(before)
        self.runs = int(head.sum())
        self._size = len(text)
        row = np.flatnonzero(head)
        place = order[row]
        above = order[np.maximum(row - 1, 0)]
        common = self._common(text, place, above)
        if len(row):
            common[0] = 0
        by_place = np.argsort(place)
        self._place, self._above, self._common_bytes = place[by_place], above[by_place], common[by_place]

    @staticmethod
    def _common(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal bytes from each a and b on."""
        ended = np.concatenate([text.astype(np.int16), [-1]])
        common = np.zeros(len(a), np.int64)
        going = np.flatnonzero(a != b)
        while len(going):
            x, y = a[going] + common[going], b[going] + common[going]
            same = (ended[x] == ended[y]) & (ended[x] >= 0)
            going = going[same]
            common[going] += 1
        return common

    def matches(self) -> tuple[np.ndarray, np.ndarray]:
        """For each place of the text, another that it matches longest among those before it in order, and the length."""
        place = np.arange(self._size)
        sample = np.searchsorted(self._place, place, "right") - 1
        on = place - self._place[sample]
        return self._above[sample] + on, self._common_bytes[sample] - on

    def repeated(self, length: int) -> np.ndarray:
        """True for each place from which ``length`` bytes also occur earlier in the text."""
        other, common = self.matches()
        place = np.arange(self._size)
        top = np.where(common >= length, other, place)
        while True:
            further = top[top]
            if np.array_equal(further, top):
                break
            top = further
        earliest = np.empty(self._size, np.int64)
        earliest[top[::-1]] = place[::-1]
        return earliest[top] != place


def _piece_texts(length: int, buckets: int):
    """The texts of pieces left to be compared, packed by anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = flat_texts(batch["text"])
            spans = batch["spans"]
            number = np.repeat(np.arange(len(batch)), np.diff(spans.offsets.to_numpy()))
            at, windows, anchor = (spans.flatten().field(c).to_numpy() for c in ("at", "windows", "anchor"))
            doc = batch["doc_id"].to_numpy()[number]
            begin, size = starts[number] + at, windows.astype(np.int64) + length - 1
            bucket = (mix(anchor.view(np.uint64)) >> np.uint64(33)).astype(np.int64) % buckets
            order = np.argsort(bucket, kind="stable")
            cuts = np.append(np.flatnonzero(first_of_runs(bucket[order])), len(order))
            for a, b in zip(cuts[:-1], cuts[1:]):
                own = order[a:b]
                ends = np.cumsum(size[own])
                take = np.arange(ends[-1]) + np.repeat(begin[own] - (ends - size[own]), size[own])
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([int(bucket[own[0]])], pa.int32()), "text": [data[take].tobytes()],
                    "doc": [doc[own].tobytes()], "at": [at[own].tobytes()], "windows": [windows[own].tobytes()],
                })

    return run


def _mark(length: int):
    """Windows of an index's pieces that occur earlier among them."""

    def run(table: pa.Table) -> pa.Table:
        doc, at, windows = (unpacked(table[c], kind) for c, kind in (("doc", np.int64), ("at", np.int32), ("windows", np.int32)))
        data = flat_texts(table["text"])[0]
        size = windows.astype(np.int64) + length - 1
        begin = np.cumsum(size) - size
        order = np.lexsort((at, doc))
        repeat = np.zeros(len(order), bool)
        repeat[1:] = (doc[order][1:] == doc[order][:-1]) & (at[order][1:] == at[order][:-1])
        order = order[~repeat]
        doc, at, windows, size, begin = doc[order], at[order], windows[order], size[order], begin[order]
        ends = np.cumsum(size + 1)
        text = np.full(ends[-1], _SEPARATOR, np.uint8)
        step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        place = np.repeat(ends - size - 1, size) + step
        text[place] = data[np.repeat(begin, size) + step]
        within = np.repeat(windows, size) > step
        place, number, step = place[within], np.repeat(np.arange(len(size)), size)[within], step[within]
        gone = RunLengthIndex(text).repeated(length)[place]
        first = gone.copy()
        first[1:] &= ~gone[:-1] | (number[1:] != number[:-1])
        last = gone.copy()
        last[:-1] &= ~gone[1:] | (number[1:] != number[:-1])
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        return pa.table({"doc_id": doc[number[first]], "at": (at[number[first]] + step[first]).astype(np.int32), "windows": (last - first + 1).astype(np.int32)})

    return run


def _removed(length: int):
    """Each text's removed spans, as [begin, end) in bytes, and what is left of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = flat_texts(batch["text"])
            spans = batch["spans"]
            offsets = spans.offsets.to_numpy()
            at, windows = (spans.flatten().field(c).to_numpy().astype(np.int64) for c in ("at", "windows"))
            offsets = offsets - offsets[0]
            out = {"doc_id": batch["doc_id"], "n_bytes": np.diff(starts), "spans": [], "kept": []}
            for i in range(len(batch)):
                text = data[starts[i] : starts[i + 1]]
                change = np.zeros(len(text) + 1, np.int32)
                a, n = at[offsets[i] : offsets[i + 1]], windows[offsets[i] : offsets[i + 1]]
                np.add.at(change, np.minimum(a, len(text)), 1)
                np.add.at(change, np.minimum(a + n + length - 1, len(text)), -1)
                gone = np.cumsum(change)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                out["spans"].append([{"begin": int(x), "end": int(y)} for x, y in zip(edges[::2], edges[1::2])])
                out["kept"].append(text[~gone].tobytes() if len(edges) else text.tobytes())
            out["spans"] = pa.array(out["spans"], pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))
            out["kept"] = pa.array(out["kept"], pa.binary())
            yield pa.RecordBatch.from_pydict(out)

    return run


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows with a ``key`` that grows with each new pair of ``doc_id`` and ``version``, also over partitions."""
    key, last = (TaskContext.get().partitionId() << 33) - 1, None
    for batch in batches:
        if not len(batch):
            continue
        doc, version = (batch[c].to_numpy() for c in ("doc_id", "version"))
        new = first_of_runs(doc) | first_of_runs(version)
        new[0] = last != (doc[0], version[0])
        keys = key + np.cumsum(new)
        key, last = int(keys[-1]), (doc[-1], version[-1])
        yield pa.RecordBatch.from_pydict({"key": keys, "doc_id": batch["doc_id"], "text": batch["text"]})


def _with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``key`` for each document, in the order of documents.

    The ``doc_id`` serves where it names one text. Otherwise all rows are sorted and numbered
    in a written table.
    """
    text = F.xxhash64("text")
    ids = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"), F.min(text).alias("low"), F.max(text).alias("high"))
    known = F.coalesce("doc_id", F.lit(NO_ID))
    if ids.where("low != high or (doc_id is null and rows > 1)").isEmpty():
        return docs.select(known.alias("key"), known.alias("doc_id"), "text")
    place = F.monotonically_increasing_id()
    rows = docs.select(known.alias("doc_id"), "text", F.when(F.isnull("doc_id"), place).otherwise(text).alias("version"))
    return written(rows.orderBy("doc_id", "version").mapInArrow(_numbered, "key long, doc_id long, text string"), "numbered-texts")


def remove_earlier_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id``, ``n_bytes``, the removed ``spans`` (begin and end in bytes) and the ``kept`` bytes of each document.

    Only ``doc_id`` and ``text`` are read, whatever other columns there are. A cut may fall
    within a character, so the kept bytes need not be valid UTF-8.
    """
    if length < ANCHOR_BYTES:
        raise ValueError(f"length must be at least {ANCHOR_BYTES} bytes")
    spark = docs.sparkSession
    every = _with_keys(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    docs = every.select(F.col("key").alias("doc_id"), "text")
    counted = written(docs.select("text").mapInArrow(_crowded(length), "anchor long, n long, pieces long"), "anchors")
    total = counted.agg(F.sum("pieces")).first()[0] or 0
    crowded = counted.where("anchor is not null").groupBy("anchor").agg(F.sum("n").alias("n"))
    crowded = crowded.where(F.col("n") >= max(2 * CROWDED_IN_BATCH, total // CROWDED_ANCHORS)).toArrow()
    crowded = np.sort(crowded["anchor"].to_numpy().view(np.uint64))
    found = written(
        docs.mapInArrow(_packed_pieces(length, crowded, total // BUCKET_PIECES + partitions(spark)), _PACKED)
        .groupBy("bucket").applyInArrow(_compare, _SPANS),
        "pieces",
    )
    left = found.where("anchor is not null")
    size = left.agg(F.sum(F.col("windows") + length)).first()[0] or 0
    per_text = left.groupBy("doc_id").agg(F.collect_list(F.struct("at", "windows", "anchor")).alias("spans"))
    marked = written(
        docs.join(per_text, "doc_id")
        .mapInArrow(_piece_texts(length, size // INDEX_BYTES + 1), "bucket int, text binary, doc binary, at binary, windows binary")
        .groupBy("bucket").applyInArrow(_mark(length), "doc_id long, at int, windows int"),
        "marked",
    )
    gone = found.where("anchor is null").select("doc_id", "at", "windows").unionByName(marked)
    gone = gone.groupBy("doc_id").agg(F.collect_list(F.struct("at", "windows")).alias("spans"))
    none = F.array().cast("array<struct<at:int,windows:int>>")
    return (
        every.join(gone.withColumnRenamed("doc_id", "key"), "key", "left").withColumn("spans", F.coalesce("spans", none))
        .mapInArrow(_removed(length), "doc_id long, n_bytes long, spans array<struct<begin:long,end:long>>, kept binary")
        .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
    )
