"""Cross-entropy difference: how much more a document resembles a target corpus than the background.

Two bigram models are counted, one over the target and one over the background, with the
same vocabulary, order and smoothing. A document's score is its mean loss per word under
the target model less that under the background model; low scores mark text like the target.

Every word and pair of words of both corpora is counted, however rare, so the models grow
with the corpora and no machine holds one whole. Documents are put together in blocks, and
the distinct n-grams of each block are dealt by their hashes. Where an n-gram's counts meet
they are summed, and the sums go back to the blocks that hold it. An n-gram is sent once a
block, so a very common one is no more work than another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import partitions, written
from orderlake.llm.textarrays import buckets_of, chunks, first_of_runs, flat_texts, mix, word_hashes

#: Weight of the single words' frequencies, as so many further occurrences of each context.
SMOOTHING = 20.0
#: Bytes of text in a block of documents. A longer text is a block of its own. In a larger block
#: more words find their n-gram already there, so fewer are sent.
BLOCK_BYTES = 5_000_000
#: Bytes of text whose n-grams fill a bucket.
BUCKET_BYTES = 12_000_000

_STEP = np.uint64(0x8CB92BA72F3D8DD7)
#: Stands before the first word of a text. Words have odd hashes, all else has even ones.
_START = np.uint64(0x5851F42D4C957F2C)
_ODD = np.uint64(1)


class _Grams:
    """The distinct n-grams of some texts in order of their hashes, and where each word's own are among them."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        parts = [(a, *word_hashes(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], lower=True)) for a, b in chunks(starts)]
        word = np.concatenate([np.zeros(0, np.uint64), *(x for _, x, _ in parts)]) | _ODD
        self.text = np.concatenate([np.zeros(0, np.int64), *(text + a for a, _, text in parts)])
        first = first_of_runs(self.text)
        before = np.where(first, _START, np.roll(word, 1))
        pair = mix(before * _STEP + word) & ~_ODD
        every = np.concatenate([word, pair, np.full(first.sum(), _START)])
        self.keys, at, self.count = np.unique(every, return_inverse=True, return_counts=True)
        self.word, self.pair = at[: len(word)], at[len(word) : 2 * len(word)]
        self.before = np.where(first, at[-1], np.roll(self.word, 1)) if len(word) else self.word


def _stored(documents: pa.RecordBatch) -> bytes:
    """Documents as one compressed value: they are written once and sent once."""
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(documents)
    return out.getvalue().to_pybytes()


def _restored(documents: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(documents.as_buffer()).read_all()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as one row a block."""
    block = TaskContext.get().partitionId() << 33
    for batch in batches:
        _, starts = flat_texts(batch["text"])
        for a, b in chunks(starts, BLOCK_BYTES):
            yield pa.RecordBatch.from_pydict({"block": [block], "n_bytes": [int(starts[b] - starts[a])], "documents": [_stored(batch.slice(a, b - a))]})
            block += 1


_COUNTS = "bucket int, keys binary, n binary, block long, model int"


def _in_bytes(values: np.ndarray) -> bytes:
    """64-bit numbers byte by byte, all lowest bytes first, without the upper bytes that are 0 in all, compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T
    used = 1 + max(np.flatnonzero(planes.any(1)), default=0)
    data = planes[:used].tobytes()
    return bytes([used]) + len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _from_bytes(data: bytes) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data[9:], int.from_bytes(data[1:9], "little"), codec="zstd"), np.uint8).reshape(data[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, : data[0]] = planes.T
    return values.view(np.uint64).reshape(-1)


def _packed_counts(data: np.ndarray, starts: np.ndarray, buckets: int, block: int | None, model: int | None) -> pa.RecordBatch:
    """One row for each bucket that has n-grams: their hashes in order, as the steps between them, and their counts."""
    grams = _Grams(data, starts)
    bucket = buckets_of(grams.keys, buckets).astype(np.int32)
    first = np.flatnonzero(first_of_runs(bucket))
    parts = list(zip(first, np.append(first[1:], len(bucket)))) if len(bucket) else []
    return pa.RecordBatch.from_pydict({
        "bucket": pa.array([bucket[a] for a, _ in parts], pa.int32()),
        "keys": pa.array([_in_bytes(np.diff(grams.keys[a:b], prepend=np.uint64(0))) for a, b in parts], pa.binary()),
        "n": pa.array([_in_bytes(grams.count[a:b].astype(np.uint64)) for a, b in parts], pa.binary()),
        "block": pa.array([block] * len(parts), pa.int64()), "model": pa.array([model] * len(parts), pa.int32()),
    })


def _counts_of_texts(buckets: int, model: int):
    """N-grams of a corpus with their counts, for the background (0) or the target (1)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = flat_texts(batch["text"])
            for a, b in chunks(starts, BLOCK_BYTES):
                yield _packed_counts(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], buckets, None, model)

    return run


def _counts_of_blocks(buckets: int, model: int | None):
    """N-grams that blocks ask for; they count towards ``model`` unless it is None."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch["block"].to_pylist()):
                yield _packed_counts(*flat_texts(_restored(batch["documents"][i])["text"]), buckets, block, model)

    return run


def _sums(table: pa.Table) -> pa.Table:
    """For each block the counts of its n-grams in both corpora; and a row of totals."""
    parts = [np.cumsum(_from_bytes(x.as_buffer().to_pybytes()), dtype=np.uint64) for x in table["keys"]]
    ends = np.cumsum([len(x) for x in parts])
    own, at = np.unique(np.concatenate(parts), return_inverse=True)
    del parts
    at = at.astype(np.int32)
    count = np.zeros((len(own), 2), np.int64)
    for model, n, end, begin in zip(table["model"].to_pylist(), table["n"], ends, [0, *ends[:-1]]):
        if model is not None:
            count[at[begin:end], model] += _from_bytes(n.as_buffer().to_pybytes()).view(np.int64)  # n-grams of a row are distinct
    words = count[(own & _ODD) == 1]
    rows = [(None, None, [*words.sum(0).tolist(), len(words)])]
    for block, end, begin in zip(table["block"].to_pylist(), ends, [0, *ends[:-1]]):
        if block is not None:
            rows.append((block, _in_bytes(count[at[begin:end]]), None))
    block, counts, totals = zip(*rows)
    bucket = [table["bucket"][0].as_py()] * len(rows)
    return pa.table({"block": pa.array(block, pa.int64()), "bucket": pa.array(bucket, pa.int32()),
                     "counts": pa.array(counts, pa.binary()), "totals": pa.array(totals, pa.list_(pa.int64()))})


def _scores(totals: np.ndarray, distinct: int):
    """Differences of all documents of a block, from the counts of its n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                documents = _restored(batch["documents"][i])
                grams = _Grams(*flat_texts(documents["text"]))
                parts = sorted(batch["sums"][i].as_py() or [], key=lambda x: x["bucket"])
                count = np.concatenate([np.zeros((0, 2), np.int64), *(_from_bytes(x["counts"]).view(np.int64).reshape(-1, 2) for x in parts)])
                single = (count[grams.word] + 0.5) / (totals + 0.5 * distinct)
                chance = (count[grams.pair] + SMOOTHING * single) / (count[grams.before] + SMOOTHING)
                loss = np.log(chance[:, 0]) - np.log(chance[:, 1])
                words = np.bincount(grams.text, minlength=len(documents))
                score = np.bincount(grams.text, loss, len(documents)) / np.maximum(words, 1)
                yield pa.RecordBatch.from_pydict({"doc_id": documents["doc_id"].combine_chunks(), "n_words": words, "difference": pa.array(score, mask=words == 0)})

    return run


def cross_entropy_difference(docs: DataFrame, target: DataFrame, background: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and ``difference`` (nats a word) of every row of ``docs``.

    The background is ``docs`` itself unless given. A null text or one without words has no
    difference (null). An empty target makes all differences about those of a uniform model.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = written(docs.select("doc_id", "text").mapInArrow(_blocks, "block long, n_bytes long, documents binary"), "text-blocks")
    corpora = [(1, target.select("text"))] + ([] if background is None else [(0, background.select("text"))])
    size = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    size += sum(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0 for _, texts in corpora)
    buckets = size // BUCKET_BYTES + partitions(docs.sparkSession)
    counts = blocks.select("block", "documents").mapInArrow(_counts_of_blocks(buckets, 0 if background is None else None), _COUNTS)
    for model, texts in corpora:
        counts = counts.unionByName(texts.mapInArrow(_counts_of_texts(buckets, model), _COUNTS))
    sums = written(counts.groupBy("bucket").applyInArrow(_sums, "block long, bucket int, counts binary, totals array<long>"), "ngram-counts")
    totals = sums.where("block is null").agg(*(F.sum(F.col("totals")[i]) for i in range(3))).first()
    totals = [x or 0 for x in totals]
    own = sums.where("block is not null").groupBy("block").agg(F.collect_list(F.struct("bucket", "counts")).alias("sums"))
    scores = _scores(np.array(totals[:2], np.float64), totals[2])
    return blocks.join(own, "block", "left").select("documents", "sums").mapInArrow(scores, f"doc_id {kind}, n_words long, difference double")
