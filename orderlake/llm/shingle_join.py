"""Groups of near-duplicate documents by a similarity join on word shingles.

Two documents link when the Jaccard similarity of their sets of five-word shingles reaches
the threshold; a document's component is everything it reaches through links. No pair
that reaches the threshold is missed:

1. Equal sets collapse into one, known by a 64-bit hash of the set, so copies cost nothing.
2. All shingles have one order: rare ones first, those of a bounded table of frequent
   shingles last. Two sets that are similar enough share a shingle among the first fifth
   of each, so only those prefixes are shuffled, and common passages hardly occur in them.
3. Sets that share a prefix shingle are candidates, unless a short summary of each (for
   groups of shingles, whether it has an odd number of them) shows that they differ in too
   many. Where many sets share one, each is paired with a few leaders only, so that a group
   of near copies gives pairs in proportion to its size; sets that this leaves in different
   components are paired afterwards.
4. Blocks of candidates are searched by counting occurrences in inverted lists: of a
   query's lists the long ones are set aside, the short ones are merged, and what occurs
   often enough is looked up in the long ones by binary search.

Words are what lies between ASCII white space, with A-Z in lower case. A text with fewer
words than a shingle has one shingle, its whole sequence; a text without words (or null)
has none and links with nothing. Repeated ``doc_id`` values count as copies of one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import NO_ID, components, partitions, picked, written
from orderlake.llm.textarrays import chunks, first_of_runs, flat_texts, mix, packed, unpacked, word_hashes

_STEP = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Similarity:
    """Shingle width in words and least similarity in percent."""

    width: int = 5
    percent: int = 80

    def overlap(self, a, b):
        """Least common shingles of two sets of these sizes."""
        return -((-self.percent * (a + b)) // (100 + self.percent))

    def prefix(self, n):
        """So many first shingles of a set include one that it shares with any similar set."""
        return n - -((-self.percent * n) // 100) + 1


#: Most entries of the table of frequent shingles (16 bytes each).
FREQUENT_SHINGLES = 1 << 20
#: A shingle counts towards the table where so many texts of one batch share it.
SHARED_IN_BATCH = 4
#: Prefix entries (21 bytes) that one task matches at a time.
BUCKET_ENTRIES = 1_500_000
#: Sets of one shingle that are all paired with each other; more are paired with leaders first.
CROWD = 32
#: Leaders of a crowded shingle. A set that is similar to a good part of the others rarely misses all.
LEADERS = 3
#: Least number of groups of shingles in the summary of a set; larger sets have more.
SUMMARY_BITS = 512
#: Number of groups in the summaries that are compared while crowded shingles are joined.
SHORT_BITS = 512
#: Most entries of blocks that are sent to all tasks; beyond, the sets are shuffled to find their blocks.
SENT_MEMBERS = 1_000_000
#: Sets that one block of the search holds, about.
BLOCK_SETS = 2_000


def shingle_sets(data: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, in the order of texts and then hashes, with the text's number."""
    word, text = word_hashes(data, starts, lower=True)
    count = np.bincount(text, minlength=len(starts) - 1)
    first = np.cumsum(count) - count
    begin = np.flatnonzero(text[: len(text) - width + 1] == text[width - 1 :]) if len(text) >= width else np.zeros(0, int)
    value = np.zeros(len(begin), np.uint64)
    for i in range(width):
        value = value * _STEP + word[begin + i]
    short = np.flatnonzero((count > 0) & (count < width))
    whole = count[short].astype(np.uint64)
    for i in range(width - 1):
        more = count[short] > i
        whole[more] = whole[more] * _STEP + word[first[short[more]] + i]
    value, text = mix(np.concatenate([value, whole])), np.concatenate([text[begin], short])
    order = np.argsort(value)
    order = order[np.argsort(text[order].astype(np.uint16 if len(starts) < 65536 else np.int64), kind="stable")]
    value, text = value[order], text[order]
    keep = first_of_runs(value) | first_of_runs(text)
    return value[keep], text[keep]


def set_ids(value: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's set and a 64-bit hash of it (0 for an empty set)."""
    size = np.bincount(text, minlength=texts)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(value ^ _STEP))])
    ends = np.cumsum(size)
    return size, np.where(size > 0, mix(sums[ends] - sums[ends - size] + size.astype(np.uint64)), 0).view(np.int64)


def _summaries(value: np.ndarray, text: np.ndarray, texts: int, width: int) -> np.ndarray:
    """For each text a bit for each group of shingles: whether the set has an odd number of them."""
    group = text * width + (value % np.uint64(width)).astype(np.int64)
    odd = np.bincount(group, minlength=texts * width) & 1
    return np.packbits(odd.astype(bool).reshape(texts, width), axis=1)


def _fitting_summaries(value: np.ndarray, text: np.ndarray, size: np.ndarray) -> list[bytes]:
    """Summaries with two to four groups for each shingle, a power of two and at least SUMMARY_BITS."""
    out = [x.tobytes() for x in _summaries(value, text, len(size), SUMMARY_BITS)]
    ends = np.cumsum(size)
    for i in np.flatnonzero(2 * size > SUMMARY_BITS):
        own = value[ends[i] - size[i] : ends[i]]
        out[i] = _summaries(own, np.zeros(len(own), np.int64), 1, 1 << int(2 * size[i]).bit_length()).tobytes()
    return out


def _differing(one: np.ndarray, other: np.ndarray) -> int:
    """Number of bits in which two summaries differ, the longer one folded to the shorter one's groups."""
    while len(one) != len(other):
        one, other = sorted((one, other), key=len)
        other = other[: len(other) // 2] ^ other[len(other) // 2 :]
    return int(np.bitwise_count(one ^ other).sum(dtype=np.int64))


def _sizes(width: int):
    """For each text its set's size, id and summary, and once a batch the shingles that many texts share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = flat_texts(batch["text"])
            sizes, ids, bits, seen, held = [], [], [], [], 0
            shared = []

            def count_shared():
                token = np.sort(np.concatenate(seen)) if seen else np.zeros(0, np.uint64)
                at = np.flatnonzero(first_of_runs(token))
                often = np.diff(np.append(at, len(token)))
                found = often >= SHARED_IN_BATCH
                shared.append((token[at[found]], often[found]))

            for a, b in chunks(starts):
                value, text = shingle_sets(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], width)
                size, own = set_ids(value, text, b - a)
                sizes.append(size), ids.append(own), seen.append(value)
                bits.extend(_fitting_summaries(value, text, size))
                held += len(value)
                if held > 4_000_000:
                    count_shared()
                    seen, held = [], 0
            count_shared()
            if not len(batch):
                continue
            none = [None] * (len(batch) - 1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(np.concatenate(sizes), pa.int64()),
                "set_id": pa.array(np.concatenate(ids), pa.int64()),
                "bits": pa.array(bits, pa.binary()),
                "shared": pa.array([np.concatenate([x for x, _ in shared]).view(np.int64).tolist(), *none], pa.list_(pa.int64())),
                "often": pa.array([np.concatenate([x for _, x in shared]).tolist(), *none], pa.list_(pa.int64())),
            })

    return run


def _frequent(sets: DataFrame, total: int) -> np.ndarray:
    """The most frequent shingles, least frequent first.

    Each counts at least 1 / FREQUENT_SHINGLES of all occurrences, so there are never more
    than that many. The table only orders shingles: the result is the same without it.
    """
    least = max(2 * SHARED_IN_BATCH, total // FREQUENT_SHINGLES)
    found = (
        sets.where("shared is not null")
        .select(F.explode(F.arrays_zip("shared", "often")).alias("x"))
        .groupBy(F.col("x.shared").alias("token"))
        .agg(F.sum("x.often").alias("often"))
        .where(F.col("often") >= least)
        .toArrow()
    )
    token, often = (found[c].to_numpy() for c in ("token", "often"))
    return token[np.lexsort((token, often))].view(np.uint64)


class _Order:
    """The common order of shingles: by hash, then the frequent ones by how frequent they are."""

    def __init__(self, frequent: np.ndarray):
        self._rank = np.argsort(frequent)
        self._sorted = frequent[self._rank]
        self._maybe = np.zeros(1 << 22, bool)
        self._maybe[frequent >> np.uint64(42)] = True

    def ranks(self, token: np.ndarray) -> np.ndarray:
        """0 for a shingle that isn't frequent, else its place among the frequent ones from 1."""
        out = np.zeros(len(token), np.int64)
        at = np.flatnonzero(self._maybe[token >> np.uint64(42)])
        if len(at):
            place = np.minimum(np.searchsorted(self._sorted, token[at]), len(self._sorted) - 1)
            hit = self._sorted[place] == token[at]
            out[at[hit]] = self._rank[place[hit]] + 1
        return out


def _prefixes(frequent: np.ndarray, like: Similarity, buckets: int, common: bool):
    """Prefix shingles of each set: the frequent ones as rows, or the others packed by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = _Order(frequent)
        for batch in batches:
            data, starts = flat_texts(batch["text"])
            parts, seen = [], set()
            for a, b in chunks(starts):
                token, text = shingle_sets(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], like.width)
                size, ids = set_ids(token, text, b - a)
                rank = order.ranks(token)
                new = np.array([not (x in seen or seen.add(x)) for x in ids.tolist()], bool)
                last = np.lexsort((rank, text)) if rank.any() else slice(None)  # hashes are in order already
                token, rank = token[last], rank[last]
                place = np.arange(len(text)) - (np.cumsum(size) - size)[text]
                keep = (place < like.prefix(size)[text]) & new[text] & ((rank > 0) == common)
                n = size[text[keep]]
                parts.append((token[keep], ids[text[keep]], n.astype(np.int32), place[keep].astype(np.int32)))
            if not parts:
                continue
            token, ids, n, place = (np.concatenate(x) for x in zip(*parts))
            if common:
                yield pa.RecordBatch.from_pydict({"token": token.view(np.int64), "set_id": ids, "n": n, "place": place})
            else:
                yield packed(token, {"token": token, "set_id": ids, "n": n, "place": place}, buckets)

    return run


def _pairs_of_bucket(like: Similarity):
    """Pairs of sets that share a shingle and can still be similar, judged by where it stands in each.

    All entries of a shingle are in one bucket, so whether it is crowded doesn't depend on how
    documents lie in files. The entries of crowded shingles are returned too, without ``b``.
    """

    def run(table: pa.Table) -> pa.Table:
        token, ids = unpacked(table["token"], np.uint64), unpacked(table["set_id"], np.int64)
        n, place = unpacked(table["n"], np.int32).astype(np.int64), unpacked(table["place"], np.int32)
        order = np.lexsort((ids, token))
        order = order[first_of_runs(token[order]) | first_of_runs(ids[order])]  # copies of a set count once
        first = np.flatnonzero(first_of_runs(token[order]))
        size = np.diff(np.append(first, len(order)))
        shared, first, size = order[np.repeat(size > 1, size)], first[size > 1], size[size > 1]
        token, ids, n, place = token[shared], ids[shared], n[shared], place[shared]
        found = []

        def add(a: np.ndarray, b: np.ndarray) -> None:
            good = (np.minimum((n - place)[a], (n - place)[b]) >= like.overlap(n[a], n[b])) & (ids[a] != ids[b])
            a, b = ids[a[good]], ids[b[good]]
            found.append(np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1), axis=0))

        crowded = np.repeat(size > CROWD, size)
        at = np.flatnonzero(~crowded)
        for step in range(1, CROWD):
            at = at[at + step < len(token)]
            at = at[token[at] == token[at + step]]
            add(at, at + step)
        at = np.flatnonzero(crowded)
        for leader in range(LEADERS):
            # The sets with the least ids lead, so that nearly the same ones do for all shingles.
            begin = np.flatnonzero(first_of_runs(token[at]))
            add(at, at[np.repeat(begin + leader, np.diff(np.append(begin, len(at))))])
        pairs = np.unique(np.concatenate(found), axis=0)
        none = np.zeros(len(pairs), np.int64)
        return pa.table({
            "a": np.concatenate([pairs[:, 0], ids[at]]),
            "b": pa.array(np.concatenate([pairs[:, 1], ids[at]]), mask=np.arange(len(pairs) + len(at)) >= len(pairs)),
            "token": np.concatenate([none, token[at].view(np.int64)]), "n": np.concatenate([none, n[at]]).astype(np.int32),
            "place": np.concatenate([none, place[at]]).astype(np.int32),
        })

    return run


def _set_tokens(width: int):
    """The whole set of each text as packed hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = flat_texts(batch["text"])
            for a, b in chunks(starts):
                token, text = shingle_sets(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], width)
                size, ids = set_ids(token, text, b - a)
                offsets = pa.py_buffer(np.concatenate([[0], np.cumsum(size * 8)]).astype(np.int32).tobytes())
                tokens = pa.Array.from_buffers(pa.binary(), b - a, [None, offsets, pa.py_buffer(token.tobytes())])
                yield pa.RecordBatch.from_pydict({"set_id": pa.array(ids, pa.int64()), "tokens": tokens})

    return run


class InvertedLists:
    """Which of some sets hold each shingle, and a search for the sets that share enough of them."""

    def __init__(self, sets: list[np.ndarray]):
        self._sizes = np.array([len(x) for x in sets])
        owner = np.repeat(np.arange(len(sets)), self._sizes)
        token = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        order = np.lexsort((owner, token))
        token, self._owner = token[order], owner[order]
        self._begin = np.flatnonzero(first_of_runs(token))
        self._token = token[self._begin]
        self._end = np.append(self._begin[1:], len(token))

    def search(self, query: np.ndarray, like: Similarity) -> np.ndarray:
        """Numbers of the sets that are similar to ``query``."""
        if not len(query) or not len(self._token):
            return np.zeros(0, int)
        at = np.minimum(np.searchsorted(self._token, query), len(self._token) - 1)
        at = at[self._token[at] == query]
        length = self._end[at] - self._begin[at]
        at = at[np.argsort(length, kind="stable")]
        least = like.overlap(len(query), -(-like.percent * len(query) // 100))
        if len(at) < least:
            return np.zeros(0, int)
        # So many of the longest lists are set aside that merging the rest still leaves few candidates.
        aside = int(least / (0.05 * np.log2(length.max() + 1) + 1)) if length.max() > 8 else 0
        short, long = at[: len(at) - aside], at[len(at) - aside :]
        size = self._end[short] - self._begin[short]
        place = np.arange(size.sum()) + np.repeat(self._begin[short] - (np.cumsum(size) - size), size)
        shared = np.bincount(self._owner[place], minlength=len(self._sizes))
        needed = like.overlap(len(query), self._sizes)
        found = np.flatnonzero((shared >= needed - aside) & (shared > 0))
        for one in long:
            if not len(found):
                break
            members = self._owner[self._begin[one] : self._end[one]]
            hit = np.minimum(np.searchsorted(members, found), len(members) - 1)
            shared[found] += members[hit] == found
        return found[shared[found] >= needed[found]]


def _spanning(one: np.ndarray, other: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` sets the least one that it reaches over the given links."""
    least = np.arange(count)
    while True:
        new = least.copy()
        np.minimum.at(new, one, least[other])
        np.minimum.at(new, other, least[one])
        new = new[new]
        if (new == least).all():
            return least
        least = new


def _links_of_block(like: Similarity):
    """Links that join the similar sets of a block: one for each set, not one for each pair."""

    def run(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table["set_id"].to_numpy(), return_index=True)
        asks = set(table.filter(table["asks"])["set_id"].to_pylist())
        tokens = table["tokens"].combine_chunks()
        sets = [np.frombuffer(tokens[int(i)].as_buffer(), np.uint64) for i in first]
        lists, links = InvertedLists(sets), []
        for number, own in enumerate(ids):
            if int(own) in asks:
                found = lists.search(sets[number], like)
                links.append(np.stack([np.full(len(found), number), found]))
        one, other = np.concatenate(links, axis=1) if links else np.zeros((2, 0), np.int64)
        least = _spanning(one, other, len(ids))
        joined = np.flatnonzero(least != np.arange(len(ids)))
        return pa.table({"a": ids[least[joined]], "b": ids[joined]})

    return run


def _maybe_similar(like: Similarity):
    """Candidate pairs whose summaries differ in no more places than similar sets can."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["bits"], batch["bits_"])
            differing = [_differing(*(np.frombuffer(x.as_buffer(), np.uint8) for x in pair)) for pair in pairs]
            n, m = (batch[c].to_numpy() for c in ("n", "n_"))
            keep = np.array(differing, np.int64) <= n + m - 2 * like.overlap(n, m)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _links(docs: DataFrame, sets: DataFrame, pairs: DataFrame, like: Similarity) -> DataFrame:
    """Which of the candidate pairs (a, b) are similar.

    Pairs with a common neighbour go to one block, so that their sets are sent once; a set
    with very many candidates has them spread over several blocks.
    """
    spark = docs.sparkSession
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    first = F.min_by(F.struct("n_shingles", "bits"), "doc_id")
    holders = written(
        picked(sets, wanted, "wanted-sets").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), first.alias("x"))
        .select("set_id", "doc_id", F.col("x.n_shingles").alias("n"), "x.bits"),
        "candidate-sets",
    )
    one = holders.select(F.col("set_id").alias("a"), "n", "bits")
    other = holders.select(F.col("set_id").alias("b"), F.col("n").alias("n_"), F.col("bits").alias("bits_"))
    pairs = written(pairs.join(one, "a").join(other, "b").mapInArrow(_maybe_similar(like), "a long, b long"), "candidates")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    holders = holders.join(wanted, "set_id", "left_semi").select("doc_id")
    tokens = written(
        picked(docs, holders, "candidate-documents").select("text").mapInArrow(_set_tokens(like.width), "set_id long, tokens binary"),
        "shingle-sets",
    )
    nearest = pairs.groupBy(F.col("b").alias("a")).agg(F.min("a").alias("key"))
    keyed = pairs.join(nearest, "a", "left").withColumn("key", F.coalesce("key", "a"))
    spread = keyed.groupBy("key").agg(F.ceil(F.count_distinct("b") / F.lit(BLOCK_SETS)).alias("parts"))
    blocks = max(partitions(spark), pairs.count() // BLOCK_SETS)
    keyed = keyed.join(spread, "key").select(
        "a", "b", F.pmod(F.xxhash64("key", F.pmod(F.xxhash64("b"), "parts")), F.lit(blocks)).alias("block")
    )
    members = keyed.select(
        "block", F.explode(F.array(F.struct(F.col("a").alias("set_id"), F.lit(True).alias("asks")),
                                   F.struct(F.col("b").alias("set_id"), F.lit(False).alias("asks")))).alias("x")
    ).groupBy("block", "x.set_id").agg(F.max("x.asks").alias("asks"))
    members = written(members, "block-members")
    members = F.broadcast(members) if members.count() <= SENT_MEMBERS else members
    return tokens.join(members, "set_id").select("block", "set_id", "asks", "tokens").groupBy("block").applyInArrow(_links_of_block(like), "a long, b long")


#: Columns of a short summary, 64 bits each.
_SHORT = [f"s{i}" for i in range(SHORT_BITS // 64)]


def _with_leaders(common: DataFrame) -> DataFrame:
    """Each set of a frequent shingle paired with the shingle's leaders: the least id of every LEADERS-th part of the ids."""
    part = F.pmod(F.col("set_id"), F.lit(LEADERS))
    leaders = common.groupBy("token").agg(F.array_compact(F.array(*(F.min(F.when(part == i, F.col("set_id"))) for i in range(LEADERS)))).alias("leaders"))
    pairs = common.join(leaders, "token").select("set_id", F.explode("leaders").alias("leader")).where("set_id != leader")
    return pairs.select(F.least("set_id", "leader").alias("a"), F.greatest("set_id", "leader").alias("b")).distinct()


def _short_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summaries folded to SHORT_BITS groups."""
    for batch in batches:
        folded = [np.bitwise_xor.reduce(np.frombuffer(x.as_buffer(), np.int64).reshape(-1, len(_SHORT))) for x in batch["bits"]]
        columns = np.array(folded, np.int64).reshape(-1, len(_SHORT)).T.copy()
        yield pa.RecordBatch.from_pydict({"set_id": batch["set_id"]} | dict(zip(_SHORT, columns)))


def _left_apart(common: DataFrame, sets: DataFrame, found: DataFrame, like: Similarity) -> DataFrame:
    """Pairs within a crowded shingle that are in different components so far.

    Nearly all sets of such a shingle are one component by then; only the others are paired,
    with all sets of the shingle.
    """
    own = common.join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
    own = own.withColumn("component", F.coalesce("component", "set_id"))
    sizes = own.groupBy("token", "component").agg(F.count(F.lit(1)).alias("sets"))
    main = sizes.groupBy("token").agg(F.max_by("component", F.struct("sets", "component")).alias("main"), F.count(F.lit(1)).alias("components"))
    own = written(own.join(main.where("components > 1").drop("components"), "token"), "crowded-shingles")
    one_of_each = picked(sets, own.select("set_id").distinct(), "crowded-sets").groupBy("set_id").agg(F.any_value("bits").alias("bits"))
    short = one_of_each.mapInArrow(_short_summaries, "set_id long, " + ", ".join(f"{c} long" for c in _SHORT))
    own = written(own.join(short, "set_id"), "crowded-shingles")
    left = own.where("component != main").select("token", *(F.col(c).alias(f"{c}_") for c in ("set_id", "n", "place", "component", *_SHORT)))
    needed = F.ceil(F.lit(like.percent) * (F.col("n") + F.col("n_")) / F.lit(100 + like.percent))
    differing = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}_"))) for c in _SHORT), F.lit(0))
    return (
        left.join(own, "token")
        .where((F.col("component") != F.col("component_")) & ((F.col("component") == F.col("main")) | (F.col("set_id_") < F.col("set_id"))))
        .where(F.least(F.col("n") - F.col("place"), F.col("n_") - F.col("place_")) >= needed)
        .where(differing <= F.col("n") + F.col("n_") - 2 * needed)
        .select(F.least("set_id", "set_id_").alias("a"), F.greatest("set_id", "set_id_").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the least ``doc_id`` of its component) of each document.

    Only ``doc_id`` and ``text`` are read, whatever other columns there are. A null
    ``doc_id`` stays null. An empty table gives an empty result.
    """
    spark, docs = docs.sparkSession, docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    sets = written(
        docs.mapInArrow(_sizes(like.width), "doc_id long, n_shingles long, set_id long, bits binary, shared array<long>, often array<long>"),
        "shingle-set-ids",
    )
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    frequent = _frequent(sets, total)
    buckets = total * (100 - like.percent) // 100 // BUCKET_ENTRIES + partitions(spark)
    packed_schema = "bucket int, token binary, set_id binary, n binary, place binary"
    rare = docs.mapInArrow(_prefixes(frequent, like, buckets, False), packed_schema)
    rare = written(rare.groupBy("bucket").applyInArrow(_pairs_of_bucket(like), "a long, b long, token long, n int, place int"), "bucket-pairs")
    common = docs.mapInArrow(_prefixes(frequent, like, buckets, True), "token long, set_id long, n int, place int")
    common = written(common.distinct(), "frequent-shingles")
    pairs = written(rare.where("b is not null").select("a", "b").unionByName(_with_leaders(common)).distinct(), "candidates")
    links = written(_links(docs, sets, pairs, like), "links")
    found = components(links)
    crowded = common.unionByName(rare.where("b is null").select("token", F.col("a").alias("set_id"), "n", "place"))
    apart = written(_left_apart(crowded, sets, found, like).join(pairs, ["a", "b"], "left_anti"), "candidates")
    if not apart.isEmpty():
        found = components(links.unionByName(_links(docs, sets, apart, like)))
    own = sets.join(found.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")).alias("component"),
    )
    least = own.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return own.join(least, "component", "left").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_shingles",
        F.nullif(F.coalesce("component_id", "doc_id"), F.lit(NO_ID)).alias("component_id"),
    )
