"""The corpus jobs over a folder of tables, column by column against plain versions."""

import hashlib
import re
import zlib

import pytest

from orderlake.llm import jobs
from tests.llm.test_operators import WORD, groups


@pytest.fixture(scope="module")
def tables(spark, docs, corpus, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(len(WORD.findall(text or "")) >= 60), 0) for i, text, *_ in corpus]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def digest(data):
    return hashlib.sha256(data).hexdigest()


def test_passages_removed_are_those_that_start_earlier(spark, tables, corpus):
    seen, wanted = set(), {}
    for doc_id, text, *_ in corpus:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        kept = bytes(x for x, cut in zip(data, gone) if not cut)
        wanted[doc_id] = (len(data), sum(gone), len(re.findall(rb"\x01+", bytes(gone))), digest(kept))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in jobs.earlier_passages_removed(spark, tables).collect()}
    assert got == wanted


def test_shards_hold_every_document_once(spark, tables, corpus):
    rows = jobs.documents_sharded(spark, tables).collect()
    texts = {i: (text or "").encode() for i, text, *_ in corpus}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(data) + 1, zlib.crc32(data)) for i, data in texts.items()}
    assert len(rows) == len(texts) and {r.law for r in rows} == {"bytes"} and {r.grown_shard for r in rows} == {None}
    for shard in range(jobs.SHARDS):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_rules_keep_no_document_that_fails_a_fixed_limit(spark, tables, corpus):
    rows = {r.doc_id: r for r in jobs.quality_rules(spark, tables).collect()}
    assert rows.keys() == {i for i, *_ in corpus}
    for doc_id, text, *_ in corpus:
        assert rows[doc_id].n_words == len(WORD.findall(text or ""))
        assert rows[doc_id].base_failed == (rows[doc_id].n_words < 50 or 100 * rows[doc_id].n_repeat_words > 50 * rows[doc_id].n_words)
        assert not (rows[doc_id].base_failed and rows[doc_id].kept)


def test_groups_are_those_of_all_pairs(spark, tables, corpus):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jobs.near_duplicate_groups(spark, tables).collect()}
    assert got == groups(corpus)


def test_a_fifth_of_the_labels_is_held_out(spark, tables, corpus):
    rows = jobs.quality_scores(spark, tables).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i, *_ in corpus}
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rows)
