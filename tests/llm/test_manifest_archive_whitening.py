"""The manifest, archive and whitening operators against plain Python, on test
tables, odd rows and made-up input."""

from __future__ import annotations

import collections
import datetime as dt
import gzip
import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.llm import corpus_queries, merkle_manifest, web_archive, whitening


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*fields):
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def ways(nodes):
    """The root above the nodes, and the siblings (with their side) of each on the way there."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, at in enumerate(own):
            other = at ^ 1
            paths[k].append((at % 2, nodes[other] if other < len(nodes) else ""))
        nodes = [sha("".join(nodes[k:k + 2])) for k in range(0, len(nodes), 2)]
        own = [at // 2 for at in own]
    return nodes[0], paths


def expected_proofs(rows, received):
    by_lang = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0)):
        by_lang[r.lang].append(r)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: ways([leaf(r.doc_id, r.source, r.lang, r.n_chars, r.text) for r in by_lang[x]])
             for x in langs}
    root, tops = ways([trees[x][0] for x in langs])
    for x, top in zip(langs, tops):
        for r, path in zip(by_lang[x], trees[x][1]):
            folded = leaf(r.doc_id, r.source, r.lang, received(r), r.text)
            for left, sibling in path + top:
                folded = sha(sibling + folded if left else folded + sibling)
            yield (r.doc_id, leaf(r.doc_id, r.source, r.lang, r.n_chars, r.text), trees[x][0], root,
                   sha("".join(s for _, s in path + top)), folded, folded == root)


def tampered(r):
    if r.n_chars is None or r.doc_id is None or zlib.crc32(str(r.doc_id).encode()) % 7:
        return r.n_chars
    return r.n_chars + 1


def by_id(rows):
    return sorted(rows, key=str)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_manifest_of_a_table(spark, folder, request):
    path = request.getfixturevalue(folder)
    found = corpus_queries.merkle_manifest(spark, path).collect()
    rows = spark.read.parquet(f"{path}/documents.parquet").collect()
    assert by_id(map(tuple, found)) == by_id(expected_proofs(rows, tampered))
    assert {r.verified for r in found} == {True, False}


DOCUMENTS = "doc_id long, source string, lang string, n_chars long, text string, tree int, row string"


@pytest.mark.parametrize("block_levels", [1, 2, 3])
def test_manifest_over_several_layers_of_blocks(spark, block_levels):
    sizes = {"a": 1, "b": 2, None: 37, "": 8, "é": 9, "f": 64, "g": 65}
    langs = [x for x, n in sizes.items() for _ in range(n)]
    rows = [(k * 31 % 1009, None if k % 4 else "s", x, None if k % 9 == 0 else k, "é" * (k % 5) if k % 6 else None,
             k, "clash") for k, x in enumerate(langs)]
    docs = spark.createDataFrame(rows + [(None, None, None, None, None, 0, "")], DOCUMENTS)
    found = merkle_manifest.verify_documents(spark, docs, block_levels=block_levels).collect()
    assert by_id(map(tuple, found)) == by_id(expected_proofs(docs.collect(), lambda r: r.n_chars))
    assert all(r.verified for r in found)


def test_manifest_of_repeated_rows_and_of_none(spark):
    docs = spark.createDataFrame([(1, "s", "en", 3, "abc", 0, "")] * 20, DOCUMENTS)
    found = merkle_manifest.verify_documents(spark, docs, {"text": F.lit("abd")}, 2).collect()
    assert len(found) == 20 and not any(r.verified for r in found)
    assert merkle_manifest.verify_documents(spark, docs.limit(0)).count() == 0


def test_halved_layout_has_a_place_for_every_node():
    assert [int(merkle_manifest.address(3, d, np.array([k]))[0]) for d in range(4) for k in range(1 << d)] \
        == [0, 1, 2, 3, 6, 9, 12, 4, 5, 7, 8, 10, 11, 13, 14]
    for levels in range(9):
        places = [merkle_manifest.address(levels, d, np.arange(1 << d)) for d in range(levels + 1)]
        assert sorted(np.concatenate(places)) == list(range((2 << levels) - 1))


def test_eigenvectors_to_double_precision():
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.standard_normal((40, 40)))[0]
    spectra = [rng.random(40) ** 4 * 1e6, np.repeat([5.0, 5.0, 1.0, 0.0], 10), np.ones(40),
               np.arange(40) - 20.0, np.r_[1e9, np.full(39, 1e-3)], np.zeros(40)]
    for values in spectra:
        matrix = (turn * values) @ turn.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = whitening.principal_components(matrix)
        scale = max(np.abs(values).max(), 1e-300)
        assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13 * scale
        assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-13
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * scale


def check_whitening(found, rows):
    rows = [(i, v) for i, v in rows if v and all(c is not None and np.isfinite(c) for c in v)]
    x = np.floor(1024 * np.array([v for _, v in rows], float)).astype(int) + 100_000
    n = len(x)
    centred = x - x.sum(axis=0) / n
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    deviation = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(own, x.sum(axis=0)))
                 for (i, _), own in zip(rows, x)}
    place = {i: k for k, (i, _) in enumerate(rows)}
    assert {(r.vec_id, r.component) for r in found} == {(i, k) for i in place for k in range(1, 9)}
    whitened = np.zeros((n, 8))
    for r in found:
        assert (r.n, r.deviation) == (n, deviation[r.vec_id])
        assert r.explained == pytest.approx(values[-r.component] / np.trace(covariance), rel=1e-9)
        assert r.identity_error < 1e-9
        whitened[place[r.vec_id], r.component - 1] = r.whitened
    want = centred @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert np.abs(np.abs(whitened) - np.abs(want)).max() < 1e-8


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whitened_embeddings(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{path}/embeddings.parquet").collect()]
    check_whitening(corpus_queries.embedding_whitening(spark, path).collect(), rows)


VECTORS = "vec_id long, embedding array<float>, n int, whitened string"


def test_unusable_vectors_are_dropped(spark):
    rng = np.random.default_rng(4)
    good = [(k, rng.standard_normal(9).tolist(), k, "clash") for k in range(50)]
    bad = [None, [], [1.0], [None] + [0.0] * 8, [float("nan")] * 9, [float("inf")] + [0.0] * 8, [1e30] * 9]
    docs = spark.createDataFrame(good + [(100 + k, v, 0, "") for k, v in enumerate(bad)], VECTORS)
    found = whitening.whiten(spark, docs).collect()
    assert sorted(r.vec_id for r in found) == list(range(50))
    assert {len(r.whitened) for r in found} == {8} and {r.n for r in found} == {50}


def test_equal_vectors_have_no_component(spark):
    docs = spark.createDataFrame([(None, [1.0, 2.0], 0, "")] * 5, VECTORS)
    assert [(r.n, r.deviation, r.whitened) for r in whitening.whiten(spark, docs).collect()] == [(5, 0, [])] * 5
    assert whitening.whiten(spark, docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_archived_pages(spark, folder, request):
    path = request.getfixturevalue(folder)
    pages = spark.read.parquet(f"{path}/pages.parquet").collect()
    check_records(corpus_queries.web_archive(spark, path).collect(), pages)


def check_records(found, pages):
    originals = {}
    for p in pages:
        html = (p.html or "").encode()
        if len(html) >= 100:
            originals[html] = min(p.page_id, originals.get(html, p.page_id))
    want = []
    for p in pages:
        html = (p.html or "").encode()
        first = originals.get(html, p.page_id)
        want.append((p.page_id, len(html), hashlib.sha256(html).hexdigest(),
                     *(("response", None) if first == p.page_id else ("revisit", first)), p.url))
    assert sorted(tuple(r)[:6] for r in found) == sorted(want)
    assert all(r.intact == (None if r.record_type == "revisit" else True) for r in found)


def test_archives_restore_every_payload(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "ARCHIVE_BYTES", 20_000)
    monkeypatch.setattr(web_archive, "COMMON_DIGESTS", 5)
    texts = [None, "", "short", "é\r\n\r\nWARC/1.1\r\n" * 20, "common " * 30, "x" * 50_000, "y" * 99, "z" * 100]
    texts += [f"pair {k} " * 20 for k in range(30)] * 2 + ["common " * 30] * 200 + ["short"] * 50
    rows = [(900 - k, None if k % 7 == 0 else f"https://example.com/{k}", t, "clash", k)
            for k, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string, bytes int")
    folder = str(tmp_path / "archives")
    web_archive.write_archives(spark, pages, folder, dt.datetime(2026, 3, 1))
    records = web_archive.read_archives(spark, folder)
    check_records(records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                 "url", "intact").collect(), pages.collect())
    restored = {r.page_id: r.payload for r in web_archive.restore_payloads(records).collect()}
    assert restored == {r[0]: (r[2] or "").encode() for r in rows}
    assert len(list((tmp_path / "archives").glob("*.gz"))) > 2


def test_archives_without_ids_or_pages(spark, tmp_path):
    schema = "page_id long, url string, html string"
    pages = spark.createDataFrame([(None, "a\r\nb", "w" * 200), (5, "", "w" * 200), (None, None, None)], schema)
    web_archive.write_archives(spark, pages, str(tmp_path / "some"))
    found = {(r.page_id, r.url, r.record_type, r.refers_to)
             for r in web_archive.read_archives(spark, str(tmp_path / "some")).collect()}
    assert found == {(None, "a%0D%0Ab", "revisit", 5), (5, "", "response", None), (None, None, "response", None)}
    web_archive.write_archives(spark, pages.limit(0), str(tmp_path / "none"))
    assert web_archive.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_reader_takes_files_with_a_gzip_member_per_record():
    def record(text):
        return f"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: {len(text)}\r\n\r\n{text}\r\n\r\n".encode()

    for content in (record("ab") + record(""), gzip.compress(record("ab")) + gzip.compress(record(""))):
        assert [block for _, block in web_archive.records(content)] == [b"ab", b""]
