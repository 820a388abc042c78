"""Whole-table jobs against the plainest computation of the same results."""

from __future__ import annotations

import os
import zlib

import duckdb
import numpy as np
import pytest

from flightlake.llm import jobs, secret_scan
from tests.llm import brute


def table(folder: str, name: str, columns: str) -> dict:
    return dict(duckdb.sql(f"select {columns} from '{folder}/{name}.parquet'").fetchall())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"


@pytest.fixture(scope="module")
def docs(folder) -> dict:
    return table(folder, "documents", "doc_id, text")


def by_id(rows) -> dict:
    found = {row[0]: tuple(row[1:]) for row in rows}
    assert len(found) == len(rows)
    return found


def test_contaminated_documents(spark, folder, docs):
    want = brute.contamination(docs, table(folder, "benchmark", "item_id, text"))
    assert by_id(jobs.contaminated_documents(spark, folder).collect()) == want
    assert any(row[-1] for row in want.values())


def test_repeated_passages(spark, folder, docs):
    want = brute.passages(docs)
    assert by_id(jobs.repeated_passages(spark, folder).collect()) == want
    assert any(row[1] for row in want.values())


def test_repeated_lines(spark, folder, docs):
    want = brute.lines(docs)
    assert by_id(jobs.repeated_lines(spark, folder).collect()) == want
    assert any(row[1] for row in want.values())


def test_near_duplicate_documents(spark, folder, docs):
    want = brute.near(docs)
    assert by_id(jobs.near_duplicate_documents(spark, folder).collect()) == want
    assert not all(row[-1] for row in want.values())


def test_packed_documents(spark, folder, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    ids = {doc: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for doc, text in docs.items()}
    rows = jobs.pack_documents(spark, folder).collect()
    pieces, sequences = {}, {}
    for row in rows:
        part = np.array(ids[row.doc_id][row.start : row.start + row.length], "<u4")
        assert (len(part), zlib.crc32(part.tobytes())) == (row.length, row.ids_crc32)
        assert row.doc_tokens == len(ids[row.doc_id])
        pieces.setdefault(row.doc_id, []).append((row.start, row.length))
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for spans, whole in [(pieces[doc], len(ids[doc])) for doc in docs] + [(s, None) for s in sequences.values()]:
        end = 0
        for start, length in sorted(spans):
            assert start == end
            end += length
        assert end == whole if whole else end <= 4096 and end & (end - 1) == 0


def test_document_languages(spark, folder, docs):
    truth = table(folder, "documents", "doc_id, lang")
    rows = jobs.document_languages(spark, folder).collect()
    found = by_id(rows)
    assert found.keys() == docs.keys()
    asked = [doc for doc, row in found.items() if row[0] and truth[doc] and len(docs[doc] or "") > 20]
    assert all(row[0] == (zlib.crc32(str(doc).encode()) % 4 == 2) for doc, row in found.items())
    assert np.mean([found[doc][1] == truth[doc] for doc in asked]) > 0.97
    for doc, (_, language, score, rejected) in found.items():
        if not any(map(str.isalpha, docs[doc] or "")):
            assert (language, rejected) == ("und", True)
        assert 0 <= score <= 1


def test_document_secrets(spark, folder, docs):
    found = by_id(jobs.document_secrets(spark, folder).collect())
    assert found.keys() == docs.keys()
    for doc, text in docs.items():
        plain = list(secret_scan.find_plain(text or ""))
        assert found[doc][:3] == tuple(sum(kind == k for kind, *_ in plain) for k in secret_scan.KINDS)


def test_extracted_pages(spark, folder):
    rows = jobs.extract_pages(spark, folder).collect()
    pages = table(folder, "pages", "page_id, html")
    assert len(rows) == len(pages)
    for row in rows:
        assert row.n_chars == len(row.text) and "<" not in row.text
        if "<article>" in (pages[row.page_id] or ""):
            assert row.text


def test_nearest_embeddings(spark, folder):
    held = {i: np.array(v, float) for i, v in table(folder, "embeddings", "vec_id, embedding").items() if v}
    usable = {i: v for i, v in held.items() if np.isfinite(v).all() and v.any()}
    ids = np.array(sorted(usable))
    matrix = np.stack([usable[i] for i in ids])
    found = {}
    for row in jobs.search_embeddings(spark, folder).collect():
        found.setdefault(row.query_id, []).append(row)
    assert found.keys() == {i for i in usable if i % 20 == 0}
    shares = []
    for query, rows in found.items():
        scores = (matrix * usable[query]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:20]
        assert [row.rank for row in sorted(rows, key=lambda r: r.rank)] == list(range(1, len(order) + 1))
        for row in rows:
            assert abs(row.score - usable[query] @ usable[row.vec_id]) < 1e-12
        shares.append(len({row.vec_id for row in rows} & set(ids[order])) / len(order))
    assert np.mean(shares) >= 0.9
