"""Repeated byte strings, vector codes and the filter audit, against brute force on small made-up rows."""

import hashlib
import math
import random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paddock.llm import filter_audit, repeated_bytes, vector_codes
from paddock.llm.suffix_array import common_prefixes, suffix_array


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.binary(max_size=60), st.text("ab", max_size=80).map(str.encode),
                 st.tuples(st.text("abc", max_size=6), st.integers(0, 20)).map(lambda t: (t[0] * t[1]).encode())))
def test_suffixes_are_sorted_and_share_prefixes(data):
    text = np.frombuffer(data, np.uint8)
    order = suffix_array(text)
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    shared = common_prefixes(text, order)
    for a, b in zip(order[:-1], order[1:]):
        length = next((k for k in range(len(data)) if data[a + k:a + k + 1] != data[b + k:b + k + 1]
                       or max(a, b) + k >= len(data)), 0)
        assert shared[b] == length


def _without_repeats(rows):
    """Each row's bytes, removed bytes, runs and rest, found window by window."""
    texts = [(i, math.inf if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for _, rank, data in texts:
        for at in range(len(data) - 49):
            first[data[at:at + 50]] = min(first.get(data[at:at + 50], math.inf), rank)
    for i, rank, data in texts:
        gone = [False] * len(data)
        for at in range(len(data) - 49):
            if first[data[at:at + 50]] < rank:
                gone[at:at + 50] = [True] * 50
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        yield i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)


@pytest.mark.parametrize("block, busy", [(4 << 20, 4096), (3000, 3), (500, 0)])
def test_repeated_bytes_equal_brute_force(spark, monkeypatch, block, busy):
    rng = random.Random(block)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(60)]
    common = [" ".join(rng.choices(words, k=rng.randint(5, 60))) for _ in range(30)]
    rows = [(rng.randint(0, 200), "".join(rng.choice(common) if rng.random() < .5 else " ".join(rng.choices(words, k=20))
                                          for _ in range(rng.randint(0, 4)))) for _ in range(120)]
    rows += [(None, rows[0][1]), (None, common[0] * 2), (7, None), (8, ""), (500, "a" * 300), (501, "a" * 60),
             (502, "ab" * 90), (503, "ab" * 90), rows[1], rows[2], (504, "x" * 49), (505, "x" * 49)]
    for name, value in (("BLOCK_BYTES", block), ("BUSY", busy), ("STRINGS_SHARD", 4 * block), ("HASHES_SHARD", 3 * block),
                        ("PIECE", min(1 << 18, block // 2))):
        monkeypatch.setattr(repeated_bytes, name, value)
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, ends string")
    found = repeated_bytes.without_repeated_bytes(docs).collect()
    assert sorted((tuple(r[:4]) + (bytes(r.kept),) for r in found), key=repr) == sorted(_without_repeats(rows), key=repr)


def test_nothing_to_compare(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_bytes.without_repeated_bytes(empty).collect() == []
    found = repeated_bytes.without_repeated_bytes(spark.createDataFrame([(1, None)], "doc_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(1, 0, 0, 0, bytearray())]


def test_hilbert_curve_moves_one_step_at_a_time():
    for dims, side in ((2, 16), (3, 8), (4, 4)):
        cells = np.stack(np.meshgrid(*[np.arange(side)] * dims), -1).reshape(-1, dims)
        path = cells[np.argsort(vector_codes.hilbert_keys(cells))]
        assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def _codes(rows, size):
    """Codes and errors by comparing every part with every entry."""
    rows = sorted(((i, v, g) for i, v, g in rows if v and len(v) == size and all(
        x is not None and math.isfinite(x) for x in v)), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = -(-size // 4) * 4
    values = np.array([[math.floor(1024 * x) for x in v] + [0] * (width - size) for _, v, _ in rows])
    parts = np.split(values, 4, axis=1)
    books = [p[:256].copy() for p in parts]
    distances = lambda p, b: ((p[:, None] - b) ** 2).sum(2)
    for _ in range(4):
        for part, book in zip(parts, books):
            nearest = distances(part, book).argmin(1)
            for j in set(nearest.tolist()):
                book[j] = part[nearest == j].sum(0) // (nearest == j).sum()
    found = [distances(p, b) for p, b in zip(parts, books)]
    text = ",".join(str(v) for b in books for v in b.ravel().tolist())
    return [(r[0], r[2], bytes(int(d[n].argmin()) for d in found), int(sum(d[n].min() for d in found)), text)
            for n, r in enumerate(rows)]


@pytest.mark.parametrize("size, rows", [(8, 900), (6, 40), (64, 300)])
def test_vector_codes_equal_brute_force(spark, monkeypatch, size, rows):
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(12, size))
    vectors = [(i, (centres[i % 12] + rng.normal(size=size) * .05).tolist(), i % 3 or None) for i in range(rows)]
    vectors += [vectors[5], vectors[5], (None, vectors[7][1], 1), (rows, None, 1), (rows + 1, [], 1),
                (rows + 2, [math.nan] * size, 1), (rows + 3, [math.inf] * size, 1), (rows + 4, [None] * size, 1),
                (rows + 5, [1.0] * (size + 1), 1), (rows + 6, [-3000.0] * size, 2)]
    monkeypatch.setattr(vector_codes, "CHUNK_BYTES", 8 * size * 100)
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    found = [(r.id, r.label, bytes(r.code), r.error, r.codebooks) for r in vector_codes.vector_codes(table).collect()]
    assert sorted(found, key=repr) == sorted(_codes(vectors, size), key=repr)
    assert vector_codes.vector_codes(table.where("vec_id < 0")).collect() == []


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_filter_audit_equals_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    want = con.execute(filter_audit.DOCUMENT_FILTER_AUDIT_SQL).fetchall()
    assert sorted(map(tuple, filter_audit.document_filter_audit(spark, root).collect())) == sorted(want)


def test_filter_audit_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", ""), (None, "", "x"), (None, "only here #", "x"), (3, "only here #", "x"),
                                  (3, "only here #", "x")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(3, 1, 0), (3, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = {(r.part, r.step): r for r in filter_audit.audited_filters(docs, labels).where("filter_order = 'EDCBA'").collect()}
    assert found["", 1].removed == 1 and found["x", 1].removed == 2 and found["x", 2].removed == 2
    assert found["x", 2].good_lost == found["x", 2].toxic_lost == 2
    assert found["x", 5].kept == 0 and found["x", 5].redundant == 4
    assert filter_audit.audited_filters(docs.limit(0), labels).collect() == []


def test_digest_of_codebooks(spark, sf001):
    found = vector_codes.embedding_codes(spark, sf001)
    text = vector_codes.vector_codes(spark.read.parquet(f"{sf001}/embeddings.parquet")).first().codebooks
    assert found.first().codebooks_sha256 == hashlib.sha256(text.encode()).hexdigest()
