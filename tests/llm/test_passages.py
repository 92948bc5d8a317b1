"""Repeated passages against a brute-force comparison of all windows."""

from __future__ import annotations

import hashlib
import re

import pytest

from sedge.llm import passages
from tests.llm.rows import ODD_TEXTS, table, words


def expected(rows):
    """(doc_id, n_words, n_removed, text left) of ``(doc_id, text)`` rows."""
    parts = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    first = {}
    for i, found in parts:
        for k in range(len(found) - 49):
            key = tuple(found[k:k + 50])
            if i is not None:
                first[key] = min(first.get(key, i), i)
    out = []
    for i, found in parts:
        gone = set()
        for k in range(len(found) - 49):
            if i is not None and first[tuple(found[k:k + 50])] < i:
                gone.update(range(k, k + 50))
        out.append((i, len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone)))
    return out


def found(docs):
    return [tuple(r) for r in passages.without_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "text").collect()]


@pytest.mark.parametrize("length", [49, 50, 51, 73])
def test_repeats_are_found_at_every_shift(spark, length):
    passage = words(1, length)
    texts = [" ".join(words(100, 17) + passage + words(101, 9))]
    texts += [" ".join(words(200 + k, k) + passage + words(300 + k, 5)) for k in range(0, 70)]
    docs = table(spark, texts)
    rows = found(docs)
    assert sorted(rows) == sorted(expected(list(enumerate(texts))))
    assert sum(r[2] > 0 for r in rows) == (70 if length >= 50 else 0)


def test_odd_and_repeated_rows(spark):
    long_, other = " ".join(words(5, 200)), " ".join(words(6, 130))
    texts = [*ODD_TEXTS, long_, other + " " + long_, long_, long_.replace(" ", "\n\t"), " ".join(["again"] * 120), " ".join(["again"] * 60), long_.upper()]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(9, other), (10, long_), (3, long_ + " end"), (None, long_), (None, None), rows[-1], rows[10], (-5, long_[:700])]
    docs = spark.createDataFrame([(i, t, 0, "k", [1]) for i, t in rows], "doc_id long, text string, place int, key string, places array<int>")
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(found(docs), key=key) == sorted(expected(rows), key=key)
    assert found(docs.limit(0)) == []


def test_documents_table_matches_brute_force(spark, small, odd):
    for folder in (small, odd):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        want = [(i, n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, n, gone, text in expected(rows)]
        got = [(r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in passages.document_passages(spark, folder).collect()]
        assert sorted(got) == sorted(want)
