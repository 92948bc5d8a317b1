"""Proofs of a dataset manifest against a plain Python tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from sedge.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The last digest over ``leaves`` and the list of (before, after) of each."""
    nodes = [(d, [i]) for i, d in enumerate(leaves)]
    paths = [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 8):
            run = nodes[start:start + 8]
            for k, (_, members) in enumerate(run):
                step = ("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:]))
                for m in members:
                    paths[m].append(step)
            above.append((h(*[d for d, _ in run]), [m for _, members in run for m in members]))
        nodes = above
    return nodes[0][0], paths


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def expected(rows):
    """doc_id, leaf -> (subroot, root, path) from rows of (doc_id, source, lang, n_chars, text)."""
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(((row[0] is not None, row[0] or 0), h(*map(field, row)), row[0]))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([d for _, d, _ in sorted(groups[lang])]) for lang in order}
    root, above = tree([trees[lang][0] for lang in order])
    out = []
    for lang, upper in zip(order, above):
        for (_, leaf, doc_id), path in zip(sorted(groups[lang]), trees[lang][1]):
            out.append((doc_id, leaf, trees[lang][0], root, tuple(path + upper)))
    return out


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 1, "": 9}, {"en": 65, "é": 1, "z": 2, "Z": 64}, {"en": 1100, "de": 513}])
def test_proofs_match_a_plain_tree(spark, sizes):
    rows, n = [], 0
    for lang, count in sizes.items():
        for _ in range(count):
            rows.append((n * 7 % 10007, None if n % 5 == 0 else "web", lang, n, None if n % 11 == 3 else f"Téxt {n}"))
            n += 1
    rows += [(None, None, "en", None, ""), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    leaves = docs.select(F.col("lang").alias("group"), F.col("doc_id").alias("key"), manifest.digest(*map(F.col, manifest.FIELDS)).alias("digest"),
                         F.struct("doc_id").alias("item"))
    proofs = manifest.with_proofs(leaves).withColumn("folded", manifest.folded(F.col("digest"), F.col("path"))).collect()
    got = [(r.doc_id, r.digest, r.subroot, r.root, tuple((s.before, s.after) for s in r.path)) for r in proofs]
    assert sorted(map(repr, got)) == sorted(map(repr, expected(rows)))
    assert all(r.folded == r.root for r in proofs)


def test_manifest_of_documents_finds_what_changed(spark, small, odd):
    import zlib

    for folder in (small, odd):
        docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        proofs = {r[0]: r for r in expected([tuple(d[f] for f in manifest.FIELDS) for d in docs.values()])}
        rows = manifest.verified_documents(spark, folder).collect()
        assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
        for row in rows:
            _, leaf, subroot, root, path = proofs[row.doc_id]
            assert (row.leaf, row.subroot, row.root) == (leaf, subroot, root)
            assert row.proof_sha256 == h(*[a + b for a, b in path])
            text = docs[row.doc_id].text or ""
            changed = zlib.crc32(str(row.doc_id).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in text)
            assert row.verified == (not changed) == (row.folded_root == root)


def test_manifest_of_an_empty_table(spark):
    leaves = spark.createDataFrame([], "group string, key long, digest string, item struct<doc_id: long>")
    assert manifest.with_proofs(leaves).collect() == []
