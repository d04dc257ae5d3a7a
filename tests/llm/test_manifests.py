"""Merkle manifests against a plain recursive tree on small made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tagtrends.llm import manifests

SCHEMA = "doc_id long, lang string, leaf string, root string, own array<int>"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for every leaf the siblings from the lowest level up."""
    level, proofs, places = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for proof, at in zip(proofs, places):
            proof.extend(level[at ^ 1:(at ^ 1) + 1])
        level = [digest(*level[i:i + 2]) for i in range(0, len(level), 2)]
        places = [at // 2 for at in places]
    return level[0], proofs


@pytest.mark.parametrize("bits", [1, 3, 10])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, bits):
    monkeypatch.setattr(manifests, "BLOCK_BITS", bits)
    sizes = {None: 1, "": 3, "de": 21, "en": 8, "é": 2, "z": 5}
    rows = [(i if i else None, lang, digest(f"{lang}{i}"), "own", [i]) for lang, n in sizes.items() for i in range(n)]
    rows += [(4, "z", digest("z4"), "own", [4])]  # a repeated row
    got = manifests.manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), "lang", "doc_id")
    assert got.columns == ["doc_id", "lang", "leaf", "own", "subroot", "root", "proof"]
    found = got.withColumn("folded", manifests.fold(F.col("leaf"), F.col("proof"))).withColumn("path", manifests.siblings(F.col("proof"))).collect()
    want, subroots = [], []
    for lang in sizes:  # null first, then by UTF-8 bytes: z before é
        own = sorted((r for r in rows if r[1] == lang), key=lambda r: r[0] or 0)
        subroot, proofs = plain_tree([r[2] for r in own])
        subroots.append((lang is not None, (lang or "").encode(), subroot, own, proofs))
    subroots.sort(key=lambda s: s[:2])
    root, tops = plain_tree([s[2] for s in subroots])
    for (_, _, subroot, own, proofs), top in zip(subroots, tops):
        want += [(r[0] or 0, r[1] or "-", r[2], subroot, root, "".join(proof + top)) for r, proof in zip(own, proofs)]
    assert sorted((r.doc_id or 0, r.lang or "-", r.leaf, r.subroot, r.root, r.path) for r in found) == sorted(want)
    assert {r.folded for r in found} == {root}
    changed = got.where(manifests.fold(F.sha2("leaf", 256), F.col("proof")) == F.col("root"))
    assert changed.count() == 0


def test_manifest_of_one_row_and_of_none(spark):
    one = manifests.manifest(spark.createDataFrame([(1, "en", "a" * 64, None, None)], SCHEMA), "lang", "doc_id").first()
    assert (one.subroot, one.root, "".join(one.proof)) == ("a" * 64, "a" * 64, "")
    assert manifests.manifest(spark.createDataFrame([], SCHEMA), "lang", "doc_id").count() == 0


def test_digests_tell_null_from_text_and_where_values_end(spark):
    rows = spark.createDataFrame([(None, "ab"), ("-", "ab"), ("", "ab"), ("a", "b"), ("é", None)], "x string, y string")
    found = [r[0] for r in rows.select(manifests.digest_of(F.col("x"), F.col("y"))).collect()]
    assert found == [digest(t) for t in ("-2:ab", "1:-2:ab", "0:2:ab", "1:a1:b", "2:é-")]
