"""The filter audit against counting one order after another on made-up rows."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tagtrends.llm import filter_audit

LONG = " ".join(f"w{i}" for i in range(220))
# Made up: texts that fail each filter alone, some together, and none.
TEXTS = [None, "", "short", "short", "SHORT $", "a " * 300, "A " * 300, LONG, LONG, LONG, LONG + " |", LONG.upper(), LONG + "\x85x", "é" * 40, "é" * 40 + "ê",
         LONG[:-1], LONG + "w", " \t\r\n\x0b\x0c", "shor", "w " * 200000, "w " * 200000]
SCHEMA = "doc_id long, text string, lang string, fails string, key int, good boolean"


def plain_fails(text, earlier):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
              bool(re.search(r"[#$%&*|]", text)), text in earlier)
    return sum(c << i for i, c in enumerate(checks))


@pytest.fixture(scope="module")
def rows():
    return [(i, t, [None, "en", "de"][i % 3], "x", i, i % 4 == 0) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def masks(rows):
    return [plain_fails(r[1], [s[1] or "" for s in rows[:i]]) for i, r in enumerate(rows)]


@pytest.mark.parametrize("partitions,trie_bytes", [(1, 1 << 24), (7, 10)])
def test_failed_filters(spark, monkeypatch, rows, masks, partitions, trie_bytes):
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", trie_bytes)
    monkeypatch.setattr(filter_audit, "PIECE_BYTES", 1000)
    docs = spark.createDataFrame(rows, SCHEMA).orderBy(F.desc("doc_id")).repartition(partitions)
    found = {r.doc_id: r.fails for r in filter_audit.failed_filters(docs, carry=("lang",)).collect()}
    assert found == dict(enumerate(masks))


def test_repeated_and_missing_keys(spark):
    docs = spark.createDataFrame([(3, "t"), (3, "t"), (4, "t"), (None, "u"), (1, "u")], "doc_id long, text string").repartition(3)
    repeated = filter_audit.failed_filters(docs).where(f"fails & {filter_audit.REPEATED} > 0")
    assert sorted(r.doc_id for r in repeated.collect()) == [1, 4]


def test_audit_equals_applying_every_order(spark, rows, masks):
    failed = spark.createDataFrame([(r[2] or "", m, r[5] or None) for r, m in zip(rows, masks)], "part string, fails int, good boolean")
    found = filter_audit.audit(failed, "part", good_lost="good").collect()
    removed_by, want = Counter(), {}
    for part in ("", "en", "de"):
        own = [(m, r[5]) for r, m in zip(rows, masks) if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                bit = 1 << "ABCDE".index(name)
                gone = [d for d in left if d[0] & bit]
                left = [d for d in left if not d[0] & bit]
                removed_by[part, name] += len(gone)
                want[part, "".join(order), step] = (len(left), len(gone), sum(bool(m & bit) for m, _ in own) - len(gone),
                                                    sum(m == bit for m, _ in own), sum(g for _, g in gone))
    assert len(found) == len(want) == 3 * 600
    for r in found:
        assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost) == want[r.part, r.filter_order, r.step]
        assert r.shapley == removed_by[r.part, r.filter_order[r.step - 1]]


def test_empty_table(spark):
    failed = filter_audit.failed_filters(spark.createDataFrame([], SCHEMA), carry=("lang",))
    assert filter_audit.audit(failed.withColumn("good", F.lit(True)), "lang", good_lost="good").count() == 0
