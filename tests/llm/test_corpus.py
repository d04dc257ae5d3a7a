"""Corpus operators on small made-up rows: nulls, empty and long texts, ties, repeated rows, empty tables."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import subprocess
import sys
import tempfile
import textwrap
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtrends.llm import (byte_pairs, encoding, exact_copies, fingerprints, licences, line_copies, mixing, near_copies,
                           store, token_files, toxicity, url_rules)

SCHEMA = "doc_id long, text string, source string, row long, kept string"
# Made up: words w0, w1, ... joined into texts of all sizes.
LONG = " ".join(f"w{i}" for i in range(30000))
BASE = " ".join(f"a{i}" for i in range(60))
TEXTS = [None, "", " \n ", "one", "one", "One two three four", LONG, LONG, BASE, BASE + " tail", "x " + BASE, BASE.replace("a30", "b"),
         "two\nlines", "two\nlines", "é" * 9000 + "!", "Released under the MIT License.\nbye"]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    rows = [(i if i != 4 else None, t, [None, "a", "b"][i % 3], i, "x") for i, t in enumerate(TEXTS)] + [(3, "one", "a", 3, "x")]
    path = str(tmp_path_factory.mktemp("docs") / "docs.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none") / "docs.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    return spark.read.schema(SCHEMA).parquet(path)


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_rows_are_found_again_when_files_are_split_otherwise(spark, tmp_path):
    # Made up: two files of many small row groups, in a folder whose name needs escapes.
    path = str(tmp_path / "a b%20")
    spark.range(4000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text")).repartition(2).write.option("parquet.block.size", 4096).parquet(path)
    docs = spark.read.parquet(path)
    numbers = exact_copies.exact_groups(docs).select("row", "doc_id").where("doc_id % 3 = 0").collect()
    rows = spark.createDataFrame(numbers, "row long, doc_id long")
    before, tasks = spark.conf.get("spark.sql.files.maxPartitionBytes"), docs.rdd.getNumPartitions()
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        again = spark.read.parquet(path)
        assert again.rdd.getNumPartitions() > tasks
        kept = [r["doc_id"] for r in store.keep_rows(again, rows).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(kept) == list(range(0, 4000, 3))


def test_exact_copies(docs, empty):
    got = exact_copies.exact_groups(docs, carry=("text",)).collect()
    assert len(got) == docs.count()
    for r in got:
        own = [x for x in got if (x["text"] or "") == (r["text"] or "")]
        assert r["group_size"] == len(own) and sum(x["kept"] for x in own) == 1
        assert r["keep"] == max((x["doc_id"] for x in own if x["doc_id"] is not None), default=None)
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len({r["text"] or "" for r in got})
    assert exact_copies.exact_groups(empty).count() == 0


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_brute_force(docs, empty):
    rows = docs.collect()
    sets = [_shingles(r["text"]) for r in rows]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    least = {g: min((r["doc_id"] for r, h in zip(rows, group) if h == g and r["doc_id"] is not None), default=None) for g in group}
    want = sorted((str(r["doc_id"]), len(s), str(least[g])) for r, s, g in zip(rows, sets, group))
    got = sorted((str(r["doc_id"]), r["n_shingles"], str(r["component"])) for r in near_copies.near_groups(docs).collect())
    assert got == want
    assert near_copies.drop_near_copies(docs).columns == docs.columns
    assert near_copies.near_groups(empty).count() == 0


def test_large_near_group_is_linked_by_blocks(spark, tmp_path):
    # Made up: 120 variants of one text, each with its own changed words, and a chain away from them.
    words = [f"v{i}" for i in range(200)]
    texts = [" ".join(f"c{k}" if i == 3 * k % 200 else w for i, w in enumerate(words)) for k in range(120)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "d"))
    got = near_copies.near_groups(spark.read.parquet(str(tmp_path / "d"))).select("component").distinct().collect()
    assert [r[0] for r in got] == [0]


@pytest.mark.parametrize("block_words", [1 << 16, 20])
def test_mix_meets_targets(spark, docs, empty, monkeypatch, block_words):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", block_words)
    plan = mixing.mix_plan(docs)
    mixed = mixing.mix(docs, plan)
    texts = [(str(r["doc_id"]), r["source"], r["text"]) for r in docs.collect()]
    found = [(str(r["doc_id"]), r["source"], r["text"]) for r in mixed.collect()]
    assert mixed.columns == docs.columns and set(found) <= set(texts)  # whole documents only
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes = {source: sum(size(t) for _, s, t in texts if s == source) for source in ("a", "b", None)}
    targets = mixing.shared_targets(sizes, mixing.cyclic_weights(list(sizes)))
    for source, target in targets.items():
        taken = sum(size(t) for _, s, t in found if s == source)
        longest = max(size(t) for _, s, t in texts if s == source)
        assert target - longest < taken <= round(target)
    report = mixing.taken_words(docs, plan, mixing.mix(docs, plan, row="n"), row="n")
    rows = report.collect()
    assert report.columns == ["doc_id", "size", "source_size", "target", "taken"] and len(rows) == len(texts)
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) and r["source_size"] in sizes.values() for r in rows)
    assert sum(r["taken"] for r in rows) == sum(size(t) for _, _, t in found)
    assert sorted(map(str, mixing.mix(docs, mixing.mix_plan(docs)).collect())) == sorted(map(str, mixed.collect()))
    nothing = mixing.mix_plan(empty)
    assert mixing.mix(empty, nothing).count() == mixing.taken_words(empty, nothing, mixing.mix(empty, nothing, row="n"), row="n").count() == 0


def test_the_partly_read_block_comes_near_its_target(spark, tmp_path):
    # Made up: one source of few documents, the first far too long for what is left to read.
    rows = [(i, "s", "w " * n) for i, n in enumerate([500, 300, 90, 40, 30, 20, 10, 5, 3, 2])]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(str(tmp_path / "d"))
    docs = spark.read.parquet(str(tmp_path / "d"))
    plan = mixing.mix_plan(docs, share=0.4)
    assert mixing.mix(docs, plan).agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == 400


def test_targets_share_the_excess():
    targets = mixing.shared_targets({"a": 10, "b": 100, None: 100}, mixing.cyclic_weights(["b", None, "a"]))
    assert targets["a"] == 20 and abs(sum(targets.values()) - 315) < 1e-9
    assert abs(targets[None] - 2 * targets["b"]) < 1e-6 or targets[None] == 200


def test_url_rules(spark):
    urls = {None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "http://A.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
            "http://example.net/de/": ("example.net", "/de/", "net/", "block"), "http://net": ("net", "", None, "allow"), "http://x.org/fr/#a": ("x.org", "/fr/", "org/fr/", "allow"),
            "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"), "http://m.example.com/de/1": ("m.example.com", "/de/1", "example.com/de/", "block")}
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages).collect()}
    assert got == urls


def test_licences(spark, docs, empty):
    grant = licences.SENTENCES["bsd-grant"] + "\n\n" + licences.SENTENCES["bsd-source"] + "\n\n" + licences.SENTENCES["bsd-binary"]
    wrapped = "\n".join(licences.SENTENCES["mit-grant"].split(" ")) + "\n\n" + licences.SENTENCES["mit-condition"] + " " + licences.SENTENCES["mit-warranty"]
    rows = [(1, grant, ["BSD-2-Clause"]), (2, grant + "\n\n" + licences.SENTENCES["bsd-names"], ["BSD-3-Clause"]), (3, wrapped, ["MIT"]), (4, None, []), (5, "license", [])]
    got = licences.find_licences(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"))
    assert {r["doc_id"]: r["licences"] for r in got.collect()} == {r[0]: r[2] for r in rows}
    assert licences.find_licences(docs).where("licences = array('MIT')").count() == 1
    assert licences.find_licences(empty).count() == 0


def test_tags_short_notices_and_clashing_columns(spark):
    known = licences.SENTENCES
    want = {"// SPDX-License-Identifier: MIT": ["MIT"], f"x\n{known['unlicense-domain']}\n\nAnyone is free": ["Unlicense"],
            f"{known['lgpl-share']}\n\n{known['lgpl-hope']}": ["LGPL-2.1-or-later"], f"{known['agpl-share']}\n{known['gpl-hope']}": ["AGPL-3.0-or-later"],
            f"{known['zlib-warranty']} In no event.\n\n{known['zlib-grant']}\n\n1. The": ["Zlib"], "SPDX-License-Identifier: unknown": []}
    frame = spark.createDataFrame([(text, 1, "own", ["old"]) for text in want], "text string, _ids int, _runs string, licences array<string>")
    got = licences.find_licences(frame)
    assert got.columns == ["text", "_ids", "_runs", "licences", "licence_sentences"]
    assert {r["text"]: r["licences"] for r in got.collect()} == want and got.where("_ids = 1 and _runs = 'own'").count() == len(want)


def test_every_known_sentence_is_found(spark):
    frame = spark.createDataFrame([(name, f"Some text.\n{sentence}\nMore text.") for name, sentence in licences.SENTENCES.items()], "name string, text string")
    got = {r["name"]: r["licence_sentences"] for r in licences.find_licences(frame).collect()}
    assert [name for name in licences.SENTENCES if got[name] != [name]] == []


def test_licences_in_comments(spark):
    known = licences.SENTENCES
    wrap = lambda name, first="": textwrap.wrap(first + known[name], 60)
    # Made up: file headers as they are usually wrapped, commented in several ways.
    mit = ["Copyright (c) 2020 Some One", "", *wrap("mit-grant"), "", *wrap("mit-condition"), "", *wrap("mit-warranty")]
    bsd = ["Copyright (c) 2020, Some One", "All rights reserved.", "", *wrap("bsd-grant"), *wrap("bsd-source", "1. "), *wrap("bsd-binary", "2. ")]
    apache = [*wrap("apache-use"), "You may obtain a copy of the License at", "", "    http://www.apache.org/licenses/LICENSE-2.0", "", *wrap("apache-basis"), *wrap("apache-see")]
    gpl = [*wrap("gpl-share"), "", *wrap("gpl-hope")]
    mpl = wrap("mpl-terms")
    want = {"MIT": mit, "BSD-2-Clause,All-Rights-Reserved": bsd, "Apache-2.0": apache, "GPL-3.0-or-later": gpl, "MPL-2.0": mpl}
    rows = [(names, "\n".join(["/*", *[(mark + line).rstrip() for line in lines], "*/", "code"])) for names, lines in want.items() for mark in ("", " * ", "# ", "// ")]
    got = licences.find_licences(spark.createDataFrame(rows, "names string, text string")).collect()
    assert [(r["names"], r["licences"], r["text"][:12]) for r in got if ",".join(r["licences"]) != r["names"]] == []


def test_fingerprints(spark, docs, empty):
    frame = spark.createDataFrame([(1, "a b.\nc d\ne"), (2, "e\na b.\nc d"), (3, "a b."), (4, "c d\ne"), (5, "c d\ne\na b.")], "id long, text string")
    marks = {r["id"]: r["lanes"] for r in frame.select("id", fingerprints.fingerprint(F.col("text")).alias("lanes")).collect()}
    assert marks[1] == marks[2] == marks[5] != marks[3]
    both = spark.createDataFrame([(marks[3], marks[4], marks[1])], "a array<long>, b array<long>, c array<long>").select(
        fingerprints.combine(F.col("a"), F.col("b")).alias("sum"), fingerprints.combine(F.col("c"), F.col("b"), -1).alias("rest")).first()
    assert both["sum"] == marks[1] and both["rest"] == marks[3]
    got = fingerprints.compare_with_edits(docs).collect()
    assert len(got) == docs.count() and all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in got)
    assert fingerprints.compare_with_edits(empty).count() == 0


def test_often_repeated_clauses_keep_texts_alike(spark, tmp_path):
    # Made up: one passage many times over, each text followed by one without clauses in common.
    passage = ". ".join(f"clause {i} of the passage" for i in range(12)) + ". "
    texts = ["x", passage * 150, "x", passage * 300, "x", "again and again. " * 100_000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "d"))
    got = {r["doc_id"]: r for r in fingerprints.compare_with_edits(spark.read.parquet(str(tmp_path / "d"))).collect()}
    # Two thirds of the clauses stay: (2/3) / (1 + 4/9 - 2/3) = 6/7.
    assert all(abs(got[i]["near_edited"] - 6 / 7) < 0.02 and got[i]["near_next"] < 0.02 for i in (1, 3, 5))


def test_byte_pairs_round_trip(docs, empty, tokenizers):
    import tiktoken

    path = os.path.join(tokenizers, byte_pairs.RANK_FILE)
    known = tiktoken.Encoding("ranks", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    assert byte_pairs.encode(docs, path, carry=("doc_id",)).columns == ["doc_id", "ids", "starts"]
    coded = byte_pairs.decode(byte_pairs.encode(docs, path), path)
    for r in coded.collect():
        assert r["ids"] == known.encode_ordinary(r["text"] or "") and bytes(r["decoded"]) == (r["text"] or "").encode()
        assert len(r["starts"]) == len(r["ids"]) and (not r["ids"] or r["starts"][0] == 0)
    digests = {(r["ids_sha256"], r["decoded_sha256"], r["n_tokens"]) for r in byte_pairs.round_trip(docs, path).collect()}
    texts = [(r["text"] or "", known.encode_ordinary(r["text"] or "")) for r in docs.collect()]
    assert digests == {(hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest(), len(ids)) for text, ids in texts}
    assert byte_pairs.round_trip(empty, path).count() == 0
    cut = docs.sparkSession.createDataFrame([(None,), ([],), (known.encode_ordinary("\U0001f9ff")[:1],)], "ids array<int>")
    assert [bytes(r["decoded"]) for r in byte_pairs.decode(cut, path).collect()][:2] == [b"", b""]


@pytest.mark.parametrize("spaces", [True, False])
def test_words_are_encoded_as_whole_texts_are(tokenizers, spaces):
    from tokenizers import Tokenizer

    # Made up: letters, marks, digits, combining characters and all kinds of white space in random order.
    signs = [*"aabcdest EA\xc0\xff\xdf\xd7\xb5\xaa  \n\t.,;'!?12$#_\x00\x1c\x1f\x7f\x85\xa0\u0301\u200d\u0130\u0131\u0663\u2019\u3000\u4e2d", "'s", "'ll", " the", "ing"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 14))) for _ in range(5000)]
    if spaces:
        made = byte_pairs.tokenizer_json(byte_pairs.read_ranks(os.path.join(tokenizers, byte_pairs.RANK_FILE)))
    else:
        with open(os.path.join(tokenizers, token_files.TOKENIZER_FILE), encoding="utf-8") as file:
            made = file.read()
    encoder, whole = encoding.WordEncoder(made, spaces), Tokenizer.from_str(made)
    assert encoder.spelling
    coded = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
    assert coded == [ids.ids for ids in whole.encode_batch(texts, add_special_tokens=False)]


def test_letters_of_many_words_are_encoded_together(tokenizers, monkeypatch):
    from tokenizers import Tokenizer

    # Made up: random words with some marks, in texts of all lengths.
    draw = random.Random(7)
    words = ["".join(draw.choices("aeinrstE\xe9\xdf", k=draw.randint(1, 12))) + draw.choice(["", "", ".", "'s", "\u0301"]) for _ in range(3000)]
    texts = [None, "", " ", *(" ".join(draw.choices(words, k=draw.randint(0, 60))) for _ in range(400)), "\n"]
    path = os.path.join(tokenizers, token_files.TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        encoder = encoding.WordEncoder(file.read(), spaces=False)
    want = [ids.ids for ids in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for block, rows, pieces in ((encoding.BLOCK_BYTES, encoding.TEXTS_AT_ONCE, encoding.PIECES_AT_ONCE), (999, 3, 5)):
        monkeypatch.setattr(encoding, "BLOCK_BYTES", block)
        monkeypatch.setattr(encoding, "TEXTS_AT_ONCE", rows)
        monkeypatch.setattr(encoding, "PIECES_AT_ONCE", pieces)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == want
    # Only what follows letters, and words with combining characters, went through the tokenizer one by one.
    assert all(not w or not w.isalpha() for w in encoder.known) and len(encoder.known) < 1000


def test_token_files(spark, docs, empty, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, token_files.TOKENIZER_FILE)
    known, at = Tokenizer.from_file(path), 0
    got = token_files.checksums(token_files.read(spark, token_files.write(docs, path))).orderBy("start").collect()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in got:
        ids = np.array([*known.encode(texts[r["doc_id"]], add_special_tokens=False).ids, token_files.END], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert len(got) == docs.count()
    assert token_files.checksums(token_files.read(spark, token_files.write(empty, path))).count() == 0


def test_shards_are_not_moved_to_find_their_places(spark, tmp_path, tokenizers, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_IDS", 50)
    # Made up: keys and texts that are missing or repeated, and parts of many shards.
    rows = [(None if k % 50 == 0 else k // 2, None if k % 7 == 0 else "many words " * (k % 9)) for k in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "d"))
    path = token_files.write(spark.read.parquet(str(tmp_path / "d")), os.path.join(tokenizers, token_files.TOKENIZER_FILE))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for files that are too large to send
    try:
        shards = token_files.read(spark, path)
        assert "SortMergeJoin" not in shards._jdf.queryExecution().executedPlan().toString()
        got = token_files.checksums(shards).orderBy("start").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert shards.groupBy("part").count().agg({"count": "max"}).first()[0] > 1
    assert [r["start"] for r in got] == [sum(r["n_tokens"] for r in got[:i]) for i in range(len(got))]
    assert [r["doc_id"] for r in got] == sorted((k for k, _ in rows), key=lambda k: (k is not None, k))


def test_any_range_of_ids_can_be_read(spark, tmp_path, tokenizers):
    from tokenizers import Tokenizer

    # Made up: repetitive texts, so that most symbols stand for several ids.
    texts = [" ".join(f"word{k % 7} again" for k in range(n * 40)) for n in range(30)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "d"))
    path = os.path.join(tokenizers, token_files.TOKENIZER_FILE)
    shards = token_files.read(spark, token_files.write(spark.read.parquet(str(tmp_path / "d")), path))
    known = Tokenizer.from_file(path)
    want = [i for text in texts for i in [*known.encode(text, add_special_tokens=False).ids, token_files.END]]
    assert shards.count() > 1
    for start, stop in ((0, len(want)), (0, 1), (777, 778), (1234, 40_000), (len(want) - 3, len(want) + 9), (5, 5), (len(want), len(want) + 1)):
        rows = token_files.read_ids(shards, start, stop).orderBy("start").collect()
        assert [i for r in rows for i in r["ids"]] == want[start:stop] and (not rows or rows[0]["start"] == start)


def test_pair_compression_round_trip():
    ids = np.tile(np.array([5, 5, 5, 7, 8, 9], np.uint32), 500)
    ends = np.array([0, 1000, 1001, 3000])
    symbols, bounds, rules, lengths = token_files.compress(ids, ends, 10)
    table, begin = token_files.expansions(rules, lengths, 10)
    assert len(symbols) < len(ids) / 4
    parts = [token_files.expand(symbols[a:b].astype(np.int64), table, begin) for a, b in zip([0, *bounds[:-1]], bounds)]
    assert [len(p) for p in parts] == [0, 1000, 1, 1999] and (np.concatenate(parts) == ids).all()


def test_pair_compression_ends_when_no_pair_is_frequent():
    ids = np.tile(np.arange(256, dtype=np.uint32), 400)
    symbols, _, rules, lengths = token_files.compress(ids, np.array([len(ids)]), 256)
    _, often = np.unique(symbols[:-1].astype(np.int64) << 32 | symbols[1:], return_counts=True)
    assert often.max() < token_files.LEAST_COUNT
    assert (token_files.expand(symbols.astype(np.int64), *token_files.expansions(rules, lengths, 256)) == ids).all()


def test_toxicity_learns_subwords(spark, docs, empty):
    # Made up: label 1 goes with a made-up insult, spelt in changing ways.
    rows = [(i, f"the day was {'snorkwit' if i % 4 == 0 else 'pleasant'}{'s' * (i % 3)} and long number{i % 7}", int(i % 4 == 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame.drop("toxic"), frame.select("doc_id", "toxic"))
    unseen = spark.createDataFrame([(1, "what a snorkwitz"), (2, "what a pleasant day"), (3, ""), (4, None)], "doc_id long, text string")
    assert [r["predicted"] for r in toxicity.score(unseen, model).orderBy("doc_id").collect()] == [1, 0, 0, 0]
    assert toxicity.score(docs, model).count() == docs.count() and toxicity.score(empty, model).count() == 0
    assert toxicity.fit(empty, frame)[-1] == -50


def test_repeated_lines(spark, tmp_path, empty):
    line = "one two three four five six seven eight nine ten eleven"
    texts = [line, line.upper(), line.replace("three", "3"), line.replace("three ", ""), line.replace("three", "3").replace("nine", "9"), "short line", "short line", None]
    spark.createDataFrame([(0, "\n".join(t or "" for t in texts)), (1, None)], "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "d"))
    docs = spark.read.parquet(str(tmp_path / "d"))
    found = line_copies.repeated_lines(docs)
    # The fifth line is two words from the first and one from the third.
    assert {r["doc_id"]: r["repeated"] for r in found.collect()} == {0: [1, 2, 3, 4, 6], 1: []}
    assert {r["doc_id"]: r["text"] for r in line_copies.drop_lines(docs, found).collect()} == {0: f"{line}\nshort line\n", 1: None}
    assert line_copies.repeated_lines(empty).count() == 0


def test_the_earliest_line_by_file_and_place_stays(spark, tmp_path):
    # Made up: the later file is larger, so it is scanned first.
    line = "one two three four five six seven eight nine ten eleven"
    for name, doc, text in (("a", 1, f"x\n{line}"), ("b", 2, "\n".join([line.replace("two", "2"), "x", *(f"only here {i}" for i in range(9999))]))):
        spark.createDataFrame([(doc, text)], "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "d" / f"part={name}"))
    found = line_copies.repeated_lines(spark.read.parquet(str(tmp_path / "d")))
    assert {r["doc_id"]: r["repeated"] for r in found.collect()} == {1: [], 2: [0, 1]}


def test_rows_are_kept_or_dropped_whatever_the_bitmap_holds(spark, tmp_path, monkeypatch):
    spark.range(200_000).repartition(7).write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    for most, every in ((16384, 50), (1, 3)):
        monkeypatch.setattr(store, "MOST_BITMAPS", most)
        rows = store.stored(table.select(store.row_in_table(table).alias("row"), "id").where(f"id % {every} = 0").select("row"), "rows")
        kept, dropped = store.keep_rows(table, rows), store.drop_rows(table, rows)
        assert (kept.count(), kept.where(f"id % {every} != 0").count()) == (rows.count(), 0)
        assert (dropped.count(), dropped.where(f"id % {every} = 0").count()) == (200_000 - rows.count(), 0)
    marked = store.maybe_among(spark.range(200_000).withColumnRenamed("id", "row"), spark.range(1000).withColumnRenamed("id", "row"))
    assert marked.where("maybe and row < 1000").count() == 1000 and marked.where("maybe").count() < 20_000 + 1000


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR") or not os.path.exists("/proc/self/statm"), reason="needs vocabulary files and Linux")
def test_a_worker_keeps_little_more_than_its_encoder():
    code = """
        import os, tokenizers
        from tagtrends.llm import byte_pairs, encoding
        resident = lambda: int(open("/proc/self/statm").read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6
        vocabulary = {"tokenizer": open(os.environ["MADE_TOKENIZER"]).read()}
        before = resident()
        encoding.shared_encoder(vocabulary, spaces=True)
        print(resident() - before)
    """
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    with tempfile.NamedTemporaryFile("w", suffix=".json", encoding="utf-8") as file:
        file.write(byte_pairs.tokenizer_json(ranks))
        file.flush()
        grown = subprocess.run([sys.executable, "-c", textwrap.dedent(code)], env=os.environ | {"MADE_TOKENIZER": file.name}, capture_output=True, text=True, check=True)
    assert float(grown.stdout) < 45  # MB


def test_a_worker_does_not_keep_the_vocabulary_as_text_beside_its_encoder():
    from tokenizers import Tokenizer, models

    state = {"tokenizer": Tokenizer(models.BPE({"a": 0, "b": 1, "ab": 2}, [("a", "b")])).to_str()}
    encoder = encoding.shared_encoder(state, spaces=False)
    assert "tokenizer" not in state and encoding.shared_encoder(state, spaces=False) is encoder
    assert encoder.encode(["ab b"]) == [bytes([2, 0, 0, 0, 1, 0, 0, 0])]


def test_a_mix_starts_no_second_kind_of_python_worker_for_its_sources(spark, tmp_path):
    spark.createDataFrame([(1, "x", "a b c"), (2, None, "d e")], "doc_id long, source string, text string").write.parquet(str(tmp_path / "docs"))
    sources = mixing.mix_plan(spark.read.parquet(str(tmp_path / "docs"))).sources
    assert "ExistingRDD" not in sources._jdf.queryExecution().toString()
    assert [(r.id, r.name, r.source_size, r.blocks) for r in sources.orderBy("id").collect()] == [(0, "x", 3, 1), (1, None, 2, 1)]
