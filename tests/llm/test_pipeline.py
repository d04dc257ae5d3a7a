"""Every stage of the corpus pipeline, one after the other, on made-up documents."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import corpus_pipeline
from tagtrends.llm import byte_pairs

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


def article(n, last="end"):
    """Made-up words that differ for every n."""
    return " ".join([*(f"word{(n * 7919 + k * k) % 9973}" for k in range(60)), last])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Ordinary texts of two sources and of none, insults, exact and near copies, and texts without words."""
    texts = [(article(n), ("a", "b", None)[n % 3]) for n in range(300)]
    texts += [(f"you {'snorkwit' * (n % 2 + 1)} {n} go away", "a") for n in range(60)]
    texts += [(article(5), "a"), (article(5), "b"), (article(7, "tail"), "a"), (None, "a"), ("", None), ("", "b")]
    path = tmp_path_factory.mktemp("corpus")
    rows = [(n, text, "en", source, len(text or "")) for n, (text, source) in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(str(path / "documents.parquet"))
    labels = [(n, int(300 <= n < 360)) for n in range(360)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(path / "labels.parquet"))
    spark.createDataFrame([], DOCUMENTS).write.parquet(str(path / "none" / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(path / "none" / "labels.parquet"))
    return str(path)


@pytest.fixture(autouse=True)
def tokenizers():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")


def test_each_stage_works_on_what_the_one_before_kept(spark, folder):
    docs, seen = corpus_pipeline.read_table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        seen[name] = docs
        if name != "encoding":
            assert docs.columns == [c.split()[0] for c in DOCUMENTS.split(", ")]
    kept = {name: Counter(r.doc_id for r in seen[name].select("doc_id").collect()) for name in seen}
    clean = set(range(300)) | set(range(360, 366))
    assert set(kept["toxicity"]) == clean
    # The last of equal texts stays, and the first of near copies.
    assert set(kept["exact copies"]) == clean - {5, 360, 363, 364}
    assert set(kept["near copies"]) == clean - {5, 360, 363, 364, 362}
    assert set(kept["source mix"]) <= set(kept["near copies"]) and max(kept["source mix"].values()) == 2
    assert kept["encoding"] == kept["source mix"]
    texts = {r.doc_id: r.text or "" for r in seen["near copies"].collect()}
    decoded = byte_pairs.decode(seen["encoding"], os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)).collect()
    assert all(bytes(r.decoded).decode() == texts[r.doc_id] and r.n_tokens == len(r.ids) for r in decoded)


def test_an_empty_corpus_passes(spark, folder):
    assert corpus_pipeline.run(spark, f"{folder}/none").count() == 0
