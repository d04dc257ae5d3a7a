"""Corpus jobs over a folder of tables: one function of (spark, folder) per question.

The folder holds ``documents`` (doc_id, text, lang, source), ``pages``
(page_id, url, html) and ``labels`` (doc_id, toxic) as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.llm import byte_pairs, exact_copies, filter_audit, fingerprints, licences, line_copies, manifests, mixing, near_copies, page_texts, token_files, toxicity, url_rules
from tagtrends.sources.tables import read_table


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays of its group of identical texts."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return exact_copies.exact_groups(docs, carry=("text_sha256",)).select(
        "doc_id", F.col("keep").alias("keep_id"), "group_size", "kept", "text_sha256")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all sources by weight, and count how many words of every document are in the mixture."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    plan = mixing.mix_plan(docs)
    return mixing.taken_words(docs, plan, mixing.mix(docs, plan, row="row"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    return url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url")).drop("url")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, compared with that of an edited copy and of the next document."""
    compared = fingerprints.compare_with_edits(read_table(spark, folder, "documents"))
    return compared.select("doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("lanes")).alias("fingerprint"),
                           fingerprints.as_text(F.col("edited_lanes")).alias("edited_fingerprint"), "near_edited", "near_next")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states, and the licence sentences it holds."""
    return licences.find_licences(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text decoded from them."""
    return byte_pairs.round_trip(read_table(spark, folder, "documents"), tokenizer_file(byte_pairs.RANK_FILE, tokenizers))


def written_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' ids to compressed token files and report every document as read back."""
    path = token_files.write(read_table(spark, folder, "documents"), tokenizer_file(token_files.TOKENIZER_FILE, tokenizers))
    return token_files.checksums(token_files.read(spark, path))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, from a model fitted to two thirds of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, folder, "labels"))
    return toxicity.score(docs, model).select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles and the smallest document it is linked to by near copies."""
    return near_copies.near_groups(read_table(spark, folder, "documents")).select("doc_id", "n_shingles", F.col("component").alias("component_id"))


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines that repeat an earlier line of the corpus, at most one word apart."""
    return line_copies.repeated_lines(read_table(spark, folder, "documents")).drop("row")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a Merkle tree over all documents, and whether its proof shows a changed length.

    For one document in seven the check is made with ``n_chars`` raised by one, as if someone had changed it.
    """
    docs = read_table(spark, folder, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0

    def leaf(n_chars: Column) -> Column:
        return manifests.digest_of(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    leaves = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), F.when(changed, leaf(F.col("n_chars") + 1)).alias("changed"))
    proved = manifests.manifest(leaves, "lang", "doc_id")
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(manifests.siblings(F.col("proof")), 256).alias("proof_sha256"),
        manifests.fold(F.coalesce("changed", "leaf"), F.col("proof")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """For every language, what each quality filter removes in each order of the five, good and toxic documents included."""
    failed = filter_audit.failed_filters(read_table(spark, folder, "documents"), carry=("lang",))
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = failed.join(labels, "doc_id", "left").withColumn("part", F.coalesce("lang", F.lit("")))
    return filter_audit.audit(rows, "part", good_lost="good", toxic_lost="toxic")


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text, found with the wrapper of its host."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    host = F.lower(F.regexp_extract("url", "://([^/?#]*)", 1))
    texts = page_texts.page_texts(pages, host)
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
