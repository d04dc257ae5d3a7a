"""From raw documents to token ids: screen, deduplicate, mix and encode a corpus.

Each stage takes (spark, docs, folder) and returns a DataFrame, which ``run``
stores as Parquet before the next stage reads it.  All stages but the last keep
the columns of ``documents``.  The last needs a folder of vocabulary files, which
``TOKENIZER_DIR`` names.

Null texts count as empty, null sources are one source, and an empty table passes through
all stages.  Empty texts are copies of each other, but not near copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.llm import byte_pairs, exact_copies, mixing, near_copies, toxicity
from tagtrends.llm.jobs import tokenizer_file
from tagtrends.llm.store import stored
from tagtrends.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, fitted to the folder's labels, does not reject."""
    model = toxicity.fit(docs, read_table(spark, folder, "labels"))
    return toxicity.score(docs, model).where("predicted = 0").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of identical texts."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that near copies link."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources repeated, or taken in part, to come near their target weights; every document stays whole."""
    return mixing.mix(docs, mixing.mix_plan(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every text, with its document and source."""
    coded = byte_pairs.encode(docs, tokenizer_file(byte_pairs.RANK_FILE), carry=("doc_id", "source"))
    return coded.select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
