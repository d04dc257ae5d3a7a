"""A lasting table of posts: one row per post, merged by id, without deleted posts.

The folder is partitioned by the upper bits of the post id.  Ids grow with time, so a
load of new lines rewrites the partitions of the last hours and the few that late or
repeated lines and delete notices belong to.  A deleted post leaves a row with nothing
but its id, so that it stays deleted when its line arrives later or again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.operators.posts import parse_events
from tagtrends.session import new_work_dir
from tagtrends.sources import fs, sinks
from tagtrends.sources.tables import FLAT_POST_COLUMNS

# Posts whose ids agree above this bit share a partition; for ids that count milliseconds in their upper 42 bits, 19 hours.
PART_BITS = 48

_SCHEMA = ("post_id bigint, created_at timestamp, received_at timestamp, user_id bigint, screen_name string, lang string, "
           "lon double, lat double, text string, full_text string, line_id bigint, deleted boolean, part bigint")
_REJECTS = "line_id bigint, received_at timestamp, line string, reject_reason string"


def load_feed(lines: DataFrame, table: str, quarantine: str) -> None:
    """Merge feed lines (``line_id, received_at, line``) into the table; rejected lines go to ``quarantine``.

    Of lines with the same post id the earliest counts, by ``received_at`` and then
    ``line_id``.  Delete notices apply to posts before and after them; having no text, they
    are also among the rejected lines.  Loading lines again changes neither folder.  Only
    one load may run at a time; one that broke off is completed by the next.
    """
    spark = lines.sparkSession
    sinks.finish_replacing(spark, table, "part", "post_id")
    parsed = new_work_dir(spark, "feed-events")
    parse_events(lines, keep=("line_id", "received_at", "line")).drop("resolved_text").write.parquet(parsed)
    events = spark.read.parquet(parsed)

    posts = events.where("reject_reason is null").select(*FLAT_POST_COLUMNS, "line_id", F.lit(False).alias("deleted"))
    deletes = events.where("deleted_id is not null").select(F.col("deleted_id").alias("post_id"), F.lit(True).alias("deleted"))
    new = posts.unionByName(deletes, allowMissingColumns=True).withColumn("part", F.shiftright("post_id", PART_BITS))
    known = _rows(spark, table).join(new.select("part").distinct(), "part", "left_semi")
    sinks.replace_parts(_merged(known.unionByName(new)), table, "part", "post_id")

    rejects = events.where("reject_reason is not null").select("line_id", "received_at", "line", "reject_reason")
    sinks.append_rows(rejects.join(read_rejects(spark, quarantine).select("line_id"), "line_id", "left_anti"), quarantine)


def read_posts(spark: SparkSession, table: str) -> DataFrame:
    """The posts of the table, with the columns of ``flat_posts``."""
    return _rows(spark, table).where("not deleted").select(*FLAT_POST_COLUMNS)


def read_rejects(spark: SparkSession, quarantine: str) -> DataFrame:
    """The rejected lines: ``line_id, received_at, line, reject_reason``."""
    return spark.read.schema(_REJECTS).parquet(quarantine) if fs.has_data(spark, quarantine) else spark.createDataFrame([], _REJECTS)


def _rows(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(table) if fs.has_data(spark, table) else spark.createDataFrame([], _SCHEMA)


def _merged(rows: DataFrame) -> DataFrame:
    """One row per post id; repeated lines are combined in each task before they are shuffled."""
    order = ["received_at", "line_id"]
    values = [*order, *(c for c in FLAT_POST_COLUMNS if c not in ("post_id", *order))]
    first = F.min(F.when(~F.col("deleted"), F.struct(*values)))
    posts = rows.groupBy("part", "post_id").agg(F.max("deleted").alias("deleted"), first.alias("first"))
    return posts.select("part", "post_id", "deleted", F.when(~F.col("deleted"), F.col("first")).alias("first")).select("part", "post_id", "deleted", "first.*")
