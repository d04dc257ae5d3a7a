"""Rows that a stream keeps up to date in a folder: the best few of every key.

The folder is cut into partitions by a hash of the key.  After a micro-batch only the
partitions of its keys are read, merged and replaced; a run that breaks off while it
replaces them is completed by the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.session import cut_lineage
from tagtrends.sources import fs, sinks

PARTS = 32


class KeptRows:
    """The best rows of every ``key`` under ``path``, with the columns of ``schema``.

    ``best`` picks them from any rows with these columns.  It must give the same rows when
    it is applied to parts of the data first, and when some of the data comes twice.
    """

    def __init__(self, path: str, key: str, schema: str, best: Callable[[DataFrame], DataFrame], parts: int = PARTS):
        self.path, self.key, self.schema, self.best, self.parts = path, key, schema, best, parts

    def finish(self, spark: SparkSession) -> None:
        """Put in place what an earlier run had only written aside."""
        sinks.finish_replacing(spark, self.path, "part", self.key)

    def merge(self, rows: DataFrame) -> None:
        """Bring the stored rows up to date with new ones."""
        spark = rows.sparkSession
        self.finish(spark)
        new = cut_lineage(self._in_parts(self.best(rows)))
        if new.isEmpty():
            return
        touched = self._stored(spark).join(new.select("part").distinct(), "part", "left_semi").select(*new.columns)
        # Both hold only the best rows of a key, so those fit in one task, and picking among them moves nothing more.
        both = touched.unionByName(new).repartition(self.key)
        sinks.replace_parts(self._in_parts(self.best(both)), self.path, "part", self.key)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._stored(spark).drop("part")

    def _in_parts(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("part", F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int"))

    def _stored(self, spark: SparkSession) -> DataFrame:
        schema = f"{self.schema}, part int"
        return spark.read.schema(schema).parquet(self.path) if fs.has_data(spark, self.path) else spark.createDataFrame([], schema)
