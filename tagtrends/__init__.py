"""tagtrends: trending hashtags and @mentions in short social posts, on Spark.

The library turns raw post feeds and message topics into running tag
totals and top-k leaderboards, with the same DataFrame operators for stored
tables (batch jobs) and Structured Streaming.

Layout:

* ``functions``  -- column expressions: text resolution, tag rules, JSON codecs,
  arrival batches.
* ``operators``  -- DataFrame -> DataFrame building blocks: filters, tokenizer,
  counts, rankings, leaderboard history, snapshots, sketches.
* ``sources``    -- readers and writers for stored tables, landed feed files,
  message topics (folder or Kafka) and snapshot sinks.
* ``streaming``  -- Structured Streaming jobs: running totals, published
  leaderboards, streaming ingest.
* ``plans``      -- end-to-end jobs over a folder of tables, one function per
  question the library answers.
"""

__version__ = "0.1.0"
