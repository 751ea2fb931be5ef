"""Streaming jobs over the count feed, run to completion with an available-now trigger.

The stream's state lives under the shared root, keyed by the source folder and
the snapshot it validates against. Running a job again resumes from the
checkpoint: submissions already decided are neither lost nor decided twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedbank import storage
from seedbank.plans.snapshot import read_snapshot, snapshot_path
from seedbank.sources.trials import read_table
from seedbank.streaming.count_feed import CountStream


def count_stream(spark: SparkSession, source_dir: str, by_arrival: bool = False) -> CountStream:
    path = snapshot_path(spark, source_dir)
    kind = "count_arrivals-v1" if by_arrival else "count_stream-v2"
    state = f"{storage.work_root(spark)}/{kind}/{storage.source_key(source_dir)}/{storage.source_key(path)}"
    feed = read_table(spark, source_dir, "count_feed") if by_arrival else None
    stream = CountStream(spark, read_snapshot(spark, path), state, feed)
    # A glob, so that the feed may be one file or many files named alike.
    stream.run(f"{source_dir.rstrip('/')}/{'count_delivery' if by_arrival else 'count_feed'}*.parquet")
    return stream


def count_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return count_stream(spark, source_dir).admitted()


def count_stream_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return count_stream(spark, source_dir).quarantine()


def live_seed_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return count_stream(spark, source_dir).status()


def count_stream_by_arrival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered submission with the file it was judged with, late files after those that came before them."""
    decided = count_stream(spark, source_dir, by_arrival=True).decisions()
    outcome = F.when(F.col("decision").isin("admitted", "ignored"), F.col("decision")).otherwise("rejected")
    return decided.select("feed_id", "file_id", outcome.alias("outcome"), F.when(outcome == "rejected", F.col("decision")).alias("reason"))
