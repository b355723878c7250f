"""A commit log that says which folder holds each part of a table.

New data goes to folders of its own. One small file, written last, then switches all parts
that it names at once: readers find either none of a commit or all of it, and a writer that
stops earlier leaves only folders that nobody reads. Parts can be whole tables or pieces of one.

One writer at a time may commit to a log. Folders that a later commit replaces stay, so that running
readers can finish; removing them is left to the storage's retention rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.sinks import read_or_empty

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("sequence", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("part", T.StringType()),
        T.StructField("folder", T.StringType()),
    ]
)


def commits(spark: SparkSession, log: str) -> DataFrame:
    """All entries of a log, which is empty before the first commit."""
    return read_or_empty(spark, log, COMMIT_SCHEMA)


def commit(spark: SparkSession, log: str, run_id: str, folders: dict[str, str]) -> None:
    """Switch parts to new folders, all at once. A run that has committed before adds nothing."""
    done = commits(spark, log)
    if not done.where(F.col("run_id") == run_id).isEmpty():
        return
    last = done.agg(F.coalesce(F.max("sequence"), F.lit(0))).first()[0]
    rows = [(last + 1, run_id, part, folder) for part, folder in folders.items()]
    # One file: it appears whole or not at all.
    spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(log)


def current_folders(spark: SparkSession, log: str) -> dict[str, str]:
    """Where readers find each part now."""
    latest = commits(spark, log).groupBy("part").agg(F.max_by("folder", "sequence").alias("folder"))
    return {r["part"]: r["folder"] for r in latest.collect()}
