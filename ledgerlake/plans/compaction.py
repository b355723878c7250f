"""Compact a monthly table whose loads left many small files.

The table's commit log says which folder holds each month. Months with more files than their
size needs are written to new folders, and one commit switches readers to all of these at once. A
run that stops earlier changes nothing, and a run that finds nothing to do writes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.casting import money_total
from ledgerlake.plans.validation import Run
from ledgerlake.sources.commits import commit, current_folders

TARGET_BYTES = 128 << 20


def month_of(date: str) -> Column:
    return F.date_format(date, "yyyy-MM")


def read_months(spark: SparkSession, log: str, schema: T.StructType) -> DataFrame:
    """The table's rows, from the folders its log names."""
    folders = list(current_folders(spark, log).values())
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*folders)


def month_files(table: DataFrame, date: str) -> DataFrame:
    """``files`` and ``bytes`` of each month; every data file holds one month."""
    files = table.groupBy("_metadata.file_path", "_metadata.file_size").agg(F.min(date).alias("day"))
    return files.groupBy(month_of("day").alias("month")).agg(F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"))


def compact_months(spark: SparkSession, log: str, folder: str, schema: T.StructType, date: str,
                   target_bytes: int = TARGET_BYTES) -> None:
    """Rewrite months below ``folder`` that have more files than ``target_bytes`` a file asks for."""
    table = read_months(spark, log, schema)
    wanted = month_files(table, date).select("month", "files", F.ceil(F.col("bytes") / target_bytes).alias("wanted"))
    crowded = {r["month"]: r["wanted"] for r in wanted.where("files > wanted").collect()}
    if not crowded:
        return
    run = Run.start()
    goals = spark.createDataFrame(list(crowded.items()), "month string, wanted long")
    target = f"{folder}/{run.run_id}"
    (
        # Only the folders of crowded months are read.
        spark.read.schema(schema).option("recursiveFileLookup", "true")
        .parquet(*[path for month, path in current_folders(spark, log).items() if month in crowded])
        .withColumn("month", month_of(date))
        .join(F.broadcast(goals), "month")
        # A large month is dealt out over as many tasks as it is to have files.
        .withColumn("share", F.pmod(F.xxhash64(*schema.names), "wanted"))
        .repartition(sum(crowded.values()), "month", "share")
        .drop("wanted", "share")
        .write.partitionBy("month").parquet(target)
    )
    commit(spark, log, run.run_id, {month: f"{target}/month={month}" for month in crowded})


def compaction_report(spark: SparkSession, log: str, folder: str, schema: T.StructType, date: str, amount: str) -> DataFrame:
    """Compact a table and say for each month how many files it had and has, and what it holds afterwards."""
    before = month_files(read_months(spark, log, schema), date).select("month", F.col("files").alias("files_before")).checkpoint()
    compact_months(spark, log, folder, schema, date)
    table = read_months(spark, log, schema)
    after = month_files(table, date).select("month", F.col("files").alias("files_after"))
    held = table.groupBy(month_of(date).alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"), money_total(F.col(amount)).cast("decimal(28,2)").alias("amount_total"))
    return before.join(after, "month").join(held, "month").select("month", "files_before", "files_after", "row_count", "amount_total")
