"""Upload notifications as a stream: gate what they report, count uploads per hour.

Both jobs read the notification table as a file-source stream, keep a
checkpoint, and write through sinks that make a restart add nothing twice:
the Parquet file sink records committed batches in its own log, and the
hourly counts are written per batch id with dynamic partition overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import events as ev
from ledgerlake.plans.landing import gate_landing, gate_reported
from ledgerlake.plans.validation import LakeLayout, layout
from ledgerlake.sources.sinks import read_back, write_run_partitions
from ledgerlake.sources.tables import EVENTS_SCHEMA, read_landing, stream_table


def notification_stream(spark: SparkSession, base_dir: str, table: str = "arrival_events") -> DataFrame:
    return stream_table(spark, base_dir, table, EVENTS_SCHEMA)


def run_event_stream_gate(spark: SparkSession, source: DataFrame, verdicts: DataFrame, lake: LakeLayout) -> DataFrame:
    """Decode each notification and join it to the landing verdicts; append to the manifest."""
    gated = gate_reported(ev.decode_notifications(source), verdicts)
    sink = lake.table("manifest", "event_verdicts")
    query = (
        gated.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", lake.table("checkpoints", "event_stream_gate"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(sink).select("event_seq", "record_no", "key", "entity", "valid", "errors")


def event_stream_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = LakeLayout(layout(spark, base_dir).table("streams", "event_gate"))
    verdicts = gate_landing(read_landing(spark, base_dir))
    return run_event_stream_gate(spark, notification_stream(spark, base_dir), verdicts, lake)


def run_hourly_uploads(spark: SparkSession, source: DataFrame, lake: LakeLayout) -> DataFrame:
    """Stateful count per hour, folder and key; no watermark, so late deliveries still count.

    Update mode emits each changed group with its running total; a batch's
    rows are stored under its batch id, and the newest total per group wins
    when the hourly table is read.
    """
    decoded = ev.decode_notifications(source).where(F.col("event_time").isNotNull())
    counts = decoded.groupBy(
        ev.utc_hour("event_time").alias("hour"), ev.folder_of(F.col("key")).alias("folder"), "key"
    ).agg(F.count(F.lit(1)).alias("uploads"))
    table = lake.table("hourly_key_counts")

    def store(batch: DataFrame, batch_id: int) -> None:
        write_run_partitions(batch.withColumn("batch", F.lit(batch_id).cast("long")), table, ("batch",))

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", lake.table("checkpoints", "hourly_uploads"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return hourly_from_counts(read_back(spark, table))


def hourly_from_counts(key_counts: DataFrame) -> DataFrame:
    latest = key_counts.groupBy("hour", "folder", "key").agg(F.max_by("uploads", "batch").alias("uploads"))
    return latest.groupBy("hour", "folder").agg(
        F.sum("uploads").cast("long").alias("uploads"), F.count(F.lit(1)).alias("distinct_keys")
    )


def event_hourly_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = LakeLayout(layout(spark, base_dir).table("streams", "hourly_uploads"))
    return run_hourly_uploads(spark, notification_stream(spark, base_dir), lake)
