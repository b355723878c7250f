"""Upload notifications: decode JSON bodies into one row per reported object.

A body holds ``{"Records": [{"eventTime", "eventName", "s3": {"bucket":
{"name"}, "object": {"key", "size"}}}]}``. Bodies that are not JSON or have
no ``Records`` array give no rows (test notifications, truncated deliveries,
bodies with more text after the object).
Each element is parsed by itself, so one that is no object costs only itself.
Keys are URL-encoded with ``+`` for a space; a key with malformed escapes is
kept as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import url_decode_plus

RECORD_SCHEMA = (
    "eventTime STRING, eventName STRING, "
    "s3 STRUCT<bucket: STRUCT<name: STRING>, object: STRUCT<key: STRING, size: BIGINT>>"
)
LANDING_PREFIX = "landing/"


def records_of(body: Column) -> Column:
    """The elements of a body's ``Records`` as JSON texts; NULL unless the whole body is one JSON object.

    The parser stops at the end of the first value. So the body is put in an array before an
    end mark, which is only found in second place when nothing but the object came first.
    """
    marked = F.from_json(
        F.concat(F.lit("["), body, F.lit(',{"end":true}]')), "ARRAY<STRUCT<Records: ARRAY<STRING>, end: BOOLEAN>>"
    )
    return F.when((F.size(marked) == 2) & F.get(marked, 1)["end"], F.get(marked, 0)["Records"])


def decode_notifications(events: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """event_seq, record_no, bucket, key, event_time, plus received_at and body."""
    exploded = events.select(
        "event_seq", "received_at", "body", F.posexplode(records_of(F.col("body"))).alias("_pos", "_text")
    ).withColumn("_r", F.from_json("_text", RECORD_SCHEMA, {"mode": "PERMISSIVE"}))
    out = exploded.select(
        "event_seq",
        (F.col("_pos") + 1).cast("int").alias("record_no"),
        F.col("_r.s3.bucket.name").alias("bucket"),
        url_decode_plus(F.col("_r.s3.object.key")).alias("key"),
        utc_event_time(F.col("_r.eventTime")).alias("event_time"),
        "received_at",
        "body",
    )
    return out.where(F.col("key").startswith(prefix))


def utc_event_time(text: Column) -> Column:
    """An ISO-8601 event time as an instant; a time without an offset is read as UTC."""
    has_zone = text.rlike(r"[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?([zZ]|[+-][0-9]{2}(:?[0-9]{2})?)$")
    date_only = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    zoned = (
        F.when(has_zone, text)
        .when(date_only, F.concat(text, F.lit("T00:00:00Z")))
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return zoned.try_cast("timestamp")


def utc_instant(ntz: Column) -> Column:
    """A zone-less timestamp read as UTC wall-clock time, as an instant."""
    text = F.date_format(ntz, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.to_timestamp(F.concat(text, F.lit("Z")), "yyyy-MM-dd HH:mm:ss.SSSSSSX")


def delivery_lag(decoded: DataFrame, late_seconds: int = 3600) -> DataFrame:
    lag_micros = F.unix_micros(utc_instant(F.col("received_at"))) - F.unix_micros(F.col("event_time"))
    lag = F.floor(lag_micros / F.lit(1_000_000)).cast("long")
    return (
        decoded.where(F.col("event_time").isNotNull())
        .withColumn("lag_seconds", lag)
        .groupBy(F.to_date("received_at").alias("delivery_date"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("lag_seconds") > late_seconds).alias("late_records"),
            F.max("lag_seconds").alias("max_lag_seconds"),
        )
    )


def repeated_reports(decoded: DataFrame, events: DataFrame) -> DataFrame:
    """Keys reported by more than one record, with how many bodies were delivered twice."""
    body_deliveries = events.groupBy("body").agg(F.count(F.lit(1)).alias("_deliveries"))
    tagged = decoded.join(body_deliveries, "body", "left")
    return (
        tagged.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count_distinct("event_seq").alias("events"),
            F.count_if(F.col("_deliveries") > 1).alias("identical_bodies"),
        )
        .where(F.col("reports") > 1)
    )


def utc_hour(column: str) -> Column:
    """A timestamp cut to its hour in UTC, whatever the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(column) / 3600) * 3600)


def hourly_uploads(decoded: DataFrame) -> DataFrame:
    """Per hour of upload and entity folder: records and distinct keys."""
    return (
        decoded.where(F.col("event_time").isNotNull())
        .groupBy(utc_hour("event_time").alias("hour"), folder_of(F.col("key")).alias("folder"))
        .agg(F.count(F.lit(1)).alias("uploads"), F.count_distinct("key").alias("distinct_keys"))
    )


def folder_of(key: Column) -> Column:
    """The entity folder of an object; one that lies directly under the landing area has none."""
    parts = F.split(key, "/", -1)
    return F.when(F.size(parts) >= 3, F.get(parts, 1))
