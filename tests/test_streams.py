"""Streams: two arrivals equal one batch, and a restart adds nothing."""

import datetime as dt
import os

from bronze_rows import bronze_frame
from pyspark.sql import functions as F

from ledgerlake.contracts import ENTITIES, contract
from ledgerlake.operators import events as ev
from ledgerlake.operators import marts
from ledgerlake.operators.classify import AUDIT_COUNTS, audit_frame, classify, silver_rows
from ledgerlake.plans import landing, validation
from ledgerlake.plans.validation import LakeLayout
from ledgerlake.sources.tables import EVENTS_SCHEMA, LANDING_SCHEMA
from ledgerlake.streaming import arrivals, notifications


def _split_copy(spark, base, table, order_col, tmp):
    """Split a table in two halves by ``order_col``, as two successive arrivals."""
    df = spark.read.parquet(f"{base}/{table}.parquet")
    rows = df.orderBy(order_col).collect()
    cut = len(rows) // 2
    return df.schema, tmp / "source", [rows[:cut], rows[cut:]]


def test_arrival_refresh_two_arrivals_equal_batch(spark, sf01, tmp_path, fresh_lake):
    schema, folder, chunks = _split_copy(spark, sf01, "landing_files", "modified_at", tmp_path)
    lake = LakeLayout(str(tmp_path / "lake"))
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(str(folder))
        source = spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(folder))
        result = arrivals.run_arrival_refresh(spark, sf01, source, lake)
    streamed = {r.entity: tuple(r[k] for k in AUDIT_COUNTS) for r in result.collect()}

    batch_bronze = landing.load_landing(spark, sf01, validation.layout(spark, sf01))
    expected = {}
    for c in ENTITIES:
        row = audit_frame(classify(batch_bronze[c.entity], c), c).first()
        expected[c.entity] = tuple(row[k] for k in AUDIT_COUNTS)
    assert streamed == expected
    facts = marts.gold_projection(silver_rows(classify(batch_bronze["transaction"], contract("transaction")),
                                              contract("transaction")), contract("transaction"))
    stored = spark.read.parquet(lake.gold("fact_transaction"))
    assert sorted(r[0] for r in stored.select("transaction_id").collect()) == sorted(
        r[0] for r in facts.select("transaction_id").collect())

    # A restart with no new files processes nothing and keeps the result.
    source = spark.readStream.schema(LANDING_SCHEMA).parquet(str(folder))
    again = arrivals.run_arrival_refresh(spark, sf01, source, lake)
    assert {r.entity: tuple(r[k] for k in AUDIT_COUNTS) for r in again.collect()} == expected


def test_repeated_batch_loads_its_files_again(spark, sf001, tmp_path):
    files = spark.read.schema(LANDING_SCHEMA).parquet(f"{sf001}/landing_files.parquet")
    handler = arrivals.ArrivalRefresh(spark, sf001, LakeLayout(str(tmp_path / "lake")))
    validated = []
    for _ in range(2):
        handler(files, 0)
        validated.append(sorted(map(tuple, handler.latest_audit().collect())))
    assert validated[0] and validated[0] == validated[1]
    assert handler._previous_loads(0).count() == 0 < handler._previous_loads(1).count()


def test_many_loaded_files_share_one_folder_and_the_last_load_counts(spark, tmp_path):
    path = str(tmp_path / "loaded")

    def load(load_id, files, name):
        rows = [{"customer_id": f, "customer_name": name, "source_file": f} for f in files]
        landing.write_loaded(bronze_frame(spark, "customer", rows), path, load_id)
        return {r.source_file: r.customer_name for r in landing.read_loaded(spark, path, "customer").collect()}

    assert load("L1", ["a", "b", "c", "d"], "old") == dict.fromkeys("abcd", "old")
    assert load("L2", ["b", "e"], "new") == {"a": "old", "b": "new", "c": "old", "d": "old", "e": "new"}
    assert sorted(f for f in os.listdir(path) if "=" in f) == ["load_id=L1", "load_id=L2"]


def test_all_waiting_landing_files_come_in_one_batch(spark, tmp_path):
    rows = [(f"landing/customer/{i}.csv", 1, dt.datetime(2025, 1, 1), b"x") for i in range(3)]
    spark.createDataFrame(rows, LANDING_SCHEMA).repartition(3).write.parquet(f"{tmp_path}/landing_files.parquet")
    sizes = []
    query = arrivals.landing_stream(spark, str(tmp_path)).writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count())).option(
        "checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start()
    query.awaitTermination()
    assert sizes == [3]


def test_event_stream_gate_equals_batch_and_restart_adds_nothing(spark, sf01, fresh_lake, tmp_path):
    lake = LakeLayout(str(tmp_path / "lake"))
    verdicts = landing.gate_landing(landing.read_landing(spark, sf01))
    batch = landing.event_gate(spark, sf01)
    def stream_src():
        return notifications.notification_stream(spark, sf01)

    first = notifications.run_event_stream_gate(spark, stream_src(), verdicts, lake)
    cols = ["event_seq", "record_no", "key", "entity", "valid", F.array_join("errors", "|").alias("e")]
    assert sorted(first.select(*cols).collect()) == sorted(batch.select(*cols).collect())
    second = notifications.run_event_stream_gate(spark, stream_src(), verdicts, lake)
    assert second.count() == first.count()


def test_hourly_uploads_equal_batch(spark, sf01, tmp_path):
    lake = LakeLayout(str(tmp_path / "lake"))
    got = notifications.run_hourly_uploads(spark, notifications.notification_stream(spark, sf01), lake)
    decoded = ev.decode_notifications(spark.read.parquet(f"{sf01}/arrival_events.parquet"))
    expected = ev.hourly_uploads(decoded)
    assert sorted(got.collect()) == sorted(expected.collect())
    again = notifications.run_hourly_uploads(spark, notifications.notification_stream(spark, sf01), lake)
    assert sorted(again.collect()) == sorted(expected.collect())


def test_event_decode_rules(spark):
    # Notification bodies below are made up for the test.
    bodies = [
        (1, '{"Records":[{"eventTime":"2025-01-02T03:04:05.000Z","s3":{"bucket":{"name":"b"},'
            '"object":{"key":"landing/customer/a+b%2Bc.csv","size":1}}},'
            '5,"x",null,{"eventTime":"bad","s3":{"bucket":{"name":"b"},"object":{"key":"other/x.csv"}}}]}'),
        (2, '{"Event":"TestEvent"}'),
        (3, '{"Records":[{"eventTime":"2025-01-02T03:04:05Z","s3":{"object":{"key":"landing/x/%zz.csv"}}}'),
        (4, '{"Records":[{"eventTime":"nope","s3":{"bucket":{"name":"b"},"object":{"key":"landing/x/%zz.csv"}}}]}'),
    ]
    df = spark.createDataFrame([(s, dt.datetime(2025, 1, 3), b) for s, b in bodies], EVENTS_SCHEMA)
    rows = ev.decode_notifications(df).orderBy("event_seq", "record_no").collect()
    assert [(r.event_seq, r.record_no, r.key) for r in rows] == [
        (1, 1, "landing/customer/a b+c.csv"), (4, 1, "landing/x/%zz.csv")]
    assert rows[0].event_time is not None and rows[1].event_time is None


def test_sources_exist(sf01):
    assert os.path.exists(f"{sf01}/landing_files.parquet")
    assert EVENTS_SCHEMA.names == ["event_seq", "received_at", "body"]


def test_event_times_are_utc_in_any_session_zone(spark):
    from ledgerlake.operators.events import utc_event_time

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        values = ["2025-01-22T03:29:59.000Z", "2025-01-22T03:29:59", "2025-01-22T04:29:59+01:00", "bad"]
        df = spark.createDataFrame([(v,) for v in values], "s string")
        micros = [r.m for r in df.select(F.unix_micros(utc_event_time(F.col("s"))).alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    expected = int(dt.datetime(2025, 1, 22, 3, 29, 59, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert micros == [expected, expected, expected, None]


def test_objects_directly_under_the_landing_area_have_no_folder(spark):
    keys = spark.createDataFrame([("landing/x.csv",), ("landing/customer/x.csv",), ("landing/account/a/x.csv",), ("x",)], "key string")
    assert [r[0] for r in keys.select(ev.folder_of(F.col("key"))).collect()] == [None, "customer", "account", None]
