"""Tables stored as folders of part files, inputs without a defect, and very large amounts."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.config import lake_path
from ledgerlake.functions.casting import money_total
from ledgerlake.plans.landing import schema_quarantine
from ledgerlake.plans.validation import quarantine_transaction
from ledgerlake.streaming.notifications import event_hourly_uploads


def test_stream_reads_a_table_of_part_files(spark, sf001, tmp_path, fresh_lake):
    events = spark.read.parquet(f"{sf001}/arrival_events.parquet")
    events.repartition(3).write.parquet(f"{tmp_path}/arrival_events.parquet")
    whole = event_hourly_uploads(spark, sf001).collect()
    assert whole and sorted(map(str, event_hourly_uploads(spark, str(tmp_path)).collect())) == sorted(map(str, whole))


def test_clean_input_gives_empty_quarantines(spark, sf001, tmp_path, fresh_lake):
    spark.read.parquet(f"{sf001}/bronze_transaction.parquet").limit(0).write.parquet(f"{tmp_path}/bronze_transaction.parquet")
    spark.read.parquet(f"{sf001}/landing_files.parquet").limit(0).write.parquet(f"{tmp_path}/landing_files.parquet")
    assert quarantine_transaction(spark, str(tmp_path)).count() == 0
    assert schema_quarantine(spark, str(tmp_path)).count() == 0


def test_inputs_with_the_same_folder_name_have_their_own_lakes(spark):
    assert lake_path(spark, "/a/2025/in", "silver") != lake_path(spark, "/a/2026/in", "silver")


def test_totals_hold_very_large_amounts(spark):
    rows = spark.createDataFrame([(1e17,), (5.0,), (float("nan"),), (None,)], "amount double")
    assert str(rows.select(money_total(F.col("amount"))).first()[0]) == "100000000000000005.00"
