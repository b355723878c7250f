"""Physical plan shape: what runs where, and that skew and size limits are respected."""

import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from bronze_rows import bronze_frame
from ledgerlake.contracts import contract
from ledgerlake.operators.classify import REASON, classify
from ledgerlake.plans import gold, validation


def plan_of(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_classification_runs_in_the_jvm_and_broadcasts_measured_keys(spark, sf01):
    plan = plan_of(validation.silver_frame(spark, sf01, "transaction"))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert python_node not in plan


def test_shuffle_fallback_gives_the_same_rows(spark, sf01):
    c = contract("transaction")
    cols = [F.col(n).cast("string") for n in c.names]
    broadcast = validation.silver_frame(spark, sf01, "transaction").select(*cols)
    spark.conf.set("spark.ledgerlake.broadcastLimitBytes", "0")
    try:
        shuffled_df = validation.silver_frame(spark, sf01, "transaction")
        assert "SortMergeJoin" in plan_of(shuffled_df)
        shuffled = shuffled_df.select(*cols)
        assert broadcast.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(broadcast).count() == 0
    finally:
        spark.conf.unset("spark.ledgerlake.broadcastLimitBytes")


def test_hot_key_holding_a_third_of_rows(spark):
    base = {"customer_id": "C1", "account_id": "A1", "product_id": "P1", "transaction_date": "2025-01-05",
            "quantity": "1", "price": "1", "amount": "1", "status": "COMPLETED"}
    rows = [{**base, "transaction_id": f"T{i}"} for i in range(2000)]
    rows += [{**base, "transaction_id": "HOT"} for _ in range(1000)]
    c = contract("transaction")
    out = classify(bronze_frame(spark, "transaction", rows), c).groupBy(REASON).count().collect()
    assert {r[REASON]: r["count"] for r in out} == {None: 2000, "duplicate": 1000}


def test_rows_of_a_hot_key_stay_in_their_tasks_beyond_the_broadcast_limit(spark):
    base = {"customer_id": "C1", "account_id": "A1", "product_id": "P1", "transaction_date": "2025-01-05",
            "quantity": "1", "price": "1", "amount": "1", "status": "COMPLETED"}
    rows = [{**base, "transaction_id": f"T{i}"} for i in range(1000)]
    rows += [{**base, "transaction_id": f"D{i % 300}"} for i in range(600)]
    rows += [{**base, "transaction_id": "HOT"} for _ in range(1000)]
    # Without a customer a row takes no part in the search, so ALONE stays unique.
    rows += [{**base, "transaction_id": "ALONE"}, {**base, "transaction_id": "ALONE", "customer_id": None}]
    bronze = bronze_frame(spark, "transaction", rows).repartition(4)
    spark.conf.set("spark.ledgerlake.broadcastLimitBytes", "0")
    try:
        out = classify(bronze, contract("transaction")).select("transaction_id", REASON, F.spark_partition_id().alias("task"))
        found = out.collect()
    finally:
        spark.conf.unset("spark.ledgerlake.broadcastLimitBytes")
    assert len(found) == len(rows)
    for r in found:
        repeated = r["transaction_id"] == "HOT" or r["transaction_id"].startswith("D")
        assert (r[REASON] == "duplicate") == repeated
    assert sorted(r[REASON] or "" for r in found if r["transaction_id"] == "ALONE") == ["", "null"]
    assert len({r["task"] for r in found if r["transaction_id"] == "HOT"}) == 4


def test_top_k_limits_each_group_before_the_shuffle(spark, sf01):
    plan = plan_of(gold.top_customers_by_amount(spark, sf01))
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, sf01):
    plan = plan_of(gold.customer_360(spark, sf01))
    customer_scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "customer_name" in line]
    assert customer_scans, "the customer table is scanned"
    assert all("city" not in line for line in customer_scans)
