"""Whole jobs against plain Python: stored Gold tables, and one run from notifications to Gold."""

import datetime as dt
import json
from collections import Counter
from urllib.parse import unquote_plus

from bronze_rows import bronze_frame

from ledgerlake.contracts import BY_NAME
from ledgerlake.plans import gold, landing, runs
from ledgerlake.plans.validation import layout


def test_stored_gold_tables_of_a_silver_to_gold_run(spark, tmp_path, fresh_lake):
    customers = [
        {"customer_id": " C1", "customer_name": " Ann  Lee ", "email": " Ann@X.org ", "created_date": "2025-01-05"},
        {"customer_id": "C2", "customer_name": "Bo", "email": "bo@x.org"},
        {"customer_id": "C2", "customer_name": "Bo", "email": "bo@x.org"},
        {"customer_id": "C3", "customer_name": "Cy", "email": " "},
    ]
    sale = {"customer_id": " C1 ", "account_id": "A1 ", "product_id": "P1", "transaction_date": "2025-02-03", "amount": " 1.50",
            "transaction_type": " buy", "quantity": "10.5", "currency": "inr ", "status": "COMPLETED"}
    sales = [{"transaction_id": "T1", **sale}, {"transaction_id": "T2 ", **sale, "amount": "NaN"},
             {"transaction_id": "T3", **sale, "amount": "-1"}, {"transaction_id": "T4", **sale, "transaction_date": "2025-02-30"}]
    for entity, rows in (("customer", customers), ("transaction", sales)):
        bronze_frame(spark, entity, rows).write.parquet(f"{tmp_path}/bronze_{entity}.parquet")
    counts = {r.table_name: r.row_count for r in gold.silver_to_gold(spark, str(tmp_path)).collect()}
    assert counts == {"dim_customer": 1, "fact_transaction": 2}
    lake = layout(spark, str(tmp_path))
    [ann] = spark.read.parquet(lake.gold("dim_customer")).collect()
    assert (ann.customer_id, ann.customer_name, ann.email, ann.created_date) == (" C1", "Ann  Lee", "ann@x.org", dt.date(2025, 1, 5))
    stored = spark.read.parquet(lake.gold("fact_transaction")).collect()
    assert sorted((r.transaction_id, r.customer_id, r.account_id, r.transaction_type, r.quantity, str(r.amount), r.currency) for r in stored) == [
        ("T1", "C1", "A1", "BUY", 10, "1.5", "INR"), ("T2", "C1", "A1", "BUY", 10, "nan", "INR")]


def test_a_run_from_notifications_to_gold(spark, sf001, fresh_lake):
    reported = set()
    for r in spark.read.parquet(f"{sf001}/arrival_events.parquet").collect():
        try:
            records = json.loads(r.body).get("Records", [])
        except ValueError:
            continue
        reported |= {unquote_plus(x["s3"]["object"]["key"]) for x in records}
    times = {r.path: r.modified_at for r in spark.read.parquet(f"{sf001}/landing_files.parquet").select("path", "modified_at").collect()}
    newest: dict[tuple[str, str], tuple] = {}
    for v in landing.file_gate(spark, sf001).where("valid").collect():
        if v.path in reported:
            name = v.entity, v.path.split("/")[-1]
            newest[name] = max(newest.get(name, (dt.datetime.min,)), (times[v.path], v.path, v.record_count))
    files = Counter(entity for entity, _ in newest)
    loaded = Counter()
    for (entity, _), (_, _, records) in newest.items():
        loaded[entity] += records
    found = {r.entity: r for r in runs.end_to_end_run(spark, sf001).collect()}
    assert found.keys() == BY_NAME.keys()
    for entity, r in found.items():
        bronze = spark.read.parquet(f"{sf001}/bronze_{entity}.parquet").count()
        assert (r.files_accepted, r.bronze_rows) == (files[entity], bronze + loaded[entity])
        assert r.silver_rows + r.quarantined_rows == r.bronze_rows
        assert r.gold_rows == r.silver_rows > 0
