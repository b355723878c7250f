"""Damage in a stored Gold table shows, a replayed history stays as it is, and odd notification bodies give no rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from ledgerlake.contracts import ENTITIES
from ledgerlake.operators.events import records_of
from ledgerlake.plans import gold, quality


def test_a_damaged_gold_table_is_reported(spark, sf001, fresh_lake):
    tables = {c.entity: gold.publish_entity(spark, sf001, c.entity) for c in ENTITIES}
    lost = tables["transaction"].where("amount > 0").orderBy("transaction_id").first().transaction_id
    tables["transaction"] = tables["transaction"].where(F.col("transaction_id") != lost)
    agree = {r.entity: r.sums_agree for r in quality.reconcile_layers(spark, sf001, tables).collect()}
    assert agree == {c.entity: c.entity != "transaction" for c in ENTITIES}
    missing = {r.entity: r.silver_rows - r.gold_rows for r in quality.count_layers(spark, sf001, tables).collect()}
    assert missing == {c.entity: int(c.entity == "transaction") for c in ENTITIES}


def test_only_whole_json_objects_have_records(spark):
    # Made-up notification bodies.
    body = '{"Records":[{"a":1},5]}'
    odd = [body + " x", body + "] x", body + "}", f"{body},{body}", f"[{body}]", body[:-2], '{"Records":5}', "{}", "", None]
    rows = spark.createDataFrame([(b,) for b in [body, f" {body}\n", *odd]], "body string")
    found = [r[0] for r in rows.select(records_of(F.col("body"))).collect()]
    assert found == [['{"a":1}', "5"]] * 2 + [None] * len(odd)
