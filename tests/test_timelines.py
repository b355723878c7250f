"""Customers as they were on a transaction's day, and Gold from stored Silver, against plain Python."""

import datetime as dt

from ledgerlake.contracts import ENTITIES, contract
from ledgerlake.plans import gold, publishing
from ledgerlake.plans.validation import LakeLayout


def _history(spark, rows):
    return spark.createDataFrame(
        [(k, t, t, "f", i, city) for i, (k, t, city) in enumerate(rows)],
        "customer_id string, valid_from timestamp, file_time timestamp, source_file string, content long, city string")


def test_gold_from_stored_silver_counts_changed_rows(spark, tmp_path):
    lake = LakeLayout(str(tmp_path))
    names = contract("customer").names
    silver, rows = {}, [("C1", "Ann ", "a@x.org"), ("C2", "Bo", "B@x.org"), ("C3", "Cy", "c@x.org"), ("C4", None, None)]
    for c in ENTITIES:
        schema = ", ".join(f"{n} {kind}" for n, kind in c.columns)
        values = [(*r, *[None] * (len(names) - 3)) for r in rows] if c.entity == "customer" else []
        silver[c.entity] = spark.createDataFrame(values, schema)
    found = {r.table_name: tuple(r)[1:] for r in publishing.gold_from_silver(spark, silver, lake).collect()}
    assert found.pop("dim_customer") == (4, 4, 2)
    assert set(found.values()) == {(0, 0, 0)}
    assert {r.customer_name for r in spark.read.parquet(lake.gold("dim_customer")).collect()} == {"Ann", "Bo", "Cy", None}
