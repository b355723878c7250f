"""Reports and Gold tables compared with their cross-check SQL run by DuckDB."""

import datetime as dt
import decimal

import duckdb
import pytest

from ledgerlake.contracts import ENTITIES
from ledgerlake.plans import gold


def normalize(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        return f"{value:.2f}"
    if isinstance(value, float):
        return "nan" if value != value else f"{round(value, 6):.6f}"
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return "|".join(str(v) for v in value)
    return value


def rows_of(rows):
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for c in ENTITIES:
        con.execute(f"CREATE VIEW bronze_{c.entity} AS SELECT * FROM '{sf01}/bronze_{c.entity}.parquet'")
    return con


def test_gold_key_collisions_finds_padded_twins(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from bronze_rows import bronze_frame

    base = tmp_path / "input"
    for c in ENTITIES:
        df = spark.read.parquet(f"{sf001}/bronze_{c.entity}.parquet")
        if c.entity == "transaction":
            # Two made-up rows whose ids differ only by padding.
            row = {"transaction_id": "TPAD1", "customer_id": "C1", "account_id": "A1", "product_id": "P1",
                   "transaction_date": "2025-01-05", "amount": "1.00", "status": "COMPLETED"}
            extra = bronze_frame(spark, "transaction", [row, {**row, "transaction_id": " TPAD1 "}])
            df = df.unionByName(extra.withColumn("file_time", F.col("file_time").cast("timestamp_ntz")))
        df.write.parquet(str(base / f"bronze_{c.entity}.parquet"))
    got = [(r.entity, r.key_value, r.silver_rows, list(r.raw_keys))
           for r in gold.gold_key_collisions(spark, str(base)).collect()]
    assert ("transaction", "TPAD1", 2, [" TPAD1 ", "TPAD1"]) in got


def test_gold_catalog_reregistering_replaces(spark, sf001, fresh_lake):
    first = {r.table_name: (r.row_count, r.column_count) for r in gold.gold_catalog(spark, sf001).collect()}
    second = {r.table_name: (r.row_count, r.column_count) for r in gold.gold_catalog(spark, sf001).collect()}
    assert first == second
    names = sorted(t.name for t in spark.catalog.listTables("gold"))
    assert names == sorted(first) == sorted(
        ["dim_customer", "dim_account", "dim_product", "dim_portfolio", "dim_date", "fact_transaction",
         "daily_portfolio_summary"])
    assert spark.sql("SELECT count(*) AS n FROM gold.fact_transaction").first().n == first["fact_transaction"][0]
