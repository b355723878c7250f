"""Round trips and whole-run totals, checked against independent computations."""

import csv
import io

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerlake.contracts import contract
from ledgerlake.operators.classify import classify, silver_rows
from ledgerlake.plans import gold, landing, runs, validation


def _text_rows(df, names):
    return sorted(tuple(None if v is None else str(v) for v in r) for r in df.select(*names).collect())


def test_partitioned_fact_reads_back_exactly(spark, sf01, fresh_lake):
    names = contract("transaction").names
    written = gold.fact_partitioned_write(spark, sf01)
    assert _text_rows(written, names) == _text_rows(gold.gold_frame(spark, sf01, "transaction"), names)
    months = {r.txn_month for r in written.select("txn_month").distinct().collect()}
    assert months == {r.m for r in written.select(F.date_format("transaction_date", "yyyy-MM").alias("m")).collect()}


def test_silver_diff_matches_python(spark, sf01, fresh_lake):
    c = contract("transaction")
    before = {r[c.key]: tuple(r) for r in validation.silver_frame(spark, sf01, "transaction").collect()}
    loaded = landing.landing_to_bronze_transaction(spark, sf01)
    after = {r[c.key]: tuple(r) for r in silver_rows(classify(loaded, c), c).collect()}
    others = [n for n in c.names if n != c.key]
    expected = {}
    for k in before.keys() | after.keys():
        if k not in after:
            expected[k] = ("removed", [])
        elif k not in before:
            expected[k] = ("added", [])
        else:
            diff = sorted(n for i, n in enumerate(c.names) if n in others and repr(before[k][i]) != repr(after[k][i]))
            if diff:
                expected[k] = ("changed", diff)
    got = {r.transaction_id: (r.change, list(r.changed_columns))
           for r in landing.silver_transaction_diff(spark, sf01).collect()}
    assert got == expected


def test_schema_quarantine_matches_python(spark, sf01, fresh_lake):
    verdicts = {r.path: r for r in landing.file_gate(spark, sf01).collect()}
    expected = set()
    for f in pq.read_table(f"{sf01}/landing_files.parquet").to_pylist():
        if not verdicts[f["path"]].valid:
            continue
        rows = [r for r in csv.reader(io.StringIO(f["content"].decode("utf-8-sig"), newline="")) if r]
        header, records = rows[0], rows[1:]
        for i, rec in enumerate(records, start=1):
            if len(rec) != len(header):
                expected.add((f["path"], i, len(rec), len(header)))
    got = {(r.path, r.record_no, r.field_count, r.header_count) for r in landing.schema_quarantine(spark, sf01).collect()}
    assert got == expected


def test_run_audit_totals(spark, sf01, fresh_lake):
    row = runs.run_audit(spark, sf01).first()
    routes = landing.file_route(spark, sf01)
    assert row.status == "SUCCEEDED" and row.run_id.startswith("RUN-")
    assert row.files_seen == routes.count()
    assert row.files_accepted == routes.where("valid AND kept").count()
    assert row.files_rejected == routes.where("NOT valid").count()
    assert row.source_rows == row.silver_rows + row.quarantined_rows
    bronze_rows = sum(
        spark.read.parquet(f"{sf01}/bronze_{e}.parquet").count()
        for e in ("customer", "account", "product", "transaction", "portfolio"))
    assert row.source_rows == bronze_rows + landing.landing_csv_records(spark, sf01).join(
        routes.where("valid AND kept").select("path"), "path").count()
