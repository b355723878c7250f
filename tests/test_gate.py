"""File gate, routing and landing CSV parsing.

The landing objects below are made up for the tests. Gate results on the
shared landing tables are checked against Python's csv module.
"""

import csv
import datetime as dt
import io

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlake.contracts import BY_NAME, contract
from ledgerlake.operators import gate
from ledgerlake.plans import landing
from ledgerlake.sources.tables import LANDING_SCHEMA

HEADER = ",".join(contract("customer").names)
ROW = "C1,Ann Lee,a@b.c,123,Pune,MH,IN,2025-01-01,2025-01-02 09:00:00"


def _landing(spark, files):
    rows = [(p, len(b), dt.datetime(2025, 1, 1, 0, i), b) for i, (p, b) in enumerate(files)]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def _verdicts(spark, files):
    out = gate.verdicts(_landing(spark, files)).collect()
    return {r.path: r for r in out}


CASES = [
    ("landing/customer/a.csv", f"{HEADER}\n{ROW}\n".encode(), []),
    ("landing/customer/bom.csv", ("\ufeff" + f"{HEADER}\r\n{ROW}\r\n").encode(), []),
    ("landing/customer/up.CSV", f"{HEADER}\n{ROW}".encode(), []),
    ("landing/customer/reordered.csv",
     ("email,customer_id,customer_name,phone,city,state,country,created_date,updated_at,extra\n"
      "a@b,C1,Ann,1,P,M,I,2025-01-01,2025-01-02 09:00:00,x\n").encode(), []),
    ("landing/customer/short.csv", f"{HEADER}\nC1,Ann\n".encode(), []),
    ("landing/customer/a.txt", f"{HEADER}\n{ROW}\n".encode(), ["bad_extension"]),
    ("landing/a.txt", b"x", ["bad_extension", "bad_path"]),
    ("landing/vendor/a.csv", b"x", ["unknown_entity"]),
    ("landing/Customer/a.csv", b"x", ["unknown_entity"]),
    ("landing/customer/zero.csv", b"", ["empty_file"]),
    ("landing/customer/latin1.csv", f"{HEADER}\nC1,Jos\xe9".encode("latin-1"), ["bad_encoding"]),
    ("landing/customer/blank.csv", b"  \r\n\t\n", ["blank_file"]),
    ("landing/customer/bomonly.csv", "\ufeff".encode(), ["blank_file"]),
    ("landing/customer/three.csv", b"customer_id,customer_name,email\nC1,A,b\n", ["missing_columns"]),
    ("landing/customer/upper.csv", (HEADER.upper() + "\n" + ROW).encode(), ["missing_columns"]),
    ("landing/customer/repeat.csv", (HEADER + ",email\n" + ROW + ",x").encode(), ["duplicate_columns"]),
    ("landing/customer/headeronly.csv", (HEADER + "\r\n\r\n").encode(), ["no_records"]),
    ("landing/customer/partial.csv", b"customer_id,email,email\n",
     ["missing_columns", "duplicate_columns", "no_records"]),
]


@pytest.mark.parametrize("path, content, errors", CASES, ids=[c[0] for c in CASES])
def test_gate_cases(spark, path, content, errors):
    v = _verdicts(spark, [(path, content)])[path]
    assert list(v.errors) == errors
    assert v.valid == (not errors)


def test_stopping_errors_leave_details_empty(spark):
    v = _verdicts(spark, [("landing/customer/zero.csv", b"")])["landing/customer/zero.csv"]
    assert v.file_size is None and v.record_count is None and v.columns is None and v.missing is None
    v = _verdicts(spark, [("landing/customer/three.csv", b"customer_id,customer_name,email\nC1,A,b\n")])
    row = v["landing/customer/three.csv"]
    assert row.record_count == 1
    assert list(row.missing) == sorted(set(contract("customer").names) - {"customer_id", "customer_name", "email"})


def test_quoted_line_break_is_one_record(spark):
    text = f'{HEADER}\nC1,"Ann\nLee","a@b",1,P,M,I,2025-01-01,2025-01-02 09:00:00\n'
    files = [("landing/customer/q.csv", text.encode())]
    v = _verdicts(spark, files)["landing/customer/q.csv"]
    assert v.valid and v.record_count == 1
    rec = gate.records_of_accepted(gate.verdicts(_landing(spark, files))).first()
    assert rec.fields["customer_name"] == "Ann\nLee"
    assert rec.field_count == 9


def test_routes_flatten_subfolders_newest_wins(spark):
    files = [("landing/customer/x/a.csv", f"{HEADER}\n{ROW}\n".encode()),
             ("landing/customer/y/a.csv", f"{HEADER}\n{ROW}\n".encode()),
             ("landing/a.txt", b"x")]
    routes = {r.path: r for r in gate.routes(gate.verdicts(_landing(spark, files))).collect()}
    assert routes["landing/customer/y/a.csv"].destination == "bronze/customer/a.csv"
    assert routes["landing/customer/y/a.csv"].kept and not routes["landing/customer/x/a.csv"].kept
    assert routes["landing/a.txt"].destination == "rejected/unknown/a.txt"


def _python_verdict(path, size, content):
    errs, parts = [], path.split("/")
    entity = parts[1] if len(parts) >= 3 else None
    if not parts[-1].lower().endswith(".csv"):
        errs.append("bad_extension")
    if len(parts) < 3:
        return entity, errs + ["bad_path"], None
    if entity not in BY_NAME:
        return entity, errs + ["unknown_entity"], None
    if size == 0:
        return entity, errs + ["empty_file"], None
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return entity, errs + ["bad_encoding"], None
    if not text.strip():
        return entity, errs + ["blank_file"], None
    reader = csv.DictReader(io.StringIO(text, newline=""))
    names = reader.fieldnames or []
    if set(BY_NAME[entity].names) - set(names):
        errs.append("missing_columns")
    if len(names) != len(set(names)):
        errs.append("duplicate_columns")
    rows = list(reader)
    if not rows:
        errs.append("no_records")
    return entity, errs, rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gate_matches_python_csv(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    table = pq.read_table(f"{base}/landing_files.parquet").to_pylist()
    got = {r.path: r for r in landing.gate_landing(landing.read_landing(spark, base)).collect()}
    records = landing.landing_csv_records(spark, base).collect()
    by_file: dict[str, dict[int, dict]] = {}
    for r in records:
        by_file.setdefault(r.path, {})[r.record_no] = dict(r.fields)
    for row in table:
        entity, errors, rows = _python_verdict(row["path"], row["size"], row["content"])
        g = got[row["path"]]
        assert (g.entity, list(g.errors)) == (entity, errors), row["path"]
        if rows is not None:
            assert g.record_count == len(rows)
        if not errors:
            expected = {i + 1: {k: (v if v != "" else None) for k, v in r.items() if k is not None}
                        for i, r in enumerate(rows)}
            for i, rec in expected.items():
                # Python's csv fills short rows with None, as the parsed map does.
                assert by_file[row["path"]][i] == rec, (row["path"], i)


def test_landing_to_bronze_appends_kept_files(spark, sf01, fresh_lake):
    before = spark.read.parquet(f"{sf01}/bronze_transaction.parquet").count()
    loaded = landing.landing_to_bronze_transaction(spark, sf01)
    expected_new = (
        landing.landing_csv_records(spark, sf01)
        .join(landing.file_route(spark, sf01).where("valid AND kept"), "path")
        .where(F.col("entity") == "transaction")
        .count()
    )
    assert loaded.count() == before + expected_new
    again = landing.landing_to_bronze_transaction(spark, sf01)
    assert again.count() == before + expected_new, "routing the same files again replaces their rows"
