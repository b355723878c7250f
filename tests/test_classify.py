"""Row validation: check order, repeated keys, NULL-tolerant rules, audit counts."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from bronze_rows import bronze_frame
from ledgerlake.contracts import ENTITIES, contract
from ledgerlake.operators.classify import REASON, audit_frame, classify
from ledgerlake.plans import validation

GOOD_TXN = {
    "transaction_id": "T1", "customer_id": "C1", "account_id": "A1", "product_id": "P1",
    "transaction_date": "2025-01-05", "transaction_type": "BUY", "quantity": "2", "price": "10.00",
    "amount": "20.00", "currency": "INR", "status": "COMPLETED", "updated_at": "2025-01-05 09:00:00",
}
GOOD_ACCOUNT = {
    "account_id": "A1", "customer_id": "C1", "account_type": "SAVINGS", "account_status": "ACTIVE",
    "opening_date": "2025-01-01", "balance": "10.00", "currency": "INR", "updated_at": "2025-01-05 09:00:00",
}


def _reasons(spark, entity, rows):
    c = contract(entity)
    out = classify(bronze_frame(spark, entity, rows), c).select(c.key, REASON).collect()
    return sorted((r[0] if r[0] is not None else "", r[1] or "silver") for r in out)


def txn(**changes):
    return {**GOOD_TXN, **changes}


def acct(**changes):
    return {**GOOD_ACCOUNT, **changes}


def test_identical_rows_are_both_duplicate(spark):
    assert _reasons(spark, "transaction", [txn(), txn()]) == [("T1", "duplicate"), ("T1", "duplicate")]


def test_required_failure_wins_and_twin_survives(spark):
    got = _reasons(spark, "transaction", [txn(), txn(customer_id="  ")])
    assert got == [("T1", "null"), ("T1", "silver")]


def test_twin_breaking_only_a_rule_takes_both_down(spark):
    got = _reasons(spark, "transaction", [txn(), txn(amount="-5")])
    assert got == [("T1", "duplicate"), ("T1", "duplicate")]


def test_null_keys_are_null_not_duplicate(spark):
    got = _reasons(spark, "transaction", [txn(transaction_id=None), txn(transaction_id=None)])
    assert got == [("", "null"), ("", "null")]


def test_null_rule_inputs_pass(spark):
    got = _reasons(spark, "account", [acct(account_status=None), acct(account_id="A2", balance=None)])
    assert got == [("A1", "silver"), ("A2", "silver")]


def test_null_balance_with_unknown_status_fails(spark):
    assert _reasons(spark, "account", [acct(balance=None, account_status="DORMANT")]) == [("A1", "business_rule")]


@pytest.mark.parametrize("status", ["completed", " PENDING", "CANCELLED", "Failed"])
def test_status_compares_exactly(spark, status):
    assert _reasons(spark, "transaction", [txn(status=status)]) == [("T1", "business_rule")]


def test_impossible_required_date_is_null_but_optional_date_stays(spark):
    assert _reasons(spark, "transaction", [txn(transaction_date="2030-02-30")]) == [("T1", "null")]
    c = contract("account")
    row = classify(bronze_frame(spark, "account", [acct(opening_date="2030-02-30")]), c).first()
    assert row[REASON] is None and row["opening_date"] is None


def test_quantity_forms(spark):
    rows = [txn(transaction_id="T1", quantity="10.5"), txn(transaction_id="T2", quantity="0.5"),
            txn(transaction_id="T3", quantity="1e2")]
    assert _reasons(spark, "transaction", rows) == [("T1", "silver"), ("T2", "business_rule"), ("T3", "silver")]
    c = contract("transaction")
    q = {r[0]: r[1] for r in classify(bronze_frame(spark, "transaction", rows), c).select(c.key, "quantity").collect()}
    assert q == {"T1": 10, "T2": 0, "T3": None}


def test_nan_amount_and_tab_name_pass(spark):
    assert _reasons(spark, "transaction", [txn(amount="NaN")]) == [("T1", "silver")]
    assert _reasons(spark, "customer", [{"customer_id": "C1", "customer_name": "\t", "email": "a@b"}]) == [
        ("C1", "silver")]


def test_zero_quantity_price_amount(spark):
    rows = [txn(transaction_id="T1", quantity="0"), txn(transaction_id="T2", price="0"),
            txn(transaction_id="T3", amount="0")]
    assert _reasons(spark, "transaction", rows) == [("T1", "business_rule"), ("T2", "silver"), ("T3", "silver")]


def test_padded_key_is_a_different_key(spark):
    assert _reasons(spark, "transaction", [txn(), txn(transaction_id=" T1")]) == [(" T1", "silver"), ("T1", "silver")]


def test_outcomes_sum_to_source(spark, sf01):
    for c in ENTITIES:
        bronze = spark.read.parquet(f"{sf01}/bronze_{c.entity}.parquet")
        row = audit_frame(classify(bronze, c), c).first()
        assert row.source_count == bronze.count()
        assert row.null_count + row.duplicate_count + row.business_rule_count + row.silver_count == row.source_count


@pytest.mark.parametrize("entity", [c.entity for c in ENTITIES])
def test_silver_matches_cross_check_sql(spark, sf01, entity):
    sql = getattr(validation, f"VALIDATE_{entity.upper()}_SQL")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW bronze_{entity} AS SELECT * FROM '{sf01}/bronze_{entity}.parquet'")
    expected = con.execute(f"SELECT count(*), count(DISTINCT {contract(entity).key}) FROM ({sql})").fetchone()
    c = contract(entity)
    silver = validation.silver_frame(spark, sf01, entity)
    got = silver.agg(F.count(F.lit(1)), F.count_distinct(c.key)).first()
    assert tuple(got) == expected
    assert got[0] == got[1], "Silver keys must be unique"
    # Row-level equality on every column, rendered as text.
    cols = ", ".join(f"CAST({n} AS VARCHAR)" for n in c.names)
    exp_rows = sorted(con.execute(f"SELECT {cols} FROM ({sql})").fetchall(), key=repr)
    text = [F.col(n).cast("string") if c.kind(n) not in ("timestamp", "double") else
            (F.date_format(n, "yyyy-MM-dd HH:mm:ss") if c.kind(n) == "timestamp" else F.col(n)) for n in c.names]
    got_rows = silver.select(*text).collect()
    exp_norm = sorted([tuple(_norm(v) for v in r) for r in exp_rows], key=repr)
    got_norm = sorted([tuple(_norm(v) for v in r) for r in got_rows], key=repr)
    assert got_norm == exp_norm


def _norm(v):
    if v is None:
        return None
    try:
        f = float(v)
        return "nan" if f != f else round(f, 6)
    except (TypeError, ValueError):
        return str(v)


def test_bronze_to_silver_audit_matches_cross_check_sql(spark, sf01, fresh_lake):
    con = duckdb.connect()
    for c in ENTITIES:
        con.execute(f"CREATE VIEW bronze_{c.entity} AS SELECT * FROM '{sf01}/bronze_{c.entity}.parquet'")
    expected = {r[0]: r[1:] for r in con.execute(validation.BRONZE_TO_SILVER_SQL).fetchall()}
    got = {r[0]: tuple(r[1:6]) for r in validation.bronze_to_silver(spark, sf01).collect()}
    assert got == expected


def test_retry_of_a_run_adds_no_quarantine_rows(spark, sf001, fresh_lake):
    c = contract("product")
    lake = validation.layout(spark, sf001)
    run = validation.Run.start()
    bronze = validation.read_bronze(spark, sf001, "product")
    validation.validate_frame(bronze, c, lake, run)
    first = spark.read.parquet(lake.quarantine("product")).count()
    validation.validate_frame(bronze, c, lake, run)
    assert spark.read.parquet(lake.quarantine("product")).count() == first
    validation.validate_frame(bronze, c, lake, validation.Run.start())
    assert spark.read.parquet(lake.quarantine("product")).count() == 2 * first


def test_bad_header_fails_before_any_write(spark, sf001, tmp_path):
    base = sf001
    broken = tmp_path / "broken"
    for c in ENTITIES:
        df = spark.read.parquet(f"{base}/bronze_{c.entity}.parquet")
        if c.entity == "portfolio":
            df = df.withColumn("extra_column", F.lit("x"))
        df.write.parquet(str(broken / f"bronze_{c.entity}.parquet"))
    with pytest.raises(ValueError, match="extra_column"):
        validation.bronze_to_silver(spark, str(broken))
    lake = validation.layout(spark, str(broken))
    assert not os.path.exists(lake.silver("customer"))


def test_datatype_check_is_opt_in(spark, fresh_lake):
    rows = [txn(transaction_id="T1", quantity="1e2"), txn(transaction_id="T2"), txn(transaction_id="T3", price="n/a")]
    c = contract("transaction")
    off = {r[0]: r[1] for r in classify(bronze_frame(spark, "transaction", rows), c).select(c.key, REASON).collect()}
    assert off == {"T1": None, "T2": None, "T3": None}
    on = classify(bronze_frame(spark, "transaction", rows), c, datatype_check=True)
    assert {r[0]: r[1] for r in on.select(c.key, REASON).collect()} == {"T1": "datatype", "T2": None, "T3": "datatype"}
    lake = validation.layout(spark, "/made-up/input")
    counts = validation.validate_frame(bronze_frame(spark, "transaction", rows), c, lake, validation.Run.start(),
                                       datatype_check=True)
    assert counts["datatype_count"] == 2 and counts["silver_count"] == 1


def test_gold_trims_fact_ids_so_padded_twins_collide(spark):
    from ledgerlake.operators.marts import gold_projection

    c = contract("transaction")
    silver = classify(bronze_frame(spark, "transaction", [txn(), txn(transaction_id=" T1")]), c)
    fact = gold_projection(silver.where(F.col(REASON).isNull()).select(*c.names), c)
    assert sorted(r.transaction_id for r in fact.collect()) == ["T1", "T1"]
    dim = gold_projection(classify(bronze_frame(spark, "customer", [
        {"customer_id": " C1", "customer_name": " Ann ", "email": " A@B.C "}]), contract("customer"))
        .select(*contract("customer").names), contract("customer")).first()
    assert (dim.customer_id, dim.customer_name, dim.email) == (" C1", "Ann", "a@b.c")


def test_datatype_audit_counts_unparseable_values(spark, sf01, fresh_lake):
    rows = {r.entity: r for r in validation.datatype_audit(spark, sf01).collect()}
    default = {r.entity: r for r in validation.bronze_to_silver(spark, sf01).collect()}
    for entity, r in rows.items():
        assert r.null_count + r.duplicate_count + r.business_rule_count + r.silver_count + r.datatype_count == \
            r.source_count
        assert r.silver_count <= default[entity].silver_count
    assert sum(r.datatype_count for r in rows.values()) > 0
