"""Approximate reports within their stated bounds; version jobs against plain Python."""

import math
from collections import Counter, defaultdict

import pytest

from ledgerlake.contracts import ENTITIES
from ledgerlake.plans import gold, quality


@pytest.fixture(scope="module")
def fact_rows(spark, sf01):
    return gold.fact_transaction(spark, sf01).collect()


def test_distinct_customers_within_five_percent(spark, sf01, fact_rows):
    exact = defaultdict(set)
    for r in fact_rows:
        if r.customer_id is not None:
            exact[r.transaction_date].add(r.customer_id)
    for r in gold.approx_distinct_customers_daily(spark, sf01).collect():
        n = len(exact[r.transaction_date])
        assert abs(r.distinct_customers - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf01, fact_rows):
    groups = defaultdict(list)
    for r in fact_rows:
        if r.amount is not None and math.isfinite(r.amount):
            groups[r.currency].append(r.amount)
    for r in gold.approx_amount_quantiles(spark, sf01).collect():
        values = sorted(groups[r.currency])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_customers_bounds(spark, sf01, fact_rows):
    n = len(fact_rows)
    counts = Counter(r.customer_id for r in fact_rows)
    got = {r.customer_id: r for r in gold.approx_heavy_customers(spark, sf01).collect()}
    for cid, k in counts.items():
        if k >= 0.01 * n:
            assert cid in got and abs(got[cid].estimated_rows - k) <= 0.001 * n
        if k < 0.009 * n:
            assert cid not in got


def test_column_profile_within_five_percent(spark, sf01):
    exact = {(r.entity, r.column_name): r.distinct_values for r in quality.data_quality_scorecard(spark, sf01).collect()}
    for r in quality.approx_column_profile(spark, sf01).collect():
        n = exact[(r.entity, r.column_name)]
        assert abs(r.approx_distinct - n) <= 0.05 * n


def test_every_entity_has_a_contract():
    assert [c.entity for c in ENTITIES] == ["customer", "account", "product", "transaction", "portfolio"]
