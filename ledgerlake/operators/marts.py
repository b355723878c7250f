"""Gold: dimensions, the transaction fact, a calendar and star-schema reports.

Gold tables are projections of Silver with light text clean-up; they keep
natural keys and no history. Reports aggregate money in decimal(18,2)
(rounded half-up, NaN and infinities left out), so sums are exact and do not
depend on how partitions are combined.

Joins from the fact to dimensions go through ``lookup_join``: the dimension
is reduced to one row per id (ids matching several rows give NULL), then
broadcast only if its measured size fits the configured limit. The fact is
never shuffled for a dimension that fits; for one that does not, the shuffle
join relies on adaptive execution to split the hot customer's partition.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.contracts import Contract
from ledgerlake.functions.casting import money_total
from ledgerlake.functions.text import lower_trim, trim_spaces, upper_trim
from ledgerlake.operators.classify import sized_broadcast
from ledgerlake.operators.profiling import approx_distinct


def gold_projection(silver: DataFrame, c: Contract, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver rows with the contract's Gold clean-up and the columns in ``keep``; one row per Silver row."""
    cols: list[Column] = []
    for name in c.names:
        col = F.col(name)
        if name in c.gold_upper:
            col = upper_trim(col)
        elif name in c.gold_lower:
            col = lower_trim(col)
        elif name in c.gold_trim:
            col = trim_spaces(col)
        cols.append(col.alias(name))
    return silver.select(*cols, *keep)


def calendar(fact: DataFrame) -> DataFrame:
    """One row per day from the first to the last transaction date, both included."""
    bounds = fact.agg(F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    d = F.col("date")
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).alias("date_key"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        (F.weekday(d) + 1).alias("iso_weekday"),
    )


def money_sum(c: Column | str, alias: str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return money_total(col).alias(alias)


def unique_lookup(dim: DataFrame, key: str, value: str) -> DataFrame:
    """One row per id with its value; ids that occur on several rows map to NULL."""
    return dim.groupBy(key).agg(
        F.when(F.count(F.lit(1)) == 1, F.first(value)).alias(value)
    )


def lookup_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join a per-id lookup, broadcasting it only when its measured size fits."""
    spark = rows.sparkSession
    lookup = lookup.persist(StorageLevel.MEMORY_AND_DISK)
    width = sum(F.coalesce(F.length(F.col(c).cast("string")), F.lit(0)) for c in lookup.columns)
    n, size = lookup.agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return rows.join(sized_broadcast(lookup, spark, int(size) + 48 * int(n)), on=key, how="left")


def star_report(fact: DataFrame, dim_product: DataFrame, dim_account: DataFrame) -> DataFrame:
    rows = fact.select("transaction_date", "product_id", "account_id", "currency", "amount")
    rows = lookup_join(rows, unique_lookup(dim_product, "product_id", "product_type"), "product_id")
    rows = lookup_join(rows, unique_lookup(dim_account, "account_id", "account_type"), "account_id")
    return rows.groupBy(
        F.date_format("transaction_date", "yyyy-MM").alias("month"), "product_type", "account_type", "currency"
    ).agg(F.count(F.lit(1)).alias("transaction_count"), money_sum("amount", "amount_total"))


def daily_portfolio_summary(dim_portfolio: DataFrame) -> DataFrame:
    return dim_portfolio.groupBy("valuation_date", "portfolio_type", "currency").agg(
        F.count(F.lit(1)).alias("portfolio_count"), money_sum("total_value", "total_value_sum")
    )


def daily_transaction_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("transaction_date", "currency", "status").agg(
        F.count(F.lit(1)).alias("transaction_count"), money_sum("amount", "amount_total")
    )


def product_monthly_volume(fact: DataFrame) -> DataFrame:
    return fact.groupBy(
        "product_id", F.date_format("transaction_date", "yyyy-MM").alias("month"), "currency"
    ).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(F.col("quantity").cast("long")).alias("quantity_total"),
        money_sum("amount", "amount_total"),
    )


def customer_transaction_totals(fact: DataFrame) -> DataFrame:
    """Per customer and currency; partial aggregation absorbs the hot corporate customer."""
    return fact.groupBy("customer_id", "currency").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(F.col("status") == "COMPLETED").alias("completed_count"),
        money_sum("amount", "amount_total"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )


def top_customers(fact: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` customers by amount per currency.

    The rank filter lets Spark insert a partial per-group limit before the
    shuffle to the currency partitions, so each task ships at most ``k``
    rows per currency instead of every customer total.
    """
    totals = (
        fact.where(F.col("currency").isNotNull())
        .groupBy("currency", "customer_id")
        .agg(money_sum("amount", "amount_total"))
        .where(F.col("amount_total").isNotNull())
    )
    w = Window.partitionBy("currency").orderBy(F.col("amount_total").desc(), F.col("customer_id").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("currency", F.col("rank").cast("int").alias("rank"), "customer_id", "amount_total")
    )


def customer_360(dim_customer: DataFrame, dim_account: DataFrame, dim_portfolio: DataFrame,
                 fact: DataFrame) -> DataFrame:
    """Per customer: counts of accounts, portfolios and transactions, and the last date.

    Each child table is aggregated to one row per customer before any join,
    so the joins carry one row per customer, never the raw fact rows.
    """
    accounts = dim_account.groupBy("customer_id").agg(F.count(F.lit(1)).alias("account_count"))
    portfolios = dim_portfolio.groupBy("customer_id").agg(F.count(F.lit(1)).alias("portfolio_count"))
    txns = fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.max("transaction_date").alias("last_transaction_date")
    )
    out = (
        dim_customer.select("customer_id")
        .join(accounts, "customer_id", "left")
        .join(portfolios, "customer_id", "left")
        .join(txns, "customer_id", "left")
    )
    return out.select(
        "customer_id",
        F.coalesce("account_count", F.lit(0)).alias("account_count"),
        F.coalesce("portfolio_count", F.lit(0)).alias("portfolio_count"),
        F.coalesce("transaction_count", F.lit(0)).alias("transaction_count"),
        "last_transaction_date",
    )


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def amount_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile per currency (Greenwald-Khanna sketch).

    With ``accuracy`` 10000 the rank error is at most n/10000.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        fact.where(finite(F.col("amount")))
        .groupBy("currency")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("currency", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def distinct_customers_daily(fact: DataFrame, lg_k: int = 14) -> DataFrame:
    return fact.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        approx_distinct("customer_id", lg_k).alias("distinct_customers"),
    )


def heavy_customers(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all fact rows.

    Counts come from a combining aggregate (one partial count per task and
    customer), which is exact and as cheap as a frequency sketch here.
    """
    counts = fact.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    total = fact.agg(F.count(F.lit(1)).alias("n"))
    n = total.first()["n"]
    if not n:
        return counts.where(F.lit(False)).select(
            "customer_id", F.lit(0.0).alias("estimated_rows"), F.lit(0.0).alias("share")
        )
    return counts.where(F.col("rows") >= F.lit(share * n)).select(
        "customer_id",
        F.col("rows").cast("double").alias("estimated_rows"),
        (F.col("rows") / F.lit(float(n))).alias("share"),
    )
