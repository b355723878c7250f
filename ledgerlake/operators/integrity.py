"""Cross-table consistency checks on Silver.

Foreign keys are not enforced at load time; these operators report the rows
that break the relations the data should keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.casting import money
from ledgerlake.functions.text import upper_trim
from ledgerlake.operators.marts import finite, lookup_join


def orphans(child: DataFrame, entity: str, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Foreign-key values of ``child`` naming no ``parent`` row, with their row counts.

    The child is aggregated to one row per value first (a hot customer costs
    one partial count per task), then anti-joined to the parent's keys.
    """
    counts = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("orphan_rows"))
    keys = parent.select(F.col(parent_key).alias(column)).distinct()
    return counts.join(keys, column, "left_anti").select(
        F.lit(entity).alias("entity"), F.lit(column).alias("column_name"),
        F.col(column).alias("key_value"), "orphan_rows",
    )


def currency_mismatches(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions booked in another currency than their account's (both normalized)."""
    acct = accounts.select("account_id", upper_trim(F.col("currency")).alias("account_currency"))
    rows = transactions.select(
        "transaction_id", "account_id", upper_trim(F.col("currency")).alias("transaction_currency")
    )
    joined = lookup_join(rows, acct, "account_id")
    return joined.where(
        F.col("account_currency").isNotNull()
        & F.col("transaction_currency").isNotNull()
        & (F.col("account_currency") != F.col("transaction_currency"))
    ).select("transaction_id", "account_id", "transaction_currency", "account_currency")


def amount_mismatches(transactions: DataFrame) -> DataFrame:
    """Transactions whose amount differs from quantity times price, in exact decimals."""
    price = money(F.col("price"))
    amount = money(F.col("amount"))
    expected = (F.col("quantity").cast("decimal(10,0)") * F.col("price_d")).cast("decimal(38,2)")
    return (
        transactions.where(
            F.col("quantity").isNotNull() & finite(F.col("price")) & finite(F.col("amount"))
        )
        .select("transaction_id", "quantity", price.alias("price_d"), amount.alias("amount_d"))
        .where(F.col("price_d").isNotNull() & F.col("amount_d").isNotNull())
        .withColumn("expected_amount", expected)
        .where(F.col("amount_d") != F.col("expected_amount"))
        .select(
            "transaction_id", "quantity", F.col("price_d").alias("price"), F.col("amount_d").alias("amount"),
            "expected_amount",
            (F.col("amount_d").cast("decimal(38,2)") - F.col("expected_amount")).cast("decimal(38,2)").alias("difference"),
        )
    )
