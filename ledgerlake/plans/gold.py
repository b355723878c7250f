"""Silver to Gold: publish dimensions and the fact, register them, report on them.

Publishing jobs overwrite their Gold folder and return what was written.
Report jobs build on the same Gold projections lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.contracts import ENTITIES, contract
from ledgerlake.operators import marts
from ledgerlake.plans.validation import (
    LakeLayout,
    Run,
    layout,
    run_validation,
    silver_frame,
    silver_sql,
    validate_frame,
)
from ledgerlake.sources.sinks import ensure_database, read_back, register_table, write_run_partitions, write_snapshot
from ledgerlake.sources.tables import read_bronze

GOLD_DATABASE = "gold"


def gold_frame(spark: SparkSession, base_dir: str, entity: str) -> DataFrame:
    """The Gold projection of an entity's Silver rows, as a lazy plan."""
    return marts.gold_projection(silver_frame(spark, base_dir, entity), contract(entity))


def _publish(spark: SparkSession, df: DataFrame, lake: LakeLayout, table: str) -> DataFrame:
    write_snapshot(df, lake.gold(table))
    return read_back(spark, lake.gold(table))


def publish_entity(spark: SparkSession, base_dir: str, entity: str) -> DataFrame:
    """Write an entity's Gold table and return it as stored."""
    return _publish(spark, gold_frame(spark, base_dir, entity), layout(spark, base_dir), contract(entity).gold_table)


def dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_entity(spark, base_dir, "customer")


def fact_transaction(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_entity(spark, base_dir, "transaction")


def dim_account(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_entity(spark, base_dir, "account")


def dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_entity(spark, base_dir, "product")


def dim_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_entity(spark, base_dir, "portfolio")


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return _publish(spark, marts.calendar(gold_frame(spark, base_dir, "transaction")),
                    layout(spark, base_dir), "dim_date")


def daily_portfolio_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.daily_portfolio_summary(gold_frame(spark, base_dir, "portfolio"))


def star_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.star_report(
        gold_frame(spark, base_dir, "transaction"),
        gold_frame(spark, base_dir, "product"),
        gold_frame(spark, base_dir, "account"),
    )


def customer_360(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.customer_360(
        gold_frame(spark, base_dir, "customer"),
        gold_frame(spark, base_dir, "account"),
        gold_frame(spark, base_dir, "portfolio"),
        gold_frame(spark, base_dir, "transaction"),
    )


def daily_transaction_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.daily_transaction_summary(gold_frame(spark, base_dir, "transaction"))


def product_monthly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.product_monthly_volume(gold_frame(spark, base_dir, "transaction"))


def top_customers_by_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.top_customers(gold_frame(spark, base_dir, "transaction"), k=100)


def customer_transaction_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.customer_transaction_totals(gold_frame(spark, base_dir, "transaction"))


def approx_distinct_customers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.distinct_customers_daily(gold_frame(spark, base_dir, "transaction"))


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.amount_quantiles(gold_frame(spark, base_dir, "transaction"))


def approx_heavy_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.heavy_customers(gold_frame(spark, base_dir, "transaction"))


def build_gold(spark: SparkSession, lake: LakeLayout) -> dict[str, str]:
    """Write every Gold table from the Silver folders of ``lake``; return table to path."""
    silver = {c.entity: read_back(spark, lake.silver(c.entity)) for c in ENTITIES}
    tables = {contract(e).gold_table: marts.gold_projection(df, contract(e)) for e, df in silver.items()}
    for name, df in tables.items():
        write_snapshot(df, lake.gold(name))
    fact = read_back(spark, lake.gold("fact_transaction"))
    write_snapshot(marts.calendar(fact), lake.gold("dim_date"))
    write_snapshot(marts.daily_portfolio_summary(read_back(spark, lake.gold("dim_portfolio"))),
                   lake.gold("daily_portfolio_summary"))
    names = [*tables, "dim_date", "daily_portfolio_summary"]
    return {n: lake.gold(n) for n in names}


def register_gold(spark: SparkSession, lake: LakeLayout, tables: dict[str, str]) -> DataFrame:
    """Register Gold tables in the ``gold`` database; report rows and columns as the catalog sees them."""
    ensure_database(spark, GOLD_DATABASE, lake.table("catalog", f"{GOLD_DATABASE}.db"))
    rows = []
    for name, path in sorted(tables.items()):
        register_table(spark, GOLD_DATABASE, name, path)
        registered = spark.table(f"{GOLD_DATABASE}.{name}")
        rows.append(registered.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(registered.columns)).alias("column_count")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def silver_to_gold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate customer and transaction into Silver, then publish their two Gold tables."""
    lake = layout(spark, base_dir)
    run = Run.start()
    bronze = {e: read_bronze(spark, base_dir, e) for e in ("customer", "transaction")}
    for e in ("customer", "transaction"):
        validate_frame(bronze[e], contract(e), lake, run)
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
    counts = []
    for e in ("customer", "transaction"):
        table = contract(e).gold_table
        write_snapshot(marts.gold_projection(read_back(spark, lake.silver(e)), contract(e)), lake.gold(table))
        counts.append((table, read_back(spark, lake.gold(table)).count()))
    return spark.createDataFrame(counts, schema)


def gold_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate all entities, publish every Gold table, register them by name."""
    lake = layout(spark, base_dir)
    bronze = {c.entity: read_bronze(spark, base_dir, c.entity) for c in ENTITIES}
    run_validation(spark, bronze, lake, Run.start())
    return register_gold(spark, lake, build_gold(spark, lake))


def fact_partitioned_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the fact with one folder per transaction month; months present are replaced."""
    lake = layout(spark, base_dir)
    fact = gold_frame(spark, base_dir, "transaction").withColumn(
        "txn_month", F.date_format("transaction_date", "yyyy-MM")
    )
    path = lake.gold("fact_transaction_by_month")
    write_run_partitions(fact, path, ("txn_month",))
    # An explicit schema keeps month folders as text instead of inferring types from their names.
    schema = T.StructType([*fact.schema.fields])
    return spark.read.schema(schema).parquet(path).select(*contract("transaction").names, "txn_month")


# Cross-check SQL (DuckDB) for the Gold reports, over the Bronze tables
# registered as views under their names. Gold rows are Silver rows
# (see validation.silver_sql) with the contract's text clean-up.

def gold_sql(entity: str) -> str:
    c = contract(entity)
    cols = []
    for n in c.names:
        if n in c.gold_upper:
            cols.append(f"upper(trim({n}, ' ')) AS {n}")
        elif n in c.gold_lower:
            cols.append(f"lower(trim({n}, ' ')) AS {n}")
        elif n in c.gold_trim:
            cols.append(f"trim({n}, ' ') AS {n}")
        else:
            cols.append(n)
    return f"SELECT {', '.join(cols)} FROM ({silver_sql(c)})"


def _money(col: str) -> str:
    return f"TRY_CAST({col} AS DECIMAL(18,2))"


FACT_SQL = gold_sql("transaction")

DAILY_TRANSACTION_SUMMARY_SQL = f"""
SELECT transaction_date, currency, status, count(*) AS transaction_count, sum({_money('amount')}) AS amount_total
FROM ({FACT_SQL}) GROUP BY ALL"""

PRODUCT_MONTHLY_VOLUME_SQL = f"""
SELECT product_id, strftime(transaction_date, '%Y-%m') AS month, currency, count(*) AS transaction_count,
       sum(quantity)::BIGINT AS quantity_total, sum({_money('amount')}) AS amount_total
FROM ({FACT_SQL}) GROUP BY ALL"""

CUSTOMER_TRANSACTION_TOTALS_SQL = f"""
SELECT customer_id, currency, count(*) AS transaction_count, count(*) FILTER (WHERE status = 'COMPLETED') AS completed_count,
       sum({_money('amount')}) AS amount_total, min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM ({FACT_SQL}) GROUP BY ALL"""

TOP_CUSTOMERS_BY_AMOUNT_SQL = f"""
WITH t AS (SELECT currency, customer_id, sum({_money('amount')}) AS amount_total
           FROM ({FACT_SQL}) WHERE currency IS NOT NULL GROUP BY ALL HAVING sum({_money('amount')}) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY currency ORDER BY amount_total DESC, customer_id ASC) AS rank FROM t)
SELECT currency, rank::INTEGER AS rank, customer_id, amount_total FROM r WHERE rank <= 100"""

STAR_QUERY_SQL = f"""
WITH p AS (SELECT product_id, CASE WHEN count(*) = 1 THEN any_value(product_type) END AS product_type
           FROM ({gold_sql('product')}) GROUP BY product_id),
a AS (SELECT account_id, CASE WHEN count(*) = 1 THEN any_value(account_type) END AS account_type
      FROM ({gold_sql('account')}) GROUP BY account_id)
SELECT strftime(f.transaction_date, '%Y-%m') AS month, p.product_type, a.account_type, f.currency,
       count(*) AS transaction_count, sum({_money('f.amount')}) AS amount_total
FROM ({FACT_SQL}) f LEFT JOIN p USING (product_id) LEFT JOIN a USING (account_id)
GROUP BY ALL"""

CUSTOMER_360_SQL = f"""
WITH a AS (SELECT customer_id, count(*) AS n FROM ({gold_sql('account')}) GROUP BY 1),
p AS (SELECT customer_id, count(*) AS n FROM ({gold_sql('portfolio')}) GROUP BY 1),
t AS (SELECT customer_id, count(*) AS n, max(transaction_date) AS last_date FROM ({FACT_SQL}) GROUP BY 1)
SELECT d.customer_id, coalesce(a.n, 0) AS account_count, coalesce(p.n, 0) AS portfolio_count,
       coalesce(t.n, 0) AS transaction_count, t.last_date AS last_transaction_date
FROM ({gold_sql('customer')}) d LEFT JOIN a USING (customer_id) LEFT JOIN p USING (customer_id)
LEFT JOIN t USING (customer_id)"""

DAILY_PORTFOLIO_SUMMARY_SQL = f"""
SELECT valuation_date, portfolio_type, currency, count(*) AS portfolio_count, sum({_money('total_value')}) AS total_value_sum
FROM ({gold_sql('portfolio')}) GROUP BY ALL"""

DIM_DATE_SQL = f"""
WITH b AS (SELECT min(transaction_date) AS lo, max(transaction_date) AS hi FROM ({FACT_SQL})),
d AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM b WHERE lo IS NOT NULL)
SELECT (year(date) * 10000 + month(date) * 100 + day(date))::INTEGER AS date_key, date, year(date)::INTEGER AS year,
       quarter(date)::INTEGER AS quarter, month(date)::INTEGER AS month, day(date)::INTEGER AS day,
       isodow(date)::INTEGER AS iso_weekday
FROM d"""

DIM_CUSTOMER_SQL = gold_sql("customer")
DIM_ACCOUNT_SQL = gold_sql("account")
DIM_PRODUCT_SQL = gold_sql("product")
DIM_PORTFOLIO_SQL = gold_sql("portfolio")
FACT_TRANSACTION_SQL = FACT_SQL


def gold_key_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold ids carried by more than one Silver row once trimmed, with their raw variants.

    Silver keys are unique as raw text, but Gold trims ids, so ``T1`` and
    `` T1`` meet in the fact. A collision needs a padded key, so only the
    trimmed values of padded keys (a small, measured set) are looked up in
    Silver; keys are never grouped as a whole.
    """
    frames = []
    for c in ENTITIES:
        if c.key not in c.gold_trim:
            continue
        silver = silver_frame(spark, base_dir, c.entity).select(
            F.col(c.key).alias("raw_key"), F.trim(F.col(c.key)).alias("key_value"))
        padded = silver.where(F.col("raw_key") != F.col("key_value")).select("key_value").distinct()
        hits = marts.lookup_join(silver, padded.withColumn("_padded", F.lit(True)), "key_value")
        frames.append(
            hits.where(F.col("_padded"))
            .groupBy("key_value")
            .agg(F.count(F.lit(1)).alias("silver_rows"), F.array_sort(F.collect_list("raw_key")).alias("raw_keys"))
            .where(F.col("silver_rows") > 1)
            .select(F.lit(c.entity).alias("entity"), F.lit(c.gold_table).alias("gold_table"),
                    "key_value", "silver_rows", "raw_keys")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


GOLD_KEY_COLLISIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{c.entity}' AS entity, '{c.gold_table}' AS gold_table, trim({c.key}, ' ') AS key_value,
       count(*) AS silver_rows, list_sort(list({c.key})) AS raw_keys
FROM ({silver_sql(c)}) GROUP BY 3 HAVING count(*) > 1"""
    for c in ENTITIES if c.key in c.gold_trim
)
