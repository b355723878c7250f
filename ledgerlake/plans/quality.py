"""Data-quality reports over Bronze and Silver, one job per report.

Each job takes the Spark session and the folder holding the input tables and
returns a DataFrame; nothing is written unless the report says so.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.contracts import ENTITIES, LINEAGE_COLUMNS, contract
from ledgerlake.operators import integrity, profiling
from ledgerlake.functions.casting import money_total
from ledgerlake.operators.classify import REASON, REPEATED, REQUIRED_FAILED, typed
from ledgerlake.plans.gold import publish_entity
from ledgerlake.plans.validation import _sql_cast, classified_frame, classified_sql, silver_frame, silver_sql
from ledgerlake.plans.validation import rule_sql as _rule_sql
from ledgerlake.sources.tables import read_bronze


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def typed_cast_transaction(spark: SparkSession, base_dir: str) -> DataFrame:
    c = contract("transaction")
    return typed(read_bronze(spark, base_dir, "transaction"), c, keep=LINEAGE_COLUMNS)


def datatype_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return _union([profiling.datatype_failures(read_bronze(spark, base_dir, c.entity), c) for c in ENTITIES])


def required_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _union([profiling.required_profile(read_bronze(spark, base_dir, c.entity), c) for c in ENTITIES])


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return _union([profiling.duplicate_key_profile(read_bronze(spark, base_dir, c.entity), c) for c in ENTITIES])


def _rule_violations(spark: SparkSession, base_dir: str, entity: str) -> DataFrame:
    return profiling.rule_violations(read_bronze(spark, base_dir, entity), contract(entity))


def account_rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule_violations(spark, base_dir, "account")


def product_rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule_violations(spark, base_dir, "product")


def transaction_rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule_violations(spark, base_dir, "transaction")


def portfolio_rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule_violations(spark, base_dir, "portfolio")


def data_quality_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return _union([profiling.scorecard(read_bronze(spark, base_dir, c.entity), c) for c in ENTITIES])


def approx_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return _union([profiling.approx_profile(read_bronze(spark, base_dir, c.entity), c) for c in ENTITIES])


def _published_gold(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {c.entity: publish_entity(spark, base_dir, c.entity) for c in ENTITIES}


def _one_row_per_entity(frames: list[DataFrame]) -> DataFrame:
    """Put the figures that several one-row frames hold of an entity into one row."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return rows.groupBy("entity").agg(*[F.max(c).alias(c) for c in rows.columns if c != "entity"])


def layer_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish Gold, then count the rows of every stage and of the stored Gold tables."""
    return count_layers(spark, base_dir, _published_gold(spark, base_dir))


def count_layers(spark: SparkSession, base_dir: str, gold: dict[str, DataFrame]) -> DataFrame:
    """Rows surviving each validation stage, beside the rows of the given Gold tables (by entity)."""
    frames = []
    for c in ENTITIES:
        entity = F.lit(c.entity).alias("entity")
        req_ok = ~F.col(REQUIRED_FAILED)
        counts = classified_frame(spark, base_dir, c.entity).agg(
            F.count(F.lit(1)).alias("bronze_rows"),
            F.count_if(req_ok).alias("passed_required"),
            F.count_if(req_ok & ~F.col(REPEATED)).alias("passed_duplicate"),
            F.count_if(F.col(REASON).isNull()).alias("silver_rows"),
        )
        frames += [counts.select(entity, "*"), gold[c.entity].agg(F.count(F.lit(1)).alias("gold_rows")).select(entity, "*")]
    return _one_row_per_entity(frames)


def quarantine_index(spark: SparkSession, base_dir: str) -> DataFrame:
    frames = []
    for c in ENTITIES:
        frames.append(
            classified_frame(spark, base_dir, c.entity)
            .where(F.col(REASON).isNotNull())
            .select(F.lit(c.entity).alias("entity"), F.col(c.key).alias("key_value"),
                    "source_file", "file_time", REASON)
        )
    return _union(frames)


def quarantine_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per entity, file and reason; one aggregate per entity gives all reasons of a file."""
    frames = []
    for c in ENTITIES:
        per_file = classified_frame(spark, base_dir, c.entity).groupBy("source_file").agg(
            F.count(F.lit(1)).alias("source_rows"),
            *[F.count_if(F.col(REASON) == r).alias(r) for r in ("null", "duplicate", "business_rule")],
        )
        stacked = per_file.selectExpr(
            "source_file", "source_rows",
            "stack(3, 'null', `null`, 'duplicate', `duplicate`, 'business_rule', `business_rule`) "
            "AS (validation_reason, quarantined_rows)",
        )
        frames.append(
            stacked.where(F.col("quarantined_rows") > 0).select(
                F.lit(c.entity).alias("entity"), "source_file", "validation_reason", "quarantined_rows", "source_rows"
            )
        )
    return _union(frames)


def quarantine_daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return (
        classified_frame(spark, base_dir, "transaction")
        .where(F.col(REASON).isNotNull())
        .groupBy("transaction_date", REASON)
        .agg(F.count(F.lit(1)).alias("quarantined_rows"))
    )


def late_arrivals_profile(spark: SparkSession, base_dir: str, late_days: int = 7) -> DataFrame:
    c = contract("transaction")
    t = typed(read_bronze(spark, base_dir, "transaction"), c, keep=LINEAGE_COLUMNS)
    lateness = F.datediff(F.to_date("file_time"), F.col("transaction_date"))
    return t.groupBy("source_file").agg(
        F.min("file_time").alias("file_time"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lateness > late_days).alias("late_rows"),
        F.max(lateness).cast("int").alias("max_lateness_days"),
    )


def referential_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    silver = {c.entity: silver_frame(spark, base_dir, c.entity) for c in ENTITIES}
    frames = []
    for c in ENTITIES:
        for column, parent in c.foreign_keys:
            frames.append(
                integrity.orphans(silver[c.entity], c.entity, column, silver[parent], contract(parent).key)
            )
    return _union(frames)


def currency_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return integrity.currency_mismatches(
        silver_frame(spark, base_dir, "transaction"), silver_frame(spark, base_dir, "account")
    )


def amount_price_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return integrity.amount_mismatches(silver_frame(spark, base_dir, "transaction"))


def layer_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish Gold, then reconcile Bronze, Silver and the stored Gold tables."""
    return reconcile_layers(spark, base_dir, _published_gold(spark, base_dir))


def reconcile_layers(spark: SparkSession, base_dir: str, gold: dict[str, DataFrame]) -> DataFrame:
    """Whether counts balance across layers, and whether the given Gold tables (by entity) sum up to Silver."""
    frames = []
    for c in ENTITIES:
        entity = F.lit(c.entity).alias("entity")
        in_silver = F.col(REASON).isNull()
        measure = F.col(c.measure) if c.measure else F.lit(None).cast("double")
        checked = classified_frame(spark, base_dir, c.entity).agg(
            F.count(F.lit(1)).alias("bronze_rows"),
            F.count_if(in_silver).alias("silver_rows"),
            F.count_if(~in_silver).alias("quarantined_rows"),
            money_total(F.when(in_silver, measure)).cast("decimal(28,2)").alias("silver_sum"),
        )
        stored = gold[c.entity].agg(money_total(measure).cast("decimal(28,2)").alias("gold_sum"))
        frames += [checked.select(entity, "*"), stored.select(entity, "*")]
    return _one_row_per_entity(frames).select(
        "entity", "bronze_rows", "silver_rows", "quarantined_rows",
        (F.col("bronze_rows") == F.col("silver_rows") + F.col("quarantined_rows")).alias("balanced"),
        "silver_sum", "gold_sum",
        F.col("silver_sum").eqNullSafe(F.col("gold_sum")).alias("sums_agree"),
    )


# Cross-check SQL (DuckDB) for the quality reports, over the Bronze tables
# registered as views under their names.

def _required_missing_sql(c) -> list[str]:
    return [f"(({_sql_cast(r, c.kind(r))}) IS NULL OR trim(b.{r}, ' ') = '')" for r in c.required]


def _classified(entity: str) -> str:
    return f"({classified_sql(contract(entity))})"


REQUIRED_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{c.entity}' AS entity, '{r}' AS column_name, count(*) FILTER (WHERE {r} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {r} IS NOT NULL AND trim({r}::VARCHAR, ' ') = '') AS blank_rows
FROM {_classified(c.entity)}"""
    for c in ENTITIES for r in c.required
)

QUARANTINE_INDEX_SQL = " UNION ALL ".join(
    f"""SELECT '{c.entity}' AS entity, {c.key} AS key_value, source_file, file_time, validation_reason
FROM {_classified(c.entity)} WHERE validation_reason IS NOT NULL"""
    for c in ENTITIES
)

QUARANTINE_BY_FILE_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT '{c.entity}' AS entity, source_file, validation_reason, count(*) AS quarantined_rows,
       any_value(n) AS source_rows
FROM (SELECT *, count(*) OVER (PARTITION BY source_file) AS n FROM {_classified(c.entity)})
WHERE validation_reason IS NOT NULL GROUP BY ALL)"""
    for c in ENTITIES
)

QUARANTINE_DAILY_TREND_SQL = f"""
SELECT transaction_date, validation_reason, count(*) AS quarantined_rows
FROM {_classified('transaction')} WHERE validation_reason IS NOT NULL GROUP BY ALL"""

LAYER_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c.entity}' AS entity, count(*) AS bronze_rows,
       count(*) FILTER (WHERE validation_reason IS DISTINCT FROM 'null') AS passed_required,
       count(*) FILTER (WHERE validation_reason IS NULL OR validation_reason = 'business_rule') AS passed_duplicate,
       count(*) FILTER (WHERE validation_reason IS NULL) AS silver_rows,
       count(*) FILTER (WHERE validation_reason IS NULL) AS gold_rows
FROM {_classified(c.entity)}"""
    for c in ENTITIES
)


def _silver(entity: str) -> str:
    return f"({silver_sql(contract(entity))})"


REFERENTIAL_INTEGRITY_SQL = " UNION ALL ".join(
    f"""SELECT '{c.entity}' AS entity, '{col}' AS column_name, ch.{col} AS key_value, count(*) AS orphan_rows
FROM {_silver(c.entity)} ch WHERE ch.{col} IS NOT NULL
  AND ch.{col} NOT IN (SELECT {contract(parent).key} FROM {_silver(parent)})
GROUP BY ALL"""
    for c in ENTITIES for col, parent in c.foreign_keys
)

CURRENCY_CONSISTENCY_SQL = f"""
SELECT t.transaction_id, t.account_id, upper(trim(t.currency, ' ')) AS transaction_currency,
       upper(trim(a.currency, ' ')) AS account_currency
FROM {_silver('transaction')} t JOIN {_silver('account')} a USING (account_id)
WHERE t.currency IS NOT NULL AND a.currency IS NOT NULL
  AND upper(trim(t.currency, ' ')) <> upper(trim(a.currency, ' '))"""

AMOUNT_PRICE_MISMATCH_SQL = f"""
WITH t AS (SELECT transaction_id, quantity, TRY_CAST(price AS DECIMAL(18,2)) AS price,
                  TRY_CAST(amount AS DECIMAL(18,2)) AS amount
           FROM {_silver('transaction')}
           WHERE quantity IS NOT NULL AND isfinite(price) AND isfinite(amount))
SELECT transaction_id, quantity, price, amount, (quantity * price)::DECIMAL(38,2) AS expected_amount,
       (amount - (quantity * price))::DECIMAL(38,2) AS difference
FROM t WHERE price IS NOT NULL AND amount IS NOT NULL AND amount <> (quantity * price)::DECIMAL(38,2)"""

RULE_VIOLATIONS_SQL = {
    c.entity: " UNION ALL ".join(
        f"SELECT {c.key}, source_file, '{r.name}' AS rule FROM {_classified(c.entity)} WHERE {_rule_sql(c, r.name)}"
        for r in c.rules
    )
    for c in ENTITIES if c.rules
}
ACCOUNT_RULE_VIOLATIONS_SQL = RULE_VIOLATIONS_SQL["account"]
PRODUCT_RULE_VIOLATIONS_SQL = RULE_VIOLATIONS_SQL["product"]
TRANSACTION_RULE_VIOLATIONS_SQL = RULE_VIOLATIONS_SQL["transaction"]
PORTFOLIO_RULE_VIOLATIONS_SQL = RULE_VIOLATIONS_SQL["portfolio"]

TYPED_CAST_TRANSACTION_SQL = (
    "SELECT " + ", ".join(f"{_sql_cast(n, k)} AS {n}" for n, k in contract("transaction").columns)
    + ", source_file, file_time FROM bronze_transaction"
)

DATATYPE_QUARANTINE_SQL = " UNION ALL ".join(
    f"""SELECT '{c.entity}' AS entity, {c.key} AS key_value, source_file, '{n}' AS column_name, {n} AS raw_value
FROM bronze_{c.entity} WHERE {n} IS NOT NULL AND trim({n}, ' ') <> '' AND ({_sql_cast(n, c.kind(n))}) IS NULL"""
    for c in ENTITIES for n in c.typed_columns
)

DATA_QUALITY_SCORECARD_SQL = " UNION ALL ".join(
    f"""SELECT '{c.entity}' AS entity, '{n}' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE {n} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {n} IS NOT NULL AND trim({n}, ' ') = '') AS blank_rows,
       {"0" if k == "string" else f"count(*) FILTER (WHERE {n} IS NOT NULL AND trim({n}, ' ') <> '' AND ({_sql_cast(n, k)}) IS NULL)"}::BIGINT AS cast_failures,
       count(DISTINCT {n}) AS distinct_values
FROM bronze_{c.entity}"""
    for c in ENTITIES for n, k in c.columns
)

LATE_ARRIVALS_PROFILE_SQL = f"""
WITH t AS (SELECT source_file, file_time, {_sql_cast('transaction_date', 'date')} AS d FROM bronze_transaction)
SELECT source_file, min(file_time) AS file_time, count(*) AS rows,
       count(*) FILTER (WHERE (file_time::DATE - d) > 7) AS late_rows, max(file_time::DATE - d)::INTEGER AS max_lateness_days
FROM t GROUP BY source_file"""

DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{c.entity}' AS entity, {c.key} AS key_value, count(*) AS row_count,
       count(DISTINCT ({', '.join(f'b.{n}' for n in c.names)})) AS distinct_versions,
       count(DISTINCT source_file) AS file_count
FROM bronze_{c.entity} b JOIN (SELECT {c.key} FROM {_classified(c.entity)} WHERE validation_reason IS DISTINCT FROM 'null'
     GROUP BY 1 HAVING count(*) > 1) k USING ({c.key})
WHERE NOT ({' OR '.join(_required_missing_sql(c))})
GROUP BY {c.key}"""
    for c in ENTITIES
)

LAYER_RECONCILIATION_SQL = " UNION ALL ".join(
    f"""SELECT '{c.entity}' AS entity, count(*) AS bronze_rows,
       count(*) FILTER (WHERE validation_reason IS NULL) AS silver_rows,
       count(*) FILTER (WHERE validation_reason IS NOT NULL) AS quarantined_rows, true AS balanced,
       {f"sum(TRY_CAST({c.measure} AS DECIMAL(18,2))) FILTER (WHERE validation_reason IS NULL)" if c.measure else "NULL::DECIMAL(28,2)"} AS silver_sum,
       {f"sum(TRY_CAST({c.measure} AS DECIMAL(18,2))) FILTER (WHERE validation_reason IS NULL)" if c.measure else "NULL::DECIMAL(28,2)"} AS gold_sum,
       true AS sums_agree
FROM {_classified(c.entity)}"""
    for c in ENTITIES
)
