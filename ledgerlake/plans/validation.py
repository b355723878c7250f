"""Bronze to Silver: validate each entity, quarantine bad rows, audit the run.

Per entity the job runs three Spark actions over one classified plan:

1. the key-count aggregate that finds repeated keys (small, measured);
2. the Silver write, which also collects the audit counts through
   ``DataFrame.observe`` on the rows before the Silver filter, so counting
   costs no extra pass;
3. the quarantine write, partitioned by run and reason.

Headers are checked for every entity before the first write, and the run
stops at the first entity that fails.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.config import lake_path
from ledgerlake.contracts import (
    ACCOUNT_STATUSES,
    ENTITIES,
    LINEAGE_COLUMNS,
    PRODUCT_STATUSES,
    TRANSACTION_STATUSES,
    Contract,
    contract,
)
from ledgerlake.functions.casting import typed_projection
from ledgerlake.functions.text import new_run_id
from ledgerlake.operators.classify import (
    AUDIT_COUNTS,
    REASON,
    audit_aggregates,
    audit_frame,
    classify,
    quarantined_rows,
    silver_rows,
)
from ledgerlake.sources.sinks import (
    read_back,
    read_or_empty,
    write_audit,
    write_quarantine,
    write_run_partitions,
    write_snapshot,
)
from ledgerlake.sources.tables import read_bronze


@dataclass(frozen=True)
class Run:
    run_id: str
    started: datetime

    @classmethod
    def start(cls) -> Run:
        run_id, started = new_run_id()
        return cls(run_id, started)


AUDIT_SCHEMA = T.StructType(
    [T.StructField("entity", T.StringType())]
    + [T.StructField(n, T.LongType()) for n in (*AUDIT_COUNTS, "datatype_count")]
    + [T.StructField("audit_timestamp", T.TimestampType()), T.StructField("run_id", T.StringType())]
)


@dataclass(frozen=True)
class LakeLayout:
    """Folders of one lake; every table of a run lives under ``root``."""

    root: str

    def silver(self, entity: str) -> str:
        return f"{self.root}/silver/{entity}"

    def quarantine(self, entity: str) -> str:
        return f"{self.root}/quarantine/{entity}"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit/data_quality"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    def table(self, *parts: str) -> str:
        return "/".join([self.root, *parts])


def layout(spark: SparkSession, base_dir: str) -> LakeLayout:
    return LakeLayout(lake_path(spark, base_dir))


def validate_frame(bronze: DataFrame, c: Contract, lake: LakeLayout, run: Run,
                   write_audit_row: bool = True, datatype_check: bool = False,
                   outcomes: str | None = None) -> dict[str, int]:
    """Classify one entity's Bronze rows and write Silver, quarantine and (optionally) audit.

    ``outcomes`` names a table that gets the file, raw key and reason of every row of the run.

    ``datatype_check`` turns on the opt-in ``datatype`` check (counted in
    ``datatype_count``); by default Silver is unchanged by it. Returns the
    audit counts.
    """
    spark = bronze.sparkSession
    # Whole rows are never kept between the writes: scanning Bronze again costs less than storing it typed.
    classified = classify(bronze, c, datatype_check=datatype_check)
    observation = Observation(f"audit_{c.entity}_{run.run_id}")
    observed = classified.observe(observation, *audit_aggregates())
    write_snapshot(silver_rows(observed, c), lake.silver(c.entity))
    counts = {k: int(v or 0) for k, v in observation.get.items()}

    if counts["silver_count"] < counts["source_count"]:
        quarantine = quarantined_rows(classified, c).select(
            *c.names,
            REASON,
            F.lit(run.started).cast("timestamp").alias("quarantine_timestamp"),
            F.lit(run.run_id).alias("run_id"),
        )
        write_quarantine(quarantine, lake.quarantine(c.entity))

    if outcomes:
        listed = classified.select("source_file", F.col(c.key).alias("key_value"), REASON,
                                   F.lit(run.run_id).alias("run_id"), F.lit(c.entity).alias("entity"))
        write_run_partitions(listed, outcomes, ("run_id", "entity"))

    if write_audit_row:
        append_audit(spark, lake, run, {c.entity: counts})
    return counts


def append_audit(spark: SparkSession, lake: LakeLayout, run: Run, counts: dict[str, dict[str, int]]) -> None:
    """Write one audit row per entity of a run in a single write."""
    if not counts:
        return
    rows = [(e, *[k[n] for n in AUDIT_COUNTS], k.get("datatype_count", 0), run.started, run.run_id)
            for e, k in counts.items()]
    write_audit(spark.createDataFrame(rows, AUDIT_SCHEMA), lake.audit)


def run_validation(
    spark: SparkSession,
    bronze_by_entity: dict[str, DataFrame],
    lake: LakeLayout,
    run: Run,
    entities: tuple[Contract, ...] = ENTITIES,
) -> dict[str, dict[str, int]]:
    """Validate entities in order; stop at the first failure.

    Callers pass Bronze frames that were opened (and so header-checked)
    before this is called, so a bad header fails before any write.
    """
    results: dict[str, dict[str, int]] = {}
    try:
        for c in entities:
            results[c.entity] = validate_frame(bronze_by_entity[c.entity], c, lake, run, write_audit_row=False)
    finally:
        # Entities validated before a failure keep their audit rows.
        append_audit(spark, lake, run, results)
    return results


def read_run_audit(spark: SparkSession, lake: LakeLayout, run: Run) -> DataFrame:
    return (
        read_back(spark, lake.audit)
        .where(F.col("run_id") == run.run_id)
        .select("entity", *AUDIT_COUNTS, "audit_timestamp")
    )


def validate_entity_job(spark: SparkSession, base_dir: str, entity: str) -> DataFrame:
    """Validate one entity's Bronze table into Silver; return Silver as written."""
    c = contract(entity)
    bronze = read_bronze(spark, base_dir, entity)
    lake = layout(spark, base_dir)
    validate_frame(bronze, c, lake, Run.start())
    return read_back(spark, lake.silver(entity))


def validate_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_entity_job(spark, base_dir, "customer")


def validate_account(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_entity_job(spark, base_dir, "account")


def validate_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_entity_job(spark, base_dir, "product")


def validate_transaction(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_entity_job(spark, base_dir, "transaction")


def validate_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_entity_job(spark, base_dir, "portfolio")


def bronze_to_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate all five entities in order and return this run's audit rows."""
    bronze = {c.entity: read_bronze(spark, base_dir, c.entity) for c in ENTITIES}
    lake = layout(spark, base_dir)
    run = Run.start()
    run_validation(spark, bronze, lake, run)
    return read_run_audit(spark, lake, run)


def datatype_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate every entity with the opt-in datatype check; return this run's audit rows.

    Rows with a non-blank value that does not parse are quarantined as
    ``datatype`` before any other check and counted in ``datatype_count``.
    """
    bronze = {c.entity: read_bronze(spark, base_dir, c.entity) for c in ENTITIES}
    lake = LakeLayout(layout(spark, base_dir).table("datatype_checked"))
    run = Run.start()
    results: dict[str, dict[str, int]] = {}
    try:
        for c in ENTITIES:
            results[c.entity] = validate_frame(bronze[c.entity], c, lake, run, write_audit_row=False,
                                               datatype_check=True)
    finally:
        append_audit(spark, lake, run, results)
    return (
        read_back(spark, lake.audit)
        .where(F.col("run_id") == run.run_id)
        .select("entity", *AUDIT_COUNTS, "datatype_count", "audit_timestamp")
    )


def quarantine_transaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write this run's quarantined transactions and return them as stored."""
    c = contract("transaction")
    lake = layout(spark, base_dir)
    run = Run.start()
    validate_frame(read_bronze(spark, base_dir, "transaction"), c, lake, run)
    # Without a bad row nothing is stored, so the columns are stated.
    stored = read_bronze(spark, base_dir, "transaction").select(
        *typed_projection(c, keep=LINEAGE_COLUMNS), F.lit("").alias(REASON),
        F.lit(run.started).cast("timestamp").alias("quarantine_timestamp"), F.lit("").alias("run_id"),
    ).schema
    return (
        read_or_empty(spark, lake.quarantine("transaction"), stored)
        .where(F.col("run_id") == run.run_id)
        .select(*c.names, REASON, "quarantine_timestamp", "run_id")
    )


def audit_of_bronze(bronze: DataFrame, entity: str) -> DataFrame:
    """Audit counts of any all-string Bronze frame of an entity, without writing anything."""
    c = contract(entity)
    return audit_frame(classify(bronze, c), c)


def silver_frame(spark: SparkSession, base_dir: str, entity: str) -> DataFrame:
    """Silver rows of an entity as a lazy plan, without writing anything."""
    c = contract(entity)
    return silver_rows(classify(read_bronze(spark, base_dir, entity), c), c)


def classified_frame(spark: SparkSession, base_dir: str, entity: str) -> DataFrame:
    c = contract(entity)
    return classify(read_bronze(spark, base_dir, entity), c, keep=LINEAGE_COLUMNS)


# Cross-check SQL (DuckDB) stating the same classification independently of Spark.
# Each view of a Bronze table is registered under its table name.

def _sql_cast(name: str, kind: str) -> str:
    col = f'"{name}"'
    stripped = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    if kind == "date":
        return f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({col}, '%Y-%m-%d')::DATE END"
    if kind == "timestamp":
        return (
            f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END"
        )
    if kind == "int":
        return (
            f"CASE WHEN regexp_full_match({stripped}, '[+-]?[0-9]+(\\.[0-9]*)?') "
            f"THEN TRY_CAST(regexp_extract({stripped}, '^[+-]?[0-9]+') AS INTEGER) END"
        )
    if kind == "double":
        return (
            f"CASE WHEN regexp_full_match({stripped}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"OR regexp_full_match(lower({stripped}), '[+-]?(nan|inf|infinity)') THEN TRY_CAST({stripped} AS DOUBLE) END"
        )
    return col


def rule_sql(c: Contract, name: str) -> str:
    """One business rule as a DuckDB predicate over typed columns (NULL counts as passing)."""
    if name == "bad_status":
        allowed = {"account": ACCOUNT_STATUSES, "product": PRODUCT_STATUSES, "transaction": TRANSACTION_STATUSES}
        status = "account_status" if c.entity == "account" else "status"
        values = ", ".join(f"'{v}'" for v in allowed[c.entity])
        return f"coalesce({status} NOT IN ({values}), false)"
    if name == "bad_quantity":
        return "coalesce(quantity <= 0, false)"
    measure = {"negative_balance": "balance", "negative_rate": "interest_rate", "negative_price": "price",
               "negative_amount": "amount", "negative_value": "total_value"}[name]
    return f"coalesce({measure} < 0, false)"


def _sql_rule(c: Contract) -> str:
    return " OR ".join(rule_sql(c, r.name) for r in c.rules) or "false"


def classified_sql(c: Contract) -> str:
    """DuckDB SELECT giving typed rows, lineage and ``validation_reason``."""
    casts = ", ".join(f"{_sql_cast(n, k)} AS {n}" for n, k in c.columns)
    required = " OR ".join(f"({r} IS NULL OR trim({r}::VARCHAR, ' ') = '')" for r in c.required)
    return f"""
WITH typed AS (SELECT {casts}, source_file, file_time FROM bronze_{c.entity}),
flagged AS (SELECT *, ({required}) AS req_failed FROM typed),
counted AS (SELECT *, count(*) FILTER (WHERE NOT req_failed) OVER (PARTITION BY {c.key}) AS key_rows FROM flagged)
SELECT * EXCLUDE (req_failed, key_rows),
       CASE WHEN req_failed THEN 'null' WHEN key_rows > 1 THEN 'duplicate'
            WHEN {_sql_rule(c)} THEN 'business_rule' END AS validation_reason
FROM counted"""


def silver_sql(c: Contract) -> str:
    return f"SELECT {', '.join(c.names)} FROM ({classified_sql(c)}) WHERE validation_reason IS NULL"


VALIDATE_CUSTOMER_SQL = silver_sql(contract("customer"))
VALIDATE_ACCOUNT_SQL = silver_sql(contract("account"))
VALIDATE_PRODUCT_SQL = silver_sql(contract("product"))
VALIDATE_TRANSACTION_SQL = silver_sql(contract("transaction"))
VALIDATE_PORTFOLIO_SQL = silver_sql(contract("portfolio"))
BRONZE_TO_SILVER_SQL = " UNION ALL ".join(
    f"""SELECT '{c.entity}' AS entity, count(*) AS source_count,
       count(*) FILTER (WHERE validation_reason = 'null') AS null_count,
       count(*) FILTER (WHERE validation_reason = 'duplicate') AS duplicate_count,
       count(*) FILTER (WHERE validation_reason = 'business_rule') AS business_rule_count,
       count(*) FILTER (WHERE validation_reason IS NULL) AS silver_count
FROM ({classified_sql(c)})"""
    for c in ENTITIES
)
QUARANTINE_TRANSACTION_SQL = (
    f"SELECT {', '.join(contract('transaction').names)}, validation_reason "
    f"FROM ({classified_sql(contract('transaction'))}) WHERE validation_reason IS NOT NULL"
)
