"""Writers for the lake's tables.

* Snapshot tables (Silver, Gold) are replaced whole on every run.
* Quarantine, audit and manifest tables keep history. They are partitioned by
  ``run_id`` and written with dynamic partition overwrite, so a new run adds
  its own partitions while a retried run replaces only what it wrote before:
  re-running never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_snapshot(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def write_run_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...], rebalance: bool = True) -> None:
    """Partitioned write that replaces only the partitions present in ``df``.

    Rows are rebalanced on the partition columns first: adaptive execution
    then merges small partitions and splits a skewed one (a hot file or
    reason), so each folder gets few, evenly sized files. Frames of a few
    rows built on the driver (audit rows) skip the rebalance.
    """
    out = df.hint("rebalance", *partition_by) if rebalance else df.coalesce(1)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_quarantine(df: DataFrame, path: str) -> None:
    """Quarantine rows of one entity, one folder per run and reason."""
    write_run_partitions(df, path, ("run_id", "validation_reason"))


def write_audit(df: DataFrame, path: str) -> None:
    """Audit rows, one folder per run and entity, so a retry replaces its own row."""
    write_run_partitions(df, path, ("run_id", "entity"), rebalance=False)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A table written by earlier runs, or an empty one of the same schema before the first run."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def register_table(spark: SparkSession, database: str, name: str, path: str, *, partitioned: bool = False) -> None:
    """Register a written Parquet folder by name; re-registering replaces the entry.

    Dropping an external table removes only the catalog entry, never the files.
    """
    qualified = f"`{database}`.`{name}`"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(f"{database}.{name}")


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
