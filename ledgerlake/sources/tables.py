"""Readers for the lake's input tables.

Bronze tables hold one all-string row per CSV record plus ``source_file``
and ``file_time``; the landing listing holds one row per uploaded object
with its bytes; arrival events hold one row per delivered notification.
All are Parquet, read lazily so Catalyst prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake.contracts import LINEAGE_COLUMNS, Contract, contract

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_seq", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType, **options: int) -> DataFrame:
    """A table as a stream of its files, be it one file or a folder of part files."""
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(schema).options(**options)
    # A file stream starts at a folder, so a table of one file is picked from the folder above.
    if all(f.rstrip("/").endswith(f"/{name}.parquet") for f in spark.read.schema(schema).parquet(path).inputFiles()[:1]):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)


def bronze_schema(c: Contract) -> T.StructType:
    fields = [T.StructField(n, T.StringType()) for n in c.names]
    fields.append(T.StructField("source_file", T.StringType()))
    fields.append(T.StructField("file_time", T.TimestampNTZType()))
    return T.StructType(fields)


def spread_small(df: DataFrame) -> DataFrame:
    """Spread an input that scans into fewer partitions than the cluster runs tasks.

    A large table scans into many partitions and is left as it is (no
    shuffle). A small one, such as a single Parquet row group, would keep
    all per-row parsing in one task; a round-robin repartition of that
    small input lets every core share the work.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without access to the scan's partitioning keep the input as it is.
        return df
    if partitions < target:
        return df.repartition(target)
    return df


def read_bronze(spark: SparkSession, base_dir: str, entity: str) -> DataFrame:
    c = contract(entity)
    df = read_table(spark, base_dir, f"bronze_{entity}")
    check_columns(df.columns, c, where=f"bronze_{entity}")
    return spread_small(df.select(*c.names, *LINEAGE_COLUMNS))


def read_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landing_files")


def read_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "arrival_events")


class SchemaMismatch(ValueError):
    """A table or file whose columns differ from its contract."""


def check_columns(columns: list[str], c: Contract, *, where: str) -> None:
    """Column names must equal the contract's (case-sensitive, any order).

    Missing columns are reported before extra ones, and the error names
    the table or file so it can be traced.
    """
    present = [x for x in columns if x not in LINEAGE_COLUMNS]
    missing = sorted(set(c.names) - set(present))
    if missing:
        raise SchemaMismatch(f"{where}: missing columns for {c.entity}: {', '.join(missing)}")
    extra = sorted(set(present) - set(c.names))
    if extra:
        raise SchemaMismatch(f"{where}: unexpected columns for {c.entity}: {', '.join(extra)}")
