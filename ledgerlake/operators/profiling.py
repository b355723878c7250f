"""Column and key profiles of raw Bronze tables.

Every profile here is a single aggregate per entity (one scan, map-side
partial aggregation, one small shuffle). Per-column results are produced by
``stack``-ing one aggregate row into one row per column, never by scanning
the table once per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.contracts import STRING, Contract
from ledgerlake.functions.casting import parse_as
from ledgerlake.functions.text import is_blank, is_missing
from ledgerlake.operators.classify import REQUIRED_FAILED, join_measured, rule_broken, typed


def _stack(agg_row: DataFrame, entity: str, columns: list[str], metrics: list[str], *carry: str) -> DataFrame:
    """Turn one wide aggregate row (``<column>__<metric>``) into one row per column.

    ``carry`` names table-level expressions repeated on every output row.
    """
    pairs = ", ".join(
        f"'{c}', " + ", ".join(f"`{c}__{m}`" for m in metrics) for c in columns
    )
    out = ", ".join(["column_name", *metrics])
    return agg_row.selectExpr(f"'{entity}' AS entity", *carry, f"stack({len(columns)}, {pairs}) AS ({out})")


def rule_violations(bronze: DataFrame, c: Contract) -> DataFrame:
    """One row per Bronze row and broken business rule, before any other check."""
    flags = F.array_compact(F.array(*[F.when(rule_broken(r), F.lit(r.name)) for r in c.rules]))
    return (
        typed(bronze, c)
        .select(F.col(c.key), F.col("source_file"), F.explode(flags).alias("rule"))
    )


def required_profile(bronze: DataFrame, c: Contract) -> DataFrame:
    """Per required column: rows whose cast value is NULL, and non-NULL blank rows."""
    t = typed(bronze, c)
    aggs: list[Column] = []
    for r in c.required:
        aggs.append(F.count_if(F.col(r).isNull()).alias(f"{r}__null_rows"))
        aggs.append(F.count_if(F.coalesce(is_blank(F.col(r).cast("string")), F.lit(False))).alias(f"{r}__blank_rows"))
    return _stack(t.agg(*aggs), c.entity, list(c.required), ["null_rows", "blank_rows"])


def scorecard(bronze: DataFrame, c: Contract) -> DataFrame:
    """Per contract column: raw NULLs, blanks, failed casts and exact distinct values."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("_total")]
    for name, kind in c.columns:
        raw = F.col(name)
        blank = F.coalesce(is_blank(raw), F.lit(False))
        aggs.append(F.count_if(raw.isNull()).alias(f"{name}__null_rows"))
        aggs.append(F.count_if(blank).alias(f"{name}__blank_rows"))
        if kind == STRING:
            aggs.append(F.lit(0).cast("long").alias(f"{name}__cast_failures"))
        else:
            failed = raw.isNotNull() & ~blank & parse_as(raw, kind).isNull()
            aggs.append(F.count_if(failed).alias(f"{name}__cast_failures"))
        aggs.append(F.count_distinct(raw).alias(f"{name}__distinct_values"))
    metrics = ["null_rows", "blank_rows", "cast_failures", "distinct_values"]
    stacked = _stack(bronze.agg(*aggs), c.entity, c.names, metrics, "_total AS total_rows")
    return stacked.select("entity", "column_name", "total_rows", *metrics)


def approx_distinct(c: Column | str, lg_k: int = 14) -> Column:
    """HyperLogLog distinct estimate (DataSketches); relative standard error about 1.04 / 2**(lg_k/2).

    The sketch travels as one compact binary buffer, so many sketches in one
    aggregate stay cheap to generate code for and to shuffle.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_profile(bronze: DataFrame, c: Contract, lg_k: int = 14) -> DataFrame:
    """Exact row and NULL counts with HyperLogLog distinct estimates per column."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("_total")]
    for name in c.names:
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"{name}__null_rows"))
        # The sketch passes over empty strings, so it takes hashes.
        value = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        aggs.append(approx_distinct(value, lg_k).alias(f"{name}__approx_distinct"))
    stacked = _stack(bronze.agg(*aggs), c.entity, c.names, ["null_rows", "approx_distinct"], "_total AS total_rows")
    return stacked.select("entity", "column_name", "total_rows", "null_rows", "approx_distinct")


def datatype_failures(bronze: DataFrame, c: Contract) -> DataFrame:
    """Each non-blank raw value in a typed column whose cast fails, with its raw text."""
    cells = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value"),
                     parse_as(F.col(name), c.kind(name)).isNull().alias("failed"))
            for name in c.typed_columns
        ]
    )
    return (
        bronze.select(F.col(c.key).alias("key_value"), "source_file", F.explode(cells).alias("cell"))
        .where(
            F.col("cell.raw_value").isNotNull()
            & ~F.coalesce(is_blank(F.col("cell.raw_value")), F.lit(False))
            & F.col("cell.failed")
        )
        .select(F.lit(c.entity).alias("entity"), "key_value", "source_file",
                F.col("cell.column_name").alias("column_name"), F.col("cell.raw_value").alias("raw_value"))
    )


def duplicate_key_profile(bronze: DataFrame, c: Contract) -> DataFrame:
    """Keys seen more than once among rows passing the required check.

    Only the key column is aggregated over the whole table; full rows are
    joined back for the repeated keys alone, so the distinct-version count
    touches a small fraction of the data.
    """
    raw = bronze.withColumn(REQUIRED_FAILED, required_failed_raw(c)).where(~F.col(REQUIRED_FAILED))
    keys = (
        raw.groupBy(c.key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
        .select(c.key, F.lit(True).alias("_hit"))
    )
    rows = join_measured(raw, keys, c.key).where(F.col("_hit"))
    return rows.groupBy(c.key).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct(*c.names)).alias("distinct_versions"),
        F.count_distinct("source_file").alias("file_count"),
    ).select(F.lit(c.entity).alias("entity"), F.col(c.key).alias("key_value"),
             "row_count", "distinct_versions", "file_count")


def required_failed_raw(c: Contract) -> Column:
    """The required check evaluated on the cast values, expressed over raw columns."""
    return reduce(lambda a, b: a | b, [is_missing(parse_as(F.col(r), c.kind(r))) for r in c.required])


__all__ = [
    "approx_profile",
    "datatype_failures",
    "duplicate_key_profile",
    "required_failed_raw",
    "required_profile",
    "rule_violations",
    "scorecard",
]
