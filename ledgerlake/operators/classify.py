"""Row validation: cast, then give each row the reason of its first failed check.

Checks run in a fixed order and the first failure wins:

1. ``null``: a required column is NULL or blank after the cast;
2. ``duplicate``: the raw key occurs more than once among rows that passed
   the required check. Every copy is quarantined, identical ones included;
   there is no latest-wins rule here (see ``operators.versions`` for that);
3. ``business_rule``: a contract rule is TRUE (a NULL rule passes).

Rows with no reason form Silver. Silver, quarantine and the audit counts are
filters and an aggregate over this one classified DataFrame.

Plan shape, chosen for very large Bronze tables: rows are never shuffled to
find repeats. The key column alone is aggregated (with map-side partial
counts, so a key holding a third of all rows collapses early), the keys seen
more than once are materialized and measured, and joined back to the rows —
by broadcast when their measured size is under the configured limit,
otherwise by a shuffle join that adaptive execution splits when one key is
hot. Rows that failed the required check never enter the key aggregate, so
NULL keys cannot pile up in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import broadcast_limit
from ledgerlake.contracts import LINEAGE_COLUMNS, STRING, Contract
from ledgerlake.functions.casting import parse_as, typed_projection
from ledgerlake.functions.text import is_blank, is_missing

NULL = "null"
DUPLICATE = "duplicate"
BUSINESS_RULE = "business_rule"
DATATYPE = "datatype"
REASONS = (NULL, DUPLICATE, BUSINESS_RULE)

DATATYPE_FAILED = "_datatype_failed"
REQUIRED_FAILED = "_required_failed"
REPEATED = "_repeated"
REASON = "validation_reason"

# Per-row bookkeeping bytes added to the key bytes when sizing a broadcast.
_ROW_OVERHEAD_BYTES = 48
# So many of the most repeated keys may always be broadcast.
_LEAST_HOT_KEYS = 16


def typed(bronze: DataFrame, c: Contract, keep: tuple[str, ...] = LINEAGE_COLUMNS,
          datatype_flag: bool = False) -> DataFrame:
    """Cast every contract column; unparseable values become NULL.

    With ``datatype_flag``, also adds ``_datatype_failed``: some typed column
    held a non-blank raw value whose cast failed.
    """
    cols = typed_projection(c, keep=keep)
    if datatype_flag:
        cols.append(datatype_failed(c).alias(DATATYPE_FAILED))
    return bronze.select(*cols)


def datatype_failed(c: Contract) -> Column:
    """Over raw columns: a typed column is non-blank but does not parse."""
    checks = [
        F.col(n).isNotNull() & ~F.coalesce(is_blank(F.col(n)), F.lit(False)) & parse_as(F.col(n), c.kind(n)).isNull()
        for n in c.typed_columns
    ]
    return reduce(lambda a, b: a | b, checks) if checks else F.lit(False)


def required_failed(c: Contract) -> Column:
    """A required column is NULL, or (for text columns) blank, after the cast."""
    checks = [is_missing(F.col(r)) if c.kind(r) == STRING else F.col(r).isNull() for r in c.required]
    return reduce(lambda a, b: a | b, checks)


def rule_broken(rule) -> Column:
    return F.coalesce(rule.broken(), F.lit(False))


def any_rule_broken(c: Contract) -> Column:
    if not c.rules:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [rule_broken(r) for r in c.rules])


def sized_broadcast(df: DataFrame, spark: SparkSession, size_bytes: int) -> DataFrame:
    """Broadcast ``df`` only when its measured size is under the limit; otherwise ask
    for a sort-merge join, which adaptive execution splits when a key is skewed."""
    return F.broadcast(df) if size_bytes <= broadcast_limit(spark) else df.hint("merge")


def repeated_keys(flagged: DataFrame, key: str) -> DataFrame:
    """Keys occurring more than once among rows that passed the required check, with their ``_rows``."""
    return (
        flagged.where(~F.col(REQUIRED_FAILED))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
    )


def mark_repeated(flagged: DataFrame, key: str) -> DataFrame:
    """Add ``_repeated``: the row passed the required check and shares its key with another that did."""
    keys = repeated_keys(flagged, key).withColumn("_known", F.lit(True))
    found = look_up(flagged, keys, key, "_known", ~F.col(REQUIRED_FAILED))
    return found.withColumn(REPEATED, F.col("_known").isNotNull()).drop("_known")


def look_up(rows: DataFrame, listed: DataFrame, key: str, value: str, asked: Column) -> DataFrame:
    """Add the ``value`` of ``listed`` keys to the rows that are ``asked``; it is NULL for all others.

    ``listed`` has each key once, with the number of rows that carry it in ``_rows``. Listed keys
    are broadcast when their measured size fits the limit. Otherwise a bitmap of
    their hashes, of fixed size, is. Rows whose bit is not set have no value and stay where they
    are; so do rows of hot keys, of which there are few enough to broadcast. Only the others
    are shuffled to compare whole keys, and none of their keys can overfill a task.
    """
    spark = rows.sparkSession
    limit = broadcast_limit(spark)
    keys = listed.select(key, value, "_rows").persist(StorageLevel.MEMORY_AND_DISK)
    length = F.length(F.col(key).cast("string"))
    n, key_bytes, longest, held = keys.agg(
        F.count(F.lit(1)), F.coalesce(F.sum(length), F.lit(0)), F.coalesce(F.max(length), F.lit(0)),
        F.coalesce(F.sum("_rows"), F.lit(0)),
    ).first()
    known = keys.select(key, value)
    if int(key_bytes) + _ROW_OVERHEAD_BYTES * int(n) <= limit:
        joined = rows.join(F.broadcast(known), key, "left")
        return joined.withColumn(value, F.when(asked, F.col(value)))

    # The bitmap is a table of 64-bit words; a key's hash names its word and its bit there.
    words = max(limit // _ROW_OVERHEAD_BYTES, 1)
    slot = F.pmod(F.xxhash64(key), F.lit(64 * words))
    word, bit = F.floor(slot / 64).alias("_word"), (slot % 64).cast("int").alias("_bit")
    bitmap = (
        keys.select(word, bit).groupBy("_word")
        .agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    )
    # Fewer than ``most_hot`` keys can hold more than this share of the listed keys' rows.
    most_hot = max(limit // (int(longest) + _ROW_OVERHEAD_BYTES), _LEAST_HOT_KEYS)
    is_hot = F.col("_rows") > held / most_hot
    hot = keys.where(is_hot).select(key, F.col(value).alias("_hot_value"), F.lit(True).alias("_hot"))
    looked_up = (
        rows.select("*", word, bit)
        .join(F.broadcast(bitmap), "_word", "left")
        .join(F.broadcast(hot), key, "left")
        .withColumn("_hot", F.col("_hot").isNotNull())
        .withColumn("_open", F.coalesce(asked, F.lit(False)) & ~F.col("_hot")
                    & (F.coalesce(F.getbit("_bits", "_bit"), F.lit(0)) == 1))
    )
    columns = rows.columns
    settled = looked_up.where(~F.col("_open")).select(*columns, F.when(asked, F.col("_hot_value")).alias(value))
    compared = looked_up.where("_open").join(known.join(hot, key, "left_anti").hint("merge"), key, "left")
    return settled.unionAll(compared.select(*columns, value))


def join_measured(rows: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """Left-join a derived key set after materializing and measuring it.

    The key set is persisted (it is re-derived from lineage if an executor
    is lost), counted together with its key bytes, and broadcast only when
    that measured size fits the limit.
    """
    spark = rows.sparkSession
    small = small.persist(StorageLevel.MEMORY_AND_DISK)
    n, key_bytes = small.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length(key)), F.lit(0))).first()
    side = sized_broadcast(small, spark, int(key_bytes) + _ROW_OVERHEAD_BYTES * int(n))
    return rows.join(side, on=key, how="left")


def flag_rows(bronze: DataFrame, c: Contract, keep: tuple[str, ...] = LINEAGE_COLUMNS,
              datatype_check: bool = False) -> DataFrame:
    """Typed rows with ``_required_failed`` (and ``_datatype_failed`` when asked)."""
    flagged = typed(bronze, c, keep, datatype_flag=datatype_check)
    early = F.col(DATATYPE_FAILED) if datatype_check else F.lit(False)
    return flagged.withColumn(REQUIRED_FAILED, required_failed(c) | early)


def classify(bronze: DataFrame, c: Contract, keep: tuple[str, ...] = LINEAGE_COLUMNS,
             datatype_check: bool = False) -> DataFrame:
    """Typed rows plus ``validation_reason`` (NULL for rows that reach Silver).

    Also carries ``_required_failed``, ``_repeated`` and one boolean column per
    business rule (``rule_<name>``) for callers that report stages or rules.

    ``datatype_check`` (off by default) adds a first check, reason
    ``datatype``, for rows with a non-blank value that does not parse; such
    rows then take no part in the duplicate count.
    """
    joined = mark_repeated(flag_rows(bronze, c, keep, datatype_check), c.key)
    repeated = F.col(REPEATED)
    rule_cols = [rule_broken(r).alias(f"rule_{r.name}") for r in c.rules]
    checks = [(F.col(DATATYPE_FAILED), DATATYPE)] if datatype_check else []
    checks += [(F.col(REQUIRED_FAILED), NULL), (repeated, DUPLICATE), (any_rule_broken(c), BUSINESS_RULE)]
    reason = None
    for condition, name in checks:
        reason = F.when(condition, F.lit(name)) if reason is None else reason.when(condition, F.lit(name))
    return joined.select(
        *c.names, *keep, F.col(REQUIRED_FAILED), repeated, *rule_cols, reason.alias(REASON)
    )


def silver_rows(classified: DataFrame, c: Contract) -> DataFrame:
    return classified.where(F.col(REASON).isNull()).select(*c.names)


def quarantined_rows(classified: DataFrame, c: Contract, keep: tuple[str, ...] = ()) -> DataFrame:
    return classified.where(F.col(REASON).isNotNull()).select(*c.names, *keep, REASON)


def audit_aggregates() -> list[Column]:
    """Counts of one entity's outcomes; the outcomes sum to ``source_count``."""
    reason = F.col(REASON)
    return [
        F.count(F.lit(1)).alias("source_count"),
        F.count_if(reason == NULL).alias("null_count"),
        F.count_if(reason == DUPLICATE).alias("duplicate_count"),
        F.count_if(reason == BUSINESS_RULE).alias("business_rule_count"),
        F.count_if(reason.isNull()).alias("silver_count"),
        F.count_if(reason == DATATYPE).alias("datatype_count"),
    ]


AUDIT_COUNTS = ("source_count", "null_count", "duplicate_count", "business_rule_count", "silver_count")


def audit_frame(classified: DataFrame, c: Contract) -> DataFrame:
    """One audit row for an entity, computed by a single aggregate."""
    return classified.agg(*audit_aggregates()).select(F.lit(c.entity).alias("entity"), *AUDIT_COUNTS)
