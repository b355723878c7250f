"""Lenient casts from raw CSV text to the contract types.

Raw files carry every kind of dirt, so a value that does not parse becomes
NULL instead of failing the job. The accepted forms are deliberately strict
and engine-independent:

* dates: exactly ``yyyy-MM-dd`` naming a real day;
* timestamps: exactly ``yyyy-MM-dd HH:mm:ss``, read as UTC wall-clock time;
* numbers ignore surrounding white space;
* doubles: signed decimal with optional exponent, or NaN / Inf / Infinity;
* ints: signed plain decimal whose fraction is dropped (``10.5`` is 10,
  ``1e2`` is NULL), NULL when out of the 32-bit range;
* strings pass unchanged.

Every expression is a built-in Spark function guarded by ``when(rlike ...)``
around a ``try_*`` parse, so it stays inside whole-stage codegen and never
raises under ANSI mode, whatever order Catalyst evaluates predicates in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.contracts import DATE, DOUBLE, INT, STRING, TIMESTAMP, Contract

DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
INT_FORM = r"^[+-]?[0-9]+(\.[0-9]*)?$"
DOUBLE_FORM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^(?i)[+-]?(nan|inf|infinity)$"
SURROUNDING_SPACE = r"^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (numbers only)."""
    return F.regexp_replace(c, SURROUNDING_SPACE, "")


def parse_date(c: Column) -> Column:
    return F.when(c.rlike(DATE_FORM), F.try_to_date(c, "yyyy-MM-dd"))


def parse_timestamp(c: Column) -> Column:
    # The trailing zone pins the instant to UTC whatever the session zone is.
    return F.when(
        c.rlike(TIMESTAMP_FORM),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )


def parse_int(c: Column) -> Column:
    s = strip_space(c)
    whole = F.regexp_extract(s, r"^[+-]?[0-9]+", 0)
    return F.when(s.rlike(INT_FORM), whole.try_cast("int"))


def parse_double(c: Column) -> Column:
    s = strip_space(c)
    return F.when(s.rlike(DOUBLE_FORM), s.try_cast("double"))


def parse_as(c: Column, kind: str) -> Column:
    if kind == STRING:
        return c
    if kind == DATE:
        return parse_date(c)
    if kind == TIMESTAMP:
        return parse_timestamp(c)
    if kind == INT:
        return parse_int(c)
    if kind == DOUBLE:
        return parse_double(c)
    raise ValueError(f"unknown column kind {kind!r}")


def typed_projection(contract: Contract, *, keep: tuple[str, ...] = ()) -> list[Column]:
    """One select list casting every contract column in place, plus pass-through columns."""
    cols = [parse_as(F.col(name), kind).alias(name) for name, kind in contract.columns]
    return cols + [F.col(k) for k in keep]


def money(c: Column) -> Column:
    """A measure as decimal(18,2), rounded half-up; NaN, infinities and overflow become NULL."""
    return c.try_cast("decimal(18,2)")


def money_total(c: Column) -> Column:
    """The sum of a measure as decimal(28,2); NaN and infinities are left out.

    Each value is taken in decimal, so totals do not depend on the order partitions
    are combined in, and with room for 26 digits before the point.
    """
    return F.sum(c.try_cast("decimal(28,2)")).try_cast("decimal(28,2)")
