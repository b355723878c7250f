"""Small text helpers shared by validation, Gold clean-up and the file gate."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing ASCII spaces only; tabs and other white space stay."""
    return F.trim(c)


def is_blank(c: Column) -> Column:
    """TRUE when a non-NULL value is empty after trimming spaces."""
    return F.trim(c) == F.lit("")


def is_missing(c: Column) -> Column:
    """NULL or blank."""
    return c.isNull() | F.coalesce(is_blank(c.cast("string")), F.lit(False))


def upper_trim(c: Column) -> Column:
    return F.upper(F.trim(c))


def lower_trim(c: Column) -> Column:
    return F.lower(F.trim(c))


def url_decode_plus(c: Column) -> Column:
    """URL-decode an object key (``+`` is a space); malformed escapes leave the key as it was."""
    return F.coalesce(F.try_url_decode(c), c)


def new_run_id(now: datetime | None = None) -> tuple[str, datetime]:
    """Run id ``RUN-yyyyMMdd-HHmmss-ffffff`` in UTC, and the instant it stands for."""
    now = now or datetime.now(timezone.utc)
    return now.strftime("RUN-%Y%m%d-%H%M%S-%f"), now
