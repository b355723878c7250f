"""The file gate: screen uploaded CSV files before any row is loaded.

The gate runs over a DataFrame with one row per landing object (path, size,
upload time, bytes), so a whole landing area is checked in parallel on the
executors. Parsing stays in JVM expressions:

* content is decoded as UTF-8 after dropping one leading byte-order mark;
* records are split with a quote-aware regular expression (RFC 4180:
  quoted fields may hold commas, line breaks and doubled quotes; blank lines
  are skipped);
* fields are split the same way and unquoted.

The patterns use possessive quantifiers over runs of characters, so a long
quoted field costs one regex step rather than one recursion per character.

Errors accumulate in a fixed order. Some of them stop the checks: later
checks are skipped and size, record count, columns and missing columns stay
NULL for that file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.contracts import ENTITIES

# One CSV field: a quoted field (with doubled quotes inside, and any text
# after the closing quote) or an unquoted run without commas or line breaks.
_FIELD = r'(?:"(?:[^"]++|"")*+"[^,\r\n]*+|[^,\r\n]*+)'
RECORD_PATTERN = _FIELD + r"(?:," + _FIELD + r")*+"
# Fields inside one record, each preceded by a comma (a comma is prepended
# to the record so that every match is non-empty).
FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+"[^,]*+)|[^,]*+)'
QUOTED_PATTERN = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'
BLANK_PATTERN = r"(?U)\A\s*\z"
BOM = "\ufeff"

ERROR_ORDER = (
    "bad_extension",
    "bad_path",
    "unknown_entity",
    "empty_file",
    "bad_encoding",
    "blank_file",
    "missing_columns",
    "duplicate_columns",
    "no_records",
)


def decoded_text(content: Column) -> Column:
    """File bytes as text, with one leading byte-order mark dropped."""
    text = content.cast("string")
    return F.when(F.startswith(text, F.lit(BOM)), F.substring(text, 2, 2147483647)).otherwise(text)


def csv_records(text: Column) -> Column:
    """Array of raw record texts (line ends removed, blank lines skipped)."""
    return F.filter(F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0), lambda r: r != F.lit(""))


def unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, QUOTED_PATTERN, 1)
    rest = F.regexp_extract(field, QUOTED_PATTERN, 2)
    return F.when(
        field.rlike(QUOTED_PATTERN), F.concat(F.regexp_replace(inner, '""', '"'), rest)
    ).otherwise(field)


def csv_fields(record: Column) -> Column:
    """Unquoted field values of one record, in order."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, unquote)


def path_parts(path: Column) -> Column:
    return F.split(path, "/", -1)


def entity_of(path: Column) -> Column:
    parts = path_parts(path)
    return F.when(F.size(parts) >= 3, F.get(parts, 1))


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def expected_columns(entity: Column) -> Column:
    expr = None
    for c in ENTITIES:
        names = F.array(*[F.lit(n) for n in c.names])
        expr = F.when(entity == c.entity, names) if expr is None else expr.when(entity == c.entity, names)
    return expr


def parsed_files(landing: DataFrame) -> DataFrame:
    """Landing rows with decoded text, records and header (content dropped)."""
    text = decoded_text(F.col("content"))
    return landing.select(
        "path", "size", "modified_at",
        F.is_valid_utf8(F.col("content").cast("string")).alias("_utf8"),
        text.alias("_text"),
    ).withColumn("_records", F.when(F.col("_utf8"), csv_records(F.col("_text")))).withColumn(
        "header", F.when(F.size("_records") > 0, csv_fields(F.get(F.col("_records"), 0))).otherwise(F.array())
    )


def judge(files: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One verdict per file: path, entity, valid, errors, size, count, columns, missing.

    ``files`` has ``path``, ``size``, ``modified_at``, ``utf8`` and ``blank`` (is the text valid, is it
    only white space), ``header`` and ``n_records`` (after the header). The header and the
    columns named in ``carry`` are NULL where the checks stopped early.
    """
    path = F.col("path")
    entity = entity_of(path)
    bad_extension = ~F.lower(base_name(path)).endswith(".csv")
    bad_path = F.size(path_parts(path)) < 3
    unknown = ~F.coalesce(entity.isin(*[c.entity for c in ENTITIES]), F.lit(False))
    empty = F.col("size") == 0
    bad_encoding = ~F.col("utf8")

    reach_content = ~bad_path & ~unknown & ~empty
    reach_text = reach_content & ~bad_encoding
    checked = reach_text & ~F.col("blank")

    header = F.col("header")
    missing = F.array_sort(F.array_except(expected_columns(entity), header))
    n_records = F.col("n_records")

    errors = F.array_compact(
        F.array(
            F.when(bad_extension, F.lit("bad_extension")),
            F.when(bad_path, F.lit("bad_path")),
            F.when(~bad_path & unknown, F.lit("unknown_entity")),
            F.when(~bad_path & ~unknown & empty, F.lit("empty_file")),
            F.when(reach_content & bad_encoding, F.lit("bad_encoding")),
            F.when(reach_text & F.col("blank"), F.lit("blank_file")),
            F.when(checked & (F.size(missing) > 0), F.lit("missing_columns")),
            F.when(checked & (F.size(header) != F.size(F.array_distinct(header))), F.lit("duplicate_columns")),
            F.when(checked & (n_records == 0), F.lit("no_records")),
        )
    )
    return files.select(
        "path",
        entity.alias("entity"),
        (F.size(errors) == 0).alias("valid"),
        errors.alias("errors"),
        F.when(checked, F.col("size")).alias("file_size"),
        F.when(checked, n_records.cast("long")).alias("record_count"),
        F.when(checked, F.array_sort(F.array_distinct(header))).alias("columns"),
        F.when(checked, missing).alias("missing"),
        "size",
        "modified_at",
        F.when(checked, header).alias("header"),
        *[F.when(checked, F.col(c)).alias(c) for c in carry],
    )


def verdicts(landing: DataFrame) -> DataFrame:
    """Verdicts of landing files; also carries ``_records`` for callers that go on to parse accepted files."""
    files = parsed_files(landing).withColumns({
        "utf8": F.col("_utf8"),
        "blank": F.col("_text").rlike(BLANK_PATTERN),
        "n_records": F.greatest(F.size("_records") - 1, F.lit(0)),
    })
    return judge(files, carry=("_records",))


VERDICT_COLUMNS = ("path", "entity", "valid", "errors", "file_size", "record_count", "columns", "missing")


def routes(verdict: DataFrame) -> DataFrame:
    """Destination per file; flattening subfolders means the newest file per destination wins."""
    folder = F.when(F.col("valid"), F.lit("bronze")).otherwise(F.lit("rejected"))
    destination = F.concat_ws("/", folder, F.coalesce(F.col("entity"), F.lit("unknown")), base_name(F.col("path")))
    w = Window.partitionBy("destination").orderBy(F.col("modified_at").desc(), F.col("path").desc())
    return verdict.withColumn("destination", destination).withColumn("kept", F.row_number().over(w) == 1)


def named_fields() -> Column:
    """``_values`` of a record by the names in ``header``; empty and absent values are NULL."""
    return F.map_from_arrays(
        F.col("header"), F.transform(F.col("header"), lambda _, i: F.nullif(F.get(F.col("_values"), i), F.lit(""))))


def records_of_accepted(verdict: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per CSV record after the header of each valid file.

    ``fields`` maps each header name to the value in its position (empty
    values and positions past a short row give NULL; values past the header
    are dropped); ``field_count`` is the record's own width. ``carry`` names
    file-level columns copied onto every record.
    """
    rows = verdict.where(F.col("valid")).select(
        "path", "entity", "header", "modified_at", *carry,
        F.posexplode(F.slice(F.col("_records"), 2, 2147483647)).alias("pos", "raw_record"),
    )
    values = csv_fields(F.col("raw_record"))
    return rows.select(
        "path", "entity", "modified_at", *carry, "header", "raw_record",
        (F.col("pos") + 1).cast("int").alias("record_no"),
        values.alias("_values"),
    ).select(
        "path", "entity", "modified_at", *carry, "raw_record", "record_no",
        named_fields().alias("fields"),
        F.size("_values").cast("int").alias("field_count"),
        F.size("header").cast("int").alias("header_count"),
    )
