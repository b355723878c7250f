"""Find credentials in documents, and link weak parts that are only telling together.

Three kinds of secrets are clear by themselves: values assigned to a name such as
``password`` (``assign``), access key ids (``access``) and long hexadecimal runs
(``hex``). Other parts are too common to report alone: opaque strings of letters and
digits (``opaque``), account identifiers (``identifier``) and network addresses
(``endpoint``). They are reported only where complementary parts co-occur within one
scope: a secret with at most ``SCOPE`` characters between it and an identifier or an
endpoint, however long the parts themselves are.

Weak parts become rows and meet in an interval join on the document and the blocks of
``SCOPE`` characters that they cover, so a part meets only its neighbours.
Everything runs as DataFrame expressions. Offsets are code points, ends exclusive.
NULL texts are empty; every row is judged by itself, also when ids repeat or are NULL.
Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import broadcast_limit
from ledgerlake.sources.tables import read_table

SCOPE = 200
MASK = "[SECRET]"

#: Kind, pattern, and the group whose length counts with its least length.
CLEAR = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
WEAK = (
    ("opaque", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}", 0, 20),
    ("identifier", r"""(?i)\b(?:user(?:name)?|login|client_?id|account_?id)["']?\x20*[:=]\x20*["']?([\w.@-]+)""", 1, 3),
    ("endpoint", r"""\b(?:[a-z]{3,12}://[^\s"'<>]+|(?:[0-9]{1,3}\.){3}[0-9]{1,3}\b(?::[0-9]+)?)""", 0, 7),
)
KINDS = [kind for kind, *_ in CLEAR + WEAK]
SECRET_KINDS = ("assign", "hex", "opaque")
PLACE_KINDS = ("access", "identifier", "endpoint")
_SPANS = "array<struct<start:int,rank:int,end:int>>"


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """All matches of a pattern in a text with their offsets."""
    none = F.array().cast(_SPANS)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    sizes = F.zip_with(whole, value, lambda w, v: F.struct(F.length(w).alias("size"), F.length(v).alias("value")))
    # The texts between the matches give the offsets; the last one follows the last match.
    steps = F.zip_with(
        F.split(text, pattern, -1), sizes,
        lambda gap, s: F.struct(F.length(gap).alias("gap"), s["size"].alias("size"), s["value"].alias("value")),
    )
    rank = F.lit(KINDS.index(kind))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + step["size"]
        span = F.array(F.struct(start.alias("start"), rank.alias("rank"), end.alias("end")))
        return F.struct(
            end.alias("at"), F.when(step["value"] >= least, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans")
        )

    begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(steps, begin, add, lambda done: done["spans"])).otherwise(none)


def _linked(found: DataFrame) -> DataFrame:
    """Weak parts with a complementary part in scope, as ``row`` and ``linked`` (spans)."""
    secrets_in, places_in = ([KINDS.index(k) for k in kinds] for kinds in (SECRET_KINDS, PLACE_KINDS))
    secret = F.exists("parts", lambda p: p["rank"].isin(secrets_in))
    place = F.exists("parts", lambda p: p["rank"].isin(places_in))
    parts = (
        found.withColumn("parts", F.concat("clear", "weak")).where(secret & place)
        .select("row", F.explode("parts").alias("p")).select("row", "p.*")
    )
    first, last = (F.floor(F.col(c) / SCOPE) for c in ("start", "end"))
    secrets = parts.where(F.col("rank").isin(secrets_in)).withColumn("block", F.explode(F.sequence(first, last)))
    places = parts.where(F.col("rank").isin(places_in)).select(
        "row", F.col("start").alias("place_start"), F.col("rank").alias("place_rank"), F.col("end").alias("place_end"),
        F.explode(F.sequence(first - 1, last + 1)).alias("block"),
    )
    between = F.greatest("start", "place_start") - F.least("end", "place_end")
    met = secrets.join(places, ["row", "block"]).where(
        # Parts of one string, such as a token inside an address, overlap and are no evidence for each other.
        between.between(0, SCOPE)
    )
    both = met.select("row", F.explode(F.array(
        F.struct("start", "rank", "end"),
        F.struct(F.col("place_start").alias("start"), F.col("place_rank").alias("rank"), F.col("place_end").alias("end")),
    )).alias("span"))
    weak = both.where(F.col("span.rank") >= len(CLEAR))
    return weak.groupBy("row").agg(F.collect_set("span").alias("linked"))


def scan_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its secrets.

    Columns: ``doc_id``, ``text_key`` (hash of the text), ``clear`` and ``secrets``:
    arrays of (start, rank, end) in order, where ``rank`` is a position in ``KINDS``;
    ``secrets`` holds the clear ones and the linked weak parts.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("doc_id"),
        F.xxhash64(text).alias("text_key"),
        F.array_sort(F.concat(*[_spans(text, *k) for k in CLEAR])).alias("clear"),
        F.concat(*[_spans(text, *k) for k in WEAK]).alias("weak"),
    )
    # A part of a clear secret is no finding of its own.
    found = found.withColumn(
        "weak", F.expr("filter(weak, w -> NOT exists(clear, c -> w.start < c.end AND c.start < w.end))")
    ).checkpoint()
    return found.join(_linked(found), "row", "left").select(
        "doc_id", "text_key", "clear",
        F.array_sort(F.concat("clear", F.coalesce("linked", F.array().cast(_SPANS)))).alias("secrets"),
    )


def _listed(spans: str) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["end"])), ",")


def mask_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The same documents with every secret replaced by ``[SECRET]``; other columns stay as they are."""
    # Names that no column of the documents has.
    used = {c.lower() for c in documents.columns}
    own_id, own_key, own_secrets = (next(n for n in (c + "_" * i for i in range(len(used) + 1)) if n not in used)
                                    for c in ("_id", "_key", "_secrets"))
    # Rows with equal id and text have equal secrets, so one of them stands for all.
    found = (
        scan_secrets(documents, id_column, text_column).where(F.size("secrets") > 0)
        .select(F.col("doc_id").alias(own_id), F.col("text_key").alias(own_key), F.col("secrets").alias(own_secrets))
        .dropDuplicates([own_id, own_key]).checkpoint()
    )
    size = found.agg(F.coalesce(F.sum(32 + 16 * F.size(own_secrets)), F.lit(0))).first()[0]
    found = F.broadcast(found) if size <= broadcast_limit(documents.sparkSession) else found
    text = F.col(text_column)

    def cut(done: Column, s: Column) -> Column:
        kept = F.concat(done["out"], F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0))))
        masked = F.when(s["start"] >= done["at"], F.concat(kept, F.lit(MASK))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), masked.alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(own_secrets, begin, cut, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    same = F.col(id_column).eqNullSafe(F.col(own_id)) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col(own_key))
    columns = [F.when(F.col(own_key).isNull(), text).otherwise(masked).alias(c) if c == text_column else F.col(c)
               for c in documents.columns]
    return documents.join(found, same, "left").select(*columns)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by clear kind, a digest of the clear spans, and all spans."""
    found = scan_secrets(read_table(spark, base_dir, "documents"))
    counts = [F.expr(f"bigint(size(filter(clear, s -> s.rank = {r})))").alias(f"n_{k[0]}") for r, k in enumerate(CLEAR)]
    return found.select(
        "doc_id", *counts, F.sha2(_listed("clear"), 256).alias("base_sha256"), _listed("secrets").alias("spans")
    )
