"""Find benchmark passages in training documents and cut them out.

A benchmark item is read as windows of 13 consecutive normalised words; an item
with fewer words is one window. The hashes of all windows form the set to look
for. It is broadcast when its measured size allows, and joined by shuffle when not.
Documents are scanned once: every window of a document is hashed in the same way
and looked up, and each hit is verified by a second, independent hash.

Words are runs of digits, letters and non-ASCII characters after lower-casing A-Z.
Everything runs as DataFrame expressions. NULL texts have no words. Every row is judged
by itself, also when ids repeat or are NULL. Extra columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import broadcast_limit
from ledgerlake.llm.sizes import small_side
from ledgerlake.sources.tables import read_table

WINDOW_WORDS = 13
#: A document is contaminated when at least one word in this many is hit.
CONTAMINATED_ONE_IN = 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _with_words(texts: DataFrame) -> DataFrame:
    """Replace the column ``text`` by ``words``, its words in order with their case kept."""
    # Only the first and the last part of a split text can be empty.
    return (
        texts.withColumn("parts", F.split(F.coalesce("text", F.lit("")), _NO_WORD))
        .withColumn("lead", F.expr("int(parts[0] = '')"))
        .withColumn("tail", F.expr("int(size(parts) > 1 AND parts[size(parts) - 1] = '')"))
        .withColumn("words", F.expr("slice(parts, lead + 1, size(parts) - lead - tail)"))
        .drop("text", "parts", "lead", "tail")
    )


def _with_hashes(texts: DataFrame) -> DataFrame:
    """Replace ``words`` by ``hashes`` of the words with A-Z lower-cased, and ``quads`` of four words from each on."""
    # Mapping letter by letter is slow, and few words have a capital.
    lowered = f"if(w = lower(w), w, translate(w, '{_UPPER}', '{_LOWER}'))"
    return texts.withColumn("hashes", F.expr(f"transform(words, w -> xxhash64({lowered}))")).drop("words").withColumn(
        "quads",
        F.expr("transform(hashes, (h, i) -> xxhash64(h, get(hashes, i + 1), get(hashes, i + 2), get(hashes, i + 3)))"),
    )


def _windows(texts: DataFrame, size: int) -> DataFrame:
    """Every window of ``size`` words: its ``start`` (first word 0) and two independent hashes.

    Each text has one more row, with ``start`` -1, which carries ``n_words`` and matches nothing.
    """
    if size < 4:
        at = [f"get(hashes, start + {i})" for i in range(size)]
    else:
        at = [f"get(quads, start + {i})" for i in sorted({*range(0, size - 3, 4), size - 4})]
    return (
        texts.withColumn("n_words", F.size("hashes"))
        .withColumn("start", F.explode(F.expr(f"sequence(-1, greatest(size(hashes) - {size}, -1))")))
        .withColumn("key", F.expr(f"if(start < 0, null, xxhash64({', '.join(at)}))"))
        .withColumn("proof", F.expr(f"xxhash64({size}, {', '.join(at[::-1])})"))
        .drop("hashes", "quads")
    )


def benchmark_windows(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Distinct windows of all benchmark items: ``size``, ``key``, ``proof`` and the ``items`` that hold them."""
    items = _with_hashes(_with_words(
        benchmark.select(F.col(id_column).cast("string").alias("item_id"), F.col(text_column).alias("text"))
    )).where("item_id IS NOT NULL").withColumn("size", F.least(F.size("hashes"), F.lit(WINDOW_WORDS))).checkpoint()
    sizes = [r["size"] for r in items.where("size > 0").select("size").distinct().collect()] or [WINDOW_WORDS]
    found = [_windows(items.where(F.col("size") == n), n).where("start >= 0") for n in sorted(sizes)]
    return reduce(DataFrame.unionAll, found).groupBy("size", "key", "proof").agg(F.collect_set("item_id").alias("items"))


def contamination_report(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """One row per document: its words, how many are hit, by which items, and the verdict.

    ``spans`` holds the merged word ranges that are hit (first word 0, end exclusive) and
    ``text_key`` the hash of the text.
    """
    spark = documents.sparkSession
    windows = benchmark_windows(benchmark).checkpoint()
    measured = windows.agg(
        F.coalesce(F.sum(64 + 24 * F.size("items")), F.lit(0)).alias("bytes"), F.collect_set("size").alias("sizes")
    ).first()
    small = measured["bytes"] <= broadcast_limit(spark)
    # The row number keeps documents apart that share an id; all windows of a row are made in one task.
    hashed = _with_hashes(_with_words(documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
        F.xxhash64(text_column).alias("text_key"),
    )))
    found = []
    for size in sorted(measured["sizes"]) or [WINDOW_WORDS]:
        lookup = windows.where(F.col("size") == size).select(
            F.col("key").alias("bench_key"), F.col("proof").alias("bench_proof"), "items"
        )
        # Comparing the proofs by XOR keeps them out of the join key, which stays one number.
        matches = F.expr("key = bench_key AND (proof ^ bench_proof) = 0")
        found.append(
            _windows(hashed, size)
            .join(F.broadcast(lookup) if small else lookup, matches, "left")
            .where("start < 0 OR items IS NOT NULL")
            .select("row", "doc_id", "text_key", "n_words", "items",
                    F.expr(f"if(start < 0, null, named_struct('start', start, 'end', start + {size}))").alias("span"))
        )
    merged = F.expr(
        "aggregate(raw, cast(array() as array<struct<start: int, end: int>>), (done, x) -> "
        "if(size(done) > 0 AND get(done, size(done) - 1).end >= x.start, "
        "concat(slice(done, 1, size(done) - 1), array(named_struct('start', get(done, size(done) - 1).start, "
        "'end', greatest(get(done, size(done) - 1).end, x.end)))), concat(done, array(x))))"
    )
    return (
        reduce(DataFrame.unionAll, found)
        .groupBy("row", "doc_id", "text_key", "n_words")
        .agg(F.array_sort(F.collect_set("span")).alias("raw"),
             F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        .withColumn("spans", merged)
        .withColumn("n_hit", F.expr("aggregate(spans, 0L, (n, x) -> n + x.end - x.start)"))
        .select(
            "doc_id",
            F.col("n_words").cast("long").alias("n_words"),
            "n_hit",
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
            ((F.col("n_hit") > 0) & (CONTAMINATED_ONE_IN * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
            "spans",
            "text_key",
        )
    )


def clean_documents(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    report = contamination_report(documents, benchmark, id_column, text_column)
    # Rows with equal id and text share a verdict; an id alone may be NULL or stand for several texts.
    dirty = small_side(report.where("contaminated").select("doc_id", "text_key").distinct().checkpoint(), 32)
    same = documents[id_column].eqNullSafe(dirty["doc_id"]) & (F.xxhash64(documents[text_column]) == dirty["text_key"])
    return documents.join(dirty, same, "left_anti")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark table."""
    return contamination_report(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
