"""Draw the documents whose words look most like those of a target corpus.

Words and runs of words are hashed into a fixed number of buckets. What a bucket is worth
is the logarithm of its share in the target over its share in the documents, and these
gains are one array that every task holds. A document's weight is the sum of the gains of
its features. Gumbel noise, fixed by the document's id and a seed, turns the greatest
scores into a sample without replacement whose chances follow the weights.

The documents are not sorted to find the greatest scores. A distributed quickselect looks
for the last one that is drawn: some random keys of the range still open part it, each part
is counted exactly, and the search goes on in the part that holds the wanted place. Only
what lies before that key is sorted, in ranges, and ranked by place in range.

NULL and blank texts have no features and weigh 0. Documents without an id get a weight but
no score, and are not drawn. Rows that repeat an id count as documents of their own; where
they are alike in score and features, which of them is drawn last is open, but their number
is exact. Extra columns are ignored. No documents give no rows.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import read_table

BUCKETS = 10_000
#: Keys that part the open range in each round of the search.
PIVOTS = 31

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Rows a partition can number in ``monotonically_increasing_id``.
_PART_BITS = 33


def _with_buckets(texts: DataFrame, buckets: int, longest_run: int) -> DataFrame:
    """Replace ``text`` by ``n_words`` and ``buckets``, one entry for each feature."""
    # Only words with a capital are mapped letter by letter, which is slow.
    lowered = f"transform(words, w -> if(w = lower(w), w, translate(w, '{_UPPER}', '{_LOWER}')))"
    runs = "words" if longest_run == 1 else (
        f"flatten(transform(sequence(1, {longest_run}), n -> transform(slice(words, n, size(words)), "
        "(w, i) -> concat_ws(' ', slice(words, i + 1, n)))))"
    )
    return (
        texts.withColumn("words", F.array_remove(F.split(F.coalesce("text", F.lit("")), _NO_WORD), ""))
        .withColumn("words", F.expr(lowered))
        .withColumn("n_words", F.size("words"))
        .withColumn("buckets", F.expr(f"transform({runs}, f -> cast(crc32(f) % {buckets} AS int))"))
        .drop("text", "words")
    )


def _bucket_counts(featured: DataFrame) -> dict[int, int]:
    """Features in each bucket; there are never more rows than buckets."""
    return dict(map(tuple, featured.select(F.explode("buckets").alias("b")).groupBy("b").count().collect()))


def bucket_gains(source: dict[int, int], target: dict[int, int], buckets: int = BUCKETS) -> list[int]:
    """Thousandths of the log ratio of each bucket's smoothed shares in ``target`` and ``source``."""
    all_source, all_target = sum(source.values()), sum(target.values())
    return [
        math.floor(1000 * math.log(
            float((target.get(b, 0) + 1) * (all_source + buckets)) / float((source.get(b, 0) + 1) * (all_target + buckets))))
        for b in range(buckets)
    ]


def _key() -> Column:
    """Documents in the order in which they are drawn: greatest score first, then least id."""
    return F.struct((-F.col("score")).alias("loss"), F.col("doc_id").alias("doc_id"))


def select_key(keys: DataFrame, place: int, pivots: int = PIVOTS) -> tuple[int, int]:
    """The key at ``place`` (from 1) of the column ``key`` in ascending order; ``keys`` should be stored."""

    def literal(key: tuple[int, int]) -> Column:
        return F.struct(F.lit(key[0]).cast("long").alias("loss"), F.lit(key[1]).cast("long").alias("doc_id"))

    turn = 0
    while True:
        turn += 1
        chosen = keys.orderBy(F.xxhash64("key.doc_id", F.lit(turn)), "key").limit(pivots).collect()
        marks = sorted({tuple(r["key"]) for r in chosen})
        listed = F.array(*map(literal, marks))
        # Even parts lie between two marks, odd ones are equal to a mark.
        part = 2 * F.size(F.filter(listed, lambda m: m < F.col("key"))) + F.array_contains(listed, F.col("key")).cast("int")
        counts = keys.groupBy(part.alias("part")).count().collect()
        for found, n in sorted(map(tuple, counts)):
            if place <= n:
                break
            place -= n
        if found % 2:
            return marks[found // 2]
        if found:
            keys = keys.where(F.col("key") > literal(marks[found // 2 - 1]))
        if found // 2 < len(marks):
            keys = keys.where(F.col("key") < literal(marks[found // 2]))


def _ranked(drawn: DataFrame, number: int) -> DataFrame:
    """Number rows by ``key``: ranges are sorted apart, and each begins where those before it end."""
    placed = drawn.orderBy("key", "n_features").withColumn("at", F.monotonically_increasing_id()).checkpoint()
    sizes = sorted(map(tuple, placed.groupBy(F.shiftright("at", _PART_BITS).alias("range")).count().collect()))
    before = accumulate((n for _, n in sizes), initial=0)
    starts = [(part, start) for (part, _), start in zip(sizes, before)]
    starts = drawn.sparkSession.createDataFrame(starts, "range long, before long")
    rank = F.col("before") + F.col("at").bitwiseAND((1 << _PART_BITS) - 1) + 1
    return (
        placed.withColumn("range", F.shiftright("at", _PART_BITS)).join(F.broadcast(starts), "range")
        # More rows than wanted can share the last key when ids repeat.
        .withColumn("rank", F.when(rank <= number, rank))
    )


def resample_documents(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
                       buckets: int = BUCKETS, longest_run: int = 1, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents (doc_id, text) that have ``least_words``, to resemble ``target`` (text).

    Features are runs of 1 to ``longest_run`` words. Returns for every document ``doc_id``,
    ``n_features``, ``weight``, ``score`` and ``rank``, which is NULL unless it is drawn.
    """
    featured = _with_buckets(documents.select(F.col("doc_id").cast("long"), "text"), buckets, longest_run)
    aim = _with_buckets(target.select("text"), buckets, longest_run)
    gains = bucket_gains(_bucket_counts(featured), _bucket_counts(aim), buckets)
    # A folded constant: one array for all rows of a task.
    gains = f"cast(split('{','.join(map(str, gains))}', ',') AS array<long>)"
    chance = f"(conv(substring(sha2(concat('{seed}:', doc_id), 256), 1, 8), 16, 10) + 0.5D) / 4294967296D"
    scored = (
        featured.withColumn("weight", F.expr(f"aggregate(buckets, 0L, (sum, b) -> sum + get({gains}, b))"))
        .withColumn("score", F.col("weight") + F.expr(f"floor(-1000D * ln(-ln({chance})))"))
        .select("doc_id", "n_words", F.size("buckets").cast("long").alias("n_features"), "weight", "score")
        .withColumn("key", _key())
        .checkpoint()
    )
    able = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    unranked = scored.withColumn("rank", F.lit(None).cast("long"))
    number = percent * scored.where(able).count() // 100
    if not number:
        return unranked.select(columns)
    loss, doc_id = select_key(scored.where(able).select("key"), number)
    drawn = able & (F.col("key") <= F.struct(F.lit(loss).cast("long").alias("loss"), F.lit(doc_id).cast("long").alias("doc_id")))
    return unranked.where(~drawn).select(columns).unionAll(_ranked(scored.where(drawn), number).select(columns))


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw a tenth of the documents to resemble the benchmark texts."""
    return resample_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
