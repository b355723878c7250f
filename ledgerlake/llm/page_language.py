"""Tell the language of web pages from several kinds of evidence at once.

For each page, Bayes' rule combines:

* the likelihood of its visible text under word models of each language, fitted on at most
  ``SAMPLE`` texts of known language;
* how often pages of a language declare what this page's markup declares;
* a prior from its address: what the other pages of its host are written in, smoothed by its
  registered domain, that by its suffix (``fr``), and that by all pages.

The last two are sums of text evidence over all pages, made by grouped aggregation with
map-side combine; a host with a third of all pages costs one row per task. A page never
counts as evidence for itself at its host.

NULL and empty pages have no text evidence and follow their address. Rows are judged by
themselves, also when ids repeat or are NULL. Extra columns are ignored. Without texts of
known language the result has no language.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.host_reputation import LEVELS, host_and_path, with_levels
from ledgerlake.llm.shingles import NO_WORD, text_bytes, word_hashes
from ledgerlake.llm.sizes import small_side
from ledgerlake.sources.tables import read_table

SAMPLE = 5_000
_BUCKETS = 1 << 16
#: Words of a text are not independent; each counts as this share of one.
_WORD_WEIGHT = 0.2
#: Pages' worth of evidence that a wider group lends a narrower one.
SMOOTHING = 5.0
_UNSEEN = re.compile(r"(?is)<(script|style|nav|footer|head|aside)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[a-z0-9#]+;")
_DECLARED = re.compile(r"""(?is)<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)""")


def _buckets(text: np.ndarray) -> np.ndarray:
    return (word_hashes(text, NO_WORD) % np.uint64(_BUCKETS)).astype(np.int64)


def fit_word_models(texts: DataFrame, most: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages and log-likelihoods of hashed words, from ``texts`` (doc_id, text, lang)."""
    known = texts.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    chosen = known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).checkpoint()
    counts: dict[str, np.ndarray] = {}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True):
                seen[lang] = seen.get(lang, 0) + np.bincount(_buckets(text), minlength=_BUCKETS)
        for lang, found in seen.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(found[used])], names=["lang", "bucket", "n"]
            )

    rows = known.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")
    counted = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    for lang, group in counted.toPandas().groupby("lang"):
        counts[lang] = np.bincount(group["bucket"], weights=group["n"], minlength=_BUCKETS)
    langs = sorted(counts)
    table = np.array([np.log((counts[x] + 0.1) / (counts[x].sum() + 0.1 * _BUCKETS)) for x in langs])
    return langs, table.reshape(len(langs), _BUCKETS)


def _evidence(models) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = models.value
        for batch in batches:
            pages = [x or "" for x in batch.column(2).to_pylist()]
            declared = [m[1].lower() if (m := _DECLARED.search(x)) else "" for x in pages]
            likely = []
            for text in text_bytes(pa.array([_UNSEEN.sub(" ", x) for x in pages], pa.large_string())):
                found = _WORD_WEIGHT * table[:, _buckets(text)].sum(axis=1)
                likely.append(found - found.max() if len(found) else found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(declared), pa.array(likely, pa.list_(pa.float64()))],
                names=["page_id", "url", "declared", "likely"],
            )

    return read


def identify_languages(pages: DataFrame, texts: DataFrame) -> DataFrame:
    """The language of each page: ``page_id``, ``host``, ``declared``, ``lang`` and ``confidence``.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``texts`` has ``doc_id``, ``text`` and ``lang``.
    """
    spark = pages.sparkSession
    langs, table = fit_word_models(texts)
    read = pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        _evidence(spark.sparkContext.broadcast(table)), "page_id long, url string, declared string, likely array<double>"
    )
    host, _ = host_and_path(F.col("url"))
    total = F.aggregate("likely", F.lit(0.0), lambda s, x: s + F.exp(x))
    # Each page's own belief from its text alone, one column per language.
    belief = [F.exp(F.get("likely", F.lit(i))) / total for i in range(len(langs))]
    evidence = with_levels(read.withColumn("host", host)).withColumns({f"p{i}": b for i, b in enumerate(belief)}).drop("url").checkpoint()
    if not langs:
        return evidence.select("page_id", "host", "declared", F.lit(None).cast("string").alias("lang"), F.lit(0.0).alias("confidence"))
    sums = [F.sum(f"p{i}").alias(f"s{i}") for i in range(len(langs))]
    overall = evidence.agg(*sums).first()
    everything = sum(x or 0.0 for x in overall) + len(langs)
    prior = [F.lit(((x or 0.0) + 1.0) / everything) for x in overall]

    hosts = evidence.groupBy(*LEVELS).agg(*sums, F.count(F.lit(1)).alias("n")).checkpoint()
    lent = hosts.select(*LEVELS, *[p.alias(f"q{i}") for i, p in enumerate(prior)])
    for level in LEVELS[:-1]:
        groups = hosts.groupBy(level).agg(*[F.sum(f"s{i}").alias(f"g{i}") for i in range(len(langs))], F.sum("n").alias("m")).checkpoint()
        mixed = [((F.col(f"g{i}") + SMOOTHING * F.col(f"q{i}")) / (F.col("m") + SMOOTHING)).alias(f"q{i}") for i in range(len(langs))]
        lent = lent.join(small_side(groups, 256), level).select(*LEVELS, *mixed)
    known = hosts.join(lent, list(LEVELS)).drop("suffix", "domain").checkpoint()
    stated = evidence.groupBy("declared").agg(*[F.sum(f"p{i}").alias(f"d{i}") for i in range(len(langs))]).checkpoint()

    joined = evidence.join(small_side(known, 512), "host").join(small_side(stated, 256), "declared")
    scores = []
    for i, lang in enumerate(langs):
        own = F.col(f"p{i}")
        address = (F.col(f"s{i}") - own + SMOOTHING * F.col(f"q{i}")) / (F.col("n") - 1 + SMOOTHING)
        declares = (F.col(f"d{i}") + 0.5) / (F.lit(overall[i] or 0.0) + 1.0)
        score = F.get("likely", F.lit(i)) + F.log(F.greatest(address, F.lit(1e-9))) + F.log(declares)
        scores.append(F.struct(score.alias("score"), F.lit(lang).alias("lang")))
    best = F.array_max("scores")
    weight = F.aggregate("scores", F.lit(0.0), lambda s, x: s + F.exp(x["score"] - best["score"]))
    return joined.withColumn("scores", F.array(*scores)).select(
        "page_id", "host", "declared", best["lang"].alias("lang"), (1 / weight).alias("confidence")
    )


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every page, with word models from the documents."""
    return identify_languages(read_table(spark, base_dir, "pages"), read_table(spark, base_dir, "documents"))
