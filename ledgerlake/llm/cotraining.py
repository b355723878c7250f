"""Judge documents by two classifiers that teach each other.

One view of a document is its text: which words occur in it. The other is what is known
of the page without reading it: language, source, and measures of its layout such as
length, line length, capitals, punctuation and repetition. Each view has a logistic model
for quality. Both begin with the labelled documents; then, over some rounds, each teaches
the other with the documents it is surest of. Held-out
labels calibrate each view and weigh their log-odds into one score. Whether a text is
toxic shows in its words alone, so a text model of its own decides that.

The whole corpus takes part in each round: Spark scores every document where it lies and
counts, for each view, in how many documents the other view is sure of a feature occurs, and
how many of these it finds good. The features that differ most get a first weight from these counts,
also words that no labelled document has. The labelled documents then correct the weights.
Only labelled documents are sampled: at most ``most_labelled``, by the hash of their id.

A document is kept when its quality and its chance of not being toxic are each at least one
half. NULL texts are empty, NULL languages and sources are values of their own. Without labels
of both kinds a model gives every document the share of its labels, or 1. Rows are judged by
themselves, also when ids repeat or are NULL. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.shingles import NO_WORD, mix, text_bytes, word_hashes
from ledgerlake.sources.tables import read_table

MOST_LABELLED = 20_000
ROUNDS = 3
#: Log-odds from which a view is sure enough to teach the other (a chance of 0.98).
SURE = 3.9
#: Features of a document are not independent; each counts as this share of one.
FEATURE_WEIGHT = 0.1
#: Words the text model may use, and the fewest documents that must hold one.
MOST_WORDS, LEAST_DOCUMENTS = 3_000, 5
_BINS = 12
#: Features counted at once in a task.
_BLOCK = 1 << 21
_CAPITAL = np.array([65 <= b < 91 for b in range(256)])
_DIGIT = np.array([48 <= b < 58 for b in range(256)])
_MARK = NO_WORD & ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Logistic:
    """A logistic model over features that are present or not, named by 64-bit keys."""

    keys: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    weights: np.ndarray = field(default_factory=lambda: np.empty(0))
    bias: float = 0.0

    def score(self, features: np.ndarray) -> float:
        """Log-odds for one document's distinct features."""
        if not len(self.keys) or not len(features):
            return self.bias
        at = np.minimum(np.searchsorted(self.keys, features), len(self.keys) - 1)
        return self.bias + float(self.weights[at[self.keys[at] == features]].sum())

    @classmethod
    def fit(cls, documents: list[np.ndarray], good: np.ndarray, first: Logistic | None = None, steps: int = 500,
            ridge: float = 0.3) -> Logistic:
        """Fit to examples; weights of ``first`` hold as far as the examples do not speak against them."""
        first = first or cls()
        share = (good.sum() + 1) / (len(good) + 2)
        if len(good) == 0 or good.min() == good.max():
            return cls(bias=float(np.log(share / (1 - share))) if len(good) else 30.0)
        row = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
        features = np.concatenate(documents)
        keys, seen = np.unique(features, return_counts=True)
        column = np.searchsorted(keys, features)
        with_good = np.bincount(column, weights=good[row], minlength=len(keys))
        # Keep the words whose documents differ most from the average, in standard errors.
        differs = np.abs(with_good - share * seen) / np.sqrt(seen * share * (1 - share))
        differs[seen < LEAST_DOCUMENTS] = 0
        chosen = np.argsort(-differs, kind="stable")[:MOST_WORDS]
        chosen = np.union1d(keys[chosen[differs[chosen] > 2]], first.keys)
        keep = np.isin(features, chosen)
        row, column = row[keep], np.searchsorted(chosen, features[keep])
        size = np.bincount(row, minlength=len(documents)) + 1.0
        start = np.zeros(len(chosen))
        start[np.searchsorted(chosen, first.keys)] = first.weights
        weights, bias = start.copy(), float(np.log(share / (1 - share)))
        # Steps are scaled by a bound on each weight's curvature.
        curve = np.bincount(column, weights=size[row], minlength=len(chosen)) / 4 + ridge
        past, momentum = np.zeros(len(chosen)), 0.9
        for _ in range(steps):
            error = good - _logistic(bias + np.bincount(row, weights=weights[column], minlength=len(documents)))
            slope = np.bincount(column, weights=error[row], minlength=len(chosen)) - ridge * (weights - start)
            past = momentum * past + slope / curve
            weights += past
            bias += 4 * error.sum() / (size.mean() * len(good))
        return cls(chosen, weights, bias)


@dataclass
class QualityModel:
    """Both views, their calibration, and the model for toxic texts."""

    edges: np.ndarray
    text: Logistic
    page: Logistic
    blend: np.ndarray
    clean: Logistic

    def scores(self, words: np.ndarray, layout: np.ndarray, declared: np.ndarray) -> tuple[float, float, float, float]:
        """Chances by text, by page, of quality by both, and of not being toxic."""
        text, page = self.text.score(words), self.page.score(page_features(self.edges, layout, declared))
        both = self.blend @ np.array([text, page, 1.0])
        return tuple(float(p) for p in _logistic(np.array([text, page, both, self.clean.score(words)])))


def layout_measures(text: np.ndarray, words: np.ndarray, distinct: int, most: int) -> np.ndarray:
    """Measures of a text that need no understanding of its words."""
    size, count = max(len(text), 1), max(len(words), 1)
    return np.array([
        np.log1p(len(text)), len(text) / count, distinct / count, most / count, (text == 10).sum() / count,
        _CAPITAL[text].sum() / size, _DIGIT[text].sum() / size, _MARK[text].sum() / size,
    ])


def page_features(edges: np.ndarray, layout: np.ndarray, declared: np.ndarray) -> np.ndarray:
    """The page view: each measure's bin, and the declared values."""
    bins = (edges <= layout[:, None]).sum(axis=1)
    return np.sort(np.concatenate((mix((np.arange(len(bins)) * 1000 + bins).astype(np.uint64)), declared)))


def _documents(batch: pa.RecordBatch, text: int, lang: int, source: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct words, layout and declared values of each document."""
    declared = zip(
        pd.util.hash_array(np.array([f"lang {x}" for x in batch.column(lang).to_pylist()], object)),
        pd.util.hash_array(np.array([f"source {x}" for x in batch.column(source).to_pylist()], object)),
        strict=True,
    )
    for data, names in zip(text_bytes(batch.column(text)), declared, strict=True):
        words = word_hashes(data, NO_WORD)
        distinct, times = np.unique(words, return_counts=True)
        layout = layout_measures(data, words, len(distinct), int(times.max()) if len(times) else 0)
        yield distinct, layout, np.array(names, np.uint64)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(_documents(batch, 0, 1, 2))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[3:], *[pa.array([x[i].tobytes() for x in found], pa.binary()) for i in range(3)]],
            names=["quality", "toxic", "held", "words", "layout", "declared"],
        )


def _feature_counts(documents: list[np.ndarray], *marks: np.ndarray) -> list[np.ndarray]:
    """The distinct features of documents, how many documents hold each, and the sums of these documents' ``marks``."""
    row = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    keys, column = np.unique(np.concatenate(documents), return_inverse=True)
    sums = [np.bincount(column, weights=m[row], minlength=len(keys)).astype(np.int64) for m in (np.ones(len(documents)), *marks)]
    return [keys.view(np.int64), *sums]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a batch hold each word, and how many of these are good or toxic."""
    for batch in batches:
        documents = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(0)]
        if documents:
            found = _feature_counts(documents, *(batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2)))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["word", "seen", "quality", "toxic"])


def _taught_counts(sent) -> Callable:
    """Per view and feature: documents that the other view is sure of, and how many of them it finds good.

    The row without a feature counts all these documents.
    """

    def rows(view: int, taught: list[tuple[np.ndarray, bool]]) -> pa.RecordBatch:
        good = np.array([g for _, g in taught], float)
        word, seen, fine = _feature_counts([d for d, _ in taught], good)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(word) + 1, view, np.int32)), pa.array([None, *word], pa.int64()),
             pa.array(np.append(len(taught), seen)), pa.array(np.append(int(good.sum()), fine))],
            names=["view", "word", "seen", "good"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges, *models = sent.value
        taught, size = ([], []), [0, 0]
        for batch in batches:
            for words, layout, declared in _documents(batch, 0, 1, 2):
                views = (words, page_features(edges, layout, declared))
                odds = [m.score(v) for m, v in zip(models, views, strict=True)]
                for v in (0, 1):
                    if abs(odds[1 - v]) >= SURE:
                        taught[v].append((views[v], odds[1 - v] > 0))
                        size[v] += len(views[v])
                    if size[v] >= _BLOCK:
                        yield rows(v, taught[v])
                        taught[v].clear()
                        size[v] = 0
        for v in (0, 1):
            if taught[v]:
                yield rows(v, taught[v])

    return count


def _teach(documents: DataFrame, edges: np.ndarray, models: list[Logistic]) -> list[Logistic]:
    """First weights for both views, each from all documents that the other view is sure of."""
    sent = documents.sparkSession.sparkContext.broadcast((edges, *models))
    counts = (
        documents.select("text", "lang", "source")
        .mapInArrow(_taught_counts(sent), "view int, word long, seen long, good long")
        .groupBy("view", "word").agg(F.sum("seen").alias("seen"), F.sum("good").alias("good"))
        .where(F.col("seen") >= LEAST_DOCUMENTS)
        .checkpoint()
    )
    totals = {r["view"]: (r["seen"], r["good"]) for r in counts.where("word IS NULL").collect()}
    first = []
    for view in (0, 1):
        seen, good = totals.get(view, (0, 0))
        if not 0 < good < seen:
            first.append(Logistic())
            continue
        share = good / seen
        differs = F.abs(F.col("good") - share * F.col("seen")) / F.sqrt(F.col("seen") * share * (1 - share))
        chosen = (
            counts.where((F.col("view") == view) & F.col("word").isNotNull() & (differs > 2))
            .orderBy(differs.desc(), "word").limit(MOST_WORDS).select("word", "seen", "good").toPandas()
        )
        held, fine = chosen["seen"].to_numpy(float), chosen["good"].to_numpy(float)
        odds = np.log((fine + 1) / (good + 2)) - np.log((held - fine + 1) / (seen - good + 2))
        keys = chosen["word"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        first.append(Logistic(keys[order], FEATURE_WEIGHT * odds[order]))
    return first


def _telling_words(examples: DataFrame) -> np.ndarray:
    """Words that set good or toxic documents apart from the average, at most ``MOST_WORDS`` for each."""
    taught = examples.where("quality IS NOT NULL AND NOT held")
    counts = (
        taught.select("words", "quality", "toxic")
        .mapInArrow(_word_counts, "word long, seen long, quality long, toxic long")
        .groupBy("word").agg(*[F.sum(c).alias(c) for c in ("seen", "quality", "toxic")])
        .where(F.col("seen") >= LEAST_DOCUMENTS)
        .checkpoint()
    )
    shares = taught.agg(F.avg("quality").alias("quality"), F.avg("toxic").alias("toxic")).first()
    found = [np.empty(0, np.int64)]
    for label in ("quality", "toxic"):
        share = shares[label]
        if share is None or not 0 < share < 1:
            continue
        # In standard errors.
        differs = F.abs(F.col(label) - share * F.col("seen")) / F.sqrt(F.col("seen") * share * (1 - share))
        chosen = counts.select("word", differs.alias("differs")).where("differs > 2")
        chosen = chosen.orderBy(F.desc("differs"), "word").limit(MOST_WORDS).select("word")
        found.append(np.array([r[0] for r in chosen.collect()], np.int64))
    return np.unique(np.concatenate(found).view(np.uint64))


def _only(words) -> Callable:
    """Leave of each example's words only those in the broadcast ``words``."""

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = (np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column("words"))
            kept = [np.intersect1d(d, words.value, assume_unique=True).tobytes() for d in documents]
            yield batch.set_column(batch.schema.get_field_index("words"), "words", pa.array(kept, pa.binary()))

    return narrow


def fit_quality_model(documents: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED,
                      rounds: int = ROUNDS) -> QualityModel:
    """Fit the views on ``documents`` (doc_id, text, lang, source) and a bounded sample of ``labels``.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (each 0 or 1).
    """
    context = documents.sparkSession.sparkContext
    known = labels.select("doc_id", "quality", "toxic").dropna().dropDuplicates(["doc_id"])
    # Labels of documents that an earlier filter removed must not use up the sample.
    known = known.join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled).checkpoint()
    # One labelled document in five is held out of the fits.
    held = F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(5)) == 0
    examples = (
        documents.select("doc_id", "text", "lang", "source").join(F.broadcast(chosen), "doc_id")
        .select("text", "lang", "source", F.col("quality").cast("int"), F.col("toxic").cast("int"), held.alias("held"))
        .mapInArrow(_examples, "quality int, toxic int, held boolean, words binary, layout binary, declared binary")
        .checkpoint()
    )

    def words_among(used: np.ndarray) -> list[np.ndarray]:
        narrowed = examples.select("words").mapInArrow(_only(context.broadcast(used)), "words binary").toArrow()
        return [np.frombuffer(x.as_buffer(), np.uint64) for x in narrowed.column("words")]

    telling = _telling_words(examples)
    words = words_among(telling)
    rows = examples.drop("words").toPandas()
    layout = np.array([np.frombuffer(x) for x in rows["layout"]]).reshape(len(rows), 8)
    edges = np.quantile(layout, np.linspace(0, 1, _BINS + 1)[1:-1], axis=0).T if len(rows) else np.empty((8, 0))
    pages = [page_features(edges, m, np.frombuffer(d, np.uint64)) for m, d in zip(layout, rows["declared"], strict=True)]
    held, taught = np.flatnonzero(rows["held"]), np.flatnonzero(~rows["held"].astype(bool))
    quality, toxic = (rows[c].to_numpy(float) for c in ("quality", "toxic"))
    clean = Logistic.fit(words, 1 - toxic)

    first = [Logistic(), Logistic()]
    for turn in range(rounds + 1):
        models = [Logistic.fit([view[i] for i in taught], quality[taught], start)
                  for view, start in zip((words, pages), first, strict=True)]
        if turn == rounds or not any(len(m.keys) for m in models):
            break
        first = _teach(documents, edges, models)
        words = words_among(np.union1d(telling, first[0].keys))
    # Held-out labels weigh the two log-odds against each other; without many, both count alike.
    blend = even = np.array([0.5, 0.5, 0.0])
    if len(held):
        odds = np.array([[models[0].score(words[i]), models[1].score(pages[i]), 1.0] for i in held])
        odds[:, :2] = np.clip(odds[:, :2], -8, 8)
        for _ in range(2000):
            slope = odds.T @ (quality[held] - _logistic(odds @ blend)) - 5 * (blend - even)
            blend = blend + slope / (len(held) * 40 + 5)
            blend[:2] = np.maximum(blend[:2], 0.05)
    return QualityModel(edges, models[0], models[1], blend, clean)


def _scorer(model) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([model.value.scores(*x) for x in _documents(batch, 1, 2, 3)]).reshape(-1, 4)
            keep = (rows[:, 2] >= 0.5) & (rows[:, 3] >= 0.5)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c) for c in rows.T], pa.array(keep)],
                names=["doc_id", "by_text", "by_page", "quality", "clean", "keep"],
            )

    return score


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Per document: ``doc_id``, ``by_text``, ``by_page``, ``quality``, ``clean`` and ``keep``."""
    sent = documents.sparkSession.sparkContext.broadcast(model)
    return documents.select("doc_id", "text", "lang", "source").mapInArrow(
        _scorer(sent), "doc_id long, by_text double, by_page double, quality double, clean double, keep boolean"
    )


def good_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that the model keeps, with all their columns."""
    sent = documents.sparkSession.sparkContext.broadcast(model)
    places = [documents.columns.index(c) for c in ("text", "lang", "source")]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [sent.value.scores(*x) for x in _documents(batch, *places)]
            yield batch.filter(pa.array([r[2] >= 0.5 and r[3] >= 0.5 for r in rows], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document by both views."""
    documents = read_table(spark, base_dir, "documents")
    return score_documents(documents, fit_quality_model(documents, read_table(spark, base_dir, "labels")))
