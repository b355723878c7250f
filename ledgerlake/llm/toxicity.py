"""Score documents for toxicity by the parts of their words.

A word is the bag of its runs of three to five characters, with its ends marked, and of
itself. Each of these has a vector; a word is the average of its parts, a passage the average
of its words, and a linear softmax tells toxic passages from others. Vectors and softmax are
trained together in numpy. Misspelt and inflected words share most parts with the words
they come from, so they need not occur in the examples.

A few insults in a long document would vanish in an average over all of it. So a document
is judged by its worst passage, a window of ``WINDOW`` words, and is also taught by it: in each
step the window that looks worst so far stands for its document, in clean ones too. Documents
that took no part in the training turn the worst window's log-odds into a chance.

The model is fitted on a sample of at most ``most_toxic`` toxic and ``most_clean`` other labelled
documents of up to ``MOST_CHARS`` characters. All documents are scored, whole, where they lie.

NULL texts and texts without words score 0. Without labels of both kinds, all others
score the share of toxic labels. Rows are scored by themselves, also when ids repeat or are NULL. Labels that
are NULL are left out; an id with several labels is toxic when one of them says so. Extra
columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.shingles import mix
from ledgerlake.sources.tables import read_table

MOST_TOXIC, MOST_CLEAN, MOST_CHARS = 2_000, 3_000, 10_000
#: Words of a passage.
WINDOW = 10
RUNS = (3, 4, 5)
BUCKETS, WIDTH = 1 << 17, 8
#: Steps of training, how many of them take windows at random, and documents of each kind in a step.
STEPS, BLIND_STEPS, BATCH = 400, 80, 400
RATE = 0.1
LEAST_SCORE = 0.7
#: Words whose pull a task remembers.
_MOST_KNOWN = 200_000

_WORD = re.compile(r"[^\W_]+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def word_parts(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all parts of the words, and for each the number of the word it belongs to."""
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words], np.int64)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(words)), sizes)
    left = ends[owner] - np.arange(len(codes))
    whole = np.add.reduceat(mix(codes + (left.astype(np.uint64) << np.uint64(32))), ends - sizes)
    parts, owners = [mix(whole)], [np.arange(len(words))]
    for size in RUNS:
        at = np.flatnonzero(left >= size)
        run = np.full(len(at), size, np.uint64)
        for i in range(size):
            run = mix(run + codes[at + i])
        parts.append(run)
        owners.append(owner[at])
    # Parts of one word stand together.
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return (np.concatenate(parts) % np.uint64(BUCKETS)).astype(np.int32)[order], owner[order]


def _mean_by(owner: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    return np.bincount(owner, weights=values, minlength=count) / np.bincount(owner, minlength=count)


def _logistic(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def worst_window(pulls: np.ndarray) -> float:
    """The greatest average over ``WINDOW`` neighbouring words, or over all of fewer."""
    size = min(WINDOW, len(pulls))
    total = np.concatenate(([0.0], np.cumsum(pulls)))
    return float((total[size:] - total[:-size]).max() / size)


@dataclass
class ToxicityModel:
    """What each part of a word pulls towards toxic, and how a window's log-odds become a chance."""

    pull: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS, np.float32))
    slope: float = 1.0
    bias: float = 0.0

    def word_pulls(self, words: list[str]) -> np.ndarray:
        parts, owner = word_parts(words)
        return _mean_by(owner, self.pull[parts], len(words))

    def score(self, pulls: np.ndarray) -> float:
        """The chance that a document is toxic, given the pulls of its words in order."""
        return float(_logistic(self.slope * worst_window(pulls) + self.bias)) if len(pulls) else 0.0


def _slices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of each slice, one slice after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _sum_by(group: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    return np.stack([np.bincount(group, weights=column, minlength=count) for column in rows.T], axis=1)


def _worst_starts(pulls: np.ndarray, first: np.ndarray, window: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Where the window with the greatest average begins in each document."""
    starts, width = _slices(first, places), np.repeat(window, places)
    total = np.concatenate(([0.0], np.cumsum(pulls)))
    means = (total[starts + width] - total[starts]) / width
    best = np.maximum.reduceat(means, np.cumsum(places) - places)
    hits = np.flatnonzero(means >= np.repeat(best, places))
    _, one = np.unique(np.repeat(np.arange(len(first)), places)[hits], return_index=True)
    return starts[hits[one]]


def _train(documents: list[np.ndarray], toxic: np.ndarray, parts: np.ndarray, n_parts: np.ndarray) -> np.ndarray:
    """The pull of each part, from documents as arrays of word numbers in order."""
    rng = np.random.default_rng(7)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH))
    softmax = rng.uniform(-0.1, 0.1, (WIDTH, 2))
    past_vectors, past_softmax = np.full(vectors.shape, 1e-6), np.full(softmax.shape, 1e-6)
    flat = np.concatenate(documents)
    sizes = np.array([len(d) for d in documents])
    first, part_at = np.cumsum(sizes) - sizes, np.cumsum(n_parts) - n_parts
    window = np.minimum(sizes, WINDOW)
    places = sizes - window + 1
    kinds = [np.flatnonzero(toxic == kind) for kind in (0, 1)]
    worst = first
    for step in range(STEPS):
        if step >= BLIND_STEPS and step % 10 == 0:
            odds = np.add.reduceat((vectors @ (softmax[:, 1] - softmax[:, 0]))[parts], part_at) / n_parts
            worst = _worst_starts(odds[flat], first, window, places)
        # Both kinds count alike, however many there are of each.
        batch = np.concatenate([rng.choice(kind, BATCH) for kind in kinds])
        start = worst[batch] if step >= BLIND_STEPS else first[batch] + (rng.random(len(batch)) * places[batch]).astype(np.int64)
        width = window[batch]
        passage = np.repeat(np.arange(len(batch)), width)
        used, word = np.unique(flat[_slices(start, width)], return_inverse=True)
        held = n_parts[used]
        mine = parts[_slices(part_at[used], held)]
        words = np.add.reduceat(vectors[mine], np.cumsum(held) - held) / held[:, None]
        passages = _sum_by(passage, words[word], len(batch)) / width[:, None]
        scores = np.exp(passages @ softmax)
        truth = np.stack((1 - toxic[batch], toxic[batch]), axis=1)
        error = (scores / scores.sum(axis=1, keepdims=True) - truth) / len(batch)
        # The error goes back from passages to words to parts.
        by_word = _sum_by(word, (error @ softmax.T / width[:, None])[passage], len(used)) / held[:, None]
        touched, part = np.unique(mine, return_inverse=True)
        slope = _sum_by(part, np.repeat(by_word, held, axis=0), len(touched))
        slope_softmax = passages.T @ error
        past_vectors[touched] += slope**2
        vectors[touched] -= RATE * slope / np.sqrt(past_vectors[touched])
        past_softmax += slope_softmax**2
        softmax -= RATE * slope_softmax / np.sqrt(past_softmax)
    return (vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)


def fit_toxicity(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """Train on labelled texts; every fifth one of each kind is kept for the chances."""
    numbers: dict[str, int] = {}
    rows = [(np.array([numbers.setdefault(w, len(numbers)) for w in words_of(t)]), y) for t, y in zip(texts, toxic, strict=True)]
    rows = sorted((r for r in rows if len(r[0])), key=lambda r: r[1])
    truth = np.array([y for _, y in rows], float)
    if not len(rows) or truth.min() == truth.max():
        share = float(np.mean(toxic)) if len(toxic) else 0.0
        return ToxicityModel(bias=float(np.log((share + 1e-9) / (1 - share + 1e-9))))
    held = np.arange(len(rows)) % 5 == 4
    if len(np.unique(truth[held])) < 2:
        held = np.ones(len(rows), bool)
    parts, owner = word_parts(list(numbers))
    documents = [r[0] for r in rows]
    taught = np.flatnonzero(~held) if not held.all() else np.arange(len(rows))
    pull = _train([documents[i] for i in taught], truth[taught], parts, np.bincount(owner))
    pulls = _mean_by(owner, pull[parts], len(numbers))
    odds = np.array([worst_window(pulls[documents[i]]) for i in np.flatnonzero(held)])
    slope, bias, known = 1.0, 0.0, truth[held]
    scale = max(float(np.abs(odds).max()), 1e-9)
    weight = np.where(known == 1, 0.5 / known.sum(), 0.5 / (1 - known).sum())
    for _ in range(2000):
        # A little pull towards the softmax's own log-odds keeps perfect examples from making every chance 0 or 1.
        error = weight * (known - _logistic(slope * odds + bias))
        slope = max(slope + (error @ odds - 0.001 * (slope - 1)) / scale**2, 0.01)
        bias += error.sum()
    return ToxicityModel(pull, slope, bias)


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, most_toxic: int = MOST_TOXIC,
                       most_clean: int = MOST_CLEAN) -> ToxicityModel:
    """Fit on a bounded sample of ``documents`` (doc_id, text) with ``labels`` (doc_id, toxic: 0 or 1)."""
    known = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .join(documents.where(F.length("text") <= MOST_CHARS).select("doc_id").distinct(), "doc_id", "left_semi")
        .checkpoint()
    )
    order = F.xxhash64("doc_id")
    sample = known.where("toxic = 1").orderBy(order, "doc_id").limit(most_toxic).unionByName(
        known.where("toxic = 0").orderBy(order, "doc_id").limit(most_clean))
    rows = (
        documents.where(F.length("text") <= MOST_CHARS).select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        # Rows that repeat an id teach once.
        .groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")).orderBy("doc_id").toArrow()
    )
    return fit_toxicity(rows["text"].to_pylist(), rows["toxic"].to_pylist())


def _scorer(model) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            scores = []
            for text in batch.column(1):
                words = words_of(text.as_py())
                new = list({w for w in words if w not in known})
                if new:
                    if len(known) > _MOST_KNOWN:
                        known.clear()
                        new = list(set(words))
                    known.update(zip(new, model.value.word_pulls(new).tolist(), strict=True))
                scores.append(model.value.score(np.array([known[w] for w in words])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return score


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document ``doc_id`` and ``score``, the chance that it is toxic."""
    sent = documents.sparkSession.sparkContext.broadcast(model)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scorer(sent), "doc_id long, score double")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the others are held out."""
    documents = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity_model(documents, read_table(spark, base_dir, "labels").where(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"),
    )
