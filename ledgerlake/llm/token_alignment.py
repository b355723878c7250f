"""Align the tokens of two vocabularies over the same texts, and count which ids meet.

Two tokens are linked when the bytes they stand for overlap. Where tokens of both vocabularies
end at the same byte, the text falls into groups, which are the smallest pieces that can be
translated from one vocabulary to the other. How many documents of the corpus hold an id pair
linked tells how usual the pair is.

Documents with equal texts are tokenised once: texts are grouped by the whole text, counted
with map-side combine, and aligned; what they add to the pair counts is weighted by their
number of copies. The measures then go back to the documents by a SHA-256 of the text. Texts
with very many copies are few, so these are broadcast, and no task gets all copies of a text.

Tokens of a text are compared by the bytes at which they end, with numpy. The byte-level ids come
from the worker's bounded table of known words.

Pair counts are broadcast as sorted arrays of at most ``MOST_PAIRS`` pairs, the most frequent
ones. Links of rarer pairs, which large corpora have, are looked up by a shuffle join.

NULL and empty texts have no tokens, nor have texts that one of the vocabularies cannot give
back byte by byte: their measures are 0 and ``groups_sha256`` is ''. Every row gets its
result, also when ids repeat or are NULL. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlake.config import lake_path
from ledgerlake.llm.token_cache import BYTE_LETTERS, WordEncoder
from ledgerlake.sources.tables import read_table

#: Pairs whose counts are broadcast: two arrays of 8 bytes and one of 1 byte for each, 34 MB together.
MOST_PAIRS = 1 << 21
#: Texts with more than one in so many of all documents as copies are broadcast.
HOT_ONE_IN = 10_000
#: Links that a task counts at once.
_BLOCK = 1 << 21

_MEASURES = ("n_a", "n_b", "n_groups", "n_links")
_NOTHING = 0, 0, 0, 0, "", b""
_ALIGNED = "text_key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary"


class Aligner:
    """Aligns a byte-level vocabulary A (``tokenizers`` file) with a SentencePiece vocabulary B."""

    def __init__(self, path_a: str, path_b: str) -> None:
        self.words = WordEncoder.of(path_a)
        self.a = Tokenizer.from_file(path_a)
        # Strings of special tokens inside texts are ordinary text.
        self.a.encode_special_tokens = True
        self.special = [t.content for t in self.a.get_added_tokens_decoder().values()]
        self.b = SentencePieceProcessor(model_file=path_b)
        letters = {letter: byte for byte, letter in BYTE_LETTERS.items()}
        self.size_a, self.size_b = self.a.get_vocab_size(), self.b.get_piece_size()
        self.bytes_a = [bytes(letters.get(c, 63) for c in self.a.id_to_token(i) or "") for i in range(self.size_a)]
        pieces = [self.b.id_to_piece(i) for i in range(self.size_b)]
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.long_a, self.long_b = (np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b))
        # Ids as they are written inside and at the end of a group, first A's and then B's.
        self.written = [b"%d%b" % (i, mark) for n, end in ((self.size_a, b"|"), (self.size_b, b";")) for mark in (b",", end) for i in range(n)]

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, str, bytes]]:
        """The measures of each whole text and its linked pairs; a pair is A's id times B's size plus B's id."""
        plain = [bool(text) and not any(mark in text for mark in self.special) for text in texts]
        found = self.words.encode(np.frombuffer(f" {t}".encode(), np.uint8) for t, known in zip(texts, plain, strict=True) if known)
        for text, known in zip(texts, plain, strict=True):
            if not text:
                yield _NOTHING
                continue
            ids_a = next(found) if known else np.array(self.a.encode(f" {text}", add_special_tokens=False).ids)
            # B adds the first space by itself.
            yield self._aligned(f" {text}".encode(), ids_a.astype(np.int64), np.array(self.b.encode(text), np.int64))

    def _aligned(self, raw: bytes, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[int, int, int, int, str, bytes]:
        if any(b"".join(map(table.__getitem__, ids.tolist())) != raw for table, ids in ((self.bytes_a, ids_a), (self.bytes_b, ids_b))):
            return _NOTHING
        ends_a, ends_b = np.cumsum(self.long_a[ids_a]), np.cumsum(self.long_b[ids_b])
        # The B token in which each A token ends, and whether both end there.
        at = np.searchsorted(ends_b, ends_a)
        meet_a = ends_b[at] == ends_a
        meet_b = np.zeros(len(ids_b), bool)
        meet_b[at[meet_a]] = True
        first = np.concatenate(([0], (at + meet_a)[:-1]))
        links = at - first + 1
        total = np.cumsum(links)
        linked = np.arange(total[-1]) + np.repeat(first - total + links, links)
        pairs = np.repeat(ids_a, links) * self.size_b + ids_b[linked]
        # Each group is written as its A ids and then its B ids.
        group_a, group_b = np.cumsum(meet_a) - meet_a, np.cumsum(meet_b) - meet_b
        codes = np.empty(len(ids_a) + len(ids_b), np.int64)
        codes[np.arange(len(ids_a)) + np.concatenate(([0], np.flatnonzero(meet_b) + 1))[group_a]] = ids_a + self.size_a * meet_a
        codes[np.arange(len(ids_b)) + (np.flatnonzero(meet_a) + 1)[group_b]] = 2 * self.size_a + ids_b + self.size_b * meet_b
        groups = b"".join(map(self.written.__getitem__, codes.tolist()))[:-1]
        return len(ids_a), len(ids_b), int(meet_a.sum()), len(pairs), hashlib.sha256(groups).hexdigest(), pairs.tobytes()


def _align(path_a: str, path_b: str) -> Callable:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(path_a, path_b)
        for batch in batches:
            rows = list(aligner.align(batch.column(2).to_pylist()))
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], *[pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True)]],
                names=[c.split()[0] for c in _ALIGNED.split(", ")],
            )

    return align


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents hold each pair, summed over blocks of texts."""
    block: list[tuple[np.ndarray, int]] = []
    held = 0

    def counted() -> pa.RecordBatch:
        pairs, at = np.unique(np.concatenate([p for p, _ in block]), return_inverse=True)
        copies = np.repeat([n for _, n in block], [len(p) for p, _ in block])
        documents = np.bincount(at, weights=copies, minlength=len(pairs)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(documents)], names=["pair", "documents"])

    for batch in batches:
        for pairs, copies in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            block.append((np.unique(np.frombuffer(pairs.as_buffer(), np.int64)), copies))
            held += len(block[-1][0])
            if held >= _BLOCK:
                yield counted()
                block, held = [], 0
    if block:
        yield counted()


def _measure(frequent) -> Callable:
    """Add up the counts of each text's links; links of pairs that are not ``frequent`` are passed on."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, best = frequent.value
        for batch in batches:
            sums, bests, rare = [], [], []
            for pairs in batch.column(1):
                links = np.frombuffer(pairs.as_buffer(), np.int64)
                at = np.minimum(np.searchsorted(known, links), len(known) - 1) if len(known) else np.zeros(len(links), int)
                found = known[at] == links if len(known) else np.zeros(len(links), bool)
                sums.append(int(documents[at[found]].sum()))
                bests.append(int(best[at[found]].sum()))
                rare.append(links[~found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(bests, pa.int64()), pa.array(sums, pa.int64()), pa.array(rare, pa.list_(pa.int64()))],
                names=["text_key", "n_best", "count_sum", "rare"],
            )

    return measure


def count_pairs(aligned: DataFrame, size_b: int) -> DataFrame:
    """Every linked id pair with its number of ``documents`` and whether none of its A id has more (``best``)."""
    return (
        aligned.where("n_links > 0").select("pairs", "copies").mapInArrow(_pair_counts, "pair long, documents long")
        .groupBy("pair").agg(F.sum("documents").alias("documents"))
        # An A id has at most as many pairs as B has ids.
        .withColumn("best", F.expr(f"documents = max(documents) OVER (PARTITION BY pair div {size_b})"))
    )


def align_vocabularies(documents: DataFrame, path_a: str, path_b: str, folder: str) -> DataFrame:
    """Align both vocabularies over all documents (doc_id, text); ``folder`` takes the aligned texts.

    One row per document: ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best``
    (links whose pair no other pair of the same A id outnumbers), ``count_sum`` (documents with the pair,
    over all links) and ``groups_sha256``.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    text_key = F.unhex(F.sha2("text", 256)).alias("text_key")
    distinct = texts.groupBy("text").agg(F.count(F.lit(1)).alias("copies")).select(text_key, "copies", "text")
    path = f"{folder}/aligned_texts"
    distinct.mapInArrow(_align(path_a, path_b), _ALIGNED).write.option("compression", "zstd").parquet(path)
    aligned = spark.read.schema(_ALIGNED).parquet(path)

    pairs = count_pairs(aligned, SentencePieceProcessor(model_file=path_b).get_piece_size()).checkpoint()
    # Fewer than MOST_PAIRS pairs can lie above this bound.
    bound = pairs.agg(F.coalesce(F.sum("documents"), F.lit(0))).first()[0] // MOST_PAIRS
    frequent = pairs.where(F.col("documents") > bound).orderBy("pair").toArrow()
    sent = spark.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("pair", "documents", "best")))
    sums = aligned.select("text_key", "pairs").mapInArrow(
        _measure(sent), "text_key binary, n_best long, count_sum long, rare array<long>")
    if bound:
        sums = sums.checkpoint()
        rare = sums.select("text_key", F.explode("rare").alias("pair")).join(pairs, "pair").select(
            "text_key", F.col("best").cast("long").alias("n_best"), F.col("documents").alias("count_sum"))
        sums = sums.drop("rare").unionAll(rare).groupBy("text_key").agg(*[F.sum(c).alias(c) for c in ("n_best", "count_sum")])
    measures = aligned.drop("pairs").join(sums.select("text_key", "n_best", "count_sum"), "text_key").checkpoint()

    rows = texts.select("doc_id", text_key).checkpoint()
    hot = measures.where(F.col("copies") > rows.count() // HOT_ONE_IN)
    found = rows.join(F.broadcast(hot), "text_key").unionByName(
        rows.join(F.broadcast(hot.select("text_key")), "text_key", "left_anti").join(measures, "text_key"))
    return found.select("doc_id", *_MEASURES, "n_best", "count_sum", "groups_sha256")


def vocabulary_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Align a byte-level and a SentencePiece vocabulary over all documents."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return align_vocabularies(
        read_table(spark, base_dir, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"),
        os.path.join(tokenizers, "piece_bpe_32k.model"), lake_path(spark, base_dir, "alignment", uuid.uuid4().hex),
    )
