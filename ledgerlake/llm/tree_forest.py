"""Find near-duplicate embeddings with a forest of random-projection trees.

Each tree splits the vectors of a label again and again along random directions, where
the fewest pairs are left to compare. Vectors close to a split go to both sides (spill), so
near neighbours seldom part, and with several trees some leaf almost surely holds them
together. A dense group that a split would send to both sides stays whole. Vectors are
compared exactly within leaves only, in double precision. Large leaves are cut into blocks,
and each pair of blocks is compared by itself, so no task grows with a leaf.

The splits are fitted on at most ``SAMPLE`` vectors taken by the hash of their id; every
vector is then sent to its leaves. Equal vectors are one point with a weight before that,
so a vector that is stored a million times costs one row. A pair that meets in several
leaves counts in the first only, which each leaf can tell from the lists of leaves that its
vectors carry. Leaves return counts per vector and one link to a local representative, never
their pairs.

Vectors with a NULL label, and those that are NULL, empty, zero or hold NULL or non-finite
components, link with nothing. Rows that repeat an id count as different vectors with one id.
Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.shingles import mix
from ledgerlake.llm.sizes import small_side
from ledgerlake.operators.components import connected_components
from ledgerlake.sources.tables import read_table

LEAST_COSINE = 0.93
TREES, SAMPLE, LEAF_ROWS, LEAST_SAMPLED = 12, 20_000, 400, 8
#: Distance from a split, for vectors of length 1 with 64 components, up to which both sides get a vector.
SPILL = 0.02
#: A split must leave at most this share of a node's pairs to compare.
MOST_PAIRS = 0.8
#: Vectors of a leaf that are compared in one task with those of one other block.
BLOCK_ROWS = 5_000
#: Rows compared at once in a task, and rows sent in one batch.
_AT_ONCE, _SENT_ROWS = 500, 10_000


def _split(along: np.ndarray, spill: float) -> float:
    """Where to cut ascending values so that the fewest pairs stay together; infinity leaves them whole."""
    count = len(along)
    at = np.unique(np.linspace(0, count - 1, 41)[1:-1].astype(int))
    at = at[at < count - 1]
    if not len(at):
        return np.inf
    cuts = (along[at] + along[at + 1]) / 2
    left = np.searchsorted(along, cuts + spill, "right")
    right = count - np.searchsorted(along, cuts - spill, "right")
    pairs = left**2 + right**2
    best = pairs.argmin()
    return cuts[best] if pairs[best] <= MOST_PAIRS * count**2 else np.inf


class Forest:
    """Trees for one label: a direction per tree and level, and a split per node."""

    def __init__(self, sample: np.ndarray, weight: float, seed: int) -> None:
        self.spill = SPILL * (64 / sample.shape[1]) ** 0.5
        depth = int(max(0, np.ceil(np.log2(max(1.0, min(len(sample) * weight / LEAF_ROWS, len(sample) / LEAST_SAMPLED))))))
        directions = np.random.default_rng(seed).normal(size=(TREES, depth, sample.shape[1]))
        self.directions = directions / np.linalg.norm(directions, axis=2, keepdims=True)
        self.splits = np.full((TREES, 1 << depth), np.inf)
        for tree in range(TREES):
            row, node = np.arange(len(sample)), np.ones(len(sample), int)
            for level in range(depth):
                along = (sample @ self.directions[tree, level])[row]
                order = np.lexsort((along, node))
                row, node, along = row[order], node[order], along[order]
                starts = np.flatnonzero(np.diff(node, prepend=0))
                for start, end in zip(starts, [*starts[1:], len(node)], strict=True):
                    self.splits[tree, node[start]] = _split(along[start:end], self.spill)
                row, node = self._sides(tree, row, node, along)

    def _sides(self, tree: int, row: np.ndarray, node: np.ndarray, along: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows with their nodes one level further down."""
        past = along - self.splits[tree, node]
        left, right = past <= self.spill, past > -self.spill
        return np.concatenate((row[left], row[right])), np.concatenate((2 * node[left], 2 * node[right] + 1))

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row and a leaf, leaves being numbered over all trees."""
        rows, found = [], []
        for tree, directions in enumerate(self.directions):
            row, node = np.arange(len(vectors)), np.ones(len(vectors), int)
            for along in (vectors @ directions.T).T:
                row, node = self._sides(tree, row, node, along[row])
            rows.append(row)
            found.append((tree << 32) + node)
        return np.concatenate(rows), np.concatenate(found)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _routed(batch: pa.RecordBatch, forests: dict[str, Forest]) -> Iterator[tuple[str, pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The vectors of each label, with pairs of a row and a leaf in order."""
    labels = np.array([f"{a} {b}" for a, b in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)])
    for label in np.unique(labels):
        part = batch.filter(pa.array(labels == label))
        vectors = _matrix(part.column(4), part.column(2)[0].as_py())
        # A label that the sample missed has one leaf.
        forest = forests.get(label)
        if forest is None:
            row, leaf = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        else:
            row, leaf = forest.leaves(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
        order = np.lexsort((leaf, row))
        yield str(label), part, row[order], leaf[order]


def _leaf_sizes(forests) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, _, _, leaf in _routed(batch, forests.value):
                leaves, rows = np.unique(leaf, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([label] * len(leaves), pa.string()), pa.array(leaves), pa.array(rows)], names=["part", "leaf", "n"]
                )

    return count


def _router(forests, blocks) -> Callable:
    """Send vectors to their leaves, and in leaves of several blocks to each pair of blocks with their own."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, part, row, leaf in _routed(batch, forests.value):
                ends = np.searchsorted(row, np.arange(len(part) + 1))
                own = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(leaf))
                leaves, at = np.unique(leaf, return_inverse=True)
                times = np.array([blocks.value.get((label, x), 1) for x in leaves.tolist()], np.int64)[at]
                block = (mix(part.column(0).to_numpy().astype(np.uint64))[row] % times.astype(np.uint64)).astype(np.int64)
                # How often the rows before each one are sent.
                before = np.concatenate(([0], np.cumsum(times)))
                for start in range(0, before[-1], _SENT_ROWS):
                    place = np.arange(start, min(start + _SENT_ROWS, before[-1]))
                    pair = np.searchsorted(before, place, "right") - 1
                    other, mine = place - before[pair], block[pair]
                    sent = part.take(pa.array(row[pair]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([label] * len(pair), pa.string()), pa.array(leaf[pair]), pa.array(np.minimum(mine, other)),
                         pa.array(np.maximum(mine, other)), pa.array(mine), sent.column(0), sent.column(3), sent.column(4),
                         own.take(pa.array(row[pair]))],
                        names=["part", "leaf", "low", "high", "block", "point", "copies", "embedding", "leaves"],
                    )

    return route


def _merge(component: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Components, named by their least row, after the components ``a`` and ``b`` were linked pairwise."""
    while len(a):
        lower = np.arange(len(component))
        np.minimum.at(lower, np.maximum(a, b), np.minimum(a, b))
        while (lower[lower] != lower).any():
            lower = lower[lower]
        component, a, b = lower[component], lower[a], lower[b]
        a, b = a[a != b], b[a != b]
    return component


def _compare(table: pa.Table) -> pa.Table:
    """Links between two blocks of a leaf, or within one, that no earlier leaf has counted, and each vector's local representative."""
    leaf, low, high = (table[c][0].as_py() for c in ("leaf", "low", "high"))
    table = table.take(pa.array(np.argsort(table["block"].to_numpy(), kind="stable"))).combine_chunks()
    point, copies = table["point"].to_numpy(), table["copies"].to_numpy()
    vectors = np.stack([np.asarray(v, np.float64) for v in table["embedding"].to_numpy()])
    norms = np.linalg.norm(vectors, axis=1)
    lists = table["leaves"].to_pylist()
    earlier = sorted({x for own in lists for x in own if x < leaf})
    met = np.zeros((len(point), max(1, len(earlier))), np.float32)
    at = {x: i for i, x in enumerate(earlier)}
    for i, own in enumerate(lists):
        met[i, [at[x] for x in own if x < leaf]] = 1
    within = low == high
    first = len(point) if within else int((table["block"].to_numpy() == low).sum())
    others = slice(0 if within else first, len(point))
    links, component = np.zeros(len(point), np.int64), np.arange(len(point))
    for a in range(0, first, _AT_ONCE):
        rows = slice(a, min(a + _AT_ONCE, first))
        similar = vectors[rows] @ vectors[others].T / (norms[rows, None] * norms[None, others]) >= LEAST_COSINE
        if within:
            similar[np.arange(len(similar)), np.arange(rows.start, rows.stop)] = False
        new = similar & ~(met[rows] @ met[others].T > 0)
        links[rows] += new @ copies[others]
        if not within:
            links[others] += copies[rows] @ new
        i, j = np.nonzero(similar & (component[rows, None] != component[None, others]))
        component = _merge(component, component[rows][i], component[others][j])
    return pa.table({"point": point, "links": links, "root": point[component]})


def embedding_links(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    label_column: str = "label") -> DataFrame:
    """Near-duplicate embeddings: one row per vector.

    Columns: ``vec_id``, ``n_links`` (other vectors with the same label and a cosine of at
    least 0.93), ``component_id`` (least id reachable by links) and ``kept`` (whether that is
    the vector itself).
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(
        F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False)
    )
    rows = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("embedding"),
        F.col(label_column).cast("string").alias("label"),
    ).withColumn("usable", usable).withColumn("size", F.size("embedding"))
    keyed = rows.withColumn("key", F.when(F.col("usable"), F.sha2(F.to_json(F.struct("label", "embedding")), 256)))
    points = (
        keyed.where("usable").groupBy("key", "label", "size")
        .agg(F.min("vec_id").alias("point"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"))
        .checkpoint()
    )
    total = points.count()
    sample = points.orderBy(F.xxhash64("key"), "key").limit(SAMPLE).select("label", "size", "embedding").toPandas()
    forests = {}
    for seed, ((label, size), group) in enumerate(sample.groupby(["label", "size"])):
        found = np.array(group["embedding"].tolist(), np.float64)
        forests[f"{label} {size}"] = Forest(found / np.linalg.norm(found, axis=1, keepdims=True), total / len(sample), seed)
    sent = spark.sparkContext.broadcast(forests)
    routed = points.select("point", "label", "size", "copies", "embedding")
    large = (
        routed.mapInArrow(_leaf_sizes(sent), "part string, leaf long, n long")
        .groupBy("part", "leaf").agg(F.sum("n").alias("n")).where(F.col("n") > BLOCK_ROWS).collect()
    )
    blocks = spark.sparkContext.broadcast({(r["part"], r["leaf"]): -(-r["n"] // BLOCK_ROWS) for r in large})
    leaves = routed.mapInArrow(
        _router(sent, blocks),
        "part string, leaf long, low long, high long, block long, point long, copies long, embedding array<double>, leaves array<long>",
    )
    compared = leaves.groupBy("part", "leaf", "low", "high").applyInArrow(_compare, "point long, links long, root long").checkpoint()
    labels = connected_components(compared.where("point <> root"), "point", "root")
    counted = compared.groupBy("point").agg(F.sum("links").alias("links"))
    named = (
        points.select("key", "point", "copies").join(counted, "point")
        .join(labels.withColumnRenamed("node", "point"), "point", "left")
        .select("key", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "point").alias("component"))
        .checkpoint()
    )
    component = F.coalesce("component", "vec_id")
    return keyed.select("vec_id", "key").join(small_side(named, 128), "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return embedding_links(read_table(spark, base_dir, "embeddings"))
