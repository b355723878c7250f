"""Self-join of documents on the Jaccard similarity of their word shingles.

Two documents link when the sets of their distinct five-word shingles have a
similarity of 0.8 or more. Sets that similar must share a shingle among the first
fifth of each set, whatever order all shingles of the corpus are put in. The join
uses three global orders and verifies only pairs that pass under all of them:

1. rare shingles first. Its prefixes are shuffled by shingle and give the
   candidates. Shingles of passages that many documents share come last, so they
   hardly ever reach a prefix.
2. and 3. ascending and descending hashes, which are the two ends of the stored
   set and so cost no further data.

Chance brings more sets together in a shingle the larger the corpus is. A prefix row goes no
further than its shingle's group unless another set there has a size that 0.8 allows.

Equal sets are one class before any comparison. Where many different sets share a
prefix shingle (a large group of near copies), each meets one other set for each shingle
and is first compared with the likeliest of them, which connects the group. Only sets that are
not yet connected are then compared with each other, and only when 0.8 is within reach by two bounds: the number of prefix shingles
they share, and their parity sketches. A sketch has a bit for each residue of the
hashes, set when an odd number of shingles fall there, so two sets differ in at least as
many shingles as their sketches differ in bits. Neither bound ever drops a link between
components. Sketches travel only with the rows of large groups: few sets that meet in a
small group make few pairs, which the first bound judges alone.

Every link lies within a component, so links are counted there: all different sets of a
component are compared, a pair of blocks at a time, and only counts leave a task.

Rows whose id is NULL get their ``n_shingles`` but no component and no links. Rows that repeat
an id count as one document with several texts: each keeps its row, and what one
of them links to, all do. NULL, empty and blank texts have no shingles and link
with nothing. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import broadcast_limit
from ledgerlake.llm.shingles import mix, shingle_set, text_bytes
from ledgerlake.llm.sizes import small_side
from ledgerlake.operators.components import connected_components
from ledgerlake.sources.tables import read_table

#: At most so many frequent shingles are ranked by frequency. A shingle is
#: frequent when it has at least this share of all shingle occurrences, so the
#: list has a fixed size bound (64 MB) however large the corpus is.
FREQUENT_SHINGLES = 1 << 22
#: Occurrences counted at once in a task.
_BLOCK = 1 << 22
#: Sets that share a shingle with more others than this meet a few of them first.
RING_FROM = 8
#: So many of them at most are compared with it first, those with the most prefix shingles in common.
_FIRST_MET = 6
_SIZES_FIT = "5 * least({0}, {1}) >= 4 * greatest({0}, {1})"
#: 64-bit words of a parity sketch.
SKETCH_WORDS = 8
#: Sets of sizes n_a and n_b with similarity 0.8 differ in at most a ninth of n_a + n_b shingles.
_SKETCHES_FIT = "9 * ({}) <= n_a + n_b".format(
    " + ".join(f"bit_count(sketch_a[{i}] ^ sketch_b[{i}])" for i in range(SKETCH_WORDS))
)
#: By the number of prefix shingles in common: one of two prefixes ends first, and all further common shingles lie behind it.
_PREFIXES_FIT = "9 * ({} + greatest(ceil(4 * n_a / 5), ceil(4 * n_b / 5)) - 1) >= 4 * (n_a + n_b)"
#: Rows of one frequent shingle that are handled together.
_SALTED_ROWS = 1024
#: Sets and shingles of a component that are compared in one task with those of one other block.
BLOCK_SETS, BLOCK_SHINGLES = 2_000, 1 << 21
#: Shingles whose sets are compared at once.
_COLUMNS = 2048


def _prefix(n: int) -> int:
    """How many leading shingles of a set of ``n`` any set with similarity 0.8 must meet."""
    return n - (4 * n + 4) // 5 + 1


def _set_key(shingles: np.ndarray) -> int:
    return int(mix(np.add.reduce(mix(shingles), keepdims=True, dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64)[0])


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """The parity sketch of a set, as signed 64-bit words."""
    odd = np.bincount((shingles % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with its set, and one per shingle that is frequent in a block."""
    seen: set[int] = set()
    block: list[np.ndarray] = []
    held = 0

    def frequent() -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(block), return_counts=True)
        keep = counts >= max(2, held / FREQUENT_SHINGLES)
        return _scanned(shingle=values[keep].view(np.int64), count=counts[keep])

    for batch in batches:
        sizes, keys, sketches = [], [], []
        for text in text_bytes(batch.column(1)):
            shingles = shingle_set(text)
            key = _set_key(shingles)
            sizes.append(len(shingles))
            keys.append(key)
            sketches.append(_sketch(shingles))
            if key not in seen and len(shingles):
                seen.add(key)
                block.append(shingles)
                held += len(shingles)
                if held >= _BLOCK:
                    yield frequent()
                    block, held = [], 0
        yield _scanned(doc_id=batch.column(0), set_key=keys, count=sizes, sketch=sketches)
    if block:
        yield frequent()


def _scanned(**columns) -> pa.RecordBatch:
    rows = len(columns["count"])
    types = dict.fromkeys(("doc_id", "set_key", "shingle", "count"), pa.int64()) | {"sketch": pa.list_(pa.int64())}
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[n], t) if n in columns else pa.nulls(rows, t) for n, t in types.items()], names=list(types)
    )


def _prefixes(frequent):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = frequent.value
        seen: set[int] = set()
        for batch in batches:
            parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for text in text_bytes(batch.column(0)):
                shingles = shingle_set(text)
                key = _set_key(shingles)
                if not len(shingles) or key in seen:
                    continue
                seen.add(key)
                rank = np.zeros(len(shingles), dtype=np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                    rank = np.where(known[at] == shingles, counts[at], 0)
                first = np.argsort(rank, kind="stable")[: _prefix(len(shingles))]
                # A frequent shingle is dealt out over as many salts as its rows need, each shingle in its own way.
                salts = 1 + rank[first] // _SALTED_ROWS
                shingle = shingles[first].view(np.int64)
                salt = np.where(rank[first] > 0, 1 + ((shingle ^ key) & 0x7FFFFFFF) % salts, 0)
                parts.append((shingle, salt, np.full(len(first), key), np.full(len(first), len(shingles))))
            if parts:
                shingle, salt, keys, sizes = (np.concatenate(x) for x in zip(*parts, strict=True))
                yield pa.RecordBatch.from_arrays(
                    # With the random columns side by side, the shuffle compresses the rest better.
                    [pa.array(salt.astype(np.int32)), pa.array(shingle), pa.array(keys), pa.array(sizes.astype(np.int32))],
                    names=["salt", "shingle", "set_key", "n"],
                )

    return rows


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in batches:
        sets = {_set_key(s): s.tobytes() for s in map(shingle_set, text_bytes(batch.column(0)))}
        new = {k: s for k, s in sets.items() if k not in seen}
        seen |= new.keys()
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(new), pa.int64()), pa.array(list(new.values()), pa.binary())], names=["set_key", "shingles"]
        )


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two ascending sets have a similarity of at least 0.8."""

    def common(x: np.ndarray, y: np.ndarray) -> int:
        return int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())

    if 5 * min(len(a), len(b)) < 4 * max(len(a), len(b)):
        return False
    p, q = _prefix(len(a)), _prefix(len(b))
    if not common(a[:p], b[:q]) or not common(a[-p:], b[-q:]):
        return False
    both = common(a, b)
    return 100 * both >= 80 * (len(a) + len(b) - both)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = batch.column(2), batch.column(3)
        keep = [
            similar(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64))
            for a, b in zip(left, right, strict=True)
        ]
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _shared_prefixes(prefixes: DataFrame) -> DataFrame:
    """The prefix rows (shingle, salt, set_key, n) that can give candidates, as (shingle, key, ringed, large, next).

    A large group of a shingle is put in a ring, in an order of its own, and ``next`` is the set that each one
    meets there. Groups of frequent shingles are cut by their salts, so none must fit one task.
    """
    group = "OVER (PARTITION BY shingle, salt"
    by_size = f"{group} ORDER BY n, set_key)"
    return (
        # Tasks that read equal texts send the same set more than once.
        prefixes.selectExpr("*", f"lag(set_key) {by_size} AS before")
        .where("before IS NULL OR before <> set_key")
        # The sets next to this one by size are those most like it in size.
        .selectExpr("shingle", "salt", "set_key AS key", "n", f"lag(n) {by_size} AS less", f"lead(n) {by_size} AS more")
        .where(f"salt > 0 OR {_SIZES_FIT.format('n', 'less')} AND less > 0 OR {_SIZES_FIT.format('n', 'more')} AND more > 0")
        .selectExpr("shingle", "key", "n", f"count(1) {group}) > {RING_FROM} AS ringed", "salt > 0 AS cut",
                    f"lead(struct(key, n)) {group} ORDER BY xxhash64(shingle, key)) AS next")
        .selectExpr("shingle", "key", "ringed", "ringed OR cut AS large", f"if(ringed AND {_SIZES_FIT.format('n', 'next.n')}, next.key, NULL) AS next")
    )


def _within_reach(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """For each key_a the likeliest pairs (key_a, key_b) that can be similar by their sketches and the prefix shingles they share."""
    a, b = (sets.select(*[F.col(c).alias(f"{c}_{s}") for c in ("key", "rep", "n", "sketch", "shared")]) for s in ("a", "b"))
    return (
        pairs.distinct().join(a, "key_a").join(b, "key_b")
        .where(_SKETCHES_FIT)
        .selectExpr("rep_a", "key_a", "rep_b", "key_b", "n_a", "n_b", "size(array_intersect(shared_a, shared_b)) AS common")
        .where(_PREFIXES_FIT.format("common"))
        .selectExpr("rep_a", "key_a", "rep_b", "key_b", "row_number() OVER (PARTITION BY key_a ORDER BY common DESC, key_b) AS place")
        .where(f"place <= {_FIRST_MET}").drop("place")
    )


def _linked(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (rep_a, key_a, rep_b, key_b) whose sets are similar, as (rep_a, rep_b)."""
    pairs = pairs.checkpoint()
    ids = pairs.select(F.col("rep_a").alias("doc_id")).unionAll(pairs.select("rep_b")).distinct().checkpoint()
    small = ids.count() * 16 <= broadcast_limit(texts.sparkSession)
    wanted = texts.join(F.broadcast(ids) if small else ids, "doc_id", "left_semi")
    sets = wanted.select("text").mapInArrow(_sets, "set_key long, shingles binary").checkpoint()
    return (
        pairs.join(sets.select(F.col("set_key").alias("key_a"), F.col("shingles").alias("a")), "key_a")
        .join(sets.select(F.col("set_key").alias("key_b"), F.col("shingles").alias("b")), "key_b")
        .select("rep_a", "rep_b", "a", "b")
        .mapInArrow(_verify, "rep_a long, rep_b long")
        .checkpoint()
    )


def _common(sets: list[np.ndarray], left: slice, right: slice) -> np.ndarray:
    """How many shingles each set of ``left`` has in common with each of ``right``."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, first, column, seen = np.unique(np.concatenate(sets), return_index=True, return_inverse=True, return_counts=True)
    # Shingles of the same sets stand together, so that few sets take part at a time.
    place = np.full(len(first), -1)
    shared = np.flatnonzero(seen > 1)
    place[shared[np.argsort(first[shared])]] = np.arange(len(shared))
    column = place[column]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((left.stop - left.start, right.stop - right.start), np.float32)
    for start in range(0, len(shared), _COLUMNS):
        part = slice(*np.searchsorted(column, (start, start + _COLUMNS)))
        used, at = np.unique(row[part], return_inverse=True)
        has = np.zeros((len(used), min(_COLUMNS, len(shared) - start)), np.float32)
        has[at, column[part] - start] = 1
        a, b = ((used >= side.start) & (used < side.stop) for side in (left, right))
        both[np.ix_(used[a] - left.start, used[b] - right.start)] += has[a] @ has[b].T
    return both


def _count_links(table: pa.Table) -> pa.Table:
    """Documents with a similar, different set, for sets of small components or of two blocks of a large one."""
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    part, block, key, copies = (table[c].to_numpy() for c in ("part", "block", "set_key", "n_ids"))
    order = np.lexsort((key, block, part))
    # Tasks that read equal texts send the same set more than once.
    order = order[np.concatenate(([True], np.diff(key[order]) != 0))]
    part, block, key, copies = part[order], block[order], key[order], copies[order]
    shingles = table["shingles"].combine_chunks()
    links = np.zeros(len(key), np.int64)
    starts = np.flatnonzero(np.concatenate(([True], np.diff(part) != 0)))
    for start, end in zip(starts, [*starts[1:], len(part)], strict=True):
        sets = [np.frombuffer(shingles[i].as_buffer(), np.uint64) for i in order[start:end].tolist()]
        size = np.array([len(s) for s in sets])
        first = end - start if low == high else int((block[start:end] == low).sum())
        left, right = slice(0, first), slice(0 if low == high else first, end - start)
        both = _common(sets, left, right)
        similar = 100 * both.astype(np.int64) >= 80 * (size[left, None] + size[None, right] - both.astype(np.int64))
        if low == high:
            np.fill_diagonal(similar, False)
        else:
            links[start + first : end] += copies[start : start + first] @ similar
        links[start : start + first] += similar @ copies[start + right.start : end]
    return pa.table({"set_key": key, "links": links})


def _link_counts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """``links`` of each set_key, from ``members`` (set_key, rep, n_shingles, n_ids, part) with the component of each set."""
    sizes = (
        members.groupBy("part").agg(F.count(F.lit(1)).alias("sets"), F.sum("n_shingles").alias("held")).where("sets > 1")
        .selectExpr("part", "held", f"greatest(ceil(sets / {BLOCK_SETS}), ceil(held / {BLOCK_SHINGLES})) AS blocks")
        .checkpoint()
    )
    held = sizes.where("blocks = 1").agg(F.coalesce(F.sum("held"), F.lit(0))).first()[0]
    # Small components share tasks.
    groups = max(texts.sparkSession.sparkContext.defaultParallelism * 4, held // BLOCK_SHINGLES + 1)
    wanted = members.join(sizes.drop("held"), "part").checkpoint()
    ids = wanted.select(F.col("rep").alias("doc_id")).distinct().checkpoint()
    sets = texts.join(small_side(ids, 16), "doc_id", "left_semi").select("text").mapInArrow(_sets, "set_key long, shingles binary")
    return (
        sets.join(small_side(wanted, 48), "set_key")
        .selectExpr("set_key", "part", "n_ids", "shingles", "blocks", "pmod(xxhash64(set_key), blocks) AS block",
                    "if(blocks > 1, part, NULL) AS alone", f"if(blocks > 1, 0, pmod(xxhash64(part), {groups})) AS bucket")
        .select("*", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other"))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .select("alone", "bucket", "low", "high", "part", "block", "set_key", "n_ids", "shingles")
        .groupBy("alone", "bucket", "low", "high").applyInArrow(_count_links, "set_key long, links long")
        .groupBy("set_key").agg(F.sum("links").alias("links"))
    )


def ngram_jaccard_join(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       count_links: bool = True) -> DataFrame:
    """Link documents whose five-word shingle sets have a similarity of 0.8 or more.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (least id reachable by links, itself included),
    ``n_copies`` (documents with an equal set, itself included) and, unless
    ``count_links`` is false, ``n_links`` (other rows with an id whose set is
    similar or equal).
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    scanned = texts.mapInArrow(_scan, "doc_id long, set_key long, shingle long, count long, sketch array<long>").checkpoint()
    base = scanned.where("set_key IS NOT NULL").select("doc_id", "set_key", F.col("count").alias("n_shingles"), "sketch")
    classes = (
        base.where("n_shingles > 0")
        .groupBy("set_key", "n_shingles", "sketch")
        .agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("n_copies"), F.count("doc_id").alias("n_ids"))
        .checkpoint()
    )
    total = classes.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    # At most FREQUENT_SHINGLES rows can reach the bound, so the list fits the driver.
    frequent = (
        scanned.where("shingle IS NOT NULL")
        .groupBy("shingle")
        .agg(F.sum("count").alias("n"))
        .where(F.col("n") >= max(2, total / FREQUENT_SHINGLES))
        .toPandas()
    )
    known = frequent["shingle"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(known)
    ranks = spark.sparkContext.broadcast((known[order], frequent["n"].to_numpy(dtype=np.int64)[order]))

    prefixes = texts.select("text").mapInArrow(_prefixes(ranks), "salt int, shingle long, set_key long, n int")
    shared = _shared_prefixes(prefixes).checkpoint()
    known = classes.where("rep IS NOT NULL").select(F.col("set_key").alias("key"), "rep", F.col("n_shingles").alias("n"), "sketch")

    # The many rings of a group of near copies connect it.
    sets = (
        shared.groupBy("key").agg(F.collect_list("shingle").alias("shared"), F.max("ringed").alias("ringed"))
        .where("ringed").drop("ringed").join(known, "key").checkpoint()
    )
    neighbours = shared.where("next IS NOT NULL").select(F.least("key", "next").alias("key_a"), F.greatest("key", "next").alias("key_b"))
    labels = connected_components(_linked(texts, _within_reach(neighbours, sets)), "rep_a", "rep_b")

    parts = known.join(labels.withColumnRenamed("node", "rep"), "rep", "left").withColumn("part", F.coalesce("component", "rep"))
    parts = parts.drop("component").checkpoint()
    # Large groups that are connected by now would cost many comparisons for nothing; small groups are not worth the check.
    apart = shared.where("large").select("shingle", "key").join(parts.select("key", "part"), "key").checkpoint()
    mixed = apart.groupBy("shingle").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p < q")
    still_open = apart.join(mixed.select("shingle").checkpoint(), "shingle", "left_semi").selectExpr("shingle", "key", "true AS large")
    open_rows = (
        shared.where("NOT large").select("shingle", "key", "large").unionAll(still_open).join(parts, "key")
        .withColumn("sketch", F.expr("if(large, sketch, NULL)")).drop("large")
    )
    a, b = (open_rows.select("shingle", *[F.col(c).alias(f"{c}_{s}") for c in parts.columns]) for s in ("a", "b"))
    # All in one condition, so that the join itself makes only the pairs that pass.
    near = f"a.shingle = b.shingle AND key_a < key_b AND part_a <> part_b AND {_SIZES_FIT.format('n_a', 'n_b')}"
    near += f" AND (sketch_a IS NULL OR sketch_b IS NULL OR {_SKETCHES_FIT})"
    pairs = (
        a.alias("a").join(b.alias("b"), F.expr(near))
        .groupBy("rep_a", "key_a", "rep_b", "key_b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("common"))
        .where(_PREFIXES_FIT.format("common")).select("rep_a", "key_a", "rep_b", "key_b")
    )
    # What is connected already goes on as links to the least id.
    links = labels.select(F.col("node").alias("rep_a"), F.col("component").alias("rep_b")).unionAll(_linked(texts, pairs))
    labels = connected_components(links, "rep_a", "rep_b")

    named = classes.join(labels.withColumnRenamed("node", "rep"), "rep", "left").select(
        "set_key", "n_copies", F.coalesce("component", "rep").alias("component"), "rep", "n_shingles", "n_ids"
    ).checkpoint()
    counted = []
    if count_links:
        members = named.where("rep IS NOT NULL").withColumnRenamed("component", "part").drop("n_copies")
        named = named.join(_link_counts(texts, members), "set_key", "left").withColumn(
            "n_links", F.col("n_ids") - 1 + F.coalesce("links", F.lit(0))).checkpoint()
        counted = [F.when(F.col("doc_id").isNotNull(), F.coalesce("n_links", F.lit(0))).alias("n_links")]
    return base.join(named.drop("rep", "n_shingles", "n_ids"), "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
        *counted,
    )


def near_copy_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of near copies over all documents."""
    return ngram_jaccard_join(read_table(spark, base_dir, "documents"))
