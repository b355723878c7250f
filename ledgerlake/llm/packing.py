"""Pack documents into few token sequences of fixed capacity.

Documents longer than the capacity are cut into full pieces after a first, shorter one.
Piece lengths are whole numbers up to the capacity, so their counts describe any corpus
in a table of bounded size. The packing is worked out on that table (linear grouping):

1. lengths over an eighth of the capacity are dealt, longest first, into groups of equal
   cardinality, and each length is rounded up to the longest of its group;
2. with so few sizes, the fullest configuration around the longest size left is found by
   dynamic programming and used as often as the counts allow;
3. actual lengths take the places of the rounded ones;
4. short pieces go where they leave the least room, longest first.

The result is a list of slots: for each length, which of its pieces go to which sequences
and offsets. Spark numbers the pieces of each length over the whole corpus and looks up
their slots, so no task sees more than its own rows.

NULL texts are empty documents of one end id. Rows are packed by themselves, also when ids
repeat or are NULL. Extra columns are ignored. No documents give no pieces.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.shingles import text_bytes
from ledgerlake.llm.sizes import small_side
from ledgerlake.llm.token_cache import WordEncoder
from ledgerlake.sources.tables import read_table

CAPACITY = 1024
END_ID = 2
GROUPS = 256
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, number long"


def _best_fill(sizes: list[int], capacity: int) -> list[int]:
    """For each room up to the capacity, the size that begins its fullest filling (0: none fits)."""
    full, last = np.zeros(capacity + 1, np.int64), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        fitting = [s for s in sizes if s <= room]
        if fitting:
            rest = np.array(fitting)
            filled = rest + full[room - rest]
            best = int(filled.argmax())
            full[room], last[room] = filled[best], rest[best]
    return last.tolist()


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths in order, how many such sequences) that use every piece counted."""
    large = sorted((s for s in counts if s > capacity // 8), reverse=True)
    each = max(1, -(-sum(counts[s] for s in large) // groups))
    # Runs of equal lengths by group, longest first; a length may span groups.
    grouped: list[tuple[int, deque[list[int]]]] = []
    room = 0
    for s in large:
        left = counts[s]
        while left:
            if room == 0:
                grouped.append((s, deque()))
                room = each
            take = min(left, room)
            grouped[-1][1].append([s, take])
            left, room = left - take, room - take
    by_size: dict[int, deque[list[int]]] = {}
    for size, runs in grouped:
        by_size.setdefault(size, deque()).extend(runs)
    amount = {s: sum(n for _, n in runs) for s, runs in by_size.items()}

    bins: dict[int, list[list]] = {}

    def keep(lengths: tuple[int, ...], times: int) -> None:
        bins.setdefault(capacity - sum(lengths), []).append([lengths, times])

    fill = _best_fill(sorted(amount), capacity)
    while amount:
        longest = max(amount)
        config, left, used = [longest], capacity - longest, {longest: 1}
        while size := fill[left]:
            if amount[size] <= used.get(size, 0):  # too few left for the fullest filling
                size = max((s for s in amount if s <= left and amount[s] > used.get(s, 0)), default=0)
                if not size:
                    break
            config.append(size)
            used[size] = used.get(size, 0) + 1
            left -= size
        times = min(amount[s] // n for s, n in used.items())
        while times:
            # The same actual lengths fill as many sequences as the shortest run allows.
            heads: dict[int, int] = {}
            actual, many = [], times
            for s in config:
                runs, skip = by_size[s], heads.get(s, 0)
                k = 0
                while skip >= runs[k][1]:
                    skip -= runs[k][1]
                    k += 1
                actual.append(runs[k][0])
                heads[s] = heads.get(s, 0) + 1
            for s, n in used.items():
                if by_size[s][0][1] >= n:
                    many = min(many, by_size[s][0][1] // n)
                else:
                    many = 1
            for s, n in used.items():
                gone = n * many
                while gone:
                    run = by_size[s][0]
                    step = min(gone, run[1])
                    run[1] -= step
                    gone -= step
                    if not run[1]:
                        by_size[s].popleft()
                amount[s] -= n * many
            keep(tuple(actual), many)
            times -= many
        spent = [s for s in used if not amount[s]]
        for s in spent:
            del amount[s]
        if spent:
            fill = _best_fill(sorted(amount), capacity)

    for s in sorted((s for s in counts if s <= capacity // 8), reverse=True):
        left = counts[s]
        while left:
            room = min((r for r, held in bins.items() if r >= s and held), default=None)
            if room is None:
                each = min(capacity // s, left)
                keep((s,) * each, max(1, left // (capacity // s)))
                left -= each * max(1, left // (capacity // s))
                continue
            lengths, times = bins[room].pop()
            many = min(times, left)
            each = min(room // s, left // many)
            keep(lengths + (s,) * each, many)
            if times > many:
                bins[room].append([lengths, times - many])
            left -= each * many
    return [(lengths, times) for held in bins.values() for lengths, times in held]


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first piece, first sequence, offset), sorted by length and first piece."""
    rows, next_piece, sequence = [], {}, 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            first = next_piece.get(length, 0)
            rows.append((length, first, sequence, offset))
            next_piece[length] = first + times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _pieces(tokenizer: str, capacity: int, end_id: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(tokenizer)
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int, int]] = []
            for row, ids in enumerate(encoder.encode(text_bytes(batch.column(1)))):
                ids = np.append(ids, end_id).astype("<u4")
                start, end = 0, (len(ids) - 1) % capacity + 1
                piece = 0
                while start < len(ids):
                    size = end - start
                    rows.append((row, piece, start, size, zlib.crc32(ids[start:end].tobytes()), seen[size]))
                    seen[size] += 1
                    piece, start, end = piece + 1, end, end + capacity
            if rows:
                row, piece, start, size, crc, number = (np.array(c, np.int64) for c in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(size),
                     pa.array(crc), pa.array(np.full(len(row), part, np.int32)), pa.array(number)],
                    names=[c.split()[0] for c in _PIECES.split(", ")],
                )

    return cut


def _placed(slots) -> Callable:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = slots.value
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length, number = (batch.column(i).to_numpy() for i in (3, 5))
            slot = table[np.searchsorted(keys, (length << 48) + number, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(slot[:, 2] + number - slot[:, 1]), pa.array(slot[:, 3])],
                names=[*batch.schema.names[:5], "sequence_id", "offset"],
            )

    return place


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut all documents into pieces and give each its place in a sequence.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of its document before
    it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    pieces = texts.mapInArrow(_pieces(tokenizer, capacity, end_id), _PIECES).checkpoint()
    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")).selectExpr(
        "length", "part", "n",
        "coalesce(sum(n) OVER (PARTITION BY length ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0L) AS base",
    ).checkpoint()
    # At most one row per possible length reaches the driver.
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.sparkContext.broadcast(_slots(plan_sequences(counts, capacity)))
    numbered = pieces.join(small_side(by_part.drop("n"), 48), ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("number")).alias("number")
    )
    return numbered.mapInArrow(
        _placed(slots),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, base_dir, "documents"), tokenizer)
