"""Write documents as token ids in binary shards with keyed access.

Documents are sorted by id over all shards. A shard is two files:

* ``<name>.ids``: the ids of its documents one after the other, each document closed by
  an end id, little-endian, two bytes an id where the vocabulary allows it, else four;
* ``<name>.idx``: five numbers (magic, bytes an id, documents, keys, seeds), then the
  document keys, where each document starts, and a minimal perfect hash: a seed for each
  bucket of keys, and for each of its places a fingerprint and the document's number.

To find a key, one seed, one fingerprint and one start are read, however many documents
the shard holds. The fingerprint tells keys that the shard lacks.

Each task writes under a name of its own and reports it only when it is done, so a task
that is repeated after a lost executor leaves unlisted files, never wrong ones. The list
of shards (the manifest) is checkpointed and gives each shard its position in the corpus.

NULL texts are empty documents of one end id. Rows that repeat an id are all written, and
keyed access finds the first. Rows without an id come first and have no key. Extra columns
are ignored. No documents give no shards.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import lake_path
from ledgerlake.llm.shingles import mix, text_bytes
from ledgerlake.llm.token_cache import WordEncoder
from ledgerlake.sources.tables import read_table

END_ID = 1
_MAGIC = 0x5344524B4F54
_KEYS_PER_BUCKET = 3


def _hash(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    return mix(keys.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15) * (np.atleast_1d(seed).astype(np.uint64) + np.uint64(1)))


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds by bucket and the place of each of the distinct ``keys``, all places below ``len(keys)`` being used.

    Large buckets choose first: a bucket takes the first seed that sends its keys to free
    places. Buckets of one key take the places left, written as negative seeds.
    """
    n = len(keys)
    buckets = max(1, -(-n // _KEYS_PER_BUCKET))
    bucket = (_hash(keys, 0) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    sizes = np.bincount(bucket, minlength=buckets)
    begin = np.cumsum(sizes) - sizes
    seeds, places, used = np.zeros(buckets, np.int64), np.zeros(n, np.int64), np.zeros(n, bool)
    for b in np.argsort(-sizes, kind="stable")[: int((sizes > 1).sum())]:
        own = order[begin[b] : begin[b] + sizes[b]]
        first = 1
        while True:
            tried = (_hash(keys[own][None, :], np.arange(first, first + 32)[:, None]) % np.uint64(n)).astype(np.int64)
            apart = np.sort(tried, axis=1)
            fits = ~used[tried].any(axis=1) & (apart[:, 1:] != apart[:, :-1]).all(axis=1)
            if fits.any():
                seeds[b], places[own] = first + fits.argmax(), tried[fits.argmax()]
                used[places[own]] = True
                break
            first += 32
    alone = np.flatnonzero(sizes == 1)
    free = np.flatnonzero(~used)
    seeds[alone], places[order[begin[alone]]] = -free - 1, free
    return seeds, places


def _index(keys: np.ndarray, has_key: np.ndarray, sizes: np.ndarray, width: int) -> bytes:
    starts = np.concatenate(([0], np.cumsum(sizes)))
    known = np.flatnonzero(has_key)
    distinct, first = np.unique(keys[known], return_index=True)
    seeds, places = perfect_hash(distinct)
    prints, documents = np.zeros(len(distinct), np.uint32), np.zeros(len(distinct), np.int64)
    prints[places] = (_hash(distinct, 1 << 40) >> np.uint64(32)).astype(np.uint32)
    documents[places] = known[first]
    head = np.array([_MAGIC, width, len(keys), len(distinct), len(seeds)], "<i8")
    parts = (head, keys.astype("<i8"), starts.astype("<i8"), seeds.astype("<i8"), documents.astype("<i8"), prints.astype("<u4"))
    return b"".join(p.tobytes() for p in parts)


class TokenShard:
    """Keyed access to a written shard."""

    def __init__(self, path: str) -> None:
        self.files, self.path = fs.FileSystem.from_uri(path)
        self.index = self.files.open_input_file(f"{self.path}.idx")
        _, self.width, self.documents, self.keys, self.seeds = np.frombuffer(self.index.read_at(40, 0), "<i8").tolist()

    def _number(self, place: int, count: int = 1) -> list[int]:
        return np.frombuffer(self.index.read_at(8 * count, 40 + 8 * place), "<i8").tolist()

    def get(self, key: int) -> np.ndarray | None:
        """The ids of the document with this key, or None."""
        if not self.keys:
            return None
        keys = np.array([key], np.int64)
        seeds_at = 2 * self.documents + 1
        [seed] = self._number(seeds_at + int(_hash(keys, 0)[0] % np.uint64(self.seeds)))
        place = -seed - 1 if seed < 0 else int(_hash(keys, seed)[0] % np.uint64(self.keys))
        prints_at = 40 + 8 * (seeds_at + self.seeds + self.keys)
        stored = np.frombuffer(self.index.read_at(4, prints_at + 4 * place), "<u4")[0]
        if stored != np.uint32(_hash(keys, 1 << 40)[0] >> np.uint64(32)):
            return None
        [document] = self._number(seeds_at + self.seeds + place)
        start, end = self._number(self.documents + document, 2)
        with self.files.open_input_file(f"{self.path}.ids") as ids:
            return np.frombuffer(ids.read_at((end - start) * self.width, start * self.width), f"<u{self.width}")


def _writer(folder: str, tokenizer: str, end_id: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(tokenizer)
        files, base = fs.FileSystem.from_uri(folder)
        name, keys, has_key, sizes = uuid.uuid4().hex, [], [], []
        end = np.array([end_id], encoder.dtype).tobytes()
        out = None
        for batch in batches:
            if batch.num_rows and out is None:
                files.create_dir(base, recursive=True)
                out = files.open_output_stream(f"{base}/{name}.ids")
            column = batch.column(0)
            has_key.append(column.is_valid().to_numpy(zero_copy_only=False))
            keys.append(column.fill_null(0).to_numpy(zero_copy_only=False))
            for ids in encoder.encode(text_bytes(batch.column(1))):
                out.write(ids.tobytes() + end)
                sizes.append(len(ids) + 1)
        if out is not None:
            out.close()
            keys, has_key = np.concatenate(keys), np.concatenate(has_key)
            with files.open_output_stream(f"{base}/{name}.idx") as index:
                index.write(_index(keys, has_key, np.array(sizes), encoder.dtype.itemsize))
            least = int(keys[has_key][0]) if has_key.any() else None
            most = int(keys[has_key][-1]) if has_key.any() else None
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{folder}/{name}"]), pa.array([int((~has_key).sum())]), pa.array([least], pa.int64()),
                 pa.array([most], pa.int64()), pa.array([len(sizes)]), pa.array([sum(sizes)])],
                names=["shard", "unkeyed", "least_key", "greatest_key", "documents", "ids"],
            )

    return write


def write_token_shards(documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write all documents to shards in a shared folder and return the manifest.

    One row per shard: ``shard`` (path without extension), ``least_key`` and
    ``greatest_key``, ``documents``, ``ids`` and ``start`` (ids in all shards before it).
    """
    text = F.col(text_column)
    rows = documents.select(F.col(id_column).cast("long").alias("key"), text.alias("text"))
    # The text's hash deals out rows that share an id.
    ordered = rows.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", F.xxhash64("text"))
    schema = "shard string, unkeyed long, least_key long, greatest_key long, documents long, ids long"
    written = ordered.select("key", "text").mapInArrow(_writer(folder, tokenizer, end_id), schema).checkpoint()
    # The manifest has one small row per shard, so one task can number them.
    return written.selectExpr(
        "shard", "least_key", "greatest_key", "documents", "ids",
        "coalesce(sum(ids) OVER (ORDER BY least_key NULLS FIRST, greatest_key, unkeyed DESC, shard "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0L) AS start",
    ).checkpoint()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            files, path = fs.FileSystem.from_uri(shard)
            with files.open_input_stream(f"{path}.idx") as index:
                _, width, count, known, seeds = np.frombuffer(index.read(40), "<i8").tolist()
                keys = np.frombuffer(index.read(8 * count), "<i8")
                starts = np.frombuffer(index.read(8 * count + 8), "<i8")
                index.read(8 * seeds)
                keyed = np.zeros(count, bool)
                keyed[np.frombuffer(index.read(8 * known), "<i8")] = True
            sizes = np.diff(starts)
            # A repeated key is a key too, though only its first document is indexed.
            keyed |= np.isin(keys, keys[keyed]) & (np.cumsum(keyed) > 0)
            crcs = np.empty(count, np.int64)
            with files.open_input_stream(f"{path}.ids") as ids:
                for i, size in enumerate(sizes.tolist()):
                    crcs[i] = zlib.crc32(np.frombuffer(ids.read(size * width), f"<u{width}").astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, mask=~keyed), pa.array(starts[:-1] + base), pa.array(sizes), pa.array(crcs)],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_token_shards(manifest: DataFrame) -> DataFrame:
    """One row per document as the files hold it: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    shards = manifest.select("shard", "start")
    return shards.repartition(max(1, shards.count())).mapInArrow(
        _read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def token_id_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token shards in the lake and list what the files hold."""
    folder = lake_path(spark, base_dir, "token_shards", uuid.uuid4().hex)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_shards(write_token_shards(read_table(spark, base_dir, "documents"), folder, tokenizer))
