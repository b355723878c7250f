"""Sampling towards a target against plain Python, on made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from ledgerlake.llm.importance_sampling import resample_documents, select_key


def _features(text: str | None, longest: int) -> tuple[int, list[int]]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def _expected(rows, target, percent, longest):
    source, aim = Counter(), Counter()
    for _, text in rows:
        source.update(_features(text, longest)[1])
    for text in target:
        aim.update(_features(text, longest)[1])
    all_source, all_aim = source.total(), aim.total()
    scored, able = [], []
    for doc_id, text in rows:
        n, buckets = _features(text, longest)
        weight = sum(
            math.floor(1000 * math.log((aim[b] + 1) * (all_source + 10_000) / ((source[b] + 1) * (all_aim + 10_000)))) for b in buckets)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((doc_id, len(buckets), weight, score))
        if n >= 20 and doc_id is not None:
            able.append((-score, doc_id))
    ranks = {i: k + 1 for k, (_, i) in enumerate(sorted(able)[: percent * len(able) // 100])}
    return sorted(((*s, ranks.get(s[0])) for s in scored), key=str)


@pytest.mark.parametrize(("percent", "longest"), [(10, 1), (60, 3), (100, 1), (0, 2)])
def test_equals_plain_python(spark, percent, longest):
    rng = random.Random(1)
    words = ["Alpha", "beta", "GAMMA7", "déjà", "İx", "中文", "x-y", "ß", "Éa"] + [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(15, 60)))) for i in range(300)]
    rows += [(500, None), (501, ""), (502, " ,. "), (None, "w1 " * 30), (503, "beta," * 3000)]
    target = [" ".join(words[:20]), None, "déjà vu"]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, score long, words string")
    found = resample_documents(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, longest_run=longest)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=str) == _expected(rows, target, percent, longest)


def test_repeated_ids_are_drawn_in_exact_number(spark):
    docs = spark.createDataFrame([(1, "same words " * 20)] * 50, "doc_id long, text string")
    ranks = [r.rank for r in resample_documents(docs, docs.limit(0), 30).collect()]
    assert sorted(r for r in ranks if r) == list(range(1, 16))
    assert resample_documents(docs.limit(0), docs).count() == 0


def test_quickselect_finds_every_place(spark):
    keys = [(-(i * 37 % 11), i) for i in range(40)]
    stored = spark.createDataFrame([(k,) for k in keys], "key struct<loss: long, doc_id: long>").cache()
    for place in (1, 2, 17, 39, 40):
        assert select_key(stored, place, pivots=3) == sorted(keys)[place - 1]
