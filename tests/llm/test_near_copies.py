"""Near copies against brute force, on small made-up texts."""

import random

import pytest
from brute_shingles import components, shingles

from ledgerlake.llm import ngram_join
from ledgerlake.llm.ngram_join import ngram_jaccard_join


def _texts() -> dict[int, str | None]:
    rng = random.Random(3)

    def word() -> str:
        return rng.choice("abcdefgh") * rng.randint(1, 4)

    base = [word() + str(i) for i in range(80)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t", 3: "one two", 4: "One  TWO", 5: "one"}
    for i in range(6, 60):  # a group of near copies, larger than the size from which rings are used
        copy = list(base)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = word() + "x"
        texts[i] = " ".join(copy)
    for i in range(60, 90):  # different texts around one shared passage
        texts[i] = " ".join([*(word() + str(rng.random()) for _ in range(40)), *base[:15]])
    return texts


def test_components_equal_brute_force(spark):
    texts = _texts()
    rows = [(i, t, "fr", -1) for i, t in texts.items()]
    found = ngram_jaccard_join(spark.createDataFrame(rows, "doc_id long, text string, component_id string, n long")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(texts)


@pytest.mark.parametrize("block", [2_000, 10])
def test_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block)
    texts = _texts()
    texts |= {100: texts[10], 101: texts[10], 102: texts[70]}
    rows = [*texts.items(), (None, texts[10]), (10, texts[11])]
    found = ngram_jaccard_join(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sets = [shingles(t) for i, t in rows if i is not None]
    links = [sum(bool(s & t) and 100 * len(s & t) >= 80 * len(s | t) for t in sets) - bool(s) for s in sets]
    assert sorted((r.doc_id, r.n_links) for r in found if r.doc_id is not None) == sorted(
        (i, n) for (i, _), n in zip((r for r in rows if r[0] is not None), links, strict=True))
    assert [r.n_links for r in found if r.doc_id is None] == [None]


def test_no_documents_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert ngram_jaccard_join(spark.createDataFrame([], schema)).count() == 0
    rows = ngram_jaccard_join(spark.createDataFrame([(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f")], schema)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in rows) == [(0, 2, None), (7, 2, 7), (7, 2, 7)]


def test_only_sets_of_like_size_stay_in_a_group(spark):
    rows = [(1, 0, 10, 100), (1, 0, 11, 300), (2, 0, 10, 100), (2, 0, 10, 100), (3, 0, 10, 100), (3, 0, 11, 300), (3, 0, 12, 125)]
    kept = ngram_join._shared_prefixes(spark.createDataFrame(rows, "shingle long, salt int, set_key long, n int")).collect()
    assert sorted((r.shingle, r.key) for r in kept) == [(3, 10), (3, 12)]


def test_only_large_or_cut_groups_are_marked_for_sketches(spark):
    rows = [(1, 0, 10, 100), (1, 0, 11, 100), (3, 1, 30, 100), *((2, 0, key, 100) for key in range(20, 29))]
    kept = ngram_join._shared_prefixes(spark.createDataFrame(rows, "shingle long, salt int, set_key long, n int")).collect()
    assert {(r.shingle, r.large) for r in kept} == {(1, False), (2, True), (3, True)}


def test_groups_of_all_sizes_equal_brute_force(spark):
    rng = random.Random(5)
    texts: dict[int, str | None] = {}
    for size in (1, 2, 2, 3, 5, 8, 9, 12):
        base = [f"w{rng.randrange(10_000)}" for _ in range(rng.randint(30, 120))]
        for _ in range(size):  # made-up near copies, some of them just too different
            copy = base[: len(base) - rng.randint(0, 4)]
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = "changed"
            texts[len(texts)] = " ".join(copy)
    found = ngram_jaccard_join(spark.createDataFrame([*texts.items()], "doc_id long, text string"), count_links=False).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(texts)
