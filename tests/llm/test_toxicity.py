"""Toxicity on held-out, made-up texts. The insults are made up for the tests."""

import random

from ledgerlake.llm.toxicity import fit_toxicity_model, score_toxicity

SYLLABLES = ["ra", "mo", "te", "li", "sun", "kor", "va", "ne", "shi", "bel"]
INSULTS = ["zwurgle", "fnordik", "grubblet"]
MISSPELT = ["zwurggle", "fnordikk", "Grubblets", "ZWURGLES"]


def _text(rng: random.Random, size: int, *added: str) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(size)]
    for word in added:
        words.insert(rng.randint(0, len(words)), word)
    return " ".join(words)


def test_misspelt_insults_in_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(i, _text(rng, rng.randint(5, 300), *rng.choices(INSULTS, k=2 * (i % 3 == 0)))) for i in range(600)]
    labels = [(i, int(i % 3 == 0), 1) for i in range(600)] + [(0, 0, 1), (5, None, 1), (None, 1, 1), (9999, 1, 1)]
    unseen = [(1000 + i, _text(rng, 400, *rng.choices(MISSPELT, k=2 * (i % 2)))) for i in range(200)]
    odd = [(2000, None), (2001, ""), (2002, " -- "), (None, "ramo"), (1000, unseen[0][1]), (2003, _text(rng, 30_000, "fnordikk"))]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in rows + unseen + odd], "doc_id long, text string, score double")
    model = fit_toxicity_model(docs, spark.createDataFrame(labels, "doc_id long, toxic int, text int"))
    found = [tuple(r) for r in score_toxicity(docs, model).collect()]
    assert len(found) == len(rows + unseen + odd)
    scores = dict(found)
    right = sum((scores[1000 + i] >= 0.7) == bool(i % 2) for i in range(200))
    assert right >= 190
    assert scores[2000] == scores[2001] == scores[2002] == 0
    assert scores[2003] >= 0.7


def test_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        assert all(r.score < 0.01 for r in score_toxicity(docs, fit_toxicity_model(docs, known)).collect())
    assert score_toxicity(docs.limit(0), fit_toxicity_model(docs.limit(0), labels)).count() == 0
