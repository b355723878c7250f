"""Pipeline stages on rows whose ids are NULL or repeated, with columns named like inner ones. All texts are made up."""

import random

from corpus_pipeline import decontamination, near_duplicates, secret_masking

SCHEMA = "doc_id long, text string, n_chars long, quality int, key int, odd int, _repeated int, text_key int"


def rows_of(spark, pairs):
    return spark.createDataFrame([(i, t, len(t or ""), 1, 2, 3, 4, 5) for i, t in pairs], SCHEMA)


def texts(n, words=60):
    made = random.Random(5)
    return [" ".join(f"w{made.randrange(10**6)}" for _ in range(words)) for _ in range(n)]


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d, e = texts(5)
    docs = rows_of(spark, [
        (1, a), (2, a + " end"), (3, b), (3, b), (3, c), (None, a), (None, d), (None, d), (None, d + " end"), (4, e),
        (5, None), (6, ""), (None, None),
    ])
    kept = near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(found) == 8
    assert {(1, a), (3, b), (3, c), (4, e), (5, None), (6, ""), (None, None)} < set(found)
    assert len([t for i, t in found if t and t.startswith(d)]) == 1
    assert near_duplicates(spark, docs.limit(0), "").count() == 0


def test_contaminated_rows_go_and_clean_rows_with_their_id_stay(spark, tmp_path):
    passage, clean, other = texts(3, 20)
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = rows_of(spark, [(1, passage), (1, clean), (None, passage), (None, other), (2, None)])
    kept = decontamination(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, clean), (None, other), (2, None)}
    assert secret_masking(spark, kept, str(tmp_path)).columns == docs.columns
