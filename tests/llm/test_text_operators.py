"""Operators on texts against plain Python. All texts and credentials are made up for the tests."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm.cotraining import fit_quality_model, good_documents, score_documents
from ledgerlake.llm.decontamination import clean_documents, contamination_report
from ledgerlake.llm.edit_token_counts import build_token_trees, update_token_counts
from ledgerlake.llm.packing import pack_documents, plan_sequences
from ledgerlake.llm.secret_links import KINDS, mask_secrets, scan_secrets
from ledgerlake.llm.token_cache import WordEncoder
from ledgerlake.llm.token_shards import TokenShard, read_token_shards, write_token_shards

TEXTS = [None, "", " ", "Hello, world.\nIt's  fine", "é́\xa0x ΑΣ İ 中 <|endoftext|> y", "word " * 3000, "a\n\n b\r\n,. c", "word " * 3000]
SCHEMA = "doc_id long, text string, ids string"


@pytest.fixture()
def documents(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_tokenizer(tokenizers, name):
    path = f"{tokenizers}/{name}"
    plain = Tokenizer.from_file(path)
    texts = [t or "" for t in TEXTS]
    found = WordEncoder.of(path).encode(np.frombuffer(t.encode(), np.uint8) for t in texts)
    assert [f.tolist() for f in found] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_shards_round_trip_and_keyed_access(spark, documents, tokenizers, tmp_path):
    path = f"{tokenizers}/word_bpe_49k.json"
    plain = Tokenizer.from_file(path)
    manifest = write_token_shards(documents, f"file://{tmp_path}", path)
    expected, at = [], 0
    for i, text in enumerate(TEXTS):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
        [shard] = [m.shard for m in manifest.collect() if m.least_key <= i <= m.greatest_key]
        assert TokenShard(shard).get(i).tolist() == ids
        assert TokenShard(shard).get(i + 1000) is None
    assert sorted(map(tuple, read_token_shards(manifest).collect())) == expected
    assert write_token_shards(documents.limit(0), f"file://{tmp_path}", path).count() == 0


def test_packing_places_every_token_once(documents, tokenizers):
    pieces = pack_documents(documents, f"{tokenizers}/byte_bpe_50k.json").collect()
    places: dict[int, list] = {}
    for p in pieces:
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
        assert p.piece == 0 or p.length == 1024
    for held in places.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 1024
    plain = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    sizes = {i: len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(TEXTS)}
    assert {i: sum(p.length for p in pieces if p.doc_id == i) for i in sizes} == sizes


def test_plan_uses_every_piece_and_little_room():
    counts = {n: 1 + n % 7 for n in range(1, 1025)}
    plan = plan_sequences(counts)
    used: dict[int, int] = {}
    for lengths, times in plan:
        assert sum(lengths) <= 1024
        for n in lengths:
            used[n] = used.get(n, 0) + times
    assert used == counts
    assert sum(t for _, t in plan) <= 1.03 * sum(n * k for n, k in counts.items()) / 1024 + 1


def test_edited_counts_equal_encoding_again(spark, documents, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    edits = [(3, 0, 5, "Bye"), (3, 12, 13, None), (5, 7000, 7003, "new\n"), (5, 10**6, 10**6, " end"), (99, 0, 1, "x"), (6, None, 1, "x")]
    trees = build_token_trees(documents, path).checkpoint()
    rows = update_token_counts(documents, trees, spark.createDataFrame(edits, "doc_id long, start long, end long, new string"), path)
    plain = Tokenizer.from_file(path)
    for r in rows.collect():
        text = TEXTS[r.doc_id] or ""
        for i, start, end, new in reversed(edits):
            if i == r.doc_id and start is not None:
                text = text[:start] + (new or "") + text[end:]
        assert r.tokens_after == len(plain.encode(text, add_special_tokens=False).ids)
        assert r.chars_encoded < 3000


def test_benchmark_windows_short_items_and_clean_documents(spark):
    item = " ".join(f"w{i}" for i in range(15))
    bench = spark.createDataFrame([(1, item), (2, "Tiny, item"), (3, None)], "item_id long, text string")
    docs = [(0, f"x {item.upper()} y"), (1, "a tiny ITEM b " + "z " * 60), (2, None), (3, " ".join(item.split()[:12])), (3, "..")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = {(r.doc_id, r.n_words, r.n_hit, r.n_items, r.contaminated) for r in contamination_report(docs, bench).collect()}
    assert found == {(0, 17, 15, 1, True), (1, 64, 2, 1, False), (2, 0, 0, 0, False), (3, 12, 0, 0, False), (3, 0, 0, 0, False)}
    assert clean_documents(docs, bench).where("doc_id = 0").count() == 0
    assert contamination_report(docs, bench.limit(0)).where("contaminated").count() == 0


def test_weak_parts_need_each_other(spark):
    # These credentials are made up.
    opaque = "Zx9Kq2Lm7Pw4Rt8Vb3Nc6"
    docs = spark.createDataFrame(
        [(0, f"é host 10.0.0.12 then {opaque}"), (1, f"only {opaque}"), (2, "token=short password: 'abcdefghijkl'"), (3, None)],
        "doc_id long, text string",
    )
    found = {r.doc_id: [(KINDS[s.rank], s.start, s.end) for s in r.secrets] for r in scan_secrets(docs).collect()}
    assert found == {0: [("endpoint", 7, 16), ("opaque", 22, 43)], 1: [], 2: [("assign", 12, 35)], 3: []}
    masked = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    assert masked == {0: "é host [SECRET] then [SECRET]", 1: f"only {opaque}", 2: "token=short [SECRET]'", 3: None}


def test_scope_is_the_gap_between_parts(spark):
    # These credentials are made up.
    opaque, address = "Zx9Kq2Lm7Pw4Rt8Vb3Nc6", "https://example.org/" + "path." * 60
    texts = [f"{address} {opaque}", f"{opaque * 20} login: someone", f"{address}{' ' * 200}{opaque}", f"{address}{' ' * 201}{opaque}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [KINDS[s.rank] for s in r.secrets] for r in scan_secrets(docs).collect()}
    assert found == {0: ["endpoint", "opaque"], 1: ["opaque", "identifier"], 2: ["endpoint", "opaque"], 3: []}


def test_opaque_strings_with_a_late_digit_or_letter(spark):
    # These credentials are made up.
    texts = [f"login: someone {'Qz' * 30}7", f"login: someone {'30+' * 20}Q", f"login: someone {'Qz' * 30}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(KINDS[s.rank], s.end) for s in r.secrets] for r in scan_secrets(docs).collect()}
    assert found == {0: [("identifier", 14), ("opaque", 76)], 1: [("identifier", 14), ("opaque", 76)], 2: []}


def test_quality_model_on_held_out_documents(spark, tmp_path):
    good = [(i, f"fine words number {i} of calm prose and more", "en", "s") for i in range(0, 400, 2)]
    bad = [(i, "BUY!! NOW!! " * (3 + i % 5), "en", "s") for i in range(1, 400, 2)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in good_documents(docs, fit_quality_model(docs, labels)).collect()}
    assert kept == set(range(0, 400, 2))
    assert good_documents(docs, fit_quality_model(docs, labels.limit(0))).count() == 400


def test_words_without_labels_are_learnt_from_pages(spark):
    """Documents of one source have labels, those of another only share its layout."""
    def text(source, good, i):
        telling = " ".join(f"{source}{'fine' if good else 'poor'}{(i + k) % 9}" for k in range(5))
        return f"{telling} and so on. " * 6 if good else f"{telling.upper()} 123 !!! ### 456\n" * 6

    rows = [(i, text(s, i % 2 == 1, i), "en", s) for s, ids in (("a", range(600)), ("b", range(600, 3000))) for i in ids]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(600)], "doc_id long, quality int, toxic int")
    trained, alone = fit_quality_model(docs, labels), fit_quality_model(docs, labels, rounds=0)
    new = spark.createDataFrame([(1, "bfine1 bfine2 bfine3", "en", "b"), (0, "bpoor1 bpoor2 bpoor3", "en", "b")], docs.schema)
    by_text = {r.doc_id: r.by_text for r in score_documents(new, trained).collect()}
    assert by_text[1] > by_text[0] + 0.2
    unaware = {r.doc_id: r.by_text for r in score_documents(new, alone).collect()}
    assert unaware[1] == unaware[0]


def test_repeated_ids_get_trees_but_no_edits(spark, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    docs = spark.createDataFrame([(1, "one text"), (1, "and quite another"), (2, "a third"), (None, "x")], "doc_id long, text string")
    edits = spark.createDataFrame([(1, 0, 3, "a whole new beginning"), (2, 0, 1, "not a")], "doc_id long, start long, end long, new string")
    rows = update_token_counts(docs, build_token_trees(docs, path).checkpoint(), edits, path).collect()
    assert sorted((r.doc_id or 0, r.tokens_after - r.tokens_before, r.chars_encoded > 0) for r in rows) == [
        (0, 0, False), (1, 0, False), (1, 0, False), (2, 1, True)]


def test_columns_with_the_names_of_inner_ones(spark):
    # This credential is made up.
    rows = [(i, "password = abcdefghijkl" if i % 2 else "calm words", "en", "s", 7, 8, 9, 1) for i in range(40)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, _id int, _key int, _secrets int, quality int")
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns
    assert {r.text for r in masked.collect()} == {"[SECRET]", "calm words"}
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    assert good_documents(docs, fit_quality_model(docs, labels)).columns == docs.columns
