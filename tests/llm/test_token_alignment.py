"""Aligned vocabularies against tokenising whole texts in plain Python."""

import hashlib
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlake.llm import token_alignment
from ledgerlake.llm.token_alignment import align_vocabularies

TEXTS = [
    None, "", " ", "  two  spaces \n\n and\tmore  ", "Hello, world.\nIt's  fine", "é́\xa0x ΑΣ İ 中文字 🙂🙂 y", "word " * 2000,
    "<|endoftext|> <s>x</s> <unk>", "gives ▁ no bytes back", "a\x00b \x1f c", "Unbelievable antidisestablishmentarianism 12345 3.14",
    "x" * 3000, "Hello, world.\nIt's  fine", "Hello, world.\nIt's  fine", "\n starts with a break", "fine world", "fine, fine",
]


def _inside(ids: list[int], ends: list[int], low: int, high: int) -> str:
    return ",".join(str(i) for i, end in zip(ids, ends, strict=True) if low < end <= high)


def _expected(rows, tokenizers):
    a = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{tokenizers}/piece_bpe_32k.model")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(sorted(set(range(256)) - set(printable)))}
    links, groups, sizes, held, best = {}, {}, {}, Counter(), Counter()
    for row, (_, text) in enumerate(rows):
        ids_a = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(bytes_a) != f" {text}".encode() or b"".join(bytes_b) != f" {text}".encode():
            links[row], groups[row], sizes[row] = [], [], (0, 0)
            continue
        ends = [list(accumulate(map(len, tokens))) for tokens in (bytes_a, bytes_b)]
        spans = [list(zip([0, *e[:-1]], e, strict=True)) for e in ends]
        links[row] = [
            (x, y) for x, (p, q) in zip(ids_a, spans[0], strict=True) for y, (r, s) in zip(ids_b, spans[1], strict=True) if p < s and r < q]
        cuts = sorted({0} | (set(ends[0]) & set(ends[1])))
        groups[row] = [f"{_inside(ids_a, ends[0], lo, hi)}|{_inside(ids_b, ends[1], lo, hi)}" for lo, hi in zip(cuts, cuts[1:])]
        sizes[row] = len(ids_a), len(ids_b)
    for row in links:
        held.update(set(links[row]))
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    return sorted((
        (doc_id, *sizes[row], len(groups[row]), len(links[row]), sum(held[p] == best[p[0]] for p in links[row]),
         sum(held[p] for p in links[row]), hashlib.sha256(";".join(groups[row]).encode()).hexdigest() if groups[row] else "")
        for row, (doc_id, _) in enumerate(rows)), key=str)


@pytest.mark.parametrize("most_pairs", [1 << 21, 30])
def test_equals_whole_texts(spark, tokenizers, tmp_path, monkeypatch, most_pairs):
    monkeypatch.setattr(token_alignment, "MOST_PAIRS", most_pairs)
    monkeypatch.setattr(token_alignment, "HOT_ONE_IN", 8)
    rows = [*enumerate(TEXTS), (3, "fine world"), (None, "fine world")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, copies long, pairs string")
    paths = f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model"
    found = align_vocabularies(docs, *paths, f"file://{tmp_path}/one")
    assert sorted(map(tuple, found.collect()), key=str) == _expected(rows, tokenizers)
    assert align_vocabularies(docs.limit(0), *paths, f"file://{tmp_path}/none").count() == 0
