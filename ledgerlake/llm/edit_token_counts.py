"""Keep token counts of documents up to date while they are edited.

Each document has a tree over segments of its text. A segment begins where the vocabulary
never joins tokens (see ``token_cache``), so its ids do not depend on the others. Nodes hold
the characters and tokens below them. An edit is located by descending the tree, the segments
it touches are encoded again together with ``CONTEXT`` characters around it, and the sums on
the way to the root are updated. The rest of the document is neither read nor encoded.

Trees are a table of two arrays per document, in heap order: node 1 is the root, nodes 2i and
2i+1 stand below node i.

NULL texts are empty. Edits are (start, end, text) in code points of the text before all edits,
and must not overlap; NULL texts of edits delete, positions beyond the end mean the end, and edits
with a NULL position are ignored. Edits of unknown documents are ignored. Documents need distinct
ids: rows that repeat an id or have none get trees, but no edits. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm.shingles import text_bytes
from ledgerlake.llm.token_cache import WordEncoder

SEGMENT_CHARS = 256
#: A cut depends on at most three characters before it.
CONTEXT = 4


class TokenTree:
    """Characters and tokens of a document's segments, with their sums."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, chars: np.ndarray, tokens: np.ndarray) -> TokenTree:
        width = 1 << max(0, int(np.ceil(np.log2(max(1, len(chars))))))
        nodes = []
        for leaves in (chars, tokens):
            tree = np.zeros(2 * width, np.int64)
            tree[width : width + len(leaves)] = leaves
            level = width
            while level > 1:
                tree[level // 2 : level] = tree[level : 2 * level : 2] + tree[level + 1 : 2 * level : 2]
                level //= 2
            nodes.append(tree)
        return cls(*nodes)

    def find(self, position: int) -> tuple[int, int]:
        """The segment (a node) that holds a character, and where the segment starts."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def put(self, node: int, chars: int, tokens: int) -> None:
        """Set a segment and update the sums above it."""
        by = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += by[0]
            self.tokens[node] += by[1]
            node //= 2

    def edit(self, text: str, changes: list[tuple[int, int, str]], count: Callable[[str], int]) -> int:
        """Apply changes to the tree of ``text``; returns how many characters were encoded again."""
        spans: list[list] = []
        for start, end, new in sorted(changes):
            start, end = min(start, len(text)), min(max(start, end), len(text))
            first, begin = self.find(max(0, start - CONTEXT))
            last, at = self.find(min(len(text), end + CONTEXT))
            stop = at + int(self.chars[last])
            if spans and first <= spans[-1][1]:
                spans[-1][1], spans[-1][3] = max(last, spans[-1][1]), max(stop, spans[-1][3])
                spans[-1][4].append((start, end, new))
            else:
                spans.append([first, last, begin, stop, [(start, end, new)]])
        encoded = 0
        for first, last, begin, stop, inside in spans:
            parts, at = [], begin
            for start, end, new in inside:
                parts += [text[at:start], new]
                at = max(at, end)
            whole = "".join([*parts, text[at:stop]])
            encoded += len(whole)
            # One segment takes what is left of all that the edits touched.
            for node in range(first + 1, last + 1):
                self.put(node, 0, 0)
            self.put(first, len(whole), count(whole) if whole else 0)
        return encoded


def _build(tokenizer: str) -> Callable:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(tokenizer)
        for batch in batches:
            trees = [
                TokenTree.over(*segments)
                for segments in encoder.segments(text_bytes(batch.column(1)), SEGMENT_CHARS)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array([getattr(t, c) for t in trees], pa.list_(pa.int64())) for c in ("chars", "tokens")]],
                names=["doc_id", "chars", "tokens"],
            )

    return build


def build_token_trees(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Encode all documents (doc_id, text) once; one tree per row: ``doc_id``, ``chars`` and ``tokens``."""
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _build(tokenizer), "doc_id long, chars array<long>, tokens array<long>"
    )


def _edit(tokenizer: str) -> Callable:
    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Tokenizer.from_file(tokenizer).encode

        # Edited segments are short and hardly ever come again, so no table of words is kept for them.
        def count(text: str) -> int:
            return len(encode(text, add_special_tokens=False).ids)

        for batch in batches:
            rows = []
            for doc_id, text, chars, tokens, edits in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                tree = TokenTree(np.array(chars, np.int64), np.array(tokens, np.int64))
                before = int(tree.tokens[1])
                changes = [(e["start"], e["end"], e["new"] or "") for e in edits or []]
                encoded = tree.edit(text or "", changes, count) if changes else 0
                rows.append((doc_id, before, int(tree.tokens[1]), encoded, tree.chars, tree.tokens))
            kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())] * 2
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True)],
                names=["doc_id", "tokens_before", "tokens_after", "chars_encoded", "chars", "tokens"],
            )

    return edit


def update_token_counts(documents: DataFrame, trees: DataFrame, edits: DataFrame, tokenizer: str) -> DataFrame:
    """Apply edits (doc_id, start, end, new) to the trees of the documents (doc_id, text) before the edits.

    One row per document with a tree: ``doc_id``, ``tokens_before``, ``tokens_after``,
    ``chars_encoded``, and the new tree (``chars``, ``tokens``), to be stored for the next edits.
    """
    once = trees.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows = 1")
    grouped = (
        edits.where("start IS NOT NULL AND end IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end", "new")).alias("edits"))
        # An edit of an id that several rows have could mean any of them.
        .join(once, "doc_id", "left_semi")
    )
    # Only edited documents' texts are moved to their trees.
    touched = documents.select("doc_id", "text").join(grouped, "doc_id").join(trees, "doc_id")
    schema = ("doc_id long, tokens_before long, tokens_after long, chars_encoded long, "
              "chars array<long>, tokens array<long>")
    edited = touched.select("doc_id", "text", "chars", "tokens", "edits").mapInArrow(_edit(tokenizer), schema)
    same = trees.join(grouped.select("doc_id"), "doc_id", "left_anti").select(
        "doc_id", F.get("tokens", F.lit(1)).alias("tokens_before"), F.get("tokens", F.lit(1)).alias("tokens_after"),
        F.lit(0).cast("long").alias("chars_encoded"), "chars", "tokens",
    )
    return edited.unionByName(same)
