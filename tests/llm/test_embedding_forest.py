"""Near-duplicate embeddings with one dense group, on made-up vectors."""

import numpy as np

from ledgerlake.llm import tree_forest
from ledgerlake.llm.tree_forest import LEAST_COSINE, TREES, Forest, embedding_links


def _vectors(count: int) -> np.ndarray:
    """Vectors of length 1; the first third are different near copies of one vector."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(count, 64))
    vectors[: count // 3] = vectors[0] + 0.14 * rng.normal(size=(count // 3, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_a_dense_group_is_not_sent_to_both_sides_again_and_again():
    vectors = _vectors(6000)
    rows, leaves = Forest(vectors, 5.0, 0).leaves(vectors)
    assert (rows < 2000).sum() <= 3 * TREES * 2000
    _, sizes = np.unique(leaves, return_counts=True)
    assert sizes.max() < 4000


def test_links_of_a_dense_group_in_blocks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(tree_forest, "BLOCK_ROWS", 60)
    vectors = _vectors(900)
    rows = [(i, v.tolist(), "a") for i, v in enumerate(vectors)]
    found = embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    similar = vectors @ vectors.T >= LEAST_COSINE
    assert {r.vec_id: r.n_links for r in found} == {i: int(n) - 1 for i, n in enumerate(similar.sum(axis=1))}
    assert {r.vec_id: r.component_id for r in found} == {i: 0 if i < 300 else i for i in range(900)}
