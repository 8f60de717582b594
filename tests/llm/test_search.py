"""Searches over vectors against brute force."""

import numpy as np
import pytest

from tripmart.llm import neighbours, topk


def frame(spark, rows, kind):
    return spark.createDataFrame(rows, f"id long, vector array<{kind}>, score string")


def test_top_k_equals_brute_force_with_ties(spark):
    random = np.random.default_rng(3)
    vectors = random.integers(-2, 3, (300, 6))  # few values, so many ties and zeros
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    table = frame(spark, rows, "long")
    found = topk.exact_top_k(table.filter("id % 50 = 0"), table, k=7).collect()
    expected = []
    for q in range(0, 300, 50):
        others = sorted((-int(vectors[i] @ vectors[q]), i) for i in range(300) if i != q)[:7]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(others, 1)]
    assert sorted(tuple(row) for row in found) == expected


def test_top_k_with_few_rows_nulls_and_other_lengths(spark):
    table = frame(spark, [(1, [1, 2], None), (2, [3, 4], None), (3, [5], None)], "long")
    found = topk.exact_top_k(table, table, k=10).collect()
    assert sorted(tuple(row) for row in found) == [(1, 1, 2, 11), (2, 1, 1, 11)]
    assert topk.exact_top_k(table.limit(0), table).count() == 0
    assert topk.exact_top_k(table, table.limit(0)).count() == 0


@pytest.mark.parametrize("width, most", [(64, 0.5), (256, 0.98)])  # random vectors are the worst case
def test_full_blocks_reach_the_recall_without_seeing_all_rows(width, most):
    random = np.random.default_rng(6)
    hits, verified = 0, []
    units = random.standard_normal((neighbours.blocks.BLOCK_ROWS, width))
    units /= np.linalg.norm(units, axis=1)[:, None]
    index, asked = neighbours.SortedProjections(units), units[::40]
    wanted = index.enough(asked, 6)
    for query in asked:
        found = index.candidates(query, wanted)
        hits += len(set(np.argsort(-(units @ query))[:6]) & set(found.tolist()))
        verified.append(len(found) / len(units))
    assert hits / (6 * len(asked)) >= 0.9
    assert np.mean(verified) < most
    print(f"{width} dimensions: recall {hits / (6 * len(asked)):.3f}, verified {np.mean(verified):.3f}")


@pytest.mark.parametrize("near", [0.0, 3.0])
def test_neighbours_reach_the_recall_and_score_exactly(spark, near):
    random = np.random.default_rng(5)
    centres = random.standard_normal((20, 32)) * near
    vectors = random.standard_normal((2000, 32)) + centres[random.integers(0, 20, 2000)]
    table = frame(spark, [(i, v.tolist(), "clash") for i, v in enumerate(vectors)], "double")
    found = neighbours.nearest(table.filter("id % 50 = 0"), table, k=5).collect()
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 2000, 50):
        cosine = units @ units[q]
        cosine[q] = -2
        best = set(np.argsort(-cosine)[:5])
        own = [row for row in found if row["query_id"] == q]
        assert len(own) == 5
        assert all(abs(row["score"] - cosine[row["id"]]) < 1e-12 for row in own)
        hits += len(best & {row["id"] for row in own})
    assert hits / 200 >= 0.9


def test_equal_vectors_tie_to_the_smaller_id(spark):
    table = frame(spark, [(i, [1.0, 2.0], None) for i in range(9, 0, -1)], "double")
    found = neighbours.nearest(table.filter("id = 5"), table, k=3).orderBy("rank").collect()
    assert [row["id"] for row in found] == [1, 2, 3]
