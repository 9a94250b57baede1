"""Vector searches against brute force, with odd rows."""

import numpy as np
import pytest

from reelframe.llm import neighbours
from reelframe.llm.negatives import hard_negatives, make_block, scan, whole_numbers
from reelframe.llm.neighbours import best_leaves, fit_tree, leaf_of, nearest_vectors

NAN, INF = float("nan"), float("inf")


def made_up(n, width=16, seed=3):
    """Vectors around a few centres, one of which holds a third of them."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width))
    group = np.where(rng.random(n) < 0.3, 0, rng.integers(0, 6, n))
    return centres[group] + rng.normal(size=(n, width)), group


def test_every_leaf_is_visited_once_and_the_best_come_first():
    rows, _ = made_up(3000)
    tree = fit_tree(rows)
    leaves = leaf_of(tree, rows)
    order = list(best_leaves(tree, rows[5]))
    assert len(order) == len(set(order)) and set(leaves) <= set(order)
    products = rows @ rows[5]
    early, late = np.isin(leaves, order[:len(order) // 4]), np.isin(leaves, order[-(len(order) // 4):])
    assert products[early].mean() > products[late].mean() + 1


def test_neighbours_reach_the_wanted_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SAMPLE_ROWS", 1000)
    monkeypatch.setattr(neighbours, "CELL_ROWS", 100)
    rows, _ = made_up(4000)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id % 20 = 0"), k=10).toPandas()
    products = rows @ rows.T
    np.fill_diagonal(products, -np.inf)
    hits = 0
    for query, part in found.groupby("query_id"):
        part = part.sort_values("rank")
        assert part["rank"].tolist() == list(range(1, 11))
        assert np.allclose(part.score, products[query][part.vec_id]) and (np.diff(part.score) <= 0).all()
        hits += len(set(part.vec_id) & set(np.argsort(-products[query])[:10]))
    assert len(found) == 2000 and hits >= 0.9 * 2000


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], "a"), (2, [1.0, 0.0], "b"), (2, [1.0, 0.0], "b"), (3, [0.5], "c"), (4, [0.0, 0.0], "zero"),
            (5, None, "null"), (6, [1.0, None], "hole"), (7, [NAN, 1.0], "nan"), (8, [INF, 1.0], "inf"),
            (None, [1.0, 1.0], "no key"), (9, [], "empty")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cell string")
    found = nearest_vectors(table, table).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [
        (1, 2, 1.0), (1, 3, 0.5), (2, 1, 1.0), (2, 3, 0.5), (3, 1, 0.5), (3, 2, 0.5)]
    assert nearest_vectors(table.limit(0), table).count() == 0
    assert nearest_vectors(table, table.limit(0)).count() == 0


def expected_negatives(ids, labels, rows, anchors):
    out = set()
    for a in anchors:
        score = rows @ rows[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(ids[a], ids[p], r, ids[i], score[p], score[i]) for r, i in enumerate(fits[:5], 1)}
    return out


@pytest.mark.parametrize("scale", [1, 20])
def test_hard_negatives_match_brute_force(spark, scale):
    rows, labels = made_up(600)
    rows = np.floor(rows * scale).astype(int)  # a scale of 1 makes many ties
    labels = np.where(np.arange(600) % 7 == 0, (labels + 1) % 6, labels)
    table = spark.createDataFrame([(i, int(b), v.tolist()) for i, (b, v) in enumerate(zip(labels, rows))],
                                  "id long, label int, vector array<long>")
    found = hard_negatives(table, table.where("id % 50 = 0"))
    assert {tuple(r) for r in found.collect()} == expected_negatives(np.arange(600), labels, rows, range(0, 600, 50))


def test_scan_keeps_exactly_the_rows_of_a_window():
    rows, labels = made_up(500)
    rows = np.floor(rows * 50).astype(int)
    block = make_block(np.arange(500), labels, rows)
    score = rows @ rows[0]
    at, found = scan(block, rows[0], np.ones(500, dtype=bool), 1000, 9000, None)
    assert at.tolist() == np.flatnonzero((score >= 1000) & (score <= 9000)).tolist() and (found == score[at]).all()


def test_odd_rows_have_no_negatives(spark):
    rows = [(1, 0, [2, 1]), (1, 0, [2, 1]), (2, 0, [2, 1]), (3, 1, [2, 0]), (3, 1, [2, 0]), (4, None, [2, 1]),
            (5, 1, None), (6, 1, [None, 1]), (None, 1, [2, 1]), (7, 1, [2]), (8, 1, [-9, 0])]
    table = spark.createDataFrame(rows, "id long, label int, vector array<long>")
    found = hard_negatives(table, table.where("id in (1, 8)")).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, 2, 1, 3, 5, 4), (1, 2, 2, 7, 5, 4)]
    assert hard_negatives(table.limit(0), table).count() == 0
    floats = spark.createDataFrame([([0.5, -0.001],)], "v array<float>")
    assert floats.select(whole_numbers("v")).first()[0] == [128, -1]
