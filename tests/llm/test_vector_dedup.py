"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tickforge.llm import vector_dedup

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, line INT, home INT, n INT, visits INT, component INT"


def near(point: np.ndarray, cosine: float, rng) -> np.ndarray:
    aside = rng.standard_normal(len(point))
    aside -= aside @ point * point
    return cosine * point + np.sqrt(1 - cosine**2) * aside / np.linalg.norm(aside)


def unit(rng, size: int) -> np.ndarray:
    point = rng.standard_normal(size)
    return point / np.linalg.norm(point)


def vectors_with_copies() -> list[tuple]:
    """Made-up vectors: strangers, near copies in every distance, one large clump and odd rows."""
    rng, rows = np.random.default_rng(5), []
    for i in range(300):
        point = unit(rng, 16)
        copies = [near(point, c, rng) for c in rng.uniform(0.9, 1, i % 3)]
        rows += [(p * rng.uniform(0.1, 9), i % 2) for p in (point, *copies)]
    centre = unit(rng, 16)
    rows += [(near(centre, rng.uniform(0.975, 1), rng), 1) for _ in range(400)]
    rows += [(rows[0][0], 0), (rows[0][0], 1), (rows[0][0], None), (np.zeros(16), 0), (np.ones(3), 0), (None, 0)]
    rows += [(np.r_[np.nan, np.ones(15)], 0), (np.r_[np.inf, np.ones(15)], 0), (np.ones(16) * 1e30, 0), (np.ones(16) * 1e-30, 0)]
    order = rng.permutation(len(rows)).tolist()
    return [(int(i), None if v is None else [float(x) for x in v], label) for i, (v, label) in zip(order, rows)]


def all_pairs(rows: list[tuple], least: float) -> dict[int, tuple[int, int]]:
    usable = [r for r in rows if r[1] and len(r[1]) == 16 and r[2] is not None and np.isfinite(r[1]).all() and any(r[1])]
    points = np.array([r[1] for r in usable], np.float32).astype(float)
    points /= np.linalg.norm(points, axis=1)[:, None]
    labels, ids = np.array([r[2] for r in usable]), np.array([r[0] for r in usable])
    linked = (points @ points.T >= least) & (labels[:, None] == labels)
    component = ids.copy()
    while True:
        lower = np.where(linked, component[None, :], ids.max()).min(axis=1)
        if (lower == component).all():
            break
        component = lower
    found = {r[0]: (0, r[0]) for r in rows}
    return found | {int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, linked.sum(axis=1), component)}


@pytest.mark.parametrize("block, recall", [(4096, 0.99), (40, 1.0)])
def test_links_are_those_of_all_pairs(spark, monkeypatch, block, recall):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    rows = vectors_with_copies()
    table = spark.createDataFrame([(*r, 1, 2, 3, 4, 5) for r in rows], SCHEMA)
    found = vector_dedup.near_duplicate_vectors(table, recall=recall).collect()
    assert len(found) == len(rows)
    expected = all_pairs(rows, 0.93)
    wrong = [r for r in found if (r["n_links"], r["component_id"]) != expected[r["vec_id"]]]
    # With small blocks the search goes through many cells and may miss a pair at the very edge.
    assert len(wrong) <= (0 if block == 4096 else 0.02 * len(rows)), wrong[:5]
    assert sum(r["n_links"] for r in found) <= sum(n for n, _ in expected.values())


def test_rows_without_an_own_id(spark):
    point = [1.0, 2.0]
    rows = [(None, point, 1), (7, point, 1), (7, point, 1), (3, point, 1), (9, [2.0, -1.0], 1)]
    table = spark.createDataFrame([(*r, 1, 2, 3, 4, 5) for r in rows], SCHEMA)
    found = vector_dedup.near_duplicate_vectors(table).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, 0, None), (7, 2, 3), (7, 2, 3), (3, 2, 3), (9, 0, 9)], key=str)
    assert vector_dedup.near_duplicate_vectors(table.limit(0)).collect() == []
