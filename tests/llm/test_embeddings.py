"""Links of near-duplicate vectors against all pairs."""

import numpy as np
import pytest

from voltspan.llm.embeddings import count_links, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>, component string"


def _all_pairs(rows):
    """n_links and component of each id, from every pair."""
    ids = [i for i, v, _ in rows if v and any(v) and all(x is not None and np.isfinite(x) for x in v)]
    vectors, links, root = dict((i, v) for i, v, _ in rows), {i: 0 for i, *_ in rows}, {i: i for i, *_ in rows}
    for size in {len(vectors[i]) for i in ids}:
        own = [i for i in ids if len(vectors[i]) == size]
        unit = np.array([vectors[i] for i in own])
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        near = unit @ unit.T >= 0.9
        links |= dict(zip(own, (near.sum(axis=1) - 1).tolist()))
        label = np.array(own)
        for _ in own:
            new = np.where(near, label, np.iinfo(np.int64).max).min(axis=1)
            if (new == label).all():
                break
            label = new
        root |= dict(zip(own, label.tolist()))
    return {i: (links[i], root[i], root[i] == i) for i in links}


def test_links_equal_all_pairs(spark):
    """One dense group far larger than the window, a chain, copies, and rows that link with nothing."""
    rng = np.random.default_rng(5)
    centre = rng.standard_normal(16)
    vectors = [centre + 0.22 * rng.standard_normal(16) for _ in range(600)]
    vectors += [np.concatenate([[np.cos(0.3 * k), np.sin(0.3 * k)], np.zeros(14)]) for k in range(6)]
    vectors += [3 * vectors[0], vectors[1], vectors[1], *rng.standard_normal((200, 16)), [1.0, 2.0]]
    values = [[float(x) for x in v] for v in vectors]
    values += [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    rows = [(i, v, "clash") for i, v in enumerate(values)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == _all_pairs(rows)
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("size", [7, 40, 1000])
def test_counts_do_not_depend_on_parts(spark, size):
    rng = np.random.default_rng(6)
    rows = [(i, (np.ones(8) + 0.5 * rng.standard_normal(8)).tolist(), i % 3 // 2, 1 + i % 2) for i in range(90)]
    got = dict(map(tuple, count_links(spark.createDataFrame(
        rows, "id long, vector array<double>, component long, copies long"), size=size).collect()))
    unit = np.array([v for _, v, *_ in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    component, copies = np.array([r[2] for r in rows]), np.array([r[3] for r in rows])
    near = (unit @ unit.T >= 0.9) & (component[:, None] == component)
    assert got == dict(enumerate((near @ copies).tolist()))
