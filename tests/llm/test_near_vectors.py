"""Links between embeddings against all cosines, and the lattice against its definition."""

from __future__ import annotations

import numpy as np

from tarmac.llm import near_vectors, pairing
from tests.llm.plain import groups


def check(spark, vectors: dict[int, list | None], least_recall: float = 1.0):
    docs = spark.createDataFrame([(k, v, 1, 2) for k, v in vectors.items()], "vec_id bigint, embedding array<double>, n int, same int")
    rows = {row["vec_id"]: row for row in near_vectors.near_vectors(docs).collect()}
    usable = [k for k, v in vectors.items() if v and None not in v and np.isfinite(v).all() and any(v)]
    links = []
    for i, a in enumerate(usable):
        for b in usable[i + 1 :]:
            x, y = np.array(vectors[a]), np.array(vectors[b])
            if len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.9:
                links.append((a, b))
    expected = {k: 0 for k in vectors}
    for a, b in links:
        expected[a] += 1
        expected[b] += 1
    found = {k: row["n_links"] for k, row in rows.items()}
    assert all(found[k] <= expected[k] for k in vectors)
    assert sum(found.values()) >= least_recall * sum(expected.values())
    if found == expected:
        assert {k: row["component_id"] for k, row in rows.items()} == groups(vectors, links)
    assert all(row["kept"] == (row["component_id"] == k) for k, row in rows.items())
    return links


def test_all_links_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(pairing.in_blocks, "__defaults__", (16,))
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 64))
    vectors = {}
    for key in range(240):
        centre = centres[int(key**0.5) % 12]
        vectors[key] = (centre + rng.standard_normal(64) * rng.choice([0, 0.1, 0.3, 0.5])).tolist()
    assert len(check(spark, vectors, least_recall=0.99)) > 500


def test_recall_at_the_threshold(spark):
    """Pairs of cosine just above 0.9, the hardest to find."""
    rng = np.random.default_rng(4)
    vectors = {}
    for key in range(0, 600, 2):
        x, y = rng.standard_normal((2, 64))
        x /= np.linalg.norm(x)
        y -= (x @ y) * x
        y /= np.linalg.norm(y)
        vectors[key], vectors[key + 1] = x.tolist(), (0.901 * x + np.sqrt(1 - 0.901**2) * y).tolist()
    assert len(check(spark, vectors, least_recall=0.98)) >= 300


def test_odd_vectors(spark):
    one = [1.0, 2.0, 0.0, 0.5]
    odd = {1: one, 2: one, 3: None, 4: [], 5: [0.0] * 4, 6: [1.0, None, 0.0, 0.0], 7: [1.0, float("nan"), 0.0, 0.0]}
    odd |= {8: [float("inf")] * 4, 9: [2.0, 4.0, 0.0, 1.0], 10: [1.0, 2.0], 11: [-x for x in one]}
    assert check(spark, odd) == [(1, 2), (1, 9), (2, 9)]
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


def test_closest_lattice_points():
    assert len(near_vectors.NEIGHBOURS) == 240
    assert np.allclose((near_vectors.NEIGHBOURS**2).sum(axis=1), 2)
    x = np.random.default_rng(5).standard_normal((500, 8)) * 2
    points = near_vectors.closest_lattice_points(x)
    away = ((x - points) ** 2).sum(axis=1)
    assert np.allclose(points.sum(axis=1) % 2, 0) and np.allclose((2 * points) % 2, (2 * points[:, :1]) % 2)
    for step in near_vectors.NEIGHBOURS:
        assert (((x - points - step) ** 2).sum(axis=1) >= away - 1e-9).all()
