from __future__ import annotations

import numpy as np
import pytest

from marquee.llm.nearest import highest_products, highest_products_job
from marquee.llm.vectors import bucket_keys, directions, near_duplicate_vectors, near_duplicate_vectors_job
from tests.conftest import data_dir

KINDS = "vec_id long, embedding array<float>, node int"


def linked(rows, least=0.9):
    """Links and groups by comparing all pairs."""
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= least
    group = ids.copy()
    while True:
        low = np.where(near, group[None, :], ids.max()).min(axis=1)
        if (low == group).all():
            return {int(i): (int(n) - 1, int(g), bool(i == g)) for i, n, g in zip(ids, near.sum(axis=1), group)}
        group = low


def groups(df):
    return {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in df.collect()}


def test_stored_vectors_match_all_pairs(spark):
    folder = data_dir("sf0.01")
    rows = [tuple(r)[:2] for r in spark.read.parquet(folder + "/embeddings.parquet").collect()]
    assert groups(near_duplicate_vectors_job(spark, folder)) == linked(rows)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("marquee.llm.blocks.BLOCK", 50)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(3, 20))
    rows = [(i, (base[i % 3] + rng.normal(size=20) * 0.05).tolist(), 0) for i in range(400)]
    rows += [(1000 + i, base[0].tolist(), 0) for i in range(50)]
    assert groups(near_duplicate_vectors(spark.createDataFrame(rows, KINDS))) == linked(rows)


@pytest.mark.parametrize("width", [64, 768, 1536])
def test_close_pairs_meet_at_any_width(width):
    """Of planted pairs with a cosine of just 0.9, nearly all share a bucket."""
    rng = np.random.default_rng(width)
    a, b = directions(rng.normal(size=(600, width))), rng.normal(size=(600, width))
    b = directions(b - (a * b).sum(axis=1, keepdims=True) * a)
    b = 0.9 * a + np.sqrt(1 - 0.81) * b
    met = [bool(set(x) & set(y)) for x, y in zip(bucket_keys(a).tolist(), bucket_keys(b).tolist())]
    assert np.mean(met) >= 0.97


def test_planted_pairs_of_wide_vectors_are_linked(spark):
    rng = np.random.default_rng(9)
    a = rng.normal(size=(150, 768))
    b = a + 0.45 * rng.normal(size=a.shape)  # cosines around 0.91
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.stack([a, b], axis=1).reshape(300, 768))]
    want, got = linked(rows), groups(near_duplicate_vectors(spark.createDataFrame(rows, KINDS)))
    links = sum(n for n, *_ in want.values())
    assert links > 250 and sum(n for n, *_ in got.values()) >= 0.95 * links
    assert all(got[i][0] <= want[i][0] for i in want)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, [1e-30, 0.0]), (8, [3e30, 0.0])]
    rows += [(9, [1.0]), (10, [1.0, 0.0]), (10, [1.0, 0.0]), (None, [1.0, 0.0])]
    df = spark.createDataFrame([(*r, 0) for r in rows], KINDS)
    got = near_duplicate_vectors(df).collect()
    assert len(got) == len(rows)
    found = groups(near_duplicate_vectors(df))
    assert all(found[i] == (0, i, True) for i in (1, 2, 3, 4, 5, 6, 9))
    assert found[7] == (3, 7, True) and found[8] == (3, 7, False) and found[10] == (3, 7, False) and found[None][0] == 0
    assert near_duplicate_vectors(df.limit(0)).collect() == []


def best(rows, is_query, k):
    out = []
    for q, v in rows:
        if is_query(q):
            scores = sorted((-int(np.dot(v, w)), i) for i, w in rows if i != q and len(w) == len(v))
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_stored_vectors_match_a_full_search(spark):
    folder = data_dir("sf0.01")
    rows = spark.read.parquet(folder + "/embeddings.parquet").collect()
    rows = [(r["vec_id"], np.floor(64 * np.array(r["embedding"], float)).astype(int)) for r in rows]
    assert sorted(map(tuple, highest_products_job(spark, folder).collect())) == best(rows, lambda i: i % 20 == 0, 20)


def test_search_with_ties_copies_and_far_nodes(spark, monkeypatch):
    monkeypatch.setattr("marquee.llm.nearest.LEAF", 8)
    monkeypatch.setattr("marquee.llm.nearest.BLOCK", 60)
    rng = np.random.default_rng(4)
    rows = [(i, (rng.integers(-3, 4, 3) + 40 * rng.integers(0, 3, 3)).tolist()) for i in range(300)]
    rows += [(1000 + i, [5, 5, 5]) for i in range(80)] + [(2000, [1, 2]), (2001, [3, 4]), (2004, [1])]
    df = spark.createDataFrame([*rows, (3000, None), (3003, []), (3006, [1, None, 2]), (None, [1, 2, 3])], "vec_id long, v array<long>")
    got = sorted(map(tuple, highest_products(df, "vec_id % 3 = 0", 5).collect()))
    assert got == best(rows, lambda i: i % 3 == 0, 5)
    assert highest_products(df.limit(0), "true").collect() == []
