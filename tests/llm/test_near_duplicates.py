from __future__ import annotations

import random

import numpy as np
from conftest import data_dir

from marquee.llm.components import connected_components
from marquee.llm.near_duplicates import near_duplicates, signature
from tests.llm.conftest import ODD_TEXTS


def brute_force(rows, words, percent):
    """Smallest id reachable over links, by comparing all pairs."""
    sets = {}
    for doc_id, text in rows:
        w = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    ids = sorted(d for d in sets if sets[d])
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if 100 * small >= percent * large:
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * (small + large - both):
                    low, high = sorted((root(a), root(b)))
                    group[high] = low
    return {d: (len(sets[d]), root(d), root(d) == d) for d in sets}


def found(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in df.collect()}


def test_stored_documents_match_all_pairs(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()]
    assert found(near_duplicates(docs, words=4)) == brute_force(rows, 4, 80)


def test_chains_of_near_copies_match_all_pairs(documents):
    rng = random.Random(3)
    rows, text = [], [f"w{rng.randrange(500)}" for _ in range(120)]
    for doc_id in range(90):
        rows.append((doc_id, " ".join(text)))
        for _ in range(rng.choice((1, 2, 3))):
            text[rng.randrange(len(text))] = f"v{rng.randrange(10_000)}"
    assert found(near_duplicates(documents(rows))) == brute_force(rows, 5, 80)


def test_odd_rows(documents):
    rows = near_duplicates(documents(ODD_TEXTS)).collect()
    assert len(rows) == len(ODD_TEXTS)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows}
    assert got[1] == (0, 1, True) and got[2] == (0, 2, True) and got[3] == (0, 3, True)
    assert got[4] == (1, 4, True) and got[5] == (1, 4, False)
    assert got[None] == (2, None, True)
    assert got[7] == (1, 7, True)


def test_texts_with_one_id_have_links_of_their_own(documents):
    one, other = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))
    rows = [(5, one), (5, other), (3, one + " more"), (7, other + " more"), (5, other)]
    got = sorted((r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates(documents(rows)).collect())
    assert got == [(3, 3, True), (5, 3, False), (5, 5, True), (5, 5, True), (7, 5, False)]


def test_empty_table(documents):
    assert near_duplicates(documents([])).collect() == []


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2**63, 3000).astype(np.uint64)
    b = np.concatenate([a[:2000], rng.integers(0, 2**63, 1000).astype(np.uint64)])
    same = (signature(a, 1000) == signature(b, 1000)).mean()
    assert abs(same - 0.5) < 0.06


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, n) for n in range(101, 140)] + [(7, 7), (3, 2)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: 0 for n in range(61)} | {n: 100 for n in range(100, 140)}
