from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np

from marquee.llm.repeated_passages import remove_repeated_passages, repeated_passages_job, super_kmers
from marquee.llm.work import run_hashes
from tests.conftest import data_dir
from tests.llm.conftest import ODD_TEXTS


def brute_force(rows, window=35):
    """What stays of each text, by counting every run of words."""
    split = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    runs = Counter(tuple(w[i : i + window]) for d, w in split if d is not None for i in range(len(w) - window + 1))
    out = []
    for doc_id, words in split:
        gone = set()
        for i in range(len(words) - window + 1 if doc_id is not None else 0):
            if runs[tuple(words[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out, key=str)


def test_stored_documents_match_a_plain_count(spark):
    folder = data_dir("sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(folder + "/documents.parquet").select("doc_id", "text").collect()]
    want = {d: (n, gone, hashlib.sha256(text.encode()).hexdigest()) for d, n, gone, text in brute_force(rows)}
    assert {r["doc_id"]: tuple(r)[1:] for r in repeated_passages_job(spark, folder).collect()} == want


def test_periodic_and_overlapping_passages(documents):
    rng = random.Random(5)
    words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    rows = [(1, "same " * 36), (2, "a b c " * 20), (3, " ".join(words)), (4, "x " + " ".join(words[50:85]) + " y")]
    rows += [(5, " ".join(words[100:134])), (6, "one " + " ".join(words[120:200])), (7, "ab " * 35), *ODD_TEXTS[:7]]
    got = sorted((tuple(r)[0], r["n_words"], r["n_removed"], r["kept_text"]) for r in remove_repeated_passages(documents(rows)).collect() if r["doc_id"])
    assert got == sorted(r for r in brute_force(rows) if r[0])


def test_super_kmers_never_hold_a_window_twice():
    """Periodic passages that start anywhere, also far into a long text."""
    rng = np.random.default_rng(8)
    for _ in range(1500):
        period, start = rng.integers(1, 40), rng.integers(900, 1100)
        words = rng.integers(1 << 60, size=start + 35 + period + rng.integers(0, 40)).astype(np.uint64)
        words[start:] = np.resize(words[start : start + period], len(words) - start)
        keys, bounds = super_kmers(words, 35)
        windows = run_hashes(words, 35)
        owner = np.repeat(np.arange(len(keys)), np.diff(bounds))
        assert len(set(zip(owner.tolist(), windows.tolist()))) == len(windows)
        assert len({(w, keys[o]) for w, o in zip(windows.tolist(), owner)}) == len(set(windows.tolist()))


def test_periodic_passages_far_into_a_text(documents):
    rows = []
    for i, period in enumerate(range(12, 30)):
        words = [f"w{i}_{n}" for n in range(965 + 3 * i)] + [f"p{i}_{n % period}" for n in range(35 + period)]
        rows.append((i, " ".join([*words, f"end{i}"])))
    got = sorted((r["doc_id"], r["n_words"], r["n_removed"], r["kept_text"]) for r in remove_repeated_passages(documents(rows)).collect())
    assert got == sorted(brute_force(rows)) and all(r[2] == 35 + period for r, period in zip(got, range(12, 30)))


def test_short_windows_and_odd_rows(documents):
    rows = [*ODD_TEXTS, (20, "q r s t"), (21, "p q r s")]
    got = [(r["doc_id"], r["n_words"], r["n_removed"], r["kept_text"]) for r in remove_repeated_passages(documents(rows), 3).collect()]
    assert sorted(got, key=str) == brute_force(rows, 3)
    assert remove_repeated_passages(documents([])).collect() == []
