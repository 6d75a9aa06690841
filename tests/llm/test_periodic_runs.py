from __future__ import annotations

import random

import numpy as np

from marquee.llm.periodic_runs import find_runs, periodic_runs, run_summary
from tests.llm.conftest import ODD_TEXTS


def brute_force(words):
    """The runs of a list, by comparing all words at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(6, 4 * period):
                found.setdefault((start, i + period - start), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_random_words_with_repeats_match_a_plain_search():
    rng = random.Random(3)
    for _ in range(400):
        documents = []
        for _ in range(rng.randrange(1, 6)):
            kinds = rng.choice([1, 2, 3, 5])
            words = [rng.randrange(kinds) for _ in range(rng.randrange(40))]
            cycle = [rng.randrange(kinds + 1) for _ in range(rng.randrange(1, 8))]
            documents.append(words + (cycle * 20)[: rng.randrange(60)] + [rng.randrange(kinds)])
        assert find_runs([np.array(d, np.int64) for d in documents]) == [brute_force(d) for d in documents]


def test_runs_inside_runs_and_long_texts():
    inner = ["a"] * 8 + ["b", "c"]
    texts = [inner * 5, ["x"] * 100_000, ["x", "y"] * 50_000 + ["z"], [str(i) for i in range(5000)] * 4]
    numbers = [np.unique(t, return_inverse=True)[1] for t in texts]
    found = find_runs(numbers)
    assert found[0] == brute_force(inner * 5)
    assert found[1:] == [[(0, 100_000, 1)], [(0, 100_000, 2)], [(0, 20_000, 5000)]]


def test_odd_rows(documents):
    rows = [*ODD_TEXTS, (20, "one two " * 4), (21, "one two " * 3 + "one"), (22, "so so so so so"), (23, "so\tso so so\nso so")]
    got = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed_text"]) for r in periodic_runs(documents(rows)).collect()]
    want = []
    for doc_id, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        want.append((doc_id, brute_force(words), collapsed(words, brute_force(words))))
    assert sorted(got, key=str) == sorted(want, key=str)
    assert periodic_runs(documents([])).collect() == []


def test_summary_names_the_longest_run_and_the_first_of_equal_ones(documents):
    rows = [(1, "a b " * 4 + "x " + "c d " * 4), (2, "no run here"), (3, None)]
    got = {r["doc_id"]: tuple(r)[1:6] for r in run_summary(periodic_runs(documents(rows))).collect()}
    assert got == {1: (2, 0, 8, 2, 4000), 2: (0, None, None, None, None), 3: (0, None, None, None, None)}
