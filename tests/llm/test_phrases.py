from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import phrases as module
from marquee.llm.phrases import phrases, phrases_job
from tests.conftest import data_dir
from tests.llm.conftest import ODD_TEXTS


def brute_force(rows, least=10, most=2000):
    """The expected rows, by counting every run of words in a dictionary."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = [w for w in re.split("[ \t]+", piece) if w]
            for size in (1, 2, 3):
                counts["und" if lang is None else lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        around = Counter()
        for p, c in f.items():
            if len(p) == 3 and c >= least:
                for part in (p[:2], p[1:]):
                    around[part] = max(around[part], c)
        found = []
        for p, a in f.items():
            if len(p) > 1 and a >= least and not (len(p) == 2 and 100 * around[p] >= 50 * a):
                cuts = [(10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_documents_match_a_plain_count(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(data_dir(folder) + "/documents.parquet").select("text", "lang").collect()]
    assert sorted(tuple(r) for r in phrases_job(spark, data_dir(folder)).collect()) == brute_force(rows)


def test_odd_rows_and_bursting_containers(documents, monkeypatch):
    """Half of the words are frequent enough to burst their containers."""
    monkeypatch.setattr(module, "BURST", 8)
    rows = [(i, f"the cat sat, the cat {'ran' if i % 3 else 'sat'} off! The\tcat so  so so so {i % 5}\nend. the", "en" if i % 2 else None) for i in range(60)]
    rows += [*ODD_TEXTS, (70, "É é É é " * 9, ""), (71, "a b " * 20, "und")]
    want = brute_force([(row[1], row[2] if len(row) > 2 else None) for row in rows], least=3, most=15)
    assert sorted(tuple(r) for r in phrases(documents(rows).repartition(7), least=3, most=15).collect()) == want


def test_counts_leave_a_task_in_small_batches():
    """A task never holds all its counted phrases a second time to pass them on."""
    texts = [" ".join(f"w{i * j % 997}" for j in range(200)) for i in range(50)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    spilled = list(module._spilling(np.zeros(0, np.uint64), 64)(iter([batch])))
    assert sum(b.num_rows for b in spilled) == 64
    assert max(b.nbytes for b in spilled) < sum(b.nbytes for b in spilled) / 8


def test_no_documents(documents):
    assert phrases(documents([])).collect() == []
    assert phrases(documents([(1, None), (2, ", .")])).collect() == []
