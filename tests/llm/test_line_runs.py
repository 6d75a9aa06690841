from __future__ import annotations

import hashlib
from collections import defaultdict

from conftest import data_dir

from marquee.llm.line_runs import LineRuns, drop_repeated_lines, repeated_lines_job
from tests.llm.conftest import ODD_TEXTS


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))


def brute_force(rows):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


def test_stored_documents_match_a_plain_count(spark):
    folder = data_dir("sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(folder + "/documents.parquet").select("doc_id", "text").collect()]
    got = {r["doc_id"]: tuple(r)[1:] for r in repeated_lines_job(spark, folder).collect()}
    assert got == brute_force(rows)


def test_case_blanks_and_repeats_within_a_document(documents):
    line = "A line that is long enough É"
    rows = [(1, line), (2, f"\t{line.replace('A', 'a')} \nx"), (3, f"{line}\n{line}\nshort"), (4, line.replace("É", "é")), (5, "")]
    got = {r["doc_id"]: (r["kept_text"], r["n_lines"], r["n_dropped"], r["key"]) for r in drop_repeated_lines(documents(rows)).collect()}
    assert got[1] == ("", 1, 1, "k") and got[2] == ("x", 2, 1, "k")
    assert got[3] == (rows[2][1], 3, 0, "k") and got[4] == (rows[3][1], 1, 0, "k") and got[5] == ("", 1, 0, "k")


def test_odd_rows_stay_whole(documents):
    got = drop_repeated_lines(documents(ODD_TEXTS)).collect()
    assert sorted(r["kept_text"] for r in got) == sorted(t or "" for _, t in ODD_TEXTS)
    assert drop_repeated_lines(documents([])).collect() == []


def test_runs_hold_each_line_once_and_are_merged(spark):
    runs = LineRuns()
    for n in range(5):
        batch = spark.createDataFrame([(x, 0) for x in range(n, n + 3)], "hash_a long, hash_b long")
        new = runs.unseen(batch)
        assert {r["hash_a"] for r in new.collect()} == ({0, 1, 2} if n == 0 else {n + 2})
        runs.add(new)
    assert [len(level) for level in runs.levels] == [2, 1]
    assert sum(run.count() for level in runs.levels for run in level) == 7
