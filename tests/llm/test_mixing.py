from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from marquee.llm import mixing
from marquee.llm.mixing import measured, mix_documents, rake
from marquee.llm.packing import TOKENIZER, tokenized
from marquee.llm.work import stored
from tests.conftest import data_dir
from tests.llm.conftest import ODD_TEXTS


def test_margins_meet_their_targets():
    have = {(s, l): 1000.0 * (i + 1) * (j + 2) for i, s in enumerate("abc") for j, l in enumerate("xy")}
    targets = [{"a": 3, "b": 4, "c": 5}, {"x": 1, "y": 1}]
    take = rake(have, targets, 0.5)
    total = sum(have.values()) / 2
    for margin, weights in enumerate(targets):
        for value, weight in weights.items():
            got = sum(n for cell, n in take.items() if cell[margin] == value)
            assert got == pytest.approx(total * weight / sum(weights.values()), rel=1e-4)
    assert all(take[c] <= have[c] for c in have)


def test_a_small_value_gives_all_it_has():
    take = rake({("a",): 10.0, ("b",): 990.0}, [{"a": 1, "b": 1}], 0.5)
    assert take == {("a",): pytest.approx(10.0), ("b",): pytest.approx(490.0)}


def test_documents_are_taken_by_weight(documents):
    docs = documents([(i, "some words here", "en", "big" if i % 10 else "small") for i in range(20_000)])
    targets = {"source": {"big": 0.8, "small": 0.2}}
    rows = mix_documents(measured(docs), targets, share=0.5).collect()
    got = Counter(r["source"] for r in rows)
    assert len(rows) == pytest.approx(10_000, rel=0.05)
    assert got["small"] / len(rows) == pytest.approx(0.2, rel=0.05)
    assert {r["doc_id"] for r in rows} == {r["doc_id"] for r in mix_documents(measured(docs), targets, share=0.5).collect()}


def test_odd_rows(documents):
    everything = mix_documents(measured(documents(ODD_TEXTS)), share=1.0).collect()
    assert Counter(r["doc_id"] for r in everything) == Counter(d for d, _ in ODD_TEXTS)
    assert mix_documents(measured(documents([]))).collect() == []


def test_tokens_are_those_of_packing(documents):
    docs = documents([(1, "unbelievable internationalisation"), (2, "\u4eca\u65e5\u306f\u3044\u3044\u5929\u6c17\u3067\u3059" * 200), (3, None)])
    pieces = tokenized(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), keep_ids=False)
    want = Counter()
    for r in pieces.collect():
        want[r["doc_id"]] += r["length"]
    assert {r["doc_id"]: r["n_tokens"] for r in measured(docs).collect()} == want
    assert want[2] > 1000


def test_every_source_counts_by_itself(documents):
    docs = measured(documents([(i, "some words here", "en", f"s{i % 300}") for i in range(6000)]))
    even = mix_documents(docs, share=0.5).collect()
    assert {r["source"] for r in even} == {f"s{i}" for i in range(300)}
    assert {round(r["probability"], 6) for r in even} == {0.5}
    aimed = mix_documents(docs, {"source": {"s7": 1.0, "s299": 1.0}}, share=0.005).collect()
    assert {r["source"] for r in aimed} == {"s7", "s299"}


def test_margins_hold_where_raking_takes_many_passes():
    """A thin link between two groups of cells slows raking down."""
    have = {("a", "x"): 1e6, ("b", "y"): 1e6, ("a", "y"): 300.0, ("c", "x"): 1e6, ("c", "z"): 400.0, ("b", "z"): 1e6}
    targets = [{value: 1 / 3 for value in "abc"}, {"x": 2 / 3 - 0.0004, "y": 1 / 6 + 0.0002, "z": 1 / 6 + 0.0002}]
    take = rake(have, targets, 0.2)
    total = 0.2 * sum(have.values())
    for margin, weights in enumerate(targets):
        got = {value: sum(n for cell, n in take.items() if cell[margin] == value) / total for value in weights}
        assert got == pytest.approx(weights, rel=1e-3)


def test_margins_that_exclude_each_other_still_give_a_mix():
    take = rake({("a", "x"): 100.0, ("b", "y"): 100.0}, [{"a": 1, "b": 3}, {"x": 1, "y": 1}], 0.5)
    assert take == pytest.approx({("a", "x"): 50.0, ("b", "y"): 50.0})


def test_default_margins_are_met_by_the_documents_taken(spark):
    documents = stored(measured(spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")), "measured")
    rows = documents.collect()
    chance = {r["doc_id"]: r["probability"] for r in mix_documents(documents, share=0.5, seed=1).collect()}
    cells = defaultdict(float)
    for r in rows:
        cells[r["source"], r["lang"], r["topic"]] += r["n_tokens"]
    take = rake(cells, [mixing.tempered(cells, i, 0.7) for i in range(3)], 0.5)
    for i, margin in enumerate(mixing.MARGINS):
        lifted = mixing.tempered(cells, i, 0.7)
        for value, weight in lifted.items():
            goal = 0.5 * sum(cells.values()) * weight / sum(lifted.values())
            stock = sum(n for cell, n in cells.items() if cell[i] == value)
            got = sum(n for cell, n in take.items() if cell[i] == value)
            assert got == pytest.approx(goal, rel=0.01) or got == pytest.approx(stock, rel=0.01) or stock > goal < got * 1.2
    assert all(chance[r["doc_id"]] == pytest.approx(take[c] / cells[c]) for r in rows if r["doc_id"] in chance for c in [(r["source"], r["lang"], r["topic"])])


def test_cells_in_tables_give_the_same_mix(documents, monkeypatch):
    docs = measured(documents([(i, "word " * (i % 7), "en" if i % 3 else "de", f"s{int(i**0.5) % 9}") for i in range(900)]))
    targets = {"source": {f"s{i}": i for i in range(9)}}
    monkeypatch.setattr(mixing, "CLOSE", 0.01)
    want = {r["doc_id"]: r["probability"] for r in mix_documents(docs, targets).collect()}
    monkeypatch.setattr(mixing, "IN_MEMORY", 0)
    got = {r["doc_id"]: r["probability"] for r in mix_documents(docs, targets).collect()}
    assert got == pytest.approx(want, rel=1e-9)
