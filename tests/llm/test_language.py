from __future__ import annotations

import gc
import math

import pyarrow as pa
from conftest import data_dir

from marquee.llm import language
from marquee.llm.language import ContextTrees, WordCodes, language_job, learn_languages, predict_language
from marquee.llm.work import map_batches
from tests.llm.conftest import ODD_TEXTS

ENGLISH = "the weather was rather nice and they went there with their brother"
GERMAN = "das wetter war recht schön und sie gingen mit ihrem bruder dorthin"


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    docs = spark.read.parquet(folder + "/documents.parquet").select("doc_id", "lang")
    rows = language_job(spark, folder).join(docs, "doc_id").where("held_out and lang is not null and lang_pred <> 'und'").collect()
    assert len(rows) > 1000
    assert sum(r["lang"] == r["lang_pred"] for r in rows) / len(rows) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_code_lengths_are_those_of_a_probability():
    trees = ContextTrees({"en": [ENGLISH], "de": [GERMAN]})
    # In every context, the codes of all 256 bytes leave no more than a probability of 1.
    for context in [b"", b" ", b" w", b" the", b"weat", b"zzzz"]:
        codes = [trees.bits(trees.code(context + bytes([b]))) for b in range(256)]
        for language in range(2):
            assert 0.3 < sum(2 ** -c[language] for c in codes) <= 1.01
    assert math.isclose(trees.bits(trees.code(b" t"))[1], -math.log2(4 / 18), abs_tol=2e-3)


def test_code_lengths_of_very_long_words_add_up():
    trees = ContextTrees({"en": [ENGLISH], "de": [GERMAN]})
    one, two, many = (WordCodes(trees).of_text("qxz" * n) for n in (10, 11, 300_000))
    for language in range(2):
        assert math.isclose(many[language], one[language] + (two - one)[language] * 299_990, rel_tol=1e-9)
    assert many[2] == 1


def test_odd_rows(documents):
    labelled = documents([(1, ENGLISH, "en", "s"), (2, GERMAN, "de", "s"), (3, None, "en", "s"), (4, "x", None, "s")])
    trees = learn_languages(labelled)
    assert trees.languages == ["de", "en"]
    rows = predict_language(documents([*ODD_TEXTS, (20, "12 + 3 !!"), (21, "THE BROTHER"), (22, "der bruder")]), trees).collect()
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in rows}
    assert len(rows) == len(ODD_TEXTS) + 3
    assert got[1] == got[2] == got[3] == got[20] == ("und", 0.0)
    assert got[21][0] == "en" and got[22][0] == "de"


def test_long_texts_teach_their_language(documents):
    labelled = documents([(1, ENGLISH, "en", "s"), (2, "1 " * 9000 + (GERMAN + " ") * 2000 + "2 " * 9000, "de", "s")])
    trees = learn_languages(labelled)
    assert trees.languages == ["de", "en"]
    assert [r["lang_pred"] for r in predict_language(documents([(1, "der bruder")]), trees).collect()] == ["de"]


def test_words_are_forgotten_after_a_task():
    class Model:
        value = ContextTrees({"en": [ENGLISH], "de": [GERMAN]})

    batch = pa.record_batch({"_text": [ENGLISH, GERMAN]})
    assert [b.column("lang_pred").to_pylist() for b in language._predicting(Model)(iter([batch]))] == [["en", "de"]]
    gc.collect()
    assert not [o for o in gc.get_objects() if type(o) is WordCodes and o.trees is Model.value]


def test_kept_texts_go_to_the_tasks_once(documents, monkeypatch):
    sent = []
    monkeypatch.setattr(language, "map_batches", lambda rows, *rest: sent.append(rows.columns) or map_batches(rows, *rest))
    trees = ContextTrees({"en": [ENGLISH], "de": [GERMAN]})
    found = predict_language(documents([(1, "der bruder"), (2, None)]), trees, ("doc_id", "text"))
    assert sent == [["doc_id", "text"]]
    assert sorted((r["doc_id"], r["text"], r["lang_pred"]) for r in found.collect()) == [(1, "der bruder", "de"), (2, None, "und")]


def test_nothing_learned(documents):
    trees = learn_languages(documents([]))
    assert [r["lang_pred"] for r in predict_language(documents([(1, "a")]), trees).collect()] == ["und"]
    assert predict_language(documents([]), trees).collect() == []
