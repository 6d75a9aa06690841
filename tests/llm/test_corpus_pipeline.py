from __future__ import annotations

import os
import random
from collections import defaultdict

from tokenizers import Tokenizer

from corpus_pipeline import COLUMNS, STAGES, known_language, mixed_sources, run, without_near_duplicates
from marquee.llm.packing import TOKENIZER
from marquee.llm.work import stored


def test_documents_stay_where_no_language_is_known(spark, documents):
    docs = documents([(1, "some words"), (2, None), (3, "12 + 3"), (4, "\u8a9e")])
    assert sorted((r["doc_id"], r["lang"]) for r in known_language(spark, docs, "").collect()) == [(1, "und"), (4, "und")]


def test_repeated_rows_and_rows_without_an_id(spark, documents):
    text, other = "one two three four five six seven", "a b c d e f g h"
    docs = documents([(1, text), (1, text), (2, text), (3, "x y z"), (None, other), (None, other), (None, "p q r s t u v")])
    kept = without_near_duplicates(spark, docs, "").collect()
    assert sorted(r["text"] for r in kept) == sorted([text, "x y z", other, "p q r s t u v"])
    assert len({r["doc_id"] for r in kept}) == 4 and None not in {r["doc_id"] for r in kept}


def test_different_texts_with_one_id_are_different_documents(spark, documents):
    one, other = "a b c d e f g h i j", "q r s t u v w x y z"
    kept = without_near_duplicates(spark, documents([(1, one), (2, one), (2, other)]), "").collect()
    assert sorted(r["text"] for r in kept) == [one, other]


def plain_kept(rows):
    """Texts that stay after the first three stages, by the rules in plain Python."""
    lines = defaultdict(set)
    for doc_id, text in rows:
        for line in text.split("\n"):
            lines[line.strip().lower()].add(doc_id)
    texts = set()
    for doc_id, text in rows:
        keep = [x for x in text.split("\n") if len(x) < 20 or len(lines[x.lower()]) < 3 or doc_id == max(lines[x.lower()])]
        texts.add("\n".join(keep))
    return texts - {""}


def test_whole_run(spark, tmp_path):
    """All five stages on made-up documents with near copies and a line that many share."""
    rng = random.Random(2)
    shared = "Read the terms of use of this page before you go on"
    rows = []
    for i in range(60):
        own = " ".join(rng.choice(("river", "stone", "cloud", "paper", "green")) + str(rng.randrange(50)) for _ in range(60))
        rows += [(3 * i, f"{own}\n{shared}"), (3 * i + 1, f"{own} again")]
    rows += [(500, "12 34"), (501, None)]
    kinds = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(d, t, "en", f"s{d % 4}", len(t or "")) for d, t in rows], kinds)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in STAGES[:3]:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == list(COLUMNS), name
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    # One of each pair stays, and the shared line alone makes the last document with it differ little.
    assert len(texts) == 60 and {d // 3 for d in texts} == set(range(60))
    assert set(texts.values()) <= plain_kept(rows[:-2]) and sum(shared in t for t in texts.values()) <= 1
    pieces = run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in pieces} < {d for d, _ in rows} and 35 < len({r["doc_id"] for r in pieces}) < 60
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    wanted = {tuple([*tokenizer.encode(t, add_special_tokens=False).ids, 2]) for t in plain_kept(rows[:-2])}
    assert {tuple(r["ids"]) for r in pieces} <= wanted
    assert max(r["offset"] + r["length"] for r in pieces) <= 1024


def test_no_documents(spark, documents):
    docs = documents([]).select(*COLUMNS)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, ""), "stage")
        assert docs.collect() == []


def test_mixing_takes_rows_without_an_id(spark, documents):
    docs = documents([(None, f"text {i}") for i in range(200)])
    assert 120 < mixed_sources(spark, docs, "").count() < 195
