from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from conftest import data_dir
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marquee.llm import packing
from marquee.llm.packing import TOKENIZER, WordIds, best_fit, packed_documents, packing_job
from tests.llm.conftest import ODD_TEXTS

FILE = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
PLAIN = Tokenizer.from_file(FILE)


def check_sequences(rows, most=1024):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= most
    return len(sequences)


def test_stored_documents_are_packed_whole(spark):
    folder = data_dir("sf0.01")
    rows = packing_job(spark, folder).collect()
    pieces = defaultdict(dict)
    for r in rows:
        pieces[r["doc_id"]][r["piece"]] = r
    texts = spark.read.parquet(folder + "/documents.parquet").select("doc_id", "text").collect()
    assert len(pieces) == len(texts)
    for doc_id, text in texts:
        ids = np.array([*PLAIN.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        found = [pieces[doc_id][i] for i in range(len(pieces[doc_id]))]
        assert sum(r["length"] for r in found) == len(ids)
        for r in found:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
        assert all(r["length"] == 1024 for r in found[1:])
    total = sum(r["length"] for r in rows)
    assert check_sequences(rows) <= -(-total // 1024) * 1.01 + 1


def test_odd_rows(documents):
    rows = packed_documents(documents(ODD_TEXTS), FILE).collect()
    check_sequences(rows)
    assert Counter(r["doc_id"] for r in rows if r["piece"] == 0) == Counter(d for d, _ in ODD_TEXTS)
    assert [r["ids"] for r in rows if r["doc_id"] == 1] == [[2]]
    assert packed_documents(documents([]), FILE).collect() == []


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(" \n\t\x0b\x1c  ab'sé1.,<|endoftext|>"), max_size=30))
def test_ids_of_words_are_those_of_the_text(text):
    want = PLAIN.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(WordIds(PLAIN).of_text(text), "<u4").tolist() == want


def test_ordinary_words_skip_the_splitting_of_the_tokenizer(monkeypatch):
    words = WordIds(PLAIN)
    seen = []
    monkeypatch.setattr(words, "ids", lambda text: seen.append(text) or WordIds.ids(words, text))
    text = "It's the gar\u00e7on, who paid 25 (or 30).\nThe <|endoftext|> of \u00bd caf\u00e9!"
    assert np.frombuffer(words.of_text(text), "<u4").tolist() == PLAIN.encode(text, add_special_tokens=False).ids
    assert sorted(seen) == [" <|endoftext|> \u00bd", "It's"]


def test_remembered_words_are_bounded(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 50)
    words = WordIds(PLAIN)
    for n in range(20):
        texts = ["", f"same word{n} " + " ".join(f"w{i}, again" for i in range(20 * n, 20 * n + 40)), None]
        want = [PLAIN.encode(text or "", add_special_tokens=False).ids for text in texts]
        ids, counts = words.of_texts(pa.array(texts))
        assert ids.tolist() == sum(want, [])
        assert counts.tolist() == words.counts(pa.array(texts)).tolist() == [len(w) for w in want]
        assert len(words.numbers) <= 50


def test_words_are_forgotten_after_a_task():
    class Source:
        value = PLAIN.to_str()

    for task, column in ((packing._tokenizing(Source, True, 1024), "text"), (packing._counting(Source), "_text")):
        batch = pa.record_batch({"doc_id": [1, 2], column: ["some words of a text", None]})
        assert sum(found.num_rows for found in task(iter([batch]))) == 2
        assert packing._loaded and not any(words.numbers or len(words.known) for words in packing._loaded.values())


def test_words_tokenized_in_parts(monkeypatch):
    monkeypatch.setattr(packing, "AT_ONCE", 3)
    words, lengths = WordIds(PLAIN), []
    monkeypatch.setattr(words, "ids_of_parts", lambda text: lengths.append(len(text.split())) or WordIds.ids_of_parts(words, text))
    text = "a text of eight words, which are tokenized apart"
    assert np.frombuffer(words.of_text(text), "<u4").tolist() == PLAIN.encode(text, add_special_tokens=False).ids
    assert sorted(lengths) == [2, 3, 3]


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 50), max_size=12))
def test_best_fit_places_every_rank_once(counts):
    rows, ranks = [], defaultdict(list)
    for length, first, last, sequence, offset in best_fit(counts, 32):
        for i in range(last - first + 1):
            ranks[length].append(first + i)
            rows.append({"sequence_id": sequence + i, "offset": offset, "length": length})
    assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(n)) for k, n in counts.items()}
    used = check_sequences(rows, 32)
    total = sum(k * n for k, n in counts.items())
    assert used <= 2 * total / 32 + 1  # no two sequences fit into one
