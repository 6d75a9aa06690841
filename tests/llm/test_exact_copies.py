from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from marquee.llm.exact_copies import Trie, exact_copies, exact_copies_job
from tests.conftest import data_dir
from tests.llm.conftest import ODD_TEXTS


def plain_groups(rows):
    """The expected rows, without ``kept``, by grouping texts in a dictionary."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


def check(found, rows):
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found), key=str) == plain_groups(rows)
    kept = [r for r in found if r["kept"]]
    assert all(r["doc_id"] == r["keep_id"] for r in kept)
    assert len(kept) == len({r["text_sha256"] for r in found}) == len({r["text_sha256"] for r in kept})


def test_trie_finds_every_text_again():
    rng = random.Random(4)
    trie, ends = Trie(), {}
    for _ in range(5000):
        text = bytes(rng.choice(b"ab") for _ in range(rng.randrange(12)))
        assert ends.setdefault(text, trie.place(text)) is trie.place(text)
    for text, node in ends.items():
        node.found = text
    assert {text: node.found for text, node in trie.below(trie.root) if node.found is not None} == {t: t for t in ends}


def test_trie_gives_up_subtrees_but_never_all():
    trie = Trie()
    texts = [b"same start " + bytes([65 + i % 26]) * (1 + i) for i in range(200)]
    for text in texts:
        trie.place(text).found = text
    left = []
    while part := trie.give_up_subtree():
        left += part
    stay = [text for text, node in trie.below(trie.root) if node.found is not None]
    assert len(stay) == 1 and sorted(stay + [t for t, _ in left]) == sorted(texts)
    assert all(text == found for text, found in left)
    assert all(trie.place(text) is None for text, _ in left)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_documents_match_a_dictionary(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(data_dir(folder) + "/documents.parquet").select("doc_id", "text").collect()]
    check(exact_copies_job(spark, data_dir(folder)).collect(), rows)


@pytest.mark.parametrize("most_bytes", [1 << 20, 40])
def test_odd_rows_and_small_tries(documents, most_bytes):
    rng = random.Random(6)
    rows = [*ODD_TEXTS, (None, "one"), (None, None), (None, "no id at all"), (None, "no id  at all"), (30, " one"), (31, "one\n"), (32, "\tone")]
    rows += [(100 + i, "begins alike " + rng.choice("abcdefgh") * rng.randrange(1, 9)) for i in range(150)]
    check(exact_copies(documents(rows).repartition(5), most_bytes).collect(), rows)


def test_no_documents(documents):
    assert exact_copies(documents([])).collect() == []
