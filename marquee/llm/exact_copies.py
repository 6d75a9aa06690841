"""Exact copies of texts, found in Patricia tries.

A trie holds whole texts: each edge a stretch of bytes, each text the end of one
path, where the smallest id of the rows with that text is kept as its owner.  Every
task first puts the rows it reads into a trie of its own, so a text leaves it once
however many copies it saw.  Texts are then dealt by length and hash, so equal ones
meet in one trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.work import Batches, map_batches, stored, texts
from marquee.sources.tables import read_table

#: Bytes of text in one trie before it leaves a subtree to a later pass, and the
#: bytes that are meant for one.
MOST_BYTES, SHARE_BYTES = 128 << 20, 32 << 20


class Node:
    """The end of an edge: its bytes, the edges that follow and, where a text ends
    here, what is known about it.  ``edges`` is None where the subtree was given up."""

    __slots__ = ("label", "edges", "found")

    def __init__(self, label: bytes) -> None:
        self.label, self.edges, self.found = label, {}, None


class Trie:
    """A compressed radix trie of byte strings."""

    def __init__(self) -> None:
        self.root, self.size = Node(b""), 0

    def place(self, text: bytes) -> Node | None:
        """The node at which a text ends, made if it is new; None if it belongs to
        a subtree that was given up."""
        node, at = self.root, 0
        while at < len(text):
            child = node.edges.get(text[at])
            if child is None:
                child = node.edges[text[at]] = Node(text[at:])
                self.size += len(child.label)
                return child
            if not text.startswith(child.label, at):
                child = node.edges[text[at]] = self._split(child, text, at)
            if child.edges is None:
                return None
            node, at = child, at + len(child.label)
        return node

    @staticmethod
    def _split(child: Node, text: bytes, at: int) -> Node:
        """Cut an edge where the text leaves it."""
        label, low, high = child.label, 0, min(len(child.label), len(text) - at)
        while low < high:
            middle = (low + high + 1) // 2
            if text.startswith(label[low:middle], at + low):
                low = middle
            else:
                high = middle - 1
        above = Node(label[:low])
        above.edges[label[low]] = child
        child.label = label[low:]
        return above

    def nodes(self) -> Iterator[Node]:
        """All nodes, each before those below it."""
        waiting = [self.root]
        while waiting:
            yield (node := waiting.pop())
            waiting += (node.edges or {}).values()

    def below(self, top: Node, path: bytes = b"") -> Iterator[tuple[bytes, Node]]:
        """The nodes of a subtree, each before those below it, with their texts."""
        waiting = [(path, top)]
        while waiting:
            path, node = waiting.pop()
            yield path, node
            waiting += [(path + child.label, child) for child in (node.edges or {}).values()]

    def give_up_subtree(self) -> list[tuple[bytes, object]]:
        """Forget about half of the trie: the texts of the largest subtree that
        holds no more than that, or of the largest text.  One text always stays."""
        sizes: dict[Node, tuple[int, int]] = {}  # texts that end in a subtree, and its bytes
        for node in reversed(list(self.nodes())):
            below = [sizes[child] for child in (node.edges or {}).values()]
            sizes[node] = sum(n for n, _ in below) + (node.found is not None), sum(b for _, b in below) + len(node.label)
        every = sizes[self.root][0]
        if every < 2:
            return []
        path, node = b"", self.root
        while sizes[node][0] == every or 2 * sizes[node][1] > self.size:
            live = [child for child in node.edges.values() if sizes[child][0]]
            if not live:
                break
            node = max(live, key=lambda child: sizes[child][1])
            path += node.label
        texts = [(text, end.found) for text, end in self.below(node, path) if end.found is not None]
        self.size -= sizes[node][1] - len(node.label)
        node.edges = node.found = None
        return texts


def _normal(text: bytes | None) -> bytes:
    """A text with each stretch of ASCII white space as one space."""
    words = (text or b"").split()
    if not words:
        return b" " if text else b""
    return b" " * text[:1].isspace() + b" ".join(words) + b" " * text[-1:].isspace()


def _reading() -> Callable[[Batches], Batches]:
    def rows(trie: Trie, first: int) -> pa.RecordBatch:
        ends = [(text, node.found) for text, node in trie.below(trie.root) if node.found]
        ids = [sorted(found, key=lambda i: (i is None, i)) for _, found in ends]
        return pa.RecordBatch.from_pydict(
            {
                "class": pa.array(range(first, first + len(ends)), pa.int64()),
                "doc_ids": pa.array(ids, pa.list_(pa.int64())),
                "size": pa.array([len(text) for text, _ in ends], pa.int64()),
                "hash": pa.array([xxhash.xxh64_intdigest(text) >> 1 for text, _ in ends], pa.int64()),
                "text": pa.array([text for text, _ in ends], pa.binary()),
            }
        )

    def read(batches):
        trie, first, rows_in = Trie(), TaskContext.get().partitionId() << 33, 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
                node = trie.place(_normal(text))
                node.found = node.found or []
                node.found.append(doc_id)
                rows_in += 1
                if trie.size > SHARE_BYTES or rows_in == 100_000:
                    yield (done := rows(trie, first))
                    trie, first, rows_in = Trie(), first + len(done), 0
        yield rows(trie, first)

    return read


def _owning(most: int) -> Callable[[Batches], Batches]:
    def rows(ends: list[tuple[bytes | None, dict]], left: bool) -> pa.RecordBatch:
        columns = {name: [end[name] for _, end in ends] for name in ("classes", "keep_id", "keeper", "n", "size", "hash", "sha256")}
        kinds = [pa.list_(pa.int64()), *[pa.int64()] * 5, pa.string()]
        arrays = [pa.array(column, kind) for column, kind in zip(columns.values(), kinds)]
        return pa.RecordBatch.from_arrays([*arrays, pa.array([text if left else None for text, _ in ends], pa.binary())], [*columns, "text"])

    def owners(batches):
        trie = Trie()
        for batch in batches:
            left = []
            for row in zip(texts(batch), batch.select(["classes", "keep_id", "keeper", "n", "size", "hash"]).to_pylist()):
                text, new = row
                node = trie.place(text)
                if node is None:
                    left.append((text, new | {"sha256": None}))
                elif node.found is None:
                    node.found = new | {"sha256": hashlib.sha256(text).hexdigest()}
                else:
                    old = node.found
                    old["classes"] += new["classes"]
                    old["n"] += new["n"]
                    order = lambda end: (end["keep_id"] is None, end["keep_id"], end["keeper"])
                    if order(new) < order(old):
                        old["keep_id"], old["keeper"] = new["keep_id"], new["keeper"]
                if trie.size > most:
                    left += trie.give_up_subtree()
            if left:
                yield rows(left, True)
        ends = [(None, node.found) for node in trie.nodes() if node.found]
        for start in range(0, len(ends), 10_000):
            yield rows(ends[start : start + 10_000], False)

    return owners


def exact_copies(documents: DataFrame, most_bytes: int = MOST_BYTES) -> DataFrame:
    """Group documents whose texts are equal but for the amount of white space.

    Each stretch of ASCII white space counts as one space, and a null text as an
    empty one.  Returns a row per document: ``doc_id``, ``keep_id`` (the smallest
    doc_id with that text), ``group_size`` (rows with that text), ``kept`` (whether
    this is the row that stays, one in each group) and ``text_sha256`` (of the text
    with single spaces).

    Rows that repeat a doc_id count one by one.  Rows without a doc_id belong to
    their group too, and one of them stays only where none has an id.

    What a task knows of a group is one row, so a text with very many copies stays
    small on its way.  A trie that grows past ``most_bytes`` gives up a subtree,
    whose texts are dealt again in a further pass; results don't depend on it.
    """
    kinds = "class long, doc_ids array<long>, size long, hash long, text binary"
    classes = stored(map_batches(documents.select("doc_id", "text"), _reading(), kinds), "classes")
    total = classes.agg(F.sum("size")).first()[0] or 0
    parts = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // SHARE_BYTES)
    waiting = classes.select(
        F.array("class").alias("classes"), F.get("doc_ids", F.lit(0)).alias("keep_id"), F.col("class").alias("keeper"),
        F.size("doc_ids").cast("long").alias("n"), "size", "hash", "text",
    )
    kinds = "classes array<long>, keep_id long, keeper long, n long, size long, hash long, sha256 string, text binary"
    owned = []
    while True:
        found = stored(map_batches(waiting.repartition(parts, "size", "hash"), _owning(most_bytes), kinds), "owners")
        owned.append(found.where("text is null").drop("text"))
        waiting, parts = found.where("text is not null").drop("sha256"), 2 * parts
        if waiting.isEmpty():
            break
    owners = reduce(DataFrame.union, owned).withColumn("class", F.explode("classes"))
    rows = classes.select("class", "doc_ids").join(owners, "class").select("*", F.posexplode("doc_ids").alias("place", "doc_id"))
    kept = (F.col("class") == F.col("keeper")) & (F.col("place") == 0)
    return rows.select("doc_id", "keep_id", F.col("n").alias("group_size"), kept.alias("kept"), F.col("sha256").alias("text_sha256"))


def exact_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which stored documents are copies of which."""
    return exact_copies(read_table(spark, folder, "documents"))
