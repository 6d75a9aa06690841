"""Near-duplicate documents by circulant MinHash.

A document's set holds its runs of a few consecutive words.  Two permutations
give its whole signature: the first scatters the set over a ring of 2**32
places, the second ranks the places, and each coordinate is the lowest rank
after the ring has been turned one step further.  Documents that agree in a
band of coordinates become candidates; links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.blocks import CELL, each_cell, first_met, in_cells, lists, sides
from marquee.llm.components import connected_components
from marquee.llm.work import Batches, long_lists, map_batches, mix, run_hashes, stored, texts, word_hashes
from marquee.sources.tables import read_table

#: A pair with similarity 0.8 shares no band once in about 150,000 times.
BANDS, ROWS = 30, 5
#: Signatures of similar sets agree in a share less by this once in 400,000 times.
MARGIN = 0.15
#: Coordinates of which pairs that pass are compared the lowest byte, and the share
#: less by which the signatures of similar sets agree in these once in a million times.
FINE, FINE_MARGIN = 1024, 0.06
TURN = np.uint32(0x9E3779B1)
#: Places ranked at a time, so that they stay in the processor's cache.
BLOCK = 512


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """The sorted hashes of a text's distinct runs of ``words`` words.

    A shorter text counts as one run; one without words has none.
    """
    found = word_hashes((text or b"").lower())
    return np.unique(run_hashes(found, min(words, len(found)))) if len(found) else found


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """The circulant MinHash signature of a set that isn't empty."""
    places = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    turns = np.arange(coordinates, dtype=np.uint32)[:, None] * TURN
    lowest = np.full(coordinates, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(places), BLOCK):
        ranks = places[start : start + BLOCK] + turns
        ranks *= np.uint32(0x85EBCA6B)
        ranks ^= ranks >> np.uint32(15)
        ranks *= np.uint32(0xC2B2AE35)
        np.minimum(lowest, ranks.min(axis=1), out=lowest)
    return lowest


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """One key per band; keys of different bands never stand for each other."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in lowest.reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = mix(keys + column)
    return keys


def _sketcher(words: int) -> Callable[[Batches], Batches]:
    def sketches(batches):
        for batch in batches:
            sizes, first, second, keys = [], [], [], []
            for text in texts(batch):
                shingles = shingle_set(text, words)
                sizes.append(len(shingles))
                one, other = set_hashes(shingles) if len(shingles) else (0, 0)
                first.append(one)
                second.append(other)
                keys.append(band_keys(signature(shingles, BANDS * ROWS)) if len(shingles) else shingles)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()), long_lists(keys)],
                ["doc_id", "text_hash", "n_shingles", "set_a", "set_b", "bands"],
            )

    return sketches


def set_hashes(shingles: np.ndarray) -> tuple[int, int]:
    """Two hashes of a set, which with its size stand for the set."""
    return int(shingles.sum().view(np.int64)), int(mix(shingles ^ np.uint64(BANDS)).sum().view(np.int64))


def _set_maker(words: int) -> Callable[[Batches], Batches]:
    def sets(batches):
        for batch in batches:
            found = [shingle_set(t, words) for t in texts(batch)]
            # Another text of the same document belongs to another class.
            own = [i for i, known in enumerate(batch.column("set_a").to_pylist()) if len(found[i]) and set_hashes(found[i])[0] == known]
            nodes = batch.column("node").take(pa.array(own, pa.int64()))
            yield pa.RecordBatch.from_arrays([nodes, long_lists([found[i] for i in own])], ["node", "shingles"])

    return sets


def _fine_signatures(batches: Batches) -> Batches:
    """The lowest bytes of long signatures of sets, and the bands they begin with."""
    for batch in batches:
        bands, fine = [], []
        for shingles in batch.column("shingles"):
            lowest = signature(shingles.values.to_numpy().view(np.uint64), FINE)
            bands.append(band_keys(lowest[: BANDS * ROWS]))
            fine.append(lowest.astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("node"), long_lists(bands), pa.array(fine, pa.binary())], ["node", "bands", "fine"])


def _alike(similar: float) -> Callable[[Batches], Batches]:
    """The pairs of a cell that stand in different groups and whose signatures
    agree as those of sets with a similarity of ``similar`` do."""

    def compare(rows: pa.Table) -> dict[str, np.ndarray]:
        fine = np.frombuffer(b"".join(rows.column("fine").to_pylist()), np.uint8).reshape(len(rows), FINE)
        ranks, nodes, groups = fine[:, : BANDS * ROWS], rows.column("node").to_numpy(), rows.column("component").to_numpy()
        a, b = sides(rows)
        same = np.zeros((len(a), len(b)), np.uint8)
        for start in range(0, ranks.shape[1], max(1, 1_000_000 // same.size)):
            part = ranks[:, start : start + max(1, 1_000_000 // same.size)]
            same += (part[a][:, None] == part[b][None]).sum(axis=2, dtype=np.uint8)
        i, j = np.nonzero((same >= (similar - MARGIN) * ranks.shape[1]) & (groups[a][:, None] != groups[b][None]))
        i, j = a[i], b[j]
        if a is b:
            i, j = i[i < j], j[i < j]
        close = np.zeros(len(i), bool)
        for start in range(0, len(i), 1000):
            part = slice(start, start + 1000)
            close[part] = np.count_nonzero(fine[i[part]] == fine[j[part]], axis=1) >= (similar - FINE_MARGIN) * FINE
        i, j = i[close], j[close]
        met = first_met(lists(rows, "bands"), i, j, rows.column("key")[0].as_py())
        x, y = nodes[i[met]], nodes[j[met]]
        return {"a": np.minimum(x, y), "b": np.maximum(x, y)}

    return each_cell(compare)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    a, b = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(a, "a").join(b, "b")
        .select("a", "b", both.alias("both"), (F.size("set_a") + F.size("set_b")).alias("sizes"))
        .where(100 * F.col("both") >= percent * (F.col("sizes") - F.col("both")))
        .select("a", "b")
    )


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar sets of word runs.

    Words are separated by ASCII white space and compared without the case of
    A-Z.  Two documents are linked if their sets' intersection is at least
    ``percent`` hundredths of their union.  Returns a row per document:
    ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (smallest
    doc_id reachable over links) and ``kept`` (whether that is its own).

    Null and empty texts have an empty set and are linked with nothing.  Rows
    that repeat a doc_id each get a row, grouped by their own text, and are kept if
    the group is named after them; ``text_hash`` (``xxhash64`` of the text) tells them apart.  Rows without a doc_id are linked with
    nothing and kept.  Only the columns ``doc_id`` and ``text`` are read.

    Equal sets are joined to one class first.  In every bucket the classes are
    compared with the smallest one.  Where this leaves several groups in a bucket,
    the signatures of their members are compared in blocks, and pairs that agree
    well enough are confirmed too.  So a large group of copies costs a few rows per
    document, and every candidate pair is compared or already in one group.
    """
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    rows = stored(
        map_batches(documents, _sketcher(words), "doc_id long, text_hash long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches"
    )
    known = rows.where("n_shingles > 0 and doc_id is not null")
    same = ["set_a", "set_b", "n_shingles"]
    classes = known.groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands"))
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "classes")
    members = classes.select("node", "first_id", "n_shingles", F.explode("bands").alias("key"))
    # The smallest document of a bucket is often the one that the others were copied from.
    shared = members.groupBy("key").agg(F.min(F.struct("first_id", "node", "n_shingles")).alias("least"), F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared.drop("n"), "key").select("key", "node", "n_shingles", "least"), "buckets")

    near_sizes = "100 * least(n_a, n_b) >= {0} * greatest(n_a, n_b)".format(percent)
    stars = members.select(
        F.col("least.node").alias("a"), F.col("node").alias("b"), F.col("least.n_shingles").alias("n_a"), F.col("n_shingles").alias("n_b")
    )
    stars = stored(stars.where("a <> b").where(near_sizes).select("a", "b").distinct(), "pairs")
    candidates = classes.join(members.select("node").distinct(), "node").select(F.col("first_id").alias("doc_id"), "node", "set_a")
    sets = stored(map_batches(documents.join(candidates, "doc_id"), _set_maker(words), "node long, shingles array<long>"), "sets")
    links = stored(_confirmed(stars, sets, percent), "links")
    groups = connected_components(links)

    placed = members.join(groups, "node", "left").select("key", "node", "n_shingles", F.coalesce("component", "node").alias("component"))
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("key").agg(F.count("*").alias("parts")).where("parts > 1").select("key")
    split = stored(placed.join(mixed, "key").select("key", "node", "component"), "split")
    left = sets.join(split.select("node").distinct(), "node", "left_semi")
    known = stored(map_batches(left, _fine_signatures, "node long, bands array<long>, fine binary"), "signatures").dropDuplicates(["node"])
    cells = in_cells(split).join(known, "node").repartition(*CELL).sortWithinPartitions(*CELL)
    rest = map_batches(cells, _alike(percent / 100), "a long, b long").join(stars, ["a", "b"], "left_anti")
    groups = connected_components(links.union(_confirmed(rest, sets, percent)))

    # A group is named after its smallest document.
    linked = stored(groups.join(classes.select("node", "first_id"), "node"), "linked")
    names = stored(linked.groupBy("component").agg(F.min(F.struct("first_id", "node")).alias("name")), "names")
    named = linked.join(names, "component").select("node", "name")
    leads = F.coalesce(F.col("name.node") == F.col("node"), F.lit(True))
    of_class = classes.join(named, "node", "left").select(*same, F.coalesce("name.first_id", "first_id").alias("component_id"), leads.alias("leads"))
    found = rows.drop("bands").join(of_class, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    found = found.select("doc_id", "n_shingles", component.alias("component_id"), "leads", "text_hash")
    kept = (F.col("doc_id") == F.col("component_id")) & F.coalesce("leads", F.lit(True))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(kept, F.lit(True)).alias("kept"), "text_hash")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all stored documents, by runs of four words."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4)
