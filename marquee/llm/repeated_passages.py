"""Repeated passages, found through super-k-mers.

A window is a run of consecutive words.  Its minimiser is the smallest hash
among the short runs inside it, so equal windows have equal minimisers, and
neighbouring windows mostly share theirs.  Such neighbours form one super-k-mer,
which travels as one packed string of windows to the bucket of its minimiser.
Only windows in one bucket can be equal.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.work import Batches, long_lists, map_batches, mix, run_hashes, stored, texts, word_hashes
from marquee.sources.tables import read_table

WINDOW = 35
#: Words in the short runs that minimisers are taken from.
SHORT = 6
OWN = ["doc_id", "version"]


def super_kmers(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The minimiser of each super-k-mer, and the first window of each and the
    end of the last.

    Of equal minimisers in a window the first counts, and one occurrence makes one
    super-k-mer.  Equal windows have it at the same distance from their start, so
    one super-k-mer never holds the same window twice.
    """
    short = min(SHORT, window)
    low = run_hashes(words, short)
    place = np.arange(len(low), dtype=np.int32)
    wide, size = window - short + 1, 1
    while size < wide:
        step = min(size, wide - size)
        right = low[step:] < low[:-step]
        low, place = np.where(right, low[step:], low[:-step]), np.where(right, place[step:], place[:-step])
        size += step
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    return low[starts], np.append(starts, len(low))


def _finding(window: int) -> Callable[[Batches], Batches]:
    def found(batches):
        for batch in batches:
            keys, rows = [np.empty((2, 0), np.uint64)], [np.empty((3, 0), np.int64)]
            for row, text in enumerate(texts(batch)):
                words = word_hashes(text or b"")
                if len(words) >= window:
                    key, bounds = super_kmers(words, window)
                    string = np.add.reduceat(mix(run_hashes(words, window)), bounds[:-1])
                    keys.append(np.stack([key, string]))
                    rows.append(np.stack([np.full(len(key), row), bounds[:-1], np.diff(bounds)]))
            row, *places = np.concatenate(rows, axis=1)
            own = [batch.column(name).take(pa.array(row)) for name in OWN]
            key, string = (pa.array(k.view(np.int64)) for k in np.ascontiguousarray(np.concatenate(keys, axis=1)))
            places = [pa.array(p, pa.int32()) for p in places]
            yield pa.RecordBatch.from_arrays([key, string, *own, *places], ["minimiser", "string", *OWN, "first", "size"])

    return found


def _packing(window: int) -> Callable[[Batches], Batches]:
    def packed(batches):
        for batch in batches:
            keys, rows, firsts, strings = [], [], [], []
            for row, (text, starts) in enumerate(zip(texts(batch), batch.column("firsts"))):
                words = word_hashes(text or b"")
                key, bounds = super_kmers(words, window)
                windows = run_hashes(words, window)
                for i in np.searchsorted(bounds, np.sort(starts.values.to_numpy())):
                    keys.append(key[i])
                    rows.append(row)
                    firsts.append(bounds[i])
                    strings.append(windows[bounds[i] : bounds[i + 1]])
            own = [batch.column(name).take(pa.array(rows, pa.int64())) for name in OWN]
            key = pa.array(np.array(keys, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [key, *own, pa.array(firsts, pa.int32()), long_lists(strings)], ["minimiser", *OWN, "first", "windows"]
            )

    return packed


def _removing(window: int) -> Callable[[Batches], Batches]:
    def kept(batches):
        for batch in batches:
            left, totals, removed = [], [], []
            for text, repeats in zip(texts(batch), batch.column("repeats")):
                words = (text or b"").split()
                change = np.zeros(len(words) + 1, np.int64)
                if repeats.is_valid:
                    first, size = (repeats.values.field(name).to_numpy() for name in ("first", "size"))
                    np.add.at(change, first, 1)
                    np.subtract.at(change, first + size - 1 + window, 1)
                stays = np.cumsum(change)[:-1] == 0
                totals.append(len(words))
                removed.append(len(words) - int(stays.sum()))
                left.append(b" ".join(words if not removed[-1] else [words[i] for i in np.flatnonzero(stays)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(left, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "kept_text", "n_words", "n_removed"],
            )

    return kept


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word that lies in a run of ``window`` words found twice.

    Words are separated by ASCII white space and compared as they are.  A run
    counts as found twice if it also starts anywhere else, in the same document
    or another one; all its occurrences are removed.  Returns a row per document
    with ``doc_id``, ``kept_text`` (the other words, joined by one space),
    ``n_words`` and ``n_removed``.

    Null texts have no words.  Rows that repeat a doc_id are documents of their
    own, so exact repeats remove each other's long runs.  Rows without a doc_id
    stay whole and count nowhere.

    Super-k-mers are compared by a hash of their string first.  Where a minimiser
    occurs once, nothing is repeated; where all its strings are equal, they are
    repeated as a whole.  Only the others are packed and their windows counted.
    Counts are summed up before rows move and are joined back to the places, so a
    passage shared by very many documents is never gathered in one task.
    """
    documents = documents.select("doc_id", "text", F.hash("text").alias("version"))
    named = documents.where("doc_id is not null and text is not null")
    own = "doc_id long, version int, first int"
    found = stored(map_batches(named, _finding(window), f"minimiser long, string long, {own}, size int"), "super-k-mers")
    again = found.groupBy("minimiser").agg(F.count("*").alias("n"), F.min("string").alias("low"), F.max("string").alias("high"))
    again = again.where("n > 1").select("minimiser", (F.col("low") == F.col("high")).alias("equal"))
    again = found.drop("string").join(again, "minimiser")
    places = again.groupBy(*OWN).agg(
        F.collect_set(F.when(F.col("equal"), F.struct("first", "size"))).alias("whole"),
        F.collect_set(F.when(~F.col("equal"), F.col("first"))).alias("firsts"),
    )
    places = stored(places, "places")
    kinds = f"minimiser long, {own}, windows array<long>"
    suspects = places.where("size(firsts) > 0").select(*OWN, "firsts")
    strings = stored(map_batches(named.join(suspects, OWN), _packing(window), kinds), "packed")
    windows = strings.select("minimiser", *OWN, F.posexplode("windows").alias("place", "window"), "first")
    counts = strings.groupBy("minimiser", "windows").agg(F.count("*").alias("n"))
    counts = counts.select("minimiser", F.explode("windows").alias("window"), "n").groupBy("minimiser", "window").agg(F.sum("n").alias("n"))
    # Stored, so that Spark can split the places of a very common window over tasks.
    repeated = stored(counts.where("n > 1").select("minimiser", "window"), "repeated")
    single = windows.join(repeated, ["minimiser", "window"])
    single = single.select(*OWN, F.struct((F.col("first") + F.col("place")).alias("first"), F.lit(1).alias("size")).alias("repeat"))
    repeats = places.select(*OWN, F.explode("whole").alias("repeat")).union(single)
    repeats = repeats.groupBy(*OWN).agg(F.collect_set("repeat").alias("repeats"))
    return map_batches(
        documents.join(repeats, OWN, "left").select("doc_id", "text", "repeats"),
        _removing(window),
        "doc_id long, kept_text string, n_words long, n_removed long",
    )


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each stored document loses, and a digest of the others."""
    found = remove_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
