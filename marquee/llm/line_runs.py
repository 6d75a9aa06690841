"""Repeated lines, dropped by levelled sorted runs of line hashes.

The store of lines seen so far is a list of runs: tables of line hashes, each
sorted, none holding a line of another.  A new batch is joined against the runs
to find the lines they lack, and adds those as a run of its own.  Once a level
holds ``FANOUT`` runs, they are merged into one run of the next level, so a
line is rewritten only as often as there are levels.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.work import stored
from marquee.sources.tables import read_table

BATCHES = 4
FANOUT = 3
BLANKS = " \t\n\x0b\f\r"
LINE = ["hash_a", "hash_b"]


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    line = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(line) == F.char_length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, string.ascii_uppercase, string.ascii_lowercase))


class LineRuns:
    """The lines seen so far, as sorted runs in levels."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = [[]]

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose hashes no run holds."""
        runs = [run for level in self.levels for run in level]
        return reduce(lambda left, run: left.join(run, LINE, "left_anti"), runs, lines)

    def add(self, lines: DataFrame) -> None:
        """Keep lines that no run holds yet as a new run, and merge full levels."""
        self._put(lines.select(*LINE).distinct(), 0)

    def _put(self, lines: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(lines.repartition(*LINE).sortWithinPartitions(*LINE), "run"))
        if len(self.levels[level]) == FANOUT:
            full, self.levels[level] = self.levels[level], []
            self._put(reduce(DataFrame.union, full), level + 1)


def _last_holders(lines: DataFrame) -> DataFrame:
    """The largest doc_id that holds each line, found batch by batch from the
    largest ids down: what the runs lack has its last holder in this batch."""
    cuts = lines.approxQuantile("doc_id", [i / BATCHES for i in range(1, BATCHES)], 0.01) if BATCHES > 1 else []
    edges = [None, *sorted({int(c) for c in cuts}), None]
    runs, found = LineRuns(), []
    for low, high in reversed(list(zip(edges, edges[1:]))):
        batch = lines
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        found.append(stored(runs.unseen(batch).groupBy(*LINE).agg(F.max("doc_id").alias("last_id")), "last"))
        runs.add(found[-1])
    return reduce(DataFrame.union, found)


def drop_repeated_lines(documents: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Drop lines that many documents share, except in the last one.

    Lines end at ``\\n`` and are compared without white space at their ends and
    without the case of A-Z.  A line of at least ``min_chars`` code points that
    at least ``min_documents`` documents hold stays only in the document with
    the largest doc_id, there as often as it occurs.  Adds the columns
    ``kept_text``, ``n_lines`` (before dropping) and ``n_dropped`` to the rows
    of ``documents``, replacing columns of these names.

    A null or empty text is one empty line.  Rows that repeat a doc_id count as
    one document; rows without a doc_id keep every line and count nowhere.
    """
    own = documents.withColumns({"_lines": F.split(F.coalesce("text", F.lit("")), "\n", -1), "_version": F.xxhash64("text")})
    places = documents.where("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("_version"), F.posexplode(F.split("text", "\n", -1)).alias("place", "line")
    )
    keyed = places.select("doc_id", "_version", "place", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= min_chars)
    lines = stored(
        keyed.select("doc_id", "_version", "place", F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(1), "key").alias("hash_b")),
        "lines",
    )
    repeated = lines.groupBy(*LINE).agg(F.count_distinct("doc_id").alias("n")).where(F.col("n") >= min_documents)
    repeated = stored(lines.join(repeated.select(*LINE), LINE), "repeated")
    dropped = repeated.join(_last_holders(repeated), LINE).where("doc_id < last_id")
    dropped = dropped.groupBy("doc_id", "_version").agg(F.collect_set("place").alias("_dropped"))
    found = own.join(dropped, ["doc_id", "_version"], "left")
    every = F.sequence(F.lit(0), F.size("_lines") - 1)
    kept = F.transform(F.array_except(every, "_dropped"), lambda i: F.get("_lines", i))
    return found.withColumns(
        {
            "kept_text": F.array_join(F.when(F.col("_dropped").isNull(), F.col("_lines")).otherwise(kept), "\n"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"),
        }
    ).select(*(c for c in documents.columns if c not in ("kept_text", "n_lines", "n_dropped")), "kept_text", "n_lines", "n_dropped")


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each stored document loses, and a digest of what stays."""
    found = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
