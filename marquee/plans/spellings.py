"""Director names that are probably one person spelled differently."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import trim_key
from marquee.session import new_work_folder
from marquee.sources.tables import read_table, write_table

#: Names longer than this are matched by pieces: leaving characters out of them
#: would give too many texts.
LONG = 40


def _shortened(texts: Column) -> Column:
    """Every text that is left when one character is taken out of one of ``texts``."""

    def each(text: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1)))
        return F.transform(places, lambda i: F.overlay(text, F.lit(""), i, F.lit(1)))

    return F.array_distinct(F.flatten(F.transform(texts, each)))


def _short_keys(text: Column, edits: int) -> Column:
    """What is left of ``text`` without up to ``edits`` characters.  Two texts that
    are at most so many edits apart have one of these in common."""
    levels = [F.array(text)]
    for _ in range(edits):
        levels.append(_shortened(levels[-1]))
    return F.transform(reduce(F.array_union, levels), lambda t: F.xxhash64(t))


def _long_keys(text: Column, edits: int) -> Column:
    """Pieces of ``text``, with the length and number of the text they may come from.

    A text cut into ``edits + 1`` pieces keeps one of them whole through ``edits``
    edits, at most so many places away.  So a text takes its own pieces, and what
    stands around the places where pieces of shorter texts would be.
    """
    found = []
    for missing in range(edits + 1):
        length = F.char_length(text) - missing
        for piece in range(edits + 1):
            start, end = ((length * n / (edits + 1)).cast("int") for n in (piece, piece + 1))
            for shift in range(-edits, edits + 1):
                found.append(F.xxhash64(length, F.lit(piece), F.substring(text, start + shift + 1, end - start)))
    return F.array_distinct(F.array(*found))


def similar_names(names: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of different names that at most ``max_edits`` inserted, deleted or
    replaced characters turn into each other, whatever their case.

    ``names`` has the column ``name``, one row per use.  White space and control
    characters around a name don't count; null and empty names are left out.
    Returns ``name`` (the smaller by code point), ``other_name``, ``edits``, and how
    often each is used.  Only names that share a key are compared, and nearly all of
    those are similar, so the work grows with the names and the pairs found.  A name
    has over a hundred keys, so they travel with its number instead of its text.
    """
    used = names.select(trim_key("name").alias("name")).where("name <> ''").groupBy("name").agg(F.count("*").alias("rows"))
    # Stored, so that a name has the same number whenever it is read.
    used = used.select(F.monotonically_increasing_id().alias("id"), F.struct("name", "rows").alias("used"))
    used = write_table(used, new_work_folder(names.sparkSession, "similar-names"))
    lower = F.lower("used.name")
    length = F.char_length(lower)
    # Names around the limit take both kinds of keys, so that they meet either side.
    none = F.array().cast("array<bigint>")
    keys = F.concat(
        F.when(length <= LONG + max_edits, _short_keys(lower, max_edits)).otherwise(none),
        F.when(length > LONG, _long_keys(lower, max_edits)).otherwise(none),
    )
    keyed = used.select("id", F.explode(keys).alias("key"))
    # Spark takes the keys for as small as the names, and would send them all to every task.
    met = keyed.alias("one").hint("merge").join(keyed.alias("other"), "key").where("one.id < other.id")
    met = met.select(F.col("one.id").alias("id"), F.col("other.id").alias("other_id")).distinct()
    met = met.join(used, "id").join(used.toDF("other_id", "other_used"), "other_id")
    pairs = met.select(F.least("used", "other_used").alias("one"), F.greatest("used", "other_used").alias("other"))
    edits = F.levenshtein(F.lower("one.name"), F.lower("other.name"), max_edits)
    return pairs.select(
        "one.name", F.col("other.name").alias("other_name"), edits.alias("edits"), F.col("one.rows").alias("name_rows"), F.col("other.rows").alias("other_rows")
    ).where("edits >= 0")


def director_name_spellings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Similar director names in the catalog and the small releases."""
    tables = [read_table(spark, folder, name).select(F.col("director_name").alias("name")) for name in ("movie_metadata", "movie_small_releases")]
    return similar_names(tables[0].union(tables[1]))
