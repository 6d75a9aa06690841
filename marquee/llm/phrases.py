"""Phrases whose words stand together more often than apart, per language.

Phrases are counted in HAT-tries: a shallow trie of word numbers, over containers
that hold many phrases each.  All phrases with one first word share a container,
until that word is so frequent that the container bursts into one for each second
word, and so on.  A task counts the texts it reads, then spills its containers
as sorted runs of small counted subtrees; the runs of a container meet in one
task, which adds them up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.work import Batches, WordNumbers, map_batches, mix, stored, texts
from marquee.sources.tables import read_table

#: Words counted in memory before a task spills, and those meant for one merging task.
WORDS_AT_ONCE, WORDS_MERGED = 1_000_000, 1_000_000
#: A container bursts if its word is more than one in so many of all words.
BURST = 1000
#: Stands for the end of a piece; no UTF-8 text holds it.
STOP = b"\xff"
READ = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + 10 * STOP + b" ")
NODES = ("first", "second", "pairs", "below", "third", "triples")
RUN = "lang string, container int, " + ", ".join(f"{name} binary" for name in NODES)


def pieces(text: bytes) -> list[bytes]:
    """The words of a text in lower case, with ``STOP`` wherever a piece ends."""
    return text.translate(READ).replace(STOP, b" \xff ").split()


def hashed(words) -> np.ndarray:
    """The numbers by which all tasks know the words."""
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64)


def _by_language(batches: Batches, most: int) -> Iterator[tuple[str, list[bytes]]]:
    """The texts of each language, about ``most`` words at a time."""
    waiting: dict[str, list[bytes]] = defaultdict(list)
    sizes: Counter[str] = Counter()
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), texts(batch)):
            waiting[lang].append(text or b"")
            sizes[lang] += len(text or b"") // 6
            if sizes[lang] >= most:
                yield lang, waiting.pop(lang)
                del sizes[lang]
    yield from waiting.items()


def _word_counts(batches: Batches) -> Batches:
    for lang, part in _by_language(batches, WORDS_AT_ONCE):
        counts: Counter[bytes] = Counter()
        for text in part:
            counts.update(pieces(text))
        counts.pop(STOP, None)
        yield pa.RecordBatch.from_pydict(
            {
                "lang": pa.array([lang] * len(counts), pa.string()),
                "word": pa.array(list(counts), pa.binary()).cast(pa.string()),
                "number": pa.array(hashed(counts).view(np.int64)),
                "n": pa.array(list(counts.values()), pa.int64()),
            }
        )


def _containers(hot: np.ndarray, many: int, words: list[np.ndarray]) -> np.ndarray:
    """The container of each phrase, by its first words up to one that isn't hot."""
    key, open_ = np.zeros(len(words[0]), np.uint64), np.ones(len(words[0]), bool)
    for word in words:
        key = np.where(open_, mix(key + word), key)
        open_ = open_ & np.isin(word, hot)
    return (key % np.uint64(many)).astype(np.int64)


def _counted(part: list[bytes]) -> tuple[np.ndarray, ...]:
    """The pairs of words in the texts and their counts; the place of each triple's
    first pair among them, its third word and its count."""
    numbers = WordNumbers({STOP: 0})
    words = np.concatenate([numbers.of([*pieces(text), STOP]) for text in part] + [np.zeros(2, np.int64)])
    size, known = len(numbers), hashed(numbers)
    del numbers
    of_two = np.flatnonzero((words[:-2] > 0) & (words[1:-1] > 0))
    pairs, pair, n_pairs = np.unique(words[of_two] * size + words[of_two + 1], return_inverse=True, return_counts=True)
    third = words[of_two + 2]
    del words, of_two
    triples, n_triples = np.unique(pair[third > 0] * size + third[third > 0], return_counts=True)
    del pair, third
    first, second, third = known[pairs // size], known[pairs % size], known[triples % size]
    return first, second, n_pairs.astype(np.uint32), triples // size, third, n_triples.astype(np.uint32)


def _spilling(hot: np.ndarray, many: int) -> Callable[[Batches], Batches]:
    def runs(lang: str, part: list[bytes]) -> Iterator[dict]:
        first, second, n_pairs, top, third, n_triples = _counted(part)
        part.clear()
        # A pair stands in its own container and, without a count, over its triples elsewhere.
        own = _containers(hot, many, [first, second])
        below = _containers(hot, many, [first[top], second[top], third])
        own_order, below_order = np.argsort(own, kind="stable"), np.argsort(below, kind="stable")
        own_ends, below_ends = (np.cumsum(np.bincount(c, minlength=many)) for c in (own, below))
        del own, below
        for container in range(many):
            own, below = (
                order[ends[container - 1] if container else 0 : ends[container]] for order, ends in ((own_order, own_ends), (below_order, below_ends))
            )
            if len(own) or len(below):
                nodes, at = np.unique(np.concatenate([own, top[below]]), return_inverse=True)
                count = np.zeros(len(nodes), np.uint32)
                count[at[: len(own)]] = n_pairs[own]
                # Triples are in the order of their pairs.
                sizes = np.bincount(at[len(own) :], minlength=len(nodes)).astype(np.uint32)
                arrays = (first[nodes], second[nodes], count, sizes, third[below], n_triples[below])
                yield {"lang": lang, "container": container, **{k: v.tobytes() for k, v in zip(NODES, arrays)}}

    kinds = pa.schema([("lang", pa.string()), ("container", pa.int32()), *((name, pa.binary()) for name in NODES)])

    def spilled(batches):
        for lang, part in _by_language(batches, WORDS_AT_ONCE):
            for some in batched(runs(lang, part), max(1, many // 16)):
                yield pa.RecordBatch.from_pylist(list(some), kinds)

    return spilled


def _merging(least: int) -> Callable[[pa.Table], pa.Table]:
    def merged(runs: pa.Table) -> pa.Table:
        kinds = dict(zip(NODES, (np.int64, np.int64, np.uint32, np.uint32, np.int64, np.uint32)))
        first, second, pairs, below, third, triples = (
            np.concatenate([np.frombuffer(run, kind) for run in runs.column(name).to_pylist()]) for name, kind in kinds.items()
        )
        top = np.repeat(np.arange(len(first)), below)
        both = []
        for words, n in (([first, second], pairs), ([first[top], second[top], third], triples)):
            names = ["first", "second", "third"][: len(words)]
            table = pa.table([*words, n.astype(np.int64)], [*names, "n"]).group_by(names, use_threads=False).aggregate([("n", "sum")])
            both.append(table.filter(pa.compute.greater_equal(table.column("n_sum"), least)))
        found = pa.concat_tables(both, promote_options="default")
        lang = pa.array([runs.column("lang")[0].as_py()] * len(found), pa.string())
        return pa.table([lang, *(found.column(name) for name in ("first", "second", "third", "n_sum"))], ["lang", "first", "second", "third", "a"])

    return merged


def _score(whole: str, left: str, right: str) -> Column:
    """A million times the square of a count over the product of two, rounded down."""
    a, l, r = (f"cast({name} as decimal(16, 0))" for name in (whole, left, right))
    return F.expr(f"(1000000 * {a} * {a}) div ({l} * {r})")


def phrases(documents: DataFrame, least: int = 10, most: int = 2000, covered: int = 50) -> DataFrame:
    """The phrases of two or three words that hold together best, per language.

    Texts are read without the case of A-Z and in pieces between ``. , ; : ! ?`` and
    line ends; phrases lie within a piece.  A phrase found at least ``least`` times
    is cut in two where that gives the lowest score: the square of its count ``a``
    over the product of its parts' counts ``l`` and ``r``, in millionths.  A phrase
    of which ``covered`` hundredths or more belong to one longer phrase is left out.

    Returns the ``most`` best of each ``lang``, ranked by score, count and text:
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language)
    and ``score``.  A missing language is ``und``; null texts have no words; rows
    that repeat a doc_id, or have none, all count.

    Memory is bounded at every step: tasks spill after ``WORDS_AT_ONCE`` words, and
    the number of containers grows with the words.  The words whose containers burst
    are at most ``BURST``, so every task can know them.
    """
    spark = documents.sparkSession
    documents = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = map_batches(documents, _word_counts, "lang string, word string, number long, n long")
    words = stored(words.groupBy("lang", "word", "number").agg(F.sum("n").alias("n")), "words")
    sizes = stored(words.groupBy("lang").agg(F.sum("n").alias("n")), "sizes")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    hot = words.groupBy("number").agg(F.sum("n").alias("n")).where(F.col("n") * BURST > total).select("number").collect()
    hot = np.array([row["number"] for row in hot], np.int64).view(np.uint64)
    many = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // WORDS_MERGED)
    runs = map_batches(documents, _spilling(hot, many), RUN)
    merged = runs.groupBy("lang", "container").applyInArrow(_merging(least), "lang string, first long, second long, third long, a long")
    found = stored(merged, "phrases")
    return _ranked(found, words.where(F.col("n") >= least), sizes, most, covered)


def _ranked(found: DataFrame, words: DataFrame, sizes: DataFrame, most: int, covered: int) -> DataFrame:
    """The best of the phrases found, with their texts and the counts of their parts."""
    pairs, triples = found.where("third is null").drop("third"), found.where("third is not null")
    for place in ("first", "second", "third"):
        word = words.select("lang", F.col("number").alias(place), F.col("word").alias(f"{place}_word"), F.col("n").alias(f"{place}_n"))
        triples = triples.join(word, ["lang", place])
        pairs = pairs.join(word, ["lang", place]) if place != "third" else pairs
    part = found.where("third is null").select("lang", "first", "second", F.col("a").alias("n"))
    triples = stored(
        triples.join(part.withColumnRenamed("n", "begin_n"), ["lang", "first", "second"]).join(
            part.toDF("lang", "second", "third", "end_n"), ["lang", "second", "third"]
        ),
        "triples",
    )
    # The most frequent triple around each pair.
    around = triples.select("lang", "first", "second", "a").union(triples.select("lang", "second", "third", "a"))
    around = around.groupBy("lang", "first", "second").agg(F.max("a").alias("around"))
    pairs = pairs.join(around, ["lang", "first", "second"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < covered * F.col("a"))
    )
    columns = ["lang", "phrase", "a", "l", "r", "score"]
    pairs = pairs.select(
        "lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "a", F.col("first_n").alias("l"), F.col("second_n").alias("r"),
        _score("a", "first_n", "second_n").alias("score"),
    )
    early, late = _score("a", "first_n", "end_n"), _score("a", "begin_n", "third_n")
    triples = triples.withColumns({"early": early, "late": late}).withColumn("at_first", F.col("early") <= F.col("late")).select(
        "lang",
        F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"),
        "a",
        F.when(F.col("at_first"), F.col("first_n")).otherwise(F.col("begin_n")).alias("l"),
        F.when(F.col("at_first"), F.col("end_n")).otherwise(F.col("third_n")).alias("r"),
        F.least("early", "late").alias("score"),
    )
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    best = reduce(DataFrame.union, [pairs.select(columns), triples.select(columns)])
    shares = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while shares > 1:  # so that no task ranks all phrases of a language
        share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(shares))).orderBy(*order)
        best = best.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= most).drop("rank")
        shares //= 32
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrases_job(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language of the stored documents."""
    return phrases(read_table(spark, folder, "documents"))
