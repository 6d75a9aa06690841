"""Stretches of text that repeat with a fixed period, found as maximal pairs.

Two places in a text are a maximal pair if the same words follow both, but
different words stand before them and after what they share.  Where a stretch
repeats with period q, its start and the place q words later are such a pair,
and they share at least three quarters of the stretch.  So the runs of a text are
its maximal pairs whose distance is small against what they share, and no stretch
has to be extended word by word.

The pairs come out of the tree of LCP intervals: sets of suffixes that begin with
the same words.  Going up from the deepest sets, each one holds its places in order,
with the class of the word to their left, and only neighbours are paired.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.work import Batches, WordNumbers, map_batches, texts

#: Words that a run has at least, and how often its period goes into it.
LEAST_WORDS, LEAST_REPEATS = 6, 4
#: Words whose suffixes are sorted at a time; one longer text is sorted alone.
WORDS_AT_ONCE = 400_000
RUN = "struct<start: long, length: long, period: long>"


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The order of all suffixes, and for 1, 2, 4, ... words the ranks of the
    suffixes by so many of their first words; equal beginnings have equal ranks."""
    n = len(words)
    rank = np.searchsorted(np.sort(words), words).astype(np.int64)
    ranks, size = [rank.astype(np.int32)], 1
    open_ = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
    while len(open_):
        after = open_ + size
        after = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[open_] * (n + 1) + after
        order = np.argsort(key, kind="stable")
        key, open_ = key[order], open_[order]
        place = np.arange(len(key))
        new = np.concatenate([[True], key[1:] != key[:-1]])
        old = rank[open_]
        first_of_old = np.maximum.accumulate(np.where(np.concatenate([[True], old[1:] != old[:-1]]), place, 0))
        first = np.maximum.accumulate(np.where(new, place, 0))
        rank = rank.copy()
        rank[open_] = old + first - first_of_old
        ranks.append(rank.astype(np.int32))
        alone = new & np.append(new[1:], True)
        open_, size = open_[~alone], 2 * size
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    return order, ranks


def shared_words(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` begin with alike."""
    n, length = len(ranks[0]), np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        x, y = a + length, b + length
        inside = np.maximum(x, y) < n
        same = inside & (ranks[level][np.where(inside, x, 0)] == ranks[level][np.where(inside, y, 0)])
        length[same] += 1 << level
    return length


def maximal_pairs(places: list[int], shared: list[int], left: list[int]) -> Iterator[tuple[int, int, int]]:
    """The close maximal pairs among suffixes, as first place, distance and shared words.

    ``places`` has suffixes in their order, ``shared`` the words that each shares
    with the one before it, ``left`` the class of the word before each place of
    the text.  Of a run's pairs, the one at its smallest period stands next to each
    other in the first set that holds both, so neighbours are all that is compared.
    """
    found: list[tuple[int, int, int]] = []

    def joined(a: list[int], b: list[int], length: int) -> list[int]:
        small, large = (a, b) if len(a) < len(b) else (b, a)
        for place in small:
            at = bisect_left(large, place)
            for other in large[max(0, at - 1) : at + 1]:
                distance = abs(place - other)
                if (LEAST_REPEATS - 1) * distance <= length >= LEAST_WORDS - distance and left[place] != left[other]:
                    found.append((min(place, other), distance, length))
        if 8 * len(small) > len(large):
            return sorted(large + small)
        for place in small:
            insort(large, place)
        return large

    sets: list[tuple[int, list[int]]] = []  # words that the suffixes of a set share, and its places
    for place, length in zip(places, [*shared[1:], -1]):
        current = [place]
        while sets and sets[-1][0] >= length:
            deep, others = sets.pop()
            current = joined(others, current, deep)
        sets.append((length, current))
        yield from found
        found.clear()


def find_runs(documents: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """The runs of each document, given as numbers that stand for its words:
    start, length and smallest period, in order."""
    runs: list[dict[tuple[int, int], int]] = [{} for _ in documents]
    sizes = np.array([len(d) for d in documents], np.int64)
    if not sizes.sum():
        return [[] for _ in documents]
    words, owner = np.concatenate(documents), np.repeat(np.arange(len(documents)), sizes)
    # Words of different documents are different, so suffixes never share words beyond theirs.
    words = owner * (int(words.max()) + 1) + words
    words = np.unique(words, return_inverse=True)[1]
    least = LEAST_REPEATS - 1  # words that a close pair shares at least
    repeats = np.flatnonzero(_again(words, least))
    keep = np.isin(np.arange(len(documents)), owner[repeats])
    if not keep.any():
        return [[] for _ in documents]
    words, owner = words[keep[owner]], owner[keep[owner]]
    starts = np.searchsorted(owner, np.arange(len(documents)))
    left = np.concatenate([[-1], words[:-1]])
    left[np.concatenate([[True], owner[1:] != owner[:-1]])] = -1
    order, ranks = suffix_order(words)
    shared = np.concatenate([[0], shared_words(ranks, order[:-1], order[1:])])
    groups = np.flatnonzero(shared < least)  # each begins a set that shares enough
    side = left[order]
    mixed = np.minimum.reduceat(side, groups) != np.maximum.reduceat(side, groups)
    classes = left.tolist()
    for start, end in zip(groups[mixed], np.append(groups[1:], len(order))[mixed]):
        for place, period, length in maximal_pairs(order[start:end].tolist(), shared[start:end].tolist(), classes):
            document = owner[place]
            run = (place - int(starts[document]), length + period)
            runs[document][run] = min(period, runs[document].get(run, period))
    return [sorted((start, length, period) for (start, length), period in found.items()) for found in runs]


def _again(words: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` words from each place on also start elsewhere."""
    codes, many = words[: max(0, len(words) - length + 1)], int(words.max()) + 1
    for shift in range(1, length):
        codes = np.unique(codes * many + words[shift : shift + len(codes)], return_inverse=True)[1]
    return np.bincount(codes)[codes] > 1 if len(codes) else np.zeros(0, bool)


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words outside runs and those of each run's first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)])


def _finding() -> Callable[[Batches], Batches]:
    def shares(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
        """The texts of a batch, about ``WORDS_AT_ONCE`` words at a time."""
        part, size = [], 0
        for text in texts(batch):
            part.append(text or b"")
            size += len(part[-1]) // 6
            if size >= WORDS_AT_ONCE:
                yield part
                part, size = [], 0
        yield part

    def found(batches):
        for batch in batches:
            runs, left = [], []
            for part in shares(batch):
                numbers = WordNumbers()
                for text, own in zip(part, find_runs([numbers.of(text.split()) for text in part])):
                    runs.append([{"start": s, "length": n, "period": p} for s, n, p in own])
                    left.append(_collapsed(text.split(), own) if own else b" ".join(text.split()))
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(runs, kind), pa.array(left, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed_text"],
            )

    return found


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Find where texts repeat themselves at once, and what is left without it.

    Words are separated by ASCII white space, compared as they are and numbered
    from 0.  A run is a stretch of at least 6 words that repeats with some smallest
    period at least four times over and that no neighbouring word continues.
    Returns a row per row of ``documents`` with ``doc_id``, ``runs`` (an array of
    ``start``, ``length`` and ``period``, by start, then period) and
    ``collapsed_text``: all words but those that a run holds after its first period,
    joined by one space.

    Null and empty texts have no words, no runs and an empty text.  Rows with the
    same doc_id, or none, are documents of their own.  Each text is searched by
    itself, so no rows move between tasks.
    """
    return map_batches(documents.select("doc_id", "text"), _finding(), f"doc_id long, runs array<{RUN}>, collapsed_text string")


def run_summary(found: DataFrame) -> DataFrame:
    """One line per document of ``periodic_runs``: the number of runs, the longest
    one (of equal ones the first, then that with the smallest period; nulls without
    runs), and digests of all runs and of the text that is left."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256"),
    )
