"""Helpers shared by the operations: stored steps, word hashes, batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from marquee.session import new_work_folder
from marquee.sources.tables import write_table

Batches = Iterator[pa.RecordBatch]

#: Texts are worked on together up to about this many bytes, longer ones alone.
TOGETHER = 1_000_000

MIX_A = np.uint64(0xFF51AFD7ED558CCD)
MIX_B = np.uint64(0xC4CEB9FE1A85EC53)
SHIFT = np.uint64(33)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a step's rows to a new folder under the shared checkpoint folder
    and read them from there, so that later steps neither repeat the work nor
    depend on the executors that did it."""
    return write_table(df, new_work_folder(df.sparkSession, label))


def map_batches(df: DataFrame, function: Callable[[Batches], Batches], schema) -> DataFrame:
    """``df.mapInArrow``, with this library on the Python path of its workers.

    A cluster whose machines don't hold the library at the same path gets it
    from ``--py-files``.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    df.sparkSession.sparkContext.environment.setdefault("PYTHONPATH", root)
    return df.mapInArrow(function, schema)


def together(batches: Batches, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``TOGETHER`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // TOGETHER)) + 1
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)]):
            if start < stop:
                yield batch.slice(start, stop - start)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly; different inputs stay different."""
    values = (values ^ (values >> SHIFT)) * MIX_A
    values = (values ^ (values >> SHIFT)) * MIX_B
    return values ^ (values >> SHIFT)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word; ASCII white space separates words."""
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, text.split())), dtype=">u8").astype(np.uint64)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words.

    Runs of 1, 2, 4, ... words are put together until their lengths add up.
    """
    n = len(words) - length + 1
    if n <= 0:
        return words[:0]
    total, done, part, size = np.full(n, length, dtype=np.uint64), 0, words, 1
    while True:
        if length & size:
            total = mix(total * MIX_A + part[done : done + n])
            done += size
        if done == length:
            return total
        part = mix(part[:-size] * MIX_A + part[size:])
        size *= 2


class WordNumbers(dict):
    """Numbers words from 0 in the order in which they first come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes | None]:
    """The UTF-8 bytes of each text of a batch, one at a time."""
    for value in batch.column(column).cast(pa.large_binary()):
        yield value.as_py()


def long_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """One list of 64-bit integers per row."""
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))
