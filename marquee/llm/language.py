"""Language of a text by prediction by partial matching.

For every language, a tree of byte contexts counts which byte follows up to
``ORDER`` bytes of a word.  A byte that a context hasn't seen costs an escape
and is looked up in the next shorter context.  With the counts frozen after
learning, the length of the code for a word is a fixed number, so a text's code
length is a sum over its words, and its language is that of the shortest code.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.work import Batches, map_batches, together
from marquee.sources.tables import read_table

ORDER = 4
#: Code lengths are kept in this part of a bit.
UNIT = 1024
#: Learning reads at most this many texts of a language, and at most this many bytes of each.
SAMPLE_TEXTS, SAMPLE_BYTES = 500, 20_000
REMEMBERED = 300_000
#: Bytes of a word whose code lengths fit in one row of 32-bit lanes, at up to 256 bits a byte.
PIECE = 16_000
UNKNOWN = "und"


def letters(word: str) -> bytes:
    """A word as the trees see it: a space, then its letters."""
    found = word if word.isalpha() else "".join(filter(str.isalpha, word))
    return b" " + found.encode() if found else b""


class ContextTrees:
    """Code lengths of bytes in their contexts, for all languages at once.

    The code lengths for one context and byte are the lanes of one integer, so
    adding such integers adds up every language's code.
    """

    def __init__(self, examples: dict[str, list[str]]) -> None:
        self.languages = sorted(examples)
        costs: list[dict[bytes, float]] = []
        escapes: list[dict[bytes, float]] = []
        for language in self.languages:
            words: dict[bytes, int] = defaultdict(int)
            for text in examples[language]:
                for word in text.lower().split():
                    words[letters(word)] += 1
            follows: dict[bytes, dict[bytes, int]] = defaultdict(lambda: defaultdict(int))
            for word, n in words.items():
                for end in range(1, len(word)):
                    for start in range(max(0, end - ORDER), end + 1):
                        follows[word[start:end]][word[end : end + 1]] += n
            costs.append({})
            escapes.append({})
            for context, after in follows.items():
                total = sum(after.values()) + len(after)
                escapes[-1][context] = -log2(len(after) / total)
                costs[-1] |= {context + byte: -log2(n / total) for byte, n in after.items()}
        self.escapes = {c: self._lanes([e.get(c, 0.0) for e in escapes]) for c in set().union(*escapes)}
        self.unknown = self._lanes([8.0] * len(self.languages))
        self.codes: dict[bytes, int] = {}
        for seen in sorted(set().union(*costs), key=len):
            shorter = self.bits(self.codes.get(seen[1:], self.unknown))
            self.codes[seen] = self._lanes(
                [c[seen] if seen in c else e.get(seen[:-1], 0.0) + s for c, e, s in zip(costs, escapes, shorter)]
            )

    @staticmethod
    def _lanes(bits: list[float]) -> int:
        return sum(round(b * UNIT) << (32 * i) for i, b in enumerate(bits))

    def bits(self, code: int) -> list[float]:
        """Each language's code length in an integer of lanes."""
        return [(code >> (32 * i) & 0xFFFFFFFF) / UNIT for i in range(len(self.languages))]

    def code(self, seen: bytes) -> int:
        """The code lengths of the last byte of ``seen`` after those before it."""
        found = self.codes.get(seen)
        if found is None:
            found = self.escapes.get(seen[:-1], 0) + (self.code(seen[1:]) if len(seen) > 1 else self.unknown)
        return found


class WordCodes(dict):
    """The code lengths of words already met, and whether they have letters.

    Long words have several rows of code lengths, one for each piece, which add up.
    """

    def __init__(self, trees: ContextTrees) -> None:
        self.trees, self.codes, self.size = trees, trees.codes, 4 * len(trees.languages)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        kept, found = letters(word), b""
        for begin in range(1, max(len(kept), 2), PIECE):
            total = 0
            for end in range(begin, min(begin + PIECE, len(kept))):
                seen = kept[max(0, end - ORDER) : end + 1]
                total += self.codes.get(seen) or self.trees.code(seen)
            found += total.to_bytes(self.size, "little") + (b"\1\0\0\0" if kept and begin == 1 else b"\0\0\0\0")
        self[word] = found
        return found

    def of_text(self, text: str) -> np.ndarray:
        """Code lengths in bits by language, then the number of words with letters."""
        codes = np.frombuffer(b"".join(map(self.__getitem__, text.lower().split())), "<u4")
        total = codes.reshape(-1, len(self.trees.languages) + 1).sum(axis=0, dtype=np.float64)
        total[:-1] /= UNIT
        return total


def _predicting(model, column: str = "_text") -> Callable[[Batches], Batches]:
    """Adds predictions for the texts in ``column``, and drops ``_text``."""

    def predictions(batches):
        trees = model.value
        # Words are remembered for one task, as its process goes on to other work.
        codes = WordCodes(trees)
        for batch in together(batches, column):
            found, scores = [], []
            for text in batch.column(column):
                *bits, words = codes.of_text(text.as_py() or "")
                best = int(np.argmin(bits)) if words else None
                found.append(UNKNOWN if best is None else trees.languages[best])
                scores.append(0.0 if best is None else 1.0 / sum(2.0 ** ((bits[best] - b) / words) for b in bits))
            names = [name for name in batch.schema.names if name != "_text"]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, names), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                [*names, "lang_pred", "score"],
            )

    return predictions


def learn_languages(labelled: DataFrame, texts: int = SAMPLE_TEXTS, most_bytes: int = SAMPLE_BYTES) -> ContextTrees:
    """Learn context trees from rows with ``doc_id``, ``text`` and ``lang``.

    A language's sample holds the ``texts`` rows with the smallest hashes.  Of a text
    with more than ``most_bytes`` bytes it holds a piece from the middle, so the
    sample's size is bounded for each language.  Rows without text or language teach
    nothing.
    """
    usable = labelled.where("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "_hash")
    chosen = usable.select("doc_id", "lang", F.xxhash64("text").alias("_hash")).withColumn("_n", F.row_number().over(order))
    chosen = chosen.where(F.col("_n") <= texts).select("doc_id", "_hash", "lang")
    # A character has up to four bytes.
    middle = F.substr("text", F.greatest(F.lit(1), (F.char_length("text") / 2 - most_bytes // 8).cast("int")), F.lit(most_bytes // 4))
    piece = F.when(F.octet_length("text") <= most_bytes, F.col("text")).otherwise(middle)
    sample = usable.select("doc_id", piece.alias("text"), F.xxhash64("text").alias("_hash")).join(F.broadcast(chosen), ["doc_id", "_hash"])
    examples: dict[str, list[str]] = defaultdict(list)
    for row in sample.select("lang", "text").toLocalIterator():
        examples[row["lang"]].append(row["text"])
    return ContextTrees(examples)


def predict_language(documents: DataFrame, trees: ContextTrees, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Predict the language of every whole text.

    Returns the columns ``keep`` with ``lang_pred``, the language with the
    shortest code, and ``score``, its share (0 to 1) among the languages when
    each is weighed by 2 to the power of minus its bits per word.  A text that
    is null or has no letters gets ``und`` and 0.  Equally short codes go to the
    language first in order of its name.  With nothing learned, all is ``und``.
    """
    # A text that is kept goes to the tasks once.
    column = "text" if "text" in keep else "_text"
    rows = documents.select(*keep) if column in keep else documents.select(*keep, F.col("text").alias(column))
    kinds = rows.drop("_text").schema.add("lang_pred", "string").add("score", "double")
    if not trees.languages:
        return rows.drop("_text").withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    return map_batches(rows, _predicting(documents.sparkSession.sparkContext.broadcast(trees), column), kinds)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that is kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every stored document, learned from four fifths of them."""
    documents = read_table(spark, folder, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    return predict_language(documents, learn_languages(documents.where("not held_out")), ("doc_id", "held_out"))
