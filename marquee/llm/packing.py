"""Packing token sequences of a fixed length by best fit.

Only the counts of pieces per length are planned: best fit places whole counts
of equally long pieces at a time, so the plan has a size bounded by the
sequence length, whatever the number of documents.  The pieces then take the
planned slots by their rank among the pieces of their length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.work import Batches, map_batches, stored, together
from marquee.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE = 1024
#: Words that a task remembers; then it keeps those of the texts at hand.
REMEMBERED = 400_000
#: Words are tokenized so many at a time, as the tokenizer needs some hundred bytes for each.
AT_ONCE = 20_000
#: Letters on which all versions of Unicode agree.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u01bf\u0400-\u0481\u048a-\u0513\u4e00-\u9fa5\uac00-\ud7a3"
#: The parts into which a byte-level tokenizer splits text of these letters and ASCII.
PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[0-9]+| ?[^\s{LETTERS}0-9]+|\s+(?!\S)|\s+")
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


def byte_letters() -> np.ndarray:
    """The letters, as numbers, that byte-level vocabularies write for the 256 bytes."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = np.zeros(256, "<u4")
    letters[printed] = printed
    letters[letters == 0] = np.arange(256, 512 - len(printed))
    return letters


def spans(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Parts of an array, one after another."""
    moved = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    return values[moved + np.arange(len(moved))]


class WordIds:
    """Token ids of texts, put together from those of a space and the word after it.

    A byte-level tokenizer never joins characters across the start of white
    space, so a text's ids are those of its words.  A text with further white
    space next to a space is tokenized as a whole.

    Most words are split into parts here, which takes half the time of the
    tokenizer's own splitting; its model then gives the ids.  Words with other
    characters, or with the first one of a special token, go through all of it.
    """

    def __init__(self, tokenizer) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        # Byte-level vocabularies write a space as this letter.
        self.opens[[i for token, i in vocabulary.items() if token[0] == "\u0120"]] = True
        self.of_parts = Tokenizer(tokenizer.model)
        self.of_parts.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.letters = byte_letters()
        self.letters[0] = ord(" ")  # between parts
        special = "".join({re.escape(token.content[0]) for token in tokenizer.get_added_tokens_decoder().values()})
        splitting = json.loads(tokenizer.pre_tokenizer.__getstate__()) if tokenizer.pre_tokenizer else {}
        usual = tokenizer.normalizer is None and BYTE_LEVEL.items() <= splitting.items()
        self.other = re.compile(rf"[^{LETTERS}\n -~]" + (f"|[{special}]" if special else "") if usual else "")
        # The ids of word n are those in ``known`` from ``ends[n]`` to ``ends[n + 1]``.
        self.numbers: dict[str, int] = {}
        self.known, self.ends = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def ids_of_parts(self, text: str) -> np.ndarray:
        """``ids`` of a text that has no ``other`` characters."""
        parts = np.frombuffer("\0".join(PARTS.findall(text)).encode(), np.uint8)
        written = self.letters[parts].tobytes().decode("utf-32-le")
        return np.array(self.of_parts.encode_batch_fast([written], add_special_tokens=False)[0].ids, dtype="<u4")

    def learn(self, words: list[str]) -> None:
        """Remember the ids of new words, tokenized in one go; each word begins at
        a token with a space."""
        others = list(filter(self.other.search, words))
        if others:
            found = set(others)
            words = [word for word in words if word not in found]
        for some, tokenize in ((words, self.ids_of_parts), (others, self.ids)):
            for start in range(0, len(some), AT_ONCE):
                part = some[start : start + AT_ONCE]
                ids = tokenize(" " + " ".join(part))
                ends = np.append(np.flatnonzero(self.opens[ids])[1:], len(ids))
                self.numbers.update(zip(part, range(len(self.numbers), len(self.numbers) + len(part)), strict=True))
                self.ends = np.append(self.ends, len(self.known) + ends)
                self.known = np.append(self.known, ids)

    def keep(self, words: list[str], number: np.ndarray) -> None:
        """Forget all words but these, which have these numbers, and number them anew."""
        lengths = np.diff(self.ends)[number]
        self.known = spans(self.known, self.ends[number], lengths)
        self.ends = np.append(0, np.cumsum(lengths))
        self.numbers = dict(zip(words, range(len(words))))

    def forget(self) -> None:
        """Forget all words."""
        self.keep([], np.empty(0, np.int64))

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For every word of the texts, where its ids start in the array that comes
        last and how many they are; then the place of each text's first word."""
        split = pc.split_pattern(texts.fill_null(""), " ")
        firsts, sizes = split.offsets.to_numpy()[:-1], np.diff(split.offsets.to_numpy())
        coded = split.flatten().dictionary_encode()
        words, place = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        number = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        is_new = number < 0
        # Texts with a word that is empty or ends in white space are tokenized as a whole.
        spaced = np.zeros(len(words), bool)
        spaced[is_new] = [not word or word[-1].isspace() for word in compress(words, is_new)]
        whole = spaced[place]
        whole[firsts] = [words[i][-1:].isspace() for i in place[firsts]]
        whole = np.logical_or.reduceat(whole, firsts)
        # A text's first word has no space before it.
        by_word = np.repeat(~whole, sizes)
        by_word[firsts] = False
        used = np.zeros(len(words), bool)
        used[place[by_word]] = True
        new = list(compress(words, used & is_new))
        if len(self.numbers) + len(new) > REMEMBERED:
            kept = used & ~is_new
            self.keep(list(compress(words, kept)), number[kept])
            number[kept] = np.arange(len(self.numbers))
        self.learn(new)
        number[used & is_new] = [self.numbers[word] for word in new]
        number = np.where(by_word, number[place], -1)
        begun = [self.ids(text.as_py() if all_of_it else words[i]) for text, all_of_it, i in zip(texts, whole, place[firsts])]
        number[firsts] = len(self.numbers) + np.arange(len(begun))
        ends = np.append(self.ends, len(self.known) + np.cumsum([len(ids) for ids in begun]))
        lengths = np.append(np.diff(ends), 0)  # the last one is for words of texts tokenized as a whole
        return ends[number], lengths[number], firsts, np.concatenate([self.known, *begun])

    def counts(self, texts: pa.Array) -> np.ndarray:
        """How many tokens each text has."""
        _, lengths, firsts, _ = self._words(texts)
        return np.add.reduceat(lengths, firsts)

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each text has."""
        starts, lengths, firsts, known = self._words(texts)
        return spans(known, starts, lengths), np.add.reduceat(lengths, firsts)

    def of_text(self, text: str) -> bytes:
        return self.of_texts(pa.array([text], pa.string()))[0].tobytes()


_loaded: dict[int, WordIds] = {}


@contextmanager
def _word_ids(source: str) -> Iterator[WordIds]:
    """The tokenizer of this worker process.  It remembers words for one task, as
    the process goes on to other work."""
    key = zlib.crc32(source.encode())
    if key not in _loaded:
        from tokenizers import Tokenizer

        _loaded[key] = WordIds(Tokenizer.from_str(source))
    try:
        yield _loaded[key]
    finally:
        _loaded[key].forget()
        pa.default_memory_pool().release_unused()


def cuts(length: int, most: int) -> list[int]:
    """Where the pieces of a document of ``length`` tokens start: all but the
    first have ``most`` tokens."""
    return [0, *range(length % most or most, length, most)]


def _tokenizing(tokenizer, keep_ids: bool, most: int) -> Callable[[Batches], Batches]:
    def pieces(batches):
        with _word_ids(tokenizer.value) as words:
            for batch in together(batches, "text"):
                ids, counts = words.of_texts(batch.column("text"))
                ids = np.insert(ids, np.cumsum(counts), END_ID)
                rows, begin = [], 0
                for row, length in enumerate((counts + 1).tolist()):
                    starts = cuts(length, most)
                    for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], length])):
                        rows.append((row, piece, start, stop - start, zlib.crc32(ids[begin + start : begin + stop])))
                    begin += length
                row, piece, start, length, crc32 = map(np.array, zip(*rows))
                ends = pa.array(np.append(0, np.cumsum(length)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(row)).cast(pa.int64()),
                        pa.array(piece, pa.int32()),
                        *(pa.array(column, pa.int64()) for column in (start, length, crc32)),
                        pa.ListArray.from_arrays(ends, pa.array(ids.view("<i4"))) if keep_ids else pa.nulls(len(rows), pa.list_(pa.int32())),
                    ],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "ids"],
                )

    return pieces


def tokenized(documents: DataFrame, tokenizer_file: str, keep_ids: bool = True, most: int = SEQUENCE) -> DataFrame:
    """Every document's tokens and an end token, in pieces of at most ``most``.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    integers) and ``ids`` (null unless ``keep_ids``).  A null text counts as
    empty and gives the end token alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        source = documents.sparkSession.sparkContext.broadcast(file.read())
    kinds = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
    return map_batches(documents.select("doc_id", "text"), _tokenizing(source, keep_ids, most), kinds)


def _counting(tokenizer) -> Callable[[Batches], Batches]:
    def counts(batches):
        with _word_ids(tokenizer.value) as words:
            for batch in together(batches, "_text"):
                n = words.counts(batch.column("_text")) + 1
                names = [name for name in batch.schema.names if name != "_text"]
                yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(n, pa.int64())], [*names, "n_tokens"])

    return counts


def with_token_counts(rows: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace the column ``_text`` by ``n_tokens``, its number of tokens with the
    end token, which is the sum of the lengths that ``tokenized`` gives."""
    with open(tokenizer_file, encoding="utf-8") as file:
        source = rows.sparkSession.sparkContext.broadcast(file.read())
    return map_batches(rows, _counting(source), rows.drop("_text").schema.add("n_tokens", "long"))


def best_fit(counts: dict[int, int], most: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """Place pieces, given as counts per length, longest first, each where it
    leaves the least room.

    Returns slots ``(length, first_rank, last_rank, sequence_id, offset)``: the
    pieces of that length with these ranks go to consecutive sequences from
    ``sequence_id`` on, all at the same offset.
    """
    slots, sequences = [], 0
    room: list[list[tuple[int, int]]] = [[] for _ in range(most + 1)]
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            free = next((r for r in range(length, most + 1) if room[r]), None)
            if free is None:
                new = -(-left // (most // length))
                room[most].append((sequences, new))
                sequences, free = sequences + new, most
            first, n = room[free].pop()
            used = min(n, left)
            if used < n:
                room[free].append((first + used, n - used))
            room[free - length].append((first, used))
            slots.append((length, rank, rank + used - 1, first, most - free))
            rank, left = rank + used, left - used
    return slots


def pack(pieces: DataFrame, most: int = SEQUENCE) -> DataFrame:
    """Give each piece a sequence and a place in it.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``most``) and must
    be stored, so that it reads the same each time.  Adds ``sequence_id`` and
    ``offset``; the pieces of a sequence follow each other without gaps from 0.
    Repeated rows each get their own place.

    Ranks are dealt within a length and a share of the documents; the shares'
    counts, summed up, say where each share's ranks begin.  So no task holds all
    pieces of a common length.
    """
    spark = pieces.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    counts = stored(pieces.groupBy("length", "_share").agg(F.count("*").alias("n")), "counts")
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("length", "_share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_begin"))
    lengths = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(best_fit(lengths, most), "length long, _first long, _last long, _sequence long, offset long")
    within = Window.partitionBy("length", "_share").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("_rank", F.row_number().over(within) - 1).join(begins, ["length", "_share"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_begin"))
    placed = ranked.join(F.broadcast(slots), "length").where("_rank between _first and _last")
    return placed.withColumn("sequence_id", F.col("_sequence") + F.col("_rank") - F.col("_first")).select(
        *(c for c in pieces.columns if c not in ("_share", "sequence_id", "offset")), "sequence_id", "offset"
    )


def packed_documents(documents: DataFrame, tokenizer_file: str, keep_ids: bool = True, most: int = SEQUENCE) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``most``
    tokens; the columns are those of ``tokenized`` and ``pack``."""
    return pack(stored(tokenized(documents, tokenizer_file, keep_ids, most), "pieces"), most)


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of the stored documents goes, without the ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packed_documents(read_table(spark, folder, "documents"), tokenizer, keep_ids=False).drop("ids")
