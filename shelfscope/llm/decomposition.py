"""Training sequences of power-of-two lengths, each from one document.

A document's tokens are cut into pieces whose lengths are powers of two: as
many of the greatest length as fit, then the binary digits of the rest. Every
piece is a sequence of its own. Sequences of one length form a bucket, from
which batches are drawn, so nothing is padded and no sequence crosses documents.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.vocabulary import Remembered

_SEQUENCES = "doc_id bigint, start bigint, length int, ids binary, doc_tokens bigint"
#: Bytes of ids after which rows are passed on.
_PASSED_BYTES = 16_000_000

#: Byte-level vocabularies cut a text before a space that a visible character follows.
_CUT = re.compile(r"(?= \S)")
_BLANK_AFTER_SPACE = re.compile(r" (?:\s|$)")
_MARKED_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]+)")


class ByteLevelEncoder:
    """Ids of whole texts by a byte-level ``tokenizers`` file, as the library
    gives them, each distinct word encoded once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.library = Tokenizer.from_file(path)
        if "ByteLevel" not in type(self.library.pre_tokenizer).__name__ or self.library.normalizer or self.library.pre_tokenizer.add_prefix_space:
            raise ValueError(f"{path}: not a plain byte-level vocabulary")
        self.special = re.compile("|".join(re.escape(t.content) for t in self.library.get_added_tokens_decoder().values()) or r"(?!)")
        vocabulary = self.library.get_vocab(with_added_tokens=True)
        self.spaces = np.zeros(max(vocabulary.values()) + 1, bool)  # ids of tokens that start with a space
        self.spaces[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.known = Remembered()  # ids of words with a space before them

    def whole(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def spaced(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word after a space, from one call for all."""
        text = " " + " ".join(words)
        found = self.library.encode(text, add_special_tokens=False)
        encoded = np.array(found.ids, "<u4")
        ids = encoded.tobytes()
        if text.count(" ") == len(words):  # each space starts a word
            cuts = [*(np.flatnonzero(self.spaces[encoded])[1:] * 4).tolist(), len(ids)]
        else:
            ends = np.cumsum([len(word) + 1 for word in words])
            starts = np.fromiter((start for start, _ in found.offsets), np.int64, len(found))
            cuts = (np.searchsorted(starts, ends) * 4).tolist()
        return {word: ids[a:b] for word, a, b in zip(words, [0, *cuts], cuts)}

    def learned(self, words: list[str]) -> dict[str, bytes]:
        """Ids of new words; marks after a word are tokens of their own."""
        cut = {word: found.groups() for word in words if (found := _MARKED_WORD.fullmatch(word))}
        plain = {word for word in words if word not in cut}.union(letters for letters, _ in cut.values())
        if new := [word for word in plain if word not in self.known]:
            self.known.add(self.spaced(new))
        return {word: self.known[letters] + self.marks(marks) for word, (letters, marks) in cut.items()}

    @functools.lru_cache(1 << 12)
    def marks(self, marks: str) -> bytes:
        return self.whole(marks)

    def __call__(self, text: str) -> bytes:
        if self.special.search(text):
            return self.whole(text)
        if _BLANK_AFTER_SPACE.search(text):
            first, *rest = _CUT.split(text)
            rest = [piece[1:] for piece in rest]
        else:
            first, *rest = text.split(" ")
        return b"".join([self.whole(first), *self.known.of(rest, self.learned)])


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(path)


def piece_lengths(n: int, longest: int) -> list[int]:
    """``n`` as a sum of powers of two, falling, none above ``longest``."""
    return [longest] * (n // longest) + [1 << bit for bit in reversed(range(longest.bit_length() - 1)) if n % longest >> bit & 1]


def sequences(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 1024) -> DataFrame:
    """Every token of ``docs`` (doc_id, text) in exactly one sequence.

    Returns doc_id, ``start`` (the document's ids before the sequence), length,
    ``ids`` (little-endian unsigned 32-bit integers), doc_tokens and
    sequence_id. ``end_id`` closes each document, so a null or empty text gives
    one sequence of length 1. Repeated rows are documents of their own, null ids
    stay null, other columns are ignored. An empty table gives no rows."""
    if longest < 1 or longest & longest - 1:
        raise ValueError("the greatest length must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, rows, held = encoder(tokenizer), np.array([end_id], "<u4").tobytes(), [], 0
        types = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int64()]

        def passed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "start", "length", "ids", "doc_tokens"])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids, start = encode(text.as_py() or "") + end, 0
                for length in piece_lengths(len(ids) // 4, longest):
                    rows.append((doc, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4))
                    start += length
                held += len(ids)
                if held > _PASSED_BYTES:
                    yield passed_on()
                    rows, held = [], 0
        if rows:
            yield passed_on()

    found = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(cut, _SEQUENCES)
    return found.withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(found: DataFrame, folder: str) -> DataFrame:
    """Writes ``sequences`` below ``folder``, a new one, with a folder for each
    length, and returns the written table: a batch reads one of its buckets."""
    found.write.partitionBy("length").parquet(folder)
    return found.sparkSession.read.schema(found.schema).parquet(folder)
