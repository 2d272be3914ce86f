"""Token ids on disk: raw id payloads with a minimal perfect hash index.

A dataset is a folder of shard files and a ``manifest`` table that lists those
that count, with the range of keys in each. A shard file holds, one after the
other, the ids of its documents as little-endian integers, the sections that
``_Writer.close`` names and a JSON footer with each section's place. The index
maps a document key to the place of its ids; a stored fingerprint tells keys
that the shard doesn't hold. So a document is found with a few small reads,
however large its shard.
"""

from __future__ import annotations

import bisect
import functools
import json
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.vocabulary import Remembered, pieces

MANIFEST = "shard int, file string, n_documents bigint, n_ids bigint, first_key bigint, last_key bigint"
DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
#: Where a document's ids are: the number of ids before them in the shard, and how many.
_PLACE = np.dtype([("start", "<i8"), ("length", "<i8"), ("print", "<u4")])
#: Bits of the index whose count of earlier bits is stored once.
_BLOCK = 512
#: Bytes of ids read at once.
_READ = 1 << 23


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 well-mixed bits of each key (the splitmix64 finalizer)."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct keys to 0..n-1 with a few bits a key. Each level is a
    bit array in which a key that no other key meets sets its bit; the others
    go on to the next level. A key's number is the rank of its bit."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.bits, self.sizes = bits, sizes
        self.firsts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.ranks = np.concatenate([[0], np.cumsum(bits)]).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels, left = [], keys
        while len(left):
            size = 2 * len(left) + 1
            at = (_mixed(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[at]]
        return cls(np.concatenate([*levels, np.zeros(0, bool)]), np.array([len(x) for x in levels], np.int64))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; -1 for some, not all, of the unknown ones."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = (_mixed(keys[left], level) % np.uint64(size)).astype(np.int64) + self.firsts[level]
            hit = self.bits[at]
            out[left[hit]] = self.ranks[at[hit]]
            left = left[~hit]
        return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, 1000) >> np.uint64(32)).astype(np.uint32)


def _open(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(folder)


class _Writer:
    """Streams the ids of one shard to its file; keys and lengths stay in memory."""

    def __init__(self, folder: str, width: int):
        fs, at = _open(folder)
        self.name = f"{uuid.uuid4().hex}.ids"  # a repeated task never touches another attempt's file
        self.out, self.width = fs.open_output_stream(f"{at}/{self.name}"), width
        self.keys: list[int | None] = []
        self.lengths: list[int] = []

    def add(self, key: int | None, ids: bytes) -> None:
        self.out.write(ids)
        self.keys.append(key)
        self.lengths.append(len(ids) // self.width)

    def close(self) -> None:
        given = np.array([k is not None for k in self.keys])
        keys = np.array([k or 0 for k in self.keys], np.int64)
        distinct, rows = np.unique(keys[given], return_index=True)
        rows = np.flatnonzero(given)[rows]
        index = PerfectHash.of(distinct)
        numbers = index(distinct)
        lengths = np.array(self.lengths, np.int64)
        places = np.empty(len(distinct), _PLACE)
        places["start"][numbers], places["length"][numbers], places["print"][numbers] = (np.cumsum(lengths) - lengths)[rows], lengths[rows], _fingerprints(distinct)
        bits = np.concatenate([index.bits, np.zeros(-len(index.bits) % _BLOCK, bool)])
        at, footer = sum(self.lengths) * self.width, {"width": self.width, "levels": index.sizes.tolist(), "sections": {}}
        for name, values in (("keys", keys), ("given", given), ("lengths", lengths), ("bits", np.packbits(bits)), ("ranks", index.ranks[:-1:_BLOCK]), ("places", places)):
            self.out.write(values.tobytes())
            footer["sections"][name] = (at, len(values))
            at += values.nbytes
        tail = json.dumps(footer).encode()
        self.out.write(tail + len(tail).to_bytes(8, "little"))
        self.out.close()


class Shard:
    """Access to one shard file, in order or by key. Opening it reads the footer only."""

    kinds = {"keys": np.int64, "given": bool, "lengths": np.int64, "bits": np.uint8, "ranks": np.int64, "places": _PLACE}

    def __init__(self, folder: str, name: str):
        fs, at = _open(folder)
        self.file = fs.open_input_file(f"{at}/{name}")
        end = self.file.size()
        size = int.from_bytes(self.file.read_at(8, end - 8), "little")
        footer = json.loads(self.file.read_at(size, end - 8 - size))
        self.width, self.levels, self.sections = footer["width"], np.array(footer["levels"], np.int64), footer["sections"]

    def section(self, name: str, first: int = 0, n: int | None = None) -> np.ndarray:
        """``n`` values of a section from the ``first`` on; without ``n``, all of them."""
        at, size = self.sections[name]
        kind = np.dtype(self.kinds[name])
        return np.frombuffer(self.file.read_at((size if n is None else n) * kind.itemsize, at + first * kind.itemsize), kind)

    def ids(self, start: int, length: int) -> np.ndarray:
        """Ids from a place in the shard, as little-endian unsigned 32-bit integers."""
        return np.frombuffer(self.file.read_at(length * self.width, start * self.width), f"<u{self.width}").astype("<u4")

    def place(self, key: int) -> tuple[int, int] | None:
        """Start and length of a document's ids; None if the shard doesn't hold the key."""
        first, known = 0, np.array([key], np.int64)
        for level, size in enumerate(self.levels.tolist()):
            block, bit = divmod(first + int(_mixed(known, level)[0] % np.uint64(size)), _BLOCK)
            bits = np.unpackbits(self.section("bits", block * _BLOCK // 8, _BLOCK // 8))
            if bits[bit]:
                start, length, mark = self.section("places", int(self.section("ranks", block, 1)[0]) + int(bits[:bit].sum()), 1)[0].tolist()
                return (start, length) if mark == _fingerprints(known)[0] else None
            first += size
        return None


_MARKS = ".,;:!?"
#: A word of common letters and the marks after it.
_WORD = re.compile(f"([A-Za-zÀ-ÖØ-öø-ÿ]+)([{_MARKS}]*)")


class _Encoder:
    """Ids of texts by the tokenizers library, each distinct piece encoded once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.library = Tokenizer.from_file(path)
        self.width = 2 if self.library.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4
        self.known = Remembered()
        splitter, normalizer = self.library.pre_tokenizer, self.library.normalizer
        self.marks_apart = bool(splitter) and all(len(splitter.pre_tokenize_str("a" + mark)) == 2 for mark in _MARKS)
        self.any_case = bool(normalizer) and normalizer.normalize_str("AÉ") == "aé"

    def packed(self, ids: list[int]) -> bytes:
        return np.array(ids, f"<u{self.width}").tobytes()

    def encoded(self, parts: list[str]) -> dict[str, bytes]:
        """The ids of each piece, from one call for all: a token belongs to the
        piece in which it starts."""
        found = self.library.encode(" ".join(parts), add_special_tokens=False)
        ids = self.packed(found.ids)
        ends = np.cumsum([len(part) + 1 for part in parts])
        starts = np.fromiter((start for start, _ in found.offsets), np.int64, len(found))
        cuts = (np.searchsorted(starts, ends) * self.width).tolist()
        return {part: ids[a:b] for part, a, b in zip(parts, [0, *cuts], cuts)}

    def learned(self, parts: list[str]) -> dict[str, bytes]:
        """The ids of each new piece. Where the vocabulary parts words from marks,
        a word is encoded once for all marks around it, and for capitals too if
        they don't matter."""
        cut = {}
        for part in parts if self.marks_apart else ():
            if found := _WORD.fullmatch(part):
                word, marks = found.groups()
                cut[part] = (word.lower() if self.any_case else word, marks)
        wanted = {part for part in parts if part not in cut}.union(*cut.values()) - {""}
        known = self.known
        if new := [part for part in wanted if part not in known]:
            known.add(self.encoded(new))
        return {part: known[word] + known[marks] if marks else known[word] for part, (word, marks) in cut.items()}

    def __call__(self, text: str) -> bytes:
        return b"".join(self.known.of(pieces(text), self.learned))


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> _Encoder:
    return _Encoder(path)


def encoded_length(text: Column, tokenizer: str) -> Column:
    """Number of ids that ``write_token_ids`` gives each whole text (bigint), the
    end id apart; 0 for null."""

    @F.pandas_udf("bigint")
    def length(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = _encoder(tokenizer)
        for texts in batches:
            yield texts.map(lambda text: len(encode(text)) // encode.width)

    return length(F.coalesce(text, F.lit("")))


def write_token_ids(docs: DataFrame, folder: str, tokenizer: str, end_id: int, shards: int,
                    key: str = "doc_id", text: str = "text") -> None:
    """Writes the ids of every whole text, each document closed by ``end_id``,
    in ascending key order to ``shards`` files or fewer below ``folder``.

    Null texts count as empty. Null keys come first; they, and all but one row
    of a repeated key, can be read in order but not by key. An empty table
    gives a manifest without rows. Other columns are ignored."""
    fs, at = _open(folder)
    fs.create_dir(at)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, out = _encoder(tokenizer), None
        end = encode.packed([end_id])
        for batch in batches:
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                out = out or _Writer(folder, encode.width)
                out.add(k, encode(t.as_py() or "") + end)
        if out:
            out.close()
            keys = [k for k in out.keys if k is not None] or [None]
            row = {"shard": TaskContext.get().partitionId(), "file": out.name, "n_documents": len(out.keys), "n_ids": sum(out.lengths), "first_key": keys[0], "last_key": keys[-1]}
            whole = pa.int64()
            yield pa.RecordBatch.from_pylist([row], pa.schema([
                ("shard", pa.int32()), ("file", pa.string()), ("n_documents", whole), ("n_ids", whole), ("first_key", whole), ("last_key", whole)]))

    ordered = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text")).repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


def shards_for(docs: DataFrame, text: str = "text", text_bytes: int = 1 << 28) -> int:
    """How many shards hold about ``text_bytes`` of text each, but no fewer than the
    session's shuffle partitions."""
    size = docs.agg(F.sum(F.octet_length(text).cast("bigint"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // text_bytes), 1)


def _listed(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest, with the number of ids before each shard in ``start``."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    # One row per shard file, so a single task can add them up.
    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    return manifest.withColumn("start", F.coalesce(before, F.lit(0)))


def _documents(keys: pa.Array, starts: np.ndarray, lengths: np.ndarray, ids: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([keys, pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])


def read_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a dataset: its key, the number of ids before it
    in the whole dataset, its number of ids, and the ids as little-endian
    unsigned 32-bit integers. Each shard's index is compared with its keys."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            shard = Shard(folder, row["file"])
            keys, given, lengths = shard.section("keys"), shard.section("given"), shard.section("lengths")
            starts = np.cumsum(lengths) - lengths
            distinct, first = np.unique(keys[given], return_index=True)
            index = PerfectHash(np.unpackbits(shard.section("bits"), count=int(shard.levels.sum())).astype(bool), shard.levels)
            if (shard.section("places")[index(distinct)]["start"] != starts[given][first]).any():
                raise ValueError(f"{row['file']}: the index doesn't match the keys")
            # Documents that start in the same stretch of the file are read at once.
            cuts = np.flatnonzero(np.diff(starts * shard.width // _READ)) + 1
            for some in np.split(np.arange(len(keys)), cuts):
                ids = shard.ids(int(starts[some[0]]), int(lengths[some].sum()))
                texts = [x.tobytes() for x in np.split(ids, np.cumsum(lengths[some])[:-1])]
                yield _documents(pa.array(keys[some], mask=~given[some]), starts[some] + row["start"], lengths[some], texts)

    listed = _listed(spark, folder)
    return listed.repartitionByRange(max(1, listed.count()), "shard").mapInArrow(read, DOCUMENTS)


def find_token_ids(spark: SparkSession, folder: str, keys: list[int]) -> DataFrame:
    """The rows of ``read_token_ids`` for the documents named by ``keys``, looked up
    through the index: only shards whose range holds a key are opened, and only
    the ids asked for are read. Keys that no document has give no row."""
    wanted = sorted(set(keys))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            shard = Shard(folder, row["file"])
            for key in wanted[bisect.bisect_left(wanted, row["first_key"]):bisect.bisect_right(wanted, row["last_key"])]:
                if place := shard.place(key):
                    yield _documents(pa.array([key], pa.int64()), np.array([place[0] + row["start"]]), np.array([place[1]]), [shard.ids(*place).tobytes()])

    within = F.exists(F.lit(wanted).cast("array<bigint>"), lambda k: k.between(F.col("first_key"), F.col("last_key")))
    return _listed(spark, folder).where(within).repartition("file").mapInArrow(read, DOCUMENTS)
