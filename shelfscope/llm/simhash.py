"""Near-duplicate groups of documents by SimHash fingerprints.

Candidates come from covering locality-sensitive hashing: for a radius r there
are 2^(r+1) - 1 bit masks such that any two fingerprints that differ in r bits
or fewer agree on all bits of at least one mask. No pair is missed.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.components import components
from shelfscope.llm.storage import saved

_SPACE = re.compile(rb"[\x20\x09-\x0D]+")
_A_TO_Z = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Shingle hashes whose bits are counted at once.
_AT_ONCE = 1 << 16
#: Fingerprints compared within one task; larger buckets are split by further masks.
BUCKET_ROWS = 1 << 14


def fingerprint_of(text: str, words: int) -> int:
    """A bit is 1 if it is set in over half the hashes of the text's shingles."""
    tokens = _SPACE.sub(b" ", text.encode("utf-8", "surrogatepass").translate(_A_TO_Z)).strip(b" ")
    if not tokens:
        return 0
    blanks = np.flatnonzero(np.frombuffer(tokens, np.uint8) == 32)
    starts = np.concatenate([[0], blanks + 1])
    ends = np.concatenate([blanks, [len(tokens)]])
    n = max(1, len(starts) - words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    hashed, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, _AT_ONCE):
        some = np.array([hashed(tokens[a:b], 42) for a, b in zip(starts[at:at + _AT_ONCE], ends[at:at + _AT_ONCE])], "<u8")
        counts += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = 4) -> Column:
    """SimHash (bigint) of the text's ``words``-word shingles, with A-Z in lower
    case. Fewer words are one shingle; a text without words, or null, has 0."""

    @F.pandas_udf("bigint")
    def prints(texts):
        return texts.map(lambda t: fingerprint_of(t, words)).astype("uint64").astype("int64")

    return prints(F.coalesce(text, F.lit("")))


def covering_masks(radius: int, seed: int) -> list[int]:
    """Each bit gets a random vector of radius + 1 bits. A mask keeps the bits
    whose vector has an odd product with the mask's own non-zero vector; for any
    ``radius`` bits, some such vector has even products with all of theirs."""
    draw = random.Random(seed)
    vectors = [draw.randrange(1 << radius + 1) for _ in range(64)]
    return [sum(((v & own).bit_count() & 1) << i for i, v in enumerate(vectors)) for own in range(1, 1 << radius + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _chains(prints: np.ndarray, nodes: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links enough to connect what lies within the radius: each group is
    walked outwards from one member, over what hasn't been reached yet."""
    left = np.arange(len(prints))
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= radius
            if near.any():
                front.extend(left[near])
                yield np.full(int(near.sum()), nodes[at]), nodes[left[near]]
                left = left[~near]


def _within_buckets(radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Over rows sorted by bucket (level, table, key): links as (a, b), and the
    rows of buckets that are too large with their bucket, to be split."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("table", pa.int64()), ("key", pa.int64()), ("print", pa.int64())])

    def links(found: list) -> pa.RecordBatch:
        a, b = (np.concatenate(x) for x in zip(*found))
        none = pa.nulls(len(a), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), none, none, none], schema=schema)

    def split(table: np.ndarray, key: np.ndarray, prints: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.nulls(len(nodes), pa.int64()), pa.array(table), pa.array(key), pa.array(prints.view(np.int64))], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, large = [np.zeros(0, np.int64)] * 4, None
        for batch in (*batches, None):
            if batch is not None:
                held = [np.concatenate([h, batch.column(n).to_numpy()]) for h, n in zip(held, ("table", "key", "print", "node"))]
            table, key, prints, nodes = held
            if not len(table):
                continue
            edges = np.flatnonzero((table[1:] != table[:-1]) | (key[1:] != key[:-1])) + 1
            bounds = np.concatenate([[0], edges, [len(table)]])
            found = []
            last = len(bounds) - 1 if batch is None else len(bounds) - 2  # the last bucket may go on
            sizes = np.diff(bounds)
            for i in np.flatnonzero((sizes > 1) | (np.arange(len(sizes)) == 0))[:]:
                if i >= last:
                    break
                at = slice(bounds[i], bounds[i + 1])
                if (table[at][0], key[at][0]) == large or sizes[i] > BUCKET_ROWS:
                    yield split(table[at], key[at], prints[at], nodes[at])
                elif sizes[i] > 1:
                    found.extend(_chains(prints[at].view(np.uint64), nodes[at], radius))
            if found:
                yield links(found)
            rest = slice(bounds[last], None)
            held = [x[rest] for x in held]
            if len(held[0]) > BUCKET_ROWS:
                large = (held[0][0], held[1][0])
                yield split(*held)
                held = [x[:0] for x in held]

    return run


def near_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """``prints``: distinct fingerprints (``print``, bigint) with a ``node``.
    Returns links (a, b) that connect all nodes within ``radius`` bits of each
    other, directly or through others; not every pair has a link of its own."""
    found, level = None, 0
    rows = prints.select(F.lit(0).cast("bigint").alias("table"), F.lit(0).cast("bigint").alias("key"), F.lit(0).cast("bigint").alias("used"), "print", "node")
    while True:
        masks = [F.lit(_signed(m)) for m in covering_masks(radius, level)]
        tables = F.posexplode(F.array(*masks)).alias("n", "mask")
        spread = rows.select("table", "used", "print", "node", tables).select(
            (F.col("table") * len(masks) + F.col("n")).alias("table"), F.col("print").bitwiseAND(F.col("used").bitwiseOR(F.col("mask"))).alias("key"), "print", "node")
        sorted_rows = spread.repartition("table", "key").sortWithinPartitions("table", "key")
        done = saved(sorted_rows.mapInArrow(_within_buckets(radius), "a bigint, b bigint, table bigint, key bigint, print bigint"), "near")
        links = done.where("b is not null").select("a", "b")
        found = links if found is None else found.unionByName(links)
        large = done.where("b is null")
        if large.isEmpty():
            return found
        rows = large.select("table", "key", _used(F.col("table"), radius, level).alias("used"), "print", F.col("a").alias("node"))
        level += 1


def _used(table: Column, radius: int, level: int) -> Column:
    """The bits that a bucket's rows share: those of its masks at every level."""
    out, n = F.lit(0).cast("bigint"), (2 << radius) - 1
    for at in range(level, -1, -1):
        masks = F.array(*[F.lit(_signed(m)) for m in covering_masks(radius, at)])
        out = out.bitwiseOR(F.element_at(masks, (F.pmod(table, F.lit(n)) + 1).cast("int")))
        table = F.floor(table / n).cast("bigint")
    return out


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (bigint) and
    component_id, the smallest doc_id that can be reached over fingerprints
    that differ in ``radius`` bits or fewer. Texts without words have
    fingerprint 0 and link like any other. Null ids keep a row: they never name
    a group that has another id. Repeated rows stay repeated."""
    own = saved(docs.select(F.col(key).alias("doc_id"), fingerprint(F.col(text), words).alias("print")), "prints")
    distinct = saved(own.groupBy("print").agg(F.min("doc_id").alias("node")), "distinct-prints")
    roots = components(near_links(distinct.where("node is not null"), radius))
    groups = saved(distinct.join(roots, "node", "left").select("print", F.coalesce("root", "node").alias("component_id")), "groups")
    return own.join(groups, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the document
    with the smallest doc_id stays, in one row, with all its columns. Rows
    without an id all stay."""
    kept = near_duplicates(docs, words, radius).where("doc_id = component_id").select("doc_id").distinct()
    single = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.select(docs.columns).unionByName(docs.where("doc_id is null"))
