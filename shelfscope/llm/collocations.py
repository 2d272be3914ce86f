"""Phrases whose words belong together, mined by dynamic itemset counting.

The documents lie in a few shards, which are scanned in turn, again and again.
All words count from the first scan on. A longer phrase is looked for as soon as
both phrases that it holds without its first and without its last word have been
seen often enough. So lengths interleave, and most phrases that can't be frequent
are never counted.

A frequent phrase has its share of the least number in one shard at least. The
first scan in which a phrase has it brings the phrase into the state, where it
stays open for one full cycle. The state keeps which shards a phrase has been
found in, so counting one twice changes nothing. That allows the scans to look
up phrases in filters of bounded size, which may say yes too often, never no.
A scan that finds nothing of a phrase leaves its shard open: one of the phrase's
parts may have been too rare so far, and the phrase not looked for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.storage import saved

LONGEST = 4
#: Shards in a cycle.
SHARDS = 4
#: A filter has 16 bits for each phrase in the state, up to 2^28 bits, or 32 MB.
BITS_PER_PHRASE, MOST_BITS = 16, 28
#: Spark's bitmap functions put 2^15 bits in one bitmap.
_BITMAP_BITS = 15
#: Bytes of text whose phrases are counted together.
SLICE_BYTES = 8_000_000

#: Ends a piece. No word holds a capital once they are lower-cased.
_BREAK = b"A"
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else 32 if c == 9 else 10 if c in b".,;:!?\n\v\f\r" else c for c in range(256))

_COUNTED = "lang string, phrase string, hash bigint, n bigint"


def _slices(texts: list[bytes]) -> Iterator[tuple[bytes, int]]:
    """Texts with breaks between them, in slices cut between words. Each starts
    with the last words of the one before; with their number."""
    text, at, carried = (b" " + _BREAK + b" ").join(texts), 0, []
    while at < len(text):
        end = at + SLICE_BYTES
        end = len(text) if end >= len(text) else text.find(b" ", end)
        end = len(text) if end < 0 else end
        yield b" ".join([*carried, text[at:end]]), len(carried)
        tail = text[at:end]
        size = 1 << 12
        while size < len(tail) and len(tail[-size:].split()) <= LONGEST:
            size *= 2
        carried = (carried + tail[-size:].split())[-(LONGEST - 1):]
        at = end


def _hashes(words: pa.StringArray, lang: str) -> np.ndarray:
    """64 bits of each word; different words may share them."""
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset:][:len(words) + 1].astype(np.int64)
    letters = np.frombuffer(words.buffers()[2], np.uint8)[ends[0]:ends[-1]].astype(np.uint64)
    sizes = np.diff(ends)
    powers = np.cumprod(np.full(sizes.max(initial=0) + 1, 0x9E3779B97F4A7C15, np.uint64))
    at = np.arange(len(letters)) - np.repeat(ends[:-1] - ends[0], sizes)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((letters + np.uint64(1)) * powers[at])])
    x = np.diff(sums[ends - ends[0]]) + np.uint64(zlib.crc32(lang.encode()))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit is set that a hash's first bits number."""
    at = (hashes >> np.uint64(64 - (8 * len(bits)).bit_length() + 1)).astype(np.int64)
    return bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1


def _phrases(text: bytes, carried: int, lang: str, first_cycle: bool, frequent: np.ndarray, recent: np.ndarray, opened: np.ndarray) -> Iterator[tuple]:
    """Phrases, their hashes and counts in one slice, by number of words."""
    coded = pc.ascii_split_whitespace(pa.array([text]).cast(pa.string())).flatten().dictionary_encode()
    codes, words = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    keep = pc.not_equal(words, "").to_numpy(zero_copy_only=False) if len(words) else np.zeros(0, bool)
    if not keep.all():
        inside = keep[codes]
        carried -= int((~inside[:carried]).sum())
        codes = codes[inside]
    breaks = pc.equal(words, _BREAK.decode()).to_numpy(zero_copy_only=False) if len(words) else keep
    hashes = _hashes(words, lang)
    counts = np.bincount(codes[carried:], minlength=len(words))
    seen = np.flatnonzero((counts > 0) & ~breaks & (first_cycle | _holds(opened, hashes)))
    yield 1, words.take(pa.array(seen)), hashes[seen], counts[seen]

    # Of the phrase that ends at each position: its hash, whether it is frequent, and whether longer ones can start with it.
    hashed, often, late = hashes[codes], (_holds(frequent, hashes) & ~breaks)[codes], _holds(recent, hashes)[codes]
    levels = []
    for _ in range(2, LONGEST + 1):
        at = np.flatnonzero(often[:-1] & often[1:]) + 1
        before = hashed[at - 1]
        new = (before << np.uint64(21) | before >> np.uint64(43)) ^ hashes[codes[at]]
        wanted = np.zeros(len(codes), bool)
        wanted[at] = (late[at - 1] | late[at] | _holds(opened, new)) & (at >= carried)
        hashed = np.zeros(len(codes), np.uint64)
        often, late = np.zeros((2, len(codes)), bool)
        hashed[at], often[at], late[at] = new, _holds(frequent, new), _holds(recent, new)
        levels.append((wanted, hashed))

    # Phrases are numbered where they count, or where a longer one that counts starts with them.
    needed = [levels[-1][0]]
    for wanted, _ in reversed(levels[:-1]):
        needed.insert(0, wanted | np.append(needed[0][1:], False))
    known, ids = words, codes
    for n, (at, (wanted, hashed)) in enumerate(zip(map(np.flatnonzero, needed), levels), 2):
        keys = pa.array(ids[at - 1] * len(words) + codes[at]).dictionary_encode()
        numbers, pairs = keys.indices.to_numpy(), keys.dictionary.to_numpy()
        known = pc.binary_join_element_wise(known.take(pa.array(pairs // len(words))), words.take(pa.array(pairs % len(words))), " ")
        hash_of = np.zeros(len(pairs), np.uint64)
        hash_of[numbers] = hashed[at]
        counts = np.bincount(numbers[wanted[at]], minlength=len(pairs))
        seen = np.flatnonzero(counts)
        yield n, known.take(pa.array(seen)), hash_of[seen], counts[seen]
        ids = np.zeros(len(codes), np.int64)
        ids[at] = numbers


def _scan(shard: DataFrame, first_cycle: bool, filters: Broadcast) -> DataFrame:
    """Counts of the open phrases in one shard, as slices give them; in the first
    cycle also those of all words and, as the phrase without words, their sum."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[bytes]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts.setdefault(lang, []).append(text.translate(_FOLDED).replace(b"\n", b" " + _BREAK + b" "))
            for lang in list(texts):
                for text, carried in _slices(texts.pop(lang)):
                    for n, phrases, hashes, counts in _phrases(text, carried, lang, first_cycle, *filters.value):
                        if n == 1 and first_cycle:
                            phrases, hashes, counts = pa.concat_arrays([phrases, pa.array([""])]), np.append(hashes, np.uint64(0)), np.append(counts, counts.sum())
                        yield pa.RecordBatch.from_arrays([
                            pa.array([lang] * len(counts), pa.string()), phrases, pa.array(hashes.view(np.int64)), pa.array(counts.astype(np.int64))], ["lang", "phrase", "hash", "n"])

    return shard.mapInArrow(count, _COUNTED)


def _filters(state: DataFrame | None, scan: int) -> np.ndarray:
    """Three bit arrays for a scan: phrases found frequent so far, those among
    them from which longer ones can have started within the last cycle, and
    phrases that haven't been in the state for a full cycle."""
    if state is None:
        return np.zeros((3, 1 << _BITMAP_BITS - 3), np.uint8)
    bits = min(MOST_BITS, max(_BITMAP_BITS, (BITS_PER_PHRASE * state.count()).bit_length()))
    at = F.shiftrightunsigned("hash", 64 - bits) + 1
    part_of = F.col("since").isNotNull() & (F.size(F.split("phrase", " ")) < LONGEST)
    wanted = (part_of, part_of & (F.col("since") >= scan - SHARDS), F.col("entered") > scan - SHARDS)
    parts = state.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(*(F.bitmap_construct_agg(F.when(w, F.bitmap_bit_position(at))) for w in wanted))
    found = np.zeros((3, 1 << bits - _BITMAP_BITS, 1 << _BITMAP_BITS - 3), np.uint8)
    for part, *some in parts.collect():  # three times the filter's size at most
        found[:, part - 1] = [np.frombuffer(x, np.uint8) for x in some]
    return found.reshape(3, -1)


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """Every phrase of up to four words that occurs ``least`` times or more in
    the texts of its language: lang, phrase, n. The phrase without words has the
    number of all word occurrences, however few."""
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    dealt = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text, (F.monotonically_increasing_id() % SHARDS).alias("shard"))
    shards = saved(dealt, "texts", by="shard")
    state, scan, filters = None, 0, _filters(None, 0)
    while scan < SHARDS or filters[1:].any():
        shard = scan % SHARDS
        sent = docs.sparkSession.sparkContext.broadcast(filters)
        new = _scan(shards.where(F.col("shard") == shard).select("lang", "text"), scan < SHARDS, sent).withColumnRenamed("n", "here")
        both = new if state is None else new.unionByName(state, allowMissingColumns=True)
        for name in () if state else ("n", "shards", "since", "entered"):
            both = both.withColumn(name, F.lit(None).cast("bigint"))
        both = both.groupBy("lang", "phrase").agg(*(F.max(c).alias(c) for c in ("hash", "n", "shards", "since", "entered")), F.sum("here").alias("here"))
        both = both.where(F.col("entered").isNotNull() | (F.col("here") * SHARDS >= least) | (F.col("phrase") == "")).na.fill(0, ["n", "shards", "here"])
        counted = F.col("shards").bitwiseAND(1 << shard) != 0
        both = both.select("lang", "phrase", "hash", F.when(counted, F.col("n")).otherwise(F.col("n") + F.col("here")).alias("n"),
                           F.col("shards").bitwiseOR(F.when(F.col("here") > 0, 1 << shard).otherwise(0)).alias("shards"), "since", F.coalesce("entered", F.lit(scan)).alias("entered"))
        state = saved(both.withColumn("since", F.coalesce("since", F.when((F.col("n") >= least) & (F.col("phrase") != ""), F.lit(scan)))), "phrases")
        sent.destroy()
        scan += 1
        filters = _filters(state, scan)
    return state.where((F.col("n") >= least) | (F.col("phrase") == "")).select("lang", "phrase", "n")


def _part(words: Column, first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, first, length), " ")


def collocations(docs: DataFrame, least: int = 30, scale: int = 2_000_000, absorbed_percent: int = 80, most: int = 2000) -> DataFrame:
    """The ``most`` phrases of each language whose words attract each other most.

    ``docs`` has text and lang (null: no text, language ``und``); other columns
    are ignored. ASCII capitals count as small letters; ``.,;:!?`` and line ends
    part phrases. A phrase of 2 to 4 words that occurs a >= ``least`` times is cut
    in two where its parts, which occur l and r times, give the lowest score
    scale * a / (l + r), rounded down; the first such cut counts. A phrase goes if
    a longer one that holds it occurs ``absorbed_percent`` of a or more. Returns
    lang, rank, phrase, a, l, r, n (all words of the language) and score. Repeated
    rows count each time. An empty table, or one without frequent phrases, gives
    no rows."""
    known = saved(frequent_phrases(docs, least), "frequent-phrases")
    words = F.split("phrase", " ")
    found = known.where(F.col("phrase").contains(" ")).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size"))

    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.col("words"), 1, F.col("k")).alias("left"), _part(F.col("words"), F.col("k") + 1, F.col("size")).alias("right"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    cuts = cuts.withColumn("score", F.expr(f"cast({scale} as decimal(38, 0)) * a div (l + r)"))
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = found.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    inner = inner.groupBy("lang", _part(F.col("words"), F.col("first"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = lowest.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * absorbed_percent))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    totals = known.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
