"""Packing documents into training sequences of several permitted lengths.

Variable-capacity best fit: items go, longest first, where they leave the least
room. Where none fits, a bin of the length opens that costs least for each token
it can expect to hold; at the end each bin shrinks to the least length that
holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.storage import saved

CAPACITIES = (512, 1024, 2048, 4096, 8192)
#: Items packed together in one task.
GROUP_ITEMS = 5_000
#: What a sequence costs besides its length, in tokens.
SEQUENCE_COST = 16

_PLACED = "doc_id bigint, first_token bigint, n_tokens bigint, bin_id bigint, capacity int, used int, offset int"


def best_fit(lengths: list[int], capacities: tuple[int, ...] = CAPACITIES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item, and the bins' final capacities."""
    order = np.argsort(-np.asarray(lengths, np.int64), kind="stable")
    falling = np.asarray(lengths, np.int64)[order]
    to_come = np.append(np.cumsum(falling[::-1])[::-1], 0)  # tokens from an item on
    room: list[tuple[int, int]] = []  # (room left, bin) of open bins
    used: list[int] = []
    size: list[int] = []
    bins, offsets = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    for n, i in enumerate(order.tolist()):
        length = int(falling[n])
        at = bisect_left(room, (length, -1))
        if at < len(room):
            _, b = room.pop(at)
        else:
            def cost(capacity: int) -> float:
                fitting = max(n + 1, int(np.searchsorted(-falling, length - capacity)))
                return (capacity + SEQUENCE_COST) / min(capacity, length + int(to_come[fitting]))

            b = len(used)
            used.append(0)
            size.append(min((c for c in capacities if c >= length), key=cost))
        bins[i], offsets[i] = b, used[b]
        used[b] += length
        insort(room, (size[b] - used[b], b))
    return bins, offsets, np.array([min(c for c in capacities if c >= u) for u in used], np.int64)


def packed(docs: DataFrame, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Places every token of ``docs`` (doc_id, size in tokens) in a bin.

    A document longer than the largest capacity is cut into pieces of that
    length and a rest. Returns doc_id, first_token and n_tokens of each piece, its
    bin_id, the bin's capacity and used tokens, and the piece's offset in it. A
    document without tokens, or with a null size, has one row without a bin.
    Repeated rows are placed each on its own; null ids are allowed."""
    largest = max(capacities)
    size = F.coalesce("size", F.lit(0)).cast("bigint")
    docs = saved(docs.select("doc_id", size.alias("size")), "sizes")
    cut = docs.where("size > 0").withColumn("piece", F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / largest).cast("int"))))
    items = cut.select("doc_id", (F.col("piece").cast("bigint") * largest).alias("first_token"), F.least(F.lit(largest), F.col("size") - F.col("piece").cast("bigint") * largest).alias("n_tokens"))
    groups = max(1, docs.count() // GROUP_ITEMS)

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("first_token", "ascending"), ("n_tokens", "ascending")])  # a repeated task packs alike
        lengths = rows["n_tokens"].to_pylist()
        bins, offsets, sizes = best_fit(lengths, capacities)
        used = np.bincount(bins, weights=lengths).astype(np.int64)
        return pa.table({
            "doc_id": rows["doc_id"], "first_token": rows["first_token"], "n_tokens": rows["n_tokens"], "bin_id": (key[0].as_py() << 24) + bins,
            "capacity": sizes[bins].astype(np.int32), "used": used[bins].astype(np.int32), "offset": offsets.astype(np.int32)})

    spread = items.withColumn("group", F.pmod(F.xxhash64("doc_id", "first_token", "n_tokens"), F.lit(groups)))
    placed = spread.groupBy("group").applyInArrow(pack, _PLACED)
    nothing = F.lit(None)
    return placed.unionByName(docs.where("size <= 0").select(
        "doc_id", F.lit(0).cast("bigint").alias("first_token"), F.lit(0).cast("bigint").alias("n_tokens"), nothing.cast("bigint").alias("bin_id"),
        nothing.cast("int").alias("capacity"), nothing.cast("int").alias("used"), nothing.cast("int").alias("offset")))
