"""Mixing document sources to target weights by a low-discrepancy schedule.

Each source is a tape: its documents in a shuffled order, read again from the
start when it ends. The tape is cut into blocks of equal numbers of words. The
points of a van der Corput sequence, mapped through the sources' cumulative
targets, say whose turn it is; a source's n-th turn takes its n-th block, and
what no turn takes isn't in the mix. So any stretch of the mix holds the
sources close to their weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.storage import saved
from shelfscope.llm.words import word_count

#: Parts of the schedule's range in which points look for their source.
_CELLS = 4096


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Adds ``number`` and ``target`` to ``sources`` (source, source_size).

    Sources in code-point order, null last, weigh ``weights``, repeating, and
    share ``share`` times all words. No target exceeds ``repeats`` times its
    source's size; what is over goes to the others by weight."""
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    most = F.col("source_size") * repeats
    rows = sources.withColumn("number", number).withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("number") % len(weights) + 1))
    # Sources reach their limit in the order of limit over weight. The first that doesn't fixes what a unit of weight gets.
    order = Window.orderBy(most / F.col("weight"), "number")
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    per_weight = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("per_weight", per_weight).withColumn("limit", most / F.col("weight"))
    level = F.min_by(F.when(F.col("per_weight") < F.col("limit"), F.col("per_weight")), F.when(F.col("per_weight") < F.col("limit"), F.struct("limit", "number"))).over(everything)
    return rows.select("source", "source_size", "documents", "number", F.least(most.cast("double"), F.coalesce(level, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def _running(rows: DataFrame, part: Column, order: list[str], value: Column, name: str) -> DataFrame:
    """Adds the sum of ``value`` over a source's earlier rows, ordered by part and
    ``order``: sums of whole parts first, then within the parts, so that a
    large source is spread over many tasks."""
    rows = rows.withColumn("part", part).withColumn("value", value)
    sums = rows.groupBy("number", "part").agg(F.sum("value").alias("sum"))
    earlier = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sums.select("number", "part", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("first"))
    within = Window.partitionBy("number", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = rows.withColumn("within", F.coalesce(F.sum("value").over(within), F.lit(0)))
    return inner.join(firsts, ["number", "part"]).withColumn(name, F.col("first") + F.col("within")).drop("part", "value", "first", "within")


def mixed_blocks(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2,
                 block_words: int = 1024, seed: int = 7) -> DataFrame:
    """The mix of ``docs`` (doc_id, source, size in words), as pieces of documents.

    Returns doc_id, source, size, source_size, target, ``position`` on the
    source's tape, and ``slot`` (place in the mix), ``first_word`` and
    ``n_words`` of each piece. The schedule has a turn for each block of a
    source's target, so its pieces add up to that, rounded down. A document of which the mix takes nothing has one row with
    slot null and n_words 0; so does one without words. Null sources are one
    source; null sizes count as 0; repeated rows are documents of their own."""
    docs = saved(docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("bigint").alias("size")), "sizes")
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    sources = saved(source_targets(sources, weights, share, repeats).withColumn("blocks", F.ceil(F.floor("target") / block_words)), "sources")
    total = sources.agg(F.sum("blocks").alias("blocks"), F.sum("documents").alias("documents")).first()
    blocks, parts = total.blocks or 0, max(256, (total.documents or 0) // 50_000)

    named = docs.join(sources.drop("documents", "blocks").withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    shuffled = named.withColumn("order", F.xxhash64("doc_id", "size", F.lit(seed)))
    tape = _running(shuffled, F.pmod("order", F.lit(parts)), ["order", "doc_id"], F.col("size"), "position").drop("order")
    taken = F.floor("target")
    passes = tape.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    passes = passes.withColumn("from", F.col("turn") * F.col("source_size") + F.col("position"))
    passes = passes.withColumn("to", F.least(F.col("from") + F.col("size"), taken)).where("turn = 0 or from < to")
    some = F.sequence(F.floor(F.col("from") / block_words), F.floor((F.col("to") - 1) / block_words))
    pieces = passes.withColumn("block", F.explode_outer(F.when(F.col("from") < F.col("to"), some)))
    first = F.greatest("from", F.col("block") * block_words)
    pieces = pieces.withColumn("first_word", F.when(F.col("block").isNotNull(), first - F.col("from"))).withColumn("n_words", F.when(F.col("block").isNull(), 0).otherwise(F.least("to", (F.col("block") + 1) * block_words) - first))

    turns = schedule(sources, blocks)
    mixed = pieces.join(turns, ["number", "block"], "left").withColumn("n_words", F.when(F.col("slot").isNotNull(), F.col("n_words")).otherwise(0))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "position", "slot", "first_word", "n_words")


def schedule(sources: DataFrame, blocks: int) -> DataFrame:
    """Whose turn it is in each slot of the mix: number, slot, and ``block``, the
    count of the source's earlier turns. ``sources`` (number, blocks) have ``blocks``
    turns in all.

    A slot's point is the slot's number with its binary digits reversed. Among as
    many points as a power of two each value comes once, so every source gets
    exactly the turns it is due; slots whose point lies beyond the last source
    stay empty."""
    so_far = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    bounds = sources.select("number", "blocks", F.coalesce(F.sum("blocks").over(so_far), F.lit(0)).alias("low")).where("blocks > 0")
    cell = blocks // _CELLS + 1
    bounds = bounds.withColumn("high", F.col("low") + F.col("blocks")).withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") / cell), F.floor((F.col("high") - 1) / cell))))
    digits = max(1, (blocks - 1).bit_length())
    slot = F.conv(F.reverse(F.lpad(F.bin("id"), digits, "0")), 2, 10).cast("bigint")
    points = sources.sparkSession.range(blocks).select(F.col("id").alias("point"), slot.alias("slot"), F.floor(F.col("id") / cell).alias("cell"))
    turns = points.join(bounds, "cell").where("low <= point and point < high").select("number", "slot")
    per_part = max(4096, blocks // 65_536)
    return _running(turns, F.floor(F.col("slot") / per_part), ["slot"], F.lit(1), "block").select("number", "block", "slot")


def words_taken(blocks: DataFrame) -> DataFrame:
    """One row per document of ``mixed_blocks``: in ``taken`` the words that the mix
    takes of it, repeats counted, and the first and last slot that hold some, null
    where none does."""
    kept = ["doc_id", "source", "size", "source_size", "target"]
    used = F.when(F.col("n_words") > 0, F.col("slot"))
    some = blocks.where("size > 0").groupBy(*kept, "position").agg(F.sum("n_words").alias("taken"), F.min(used).alias("first_slot"), F.max(used).alias("last_slot"))
    none = blocks.where("size = 0").select(*kept, F.lit(0).cast("bigint").alias("taken"))
    return some.drop("position").unionByName(none, allowMissingColumns=True)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, source, text and others) as often as the mix
    takes them, rounded to whole documents: up to twice, or not at all. They come in
    the order of the mix. Rows alike in id, source and size are taken alike."""
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    taken = words_taken(mixed_blocks(sized)).groupBy(*[F.col(c).alias(f"of_{c}") for c in ("doc_id", "source", "size")]).agg(
        F.avg("taken").alias("taken"), F.min("first_slot").alias("first_slot"), F.max("last_slot").alias("last_slot"))
    times = taken.withColumn("times", F.round(F.col("taken") / F.nullif("of_size", F.lit(0))).cast("int")).where("times > 0")
    alike = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in ("doc_id", "source", "size")]
    # A document's second time comes where the source's tape is read again.
    slots = F.when(F.col("times") == 1, F.array("first_slot")).otherwise(F.array("first_slot", "last_slot"))
    return sized.join(times, alike).select("row", F.explode(slots).alias("slot")).orderBy("slot").select("row.*")
