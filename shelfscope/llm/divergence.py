"""How far the sources of a language differ in their words.

Identical texts are collapsed first: each language's distinct texts are read
once, with the number of copies that each source holds as weights. Sources are
then compared in pairs over the terms that they do use; the terms that neither
uses all differ alike and are only counted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.storage import saved

#: Terms are runs of ASCII letters and other characters beyond ASCII; only ASCII capitals are folded.
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: Distinct terms that a task holds before it passes their counts on.
HELD_TERMS = 500_000
#: Counts of a source and term compared together in one task.
BLOCK_COUNTS = 200_000
#: Numbers in a matrix of all sources and some terms.
MATRIX_NUMBERS = 4_000_000

_TERMS = "lang string, source string, term binary, count bigint, documents bigint"
_DISTANCES = "lang string, a string, b string, distance bigint, terms bigint"


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Each language's distinct texts: lang, text, and ``copies``, an array of
    (source, copies). Texts are recognised by their SHA-256."""
    rows = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text"))).withColumn("digest", F.sha2("text", 256))
    copies = rows.groupBy("lang", "digest", "source").agg(F.count("*").alias("copies"))
    # One row brings the copies of a source, the others the text: no list grows with the copies.
    both = rows.select("lang", "digest", "text", F.lit(None).cast("struct<source:string,copies:bigint>").alias("of")).unionByName(
        copies.select("lang", "digest", F.lit(None).cast("string").alias("text"), F.struct("source", "copies").alias("of")))
    return both.groupBy("lang", "digest").agg(F.max("text").alias("text"), F.collect_list("of").alias("copies")).drop("digest")


def term_counts(texts: DataFrame) -> DataFrame:
    """Occurrences and documents of every term by lang and source, from
    ``distinct_texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (words, documents) in counts.items():
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(words), pa.string()), pa.array([source] * len(words), pa.string()), pa.array(list(words), pa.binary()),
                    pa.array(list(words.values()), pa.int64()), pa.array([documents[w] for w in words], pa.int64())], ["lang", "source", "term", "count", "documents"])
            counts.clear()

        for batch in batches:
            for lang, text, copies in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                words = text.as_py().translate(_FOLDED).split()
                if len(copies) == 1 and copies[0]["copies"] == 1:
                    into = counts.setdefault((lang, copies[0]["source"]), (Counter(), Counter()))
                    into[0].update(words)
                    into[1].update(set(words))
                    continue
                once = Counter(words)
                for copy in copies:
                    n, (all_words, documents) = copy["copies"], counts.setdefault((lang, copy["source"]), (Counter(), Counter()))
                    for word, times in once.items():
                        all_words[word] += n * times
                        documents[word] += n
            if sum(len(words) for words, _ in counts.values()) > HELD_TERMS:
                yield from passed_on()
        yield from passed_on()

    found = texts.select("lang", F.col("text").cast("binary").alias("text"), "copies").mapInArrow(count, _TERMS)
    found = found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    return found.withColumn("term", F.col("term").cast("string"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of ``total`` words, in billionths, from 1."""
    return F.expr(f"1 + cast(1000000000 as decimal(38, 0)) * ({count} + 5) div ({total} + 5 * {terms})")


def _distances(shares: DataFrame, sources: DataFrame, blocks: int) -> DataFrame:
    """For every pair of a language's sources, the sum of differences over the
    terms that either uses, and their number, block by block.

    ``shares``: lang, source, term, share; ``sources``: lang, source, absent, the
    share of a term that a source doesn't use."""
    listed = sources.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "absent"))).alias("sources"))
    spread = shares.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
    # Only a block's first row names the sources.
    named = listed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    rows = spread.select("lang", "block", "source", "term", "share", F.lit(None).cast("array<struct<source:string,absent:bigint>>").alias("sources")).unionByName(
        named.select("lang", F.col("block").cast("bigint").alias("block"), F.lit(None).cast("string").alias("source"), F.lit(None).cast("string").alias("term"), F.lit(None).cast("bigint").alias("share"), "sources"))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        given = table["term"].is_valid()
        sources = next(x for x in table.filter(pa.compute.invert(given))["sources"].to_pylist())
        used = table.filter(given)
        names, absent = [s["source"] for s in sources], np.array([s["absent"] for s in sources], np.int64)
        row = used["source"].combine_chunks().dictionary_encode() if used.num_rows else pa.array([], pa.string()).dictionary_encode()
        place = {name: i for i, name in enumerate(names)}
        row = np.array([place[x] for x in row.dictionary.to_pylist()], np.int64)[row.indices.to_numpy()] if used.num_rows else np.zeros(0, np.int64)
        column = used["term"].combine_chunks().dictionary_encode().indices.to_numpy() if used.num_rows else row
        share = used["share"].to_numpy()
        distance, terms = np.zeros((len(names), len(names)), np.int64), np.zeros((len(names), len(names)), np.int64)
        width = max(1, MATRIX_NUMBERS // max(1, len(names)))
        for first in range(0, int(column.max()) + 1 if len(column) else 0, width):
            some = (column >= first) & (column < first + width)
            matrix = np.repeat(absent[:, None], min(width, int(column.max()) + 1 - first), axis=1)
            uses = np.zeros(matrix.shape, bool)
            matrix[row[some], column[some] - first], uses[row[some], column[some] - first] = share[some], True
            for a in range(len(names)):
                mine = np.flatnonzero(uses[a])  # terms of a count here, those that b alone uses when b's turn comes
                apart = np.abs(matrix[:, mine] - matrix[a, mine])
                alone = ~uses[:, mine]
                distance[a] += np.where(np.arange(len(names)) > a, apart.sum(1), (apart * alone).sum(1))
                terms[a] += np.where(np.arange(len(names)) > a, len(mine), alone.sum(1))
        a, b = np.triu_indices(len(names), 1)
        return pa.table({"lang": pa.array([key[0].as_py()] * len(a), pa.string()), "a": pa.array([names[i] for i in a], pa.string()), "b": pa.array([names[i] for i in b], pa.string()),
                         "distance": (distance + distance.T)[a, b], "terms": (terms + terms.T)[a, b]})

    found = rows.groupBy("lang", "block").applyInArrow(compare, _DISTANCES)
    return found.groupBy("lang", "a", "b").agg(F.sum("distance").alias("distance"), F.sum("terms").alias("terms"))


def source_divergence(docs: DataFrame, least_documents: int = 30, most_terms: int = 50) -> DataFrame:
    """Compares the sources of each language by their terms.

    ``docs`` has text, lang and source; null counts as empty, other columns are
    ignored, repeated rows count each time. The terms of a language are those in
    at least ``least_documents`` of its documents. A term's share in a source or
    language is 1 + floor(10^9 (count + 5) / (words + 5 terms)). Returns lang,
    source, part, item, value and rank: part ``pair`` has the sum of differences
    in share to every other source; part ``term`` the terms that the source uses
    more than its language, by difference, ``most_terms`` of them. Pairs of a
    language without terms have value 0; an empty table gives no rows."""
    texts = saved(distinct_texts(docs), "distinct-texts")
    groups = texts.select("lang", F.explode("copies.source").alias("source")).distinct()
    # The sources of one term are as many as its language has, however often it occurs.
    terms = term_counts(texts).groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("count").alias("in_lang"), F.collect_list(F.struct("source", "count")).alias("in"))
    kept = saved(terms.where(F.col("documents") >= least_documents).select("lang", "term", "in_lang", F.inline("in")), "terms")

    langs = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("count").alias("lang_words"))
    words = kept.groupBy("lang", "source").agg(F.sum("count").alias("words"))
    sources = groups.join(langs, "lang", "left").join(words, ["lang", "source"], "left").na.fill(0, ["terms", "lang_words", "words"])
    sources = saved(sources.withColumn("absent", F.when(F.col("terms") > 0, _share("0", "words", "terms")).otherwise(0)), "sources")
    shares = kept.join(sources, ["lang", "source"]).withColumn("share", _share("count", "words", "terms"))

    blocks = kept.count() // BLOCK_COUNTS + 1
    apart = _distances(shares.select("lang", "source", "term", "share"), sources.select("lang", "source", "absent"), blocks)
    ends = [sources.select("lang", F.col("source").alias(s), F.col("absent").alias(f"absent_{s}"), *(["terms"] if s == "a" else [])).withColumnRenamed("terms", "all_terms") for s in "ab"]
    apart = apart.join(ends[0], ["lang", "a"]).join(ends[1], ["lang", "b"])
    unused = (F.col("all_terms") - F.col("terms")) * F.abs(F.col("absent_a") - F.col("absent_b"))
    apart = apart.withColumn("value", F.col("distance") + unused)
    pairs = apart.select("lang", "value", F.inline(F.array(*(F.struct(F.col(s).alias("source"), F.col(o).alias("item")) for s, o in ("ab", "ba")))))

    more = (F.col("share") - _share("in_lang", "lang_words", "terms")).alias("value")
    typical = shares.select("lang", "source", F.col("term").alias("item"), more).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.withColumn("rank", F.row_number().over(order)) for rows in (pairs, typical)]
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return ranked[0].withColumn("part", F.lit("pair")).select(columns).unionByName(ranked[1].where(F.col("rank") <= most_terms).withColumn("part", F.lit("term")).select(columns))
