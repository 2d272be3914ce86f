"""Removal of passages that an earlier document already holds.

A passage counts from WINDOW bytes on. Sorting the suffixes of a whole corpus
is out of reach, so only sampled suffixes are sorted across the cluster, and the
others are induced from them: in every window, the ANCHOR-byte string with the
least hash is its anchor, so equal windows have equal anchors. Anchors that
occur once settle all their windows. For the others, the text around them is
sorted again, window by window. An anchor in very many places, such as a line
that most documents share, would bring too much text together: its windows are
grouped by their own hashes instead.

Texts wait in compressed files in the shared folder between the passes; only
hashes and doubtful stretches of text are shuffled.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.storage import new_path, saved

WINDOW, ANCHOR = 50, 16
#: Bytes of text per file, per bucket of hashes, and at once in memory.
FILE_BYTES, BUCKET_BYTES, SLICE = 1 << 23, 1 << 20, 1 << 18
#: Places from which on an anchor is frequent.
FREQUENT = 1 << 14

_FILES = pa.schema([("file", pa.string()), ("n_bytes", pa.int64())])
_HASHES = pa.schema([("bucket", pa.int64()), ("file", pa.string()), ("hashes", pa.list_(pa.int64())), ("places", pa.list_(pa.int32()))])
_SHARED = pa.schema([("file", pa.string()), ("hashes", pa.list_(pa.int64())), ("frequent", pa.list_(pa.int64()))])
_STRETCHES = pa.schema([
    ("bucket", pa.int64()), ("file", pa.string()), ("docs", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int32())), ("text", pa.binary()), ("hashes", pa.list_(pa.int64())), ("removed", pa.list_(pa.int64()))])
_REMOVED = pa.schema([("file", pa.string()), ("removed", pa.list_(pa.int64()))])

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0x2545F4914F6CDD1D], np.uint64)


def _hashes(text: np.ndarray, length: int) -> np.ndarray:
    """64 bits for the ``length`` bytes from each position on."""
    words = text.astype(np.uint64)
    for n in (1, 2, 4):  # eight bytes from each position on
        words = words[:-n] | words[n:] << np.uint64(8 * n)
    count = len(text) - length + 1
    out = np.zeros(count, np.uint64)
    for i, at in enumerate([*range(0, length - 8, 8), length - 8]):
        part = (words[at:at + count] ^ _ODD[i - 1]) * _ODD[i]
        out += part ^ part >> np.uint64(29)
        out *= _ODD[0]
    return out ^ out >> np.uint64(32)


def _anchors(text: np.ndarray, inside: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchor hash, first window and number of windows, for each run of windows
    with the same anchor; ``inside`` tells windows that lie within a document."""
    span = WINDOW - ANCHOR + 1
    for at in range(0, len(inside), SLICE):
        part = text[at:at + SLICE + WINDOW - 1]
        least, where, wide = _hashes(part, ANCHOR), None, 1
        where = np.arange(len(least), dtype=np.int32)
        while wide < span:  # least of 2, 4, 8 ... neighbours; the first of equals
            step = min(wide, span - wide)
            first = least[:-step] <= least[step:]
            least, where = np.where(first, least[:-step], least[step:]), np.where(first, where[:-step], where[step:])
            wide += step
        valid = inside[at:at + SLICE]
        new = np.flatnonzero(np.concatenate([[True], (where[1:] != where[:-1]) | (valid[1:] != valid[:-1])]))
        sizes = np.diff(np.append(new, len(valid)))
        kept = valid[new]
        # Least hashes crowd near zero; multiplied, they spread over all buckets.
        yield least[new][kept] * _ODD[1], new[kept] + at, sizes[kept]


class _Texts:
    """The documents of one file as one run of bytes."""

    def __init__(self, folder: str, file: str):
        fs, at = pyarrow.fs.FileSystem.from_uri(folder)
        with fs.open_input_file(f"{at}/{file}") as f:
            table = pa.ipc.open_file(f).read_all().combine_chunks()
        self.ids, texts = table["doc_id"], table["text"].chunk(0)
        self.order = self.ids.fill_null((1 << 63) - 1).to_numpy()  # without an id, a document comes last
        self.bounds = np.frombuffer(texts.buffers()[1], np.int64)[:len(texts) + 1]
        self.text = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:self.bounds[-1]]

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inside = np.ones(max(0, len(self.text) - WINDOW + 1), bool)
        for end in self.bounds[1:-1]:
            inside[max(0, end - WINDOW + 1):end] = False
        parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)), *_anchors(self.text, inside)]
        return tuple(np.concatenate(x) for x in zip(*parts))


def _write_files(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, at = pyarrow.fs.FileSystem.from_uri(folder)
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.arrow"  # a repeated task never touches another attempt's file
            table = pa.concat_tables(held).combine_chunks()
            with fs.open_output_stream(f"{at}/{name}") as out, pa.ipc.new_file(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as file:
                file.write_table(table)
            return pa.RecordBatch.from_pylist([{"file": name, "n_bytes": size}], _FILES)

        for batch in batches:
            texts = batch.column(1).fill_null("").cast(pa.large_binary())
            sizes = np.cumsum(pa.compute.binary_length(texts).to_numpy())
            for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes // FILE_BYTES)) + 1):
                if len(rows):
                    held.append(pa.table({"doc_id": batch.column(0), "text": texts}).slice(rows[0], len(rows)))
                    size += held[-1]["text"].nbytes
                if size >= FILE_BYTES:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return write


def _buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """0 to buckets - 1, rising with the hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _anchor_hashes(folder: str, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (f for b in batches for f in b.column(0).to_pylist()):
            hashes, places = np.unique(_Texts(folder, file).anchors()[0], return_counts=True)
            own, firsts = np.unique(_buckets(hashes, buckets), return_index=True)
            bounds = np.append(firsts, len(hashes)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(bounds, x) for x in (hashes.view(np.int64), places.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array([file] * len(own), pa.string()), *lists], schema=_HASHES)

    return run


def _shared_hashes(least: int):
    """Of one bucket: for each file, the hashes that another file has too; those of
    anchors in ``least`` or more places apart, as frequent."""

    def run(rows: pa.Table) -> pa.Table:
        hashes, places = (rows[c].combine_chunks().flatten().to_numpy() for c in ("hashes", "places"))
        values, inverse, files = np.unique(hashes, return_inverse=True, return_counts=True)
        frequent = (np.bincount(inverse, places, len(values)) >= least) & (files > 1)
        found = [[np.intersect1d(x.values.to_numpy(), some, assume_unique=True) for x in rows["hashes"]] for some in (values[(files > 1) & ~frequent], values[frequent])]
        return pa.table([rows["file"], *(pa.array(x, pa.list_(pa.int64())) for x in found)], schema=_SHARED)

    return run


def _hashes_in(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().view(np.uint64)


def _first_stretches(texts: _Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of stretches of one file: their order by document, their documents in this
    order, and whether an earlier document has the same stretch."""
    docs = texts.order[np.searchsorted(texts.bounds, starts, "right") - 1]
    order = np.argsort(docs, kind="stable")
    docs, raw = docs[order], texts.text.data
    first: dict[bytes, int] = {}
    known = (first.setdefault(bytes(raw[a:b]), d) < d for a, b, d in zip(starts[order].tolist(), ends[order].tolist(), docs.tolist()))
    return order, docs, np.fromiter(known, bool, len(order))


def _windows(text: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of each stretch in ``text``: the stretch, the window's place
    in it and its hash."""
    windows = lengths - WINDOW + 1
    stretch = np.repeat(np.arange(len(lengths)), windows)
    inner = np.arange(len(stretch)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = (np.cumsum(lengths) - lengths)[stretch] + inner
    hashes = [np.zeros(0, np.uint64), *(_hashes(text[a:a + SLICE + WINDOW - 1], WINDOW) for a in range(0, len(text) - WINDOW + 1, SLICE))]
    return stretch, inner, np.concatenate(hashes)[at]


def _earliest(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each window, the first document that has the same."""
    order = np.lexsort((docs, hashes))
    new = np.append(True, hashes[order][1:] != hashes[order][:-1])[:len(order)]
    out = np.zeros(len(order), np.int64)
    out[order] = docs[order][new][np.cumsum(new) - 1]
    return out


def _doubtful(folder: str, buckets: int):
    """Text around anchors that occur more than once, by bucket of the anchor; for
    frequent anchors instead the hashes of their windows, by bucket of the window.
    What an earlier document of the same file repeats is removed at once."""

    def run(files: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(files):
            return _STRETCHES.empty_table()
        file = files["file"][0].as_py()
        texts = _Texts(folder, file)
        hashes, starts, counts = texts.anchors()
        values, inverse, times = np.unique(hashes, return_inverse=True, return_counts=True)
        frequent = np.isin(values, _hashes_in(shared["frequent"]))
        some = np.flatnonzero(((times > 1) | frequent | np.isin(values, _hashes_in(shared["hashes"])))[inverse])
        order, docs, known = _first_stretches(texts, starts[some], starts[some] + counts[some] + WINDOW - 1)
        some = some[order]
        raw, ends = texts.text.data, starts + counts + WINDOW - 1
        removed = [np.column_stack([starts[some][known], ends[some][known]])]
        some, docs = some[~known], docs[~known]
        out, apart = [], frequent[inverse][some]

        often = some[apart]
        text = np.concatenate([np.zeros(0, np.uint8), *(texts.text[a:b] for a, b in zip(starts[often], ends[often]))])
        stretch, inner, found = _windows(text, counts[often] + WINDOW - 1)
        doc, at = docs[apart][stretch], starts[often][stretch] + inner
        again = _earliest(found, doc) < doc
        removed.append(np.column_stack([at[again], at[again] + WINDOW]))
        found, doc, at = found[~again], doc[~again], at[~again]
        for bucket, rows in _by_bucket(found, buckets):
            out.append({"bucket": buckets + bucket, "file": file, "docs": doc[rows], "starts": at[rows], "hashes": found[rows].view(np.int64)})

        some, docs = some[~apart], docs[~apart]
        codec = pa.Codec("zstd")
        for bucket, rows in _by_bucket(hashes[some], buckets):
            own = some[rows]
            text = b"".join([raw[a:b] for a, b in zip(starts[own].tolist(), ends[own].tolist())])
            out.append({"bucket": bucket, "file": file, "docs": docs[rows], "starts": starts[own], "lengths": (counts[own] + WINDOW - 1).astype(np.int32), "text": codec.compress(text, asbytes=True)})
        out.append({"bucket": -1 - int(file[:8], 16), "file": file, "removed": np.concatenate(removed).ravel()})
        return pa.Table.from_pylist(out, _STRETCHES)

    return run


def _by_bucket(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that ``hashes`` fall into, with their places."""
    order = np.argsort(hashes, kind="stable")
    own, firsts = np.unique(_buckets(hashes[order], buckets), return_index=True)
    return zip(own.tolist(), np.split(order, firsts[1:]))


def _repeated(rows: pa.Table) -> pa.Table:
    """Of one bucket: for each file, bounds of what an earlier document has."""
    if not rows["removed"].null_count:
        return rows.select(["file", "removed"]).cast(_REMOVED)
    lengths, docs, starts = (rows[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("lengths", "docs", "starts"))
    if not rows["hashes"].null_count:  # windows of frequent anchors
        removed = _earliest(_hashes_in(rows["hashes"]), docs) < docs
        owner = np.repeat(np.arange(len(rows)), [len(x) for x in rows["docs"]])
        return _bounds_by_file(rows, owner[removed], np.column_stack([starts[removed], starts[removed] + WINDOW]))
    sizes = [int(x.values.to_numpy().sum()) for x in rows["lengths"]]
    codec = pa.Codec("zstd")
    text = np.frombuffer(b"".join([codec.decompress(t.as_py(), n, asbytes=True) for t, n in zip(rows["text"], sizes)]), np.uint8)
    owner = np.repeat(np.arange(len(rows)), [len(x) for x in rows["lengths"]])
    stretch, inner, hashes = _windows(text, lengths)
    removed = _earliest(hashes, docs[stretch]) < docs[stretch]
    # Neighbouring windows of a stretch make one run.
    joined = np.append(False, removed[:-1]) & (inner > 0)
    first = np.flatnonzero(removed & ~joined)
    last = np.flatnonzero(removed & ~np.append(removed[1:] & (inner[1:] > 0), False))
    bounds = np.column_stack([starts[stretch[first]] + inner[first], starts[stretch[last]] + inner[last] + WINDOW])
    return _bounds_by_file(rows, owner[stretch[first]], bounds)


def _bounds_by_file(rows: pa.Table, owner: np.ndarray, bounds: np.ndarray) -> pa.Table:
    cuts = np.searchsorted(owner, np.arange(len(rows) + 1))
    found = [bounds[a:b].ravel() for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.table([rows["file"], pa.array(found, pa.list_(pa.int64()))], schema=_REMOVED)


def _cut(folder: str, keep_text: bool):
    def run(files: pa.Table, removed: pa.Table) -> pa.Table:
        out: dict[str, list] = {n: [] for n in ("n_bytes", "n_removed", "n_spans", "kept")}
        if not len(files):
            return pa.table({"doc_id": pa.array([], pa.int64()), **{n: pa.array([], pa.int64()) for n in list(out)[:3]}, "kept": pa.array([], pa.binary() if keep_text else pa.string())})
        texts = _Texts(folder, files["file"][0].as_py())
        bounds = removed["removed"].combine_chunks().flatten().to_numpy().reshape(-1, 2)
        n = len(texts.text) + 1
        gone = np.cumsum(np.bincount(bounds[:, 0], minlength=n) - np.bincount(bounds[:, 1], minlength=n))[:-1] > 0
        for a, b in zip(texts.bounds[:-1], texts.bounds[1:]):
            own = gone[a:b]
            kept = texts.text[a:b][~own].tobytes()
            out["n_bytes"].append(int(b - a))
            out["n_removed"].append(int(b - a) - len(kept))
            out["n_spans"].append(int(np.count_nonzero(own & ~np.append(False, own[:-1]))) if len(own) else 0)
            out["kept"].append(kept if keep_text else hashlib.sha256(kept).hexdigest())
        return pa.table({"doc_id": texts.ids, **out})

    return run


def without_repeats(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Removes every byte of ``docs`` (doc_id, text) that lies in a WINDOW-byte
    string which also starts in a document with a smaller doc_id.

    Returns doc_id, n_bytes, n_removed, n_spans (runs removed) and kept: the
    remaining bytes, which may break a character, or else their SHA-256 in hex.
    Texts are judged as they came, not as others leave them. Null texts count as
    empty; rows with a null id come after all others; rows that share an id
    aren't held against each other."""
    spark = docs.sparkSession
    folder = new_path(spark, "texts")
    fs, at = pyarrow.fs.FileSystem.from_uri(folder)
    fs.create_dir(at)
    files = saved(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_write_files(folder), "file string, n_bytes bigint"), "text-files")
    total = files.agg(F.count("*").alias("files"), F.sum("n_bytes").alias("n_bytes")).first()
    parts, buckets = max(1, total.files), max(1, (total.n_bytes or 0) // BUCKET_BYTES)

    def by_file(rows: DataFrame):
        return rows.repartition(parts, "file").groupBy("file")

    hashes = files.repartition(parts).mapInArrow(_anchor_hashes(folder, buckets), "bucket bigint, file string, hashes array<bigint>, places array<int>")
    shared = hashes.groupBy("bucket").applyInArrow(_shared_hashes(FREQUENT), "file string, hashes array<bigint>, frequent array<bigint>")
    doubtful = by_file(files).cogroup(by_file(shared)).applyInArrow(
        _doubtful(folder, buckets), "bucket bigint, file string, docs array<bigint>, starts array<bigint>, lengths array<int>, text binary, hashes array<bigint>, removed array<bigint>")
    removed = doubtful.groupBy("bucket").applyInArrow(_repeated, "file string, removed array<bigint>")
    again = spark.read.schema(files.schema).parquet(*files.inputFiles()) if files.inputFiles() else files
    return by_file(again).cogroup(by_file(removed)).applyInArrow(
        _cut(folder, keep_text), f"doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept {'binary' if keep_text else 'string'}")
