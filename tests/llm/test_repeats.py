import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from shelfscope.llm import repeats


def brute(rows):
    out = []
    for key, text in rows:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for other, earlier in rows:
            if other is not None and (key is None or other < key):
                held = (earlier or "").encode()
                for p in range(len(raw) - 49):
                    if raw[p:p + 50] in held:
                        gone[p:p + 50] = [True] * 50
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((key, len(raw), len(raw) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("file_bytes, frequent", [(1 << 23, 1 << 14), (2000, 1 << 14), (2000, 6), (2000, 1)])
def test_repeated_passages_go_from_later_documents(spark, monkeypatch, file_bytes, frequent):
    monkeypatch.setattr(repeats, "FILE_BYTES", file_bytes)
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 1000)
    draw = random.Random(1)
    prose = lambda n: " ".join("".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 9))) for _ in range(n))
    passage, line = prose(60), prose(12)
    rows = [(i, prose(40) + (passage[i:] if i % 3 == 0 else "") + prose(5) + (line if i % 2 else "")) for i in range(20)]
    rows += [(20, rows[3][1]), (21, rows[3][1]), (22, None), (23, ""), (24, "a" * 49), (25, "a" * 50), (26, "a" * 500), (27, "a" * 60 + "b" + "a" * 60),
             (28, passage * 3), (29, passage[:50]), (30, passage[:49]), (None, passage), (31, line + line)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    got = repeats.without_repeats(docs, keep_text=False).collect()
    assert sorted(map(tuple, got), key=str) == brute(rows)


def test_a_line_in_most_documents(spark, monkeypatch):
    """Whatever follows the line differs, so each document has a stretch of its own there."""
    monkeypatch.setattr(repeats, "FILE_BYTES", 4000)
    monkeypatch.setattr(repeats, "FREQUENT", 50)
    draw = random.Random(4)
    line = "this line, made up for the test, stands in nearly every one of the documents"
    rows = [(i, "".join(draw.choices("abcdefgh ", k=60)) + line + "".join(draw.choices("abcdefgh ", k=60))) for i in range(200)]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4), keep_text=False).collect()
    assert sorted(map(tuple, got), key=str) == brute(rows)


def test_windows_of_a_frequent_anchor_are_spread(tmp_path):
    """Each file sends a window once, however many of its documents have it, and to
    the bucket of the window, not of the anchor."""
    draw = random.Random(5)
    line = "this line, made up for the test, stands in nearly every one of the documents"
    texts = ["".join(draw.choices("abcdefgh ", k=60)) + line + "".join(draw.choices("abcdefgh ", k=60)) for _ in range(500)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(500), "text": texts})
    folder = tmp_path.as_uri()
    files = pa.Table.from_batches(repeats._write_files(folder)(iter([batch])))
    hashes, counts = np.unique(repeats._Texts(folder, files["file"][0].as_py()).anchors()[0], return_counts=True)
    lists = pa.array([hashes[counts >= 100].view(np.int64)], pa.list_(pa.int64()))
    shared = pa.table([files["file"], pa.array([[]], pa.list_(pa.int64())), lists], schema=repeats._SHARED)
    rows = repeats._doubtful(folder, 64)(files, shared).to_pylist()
    windows = [(h, d) for r in rows if r["hashes"] for h, d in zip(r["hashes"], r["docs"])]
    assert len(windows) > 5000 and len(set(windows)) == len({h for h, _ in windows}) == len(windows)
    assert max(len(r["hashes"]) for r in rows if r["hashes"]) < 2 * len(windows) / 64


def test_no_documents(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
