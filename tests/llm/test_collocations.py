"""Phrase mining against a plain count of every phrase."""
import random
import re
from collections import Counter

import pytest

from shelfscope.llm import collocations

COLUMNS = "text string, lang string, n string, phrase string"


def plain(rows, least, most):
    """The same result, from counts of all phrases."""
    counts, totals = {}, Counter()
    for text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 5):
                for i in range(len(words) - k + 1):
                    counts.setdefault(lang or "und", Counter())[tuple(words[i:i + k])] += 1
    out = []
    for lang, seen in counts.items():
        found = {p: a for p, a in seen.items() if a >= least and len(p) > 1}
        scored = []
        for p, a in found.items():
            score, k = min((2_000_000 * a // (seen[p[:k]] + seen[p[k:]]), k) for k in range(1, len(p)))
            longer = [b for q, b in found.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 80 * a for b in longer):
                scored.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_rows(seed):
    rng = random.Random(seed)
    words = ["the", "The", "of", "é", "É", "new", "york", "city\x1c", "a", "\x00b", "x" * 50]
    marks = [" ", " ", " ", " ", "\t", "  ", ", ", "\n", ".", "\r\n", " "]
    rows = [("".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randrange(60))), rng.choice(["en", "de", None]), "x", "y") for _ in range(120)]
    return rows + [rows[0]] * 20 + [(None, "en", None, None), ("", None, None, None), ("new york city " * 3000, "fr", None, None)]


@pytest.mark.parametrize("slice_bytes", [8_000_000, 700])
def test_equals_plain_counts(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(collocations, "SLICE_BYTES", slice_bytes)
    rows = made_up_rows(slice_bytes)
    scans = []
    monkeypatch.setattr(collocations, "_scan", lambda *a, scan=collocations._scan: scans.append(a) or scan(*a))
    got = sorted(map(tuple, collocations.collocations(spark.createDataFrame(rows, COLUMNS), least=8, most=40).collect()))
    assert got == plain(rows, 8, 40)
    assert collocations.SHARDS < len(scans) < 2 * collocations.SHARDS * collocations.LONGEST


def test_filters_may_say_yes_too_often(spark, monkeypatch):
    def some(state, scan, filters=collocations._filters):
        return filters(state, scan) | (255 if scan == 1 else 0)  # the second scan finds every phrase wanted

    monkeypatch.setattr(collocations, "_filters", some)
    rows = made_up_rows(3)
    got = sorted(map(tuple, collocations.collocations(spark.createDataFrame(rows, COLUMNS), least=8, most=40).collect()))
    assert got == plain(rows, 8, 40)


def test_no_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], COLUMNS)).count() == 0
    assert collocations.collocations(spark.createDataFrame([("a b", "en", "", "")], COLUMNS)).count() == 0
