"""The comparison of sources against one over all terms and documents."""
import random
import re
from collections import Counter

import pytest

from shelfscope.llm import divergence

COLUMNS = "text string, lang string, source string, term string, count int"


def plain(rows, least, most):
    counts, documents = {}, {}
    for text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts.setdefault((lang, source), Counter()).update(terms)
        documents.setdefault(lang, Counter()).update(set(terms))
    out = []
    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= least]
        groups = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        q = shares(sum(groups.values(), Counter()))
        p = {s: shares(c) for s, c in groups.items()}
        for s in groups:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_equals_plain_comparison(spark, monkeypatch, small):
    if small:
        for name, value in (("HELD_TERMS", 3), ("BLOCK_COUNTS", 7), ("MATRIX_NUMBERS", 12)):
            monkeypatch.setattr(divergence, name, value)
    rng = random.Random(3)
    words = ["the", "THE", "of", "Éa", "éa", "x1y", "a b", "long" * 30, "rare", "z", "日本", "don't"]
    rows = [(" ".join(rng.choices(words, range(1, 13), k=rng.randrange(30))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "", None, "É"]), "t", 1) for _ in range(150)]
    rows += [rows[0]] * 60 + [("only here", "fr", "a", None, None), (None, "fr", "b", None, None), ("", None, None, None, None)]
    got = sorted(map(tuple, divergence.source_divergence(spark.createDataFrame(rows, COLUMNS), least_documents=12, most_terms=3).collect()))
    assert got == plain(rows, 12, 3)


def test_no_rows(spark):
    assert divergence.source_divergence(spark.createDataFrame([], COLUMNS)).count() == 0
