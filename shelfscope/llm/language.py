"""Language identification with error-correcting output codes.

Every language has a codeword. For each bit, a binary classifier over character
n-grams tells the languages that have a 1 there from those that have a 0. A
text gets the language whose codeword is nearest to the classifiers' answers,
each answer weighted by how well it tells that language in the training texts.
"""

from __future__ import annotations

import functools
import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
#: A text is taken in stretches of so many characters.
_STRETCH = 1 << 20
#: From this many n-grams on, more text adds no certainty.
_ENOUGH = 200
_SPACE = 32


@functools.cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Buckets of all 1-, 2- and 3-grams of letters in lower case, by stretch of
    text; whatever stands between words is one blank. Nothing without letters."""
    for at in range(0, len(text), _STRETCH):
        points = np.frombuffer(text[at:at + _STRETCH].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[points]
        if not letter.any():
            continue
        points = np.where(letter, points, _SPACE)[letter | np.append(True, letter[:-1])].astype(np.uint64)
        points = np.concatenate([[_SPACE], points, [_SPACE]]).astype(np.uint64)
        grams = [points, points[:-1] << np.uint64(21) | points[1:], points[:-2] << np.uint64(42) | points[1:-1] << np.uint64(21) | points[2:]]
        mixed = np.concatenate(grams) * np.uint64(0x9E3779B97F4A7C15)
        yield (mixed >> np.uint64(50)).astype(np.int64)


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """A row of +1 and -1 per language. Up to five languages get every way to
    tell some from the others; more get the best of random codes, by the least
    distance between two rows."""
    if languages <= 5:
        return np.array([[1 - 2 * (c >> i & 1) for c in range(1, 1 << max(1, languages - 1))] for i in range(languages)])
    draw, bits = random.Random(seed), 8 * (languages - 1).bit_length()
    best, most = None, -1
    for _ in range(50):
        code = np.array([[draw.choice((-1, 1)) for _ in range(bits)] for _ in range(languages)])
        code = code[:, np.abs(code.sum(axis=0)) < languages]
        nearest = int(((code.shape[1] - code @ code.T) // 2 + np.eye(languages, dtype=int) * bits).min())
        if nearest > most:
            best, most = code, nearest
    return best


@dataclass
class Languages:
    names: list[str]
    code: np.ndarray  # language by bit
    evidence: np.ndarray  # bucket by bit: log odds of a 1
    trust: np.ndarray  # language by bit, each row adding up to 1

    @classmethod
    def learned(cls, counts: pd.DataFrame) -> Languages:
        """``counts``: lang, bucket, n over all training texts."""
        names = sorted(counts.lang.unique())
        if not names:
            return cls([], np.zeros((0, 0)), np.zeros((BUCKETS, 0)), np.zeros((0, 0)))
        table = np.full((len(names), BUCKETS), 0.5)
        table[np.searchsorted(names, counts.lang), counts.bucket] += counts.n
        table /= table.sum(axis=1, keepdims=True)
        code = codewords(len(names))
        ones, zeros = ((code == side).astype(float) for side in (1, -1))
        share = [(side / np.maximum(side.sum(axis=0), 1)).T @ table + 1e-9 for side in (ones, zeros)]
        evidence = np.log(share[0] / share[1]).T
        trust = np.maximum(table @ evidence * code, 1e-6)
        return cls(names, code, evidence, trust / trust.sum(axis=1, keepdims=True))

    def predict(self, text: str) -> tuple[str, float, bool]:
        total, n = np.zeros(self.code.shape[1]), 0
        for buckets in ngrams(text):
            total += self.evidence[buckets].sum(axis=0)
            n += len(buckets)
        if not n or not self.names:
            return "und", 0.0, True
        answers = total / n * min(n, _ENOUGH)
        loss = (self.trust * np.logaddexp(0, -self.code * answers)).sum(axis=1)
        likely = np.exp(loss.min() - loss)
        best = int(np.argmin(loss))
        score = float(likely[best] / likely.sum())
        return self.names[best], score, score < 0.9


def learn(texts: DataFrame) -> Languages:
    """Learns from all rows of ``texts`` (text, lang); rows with a null in either
    are left out. The driver gets one number per language and bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                own = seen.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for buckets in ngrams(text.as_py()):
                    own += np.bincount(buckets, minlength=BUCKETS)
        for lang, own in seen.items():
            some = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), pa.array(some), pa.array(own[some])], ["lang", "bucket", "n"])

    given = texts.select("text", "lang").dropna()
    counts = given.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    return Languages.learned(counts.toPandas())


def language(text: Column, languages: Languages) -> Column:
    """A struct of lang, score (0 to 1) and ambiguous for each whole text. Texts
    that are null or have no letter are ``und`` with score 0, as is everything
    if no language was learned."""

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([languages.predict(t) for t in texts], columns=["lang", "score", "ambiguous"])

    return predict(F.coalesce(text, F.lit("")))
