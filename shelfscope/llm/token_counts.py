"""Token counts by byte-pair merging over a heap and a linked list.

Tokens are only counted: a word has as many tokens as it has symbols at first,
less the merges that its pairs allow. No token identifiers are produced.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.llm.vocabulary import Remembered, pieces

_LOW = (1 << 32) - 1
#: Words whose counts are remembered apart from the marks around them; some 80 MB.
WORDS = 1 << 19


class PairMerger:
    """Counts the tokens of texts for one ``tokenizers`` JSON file with a
    byte-pair model that marks word ends."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        ending = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not ending or any(
                model.get(k) for k in ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")):
            raise ValueError(f"{path}: not a plain byte-pair vocabulary with word ends")
        vocab = model["vocab"]
        self.inner = {s: i for s, i in vocab.items() if len(s) == 1}
        self.last = {s[0]: i for s, i in vocab.items() if len(s) == 1 + len(ending) and s.endswith(ending)}
        self.pairs = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.pairs[vocab[left] << 32 | vocab[right]] = (rank, vocab[left + right])
        tokenizer = Tokenizer.from_file(path)
        self.normalize = tokenizer.normalizer.normalize_str
        self.words = tokenizer.pre_tokenizer.pre_tokenize_str
        added = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.added = re.compile("|".join(added) or r"(?!)")
        self.known = Remembered()
        self.word = functools.lru_cache(WORDS)(self.word)  # a word comes with different marks around it

    def word(self, letters: str) -> int:
        """Tokens of one word, given as byte letters."""
        if len(letters) == 1:
            return 1
        symbols = [self.inner[c] for c in letters[:-1]] + [self.last[letters[-1]]]
        n = count = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        pairs = self.pairs
        heap = [found[0] << 32 | i for i in range(n - 1) if (found := pairs.get(symbols[i] << 32 | symbols[i + 1]))]
        heapify(heap)
        while heap:
            lowest = heappop(heap)
            i = lowest & _LOW
            j = after[i]
            if symbols[i] < 0 or j == n:
                continue
            found = pairs.get(symbols[i] << 32 | symbols[j])
            if not found or found[0] != lowest >> 32:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = found[1], -1
            count -= 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := pairs.get(symbols[i] << 32 | symbols[k]):
                    heappush(heap, found[0] << 32 | i)
            h = before[i]
            if h >= 0 and (found := pairs.get(symbols[h] << 32 | symbols[i])):
                heappush(heap, found[0] << 32 | h)
        return count

    def piece(self, text: str) -> int:
        """Tokens of a piece that may hold special tokens."""
        parts = self.added.split(text)
        return len(parts) - 1 + sum(self.plain([part])[part] for part in parts if part)

    def plain(self, parts: list[str]) -> dict[str, int]:
        """Tokens of each piece, cut into words in one call for all."""
        text = self.normalize(" ".join(parts))
        ends = itertools.accumulate(len(part) + 1 for part in (text.split(" ") if len(parts) > 1 else [text]))
        counts, at, end = [0] * len(parts), 0, next(ends)
        for letters, (start, _) in self.words(text):
            while start >= end:
                at, end = at + 1, next(ends)
            counts[at] += self.word(letters) if letters else 0
        return dict(zip(parts, counts))

    def pieces(self, parts: list[str]) -> dict[str, int]:
        special = {part: self.piece(part) for part in parts if self.added.search(part)}
        plain = [part for part in parts if part not in special]
        return special | (self.plain(plain) if plain else {})

    def text(self, text: str) -> int:
        return sum(self.known.of(pieces(text), self.pieces))


@functools.lru_cache(maxsize=2)
def merger(path: str) -> PairMerger:
    return PairMerger(path)


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of each whole text (bigint), as the vocabulary file
    ``tokenizer`` gives them, without begin or end tokens. Null and empty texts
    have 0; a special token's string inside a text is one token."""

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(merger(tokenizer).text)

    return count(F.coalesce(text, F.lit("")))
