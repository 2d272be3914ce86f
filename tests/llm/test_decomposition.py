"""Sequences of power-of-two lengths hold every document's ids, in order."""
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from shelfscope.llm import decomposition

COLUMNS = "doc_id bigint, text string, length int, start string"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library_ids(path, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_new_words_are_cut_by_their_spaces(vocabulary, monkeypatch):
    encoder = decomposition.ByteLevelEncoder(vocabulary)
    words = ["one", "x\ty", "été", "end\n", "42"]
    # Spaces tell where each word starts, so the encoding is asked for nothing but ids.
    library = encoder.library
    monkeypatch.setattr(encoder, "library", type("Ids", (), {"encode": lambda _, text, **how: type("Found", (), {"ids": library.encode(text, **how).ids})})())
    assert encoder.spaced(words) == {w: np.array(library_ids(vocabulary, " " + w), "<u4").tobytes() for w in words}


def test_encoder_equals_library(vocabulary):
    rng = random.Random(5)
    parts = ["a", "word", "Word,", "it's", "don't", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "　", "é", "日本", "🙂", "12", "3.5", "<|endoftext|>", "!?", ".", "'ll", "_", "​", "é!", "x,y"]
    texts = ["".join(rng.choice([" ", "", " "]) + rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(4000)]
    from tokenizers import Tokenizer

    encode, library = decomposition.encoder(vocabulary), Tokenizer.from_file(vocabulary)
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_each_id_in_one_sequence(spark, vocabulary, tmp_path):
    rows = [(1, "one two three " * 999, 7, "x"), (2, "", None, None), (3, None, None, None), (4, "short text", 1, "y"), (4, "short text", 1, "y"), (None, "no key", 1, "")]
    found = decomposition.write_buckets(decomposition.sequences(spark.createDataFrame(rows, COLUMNS), vocabulary, end_id=0, longest=64), str(tmp_path / "buckets"))
    got = found.collect()
    assert len({r.sequence_id for r in got}) == len(got)
    assert all(r.length == len(r.ids) // 4 and r.length in {1, 2, 4, 8, 16, 32, 64} for r in got)
    texts = defaultdict(list)
    for r in sorted(got, key=lambda r: r.start):
        texts[r.doc_id].append(r)
    for doc, text, *_ in rows:
        if doc != 4:
            assert np.frombuffer(b"".join(r.ids for r in texts[doc]), "<u4").tolist() == library_ids(vocabulary, text) + [0]
            assert {r.doc_tokens for r in texts[doc]} == {sum(r.length for r in texts[doc])}
    assert len(texts[4]) == 2 * len(decomposition.piece_lengths(texts[4][0].doc_tokens, 64))
    assert decomposition.sequences(spark.createDataFrame([], COLUMNS), vocabulary, 0).count() == 0


def test_piece_lengths():
    assert decomposition.piece_lengths(2 * 64 + 13, 64) == [64, 64, 8, 4, 1]
    assert decomposition.piece_lengths(0, 64) == []
