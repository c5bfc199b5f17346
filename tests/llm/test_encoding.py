"""Ids must equal those of the library for the whole text, however it is split."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from vaxlake.llm.encoding import Encoder, tokenizer_file

pieces = st.sampled_from(["a", "the", "Ünder", "'s", " ", "  ", "\n", "\t", " ", "\x1c", "1234", "!!", "<|endoftext|>", "<|endof", "text|>", "漢字", ".", "don't", " x", "so,", "1.", "é?", " ²!", "é" * 9])


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.lists(pieces, max_size=60).map("".join), max_size=4))
def test_ids_equal_the_library(texts):
    library, short, whole = CACHE
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    for e in (short, whole):
        assert [np.frombuffer(x, "<u4").tolist() for x in e.encode(texts)] == want


CACHE = (Tokenizer.from_file(tokenizer_file()), Encoder(tokenizer_file(), chunk=40, overlap=4), Encoder(tokenizer_file()))


def test_long_texts_without_spaces(library):
    rng = random.Random(5)
    e = Encoder(tokenizer_file(), chunk=500, overlap=8)
    for text in ("a" * 5000, "".join(rng.choice("abc!? ") for _ in range(9000)), " " * 3000 + "x", "漢字" * 2000, "x" * 1700 + " y" * 900):
        assert np.frombuffer(e.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_very_long_words_keep_the_space_before_them(library):
    for chunk, text in ((1 << 15, "made up " + "ab" * 40_000 + " end"), (60, "éa, b" + " x" * 20 + " 1234" * 3 + " " + "漢" * 300 + " ab-cd"), (60, " " * 3 + "a" * 200)):
        e = Encoder(tokenizer_file(), chunk=chunk, overlap=4)
        assert np.frombuffer(e.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_words_are_learnt_again_once_the_memory_is_full(library):
    rng = random.Random(6)
    e = Encoder(tokenizer_file(), slots=1 << 9)
    for _ in range(30):
        text = " ".join("".join(rng.choice("abcé1,.") for _ in range(rng.randint(1, 24))) for _ in range(200))
        assert np.frombuffer(e.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_most_new_words_are_encoded_without_the_split(library):
    rng = random.Random(7)
    made_up = ["".join(rng.choice("abcdeéüßàæ") for _ in range(rng.randint(1, 20))) + rng.choice(["", ".", "%%%", "'", '.")', "!\nAé,"]) for _ in range(4000)]
    e = Encoder(tokenizer_file())
    split, e.library = e.library, Counted(e.library)
    text = "first " + " ".join([*made_up, "a1b", "it's", "x\n\ny", "…."])
    assert np.frombuffer(e.encode([text[:30_000]])[0], "<u4").tolist() == split.encode(text[:30_000], add_special_tokens=False).ids
    assert e.library.characters < 100


class Counted:
    """Counts the characters that are encoded with the split into words."""

    def __init__(self, library):
        self.library, self.characters = library, 0

    def encode_batch_fast(self, texts, **options):
        self.characters += sum(map(len, texts))
        return self.library.encode_batch_fast(texts, **options)
