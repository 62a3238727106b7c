"""Long texts without spaces are counted like the model's own library counts them."""

from __future__ import annotations

import os
import random

import pytest

from tickerflow.llm.token_counts import PieceCounter


@pytest.fixture(scope="module")
def counter():
    return PieceCounter(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.mark.parametrize("letters", ["etaoinsr", "the", "ing ", "0a", "=-", "ACGT"])
def test_strings_of_few_letters(counter, letters):
    rng = random.Random(letters)
    texts = ["".join(rng.choices(letters, k=size)) for size in (30, 300, 3000) for _ in range(30)]
    assert counter.count(texts) == [len(counter.model.encode(t)) for t in texts]


def test_a_million_letters_without_a_space(counter):
    text = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000))
    assert counter.count([text, "x" * 300_000]) == [len(counter.model.encode(t)) for t in (text, "x" * 300_000)]
