"""Packing loses no token and pads little; trie counts equal a direct search."""

import os
import random
import zlib

import numpy as np
import pytest

from quarry.llm.packing import Encoder, Packer
from quarry.llm.token_counts import BYTE_SCORE, ends_trie, trie_counts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_encoder_equals_the_tokenizer_file():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng, parts = random.Random(0), [" ", "\n", "\t", "a", "Word", "'s", "é", "12", "$$", " ", "<|endoftext|>"]
    encoder = Encoder(RANKS)
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_packer_fills_windows_for_any_lengths():
    rng = random.Random(1)
    for _ in range(200):
        packer, total, packed = Packer((16, 8, 4)), 0, 0
        for i in range(rng.randrange(30)):
            n = rng.randrange(1, 40)
            total += n
            packed += sum(size for size, _ in packer.windows(i, b"abcd" * n))
        for size, window in packer.packed():
            assert sum(map(len, window)) == size
            packed += size
        left = [p for _, window in packer.last() for p in window]
        assert sum(map(len, left)) == packer.tokens == total - packed < 16


def best_cut(word, pieces):
    """Score and number of tokens of the best way to cut a word, tried from every start."""
    best = [(0.0, 0)] + [(float("-inf"), 0)] * len(word)
    for end in range(1, len(word) + 1):
        width = len(word[end - 1].encode())
        options = [(best[end - 1][0] + width * BYTE_SCORE, best[end - 1][1] + width)]
        options += [(best[a][0] + pieces[word[a:end]], best[a][1] + 1) for a in range(end) if word[a:end] in pieces]
        best[end] = max(options, key=lambda o: o[0])
    return best[-1][1]


def test_trie_counts_equal_direct_search():
    rng = random.Random(2)
    pieces = {"".join(rng.choices("abcé", k=rng.randrange(1, 5))): -rng.uniform(1, 12) for _ in range(60)}
    words = {"".join(rng.choices("abcéx", k=rng.randrange(1, 12))) for _ in range(2000)}
    assert trie_counts(words, ends_trie(pieces)) == {word: best_cut(word, pieces) for word in words}
