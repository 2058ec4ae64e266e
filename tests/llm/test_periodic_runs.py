"""Runs equal those that trying every start and period finds."""

import random

import numpy as np
import pytest

from quarry.llm.periodic_runs import common_extension, find_runs, grammar


def every_run(words, min_words=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(min_words, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def texts(seed):
    """Random texts of few words, with planted repetitions, also one inside another."""
    pick = random.Random(seed)
    for n in [0, 1, 2, 11, 12, 13, *(pick.randrange(200) for _ in range(40))]:
        words = [pick.randrange(pick.choice([1, 2, 3, 50])) for _ in range(n)]
        if pick.random() < 0.7:
            at, unit = pick.randrange(n + 1), [pick.randrange(3) for _ in range(pick.randrange(1, 9))] * pick.randrange(1, 4)
            unit.append(pick.randrange(4))
            words[at:at] = unit * pick.randrange(2, 9)
        yield words


@pytest.mark.parametrize("seed", range(30))
def test_runs_equal_brute_force(seed):
    rows = list(texts(seed))
    first = np.cumsum([0, *map(len, rows)])
    found = list(zip(*(x.tolist() for x in find_runs(np.array(sum(rows, []), dtype=np.uint64), first)), strict=True))
    expected = [(i, start, length, period) for i, words in enumerate(rows) for start, period, length in every_run(words)]
    assert found == expected


def test_extensions_equal_comparing_symbol_by_symbol():
    pick = random.Random(7)
    symbols = np.array([-1] + [pick.randrange(2) if i % 50 < 40 else 1 for i in range(400)] + [-2])
    levels = grammar(symbols)
    pairs = np.array([(a, b) for a in range(1, 401, 3) for b in range(a + 1, 401)])
    found = common_extension(levels, pairs[:, 0], pairs[:, 1])
    for (a, b), n in zip(pairs.tolist(), found.tolist(), strict=True):
        assert (symbols[a : a + n] == symbols[b : b + n]).all() and symbols[a + n] != symbols[b + n]


def collapsed(words, runs):
    dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)
