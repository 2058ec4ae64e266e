"""Components are those that a walk over the links finds."""

import random

import pytest

from quarry.llm.components import connected_components

SHAPES = {
    "nothing": [],
    "chain": [(i, i + 1) for i in range(20)],
    "chain of mixed ids": [(i * 7 % 23, (i + 1) * 7 % 23) for i in range(22)],
    "stars": [(1, 5), (6, 1), (1, 7), (2, 8), (8, 2), (3, 3), (None, 4)],
    "stars around their largest id": [(9, 1), (9, 2), (9, 3), (8, 4), (8, 5)],
    "random": [(random.Random(n).randrange(60), random.Random(-n - 99).randrange(60)) for n in range(40)],
}


def walk(links):
    low = {i: i for a, b in links if a != b and None not in (a, b) for i in (a, b)}
    for _ in low:
        for a, b in links:
            if a in low and b in low:
                low[a] = low[b] = min(low[a], low[b])
    return low


@pytest.mark.parametrize("shape", SHAPES)
def test_components(spark, shape):
    links = spark.createDataFrame(SHAPES[shape], "a long, b long")
    found = [tuple(r) for r in connected_components(links).collect()]
    assert dict(found) == walk(SHAPES[shape]) and len(found) == len(dict(found))
