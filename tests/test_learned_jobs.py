"""Families, sequences and learnt scores against plain versions, on the tables and on small made-up rows."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from quarry.operators.families import families, partners
from quarry.operators.learned import learn_scores
from quarry.operators.sequences import first_ratings, frequent_sequences
from quarry.plans import baskets, recommend, sentiment


def plain_families(users):
    """Item to (family, partner, interest, n_items), for baskets of at least 10 common buyers."""
    single = Counter(i for items in users for i in items)
    both = Counter(p for items in users for p in combinations(sorted(items), 2))
    best = {}
    for pair, n in both.items():
        for x, y in (pair, pair[::-1]):
            interest = Fraction(n, single[x]) - Fraction(single[y], len(users))
            if n >= 10 and interest > 0 and (x not in best or (-interest, y) < (-best[x][0], best[x][1])):
                best[x] = (interest, y)
    linked = {x: {x} for x in best}
    for x, (_, y) in best.items():
        joined = linked[x] | linked[y]
        for i in joined:
            linked[i] = joined
    return {x: (min(linked[x]), y, pytest.approx(float(interest)), len(linked[x])) for x, (interest, y) in best.items()}


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_product_families(spark, request, table):
    data = request.getfixturevalue(table)
    users = defaultdict(set)
    for r in baskets.pruned_baskets(spark, data).select("user", "item").collect():
        users[r.user].add(r.item)
    found = {r.item: tuple(r)[1:] for r in baskets.product_families(spark, data).collect()}
    assert found == plain_families(list(users.values()))


def test_long_chains_and_circles_of_partners(spark):
    chain = [(f"a{i:03d}", f"a{i + 1:03d}", 1.0) for i in range(100)] + [("a100", "a098", 1.0), ("b", "c", 1.0), ("c", "b", 1.0)]
    found = families(spark.createDataFrame(chain, "item string, partner string, interest double")).collect()
    assert {(r.family, r.n_items) for r in found if r.item[0] == "a"} == {("a000", 101)}
    assert {(r.family, r.n_items) for r in found if r.item[0] != "a"} == {("b", 2)} and len(found) == 103


def test_equal_interests_go_by_name(spark):
    pairs = spark.createDataFrame([(["x", "z"], 10), (["x", "y"], 10)], "items array<string>, support long")
    support = spark.createDataFrame([("x", 20), ("y", 12), ("z", 12)], "item string, support long")
    assert {r.item: r.partner for r in partners(pairs, support, 1000).collect()} == {"x": "y", "y": "x", "z": "x"}


def plain_sequences(rows, least, share):
    times = defaultdict(dict)
    for user, item, stars, at in rows:
        if None in (user, item, stars, at) or not at.isascii() or not at.isdigit() or len(at) not in (10, 13):
            continue
        at = int(at) * (1000 if len(at) == 10 else 1)
        times[user][item] = min(at, times[user].get(item, at))
    least = max(least, share * len(times))
    supports = Counter((i,) for own in times.values() for i in own)
    supports = {s: n for s, n in supports.items() if n >= least}
    found, longest = {}, supports
    while longest:
        # Only items that are frequent can follow.
        counts = Counter(
            (*s, i)
            for own in times.values()
            for s in longest
            if all(x in own for x in s) and all(own[a] < own[b] for a, b in zip(s, s[1:], strict=False))
            for i, at in own.items()
            if at > own[s[-1]]
        )
        grown = {s: n for s, n in counts.items() if n >= least}
        found |= {s: (len(s), n, pytest.approx(n / longest[s[:-1]])) for s, n in grown.items()}
        longest = grown
    return found


def test_rating_sequences(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/ratings.parquet").select("user", "item", "ratings", "timestamp").collect()]
    found = {tuple(r["items"]): (r.k, r.support, r.confidence) for r in recommend.rating_sequences(spark, odd).collect()}
    assert found == plain_sequences(rows, 10, 0.005)


def test_sequences_of_any_length(spark):
    pick = random.Random(2)
    rows = []
    for user in range(60):
        order = list("abcdef") if user < 30 else pick.sample("abcdefgh", 8)
        rows += [(f"u{user}", item, 1.0, str(1_600_000_000 + 10 * i)) for i, item in enumerate(order)]
    rows += [("u1", "a", 2.0, "1600000999"), ("u2", "b", 1.0, "1500000000000"), ("u3", "h", 1.0, ""), ("u4", None, 1.0, "1600000000"), ("u5", "h", None, "1600000000")]
    found = frequent_sequences(first_ratings(spark.createDataFrame(rows, "user string, item string, ratings double, timestamp string")), 20, 0.1).collect()
    expected = plain_sequences(rows, 20, 0.1)
    assert {tuple(r["items"]): (r.k, r.support, r.confidence) for r in found} == expected and max(map(len, expected)) == 6


def plain_scores(posts, fixed):
    """Scores that solve the conditions as one linear system."""
    words = sorted({w for own in posts for w in own if w not in fixed})
    place = {w: i for i, w in enumerate(words)}
    holders = Counter(w for own in posts for w in own)
    a, b = np.eye(len(words)), np.zeros(len(words))
    for own in posts:
        new = [w for w in own if w not in fixed]
        for w in new:
            part = 0.85 / holders[w] / len(own)
            b[place[w]] += part * sum(fixed.get(x, 0) for x in own)
            for x in new:
                a[place[w], place[x]] -= part
    return {w: (pytest.approx(s, abs=1e-6), holders[w]) for w, s in zip(words, np.linalg.solve(a, b), strict=True)}


def test_learnt_scores(spark):
    pick = random.Random(4)
    fixed = {"good": 1.0, "bad": -1.0, "so": 0.0}
    posts = [set(pick.choices([*fixed, *"abcdefghijklmnop"], k=pick.randrange(1, 6))) for _ in range(60)] + [{"alone"}, {"good", "rare"}]
    words = spark.createDataFrame([(i, w) for i, own in enumerate(posts) for w in own], "post_id long, word string")
    listed = spark.createDataFrame(list(fixed.items()), "word string, score double")
    assert {r.word: (r.score, r.posts) for r in learn_scores(words, listed).collect()} == plain_scores(posts, fixed)
    assert learn_scores(words.where("false"), listed).count() == 0


def test_learned_lexicon_keeps_its_conditions(spark, odd):
    found = sentiment.learned_lexicon(spark, odd).collect()
    assert found and all(-0.85 <= r.score <= 0.85 and r.posts > 0 for r in found)
    listed = {r.term for r in sentiment.lexicon_table(spark, odd).collect()}
    assert not listed & {r.word for r in found} and len({r.word for r in found}) == len(found)
