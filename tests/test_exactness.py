"""Results do not depend on rounding, on the order of addition or on how work is split."""

import os
from fractions import Fraction

import pytest

from quarry.operators import interactions, itemsets, recommend, sentiment
from quarry.session import materialize, release_stages


def test_scores_that_cancel_give_no_sign(spark):
    lexicon = spark.createDataFrame(
        [("emotion", "up", 0.1), ("emotion", "more", 0.2), ("emotion", "down", -0.3)], "lexicon string, term string, score double"
    )
    stops = spark.createDataFrame([], "word string")
    posts = spark.createDataFrame([(1, "up more down"), (2, "down more up"), (3, "more up down up")], "post_id long, text string")
    scores = {r.post_id: r.s1 for r in sentiment.lexicon_scores(posts, lexicon, stops).collect()}
    assert scores == {1: 0.0, 2: 0.0, 3: 0.1}


def test_a_chain_that_loses_one_link_a_round_ends_empty(spark):
    links = [(f"u{i}", f"i{j}") for i in range(6) for j in (i, i + 1)]
    pairs = spark.createDataFrame(links, "user string, item string")
    assert interactions.prune_to_fixpoint(pairs, 2, 2).count() == 0


def test_equal_similarities_are_ranked_by_item(spark):
    stars = [("a", 5.0), ("b", 1.0), ("c", 3.0)]
    rows = [(u, item, r) for item in ("t", "x2", "x1") for u, r in stars]
    rows += [(f"{u}{n}", "x2", 3.0) for u, _ in stars for n in range(4)] + [("q", "x1", 3.0), ("q", "x2", 3.0)]
    pruned = spark.createDataFrame(rows, "user string, item string, rating double")
    sims = recommend.item_similarity(pruned, "t")
    found = {r.item: r.similarity for r in sims.collect()}
    assert found["t"] == pytest.approx(1.0) and found["x1"] == pytest.approx(found["x2"]) == pytest.approx(1.0)
    near = recommend.user_neighbours(pruned, sims, recommend.unrated_users(pruned, "t"))
    assert [r.item for r in near.where("user = 'q'").orderBy("rank").collect()] == ["x1", "x2"]


def test_similarities_that_differ_below_double_precision_keep_their_order(spark):
    # Made-up ratings: one far outlier makes all similarities alike to 1e-12 or less.
    target = {"a": 500, "b": 100}
    middle = [49_999_950 + step for step in (7, 3, 0, 3, 9, 1)]
    items = {f"x{n}": {"a": 500, "b": 100, "far": 99_999_900, "mid": m} for n, m in enumerate(middle)}
    rows = [(u, i, r / 100) for i, rated in [("t", target), *items.items()] for u, r in rated.items()]
    pruned = spark.createDataFrame(rows + [("q", i, 3.0) for i in items], "user string, item string, rating double")

    def exact(item):
        rated = [*items[item].values(), 300]
        mean = Fraction(sum(rated), len(rated))
        return 1 / sum((r - mean) ** 2 for r in rated)

    sims = recommend.item_similarity(pruned, "t")
    values = [r.similarity for r in sims.where("item <> 't'").collect()]
    assert 0 < min(values) and max(values) - min(values) < 1e-12
    for order, sign in (("most", -1), ("least", 1)):
        near = recommend.user_neighbours(pruned, sims, recommend.unrated_users(pruned, "t"), order=order)
        ranked = [r.item for r in near.where("user = 'q'").orderBy("rank").collect()]
        assert ranked == sorted(items, key=lambda i: (sign * exact(i), i))


def test_parts_of_a_basket_give_every_pair_once(spark):
    baskets = spark.createDataFrame([(u, f"i{n:02}", 1) for u in "ab" for n in range(14)], "user string, item string, m long")
    whole, parted = (itemsets._pair_occurrences(baskets, n) for n in (100, 2))
    assert sorted(map(tuple, parted.collect())) == sorted(map(tuple, whole.collect()))
    assert whole.count() == 14 * 13


def test_stages_can_be_deleted(spark, tmp_path):
    stage = materialize(spark.range(3), "gone")
    path = stage.inputFiles()[0].rsplit("/", 1)[0].removeprefix("file://")
    assert os.path.exists(path)
    release_stages(spark)
    assert not os.path.exists(path)
