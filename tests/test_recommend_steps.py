"""Steps of the recommendation job on small tables, against rows worked out by hand."""

import pytest

from quarry.operators import interactions as ix
from quarry.operators import recommend as rc
from quarry.plans import recommend


@pytest.fixture(scope="module")
def pruned(spark):
    rows = [("u1", "T", 5.0), ("u2", "T", 3.0), ("u3", "T", 1.0), ("u1", "D", 3.0), ("u5", "D", 3.0)]
    return spark.createDataFrame(rows, "user string, item string, rating double")


def test_clean_ratings(spark):
    rows = [("u", "a", 2.0), ("u", "a", 4.0), ("u", "a", 4.0), ("u", "a ", 1.0), (None, "a", 5.0), ("u", None, 5.0), ("v", "a", None)]
    df = spark.createDataFrame(rows, "user string, item string, ratings double")
    assert sorted(map(tuple, ix.clean_ratings(df).collect())) == [("u", "a", 4.0), ("u", "a ", 1.0)]


def test_vectors_and_profile(pruned):
    vectors = {r.item: tuple(r)[1:] for r in rc.item_vectors(pruned).collect()}
    assert vectors == {"T": ({"u1": 5.0, "u2": 3.0, "u3": 1.0}, 9.0, 3, 3.0), "D": ({"u1": 3.0, "u5": 3.0}, 6.0, 2, 3.0)}
    assert sorted(map(tuple, rc.item_profile(pruned, "T").collect())) == [("u1", 5.0, 3.0), ("u2", 3.0, 3.0), ("u3", 1.0, 3.0)]


def test_centered_ratings(pruned):
    found = {(r.user, r.item): (r.rating, r.centered, r.norm) for r in rc.centered_ratings(pruned).collect()}
    norm = pytest.approx(8**0.5)
    assert found == {
        ("u1", "T"): (5.0, 2.0, norm), ("u2", "T"): (3.0, 0.0, norm), ("u3", "T"): (1.0, -2.0, norm),
        ("u1", "D"): (3.0, 0.0, 0.0), ("u5", "D"): (3.0, 0.0, 0.0),
    }


def test_pruning_at_its_limits(spark):
    """Ten items with 25 raters and one with 24; only a user with ten of the popular ones stays."""
    rows = [(f"u{n}", f"i{i}", 3.0) for i in range(10) for n in range(i, i + 25)]
    rows += [(f"u{n}", "rare", 3.0) for n in range(24)]
    df = spark.createDataFrame(rows, "user string, item string, rating double")
    kept = ix.prune_interactions(df, recommend.MIN_ITEM_RATERS, recommend.MIN_USER_ITEMS).collect()
    assert {r.item for r in kept} == {f"i{i}" for i in range(10)}
    assert {r.user for r in kept} == {f"u{n}" for n in range(9, 25)} and len(kept) == 160


def test_more_neighbours_than_are_used(spark):
    """Of 53 positively similar items the 50 most similar count, of equal ones the first by name."""
    items = [f"i{i:02}" for i in range(53)]
    df = spark.createDataFrame([("q", i, 3.0) for i in [*items, "none", "against"]], "user string, item string, rating double")
    sims = spark.createDataFrame(
        [(i, 0.9 if i == "i52" else 0.5) for i in items] + [("none", 0.0), ("against", -0.5)], "item string, similarity double"
    )
    near = rc.user_neighbours(df, sims, df.select("user").distinct()).orderBy("rank").collect()
    assert [r.item for r in near] == ["i52", *items[:49]]
