"""Item-item recommendation on a hand-built ratings table."""

import glob

import pytest

from quarry.operators import recommend as rc
from quarry.plans import recommend

RATINGS = {
    "T": {"u1": 5, "u2": 3, "u3": 1},
    "A": {"u1": 5, "u3": 1, "u4": 3},
    "B": {"u1": 4, "u2": 2, "u4": 5, "u6": 1},
    "C": {"u1": 1, "u3": 5, "u5": 3},
    "D": {"u1": 3, "u5": 3},
}


@pytest.fixture(scope="module")
def pruned(spark):
    rows = [(u, i, float(r)) for i, us in RATINGS.items() for u, r in us.items()]
    return spark.createDataFrame(rows, "user string, item string, rating double")


def test_similarity(pruned):
    sims = {r.item: r.similarity for r in rc.item_similarity(pruned, "T").collect()}
    assert sims == pytest.approx({"T": 1.0, "A": 1.0, "B": 0.223607, "C": -1.0, "D": 0.0}, abs=1e-6)
    assert sims["D"] == 0.0


def test_predictions(pruned):
    unrated = rc.unrated_users(pruned, "T")
    sims = rc.item_similarity(pruned, "T")
    most = {r.user: r.prediction for r in rc.predict_ratings(rc.user_neighbours(pruned, sims, unrated, 50, "most"), unrated).collect()}
    assert most == pytest.approx({"u4": 3.365488, "u5": 0.0, "u6": 1.0}, abs=1e-6)
    k1 = {r.user: r.prediction for r in rc.predict_ratings(rc.user_neighbours(pruned, sims, unrated, 1, "most"), unrated).collect()}
    assert k1["u4"] == pytest.approx(3.0)
    least = {r.user: r.prediction for r in rc.predict_ratings(rc.user_neighbours(pruned, sims, unrated, 1, "least"), unrated).collect()}
    assert least["u4"] == pytest.approx(5.0)


def test_complete_and_missing_target(pruned):
    rows = {r.user: (r.rating, r.predicted) for r in rc.complete_ratings(pruned, "T").collect()}
    assert rows["u1"] == (5.0, False) and rows["u3"] == (1.0, False)
    assert rows["u6"][1] is True and len(rows) == 6
    assert rc.complete_ratings(pruned, "missing").count() == 0
    assert rc.item_similarity(pruned, "missing").count() == 0


def test_prediction_within_neighbour_ratings(spark, sf001):
    nb = recommend.user_neighbours(spark, sf001)
    preds = {r.user: r.prediction for r in recommend.predict_ratings(spark, sf001).collect()}
    bounds = {}
    for r in nb.collect():
        lo, hi = bounds.get(r.user, (r.rating, r.rating))
        bounds[r.user] = (min(lo, r.rating), max(hi, r.rating))
    for user, p in preds.items():
        if user in bounds:
            assert bounds[user][0] - 1e-9 <= p <= bounds[user][1] + 1e-9
        else:
            assert p == 0.0
    sims = [r.similarity for r in recommend.item_similarity(spark, sf001).collect()]
    assert all(-1 - 1e-9 <= s <= 1 + 1e-9 for s in sims)


def test_rating_report(spark, sf001, tmp_path):
    out = str(tmp_path / "ratings")
    report = recommend.rating_report(spark, sf001, out_dir=out)
    lines = [r.line for r in report.orderBy("line_no").collect()]
    full = recommend.complete_ratings(spark, sf001).collect()
    ordered = sorted(full, key=lambda r: (not r.predicted, r.user))
    assert len(lines) == len(ordered)
    for line, r in zip(lines, ordered):
        head, value = line.split(" is -> ")
        assert head == f"Rating for Item:B00HOTA1X9 by userID : {r.user}"
        assert "." in value or "E" in value
        assert float(value) == pytest.approx(r.rating, rel=1e-9)
    parts = glob.glob(out + "/part-*")
    assert len(parts) == 1 and open(parts[0]).read().splitlines() == lines


def test_results_do_not_depend_on_partitioning(spark, sf001):
    pruned = recommend.pruned_ratings(spark, sf001)
    a = {r.user: (r.rating, r.predicted) for r in rc.complete_ratings(pruned.repartition(3), recommend.TARGET).collect()}
    b = {r.user: (r.rating, r.predicted) for r in rc.complete_ratings(pruned.repartition(11, "item"), recommend.TARGET).collect()}
    assert a.keys() == b.keys() and a
    for u in a:
        assert a[u][1] == b[u][1] and a[u][0] == pytest.approx(b[u][0], rel=1e-12, abs=1e-12)


def test_latest_ratings(spark):
    from quarry.operators.forecast import latest_ratings

    rows = [("u", "a", 1.0, "1700000000"), ("u", "a", 2.0, "1700000001000"), ("u", "a", 3.0, "1700000001"), ("u", "b", 5.0, ""),
            ("u", "b", 5.0, None), ("u", "b", None, "1700000000"), ("u", "b", 4.0, "17000000001"), ("v", "b", 4.0, "1700000000")]
    df = spark.createDataFrame(rows, "user string, item string, ratings double, timestamp string")
    assert sorted(map(tuple, latest_ratings(df).collect())) == [
        ("u", "a", 3.0, 1700000001000), ("v", "b", 4.0, 1700000000000)]


def test_forecast_beats_the_mean_of_the_item(spark, sf001):
    from quarry.operators.forecast import latest_ratings
    from quarry.plans import recommend
    from quarry.sources.tables import read_interactions

    got = recommend.rating_forecast(spark, sf001).toPandas().set_index(["user", "item"])
    ratings = latest_ratings(read_interactions(spark, sf001, "ratings")).toPandas()
    past = ratings[ratings.time < recommend.FORECAST_FROM]
    future = ratings[ratings.time >= recommend.FORECAST_FROM].set_index(["user", "item"])
    assert len(got) == len(future) and (got.actual.sort_index() == future.rating.sort_index()).all()
    assert got.predicted.notna().all()
    means = got.index.get_level_values("item").map(past.groupby("item").rating.mean()).fillna(past.rating.mean())
    assert ((got.predicted - got.actual) ** 2).mean() ** 0.5 <= 0.96 * ((means - got.actual) ** 2).mean() ** 0.5


def test_forecast_without_a_past(spark):
    from quarry.operators.forecast import forecast_ratings

    rows = spark.createDataFrame([("u", "a", 4.0)], "user string, item string, rating double")
    assert [tuple(r) for r in forecast_ratings(rows.limit(0), rows).collect()] == [("u", "a", 4.0, 0.0)]
