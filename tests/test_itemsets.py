"""Basket analysis on small hand-built baskets and brute-force checks."""

import itertools
import os
import time
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry.operators import interactions as ix
from quarry.operators import itemsets as its
from quarry.plans import baskets
from quarry.session import materialize, written_stages


def _rows(spark, pairs):
    return spark.createDataFrame(pairs, "user string, item string")


def _basket_fixture(spark):
    rows = []
    for u in range(1, 11):
        rows += [(str(u), x) for x in "abcde"]
    for u in range(11, 21):
        rows += [(str(u), x) for x in "vwxyz"]
    for u in range(1, 10):
        rows.append((str(u), "q"))
    rows += [("21", x) for x in "abcd"]
    # odd rows: a repeated pair, a null item and a null user
    rows += [("1", "a"), ("5", None), (None, "a")]
    return _rows(spark, rows)


def test_set_mode_counts(spark):
    pruned = ix.prune_interactions(ix.distinct_pairs(_basket_fixture(spark)), 10, 5)
    weighted = its.set_weights(pruned)
    assert weighted.select("user").distinct().count() == 20
    sets = its.frequent_itemsets(weighted, 10, 4)
    by_k = dict(sets.groupBy("k").count().collect())
    assert by_k == {2: 20, 3: 20, 4: 10}
    assert sets.where(F.col("support") != 10).count() == 0
    metrics = its.rule_metrics(sets, its.item_support(weighted), 20, 4)
    rules = its.association_rules(metrics, 0.05, 0.02).collect()
    assert len(rules) == 40
    assert all(r.confidence == 1.0 and abs(r.interest - 0.5) < 1e-12 for r in rules)
    assert its.association_rules(metrics, 0.05, 0.5).count() == 0


def test_bag_mode_multiplies_support(spark):
    rows = [("1", "a")] * 10 + [("1", "b"), ("1", "c"), ("1", "d")]
    df = _rows(spark, rows)
    weighted = its.bag_prune(df, 1, 1)
    bag = {tuple(r.items): r.support for r in its.frequent_itemsets(weighted, 10, 4, prune_items=False).collect()}
    assert bag == {
        ("a", "b"): 10, ("a", "c"): 10, ("a", "d"): 10,
        ("a", "b", "c"): 10, ("a", "b", "d"): 10, ("a", "c", "d"): 10,
        ("a", "b", "c", "d"): 10,
    }
    metrics = its.rule_metrics(its.frequent_itemsets(weighted, 10, 4, prune_items=False), its.item_support(weighted), 1, 4)
    assert sorted(r.consequent for r in metrics.collect()) == ["b", "c", "d"]
    pruned = ix.prune_interactions(ix.distinct_pairs(df), 1, 1)
    assert its.frequent_itemsets(its.set_weights(pruned), 10, 4).count() == 0


def test_candidates_and_members(spark):
    sets = spark.createDataFrame(
        [(2, ["a", "b"], 12), (2, ["a", "c"], 11), (2, ["a", "d"], 10), (2, ["b", "d"], 10), (2, ["c", "e"], 10),
         (3, ["a", "b", "d"], 10), (4, ["a", "b", "d", "f"], 10), (4, ["a", "b", "d", "g"], 10)],
        "k int, items array<string>, support long",
    )
    triples = sorted(r["items"] for r in its.candidate_triples(sets).collect())
    assert triples == [["a", "b", "c"], ["a", "b", "d"], ["a", "c", "d"]]
    support = spark.createDataFrame([(i, n) for n, i in enumerate("abcdefg", 20)], "item string, support long")
    members = sorted(map(tuple, its.member_item_support(sets, support).collect()))
    assert members == [("a", 20), ("b", 21), ("d", 23), ("f", 25), ("g", 26)]


def test_a_stored_table_gives_the_same_itemsets(spark):
    weighted = its.set_weights(_basket_fixture(spark).dropna())
    fresh, stored = (its.frequent_itemsets(weighted, 10, 4, stored=s) for s in (False, True))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, fresh.collect())) and fresh.count() == 50


@pytest.mark.parametrize("prune_items", [True, False])
def test_large_baskets_are_joined_to_the_same_itemsets(spark, prune_items):
    rows = [(f"u{u}", f"i{i}", 1 if prune_items else 1 + (u * i) % 3) for u in range(14) for i in range(8) if (u + i) % 5 and i <= u]
    weighted = spark.createDataFrame(rows, "user string, item string, m long")
    found = [
        sorted(map(tuple, its.frequent_itemsets(weighted, 3, 4, prune_items=prune_items, basket_items=n).collect())) for n in (50, 4)
    ]
    assert found[0] == found[1] and max(k for k, _, _ in found[0]) == 4


def test_strings_sort_by_code_point(spark):
    rows = [(str(u), x) for u in range(12) for x in ["9", "10", "B0X", "B0X "]]
    pruned = ix.prune_interactions(ix.distinct_pairs(_rows(spark, rows)), 10, 4)
    sets = its.frequent_itemsets(its.set_weights(pruned), 10, 4)
    quads = [r.items for r in sets.where("k = 4").collect()]
    assert quads == [["10", "9", "B0X", "B0X "]]


def test_fixpoint_pruning(spark, sf001):
    got = {(r.user, r.item) for r in baskets.prune_baskets_to_fixpoint(spark, sf001).collect()}
    con = duckdb.connect()
    pairs = set(con.sql(
        f"SELECT DISTINCT \"user\", item FROM read_parquet('{sf001}/purchases.parquet') "
        "WHERE \"user\" IS NOT NULL AND item IS NOT NULL").fetchall())
    while True:
        ic = Counter(i for _, i in pairs)
        uc = Counter(u for u, _ in pairs)
        nxt = {(u, i) for u, i in pairs if ic[i] >= 10 and uc[u] >= 5}
        if nxt == pairs:
            break
        pairs = nxt
    assert got == pairs
    one_pass = {tuple(r) for r in baskets.pruned_baskets(spark, sf001).collect()}
    assert got <= one_pass


def test_rule_report_lines(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    report = baskets.rule_report(spark, sf001, out_dir=out)
    lines = [r.line for r in report.orderBy("line_no").collect()]
    assert [r.line_no for r in report.orderBy("line_no").collect()] == list(range(1, len(lines) + 1))
    counts = {r.k: r.n_itemsets for r in baskets.itemset_counts(spark, sf001).collect()}
    assert lines[:3] == [f"Total number of frequent k={k} pairs are {counts[k]}" for k in (2, 3, 4)]
    rules = sorted(baskets.association_rules(spark, sf001).collect(), key=lambda r: (r.antecedent, r.consequent))
    assert len(lines) == 3 + len(rules)
    for line, r in zip(lines[3:], rules):
        head, rest = line.split(" with confidence : ")
        assert head == "{ Association Rule : " + ",".join(r.antecedent) + "}->" + r.consequent
        conf, interest = rest.split(" and interest : ")
        assert float(conf) == pytest.approx(r.confidence, rel=1e-9)
        assert float(interest) == pytest.approx(r.interest, rel=1e-9)
    import glob

    parts = glob.glob(out + "/part-*")
    assert len(parts) == 1
    assert open(parts[0]).read().splitlines() == lines


def test_no_cartesian_products(spark, sf001):
    weighted = its.set_weights(baskets.pruned_baskets(spark, sf001))
    plan = its.frequent_itemsets(weighted, 10, 4)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_agrees_with_fp_growth(spark, sf001):
    from pyspark.ml.fpm import FPGrowth

    bsk = baskets.baskets(spark, sf001)
    n = bsk.count()
    model = FPGrowth(itemsCol="items", minSupport=(10 - 0.5) / n, minConfidence=0.0).fit(bsk)
    fp = {tuple(sorted(r.items)): r.freq for r in model.freqItemsets.collect() if 2 <= len(r.items) <= 4}
    ours = {tuple(r.items): r.support for r in baskets.frequent_itemsets(spark, sf001).collect()}
    assert ours == fp


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.sets(st.sampled_from(list("abcdefg")), min_size=0, max_size=6), min_size=1, max_size=30),
       st.integers(min_value=1, max_value=4))
def test_random_baskets_against_brute_force(spark, basket_list, min_support):
    rows = [(f"u{i:02d}", x) for i, items in enumerate(basket_list) for x in sorted(items)]
    if not rows:
        return
    weighted = its.set_weights(_rows(spark, rows))
    got = {tuple(r.items): r.support for r in its.frequent_itemsets(weighted, min_support, None).collect()}
    expected = {}
    for k in range(2, 8):
        for combo in itertools.combinations("abcdefg", k):
            n = sum(1 for items in basket_list if set(combo) <= items)
            if n >= min_support:
                expected[combo] = n
    assert got == expected
    assert all(got[s] <= got[s[:-1]] for s in got if len(s) > 2)


def test_report_lines_are_not_stored_beside_the_report(spark):
    rules = spark.createDataFrame([(["a", "b", "c"], "d", 0.5, 0.1)], "antecedent array<string>, consequent string, confidence double, interest double")
    counts = spark.createDataFrame([(k, 1) for k in (2, 3, 4)], "k int, n_itemsets long")
    before = set(written_stages())
    lines = baskets.rule_report_lines(rules, counts).orderBy("line_no").collect()
    assert tuple(lines[3]) == (4, "{ Association Rule : a,b,c}->d with confidence : 0.5 and interest : 0.1")
    stored = [spark.read.parquet(path).columns for path in written_stages() if path not in before]
    assert stored and not any("line" in columns for columns in stored)


def test_bag_rule_report_lines(spark, sf001, tmp_path):
    report = baskets.rule_report_bag(spark, sf001, out_dir=str(tmp_path / "bag"))
    lines = [r.line for r in report.orderBy("line_no").collect()]
    bag = baskets.frequent_itemsets_bag(spark, sf001)
    counts = dict(bag.groupBy("k").count().collect())
    assert lines[:3] == [f"Total number of frequent k={k} pairs are {counts.get(k, 0)}" for k in (2, 3, 4)]
    assert len(lines) == 3 + baskets.association_rules_bag(spark, sf001).count()


def test_recommended_items(spark):
    pairs = [("1", x) for x in "abc"] + [("2", x) for x in "abcd"] + [("3", x) for x in "ab"] + [("4", x) for x in "abce"]
    weighted = its.set_weights(_rows(spark, pairs))
    rules = [(["a", "b", "c"], "d", 0.5, 0.1), (["a", "b", "c"], "e", 0.5, 0.2), (["b", "c", "e"], "d", 0.9, 0.05)]
    df = spark.createDataFrame(rules, "antecedent array<string>, consequent string, confidence double, interest double")
    got = sorted(map(tuple, its.recommend_items(weighted, df, its.item_support(weighted)).collect()))
    assert got == [("1", "d", 1, 1, 0.5, 0.1), ("1", "e", 2, 1, 0.5, 0.2), ("2", "e", 1, 1, 0.5, 0.2), ("4", "d", 1, 2, 0.9, 0.1)]


def test_recommendations_equal_a_search_of_every_basket(spark, sf001):
    held = {r.user: set(r["items"]) for r in baskets.baskets(spark, sf001).collect()}
    rules = baskets.association_rules(spark, sf001).collect()
    expected = Counter()
    for user, items in held.items():
        expected.update((user, r.consequent) for r in rules if items.issuperset(r.antecedent) and r.consequent not in items)
    got = {(r.user, r.item): r.rules for r in baskets.basket_recommendations(spark, sf001).collect()}
    assert got and got == expected


def test_large_baskets_get_the_same_recommendations(spark):
    rows = [(f"u{u}", f"i{i}") for u in range(12) for i in range(9) if (u * i + u) % 4]
    weighted = its.set_weights(_rows(spark, rows))
    rules = [([f"i{a}", f"i{b}", f"i{c}"], f"i{(a + b + c) % 9}", 1 / (a + b + c), 0.1 * a)
             for a, b, c in itertools.combinations(range(9), 3) if (a + b + c) % 9 not in (a, b, c)]
    df = spark.createDataFrame(rules, "antecedent array<string>, consequent string, confidence double, interest double")
    found = [sorted(map(tuple, its.recommend_items(weighted, df, its.item_support(weighted), basket_items=n).collect())) for n in (50, 7, 0)]
    assert found[0] and found[0] == found[1] == found[2]


def test_rules_are_not_written_once_for_each_buyer_of_an_item(spark, monkeypatch):
    baskets_ = its.set_weights(_rows(spark, [(f"u{u}", x) for u in range(100) for x in ("a", f"x{u % 2}", f"y{u % 3}")]))
    rules = [(["a", f"x{x}", f"y{y}"], f"z{z}", 0.5, 0.1) for x in range(2) for y in range(3) for z in range(20)]
    df = spark.createDataFrame(rules, "antecedent array<string>, consequent string, confidence double, interest double")
    written = []

    def counted(rows, name="stage"):
        table = materialize(rows, name)
        written.append(table.count())
        return table

    monkeypatch.setattr(its, "materialize", counted)
    assert its.recommend_items(baskets_, df, its.item_support(baskets_)).count() == 2000
    assert max(written) <= len(rules)


def test_pruning_keeps_no_counts_while_pairs_are_written(spark):
    pairs = materialize(ix.distinct_pairs(_basket_fixture(spark)), "pairs")
    pruned = ix.prune_interactions(pairs, 10, 5)
    assert "Aggregate" not in pruned._jdf.queryExecution().executedPlan().toString() and pruned.count() == 100


def _shuffle_bytes(spark):
    """Size of the shuffle files that Spark keeps."""
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    files = [os.path.join(at, f) for top in folders for at, _, names in os.walk(top) for f in names if f.startswith("shuffle_")]
    return sum(os.path.getsize(f) for f in files if os.path.exists(f))


@pytest.mark.parametrize("name", [
    "association_rules",
    "association_rules_bag",
    "basket_recommendations",
    "frequent_itemsets",
    "frequent_itemsets_all_levels",
    "frequent_itemsets_bag",
    "itemset_counts",
    "member_item_support",
    "rule_metrics",
    "rule_report",
    "rule_report_bag",
])
def test_mining_leaves_few_shuffle_files(spark, tmp_path, name):
    rows = [(f"u{u}", f"i{(u * 7 + i * i) % 40}", 1.0, "0") for u in range(2000) for i in range(12)]
    data = str(tmp_path)
    spark.createDataFrame(rows, "user string, item string, ratings double, timestamp string").write.parquet(data + "/purchases.parquet")
    before = _shuffle_bytes(spark)
    result = getattr(baskets, name)(spark, data)
    deadline = time.time() + 10
    while (left := _shuffle_bytes(spark) - before) > 500_000 and time.time() < deadline:
        time.sleep(0.2)
    assert left <= 500_000 and not result.isEmpty()


def _left_tables(spark, tmp_path, name):
    """Kinds of intermediate tables that a query leaves behind, and whether it has rows."""
    rows = [(f"u{u}", f"i{(u * 7 + i * i) % 40}", 1.0, "0") for u in range(300) for i in range(12)]
    data = str(tmp_path)
    spark.createDataFrame(rows, "user string, item string, ratings double, timestamp string").write.parquet(data + "/purchases.parquet")
    before = set(written_stages())
    found = not getattr(baskets, name)(spark, data).isEmpty()
    return {path.rsplit("/stage-", 1)[1].rsplit("-", 1)[0] for path in written_stages() if path not in before}, found


def test_the_bag_job_deletes_what_it_mined_from(spark, tmp_path):
    left, found = _left_tables(spark, tmp_path, "association_rules_bag")
    assert found and not left & {"weights", "baskets", "itemsets_2", "itemsets_3", "itemsets_4"}


@pytest.mark.parametrize("name", [
    "frequent_itemsets",
    "basket_recommendations",
    "frequent_itemsets_all_levels",
    "frequent_itemsets_bag",
    "itemset_counts",
    "member_item_support",
    "rule_metrics",
    "rule_report",
    "rule_report_bag",
])
def test_mining_deletes_its_working_tables(spark, tmp_path, name):
    left, found = _left_tables(spark, tmp_path, name)
    assert found and not left & {"baskets", "distinct_pairs", "found", "itemset_base"}


@pytest.mark.parametrize(("name", "table"), [
    ("rule_metrics", "weights"),
    ("member_item_support", "weights"),
    ("rule_report_bag", "rules"),
])
def test_results_keep_no_table_that_they_were_mined_from(spark, tmp_path, name, table):
    left, found = _left_tables(spark, tmp_path, name)
    assert found and table not in left


@pytest.mark.parametrize("name", [
    "frequent_itemsets",
    "frequent_itemsets_all_levels",
    "frequent_itemsets_bag",
    "itemset_counts",
])
def test_pairs_are_counted_in_passes(spark, tmp_path, monkeypatch, name):
    rows = [(f"u{u}", f"i{(u * 7 + i * i) % 40}", 1.0, "0") for u in range(300) for i in range(12)]
    data = str(tmp_path)
    spark.createDataFrame(rows, "user string, item string, ratings double, timestamp string").write.parquet(data + "/purchases.parquet")
    expected = sorted(map(str, getattr(baskets, name)(spark, data).collect()))
    counted = []

    def noted(df, stage="stage", *args):
        table = materialize(df, stage, *args)
        if stage == "itemsets_2":
            counted.append(table.count())
        return table

    monkeypatch.setattr(its, "materialize", noted)
    monkeypatch.setattr(its, "PASS_PAIRS", 100, raising=False)
    assert sorted(map(str, getattr(baskets, name)(spark, data).collect())) == expected != []
    assert max(counted) < 0.7 * sum(counted)


def test_a_written_table_keeps_no_shuffle_files(spark):
    before = _shuffle_bytes(spark)
    rows = spark.range(300_000).select(F.xxhash64("id").alias("x")).repartition(4, "x")
    table = materialize(rows, "shuffled")
    deadline = time.time() + 5
    while (left := _shuffle_bytes(spark) - before) > 100_000 and time.time() < deadline:
        time.sleep(0.2)
    assert left <= 100_000 and table.count() == 300_000
