"""Basket analysis jobs over the ``purchases`` table.

Set mode reduces purchases to distinct (user, item) pairs (nulls compare
equal, null items dropped), prunes items with fewer than 10 pairs and then
users with fewer than 5 popular items, once, and mines itemsets of size 2 to 4
on what is left. Bag mode keeps repeated rows, so an item bought twice counts
twice and support multiplies. Rules are 3-to-1 rules from frequent
4-itemsets, kept when confidence > 0.05 and interest > 0.02.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import families as fm
from quarry.operators import interactions as ix
from quarry.operators import itemsets as its
from quarry.session import broadcast_checked, materialize, new_output_dir, release_tables
from quarry.sources.sinks import number_lines, write_numbered_report
from quarry.sources.tables import read_interactions

MIN_ITEM_PAIRS = 10
MIN_USER_ITEMS = 5
MIN_SUPPORT = 10
MIN_CONFIDENCE = 0.05
MIN_INTEREST = 0.02
RULE_SIZE = 4


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_interactions(spark, data_dir, "purchases").select("user", "item")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    # Written once: pruning reads the distinct pairs three times, and one
    # shuffle of the raw rows is cheaper than three.
    return materialize(ix.distinct_pairs(_purchases(spark, data_dir)), "distinct_pairs", "zstd")


def popular_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items in at least 10 distinct purchase pairs (null-user pairs count)."""
    return ix.popular_items(ix.distinct_pairs(_purchases(spark, data_dir)), MIN_ITEM_PAIRS, "n_pairs")


def active_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers holding at least 5 popular items; their number is N."""
    pairs = _pairs(spark, data_dir)
    return ix.active_users(pairs, ix.popular_items(pairs, MIN_ITEM_PAIRS), MIN_USER_ITEMS, "n_items")


def pruned_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular-item pairs of active shoppers after one pruning pass."""
    return ix.prune_interactions(_pairs(spark, data_dir), MIN_ITEM_PAIRS, MIN_USER_ITEMS).select("user", "item")


def basket_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the number of baskets N."""
    return active_shoppers(spark, data_dir).agg(F.count(F.lit(1)).alias("n_baskets"))


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each active shopper's distinct pruned items as an ascending array."""
    return (
        pruned_baskets(spark, data_dir)
        .groupBy("user")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
        .select("user", "items", F.size("items").cast("long").alias("n_items"))
    )


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets holding each pruned item, with no further threshold."""
    return its.item_support(its.set_weights(pruned_baskets(spark, data_dir)))


def _weights(spark: SparkSession, data_dir: str, bag: bool) -> DataFrame:
    """The pruned baskets as a written table of (user, item, m)."""
    if bag:
        return materialize(its.bag_prune(_purchases(spark, data_dir), MIN_ITEM_PAIRS, MIN_USER_ITEMS), "weights", "zstd")
    pairs = _pairs(spark, data_dir)
    pruned = ix.prune_interactions(pairs, MIN_ITEM_PAIRS, MIN_USER_ITEMS)
    weighted = materialize(its.set_weights(pruned, distinct=False), "weights", "zstd")
    release_tables(pruned)
    return weighted


def _itemsets(weighted: DataFrame, bag: bool, max_k: int | None = RULE_SIZE) -> DataFrame:
    """Frequent itemsets of a written table of baskets, which is deleted."""
    sets = its.frequent_itemsets(weighted, MIN_SUPPORT, max_k, prune_items=not bag, stored=True)
    release_tables(weighted)
    return sets


def frequent_itemsets(spark: SparkSession, data_dir: str, max_k: int | None = RULE_SIZE) -> DataFrame:
    """Set-mode itemsets of size 2..4 held by at least 10 baskets."""
    return _itemsets(_weights(spark, data_dir, bag=False), False, max_k)


def frequent_itemsets_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set-mode frequent itemsets of every size, until a level finds none."""
    return frequent_itemsets(spark, data_dir, max_k=None)


def frequent_itemsets_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag-mode itemsets: repeated rows multiply support; candidates are not subset-pruned."""
    return _itemsets(_weights(spark, data_dir, bag=True), True)


def candidate_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level-3 candidates from frequent pairs sharing their first item."""
    return its.candidate_triples(frequent_itemsets(spark, data_dir, max_k=2))


def itemset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets per size 2, 3 and 4 (0 for an empty level)."""
    return its.itemset_counts(frequent_itemsets(spark, data_dir), 2, RULE_SIZE)


def member_item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support of each item occurring in a frequent 4-itemset."""
    weighted = _weights(spark, data_dir, bag=False)
    support = _support(weighted)
    return its.member_item_support(_itemsets(weighted, bag=False), support, RULE_SIZE)


def rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence and interest of every 3-to-1 rule of each frequent 4-itemset."""
    weighted = _weights(spark, data_dir, bag=False)
    metrics, _ = _metrics(weighted, bag=False)
    release_tables(weighted)
    return metrics


def _support(weighted: DataFrame) -> DataFrame:
    """Support of each item, written out so that the baskets can be deleted. As a broadcast it spares a shuffle of all rules."""
    return broadcast_checked(materialize(its.item_support(weighted), "item_support"))


def _metrics(weighted: DataFrame, bag: bool) -> tuple[DataFrame, DataFrame]:
    """Metrics of all rules and the itemsets that they come from."""
    n_baskets = weighted.select("user").distinct().count()
    sets = its.frequent_itemsets(weighted, MIN_SUPPORT, RULE_SIZE, prune_items=not bag, stored=True)
    return its.rule_metrics(sets, _support(weighted), n_baskets, RULE_SIZE), sets


def _rules(weighted: DataFrame, bag: bool) -> tuple[DataFrame, DataFrame]:
    """The accepted rules and the number of itemsets of each size, both written out."""
    metrics, sets = _metrics(weighted, bag)
    rules = materialize(its.association_rules(metrics, MIN_CONFIDENCE, MIN_INTEREST), "rules")
    counts = materialize(its.itemset_counts(sets, 2, RULE_SIZE), "itemset_counts")
    release_tables(sets)
    return rules, counts


def _numbered(rules: DataFrame) -> DataFrame:
    """Rules in the order of the report. They are numbered as they are, since their lines are several times as long."""
    return number_lines(rules, ["antecedent", "consequent"])


def rule_report_lines(rules: DataFrame, counts: DataFrame) -> DataFrame:
    """The text report: three 'Total number of frequent k=K pairs are C' lines, then
    one line per rule sorted by antecedent and consequent; numbered from 1. Rules that have a
    ``line_no`` are in that order already."""
    head = counts.select(
        F.col("k").cast("long").alias("line_no"),
        F.format_string("Total number of frequent k=%d pairs are %d", "k", "n_itemsets").alias("line"),
    ).withColumn("line_no", F.col("line_no") - 1)
    # One head line per itemset size of ``counts`` (sizes 2..RULE_SIZE).
    n_head = RULE_SIZE - 1
    body = (rules if "line_no" in rules.columns else _numbered(rules)).select(
        (F.col("line_no") + F.lit(n_head)).alias("line_no"),
        F.concat(
            F.lit("{ Association Rule : "),
            F.array_join("antecedent", ","),
            F.lit("}->"),
            F.col("consequent"),
            F.lit(" with confidence : "),
            F.col("confidence").cast("string"),
            F.lit(" and interest : "),
            F.col("interest").cast("string"),
        ).alias("line"),
    )
    return head.unionByName(body)


def write_rule_report(rules: DataFrame, counts: DataFrame, path: str) -> DataFrame:
    """Write the rule report as one text file; returns its (line_no, line) rows."""
    report = rule_report_lines(rules, counts)
    write_numbered_report(report, path)
    return report


def _job(spark: SparkSession, data_dir: str, bag: bool, out_dir: str | None) -> tuple[DataFrame, DataFrame]:
    weighted = _weights(spark, data_dir, bag)
    rules, counts = _rules(weighted, bag)
    numbered = _numbered(rules)
    # The numbered rules serve the report and the result, so that rules are on disk only once beside the text.
    release_tables(weighted, rules)
    out = out_dir or new_output_dir(spark, "rule-report-bag" if bag else "rule-report")
    report = write_rule_report(numbered, counts, out)
    return numbered.drop("line_no"), report


def association_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole set-mode basket job; also writes the text report as one file."""
    return _job(spark, data_dir, False, out_dir)[0]


def association_rules_bag(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole bag-mode basket job; also writes the text report as one file."""
    return _job(spark, data_dir, True, out_dir)[0]


def rule_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The set-mode job's report lines (line_no, line), also written as one text file."""
    return _job(spark, data_dir, False, out_dir)[1]


def rule_report_bag(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The bag-mode job's report lines (line_no, line), also written as one text file."""
    return _job(spark, data_dir, True, out_dir)[1]


def basket_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that the set-mode rules suggest to each shopper who lacks them."""
    weighted = _weights(spark, data_dir, bag=False)
    rules, _ = _rules(weighted, bag=False)
    return its.recommend_items(weighted, rules, its.item_support(weighted))


def prune_baskets_to_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest pair set where every item has 10 shoppers and every shopper 5 items."""
    return ix.prune_to_fixpoint(_pairs(spark, data_dir), MIN_ITEM_PAIRS, MIN_USER_ITEMS)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sorted into families, each tied to the one that its buyers buy most beyond its popularity."""
    weighted = _weights(spark, data_dir, bag=False)
    n_baskets = weighted.select("user").distinct().count()
    pairs = its.frequent_itemsets(weighted, MIN_SUPPORT, 2, stored=True)
    tied = fm.partners(pairs, its.item_support(weighted), n_baskets)
    return fm.families(materialize(tied, "partners"))
