"""Frequent itemsets and association rules over pruned baskets.

A basket is every row of one user in a long (user, item[, m]) table, where
``m`` is the multiplicity of the item in the basket (1 in set mode, the row
count in bag mode). Support of an itemset S is the sum over users of the
product of ``m`` over S, so in set mode it is the number of baskets holding S.

Mining is level-wise. Only counts are shuffled:

* a basket of up to ``BASKET_ITEMS`` items is one row with its sorted items.
  An itemset of the basket grows by each of the items after its last one, so
  the sets of all sizes come from that row without a join on ``user``;
* items of a larger basket are paired with an equi-join on ``user``, dealt out
  over several tasks. Its k-sets grow by joining two that share their first
  k-1 items;
* only sets whose subsets are frequent grow. The frequent sets are broadcast
  for that unless there are very many.

Each level's frequent itemsets are written out, which keeps plans short and
lets a lost executor recompute one level only.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.interactions import popular_items
from quarry.session import broadcast_checked, materialize, release_tables
from quarry.sources.tables import spread

# Most items of a basket that is kept as one row.
BASKET_ITEMS = 50

# Items of a basket that one task pairs up with all others.
PART_ITEMS = 2_000

# Pairs that may always be counted in one pass, and basket items of one file of baskets.
PASS_PAIRS = 5_000_000
FILE_ITEMS = 2_000_000

# Sizes after which the sets found in baskets are written out, so that plans stay short.
LEVELS_AT_ONCE = 4


def _names(k: int) -> list[str]:
    return [f"i{j}" for j in range(1, k + 1)]


def set_weights(pruned: DataFrame, distinct: bool = True) -> DataFrame:
    """(user, item, m=1) from pruned pairs; ``distinct=False`` when they are distinct already."""
    pairs = pruned.select("user", "item")
    if distinct:
        pairs = pairs.distinct()
    return pairs.withColumn("m", F.lit(1).cast("long"))


def bag_prune(rows: DataFrame, min_item: int = 10, min_user: int = 5) -> DataFrame:
    """Bag-mode pruning on raw row counts: rows with a null item are dropped,
    popular items have ``min_item`` rows (null users count), active users
    ``min_user`` rows of popular items. Returns (user, item, m) with m the
    number of kept rows of the pair."""
    kept = rows.select("user", "item").where(F.col("item").isNotNull())
    popular = broadcast_checked(materialize(popular_items(kept, min_item).select("item"), "popular"))
    onpop = kept.where(F.col("user").isNotNull()).join(popular, "item", "left_semi")
    users = onpop.groupBy("user").count().where(F.col("count") >= min_user).select("user")
    return onpop.join(users, "user", "left_semi").groupBy("user", "item").agg(F.count(F.lit(1)).alias("m"))


def item_support(weighted: DataFrame) -> DataFrame:
    """Support of every single item: the sum of its multiplicities (baskets holding it in set mode)."""
    return weighted.groupBy("item").agg(F.sum("m").cast("long").alias("support"))


def _pair_occurrences(weighted: DataFrame, part_items: int = PART_ITEMS) -> DataFrame:
    """Every pair of items in each basket. A basket of many items is cut into parts: one side of
    the join is dealt out over them and the other copied to each, so its pairs come from several tasks. ``w`` is the pair's multiplicity and ``m`` that of ``i2``."""
    sizes = weighted.groupBy("user").agg(F.ceil(F.count("*") / part_items).cast("int").alias("parts"))
    large = materialize(sizes.where("parts > 1"), "large_baskets")
    if large.isEmpty():
        a = weighted.select("user", F.col("item").alias("i1"), F.col("m").alias("w1"))
        b = weighted.select("user", F.col("item").alias("i2"), F.col("m").alias("w2"))
        return a.join(b, "user").where("i1 < i2").select("user", "i1", "i2", (F.col("w1") * F.col("w2")).alias("w"), F.col("w2").alias("m"))
    parted = weighted.join(broadcast_checked(large), "user", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("item"), F.col("parts")).cast("int")
    a = parted.select("user", part.alias("part"), F.col("item").alias("i1"), F.col("m").alias("w1"))
    copies = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("p2")
    b = parted.select(F.col("user").alias("u2"), copies, F.col("item").alias("i2"), F.col("m").alias("w2"))
    same = (F.col("user") == F.col("u2")) & (F.col("part") == F.col("p2"))
    joined = a.join(b, same & (F.col("i1") < F.col("i2")))
    return joined.select("user", "i1", "i2", (F.col("w1") * F.col("w2")).alias("w"), F.col("w2").alias("m"))


def _count(occ: DataFrame, k: int, min_support: int) -> DataFrame:
    cols = _names(k)
    return occ.groupBy(*cols).agg(F.sum("w").cast("long").alias("support")).where(F.col("support") >= min_support)


def extension_candidates(frequent: DataFrame, k: int) -> DataFrame:
    """Size k+1 candidates: two frequent k-sets sharing their first k-1 items,
    last items ascending. Columns i1..ik of the first set plus ``nxt``."""
    cols = _names(k)
    a = frequent.select(*cols)
    b = frequent.select(*[F.col(c).alias(f"b_{c}") for c in cols])
    cond = [F.col(c) == F.col(f"b_{c}") for c in cols[:-1]] + [F.col(cols[-1]) < F.col(f"b_{cols[-1]}")]
    return a.join(b, reduce(lambda x, y: x & y, cond)).select(*cols, F.col(f"b_{cols[-1]}").alias("nxt"))


def prune_candidates(candidates: DataFrame, frequent: DataFrame, k: int) -> DataFrame:
    """Keep candidates all of whose k-subsets are frequent (exact when support
    cannot grow with size). The subsets dropping the last two items are the
    two joined sets, so only the others are checked, each with a semi-join on
    the frequent k-sets."""
    return _with_frequent_subsets(candidates, frequent, k, range(k - 1))


def _with_frequent_subsets(rows: DataFrame, frequent: DataFrame, k: int, dropped: Iterable[int]) -> DataFrame:
    """Rows of i1..ik and ``nxt`` whose k-subset without the item at each position in ``dropped`` is frequent."""
    cols = _names(k)
    for j in dropped:
        rest = [c for i, c in enumerate(cols) if i != j] + ["nxt"]
        probe = frequent.select(*[F.col(c).alias(f"s_{n}") for n, c in enumerate(cols)])
        cond = reduce(lambda a, b: a & b, [F.col(r) == F.col(f"s_{n}") for n, r in enumerate(rest)])
        rows = rows.join(probe, cond, "left_semi")
    return rows


def _basket_rows(weighted: DataFrame, parts: int) -> DataFrame:
    """One row per basket: ``rest``, its items in ascending order with their multiplicities, and ``w``, which is 1. They are dealt out over ``parts`` tasks."""
    rest = F.array_sort(F.collect_list(F.struct("item", "m"))).alias("rest")
    return weighted.repartition(parts, "user").groupBy("user").agg(rest).select(F.lit(1).cast("long").alias("w"), "rest")


def _basket_sizes(base: DataFrame, basket_items: int) -> tuple[int, int, int]:
    """Items and pairs in all baskets of up to ``basket_items`` items, and the number of larger baskets."""
    small = F.col("count") <= basket_items
    pairs = F.col("count") * (F.col("count") - 1) / 2
    found = base.groupBy("user").count().agg(F.sum(F.when(small, F.col("count"))), F.sum(F.when(small, pairs)), F.count_if(~small)).first()
    return int(found[0] or 0), int(found[1] or 0), found[2]


def _frequent(found: list[DataFrame], k: int, min_support: int, passes: int) -> DataFrame:
    """Count the k-sets found in baskets and write out the frequent ones. Each pass takes the sets of some
    first items, so only its share of all sets is shuffled and on disk at once."""
    sets = reduce(DataFrame.unionByName, [rows.select(*_names(k), "w") for rows in found])
    if passes == 1:
        return materialize(_count(sets, k, min_support), f"itemsets_{k}")
    turn = F.pmod(F.xxhash64("i1"), F.lit(passes))
    return reduce(DataFrame.unionByName, [materialize(_count(sets.where(turn == at), k, min_support), f"itemsets_{k}") for at in range(passes)])


def _grow(sets: DataFrame, k: int) -> DataFrame:
    """Each k-set of a basket with each of the basket's items after it as ``nxt``; ``rest`` holds the items after that."""
    cols = _names(k)
    grown = sets.select(*cols, "w", "rest", F.posexplode("rest").alias("at", "new"))
    if k:
        grown = grown.where(F.col("new.item") > F.col(cols[-1]))
    return grown.select(
        *cols, F.col("new.item").alias("nxt"), (F.col("w") * F.col("new.m")).alias("w"),
        F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
    )


def _grow_joined(sets: DataFrame, k: int) -> DataFrame:
    """What :func:`_grow` does, for baskets whose k-sets are rows with their ``user``."""
    prefix, last = _names(k)[:-1], f"i{k}"
    others = sets.select("user", *prefix, F.col(last).alias("nxt"), F.col("m").alias("m_new"))
    pairs = sets.drop("m").join(others, ["user", *prefix]).where(F.col("nxt") > F.col(last))
    return pairs.select("user", *prefix, last, "nxt", (F.col("w") * F.col("m_new")).alias("w"), F.col("m_new").alias("m"))


def _as_itemsets(freq: DataFrame, k: int) -> DataFrame:
    return freq.select(F.lit(k).alias("k"), F.array(*_names(k)).alias("items"), "support")


def frequent_itemsets(weighted: DataFrame, min_support: int = 10, max_k: int | None = 4,
                      prune_items: bool = True, stored: bool = False, basket_items: int = BASKET_ITEMS) -> DataFrame:
    """Itemsets of size 2..``max_k`` (no limit with ``None``) with support >= ``min_support``.

    ``weighted`` is (user, item, m). ``prune_items`` applies the Apriori
    property, which is exact whenever support cannot grow with size (set
    mode): single items below ``min_support`` are dropped before pairing and
    candidates with an infrequent subset are dropped before counting. Bag mode
    passes ``False`` and counts every candidate. Baskets of more than ``basket_items``
    items are joined instead of being kept as one row. ``stored`` says that ``weighted``
    is a written table of mostly frequent items, which is then read as it is. Returns (k int,
    items array<string>, support bigint), items ascending in code-point order; every
    level is a written table.
    """
    base, scratch = weighted.select("user", "item", "m"), []
    if not stored:
        if prune_items:
            keep = item_support(weighted).where(F.col("support") >= min_support).select("item")
            base = base.join(keep, "item", "left_semi")
        base = materialize(base.select("user", "item", "m"), "itemset_base")
        scratch.append(base)

    base = base.where("user IS NOT NULL AND item IS NOT NULL")
    items, pairs, n_large = _basket_sizes(base, basket_items)
    if not n_large:
        small, joined = base, None
    else:
        large = base.groupBy("user").count().where(F.col("count") > basket_items).select("user")
        users = broadcast_checked(materialize(large, "large_baskets"))
        small, joined = base.join(users, "user", "left_anti"), _pair_occurrences(base.join(users, "user", "left_semi"))
    # Every core gets a file of baskets, so they needn't be shuffled again each time that sets grow from them.
    rows = materialize(_basket_rows(small, max(base.sparkSession.sparkContext.defaultParallelism, items // FILE_ITEMS)), "baskets", "zstd")
    scratch.append(rows)
    # A pass shuffles about as many pairs as the baskets have items.
    passes = max(1, -(-pairs // max(items, PASS_PAIRS)))
    sets = _grow(rows, 0).withColumnRenamed("nxt", "i1")
    sets = _grow(sets, 1).withColumnRenamed("nxt", "i2")

    k, levels, found = 2, [], [sets] if joined is None else [sets, joined]
    while True:
        freq = _frequent(found, k, min_support, passes if k == 2 else 1)
        levels.append(_as_itemsets(freq, k))
        if k == max_k or freq.isEmpty():
            break
        frequent = broadcast_checked(freq.select(*_names(k)))
        sets = sets.join(frequent, _names(k), "left_semi")
        if k % LEVELS_AT_ONCE == 0:
            scratch.append(materialize(sets, f"occurrences_{k}", "zstd"))
            sets = spread(scratch[-1])
        grown = [_grow(sets, k)]
        if joined is not None:
            joined = materialize(joined.join(frequent, _names(k), "left_semi"), f"joined_{k}")
            scratch.append(joined)
            grown.append(_grow_joined(joined, k))
        # A candidate joins two frequent sets that differ in their last item; the first of them is known to be frequent.
        grown = [_with_frequent_subsets(rows, frequent, k, [k - 1]) for rows in grown]
        if prune_items:
            grown = [prune_candidates(rows, frequent, k) for rows in grown]
        found = [rows.withColumnRenamed("nxt", f"i{k + 1}") for rows in grown]
        sets, joined = found[0], found[1] if joined is not None else None
        k += 1
    release_tables(*scratch)
    return reduce(DataFrame.unionByName, levels)


def extend_itemsets(itemsets: DataFrame, k: int) -> DataFrame:
    """Size k+1 candidate arrays from the size-``k`` rows of (k, items): two sets
    sharing their first k-1 items, last items ascending. No subset pruning."""
    cols = _names(k)
    flat = itemsets.where(F.col("k") == k).select(*[F.col("items")[j].alias(c) for j, c in enumerate(cols)])
    cand = extension_candidates(flat, k)
    return cand.select(F.array(*cols, "nxt").alias("items"))


def candidate_triples(itemsets: DataFrame) -> DataFrame:
    """Level-3 candidates [a, b, c]: frequent pairs [a, b] and [a, c] with b < c.
    Whether [b, c] is frequent is not checked."""
    return extend_itemsets(itemsets, 2)


def itemset_counts(itemsets: DataFrame, min_k: int = 2, max_k: int = 4) -> DataFrame:
    """Number of itemsets per size ``min_k..max_k``, 0 for an empty level."""
    spark = itemsets.sparkSession
    sizes = spark.range(min_k, max_k + 1).select(F.col("id").cast("int").alias("k"))
    counts = itemsets.groupBy("k").agg(F.count(F.lit(1)).alias("n_itemsets"))
    return (
        sizes.join(counts, "k", "left")
        .select("k", F.coalesce("n_itemsets", F.lit(0)).cast("long").alias("n_itemsets"))
    )


def member_item_support(itemsets: DataFrame, support: DataFrame, k: int = 4) -> DataFrame:
    """Support of each distinct item occurring in a frequent ``k``-itemset."""
    members = itemsets.where(F.col("k") == k).select(F.explode("items").alias("item")).distinct()
    return support.join(members, "item", "left_semi").select("item", "support")


def rule_metrics(itemsets: DataFrame, support: DataFrame, n_baskets: int, k: int = 4) -> DataFrame:
    """One rule per frequent ``k``-set S and item y of S: antecedent S without y,
    confidence = support(S) / support(antecedent), interest = confidence -
    support(y) / N. A rule whose antecedent is not a frequent (k-1)-set is left out."""
    top = itemsets.where(F.col("k") == k).select("items", "support")
    rules = top.select(
        "support",
        F.explode("items").alias("consequent"),
        "items",
    ).select(
        F.filter("items", lambda x: x != F.col("consequent")).alias("antecedent"),
        "consequent",
        "support",
    )
    ante = itemsets.where(F.col("k") == k - 1).select(F.col("items").alias("antecedent"), F.col("support").alias("ante_support"))
    single = support.select(F.col("item").alias("consequent"), F.col("support").alias("item_support"))
    conf = F.col("support") / F.col("ante_support")
    return (
        rules.join(ante, "antecedent")
        .join(single, "consequent")
        .select(
            "antecedent",
            "consequent",
            F.col("support").cast("long").alias("support"),
            conf.alias("confidence"),
            (conf - F.col("item_support") / F.lit(float(n_baskets))).alias("interest"),
        )
    )


def association_rules(metrics: DataFrame, min_confidence: float = 0.05, min_interest: float = 0.02) -> DataFrame:
    """Rules with confidence > ``min_confidence`` and interest > ``min_interest`` (both strict)."""
    return metrics.where((F.col("confidence") > min_confidence) & (F.col("interest") > min_interest))


def _ranked(suggested: DataFrame) -> DataFrame:
    """One row per shopper and item of (user, item, confidence, interest) rows, one for each rule, with the item's rank."""
    best = suggested.groupBy("user", "item").agg(
        F.count("*").alias("rules"), F.max("confidence").alias("confidence"), F.max("interest").alias("interest")
    )
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("confidence"), "item"))
    return best.select("user", "item", rank.alias("rank"), "rules", "confidence", "interest")


def _implied_in_rows(baskets: DataFrame, implied: DataFrame, size: int) -> DataFrame:
    """What ``implied`` suggests to baskets that are kept as one row: their item sets grow along its antecedents."""
    cols = _names(size)
    held = baskets.groupBy("user").agg(F.array_sort(F.collect_list("item")).alias("held"))
    sets = held.select("user", "held", F.posexplode("held").alias("at", "i1"))
    for k in range(1, size):
        if k > 1:
            sets = sets.join(broadcast_checked(implied.select(*cols[:k]).distinct()), cols[:k], "left_semi")
        later = F.slice("held", F.col("at") + 2, F.size("held"))
        sets = sets.select("user", "held", *cols[:k], F.col("at").alias("before"), F.posexplode(later).alias("step", cols[k]))
        sets = sets.withColumn("at", F.col("before") + F.col("step") + 1).drop("before", "step")
    found = sets.join(broadcast_checked(implied), cols)
    return found.select("user", "held", F.inline("consequents")).where(~F.array_contains("held", F.col("item"))).drop("held")


def _implied_by_joins(baskets: DataFrame, implied: DataFrame, support: DataFrame, size: int) -> DataFrame:
    """What ``implied`` suggests to large baskets. Each antecedent first meets the shoppers of its
    rarest item; its other items are then looked up one after another, so baskets are never gathered."""
    cols = _names(size)
    items = implied.select(*cols, F.explode(F.array(*cols)).alias("item")).join(support, "item", "left")
    ordered = items.groupBy(*cols).agg(F.array_sort(F.collect_list(F.struct("support", "item"))).alias("by_support"))
    found = baskets.join(ordered.withColumn("item", F.col("by_support.item")[0]), "item")
    for at in range(1, size):
        found = found.withColumn("item", F.col("by_support.item")[at]).join(baskets, ["user", "item"], "left_semi")
    return found.join(implied, cols).select("user", F.inline("consequents")).join(baskets, ["user", "item"], "left_anti")


def recommend_items(baskets: DataFrame, rules: DataFrame, support: DataFrame, antecedent_size: int = 3,
                    basket_items: int = BASKET_ITEMS) -> DataFrame:
    """(user, item, rank, rules, confidence, interest): what the rules suggest to each shopper.

    ``baskets`` has distinct (user, item) pairs. A rule suggests its consequent to
    shoppers who have its whole antecedent but not the consequent. ``rules`` counts the
    rules that suggest an item, ``confidence`` and ``interest`` are their highest, and
    ``rank`` orders a shopper's items by confidence, then item.

    Rules with the same antecedent are looked up together. A basket of up to ``basket_items`` items is one
    row, and all its suggestions come from the task that has it, so they are not shuffled. Larger baskets are joined.
    """
    baskets = baskets.select("user", "item")
    antecedent = F.array_sort("antecedent")
    consequents = F.collect_list(F.struct(F.col("consequent").alias("item"), "confidence", "interest")).alias("consequents")
    implied = rules.groupBy(*[antecedent[i].alias(c) for i, c in enumerate(_names(antecedent_size))]).agg(consequents)
    implied = materialize(implied, "implied")
    large = materialize(baskets.groupBy("user").count().where(F.col("count") > basket_items).select("user"), "large_baskets")
    if large.isEmpty():
        return _ranked(_implied_in_rows(baskets, implied, antecedent_size))
    users = broadcast_checked(large)
    small = _implied_in_rows(baskets.join(users, "user", "left_anti"), implied, antecedent_size)
    joined = _implied_by_joins(baskets.join(users, "user", "left_semi"), implied, support, antecedent_size)
    return _ranked(small).unionByName(_ranked(joined))
