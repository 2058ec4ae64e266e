"""Mixing of document sources to target weights by temperature."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import broadcast_checked, materialize

# Parts into which the documents of each source are dealt; a budget is met to within half of one.
BLOCKS = 256
# Exponents tried at once, and rounds of narrowing; gives the exponent to about 1e-7 or better.
TRIES = 32
ROUNDS = 6


def count_words(text: str) -> Column:
    """Runs between ASCII white space, the measure of tokens; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


# Highest exponent that is tried. Sources that are still too even there are equal in size.
SHARPEST = 64.0


def temperature(
    shares: DataFrame, budget: float | None, target_entropy: float | None, max_repeats: float, sharpest: float = SHARPEST
) -> float:
    """The exponent for source shares of tokens that meets the target entropy or the repetition limit.

    ``shares`` has ``share`` per source; weights are ``share ** exponent``, normalised.
    At 1 sources keep their shares; towards 0 all sources weigh the same, and above 1 large ones
    weigh more than they are large. The entropy falls as the exponent grows, and some source is
    repeated the more often the farther the exponent is from 1. No source may be repeated more than
    ``max_repeats`` times when ``budget`` (a fraction of all tokens) is drawn. Without a budget the source
    that is repeated least is drawn once.

    When the shares are less even than ``target_entropy`` (a fraction of the highest entropy), the
    exponent is bisected between 0 and 1, else between 1 and ``sharpest``. If the limit or ``sharpest`` doesn't
    let the entropy reach the target, the result is the exponent that comes closest; sources of equal size keep
    their shares. Without a target sources are evened out as far as the limit allows. Each round tries several
    exponents in one aggregation, so sources never have to fit on the driver.
    """

    def measure(low: float, high: float) -> list[tuple[float, bool, bool]]:
        """For exponents from low to high: whether the entropy is above the target, and the limit is kept."""
        tries = F.explode(F.transform(F.sequence(F.lit(0), F.lit(TRIES)), lambda i: F.lit(low) + i * ((high - low) / TRIES)))
        # Relative to the largest source, so that high powers don't vanish.
        power = F.pow(F.col("share") / F.lit(largest), "exponent")
        tried = (
            shares.withColumn("exponent", tries)
            .groupBy("exponent")
            .agg(
                F.sum(power).alias("total"),
                F.sum(F.when(power > 0, power * F.log(power)).otherwise(0.0)).alias("spread"),
                F.max(power / F.col("share")).alias("most"),
                F.min(power / F.col("share")).alias("least"),
                F.count("*").alias("n"),
            )
            .collect()
        )
        found = []
        for t in sorted(tried, key=lambda t: t["exponent"]):
            # Entropy of x / total over all x is log(total) - sum(x log x) / total.
            entropy = math.log(t["total"]) - t["spread"] / t["total"]
            even = target_entropy is not None and entropy > target_entropy * math.log(t["n"]) + 1e-12
            repeats = budget * t["most"] / t["total"] if budget is not None else t["most"] / t["least"] if t["least"] else math.inf
            found.append((t["exponent"], even, repeats <= max_repeats + 1e-9))
        return found

    largest, smallest = shares.agg(F.max("share"), F.min("share")).first()
    even = measure(1.0, 2.0)[0][1]
    if largest <= smallest * (1 + 1e-12) or (even and sharpest <= 1):
        return 1.0
    low, high = (1.0, sharpest) if even else (0.0, 1.0)
    for _ in range(ROUNDS):
        step = (high - low) / TRIES
        tried = measure(low, high)
        if even:
            # The first exponent at which the target is met or the limit broken, and the one before it.
            high = min((e for e, above, kept in tried if not above or not kept), default=high)
        else:
            high = min((e for e, above, kept in tried if not above and kept), default=high)
        low = max(low, high - step)
    return low if even else high


def mixing_plan(
    docs: DataFrame,
    budget: float | None = 1.0,
    target_entropy: float | None = None,
    max_repeats: float = 4.0,
    sharpest: float = SHARPEST,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Which blocks of each source to draw in which epoch: one row per drawn block.

    The documents of a source are dealt into blocks by a hash of their id. Its share
    of the token budget is met by whole epochs over all of its blocks and a last one
    that stops when the budget is spent; each epoch visits the blocks in an order of
    its own. Without a ``budget`` it is the smallest one that draws every source whole at
    least once. Columns: ``source``, ``block``, ``epoch`` (from 0), ``place`` (from 1,
    the block's turn), ``weight`` (the source's share of the budget).
    """
    blocks = materialize(
        docs.select(*_keys(id_col, source_col, seed), count_words(text_col).alias("tokens"))
        .groupBy("source", "block")
        .agg(F.sum("tokens").alias("tokens")),
        "blocks",
    )
    total = blocks.agg(F.sum("tokens")).first()[0] or 0
    sizes = blocks.groupBy("source").agg(F.sum("tokens").alias("size")).where("size > 0")
    shares = sizes.withColumn("share", F.col("size") / F.lit(float(max(total, 1))))
    exponent = temperature(shares.select("share"), budget, target_entropy, max_repeats, sharpest) if total else 1.0
    power = F.pow("share", F.lit(exponent))
    norm, least = shares.agg(F.sum(power), F.min(power / F.col("share"))).first()
    norm = norm or 1.0
    if budget is None:
        epochs = F.greatest(power / F.col("share") / F.lit(least or 1.0), F.lit(1.0))
    else:
        epochs = power / norm * budget * total / F.col("size")
    drawn = shares.select("source", (power / norm).alias("weight"), epochs.alias("epochs"), "size")
    order = Window.partitionBy("source", "epoch").orderBy(F.xxhash64(F.lit(seed), "source", "epoch", "block"), "block")
    before = F.sum("tokens").over(order) - F.col("tokens")
    left = (F.col("epochs") - F.col("epoch")) * F.col("size")
    return (
        drawn.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil(F.col("epochs") - 1e-9).cast("int") - 1)))
        .join(blocks, "source")
        .select("source", "block", "epoch", "weight", F.row_number().over(order).alias("place"), (before + F.col("tokens") / 2 <= left).alias("fits"))
        .where("fits")
        .drop("fits")
    )


def _keys(id_col: str, source_col: str, seed: int) -> list[Column]:
    """A document's source, "" for null, and its block."""
    source = F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source")
    return [source, F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(BLOCKS)).cast("int").alias("block")]


def mix_sources(
    docs: DataFrame,
    budget: float | None = 1.0,
    target_entropy: float | None = None,
    max_repeats: float = 4.0,
    sharpest: float = SHARPEST,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Draw documents so that sources get tempered weights of a token budget.

    Without a ``budget`` every document of a source with words is drawn at least once, and
    small sources are repeated to reach their weights.

    One row per drawn document and epoch: ``document`` (a struct of all columns of
    ``docs``, whatever their names), ``source``, ``epoch``, ``place`` and ``weight`` as in
    :func:`mixing_plan`; sorting by epoch and place gives the reading order. A
    source's tokens meet its budget to within half a block, about 0.2 % of the source.

    Null sources form one source of their own, written "". Documents without words
    are drawn with their block; a source with no words at all is not drawn. Repeated
    rows fall in the same block and are drawn together. Sources of any size are
    spread over the blocks, so none is handled by a single task.
    """
    plan = materialize(
        mixing_plan(docs, budget, target_entropy, max_repeats, sharpest, seed, id_col, text_col, source_col), "mix"
    )
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), *_keys(id_col, source_col, seed))
    return rows.join(broadcast_checked(plan), ["source", "block"]).select("document", "source", "epoch", "place", "weight")
