"""Operators without a plain definition: mixture weights, list intervals and held-out accuracy."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.mixing import mix_sources, temperature
from quarry.llm.toxicity import LETTERS, N_CHARS, OTHER, Clues, Decoder, character_model
from quarry.llm.url_filters import filter_urls


def test_weights_meet_the_repetition_limit_and_the_budget(spark):
    docs = spark.range(12_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 12 < 8, "big").when(F.col("id") % 12 < 11, "mid").otherwise("small").alias("source"),
        F.lit("one two three four").alias("text"), F.lit(0).alias("epoch"), F.lit(0).alias("block"),
    )
    drawn = mix_sources(docs, budget=1.0, max_repeats=2.0).groupBy("source").agg(F.count("*").alias("n"), F.max("epoch").alias("last"), F.max("weight").alias("w"))
    found = {r.source: r for r in drawn.collect()}
    assert found["small"]["n"] == pytest.approx(2 * 1000, rel=0.02) and found["small"]["last"] == 1
    assert sum(r.n for r in found.values()) == pytest.approx(12_000, rel=0.02)
    assert all(r.n == pytest.approx(r.w * 12_000, rel=0.03) for r in found.values())


@pytest.mark.parametrize(("shares", "target"), [((0.7, 0.2, 0.1), 0.9), ((0.36, 0.33, 0.31), 0.95), ((0.5, 0.3, 0.2), 0.5), ((0.4, 0.4, 0.2), 0.7)])
def test_exponent_meets_the_target_entropy(spark, shares, target):
    """From both sides, and as plain bisection finds it."""
    p = np.array(shares)

    def entropy(exponent):
        w = p**exponent / (p**exponent).sum()
        return -(w * np.log(w)).sum() / np.log(len(p))

    low, high = 0.0, 64.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if entropy(middle) > target else (low, middle)
    table = spark.createDataFrame([(float(x),) for x in p], "share double")
    exponent = temperature(table, 1.0, target, 100.0)
    assert exponent == pytest.approx(high, abs=1e-5) and entropy(exponent) == pytest.approx(target, abs=1e-5)


def test_targets_that_cannot_be_met(spark):
    def found(shares, *limits):
        return temperature(spark.createDataFrame([(x,) for x in shares], "share double"), *limits)

    assert found([0.25] * 4, 1.0, 0.5, 4.0) == 1.0
    # The larger source can be drawn 1.5 times at most: 0.4 * 1.5 = 0.6 of the tokens.
    exponent = found([0.4, 0.3, 0.3], 1.0, 0.1, 1.5)
    weights = np.array([0.4, 0.3, 0.3]) ** exponent
    assert weights[0] / weights.sum() == pytest.approx(0.6, abs=1e-5)
    assert found([0.4, 0.3, 0.3], 1.0, 0.5, 4.0, 1.0) == 1.0


def test_entries_count_only_while_active(spark):
    changes = [("spam", "Bad.example", "2025-01-01", True), ("spam", "bad.example", "2025-02-01", False),
               ("spam", "bad.example", "2025-03-01", True), ("adult", "ok.example/x", "2025-01-01", True), (None, None, None, None)]
    pages = [(1, "http://www.BAD.example/a?q", "2025-01-15"), (2, "http://bad.example:80", "2025-02-01"), (3, "https://bad.example/", "2025-04-01"),
             (4, "http://ok.example/x/", "2025-01-01"), (5, "http://ok.example/xy", "2025-01-02"), (6, "http://notbad.example", "2025-01-15"),
             (7, None, "2025-01-15"), (8, "", None), (3, "https://bad.example/", "2025-04-01")]
    lists = spark.createDataFrame(changes, "list string, entry string, at string, active boolean").withColumn("changed_at", F.to_timestamp("at"))
    captures = spark.createDataFrame(pages, "page_id long, url string, at string").withColumn("fetched_at", F.to_timestamp("at"))
    found = filter_urls(captures, lists).collect()
    assert len(found) == len(pages)
    assert {r.page_id: r.entry for r in found if r.blocked} == {1: "bad.example", 3: "bad.example", 4: "ok.example/x"}


def test_disguised_words_are_restored():
    """The words are made up for the test."""
    counts = np.full((N_CHARS,) * 3, 0.01)
    codes = {char: i for i, char in enumerate(LETTERS)}
    for word in ("stupid", "idiot", "the", "a") * 50:
        c = [codes[x] for x in f"  {word} "]
        for a, b, d in zip(c, c[1:], c[2:], strict=False):
            counts[a, b, d] += 1
    decoder = Decoder(np.log(counts / counts.sum(axis=2, keepdims=True)))
    for written in ("$tupid", "5tup1d", "stuuupid", "s.t.u.p.i.d", "stu.pid", "stu-pid", "s_t_u_p_i_d", "stuupid", f"st{'u' * 5000}pid", "STUPID!!"):
        assert decoder.words(written) == ["stupid"], written
    assert decoder.words("1d10t!!") == ["idiot"] and decoder.words("the-idiot") == ["the", "idiot"]
    clues = Clues(decoder)
    for written in ("S T U P I D", "s t u p 1 d", "5 t u p i d"):
        assert clues.of(f"a {written} b") >= set(clues["stupid"]), written
    assert clues.of("1 d 1 0 t") >= set(clues["idiot"])

    for written in ("5tup1d", "s.tu-p", "tthhee", "1d1|0t", "a+0", "$$a!!"):
        assert decoder.decode(written) == every_path(decoder, written), written


def test_a_stretched_word_teaches_the_model_nothing(spark):
    """The words are made up for the test."""
    stretched = f"st{'u' * 5000}pid"
    texts = spark.createDataFrame([("the stupid idiot",)] * 300 + [(stretched,), (None,), ("",), ("a",)], "text string")
    assert Decoder(character_model(texts)).words(stretched) == ["stupid"]


def every_path(decoder, text):
    """The best reading when all paths through the lattice are tried."""
    found = []
    for arcs in product(*(decoder._arcs(text, i) for i in range(len(text)))):
        a, b, score = OTHER, 0, 0.0
        for char, cost in (*arcs, (" ", 0.0)):
            score += cost
            if char:
                c = decoder.classes.get(char, OTHER)
                score += decoder.model[a][b][c]
                a, b = b, c
        found.append((score, "".join(char for char, _ in arcs).strip()))
    return max(found)[1]
