"""Phrase extraction, word counting, tagging and user map/reduce on small inputs."""

import glob

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import custom as cu
from quarry.operators import text as tx
from quarry.plans import custom, text
from quarry.sources.text import manifest_corpus


def test_extract_phrases(spark):
    df = spark.createDataFrame([("p", 1, "I feel good. I feel GOOD, sushi feel odd i feel 2x i feel don't i  feel x")],
                               "path string, line_no int, text string")
    got = [(r.match_no, r.phrase) for r in tx.extract_phrases(df).orderBy("match_no").collect()]
    assert got == [(1, "good."), (2, "good,"), (3, "odd"), (4, "don't")]


def test_phrase_counts_threshold(spark):
    df = spark.createDataFrame([("i feel fine",)] * 31 + [("i feel sad",)] * 30, "text string")
    assert [tuple(r) for r in tx.phrase_counts(df).collect()] == [("fine", 31)]
    assert [r.line for r in tx.count_lines(tx.phrase_counts(df), "phrase").collect()] == ["(fine,31)"]


def test_word_count(spark):
    df = spark.createDataFrame([(1, "The cat saw the dog"), (2, "Dog, dog\tDOG"), (3, "")], "line_id long, text string")
    assert dict(tx.word_count(df).collect()) == {"dog": 3, "the": 2, "cat": 1, "saw": 1, "dog,": 1}
    mr = cu.map_reduce(df.select(F.col("line_id").alias("key"), F.col("text").alias("value")),
                       cu.word_pairs_mapper, cu.SUM, custom.WORD_COUNTS)
    assert dict(mr.collect()) == {"dog": 3, "the": 2, "cat": 1, "saw": 1, "dog,": 1}


def test_map_reduce_equals_word_count(spark, sf001):
    a = dict(custom.map_reduce_word_count(spark, sf001).collect())
    b = dict(text.word_count(spark, sf001).collect())
    assert a == b
    fm = {tuple(r) for r in custom.flat_map_records(spark, sf001).collect()}
    tf = {tuple(r) for r in text.term_frequencies(spark, sf001).collect()}
    assert fm == tf


def test_map_reduce_is_partitioning_independent(spark):
    rows = [(i, "a b a " * (i % 3)) for i in range(200)]
    df = spark.createDataFrame(rows, "key long, value string")
    one = dict(cu.map_reduce(df.coalesce(1), cu.word_pairs_mapper, cu.SUM, custom.WORD_COUNTS).collect())
    many = dict(cu.map_reduce(df.repartition(13), cu.word_pairs_mapper, cu.SUM, custom.WORD_COUNTS).collect())
    tiny = dict(cu.map_reduce(df.repartition(5), cu.word_pairs_mapper, cu.SUM, custom.WORD_COUNTS,
                              combine_keys=1).collect())
    assert one == many == tiny == {"a": 2 * sum(i % 3 for i in range(200)), "b": sum(i % 3 for i in range(200))}


def test_approx_distinct_within_five_percent(spark, sf001):
    est = text.approx_distinct_tokens(spark, sf001).first().estimate
    from quarry.sources.tables import read_table
    from quarry.functions.text import lower_tokens

    exact = read_table(spark, sf001, "crawl_lines").select(F.explode(lower_tokens("text")).alias("w")).distinct().count()
    assert abs(est - exact) / exact <= 0.05


def test_manifest_corpus_reads_only_selected_files(spark, sf001):
    from quarry.sources.tables import read_table

    corpus = manifest_corpus(read_table(spark, sf001, "crawl_manifest"), read_table(spark, sf001, "crawl_lines"), 2)
    plan = corpus._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(path), In(path" in plan or "In(path" in plan


def test_count_report_written_as_one_file(spark, sf001, tmp_path):
    out = str(tmp_path / "counts")
    lines = {r.line for r in text.count_report_lines(spark, sf001, out_dir=out).collect()}
    parts = glob.glob(out + "/part-*")
    assert len(parts) == 1 and set(open(parts[0]).read().splitlines()) == lines


def test_reducer_with_a_result_of_its_own_type(spark):
    df = spark.createDataFrame([(1, "a b a"), (2, "A"), (3, ""), (4, None)], "key long, value string")
    for rows in (df.coalesce(1), df.repartition(4)):
        got = cu.map_reduce(rows, cu.word_pairs_mapper, cu.PROFILE, custom.WORD_PROFILES, combine_keys=1)
        assert sorted(map(tuple, got.collect())) == [("a", 2, 1.5, 2), ("b", 1, 1.0, 1)]


def test_read_manifest_and_stopwords_from_text_files(spark, tmp_path):
    from quarry.sources.text import read_manifest, read_stopwords

    (tmp_path / "a.txt").write_text("WARC/1.0\ni feel fine\n")
    (tmp_path / "b.txt").write_text("b line\n")
    (tmp_path / "c.txt").write_text("never read\n")
    (tmp_path / "manifest.txt").write_text("a.txt\nmissing.txt\na.txt\n\nb.txt\nc.txt\n")
    corpus = read_manifest(spark, str(tmp_path / "manifest.txt"), 5, prefix=str(tmp_path) + "/")
    assert sorted(r.text for r in corpus.collect()) == ["WARC/1.0", "b line", "i feel fine"]
    (tmp_path / "stop.txt").write_text("the,of,and\nto,a, in\n")
    assert {r.word for r in read_stopwords(spark, str(tmp_path / "stop.txt")).collect()} == {"the", "of", "and", "to", "a", " in"}


def test_site_phrases_follow_page_records(spark):
    # Made-up crawl files: lines before the first record, a record without a site, a second address.
    files = {
        "a": ["i feel lost", "WARC/1.0", "WARC-Target-URI: http://One.example:80/x", "i feel fine", "I FEEL fine i feel sad",
              "WARC-Target-URI: http://two.example/", "WARC/1.0", "i feel unseen", "WARC/1.0", "i feel fine",
              "WARC-Target-URI: https://one.example?q"],
        "b": ["WARC/1.0", "WARC-Target-URI: nowhere", "i feel unseen", "WARC/1.0", "WARC-Target-URI: http://two.example#i feel sad", ""],
    }
    rows = [(path, n, text) for path, lines in files.items() for n, text in enumerate(lines, 1)]
    df = spark.createDataFrame(rows, "path string, line_no int, text string")
    for block in (1, 3, 1000):
        assert sorted(map(tuple, tx.site_phrases(df, block_lines=block).collect())) == [
            ("one.example", "fine", 3, 2), ("one.example", "sad", 1, 1), ("two.example", "sad", 1, 1)]
