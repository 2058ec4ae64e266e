"""Shared-folder helpers, checked broadcasts and distributed line numbering."""

import random

import pytest
from pyspark.sql import functions as F

from quarry.session import broadcast_checked, materialize, shared_dir
from quarry.sources.sinks import number_lines, write_counts, write_text_lines


def test_broadcast_only_below_bound(spark):
    df = spark.range(10)
    assert broadcast_checked(df, max_rows=5) is df
    assert broadcast_checked(df, max_rows=10) is not df


def test_materialize_round_trip(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id long, s string")
    out = materialize(df, "test")
    assert sorted(map(tuple, out.collect()), key=str) == [(1, "a"), (2, None)]
    assert out.inputFiles() and all(shared_dir(spark).split(":")[-1] in f for f in out.inputFiles())


def test_number_lines_is_consecutive_across_partitions(spark):
    keys = list(range(2000))
    random.Random(7).shuffle(keys)
    df = spark.createDataFrame([(k, f"line {k:05d}") for k in keys], "k long, line string").repartition(7)
    numbered = number_lines(df, ["line"]).orderBy("line_no").collect()
    assert [r.line_no for r in numbered] == list(range(1, 2001))
    assert [r.k for r in numbered] == list(range(2000))


def test_number_lines_empty(spark):
    df = spark.createDataFrame([], "line string")
    assert number_lines(df, ["line"]).count() == 0


def test_write_counts(spark, tmp_path):
    df = spark.createDataFrame([("a,b", 3), ("c", 40)], "phrase string, count long")
    out = str(tmp_path / "c")
    write_counts(df, out, "phrase", single_file=True)
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["(a,b,3)", "(c,40)"]


def test_lines_of_all_tasks_reach_one_file_in_order(spark, tmp_path):
    out = tmp_path / "report"
    df = spark.range(5000).select("id", F.format_string("line %d é", "id").alias("line")).repartition(9)
    for _ in range(2):
        write_text_lines(df, "line", str(out), order=["id"])
        files = [f for f in out.iterdir() if f.name.startswith("part-")]
        assert len(files) == 1 and files[0].read_text().splitlines() == [f"line {n} é" for n in range(5000)]
    write_text_lines(df.limit(0), "line", str(out))
    assert files[0].read_text() == ""
    df.select("line").write.mode("append").text(str(out))
    with pytest.raises(FileExistsError):
        write_text_lines(df, "line", str(out))
