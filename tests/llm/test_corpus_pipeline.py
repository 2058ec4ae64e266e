"""The stages of the corpus pipeline judge rows, whatever their ids. All texts are made up for the test."""

from collections import Counter

import corpus_pipeline as pipeline
from quarry.session import written_stages


def text(name, n=60):
    return " ".join(f"{name}{i}" for i in range(n))


def left(spark, stage, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    return Counter((r.doc_id, r.text) for r in found.collect())


def test_rules_reject_rows_and_not_ids(spark):
    rows = [(1, text("a"), "s"), (1, "too short", "s"), (None, "short too", "s"), (None, text("b"), "s"), (2, text("c"), "s"), (2, text("c"), "s")]
    assert left(spark, pipeline.keep_good_text, rows) == {(1, text("a")): 1, (None, text("b")): 1, (2, text("c")): 2}


def test_one_row_of_each_text_stays(spark):
    rows = [(1, text("a"), "s"), (1, text("a"), "s"), (2, text("b"), "s"), (2, text("c"), "s"), (3, text("b"), "s"),
            (None, text("d"), "s"), (None, text("d"), "s"), (None, text("a"), "s")]
    expected = {(1, text("a")): 1, (2, text("b")): 1, (2, text("c")): 1, (None, text("d")): 1}
    assert left(spark, pipeline.drop_exact_copies, rows) == expected


def test_one_row_of_each_group_of_near_copies_stays(spark):
    rows = [(5, text("a") + " more", "s"), (4, text("a"), "s"), (4, text("b"), "s"), (None, text("c"), "s"), (None, text("c") + " more", "s"),
            (6, text("d"), "s"), (6, text("d"), "s")]
    found = left(spark, pipeline.drop_near_copies, rows)
    assert found[4, text("a")] == found[4, text("b")] == found[6, text("d")] == 1
    assert sum(found.values()) == 4 and sum(n for (i, _), n in found.items() if i is None) == 1


def test_mixture_draws_every_document_and_repeats_small_sources(spark):
    rows = [(i, text("a", 4), "small" if i % 10 == 0 else "big") for i in range(3000)]
    found = left(spark, pipeline.mix, rows)
    assert set(found) == {(i, t) for i, t, _ in rows}
    assert all(found[i, t] == (4 if source == "small" else 1) for i, t, source in rows)
    assert left(spark, pipeline.mix, rows[1:9]) == {(i, t): 1 for i, t, _ in rows[1:9]}


def folder(tmp_path, docs):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_whole_pipeline(spark, tmp_path):
    """Clean texts come out whole, copies once; short texts, a null one and intermediate tables are gone."""
    before = written_stages()
    rows = [(1, text("a"), "s", 9), (2, text("a"), "s", 9), (3, text("a") + " more", "s", 9), (4, text("b"), "t", 9), (5, "short", "s", 9),
            (6, None, "s", 9), (7, text("c", 3000), None, None), (None, text("d"), "t", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row_number int")
    pieces = pipeline.run(spark, folder(tmp_path, docs)).collect()
    assert {r.doc_id for r in pieces} == {1, 4, 7, None}
    for doc_id in (1, 4, 7, None):
        own = [r for r in pieces if r.doc_id == doc_id]
        assert sum(r.length for r in own) % own[0].doc_tokens == 0
    assert len(set(written_stages()) - set(before)) == 1


def test_a_column_called_like_the_row_number_survives(spark):
    docs = spark.createDataFrame([(1, text("a"), "s", 5), (2, text("a"), "s", 6)], "doc_id long, text string, source string, Row_Number int")
    for stage in (pipeline.keep_good_text, pipeline.drop_exact_copies, pipeline.drop_near_copies):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns and {r.Row_Number for r in found.collect()} <= {5, 6}


def test_a_stage_keeps_what_its_input_reads(spark):
    """A result that was not written can still be read when the next stage has started."""
    docs = spark.createDataFrame([(1, text("a"), "s"), (2, text("b"), "s"), (3, "short", "s")], "doc_id long, text string, source string")
    good = pipeline.keep_good_text(spark, docs, "")
    assert pipeline.drop_exact_copies(spark, good, "").count() == 2 and good.count() == 2


def test_rows_with_ids_of_their_own_are_not_written_out_again(spark):
    def numbered(ids):
        docs = spark.createDataFrame([(i, text(f"a{n}-"), "s") for n, i in enumerate(ids)], "doc_id long, text string, source string")
        before = set(written_stages())
        assert pipeline.keep_good_text(spark, docs, "").count() == len(ids)
        return sum("stage-numbered" in path for path in written_stages() if path not in before)

    assert [numbered(ids) for ids in ([1, 2, 3], [1, 2, 2], [1, 2, None])] == [0, 1, 1]
