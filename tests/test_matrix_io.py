"""Matrix cells and the CSV round trip."""

import math

from quarry.operators.matrix import gram_matrix, matrix_to_coo
from quarry.plans import io
from quarry.sources.tables import INTERACTION_SCHEMA, read_interactions_csv, write_interactions_csv


def test_matrix_cells(spark):
    rows = [("mat", 0, [1.0, 0.0]), ("mat", 1, [2.0, 3.0]), ("mat", 1, [2.0, 3.0]), ("m2", 0, [-0.0, float("nan"), -1.5]),
            ("m2", 1, None), ("m2", 2, []), ("m3", 0, [0.0, 0.0, 4.0, 5.0, 6.0])]
    df = spark.createDataFrame(rows, "label string, row int, values array<double>")
    got = sorted((r.label, r.row, r.col, "NaN" if math.isnan(r.value) else r.value) for r in matrix_to_coo(df).collect())
    assert got == sorted([("mat", 0, 0, 1.0), ("mat", 1, 0, 2.0), ("mat", 1, 1, 3.0), ("m2", 0, 1, "NaN"),
                          ("m2", 0, 2, -1.5), ("m3", 0, 2, 4.0), ("m3", 0, 3, 5.0), ("m3", 0, 4, 6.0)])


def test_matrix_times_its_transpose(spark):
    nan = float("nan")
    rows = [("a", 0, [1.0, 2.0]), ("a", 0, [1.0, 2.0]), ("a", 1, [2.0, -1.0, 0.0]), ("b", 0, [nan, 0.0, 3.0]), ("b", 1, [-0.0, None, 1.0]),
            ("c", 0, None), ("c", 1, [])]
    df = spark.createDataFrame(rows, "label string, row int, values array<double>")
    got = sorted((r.label, r.row, r.col, "NaN" if math.isnan(r.value) else r.value) for r in gram_matrix(df).collect())
    assert got == [("a", 0, 0, 5.0), ("a", 0, 1, 0.0), ("a", 1, 0, 0.0), ("a", 1, 1, 5.0),
                   ("b", 0, 0, "NaN"), ("b", 0, 2, "NaN"), ("b", 2, 0, "NaN"), ("b", 2, 2, 10.0)]


def test_csv_round_trip_keeps_odd_values(spark, tmp_path):
    # Made-up rows with nulls, an empty timestamp, trailing spaces, quotes and commas.
    rows = [("A1", "B0X ", 5.0, ""), ("A1", "B0X ", 5.0, ""), (None, "B0Y", None, None), ("A,2", 'B"Q', 0.1, "17"),
            (" A3", "B0Z", 3.0, "1700000000000")]
    df = spark.createDataFrame(rows, INTERACTION_SCHEMA)
    out = str(tmp_path / "csv")
    write_interactions_csv(df, out)
    back = sorted(read_interactions_csv(spark, out).collect(), key=str)
    assert [tuple(r) for r in back] == [tuple(r) for r in sorted(df.collect(), key=str)]


def test_ratings_round_trip(spark, odd):
    from quarry.sources.tables import read_interactions

    back = io.ratings_csv_roundtrip(spark, odd)
    src = read_interactions(spark, odd, "ratings")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
