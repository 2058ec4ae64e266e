"""Dense matrix rows to sparse coordinate cells, and products of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _sparse_rows(rows: DataFrame, label: str, row: str, values: str) -> DataFrame:
    """(label, row, cells): each matrix row once, with its (col, value) cells that aren't zero."""
    numbered = F.transform(values, lambda value, col: F.struct(col.alias("col"), value.cast("double").alias("value")))
    cells = F.filter(numbered, lambda cell: cell["value"] != 0)
    # Zeros go before the shuffle that drops repeated rows.
    return rows.select(label, row, cells.alias("cells")).dropDuplicates([label, row])


def matrix_to_coo(rows: DataFrame, label: str = "label", row: str = "row", values: str = "values") -> DataFrame:
    """(label, row, col, value) for every cell that does not equal zero.

    0.0 and -0.0 are omitted, negative values and NaN stay; a null or empty
    array gives no cells. Rows repeated with the same (label, row) count once.
    """
    one = _sparse_rows(rows, label, row, values)
    return one.select(label, F.col(row).cast("int").alias("row"), F.inline("cells"))


def gram_matrix(rows: DataFrame, label: str = "label", row: str = "row", values: str = "values") -> DataFrame:
    """(label, row, col, value) of every matrix's transpose times the matrix.

    The product is a sum over matrix rows, so each row adds its cells' products and
    no join is needed: partial sums are combined before the shuffle. Only cells on and
    above the diagonal are summed; the others mirror them. Zeros add nothing, not
    even beside NaN. Repeated rows count once.
    """
    one = _sparse_rows(rows, label, row, values)
    left = one.select(label, "cells", F.posexplode("cells").alias("at", "left"))
    right = F.slice("cells", F.col("at") + 1, F.size("cells") - F.col("at"))
    sums = (
        left.select(label, "left", F.explode(right).alias("right"))
        .groupBy(label, F.col("left.col").alias("row"), F.col("right.col").alias("col"))
        .agg(F.sum(F.col("left.value") * F.col("right.value")).alias("value"))
    )
    here, mirrored = (F.struct(F.col(a).alias("row"), F.col(b).alias("col")) for a, b in (("row", "col"), ("col", "row")))
    places = F.when(F.col("row") == F.col("col"), F.array(here)).otherwise(F.array(here, mirrored))
    return sums.select(label, "value", F.inline(places)).select(label, "row", "col", "value")
