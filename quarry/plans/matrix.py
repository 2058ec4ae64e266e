"""Matrix jobs over ``matrix_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.matrix import gram_matrix
from quarry.operators.matrix import matrix_to_coo as _to_coo
from quarry.sources.tables import read_table


def matrix_to_coo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse (label, row, col, value) cells of every dense matrix row, zeros omitted."""
    return _to_coo(read_table(spark, data_dir, "matrix_rows"))


def matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse cells of each matrix's transpose times the matrix."""
    return gram_matrix(read_table(spark, data_dir, "matrix_rows"))
