"""Source and sink jobs: CSV round trip of the ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import new_output_dir
from quarry.sources.tables import read_interactions, read_interactions_csv, write_interactions_csv


def ratings_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``ratings`` as headerless CSV files and read them back with the fixed schema."""
    out = out_dir or new_output_dir(spark, "ratings-csv")
    write_interactions_csv(read_interactions(spark, data_dir, "ratings"), out)
    return read_interactions_csv(spark, out)
