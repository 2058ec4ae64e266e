"""Text sources: lines of files, and corpora named by a manifest of paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of the given text files (column ``text``); record headers stay."""
    return spark.read.text(paths).withColumnRenamed("value", "text")


def manifest_paths(manifest: DataFrame, n: int, prefix: str = "") -> DataFrame:
    """The ``n`` manifest rows with the lowest ``line_no``, each path prefixed.

    Repeated paths and empty lines are kept; an empty line gives the bare prefix.
    Planned as a top-``n`` per partition and a final merge, never a full sort.
    """
    head = manifest.select("line_no", "path").orderBy("line_no").limit(n)
    return head.select(
        F.col("line_no").cast("long").alias("line_no"),
        F.concat(F.lit(prefix), F.coalesce(F.col("path"), F.lit(""))).alias("full_path"),
    )


def selected_paths(manifest: DataFrame, n: int) -> list[str]:
    """Distinct non-empty paths among the first ``n`` manifest rows.

    At most ``n`` strings reach the driver, so the size is bounded by the
    parameter, not by the data.
    """
    head = manifest_paths(manifest, n)
    rows = head.where(F.col("full_path") != "").select("full_path").distinct().collect()
    return sorted(r[0] for r in rows)


def manifest_corpus(manifest: DataFrame, lines: DataFrame, n: int) -> DataFrame:
    """Lines of the files named by the first ``n`` manifest rows, each file once.

    ``lines`` is a table of (path, line_no, text). The selected paths become an
    ``IN`` filter that reaches the Parquet scan, so only those files' row groups
    are read. Listed paths without lines add nothing.
    """
    paths = selected_paths(manifest, n)
    if not paths:
        return lines.where(F.lit(False)).select("path", "line_no", "text")
    return lines.where(F.col("path").isin(paths)).select("path", "line_no", "text")


def read_manifest(spark: SparkSession, manifest_path: str, n: int, prefix: str = "") -> DataFrame:
    """Read a text manifest (one relative path per line), take its first ``n``
    lines, prefix them and read those files as one corpus of lines.

    Only the path list (bounded by ``n``) passes through the driver.
    """
    manifest = (
        spark.read.text(manifest_path)
        .withColumn("line_no", F.monotonically_increasing_id())
        .withColumnRenamed("value", "path")
    )
    paths = [p for p in (prefix + q for q in selected_paths(manifest, n)) if _exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], "text string")
    return read_lines(spark, paths)


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; listed files that are missing add nothing to a corpus."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Distinct comma-separated words of a stop-word text file, kept exactly as written."""
    lines = read_lines(spark, path)
    return lines.select(F.explode(F.split(F.col("text"), ",", -1)).alias("word")).where(F.col("word") != "").distinct()
