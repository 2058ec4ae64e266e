"""Sinks: numbered text reports, '(key,count)' lines and JSON records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import materialize, new_output_dir, shuffles_deleted


def number_lines(df: DataFrame, order: list[Column | str], name: str = "line_no") -> DataFrame:
    """Attach consecutive 1-based numbers following ``order``, without a single-task sort.

    Rows are range-partitioned and sorted within partitions; each row's
    position inside its partition comes from ``monotonically_increasing_id``
    and the partition offsets from a tiny per-partition count table
    (one row per partition) that is broadcast back.
    """
    sorted_df = df.orderBy(*order)
    tagged = materialize(
        sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()),
        "numbered",
        "zstd",
    )
    local = tagged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    out = local.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_off") + F.col("_local") + 1).cast("long")
    )
    return out.drop("_pid", "_mid", "_local", "_off")


def write_text_lines(df: DataFrame, column: str, path: str, order: list[Column | str] | None = None,
                     single_file: bool = True) -> None:
    """Write one text line per row from ``column``.

    With ``order`` the lines are written in that order. ``single_file`` makes
    one part file, as report readers expect: all tasks format, sort and write
    lines in parallel, and their compressed files are then unpacked into one. It replaces
    an earlier such file; a folder with other part files is refused.
    """
    out = df.select(F.col(column).alias("value"), *(order or []))
    if order:
        out = out.orderBy(*order)
    out = out.select("value")
    if not single_file:
        out.write.mode("overwrite").text(path)
        return
    if set(_part_names(df.sparkSession, path)) - {"part-00000.txt"}:
        raise FileExistsError(f"{path} holds part files of another output")
    parts = new_output_dir(df.sparkSession, "lines")
    with shuffles_deleted(df.sparkSession):
        out.write.option("compression", "gzip").text(parts)
    _join_files(df.sparkSession, parts, f"{path.rstrip('/')}/part-00000.txt")


def _part_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the part files in a folder, in order; none if it doesn't exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = store.listStatus(path) if store.exists(path) else []
    return sorted(name for name in (f.getPath().getName() for f in found) if name.startswith("part-"))


def _join_files(spark: SparkSession, parts: str, target: str) -> None:
    """Move the lines of the gzip part files in ``parts`` to one new plain file in the order of their names.

    Each part is deleted once it is copied, so that the lines are not on disk twice. ``parts`` goes last.
    """
    hadoop, conf = spark._jvm.org.apache.hadoop, spark._jsc.hadoopConfiguration()
    source, path = hadoop.fs.Path(parts), hadoop.fs.Path(target)
    store = source.getFileSystem(conf)
    out = path.getFileSystem(conf).create(path, True)
    try:
        for name in _part_names(spark, parts):
            part = spark._jvm.java.util.zip.GZIPInputStream(store.open(hadoop.fs.Path(source, name)), 1 << 16)
            try:
                hadoop.io.IOUtils.copyBytes(part, out, 1 << 20, False)
            finally:
                part.close()
            store.delete(hadoop.fs.Path(source, name), False)
    finally:
        out.close()
    store.delete(source, True)


def write_json_lines(df: DataFrame, column: str, path: str) -> None:
    """Write a column of JSON strings as JSON-lines text files."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def write_counts(df: DataFrame, path: str, key: str, count: str = "count", single_file: bool = False) -> None:
    """Write '(key,count)' text lines, one per row; one part file on request."""
    lines = df.select(F.concat(F.lit("("), F.col(key), F.lit(","), F.col(count).cast("string"), F.lit(")")).alias("line"))
    write_text_lines(lines, "line", path, single_file=single_file)


def write_numbered_report(report: DataFrame, path: str) -> None:
    """Write (line_no, line) rows as one text file in line order."""
    write_text_lines(report, "line", path, order=["line_no"], single_file=True)


def write_json_records(scored: DataFrame, path: str, columns: tuple[str, ...] = ("Tweet", "ratings", "place")) -> None:
    """Write each row as one JSON object with the given keys, in that order."""
    records = scored.select(F.to_json(F.struct(*columns)).alias("json"))
    write_json_lines(records, "json", path)
