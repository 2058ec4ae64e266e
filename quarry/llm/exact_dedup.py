"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in which each run of ASCII white space is one space; null counts as empty."""
    # Matches only the runs that aren't a single space already.
    runs = r"[\t-\r][ \t-\r]*| [ \t-\r]+"
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ").cast("binary"), 256))


class DigestIndex:
    """Table of every text seen so far: its digest and the id of the document that stands for it.

    The table is bucketed and sorted by digest, so that new documents are matched by
    a sort-merge join that shuffles only the new side. It lies in ``path`` and can be
    opened again by any later session with the same number of buckets.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, id_type: str = "bigint", buckets: int = 200) -> None:
        self.spark, self.name, self.buckets = spark, name, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, groups: DataFrame) -> None:
        """Add the digests of ``groups`` that the index lacks, one task for each bucket."""
        new = groups.join(self.read().hint("merge"), "digest", "left_anti").select("digest", "keep_id")
        new.repartition(self.buckets, "digest").write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Match every row of ``docs`` with the index, add new texts to it and say which rows stay.

    One row per row of ``docs``: ``doc_id``, ``keep_id`` (the document that stands for
    the text), ``group_size`` (rows of ``docs`` with this text), ``kept`` and
    ``text_sha256``. Of equal new texts the smallest id stays; of rows that also share
    the id, one. A text that the index has from another document has no row that
    stays. Running the same documents again gives the same answers, so a job that
    broke off can be repeated.

    Null and empty texts are equal; null ids come after all others. Only the two
    named columns are read. Groups of copies are counted inside tasks before they are
    shuffled, and adaptive execution splits the join that labels their rows.
    """
    rows = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            text_digest(F.col(text_col).cast("string")).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row"))
    groups = materialize(
        rows.groupBy("digest")
        .agg(first.alias("first"), F.count("*").alias("group_size"))
        .select("digest", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("first_row"), "group_size"),
        "groups",
    )
    index.append(groups)
    known = groups.withColumnRenamed("keep_id", "own_id").join(index.read().hint("merge"), "digest")
    labels = materialize(known.withColumn("new", F.expr("own_id <=> keep_id")).drop("own_id"), "labels")
    return rows.join(labels, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("new") & (F.col("row") == F.col("first_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
