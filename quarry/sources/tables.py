"""Table sources: Parquet tables by name and the four-column interaction CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Ratings and purchases share one headerless four-column layout.
INTERACTION_SCHEMA = T.StructType(
    [
        T.StructField("user", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("ratings", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

# A post as delivered by the feed.
POST_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField(
            "geo",
            T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())]),
        ),
    ]
)

# CSV options that keep every value as written: no trimming, null written
# as the token \N and the empty string as a quoted empty field, so the two
# stay apart when read back.
_CSV_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "emptyValue": '""',
    "escape": '"',
    "multiLine": "false",
}


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that has fewer partitions than the cluster has cores.

    A small table stored as one file of one row group is read by a single
    task, and every per-row step fused into that scan (tokenizing, regex
    matching, exploding) would run on one core. Spark cuts files into a piece for
    every core unless the pieces fall below ``spark.sql.files.openCostInBytes`` (4 MB),
    so only tables with less than that for each core are shuffled.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_interactions_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write user, item, ratings, timestamp rows as headerless CSV text files."""
    df.select([f.name for f in INTERACTION_SCHEMA.fields]).write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def read_interactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless CSV with the fixed interaction schema; nothing is inferred."""
    opts = dict(_CSV_OPTIONS)
    opts["emptyValue"] = ""
    opts["mode"] = "PERMISSIVE"
    return spark.read.schema(INTERACTION_SCHEMA).options(**opts).csv(path)


def read_interactions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a ratings-layout Parquet table, enforcing the fixed four-column schema."""
    from pyspark.sql import functions as F

    df = read_table(spark, data_dir, name)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in INTERACTION_SCHEMA.fields])


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ratings CSV (user, item, ratings, timestamp) from any Hadoop path."""
    return read_interactions_csv(spark, path)
