"""User-function jobs: word count written as a user map and a user reduce function."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import custom as cu
from quarry.sources.tables import read_table, spread

RECORD_WORDS = T.StructType(
    [T.StructField("key", T.LongType()), T.StructField("word", T.StringType()), T.StructField("count", T.LongType())]
)
WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])

WORD_PROFILES = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("mean_count", T.DoubleType()),
        T.StructField("max_count", T.LongType()),
    ]
)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "review_lines")).select(F.col("line_id").alias("key"), F.col("text").alias("value"))


def flat_map_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word-count map function applied to every (line_id, text) record."""
    return cu.flat_map_records(_records(spark, data_dir), cu.word_count_mapper, RECORD_WORDS)


def map_reduce_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count as a user map function and a user sum reduce function."""
    return cu.map_reduce(_records(spark, data_dir), cu.word_pairs_mapper, cu.SUM, WORD_COUNTS)


def map_reduce_word_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """In how many lines each word stands, and its mean and highest count in them."""
    return cu.map_reduce(_records(spark, data_dir), cu.word_pairs_mapper, cu.PROFILE, WORD_PROFILES)
