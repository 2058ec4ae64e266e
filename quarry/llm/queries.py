"""The operators of this package applied to the tables of a data folder with production parameters.

Every function takes ``(spark, data_dir)``, reads whole tables and returns a DataFrame.
Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.chat_digests import digest_chats
from quarry.llm.chats import format_chats
from quarry.llm.exact_dedup import DigestIndex, deduplicate
from quarry.llm.jaccard import jaccard_groups
from quarry.llm.licenses import scan_licenses
from quarry.llm.mixing import mix_sources
from quarry.llm.packing import pack
from quarry.llm.periodic_runs import collapse_runs
from quarry.llm.quality import quality_rules
from quarry.llm.secret_scans import scan_secrets, span_list
from quarry.llm.token_counts import count_tokens
from quarry.llm.toxicity import score_toxicity
from quarry.llm.whitening import quantised, whiten
from quarry.session import new_output_dir
from quarry.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fresh_index(spark: SparkSession) -> DigestIndex:
    """An empty digest index below the shared folder, with as many buckets as shuffles have partitions."""
    name = f"digests_{uuid.uuid4().hex[:12]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return DigestIndex(spark, name, new_output_dir(spark, name), buckets=buckets)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn for one corpus-sized budget, sources evened out to 95 % of the highest entropy."""
    drawn = mix_sources(read_table(spark, data_dir, "documents"), budget=1.0, target_entropy=0.95, max_repeats=4.0)
    return drawn.select(F.col("document.doc_id").alias("doc_id"), "source", "epoch", "place", "weight")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    return quality_rules(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies of every document."""
    return jaccard_groups(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of known secrets by format and all suspicious spans of every document."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = ("assign", "access", "hex")
    return found.select(
        "doc_id",
        *map(count, known),
        F.sha2(span_list(F.col("found"), known).cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("found"), (*known, "entropy")).alias("spans"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of training sequences that hold every document's tokens."""
    return pack(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return deduplicate(read_table(spark, data_dir, "documents"), fresh_index(spark))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or carries the notice of."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding along the 16 main directions of all distinct ones, in steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return whiten(vectors).withColumn("deviation", F.col("deviation").cast("long"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest periodic run of words in every document, and digests of all runs and of the text without repetitions."""
    found = collapse_runs(docs)
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(F.expr("longest.length * 1000 div -longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """What every conversation says, and what of it is learnt, read back from the formatted text."""
    return digest_chats(format_chats(turns))
