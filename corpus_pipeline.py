"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` with the documents that the stage before
kept, and returns what the next one works on; its result must be written before the next
stage starts. :func:`run` writes every stage as
Parquet in the shared folder before the next one starts, so a lost executor costs
no more than the tasks it ran.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.exact_dedup import deduplicate
from quarry.llm.jaccard import jaccard_groups
from quarry.llm.mixing import mix_sources
from quarry.llm.packing import pack
from quarry.llm.quality import quality_rules
from quarry.llm.queries import fresh_index, tokenizer_file
from quarry.session import broadcast_checked, materialize, release_stages, written_stages
from quarry.sources.tables import read_table

# Share of the highest entropy to which the mixture evens out the sources, and how often it may
# repeat a small one for that; every document is drawn at least once.
MIX_ENTROPY = 0.95
MAX_REPEATS = 4.0


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Intermediate tables of the stages that have run and whose results are written.
_leftovers: list[str] = []


def _stage(function: Stage) -> Stage:
    """Delete what earlier stages left behind when the next one starts, but nothing that its input reads."""

    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        read = docs.inputFiles() if _leftovers else []
        # The name of a folder is unique, however the path to it is written.
        unused = [path for path in _leftovers if not any(path.rsplit("/", 1)[1] in file for file in read)]
        release_stages(spark, unused)
        before = set(written_stages())
        result = function(spark, docs, sf_dir)
        _leftovers[:] = [path for path in written_stages() if path in _leftovers or path not in before]
        return result

    return run_stage


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for each row, and the name of that column.

    Ids are such numbers unless one is missing or shared. Only then are rows numbered anew, and
    the table is written out so that the numbers stay the same.
    """
    if isinstance(docs.select("doc_id").schema[0].dataType, T.IntegralType):
        unfit = docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1")
        if unfit.isEmpty():
            return docs, "doc_id"
    row, names = "row_number", {column.lower() for column in docs.columns}
    while row in names:
        row += "_"
    return materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def _without(docs: DataFrame, rows: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """Numbered ``rows`` but for those whose number is in ``dropped``, with the columns of ``docs``."""
    numbers = broadcast_checked(materialize(dropped.select(row), "dropped"))
    return rows.join(numbers, row, "left_anti").select(*(F.col(f"`{column}`") for column in docs.columns))


def _all_but_first(rows: DataFrame, row: str, groups: DataFrame, group: str) -> DataFrame:
    """Numbers of the rows to drop so that each group keeps the row with its smallest id; null ids come last.

    ``groups`` has the number of each row as ``doc_id``.
    """
    named = groups.select(F.col("doc_id").alias("number"), F.col(group).alias("group"))
    ids = rows.select(F.col(row).alias("number"), F.col("doc_id").alias("id"))
    members = materialize(ids.join(named, "number"), "members")
    first = members.groupBy("group").agg(F.min(F.struct(F.isnull("id").alias("no_id"), "id", "number")).alias("first"))
    return members.join(first.select("first.number"), "number", "left_anti").select(F.col("number").alias(row))


@_stage
def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    rows, row = _numbered(docs)
    return _without(docs, rows, row, quality_rules(rows, id_col=row).where("NOT kept").select(F.col("doc_id").alias(row)))


@_stage
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    rows, row = _numbered(docs)
    return _without(docs, rows, row, _all_but_first(rows, row, deduplicate(rows, fresh_index(spark), id_col=row), "keep_id"))


@_stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    rows, row = _numbered(docs)
    return _without(docs, rows, row, _all_but_first(rows, row, jaccard_groups(rows, id_col=row), "component_id"))


@_stage
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw every document and repeat small sources, so that large ones weigh less than they are large."""
    drawn = mix_sources(docs, budget=None, target_entropy=MIX_ENTROPY, max_repeats=MAX_REPEATS, sharpest=1.0)
    return drawn.select(*(F.col(f"document.`{column}`") for column in docs.columns))


@_stage
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack the ids into training sequences."""
    return pack(docs, tokenizer_file("byte_bpe_50k.tiktoken"), keep_ids=True)


STAGES = [
    ("quality rules", keep_good_text),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mixture", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the pieces of the packed sequences.

    When a stage is written, its input and its intermediate tables are deleted.
    """
    docs, before = read_table(spark, sf_dir, "documents"), set(written_stages())
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        *done, _ = (path for path in written_stages() if path not in before)
        release_stages(spark, done)
    return docs
