"""Text jobs: phrase counting over crawl files and word counting over review lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import search as sr
from quarry.operators import text as tx
from quarry.operators.lexicons import phrase_lexicon
from quarry.session import materialize, new_output_dir
from quarry.sources.sinks import write_text_lines
from quarry.sources.tables import read_table, spread
from quarry.sources.text import manifest_corpus as _manifest_corpus
from quarry.sources.text import manifest_paths as _manifest_paths

MANIFEST_FILES = 100
STORE_PREFIX = "store://crawl/"
MORE_THAN = 30


def extract_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word captured after 'i feel' in the crawl lines, one row per match."""
    return tx.extract_phrases(spread(read_table(spark, data_dir, "crawl_lines")))


def phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words following 'i feel' over the whole crawl, kept when seen more than 30 times."""
    return tx.phrase_counts(spread(read_table(spark, data_dir, "crawl_lines")), tx.FEEL_PATTERN, MORE_THAN)


def crawl_site_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words following 'i feel' by web site, over all page records of the crawl."""
    return tx.site_phrases(spread(read_table(spark, data_dir, "crawl_lines")))


def count_report_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """phrase_counts as '(phrase,count)' lines, also written as one text file."""
    lines = materialize(tx.count_lines(phrase_counts(spark, data_dir), "phrase"), "count_lines")
    write_text_lines(lines, "line", out_dir or new_output_dir(spark, "phrase-counts"), single_file=True)
    return lines


def manifest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 manifest lines as full paths under the store prefix."""
    return _manifest_paths(read_table(spark, data_dir, "crawl_manifest"), MANIFEST_FILES, STORE_PREFIX)


def manifest_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the files named by the first 100 manifest lines, each file once."""
    return _manifest_corpus(
        read_table(spark, data_dir, "crawl_manifest"), read_table(spark, data_dir, "crawl_lines"), MANIFEST_FILES
    )


def crawl_phrase_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole crawl job: phrase counts over the manifest's first 100 files; writes '(phrase,count)' lines."""
    corpus = manifest_corpus(spark, data_dir)
    counts = materialize(tx.phrase_counts(corpus, tx.FEEL_PATTERN, MORE_THAN), "crawl_phrase_counts")
    write_text_lines(tx.count_lines(counts, "phrase"), "line", out_dir or new_output_dir(spark, "crawl-phrases"),
                     single_file=True)
    return counts


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-line counts of lower-cased whitespace-separated tokens of the review lines."""
    return tx.term_frequencies(spread(read_table(spark, data_dir, "review_lines")))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus-wide count of every lower-cased token of the review lines."""
    return tx.word_count(spread(read_table(spark, data_dir, "review_lines")))


def approx_distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct lower-cased tokens over all crawl lines."""
    return tx.approx_distinct_tokens(spread(read_table(spark, data_dir, "crawl_lines")))


def crawl_site_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that set each web site's pages apart from all other sites."""
    return tx.site_keywords(read_table(spark, data_dir, "crawl_lines"))


def review_search(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten best review lines for every phrase of several words in the phrase lexicon.

    Texts and word index are written below ``out_dir`` for later searches.
    """
    out = out_dir or new_output_dir(spark, "review-index")
    sr.distinct_texts(spread(read_table(spark, data_dir, "review_lines"))).write.parquet(f"{out}/texts")
    texts = spark.read.parquet(f"{out}/texts")
    sr.word_index(texts).repartitionByRange("word").sortWithinPartitions("word").write.parquet(f"{out}/words")
    n, mean = texts.agg(F.count("*"), F.avg("length")).first()
    phrases = phrase_lexicon(read_table(spark, data_dir, "lexicon_lines")).where(F.col("term").contains(" "))
    found = sr.search(spark.read.parquet(f"{out}/words"), phrases.select(F.col("term").alias("query")), n, mean or 1.0)
    return found.join(texts, "line_id").select("query", "rank", "line_id", "text", "score")
