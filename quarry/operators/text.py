"""Phrase extraction and word counting on text columns.

Matching and tokenizing are JVM-side regular expressions inside whole-stage
code generation; counting is a partial aggregation, so a frequent phrase or
word is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import letter_digit_words, lower_tokens, regex_captures
from quarry.session import materialize

# Words following "i feel": one space between the words, then a run of
# lower-case ASCII letters and the characters ' , . ? ! #.
FEEL_PATTERN = "i feel ([a-z',.?!#]+)"

# First line of a page record in a crawl file, and the header that names its address.
RECORD_START = "WARC/1.0"
ADDRESS_HEADER = "WARC-Target-URI: "

# Lines of one file that are put in order together.
BLOCK_LINES = 100_000


def extract_phrases(lines: DataFrame, pattern: str = FEEL_PATTERN, group: int = 1,
                    keys: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """One row per non-overlapping match of ``pattern`` in the lower-cased ``text``,
    with ``match_no`` its order within the line (from 1) and ``phrase`` the capture."""
    caps = regex_captures(F.lower(F.col("text")), pattern, group)
    return lines.select(*keys, F.posexplode(caps).alias("pos", "phrase")).select(
        *keys, (F.col("pos") + 1).cast("int").alias("match_no"), "phrase"
    )


def phrase_counts(lines: DataFrame, pattern: str = FEEL_PATTERN, more_than: int = 30, group: int = 1) -> DataFrame:
    """Distinct captures of ``pattern`` with their number of matches, kept when above ``more_than``."""
    caps = regex_captures(F.lower(F.col("text")), pattern, group)
    return (
        lines.select(F.explode(caps).alias("phrase"))
        .groupBy("phrase")
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > more_than)
    )


def site_phrases(lines: DataFrame, pattern: str = FEEL_PATTERN, block_lines: int = BLOCK_LINES) -> DataFrame:
    """(site, phrase, count, pages): captures of ``pattern`` by the web site of their page record.

    ``lines`` has path, line_no and text. A record lasts from its start line to the
    next one; its site is the host in its first address header, in lower case. Lines
    outside records and records without a site are left out. ``pages`` counts records.

    Only start lines, addresses and lines with a match are shuffled. Long files are
    handled in blocks of lines, and each block is told where the record open at its
    beginning started.
    """
    text = F.col("text")
    marks = materialize(
        lines.select(
            "path",
            "line_no",
            F.floor(F.col("line_no") / block_lines).alias("block"),
            F.when(text == RECORD_START, F.col("line_no")).alias("start"),
            F.when(text.startswith(ADDRESS_HEADER), text).alias("address"),
            regex_captures(F.lower(text), pattern).alias("phrases"),
        ).where("start IS NOT NULL OR address IS NOT NULL OR size(phrases) > 0"),
        "page-lines",
    )
    placed = _in_records(marks).where("record IS NOT NULL").select("path", "record", "line_no", "address", "phrases")
    found = placed.select("path", "record", F.explode("phrases").alias("phrase")).groupBy("path", "record", "phrase").agg(F.count("*").alias("n"))
    return (
        found.join(_record_sites(placed), ["path", "record"])
        .groupBy("site", "phrase")
        .agg(F.sum("n").alias("count"), F.count("*").alias("pages"))
    )


def site_keywords(lines: DataFrame, top: int = 10, block_lines: int = BLOCK_LINES) -> DataFrame:
    """(site, word, rank, count, sites, score): the words that set each site's pages apart from other sites.

    A page's text is what follows the first empty line of its record. Words are runs of letters and digits
    in lower case. ``score`` is the word's count on the site times ln(S / sites), with S sites that have any word
    and ``sites`` with this one; each site's ``top`` words with a score above 0 are ranked from 1.
    Equal scores are ranked by word.

    Lines are shuffled once in blocks of a file; after that only counts move.
    """
    text = F.col("text")
    marks = lines.select(
        "path",
        "line_no",
        F.floor(F.col("line_no") / block_lines).alias("block"),
        F.when(text == RECORD_START, F.col("line_no")).alias("start"),
        F.when(text == "", F.col("line_no")).alias("blank"),
        F.when(text.startswith(ADDRESS_HEADER), text).alias("address"),
        "text",
    )
    # Written once, it serves both the sites and the words.
    placed = materialize(_in_records(marks).where("record IS NOT NULL").select("path", "record", "line_no", "address", "in_text", "text"), "pages")
    words = placed.where("in_text").select("path", "record", F.explode(letter_digit_words("text")).alias("word"))
    counts = materialize(
        words.groupBy("path", "record", "word")
        .agg(F.count("*").alias("n"))
        .join(_record_sites(placed), ["path", "record"])
        .groupBy("site", "word")
        .agg(F.sum("n").alias("count")),
        "site-words",
    )
    n_sites = counts.select("site").distinct().count()
    spread = counts.groupBy("word").agg(F.count("*").alias("sites"))
    scored = counts.join(spread, "word").withColumn("score", F.col("count") * F.log(F.lit(n_sites) / F.col("sites"))).where("score > 0")
    order = Window.partitionBy("site").orderBy(level(F.col("score")).desc(), "word")
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("site", "word", F.col("rank").cast("int").alias("rank"), "count", "sites", "score")
    )


def level(score: Column) -> Column:
    """A positive score for sorting, with scores equal that differ by rounding only."""
    return F.round(F.log(score), 10)


def _in_records(marks: DataFrame) -> DataFrame:
    """``marks`` with ``record``, the line on which the page record of a line starts (null before a file's
    first one), and ``in_text``, whether an empty line lies between the two.

    ``marks`` has path, line_no, block, ``start`` (the line number on start lines) and optionally ``blank``
    (the same on empty lines).
    """
    if "blank" not in marks.columns:
        marks = marks.withColumn("blank", F.lit(None).cast("long"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    opened = (
        marks.groupBy("path", "block")
        .agg(F.max("start").alias("start"), F.max("blank").alias("blank"))
        .select("path", "block", F.max("start").over(before).alias("open"), F.max("blank").over(before).alias("last_blank"))
    )
    so_far = Window.partitionBy("path", "block").orderBy("line_no")
    rows = (
        marks.withColumn("start", F.max("start").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("blank", F.max("blank").over(so_far.rowsBetween(Window.unboundedPreceding, -1)))
        .join(opened, ["path", "block"])
        .withColumn("record", F.coalesce("start", "open"))
    )
    return rows.withColumn("in_text", F.coalesce(F.coalesce("blank", "last_blank") > F.col("record"), F.lit(False)))


def _record_sites(placed: DataFrame) -> DataFrame:
    """(path, record, site): the host in each record's first address header, in lower case."""
    site = F.lower(F.regexp_extract(F.min_by("address", "line_no"), "(?s)^.*?://([^/:?#]*)", 1))
    return placed.where("address IS NOT NULL").groupBy("path", "record").agg(site.alias("site")).where("site <> ''")


def count_lines(counts: DataFrame, key: str, count: str = "count") -> DataFrame:
    """'(key,count)' text lines, the key written unchanged."""
    return counts.select(
        F.concat(F.lit("("), F.col(key), F.lit(","), F.col(count).cast("string"), F.lit(")")).alias("line")
    )


def term_frequencies(lines: DataFrame, id_col: str = "line_id", text_col: str = "text") -> DataFrame:
    """(id, word, count): occurrences of each lower-cased whitespace-separated token per record."""
    return (
        lines.select(id_col, F.explode(lower_tokens(text_col)).alias("word"))
        .groupBy(id_col, "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def word_count(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Corpus-wide (word, count) of lower-cased whitespace-separated tokens."""
    return (
        lines.select(F.explode(lower_tokens(text_col)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def approx_distinct_tokens(lines: DataFrame, text_col: str = "text", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct lower-cased tokens.

    Each task keeps a fixed-size sketch and only sketches are merged, so the
    memory does not grow with the vocabulary. ``rsd`` is the target relative
    standard deviation.
    """
    return lines.select(F.explode(lower_tokens(text_col)).alias("word")).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("estimate")
    )
