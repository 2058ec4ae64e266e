"""Batch sentiment jobs over the ``posts`` and ``lexicon_lines`` tables.

English original posts (language exactly 'en', text not starting with 'RT')
are scored against four lexicons (emotion, hashtag, phrase and affect) built
from their raw lines, and published as distinct (Tweet, ratings, place)
records, also written as JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import learned as ln
from quarry.operators import lexicons as lx
from quarry.operators import sentiment as st
from quarry.session import materialize, new_output_dir
from quarry.sources.sinks import write_json_lines
from quarry.sources.tables import POST_SCHEMA, read_table

TRACKED_PHRASES = ["feel so", "this was not"]


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts table with the fixed post schema."""
    df = read_table(spark, data_dir, "posts")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in POST_SCHEMA.fields])


def _lexicon_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon_lines")


def lexicons_and_stopwords(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The lexicon table and stop words, built once and checkpointed (both are small)."""
    lines = _lexicon_lines(spark, data_dir)
    return materialize(lx.lexicon_table(lines), "lexicons"), materialize(lx.stopword_set(lines), "stopwords")


def emotion_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emotion lexicon term scores."""
    return lx.emotion_lexicon(_lexicon_lines(spark, data_dir))


def hashtag_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag lexicon term scores."""
    return lx.hashtag_lexicon(_lexicon_lines(spark, data_dir))


def phrase_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase lexicon term scores."""
    return lx.phrase_lexicon(_lexicon_lines(spark, data_dir))


def affect_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Affect lexicon term scores."""
    return lx.affect_lexicon(_lexicon_lines(spark, data_dir))


def lexicon_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four lexicons as (lexicon, term, score)."""
    return lx.lexicon_table(_lexicon_lines(spark, data_dir))


def term_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emotion and hashtag terms labelled by the sign of their summed score."""
    return lx.term_polarity(_lexicon_lines(spark, data_dir))


def stopword_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop words."""
    return lx.stopword_set(_lexicon_lines(spark, data_dir))


def filter_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """English original posts, all columns, repeats kept."""
    return st.filter_posts(read_posts(spark, data_dir))


def keyword_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts matching a tracked phrase."""
    return st.keyword_posts(read_posts(spark, data_dir), TRACKED_PHRASES)


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring tokens of every distinct post."""
    return st.tokenize_posts(read_posts(spark, data_dir), stopword_set(spark, data_dir))


def lexicon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four lexicon sums per distinct post."""
    lex, stops = lexicons_and_stopwords(spark, data_dir)
    return st.lexicon_scores(read_posts(spark, data_dir), lex, stops)


def sentiment_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetric vote per distinct post."""
    return st.sentiment_vote(lexicon_scores(spark, data_dir), "symmetric")


def sentiment_vote_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote in which only the hashtag lexicon can count negative."""
    return st.sentiment_vote(lexicon_scores(spark, data_dir), "hashtag")


def place_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place text per distinct post."""
    return st.place_label(read_posts(spark, data_dir))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    lex, stops = lexicons_and_stopwords(spark, data_dir)
    return materialize(st.score_posts(read_posts(spark, data_dir), lex, stops), "scored_posts")


def score_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole batch job: distinct scored records, also written as JSON records."""
    scored = _scored(spark, data_dir)
    write_json_lines(st.json_records(scored), "json", out_dir or new_output_dir(spark, "scored-posts"))
    return scored


def post_json_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scored records as JSON objects with keys Tweet, ratings, place; also written as files."""
    records = materialize(st.json_records(_scored(spark, data_dir)), "json_records")
    write_json_lines(records, "json", out_dir or new_output_dir(spark, "post-json"))
    return records


def vote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of published records per vote value."""
    return _scored(spark, data_dir).groupBy("ratings").agg(F.count(F.lit(1)).alias("n_rows"))


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many posts use each hashtag and how positive or negative they are."""
    return st.hashtag_sentiment(read_posts(spark, data_dir), *lexicons_and_stopwords(spark, data_dir))


def learned_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of words that no lexicon lists, from the posts they share with listed words."""
    lex, stops = lexicons_and_stopwords(spark, data_dir)
    posts = materialize(st.first_deliveries(st.filter_posts(read_posts(spark, data_dir))), "counted-posts")
    words = st.tokenize_posts(posts, stops).select("post_id", F.col("token").alias("word")).distinct()
    listed = lex.groupBy(F.col("term").alias("word")).agg(F.signum(F.sum(F.signum("score"))).alias("score"))
    return ln.learn_scores(words, listed)
