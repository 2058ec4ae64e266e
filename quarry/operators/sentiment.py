"""Lexicon-based sentiment of posts.

A post's scoring tokens are its lower-cased text split at every single
space, without empty pieces, stop words and pieces starting with 't.',
'http', '@' or '#'. Each of the four lexicons contributes the sum of its
scores over the tokens (a repeated token counts each time), and the post's
sentiment is a vote of the signs of the four sums.

Posts are deduplicated by ``post_id`` once (one shuffle); exploding,
filtering and the broadcast joins to the stop words and lexicons keep that
partitioning, so the per-post sums need no further shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import double_text, letter_digit_words, regex_captures
from quarry.operators.lexicons import exact
from quarry.session import broadcast_checked, materialize

# Prefixes of tokens that never score: links, mentions and hashtags.
SKIPPED_PREFIXES = ["t.", "http", "@", "#"]

# Lexicon order of the sums s1..s4.
LEXICON_ORDER = ["emotion", "hashtag", "phrase", "affect"]

# Bound on the lexicon and stop-word tables for broadcasting.
MAX_LEXICON_ROWS = 1_000_000


def filter_posts(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Posts in language ``lang`` whose text does not start with 'RT' (case-sensitive)."""
    return posts.where((F.col("lang") == F.lit(lang)) & ~F.col("text").startswith("RT"))


def phrase_words(phrase: str) -> list[str]:
    """Lower-cased runs of letters and digits of a tracked phrase."""
    return re.findall(r"[^\W_]+", phrase.lower())


def keyword_match(text: Column, phrases: list[str]) -> Column:
    """True when the words of ``text`` include every word of at least one phrase."""
    words = letter_digit_words(text)
    found = F.lit(False)
    for wanted in filter(None, map(phrase_words, phrases)):
        found = found | (F.size(F.array_except(F.array(*map(F.lit, wanted)), words)) == 0)
    return found


def keyword_posts(posts: DataFrame, phrases: list[str]) -> DataFrame:
    """Posts matching at least one tracked phrase, ignoring case and punctuation."""
    return posts.where(keyword_match(F.col("text"), phrases))


filter_keywords = keyword_posts


def _raw_tokens(posts: DataFrame, keep_all: bool = False):
    one = posts.select("post_id", "text").dropDuplicates(["post_id"])
    tok = one.select("post_id", F.posexplode(F.split(F.lower(F.col("text")), " ", -1)).alias("pos", "token"))
    skip = F.lit(False)
    for p in SKIPPED_PREFIXES:
        skip = skip | F.col("token").startswith(p)
    valid = (F.col("token") != "") & ~skip
    if keep_all:
        return one, tok.withColumn("valid", valid)
    return one, tok.where(valid)


def tokenize_posts(posts: DataFrame, stopwords: DataFrame) -> DataFrame:
    """(post_id, pos, token): each distinct post's scoring tokens, numbered from 1."""
    _, tok = _raw_tokens(posts)
    stops = broadcast_checked(stopwords.select(F.col("word").alias("token")), MAX_LEXICON_ROWS)
    kept = tok.join(stops, "token", "left_anti")
    w = Window.partitionBy("post_id").orderBy("pos")
    return kept.select("post_id", F.row_number().over(w).cast("int").alias("pos"), "token")


def lexicon_scores(posts: DataFrame, lexicons: DataFrame, stopwords: DataFrame) -> DataFrame:
    """(post_id, s1, s2, s3, s4): per distinct post, the sums of emotion, hashtag,
    phrase and affect scores over its tokens; 0.0 without hits.

    Stop words and lexicon terms are attached with broadcast left joins, so
    every post keeps at least one row and the per-post sums reuse the
    partitioning of the deduplication shuffle. Sums are exact, so scores that
    cancel out give 0.0 whatever their order.
    """
    one, tok = _raw_tokens(posts, keep_all=True)
    stops = broadcast_checked(stopwords.select(F.col("word").alias("stop")), MAX_LEXICON_ROWS)
    lex = broadcast_checked(lexicons.select("lexicon", "term", "score"), MAX_LEXICON_ROWS)
    tok = tok.join(stops, F.col("token") == F.col("stop"), "left")
    scoring = F.when(F.col("valid") & F.col("stop").isNull(), F.col("token"))
    hits = tok.join(lex, scoring == F.col("term"), "left")
    return hits.groupBy("post_id").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("lexicon") == n, exact(F.col("score")))).cast("double"), F.lit(0.0)).alias(f"s{i}")
            for i, n in enumerate(LEXICON_ORDER, 1)
        ]
    )


def vote(s1: Column, s2: Column, s3: Column, s4: Column, mode: str = "symmetric") -> Column:
    """-1.0, 0.0 or 1.0 from the four lexicon sums.

    ``symmetric``: the sign of the sum of the four signs. ``hashtag``: p sums
    are > 0; n = 4 - p when s2 < 0, else 0; the sign of p - n, so only the
    hashtag lexicon can make a post negative.
    """
    sums = [s1, s2, s3, s4]
    if mode == "symmetric":
        total = sum((F.signum(s) for s in sums), F.lit(0.0))
        return F.signum(total).cast("double")
    if mode == "hashtag":
        p = sum((F.when(s > 0, 1).otherwise(0) for s in sums), F.lit(0))
        n = F.when(s2 < 0, F.lit(4) - p).otherwise(F.lit(0))
        return F.signum((p - n).cast("double")).cast("double")
    raise ValueError(f"mode must be 'symmetric' or 'hashtag', not {mode!r}")


def sentiment_vote(scores: DataFrame, mode: str = "symmetric") -> DataFrame:
    """(post_id, vote) from (post_id, s1..s4)."""
    return scores.select("post_id", vote(*[F.col(f"s{i}") for i in range(1, 5)], mode=mode).alias("vote"))


def has_place(geo: Column) -> Column:
    """Whether both coordinates are known."""
    return geo["lat"].isNotNull() & geo["lon"].isNotNull()


def place(geo: Column) -> Column:
    """'lat lon' as shortest round-trip decimals, or 'NONE' if either coordinate is missing."""
    return F.when(has_place(geo), F.concat(double_text(geo["lat"]), F.lit(" "), double_text(geo["lon"]))).otherwise(F.lit("NONE"))


def place_label(posts: DataFrame) -> DataFrame:
    """(post_id, place) per distinct post."""
    # Rows of one post can disagree on coordinates; the latest row that has them wins.
    geo = F.max_by("geo", F.when(has_place(F.col("geo")), F.col("received_at")))
    return posts.groupBy("post_id").agg(geo.alias("geo")).select("post_id", place(F.col("geo")).alias("place"))


def scored_rows(posts: DataFrame, lexicons: DataFrame, stopwords: DataFrame, mode: str = "symmetric") -> DataFrame:
    """Every row of ``posts`` with Tweet (its text), ratings (the vote) and place;
    duplicates kept. Extra columns of ``posts`` are carried along."""
    scores = lexicon_scores(posts, lexicons, stopwords)
    votes = scores.select("post_id", vote(*[F.col(f"s{i}") for i in range(1, 5)], mode=mode).alias("ratings"))
    return posts.join(votes, "post_id").withColumn("Tweet", F.col("text")).withColumn("place", place(F.col("geo")))


def score_posts(posts: DataFrame, lexicons: DataFrame, stopwords: DataFrame, mode: str = "symmetric",
                lang: str = "en") -> DataFrame:
    """Distinct (Tweet, ratings, place) of original posts in ``lang``."""
    rows = scored_rows(filter_posts(posts, lang), lexicons, stopwords, mode)
    return rows.select("Tweet", "ratings", "place").distinct()


def json_records(scored: DataFrame) -> DataFrame:
    """Each (Tweet, ratings, place) row as one JSON object string."""
    return scored.select(F.to_json(F.struct("Tweet", "ratings", "place")).alias("json"))


def first_deliveries(posts: DataFrame) -> DataFrame:
    """Each post once, with text and created_at of the row that was received first."""
    row = F.struct("received_at", "text", "created_at")
    return posts.groupBy("post_id").agg(F.min(row).alias("row")).select("post_id", "row.*")


def hashtags(text: Column) -> Column:
    """Distinct hashtags of a text: runs of letters, digits and underscores after '#', in lower case."""
    return F.array_distinct(regex_captures(F.lower(text), r"#([\p{L}\p{N}_]+)"))


def hashtag_sentiment(posts: DataFrame, lexicons: DataFrame, stopwords: DataFrame, lang: str = "en") -> DataFrame:
    """(hashtag, posts, positive, negative, mean_score) of every hashtag in original posts.

    Hashtags are runs of letters, digits and underscores after '#', in lower case.
    A post counts once for each of its hashtags, however often it was delivered.
    """
    one = first_deliveries(filter_posts(posts, lang))
    tagged = materialize(
        one.withColumn("hashtags", hashtags(F.col("text"))).where("size(hashtags) > 0"),
        "tagged-posts",
    )
    votes = sentiment_vote(lexicon_scores(tagged, lexicons, stopwords))
    positive, negative = (F.count_if(F.col("vote") == sign) for sign in (1, -1))
    return (
        tagged.join(votes, "post_id")
        .select(F.explode("hashtags").alias("hashtag"), "vote")
        .groupBy("hashtag")
        .agg(F.count("*").alias("posts"), positive.alias("positive"), negative.alias("negative"))
        .withColumn("mean_score", (F.col("positive") - F.col("negative")) / F.col("posts"))
    )
