"""Lexicons, tokens, votes and scored posts on small hand-built inputs."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quarry.operators import lexicons as lx
from quarry.operators import sentiment as st
from quarry.plans import sentiment
from quarry.sources.tables import POST_SCHEMA

# Made-up lexicon lines for the test (→ is a tab in the real files).
LINES = [
    ("emotion", "th\tjoy\t1"), ("emotion", "th\tpositive\t1"), ("emotion", "er\tanger\t1"),
    ("emotion", "er\tfear\t1"), ("emotion", "ha\ttrust\t1"), ("emotion", "ha\tfear\t0"),
    ("emotion", "nd\tsadness\t1"), ("emotion", "zz\tjoy\t0"),
    ("hashtag", "joy\tre\t1.0"), ("hashtag", "anger\tre\t0.25"), ("hashtag", "fear\tan\t1.0"),
    ("hashtag", "disgust\ter\t0.25"), ("hashtag", "joy\t#he\t2.0"), ("hashtag", "joy\tbad\tx"),
    ("phrase", "he\t-1.0\t1\t2"), ("phrase", "#he\t0.5\t1\t2"), ("phrase", "es\t-0.75"), ("phrase", "en ti\t1.0"),
    ("phrase", "notab"), ("phrase", "zz\tabc"),
    ("affect", "word,x,y,weight"), ("affect", "en,0,0,0.25"), ("affect", "ti,0,0,-0.5"),
    ("affect", "overweight,0,0,-1.0"), ("affect", "short,0"),
    ("stopwords", "the,of,and"), ("stopwords", "to,a, in"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(lex, i + 1, line) for i, (lex, line) in enumerate(LINES)]
    return spark.createDataFrame(rows, "lexicon string, line_no int, line string")


def test_lexicons(lines):
    assert dict(lx.emotion_lexicon(lines).collect()) == {"th": 2.0, "er": -2.0, "ha": 1.0, "nd": -1.0}
    assert dict(lx.hashtag_lexicon(lines).collect()) == {"re": 0.75, "an": -1.0, "er": -0.25, "#he": 2.0}
    assert dict(lx.phrase_lexicon(lines).collect()) == {"he": 0.5, "es": -0.75, "en ti": 1.0}
    assert dict(lx.affect_lexicon(lines).collect()) == {"en": 0.25, "ti": -0.5}
    assert {r.word for r in lx.stopword_set(lines).collect()} == {"the", "of", "and", "to", "a", " in"}
    pol = {(r.lexicon, r.term): r.label for r in lx.term_polarity(lines).collect()}
    assert pol[("emotion", "er")] == "negative" and pol[("emotion", "th")] == "positive"
    assert lx.lexicon_table(lines).count() == 4 + 4 + 3 + 2


def _posts(spark, rows):
    t0 = dt.datetime(2026, 3, 1, 0, 0, 0)
    out = []
    for i, (pid, text, lang, geo, sec) in enumerate(rows):
        ts = t0 + dt.timedelta(seconds=sec)
        out.append((pid, ts, ts, lang, text, geo))
    return spark.createDataFrame(out, POST_SCHEMA)


def test_tokens(spark, lines):
    posts = _posts(spark, [(1, "The cat sat @bob #fun http://x t.co/a good!  cat", "en", None, 0)])
    toks = [r.token for r in st.tokenize_posts(posts, lx.stopword_set(lines)).orderBy("pos").collect()]
    assert toks == ["cat", "sat", "good!", "cat"]


@pytest.mark.parametrize(
    "sums,hashtag,symmetric",
    [
        ((0, 0, 0, 0), 0, 0), ((1, 0, 0, 0), 1, 1), ((-1, 0, -1, -1), 0, -1), ((-1, 1, -1, -1), 1, -1),
        ((1, -1, 0, 0), -1, 0), ((1, -1, 1, 0), 0, 1), ((1, -1, 1, 1), 1, 1),
    ],
)
def test_votes(spark, sums, hashtag, symmetric):
    df = spark.createDataFrame([(1,) + tuple(float(s) for s in sums)], "post_id long, s1 double, s2 double, s3 double, s4 double")
    assert st.sentiment_vote(df, "hashtag").first().vote == hashtag
    assert st.sentiment_vote(df, "symmetric").first().vote == symmetric


def test_scored_posts(spark, lines):
    posts = _posts(spark, [
        (1, "th re", "en", None, 0), (2, "th re", "en", None, 1), (3, "RT th", "en", None, 2),
        (4, "er an", "fr", None, 3), (6, "er an", "en", (40.5, -73.25), 4), (7, "the of", "en", None, 5),
        (8, "RTX th", "en", None, 6), (9, "th", None, (0.0004, 12.0), 7), (10, "er", "en", (0.0, 0.0), 8),
    ])
    lex, stops = lx.lexicon_table(lines), lx.stopword_set(lines)
    got = {(r.Tweet, r.ratings, r.place) for r in st.score_posts(posts, lex, stops).collect()}
    assert got == {("th re", 1.0, "NONE"), ("er an", -1.0, "40.5 -73.25"), ("the of", 0.0, "NONE"), ("er", -1.0, "0.0 0.0")}
    places = dict(st.place_label(posts).collect())
    assert places[9] == "4.0E-4 12.0" and places[1] == "NONE"
    recs = [json.loads(r.json) for r in st.json_records(st.score_posts(posts, lex, stops)).collect()]
    assert all(list(r) == ["Tweet", "ratings", "place"] for r in recs)


def test_json_escaping(spark):
    # Made-up text with quotes, backslashes and control characters.
    df = spark.createDataFrame([('say "hi"\\\n\tok', 1.0, "NONE")], "Tweet string, ratings double, place string")
    rec = json.loads(st.json_records(df).first().json)
    assert rec == {"Tweet": 'say "hi"\\\n\tok', "ratings": 1.0, "place": "NONE"}


def test_keyword_match(spark):
    posts = _posts(spark, [(1, "I FEEL, so good", "en", None, 0), (2, "feelings so", "en", None, 1),
                           (3, "Not this; it WAS", "en", None, 2), (4, "this was", "en", None, 3)])
    got = sorted(r.post_id for r in st.keyword_posts(posts, ["feel so", "this was not"]).collect())
    assert got == [1, 3]


def test_post_json_records_match_scores(spark, sf001, tmp_path):
    recs = sorted(json.dumps(json.loads(r.json), sort_keys=True)
                  for r in sentiment.post_json_records(spark, sf001, out_dir=str(tmp_path / "j")).collect())
    scored = sorted(json.dumps({"Tweet": r.Tweet, "ratings": r.ratings, "place": r.place}, sort_keys=True)
                    for r in sentiment.score_posts(spark, sf001, out_dir=str(tmp_path / "s")).collect())
    assert recs == scored and recs
    written = spark.read.text(str(tmp_path / "j")).count()
    assert written == len(recs)


def test_hashtag_sentiment(spark, lines):
    rows = [(1, "th re #Fun #fun ##x_1", "en", None, 0), (1, "er an #late", "en", None, 9), (2, "er an #FUN!", "en", None, 1),
            (3, "th re #fun", "fr", None, 1), (4, "# nothing", "en", None, 1), (5, "#é2#b", "en", None, 1)]
    got = st.hashtag_sentiment(_posts(spark, rows), lx.lexicon_table(lines), lx.stopword_set(lines))
    assert sorted(map(tuple, got.collect())) == [
        ("b", 1, 0, 0, 0.0), ("fun", 2, 1, 1, 0.0), ("x_1", 1, 1, 0, 1.0), ("é2", 1, 0, 0, 0.0)]


def test_one_missing_coordinate_means_no_place(spark, lines):
    """Both the place of a post and its scored record."""
    t = dt.datetime(2026, 3, 1)
    rows = [(1, t, t, "en", "a", (40.5, None)), (2, t, t, "en", "b", (None, 1.0)), (3, t, t, "en", "c", (1.0, 2.0)), (4, t, t, "en", "d", None),
            (3, t, t + dt.timedelta(hours=1), "en", "c", (9.0, None))]
    posts = spark.createDataFrame(rows, POST_SCHEMA)
    places = {r.post_id: r.place for r in st.place_label(posts).collect()}
    assert places == {1: "NONE", 2: "NONE", 3: "1.0 2.0", 4: "NONE"}
    scored = {(r.Tweet, r.place) for r in st.score_posts(posts, lx.lexicon_table(lines), lx.stopword_set(lines)).collect()}
    assert scored == {("a", "NONE"), ("b", "NONE"), ("c", "1.0 2.0"), ("c", "NONE"), ("d", "NONE")}


def test_vote_counts(spark, lines, tmp_path):
    texts = ["th", "th cat", "er", "cat", "er", "th"]
    _posts(spark, [(n, t, "en", None, n) for n, t in enumerate(texts)]).write.parquet(f"{tmp_path}/posts.parquet")
    lines.write.parquet(f"{tmp_path}/lexicon_lines.parquet")
    assert dict(sentiment.vote_counts(spark, str(tmp_path)).collect()) == {1: 2, 0: 1, -1: 1}
