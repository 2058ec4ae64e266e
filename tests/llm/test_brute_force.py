"""Operators with an exact definition give what a plain version gives, on generated and on odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import jaccard, queries
from quarry.llm.exact_dedup import DigestIndex, deduplicate
from quarry.llm.jaccard import jaccard_groups
from quarry.llm.licenses import scan_licenses
from quarry.llm.quality import quality_rules
from quarry.llm.secret_scans import scan_secrets, span_list
from tests.llm import brute

QUALITY = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LICENSES = ["n_words", "n_base", "first_word", "last_word", "base_labels"]


def secret_digest(docs):
    found = scan_secrets(docs)
    kinds = ("assign", "access", "hex")
    counts = [F.expr(f"size(filter(found, s -> s.kind = '{kind}'))") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("found"), kinds).cast("binary"), 256))


CASES = {
    "quality": (lambda docs: quality_rules(docs).select("doc_id", *QUALITY), brute.quality),
    "licenses": (lambda docs: scan_licenses(docs).select("doc_id", *LICENSES), brute.licenses),
    "secrets": (secret_digest, brute.secrets),
}


def test_links_that_the_first_look_at_a_tile_misses(spark, monkeypatch):
    """Two texts link with each other but just not with a third, which their signatures can't tell."""
    texts = {}
    for n in range(0, 12, 3):
        words = [f"w{n}x{i}" for i in range(213)]
        for k, other in enumerate(((), (10, 40, 70, 100, 130, 160), (10, 40, 70, 100, 130, 190))):
            texts[n + k] = " ".join("new" + w if i in other else w for i, w in enumerate(words))
    first_look, second_look, joined = jaccard.tile_pairs, jaccard.tile_links, []
    monkeypatch.setattr(jaccard, "tile_pairs", lambda rows: [(a, b) for a, b in first_look(rows) if {a % 6, b % 6} != {1, 2}])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    pairs = jaccard._pairs

    def watched(rows, find, name):
        found = pairs(rows, find, name)
        if find is second_look:
            joined.extend(map(tuple, found.collect()))
        return found

    monkeypatch.setattr(jaccard, "_pairs", watched)
    found = jaccard_groups(docs).collect()
    expected = brute.groups(texts)
    assert joined and [expected[i][1] for i in range(3)] == [0, 1, 1]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def changed(words, places):
    return " ".join(f"new{w}" if i in places else w for i, w in enumerate(words))


@pytest.mark.parametrize("base_id", [0, 10_000])
def test_pairs_grow_with_a_group_and_not_with_its_square(spark, monkeypatch, base_id):
    """Copies that link with their base text alone, which comes first or last."""
    words = [f"w{i}" for i in range(300)]
    pairs, counts = jaccard._pairs, []

    def counted(rows, find, name):
        found = pairs(rows, find, name)
        counts.append(found.count())
        return found

    monkeypatch.setattr(jaccard, "_pairs", counted)
    texts = {i: changed(words, set(random.Random(i).sample(range(300), 5))) for i in range(1, 400)} | {base_id: " ".join(words)}
    found = {r.component_id for r in jaccard_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    # A document has a few dozen keys, each of which can bring it together with one other at most.
    assert found == {min(texts)} and sum(counts) <= 8 * len(texts)


def test_tiles_in_blocks(spark, monkeypatch):
    """Groups are the same when tiles are cut into blocks of a few documents."""
    pick = random.Random(5)
    texts = {}
    for base in range(6):
        words = [f"w{base if i > 40 else 0}x{i}" for i in range(120)]
        texts |= {base * 100 + i: changed(words, set(pick.sample(range(120), pick.randrange(4)))) for i in range(40)}
    monkeypatch.setattr(jaccard, "TILE_ROWS", 8)
    monkeypatch.setattr(jaccard, "PIVOTS", 1)
    found = jaccard_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute.groups(texts)


def test_later_documents_lose_against_the_index(spark, tmp_path):
    index = DigestIndex(spark, "seen_later", str(tmp_path / "index"), buckets=2)
    first = spark.createDataFrame([(5, "a  b"), (6, "c")], "doc_id long, text string")
    later = spark.createDataFrame([(1, "a b"), (2, "d"), (2, "d")], "doc_id long, text string")
    assert all(r.kept for r in deduplicate(first, index).collect())
    found = sorted((r.doc_id, r.keep_id, r.kept) for r in deduplicate(later, index).collect())
    assert found == [(1, 5, False), (2, 2, False), (2, 2, True)]


def test_queries_return_one_row_per_document(spark, odd):
    n = spark.read.parquet(f"{odd}/documents.parquet").count()
    for query in (queries.document_quality, queries.document_toxicity, queries.near_copies, queries.document_secrets,
                  queries.exact_copies, queries.document_licenses, queries.document_tokens):
        assert query(spark, odd).count() == n
