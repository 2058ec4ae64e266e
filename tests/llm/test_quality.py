"""Repeated passages that leave most of a text unique."""

from quarry.llm.quality import quality_rules


def test_repeated_passages_fail_where_short_windows_pass(spark):
    """The texts are made up for the test."""

    def words(name, n):
        return [f"{name}{i}" for i in range(n)]

    passage, short = words("p", 450), [words(f"s{k}x", 30) for k in range(10)]
    texts = {
        "one long passage": words("a", 2000) + passage + words("b", 2100) + passage,
        "many passages": words("a", 2000) + sum(short, []) + words("b", 2000) + sum(([f"c{k}", *s] for k, s in enumerate(short)), []),
        "a sentence": words("a", 60) + words("p", 10) + words("b", 60) + words("p", 10),
        "nothing": words("a", 5000),
    }
    docs = spark.createDataFrame([(name, " ".join(text)) for name, text in texts.items()], "doc_id string, text string")
    found = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules(docs).collect()}
    assert found == {"one long passage": (False, False), "many passages": (False, False), "a sentence": (False, True), "nothing": (False, True)}
