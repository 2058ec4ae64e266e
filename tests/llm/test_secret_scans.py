"""Strings that only their entropy gives away."""

import math
import random
import re
import string
import time
from collections import Counter

from pyspark.sql import functions as F

from quarry.llm.secret_scans import  scan_secrets

# The keys are made up for the test: random characters of each kind that keys are written in.
KINDS = {
    "small letters and digits": string.ascii_lowercase + string.digits,
    "capitals and digits": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "upper-case hex": "0123456789ABCDEF",
    "lower-case hex": "0123456789abcdef",
    "mixed-case letters": string.ascii_letters,
    "all": string.ascii_letters + string.digits,
}
NAMES = [
    "getElementsByClassNameAndTag", "AbstractSingletonProxyFactoryBean", "MAX_CONNECTION_TIMEOUT_30", "path/to/some/module/file2",
    "the-quick-brown-fox-jumps-9", "electroencephalographically", "2024-01-02/2024-03-04-17", "x" * 60, "-" * 60,
]


def test_random_keys_of_every_kind_are_found_and_names_are_not(spark):
    draw = random.Random(7)
    keys = [(kind, "".join(draw.choices(chars, k=40))) for kind, chars in KINDS.items() for _ in range(20)]
    docs = spark.createDataFrame([(kind, f"see {key} here") for kind, key in keys + [("name", name) for name in NAMES]], "doc_id string, text string")
    found = [(r.doc_id, any(s.kind == "entropy" for s in r.found)) for r in scan_secrets(docs).collect()]
    assert not any(hit for kind, hit in found if kind == "name")
    for kind in KINDS:
        assert sum(hit for k, hit in found if k == kind) >= 18, kind


def plain_entropy(value):
    windows = [Counter(value[i : i + 20]).values() for i in range(len(value) - 19)]
    return max((-sum(c / 20 * math.log2(c / 20) for c in counts) for counts in windows), default=0.0)


def test_time_grows_with_the_number_of_matches(spark):
    """The credentials are made up for the test."""
    seconds = []
    for n in (25_000, 25_000, 100_000):
        text = " ".join(f"token={i:09d}" for i in range(n))
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        begin = time.perf_counter()
        found = scan_secrets(docs).select(F.size("found"), F.element_at("found", -1)).first()
        seconds.append(time.perf_counter() - begin)
        assert found[0] == n and text[found[1].start : found[1].end] == f"token={n - 1:09d}"
    assert seconds[2] < 8 * seconds[1] + 1
