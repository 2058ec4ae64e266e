"""Plain single-process versions of the corpus operators, for comparison on small tables."""

import hashlib
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def quality(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def shingles(text):
    words = WORD.findall(lower(text))
    if len(words) < 5:
        return frozenset([tuple(words)]) if words else frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def groups(docs):
    """Smallest id reachable over links of Jaccard 0.75 or more, for {id: text}."""
    sets = {i: shingles(text) for i, text in docs.items()}
    parent = {i: i for i in docs}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    where = {}
    for i, own in sets.items():
        for s in own:
            where.setdefault(s, []).append(i)
    seen = set()
    for ids in where.values():
        for n, i in enumerate(ids):
            for j in ids[n + 1 :]:
                if (i, j) not in seen:
                    seen.add((i, j))
                    if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                        a, b = sorted((root(i), root(j)))
                        parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in docs}


SECRETS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
)


def secrets(text):
    """n_assign, n_access, n_hex and the SHA-256 of the list of spans."""
    found = [
        (m.start(), place, f"{kind}:{m.start()}:{m.end()}")
        for place, (kind, pattern, group, least) in enumerate(SECRETS)
        for m in pattern.finditer(text or "")
        if len(m[group]) >= least
    ]
    counts = Counter(place for _, place, _ in found)
    spans = ",".join(span for _, _, span in sorted(found))
    return counts[0], counts[1], counts[2], hashlib.sha256(spans.encode()).hexdigest()


def licenses(text):
    """n_words, n_base, first_word, last_word, base_labels."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    found = [
        (i, label)
        for phrase, label in phrases.items()
        for i in range(len(words))
        if words[i : i + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found}))


def digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()
