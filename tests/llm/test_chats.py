"""Formatted conversations read back as they were. All turns are made up for the test."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quarry.llm.chats import Template, format_chats
from quarry.llm.queries import chat_digests

TRICKY = ["", "\\", "</turn>", "</turn>\n", "\\### Assistant: </turn> ok", "### User: hi", "### Role: x</role>", "\\\\</", "turn>\n", "é\n"]
texts = st.lists(st.one_of(st.sampled_from(TRICKY), st.text(max_size=3))).map("".join)


@given(st.lists(st.tuples(st.one_of(st.sampled_from(["system", "user", "assistant"]), texts), texts)))
def test_any_text_is_read_back(turns):
    template = Template()
    assert template.read("".join("".join(template.turn(*turn)) for turn in turns)) == turns


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(1, 0, "system", "be brief"), (1, 1, "user", "hello"), (1, 2, "assistant", TRICKY[4]), (1, 3, "assistant", "again"), (1, 4, "user", None),
            (2, 0, "assistant", "I begin"), (2, 0, "assistant", "I begin"), (2, 1, None, "who?"), (2, None, "tool", "first"), (2, 3, "user", "x" * 100_000),
            (None, 5, "user", "b"), (None, 2, "user", "a"), (3, 0, "user", "")]
    rows += [(4, i, "assistant" if i % 2 else "user", f"turn {i}") for i in range(3000)]
    return spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, place int").repartition(5)


def test_segments(turns):
    rows = format_chats(turns).collect()
    found = defaultdict(list)
    for r in rows:
        found[r.conv_id].append(r)
    first = found[1]
    assert "".join(r.text for r in first).startswith("### System: be brief</turn>\n### User: hello</turn>\n### Assistant: ")
    assert [r.text for r in first if r.loss] == ["\\\\\\### Assistant: \\</turn> ok", "again"]
    assert [(r.place, r.in_order) for r in first if r.segment == 0] == [(0, True), (1, True), (2, True), (3, False), (4, True)]
    assert [r.in_order for r in found[2] if r.segment == 0] == [False, False, False, False, True]
    assert all(r.in_order for r in found[4]) and found[4][-1].place == 2999


def test_digests_equal_plain_ones(turns):
    expected = defaultdict(list)
    for r in sorted(turns.collect(), key=lambda r: (r.turn is not None, r.turn or 0, r.role or "", r.text or "")):
        expected[r.conv_id].append((r.role or "", r.text or ""))
    found = {r.conv_id: r for r in chat_digests(turns).collect()}
    assert set(found) == set(expected)
    for conv, own in expected.items():
        learnt = "".join(text for role, text in own if role == "assistant")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in ("".join(f"{role}\n{text}\n" for role, text in own), learnt)]
        r = found[conv]
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (len(own), digests[0], len(learnt), digests[1])
        assert r.formatted_chars > sum(len(text) for _, text in own)


def test_no_turns(turns):
    assert format_chats(turns.where("false")).count() == chat_digests(turns.where("false")).count() == 0
