"""Repetition runs against a plain search over all lags."""

import hashlib
import random

import numpy as np
import pytest

from emberscope.llm import periodic_runs


def plain_runs(words):
    n, found = len(words), {}
    for lag in range(1, n // 2 + 1):
        at = lag
        while at < n:
            end = at
            while end < n and words[end] == words[end - lag]:
                end += 1
            if end - at + lag >= max(12, 2 * lag):
                found.setdefault((at - lag, end - at + lag), lag)
            at = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def texts():
    draw = random.Random(3)
    yield from ([], [1], [1] * 11, [1] * 12, [1] * 200, [1, 2] * 60, ([1] * 40 + [2]) * 5 + [1] * 40)
    yield [1, 2] * 25 + [1] + [1, 2] * 25 + [1] + [3]
    for size in (2, 3, 6, 50):
        for _ in range(60):
            words = [draw.randrange(size) for _ in range(draw.randrange(10, 90))]
            at = draw.randrange(len(words))
            yield words[:at] + words[at:at + draw.randrange(1, 20)] * draw.randrange(1, 7) + words[at:]


def test_both_searches_find_what_a_plain_search_finds():
    for words in texts():
        array = np.array([hash(str(w)) for w in words], dtype=np.int64)
        expected = plain_runs(words)
        assert periodic_runs.repetition_runs(array) == expected
        if len(words) >= 12:
            runs = periodic_runs.compare_blocks(array)
            assert sorted((s, n, p) for (s, n), p in runs.items()) == expected


def test_word_by_word_search_equals_block_search(monkeypatch):
    monkeypatch.setattr(periodic_runs, "MEETINGS", 10 ** 9)
    for words in texts():
        assert periodic_runs.repetition_runs(np.array([hash(str(w)) for w in words], dtype=np.int64)) == plain_runs(words)


@pytest.mark.parametrize("pattern", [["a"], ["a"] * 999 + ["b"]])
def test_long_monotonous_texts_end_soon(pattern):
    words = np.array([hash(w) for w in pattern * (300_000 // len(pattern))], dtype=np.int64)
    assert (0, len(words), len(pattern)) in periodic_runs.repetition_runs(words)


def test_rows_with_odd_texts(spark):
    loop = "say it again now " * 5
    rows = [(1, None), (2, ""), (3, " \n"), (4, loop), (4, loop), (None, "ä b\x1cc\x85d"), (5, "one " + loop + "end")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, runs string, n_words int")
    found = {(r.doc_id, r.n_words): r for r in periodic_runs.find_repetitions(docs).collect()}
    assert [tuple(r) for r in found[4, 20].runs] == [(0, 20, 4)]
    assert found[4, 20].collapsed == "say it again now"
    assert found[5, 22].collapsed == "one say it again now end"
    assert found[None, 1].collapsed == "ä b\x1cc\x85d"
    digest = {r.doc_id: r for r in periodic_runs.repetition_digest(periodic_runs.find_repetitions(docs)).collect()}
    none = hashlib.sha256(b"").hexdigest()
    assert tuple(digest[1])[1:] == (0, None, None, None, None, none, none)
    assert tuple(digest[4])[1:7] == (1, 0, 20, 4, 5000, hashlib.sha256(b"0,20,4\n").hexdigest())
    assert periodic_runs.repetition_digest(periodic_runs.find_repetitions(docs.limit(0))).count() == 0
