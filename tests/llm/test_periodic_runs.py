"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillflow.llm.periodic_runs import COVER, LEAST_TIMES, MODULUS, SHORTEST, CommonWords, find_runs, periodic_runs, run_report


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, from the stretches where words ``q`` apart are equal."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // LEAST_TIMES + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                if i + q - start >= max(SHORTEST, LEAST_TIMES * q):
                    found.setdefault((start, i + q), q)
                start = None
    return sorted(((start, end - start, q) for (start, end), q in found.items()), key=lambda run: (run[0], run[2]))


def made_up(seed: int) -> list[int]:
    """A sequence of few different words with repeated and nested stretches."""
    pick, words = random.Random(seed), []
    while len(words) < pick.choice([10, 30, 90, 400]):
        stretch = [pick.randrange(pick.choice([1, 2, 3, 50])) for _ in range(pick.randrange(1, 20))]
        if pick.random() < 0.3 and words:
            stretch = words[pick.randrange(len(words)) :][:40]
        words += (stretch * pick.choice([1, 1, 2, 3, 5, 9]))[: pick.randrange(1, 120)]
    return words


def test_differences_are_covered():
    assert {(a - b) % MODULUS for a in COVER for b in COVER} == set(range(MODULUS))


def test_equals_a_plain_search():
    texts = [made_up(seed) for seed in range(400)]
    found = find_runs([np.array(text, np.int64) for text in texts])
    for text, runs in zip(texts, found):
        assert [tuple(run) for run in runs.tolist()] == plain_runs(text)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=2, max_size=120), st.data())
def test_common_words(words, data):
    i = data.draw(st.integers(0, len(words) - 2))
    j = data.draw(st.integers(i + 1, len(words) - 1))
    words = [*words, 3]
    expected = next(k for k in range(len(words)) if words[i + k] != words[j + k])
    assert CommonWords(np.array(words))(np.array([i, j]), np.array([j, i])).tolist() == [expected, expected]


def test_documents(spark):
    chorus = "\xa0la di\tda\x0bdum\x1cdee " * 12  # neither a no-break space nor \x1c ends a word
    long = "ab cd " * 200_000
    rows = [(1, None), (2, ""), (3, " \r\n"), (4, f"so {chorus} end"), (4, f"so {chorus} end"), (None, "one two"), (5, long)]
    docs = spark.createDataFrame([(*row, "mine", "mine") for row in rows], "doc_id long, text string, periodic string, start string")
    got = {row.doc_id: row for row in run_report(periodic_runs(docs)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for number in (1, 2, 3):
        assert tuple(got[number])[1:] == (0, None, None, None, None, sha(""), sha(""))
    assert tuple(got[4])[1:] == (1, 1, 48, 4, 12_000, sha("1,48,4\n"), sha("so \xa0la di da dum\x1cdee end"))
    assert got[None].collapsed_sha256 == sha("one two")
    assert (got[5].length, got[5].period, got[5].collapsed_sha256) == (400_000, 2, sha("ab cd"))
    assert run_report(periodic_runs(docs.limit(0))).count() == 0
