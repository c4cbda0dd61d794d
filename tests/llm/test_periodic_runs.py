"""Periodic runs against a search that tries every period, on small made-up texts."""

from __future__ import annotations

import hashlib
import random

from linkgraph.llm.periodic_runs import RunCatcher, collapse, run_report, runs_of


def every_run(words):
    """All maximal repetitions of at least 24 words and three periods, by trying each period."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            start = at - period
            shorter = lambda q: all(words[i] == words[i - q] for i in range(start + q, end))
            if end - start >= max(24, 3 * period) and not any(map(shorter, range(1, period))):
                found.append((start, end - start, period))
            at = end + 1
    return sorted(found)


def made_up_words(rng):
    """Random words from a small alphabet, between pieces that repeat up to twelve times."""
    letters, words = [b"a", b"b", b"c", b"d"][: rng.randint(1, 4)], []
    for _ in range(rng.randint(0, 6)):
        piece = [rng.choice(letters) for _ in range(rng.randint(1, 15))]
        words += (piece * rng.randint(1, 12))[: rng.randint(1, 90)]
    return words


def test_runs_equal_a_search_over_all_periods_however_the_words_arrive():
    rng = random.Random(7)
    for _ in range(400):
        words = made_up_words(rng)
        expected = every_run(words)
        assert runs_of(words) == expected
        catcher, at = RunCatcher(), 0
        while at < len(words):
            step = rng.choice([1, 1, 5, 40])
            catcher.append(words[at : at + step])
            at += step
        assert catcher.runs() == expected


def test_overlapping_runs_drop_all_but_their_first_periods():
    words = [b"x"] * 24 + [b"x", b"y"] * 12
    assert runs_of(words) == [(0, 25, 1), (24, 24, 2)]
    assert collapse(words, runs_of(words)) == b"x y"
    assert collapse(words, []) == b" ".join(words)


def test_report_on_odd_rows(spark):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    twice = " ".join(["a b c"] * 10) + " end " + " ".join(["d"] * 30)
    texts = [(1, None), (2, ""), (3, " \n\t "), (4, "one word"), (None, "é " * 24), (5, twice), (5, twice)]
    frame = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "'x' AS runs", "1 AS period")
    found = sorted((tuple(r) for r in run_report(frame).collect()), key=str)
    nothing = (0, None, None, None, None, sha(""))
    both = (5, 2, 31, 30, 1, 30_000, sha("0,30,3\n31,30,1\n"), sha("a b c end d"))
    expected = [(i, *nothing, sha("")) for i in (1, 2, 3)] + [(4, *nothing, sha("one word")), both, both]
    expected.append((None, 1, 0, 24, 1, 24_000, sha("0,24,1\n"), sha("é")))
    assert found == sorted(expected, key=str)
    assert run_report(frame.where("false")).count() == 0
